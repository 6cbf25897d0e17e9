"""Document fingerprints by I-Match over randomised lexicon subsets.

Only terms within a band of inverse document frequency tell documents apart reliably: those above
it are in many texts, those below it are often typing errors. The terms in the band are the lexicon.
A text's distinct lexicon terms are sorted and hashed, once for each of several random subsets of
the lexicon, so texts that differ in few terms still agree in the subsets without these terms. The
subsets go from the whole lexicon down to a thousandth of it. How many agree then tells in how many
terms two texts differ, for close copies as well as for texts that share only a part.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hr_metrics.llm.hashing import STEP, mix
from hr_metrics.llm.text import whole_text, words

# Share of the documents that hold a term of the lexicon. The lower bound also bounds the lexicon:
# it has at most 1 / LEAST_SHARE times as many terms as a document has on average.
LEAST_SHARE, MOST_SHARE = 0.001, 0.05
SUBSETS = 80
# Subset i holds a term with this probability.
KEPT = 2.0 ** (-np.arange(SUBSETS) / 8)
HASH_BYTES = 2
# Punctuation and capitals of ASCII, and what stands for them when terms are looked for.
CHANGED = "".join(c for c in map(chr, range(1, 128)) if not c.isalnum() or c.isupper())
CHANGED_TO = "".join(c.lower() if c.isupper() else " " for c in CHANGED)
TERM_BYTES = bytes.maketrans(CHANGED.encode(), CHANGED_TO.encode())


def choose_lexicon(docs: DataFrame, text_col: str = "text", least: float = LEAST_SHARE, most: float = MOST_SHARE) -> np.ndarray:
    """The sorted checksums of the terms that between `least` and `most` of the documents hold;
    at least one, whatever the share. Rows are documents, repeated ones too."""
    terms = F.array_distinct(words(F.translate(whole_text(text_col), CHANGED, CHANGED_TO)))
    half = 1 << 31  # moves a checksum into the range of an int, which is shuffled in half the space
    n = docs.count()
    found = (
        docs.select(F.explode(F.transform(terms, lambda t: (F.crc32(t.cast("binary")) - half).cast("int"))).alias("term"))
        .groupBy("term").agg(F.count(F.lit(1)).alias("n")).where(F.col("n").between(least * n, max(1.0, most * n)))
    )
    return np.unique(found.select("term").toArrow()["term"].to_numpy().astype(np.int64) + half)


class Fingerprinter:
    """Fingerprints of texts under one lexicon."""

    def __init__(self, lexicon: np.ndarray):
        self.lexicon = lexicon
        draw = mix(mix(lexicon.astype(np.uint64) * STEP)[:, None] ^ mix(np.arange(1, SUBSETS + 1, dtype=np.uint64) * STEP)[None, :])
        self.member = (draw >> np.uint64(11)) * 2.0 ** -53 < KEPT[None, :]

    def __call__(self, text: str | None) -> str:
        """The number of lexicon terms and a hash per subset. A text without such terms is named
        by its bytes, so it is like no other text."""
        raw = (text or "").encode("utf-8")
        codes = np.unique(np.fromiter(map(crc32, set(raw.translate(TERM_BYTES).split())), np.int64))
        at = np.searchsorted(self.lexicon, codes)
        at = at[np.append(self.lexicon, -1)[at] == codes]
        if not len(at):
            return f"0 {blake2b(raw, digest_size=16).hexdigest()}"
        terms, member = self.lexicon[at], self.member[at]
        hashes = [blake2b(terms[member[:, i]].tobytes(), digest_size=HASH_BYTES).digest() for i in range(SUBSETS)]
        return f"{len(at)} {b64encode(b''.join(hashes)).decode()}"


def fingerprint(text: Column, lexicon: np.ndarray) -> Column:
    """The fingerprint of a text column; null counts as the empty text. Equal texts have equal ones."""

    @F.pandas_udf("string")
    def name(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = Fingerprinter(lexicon)
        for texts in batches:
            yield texts.map(of)

    return name(text)


# Terms in which two texts differ, for each number of subsets that agree: the subsets without any of
# d terms are expected to be sum((1 - KEPT) ** d).
DIFFERENT = np.concatenate([[0], np.unique(np.geomspace(1, 100_000, 2000).astype(int))])
AGREEING = ((1 - KEPT)[None, :] ** DIFFERENT[:, None]).sum(1)
DIFFERENT_BY_AGREEING = np.interp(np.arange(SUBSETS + 1), AGREEING[::-1], DIFFERENT[::-1])


def compare(a: str | None, b: str | None) -> float:
    """Estimated share of the lexicon terms of two texts that both have, from their fingerprints."""
    if a is None or b is None:
        return 0.0
    if a == b:
        return 1.0
    (size_a, hashes_a), (size_b, hashes_b) = a.split(" "), b.split(" ")
    total = int(size_a) + int(size_b)
    if size_a == "0" or size_b == "0":
        return 0.0
    same = np.frombuffer(b64decode(hashes_a), "<u2") == np.frombuffer(b64decode(hashes_b), "<u2")
    different = min(max(DIFFERENT_BY_AGREEING[same.sum()], abs(int(size_a) - int(size_b)), 1), total)
    return float((total - different) / (total + different))


def likeness(left: Column, right: Column) -> Column:
    """How alike two texts are, from 0 to 1, by their fingerprints; 0 where one is missing."""

    @F.pandas_udf("double")
    def alike(lefts: pd.Series, rights: pd.Series) -> pd.Series:
        return pd.Series([compare(a, b) for a, b in zip(lefts, rights)], dtype="float64")

    return alike(left, right)
