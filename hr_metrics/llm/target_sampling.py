"""Drawing documents that resemble a target set, by importance resampling.

A text's features are its words and runs of neighbouring words, hashed into a fixed number of
buckets. How much more common a bucket is in the target than in the corpus is its gain, and the
mean gain of a document's features is its weight. Adding fixed Gumbel noise to the weights and
taking the highest sums draws documents without replacement, each with odds by its weight.

The words are found on the UTF-8 bytes: one table puts A-Z in lower case and blanks all separators,
so that a plain split is left to do. The checksum of a run of words is the seed for the run that is
one word longer, so longer runs cost no more than single words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hr_metrics.llm.ranking import numbered
from hr_metrics.llm.text import whole_text
from hr_metrics.plans.workspace import join

BUCKETS = 10_000
RUN_WORDS = 2
LEAST_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
# Weights and noise are whole thousandths, so that sums are the same in any order.
UNIT = 1000
# Letters, digits and everything outside of ASCII belong to words.
WORD_BYTES = bytes(
    b + 32 if chr(b).isupper() else b if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def text_features(text: str | None, run_words: int = RUN_WORDS) -> tuple[int, list[int]]:
    """The number of words of a text, and the checksum of every run of 1 to `run_words` of them."""
    words = (text or "").encode("utf-8").translate(WORD_BYTES).split()
    runs = list(map(crc32, words))
    found = runs
    following = [b" " + w for w in words]
    for n in range(1, run_words):
        runs = list(map(crc32, following[n:], runs))
        found = found + runs
    return len(words), found


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the column `text` each bucket holds. Every task counts for itself first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update([h % buckets for h in text_features(text)[1]])
        yield pd.DataFrame({"bucket": list(total.keys()), "n": list(total.values())}, dtype="int64")

    counts = np.zeros(buckets, np.int64)
    found = texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in found.collect():  # a row per bucket at most
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of the target's share of each bucket to the corpus's, in whole units rounded down.
    Every count starts from one, so a bucket that neither has seen says nothing."""
    s, t, size = corpus.astype(float), target.astype(float), len(corpus)
    return np.floor(UNIT * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))).astype(np.int64)


def weights(text: Column, gains: np.ndarray) -> Column:
    """struct(n_words, n_features, weight) of a text column: the weight is the mean gain of the
    text's features, rounded down, and 0 for a text without any."""
    gain_of = gains.tolist()

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        size = len(gain_of)
        for texts in batches:
            rows = []
            for text_ in texts:
                n_words, found = text_features(text_)
                total = sum([gain_of[h % size] for h in found])
                rows.append((n_words, len(found), total // len(found) if found else 0))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    return weigh(text)


def gumbel_noise(key: Column, seed: int = SEED) -> Column:
    """Noise in whole units that depends on the seed and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-UNIT * F.log(-F.log(share))).cast("long")


def resample(docs: DataFrame, target: DataFrame, work_dir: str, id_col: str = "doc_id", text_col: str = "text",
             percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """One row per row of `docs`: doc_id, n_features, weight, score and rank.

    Of the documents with at least `least_words` words, `percent` in a hundred are drawn, rounded
    down: those with the highest scores, ranked from 1; all others have no rank. Of equal scores the
    smaller id goes first, one that is missing before all others. A null text has no words. Rows
    repeated under one id take part one by one, with the same noise. An empty target gives every
    document a weight by how rare its features are. `target` holds texts in the column `text_col`.
    The scored rows, without their texts, go to `work_dir`, a new shared folder.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(texts), bucket_counts(target.select(whole_text(text_col).alias("text"))))
    scored = texts.select("doc_id", weights(F.col("text"), gains).alias("w")).select(
        "doc_id", "w.n_features", "w.weight", (F.col("w.n_words") < least_words).alias("short"),
        (-F.col("w.weight") - gumbel_noise(F.col("doc_id"), seed)).alias("cost"))
    # Documents that can be drawn come first, so a place in this order is a rank.
    ordered = numbered(scored, ["short", "cost", "doc_id"], join(work_dir, "scored"))
    drawn = ordered.where("not short").count() * percent // 100
    return ordered.select(
        "doc_id", "n_features", "weight", (-F.col("cost")).alias("score"),
        F.when(F.col("position") < drawn, F.col("position") + 1).alias("rank"))
