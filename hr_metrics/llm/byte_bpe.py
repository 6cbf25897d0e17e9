"""Byte-level BPE by rank-synchronous array merging.

A text is cut into pre-tokens, and each distinct pre-token is encoded once. The pre-tokens of a
batch lie in one flat array of symbol ids with a sequence number beside each symbol. One round
looks up the merge rank of every adjacent pair, finds each sequence's lowest rank and applies
that merge everywhere in the sequence at once; a sequence leaves the array when no pair of it can
merge. The symbols that survive are its tokens. In a byte-level vocabulary a merge that uses a
merged symbol always ranks after the merge that made it, so merging all places of one rank
together gives the same tokens as merging them one after the other.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters and numbers of a later Unicode version than the one that the vocabulary's own library
# follows, which takes them for symbols.
LATER_LETTERS = (
    "0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 "
    "10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA "
    "18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 "
    "1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD "
    "323B0-33479 3D000-3FC3F")
LATER_NUMBERS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"


def code_points(ranges: str) -> str:
    """The inside of a character class that holds these ranges of code points."""
    return "".join("-".join(chr(int(c, 16)) for c in part.split("-")) for part in ranges.split(" "))


def marked(ranges: str) -> np.ndarray:
    """For every code point, whether it lies in these ranges."""
    marks = np.zeros(0x110000, bool)
    for part in ranges.split(" "):
        ends = [int(c, 16) for c in part.split("-")]
        marks[ends[0]:ends[-1] + 1] = True
    return marks


LATER = marked(f"{LATER_LETTERS} {LATER_NUMBERS}")
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The same for texts with later letters or numbers; sets that exclude some of their members are slower.
LETTER, NUMBER = (rf"[\p{{{kind}}}--[{code_points(later)}]]" for kind, later in (("L", LATER_LETTERS), ("N", LATER_NUMBERS)))
CAREFUL_PRE_TOKEN = regex.compile(
    rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{LETTER}+| ?{NUMBER}+| ?[^\s{LETTER}{NUMBER}]+|\s+(?!\S)|\s+"
)
VOCABULARY_FILE = "byte_bpe_50k.json"
CACHED_CHUNKS = 600_000
# Texts are encoded together up to about this many characters, which bounds the memory of a task.
TOGETHER_CHARS = 2_000_000
NO_MERGE = np.iinfo(np.int64).max


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters stand for themselves, the other bytes for U+0100 onwards in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


def has_later(text: str) -> bool:
    """Whether a text has letters or numbers of a later Unicode version."""
    return not text.isascii() and bool(LATER[np.frombuffer(text.encode("utf-32-le"), np.uint32)].any())


def pre_tokens(text: str) -> list[str]:
    """The pieces of a text that are encoded on their own."""
    return (CAREFUL_PRE_TOKEN if has_later(text) else PRE_TOKEN).findall(text)


class ByteBpe:
    """Encodes texts with one vocabulary; remembers the ids of recent chunks."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.byte_ids = np.array([vocab[c] for c in byte_symbols()], np.int64)
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], NO_MERGE)
        self.pair_ranks = np.append(order, NO_MERGE)
        self.merged_ids = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.byte_pair_ranks = self.ranks(np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.chunks: dict[str, bytes] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols; NO_MERGE where the pair never merges."""
        pair = left << 32 | right
        at = np.searchsorted(self.pair_keys, pair)
        return np.where(self.pair_keys[at] == pair, self.pair_ranks[at], NO_MERGE)

    def merge(self, distinct: list[str]) -> list[bytes]:
        """The ids of each distinct pre-token as little-endian unsigned 32-bit integers."""
        raw = [p.encode("utf-8") for p in distinct]
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        ids = self.byte_ids[data]
        place = np.arange(len(ids))  # where a symbol began, to put finished ones back in order
        kept = np.full(len(ids), -1, np.int64)
        n_ids = np.zeros(len(raw), np.int64)
        seq = np.flatnonzero(size)
        size = size[seq]
        rank = np.append(self.byte_pair_ranks[data[:-1].astype(np.int64) << 8 | data[1:]], NO_MERGE)
        rank[np.cumsum(size) - 1] = NO_MERGE  # a sequence's last symbol has no partner
        while len(ids):
            first = np.cumsum(size) - size
            lowest = np.minimum.reduceat(rank, first)
            finished = lowest == NO_MERGE
            if finished.any():
                n_ids[seq[finished]] = size[finished]
                out = np.repeat(finished, size)
                kept[place[out]] = ids[out]
                ids, rank, place = ids[~out], rank[~out], place[~out]
                seq, size, lowest = seq[~finished], size[~finished], lowest[~finished]
                if not len(ids):
                    break
            spot = np.flatnonzero(rank == np.repeat(lowest, size))
            # Overlapping places (a a a) merge from the left: every second one of a run counts.
            touching = np.append(False, np.diff(spot) == 1)
            if touching.any():
                nth = np.arange(len(spot))
                spot = spot[(nth - np.maximum.accumulate(np.where(touching, 0, nth))) % 2 == 0]
            ends = np.cumsum(size)
            owner = np.searchsorted(ends, spot, side="right")
            size = size - np.bincount(owner, minlength=len(size))
            ids[spot] = self.merged_ids[rank[spot]]
            rank[spot] = rank[spot + 1]
            keep = np.ones(len(ids), bool)
            keep[spot + 1] = False
            ids, rank, place = ids[keep], rank[keep], place[keep]
            # Only pairs beside a merged symbol have a new rank.
            spot = spot - np.arange(len(spot))
            last = np.zeros(len(ids), bool)
            last[np.cumsum(size) - 1] = True
            pair = np.concatenate([spot, spot[spot > 0] - 1])
            pair = pair[~last[pair]]
            rank[pair] = self.ranks(ids[pair], ids[pair + 1])
            rank[spot[last[spot]]] = NO_MERGE
        flat = kept[kept >= 0].astype("<u4").tobytes()
        ends = (np.cumsum(n_ids) * 4).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Ids of chunks that each start with a space before a visible character and end with a
        visible character, so that they can be cut into pre-tokens as one text."""
        text = "".join(chunks)
        if any(s in text for s in self.special):
            return self.encode_texts(chunks)
        cut = pre_tokens(text)
        ends = np.cumsum(np.fromiter(map(len, cut), np.int64, len(cut)))
        stops = np.searchsorted(ends, np.cumsum(np.fromiter(map(len, chunks), np.int64, len(chunks)))) + 1
        stops = stops.tolist()
        distinct = list(set(cut))
        ids = dict(zip(distinct, self.merge(distinct)))
        parts = [ids[p] for p in cut]
        return [parts[a] if b - a == 1 else b"".join(parts[a:b]) for a, b in zip([0, *stops], stops)]

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts; special strings in them become their own ids."""
        parts = [self.special_split.split(t) if any(s in t for s in self.special) else [t] for t in texts]
        cut = [[p for i, s in enumerate(ps) for p in ([s] if i % 2 else pre_tokens(s))] for ps in parts]
        distinct = list({p for ps in cut for p in ps}.difference(self.special))
        ids = dict(zip(distinct, self.merge(distinct)))
        ids.update((s, i.to_bytes(4, "little")) for s, i in self.special.items())
        return [b"".join([ids[p] for p in ps]) for ps in cut]

    def encode_batch(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers, without added tokens."""
        first = 0
        while first < len(texts):
            last, size = first + 1, len(texts[first])
            while last < len(texts) and size + len(texts[last]) <= TOGETHER_CHARS:
                size += len(texts[last])
                last += 1
            yield from self.encode_together(texts[first:last])
            first = last

    def encode_together(self, texts: list[str]) -> Iterator[bytes]:
        """`encode_batch` for texts that fit into memory together."""
        if len(self.chunks) > CACHED_CHUNKS:
            self.chunks.clear()
        known = self.chunks
        split = [t.split(" ") for t in texts]
        new = set().union(*[set(chunks[1:]).difference(known) for chunks in split])
        # Texts with other white space beside a space are cut with more care and not remembered.
        odd = {c for c in new if not c or c.strip() != c}
        new = list(new - odd)
        known.update(zip(new, self.encode_chunks([" " + c for c in new])))
        spaced = [not odd.isdisjoint(chunks) or chunks[0][-1:].isspace() or not chunks[0] for chunks in split]
        whole = iter(self.encode_texts([t if o else c[0] for t, c, o in zip(texts, split, spaced)]))
        for first, chunks, o in zip(whole, split, spaced):
            yield first if o else first + b"".join([known[c] for c in chunks[1:]])


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The encoder of a vocabulary file, read once per Python process."""
    return ByteBpe(path)


def token_stats(text: Column, vocabulary: str) -> Column:
    """struct(n_bytes, n_tokens) of a text column; null counts as the empty text."""

    @F.pandas_udf("n_bytes long, n_tokens long")
    def stats(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = load(vocabulary)
        for texts in batches:
            texts = texts.fillna("").tolist()
            yield pd.DataFrame({
                "n_bytes": [len(t.encode("utf-8")) for t in texts],
                "n_tokens": [len(ids) // 4 for ids in bpe.encode_batch(texts)],
            }, dtype="int64")

    return stats(text)
