"""SentencePiece encoding that keeps source offsets, and decoding.

A text is normalised by the model's compiled character map: at each place the longest source
prefix in the map is replaced, and the source position of every normalised character is kept.
The normalised text is cut before each run of space symbols, every part is merged by piece score,
and each piece is projected back to the bytes of the source that it came from.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
PART = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
CACHED_PARTS = 400_000
# Piece types in a model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6

codecs.register_error("replace-each-byte", lambda e: ("�" * (e.end - e.start), e.end))


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def message_fields(data: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """(field number, value) of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at, value, shift = at + 1, value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        elif key & 7 == 2:
            size = number()
            at += size
            yield key >> 3, data[at - size:at]
        else:
            size, kind = (4, "<f") if key & 7 == 5 else (8, "<d")
            at += size
            yield key >> 3, struct.unpack(kind, data[at - size:at])[0]


class CharacterMap:
    """A compiled map from source prefixes to replacements: the size of a double-array trie, the
    trie, and the replacements, each ended by a zero byte."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]

    @staticmethod
    def _children(unit: int) -> int:
        return unit >> 10 << ((unit & 1 << 9) >> 6)

    def longest(self, text: bytes, start: int) -> tuple[int, str] | None:
        """Length of the longest mapped prefix of text[start:], and its replacement."""
        found = None
        node = self._children(self.units[0])
        for at in range(start, len(text)):
            node ^= text[at]
            if node >= len(self.units):
                break
            unit = self.units[node]
            if unit & (1 << 31 | 255) != text[at]:
                break
            node ^= self._children(unit)
            if unit >> 8 & 1:
                found = at + 1 - start, self.units[node] & (1 << 31) - 1
        if found is None:
            return None
        end = self.replacements.index(b"\0", found[1])
        return found[0], self.replacements[found[1]:end].decode("utf-8")


class PieceModel:
    """Encodes and decodes with one model file; remembers recent parts of texts."""

    def __init__(self, model: bytes):
        pieces, normaliser = [], {}
        for field, value in message_fields(model):
            if field == 1:
                piece = dict(message_fields(value))
                pieces.append((piece[1].decode("utf-8"), piece.get(2, 0.0), piece.get(3, NORMAL)))
            elif field == 3:
                normaliser = dict(message_fields(value))
        if any(kind == USER_DEFINED for _, _, kind in pieces):
            raise ValueError("models with user-defined pieces are not supported")
        if any(SPACE in piece.lstrip(SPACE) for piece, _, kind in pieces if kind == NORMAL):
            raise ValueError("models with pieces that span words are not supported")
        self.map = CharacterMap(normaliser.get(2, b""))
        self.prefix = bool(normaliser.get(3, 1))
        self.squeeze = bool(normaliser.get(4, 1))
        self.scores = {piece: score for piece, score, kind in pieces if kind in (NORMAL, UNUSED)}
        self.ids = {piece: i for i, (piece, _, kind) in enumerate(pieces) if kind in (NORMAL, UNUSED)}
        self.byte_ids = {int(piece[3:5], 16): i for i, (piece, _, kind) in enumerate(pieces) if kind == BYTE}
        self.unknown = next(i for i, p in enumerate(pieces) if p[2] == UNKNOWN)
        self.surfaces = [
            bytes([int(piece[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL
            else " ⁇ ".encode() if kind == UNKNOWN else piece.replace(SPACE, " ").encode("utf-8")
            for piece, _, kind in pieces
        ]
        self.begin, self.end = (next(i for i, p in enumerate(pieces) if p[0] == s) for s in ("<s>", "</s>"))
        self.parts: dict[str, tuple[bytes, bytes]] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its characters, and its end, the byte of the
        source where it starts."""
        source = text.encode("utf-8")
        if not self.map.units and not self.squeeze:
            bytes_ = np.frombuffer(source, np.uint8)
            starts = np.append(np.flatnonzero((bytes_ & 0xC0) != 0x80), len(source))
            out = text.replace(" ", SPACE)
            return (SPACE + out, np.append(0, starts)) if self.prefix and text else (out, starts)
        chars, starts, at = [], [], 0
        while at < len(source):
            mapped = self.map.longest(source, at) if self.map.units else None
            if mapped is None:
                lead = source[at]
                size = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
                mapped = size, source[at:at + size].decode("utf-8")
            for c in mapped[1]:
                if not (self.squeeze and c == " " and (not chars or chars[-1] == " ")):
                    chars.append(c)
                    starts.append(at)
            at += mapped[0]
        end = len(source)
        while self.squeeze and chars and chars[-1] == " ":
            chars.pop()
            end = starts.pop()
        if self.prefix and chars:
            chars.insert(0, " ")
            starts.insert(0, starts[0])
        return "".join(chars).replace(" ", SPACE), np.array([*starts, end], np.int64)

    def merge(self, part: str) -> list[str]:
        """Pieces of one part: the best-scored neighbouring pair merges first, from the left."""
        pieces, size = list(part), len(part)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        score = self.scores.get
        heap = []
        for i in range(size - 1):
            pair = pieces[i] + pieces[i + 1]
            if (s := score(pair)) is not None:
                heap.append((-s, i, pair))
        heapify(heap)
        while heap:
            _, i, pair = heappop(heap)
            j = after[i]
            if j >= size or not pieces[i] or pieces[i] + pieces[j] != pair:
                continue  # one of the two has merged since
            pieces[i], pieces[j], after[i] = pair, "", after[j]
            if after[j] < size:
                before[after[j]] = i
                longer = pair + pieces[after[j]]
                if (s := score(longer)) is not None:
                    heappush(heap, (-s, i, longer))
            if before[i] >= 0:
                longer = pieces[before[i]] + pair
                if (s := score(longer)) is not None:
                    heappush(heap, (-s, before[i], longer))
        return [p for p in pieces if p]

    def encode_part(self, part: str) -> tuple[bytes, bytes]:
        """Ids of a part, and the number of normalised characters that each of them covers. Of
        the bytes that stand for an unknown character, the last one covers it."""
        ids, widths = [], []
        for piece in self.merge(part):
            if piece in self.ids:
                ids.append(self.ids[piece])
                widths.append(len(piece))
            elif self.byte_ids:
                spelled = [self.byte_ids[b] for b in piece.encode("utf-8")]
                ids += spelled
                widths += [0] * (len(spelled) - 1) + [1]
            else:
                ids.append(self.unknown)
                widths.append(1)
        return np.array(ids, "<u4").tobytes(), np.array(widths, "<u4").tobytes()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids without begin and end, and the source byte where each piece starts, with the end
        of the last piece added: piece i covers the bytes from bounds[i] to bounds[i + 1]."""
        normal, starts = self.normalise(text)
        if len(self.parts) > CACHED_PARTS:
            self.parts.clear()
        known, found = self.parts, PART.findall(normal)
        for part in set(found).difference(known):
            known[part] = self.encode_part(part)
        encoded = [known[p] for p in found]
        ids = np.frombuffer(b"".join([e[0] for e in encoded]), "<u4")
        widths = np.frombuffer(b"".join([e[1] for e in encoded]), "<u4")
        return ids, starts[np.append(0, np.cumsum(widths, dtype=np.int64))]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids. A byte that is not part of a character becomes U+FFFD."""
        surfaces = self.surfaces
        text = b"".join([surfaces[i] for i in ids.tolist()])
        if self.prefix and text.startswith(b" "):
            text = text[1:]
        return text.decode("utf-8", "replace-each-byte")


@lru_cache(maxsize=2)
def load(path: str) -> PieceModel:
    """The model of a file, read once per Python process."""
    with open(path, "rb") as f:
        return PieceModel(f.read())


def piece_spans(text: Column, model: str) -> Column:
    """array of struct(id, start, stop): the pieces of a text column and the source bytes that
    each covers; null counts as the empty text."""

    @F.pandas_udf("array<struct<id:int,start:int,stop:int>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = load(model)
        for texts in batches:
            encoded = [pieces.encode(t) for t in texts.fillna("")]
            yield pd.Series([
                [{"id": i, "start": a, "stop": b} for i, a, b in zip(ids.tolist(), bounds.tolist(), bounds[1:].tolist())]
                for ids, bounds in encoded])

    return spans(text)


def piece_digest(text: Column, model: str) -> Column:
    """struct(n_tokens, ids_sha256, decoded_sha256, n_covered): all ids with begin and end, the
    text decoded from them, and the source bytes that the pieces cover. Null counts as empty."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, n_covered long")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = load(model)
        for texts in batches:
            rows = []
            for text in texts.fillna(""):
                inner, bounds = pieces.encode(text)
                ids = np.concatenate([[pieces.begin], inner, [pieces.end]]).astype("<u4")
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                             hashlib.sha256(pieces.decode(ids).encode("utf-8")).hexdigest(), int(bounds[-1] - bounds[0])))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "n_covered"])

    return digest(text)
