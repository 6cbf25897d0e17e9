"""Packing documents into fixed windows of tokens with little padding.

Each document is encoded once and cut at every full window, so only its tail has to find company.
The tails are counted by length. Combinations of a few lengths that fill a window exactly are
enumerated, and non-negative least squares finds how often to repeat each of them so that together
they use up the counts. The repeats are rounded down, and the lengths left over are packed
greedily. All of that works on the counts, whose size depends on the window alone; Spark then
gives every piece its place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hr_metrics.llm import byte_bpe
from hr_metrics.llm.text import whole_text
from hr_metrics.plans.workspace import join

WINDOW = 2048
END_ID = 1
COMMON_LENGTHS = 64
SOLVER_STEPS = 300
# Pieces of one length are numbered in groups of about this many.
NUMBERED_TOGETHER = 20_000


def token_pieces(text: Column, vocabulary: str, window: int = WINDOW, end_id: int = END_ID) -> Column:
    """array of struct(start, length, ids_crc32, doc_tokens): a text's ids and its end id, cut
    at every full window. Null counts as the empty text."""

    @F.pandas_udf("array<struct<start:long,length:long,ids_crc32:long,doc_tokens:long>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = byte_bpe.load(vocabulary)
        end = end_id.to_bytes(4, "little")
        for texts in batches:
            rows = []
            for ids in bpe.encode_batch(texts.fillna("").tolist()):
                ids += end
                rows.append([
                    {"start": a // 4, "length": min(window, (len(ids) - a) // 4),
                     "ids_crc32": zlib.crc32(ids[a:a + 4 * window]), "doc_tokens": len(ids) // 4}
                    for a in range(0, len(ids), 4 * window)])
            yield pd.Series(rows)

    return cut(text)


def window_fillings(counts: np.ndarray) -> np.ndarray:
    """Pairs and triples of lengths (0: none) that fill a window exactly, from the counts per
    length: every pair, and the triples that two of the most frequent lengths start."""
    window = len(counts) - 1
    low = np.arange(1, window // 2 + 1)
    pairs = np.stack([np.zeros_like(low), low, window - low], 1)
    common = np.sort(np.argsort(-counts[:-1], kind="stable")[:COMMON_LENGTHS])
    a, b = (x.ravel() for x in np.meshgrid(common, common))
    triples = np.stack([a, b, window - a - b], 1)
    triples = triples[(a > 0) & (a <= b) & (a + b < window)]
    fillings = np.unique(np.sort(np.concatenate([pairs, triples]), 1), axis=0)
    return fillings[((counts[fillings] > 0) | (fillings == 0)).all(1)]


def solve_repeats(fillings: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative least squares: how often to repeat each filling so that the lengths used come
    closest to the counts, by multiplicative updates, which keep the repeats positive."""
    target = counts.astype(float)
    target[0] = 0
    repeats = np.ones(len(fillings))
    wanted = target[fillings].sum(1)
    for _ in range(SOLVER_STEPS):
        used = np.bincount(fillings.ravel(), np.repeat(repeats, 3), len(counts))
        used[0] = 0
        repeats *= wanted / np.maximum(used[fillings].sum(1), 1e-12)
    return repeats


def plan_windows(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """(pieces per length, repeats) of every kind of window; together they use each count exactly.
    counts[n] is the number of pieces of length n, up to the window's."""
    window, left = len(counts) - 1, counts.astype(np.int64).copy()
    plan = [({window: 1}, int(left[window]))] if left[window] else []
    left[window] = 0
    fillings = window_fillings(left)
    if len(fillings):
        repeats = np.floor(solve_repeats(fillings, left)).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable"):
            lengths, each = np.unique(fillings[i][fillings[i] > 0], return_counts=True)
            times = int(min(repeats[i], (left[lengths] // each).min()))
            if times > 0:
                left[lengths] -= each * times
                plan.append((dict(zip(lengths.tolist(), each.tolist())), times))
    while left.any():
        here, space = {}, window
        for length in np.flatnonzero(left)[::-1].tolist():
            if fit := min(int(left[length]), space // length):
                here[length] = fit
                space -= fit * length
        times = min(int(left[n]) // k for n, k in here.items())
        for n, k in here.items():
            left[n] -= k * times
        plan.append((here, times))
    return plan


def places(plan: list[tuple[dict[int, int], int]]) -> pd.DataFrame:
    """Where the pieces of each length go: those numbered from first_rank on, `stop_rank` not
    included, go `each` to a sequence from first_sequence on, side by side from first_offset."""
    rows, used, sequence = [], {}, 0
    for lengths, times in plan:
        offset = 0
        for length, each in lengths.items():
            first = used.get(length, 0)
            used[length] = first + each * times
            rows.append((length, first, used[length], each, sequence, offset))
            offset += length * each
        sequence += times
    names = ["place_length", "first_rank", "stop_rank", "each", "first_sequence", "first_offset"]
    return pd.DataFrame(rows, columns=names, dtype="int64")


def pack(docs: DataFrame, vocabulary: str, work_dir: str, id_col: str = "doc_id", text_col: str = "text",
         window: int = WINDOW) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.

    Each sequence holds at most `window` tokens, without gaps. Every row of `docs` is packed, also
    one that repeats an id. An empty or null text is packed as its end id alone; an empty table
    gives an empty result. The pieces are written to `work_dir`, a new shared folder.
    """
    spark = docs.sparkSession
    path = join(work_dir, "pieces")
    docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row_id"),
                F.inline(token_pieces(whole_text(text_col), vocabulary, window))).write.parquet(path)
    pieces = spark.read.parquet(path)
    counts = np.zeros(window + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # a row per length at most
        counts[length] = n
    if not counts.any():
        return pieces.drop("row_id").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    # Number the pieces of each length: within groups, then from group to group.
    groups = int(counts.sum()) // NUMBERED_TOGETHER + 1
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("row_id", "start"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("row_id", "start"))
    ranked = grouped.withColumn("within", within).join(starts, ["length", "part"]).withColumn(
        "rank", F.col("earlier") + F.col("within") - 1)
    # The table of places is bounded by the window, not by the documents.
    place = F.broadcast(spark.createDataFrame(places(plan_windows(counts))))
    nth, each = F.col("rank") - F.col("first_rank"), F.col("each")
    return ranked.join(
        place, (F.col("length") == F.col("place_length")) & F.col("rank").between(F.col("first_rank"), F.col("stop_rank") - 1)
    ).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("first_sequence") + F.floor(nth / each)).cast("long").alias("sequence_id"),
        (F.col("first_offset") + nth % each * F.col("length")).cast("long").alias("offset"),
    )
