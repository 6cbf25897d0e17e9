"""Near copies by sparse weighted MinHash (thrown darts), banded joining and an exact check.

A text is the multiset of its runs of five words. A run that occurs w times owns w unit regions.
Darts are thrown at all regions in rounds; a dart's place is hashed from its region, so a region
gets the same darts in every text. Each dart belongs to one coordinate of the signature, which
keeps its earliest dart, and only texts with an empty coordinate see another round. Two texts
agree in a coordinate with the probability of their weighted Jaccard similarity.

Texts that agree in a whole band of coordinates meet. In each meeting, everyone is compared with
two members, not with everyone, so a group of copies costs no more than its size; wide bands
bring close relatives together apart from the rest of a large group. Similarity is then
computed exactly, first with the nearest candidate and then between texts that are still in
different classes, and links join texts into classes.

Where a band still holds texts of several classes, two of them may be alike though neither is like
the members that they were compared with. Those texts are joined on their rarest runs of words:
similar texts always share one of these, while texts that only share a common passage don't.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hr_metrics.llm.components import components
from hr_metrics.llm.hashing import STEP, grouped_words, mix, runs
from hr_metrics.llm.text import whole_text
from hr_metrics.plans.workspace import join

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
COORDINATES = 160
BAND_ROWS = (5, 10)
# Regions are counted in this many buckets to tell rare ones from common ones.
COUNT_BITS = 21


def regions(hashes: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit regions of the texts' runs of words, and the text of each, sorted by text. The n-th
    time a run occurs in a text is a region of its own. A text of fewer words is a single run."""
    found, places = runs(hashes, owner, SHINGLE_WORDS)
    of = owner[places]
    words = np.bincount(owner, minlength=texts)
    for size in range(1, SHINGLE_WORDS):
        short = words[owner] == size
        if short.any():
            few, at = runs(hashes[short], owner[short], size)
            found, of = np.append(found, few), np.append(of, owner[short][at])
    order = np.lexsort((found, of))
    found, of = found[order], of[order]
    nth = np.arange(len(found))
    again = np.append(False, (found[1:] == found[:-1]) & (of[1:] == of[:-1]))
    nth -= np.maximum.accumulate(np.where(again, 0, nth)) if len(nth) else 0
    return mix(found + nth.astype(np.uint64) * STEP), of


def throw_darts(region: np.ndarray, of: np.ndarray, texts: int, coordinates: int = COORDINATES) -> np.ndarray:
    """The earliest dart in each coordinate, a row per text; rows without regions stay at the
    largest number. Round r throws 2 ** r darts at each region."""
    empty = np.iinfo(np.uint64).max
    earliest = np.full(texts * coordinates, empty)
    round_ = 0
    while len(region):
        throws = np.arange(1 << round_, 2 << round_, dtype=np.uint64) * STEP
        dart = mix(region[:, None] ^ mix(throws)[None, :]).ravel()
        coordinate = ((dart & np.uint64(0xFFFFFF)) * np.uint64(coordinates) >> np.uint64(24)).astype(np.int64)
        moment = np.uint64(round_) << np.uint64(40) | dart >> np.uint64(24)
        np.minimum.at(earliest, np.repeat(of, 1 << round_) * coordinates + coordinate, moment)
        open_ = (earliest.reshape(texts, coordinates) == empty).any(1)[of]
        region, of, round_ = region[open_], of[open_], round_ + 1
    return earliest.reshape(texts, coordinates)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One key per band and text; equal keys mean equal darts in all of the band's coordinates."""
    keys = []
    for rows in BAND_ROWS:
        bands = signatures.reshape(len(signatures), -1, rows)
        key = np.arange(bands.shape[1], dtype=np.uint64)[None, :] * STEP + np.uint64(rows)
        for row in range(rows):
            key = mix(key * STEP + bands[:, :, row])
        keys.append(key)
    return np.concatenate(keys, 1).view(np.int64)


def bands(text: Column) -> Column:
    """array of band keys of a text column; empty for a text without words."""

    @F.pandas_udf("array<long>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out: list = []
            for _, n, hashes, owner in grouped_words(texts.tolist()):
                region, of = regions(hashes, owner, n)
                filled = np.bincount(of, minlength=n) > 0
                out += [k if full else [] for k, full in zip(band_keys(throw_darts(region, of, n)), filled)]
            yield pd.Series(out, dtype=object)

    return keys(text)


def similarity(left: Column, right: Column) -> Column:
    """Weighted Jaccard similarity of two text columns over their runs of words."""

    @F.pandas_udf("double")
    def jaccard(lefts: pd.Series, rights: pd.Series) -> pd.Series:
        def sets(texts: pd.Series) -> list[np.ndarray]:
            out = []
            for _, n, hashes, owner in grouped_words(texts.tolist()):
                region, of = regions(hashes, owner, n)
                out += np.split(region, np.searchsorted(of, np.arange(1, n)))
            return out

        shared = [(len(a), len(b), len(np.intersect1d(a, b, assume_unique=True))) for a, b in zip(sets(lefts), sets(rights))]
        return pd.Series([both / (a + b - both) if a + b else 0.0 for a, b, both in shared])

    return jaccard(left, right)


def candidate_pairs(keys: DataFrame) -> DataFrame:
    """Pairs a < b of texts to compare and the number of bands that they met in, from doc_id and
    band. In each band everyone meets the smallest id and one more member, another in each band."""
    one_more = F.min(F.col("doc_id").bitwiseXOR(F.col("band"))).bitwiseXOR(F.col("band"))
    hosts = keys.groupBy("band").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), one_more.alias("other")).where("low < high").drop("high")
    host = F.explode(F.array_distinct(F.array("low", "other"))).alias("host")
    return (
        keys.join(hosts, "band").select("doc_id", host).where("doc_id <> host")
        .groupBy(F.least("doc_id", "host").alias("a"), F.greatest("doc_id", "host").alias("b"))
        .agg(F.count(F.lit(1)).alias("meetings"))
    )


def unsettled(keys: DataFrame) -> DataFrame:
    """doc_id and root of the texts in bands of three or more that hold several classes, from
    doc_id, root and band. In smaller bands everyone was compared with everyone."""
    mixed = keys.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high")).where("n > 2 and low < high")
    return keys.join(mixed.select("band"), "band", "left_semi").select("doc_id", "root").distinct()


def region_counts(texts: DataFrame) -> np.ndarray:
    """How many regions of the column `text` fall in each bucket, by their first COUNT_BITS bits."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for _, n, hashes, owner in grouped_words(batch["text"].tolist()):
                region, _ = regions(hashes, owner, n)
                total += np.bincount((region >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
        bucket = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": bucket, "n": total[bucket]})

    found = texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def rarest_regions(texts: DataFrame, counts: np.ndarray, least: float) -> DataFrame:
    """The regions of each text (doc_id, root, text) that it must share with any similar one:
    doc_id, root, size (regions of the text), region, place (from the rarest) and first, true for
    those that it must share with a similar text of its size or more.

    Of the regions in one order for all texts, a text of n can lack (1 - least) * n in a similar
    one, and (1 - least) / (1 + least) * n in one that isn't smaller; the next region is shared.
    """

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, n, hashes, owner in grouped_words(batch["text"].tolist()):
                region, of = regions(hashes, owner, n)
                order = np.lexsort((region, counts[(region >> np.uint64(64 - COUNT_BITS)).astype(np.int64)], of))
                region, size = region[order], np.bincount(of, minlength=n)
                place = np.arange(len(of)) - (np.cumsum(size) - size)[of]
                size = size[of]
                held = place <= (1 - least) * size + 1e-6
                at = start + of[held]
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].to_numpy()[at], "root": batch["root"].to_numpy()[at], "size": size[held],
                    "region": region[held].view(np.int64), "place": place[held],
                    "first": (place <= (1 - least) / (1 + least) * size + 1e-6)[held]})

    kind = {f.name: f.dataType.simpleString() for f in texts.schema}
    return texts.select("doc_id", "root", "text").mapInPandas(
        rarest, f"doc_id {kind['doc_id']}, root {kind['root']}, size long, region long, place long, first boolean")


def pairs_by_rarest(rare: DataFrame, least: float) -> DataFrame:
    """Pairs a < b of texts of different classes that could be similar, from `rarest_regions`. No
    similar pair is missing."""
    # A region's largest class isn't joined with itself, so a large class costs no more than its size.
    classes = rare.groupBy("region", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("region").agg(
        F.max(F.struct("n", "root"))["root"].alias("largest"), F.count(F.lit(1)).alias("classes")).where("classes > 1")
    shared = rare.join(classes.select("region", "largest"), "region")
    # The smaller text of a pair has the shared region among its first ones.
    smaller, larger = F.when(F.col("first"), F.lit("smaller")), F.lit("larger")
    left = shared.where("root <> largest").select(
        "region", F.explode(F.array_compact(F.array(smaller, larger))).alias("role"),
        *[F.col(c).alias(f"{c}_l") for c in ("doc_id", "root", "size", "place")])
    right = shared.select(
        "region", F.explode(F.array_compact(F.array(F.when(F.col("first"), F.lit("larger")), F.lit("smaller")))).alias("role"),
        *[F.col(c).alias(f"{c}_r") for c in ("doc_id", "root", "size", "place")])
    in_role = F.when(F.col("role") == "smaller", F.col("size_l") <= F.col("size_r")).otherwise(F.col("size_l") > F.col("size_r"))
    # If this is the rarest region that they share, no more than what follows it can be shared.
    most = F.least(F.col("size_l") - F.col("place_l"), F.col("size_r") - F.col("place_r"))
    enough = most + 1e-6 >= least / (1 + least) * (F.col("size_l") + F.col("size_r"))
    return (
        left.join(right, ["region", "role"]).where((F.col("root_l") != F.col("root_r")) & in_role & enough)
        .select(F.least("doc_id_l", "doc_id_r").alias("a"), F.greatest("doc_id_l", "doc_id_r").alias("b")).distinct()
    )


def near_copies(docs: DataFrame, work_dir: str, id_col: str = "doc_id", text_col: str = "text",
                least: float = LEAST_SIMILARITY) -> DataFrame:
    """One row per row of `docs` with an id: doc_id (an integer), class_id (the smallest id of its
    class) and kept, true for one row of each class.

    Equal texts are one class; a null text equals the empty text, which has no near copies. Rows
    repeated under one id are one document. Rows without an id are left out, as nothing could
    refer to them. Intermediate tables go to `work_dir`, a new shared folder.
    """
    spark = docs.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(join(work_dir, name))
        return spark.read.parquet(join(work_dir, name))

    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text")).where("doc_id is not null")
    signed = written(texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), bands(F.col("text")).alias("bands")), "bands")
    # Copies of one text are compared once, through the smallest id among them.
    first = signed.groupBy("digest").agg(F.min("doc_id").alias("text_id"))
    members = written(signed.select("doc_id", "digest").join(first, "digest").select("doc_id", "text_id").distinct(), "members")
    texts_once = members.where("doc_id = text_id").select("doc_id")
    keys = signed.join(texts_once, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band"))
    pairs = written(candidate_pairs(keys), "pairs")

    # Most texts join their class through the candidate they share most bands with.
    nearest = pairs.groupBy("b").agg(F.min(F.struct(-F.col("meetings"), "a")).alias("best")).select("b", "best.a")
    roles = (
        nearest.select(F.col("b").alias("doc_id"), F.col("a").alias("nearest"), F.lit(False).alias("leads"))
        .unionByName(nearest.select(F.col("a").alias("doc_id"), F.lit(True).alias("leads")), allowMissingColumns=True)
        .unionByName(pairs.select(F.col("a").alias("doc_id"), F.lit(False).alias("leads")), allowMissingColumns=True)
        .groupBy("doc_id").agg(F.max("nearest").alias("nearest"), F.max("leads").alias("leads"))
    )
    held = written(texts.join(roles, "doc_id").dropDuplicates(["doc_id"]), "texts")
    text_of = {side: held.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab"}
    alike = similarity(F.col("text_a"), F.col("text_b")) >= least
    leaders = held.where("leads").select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    close = (
        held.where("nearest is not null").select(F.col("doc_id").alias("b"), F.col("nearest").alias("a"), F.col("text").alias("text_b"))
        .join(leaders, "a").where(alike).select("a", "b")
    )
    close = written(close, "close")
    roots = components(close, join(work_dir, "close_classes"))

    # The other candidates matter only where they could still join two classes.
    root_of = {side: roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}")) for side in "ab"}
    apart = written(
        pairs.join(nearest, ["a", "b"], "left_anti").join(root_of["a"], "a", "left").join(root_of["b"], "b", "left")
        .where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b"), "apart")
    further = written(apart.join(text_of["a"], "a").join(text_of["b"], "b").where(alike).select("a", "b"), "further")
    if not further.isEmpty():
        close = close.unionByName(further)
        roots = components(close, join(work_dir, "classes"))

    # Members of a band that are still in different classes may not have been compared.
    root = F.coalesce("root", "doc_id").alias("root")
    rooted = signed.join(texts_once, "doc_id", "left_semi").join(roots, F.col("doc_id") == F.col("node"), "left")
    left_over = written(
        held.join(unsettled(rooted.select("doc_id", root, F.explode("bands").alias("band"))), "doc_id")
        .select("doc_id", "root", "text"), "unsettled")
    if not left_over.isEmpty():
        rare = written(rarest_regions(left_over, region_counts(left_over), least), "rarest")
        missed = written(pairs_by_rarest(rare, least).join(pairs, ["a", "b"], "left_anti"), "missed")
        late = written(missed.join(text_of["a"], "a").join(text_of["b"], "b").where(alike).select("a", "b"), "late")
        if not late.isEmpty():
            roots = components(close.unionByName(late), join(work_dir, "all_classes"))
    class_id = F.coalesce("root", "text_id")
    return members.join(roots, F.col("text_id") == F.col("node"), "left").select(
        "doc_id", class_id.alias("class_id"), (F.col("doc_id") == class_id).alias("kept"))
