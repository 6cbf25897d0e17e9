"""Exact copies by deterministic block naming.

Each text is cut into blocks of a fixed number of bytes. The distinct blocks are sorted and get
integer names, so two blocks share a name exactly when their bytes are equal. Then adjacent names
are paired and the distinct pairs named in the same way, until one name is left for each text.
A block's SHA-256 digest stands for it when it is brought together with its name; names of texts are
compared as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hr_metrics.llm.text import whole_text
from hr_metrics.plans.workspace import join

BLOCK_BYTES = 4096


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def text_names(docs: DataFrame, work_dir: str, id_col: str = "doc_id", text_col: str = "text",
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of `docs`: row_id, doc_id, n_bytes, text_sha256 and `name`; texts are
    equal exactly when n_bytes and name are equal. Intermediate names go to `work_dir`, a new
    folder that all executors share."""
    data = F.col("data")
    blocks = (
        docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("doc_id"),
                    whole_text(text_col).cast("binary").alias("data"))
        .select("row_id", "doc_id", F.length(data).alias("n_bytes"), F.sha2(data, 256).alias("text_sha256"),
                F.posexplode(F.transform(
                    F.sequence(F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(block_bytes)),
                    lambda start: F.substring(data, start, F.lit(block_bytes)),
                )).alias("pos", "block"))
        .withColumn("digest", F.unhex(F.sha2("block", 256)))
    )
    # Equal blocks meet once per task at most: the distinct step combines before its shuffle.
    block_names = (
        blocks.select("digest", "block").distinct().sortWithinPartitions("block", "digest")
        .select("digest", F.monotonically_increasing_id().alias("name"))
    )
    named = _written(blocks.drop("block").join(block_names, "digest").drop("digest"), join(work_dir, "names-0"))
    first = named.where("pos = 0")
    level = named.where(F.col("n_bytes") > block_bytes).select("row_id", "pos", "name")
    longest = level.agg(F.max("pos")).first()[0] or 0
    step = 0
    while longest:
        step, longest = step + 1, longest // 2
        odd = F.col("pos") % 2 == 1
        pairs = level.groupBy("row_id", F.shiftright("pos", 1).alias("pos")).agg(
            F.max(F.when(~odd, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(odd, F.col("name"))), F.lit(-1)).alias("right"),
        )
        pair_names = (
            pairs.select("left", "right").distinct().orderBy("left", "right")
            .select("left", "right", F.monotonically_increasing_id().alias("name"))
        )
        level = _written(pairs.join(pair_names, ["left", "right"]).select("row_id", "pos", "name"),
                         join(work_dir, f"names-{step}"))
    short = first.where(F.col("n_bytes") <= block_bytes).select("row_id", "doc_id", "n_bytes", "text_sha256", "name")
    if not step:
        return short
    long = first.where(F.col("n_bytes") > block_bytes).drop("name", "pos").join(level.drop("pos"), "row_id")
    return short.unionByName(long)


def exact_copies(docs: DataFrame, work_dir: str, id_col: str = "doc_id", text_col: str = "text",
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of `docs`: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the largest id stays; among rows repeated under that id, one. A
    null text equals the empty text, a null id is the smallest. Other columns are ignored. An
    empty table gives an empty result.
    """
    names = text_names(docs, work_dir, id_col, text_col, block_bytes)
    # Written first, so that both sides of the join are shuffled for it and Spark can split a text
    # with very many copies over tasks.
    groups = _written(names.groupBy("name", "n_bytes").agg(
        F.max(F.struct("doc_id", "row_id")).alias("last"), F.count(F.lit(1)).alias("group_size")
    ), join(work_dir, "groups"))
    return names.join(groups, ["n_bytes", "name"]).select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size",
        (F.col("row_id") == F.col("last.row_id")).alias("kept"), "text_sha256",
    )
