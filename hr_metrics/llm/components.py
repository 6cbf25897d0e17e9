"""Connected components of a graph that no single task or driver could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hr_metrics.plans.workspace import join


def components(links: DataFrame, work_dir: str) -> DataFrame:
    """node and root, the smallest node of its component, for every node of `links` (a, b).

    Each round takes the smallest root among a node and its neighbours and then that root's own
    root, so the rounds grow with the logarithm of a component's width. Rounds are written to
    `work_dir`, a new shared folder.
    """
    spark = links.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(join(work_dir, name))
        return spark.read.parquet(join(work_dir, name))

    both = written(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    roots = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).withColumnRenamed("a", "node"), "roots-0")
    step, moved = 0, not roots.isEmpty()
    while moved:
        step += 1
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("via"))
        of_root = roots.select(F.col("node").alias("via"), F.col("root").alias("next"))
        jumped = lower.join(of_root, "via").select("node", F.least("via", "next").alias("root"), "old")
        steps = written(jumped, f"roots-{step}")
        moved = not steps.where("root <> old").isEmpty()
        roots = steps.drop("old")
    return roots
