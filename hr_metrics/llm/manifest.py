"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it is
part of it.

Every row is a leaf. The leaves of a group form a tree in which each pair of neighbouring nodes has
the digest of their two digests as its parent; a node without a neighbour gets a parent of its own.
The groups' roots are the leaves of the tree above, whose root stands for the whole dataset.

A level is a pair of windows: the rows that begin a node find the neighbouring one a fixed number of
rows later or earlier, depending on which of the two places they have, and those that begin a parent
hash it. Some levels at a time are done in blocks of consecutive leaves, each a whole subtree, so no
task sees a whole group; then the blocks' roots are the leaves of the next blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hr_metrics.llm.ranking import numbered
from hr_metrics.plans.workspace import join

BLOCK_LEVELS = 8


def written_out(value: Column) -> Column:
    """A value with its length in bytes before it, so that no two rows read the same; null is '-'."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    """The digest of a row with these values."""
    return F.sha2(F.concat(*map(written_out, values)), 256)


def add_levels(nodes: DataFrame, levels: int) -> DataFrame:
    """`nodes` (tree, position, total, node) after some levels: `steps` holds what stands before and
    after each row's node on its way up, and rows that begin a block have its root as `node`."""
    position = F.col("position")
    nodes = nodes.withColumn("block", F.shiftright(position, levels))
    in_block = Window.partitionBy("tree", "block").orderBy("position")
    steps = []
    for level in range(levels):
        run = 1 << level
        begins, second, several = position % run == 0, F.shiftright(position, level) % 2 == 1, F.col("total") > run
        nodes = nodes.withColumns({
            "before": F.when(second, F.lag("node", run).over(in_block)), "after": F.when(~second, F.lead("node", run).over(in_block))})
        before, after = (F.coalesce(c, F.lit("")) for c in ("before", "after"))
        steps.append(f"step_{level}")
        nodes = nodes.withColumns({
            steps[-1]: F.when(begins & several, F.struct(before.alias("before"), after.alias("after"))),
            "node": F.when(position % (2 * run) == 0, F.when(several, F.sha2(F.concat("node", after), 256)).otherwise(F.col("node")))})
    # A row's node at any level is the last one that began up to here.
    so_far = in_block.rowsBetween(Window.unboundedPreceding, 0)
    taken = F.array_compact(F.array(*[F.last(s, ignorenulls=True).over(so_far) for s in steps]))
    return nodes.withColumn("steps", taken).drop("before", "after", *steps)


def climb(nodes: DataFrame, work_dir: str, levels: int = BLOCK_LEVELS) -> DataFrame:
    """`nodes` (tree, position from 0, total, node and any other columns) with `steps`, the way from
    each node to its tree's root, and that `root`. Trees may have any size."""
    highest = nodes.agg(F.max("total")).first()[0] or 0
    if highest <= 1:
        none = F.array().cast("array<struct<before:string,after:string>>")
        return nodes.withColumns({"steps": none, "root": F.col("node")})
    path = join(work_dir, f"nodes-{highest}")
    add_levels(nodes.withColumn("leaf", F.col("node")), levels).write.parquet(path)
    lower = nodes.sparkSession.read.parquet(path)
    block_roots = lower.where(F.col("position") % (1 << levels) == 0).select(
        "tree", F.col("block").alias("position"), F.shiftright(F.col("total") + (1 << levels) - 1, levels).alias("total"), "node")
    upper = climb(block_roots, work_dir, levels).select(
        "tree", F.col("position").alias("block"), F.col("steps").alias("further"), "root")
    return lower.join(upper, ["tree", "block"]).select(
        *[F.col("leaf" if c == "node" else c).alias(c) for c in nodes.columns], F.concat("steps", "further").alias("steps"), "root")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest of all neighbours in a proof, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def manifest(docs: DataFrame, columns: list[str], work_dir: str, id_col: str = "doc_id", group_col: str = "lang",
             keep: list[str] | None = None) -> DataFrame:
    """One row per row of `docs`: doc_id, leaf, subroot, root, proof and `kept`, a struct of the
    columns `keep`.

    A leaf is the digest of the row's `columns`, in that order. Within a group the leaves ascend by
    id, and the groups by `group_col`; null comes first in both. Rows repeated under one id are
    leaves of their own, in the order of their digests. An empty table gives an empty result. The
    proof is an array of struct(before, after): the digests on either side at each level, empty
    where there is none. Digests go to `work_dir`, a new shared folder.
    """
    kept = F.struct(*[F.col(c) for c in keep or []]) if keep else F.lit(None).cast("string")
    leaves = docs.select(
        F.col(group_col).alias("group"), F.col(id_col).alias("doc_id"), leaf_digest(*map(F.col, columns)).alias("node"), kept.alias("kept"))
    placed = numbered(leaves, ["doc_id", "node"], join(work_dir, "leaves"), within="group").withColumn("tree", written_out(F.col("group")))
    rows = climb(placed, join(work_dir, "groups"))
    groups = rows.where("position = 0").select("group", F.col("tree").alias("name"), F.col("root").alias("node"))
    top = climb(numbered(groups, ["group"], join(work_dir, "roots")).withColumn("tree", F.lit("")), join(work_dir, "top"))
    above = top.select(F.col("name").alias("tree"), F.col("steps").alias("above"), F.col("root").alias("top"))
    return rows.join(above, "tree").select(
        "doc_id", F.col("node").alias("leaf"), F.col("root").alias("subroot"), F.col("top").alias("root"),
        F.concat("steps", "above").alias("proof"), "kept")
