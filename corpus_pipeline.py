"""A training corpus from raw documents: filtered, without copies and personal data, packed.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written and read again
as the next stage's documents. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hr_metrics.llm import byte_bpe, exact_copies, jobs, near_copies, packing, quality, surrogates
from hr_metrics.plans.workspace import join, new_run_dir


def _rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents, each as one column `document` beside a row_id of its own: the number of its file
    and its place in it, so every read gives the same. Verdicts refer to it, so documents whose doc_id
    is missing or repeated are judged by their own text. `docs` must be read from Parquet files."""
    path = F.col("_metadata.file_path")
    names = sorted(r[0] for r in docs.select(path.alias("path")).distinct().collect())  # a row per file
    files = F.broadcast(spark.createDataFrame(list(enumerate(names)), "file long, path string"))
    placed = docs.select(path.alias("path"), F.col("_metadata.row_index").alias("place"), F.struct(*docs.columns).alias("document"))
    return placed.join(files, "path").select((F.shiftleft("file", 40) + F.col("place")).alias("row_id"), "document")


def _texts(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("row_id").alias("doc_id"), "document.text")


def _kept(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents whose verdict is `kept`, with their own columns."""
    kept = verdicts.where("kept").select(F.col("doc_id").alias("row_id"))
    return rows.join(kept, "row_id", "left_semi").select("document.*")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = _rows(spark, docs)
    labels = rows.select("row_id", "document.doc_id").join(jobs.table(spark, tables_dir, "labels"), "doc_id").drop("doc_id")
    labels = labels.withColumnRenamed("row_id", "doc_id")
    return _kept(rows, quality.judge_documents(_texts(rows), jobs.trusted_documents(labels), toxicity=labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    rows = _rows(spark, docs)
    return _kept(rows, exact_copies.exact_copies(_texts(rows), new_run_dir(spark, "exact_copies")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    rows = _rows(spark, docs)
    return _kept(rows, near_copies.near_copies(_texts(rows), new_run_dir(spark, "near_copies")))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The same documents with surrogates for personal data."""
    return surrogates.replace_personal_data(docs, jobs.SAMPLE_KEY).withColumn("n_chars", F.length("text").cast("long"))


def pack_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    return packing.pack(docs, byte_bpe.default_vocabulary(), new_run_dir(spark, "packing"))


STAGES = [
    ("quality rules", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", hide_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents; each result lies in a folder of this run."""
    work_dir = new_run_dir(spark, "corpus_pipeline")
    docs = jobs.table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = join(work_dir, f"stage-{i}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
