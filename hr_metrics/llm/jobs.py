"""Corpus jobs over a folder of tables: each reads whole tables and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hr_metrics.llm import byte_bpe, class_model, exact_copies, near_copies, packing, pieces, quality, repeated_passages, surrogates, target_sampling, url_reputation
from hr_metrics.llm.text import whole_text
from hr_metrics.plans.workspace import join, new_run_dir

MOST_TOKENS = 512
# Surrogates are only as secret as their key; a caller with real data passes one of its own.
SAMPLE_KEY = "sample key"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join(tables_dir, f"{name}.parquet"))


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than MOST_TOKENS tokens."""
    stats = byte_bpe.token_stats(whole_text("text"), byte_bpe.default_vocabulary())
    return table(spark, tables_dir, "documents").select("doc_id", stats.alias("s")).select(
        "doc_id", "s.n_bytes", "s.n_tokens", (F.col("s.n_tokens") > MOST_TOKENS).alias("over_limit"))


def run_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_copies.exact_copies(table(spark, tables_dir, "documents"), new_run_dir(spark, "exact_copies"))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of the documents labelled good and not toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts, likeness to trusted text and verdict of every document."""
    labels = table(spark, tables_dir, "labels")
    return quality.judge_documents(table(spark, tables_dir, "documents"), trusted_documents(labels), toxicity=labels)


def run_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page. A page's url ends in the number of the document it shows; the
    document's label is the page's outcome: bad when of poor quality or toxic."""
    pages = table(spark, tables_dir, "pages")
    number = F.regexp_extract(url_reputation.path_of(F.col("url")), r"/(\d{1,18})(?:[/.]|$)", 1)
    shown = pages.select(
        url_reputation.host_of(F.col("url")).alias("host"), F.when(number != "", number).cast("long").alias("doc_id"))
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    outcomes = shown.join(table(spark, tables_dir, "labels"), "doc_id").select("host", bad.alias("bad"))
    return url_reputation.judge_pages(pages, outcomes)


def run_piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's pieces and of the text decoded from them."""
    digest = pieces.piece_digest(whole_text("text"), pieces.default_model())
    return table(spark, tables_dir, "documents").select("doc_id", digest.alias("d")).select("doc_id", "d.*")


def run_surrogates(spark: SparkSession, tables_dir: str, key: str = SAMPLE_KEY) -> DataFrame:
    """Every document's text with surrogates for personal data, and how many it holds."""
    replaced = surrogates.with_surrogates(F.col("text"), key)
    return table(spark, tables_dir, "documents").select("doc_id", replaced.alias("r")).select(
        "doc_id", "r.text", F.size("r.entities").alias("n_entities"))


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of at most 2048 tokens."""
    return packing.pack(table(spark, tables_dir, "documents"), byte_bpe.default_vocabulary(), new_run_dir(spark, "packing"))


def run_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near copies of every document, and which document of each class stays."""
    return near_copies.near_copies(table(spark, tables_dir, "documents"), new_run_dir(spark, "near_copies"))


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one has."""
    kept = repeated_passages.remove_repeated_passages(
        table(spark, tables_dir, "documents"), new_run_dir(spark, "repeated_passages"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def run_class_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a class model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = class_model.class_model_scores(
        table(spark, tables_dir, "documents"), ~held_out, new_run_dir(spark, "class_model"))
    return scores.select("doc_id", (~F.col("trained_on")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def run_target_sampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the longer documents, drawn for their likeness to the benchmark's texts."""
    return target_sampling.resample(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), new_run_dir(spark, "target_sampling"))
