"""Document quality: fixed rules, likeness to trusted text and words that mark toxic text.

Words and pairs of neighbouring words are hashed into a fixed number of buckets. Two multinomials
over the buckets are counted: one over the trusted documents, one over the whole corpus. A
document's score is the mean log ratio of the two over its features, so it doesn't depend on the
length, and every document is held against the same threshold.

A mean over a long text hides a toxic sentence in it. So words that are far more common in texts
labelled toxic than in the other labelled ones are looked for too, and a single one is enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hr_metrics.llm.text import SPACES, whole_text, words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
BUCKETS = 10_000
# Trusted documents that the target is counted on, at most, and labelled ones of each kind that
# toxic words are learned from; chosen by the hash of their id.
MOST_TRUSTED = 50_000
MOST_LABELLED = 5_000
# Log ratios are added up as integers of this unit, so that the order of adding changes nothing.
RATIO_UNIT = 1e-6
PRIOR_FEATURES = 200_000.0
# Held-out documents labelled clean score above this, and nearly all labelled poor below it.
LEAST_SCORE = -0.08


# A word marks toxic texts if its share of their words is this many times its share of the others',
# and if the log-likelihood ratio of the two shares rules out chance, also among millions of words.
TOXIC_TIMES = 10.0
TOXIC_EVIDENCE = 40.0


def _let(value: Column, use) -> Column:
    """use(value), with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def word_runs(tokens: Column) -> Column:
    """A hash for each run of REPEAT_WINDOW consecutive words, by the place of its first word."""
    last = F.size(tokens) - REPEAT_WINDOW
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(REPEAT_WINDOW)]),
    )).otherwise(F.array().cast("array<bigint>"))


def covered_by_repeats(runs: Column) -> Column:
    """Number of words inside the runs that occur twice or more in the text."""

    def starts(ordered: Column) -> Column:
        twice = F.transform(ordered, lambda x, k: F.when(
            (x["run"] == F.get(ordered, k + 1)["run"]) | (x["run"] == F.get(ordered, k - 1)["run"]), x["start"]))
        return F.sort_array(F.filter(twice, lambda i: i.isNotNull()))

    def length(found: Column) -> Column:
        width = F.lit(REPEAT_WINDOW)
        fresh = F.transform(found, lambda i, k: F.least(width, F.coalesce(F.get(found, k + 1) - i, width)))
        return F.aggregate(fresh, F.lit(0), lambda a, x: a + x)

    ordered = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("run"), i.alias("start"))))
    covered = _let(_let(ordered, starts), length)
    return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(covered)


def rule_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What the fixed rules look at, per row: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words and base_failed. A null text has no words."""
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACES, "") != "")
    return (
        docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
        .select("doc_id", F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
                (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                lines.alias("lines"), words(text).alias("words"))
        .select("doc_id", "word_chars", "n_symbols", F.size("words").cast("long").alias("n_words"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                word_runs(F.col("words")).alias("runs"))
        # As a generated row, so that a caller's filter on a count doesn't move into the steps
        # above and split the text anew for every word.
        .select("doc_id", F.inline(F.array(F.struct(
            "n_words", "word_chars", "n_symbols", "n_dup_lines",
            covered_by_repeats(F.col("runs")).cast("long").alias("n_repeat_words")))))
        .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                    | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    )


def features(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per word and per pair of neighbouring words of the column `text`: the columns
    `keep` and the feature's bucket. Pairs have buckets of their own."""
    pairs = F.arrays_zip(F.col("w").alias("a"), F.slice("w", F.lit(2), F.greatest(F.size("w"), F.lit(1))).alias("b"))
    single = F.pmod(F.xxhash64("a"), F.lit(BUCKETS))
    double = F.when(F.col("b").isNotNull(), F.pmod(F.xxhash64("a", "b"), F.lit(BUCKETS)) + BUCKETS)
    return (
        docs.select(*keep, words(whole_text("text")).alias("w"))
        .select(*keep, F.inline(pairs).alias("a", "b"))
        .select(*keep, F.explode(F.array(single, double)).alias("bucket"))
        .where("bucket is not null")
    )


def chosen_ids(ids: DataFrame, most: int) -> DataFrame:
    """At most so many of the distinct ids in the column `doc_id`, as `chosen_id`. They are small enough
    for every task to hold, so no text is moved to find the documents."""
    distinct = ids.select(F.col("doc_id").alias("chosen_id")).where("chosen_id is not null").distinct()
    return distinct.orderBy(F.xxhash64("chosen_id"), "chosen_id").limit(most)


def bucket_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Log ratio of trusted to whole corpus per bucket, in RATIO_UNIT: at most 2 * BUCKETS rows of
    bucket and ratio; all ratios are 0 without trusted documents. `trusted` holds doc_id.

    The trusted counts start from PRIOR_FEATURES features spread as in the corpus, so a bucket that
    few trusted documents could have shown says little. With few trusted documents all ratios
    are near 0 and nearly everything passes, as their counts are then too uncertain to reject by.
    """
    chosen = F.broadcast(chosen_ids(trusted, MOST_TRUSTED))
    marked = docs.join(chosen, F.col("doc_id") == F.col("chosen_id"), "left").select(
        "text", F.col("chosen_id").isNotNull().cast("long").alias("target"))
    counts = features(marked, "target").groupBy("bucket").agg(
        F.count(F.lit(1)).alias("raw"), F.sum("target").alias("target"))
    # A group over all buckets, of which there are 2 * BUCKETS at most.
    total = counts.agg(F.sum("raw").alias("all_raw"), F.sum("target").alias("all_target"))
    corpus = F.col("raw") / F.col("all_raw")
    ratio = F.log((F.col("target") + PRIOR_FEATURES * corpus) / (F.col("all_target") + PRIOR_FEATURES) / corpus)
    return counts.join(F.broadcast(total)).select("bucket", F.round(ratio / RATIO_UNIT).cast("long").alias("ratio"))


def plain_words(text: Column) -> Column:
    """The words of a text in small letters, without punctuation."""
    return F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+")


def toxic_words(docs: DataFrame, toxicity: DataFrame) -> DataFrame:
    """The column `word`: words that mark toxic texts. `toxicity` holds doc_id and toxic (0 or 1);
    an id with both labels is toxic."""
    labels = toxicity.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    of_kind = [chosen_ids(labels.where(F.col("toxic") == kind), MOST_LABELLED).withColumn("toxic", F.lit(float(kind))) for kind in (0, 1)]
    known = F.broadcast(of_kind[0].unionByName(of_kind[1]))
    labelled = docs.join(known, F.col("doc_id") == F.col("chosen_id")).select("text", "toxic")
    # A word between the same two others counts once, so a passage with many copies is one piece of
    # evidence against its words, not many.
    placed = F.transform("w", lambda word, i: F.struct(
        word.alias("word"), F.xxhash64(F.get("w", i - 1), F.get("w", i + 1)).alias("place")))
    places = (
        labelled.select("toxic", F.filter(plain_words(F.col("text")), lambda word: word != "").alias("w")).select("toxic", F.inline(placed))
        .groupBy("word", "place").agg(F.max("toxic").alias("bad"), F.max(1 - F.col("toxic")).alias("good"))
    )
    every = places.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    total = every.agg(F.sum("bad").alias("all_bad"), F.sum("good").alias("all_good"))
    counts = every.where("bad > 1")
    bad, good, all_bad, all_good = map(F.col, ("bad", "good", "all_bad", "all_good"))
    share = (bad + good) / (all_bad + all_good)

    def surprise(seen: Column, of: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / of)).otherwise(0.0)

    evidence = 2 * (surprise(bad, all_bad * share) + surprise(good, all_good * share)
                    + surprise(all_bad - bad, all_bad * (1 - share)) + surprise(all_good - good, all_good * (1 - share)))
    return counts.join(F.broadcast(total)).where(
        (bad * all_good > TOXIC_TIMES * good * all_bad) & (evidence > TOXIC_EVIDENCE)).select("word")


def judge_documents(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    least_score: float = LEAST_SCORE, toxicity: DataFrame | None = None) -> DataFrame:
    """One row per row of `docs`: the columns of `rule_counts`, the score and `kept`.

    A document that fails the rules goes, and so does one whose score is below `least_score` or,
    with `toxicity` (doc_id and toxic, 0 or 1), one that holds a word that marks toxic texts.
    Rows repeated under one id share one score over all their texts. Without trusted documents
    every score is 0. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ratios = bucket_ratios(texts, trusted)
    scores = (
        features(texts, "doc_id").join(F.broadcast(ratios), "bucket").groupBy(F.col("doc_id").alias("scored"))
        .agg((F.sum("ratio") * RATIO_UNIT / F.count(F.lit(1))).alias("score"))
    )
    score = F.coalesce("score", F.lit(0.0))
    judged = (
        rule_counts(texts).join(scores, F.col("doc_id").eqNullSafe(F.col("scored")), "left").drop("scored")
        .withColumn("score", score).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score))
    )
    if toxicity is None:
        return judged
    # One row, so that every text is held against all of the words at once.
    marks = toxic_words(texts, toxicity).agg(F.collect_list("word").alias("marks"))
    toxic = texts.join(F.broadcast(marks)).where(F.arrays_overlap(plain_words(F.col("text")), "marks")).select(
        F.col("doc_id").alias("toxic_id")).distinct()
    return judged.join(toxic, F.col("doc_id").eqNullSafe(F.col("toxic_id")), "left").withColumn(
        "kept", F.col("kept") & F.col("toxic_id").isNull()).drop("toxic_id")
