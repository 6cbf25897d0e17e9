"""A class-based bigram language model.

Words are clustered into classes by exchange: a word moves to the class with which the classes
predict each other best. A text's probability is the product of class transitions and of each
word's share of its class.

The most frequent words are exchanged one at a time, which gives the classes their shape. All
others then move together, in rounds: Spark counts the classes that stand beside each word, and the
word goes where these are likeliest. Frequent words, of a bounded number, are held by every task;
the classes and counts of all others, whose number grows with the corpus, stay in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hr_metrics.llm.text import whole_text, words
from hr_metrics.plans.workspace import join

CLASSES = 40
SIDES = CLASSES + 1
OWN_TYPES = 700
SWEEPS = 8
ROUNDS = 3
# Words that every task holds. They are written as 16-bit numbers: 0 ends a text, RARE is any other word.
HELD_WORDS = 65_000
RARE = 65_535
UNSEEN = 255  # stands for the class of a word that training hasn't seen
# Transitions start from this many, spread like the classes.
PRIOR_TRANSITIONS = 5.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class WordNumbers(dict):
    """The number of each held word (bytes, A-Z in lower case), and RARE for all others."""

    def __missing__(self, word: bytes) -> int:
        return RARE


def most_frequent(counts: DataFrame, most: int) -> list[tuple[str, int]]:
    """Words and their counts `n`, the most frequent first: as many as have a higher count than the
    rest and are `most` at most. Only these reach the driver."""
    step = F.floor(F.log2("n") * 16)
    least, total = None, 0
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        total += row["count"]
        if total > most:
            break
        least = row["step"]
    if least is None:
        return []
    return sorted(((r["word"], r["n"]) for r in counts.where(step >= least).collect()), key=lambda r: (-r[1], r[0]))


def numbered_words(text: Column, held: list[str]) -> Column:
    """struct(ids, rare): the numbers of a text's words and of its end as little-endian 16-bit
    integers, and the words that are RARE, in order."""
    numbers = {w.encode("utf-8"): i for i, w in enumerate(held, 1)}

    @F.pandas_udf("ids binary, rare array<string>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        number = WordNumbers(numbers).__getitem__
        for texts in batches:
            rows = []
            for text_ in texts:
                found = text_.encode("utf-8").lower().split()
                ids = np.array([*map(number, found), 0], "<u2")
                rows.append((ids.tobytes(), [found[i].decode("utf-8") for i in np.flatnonzero(ids == RARE)]))
            yield pd.DataFrame(rows, columns=["ids", "rare"])

    return encode(text)


def stream(sequences: pd.Series, dtype: str) -> np.ndarray:
    """The numbers of many texts in one array that starts with an end. Each text ends with one, so
    each number's neighbours in the array are those in its text."""
    return np.frombuffer(bytes(np.dtype(dtype).itemsize) + b"".join(sequences), dtype)


def pair_counts(sequences: DataFrame, dtype: str, of: np.ndarray, size: int) -> np.ndarray:
    """How often a number of one group follows one of another, over the only column of `sequences`;
    `of` gives each number's group, below `size`. At most the square of that comes to the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            groups = of[stream(batch.iloc[:, 0], dtype)]
            total += np.bincount(groups[:-1] * size + groups[1:], minlength=size * size)
        pair = np.flatnonzero(total)
        yield pd.DataFrame({"pair": pair, "n": total[pair]})

    found = sequences.mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size * size)
    counts[found["pair"].to_numpy()] = found["n"].to_numpy()
    return counts.reshape(size, size)


def exchange_classes(counts: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """A class for each type: class 0 is the end's alone, the others are found by moving one type
    at a time to where the likelihood of the class bigrams grows most."""
    size = len(counts)
    order = np.argsort(-counts.sum(1), kind="stable")
    order = order[order != 0]
    of = np.zeros(size, np.int64)
    of[order] = 1 + np.arange(size - 1) % (classes - 1)

    def gain(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    member = np.eye(classes)[of]
    table = member.T @ counts @ member
    for _ in range(sweeps):
        moved = 0
        for t in order:
            to, back = counts[t] @ member, counts[:, t] @ member
            own, old = counts[t, t], of[t]
            to[old] -= own
            back[old] -= own
            table[old] -= to
            table[:, old] -= back
            table[old, old] -= own
            both = np.diag(table)
            rows, columns = table.sum(1), table.sum(0)
            right = gain(table + to) - gain(table)
            left = gain(table.T + back) - gain(table.T)
            better = (
                right.sum(1) - np.diag(right) + left.sum(1) - np.diag(left) + gain(both + to + back + own) - gain(both)
                - gain(rows + to.sum() + own) + gain(rows) - gain(columns + back.sum() + own) + gain(columns))
            better[0] = -np.inf
            new = int(np.argmax(better))
            table[new] += to
            table[:, new] += back
            table[new, new] += own
            if new != old:
                of[t], moved = new, moved + 1
                member[t] = 0
                member[t, new] = 1
        if not moved:
            break
    return of


def held_neighbours(rows: DataFrame, of: np.ndarray) -> DataFrame:
    """word (a number), beside and n: how often each class stands before or after each held word
    that the exchange of types hasn't placed. `beside` is before * SIDES + after; CLASSES stands for
    a side that is counted in another row."""
    slots = 2 * CLASSES

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(RARE * slots, np.int32)
        for batch in batches:
            ids = stream(batch["ids"], "<u2").astype(np.int64)
            places = np.flatnonzero((ids > OWN_TYPES) & (ids < RARE))
            for beside, first in ((-1, 0), (1, CLASSES)):
                at, n = np.unique(ids[places] * slots + first + of[ids[places + beside]], return_counts=True)
                total[at] += n.astype(np.int32)
        at = np.flatnonzero(total)
        slot = at % slots
        beside = np.where(slot < CLASSES, slot * SIDES + CLASSES, CLASSES * SIDES + slot - CLASSES)
        yield pd.DataFrame({"word": at // slots, "beside": beside, "n": total[at]})

    return rows.select("ids").mapInPandas(count, "word long, beside int, n long")


def rare_neighbours(rows: DataFrame, of: np.ndarray) -> DataFrame:
    """The same for each RARE word (a string), with a row for every place."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = stream(batch["ids"], "<u2")
            places = np.flatnonzero(ids == RARE)
            found = np.concatenate([np.array(r, object) for r in batch["rare"]])
            yield pd.DataFrame({"word": found, "beside": of[ids[places - 1]] * SIDES + of[ids[places + 1]], "n": 1})

    return rows.where(F.size("rare") > 0).select("ids", "rare").mapInPandas(find, "word string, beside int, n long")


def likeliest_classes(neighbours: DataFrame, pairs: np.ndarray) -> DataFrame:
    """word, n and class: each word's count, and the class in which its neighbours are likeliest
    by the class bigrams `pairs`."""
    # How much more often than by chance one class follows another; a word's move hardly changes it.
    ties = np.log((pairs + 1) / np.outer(pairs.sum(1) + CLASSES, pairs.sum(0) + CLASSES))
    nothing = np.zeros((1, CLASSES))
    gains = np.concatenate([ties, nothing, ties.T, nothing])[:, 1:]
    word_type = neighbours.schema["word"].dataType.simpleString()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            found = np.concatenate(batch["found"].to_list())
            row = np.repeat(np.arange(len(batch)), batch["found"].map(len)) * 2 * SIDES
            n, (before, after) = found // SIDES**2, np.divmod(found % SIDES**2, SIDES)
            counts = np.bincount(np.concatenate([row + before, row + SIDES + after]), np.tile(n, 2), len(batch) * 2 * SIDES)
            counts = counts.reshape(len(batch), 2 * SIDES)
            yield pd.DataFrame({
                "word": batch["word"], "n": counts[:, :CLASSES].sum(1).astype(np.int64), "class": 1 + np.argmax(counts @ gains, 1)})

    return (
        neighbours.groupBy("word", "beside").agg(F.sum("n").alias("n"))
        .groupBy("word").agg(F.collect_list(F.col("n") * SIDES**2 + F.col("beside")).alias("found"))
        .mapInPandas(place, f"word {word_type}, n long, class int")
    )


def held_classes(rows: DataFrame) -> np.ndarray:
    """The class of every word number, learned from `rows`. All RARE words together count as one."""
    types = np.minimum(np.arange(RARE + 1), OWN_TYPES + 1)
    of = exchange_classes(pair_counts(rows.select("ids"), "<u2", types, OWN_TYPES + 2))[types]
    for _ in range(ROUNDS):
        pairs = pair_counts(rows.select("ids"), "<u2", of, CLASSES)
        placed = likeliest_classes(held_neighbours(rows, of), pairs).toArrow()
        of[placed["word"].to_numpy()] = placed["class"].to_numpy()
    return of


def class_sequence(ids: Column, found: Column, of: np.ndarray, logs: np.ndarray) -> Column:
    """struct(classes, log_counts, n_known): the class of each word and of the end, a byte each, and
    the sum of `logs` over the numbers in `ids` that are not RARE. `found` holds place * CLASSES +
    class of the RARE words that have a class; the others are UNSEEN."""
    first = of.astype(np.uint8)
    first[RARE] = UNSEEN

    @F.pandas_udf("classes binary, log_counts double, n_known long")
    def complete(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for sequence, placed in zip(*batch):
                numbers = np.frombuffer(sequence, "<u2")
                classes = first[numbers]
                if placed is not None:
                    classes[np.flatnonzero(numbers == RARE)[placed // CLASSES]] = placed % CLASSES
                rows.append((classes.tobytes(), float(logs[numbers].sum()), int((logs[numbers] > 0).sum())))
            yield pd.DataFrame(rows, columns=["classes", "log_counts", "n_known"])

    return complete(ids, found)


def sum_of_steps(classes: Column, steps: np.ndarray) -> Column:
    """The sum of `steps` over a text's class transitions; a text starts after an end. An UNSEEN
    word takes the class with the likeliest steps from the word before and, if that is seen, to the
    one after: any one class gives a lower bound of the probability over all of them."""
    fitting = np.zeros((CLASSES, UNSEEN + 1), np.uint8)
    fitting[:, :CLASSES] = 1 + np.argmax(steps[:, 1:, None] + steps[None, 1:, :], 1)
    fitting[:, UNSEEN] = 1 + np.argmax(steps[:, 1:], 1)
    choices = [row.tobytes() for row in fitting]

    @F.pandas_udf("double")
    def total(sequences: pd.Series) -> pd.Series:
        sums = []
        for sequence in sequences:
            found = bytearray(b"\0" + sequence)
            place = found.find(UNSEEN)
            while place >= 0:
                found[place] = choices[found[place - 1]][found[place + 1]]
                place = found.find(UNSEEN, place)
            of = np.frombuffer(found, np.uint8)
            sums.append(float(steps[of[:-1], of[1:]].sum()))
        return pd.Series(sums, dtype=float)

    return total(classes)


def class_model_scores(docs: DataFrame, training: Column, work_dir: str, id_col: str = "doc_id",
                       text_col: str = "text", held_words: int = HELD_WORDS) -> DataFrame:
    """One row per row of `docs`: doc_id, trained_on, n_tokens, n_known, train_tokens, base_score
    and score, both log10 probabilities of the whole text and its end.

    The model learns from the rows where `training` (over the columns of `docs`) is true. Scores
    start every word count from one; base_score takes the words one by one, score takes the class
    model. A word that training hasn't seen takes the class that fits best between its neighbours. A
    null text is empty and still has an end. Without training rows both scores are 0 for an empty text.
    Rows repeated under one id are scored one by one. Every task holds up to `held_words` (65,000 at
    most) frequent words. Intermediate tables go to `work_dir`, a new shared folder.
    """
    spark = docs.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(join(work_dir, name))
        return spark.read.parquet(join(work_dir, name))

    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"),
                        F.coalesce(training, F.lit(False)).alias("trained_on"))
    counts = stored(
        texts.where("trained_on").select(F.explode(words(F.translate("text", UPPER, LOWER))).alias("word"))
        .groupBy("word").agg(F.count(F.lit(1)).alias("n")), "words")
    held = most_frequent(counts, min(held_words, HELD_WORDS))
    rows = stored(texts.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id", "trained_on",
        numbered_words(F.col("text"), [w for w, _ in held]).alias("w")).select("row_id", "doc_id", "trained_on", "w.*"), "numbered")
    learned = rows.where("trained_on")
    ends = learned.count()

    of = held_classes(learned)
    pairs = pair_counts(learned.select("ids"), "<u2", of, CLASSES)
    rare = stored(likeliest_classes(rare_neighbours(learned, of), pairs), "rare")
    distinct = np.bincount(of[1:len(held) + 1], minlength=CLASSES)
    for row in rare.groupBy("class").count().collect():
        distinct[row["class"]] += row["count"]
    distinct[0] = ends > 0

    looked_up = (
        rows.select("row_id", F.posexplode("rare").alias("place", "word")).join(rare, "word").groupBy("row_id").agg(
            F.collect_list(F.col("place").cast("long") * CLASSES + F.col("class")).alias("found"),
            F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count(F.lit(1)).alias("more_known"))
    )
    logs = np.zeros(RARE + 1)
    logs[:len(held) + 1] = np.log10(np.array([ends, *(n for _, n in held)]) + 1)
    known = stored(
        rows.join(looked_up, "row_id", "left").select(
            "doc_id", "trained_on", "more", "more_known", class_sequence(F.col("ids"), F.col("found"), of, logs).alias("s"))
        .select("doc_id", "trained_on", "s.classes", (F.length("s.classes")).cast("long").alias("n_tokens"),
                (F.col("s.log_counts") + F.coalesce("more", F.lit(0.0))).alias("log_counts"),
                (F.col("s.n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known")), "classes")

    pairs = pair_counts(known.where("trained_on").select("classes"), "u1", np.arange(CLASSES), CLASSES)
    size = pairs.sum(0)
    n_train, n_distinct = int(size.sum()), int(distinct.sum())
    # A step to a class, times the share that count + 1 is of the class.
    spread = (size + 1) / (size + 1).sum()
    steps = (pairs + PRIOR_TRANSITIONS * spread) / (pairs.sum(1, keepdims=True) + PRIOR_TRANSITIONS)
    steps = np.log10(steps) - np.log10(size + distinct + 1)
    return known.select(
        "doc_id", "trained_on", "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * float(np.log10(n_train + n_distinct + 1))).alias("base_score"),
        (F.col("log_counts") + sum_of_steps(F.col("classes"), steps)).alias("score"),
    )
