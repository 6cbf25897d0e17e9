"""Removal of passages that an earlier document has too, with sharded Aho-Corasick automata.

A passage counts from WINDOW_WORDS words on. Of the short phrases in each window one is chosen by
its hash, so equal windows choose the same phrase, and only windows whose phrase occurs in several
texts can recur. These candidate stretches are dealt out by their phrase. Each shard confirms
which windows recur, compiles them into automata over words, and streams its stretches through
them to find every occurrence in a later document. Words are compared, not their hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hr_metrics.llm.hashing import grouped_words, runs
from hr_metrics.llm.text import whole_text
from hr_metrics.plans.workspace import join

WINDOW_WORDS = 13
PHRASE_WORDS = 5
# Windows of a phrase that is chosen at more places are compared one by one, which Spark can spread.
FREQUENT_PHRASE = 20_000
# Stretches that one automaton is compiled from, unless a single phrase has more. An automaton of
# this size stays in a core's cache, which makes it more than twice as fast as one ten times larger.
SHARD_ROWS = 5_000


def window_phrases(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window within one text: the place of its first word, the hash of the chosen phrase and
    the place of that phrase, the first one with the smallest hash."""
    phrase = np.full(len(hashes), np.iinfo(np.uint64).max)
    found, places = runs(hashes, owner, PHRASE_WORDS)
    phrase[places] = found
    n = len(hashes) - WINDOW_WORDS + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    windows = np.flatnonzero(owner[:n] == owner[WINDOW_WORDS - 1:])
    lowest, at = phrase[windows], windows.copy()
    for i in range(1, WINDOW_WORDS - PHRASE_WORDS + 1):
        other = phrase[windows + i]
        lower = other < lowest
        lowest, at = np.where(lower, other, lowest), np.where(lower, windows + i, at)
    return windows, lowest, at


def phrases(text: Column) -> Column:
    """struct of the arrays phrase and places: the hashes of the phrases that a text's windows choose,
    and at how many places each is chosen. As arrays they take a tenth of the memory of structs."""

    @F.pandas_udf("phrase array<long>, places array<long>")
    def chosen(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for _, n, hashes, owner in grouped_words(texts.tolist()):
                _, phrase, at = window_phrases(hashes, owner)
                # Neighbouring windows that choose one place make up one stretch.
                first = np.append(True, at[1:] != at[:-1])[:len(at)]
                phrase, of = phrase[first], owner[at[first]]
                for chosen_ in np.split(phrase, np.searchsorted(of, np.arange(1, n))):
                    names, places = np.unique(chosen_, return_counts=True)
                    out.append((names.view(np.int64), places))
            yield pd.DataFrame(out, columns=["phrase", "places"], dtype=object)

    return chosen(text)


def text_windows(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """`window_phrases` of each text, with places counted from the text's first word."""
    for _, n, hashes, owner in grouped_words(texts):
        windows, phrase, at = window_phrases(hashes, owner)
        begins = np.searchsorted(owner, np.arange(n + 1))
        cuts = np.searchsorted(windows, begins)
        for begin, i, j in zip(begins, cuts, cuts[1:]):
            yield windows[i:j] - begin, phrase[i:j], at[i:j] - begin


def joined_windows(words: list[bytes], places: list[int]) -> list[list]:
    """[start, stop, window] from the ascending places of windows. Equal windows that overlap or
    follow each other without a gap are one row, from the first one's start to the last one's stop:
    a text that repeats a few words over and over has a few rows, not one for each repetition."""
    rows: list[list] = []
    latest: dict[bytes, list] = {}
    for at in places:
        window = b" ".join(words[at:at + WINDOW_WORDS])
        row = latest.get(window)
        if row and at <= row[1]:
            row[1] = at + WINDOW_WORDS
        else:
            latest[window] = row = [at, at + WINDOW_WORDS, window]
            rows.append(row)
    return rows


def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From doc_id, text, shared and frequent (phrases): the words of the windows that chose one
    place of a shared phrase, as one stretch of n_words from `at` on; the `joined_windows` of
    frequent phrases one by one, as `single` rows without a phrase."""
    for rows in batches:
        out = []
        chosen = text_windows(rows["text"].tolist())
        for doc_id, text, shared, frequent, (windows, phrase, at) in zip(
                rows["doc_id"], rows["text"], rows["shared"], rows["frequent"], chosen):
            words = text.encode("utf-8").split()
            held = np.isin(phrase, np.asarray(shared, np.int64).view(np.uint64))
            often = np.isin(phrase, np.asarray(frequent, np.int64).view(np.uint64))
            w, p, a = (x[held & ~often] for x in (windows, phrase, at))
            first = np.flatnonzero(np.append(True, a[1:] != a[:-1])) if len(w) else []
            last = np.append(first[1:], len(w)) - 1 if len(w) else []
            out += [
                (p[i], doc_id, w[i], w[j] + WINDOW_WORDS - w[i], b" ".join(words[w[i]:w[j] + WINDOW_WORDS]).decode("utf-8"), False)
                for i, j in zip(first, last)]
            out += [
                (0, doc_id, start, stop - start, window.decode("utf-8"), True)
                for start, stop, window in joined_windows(words, windows[held & often].tolist())]
        frame = pd.DataFrame(out, columns=["phrase", "doc_id", "at", "n_words", "words", "single"])
        yield frame.assign(phrase=frame["phrase"].to_numpy(np.uint64).view(np.int64))


def locate(rows: pd.DataFrame) -> pd.DataFrame:
    """Where stretches hold a window that an earlier document has: doc_id, start and stop (words).
    All stretches of a phrase must be among the rows (doc_id, at, words)."""
    # A stretch that several documents have is searched once.
    rows = rows.assign(text=pd.factorize(rows["words"])[0])
    docs_of = rows.groupby("text").agg(words=("words", "first"), earliest=("doc_id", "min"), latest=("doc_id", "max"))
    docs_of = docs_of.sort_values("earliest", kind="stable")
    codes: dict[str, int] = {}
    texts = [tuple([codes.setdefault(w, len(codes)) for w in words.split(" ")]) for words in docs_of["words"]]
    first: dict[tuple, int] = {}
    recurring = {}
    for words, earliest, latest in zip(texts, docs_of["earliest"].tolist(), docs_of["latest"].tolist()):
        for i in range(len(words) - WINDOW_WORDS + 1):
            window = words[i:i + WINDOW_WORDS]
            earliest_of_all = first.setdefault(window, earliest)
            if latest > earliest_of_all:
                recurring[window] = earliest_of_all
    found = []
    if recurring:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, earliest in recurring.items():
            automaton.add_word(window, earliest)
        automaton.make_automaton()
        for text, words in zip(docs_of.index.tolist(), texts):
            start = stop = owner = -1
            for end, earliest in automaton.iter(words):
                if end != stop or earliest != owner:
                    start, owner = end - WINDOW_WORDS + 1, earliest
                    found.append([text, start, end + 1, owner])
                found[-1][2] = stop = end + 1
    places = rows.merge(pd.DataFrame(found, columns=["text", "start", "stop", "owner"], dtype="int64"), on="text")
    places = places[places["owner"] < places["doc_id"]]
    return pd.DataFrame({"doc_id": places["doc_id"], "start": places["at"] + places["start"], "stop": places["at"] + places["stop"]})


def locate_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """`locate` over rows sorted by phrase, some whole phrases at a time."""
    held = pd.DataFrame()
    for rows in (batch[i:i + SHARD_ROWS] for batch in batches for i in range(0, len(batch), SHARD_ROWS)):
        held = pd.concat([held, rows]) if len(held) else rows
        open_ = held["phrase"] == held["phrase"].iloc[-1]
        if len(held) >= SHARD_ROWS and not open_.all():
            yield locate(held[~open_])
            held = held[open_]
    if len(held):
        yield locate(held)


def without_spans(text: Column, spans: Column, copied: Column) -> Column:
    """struct(n_words, n_removed, kept_text): the text's words outside of the spans, joined by
    single spaces. Of a text that is `copied` all windows are removed."""

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pd.Series, removed: pd.Series, copies: pd.Series) -> pd.DataFrame:
        out = []
        for text, spans_, copy in zip(texts, removed, copies):
            words = text.encode("utf-8").split()
            keep = np.ones(len(words), bool)
            for span in spans_ if spans_ is not None else ():
                keep[span["start"]:span["stop"]] = False
            if copy and len(words) >= WINDOW_WORDS:
                keep[:] = False
            out.append((len(words), len(words) - int(keep.sum()), b" ".join(compress(words, keep)).decode("utf-8")))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text"])

    return cut(text, spans, copied)


def remove_repeated_passages(docs: DataFrame, work_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs` with an id: doc_id, n_words, n_removed and kept_text.

    A word goes when it lies in a window of WINDOW_WORDS words that also occurs in a document
    with a smaller id. A null text has no words. Rows repeated under one id with one text are one
    document, each in the result; an id with different texts isn't supported and rows without an
    id are left out. Phrases and candidate stretches go to `work_dir`, a new shared folder.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text")).where("doc_id is not null")
    path = join(work_dir, "phrases")
    texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), phrases(F.col("text")).alias("phrases")).write.parquet(path)
    chosen = docs.sparkSession.read.parquet(path)
    # A copy of a whole earlier text loses all of its windows; only first copies are searched.
    digests = chosen.select("doc_id", "digest")
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = digests.join(firsts, "digest").where("doc_id > first_id").select(F.col("doc_id").alias("copy_id")).distinct()

    held = chosen.select("doc_id", F.inline(F.arrays_zip("phrases.phrase", "phrases.places")).alias("phrase", "places"))
    shared = held.groupBy("phrase").agg(F.count(F.lit(1)).alias("texts"), F.sum("places").alias("all_places")).where("texts > 1")
    frequent = F.when(F.col("all_places") > FREQUENT_PHRASE, F.col("phrase"))
    of_doc = held.join(shared, "phrase").groupBy("doc_id").agg(
        F.collect_set("phrase").alias("shared"), F.collect_set(frequent).alias("frequent"))
    path = join(work_dir, "stretches")
    texts.join(of_doc.join(copies, F.col("doc_id") == F.col("copy_id"), "left_anti"), "doc_id").mapInPandas(
        stretches, "phrase long, doc_id long, at long, n_words long, words string, single boolean").write.parquet(path)
    found = docs.sparkSession.read.parquet(path)

    spans = "doc_id long, start long, stop long"
    sharded = found.where("not single").drop("n_words", "single").repartition("phrase").sortWithinPartitions("phrase").mapInPandas(locate_sorted, spans)
    single = found.where("single")
    earliest = single.groupBy("words").agg(F.min("doc_id").alias("earliest"))
    # The second key makes Spark shuffle both sides for the join, so that it can split a window
    # that very many documents have.
    compared = (
        single.withColumn("size", F.length("words"))
        .join(earliest.withColumn("size", F.length("words")), ["words", "size"]).where("earliest < doc_id")
        .select("doc_id", F.col("at").alias("start"), (F.col("at") + F.col("n_words")).alias("stop"))
    )
    removed = sharded.unionByName(compared).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    marked = removed.join(copies, F.col("doc_id") == F.col("copy_id"), "full").select(
        F.coalesce("doc_id", "copy_id").alias("doc_id"), "spans", F.col("copy_id").isNotNull().alias("copied"))
    cut = without_spans(F.col("text"), F.col("spans"), F.coalesce("copied", F.lit(False)))
    return texts.join(marked, "doc_id", "left").select("doc_id", cut.alias("cut")).select("doc_id", "cut.*")
