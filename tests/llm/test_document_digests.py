"""Target sampling, manifests and fingerprints against brute-force versions. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hr_metrics.llm import fingerprints, manifest, target_sampling
from hr_metrics.plans.workspace import new_run_dir

RUN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# The last columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, n_chars long, position long, total long, node string, row_id long, weight long"


def rows_of(texts):
    langs = ["en", "de", None, "en", "en"]
    return [(i, t, langs[i % 5], None if i % 9 == 0 else len(t or ""), 1, 2, "n", 3, 4) for i, t in enumerate(texts)]


def some_texts(n: int) -> list[str | None]:
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(200)] + ["naïve", "中文", "Don't", "A-B", "\x00", "ÀÉ", "x_y"]
    texts: list[str | None] = [" ".join(rng.choices(vocabulary, k=rng.choice([3, 19, 20, 60]))) for _ in range(n)]
    return [None, "", " \n", "!!!", texts[0], texts[0], " ".join(rng.choices(vocabulary, k=30_000)), *texts]


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def words_and_runs(text):
    words = RUN_WORD.findall((text or "").translate(LOWER))
    return len(words), [*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))]


def test_target_sampling_equals_brute_force(spark):
    texts, target = some_texts(150), ["w1 w2 w3", None, "naïve W5 w5"]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA).repartition(4)
    found = target_sampling.resample(
        docs, spark.createDataFrame([(t,) for t in target], "text string"), new_run_dir(spark, "test")).collect()

    def bucket(feature):
        return zlib.crc32(feature.encode()) % 10_000

    features = [words_and_runs(t) for t in texts]
    corpus = Counter(bucket(f) for _, fs in features for f in fs)
    wanted = Counter(bucket(f) for t in target for f in words_and_runs(t)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    expected = {}
    for i, (_, fs) in enumerate(features):
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in map(bucket, fs)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha(f"7:{i}")[:8], 16)
        expected[i] = [len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    long_enough = sorted((i for i in expected if features[i][0] >= 20), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(long_enough[:len(long_enough) // 4], 1):
        expected[i][3] = rank
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in found} == expected


def test_target_sampling_of_odd_tables(spark):
    docs = spark.createDataFrame(rows_of(some_texts(10)), SCHEMA)
    nothing = docs.limit(0)
    assert target_sampling.resample(nothing, docs, new_run_dir(spark, "test")).count() == 0
    assert target_sampling.resample(docs, nothing, new_run_dir(spark, "test")).count() == 17
    text = " ".join(f"w{i}" for i in range(25))
    repeated = spark.createDataFrame([(1, text)] * 3 + [(None, text)] * 5, "doc_id long, text string")
    ranks = [r["rank"] for r in target_sampling.resample(repeated, docs, new_run_dir(spark, "test")).collect()]
    assert sorted(r for r in ranks if r) == [1, 2] and len(ranks) == 8


def tree_of(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and what stands before and after each node on its way up."""
    proofs: list[list[tuple[str, str]]] = [[] for _ in nodes]
    own = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(own):
            before = nodes[at - 1] if at % 2 else ""
            after = nodes[at + 1] if at % 2 == 0 and at + 1 < len(nodes) else ""
            proofs[i].append((before, after))
            own[i] = at // 2
        nodes = [sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


# 300 leaves of one group need several blocks.
@pytest.mark.parametrize("n", [1, 30, 560])
def test_manifest_equals_brute_force(spark, n):
    rows = rows_of(some_texts(n)[-n:])
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    columns = ["doc_id", "lang", "n_chars", "text"]
    found = manifest.manifest(docs, columns, new_run_dir(spark, "test"), keep=["row_id", "text"])
    found = found.withColumns({"folded": manifest.fold(F.col("leaf"), F.col("proof")), "digest": manifest.proof_digest(F.col("proof"))}).collect()

    def leaf(row):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2], row[3], row[1])))

    groups: dict = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, g or ""))
    trees = [tree_of([leaf(r) for r in groups[g]]) for g in names]
    root, above = tree_of([t[0] for t in trees])
    expected = {
        row[0]: (leaf(row), subroot, root, sha(*(a + b for a, b in proof + up)), root)
        for g, (subroot, proofs), up in zip(names, trees, above) for row, proof in zip(groups[g], proofs)}
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["digest"], r["folded"]) for r in found} == expected
    assert all(r["kept"]["row_id"] == 3 and r["kept"]["text"] == rows[r["doc_id"]][1] for r in found)


def test_manifest_of_odd_tables(spark):
    docs = spark.createDataFrame(rows_of(["a", "b"]), SCHEMA)
    assert manifest.manifest(docs.limit(0), ["doc_id"], new_run_dir(spark, "test")).count() == 0
    repeated = spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (1, "b", "en"), (None, "c", None)], "doc_id long, text string, lang string")
    found = manifest.manifest(repeated, ["doc_id", "text"], new_run_dir(spark, "test"))
    found = found.where(manifest.fold(F.col("leaf"), F.col("proof")) == F.col("root"))
    assert found.count() == 4 and found.select("root").distinct().count() == 1


def test_fingerprints_tell_how_much_texts_share(spark):
    rng = random.Random(2)
    vocabulary = [f"term{i}" for i in range(3000)]
    texts: list[str | None] = [" ".join(rng.sample(vocabulary, 120)) for _ in range(300)]
    half = [f"{t[:len(t) // 2]} {u[len(u) // 2:]}" for t, u in zip(texts, texts[1:])]
    near = [t.replace(" ", " the ", 1) + " other" for t in texts]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, "", "??"])], "doc_id long, text string")
    lexicon = fingerprints.choose_lexicon(docs)
    sizes = Counter(w for t in texts for w in set(t.split()))
    assert lexicon.tolist() == sorted(zlib.crc32(w.encode()) for w, n in sizes.items() if n <= 0.05 * 303)

    of = fingerprints.Fingerprinter(lexicon)
    named = {r["doc_id"]: r["f"] for r in docs.select("doc_id", fingerprints.fingerprint(F.col("text"), lexicon).alias("f")).collect()}
    assert all(named[i] == of(t) for i, t in enumerate(texts))
    assert named[300] == named[301] != named[302]
    assert fingerprints.compare(of("A, term1!"), of("a term1")) == 1.0

    def mean(pairs):
        found = [fingerprints.compare(of(a), of(b)) for a, b in pairs]
        assert all(0 <= x <= 1 for x in found)
        return sum(found) / len(found)

    # Halves share a third of all their terms, unrelated texts about two in a hundred.
    assert mean(zip(texts, near)) > 0.95
    assert 0.23 < mean(zip(texts, half)) < 0.43
    assert mean(zip(texts, texts[1:])) < 0.12
    assert fingerprints.choose_lexicon(docs.limit(0)).tolist() == []
    pairs = spark.createDataFrame([("1 x", None), (None, None)], "a string, b string")
    assert [r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()] == [0.0, 0.0]
