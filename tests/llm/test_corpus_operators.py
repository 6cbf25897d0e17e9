"""Corpus operators against the tokenizers' own libraries and brute-force versions. All texts are
made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hr_metrics.llm import (
    byte_bpe,
    class_model,
    exact_copies,
    near_copies,
    packing,
    pieces,
    quality,
    repeated_passages,
    surrogates,
    url_reputation,
)
from hr_metrics.plans.workspace import new_run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def made_up_texts() -> list[str | None]:
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)] + ["naïve", "中文", "😀", "Don't", "a b", "\x1f"]

    def some(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n))

    shared, long = some(30), some(20_000)
    body = some(120).split(" ")
    near = body[:60] + ["changed"] + body[61:]
    return [
        None, "", " \t\n", "one", some(12), some(40) + " " + shared, shared + "\n" + some(25), shared,
        " ".join(body), " ".join(near), " ".join(body), " ".join(body), long, long + " end", "same " * 200,
        "line one\nline two\nline one\n\n\nline  two", "<|endoftext|> and </s> stay text", some(14), some(14).upper(),
    ]


TEXTS = made_up_texts()
SCHEMA = "doc_id long, text string, kept string, n long, name string, row_id long, digest string, class_id long"


def frame(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, 1, "x", 5, "y", 2) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, TEXTS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_later_letters_and_numbers_are_found_by_code_point():
    ranges = f"{byte_bpe.LATER_LETTERS} {byte_bpe.LATER_NUMBERS}".split(" ")
    ends = [(int(r.split("-")[0], 16), int(r.split("-")[-1], 16)) for r in ranges]
    for first, last in ends:
        for c in (first - 1, first, last, last + 1):
            assert byte_bpe.has_later(f"a {chr(c)} b") == any(a <= c <= b for a, b in ends), hex(c)
    assert not byte_bpe.has_later("") and not byte_bpe.has_later("plain") and not byte_bpe.has_later("é 中 \U0001F600")


@needs_tokenizers
def test_ranks_of_byte_pairs_are_those_of_their_symbols():
    bpe = byte_bpe.load(byte_bpe.default_vocabulary())
    left, right = (x.ravel() for x in np.indices((256, 256)))
    assert (bpe.byte_pair_ranks[left << 8 | right] == bpe.ranks(bpe.byte_ids[left], bpe.byte_ids[right])).all()


@needs_tokenizers
def test_token_counts_equal_the_library(docs):
    import tokenizers

    library = tokenizers.Tokenizer.from_file(byte_bpe.default_vocabulary())
    found = docs.select("doc_id", byte_bpe.token_stats(F.col("text"), byte_bpe.default_vocabulary()).alias("s"))
    for row in found.collect():
        text = TEXTS[row.doc_id] or ""
        assert (row.s.n_bytes, row.s.n_tokens) == (
            len(text.encode()), len(library.encode(text, add_special_tokens=False).ids)), row.doc_id


@needs_tokenizers
def test_pieces_equal_the_library(docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    for row in docs.select("doc_id", pieces.piece_digest(F.col("text"), pieces.default_model()).alias("d")).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_bos=True, add_eos=True)
        assert row.d.n_tokens == len(ids)
        assert row.d.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), row.doc_id
        assert row.d.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest(), row.doc_id


def test_exact_copies_keep_the_largest_id(spark, docs, nothing):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[text or ""].append(i)
    rows = exact_copies.exact_copies(docs, new_run_dir(spark, "test")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert (row.keep_id, row.group_size, row.kept, row.text_sha256) == (
            max(groups[text]), len(groups[text]), row.doc_id == max(groups[text]), hashlib.sha256(text.encode()).hexdigest())
    assert exact_copies.exact_copies(nothing, new_run_dir(spark, "test")).count() == 0


def test_exact_copies_repeated_and_missing_ids(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    rows = exact_copies.exact_copies(df, new_run_dir(spark, "test")).collect()
    assert len(rows) == 4
    assert sorted(r.group_size for r in rows) == [1, 3, 3, 3]
    assert sum(r.kept for r in rows) == 2


def test_phrases_are_arrays_of_numbers(spark):
    found = spark.range(1).select(repeated_passages.phrases(F.lit("a")).alias("found")).select("found.*")
    assert [(f.name, f.dataType.simpleString()) for f in found.schema] == [("phrase", "array<bigint>"), ("places", "array<bigint>")]


def test_repeated_passages_equal_brute_force(spark, docs, nothing):
    words = [WORD.findall(t or "") for t in TEXTS]
    seen: dict[tuple, int] = {}
    for i, found in enumerate(words):
        for at in range(len(found) - 12):
            seen.setdefault(tuple(found[at:at + 13]), i)
    rows = repeated_passages.remove_repeated_passages(docs, new_run_dir(spark, "test")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        found = words[row.doc_id]
        gone = {at + k for at in range(len(found) - 12) if seen[tuple(found[at:at + 13])] < row.doc_id for k in range(13)}
        kept = " ".join(w for k, w in enumerate(found) if k not in gone)
        assert (row.n_words, row.n_removed, row.kept_text) == (len(found), len(gone), kept), row.doc_id
    assert repeated_passages.remove_repeated_passages(nothing, new_run_dir(spark, "test")).count() == 0


def test_repetitions_of_frequent_phrases_are_compared_once(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "FREQUENT_PHRASE", 0)
    rng = random.Random(3)
    unlike = [" ".join(f"u{rng.randrange(10**6)}" for _ in range(20)) for _ in range(4)]
    footer = " ".join(f"f{i}" for i in range(13))
    texts = [
        "over again " * 300, "first " + "over again " * 400 + "last", f"{unlike[0]} " + "over again " * 7,
        f"{footer} {footer} {unlike[1]} {footer}", f"{unlike[2]} {footer} {footer} {footer} x {footer}",
        unlike[3], "over " * 40, "again " + "over " * 50,
    ]
    words = [t.split() for t in texts]
    seen: dict[tuple, int] = {}
    for i, found in enumerate(words):
        for at in range(len(found) - 12):
            seen.setdefault(tuple(found[at:at + 13]), i)
    work_dir = new_run_dir(spark, "test")
    rows = repeated_passages.remove_repeated_passages(frame(spark, texts), work_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        found = words[row.doc_id]
        gone = {at + k for at in range(len(found) - 12) if seen[tuple(found[at:at + 13])] < row.doc_id for k in range(13)}
        kept = " ".join(w for k, w in enumerate(found) if k not in gone)
        assert (row.n_words, row.n_removed, row.kept_text) == (len(found), len(gone), kept), row.doc_id
    compared = spark.read.parquet(f"{work_dir}/stretches")
    assert compared.where("single and doc_id in (0, 1)").count() <= 6
    assert compared.where("not single").count() == 0


def test_near_copies_find_all_similar_texts(spark, docs, nothing):
    def shingles(text):
        found = WORD.findall((text or "").translate(LOWER))
        return {tuple(found[i:i + 5]) for i in range(len(found) - 4)}

    sets = [shingles(t) for t in TEXTS]
    rows = {r.doc_id: r for r in near_copies.near_copies(docs, new_run_dir(spark, "test")).collect()}
    assert len(rows) == len(TEXTS)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            equal = (TEXTS[i] or "") == (TEXTS[j] or "")
            similar = bool(a and b) and len(a & b) >= 0.8 * len(a | b)
            assert (rows[i].class_id == rows[j].class_id) == (equal or similar), (i, j)
    per_class = Counter(r.class_id for r in rows.values() if r.kept)
    assert per_class == Counter({r.class_id for r in rows.values()})
    assert near_copies.near_copies(nothing, new_run_dir(spark, "test")).count() == 0


def test_near_copies_find_a_pair_in_a_large_family(spark, nothing):
    # Texts made up for the test: all share a passage of 100 runs of words. Only two of them have
    # so few words of their own that they are alike.
    passage = " ".join(f"shared{i}" for i in range(104))
    pair = {1777, 2888}
    rows = [(i, passage + "".join(f" own{i}x{k}" for k in range(10 if i in pair else 40))) for i in range(4000)]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), new_run_dir(spark, "test"))
    class_of = {r["doc_id"]: r["class_id"] for r in found.collect()}
    assert class_of == {i: 1777 if i in pair else i for i in range(4000)}


@needs_tokenizers
def test_packing_places_every_token_once(spark, docs, nothing):
    import tokenizers

    library = tokenizers.Tokenizer.from_file(byte_bpe.default_vocabulary())
    rows = packing.pack(docs, byte_bpe.default_vocabulary(), new_run_dir(spark, "test")).collect()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        of_doc[row.doc_id].append(row)
        of_sequence[row.sequence_id].append(row)
    assert len(of_doc) == len(TEXTS)
    for i, parts in of_doc.items():
        ids = np.array([*library.encode(TEXTS[i] or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for row in sorted(parts, key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            assert row.ids_crc32 == zlib.crc32(ids[at:at + row.length].tobytes())
            at += row.length
        assert at == len(ids)
    for parts in of_sequence.values():
        at = 0
        for row in sorted(parts, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= 2048
    assert packing.pack(nothing, byte_bpe.default_vocabulary(), new_run_dir(spark, "test")).count() == 0


def test_quality_rules_equal_brute_force(spark, docs, nothing):
    trusted = spark.createDataFrame([(4,), (5,), (None,)], "doc_id long")
    rows = quality.judge_documents(docs, trusted).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed), row.doc_id
        assert not (row.kept and failed)
    kept = quality.judge_documents(docs, trusted).where("kept").count()
    assert kept == sum(r.kept for r in rows)
    assert quality.judge_documents(nothing, trusted).count() == 0
    assert {r.score for r in quality.judge_documents(docs, trusted.limit(0)).collect()} == {0.0}


def test_quality_rejects_a_toxic_word_in_a_long_text(spark):
    # Made-up texts; "vileword" stands for an insult.
    rng = random.Random(5)

    def plain(n: int) -> str:
        return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))

    rows = [(i, plain(200) + (" Vileword! " if i % 8 == 0 else " ") + plain(200)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(200)], "doc_id long, toxic int")
    judged = quality.judge_documents(docs, labels.where("toxic = 0").select("doc_id"), toxicity=labels).collect()
    assert {r.doc_id for r in judged if r.kept} == {i for i in range(400) if i % 8}


def test_url_verdicts(spark):
    urls = {
        "http://example.com/en/x": ("example.com/en/", "block"), "http://WWW.Example.com/en/x?q": ("www.example.com/en/", "allow"),
        "http://example.com/fr": ("com/", "allow"), "https://a.b.net/es/1": ("net/es/", "block"),
        "http://bad.org/1": (None, "block"), "http://good.org/1": (None, "allow"), "no url": (None, None), None: (None, None),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.org", 1)] * 200 + [("good.org", 0)] * 200, "host string, bad int")
    rows = url_reputation.judge_pages(pages, outcomes).collect()
    assert len(rows) == len(urls)
    for row in rows:
        rule, verdict = list(urls.values())[row.page_id]
        assert row.rule == rule and row.verdict == (verdict or row.verdict), row
        if verdict is None:
            assert (row.host, row.path) == ("", "")
    assert url_reputation.judge_pages(pages, outcomes.limit(0)).count() == len(urls)


def test_surrogates_hide_and_keep_references(spark):
    # Addresses and numbers are made up.
    text = "Write to jane.roe@mail.example or jane.roe@mail.example, not to joe@mail.example. Call 555-201-3344."
    df = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "nothing private here")], "doc_id long, text string")
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(df, "a key").collect()}
    assert out[2] is None and out[3] == "" and out[4] == "nothing private here"
    assert not any(x in out[1] for x in ("jane.roe@", "joe@mail", "555-201-3344"))
    addresses = re.findall(r"[\w.]+@[\w.]*\w", out[1])
    assert len(addresses) == 3 and addresses[0] == addresses[1] != addresses[2]
    assert {r.text for r in surrogates.replace_personal_data(df, "a key").collect()} == set(out.values())
    assert surrogates.replace_personal_data(df, "other key").where("doc_id = 1").first().text != out[1]


def test_url_domains_and_suffixes(spark):
    hosts = {"blog.foo.org": ("foo.org", "org"), "foo.org": ("foo.org", "org"), "a.b.foo.co.uk": ("foo.co.uk", "co.uk"),
             "10.0.0.7": ("10.0.0.7", "10.0.0.7"), "": ("", "")}
    df = spark.createDataFrame([(h,) for h in hosts], "host string")
    found = df.select("host", url_reputation.domain_of(F.col("host")), url_reputation.suffix_of(F.col("host"))).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == hosts
    # Five bad pages say too little against a suffix where most pages are good.
    outcomes = spark.createDataFrame([("foo.org", 1)] * 5 + [("other.org", 1)] * 240 + [("other.org", 0)] * 760, "host string, bad int")
    page = spark.createDataFrame([(1, "http://foo.org/x")], "page_id long, url string")
    assert url_reputation.judge_pages(page, outcomes, rules=[]).first().verdict == "allow"


def test_learned_url_verdicts_equal_brute_force(spark):
    rng = random.Random(11)
    rates = {f"h{h}.site{d}.{top}": rate for top, base in (("org", 0.2), ("info", 0.7)) for d in range(6)
             for rate in [min(1.0, max(0.0, base + rng.uniform(-0.3, 0.3)))] for h in range(4)}
    outcomes = [(host, int(rng.random() < rate)) for host, rate in rates.items() for _ in range(rng.choice([1, 2, 5, 60]))]
    urls = [f"http://{host}/x" for host in [*rates, "new.site1.org", "new.info", "other.dev"]]

    bad, pages = Counter(), Counter()
    for host, outcome in outcomes:
        for key in (host, host.split(".", 1)[1], host.rsplit(".", 1)[1]):
            bad[key] += outcome
            pages[key] += 1
    overall = (sum(o for _, o in outcomes) + 1) / (len(outcomes) + 2)
    posterior = {}
    for dots in range(3):
        names = [k for k in pages if k.count(".") == dots]
        prior = {k: posterior[k.split(".", 1)[1]][0] if dots else overall for k in names}
        excess = sum((bad[k] - pages[k] * prior[k]) ** 2 - pages[k] * prior[k] * (1 - prior[k]) for k in names)
        likeness = max(excess / sum(pages[k] * (pages[k] - 1) * prior[k] * (1 - prior[k]) for k in names), 1 / 10_001)
        strength = max(1 / likeness - 1, 1.0)
        for k in names:
            posterior[k] = ((bad[k] + strength * prior[k]) / (pages[k] + strength), pages[k] + strength)

    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_reputation.judge_pages(df, spark.createDataFrame(outcomes, "host string, bad int"), rules=[]).collect()
    assert len(rows) == len(urls) and {r.verdict for r in rows} == {"allow", "block"}
    for row in rows:
        labels = row.host.split(".")
        nearest = next((posterior[k] for k in (".".join(labels[i:]) for i in range(len(labels))) if k in posterior), (overall, 10.0))
        bound = nearest[0] - 1.645 * math.sqrt(nearest[0] * (1 - nearest[0]) / (nearest[1] + 1))
        assert row.bad_rate_bound == pytest.approx(bound) and row.verdict == ("block" if bound > 0.5 else "allow"), row.host


@pytest.mark.parametrize("text, names", [
    # People made up for the test.
    ("Mr SMITH met Mr Smith.", ["SMITH", "Smith"]),
    ("MR JOHN SMITH WAS HERE", ["JOHN", "SMITH"]),
    ("Ask Dr Miller or Prof. Dr. Huber; Miller knows.", ["Miller", "Huber"]),
    ("Mr 王小明, 昨天王小明来了", ["王小明"]),
    ("السيد محمد هنا", ["محمد"]),
    ("מר כהן כאן", ["כהן"]),
    ("Mr मोहन, Ms Đỗ", ["मोहन", "Đỗ"]),
])
def test_surrogates_for_names_of_any_case_and_script(text, names):
    out, entities = surrogates.Surrogates("a key").replace(text)
    assert {e[1] for e in entities} >= set(names)
    assert not any(name in out for name in names), out
    assert len(out) == len(text)
    assert all(word in out for word in ("WAS", "HERE", "met", "knows", "昨天", "来了", "Dr", "Prof") if word in text)


@pytest.mark.parametrize("held_words", [class_model.HELD_WORDS, 90, 0])
def test_class_model(spark, docs, nothing, held_words):
    """The word scores equal brute force, however many words the tasks hold; on held-out texts of a
    grammar the classes do better."""
    rng = random.Random(3)
    nouns, verbs = [f"noun{i}" for i in range(60)], [f"verb{i}" for i in range(60)]
    texts = TEXTS + [" ".join(w for _ in range(12) for w in (rng.choice(nouns), rng.choice(verbs))) for _ in range(150)]
    held_out = F.col("doc_id") % 3 == 0
    rows = class_model.class_model_scores(
        frame(spark, texts), ~held_out, new_run_dir(spark, "test"), held_words=held_words).collect()
    assert len(rows) == len(texts)
    tokens = [[*WORD.findall((t or "").translate(LOWER)), None] for t in texts]
    counts = Counter(w for i, found in enumerate(tokens) if i % 3 for w in found)
    total = sum(counts.values())
    for row in rows:
        found = tokens[row.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in found)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(found), sum(w in counts for w in found), total)
        assert row.base_score == pytest.approx(base)
    unseen = [r for r in rows if r.doc_id % 3 == 0 and r.doc_id >= len(TEXTS)]
    if held_words:
        assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert class_model.class_model_scores(nothing, ~held_out, new_run_dir(spark, "test")).count() == 0
    untrained = class_model.class_model_scores(docs, F.lit(False), new_run_dir(spark, "test")).collect()
    assert len(untrained) == len(TEXTS) and all(math.isfinite(r.score) for r in untrained)


def test_every_word_takes_the_class_of_its_neighbours(spark):
    """Words too rare to be held share a class with the frequent ones that stand in the same places."""
    rng = random.Random(5)
    first, second = [f"a{i}" for i in range(20)], [f"b{i}" for i in range(20)]
    pairs = [(rng.choice(first), rng.choice(second)) for _ in range(4000)]
    texts = [" ".join(w for p in pairs[i:i + 20] for w in p) for i in range(0, 4000, 20)]
    texts += [f"a1 b2 rare{i} b3 a4 b5" for i in range(30)]
    held = first + second
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        class_model.numbered_words(F.col("text"), held).alias("w")).select("w.*")
    of = class_model.held_classes(rows)
    table = class_model.pair_counts(rows.select("ids"), "<u2", of, class_model.CLASSES)
    placed = class_model.likeliest_classes(class_model.rare_neighbours(rows, of), table).collect()
    assert sorted(r["word"] for r in placed) == sorted(f"rare{i}" for i in range(30)) and all(r["n"] == 1 for r in placed)
    assert not {r["class"] for r in placed} & set(of[21:41].tolist())
