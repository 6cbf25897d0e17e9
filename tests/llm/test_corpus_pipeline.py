"""The corpus pipeline over small tables that the test writes."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from hr_metrics.plans.workspace import join, new_run_dir


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_drop_copies_and_keep_clean_documents(spark):
    rng = random.Random(1)
    texts = [" ".join(f"w{rng.randrange(500)}" for _ in range(100)) for _ in range(8)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(20, texts[0]), (21, texts[1] + " more"), (22, "too short"), (23, None), (24, ""), (7, texts[7])]
    # Documents with one id, of which only the second is good, and two without an id.
    other = [" ".join(f"v{rng.randrange(500)}" for _ in range(100)) for _ in range(3)]
    rows += [(30, "too short too"), (30, other[0]), (None, other[1]), (None, other[2])]
    tables = new_run_dir(spark, "test_tables")
    documents = [(i, t, "en", "web", len(t or "")) for i, t in rows]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        join(tables, "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(8)], "doc_id long, quality int, toxic int").write.parquet(
        join(tables, "labels.parquet"))

    pieces = [r.doc_id for r in corpus_pipeline.run(spark, tables).select("doc_id").collect()]
    assert pieces.count(None) == 2 and pieces.count(30) == pieces.count(7) == 1
    packed = set(pieces)
    assert packed & {0, 20} and not packed >= {0, 20}
    assert len(packed & {1, 21}) == 1
    assert packed >= {2, 3, 4, 5, 6, 7}
    assert not packed & {22, 23, 24}
