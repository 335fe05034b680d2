"""Pipeline stages on odd rows. The texts are made up for the tests."""

from __future__ import annotations

import pandas as pd

import corpus_pipeline
from salesmart.llm import toxicity

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size int"
LONG = "\n".join(f"w{i} v{i}" for i in range(50))


def test_mix_with_repeated_rows_nulls_and_a_clashing_column(spark):
    rows = [(1, LONG, "en", "a", 400, 1), (1, LONG, "en", "a", 400, 1),
            (None, LONG + " x", "en", None, 402, 2), (3, None, "en", "b", 0, 3)]
    docs = spark.createDataFrame(rows, COLUMNS)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    taken = mixed.collect()
    assert sum(r.doc_id == 1 for r in taken) <= 4
    assert any(r.doc_id is None for r in taken)
    assert all(LONG.startswith(r.text[:300]) and r.n_chars == len(r.text) for r in taken)
    assert corpus_pipeline.mix_sources(spark, docs.limit(0), "").count() == 0


def test_copies_that_share_an_id_or_have_none_are_near_duplicates(spark):
    other = " ".join(f"x{i}" for i in range(100))
    rows = [(None, LONG), (2, LONG), (2, LONG + " more"), (1, other), (1, other), (None, other),
            (2, "something else that is not like the others"), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "a", 0, 1) for i, t in rows], COLUMNS)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:4]) for r in left) == [
        (0, ""), (1, "x0 x"), (2, "some"), (2, "w0 v")]


def test_toxic_line_and_packing_stages_take_odd_rows(spark, odd_dir):
    rows = [(1, LONG, "en", "a", 400, 1), (1, LONG, "en", "a", 400, 1), (None, None, None, None, None, None),
            (2, "", "en", "b", 0, 3), (3, LONG + "\nends here", "en", "b", 0, 3)]
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = corpus_pipeline.drop_toxic(spark, docs, odd_dir)
    assert kept.columns == docs.columns and kept.count() == len(rows)
    cut = {(r.doc_id, r.text) for r in corpus_pipeline.drop_repeated_lines(spark, docs, odd_dir).collect()}
    assert cut == {(1, LONG), (None, None), (2, ""), (3, "ends here")}
    pieces = corpus_pipeline.pack_sequences(spark, docs, odd_dir)
    assert pieces.where("doc_id = 1 AND start = 0").count() == 2
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_repeated_lines, corpus_pipeline.pack_sequences):
        assert stage(spark, docs.limit(0), odd_dir).count() == 0


def test_python_gets_long_texts_in_small_batches(spark):
    """Scoring must not hold thousands of whole texts at once."""
    docs = spark.range(0, 4000, 1, 1).selectExpr("id AS doc_id", "repeat('word ', 1000) AS text", "0L AS junk", "0L AS toxic")
    toxicity.with_toxicity(docs, docs.limit(0))

    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"chars": [int(batch["text"].str.len().sum())]})

    found = [r.chars for r in docs.mapInPandas(sizes, "chars long").collect()]
    assert sum(found) == 4000 * 5000 and max(found) < 5_000_000
