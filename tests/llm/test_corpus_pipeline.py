"""Stages of the corpus pipeline on documents with null and repeated ids."""

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(name, n=40):
    return " ".join(f"{name}{i}" for i in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)


def test_benchmark_stage_tells_rows_apart(spark, tmp_path):
    spark.createDataFrame([("a", words("item"))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [(None, words("item")), (1, words("item")), (1, words("clean")), (None, words("other"))])
    left = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in left} == {(1, words("clean")), (None, words("other"))}


def test_near_duplicate_stage_tells_rows_apart(spark, tmp_path):
    near = words("copy") + " end"
    docs = documents(spark, [(None, near), (None, words("copy")), (2, words("pair")), (2, words("pair") + " end"), (2, words("lone")), (3, words("lone"))])
    left = corpus_pipeline.without_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert len(left) == 3
    assert {(r.doc_id, r.text.split()[0]) for r in left} == {(None, "copy0"), (2, "pair0"), (2, "lone0")}


def test_language_stage_without_labels(spark):
    rows = [(1, "été", None, "s", 3), (2, "12 !", None, "s", 4), (3, None, None, "s", None), (4, "", None, "s", 0)]
    left = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert [r.doc_id for r in left] == [1]
