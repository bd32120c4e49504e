"""The corpus pipeline over stored tables: what each stage keeps and returns."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, data_dir, tmp_dir):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, labels = docs.columns, spark.read.parquet(f"{tables}/labels.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tables).write.parquet(f"{tmp_dir}/{number}")
        after = spark.read.parquet(f"{tmp_dir}/{number}")
        if number < 4:
            assert after.columns == columns
            assert after.exceptAll(docs).count() == 0 or name.startswith("mixing")
            assert 0 < after.select("doc_id").distinct().count() < docs.count() or docs.count() < 200
        if number < 2:
            column, bad = [("quality", 0), ("toxic", 1)][number]
            gone = docs.join(after, "doc_id", "left_anti").join(labels, "doc_id")
            assert gone.where(f"{column} != {bad}").count() <= 1
        docs = after
    assert "text" not in docs.columns and docs.where("octet_length(ids) = 0").count() == 0


def kept_and_mixed(spark, rows):
    """Ids and texts after near-duplicates are dropped, and after mixing those."""
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    mixed = corpus_pipeline.mix_by_weight(spark, kept, "")
    return [sorted(((r.doc_id, r.text) for r in t.collect()), key=str) for t in (kept, mixed)]


# Texts made up for the tests, all unlike each other.
TEXTS = [" ".join(f"{word}{i}" for word in "river mill bread road weather people morning quiet".split()) for i in range(6)]


def test_repeated_rows_and_ids(spark):
    """Equal rows count once, and different texts under one id are documents of their own."""
    rows = [(1, TEXTS[0], "a")] * 4 + [(2, TEXTS[0], "a"), (2, TEXTS[1], "a"), (3, TEXTS[2], "a"), (3, TEXTS[3], "a")]
    expected = [(1, TEXTS[0]), (2, TEXTS[1]), (3, TEXTS[2]), (3, TEXTS[3])]
    assert kept_and_mixed(spark, rows) == [expected, expected]


def test_null_ids(spark):
    """Documents without an id are deduplicated and mixed like any other."""
    rows = [(None, TEXTS[0], "a"), (None, TEXTS[0], "a"), (None, TEXTS[1], "a"), (5, TEXTS[1], "a"), (None, TEXTS[2], "a")]
    expected = sorted([(None, TEXTS[0]), (5, TEXTS[1]), (None, TEXTS[2])], key=str)
    assert kept_and_mixed(spark, rows) == [expected, expected]


def test_other_columns_pass_through(spark, data_dir):
    """Columns named like those that operators add keep their values, also in an empty table."""
    tables = f"{data_dir}/sf0.001"
    names = ["__text", "__score", "__row", "score", "scored_text", "row_hash", "kept_id", "kept_row", "count", "bits"]
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumns({c: F.concat(F.lit(c), "doc_id") for c in names})
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        assert stage(spark, docs.limit(0), tables).collect() == []
        after = stage(spark, docs, tables)
        assert number == 4 or after.columns == docs.columns
        assert after.count() == after.where(" and ".join(f"`{c}` = concat('{c}', doc_id)" for c in names)).count() > 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_run_equals_itself(spark, data_dir):
    first, second = (corpus_pipeline.run(spark, f"{data_dir}/sf0.001") for _ in range(2))
    assert first.exceptAll(second).count() == second.exceptAll(first).count() == 0 < first.count()
