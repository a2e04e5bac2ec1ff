"""All stages of the corpus pipeline on odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, toxic int, _dropped long, _id long, _times int, row int, times int"


@pytest.fixture()
def labels(spark, scratch_dir):
    spark.createDataFrame([(1, 0), (2, 1), (None, 1), (1, None)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    return scratch_dir


def _stages(spark, docs, tables):
    """Results of all stages, each written and read again."""
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tables).write.parquet(f"{tables}/{number}")
        docs = spark.read.parquet(f"{tables}/{number}")
        yield docs


def test_rows_keep_their_own_place(spark, labels):
    # Made-up texts: without id, sharing an id, equal to another one, empty, null.
    texts = [" ".join(f"{word}{i}" for i in range(40)) for word in "abcdefgh"]
    ids = [None, None, 5, 5, 5, 6, 7, 8]
    rows = [(i, text, "s", 1, 2, 3, 4, 5, 6) for i, text in zip(ids, texts, strict=True)]
    rows += [(5, texts[0], "s", 1, 2, 3, 4, 5, 6), (9, None, "s", 1, 2, 3, 4, 5, 6), (None, "", "s", 1, 2, 3, 4, 5, 6), rows[5]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    toxic, exact, near, mixed, packed = _stages(spark, docs, labels)
    assert toxic.count() == len(rows)
    for result in (exact, near):
        assert result.columns == docs.columns
        assert sorted(row.text or "" for row in result.collect()) == ["", *texts]
    # One source takes one and a half times its words.
    assert {row.text for row in mixed.collect()} <= set(texts) and 8 <= mixed.count() <= 16
    assert mixed.columns == docs.columns
    assert packed.count() >= mixed.count()


def test_no_documents(spark, labels):
    assert all(result.count() == 0 for result in _stages(spark, spark.createDataFrame([], SCHEMA), labels))
