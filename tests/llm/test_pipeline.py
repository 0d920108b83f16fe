"""The whole pipeline over the small tables, and each stage on odd rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_the_last_gives_ids(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_dir).cache()
        assert after.schema.names == documents.schema.names, name
        assert 0 < after.count() <= docs.count()
        assert after.select("doc_id").distinct().count() == after.count()
        docs = after
    ids = corpus_pipeline.encode(spark, docs, small_dir)
    assert ids.filter("size(ids) > 0").count() == docs.filter("text > ''").count()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_nulls_copies_and_no_rows(spark, data_root, name, stage):
    folder = os.path.join(data_root, "sf0.001")
    schema = spark.read.parquet(f"{folder}/documents.parquet").schema
    rows = spark.createDataFrame(
        [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "same text here", "en", "a", 14), (4, "same text here", None, "b", 14)],
        "doc_id long, text string, lang string, source string, n_chars int",
    )
    rows = rows.select(*(F.col(f.name).cast(f.dataType) for f in schema))
    assert stage(spark, rows, folder).count() in (3, 4) if name != "quality classifier" else stage(spark, rows, folder).count() <= 4
    assert stage(spark, rows.limit(0), folder).count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_leave_columns_that_share_a_name_with_theirs(spark, small_dir, name, stage):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(60)
    own = {c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in ("score", "spans", "fixed", "long", "kept", "ids", "value")}
    after = stage(spark, docs.withColumns(own), small_dir).collect()
    assert after and all(row[c] == f"{c}{row.doc_id}" for row in after for c in own)


def test_one_of_repeated_rows_stays(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(20).cache()
    after = corpus_pipeline.drop_near_duplicates(spark, docs.union(docs), small_dir)
    assert after.schema.names == docs.schema.names
    assert sorted(after.collect()) == sorted(corpus_pipeline.drop_near_duplicates(spark, docs, small_dir).collect())
