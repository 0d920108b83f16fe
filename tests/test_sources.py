"""Typed reads of raw batches, and saving the platform tables."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from compare import spark_rows
from pyspark.sql import functions as F

from crowdspark.plans import jobs
from crowdspark.plans.load import run_load
from crowdspark.schema import PLATFORM_TABLES, RAW_TABLES
from crowdspark.sources.raw import SchemaMismatch, read_raw
from crowdspark.sources.store import read_saved_platform, save_platform


def test_reads_every_raw_table(spark, small_dir):
    counts = {r.table_name: r.row_count for r in jobs.read_raw_batches(spark, small_dir).collect()}
    assert set(counts) == set(RAW_TABLES)
    assert counts["employees"] == 250


def test_missing_column_fails_naming_the_table(spark, scratch):
    spark.createDataFrame([(1, "x")], "id bigint, name string").write.parquet(os.path.join(scratch, "employees.parquet"))
    with pytest.raises(SchemaMismatch, match="employees.*salary"):
        read_raw(spark, scratch, "employees")


def test_lossy_type_fails_and_lossless_widening_reads(spark, scratch):
    spark.createDataFrame([("a", "t", 1.5)], "name string, id string, salary double").write.parquet(
        os.path.join(scratch, "employees.parquet")
    )
    with pytest.raises(SchemaMismatch, match="employees"):
        read_raw(spark, scratch, "employees")
    other = os.path.join(scratch, "other")
    spark.createDataFrame([(7, "n", Decimal("1.50"), "extra")], "id int, name string, salary decimal(9,2), x string").write.parquet(
        os.path.join(other, "employees.parquet")
    )
    df = read_raw(spark, other, "employees")
    assert df.columns == ["id", "name", "salary"]
    assert dict(df.dtypes) == {"id": "bigint", "name": "string", "salary": "decimal(18,2)"}


def test_save_replaces_and_reads_back_typed(spark, small_dir, scratch):
    p = run_load(spark, small_dir, os.path.join(scratch, "state")).platform()
    folder = os.path.join(scratch, "saved")
    save_platform(p.with_tables(backs=p.backs.limit(5)), folder)
    save_platform(p, folder)  # a second save replaces the first
    saved = read_saved_platform(spark, folder)
    for name in PLATFORM_TABLES:
        assert saved[name].schema == p[name].schema
        assert spark_rows(saved[name]) == spark_rows(p[name])
    times = saved.updates.agg(F.min("time")).first()[0]
    assert isinstance(times, dt.datetime)
