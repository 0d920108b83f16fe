"""Typed scans of the raw batches.

Each raw table is read with its declared column names and types.  The stored
Parquet schema is compared with the declared one first: a missing column, or
a stored type that cannot be widened to the declared type without loss, fails
the job and names the table.  Extra stored columns are ignored, and the scan
reads only the declared columns so Parquet column pruning applies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdspark.schema import RAW_SCHEMAS, RAW_TABLES


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or stores a type that would lose data."""


_INTEGRAL_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


def widens_losslessly(stored: T.DataType, declared: T.DataType) -> bool:
    """True when every value of ``stored`` is exactly representable in ``declared``."""
    if stored == declared:
        return True
    if isinstance(declared, T.LongType | T.IntegerType | T.ShortType) and type(stored) in _INTEGRAL_WIDTH:
        return _INTEGRAL_WIDTH[type(stored)] <= _INTEGRAL_WIDTH[type(declared)]
    if isinstance(declared, T.DecimalType):
        if isinstance(stored, T.DecimalType):
            return stored.scale <= declared.scale and (
                stored.precision - stored.scale <= declared.precision - declared.scale
            )
        if type(stored) in _INTEGRAL_WIDTH:
            digits = {1: 3, 2: 5, 4: 10, 8: 19}[_INTEGRAL_WIDTH[type(stored)]]
            return digits <= declared.precision - declared.scale
        return False
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return widens_losslessly(stored.elementType, declared.elementType)
    if isinstance(declared, T.StringType):
        return isinstance(stored, T.StringType | T.VarcharType | T.CharType)
    return False


def conform(df: DataFrame, name: str, declared: T.StructType) -> DataFrame:
    """Select the declared columns of ``df`` cast to the declared types."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in stored]
    if missing:
        raise SchemaMismatch(f"table {name}: missing column(s) {', '.join(missing)}")
    lossy = [
        f"{f.name} ({stored[f.name].simpleString()} -> {f.dataType.simpleString()})"
        for f in declared.fields
        if not widens_losslessly(stored[f.name], f.dataType)
    ]
    if lossy:
        raise SchemaMismatch(f"table {name}: type(s) cannot be read without loss: {', '.join(lossy)}")
    return df.select(
        [
            F.col(f.name) if stored[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in declared.fields
        ]
    )


def raw_path(raw_dir: str, name: str) -> str:
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read one raw batch with its declared schema."""
    declared = RAW_SCHEMAS[name]
    return conform(spark.read.parquet(raw_path(raw_dir, name)), name, declared)


@dataclass(frozen=True)
class RawBatches:
    """The nine raw batches of one load."""

    employees: DataFrame
    project_types: DataFrame
    signups: DataFrame
    verifies: DataFrame
    projects: DataFrame
    pledges: DataFrame
    refunds: DataFrame
    refund_requests: DataFrame
    updates: DataFrame

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


def read_raw_batches(spark: SparkSession, raw_dir: str) -> RawBatches:
    return RawBatches(**{name: read_raw(spark, raw_dir, name) for name in RAW_TABLES})


def raw_row_counts(raw: RawBatches) -> DataFrame:
    """One row per raw table: table_name and row_count (copies included)."""
    parts = [
        raw[name].groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in RAW_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
