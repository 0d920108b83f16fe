"""Intermediate tables kept in the session's shared folder.

An executor can be lost at any time.  A table that several later steps read is
therefore written once to the folder named by ``spark.checkpoint.dir`` and read
back, which also cuts its lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from crowdspark.sources.store import work_root


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and return it as read from there."""
    spark = df.sparkSession
    path = f"{work_root(spark)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
