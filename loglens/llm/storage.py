"""Folders for intermediate tables that every executor can reach."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loglens.session import checkpoint_base


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under the session's shared storage."""
    return f"{checkpoint_base(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    This cuts the lineage: an executor lost later costs only its own tasks. It
    also gives Spark the table's real size, so that small tables are broadcast
    in joins and large ones are not.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
