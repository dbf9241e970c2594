"""Inverted index from a record field (by default the client) to its records.

The index is a Parquet dataset with one row per record, written so that a
lookup reads only the files of its key:

* ``layout="value"`` (the default) writes one directory per key value; a
  lookup is a partition-pruned scan of exactly that directory.
* ``layout="bucket"`` writes ``buckets`` directories chosen by a hash of the
  key, files sorted by key, for fields with very many distinct values; a
  lookup reads one directory and skips row groups by their key statistics.

Records are dealt by ranges of folder, key and id before writing, so the hottest key
is written by many tasks. Copies of a record meet in one range, so the same exchange
serves to drop them.

Every build writes to a folder of its own, and a row of settings, written last,
names that folder. So a build that was stopped midway is never read and blocks no
later one, and builds at the same time do not disturb each other.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.layout import RECORD_COLUMNS
from loglens.operators.metrics import distinct_with_missing
from loglens.operators.records import with_repo

INDEX_COLUMNS = ["download_id", "line_id", "debug_level", "timestamp",
                 "retrieval_stage", "rest"]

RECORD_TYPES = {
    "line_id": T.LongType(),
    "debug_level": T.StringType(),
    "timestamp": T.TimestampNTZType(),
    "download_id": T.IntegerType(),
    "retrieval_stage": T.StringType(),
    "rest": T.StringType(),
}

BUCKET_COL = "key_bucket"


def _bucket_of(key, buckets: int):
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def index_schema(field: str = "download_id", layout: str = "value") -> T.StructType:
    cols = [field, *[c for c in RECORD_COLUMNS if c != field]]
    fields = [T.StructField(c, RECORD_TYPES[c]) for c in cols]
    if layout == "bucket":
        fields.append(T.StructField(BUCKET_COL, T.IntegerType()))
    return T.StructType(fields)


def write_index(records: DataFrame, path: str, field: str = "download_id",
                layout: str = "value", buckets: int = 256, max_records_per_file: int = 5_000_000) -> None:
    """Write the index of ``records`` under ``path``, in the place of an earlier one. Equal rows are stored once."""
    if layout not in ("value", "bucket"):
        raise ValueError(f"unknown index layout {layout!r}")
    rows = records.select(field, *[c for c in RECORD_COLUMNS if c != field])
    build, folder = f"records-{uuid.uuid4().hex}", field
    if layout == "bucket":
        folder = BUCKET_COL
        rows = rows.withColumn(BUCKET_COL, _bucket_of(F.col(field), buckets))
    order = list(dict.fromkeys([folder, field, "line_id"]))
    (rows.repartitionByRange(*order).distinct().sortWithinPartitions(*order)
     .write.option("maxRecordsPerFile", max_records_per_file).partitionBy(folder)
     .parquet(f"{path}/{build}"))
    settings = records.sparkSession.range(1).select(
        F.lit(field).alias("field"), F.lit(layout).alias("layout"), F.lit(buckets).alias("buckets"), F.lit(build).alias("build"),
        F.current_timestamp().alias("built_at"))
    settings.write.mode("append").parquet(f"{path}/settings")


def _settings(spark: SparkSession, path: str) -> Row:
    """The settings of the last complete build."""
    schema = "field string, layout string, buckets int, build string, built_at timestamp"
    return spark.read.schema(schema).parquet(f"{path}/settings").orderBy(F.desc("built_at"), "build").first()


def index_exists(spark: SparkSession, path: str) -> bool:
    """Whether a complete index lies at ``path``."""
    try:
        return _settings(spark, path) is not None
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return _records(spark, path, _settings(spark, path))


def _records(spark: SparkSession, path: str, settings: Row) -> DataFrame:
    return spark.read.schema(index_schema(settings.field, settings.layout)).parquet(f"{path}/{settings.build}")


def index_lookup(spark: SparkSession, path: str, value) -> DataFrame:
    """All records stored under one key; an absent key gives no rows.

    The value is cast to the key column's type before it is compared or
    hashed, so an int and a long spelling of the same key find the same files.
    """
    found = _settings(spark, path)
    key = F.lit(value).cast(RECORD_TYPES[found.field])
    hit = F.col(found.field) == key
    if found.layout == "bucket":
        hit = (F.col(BUCKET_COL) == _bucket_of(key, found.buckets)) & hit
    return _records(spark, path, found).where(hit).select(found.field, *[c for c in RECORD_COLUMNS if c != found.field])


def index_key_counts(spark: SparkSession, path: str) -> DataFrame:
    """``key, n_records``: every key of a stored index with its number of records."""
    field = _settings(spark, path).field
    return read_index(spark, path).groupBy(F.col(field).alias("key")).agg(F.count(F.lit(1)).alias("n_records"))


def distinct_repos_via_index(spark: SparkSession, path: str, client: int = 22) -> DataFrame:
    """One row ``n``: a client's distinct repositories, read through the index."""
    return with_repo(index_lookup(spark, path, client)).agg(distinct_with_missing("repo").alias("n"))
