"""Repository-catalog exports: parsing, validation and the current catalog.

Input is one row per raw CSV line (``line_id, path, line_no, line``); line 1
of every export file is its header. Parsing splits at bare commas, so a
quoted field that holds a comma is split like any other text.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.catalog_fields import catalog_fields, field_count
from loglens.sources.files import CATALOG_FIELDS

CATALOG_COLUMNS = ["line_id", *CATALOG_FIELDS]


def _body(csv_lines: DataFrame) -> DataFrame:
    """All lines but each file's header."""
    return csv_lines.where(F.col("line_no") != F.lit(1))


def catalog_ingest(csv_lines: DataFrame) -> DataFrame:
    """``line_id`` plus the nine text fields of every non-empty, non-header line."""
    fields = catalog_fields(F.col("line"))
    return (_body(csv_lines).where(F.col("line") != F.lit(""))
            .select("line_id", *[fields[c].alias(c) for c in CATALOG_FIELDS]))


def catalog_count(csv_lines: DataFrame) -> DataFrame:
    """One row ``n``: lines other than the headers, empty and malformed ones included."""
    return _body(csv_lines).agg(F.count(F.lit(1)).alias("n"))


def catalog_rejects(csv_lines: DataFrame, expected_fields: int = 9) -> DataFrame:
    """Non-header lines that do not hold exactly nine comma-separated fields."""
    return (_body(csv_lines)
            .select("line_id", "path", "line_no", "line", field_count(F.col("line")).alias("fields"))
            .where(F.col("fields") != F.lit(expected_fields)))


def catalog_duplicate_names(catalog: DataFrame) -> DataFrame:
    """Short names held by more than one catalog row: the cause of join fan-out."""
    return (catalog.where(F.col("name").isNotNull())
            .groupBy("name")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.count_distinct("id").alias("ids"),
                 F.count_distinct("owner_id").alias("owners"))
            .where(F.col("listings") > F.lit(1)))


def catalog_latest(catalog: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Upsert export rows into one current row per repository ``id``.

    The row with the greatest ``updated_at`` (compared as text, null losing
    to any value) wins; remaining ties go to the greatest ``line_id``. Rows
    flagged deleted stay: ``deleted`` is a field, not a filter. ``current``
    is an earlier result to upsert into; the outcome does not depend on the
    order of the inputs, so reruns give the same rows.

    One aggregate per id: the maximum of a struct led by the ordering fields,
    which Spark merges partially on every map task before the shuffle.
    """
    rows = catalog.select(*CATALOG_COLUMNS)
    if current is not None:
        rows = rows.unionByName(current.select(*CATALOG_COLUMNS))
    others = [c for c in CATALOG_FIELDS if c not in ("id", "updated_at")]
    winner = F.max(F.struct(F.col("updated_at"), F.col("line_id"), *[F.col(c) for c in others]))
    return (rows.where(F.col("id").isNotNull())
            .groupBy("id").agg(winner.alias("w"))
            .select("id", F.col("w.line_id").alias("line_id"),
                    *[F.col(f"w.{c}").alias(c) for c in CATALOG_FIELDS if c != "id"]))


def upsert_current(spark: SparkSession, path: str, catalog: DataFrame) -> DataFrame:
    """Bring the stored current catalog at ``path`` up to date with an export, and return it.

    Each upsert writes a new version from the latest one, so a failed run leaves
    the table as it was; running it again with the same export changes no row.
    """
    schema = T.StructType([*catalog_latest(catalog).schema.fields, T.StructField("version", T.IntegerType())])
    try:
        versions = spark.read.schema(schema).parquet(path)
        last = versions.agg(F.max("version")).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    current = None if last is None else versions.where(F.col("version") == F.lit(last))
    version = f"{path}/version={0 if last is None else last + 1}"
    merged = catalog_latest(catalog, current)
    merged.write.mode("overwrite").parquet(version)
    return spark.read.schema(merged.schema).parquet(version)
