"""From raw log lines to typed records.

A shipped line may arrive more than once; every copy of a ``line_id`` carries
the same text. Parsing, per-line filters and derived columns therefore give
the same value on every copy, and the operators here keep copies until a
query has applied its own filters, removing them at the end with one shuffle
on ``line_id`` over the surviving rows only.

* :func:`log_rows`       - typed rows for every copy of every valid line
* :func:`distinct_lines` - one row per ``line_id`` with its raw text
* :func:`log_valid_lines`- raw lines that fit the layout pattern
* :func:`log_ingest`     - the typed record table, one row per valid line id
* :func:`log_rejects`    - quarantine of lines that are not records
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.layout import (
    RECORD_COLUMNS,
    fits_layout,
    fits_typed_layout,
    parse_fields,
)


def _is_record(fields: dict) -> F.Column:
    return fields["timestamp"].isNotNull() & fields["download_id"].isNotNull()


def log_rows(lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed record columns for every line that is a record, copies kept.

    ``lines`` needs ``line_id`` and ``line``. Output columns are
    ``line_id, debug_level, timestamp, download_id, retrieval_stage, rest``
    followed by the ``carry`` columns of ``lines`` (such as ``received_at``).
    """
    fields = parse_fields(F.col("line"))
    return (lines.select("line_id", "line", *carry)
            .where(fits_typed_layout(F.col("line")))
            .select("line_id", *[fields[c].alias(c) for c in RECORD_COLUMNS[1:]], *carry)
            .where(F.col("timestamp").isNotNull() & F.col("download_id").isNotNull()))


def unique_records(rows: DataFrame) -> DataFrame:
    """Keep one row per ``line_id``.

    Every column of ``rows`` must be ``line_id`` or a function of the line
    text, which all copies of a line share; a plain ``distinct`` then keeps
    exactly one row per id, and Spark runs it as a hash aggregate that merges
    copies on the map side.
    """
    return rows.distinct()


def log_ingest(lines: DataFrame) -> DataFrame:
    """The typed log table: one row per ``line_id`` whose line is a record."""
    return unique_records(log_rows(lines))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Every source line once: ``line_id, line``, nothing parsed or dropped."""
    return lines.select("line_id", "line").distinct()


def log_valid_lines(lines: DataFrame) -> DataFrame:
    """Lines whose whole text fits the layout pattern, one row per ``line_id``.

    Only the pattern is checked: a line with id ``x`` or offset ``Z`` is kept
    here although it is not a record.
    """
    return (lines.select("line_id", "line")
            .where(fits_layout(F.col("line")))
            .distinct())


def not_record(line: F.Column) -> F.Column:
    fields = parse_fields(line)
    return ~(fits_typed_layout(line) & F.coalesce(_is_record(fields), F.lit(False)))


def log_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: every ``line_id`` whose line is not a record, once.

    Columns ``line_id, host, path, line_no, line`` as stored; copies of a
    line agree on all of them, so a ``distinct`` removes copies. Together with
    :func:`log_ingest` this holds every distinct ``line_id`` exactly once.
    """
    return (lines.select("line_id", "host", "path", "line_no", "line")
            .where(not_record(F.col("line")))
            .distinct())


def write_log_by_date(records: DataFrame, path: str) -> None:
    """Store typed records under ``path`` in one folder per log date (``date=...``).

    Records are first brought together by date in partitions that Spark sizes at
    run time, so a busy day is written by many tasks.
    """
    dated = records.select(*RECORD_COLUMNS, F.to_date("timestamp").alias("date"))
    (dated.hint("rebalance", "date")
     .sortWithinPartitions("date", "line_id")
     .write.partitionBy("date").mode("errorifexists").parquet(path))


def read_log_by_date(spark, path: str, first_date=None, last_date=None) -> DataFrame:
    """Typed records stored by :func:`write_log_by_date`, optionally for a date range.

    The range is a filter on the partition column, so folders outside it are
    never listed for reading.
    """
    schema = T.StructType([
        T.StructField("line_id", T.LongType()), T.StructField("debug_level", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()), T.StructField("download_id", T.IntegerType()),
        T.StructField("retrieval_stage", T.StringType()), T.StructField("rest", T.StringType()),
        T.StructField("date", T.DateType())])
    df = spark.read.schema(schema).parquet(path)
    if first_date is not None:
        df = df.where(F.col("date") >= F.lit(first_date).cast("date"))
    if last_date is not None:
        df = df.where(F.col("date") <= F.lit(last_date).cast("date"))
    return df
