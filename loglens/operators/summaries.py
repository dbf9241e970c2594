"""Per-client, per-repository and per-key activity summaries.

Each summary first reduces the rows to one row per ``line_id`` carrying only
the columns it needs, then aggregates; Spark merges every aggregate partially
on the map side, so hot clients and popular repositories are combined before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.layout import fits_typed_layout, offset_seconds, parse_fields
from loglens.functions.messages import failed_prefix
from loglens.operators.ingest import unique_records
from loglens.operators.metrics import distinct_with_missing
from loglens.operators.records import API_STAGE, with_access_key, with_named_repo, with_repo


def client_activity_summary(rows: DataFrame, stage: str = API_STAGE) -> DataFrame:
    """One row per client: records, API requests and failures, repositories, time range."""
    is_api = F.col("retrieval_stage") == F.lit(stage)
    recs = unique_records(with_repo(rows).select(
        "line_id", "download_id", "timestamp", "repo",
        is_api.alias("api"), (is_api & failed_prefix(F.col("rest"))).alias("api_failed")))
    return recs.groupBy("download_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("api").alias("api_requests"),
        F.count_if("api_failed").alias("api_failures"),
        distinct_with_missing("repo").alias("distinct_repos"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))


def repo_activity_summary(rows: DataFrame) -> DataFrame:
    """One row per repository, all stages: records, failures, clients, time range."""
    recs = unique_records(with_named_repo(rows).select(
        "line_id", "repo", "download_id", "timestamp",
        failed_prefix(F.col("rest")).alias("failed")))
    return recs.groupBy("repo").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("failed").alias("failures"),
        F.count_distinct("download_id").alias("clients"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))


def access_key_summary(rows: DataFrame) -> DataFrame:
    """One row per failing access key: failures, clients, stages, time range."""
    recs = unique_records(with_access_key(rows).select(
        "line_id", "access_key", "download_id", "retrieval_stage", "timestamp"))
    return recs.groupBy("access_key").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("download_id").alias("clients"),
        F.count_distinct("retrieval_stage").alias("stages"),
        F.min("timestamp").alias("first_failure"),
        F.max("timestamp").alias("last_failure"))


def repo_first_seen_by_client(rows: DataFrame) -> DataFrame:
    """For each repository, the client that named it first and when.

    All stages; the earliest timestamp wins and ties go to the smallest
    client. One aggregate per repository (the minimum of a struct led by the
    time), merged partially on every map task.
    """
    recs = unique_records(with_named_repo(rows)
                          .select("line_id", "repo", "download_id", "timestamp"))
    first = F.min(F.struct(F.col("timestamp"), F.col("download_id")))
    return (recs.groupBy("repo")
            .agg(first.alias("f"), F.count_distinct("download_id").alias("clients"))
            .select("repo", F.col("f.download_id").alias("first_client"),
                    F.col("f.timestamp").alias("first_seen"), "clients"))


def client_sessions(rows: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each client: runs of records with no gap above ``gap_minutes``.

    Columns ``download_id, session`` (1-based, in time order), ``first_seen``,
    ``last_seen`` and ``records``. Inside one time bucket of ``gap_minutes``
    no gap can exceed the limit, so a session can only start at the first
    record of a bucket, and it does when the client's previous active bucket
    ended more than ``gap_minutes`` earlier. Records are therefore first
    reduced to one row per (client, bucket) with a map-side-merged aggregate;
    the window per client then runs over at most one row per active bucket,
    whatever the number of records of a busy client.
    """
    width = gap_minutes * 60 * 1_000_000
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("timestamp"))
    recs = unique_records(rows.select("line_id", "download_id", "timestamp"))
    buckets = (recs.groupBy("download_id", F.floor(micros / F.lit(width)).alias("bucket"))
               .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
                    F.count(F.lit(1)).alias("n")))
    by_time = Window.partitionBy("download_id").orderBy("bucket")
    gap = F.timestamp_diff("MICROSECOND", F.lag("last").over(by_time), F.col("first"))
    starts = buckets.withColumn("start", F.coalesce(gap > F.lit(width), F.lit(True)).cast("int"))
    numbered = starts.withColumn("session", F.sum("start").over(
        by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    return numbered.groupBy("download_id", "session").agg(
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
        F.sum("n").cast("bigint").alias("records"))


def client_repo_pairs(rows: DataFrame) -> DataFrame:
    """Every (client, repository) pair with its record count and time range."""
    recs = unique_records(with_named_repo(rows)
                          .select("line_id", "download_id", "repo", "timestamp"))
    return recs.groupBy("download_id", "repo").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))


def daily_distinct_repos(rows: DataFrame, stage: str = API_STAGE) -> DataFrame:
    """Per calendar date: distinct repositories the API client requested, and records."""
    recs = unique_records(
        with_named_repo(rows.where(F.col("retrieval_stage") == F.lit(stage)))
        .select("line_id", "repo", F.to_date("timestamp").alias("date")))
    return recs.groupBy("date").agg(F.count_distinct("repo").alias("n"),
                                    F.count(F.lit(1)).alias("records"))


def top_repos_per_client(rows: DataFrame, k: int = 3, stage: str = API_STAGE) -> DataFrame:
    """For each client its ``k`` most requested repositories in API-client records.

    The rank filter over a window lets Spark insert a per-partition group
    limit before the shuffle by client, so a client with millions of
    repositories sends at most ``k`` rows per map task to that shuffle.
    """
    named = (with_named_repo(rows.where(F.col("retrieval_stage") == F.lit(stage))))
    counts = named.groupBy("download_id", "repo").agg(
        F.count_distinct("line_id").cast("bigint").alias("n"))
    w = Window.partitionBy("download_id").orderBy(F.col("n").desc(), F.col("repo").asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= F.lit(k))
            .select("download_id", F.col("rank").cast("int").alias("rank"), "repo", "n"))


# The status part of a failed-request message: ", Status code: 404, Status: Not Found".
_STATUS = r", Status code: (\d+), Status: ([^,]*)"


def failure_status_counts(rows: DataFrame) -> DataFrame:
    """Failed requests per HTTP status code and status text, with their clients.

    Failed requests are records whose message starts with ``Failed``; the
    code and text come from the first ``, Status code: <n>, Status: <text>``
    in the message, and messages without one form the null group.
    """
    code = F.regexp_extract(F.col("rest"), _STATUS, 1)
    text = F.regexp_extract(F.col("rest"), _STATUS, 2)
    failed = unique_records(rows.where(failed_prefix(F.col("rest"))).select(
        "line_id", "download_id",
        F.nullif(code, F.lit("")).try_cast("int").alias("status_code"),
        F.when(F.col("rest").rlike(_STATUS), text).alias("status")))
    return failed.groupBy("status_code", "status").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("download_id").alias("clients"))


def arrival_delay_report(lines: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per host and arrival date: how late records arrived after their own time.

    A record's own time is its wall-clock timestamp with the written offset
    applied; it arrives with its first copy. Delays are in seconds. Quantiles
    are approximate (``percentile_approx``, bounded memory per group); counts
    and the maximum are exact. The figures show how long a stream must wait
    for late lines and for re-sent copies.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    fields = parse_fields(F.col("line"))
    typed = (lines.where(fits_typed_layout(F.col("line")))
             .select("line_id", "host", "received_at", fields["timestamp"].alias("ts"),
                     offset_seconds(F.col("line")).alias("offset"))
             .where(F.col("ts").isNotNull() & fields["download_id"].isNotNull()))
    first = typed.groupBy("line_id", "host", "ts", "offset").agg(
        F.min("received_at").alias("arrived"))
    wall_micros = F.timestamp_diff("MICROSECOND", epoch, F.col("ts"))
    delay = (F.unix_micros(F.col("arrived")) - wall_micros) / F.lit(1e6) + F.col("offset")
    utc_day = F.floor(F.unix_seconds(F.col("arrived")) / F.lit(86400)).cast("int")
    per_record = first.select("host", F.date_from_unix_date(utc_day).alias("arrival_date"),
                              delay.alias("delay"))
    return per_record.groupBy("host", "arrival_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("delay") > F.lit(late_after_seconds)).alias("late_records"),
        F.max("delay").alias("max_delay_seconds"),
        F.percentile_approx("delay", 0.5, 10000).alias("p50_delay_seconds"),
        F.percentile_approx("delay", 0.99, 10000).alias("p99_delay_seconds"))


def resent_line_report(lines: DataFrame) -> DataFrame:
    """Source lines delivered more than once: copies and their arrival range.

    Copies of a line share host, path and line number, so those are grouping
    keys next to ``line_id`` and the whole report is one hash aggregate.
    """
    return (lines.groupBy("line_id", "host", "path", "line_no")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"))
            .where(F.col("copies") > F.lit(1))
            .select("line_id", "copies", "first_received", "last_received",
                    "host", "path", "line_no"))
