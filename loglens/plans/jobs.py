"""End-to-end jobs: each takes a session and the folder holding the tables.

A job reads ``crawl_lines``, ``repo_csv_lines`` and/or ``log_history`` from
``folder`` and returns its result as a DataFrame. Jobs whose product is a
stored table (the typed log, the quarantine, the client index, the current
catalog, the merged history) write it to a fresh folder under the session's
checkpoint folder and return the table read back.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import (
    approx,
    backtraces,
    catalog,
    catalog_join,
    crawl_plan as plan,
    daily_summary,
    families,
    history,
    index,
    ingest,
    metrics,
    outages,
    overlap,
    pseudonyms,
    purge,
    records,
    repo_sketches,
    requests,
    similar_names,
    summaries,
    templates,
    word_index,
)
from loglens.plans import reports
from loglens.session import checkpoint_base, materialize, work_path
from loglens.sources.tables import read_crawl_lines, read_log_history, read_repo_csv_lines

DEFAULT_CLIENT = 22
DEFAULT_STAGE = records.API_STAGE
SEARCHED_WORDS = ("failed", "commits", "gateway")


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every copy of every valid line (copies removed later)."""
    return ingest.log_rows(read_crawl_lines(spark, folder))


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_ingest(read_repo_csv_lines(spark, folder))


def _stored_records(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The typed log table, stored once for jobs that read it several times."""
    return materialize(ingest.log_ingest(read_crawl_lines(spark, folder)), name)


def _new_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the log that the history lacks."""
    return history.new_history_rows(read_log_history(spark, folder), ingest.log_ingest(read_crawl_lines(spark, folder)))


def _all_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the history and the log, each once; ``is_new`` marks those that the history lacks."""
    return read_log_history(spark, folder).withColumn("is_new", F.lit(False)).unionByName(
        _new_records(spark, folder).withColumn("is_new", F.lit(True)))


# --- scans and ingestion --------------------------------------------------------

def log_scan(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.distinct_lines(read_crawl_lines(spark, folder))


def log_valid_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.log_valid_lines(read_crawl_lines(spark, folder))


def log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_records(spark, folder, "log")


def log_ingest_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """The typed log stored by log date; returns the stored table with its ``date``."""
    path = work_path(spark, "log-by-date")
    ingest.write_log_by_date(ingest.log_ingest(read_crawl_lines(spark, folder)), path)
    return ingest.read_log_by_date(spark, path)


def log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(ingest.log_rejects(read_crawl_lines(spark, folder)), "log-rejects")


def catalog_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(_catalog(spark, folder), "catalog")


def catalog_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_rejects(read_repo_csv_lines(spark, folder))


def catalog_latest(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.upsert_current(spark, work_path(spark, "catalog-current"), _catalog(spark, folder))


def catalog_count(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_count(read_repo_csv_lines(spark, folder))


def catalog_duplicate_names(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_duplicate_names(_catalog(spark, folder))


def log_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the new records into a copy of the history, which stays as it was."""
    path = work_path(spark, "history")
    read_log_history(spark, folder).write.parquet(path)
    history.merge_into_history(spark, path, ingest.log_ingest(read_crawl_lines(spark, folder)))
    return spark.read.parquet(path).select(*history.HISTORY_COLUMNS)


# --- projections and filters ----------------------------------------------------

def log_repos(spark: SparkSession, folder: str) -> DataFrame:
    return records.log_repos(_rows(spark, folder))


def log_repo_names(spark: SparkSession, folder: str) -> DataFrame:
    return records.log_repo_names(_rows(spark, folder))


def failed_access_keys(spark: SparkSession, folder: str) -> DataFrame:
    return records.failed_access_keys(_rows(spark, folder))


def logs_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    return records.logs_by_stage(_rows(spark, folder), DEFAULT_STAGE)


def logs_by_client(spark: SparkSession, folder: str) -> DataFrame:
    return records.logs_by_client(_rows(spark, folder), DEFAULT_CLIENT)


def failed_requests_prefix(spark: SparkSession, folder: str) -> DataFrame:
    return records.failed_requests_prefix(_rows(spark, folder))


def failed_requests_contains(spark: SparkSession, folder: str) -> DataFrame:
    return records.failed_requests_contains(_rows(spark, folder))


# --- counts -----------------------------------------------------------------------

def log_count(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.log_count(_rows(spark, folder))


def warn_count(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.warn_count(_rows(spark, folder))


def level_counts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.level_counts(_rows(spark, folder))


def stage_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.stage_level_counts(_rows(spark, folder))


def client_hour_counts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.client_hour_counts(_rows(spark, folder))


def hourly_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.hourly_level_counts(_rows(spark, folder))


def hourly_failure_share(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.hourly_failure_share(_rows(spark, folder))


def distinct_repos_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.distinct_repos_by_stage(_rows(spark, folder), DEFAULT_STAGE)


def distinct_repos_by_client(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.distinct_repos_by_client(_rows(spark, folder), DEFAULT_CLIENT)


def distinct_repos_per_client(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.distinct_repos_per_client(_rows(spark, folder))


def daily_distinct_repos(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.daily_distinct_repos(_rows(spark, folder))


# --- rankings and top answers -------------------------------------------------------

def rank_by_count(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.rank_by_count(_rows(spark, folder), "retrieval_stage")


def client_request_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.client_request_ranking(_rows(spark, folder))


def client_failure_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.client_failure_ranking(_rows(spark, folder))


def hour_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.hour_ranking(_rows(spark, folder))


def repo_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.repo_ranking(_rows(spark, folder))


def access_key_failure_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.access_key_failure_ranking(_rows(spark, folder))


def top_client_by_requests(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.top_client_by_requests(_rows(spark, folder))


def top_client_by_failures(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.top_client_by_failures(_rows(spark, folder))


def busiest_hour(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.busiest_hour(_rows(spark, folder))


def busiest_repo(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.busiest_repo(_rows(spark, folder))


def top_failing_access_key(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.top_failing_access_key(_rows(spark, folder))


def top_repos_per_client(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.top_repos_per_client(_rows(spark, folder), 3)


# --- summaries ------------------------------------------------------------------------

def client_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.client_activity_summary(_rows(spark, folder))


def repo_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.repo_activity_summary(_rows(spark, folder))


def access_key_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.access_key_summary(_rows(spark, folder))


def repo_first_seen_by_client(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.repo_first_seen_by_client(_rows(spark, folder))


def client_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.client_sessions(_rows(spark, folder), 30)


def client_repo_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.client_repo_pairs(_rows(spark, folder))


def failure_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.failure_status_counts(_rows(spark, folder))


def arrival_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.arrival_delay_report(read_crawl_lines(spark, folder))


def message_templates(spark: SparkSession, folder: str) -> DataFrame:
    """The patterns behind all messages, with counts in the history and in the new log."""
    return templates.message_templates(_all_records(spark, folder))


def message_search(spark: SparkSession, folder: str) -> DataFrame:
    """Index the words of all messages, and find the records about failed requests for commits at a bad gateway."""
    path = work_path(spark, "word-index")
    word_index.write_word_index(_all_records(spark, folder), path)
    return word_index.search_messages(spark, path, *SEARCHED_WORDS)


def client_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of clients that share a fifth of their repositories or more."""
    return overlap.client_overlap(_rows(spark, folder))


def daily_summary_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store a summary of the history by date and stage, then add the new log to it."""
    path = work_path(spark, "daily-summary")
    daily_summary.refresh_daily_summary(spark, path, read_log_history(spark, folder))
    daily_summary.refresh_daily_summary(spark, path, materialize(_new_records(spark, folder), "new-records"))
    return daily_summary.read_daily_summary(spark, path)


def rolling_distinct_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct repositories of the last 7 and 30 days, from one stored sketch per date."""
    sketches = materialize(repo_sketches.daily_repo_sketches(_all_records(spark, folder)), "repo-sketches")
    return repo_sketches.rolling_distinct_repos(sketches)


def resent_line_report(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.resent_line_report(read_crawl_lines(spark, folder))


# --- API requests ---------------------------------------------------------------------------

def api_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """The typed request table, stored for the reports that read it."""
    return materialize(requests.api_request_log(_rows(spark, folder)), "requests")


def api_health_report(spark: SparkSession, folder: str) -> DataFrame:
    return requests.api_health_report(requests.api_request_log(_rows(spark, folder)))


def redundant_requests(spark: SparkSession, folder: str) -> DataFrame:
    return requests.redundant_requests(api_request_log(spark, folder))


def failed_request_recovery(spark: SparkSession, folder: str) -> DataFrame:
    return requests.failed_request_recovery(api_request_log(spark, folder))


def client_outages(spark: SparkSession, folder: str) -> DataFrame:
    """When each client's requests failed most beyond a tenth, and how many did."""
    return outages.client_outages(api_request_log(spark, folder))


def unlisted_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog entries close to requested repository names that the catalog lacks."""
    return similar_names.unlisted_name_matches(requests.api_request_log(_rows(spark, folder)), _catalog(spark, folder))


def fork_family_activity(spark: SparkSession, folder: str) -> DataFrame:
    """API requests rolled up from forks to the original repository."""
    current = materialize(catalog.catalog_latest(_catalog(spark, folder)), "catalog-current")
    return families.fork_family_activity(current, requests.api_request_log(_rows(spark, folder)))


def recrawl_list(spark: SparkSession, folder: str) -> DataFrame:
    """Repositories due for a crawl, by the current catalog and all requests in history and log."""
    seen = requests.api_request_log(_all_records(spark, folder))
    return requests.recrawl_list(catalog.catalog_latest(_catalog(spark, folder)), seen)


def crawl_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Each repository of the crawl with its one client, stored so that a client reads its part alone."""
    path = work_path(spark, "crawl-plan")
    seen = materialize(requests.api_request_log(_all_records(spark, folder)), "requests")
    plan.write_crawl_plan(plan.crawl_plan(seen), path)
    return plan.read_crawl_plan(spark, path)


def deleted_repo_purge(spark: SparkSession, folder: str) -> DataFrame:
    """The history, brought up to date, without any record about a deleted repository."""
    gone = materialize(purge.deleted_repos(catalog.catalog_latest(_catalog(spark, folder))), "deleted-repos")
    path = work_path(spark, "purged-history")
    purge.without_repos(read_log_history(spark, folder), gone).write.parquet(path)
    purge.merge_without_repos(spark, path, materialize(_new_records(spark, folder), "new-records"), gone)
    return spark.read.parquet(path).select(*history.HISTORY_COLUMNS)


def error_backtraces(spark: SparkSession, folder: str) -> DataFrame:
    """Each log record that a backtrace follows, with the lines of the backtrace."""
    return backtraces.error_backtraces(read_crawl_lines(spark, folder))


def log_pseudonymize(spark: SparkSession, folder: str) -> DataFrame:
    """A shareable copy of the typed log, with a key that is new for each copy and not kept."""
    log = ingest.log_ingest(read_crawl_lines(spark, folder))
    return materialize(pseudonyms.log_pseudonymize(log, secrets.token_hex(32)), "shared-log")


# --- catalog join -----------------------------------------------------------------------

def log_catalog_join(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_join.log_catalog_join(_rows(spark, folder), _catalog(spark, folder))


def log_catalog_join_count(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_join.log_catalog_join_count(_rows(spark, folder), _catalog(spark, folder))


def log_records_in_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_join.log_records_in_catalog(_rows(spark, folder), _catalog(spark, folder))


def top_failing_catalog_repo(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_join.top_failing_catalog_repo(_rows(spark, folder), _catalog(spark, folder))


def catalog_name_failure_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_join.catalog_name_failure_ranking(_rows(spark, folder), _catalog(spark, folder))


def catalog_repo_activity(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_join.catalog_repo_activity(_rows(spark, folder), _catalog(spark, folder))


def catalog_repos_without_activity(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_join.catalog_repos_without_activity(_rows(spark, folder),
                                                       _catalog(spark, folder))


# --- client index ----------------------------------------------------------------------------

def client_index(spark: SparkSession, folder: str) -> str:
    """The path of the client index of ``crawl_lines``, built only if its files have changed since the last time."""
    lines = read_crawl_lines(spark, folder)
    files = lines.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*files.columns)).alias("files")).first()
    path = f"{checkpoint_base(spark)}/loglens-work/client-index-{state.n}-{state.files or 0}"
    if not index.index_exists(spark, path):
        index.write_index(ingest.log_rows(lines), path, "download_id")
    return path


def client_index_build(spark: SparkSession, folder: str) -> DataFrame:
    return index.read_index(spark, client_index(spark, folder)).select(*index.INDEX_COLUMNS)


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build the client index and list its keys with their record counts."""
    return index.index_key_counts(spark, client_index(spark, folder))


def index_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return index.index_lookup(spark, client_index(spark, folder), DEFAULT_CLIENT)


def distinct_repos_via_index(spark: SparkSession, folder: str) -> DataFrame:
    return index.distinct_repos_via_index(spark, client_index(spark, folder), DEFAULT_CLIENT)


# --- reports -----------------------------------------------------------------------------------

def crawl_log_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.crawl_log_report(_stored_records(spark, folder, "report-log"))


def client_repos_report(spark: SparkSession, folder: str) -> DataFrame:
    path = client_index(spark, folder)
    by_scan = metrics.distinct_repos_by_client(_rows(spark, folder), DEFAULT_CLIENT)
    via_index = index.distinct_repos_via_index(spark, path, DEFAULT_CLIENT)
    return reports.client_repos_answers(by_scan, via_index)


def catalog_join_report(spark: SparkSession, folder: str) -> DataFrame:
    recs = _stored_records(spark, folder, "report-log")
    csv_lines = read_repo_csv_lines(spark, folder)
    return reports.catalog_join_report(recs, csv_lines, catalog.catalog_ingest(csv_lines))


# --- estimates ------------------------------------------------------------------------------------

def approx_distinct_repos_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_repos_by_stage(_rows(spark, folder), DEFAULT_STAGE)


def approx_distinct_repos_per_client(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_repos_per_client(_rows(spark, folder))


def approx_repo_counts(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_repo_counts(_rows(spark, folder))


def approx_busiest_hour_sample(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_busiest_hour_sample(_rows(spark, folder), 0.01)

