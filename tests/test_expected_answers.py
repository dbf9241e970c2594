"""Answers worked out by hand for one small log, made up for the test.

It has ties, requests without a repository, a line sent twice and lines that do
not fit the layout.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from loglens.operators import approx, catalog, catalog_join, index, metrics, records, summaries
from loglens.operators.ingest import log_ingest, log_rows
from loglens.plans import reports
from loglens.streaming import jobs as stream_jobs
from tests.helpers import crawl_lines, csv_lines, log_line

API = "URL: https://api.github.com"
LINES = [
    (1, log_line(f"Successful request. {API}/repos/ann/tool?x=1", client="7")),
    (2, log_line(f"Failed request. {API}/repos/bob/lib?x=1, Status code: 404, Status: Not Found, Access: key2, IP: 1",
                 client="7", level="WARN", stamp="2024-01-01T11:00:00+00:00")),
    (3, log_line(f"Failed request. {API}/repos/ann/tool?x=1, Status code: 502, Status: Bad Gateway, Access: key1, IP: 1",
                 client="3", level="WARN", stamp="2024-01-01T11:30:00+00:00")),
    (4, log_line(f"Successful request. {API}/users/ann?x=1", client="3", stamp="2024-01-02T09:00:00+00:00")),
    (5, log_line("Repo bob/lib exists", client="9", stage="ghtorrent.rb", stamp="2024-01-02T10:00:00+00:00")),
    (6, log_line(f"Retrying after Failed request. {API}/repos/bob/lib?x=1, attempt 2", client="9", stage="retriever.rb")),
    (7, "no log line"),
    (8, ""),
]


@pytest.fixture(scope="module")
def rows(spark):
    return log_rows(crawl_lines(spark, LINES, copies=(2,)))


def got(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_counts(rows):
    assert got(metrics.log_count(rows)) == [(6,)]
    assert got(metrics.warn_count(rows)) == [(2,)]
    # ann/tool, bob/lib and "no repository", which counts as one
    assert got(metrics.distinct_repos_by_stage(rows)) == [(3,)]
    assert got(metrics.distinct_repos_by_client(rows, 3)) == [(2,)]
    assert got(metrics.distinct_repos_by_client(rows, 7)) == [(2,)]


def at(day, hour, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def same(df, want):
    return got(df) == sorted(want, key=str)


def test_grouped_counts(rows):
    assert same(metrics.level_counts(rows), [("INFO", 4), ("WARN", 2)])
    assert same(metrics.stage_level_counts(rows), [
        ("api_client.rb", "INFO", 2), ("api_client.rb", "WARN", 2), ("ghtorrent.rb", "INFO", 1), ("retriever.rb", "INFO", 1)])
    assert same(metrics.client_hour_counts(rows), [(7, 10, 1), (7, 11, 1), (3, 11, 1), (3, 9, 1), (9, 10, 2)])
    assert same(metrics.hourly_level_counts(rows), [
        (at(1, 10), "INFO", 2), (at(1, 11), "WARN", 2), (at(2, 9), "INFO", 1), (at(2, 10), "INFO", 1)])
    assert same(metrics.hourly_failure_share(rows), [(9, 1, 0, 0.0), (10, 3, 0, 0.0), (11, 2, 2, 1.0)])
    assert same(summaries.daily_distinct_repos(rows), [(dt.date(2024, 1, 1), 2, 3)])


def test_rankings_give_ties_to_the_smaller_key(rows):
    assert same(metrics.client_failure_ranking(rows), [(3, 1, 1), (7, 1, 2)])
    assert same(metrics.repo_ranking(rows), [("ann/tool", 2, 1), ("bob/lib", 1, 2)])
    assert same(metrics.access_key_failure_ranking(rows), [("key1", 1, 1), ("key2", 1, 2)])
    assert same(summaries.top_repos_per_client(rows), [(7, 1, "ann/tool", 1), (7, 2, "bob/lib", 1), (3, 1, "ann/tool", 1)])
    assert same(summaries.top_repos_per_client(rows, 1), [(7, 1, "ann/tool", 1), (3, 1, "ann/tool", 1)])


def test_summaries(rows):
    # A client's records without a repository count as one more repository.
    assert same(summaries.client_activity_summary(rows), [
        (7, 2, 2, 1, 2, at(1, 10), at(1, 11)), (3, 2, 2, 1, 2, at(1, 11, 30), at(2, 9)), (9, 2, 0, 0, 2, at(1, 10), at(2, 10))])
    assert same(summaries.repo_activity_summary(rows), [
        ("ann/tool", 2, 1, 2, at(1, 10), at(1, 11, 30)), ("bob/lib", 2, 1, 2, at(1, 10), at(1, 11))])
    assert same(summaries.access_key_summary(rows), [
        ("key1", 1, 1, 1, at(1, 11, 30), at(1, 11, 30)), ("key2", 1, 1, 1, at(1, 11), at(1, 11))])
    assert same(summaries.client_repo_pairs(rows), [
        (7, "ann/tool", 1, at(1, 10), at(1, 10)), (7, "bob/lib", 1, at(1, 11), at(1, 11)),
        (3, "ann/tool", 1, at(1, 11, 30), at(1, 11, 30)), (9, "bob/lib", 1, at(1, 10), at(1, 10))])
    assert same(summaries.repo_first_seen_by_client(rows), [("ann/tool", 7, at(1, 10), 2), ("bob/lib", 9, at(1, 10), 2)])


def test_sessions_end_after_a_longer_gap_only(rows):
    others = [(3, 1, at(1, 11, 30), at(1, 11, 30), 1), (3, 2, at(2, 9), at(2, 9), 1), (9, 1, at(1, 10), at(1, 10), 1), (9, 2, at(2, 10), at(2, 10), 1)]
    assert same(summaries.client_sessions(rows, 59), [(7, 1, at(1, 10), at(1, 10), 1), (7, 2, at(1, 11), at(1, 11), 1), *others])
    assert same(summaries.client_sessions(rows, 60), [(7, 1, at(1, 10), at(1, 11), 2), *others])


def test_lines_sent_again(spark):
    found = summaries.resent_line_report(crawl_lines(spark, LINES, copies=(2, 8))).collect()
    assert sorted((r.line_id, r.copies, r.line_no, r.last_received - r.first_received) for r in found) == [
        (2, 2, 2, dt.timedelta(minutes=5)), (8, 2, 8, dt.timedelta(minutes=5))]


def test_catalog_join_pairs_every_listing(spark, rows):
    lines = csv_lines(spark, ["id,url,owner_id,name,language,created_at,forked_from,deleted,updated_at",
                              "1,u,1,tool,C,2020,\\N,0,2021", "2,u,5,tool,C,2020,\\N,0,2021", "3,u,1,lib,C,2020,\\N,0,2021"])
    listed = catalog.catalog_ingest(lines)
    assert same(catalog.catalog_duplicate_names(listed), [("tool", 2, 2, 2)])
    # One failed record about tool in two listings, and two about lib in one.
    assert same(catalog_join.catalog_name_failure_ranking(rows, listed), [("lib", 2, 1), ("tool", 2, 2)])
    assert same(reports.catalog_join_report(rows, lines, listed), [("3a", None, 3), ("3b", None, 6), ("3c", "lib", 2)])


def test_one_client_by_scan_and_by_index(spark, rows, scratch_dir):
    path = os.path.join(scratch_dir, "expected-index")
    index.write_index(log_ingest(crawl_lines(spark, LINES, copies=(2,))), path)
    assert same(index.index_key_counts(spark, path), [(3, 2), (7, 2), (9, 2)])
    answers = reports.client_repos_answers(metrics.distinct_repos_by_client(rows, 9), index.distinct_repos_via_index(spark, path, 9))
    assert same(answers, [("2b", 2), ("2c", 2)])


def test_streamed_counts(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "expected-stream")
    crawl_lines(spark, LINES, copies=(2,)).write.parquet(f"{folder}/crawl_lines.parquet")
    assert same(stream_jobs.stream_hourly_counts(spark, folder), [(at(1, 10), 2), (at(1, 11), 2), (at(2, 9), 1), (at(2, 10), 1)])
    assert same(stream_jobs.stream_access_key_failures(spark, folder), [("key1", 1), ("key2", 1)])


def test_selections(rows):
    assert got(records.logs_by_stage(rows, "ghtorrent.rb"), "line_id") == [(5,)]
    assert got(records.logs_by_client(rows, 7), "line_id") == [(1,), (2,)]
    assert got(records.failed_access_keys(rows), "line_id", "access_key") == [(2, "key2"), (3, "key1")]


def test_report_gives_ties_to_the_smaller_key(spark, rows):
    report = reports.crawl_log_report(log_ingest(crawl_lines(spark, LINES, copies=(2,))))
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == {
        "1a": (None, 6), "1b": (None, 2), "1c": (None, 3), "1d_requests": ("3", 2), "1d_failures": ("3", 1),
        "1e_hour": ("10", 3), "1e_repo": ("ann/tool", 2), "1f": ("key1", 1)}


def test_heavy_repositories_and_statuses(rows):
    assert got(approx.approx_repo_counts(rows, support=0.5)) == [("ann/tool", 2)]
    assert sorted(r.n_records if "n_records" in r else r[2] for r in summaries.failure_status_counts(rows).collect()) == [1, 1]


def test_an_empty_sample_gives_zero_shares(rows):
    shares = approx.approx_busiest_hour_sample(rows, fraction=0.0).collect()
    assert {r.share_est for r in shares} == {0.0} and len(shares) == 3


def test_catalog_upsert_and_rerun(spark, scratch_dir):
    path = os.path.join(scratch_dir, "current-catalog")
    header = "id,url,owner_id,name,language,created_at,forked_from,deleted,updated_at"
    first = catalog.catalog_ingest(csv_lines(spark, [
        header, "1,u,1,tool,C,2020,\\N,0,2021-01-01", "2,u,1,lib,C,2020,\\N,0,2021-01-01"]))
    second = catalog.catalog_ingest(csv_lines(spark, [header, "2,u,1,lib,Go,2020,\\N,0,2022-01-01", "3,u,1,new,C,2020,\\N,0,2020-01-01"]))
    want = [("1", "C"), ("2", "Go"), ("3", "C")]
    assert got(catalog.upsert_current(spark, path, first), "id", "language") == [("1", "C"), ("2", "C")]
    for _ in range(2):
        assert got(catalog.upsert_current(spark, path, second), "id", "language") == want
