"""Ranking, index, estimates, history merge and catalog join on built data.

All log lines, clients, repositories and keys here are made up for the tests.
"""

from __future__ import annotations

import contextlib
import io
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loglens.operators import approx, catalog, catalog_join, history, index, ingest, metrics
from loglens.operators.ranking import add_rank
from loglens.plans import jobs
from loglens.sources.tables import LOG_HISTORY_SCHEMA
from tests.helpers import crawl_lines, csv_lines, log_line

U = "URL: https://api.github.com"


def _fleet(spark, n=3000, seed=7):
    """Lines from a skewed fleet: one hot client and a few hot repositories."""
    rnd = random.Random(seed)
    lines = []
    for i in range(1, n + 1):
        client = 41 if rnd.random() < 0.3 else rnd.randint(1, 60)
        repo = f"own{rnd.randint(0, 3)}/hot{rnd.randint(0, 2)}" if rnd.random() < 0.4 else \
            f"own{rnd.randint(0, 50)}/r{rnd.randint(0, 400)}"
        if rnd.random() < 0.2:
            msg = f"Failed request. {U}/repos/{repo}, Status: 404, Access: k{rnd.randint(0, 5)}, IP: 0"
        else:
            msg = f"Successful request. {U}/repos/{repo}/pulls?x=1, Remaining: 5"
        stage = "api_client.rb" if rnd.random() < 0.8 else "retriever.rb"
        hour = rnd.randint(0, 23)
        lines.append((i, log_line(msg, client=str(client), stage=stage,
                                  stamp=f"2030-06-0{rnd.randint(1, 7)}T{hour:02d}:05:00+00:00")))
    copies = {i for i in range(1, n + 1) if i % 37 == 0}
    return crawl_lines(spark, lines, copies)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_add_rank_matches_window_rank(spark):
    rnd = random.Random(3)
    rows = [(f"k{i}", rnd.randint(1, 20)) for i in range(2000)]
    df = spark.createDataFrame(rows, "key string, n long").repartition(13)
    order = [F.col("n").desc(), F.col("key").asc()]
    got = {r.key: r.rank for r in add_rank(df, order).collect()}
    want = {r.key: r.rank for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, 2001))


def test_rankings_agree_with_top_answers(spark):
    rows = ingest.log_rows(_fleet(spark))
    ranking = metrics.client_request_ranking(rows).collect()
    top = metrics.top_client_by_requests(rows).collect()[0]
    first = [r for r in ranking if r.rank == 1][0]
    assert (first.download_id, first.n) == (top.download_id, top.n)
    assert sum(r.n for r in ranking) == rows.where(F.col("retrieval_stage") == "api_client.rb") \
        .select("line_id").distinct().count()
    hours = metrics.hour_ranking(rows).collect()
    assert sum(r.n for r in hours) == metrics.log_count(rows).collect()[0].n


def test_index_lookup_reads_one_client(spark, scratch_dir):
    lines = _fleet(spark)
    recs = ingest.log_ingest(lines)
    path = os.path.join(scratch_dir, "index-value")
    index.write_index(recs, path)
    found = index.index_lookup(spark, path, 41)
    plan = _plan(found)
    assert "PartitionFilters: [isnotnull(download_id" in plan and "(download_id#" in plan
    want = sorted(r.line_id for r in recs.where(F.col("download_id") == 41).collect())
    assert sorted(r.line_id for r in found.collect()) == want
    assert index.index_lookup(spark, path, 999).count() == 0
    via_index = index.distinct_repos_via_index(spark, path, 41).collect()[0].n
    by_scan = metrics.distinct_repos_by_client(ingest.log_rows(lines), 41).collect()[0].n
    assert via_index == by_scan
    assert index.read_index(spark, path).count() == recs.count()


def test_a_second_build_replaces_the_first(spark, scratch_dir):
    path = os.path.join(scratch_dir, "index-twice")
    records = ingest.log_ingest(_fleet(spark, n=100))
    index.write_index(records, path)
    index.write_index(records.where("line_id <= 10"), path, layout="bucket", buckets=2)
    assert index.read_index(spark, path).count() == 10


def test_rank_by_count_on_text_and_numbers(spark):
    # 9 before 10, as numbers; ties go to the smaller value.
    lines = [("10", "b.rb"), ("9", "b.rb"), ("9", "a.rb"), ("10", "a.rb"), ("2", "c.rb"), ("7", "a.rb")]
    rows = ingest.log_rows(crawl_lines(spark, [(k + 1, log_line("x", client=c, stage=s)) for k, (c, s) in enumerate(lines)], copies={5}))
    assert sorted(map(tuple, metrics.rank_by_count(rows, "retrieval_stage").collect()), key=lambda r: r[2]) == [
        ("a.rb", 3, 1), ("b.rb", 2, 2), ("c.rb", 1, 3)]
    assert sorted(map(tuple, metrics.rank_by_count(rows, "download_id").collect()), key=lambda r: r[2]) == [
        ("9", 2, 1), ("10", 2, 2), ("2", 1, 3), ("7", 1, 4)]


def test_log_scan_merges_copies_and_keeps_every_line(spark, scratch_dir):
    lines = [(1, log_line("x")), (2, ""), (3, "\tat somewhere"), (4, log_line("x")), (5, "cut off, 20")]
    folder = os.path.join(scratch_dir, "scan")
    crawl_lines(spark, lines, copies={1, 2, 3}).write.parquet(f"{folder}/crawl_lines.parquet")
    assert sorted(map(tuple, jobs.log_scan(spark, folder).collect())) == lines


def test_bucketed_index_lookup(spark, scratch_dir):
    recs = ingest.log_ingest(_fleet(spark))
    path = os.path.join(scratch_dir, "index-bucket")
    index.write_index(recs, path, layout="bucket", buckets=16)
    found = index.index_lookup(spark, path, 41)
    plan = _plan(found)
    assert "PartitionFilters: [isnotnull(key_bucket" in plan
    assert "PushedFilters: [IsNotNull(download_id), EqualTo(download_id,41)]" in plan
    assert found.count() == recs.where(F.col("download_id") == 41).count()


def test_heavy_repositories_exact_set(spark):
    rows = ingest.log_rows(_fleet(spark, n=4000))
    counts = {r.repo: r.n for r in metrics.repo_counts(rows).collect()}
    total = sum(counts.values())
    got = {r.repo: r.n_est for r in approx.approx_repo_counts(rows, support=0.01).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * total} == set(got)
    assert all(got[k] == counts[k] for k in got)


def test_approx_distinct_close(spark):
    rows = ingest.log_rows(_fleet(spark))
    exact = metrics.distinct_repos_by_stage(rows).collect()[0].n
    est = approx.approx_distinct_repos_by_stage(rows).collect()[0].n_est
    assert abs(est - exact) <= 0.05 * exact
    per_client = {r.download_id: r.n for r in metrics.distinct_repos_per_client(rows).collect()}
    est_client = {r.download_id: r.n_est for r in approx.approx_distinct_repos_per_client(rows).collect()}
    assert set(per_client) == set(est_client)
    assert all(abs(est_client[c] - n) <= max(0.05 * n, 1) for c, n in per_client.items())


def test_hour_sample_shares_sum_to_one(spark):
    rows = ingest.log_rows(_fleet(spark))
    shares = approx.approx_busiest_hour_sample(rows, fraction=0.3).collect()
    assert abs(sum(r.share_est for r in shares) - 1.0) < 1e-9
    hours = {r.hour for r in metrics.hour_ranking(rows).collect()}
    assert {r.hour for r in shares} == hours


def test_join_counts_equal_pair_listing(spark):
    lines = crawl_lines(spark, [
        (1, log_line(f"Failed request. {U}/repos/a/x/y")),
        (2, log_line(f"Successful request. {U}/repos/b/x?y=1")),
        (3, log_line(f"Retrying after Failed request. {U}/repos/c/z/q")),
        (4, log_line(f"{U}/repos/c/unlisted/q")),
        (5, log_line(f"{U}/repos/c/X/q")),
    ], copies={1})
    header = "id,url,owner_id,name,language,created_at,forked_from,deleted,updated_at"
    cat = catalog.catalog_ingest(csv_lines(spark, [
        header, "1,u,1,x,Go,c,\\N,0,u", "2,u,2,x,Go,c,\\N,0,u", "3,u,3,z,Go,c,\\N,0,u",
        "4,u,4,lonely,Go,c,\\N,0,u"]))
    rows = ingest.log_rows(lines)
    pairs = catalog_join.log_catalog_join(rows, cat).collect()
    assert len(pairs) == 5  # x listed twice for records 1 and 2, z once for record 3
    assert catalog_join.log_catalog_join_count(rows, cat).collect()[0].n == 5
    assert catalog_join.log_records_in_catalog(rows, cat).collect()[0].n == 3
    top = catalog_join.top_failing_catalog_repo(rows, cat).collect()[0]
    assert (top.repo_name, top.n) == ("x", 2)
    activity = {r.catalog_line_id: (r.records, r.failures)
                for r in catalog_join.catalog_repo_activity(rows, cat).collect()}
    assert activity == {2: (2, 1), 3: (2, 1), 4: (1, 1), 5: (0, 0)}
    quiet = [r.name for r in catalog_join.catalog_repos_without_activity(rows, cat).collect()]
    assert quiet == ["lonely"]


def test_history_merge_is_idempotent(spark, scratch_dir):
    lines = _fleet(spark, n=500)
    recs = ingest.log_ingest(lines)
    path = os.path.join(scratch_dir, "history")
    old = recs.where(F.col("line_id") <= 100).withColumn("rest", F.lit("loaded before")) \
        .withColumn("loaded_at", F.lit("2030-05-01 00:00:00").cast("timestamp"))
    spark.createDataFrame(old.collect(), LOG_HISTORY_SCHEMA).write.parquet(path)
    history.merge_into_history(spark, path, recs)
    first = spark.read.parquet(path)
    n_first = first.count()
    history.merge_into_history(spark, path, recs)
    again = spark.read.parquet(path)
    assert again.count() == n_first == recs.count()
    assert again.select("line_id").distinct().count() == n_first
    kept = again.where(F.col("line_id") <= 100)
    assert kept.where(F.col("rest") != "loaded before").count() == 0


def test_arrival_delay_report_against_brute_force(spark):
    import datetime as dt

    from loglens.operators import summaries
    from loglens.sources.tables import CRAWL_LINES_SCHEMA

    base = dt.datetime(2030, 6, 2, 12, 0, 0)
    rows, want = [], {}
    for i in range(1, 201):
        own_utc = base - dt.timedelta(minutes=7 * i)
        offset_min = 330 if i % 5 == 0 else 0
        wall = own_utc + dt.timedelta(minutes=offset_min)
        sign_text = "+05:30" if offset_min else "+00:00"
        line = log_line("Repo o/n exists", stamp=wall.strftime("%Y-%m-%dT%H:%M:%S") + sign_text)
        arrival = own_utc + dt.timedelta(seconds=30 * i)
        rows.append((i, "node-a" if i % 2 else "node-b", "/log", i, arrival, line))
        if i % 10 == 0:  # a copy arriving later does not change the first arrival
            rows.append((i, "node-a" if i % 2 else "node-b", "/log", i,
                         arrival + dt.timedelta(hours=1), line))
        key = ("node-a" if i % 2 else "node-b", arrival.date())
        want.setdefault(key, []).append(30.0 * i)
    df = spark.createDataFrame(rows, CRAWL_LINES_SCHEMA)
    got = {(r.host, r.arrival_date): r for r in summaries.arrival_delay_report(df, 3000).collect()}
    assert set(got) == set(want)
    for key, delays in want.items():
        r = got[key]
        assert r.records == len(delays)
        assert r.max_delay_seconds == max(delays)
        assert r.late_records == sum(d > 3000 for d in delays)
        assert min(delays) <= r.p50_delay_seconds <= max(delays)


def test_log_by_date_prunes_folders(spark, scratch_dir):
    recs = ingest.log_ingest(_fleet(spark, n=800))
    path = os.path.join(scratch_dir, "log-by-date")
    ingest.write_log_by_date(recs, path)
    assert ingest.read_log_by_date(spark, path).count() == recs.count()
    one_day = ingest.read_log_by_date(spark, path, "2030-06-03", "2030-06-03")
    assert "PartitionFilters: [isnotnull(date" in _plan(one_day)
    want = recs.where(F.to_date("timestamp") == F.lit("2030-06-03").cast("date")).count()
    assert one_day.count() == want > 0


def test_index_stores_copies_of_a_record_once(spark, scratch_dir):
    rows = spark.range(100).selectExpr("id % 50 as line_id", "'INFO' as debug_level", "timestamp_ntz'2030-01-01' as timestamp",
                                       "cast(id % 2 as int) as download_id", "'a.rb' as retrieval_stage", "'x' as rest")
    path = os.path.join(scratch_dir, "index-of-copies")
    index.write_index(rows, path)
    assert sorted(r.line_id for r in index.read_index(spark, path).collect()) == list(range(50))
