"""Backtraces, purged histories, the crawl plan, rankings and scans, on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from loglens.operators import backtraces, crawl_plan, purge
from loglens.operators.ingest import distinct_lines, log_ingest
from loglens.operators.metrics import rank_by_count
from loglens.sources.tables import CRAWL_LINES_SCHEMA, LOG_HISTORY_SCHEMA
from tests.helpers import T0, crawl_lines, log_line

API = "https://api.example.org/repos"


def test_scan_merges_copies_and_keeps_odd_lines(spark):
    lines = [(1, "a"), (2, ""), (3, "a"), (4, "\tno record"), (5, log_line("x"))]
    got = distinct_lines(crawl_lines(spark, lines, copies=(1, 2, 5)))
    assert sorted(map(tuple, got.collect())) == lines


def test_ranks_with_ties(spark):
    rows = [("b", 10)] * 3 + [("a", 9)] * 3 + [("c", 9), (None, None)]
    table = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "line_id long, retrieval_stage string, download_id int")
    by_text = [tuple(r) for r in rank_by_count(table, "retrieval_stage").collect()]
    by_number = [tuple(r) for r in rank_by_count(table, "download_id").collect()]
    assert sorted(r for r in by_text if r[0] is not None) == [("a", 3, 1), ("b", 3, 2), ("c", 1, 3)]
    assert sorted(r for r in by_number if r[0] is not None) == [("10", 3, 2), ("9", 4, 1)]


def test_backtraces_follow_their_record(spark, monkeypatch):
    monkeypatch.setattr(backtraces, "BLOCK_LINES", 7)
    rng = random.Random(3)
    rows, want = [], {}
    for path in ("a.log", "b.log"):
        owner = None
        for no in range(1, 120):
            line_id = len(rows) + 1000 * rng.randint(0, 9)
            line = rng.choice([log_line(f"m{no}"), "\tfrom x.rb:1", "\tfrom x.rb:1", "\tfrom y.rb:2", "not a record", ""])
            if no in range(40, 70):  # a trace longer than a block
                line = f"\tfrom z.rb:{no}"
            rows.append((line_id, "h", path, no, T0 + dt.timedelta(seconds=rng.randint(0, 99)), line))
            if line.startswith("INFO"):
                owner = line_id
            elif line.startswith("\t") and owner is not None:
                want.setdefault(owner, []).append(line)
    copies = [(*r[:4], T0 + dt.timedelta(hours=1), r[5]) for r in rows[::5]]
    rng.shuffle(rows)
    got = backtraces.error_backtraces(spark.createDataFrame(rows + copies, CRAWL_LINES_SCHEMA)).collect()
    assert len(got) == len(want) and {r.line_id: r.trace for r in got} == want
    assert backtraces.error_backtraces(spark.createDataFrame([], CRAWL_LINES_SCHEMA)).count() == 0


def test_records_about_deleted_repositories_go_for_good(spark, scratch_dir):
    urls = [f"{API}/Ann/Tool", f"{API}/bo/x.y", f"{API}/c d/e, f", f"{API}//empty", f"{API}/z/\\Q.*", "no url", None]
    catalog = spark.createDataFrame([(u, "1") for u in urls] + [(f"{API}/kept/repo", "0"), (f"{API}/kept/too", None)],
                                    "url string, deleted string")
    gone = purge.deleted_repos(catalog)
    repos = {r.repo for r in gone.collect()}
    assert repos == {"ann/tool", "bo/x.y", "c d/e, f", "z/\\q.*"}
    messages = [f"Failed request. URL: {API}/ann/TOOL/issues?p=1", "ann/tool, gone", "Repo ANN/tool", "x ann/tool\n", "ann/toolbox",
                "joann/tool", "ann/tool.", "other/tool", "ann/other", "bo/x.y?a", "bo/xzy", "in c d/e, f now", "c d/e", "d/e, f",
                "z/\\q.*", "z/abc", "kept/repo", "", None, "/", "a//b", "?ann/tool", "//ann/tool/", "É ann/tool"]

    def about(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return any(re.search(r"(?:\A|[ /])" + re.escape(r) + r"(?:\Z|[ ,/?])", text) for r in repos)

    stamp = dt.datetime(2024, 1, 1)
    history = spark.createDataFrame([(k, "INFO", stamp, 1, "s.rb", m, stamp) for k, m in enumerate(messages)], LOG_HISTORY_SCHEMA)
    kept = {k for k, m in enumerate(messages) if not about(m)}
    path = f"{scratch_dir}/purged"
    purge.without_repos(history, gone).write.parquet(path)
    for _ in range(2):  # loading the purged records again brings none back
        assert sorted(r.line_id for r in spark.read.parquet(path).collect()) == sorted(kept)
        purge.merge_without_repos(spark, path, history, gone)
    new = log_ingest(crawl_lines(spark, [(900, log_line("Repo ann/tool")), (901, log_line("Repo ann/new"))]))
    purge.merge_without_repos(spark, path, new, gone)
    assert {r.line_id for r in spark.read.parquet(path).collect()} == kept | {901}


def test_plan_shares_out_the_work(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(crawl_plan, "BUCKETS", 5)
    rng = random.Random(8)
    rows = [(rng.randint(1, 6), f"{API}/o/r{int(rng.paretovariate(1)) % 50}?p={rng.randint(1, 30)}", True) for _ in range(900)]
    rows += [(9, f"{API}/o/failed", False), (9, None, True), (7, f"{API}/o/r1?p=1", True)]
    requests = spark.createDataFrame(rows, "download_id int, url string, succeeded boolean")
    crawl_plan.write_crawl_plan(crawl_plan.crawl_plan(requests.repartition(3)), f"{scratch_dir}/plan")
    got = sorted(map(tuple, crawl_plan.read_crawl_plan(spark, f"{scratch_dir}/plan").collect()))
    urls = {}
    for _, url, succeeded in rows:
        if succeeded and url:
            urls.setdefault(url.split("repos/")[1].split("?")[0], set()).add(url)
    assert {r[0]: r[1] for r in got} == {repo: len(own) for repo, own in urls.items()} and len(got) == len(urls)
    loads = {c: sum(cost for _, cost, client in got if client == c) for c in range(1, 10)}
    assert loads[8] == loads[9] == 0 and max(loads.values()) <= sum(loads.values()) / 7 + max(map(len, urls.values()))
    assert got == sorted(map(tuple, crawl_plan.crawl_plan(requests.orderBy(F.desc("url"))).collect()))
    assert crawl_plan.crawl_plan(requests.limit(0)).count() == 0
