"""Templates, summaries, sketches, outages, overlaps, families and searches on data made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from loglens.operators import (daily_summary, families, log_files, outages, overlap, repo_sketches, templates,
                               word_index)
from loglens.operators.ingest import log_rows
from tests.helpers import crawl_lines, log_line

API = "https://api.example.org"
DAY = dt.datetime(2030, 6, 1)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_templates(spark):
    rows = [(k, "s", f"Added user {name}", DAY, k > 2) for k, name in enumerate(["ann", "ann", "bob", "cy", "di4"])]
    rows += [(10, "s", None, DAY, True), (11, "s", "  ", DAY, False), (12, "t", "  Added   user ann ", DAY, True)]
    records = spark.createDataFrame(rows, "line_id long, retrieval_stage string, rest string, timestamp timestamp_ntz, is_new boolean")
    found = templates.message_templates(records, "0.2").select("retrieval_stage", "template", "n_before", "n_new")
    # Two of the stage's seven messages name ann.
    assert rows_of(found) == [("s", "", 1, 1), ("s", "Added user <*>", 1, 2), ("s", "Added user ann", 2, 0), ("t", "Added user ann", 0, 1)]


def _day_records(spark, rows):
    return spark.createDataFrame([(i, DAY + dt.timedelta(days=d), "s", c, rest) for i, d, c, rest in rows],
                                 "line_id long, timestamp timestamp_ntz, retrieval_stage string, download_id int, rest string")


@pytest.mark.parametrize("whole_every", [1, 2, 32])
def test_summary_is_refreshed_load_by_load(spark, scratch_dir, monkeypatch, whole_every):
    monkeypatch.setattr(daily_summary, "WHOLE_EVERY", whole_every)
    path, day = os.path.join(scratch_dir, f"summary-{whole_every}"), DAY.date()
    first = _day_records(spark, [(1, 0, 7, "Failed"), (2, 0, 7, None), (3, 1, 7, "x")])
    second = _day_records(spark, [(4, 0, 7, "x"), (5, 0, 8, "Failed"), (6, 2, 8, "x")])
    daily_summary.refresh_daily_summary(spark, path, first)
    want = [(day, "s", 4, 2, 2), (day + dt.timedelta(1), "s", 1, 0, 1), (day + dt.timedelta(2), "s", 1, 0, 1)]
    for load in (second, second, first, first.limit(0)):  # known loads add nothing
        daily_summary.refresh_daily_summary(spark, path, load)
        assert rows_of(daily_summary.read_daily_summary(spark, path)) == want


def test_a_refresh_stopped_midway_is_not_read(spark, scratch_dir):
    path = os.path.join(scratch_dir, "summary-stopped")
    daily_summary.refresh_daily_summary(spark, path, _day_records(spark, [(1, 0, 7, "x")]))
    before = rows_of(daily_summary.read_daily_summary(spark, path))
    broken = _day_records(spark, [(2, 0, 7, "x")]).selectExpr(
        "line_id", "timestamp", "retrieval_stage", "download_id", "if(rest = 'x', raise_error('stopped'), rest) AS rest")
    with pytest.raises(Exception, match="stopped"):
        daily_summary.refresh_daily_summary(spark, path, broken)
    assert rows_of(daily_summary.read_daily_summary(spark, path)) == before


def _write_file(folder, host, path, lines):
    place = os.path.join(folder, f"host={host}", f"path={path.replace('/', '%2F')}")
    os.makedirs(place, exist_ok=True)
    with open(os.path.join(place, "lines.log"), "w") as f:
        f.write("".join(line + "\n" for line in lines))


def test_files_are_loaded_once_with_positions(spark, scratch_dir):
    folder, history = os.path.join(scratch_dir, "files"), os.path.join(scratch_dir, "file-history")
    lines = [log_line(f"Added user u{k // 2}") if k % 5 else "" for k in range(40)]  # equal lines, and empty ones
    _write_file(folder, "007", "/log/a", lines)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")  # many blocks
    try:
        log_files.load_log_files(spark, folder, history)
        first = rows_of(log_files.read_file_history(spark, history))
        assert [(r[0], r[1], r[2], r[8]) for r in sorted(first, key=lambda r: r[2])] == [
            ("007", "/log/a", k + 1, f"Added user u{k // 2}") for k in range(40) if k % 5]
        _write_file(folder, "007", "/log/a", [*lines, log_line("new")])
        _write_file(folder, "001", "/log/a", lines[:3])
        for _ in range(2):
            log_files.load_log_files(spark, folder, history)
            now = rows_of(log_files.read_file_history(spark, history))
            assert set(first) < set(now) and len(now) == len(first) + 3 == len({r[3] for r in now})
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_sketches_cover_any_range_of_days(spark):
    rng = random.Random(4)
    seen = [(k, rng.randrange(40), rng.randrange(3000)) for k in range(20000)]
    rows = spark.createDataFrame([(k, DAY + dt.timedelta(days=d), f"URL: {API}/repos/o/r{r}/x") for k, d, r in seen] + [(-1, DAY, None)],
                                 "line_id long, timestamp timestamp_ntz, rest string")
    sketches = repo_sketches.daily_repo_sketches(rows).persist()

    def exact(first, last):
        return len({r for _, d, r in seen if first <= d <= last})

    for r in repo_sketches.rolling_distinct_repos(sketches).collect():
        day = (r.date - DAY.date()).days
        assert abs(r.repos_7d / exact(day - 6, day) - 1) < 0.05 and abs(r.repos_30d / exact(day - 29, day) - 1) < 0.05
    assert abs(repo_sketches.distinct_repos_between(sketches, "2030-06-03", "2030-06-05").first().n_est / exact(2, 4) - 1) < 0.05


def test_outages(spark):
    rng, made = random.Random(6), []
    for k in range(400):
        client = rng.randint(1, 4)
        made.append((k, client, DAY + dt.timedelta(minutes=20 * rng.randrange(60)), client == 4 or rng.random() < 0.75))
    want = {}
    for client in (1, 2, 3):
        own = sorted((r for r in made if r[1] == client), key=lambda r: (r[2], r[0]))
        runs = [(-(10 * sum(not r[3] for r in own[i:j]) - (j - i)), i, j) for i in range(len(own)) for j in range(i + 1, len(own) + 1)]
        _, i, j = min(runs)
        want[client] = (own[i][2], own[j - 1][2], j - i, sum(not r[3] for r in own[i:j]))
    table = spark.createDataFrame(made, "line_id long, download_id int, timestamp timestamp_ntz, succeeded boolean")
    assert {r[0]: tuple(r)[1:] for r in outages.client_outages(table).collect()} == want


def test_overlap(spark):
    held = {1: range(10), 2: range(8, 18), 3: range(5), 4: range(5), 5: [99], 6: range(5, 15)}
    lines = [log_line(f"URL: {API}/repos/o/r{r}/x", client=str(c)) for c, own in held.items() for r in own] + [log_line("x", client="9")]
    got = {(r.client_a, r.client_b): (r.shared, r.similarity) for r in overlap.client_overlap(
        log_rows(crawl_lines(spark, list(enumerate(lines)), copies={3}))).collect()}
    pairs = {(a, b): len(set(held[a]) & set(held[b])) for a in held for b in held if a < b}
    assert got == {(a, b): (n, n / (len(held[a]) + len(held[b]) - n)) for (a, b), n in pairs.items()
                   if 5 * n >= len(held[a]) + len(held[b]) - n}


def test_message_search(spark, scratch_dir):
    path = os.path.join(scratch_dir, "words")
    messages = ["Failed: my-app?x=1", "failed App", "failedapp", None, "", "ÉTÉ app FAILED failed", "app"]
    records = spark.createDataFrame([(k << 27, DAY, 1, "s", m) for k, m in enumerate(messages)],
                                    "line_id long, timestamp timestamp_ntz, download_id int, retrieval_stage string, rest string")
    word_index.write_word_index(records, path)

    def found(*words):
        return [r[0] >> 27 for r in rows_of(word_index.search_messages(spark, path, *words))]

    assert sorted(found("FAILED", "app", "App")) == [0, 1, 5] and found("ÉtÉ") == [5] and found("été") == []
    assert found("app", "nowhere") == [] and found("") == []
