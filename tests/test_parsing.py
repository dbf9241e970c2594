"""Line layout, message fields and catalog lines on hand-made edge cases.

All log lines, keys and catalog rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from loglens.operators import catalog, ingest, records
from tests.helpers import crawl_lines, csv_lines, log_line

BASE = "INFO, 2024-01-01T10:00:00+00:00, ghtorrent-1 -- api_client.rb: hello there"


def _records(spark, lines, copies=()):
    df = crawl_lines(spark, list(enumerate(lines, start=1)), copies)
    return {r.line_id: r for r in ingest.log_ingest(df).collect()}


def test_line_layout_cases(spark):
    lines = [
        BASE,                                                        # 1 kept
        BASE.replace("+00:00", "+05:30"),                            # 2 hour 10, offset cut off
        BASE.replace("ghtorrent-1 ", "ghtorrent-007 "),              # 3 client 7
        "junk " + BASE,                                              # 4 prefix: dropped
        "",                                                          # 5 empty: dropped
        BASE.replace("hello there", ""),                             # 6 empty message kept
        BASE.replace(": hello there", ":"),                          # 7 ends at the colon
        BASE.replace("hello there", "a -- b: c, d"),                 # 8 message kept whole
        BASE.replace("ghtorrent-1 ", "ghtorrent-x "),                # 9 bad id
        BASE.replace("+00:00", "Z"),                                 # 10 offset Z
        BASE.replace("+00:00", "+0000"),                             # 11 offset +0000
        BASE.replace("+00:00", ""),                                  # 12 no offset
        BASE.replace("ghtorrent-1 ", "ghtorrent-2147483648 "),       # 13 id over 32 bits
        BASE.replace("ghtorrent-1 ", "ghtorrent-2147483647 "),       # 14 largest id
        BASE.replace("2024-01-01", "2024-02-30"),                    # 15 not a real date
        BASE.replace("10:00:00", "10:00:00.5"),                      # 16 fraction
        BASE.replace("10:00:00", "10:00"),                           # 17 no seconds
        BASE.replace("hello there", "trailing  "),                   # 18 trailing spaces
        BASE.replace("ghtorrent-1 ", "ghtorrent- "),                 # 19 empty id
        BASE + "\n",                                                 # 20 line terminator
        "\tfrom /opt/crawler/lib/api_client.rb:386:in `request'",    # 21 backtrace
    ]
    recs = _records(spark, lines, copies={1, 4})
    assert sorted(recs) == [1, 2, 3, 6, 8, 14, 16, 17, 18]
    assert recs[1].debug_level == "INFO" and recs[1].retrieval_stage == "api_client.rb"
    assert recs[1].rest == "hello there" and recs[1].download_id == 1
    assert recs[2].timestamp == dt.datetime(2024, 1, 1, 10, 0, 0)
    assert recs[3].download_id == 7
    assert recs[6].rest == ""
    assert recs[8].rest == "a -- b: c, d"
    assert recs[14].download_id == 2147483647
    assert recs[16].timestamp == dt.datetime(2024, 1, 1, 10, 0, 0, 500000)
    assert recs[17].timestamp == dt.datetime(2024, 1, 1, 10, 0, 0)
    assert recs[18].rest == "trailing  "


def test_rejects_and_records_partition_the_ids(spark):
    lines = [BASE, "", "junk " + BASE, BASE.replace("ghtorrent-1 ", "ghtorrent-x ")]
    df = crawl_lines(spark, list(enumerate(lines, start=1)), copies={2, 3})
    rejects = sorted(r.line_id for r in ingest.log_rejects(df).collect())
    kept = sorted(r.line_id for r in ingest.log_ingest(df).collect())
    assert rejects == [2, 3, 4] and kept == [1]
    valid = sorted(r.line_id for r in ingest.log_valid_lines(df).collect())
    assert valid == [1, 4]  # the layout alone accepts an id of 'x'


U = "URL: https://api.github.com"


def test_repository_by_position(spark):
    messages = {
        1: f"{U}/repos/o/n/pulls?x=1",
        2: f"{U}/repos/o/n?x=1",
        3: f"{U}/repos/o/n, Remaining: 5",
        4: f"{U}/repos/o/",
        5: f"{U}/repos/o//x",
        6: f"{U}/users/o/repos?x=1",
        7: f"a/b {U}/repos/o/n/x",
        8: "Repo o/n exists",
        9: f"{U}/repos/O/n/",
        10: f"{U}/repos/o/n?//",
        11: f"{U}?repos?o?n",
    }
    df = crawl_lines(spark, [(i, log_line(m)) for i, m in messages.items()])
    got = {r.line_id: r.repo for r in records.log_repos(ingest.log_rows(df)).collect()}
    assert got == {1: "o/n", 2: "o/n", 3: "o/n, Remaining: 5", 4: None, 5: "o/", 6: None,
                   7: None, 8: None, 9: "O/n", 10: "o/n", 11: "o/n"}
    names = {r.line_id: r.repo_name for r in records.log_repo_names(ingest.log_rows(df)).collect()}
    assert names == {1: "n", 2: "n", 3: "n, Remaining: 5", 5: None, 9: "n", 10: "n", 11: "n"}


def test_access_keys(spark):
    messages = {
        1: "Failed request. Access: k1, IP: 0",
        2: f"Failed request. {U}/repos/o/AccessKit/x, Access: k1",
        3: "Failed request. Access: , IP: 0",
        4: "Failed request. Status: 500",
        5: "failed request. Access: k1",
        6: "Retry of Failed request. Access: k1",
        7: "ok",
        8: "Failed request. URL: x, Status code: 404, Access: 0a1b2c3d4e5, IP: 0.0.0.0, Remaining: 9",
    }
    df = crawl_lines(spark, [(i, log_line(m)) for i, m in messages.items()])
    got = {r.line_id: r.access_key for r in records.failed_access_keys(ingest.log_rows(df)).collect()}
    assert got == {1: "k1", 2: "https://api.github.com/repos/o/AccessKit/x", 3: "Access:",
                   8: "0a1b2c3d4e5"}


def test_failure_tests(spark):
    messages = {1: "Failed request.", 2: "Retrying after Failed request", 3: "failed", 4: " Failed",
                5: "Fail"}
    df = crawl_lines(spark, [(i, log_line(m)) for i, m in messages.items()])
    rows = ingest.log_rows(df)
    assert sorted(r.line_id for r in records.failed_requests_prefix(rows).collect()) == [1]
    assert sorted(r.line_id for r in records.failed_requests_contains(rows).collect()) == [1, 2, 4]


def test_catalog_lines(spark):
    header = "id,url,owner_id,name,language,created_at,forked_from,deleted,updated_at"
    lines = [
        header,
        "1,u1,10,alpha,Scala,2016-01-01 00:00:00,\\N,0,2017-01-01 00:00:00",
        "",
        '2,u2,11,beta,"Objective-C, Swift",2016-01-01 00:00:00,\\N,0,2017-01-01 00:00:00',
        "3,u3,12,gamma",
        "4,u4,13,delta,,2016-01-01 00:00:00,\\N,1,",
        "5,u5,14,EPS ,Go,2016,\\N,0,2018,extra",
    ]
    df = csv_lines(spark, lines)
    rows = {r.line_id: r for r in catalog.catalog_ingest(df).collect()}
    assert sorted(rows) == [2, 4, 5, 6, 7]
    assert rows[2].forked_from == "\\N" and rows[2].name == "alpha"
    assert rows[4].language == '"Objective-C' and rows[4].created_at == ' Swift"'
    assert rows[5].name == "gamma" and rows[5].language is None and rows[5].updated_at is None
    assert rows[6].language is None and rows[6].updated_at is None and rows[6].deleted == "1"
    assert rows[7].name == "EPS " and rows[7].updated_at == "2018"
    rejects = {r.line_id: r.fields for r in catalog.catalog_rejects(df).collect()}
    assert rejects == {3: 1, 4: 10, 5: 4, 7: 10}
    assert catalog.catalog_count(df).collect()[0].n == 6


def test_catalog_latest_prefers_latest_update_then_line(spark):
    header = "id,url,owner_id,name,language,created_at,forked_from,deleted,updated_at"
    lines = [
        header,
        "1,u,1,a,Go,c,\\N,0,2020-01-01 00:00:00",
        "1,u,1,a,Go,c,\\N,1,2021-01-01 00:00:00",
        "2,u,1,b,Go,c,\\N,0,",
        "2,u,1,b2,Go,c,\\N,0,2019-01-01 00:00:00",
        "3,u,1,c,Go,c,\\N,0,2019-01-01 00:00:00",
        "3,u,1,c2,Go,c,\\N,0,2019-01-01 00:00:00",
    ]
    latest = {r.id: r for r in catalog.catalog_latest(catalog.catalog_ingest(csv_lines(spark, lines))).collect()}
    assert latest["1"].deleted == "1" and latest["1"].line_id == 3
    assert latest["2"].name == "b2"
    assert latest["3"].name == "c2" and latest["3"].line_id == 7
