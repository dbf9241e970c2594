"""Requests, their reports and the shareable copy, on a small log made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from loglens.operators import pseudonyms
from loglens.operators.ingest import log_ingest, log_rows
from tests.helpers import crawl_lines, log_line

API = "https://api.example.org"


def at(hour, minute=0):
    return dt.datetime(2024, 1, 1, hour, minute)


@pytest.fixture(scope="module")
def made():
    rng = random.Random(3)
    return [(k, at(0) + dt.timedelta(minutes=rng.randrange(0, 600, 5)), rng.randint(1, 3), rng.random() < 0.6,
             rng.choice(["a", "b", "c", None]), rng.choice([None, *range(20)]), rng.randint(1, 99)) for k in range(300)]


@pytest.fixture(scope="module")
def table(spark, made):
    return spark.createDataFrame(made, "line_id long, timestamp timestamp_ntz, download_id int, succeeded boolean, url string, "
                                       "total_ms long, remaining long").repartition(3)


def test_secrets_are_replaced_alike(spark):
    # Invented keys and addresses.
    lines = [(1, log_line("Failed. Access: k1, IP: 10.0.0.1, Remaining: 9")), (2, log_line("IP: 10.0.0.1")),
             (3, log_line("Access: , IP: ")), (4, log_line("IP: IP: x"))]
    log = log_ingest(crawl_lines(spark, lines))
    got = {r.line_id: (r.rest, r.replaced) for r in pseudonyms.log_pseudonymize(log, "key").collect()}
    address = got[2][0].removeprefix("IP: ")
    assert len(address) == 64 and got[2][1] == 1
    key = got[1][0].removeprefix("Failed. Access: ").removesuffix(f", IP: {address}, Remaining: 9")
    assert len(key) == 64 and key != address and got[1][1] == 2
    assert got[3][1] == 0 and got[4][1] == 1 and got[4][0].endswith(" x")
