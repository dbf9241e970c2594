"""Builders for small crawl-log tables used by the unit tests."""

from __future__ import annotations

import datetime as dt

from loglens.sources.tables import CRAWL_LINES_SCHEMA, REPO_CSV_LINES_SCHEMA

T0 = dt.datetime(2030, 6, 1, 12, 0, 0)


def crawl_lines(spark, lines, copies=()):
    """A ``crawl_lines`` table: one row per ``(line_id, line)``.

    ``copies`` lists line ids that arrive a second time a few seconds later.
    """
    rows = []
    for i, (line_id, line) in enumerate(lines):
        rows.append((line_id, "node-1", "/var/log/c.log", i + 1, T0 + dt.timedelta(seconds=i), line))
        if line_id in copies:
            rows.append((line_id, "node-1", "/var/log/c.log", i + 1,
                         T0 + dt.timedelta(seconds=i, minutes=5), line))
    return spark.createDataFrame(rows, CRAWL_LINES_SCHEMA)


def csv_lines(spark, lines, path="exports/catalog-000.csv"):
    rows = [(i + 1, path, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, REPO_CSV_LINES_SCHEMA)


def log_line(message: str, level="INFO", stamp="2024-01-01T10:00:00+00:00", client="1",
             stage="api_client.rb") -> str:
    return f"{level}, {stamp}, ghtorrent-{client} -- {stage}: {message}"
