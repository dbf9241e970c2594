"""Streaming ingest and counters across restarts, on lines made up for the test."""

from __future__ import annotations

import datetime as dt
import os


from pyspark.errors import StreamingQueryException

from loglens.functions.layout import RECORD_COLUMNS
from loglens.operators import ingest, metrics
from loglens.operators.index import index_schema
from loglens.sources.tables import CRAWL_LINES_SCHEMA
from loglens.streaming import counts
from loglens.streaming import ingest as stream_ingest
from tests.helpers import log_line

U = "URL: https://api.github.com"
T0 = dt.datetime(2030, 6, 1, 0, 0, 0)


def _batch_rows(first_id, n, minute0, resend=()):
    rows = []
    for k in range(n):
        i = first_id + k
        msg = (f"Failed request. {U}/repos/o/r{i % 7}, Access: key{i % 3}, IP: 0" if i % 4 == 0
               else f"Successful request. {U}/repos/o/r{i % 7}?x=1")
        stamp = f"2030-05-{30 + (i % 2)}T{i % 24:02d}:00:00+00:00"  # written up to two days earlier
        rows.append((i, "node-1", "/log", i, T0 + dt.timedelta(minutes=minute0, seconds=k),
                     log_line(msg, client=str(i % 5), stamp=stamp)))
    for i in resend:  # a copy of an earlier line, sent again minutes later
        rows.append((i, "node-1", "/log", i, T0 + dt.timedelta(minutes=minute0 + 1),
                     log_line(f"Successful request. {U}/repos/o/r{i % 7}?x=1", client=str(i % 5),
                              stamp=f"2030-05-{30 + (i % 2)}T{i % 24:02d}:00:00+00:00")))
    rows.append((10_000 + first_id, "node-1", "/log", 0, T0 + dt.timedelta(minutes=minute0), ""))
    return rows


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, CRAWL_LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_ingest_and_counts_survive_restarts(spark, scratch_dir):
    base = os.path.join(scratch_dir, "stream")
    source = os.path.join(base, "source")
    os.makedirs(source)
    # Lines 1-40 arrive first; 41-80 later, with re-sent copies of 3 and 41.
    batches = [_batch_rows(1, 40, 0, resend=[3]), _batch_rows(41, 40, 30, resend=[3, 41])]
    sink, ckpt = os.path.join(base, "log"), os.path.join(base, "ckpt")
    part, part_ckpt = os.path.join(base, "clients"), os.path.join(base, "clients-ckpt")
    rej, rej_ckpt = os.path.join(base, "rejects"), os.path.join(base, "rejects-ckpt")
    for n, rows in enumerate(batches):
        _write(spark, source, f"batch-{n}", rows)
        for _ in range(2):  # every run is followed by a restart that must add nothing
            lines = stream_ingest.read_line_stream(spark, source + "/*")
            stream_ingest.start_record_ingest(lines, sink, ckpt).awaitTermination()
            counts.start_client_counts(lines, part, part_ckpt).awaitTermination()
            stream_ingest.start_reject_quarantine(lines, rej, rej_ckpt).awaitTermination()

    everything = spark.createDataFrame([r for b in batches for r in b], CRAWL_LINES_SCHEMA)
    want = sorted(tuple(r) for r in ingest.log_ingest(everything).collect())
    got = sorted(tuple(r) for r in stream_ingest.read_sink(spark, sink, index_schema("line_id")).select(*RECORD_COLUMNS).collect())
    assert got == want and len(got) == 80
    rejects = sorted(r.line_id for r in stream_ingest.read_sink(spark, rej, CRAWL_LINES_SCHEMA).collect())
    assert rejects == [10_001, 10_041]

    totals = {r.download_id: (r.records, r.api_requests, r.api_failures) for r in
              counts.running_totals(spark, part, counts.CLIENT_KEYS, counts.CLIENT_COUNTS,
                                    counts.CLIENT_SCHEMA).collect()}
    rows = ingest.log_rows(everything)
    batch_counts = {r.download_id: r.n for r in metrics.count_records_by(rows, "download_id").collect()}
    assert {c: t[0] for c, t in totals.items()} == batch_counts
    failures = {r.download_id: r.n for r in metrics.client_failure_counts(rows).collect()}
    assert {c: t[2] for c, t in totals.items() if t[2]} == failures


def _shuffled_arrivals(spark, folder):
    """Four files made up for the test, read one a batch, with the newest arrivals in the oldest file."""
    os.makedirs(folder)
    batches = [_batch_rows(1 + 40 * n, 40, 3000 * n, resend=[1 + 40 * n, 5 + 40 * n]) for n in range(4)]
    for n, rows in enumerate(reversed(batches)):
        _write(spark, folder, f"batch-{n}", rows)
    return spark.createDataFrame([r for b in batches for r in b], CRAWL_LINES_SCHEMA)


def test_order_of_files_does_not_matter(spark, scratch_dir):
    source = os.path.join(scratch_dir, "unordered")
    want = sorted(tuple(r) for r in ingest.log_ingest(_shuffled_arrivals(spark, source)).collect())
    sink = os.path.join(scratch_dir, "unordered-log")
    lines = stream_ingest.read_line_stream(spark, source + "/*", 1)
    stream_ingest.start_record_ingest(lines, sink, sink + "-checkpoint").awaitTermination()
    got = stream_ingest.read_sink(spark, sink, index_schema("line_id")).select(*RECORD_COLUMNS)
    assert sorted(tuple(r) for r in got.collect()) == want and len(want) == 160


def test_a_batch_that_fails_midway_is_done_again(spark, scratch_dir):
    source = os.path.join(scratch_dir, "failing")
    rows = ingest.log_rows(_shuffled_arrivals(spark, source))
    sink, seen = os.path.join(scratch_dir, "failing-log"), []

    def count(stored, batch_id):
        if batch_id == 2 and len(seen) == 2:
            seen.append("failed")
            raise RuntimeError("stopped between storing and counting")
        seen.append(stored.count())

    for _ in range(2):
        lines = stream_ingest.records_with_arrival(stream_ingest.read_line_stream(spark, source + "/*", 1))
        query = stream_ingest.store_once(lines, sink, sink + "-checkpoint", then=count)
        try:
            query.awaitTermination()
        except StreamingQueryException:
            assert seen[-1] == "failed"
    assert seen == [40, 40, "failed", 40, 40]
    assert spark.read.parquet(sink).count() == ingest.unique_records(rows).count()
