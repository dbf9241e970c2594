"""Reference SQL (DuckDB dialect) for the streaming jobs.

After the whole stream, with any restarts, each streaming job must equal the
batch answer over the same lines, which these statements state.
"""

from __future__ import annotations

from loglens.plans.jobs_sql import _PRELUDE, LOG_INGEST_SQL, LOG_REJECTS_SQL

LOG_INGEST_STREAM_SQL = LOG_INGEST_SQL
STREAM_LOG_REJECTS_SQL = LOG_REJECTS_SQL
STREAM_HOURLY_COUNTS_SQL = _PRELUDE + """
SELECT date_trunc('hour', "timestamp") AS hour_start, CAST(count(*) AS BIGINT) AS n
FROM records GROUP BY ALL"""
STREAM_CLIENT_COUNTS_SQL = _PRELUDE + """
SELECT download_id, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE retrieval_stage = 'api_client.rb') AS BIGINT) AS api_requests,
       CAST(count(*) FILTER (WHERE retrieval_stage = 'api_client.rb' AND substr(rest, 1, 6) = 'Failed')
            AS BIGINT) AS api_failures
FROM records GROUP BY ALL"""
STREAM_ACCESS_KEY_FAILURES_SQL = _PRELUDE + """
SELECT access_key, CAST(count(*) AS BIGINT) AS n FROM keys GROUP BY ALL"""
SILENT_CLIENTS_SQL = _PRELUDE + """
, signs AS (
    SELECT download_id, received_at AS silent_from,
           lead(received_at) OVER (PARTITION BY download_id ORDER BY received_at) AS silent_until
    FROM crawl_lines JOIN records USING (line_id)
)
SELECT * FROM signs
WHERE coalesce(silent_until, (SELECT max(received_at) FROM crawl_lines)) - silent_from > INTERVAL 60 MINUTE"""
