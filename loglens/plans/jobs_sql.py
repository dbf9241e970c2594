"""Reference SQL (DuckDB dialect) for the jobs in :mod:`loglens.plans.jobs`.

Each constant states, in plain SQL over the raw tables ``crawl_lines``,
``repo_csv_lines`` and ``log_history``, what the job of the same name returns.
The statements are written independently of the Spark code (list filters and
regular-expression splits where the jobs use string positions), and the tests
compare every job with its statement. Estimates, and the merge whose load time
is the clock, have no statement here.
"""

from __future__ import annotations

# A character that is not space, tab, LF, CR, FF or VT (what Java calls \S).
_S = r"[^ \t\n\r\f\x0B]"

# The whole-line layout, and the same with timestamp and id spelled out.
LAYOUT_RE = rf"^({_S}+), ({_S}+), ghtorrent-({_S}+) -- ({_S}+): (.*)$"
TYPED_RE = (rf"^({_S}+), (\d{{4}}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d{{1,9}})?)?){_S}{{6}}, "
            rf"ghtorrent-(\d+) -- ({_S}+): (.*)$")

_PRELUDE = f"""
WITH lines AS (
    SELECT line_id, any_value(line) AS line FROM crawl_lines GROUP BY line_id
), parsed AS (
    SELECT line_id, regexp_extract(line, '{TYPED_RE}', ['lvl', 'ts', 'cid', 'stage', 'msg']) AS m
    FROM lines WHERE regexp_full_match(line, '{TYPED_RE}')
), records AS (
    SELECT line_id, m.lvl AS debug_level, TRY_CAST(m.ts AS TIMESTAMP) AS "timestamp",
           TRY_CAST(m.cid AS INTEGER) AS download_id, m.stage AS retrieval_stage, m.msg AS rest
    FROM parsed
    WHERE TRY_CAST(m.ts AS TIMESTAMP) IS NOT NULL AND TRY_CAST(m.cid AS INTEGER) IS NOT NULL
), split_msgs AS (
    SELECT *, string_split_regex(regexp_replace(rest, '[/?]+$', ''), '[/?]') AS p FROM records
), repos AS (
    SELECT line_id, debug_level, "timestamp", download_id, retrieval_stage, rest,
           CASE WHEN len(p) >= 6 AND p[4] = 'repos' THEN p[5] || '/' || p[6] END AS repo
    FROM split_msgs
), named AS (
    SELECT *, nullif(substr(repo, strpos(repo, '/') + 1), '') AS repo_name
    FROM repos WHERE repo IS NOT NULL
), keys AS (
    SELECT *, regexp_extract(rtrim(list_filter(string_split(rest, ','), lambda x: strpos(x, 'Access') > 0)[1], ' '),
                             '[^ ]*$') AS access_key
    FROM records WHERE substr(rest, 1, 6) = 'Failed' AND strpos(rest, 'Access') > 0
), csv_fields AS (
    SELECT line_id, string_split(line, ',') AS f FROM repo_csv_lines
    WHERE line_no <> 1 AND line <> ''
), catalog AS (
    SELECT line_id, nullif(f[1], '') AS id, nullif(f[2], '') AS url, nullif(f[3], '') AS owner_id,
           nullif(f[4], '') AS name, nullif(f[5], '') AS language, nullif(f[6], '') AS created_at,
           nullif(f[7], '') AS forked_from, nullif(f[8], '') AS deleted, nullif(f[9], '') AS updated_at
    FROM csv_fields
), joined AS (
    SELECT n.line_id, n.download_id, n.retrieval_stage, n.rest, n.repo, n.repo_name,
           c.line_id AS catalog_line_id, c.id AS catalog_id, c.owner_id, c.language
    FROM named n JOIN catalog c ON c.name = n.repo_name
)
"""

_REC = 'line_id, debug_level, "timestamp", download_id, retrieval_stage, rest'


def _rank(order: str) -> str:
    return f"CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank"


def _count_rank(keys_sql: str, key: str, source: str, where: str = "TRUE") -> str:
    return (f"SELECT *, {_rank(f'n DESC, {key} ASC NULLS LAST')} FROM ("
            f"SELECT {keys_sql}, CAST(count(*) AS BIGINT) AS n FROM {source} WHERE {where} GROUP BY ALL)")


def _top(keys_sql: str, key: str, source: str, where: str = "TRUE") -> str:
    return (f"SELECT {keys_sql}, CAST(count(*) AS BIGINT) AS n FROM {source} WHERE {where} "
            f"GROUP BY ALL ORDER BY n DESC, {key} ASC LIMIT 1")


def _distinct_with_missing(col: str) -> str:
    return (f"CAST(count(DISTINCT {col}) + coalesce(max(CASE WHEN {col} IS NULL THEN 1 ELSE 0 END), 0) "
            f"AS BIGINT)")


_API = "retrieval_stage = 'api_client.rb'"
_PREFIX = "substr(rest, 1, 6) = 'Failed'"
_ANYWHERE = "strpos(rest, 'Failed') > 0"

LOG_SCAN_SQL = _PRELUDE + "SELECT line_id, line FROM lines"
LOG_VALID_LINES_SQL = _PRELUDE + f"SELECT line_id, line FROM lines WHERE regexp_full_match(line, '{LAYOUT_RE}')"
LOG_INGEST_SQL = _PRELUDE + f"SELECT {_REC} FROM records"
LOG_INGEST_PARTITIONED_SQL = _PRELUDE + f"""
SELECT {_REC}, CAST("timestamp" AS DATE) AS date FROM records"""
LOG_REJECTS_SQL = _PRELUDE + """
SELECT line_id, any_value(host) AS host, any_value(path) AS path, any_value(line_no) AS line_no,
       any_value(line) AS line
FROM crawl_lines WHERE line_id NOT IN (SELECT line_id FROM records) GROUP BY line_id"""

CATALOG_INGEST_SQL = _PRELUDE + "SELECT * FROM catalog"
CATALOG_REJECTS_SQL = """
SELECT line_id, path, line_no, line, CAST(len(line) - len(replace(line, ',', '')) + 1 AS INTEGER) AS fields
FROM repo_csv_lines WHERE line_no <> 1 AND len(line) - len(replace(line, ',', '')) + 1 <> 9"""
CATALOG_LATEST_SQL = _PRELUDE + """
SELECT id, line_id, url, owner_id, name, language, created_at, forked_from, deleted, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, line_id DESC) AS rn
    FROM catalog WHERE id IS NOT NULL) WHERE rn = 1"""
CATALOG_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM repo_csv_lines WHERE line_no <> 1"
CATALOG_DUPLICATE_NAMES_SQL = _PRELUDE + """
SELECT name, CAST(count(*) AS BIGINT) AS listings, CAST(count(DISTINCT id) AS BIGINT) AS ids,
       CAST(count(DISTINCT owner_id) AS BIGINT) AS owners
FROM catalog WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1"""

LOG_REPOS_SQL = _PRELUDE + "SELECT line_id, download_id, retrieval_stage, repo FROM repos"
LOG_REPO_NAMES_SQL = _PRELUDE + "SELECT line_id, download_id, retrieval_stage, rest, repo, repo_name FROM named"
FAILED_ACCESS_KEYS_SQL = _PRELUDE + "SELECT line_id, download_id, retrieval_stage, access_key FROM keys"
LOGS_BY_STAGE_SQL = _PRELUDE + f"SELECT {_REC} FROM records WHERE {_API}"
LOGS_BY_CLIENT_SQL = _PRELUDE + f"SELECT {_REC} FROM records WHERE download_id = 22"
FAILED_REQUESTS_PREFIX_SQL = _PRELUDE + f"SELECT {_REC} FROM records WHERE {_PREFIX}"
FAILED_REQUESTS_CONTAINS_SQL = _PRELUDE + f"SELECT {_REC} FROM records WHERE {_ANYWHERE}"

LOG_COUNT_SQL = _PRELUDE + "SELECT CAST(count(*) AS BIGINT) AS n FROM records"
WARN_COUNT_SQL = _PRELUDE + "SELECT CAST(count(*) AS BIGINT) AS n FROM records WHERE debug_level = 'WARN'"
LEVEL_COUNTS_SQL = _PRELUDE + "SELECT debug_level, CAST(count(*) AS BIGINT) AS n FROM records GROUP BY ALL"
STAGE_LEVEL_COUNTS_SQL = _PRELUDE + """
SELECT retrieval_stage, debug_level, CAST(count(*) AS BIGINT) AS n FROM records GROUP BY ALL"""
CLIENT_HOUR_COUNTS_SQL = _PRELUDE + """
SELECT download_id, CAST(hour("timestamp") AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n
FROM records GROUP BY ALL"""
HOURLY_LEVEL_COUNTS_SQL = _PRELUDE + """
SELECT date_trunc('hour', "timestamp") AS hour_start, debug_level, CAST(count(*) AS BIGINT) AS n
FROM records GROUP BY ALL"""
HOURLY_FAILURE_SHARE_SQL = _PRELUDE + f"""
SELECT CAST(hour("timestamp") AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE {_PREFIX}) AS BIGINT) AS failures,
       CAST(count(*) FILTER (WHERE {_PREFIX}) AS DOUBLE) / count(*) AS share
FROM records GROUP BY ALL"""
DISTINCT_REPOS_BY_STAGE_SQL = _PRELUDE + f"SELECT {_distinct_with_missing('repo')} AS n FROM repos WHERE {_API}"
DISTINCT_REPOS_BY_CLIENT_SQL = _PRELUDE + f"SELECT {_distinct_with_missing('repo')} AS n FROM repos WHERE download_id = 22"
DISTINCT_REPOS_PER_CLIENT_SQL = _PRELUDE + f"SELECT download_id, {_distinct_with_missing('repo')} AS n FROM repos GROUP BY ALL"
DAILY_DISTINCT_REPOS_SQL = _PRELUDE + f"""
SELECT CAST("timestamp" AS DATE) AS date, CAST(count(DISTINCT repo) AS BIGINT) AS n,
       CAST(count(*) AS BIGINT) AS records
FROM repos WHERE {_API} AND repo IS NOT NULL GROUP BY ALL"""

RANK_BY_COUNT_SQL = _PRELUDE + _count_rank("retrieval_stage AS value", "value", "records")
CLIENT_REQUEST_RANKING_SQL = _PRELUDE + _count_rank("download_id", "download_id", "records", _API)
CLIENT_FAILURE_RANKING_SQL = _PRELUDE + _count_rank("download_id", "download_id", "records", f"{_API} AND {_PREFIX}")
HOUR_RANKING_SQL = _PRELUDE + _count_rank('CAST(hour("timestamp") AS INTEGER) AS hour', "hour", "records")
REPO_RANKING_SQL = _PRELUDE + _count_rank("repo", "repo", "repos", f"{_API} AND repo IS NOT NULL")
ACCESS_KEY_FAILURE_RANKING_SQL = _PRELUDE + _count_rank("access_key", "access_key", "keys")

TOP_CLIENT_BY_REQUESTS_SQL = _PRELUDE + _top("download_id", "download_id", "records", _API)
TOP_CLIENT_BY_FAILURES_SQL = _PRELUDE + _top("download_id", "download_id", "records", f"{_API} AND {_PREFIX}")
BUSIEST_HOUR_SQL = _PRELUDE + _top('CAST(hour("timestamp") AS INTEGER) AS hour', "hour", "records")
BUSIEST_REPO_SQL = _PRELUDE + _top("repo", "repo", "repos", f"{_API} AND repo IS NOT NULL")
TOP_FAILING_ACCESS_KEY_SQL = _PRELUDE + _top("access_key", "access_key", "keys")
TOP_REPOS_PER_CLIENT_SQL = _PRELUDE + f"""
SELECT download_id, rank, repo, n FROM (
    SELECT download_id, repo, n,
           CAST(row_number() OVER (PARTITION BY download_id ORDER BY n DESC, repo ASC) AS INTEGER) AS rank
    FROM (SELECT download_id, repo, CAST(count(*) AS BIGINT) AS n
          FROM repos WHERE {_API} AND repo IS NOT NULL GROUP BY ALL)) WHERE rank <= 3"""

CLIENT_ACTIVITY_SUMMARY_SQL = _PRELUDE + f"""
SELECT download_id, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE {_API}) AS BIGINT) AS api_requests,
       CAST(count(*) FILTER (WHERE {_API} AND {_PREFIX}) AS BIGINT) AS api_failures,
       {_distinct_with_missing('repo')} AS distinct_repos,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM repos GROUP BY ALL"""
REPO_ACTIVITY_SUMMARY_SQL = _PRELUDE + f"""
SELECT repo, CAST(count(*) AS BIGINT) AS records, CAST(count(*) FILTER (WHERE {_PREFIX}) AS BIGINT) AS failures,
       CAST(count(DISTINCT download_id) AS BIGINT) AS clients,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM repos WHERE repo IS NOT NULL GROUP BY ALL"""
ACCESS_KEY_SUMMARY_SQL = _PRELUDE + """
SELECT access_key, CAST(count(*) AS BIGINT) AS failures, CAST(count(DISTINCT download_id) AS BIGINT) AS clients,
       CAST(count(DISTINCT retrieval_stage) AS BIGINT) AS stages,
       min("timestamp") AS first_failure, max("timestamp") AS last_failure
FROM keys GROUP BY ALL"""
CLIENT_REPO_PAIRS_SQL = _PRELUDE + """
SELECT download_id, repo, CAST(count(*) AS BIGINT) AS n, min("timestamp") AS first_seen,
       max("timestamp") AS last_seen
FROM repos WHERE repo IS NOT NULL GROUP BY ALL"""
FAILURE_STATUS_COUNTS_SQL = _PRELUDE + f"""
SELECT TRY_CAST(nullif(regexp_extract(rest, ', Status code: ([0-9]+), Status: ([^,]*)', 1), '') AS INTEGER)
           AS status_code,
       CASE WHEN regexp_matches(rest, ', Status code: ([0-9]+), Status: ([^,]*)')
            THEN regexp_extract(rest, ', Status code: ([0-9]+), Status: ([^,]*)', 2) END AS status,
       CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT download_id) AS BIGINT) AS clients
FROM records WHERE {_PREFIX} GROUP BY ALL"""
REPO_FIRST_SEEN_BY_CLIENT_SQL = _PRELUDE + """
SELECT repo, first_client, first_seen, clients FROM (
    SELECT repo, download_id AS first_client, "timestamp" AS first_seen,
           row_number() OVER (PARTITION BY repo ORDER BY "timestamp", download_id) AS rn,
           CAST(count(DISTINCT download_id) OVER (PARTITION BY repo) AS BIGINT) AS clients
    FROM repos WHERE repo IS NOT NULL) WHERE rn = 1"""
CLIENT_SESSIONS_SQL = _PRELUDE + """
, gaps AS (
    SELECT download_id, "timestamp",
           CASE WHEN lag("timestamp") OVER w IS NULL
                  OR "timestamp" - lag("timestamp") OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS start
    FROM records WINDOW w AS (PARTITION BY download_id ORDER BY "timestamp")
), numbered AS (
    SELECT download_id, "timestamp",
           CAST(sum(start) OVER (PARTITION BY download_id ORDER BY "timestamp", start DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session
    FROM gaps
)
SELECT download_id, session, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       CAST(count(*) AS BIGINT) AS records
FROM numbered GROUP BY ALL"""
RESENT_LINE_REPORT_SQL = """
SELECT line_id, CAST(count(*) AS BIGINT) AS copies, min(received_at) AS first_received,
       max(received_at) AS last_received, any_value(host) AS host, any_value(path) AS path,
       any_value(line_no) AS line_no
FROM crawl_lines GROUP BY line_id HAVING count(*) > 1"""

LOG_CATALOG_JOIN_SQL = _PRELUDE + "SELECT * FROM joined"
LOG_CATALOG_JOIN_COUNT_SQL = _PRELUDE + "SELECT CAST(count(*) AS BIGINT) AS n FROM joined"
LOG_RECORDS_IN_CATALOG_SQL = _PRELUDE + "SELECT CAST(count(DISTINCT line_id) AS BIGINT) AS n FROM joined"
TOP_FAILING_CATALOG_REPO_SQL = _PRELUDE + _top("repo_name", "repo_name", "joined", _ANYWHERE)
CATALOG_NAME_FAILURE_RANKING_SQL = _PRELUDE + _count_rank("repo_name", "repo_name", "joined", _ANYWHERE)
CATALOG_REPO_ACTIVITY_SQL = _PRELUDE + f"""
SELECT c.line_id AS catalog_line_id, c.id, c.name,
       CAST(count(n.line_id) AS BIGINT) AS records,
       CAST(count(n.line_id) FILTER (WHERE strpos(n.rest, 'Failed') > 0) AS BIGINT) AS failures
FROM catalog c LEFT JOIN named n ON n.repo_name = c.name
WHERE c.name IS NOT NULL GROUP BY c.line_id, c.id, c.name"""
CATALOG_REPOS_WITHOUT_ACTIVITY_SQL = _PRELUDE + """
SELECT line_id AS catalog_line_id, id, name, url FROM catalog c
WHERE name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM named n WHERE n.repo_name = c.name)"""

CLIENT_INDEX_BUILD_SQL = _PRELUDE + "SELECT download_id, line_id, debug_level, \"timestamp\", retrieval_stage, rest FROM records"
INVERTED_INDEX_SQL = _PRELUDE + """
SELECT download_id AS key, CAST(count(*) AS BIGINT) AS n_records FROM records GROUP BY ALL"""
INDEX_LOOKUP_SQL = _PRELUDE + ("SELECT download_id, line_id, debug_level, \"timestamp\", retrieval_stage, rest "
                               "FROM records WHERE download_id = 22")
DISTINCT_REPOS_VIA_INDEX_SQL = DISTINCT_REPOS_BY_CLIENT_SQL

CRAWL_LOG_REPORT_SQL = _PRELUDE + f"""
, tops AS (
    SELECT '1d_requests' AS question, (SELECT CAST(download_id AS VARCHAR) FROM ({_top('download_id', 'download_id', 'records', _API)})) AS answer,
           coalesce((SELECT n FROM ({_top('download_id', 'download_id', 'records', _API)})), 0) AS n
    UNION ALL
    SELECT '1d_failures', (SELECT CAST(download_id AS VARCHAR) FROM ({_top('download_id', 'download_id', 'records', f'{_API} AND {_PREFIX}')})),
           coalesce((SELECT n FROM ({_top('download_id', 'download_id', 'records', f'{_API} AND {_PREFIX}')})), 0)
    UNION ALL
    SELECT '1e_hour', (SELECT CAST(hour AS VARCHAR) FROM ({_top('CAST(hour("timestamp") AS INTEGER) AS hour', 'hour', 'records')})),
           coalesce((SELECT n FROM ({_top('CAST(hour("timestamp") AS INTEGER) AS hour', 'hour', 'records')})), 0)
    UNION ALL
    SELECT '1e_repo', (SELECT repo FROM ({_top('repo', 'repo', 'repos', f'{_API} AND repo IS NOT NULL')})),
           coalesce((SELECT n FROM ({_top('repo', 'repo', 'repos', f'{_API} AND repo IS NOT NULL')})), 0)
    UNION ALL
    SELECT '1f', (SELECT access_key FROM ({_top('access_key', 'access_key', 'keys')})),
           coalesce((SELECT n FROM ({_top('access_key', 'access_key', 'keys')})), 0)
)
SELECT '1a' AS question, CAST(NULL AS VARCHAR) AS answer, (SELECT CAST(count(*) AS BIGINT) FROM records) AS n
UNION ALL SELECT '1b', NULL, (SELECT CAST(count(*) AS BIGINT) FROM records WHERE debug_level = 'WARN')
UNION ALL SELECT '1c', NULL, (SELECT {_distinct_with_missing('repo')} FROM repos WHERE {_API})
UNION ALL SELECT question, answer, CAST(n AS BIGINT) FROM tops"""

CLIENT_REPOS_REPORT_SQL = _PRELUDE + f"""
SELECT '2b' AS question, (SELECT {_distinct_with_missing('repo')} FROM repos WHERE download_id = 22) AS n
UNION ALL SELECT '2c', (SELECT {_distinct_with_missing('repo')} FROM repos WHERE download_id = 22)"""

CATALOG_JOIN_REPORT_SQL = _PRELUDE + f"""
SELECT '3a' AS question, CAST(NULL AS VARCHAR) AS answer,
       (SELECT CAST(count(*) AS BIGINT) FROM repo_csv_lines WHERE line_no <> 1) AS n
UNION ALL SELECT '3b', NULL, (SELECT CAST(count(*) AS BIGINT) FROM joined)
UNION ALL SELECT '3c', (SELECT repo_name FROM ({_top('repo_name', 'repo_name', 'joined', _ANYWHERE)})),
       CAST(coalesce((SELECT n FROM ({_top('repo_name', 'repo_name', 'joined', _ANYWHERE)})), 0) AS BIGINT)"""


# The records of history and log, each once.
_MERGED = _PRELUDE + f"""
, merged AS (
    SELECT {_REC}, FALSE AS is_new FROM log_history
    UNION ALL SELECT {_REC}, TRUE FROM records WHERE line_id NOT IN (SELECT line_id FROM log_history)
)
"""
MESSAGE_TEMPLATES_SQL = _MERGED + """
, split_words AS (
    SELECT line_id, retrieval_stage, list_filter(string_split(coalesce(rest, ''), ' '), lambda x: x <> '') AS p FROM merged
), words AS (
    SELECT line_id, retrieval_stage, unnest(p) AS word, generate_subscripts(p, 1) AS place FROM split_words
), totals AS (
    SELECT retrieval_stage, count(*) AS total FROM merged GROUP BY ALL
), fixed AS (
    SELECT retrieval_stage, place, word, TRUE AS fixed FROM words JOIN totals USING (retrieval_stage)
    WHERE NOT regexp_matches(word, '[0-9/]') GROUP BY retrieval_stage, place, word, total HAVING count(*) * 1000 >= total
), written AS (
    SELECT line_id, string_agg(CASE WHEN fixed THEN word ELSE '<*>' END, ' ' ORDER BY place) AS template
    FROM words LEFT JOIN fixed USING (retrieval_stage, place, word) GROUP BY line_id
)
SELECT retrieval_stage, coalesce(template, '') AS template, CAST(count(*) FILTER (WHERE NOT is_new) AS BIGINT) AS n_before,
       CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS n_new, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM merged LEFT JOIN written USING (line_id) GROUP BY retrieval_stage, coalesce(template, '')"""
DAILY_SUMMARY_REFRESH_SQL = _MERGED + f"""
SELECT CAST("timestamp" AS DATE) AS date, retrieval_stage, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE {_PREFIX}) AS BIGINT) AS failures, CAST(count(DISTINCT download_id) AS BIGINT) AS clients
FROM merged GROUP BY ALL"""
MESSAGE_SEARCH_SQL = _MERGED + """
, found AS (
    SELECT *, regexp_extract_all(translate(rest, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                 '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+') AS words FROM merged
)
SELECT line_id, "timestamp", download_id, retrieval_stage, rest FROM found
WHERE list_has_all(words, ['failed', 'commits', 'gateway'])"""
CLIENT_OVERLAP_SQL = _PRELUDE + """
, held AS (SELECT DISTINCT download_id, repo FROM repos WHERE repo IS NOT NULL
), sizes AS (SELECT download_id, count(*) AS n FROM held GROUP BY ALL
), pairs AS (
    SELECT a.download_id AS client_a, b.download_id AS client_b, count(*) AS shared
    FROM held a JOIN held b ON a.repo = b.repo AND a.download_id < b.download_id GROUP BY ALL
)
SELECT client_a, client_b, CAST(shared AS BIGINT) AS shared, shared / (a.n + b.n - shared) AS similarity
FROM pairs JOIN sizes a ON a.download_id = client_a JOIN sizes b ON b.download_id = client_b
WHERE 5 * shared >= a.n + b.n - shared"""
UNLISTED_NAME_MATCHES_SQL = _PRELUDE + """
, urls AS (
    SELECT split_part(regexp_replace(rest, '^(Successful|Failed) request. URL: ', ''), ', ', 1) AS url FROM records
    WHERE retrieval_stage = 'api_client.rb' AND regexp_matches(rest, '^(Successful|Failed) request. URL: ')
), asked AS (
    SELECT p[6] AS name, count(*) AS requests
    FROM (SELECT string_split_regex(regexp_replace(url, '[/?]+$', ''), '[/?]') AS p FROM urls)
    WHERE len(p) >= 6 AND p[4] = 'repos' AND p[6] <> '' AND p[6] NOT IN (SELECT name FROM catalog WHERE name IS NOT NULL) GROUP BY ALL
), pairs AS (
    SELECT a.name, c.name AS catalog_name, levenshtein(lower(a.name), lower(c.name)) AS distance, requests
    FROM asked a, (SELECT DISTINCT name FROM catalog WHERE name IS NOT NULL) c
    WHERE 5 * abs(len(a.name) - len(c.name)) <= greatest(len(a.name), len(c.name))
)
SELECT name, catalog_name, CAST(distance AS INTEGER) AS distance, CAST(requests AS BIGINT) AS requests FROM (
    SELECT *, min(distance) OVER (PARTITION BY name) AS least FROM pairs WHERE 5 * distance <= greatest(len(name), len(catalog_name)))
WHERE distance = least"""
