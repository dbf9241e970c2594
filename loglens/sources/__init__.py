"""Readers for the crawler log tables and for plain text / CSV exports."""

from loglens.sources.tables import (
    CRAWL_LINES_SCHEMA,
    LOG_HISTORY_SCHEMA,
    REPO_CSV_LINES_SCHEMA,
    read_crawl_lines,
    read_log_history,
    read_repo_csv_lines,
    table_path,
)

__all__ = [
    "CRAWL_LINES_SCHEMA",
    "LOG_HISTORY_SCHEMA",
    "REPO_CSV_LINES_SCHEMA",
    "read_crawl_lines",
    "read_log_history",
    "read_repo_csv_lines",
    "table_path",
]
