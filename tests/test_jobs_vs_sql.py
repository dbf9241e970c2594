"""Every job with a reference SQL statement returns exactly that statement's rows."""

from __future__ import annotations

import os

import pytest

from loglens.plans import jobs, jobs_sql
from loglens.streaming import jobs as stream_jobs
from loglens.streaming import jobs_sql as stream_sql
from tests.compare import duckdb_rows, normalise, spark_rows
from tests.conftest import tables_folder


def _cases(job_module, sql_module):
    for const in sorted(dir(sql_module)):
        if const.endswith("_SQL") and not const.startswith("_"):
            name = const[: -len("_SQL")].lower()
            if hasattr(job_module, name):
                yield pytest.param(getattr(job_module, name), getattr(sql_module, const), id=name)


CASES = [*_cases(jobs, jobs_sql), *_cases(stream_jobs, stream_sql)]
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_reference_sql(spark, job, sql, folder):
    path = tables_folder(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    got_cols, got = spark_rows(job(spark, path))
    want_cols, want = duckdb_rows(path, sql)
    assert got_cols == want_cols
    assert len(got) == len(want)
    assert normalise(got) == normalise(want)
