"""Every job that has reference SQL beside it gives the same rows as DuckDB at sf0.01."""

import os

import pytest

from chatrank.plans import catalog
from tests.oracle import assert_same

SQL_DIR = os.path.join(os.path.dirname(catalog.__file__), "sql")


@pytest.mark.parametrize("name", sorted(catalog.sql_checked()))
def test_job_matches_sql(spark, sf001, name):
    job = catalog.JOBS[name]
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        sql = f.read()
    assert_same(job(spark, sf001), sql, sf001)
