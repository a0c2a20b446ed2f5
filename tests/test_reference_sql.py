"""Every batch query with a plain-SQL statement returns exactly what DuckDB computes from it.

The ``odd`` folder carries the dirty cases: nulls, repeated rows, repeated keys,
junk JSON, numbers where text is expected, unknown and padded province codes.
"""

from __future__ import annotations

import os

import pytest

from compare import diff, duck_connection, duck_rows, spark_rows
from topup_analytics.operators.sql_statements import available, sql_statement
from topup_analytics.plans import jobs

BATCH_QUERIES = [name for name in available() if hasattr(jobs, name)]


@pytest.fixture(scope="module")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def duck(odd_dir):
    return duck_connection(odd_dir)


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_query_matches_sql(spark, odd_dir, duck, name):
    got = spark_rows(getattr(jobs, name)(spark, odd_dir))
    want = duck_rows(duck, sql_statement(name))
    assert got == want, diff(got, want)
