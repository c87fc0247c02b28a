"""Each job with reference SQL returns exactly what the SQL computes (DuckDB)."""

import os

import duckdb
import pytest

from tests.compare import assert_same_rows, norm, rows_of_spark
from tests.conftest import data_dir
from vitrine.plans import access, operational, quality, reports, shops, warehouse
from vitrine.plans.sql import oracle_queries
from vitrine.sources.tables import SCHEMAS

JOBS = {}
for module in (warehouse, operational, access, quality, reports, shops):
    for name in dir(module):
        JOBS.setdefault(name, getattr(module, name))

CASES = sorted(oracle_queries().items())


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in SCHEMAS:
        path = os.path.join(base, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, name, sql, scale):
    base = data_dir(scale)
    expected = [tuple(norm(v) for v in row) for row in duck(base).execute(sql).fetchall()]
    actual = rows_of_spark(JOBS[name](spark, base))
    assert_same_rows(actual, expected, name)

