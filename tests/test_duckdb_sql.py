"""Each batch query equals its DuckDB statement on the recorded feeds."""

import pytest
from compare import diff, duck

from eventide.plans import feeds, orders, views
from eventide.plans.duckdb_sql import duckdb_queries


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_live_order_job_matches_duckdb(spark, sf0001):
    from eventide.plans import live
    con = duck(sf0001)
    sql = duckdb_queries()
    for name in ("order_changelog", "live_order_revenue", "order_late_rows",
                 "order_late_corrections"):
        df = getattr(live, name)(spark, sf0001)
        problems = diff([tuple(r) for r in df.collect()], con.execute(sql[name]).fetchall())
        assert not problems, (name, problems)
