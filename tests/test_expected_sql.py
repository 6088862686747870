"""Every job with a DuckDB statement returns the same rows as that statement.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from liftledger import expected_sql, jobs
from tests.conftest import assert_same_rows, data_dir, duck

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", expected_sql.names())
def test_job_matches_statement(spark, name, folder):
    path = data_dir(folder)
    df = getattr(jobs, name)(spark, path)
    con = duck(path)
    rel = con.sql(expected_sql.statement(name))
    assert [c.lower() for c in rel.columns] == df.columns, f"{name}: columns {df.columns} vs {rel.columns}"
    assert_same_rows([tuple(r) for r in df.collect()], rel.fetchall(), f"{name}@{folder}")


def test_registered_views_count_what_the_reports_return(spark):
    path = data_dir("sf0.001")
    got = {r["view_name"]: r["rows"] for r in jobs.register_views(spark, path).collect()}
    con = duck(path)
    want = {name: len(con.sql(expected_sql.statement(name)).fetchall())
            for name in ("channel_daily", "discount_elasticity", "campaign_roas", "product_discount_summary")}
    for view, table in (("campaigns", "campaigns"), ("sessions", "sessions"), ("orders", "purchases")):
        want[view] = con.sql(f"SELECT COUNT(*) FROM {table}").fetchall()[0][0]
    assert got == want
    assert spark.sql("SELECT COUNT(*) FROM channel_daily").first()[0] == want["channel_daily"]
