"""Physical plans: no pair-generating joins, no row-at-a-time Python, narrow scans, pruned partitions."""

from __future__ import annotations

import pytest

from liftledger import jobs
from tests.conftest import data_dir

REPORTS = [
    "channel_daily", "channel_daily_cpc", "discount_elasticity", "campaign_roas", "campaign_roas_cpc",
    "product_discount_summary", "check_integrity", "price_check", "session_order_facts", "match_campaigns",
    "attribution_coverage", "overlapping_campaigns", "score_conversion", "late_visit_profile", "traffic_mix",
]


def _plan(df) -> str:
    """The executed physical plan (the final adaptive plan only)."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", REPORTS)
def test_no_pair_joins_or_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name}: {bad} in plan"


def test_report_scans_only_needed_columns(spark):
    plan = _plan(jobs.channel_daily(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<session_id:string,timestamp:timestamp_ntz,channel:string,converted:boolean>" in plan
    assert "device" not in plan and "pages_viewed" not in plan


def test_visits_are_attributed_without_a_shuffle_of_their_own(spark):
    from liftledger.operators.attribution import attribute
    from liftledger.sources.tables import InputTables

    t = InputTables(spark, data_dir("sf0.001"))
    live = jobs.union_campaigns(spark, data_dir("sf0.001"))
    plan = _plan(attribute(t.visits.dropDuplicates(["visit_key"]), live, t.channels))
    assert plan.count("hashpartitioning(visit_key") == 1
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
