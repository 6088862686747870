"""Attribution, numbering, sessions and orders on the hand-sized fixture and brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from liftledger import schemas
from liftledger.operators import attribution
from liftledger.operators.numbering import number_rows
from tests import fixtures


def test_match_campaigns_equals_brute_force(spark):
    f = fixtures.frames(spark)
    got = {(r["visit_key"], r["campaign_id"]) for r in attribution.match_campaigns(
        f["visits"], f["campaigns"], f["channels"]).collect()}
    want = {(k, c) for k, cs in fixtures.EXPECTED_LIVE.items() for c in cs}
    assert got == want


def test_attribution_is_even_and_gathers_no_campaigns(spark):
    # Made-up visits of one day on which four campaigns are live, and of one day without any.
    day, windows = dt.datetime(2025, 3, 1), [(0, 0), (-3, 0), (0, 9), (-40, 400), (1, 5), (2, 1)]
    campaigns = spark.createDataFrame(
        [(f"CMP{i:04d}", "email", None, (day + dt.timedelta(a)).date(), (day + dt.timedelta(b)).date(), i / 10, None, None)
         for i, (a, b) in enumerate(windows)], schemas.CAMPAIGNS)
    visits = spark.range(4000).select(
        F.col("id").alias("visit_key"), F.lit("email").alias("channel"),
        (F.lit(day) + F.when(F.col("id") % 4 == 0, F.expr("interval -100 day")).otherwise(F.expr("interval 5 hour"))).cast("timestamp_ntz").alias("timestamp"))
    channels = fixtures.frames(spark)["channels"]
    picks = []
    for threshold in ("10m", "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        try:
            frame = attribution.attribute(visits, campaigns, channels)
            picks.append(sorted(map(tuple, frame.select("visit_key", F.coalesce("campaign_id", F.lit("none")), "discount_pct").collect())))
            assert "collect_list" not in frame._jdf.queryExecution().toString()
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert picks[0] == picks[1] and all((c == "none") == (k % 4 == 0) for k, c, _ in picks[0])
    counts = [sum(c == f"CMP{i:04d}" for _, c, _ in picks[0]) for i in range(6)]
    assert counts[4:] == [0, 0] and all(650 < n < 850 for n in counts[:4])
    assert all(d == (0 if c == "none" else int(c[3:]) / 10) for _, c, d in picks[0])


def test_overlapping_campaigns_equals_all_pairs_check(spark):
    rnd = random.Random(7)
    rows = []
    for n in range(1, 41):
        start = dt.date(2025, 1, 1) + dt.timedelta(days=rnd.randint(0, 40))
        length = rnd.randint(-3, 12)
        rows.append((f"CMP{n:04d}", rnd.choice(["email", "paid_search"]), None, start,
                     start + dt.timedelta(days=length), rnd.choice([0.0, 0.1, 0.2]), 100.0, 1.0))
    df = spark.createDataFrame(rows, schemas.CAMPAIGNS)
    got = {(r["campaign_a"], r["campaign_b"], r["overlap_days"]) for r in attribution.overlapping_campaigns(df).collect()}
    want = set()
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[1] == b[1] and a[3] <= a[4] and b[3] <= b[4]:
                lo, hi = max(a[3], b[3]), min(a[4], b[4])
                if lo <= hi:
                    want.add((a[0], b[0], (hi - lo).days + 1))
    assert got == want


def test_numbering_is_gap_free_in_order(spark):
    rnd = random.Random(3)
    keys = rnd.sample(range(10**12), 5000)
    df = spark.createDataFrame([(k, k % 13) for k in keys], "k long, g long").repartition(7)
    got = {r["k"]: r["n"] for r in number_rows(df, ["g", "k"], 100, "n").collect()}
    want = {k: i + 101 for i, k in enumerate(sorted(keys, key=lambda k: (k % 13, k)))}
    assert got == want


def test_open_ended_window_is_clipped_not_exploded(spark):
    f = fixtures.frames(spark)
    long_row = ("CMP0005", "email", "Email – long", dt.date(2000, 1, 1), dt.date(2199, 12, 31), 0.05, 10.0, 1.0)
    campaigns = f["campaigns"].unionByName(spark.createDataFrame([long_row], schemas.CAMPAIGNS))
    got = {(r["visit_key"], r["campaign_id"]) for r in attribution.match_campaigns(
        f["visits"], campaigns, f["channels"]).collect()}
    want = {(k, c) for k, cs in fixtures.EXPECTED_LIVE.items() for c in cs}
    want |= {(k, "CMP0005") for k in range(1, 8)}
    assert got == want


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_equals_broadcast(spark, how):
    from liftledger.operators.joins import lookup_join
    # Made-up facts: one hot key holds most rows, some keys are null or unknown.
    facts = spark.createDataFrame([(i, "hot" if i % 4 else ("k%d" % (i % 7) if i % 9 else None)) for i in range(400)],
                                  "id long, key string")
    lookup = spark.createDataFrame([("hot", 1.0), ("k1", 2.0), ("k3", 3.0)], "key string, v double")
    a = lookup_join(facts, lookup, "key", how)
    b = lookup_join(facts, lookup, "key", how, limit=0)
    assert sorted(map(tuple, a.select(*a.columns).collect()), key=str) == \
        sorted(map(tuple, b.select(*a.columns).collect()), key=str)
