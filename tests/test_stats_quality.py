"""Estimates within their stated error, model fits, and checks on made-up rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from liftledger import jobs
from liftledger.operators import  stats
from tests.conftest import data_dir, duck


def test_elasticity_fit_recovers_the_model(spark):
    rows = [(f"S{i:07d}", "email", 0.0, i < 7100) for i in range(100000)]
    rows += [(f"S{100000 + i:07d}", "email", 0.10, i < 8591) for i in range(100000)]
    rows += [(f"S{300000 + i:07d}", "direct", 0.0, i < 39) for i in range(1000)]
    df = spark.createDataFrame(rows, "session_id string, channel string, discount_pct double, converted boolean")
    got = {r["channel"]: r for r in stats.fit_channel_elasticity(df).collect()}
    assert math.isclose(got["email"]["base_cvr_fit"], 0.071, rel_tol=1e-6)
    assert math.isclose(got["email"]["elasticity_fit"], -2.1, rel_tol=1e-6)
    assert got["direct"]["elasticity_fit"] is None and math.isclose(got["direct"]["base_cvr_fit"], 0.039)


def _positions_ok(values, q, got, n):
    s = sorted(values)
    target = math.ceil(q * n)
    idx = [i + 1 for i, v in enumerate(s) if v == got]
    return any(abs(i - target) <= 0.01 * n for i in idx)


def test_percentiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    got = {r["channel"]: r for r in jobs.duration_percentiles(spark, folder).collect()}
    con = duck(folder)
    rows = con.sql("SELECT channel, session_duration_s FROM (SELECT DISTINCT ON (session_id) * FROM sessions) "
                   "WHERE session_duration_s IS NOT NULL").fetchall()
    by = {}
    for ch, d in rows:
        by.setdefault(ch, []).append(d)
    for ch, values in by.items():
        assert got[ch]["sessions"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _positions_ok(values, q, got[ch][col], len(values)), (ch, col)


def test_approx_daily_visits_within_error(spark):
    folder = data_dir("odd")
    got = {(r["visit_day"], r["channel"]): r for r in jobs.approx_daily_visits(spark, folder).collect()}
    con = duck(folder)
    exact = con.sql("SELECT CAST(timestamp AS DATE), channel, COUNT(DISTINCT visit_key), "
                    "COUNT(DISTINCT visit_key) FILTER (WHERE converted) FROM visits GROUP BY 1, 2").fetchall()
    assert len(got) == len(exact)
    for day, ch, n, c in exact:
        r = got[(day, ch)]
        for est, true in ((r["visits"], n), (r["converted_visits"], c)):
            assert abs(est - true) <= (2 if true < 100 else 0.03 * true)


def test_conversion_model_scores_later_sessions(spark):
    folder = data_dir("sf0.01")
    scored = jobs.conversion_model(spark, folder)
    sessions = spark.read.parquet(f"{folder}/sessions.parquet").dropDuplicates(["session_id"])
    later = sessions.where(F.to_date("timestamp") >= F.lit("2025-11-01"))
    assert scored.count() == later.count()
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    j = later.join(scored, "session_id")
    mean_p, rate = j.agg(F.avg("probability"), F.avg(F.col("converted").cast("double"))).first()
    assert abs(mean_p - rate) < 0.02


def test_results_do_not_depend_on_session_time_zone(spark):
    folder = data_dir("sf0.001")

    def run():
        return [sorted(tuple(r) for r in job(spark, folder).collect())
                for job in (jobs.batch_days_touched, jobs.late_visit_profile, jobs.channel_daily)]

    utc = run()
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert run() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
