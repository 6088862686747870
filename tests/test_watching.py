"""Streams that watch tracking and budgets: late rows, copies and restarts. All rows are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

from liftledger import schemas
from liftledger.operators.joins import latest_before
from liftledger.streaming import outages

START = dt.datetime(2025, 3, 1)


def _deliver(spark, folder: str, rows: list[tuple], table: str) -> None:
    """Append a file with ``rows``; columns not given are null."""
    names = schemas.SCHEMAS[table].fieldNames()
    full = [tuple(dict(row).get(n) for n in names) for row in rows]
    spark.createDataFrame(full, schemas.SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def _visit(key: int, hours: float, channel: str = "email") -> dict:
    at = START + dt.timedelta(hours=hours)
    return {"visit_key": key, "timestamp": at, "received_at": at, "channel": channel, "converted": key % 2 == 0}


def test_a_late_visit_joins_two_spells(spark):
    feed, work = (tempfile.mkdtemp(prefix="liftledger-outages-") for _ in range(2))
    run = lambda: sorted(tuple(r) for r in outages.tracking_outages(spark, feed, f"{work}/tables", f"{work}/checkpoint").collect())
    at = lambda hours: START + dt.timedelta(hours=hours)
    # Exactly three hours are no outage.
    _deliver(spark, feed, [_visit(1, 1), _visit(2, 4), _visit(3, 9.5), _visit(4, 2, "direct")], "visits")
    assert run() == [("direct", at(2), at(2), 1, 1, None), ("email", at(1), at(4), 2, 1, 330.0), ("email", at(9.5), at(9.5), 1, 0, None)]
    # A copy of a visit changes nothing.
    _deliver(spark, feed, [_visit(6, 6.75), _visit(3, 9.5)], "visits")
    want = [("direct", at(2), at(2), 1, 1, None), ("email", at(1), at(9.5), 4, 2, None)]
    assert run() == want
    assert run() == want


def _click(number: int, minutes: int, campaign: str | None) -> dict:
    return {"session_id": f"S{number:07d}", "timestamp": START + dt.timedelta(minutes=minutes), "channel": "email",
            "campaign_id": campaign, "discount_pct": 0.0, "converted": False}


def test_latest_before_is_strictly_earlier(spark):
    points = [("a", d, n) for d in range(0, 12) for n in (0, 1)] + [("b", 3, 0), (None, 5, 0)]
    events = [("a", 2, "x"), ("a", 3, None), ("a", 7, "y"), ("b", 3, "z")]
    got = latest_before(spark.createDataFrame(points, "k string, t int, n int"), spark.createDataFrame(events, "k string, t int, v string"), "k", "t")
    want = [(*p, max((e for e in events if e[0] == p[0] and e[1] < p[1]), key=lambda e: e[1], default=None)) for p in points]
    assert sorted(((*r[:3], r[3] and tuple(r[3])) for r in map(tuple, got.collect())), key=str) == sorted(want, key=str)
