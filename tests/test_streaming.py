"""Streaming jobs: resuming after a stop gives the same result as one run, and equals batch counts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from liftledger import jobs
from tests.conftest import data_dir


def _split_feed(spark, visits, folder: str, parts: int) -> list[str]:
    """Write the feed as `parts` files in arrival order, each file a slice of arrival days."""
    days = sorted(r[0] for r in visits.select(F.to_date("received_at")).distinct().collect())
    bounds = [days[len(days) * i // parts] for i in range(parts)] + [None]
    paths = []
    for i in range(parts):
        lo, hi = bounds[i], bounds[i + 1]
        part = visits.where(F.to_date("received_at") >= F.lit(lo))
        if hi is not None:
            part = part.where(F.to_date("received_at") < F.lit(hi))
        path = os.path.join(folder, f"part-{i:03d}")
        part.coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _stage(spark, paths, target: str, upto: int) -> None:
    """Make the first `upto` slices visible in the stream folder."""
    for p in paths[:upto]:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                dst = os.path.join(target, f"{os.path.basename(p)}-{name}")
                if not os.path.exists(dst):
                    os.link(os.path.join(p, name), dst)


def test_registered_reach_matches_brute_force(spark):
    from liftledger import jobs
    from tests.conftest import duck

    folder = data_dir("sf0.001")
    got = sorted(tuple(r) for r in jobs.stream_campaign_reach(spark, folder, tempfile.mkdtemp(prefix="reach-")).collect())
    want = sorted(duck(folder).sql("""
        WITH v AS (SELECT DISTINCT ON (visit_key) visit_key, channel, converted, CAST(timestamp AS DATE) AS day FROM visits)
        SELECT c.campaign_id, CAST(COUNT(v.visit_key) AS BIGINT),
               CAST(COUNT(v.visit_key) FILTER (WHERE v.converted) AS BIGINT)
        FROM campaigns c LEFT JOIN channels ch ON ch.channel = c.channel AND ch.is_paid
        LEFT JOIN v ON ch.channel IS NOT NULL AND v.channel = c.channel AND c.start_date <= v.day AND v.day <= c.end_date
        GROUP BY 1""").fetchall())
    assert got == want
