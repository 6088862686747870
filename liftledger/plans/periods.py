"""Visits and durations of any period, answered from small daily summaries.

A summary holds one sketch of the visits and one of their durations per day and channel.
Its size doesn't grow with the visits, and summaries of several days merge into that of
the whole period. So a report over years reads a few bytes per day, not the visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.operators.quality import dedupe_visits
from liftledger.sources.store import Change, TableStore

SUMMARIES = "daily_visits"
# Distinct counts are off by 0.8%, ranks of quantiles by 0.4%, each in most cases.
COUNT_BITS, RANK_SIZE = 14, 800


def _merged(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.hll_union_agg("visits").alias("visits"), F.kll_merge_agg_bigint("durations").alias("durations"))


def summarise_days(visits: DataFrame) -> DataFrame:
    """(day, channel, visits, durations) for each visit day and channel; a visit delivered more than once counts once."""
    return dedupe_visits(visits.select("visit_key", "timestamp", "channel", "session_duration_s")) \
        .groupBy(F.to_date("timestamp").alias("day"), "channel").agg(
            F.hll_sketch_agg("visit_key", COUNT_BITS).alias("visits"),
            F.kll_sketch_agg_bigint("session_duration_s", RANK_SIZE).alias("durations"))


def add_visits(store: TableStore, visits: DataFrame) -> None:
    """Add visits to the stored summaries of their own days, however late they arrive.

    Only those days are written. A visit that comes again in a later call changes no
    count, but its duration weighs twice.
    """
    new = summarise_days(visits)
    # At most one row per calendar day.
    days = [r[0] for r in visits.select(F.to_date("timestamp")).distinct().collect()]
    rows = _merged(store.read(SUMMARIES, days=days).unionByName(new), "day", "channel")
    store.commit({SUMMARIES: Change(rows, days)})


def summarise_periods(store: TableStore) -> DataFrame:
    """Visits, median and 90th percentile duration per month, quarter and over all, from the stored summaries."""
    rows = store.read(SUMMARIES)
    first = rows.agg(F.min("day")).first()[0]
    start = lambda unit: F.trunc("day", unit)
    periods = F.array(*[F.struct(F.lit(name).alias("period"), day.alias("period_start")) for name, day in (
        ("month", start("month")), ("quarter", start("quarter")), ("all", F.lit(first).cast("date")))])
    merged = _merged(rows.select(F.explode(periods).alias("p"), "channel", "visits", "durations")
                     .select("p.*", "channel", "visits", "durations"), "period", "period_start", "channel")
    quantile = lambda q: F.when(F.kll_sketch_get_n_bigint("durations") > 0, F.kll_sketch_get_quantile_bigint("durations", F.lit(q)))
    return merged.select("period", "period_start", "channel", F.hll_sketch_estimate("visits").alias("visits"),
                         quantile(0.5).alias("p50_duration_s"), quantile(0.9).alias("p90_duration_s"))
