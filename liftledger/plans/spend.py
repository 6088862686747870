"""Campaign spend per day, which the reports need and no table stores.

Two models are offered:

* ``budget`` (the default): a campaign spreads its budget over the n days of its
  closed window. Day i (from 0) gets ``floor(cents / n)`` plus one cent when
  ``i < cents mod n``, so the days add up to the budget to the cent, differ by at
  most a cent, and earlier days never get less. A null budget spends 0; a window
  ending before it starts spends nothing.
* ``cpc``: sessions attributed to the campaign on a day times its cost per click
  (0 when the cost is null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.functions.money import cents, money
from liftledger.operators.attribution import valid_window

SPEND_MODELS = ("budget", "cpc")


def budget_spend_days(campaigns: DataFrame) -> DataFrame:
    """campaign_id, channel, day, day_index, discount_pct, spend_cents for every day of every valid window."""
    c = campaigns.where(valid_window(F.col("start_date"), F.col("end_date"))).select(
        "campaign_id", "channel", "discount_pct",
        F.coalesce(cents(F.col("budget_usd")), F.lit(0)).alias("_cents"),
        (F.datediff("end_date", "start_date") + 1).cast("bigint").alias("_n"),
        F.posexplode(F.sequence("start_date", "end_date")).alias("day_index", "day"),
    )
    remainder = F.pmod(F.col("_cents"), F.col("_n"))
    base = ((F.col("_cents") - remainder) / F.col("_n")).cast("bigint")
    spend = base + F.when(F.col("day_index") < remainder, F.lit(1)).otherwise(F.lit(0))
    return c.select("campaign_id", "channel", "day", "day_index", "discount_pct",
                    spend.cast("bigint").alias("spend_cents"))


def daily_spend(campaigns: DataFrame) -> DataFrame:
    """Budget spend per campaign and day of its window."""
    return budget_spend_days(campaigns).select(
        "campaign_id", "channel", "day", (F.col("spend_cents") / F.lit(100.0)).alias("spend_usd")
    )


def distinct_sessions(sessions: DataFrame) -> DataFrame:
    """One row per session_id; stored copies are identical, so any copy serves."""
    return sessions.dropDuplicates(["session_id"])


def distinct_orders(orders: DataFrame) -> DataFrame:
    return orders.dropDuplicates(["order_id"])


def attributed_session_days(sessions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct sessions per stored campaign and session day, priced at the campaign's cost per click.

    Sessions are counted per (campaign_id, day) before meeting the campaigns, so
    the join sees one row per campaign and day, however skewed the traffic.
    """
    counts = distinct_sessions(sessions.select("session_id", "campaign_id", "timestamp")) \
        .where(F.col("campaign_id").isNotNull()) \
        .groupBy("campaign_id", F.to_date("timestamp").alias("day")) \
        .agg(F.count(F.lit(1)).alias("sessions"))
    c = campaigns.select("campaign_id", "channel", "cpc_usd")
    joined = counts.join(c, "campaign_id")
    spend = F.coalesce(money(F.col("cpc_usd")) * F.col("sessions").cast("decimal(18,0)"), F.lit(0).cast("decimal(38,2)"))
    return joined.select("campaign_id", "channel", "day", "sessions", spend.cast("decimal(38,2)").alias("spend_dec"))


def daily_spend_cpc(campaigns: DataFrame, sessions: DataFrame) -> DataFrame:
    """Cost-per-click spend per campaign and day with at least one attributed session."""
    return attributed_session_days(sessions, campaigns).select(
        "campaign_id", "channel", "day", "sessions", F.col("spend_dec").cast("double").alias("spend_usd")
    )


def live_campaign_calendar(campaigns: DataFrame) -> DataFrame:
    """Per channel and day: campaigns live, their discount range and the day's budget spend."""
    return budget_spend_days(campaigns).groupBy("channel", "day").agg(
        F.count(F.lit(1)).alias("live_campaigns"),
        F.min("discount_pct").alias("min_discount"),
        F.max("discount_pct").alias("max_discount"),
        (F.sum("spend_cents") / F.lit(100.0)).alias("budget_usd"),
    )
