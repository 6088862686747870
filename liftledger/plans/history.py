"""Reports that explain sales by what came before or by who bought.

As in the other reports, copies of a row count once, facts are reduced before they
meet other tables, and a ratio with a zero or null denominator is null.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.functions.money import money
from liftledger.operators.attribution import paid_channel_names, valid_window
from liftledger.operators.joins import latest_before
from liftledger.plans.reports import DEC, ratio
from liftledger.plans.spend import distinct_orders, distinct_sessions

SEGMENTS = ("channel", "device", "country")


def discount_aftermath(sessions: DataFrame, campaigns: DataFrame, channels: DataFrame) -> DataFrame:
    """Conversion of paid channels by own discount and by the discount of the last campaign that ended before.

    Of campaigns that ended on the same day the highest discount counts. Sessions are
    counted per channel, day and discount first, so only these counts are merged with the campaigns.
    """
    paid = distinct_sessions(sessions.select("session_id", "timestamp", "channel", "discount_pct", "converted")) \
        .join(paid_channel_names(channels), "channel", "left_semi")
    days = paid.groupBy("channel", F.to_date("timestamp").alias("day"), "discount_pct").agg(
        F.count(F.lit(1)).alias("sessions"), F.count(F.when(F.col("converted"), 1)).alias("conversions"))
    ended = campaigns.where(valid_window(F.col("start_date"), F.col("end_date"))) \
        .groupBy("channel", F.col("end_date").alias("day")).agg(F.max("discount_pct").alias("past_discount"))
    after = latest_before(days, ended, "channel", "day").withColumn("past_discount", F.col("event.past_discount"))
    totals = [F.sum(c).alias(c) for c in ("sessions", "conversions")]
    usual = days.groupBy("channel", "discount_pct").agg(*totals).select(
        "channel", "discount_pct", ratio(F.col("conversions"), F.col("sessions")).alias("usual_cvr"))
    wait = F.sum(F.datediff("day", "event.day") * F.col("sessions"))
    return after.groupBy("channel", "discount_pct", "past_discount").agg(*totals, wait.alias("_wait")) \
        .join(usual, ["channel", "discount_pct"]).select(
            "channel", "discount_pct", "past_discount", "sessions", "conversions", ratio(F.col("conversions"), F.col("sessions")).alias("cvr"),
            ratio(F.col("_wait"), F.col("sessions")).alias("mean_wait_days"), "usual_cvr")


def segment_report(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, conversions, orders, revenue and margin for each combination of channel, device and country.

    ``level`` names the columns a row is grouped by, so that an unknown device differs
    from a subtotal. Orders belong to the segment of their session; those without a
    stored session are left out.
    """
    amounts = ("revenue_usd", "gross_margin_usd")
    sold = distinct_orders(orders.select("order_id", "session_id", *amounts)).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("orders"), *[F.sum(money(F.col(a))).cast(DEC).alias(a) for a in amounts])
    visits = distinct_sessions(sessions.select("session_id", *SEGMENTS, "converted")).join(sold, "session_id", "left")
    finest = visits.groupBy(*SEGMENTS).agg(
        F.count(F.lit(1)).alias("sessions"), F.count(F.when(F.col("converted"), 1)).alias("conversions"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        *[F.coalesce(F.sum(a), F.lit(0)).cast(DEC).alias(a) for a in amounts])
    # All subtotals come from the finest groups, not from the sessions.
    levels = [by for n in range(len(SEGMENTS) + 1) for by in combinations(SEGMENTS, n)]
    level = F.explode(F.array(*[F.struct(F.lit(",".join(by) or "all").alias("level"), *[
        (F.col(c) if c in by else F.lit(None).cast("string")).alias(c) for c in SEGMENTS]) for by in levels]))
    counts = ("sessions", "conversions", "orders")
    rows = finest.select(level.alias("_level"), *counts, *amounts).groupBy("_level").agg(
        *[F.sum(c).alias(c) for c in counts], *[F.sum(a).cast("double").alias(a) for a in amounts])
    return rows.select("_level.*", "sessions", "conversions", ratio(F.col("conversions"), F.col("sessions")).alias("cvr"),
                       "orders", *amounts)


def revenue_drivers(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Each channel's change in revenue on the month before, split into four parts that add up to it.

    Each part changes one factor after the other from last month's value to this month's:
    sessions, orders per session, list value per order, and revenue per list value.
    """
    month = lambda day: F.trunc(day, "month").alias("month")
    visits = distinct_sessions(sessions.select("session_id", "timestamp", "channel")) \
        .groupBy(month(F.to_date("timestamp")), "channel").agg(F.count(F.lit(1)).alias("s"))
    listed = money(F.col("base_price_usd")) * F.col("quantity").cast("decimal(18,0)")
    sold = distinct_orders(orders.select("order_id", "order_date", "channel", "base_price_usd", "quantity", "revenue_usd")) \
        .groupBy(month("order_date"), "channel").agg(
            F.count(F.lit(1)).alias("o"), F.sum(listed).cast("double").alias("l"),
            F.sum(money(F.col("revenue_usd"))).cast("double").alias("r"))
    now = visits.join(sold, ["month", "channel"], "full").select(
        "month", "channel", *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in "solr"])
    before = now.select(F.add_months("month", 1).alias("month"), "channel", *[F.col(c).alias(f"{c}0") for c in "solr"])
    s, o, l, r, s0, o0, l0, r0 = (F.col(c) for c in ("s", "o", "l", "r", "s0", "o0", "l0", "r0"))
    parts = {
        "traffic_usd": (s - s0) * r0 / s0,
        "conversion_usd": (o - s * o0 / s0) * r0 / o0,
        "basket_usd": (l - o * l0 / o0) * r0 / l0,
        "discount_usd": r - l * r0 / l0,
    }
    known = (s0 > 0) & (o0 > 0) & (l0 > 0)
    return now.join(before, ["month", "channel"], "left").select(
        "month", "channel", r.alias("revenue_usd"), (r - r0).alias("change_usd"),
        *[F.when(known, part).alias(name) for name, part in parts.items()])
