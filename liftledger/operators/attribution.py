"""Linking visits to the campaigns live on their day.

A campaign is live for a visit when the channels match, the channel is paid,
and ``start_date <= day(timestamp) <= end_date`` (closed window; a window that
ends before it starts is never live).

Campaign windows are exploded to one row per channel and day, so an equi-join finds
the live campaigns and no visit is compared with every campaign of its channel. To
choose one campaign, those of a channel and day are numbered. A visit takes its
place among them from its key and joins on it, so it meets one row however many
campaigns are live. Spark decides how to join by the sizes it sees, and adaptive
execution splits the visits of a sale day over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftledger.settings import stored

# Tasks that visits without a live campaign are spread over.
UNMATCHED_SPREAD = 1024


def paid_channel_names(channels: DataFrame) -> DataFrame:
    return channels.where(F.col("is_paid")).select("channel").distinct()


def valid_window(start: Column, end: Column) -> Column:
    return start.isNotNull() & end.isNotNull() & (start <= end)


def campaign_days(campaigns: DataFrame, channels: DataFrame | None = None,
                  first_day=None, last_day=None) -> DataFrame:
    """One row per campaign and day it is live: campaign_id, channel, day, discount_pct.

    With ``channels``, only campaigns of paid channels are kept. Optional day
    bounds clip long windows to the span of the facts being matched.
    """
    c = campaigns
    if channels is not None:
        c = c.join(paid_channel_names(channels), "channel", "left_semi")
    start, end = F.col("start_date"), F.col("end_date")
    if first_day is not None:
        start = F.greatest(start, F.lit(first_day).cast("date"))
    if last_day is not None:
        end = F.least(end, F.lit(last_day).cast("date"))
    c = c.select("campaign_id", "channel", "discount_pct", start.alias("_from"), end.alias("_to"))
    c = c.where(valid_window(F.col("_from"), F.col("_to")))
    return c.select(
        "campaign_id", "channel", "discount_pct",
        F.explode(F.sequence(F.col("_from"), F.col("_to"))).alias("day"),
    )


def day_bounds(df: DataFrame, ts_col: str = "timestamp"):
    """First and last calendar day of a timestamp column (a one-row aggregate)."""
    row = df.agg(F.to_date(F.min(ts_col)).alias("lo"), F.to_date(F.max(ts_col)).alias("hi")).first()
    return row["lo"], row["hi"]


def live_days(visits: DataFrame, campaigns: DataFrame, channels: DataFrame) -> DataFrame:
    """Campaigns of paid channels on each day they are live, within the span of the visits.

    An open-ended campaign thus never explodes into days that no visit can have.
    """
    first, last = day_bounds(visits)
    days = campaign_days(campaigns, channels, first, last)
    return days.limit(0) if first is None else days


def attribute(visits: DataFrame, campaigns: DataFrame, channels: DataFrame,
              key_col: str = "visit_key", bounds_from: DataFrame | None = None) -> DataFrame:
    """Add ``campaign_id`` and ``discount_pct`` (0 without a campaign) to distinct visits.

    One of the live campaigns is chosen uniformly and reproducibly from ``key_col``.
    ``bounds_from`` may name a cheaper table with the same ``timestamp`` values.
    """
    days = live_days(bounds_from if bounds_from is not None else visits, campaigns, channels).withColumnRenamed("day", "_day")
    keys = ["channel", "_day"]
    group = Window.partitionBy(*keys)
    place = F.row_number().over(group.orderBy("campaign_id")).cast("bigint") - 1
    # Written out, so that Spark knows the size and doesn't shuffle the visits for a small table.
    places = stored(days.select(*keys, "campaign_id", F.col("discount_pct").alias("_discount"), place.alias("_place"),
                                F.count(F.lit(1)).over(group).alias("_live")), "live-campaigns")
    counts = places.where("_place = 0").select(*keys, "_live")
    places = places.drop("_live")
    key_hash = F.xxhash64(F.lit("campaign"), F.col(key_col))
    # Visits without a live campaign get places that no campaign has, to spread them too.
    chosen = F.coalesce(F.pmod(key_hash, F.col("_live")), -1 - F.pmod(key_hash, F.lit(UNMATCHED_SPREAD)))
    joined = visits.withColumn("_day", F.to_date("timestamp")).join(counts, keys, "left") \
        .withColumn("_place", chosen).join(places, [*keys, "_place"], "left")
    return joined.select(*visits.columns, "campaign_id", F.coalesce("_discount", F.lit(0.0)).alias("discount_pct"))


def match_campaigns(visits: DataFrame, campaigns: DataFrame, channels: DataFrame) -> DataFrame:
    """Every pair of a distinct visit and a campaign live on its day."""
    distinct = visits.select("visit_key", "channel", "timestamp").dropDuplicates(["visit_key"])
    days = live_days(visits, campaigns, channels).withColumnRenamed("day", "visit_date")
    return distinct.withColumn("visit_date", F.to_date("timestamp")).join(days, ["channel", "visit_date"]) \
        .select("visit_key", "campaign_id", "discount_pct", "visit_date")


def attribution_coverage(visits: DataFrame, campaigns: DataFrame, channels: DataFrame) -> DataFrame:
    """Per channel: visits by number of live campaigns, and campaigns no visit reaches."""
    distinct = visits.select("visit_key", "channel", "timestamp").dropDuplicates(["visit_key"])
    per_day = distinct.groupBy("channel", F.to_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("visits"))
    days = live_days(visits, campaigns, channels)
    live = days.groupBy("channel", "day").agg(F.count(F.lit(1)).alias("live"))
    paid = channels.select("channel", F.col("is_paid"))
    n_live = F.coalesce(F.col("live"), F.lit(0))
    number = lambda which: F.sum(F.when(which, F.col("visits")).otherwise(0))
    per_channel = per_day.join(live, ["channel", "day"], "left").join(paid, "channel", "left").groupBy("channel").agg(
        F.sum("visits").alias("visits"), number(F.col("is_paid")).alias("paid_visits"),
        number(n_live >= 1).alias("attributable"), number(n_live >= 2).alias("contested"),
        number(F.col("is_paid") & (n_live == 0)).alias("unmatched_paid"),
    )
    reached = days.join(per_day, ["channel", "day"], "left_semi").select("campaign_id").distinct()
    idle = campaigns.join(paid_channel_names(channels), "channel", "left_semi") \
        .join(reached, "campaign_id", "left_anti").groupBy("channel").agg(F.count(F.lit(1)).alias("idle_campaigns"))
    return channels.select("channel").join(per_channel, "channel", "left").join(idle, "channel", "left").select(
        "channel",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
          ("visits", "paid_visits", "attributable", "contested", "unmatched_paid", "idle_campaigns")],
    )


def live_campaigns(campaigns: DataFrame, channel: str, day) -> DataFrame:
    """Campaigns of one channel live on one day."""
    d = F.lit(day).cast("date")
    return campaigns.where(
        (F.col("channel") == F.lit(channel)) & valid_window(F.col("start_date"), F.col("end_date"))
        & (F.col("start_date") <= d) & (d <= F.col("end_date"))
    ).select("campaign_id", "campaign_name", "start_date", "end_date", "discount_pct")


def overlapping_campaigns(campaigns: DataFrame) -> DataFrame:
    """Pairs of same-channel campaigns whose closed windows share a day.

    Each pair is found once: the campaign that starts later (or has the larger
    number on a tie) is matched by its start day against the live days of the
    other, an equi-join on (channel, day) with no all-pairs comparison.
    """
    from liftledger.functions import parse_id

    c = campaigns.where(valid_window(F.col("start_date"), F.col("end_date"))).select(
        "campaign_id", "channel", "start_date", "end_date", "discount_pct",
        parse_id(F.col("campaign_id"), "CMP").alias("num"),
    )
    earlier = c.select(
        F.col("campaign_id").alias("a_id"), F.col("num").alias("a_num"), "channel",
        F.col("start_date").alias("a_start"), F.col("end_date").alias("a_end"),
        F.col("discount_pct").alias("a_disc"),
        F.explode(F.sequence("start_date", "end_date")).alias("day"),
    )
    later = c.select(
        F.col("campaign_id").alias("b_id"), F.col("num").alias("b_num"), "channel",
        F.col("start_date").alias("day"), F.col("end_date").alias("b_end"),
        F.col("discount_pct").alias("b_disc"),
    )
    pairs = earlier.join(later, ["channel", "day"]).where(
        (F.col("a_id") != F.col("b_id"))
        & ((F.col("a_start") < F.col("day"))
           | ((F.col("a_start") == F.col("day"))
              & ((F.col("a_num") < F.col("b_num"))
                 | ((F.col("a_num") == F.col("b_num")) & (F.col("a_id") < F.col("b_id"))))))
    )
    a_first = (F.col("a_num") < F.col("b_num")) | ((F.col("a_num") == F.col("b_num")) & (F.col("a_id") < F.col("b_id")))
    overlap_end = F.least("a_end", "b_end")
    return pairs.select(
        F.when(a_first, F.col("a_id")).otherwise(F.col("b_id")).alias("campaign_a"),
        F.when(a_first, F.col("b_id")).otherwise(F.col("a_id")).alias("campaign_b"),
        "channel",
        F.col("day").alias("overlap_start"),
        overlap_end.alias("overlap_end"),
        (F.datediff(overlap_end, F.col("day")) + 1).cast("int").alias("overlap_days"),
        F.abs(F.col("a_disc") - F.col("b_disc")).alias("discount_gap"),
    )


def lookup_discount(sessions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Each distinct session with its campaign's discount and an agreement status."""
    from liftledger.operators.joins import lookup_join

    s = sessions.select("session_id", "campaign_id", "discount_pct").dropDuplicates(["session_id"])
    c = campaigns.select("campaign_id", F.col("discount_pct").alias("_cd"), F.lit(True).alias("_known"))
    j = lookup_join(s, c, "campaign_id", "left")
    campaign_discount = F.when(F.col("campaign_id").isNull(), F.lit(0.0)).when(F.col("_known"), F.col("_cd"))
    return j.select(
        "session_id", "campaign_id", "discount_pct", campaign_discount.alias("campaign_discount"),
    ).withColumn(
        "status",
        F.when(F.col("campaign_discount").isNull(), F.lit("unknown_campaign"))
        .when(F.col("campaign_discount") == F.col("discount_pct"), F.lit("ok"))
        .otherwise(F.lit("mismatch")),
    )
