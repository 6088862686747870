"""Spells of traffic on each channel, and the silences between them, kept from the visit feed.

Time is cut into slots as long as the pause that ends a spell. Visits of one slot always
belong to the same spell, so a slot needs only its first and last visit and its counts.
These partial rows merge in any order: a late visit widens its slot, which may close the
silence around it. Spells are then found among the slots of a channel, whose number
grows with the time covered, not with the visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftledger.functions import clock_micros, day_of
from liftledger.streaming.counters import partial_counts, record_new
from liftledger.streaming.feed import run_until_caught_up, visit_stream

PAUSE_MINUTES = 180
_MINUTE = 60_000_000
_SLOTS = ("channel string, slot long, first_visit timestamp_ntz, last_visit timestamp_ntz, visits long, conversions long, "
          "visit_day date, batch string")


def _merged(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.min("first_visit").alias("first_visit"), F.max("last_visit").alias("last_visit"),
                                   F.sum("visits").alias("visits"), F.sum("conversions").alias("conversions"))


def update_slots(batch: DataFrame, batch_id: int, work_root: str, pause_minutes: int = PAUSE_MINUTES) -> None:
    """Record one batch's new visit keys and what they add to the slots of their channels."""
    at = F.col("timestamp")
    visits = batch.select(
        "visit_key", "channel", F.floor(clock_micros(at) / (pause_minutes * _MINUTE)).alias("slot"), at.alias("first_visit"),
        at.alias("last_visit"), F.lit(1).alias("visits"), F.col("converted").cast("int").alias("conversions"), day_of(at).alias("visit_day"))
    record_new(visits, "visit_key", batch_id, work_root, lambda new: _merged(new, "visit_day", "batch", "channel", "slot"))


def spells(slots: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """One row per channel and spell, from partial rows of its slots."""
    in_time = Window.partitionBy("channel").orderBy("slot")
    silence = clock_micros(F.col("first_visit")) - clock_micros(F.lag("last_visit").over(in_time))
    # A first slot follows nothing and starts a spell.
    starts = F.coalesce((silence > pause_minutes * _MINUTE).cast("int"), F.lit(1))
    numbered = _merged(slots, "channel", "slot").withColumn("_starts", starts).withColumn("spell", F.sum("_starts").over(in_time))
    following = F.lead("first_visit").over(Window.partitionBy("channel").orderBy("spell"))
    return _merged(numbered, "channel", "spell").select(
        "channel", "first_visit", "last_visit", "visits", F.coalesce("conversions", F.lit(0)).alias("conversions"),
        ((clock_micros(following) - clock_micros(F.col("last_visit"))) / _MINUTE).alias("silent_minutes"))


def tracking_outages(spark: SparkSession, source_dir: str, work_root: str, checkpoint: str, file_pattern: str = "*.parquet",
                     max_files_per_trigger: int | None = None, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Bring the slots under ``work_root`` up to date with the feed; return the spells of each channel.

    Visits more than ``pause_minutes`` apart, with none between them, lie in different spells.
    ``silent_minutes`` runs to the channel's next visit and is null for its last spell.
    A ``work_root`` belongs to one length of pause.
    """
    stream = visit_stream(spark, source_dir, file_pattern, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(
        lambda df, batch_id: update_slots(df, batch_id, work_root, pause_minutes)), checkpoint)
    return spells(partial_counts(spark, work_root, _SLOTS), pause_minutes)
