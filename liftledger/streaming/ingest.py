"""Keeping the stored sessions and orders current from the visit stream.

Each micro-batch is ingested as one increment (see ``liftledger.plans.ingest``):
distinct visits, IDs continuing from the stored marks, attribution among
stored campaigns and plans due by the batch's last visit day, one priced
order per conversion. ``foreachBatch`` may run a batch again after a failure;
the batch label is made of the stream's ID, which its checkpoint keeps, and the batch ID, and an increment only replaces
its own partitions, so a replay leaves the tables as after one run. Visits
delivered again in a later batch are recognised by their key and skipped.
Late visits are always ingested.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.functions.money import money
from liftledger.plans.ingest import ingest_visits
from liftledger.plans.reports import DEC
from liftledger.sources.store import TableStore
from liftledger.streaming.feed import run_until_caught_up, visit_stream

STREAM_BATCH_PREFIX = "stream-"


def stream_label(stream_id: str, batch_id: int) -> str:
    return f"{STREAM_BATCH_PREFIX}{stream_id}-{batch_id:09d}"


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The ID that Spark gives a streaming query with its checkpoint; a restart keeps it."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def ingest_stream(spark: SparkSession, source_dir: str, store: TableStore, checkpoint: str,
                  plans: DataFrame, channels: DataFrame, products: DataFrame,
                  file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
    """Ingest every visit file not yet processed, batch by batch, then stop."""

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            last_day = batch.agg(F.max(F.to_date("timestamp")).alias("d")).first()["d"]
            if last_day is None:
                return
            ingest_visits(store, batch, plans, channels, products, stream_label(stream_id(spark, checkpoint), batch_id), last_day)
        finally:
            batch.unpersist()

    stream = visit_stream(spark, source_dir, file_pattern, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(each), checkpoint)


def stream_totals(store: TableStore) -> DataFrame:
    """Per channel: sessions, conversions, orders and revenue written by the stream."""
    s = store.read("sessions", hidden=True).where(F.col("batch").startswith(STREAM_BATCH_PREFIX)) \
        .groupBy("channel").agg(F.count(F.lit(1)).alias("sessions"),
                                F.count(F.when(F.col("converted"), 1)).alias("conversions"))
    o = store.read("orders", hidden=True).where(F.col("batch").startswith(STREAM_BATCH_PREFIX)) \
        .groupBy("channel").agg(F.count(F.lit(1)).alias("orders"),
                                F.sum(money(F.col("revenue_usd"))).cast(DEC).alias("_rev"))
    j = s.join(o, "channel", "full")
    return j.select(
        "channel",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("sessions", "conversions", "orders")],
        F.coalesce(F.col("_rev"), F.lit(0)).cast("double").alias("revenue_usd"),
    )
