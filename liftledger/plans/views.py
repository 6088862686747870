"""Named views for SQL users: the three stored tables and the four reports.

Temporary views hold a snapshot of the files listed when they were defined,
so registering again after an append makes the new rows visible under every
name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.plans import reports

VIEW_NAMES = ("campaigns", "sessions", "orders", "channel_daily", "discount_elasticity",
              "campaign_roas", "product_discount_summary")


def register_views(spark: SparkSession, campaigns: DataFrame, sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Register the seven names; return the rows a full read of each returns now."""
    views = {
        "campaigns": campaigns,
        "sessions": sessions,
        "orders": orders,
        "channel_daily": reports.channel_daily(sessions, orders, campaigns),
        "discount_elasticity": reports.discount_elasticity(sessions),
        "campaign_roas": reports.campaign_roas(campaigns, sessions, orders),
        "product_discount_summary": reports.product_discount_summary(orders),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    counts = None
    for name in VIEW_NAMES:
        one = spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view_name"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts
