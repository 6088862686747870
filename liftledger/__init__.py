"""liftledger: discount and campaign analytics on Apache Spark.

Links website visits to the campaigns live on their day, numbers and prices
sessions and orders, keeps day-partitioned tables current through replayable
increments or a stream, and reports channel, discount, campaign and product
performance. Everything runs as DataFrame, Spark SQL and Structured Streaming
jobs.
"""

__version__ = "0.1.0"
