"""Gap-free numbering in a global order, without moving all rows to one task.

An unpartitioned ``row_number()`` sorts every row in a single task. Instead,
rows are range-partitioned on the order key and sorted within partitions;
each row is tagged with its partition and position there
(``monotonically_increasing_id`` packs both), and the tagged rows are written
once as Parquet under the session's shared checkpoint folder. From then on the
tags are data, so retries and re-reads cannot change them. A small table of
per-partition row counts (one row per partition, so its broadcast is bounded
by the partition count) gives every partition its starting number.

Numbering a subset of the frozen rows (say, the converted sessions) ranks the
subset by position within each range partition; range partitions hold
similar numbers of rows, so no window group is larger than one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftledger.settings import scratch_root

_POSITION_BITS = 33
ROW_TAG = "_row_tag"


# Target bytes per range partition when sizing a numbering or a table write.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def input_bytes(df: DataFrame) -> int | None:
    """Bytes of the inputs a plan reads (files scanned, local rows), from Catalyst; no job is run.

    Join estimates multiply, so the leaves are summed instead. None when unknown.
    """
    try:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    except Exception:
        return None
    if any(b >= (1 << 60) for b in sizes):
        return None
    return sum(sizes)


def partitions_for(df: DataFrame, target_bytes: int = TARGET_PARTITION_BYTES, floor: int | None = None) -> int:
    """Partition count of about ``target_bytes`` of input each, at least ``floor`` (default: the shuffle default)."""
    floor = floor or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = input_bytes(df)
    if size is None:
        return floor
    return max(floor, min(100_000, -(-size // target_bytes)))


def range_sorted(df: DataFrame, order_cols: Sequence[Column | str],
                 dedupe_on: Sequence[str] | None = None) -> DataFrame:
    """Range-partition on ``order_cols`` and sort within partitions.

    With ``dedupe_on``, one row per key is kept first. That aggregation combines
    copies inside every map task before its shuffle, so even a key repeated for
    a large share of all rows never gathers its copies in one task; range
    partitioning alone cannot split a single key.
    """
    out = df.dropDuplicates(list(dedupe_on)) if dedupe_on else df
    return out.repartitionByRange(partitions_for(out), *order_cols).sortWithinPartitions(*order_cols)


def freeze_positions(sorted_df: DataFrame) -> DataFrame:
    """Tag rows with partition and position, write them once, and read them back."""
    spark = sorted_df.sparkSession
    path = scratch_root(spark, "frozen")
    sorted_df.withColumn(ROW_TAG, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def number_frozen(frozen: DataFrame, offset: int | Column = 0, number_col: str = "number",
                  where: Column | None = None) -> DataFrame:
    """Number the rows of a frozen frame (optionally only those matching ``where``) from offset + 1."""
    rows = frozen if where is None else frozen.where(where)
    rows = rows.withColumn("_part", F.shiftright(F.col(ROW_TAG), _POSITION_BITS)) \
        .withColumn("_pos", F.col(ROW_TAG).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
    if where is not None:
        rank = F.row_number().over(Window.partitionBy("_part").orderBy("_pos")) - F.lit(1)
        rows = rows.withColumn("_pos", rank)
    counts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_start"))
    offset_col = offset if isinstance(offset, Column) else F.lit(int(offset))
    numbered = rows.join(F.broadcast(starts), "_part").withColumn(
        number_col, (offset_col + F.col("_start") + F.col("_pos") + F.lit(1)).cast("bigint")
    )
    return numbered.drop("_part", "_pos", "_start")


def number_rows(df: DataFrame, order_cols: Sequence[Column | str], offset: int | Column = 0,
                number_col: str = "number", dedupe_on: Sequence[str] | None = None) -> DataFrame:
    """Number rows 1..n (plus offset) in the order of ``order_cols``, which must be unique."""
    frozen = freeze_positions(range_sorted(df, order_cols, dedupe_on))
    return number_frozen(frozen, offset, number_col).drop(ROW_TAG)
