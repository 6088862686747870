"""Joins of large fact tables to keyed lookup tables.

Lookup tables (campaigns, stored sessions used as a key set) grow with the data,
so they are broadcast only after their row count is checked. Otherwise the join
shuffles with salt, so one key holding a large share of the facts is split over
many tasks, and rows whose key is null never enter the shuffle: in a left join
they would all hash to the same task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lookup rows a broadcast side may hold.
BROADCAST_ROW_LIMIT = 1_000_000
# Salt values a hot key is spread over when a lookup is too large to broadcast.
SHUFFLE_SALTS = 16


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows; counts at most limit + 1 of them."""
    return df.limit(limit + 1).count() <= limit


def lookup_join(facts: DataFrame, lookup: DataFrame, key: str, how: str = "left",
                limit: int = BROADCAST_ROW_LIMIT, salts: int = SHUFFLE_SALTS) -> DataFrame:
    """Join ``facts`` to ``lookup`` on ``key``; ``lookup`` must be unique in ``key``.

    ``how`` is one of left, inner, left_semi, left_anti. A lookup within
    ``limit`` rows is broadcast. A larger one is shuffled with salt: each fact
    row gets a salt from a hash of the whole row and the lookup is repeated
    once per salt value, so a key shared by a large share of the facts is
    spread over ``salts`` tasks. Rows with a null key skip the shuffle.
    """
    if fits_broadcast(lookup, limit):
        return facts.join(F.broadcast(lookup), key, how)
    cols = facts.columns
    salted = facts.where(F.col(key).isNotNull()).withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(salts)))
    spread = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    joined = salted.join(spread, [key, "_salt"], how).drop("_salt")
    if how in ("inner", "left_semi"):
        return joined
    nulls = facts.where(F.col(key).isNull())
    if how == "left":
        return joined.unionByName(nulls, allowMissingColumns=True)
    return joined.unionByName(nulls)


def require_known(df: DataFrame, lookup: DataFrame, key: str, what: str,
                  only_when: Column | None = None, allow_null: bool = False,
                  columns: tuple[str, ...] = ()) -> DataFrame:
    """Join ``columns`` of ``lookup`` onto ``df`` by ``key``, failing the job when a key is absent.

    Only rows matching ``only_when`` are checked. A null key fails too, unless
    ``allow_null`` (the row then simply has no match). One size-checked join
    does both the check and the enrichment.
    """
    marker = f"_known_{key}"
    known = lookup.select(key, *columns, F.lit(True).alias(marker)).dropDuplicates([key])
    joined = lookup_join(df, known, key, "left")
    missing = F.col(marker).isNull()
    if allow_null:
        missing = missing & F.col(key).isNotNull()
    if only_when is not None:
        missing = missing & only_when
    checked = F.when(missing, F.raise_error(F.concat(F.lit(f"unknown {what}: "), F.coalesce(F.col(key), F.lit("NULL"))))) \
        .otherwise(F.col(key))
    # The check stands on the looked-up columns too: a caller may read only those.
    known_only = {c: F.when(missing, F.raise_error(F.concat(F.lit(f"unknown {what}: "), F.coalesce(F.col(key), F.lit("NULL"))))
                            .cast(lookup.schema[c].dataType)).otherwise(F.col(c)) for c in columns}
    return joined.withColumns({**known_only, key: checked.cast(df.schema[key].dataType)}).drop(marker)


def latest_before(points: DataFrame, events: DataFrame, key: str, time: str) -> DataFrame:
    """``points`` with ``event``, the latest row of ``events`` with the same key and an earlier time; null if none.

    ``events`` has at most one row per ``key`` and ``time``. Both tables are merged in
    order of time, so no pairs arise. One task merges a key: reduce facts to one row
    per key and time first.
    """
    # At equal times points come first, as an event must be earlier.
    merged = points.select(key, time, F.lit(0).alias("_order"), F.struct(*points.columns).alias("_point")).unionByName(
        events.select(key, time, F.lit(1).alias("_order"), F.struct(*events.columns).alias("event")), allowMissingColumns=True)
    past = Window.partitionBy(key).orderBy(time, "_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return merged.withColumn("event", F.last("event", ignorenulls=True).over(past)).where("_order = 0").select("_point.*", "event")
