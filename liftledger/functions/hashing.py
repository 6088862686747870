"""Deterministic assignment from a row's key.

``h(salt, key)`` is the first 8 hex digits of ``md5(salt + ':' + key)`` read as
an integer in [0, 2^32). A row's group then depends only on its key, so a result
survives retries, replays and repartitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_hash(salt: str, key: Column) -> Column:
    """h(salt, key) as a bigint in [0, 2^32)."""
    digest = F.md5(F.concat(F.lit(salt), F.lit(":"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def unit_interval(salt: str, key: Column) -> Column:
    """h(salt, key) / 2^32, a value in [0, 1)."""
    return stable_hash(salt, key).cast("double") / F.lit(float(2**32))


def weighted_pick(salt: str, key: Column, values: Sequence, weights: Sequence[int]) -> Column:
    """The first value whose running total of integer weights exceeds h mod total."""
    if len(values) != len(weights) or not values:
        raise ValueError("values and weights must be non-empty and of equal length")
    if any(int(w) != w or w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError("weights must be non-negative integers with a positive total")
    total = int(sum(weights))
    slot = F.pmod(stable_hash(salt, key), F.lit(total))
    expr = None
    running = 0
    for value, weight in zip(values, weights):
        if weight == 0:
            continue
        running += int(weight)
        cond = slot < F.lit(running)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr
