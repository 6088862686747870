"""Money in exact decimals, rounded to cents with halves away from zero.

Doubles round 2.675 to 2.67 in Python and 2.68 in Spark, so prices are computed
in DECIMAL and cast back to double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
RATE = "decimal(12,8)"


def money(x: Column) -> Column:
    """A double amount as DECIMAL(18,2), rounded half up to cents."""
    return x.cast(MONEY)


def decimal_rate(x: Column) -> Column:
    """A double rate (discount, cost share) as an exact decimal."""
    return x.cast(RATE)


def round_money(x: Column) -> Column:
    """Round a decimal expression to cents, halves away from zero, as DECIMAL(18,2)."""
    return F.round(x, 2).cast(MONEY)


def cents(x: Column) -> Column:
    """A double amount as whole cents (bigint), halves away from zero; null stays null."""
    return (x.cast(MONEY) * 100).cast("bigint")
