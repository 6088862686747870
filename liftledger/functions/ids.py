"""Text IDs: a prefix and a zero-padded number (``CMP0001``, ``S0000001``, ``ORD0000001``).

The width is a minimum, never a cut: 10000 formats as ``CMP10000``. IDs are
compared and ordered by their numeric suffix.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_id(number: Column, prefix: str, width: int) -> Column:
    return F.format_string(f"{prefix}%0{width}d", number.cast("bigint"))


def parse_id(id_col: Column, prefix: str) -> Column:
    """Numeric suffix after the prefix; an ID whose suffix is not all digits fails the job."""
    suffix = F.substring(id_col, len(prefix) + 1, 1 << 20)
    valid = id_col.startswith(prefix) & suffix.rlike("^[0-9]{1,18}$")
    return (
        F.when(id_col.isNull(), F.lit(None).cast("bigint"))
        .when(valid, suffix.cast("bigint"))
        .otherwise(F.raise_error(F.concat(F.lit(f"malformed {prefix} id: "), id_col)).cast("bigint"))
    )
