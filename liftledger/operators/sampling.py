"""Reproducible assignment and sampling from a row's key (no random generator)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.functions import unit_interval, weighted_pick
from liftledger.plans.spend import distinct_sessions

# Default test cells: the discount tiers with integer weights (0 three times as
# likely as 0.05 or 0.15 etc.).
DEFAULT_CELLS = (0.0, 0.05, 0.10, 0.15, 0.20, 0.25)
DEFAULT_CELL_WEIGHTS = (3, 1, 2, 1, 1, 1)


def assign_weighted(visits: DataFrame, salt: str = "discount", values: Sequence = DEFAULT_CELLS,
                    weights: Sequence[int] = DEFAULT_CELL_WEIGHTS) -> DataFrame:
    """One weighted cell per distinct visit_key, from h(salt, key)."""
    keys = visits.select("visit_key").distinct()
    key_text = F.col("visit_key").cast("string")
    return keys.select("visit_key", weighted_pick(salt, key_text, list(values), list(weights)).cast("double").alias("cell"))


def sample_by_probability(sessions: DataFrame, p: float = 0.01, salt: str = "sample") -> DataFrame:
    """Distinct sessions kept when h(salt, session_id) / 2^32 < p; a larger p keeps a superset."""
    if not 0.0 <= p <= 1.0:
        raise ValueError("p must lie in [0, 1]")
    return distinct_sessions(sessions.where(unit_interval(salt, F.col("session_id")) < F.lit(float(p))))
