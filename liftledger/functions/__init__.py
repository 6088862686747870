"""Column expressions shared by the operators. All run inside the JVM."""

from liftledger.functions.hashing import stable_hash, unit_interval, weighted_pick
from liftledger.functions.ids import format_id, parse_id
from liftledger.functions.money import cents, decimal_rate, money, round_money

__all__ = [
    "stable_hash", "unit_interval", "weighted_pick", "format_id", "parse_id", "cents",
    "decimal_rate", "money", "round_money",
    
]
