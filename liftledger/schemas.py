"""Fixed schemas of the marketing tables.

The stored tables (`campaigns`, `sessions`, `orders`) keep one layout wherever
they live: in Parquet, in CSV exports, or in the partitioned store. Inputs
(`visits`, `campaign_plans`) and lookups (`channels`, `products`) have their own
fixed schemas. Reads always pass a schema, so no job depends on type guessing.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CAMPAIGNS = _struct(
    ("campaign_id", _S), ("channel", _S), ("campaign_name", _S), ("start_date", _DATE),
    ("end_date", _DATE), ("discount_pct", _D), ("budget_usd", _D), ("cpc_usd", _D),
)

SESSIONS = _struct(
    ("session_id", _S), ("timestamp", _TS), ("channel", _S), ("campaign_id", _S),
    ("discount_pct", _D), ("converted", _B), ("session_duration_s", _L),
    ("pages_viewed", _L), ("device", _S), ("country", _S),
)

ORDERS = _struct(
    ("order_id", _S), ("session_id", _S), ("channel", _S), ("campaign_id", _S),
    ("order_date", _DATE), ("product", _S), ("category", _S), ("base_price_usd", _D),
    ("discount_pct", _D), ("final_price_usd", _D), ("quantity", _L), ("revenue_usd", _D),
    ("gross_margin_usd", _D),
)

VISITS = _struct(
    ("visit_key", _L), ("timestamp", _TS), ("received_at", _TS), ("channel", _S),
    ("converted", _B), ("session_duration_s", _L), ("pages_viewed", _L), ("device", _S),
    ("country", _S), ("product", _S), ("quantity", _L), ("cogs_rate", _D),
)

CAMPAIGN_PLANS = _struct(
    ("plan_key", _L), ("channel", _S), ("phrase", _S), ("start_date", _DATE),
    ("length_days", _I), ("discount_pct", _D), ("budget_usd", _D), ("cpc_usd", _D),
)

CHANNELS = _struct(
    ("channel", _S), ("is_paid", _B), ("weight", _D), ("base_cvr", _D), ("elasticity", _D),
    ("base_duration_s", _L), ("base_pages", _L),
)

PRODUCTS = _struct(("product", _S), ("base_price_usd", _D), ("category", _S))

CHANNEL_REPORT = _struct(
    ("day", _DATE), ("channel", _S), ("sessions", _L), ("conversions", _L), ("cvr", _D),
    ("revenue_usd", _D), ("spend_usd", _D), ("roas", _D),
)

# Sketches of distinct visits and of their durations.
DAILY_VISITS = _struct(("day", _DATE), ("channel", _S), ("visits", T.BinaryType()), ("durations", T.BinaryType()))

# Visits that could not be ingested, and whether another copy of the visit was.
REJECTED_VISITS = T.StructType([*VISITS.fields, *_struct(("reason", _S), ("rows", _L), ("accepted", _B)).fields])

# Schemas by table name. The stored orders table is named `orders` in the
# store and `purchases` where it is handed over as a file.
SCHEMAS: dict[str, T.StructType] = {
    "campaigns": CAMPAIGNS,
    "sessions": SESSIONS,
    "orders": ORDERS,
    "purchases": ORDERS,
    "visits": VISITS,
    "campaign_plans": CAMPAIGN_PLANS,
    "channels": CHANNELS,
    "products": PRODUCTS,
    "channel_report": CHANNEL_REPORT,
    "rejected_visits": REJECTED_VISITS,
    "daily_visits": DAILY_VISITS,
}

# Columns that must never be null; a load with a null here is rejected.
REQUIRED: dict[str, tuple[str, ...]] = {
    "campaigns": ("campaign_id", "channel", "start_date", "end_date", "discount_pct"),
    "sessions": ("session_id", "timestamp", "channel", "discount_pct", "converted"),
    "orders": (
        "order_id", "session_id", "channel", "order_date", "product", "base_price_usd",
        "discount_pct", "final_price_usd", "quantity", "revenue_usd",
    ),
    "visits": ("visit_key", "timestamp", "channel", "converted"),
    "campaign_plans": ("plan_key", "channel", "start_date", "length_days", "discount_pct"),
}
REQUIRED["purchases"] = REQUIRED["orders"]

# Columns that the rows of a day are sorted by in the store.
CLUSTER_COLUMNS = {"sessions": ("channel", "converted"), "orders": ("channel", "product"), "channel_report": ("channel",),
                   "daily_visits": ("channel",)}

# Prefix and minimum digits of each generated ID.
ID_FORMATS = {"campaigns": ("CMP", 4), "sessions": ("S", 7), "orders": ("ORD", 7)}


def columns(table: str) -> list[str]:
    return SCHEMAS[table].fieldNames()
