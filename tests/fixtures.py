"""A hand-sized set of campaigns, visits and lookups with window edges, an overlap,
an idle campaign, a missing baseline and a half-cent tie. All rows are made up."""

from __future__ import annotations

import datetime as dt

from liftledger import schemas

D = dt.date
T = dt.datetime

# Three channels that campaigns run on and one that is free.
CHANNEL_ROWS = [
    ("direct", False, 0.4, 0.01, -0.1, 60, 1),
    *[(name, True, 0.2, 0.02, -1.0, 90, 2) for name in ("email", "paid_search", "paid_social")],
]

# A round price, one whose discounts end in cents, and one whose margin at visit 9 ends in half a cent.
PRODUCT_ROWS = [("fountain_pen", 45.0, "pens"), ("notebook", 12.5, "paper"), ("ink", 13.0, None)]

CAMPAIGN_ROWS = [
    ("CMP0001", "email", "Email – one", D(2025, 1, 1), D(2025, 1, 3), 0.10, 100.0, 1.0),
    ("CMP0002", "email", "Email – two", D(2025, 1, 3), D(2025, 1, 4), 0.20, 50.0, 2.0),
    ("CMP0003", "paid_search", "Paid Search – three", D(2025, 1, 2), D(2025, 1, 2), 0.25, 40.0, 0.5),
    ("CMP0004", "paid_social", "Paid Social – four", D(2025, 1, 4), D(2025, 1, 4), 0.0, 30.0, 0.4),
]

# visit_key, timestamp, channel, converted, product, quantity, cogs_rate
_VISITS = [
    (1, T(2025, 1, 1, 0, 0), "email", True, "fountain_pen", 1, 0.30),
    (2, T(2025, 1, 2, 12, 0), "email", False, None, None, None),
    (3, T(2025, 1, 3, 9, 30), "email", True, "notebook", 2, 0.25),
    (4, T(2025, 1, 4, 23, 59), "email", True, "fountain_pen", 1, 0.40),
    (5, T(2025, 1, 5, 0, 0), "email", True, "notebook", 3, 0.45),
    (6, T(2025, 1, 5, 8, 0), "email", False, None, None, None),
    (7, T(2025, 1, 5, 9, 0), "email", False, None, None, None),
    (8, T(2025, 1, 2, 10, 0), "paid_search", False, None, None, None),
    (9, T(2025, 1, 2, 11, 0), "direct", True, "ink", 1, 0.335),
]

# Campaigns each visit may be attributed to (visit 3 lies in an overlap).
EXPECTED_LIVE = {1: {"CMP0001"}, 2: {"CMP0001"}, 3: {"CMP0001", "CMP0002"}, 4: {"CMP0002"}, 5: set(),
                 6: set(), 7: set(), 8: {"CMP0003"}, 9: set()}


def visit_rows():
    return [(k, ts, ts + dt.timedelta(minutes=1), ch, conv, 100 + k, 3, "desktop", "KE", prod, qty, cogs)
            for k, ts, ch, conv, prod, qty, cogs in _VISITS]


def frames(spark):
    return {
        "channels": spark.createDataFrame(CHANNEL_ROWS, schemas.CHANNELS),
        "products": spark.createDataFrame(PRODUCT_ROWS, schemas.PRODUCTS),
        "campaigns": spark.createDataFrame(CAMPAIGN_ROWS, schemas.CAMPAIGNS),
        "visits": spark.createDataFrame(visit_rows(), schemas.VISITS),
    }
