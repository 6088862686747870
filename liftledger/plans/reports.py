"""The four report views and the reports built on them.

Stored copies of a row count once (one session per session_id, one order per
order_id). Facts are aggregated to the report grain before any join, so no
row is counted twice and every join sees small, already-reduced inputs.
Money is summed in exact decimals. Counts and sums over no rows are 0; a
ratio with a zero or null denominator is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftledger.functions.money import money
from liftledger.operators.attribution import campaign_days, valid_window
from liftledger.plans.spend import (
    attributed_session_days, budget_spend_days, distinct_orders, distinct_sessions,
)

DEC = "decimal(38,2)"


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    return F.when(den.isNotNull() & (den != 0), num.cast("double") / den.cast("double"))


def _zero(col: str, dtype: str = "bigint") -> Column:
    return F.coalesce(F.col(col), F.lit(0).cast(dtype))


def _spend_by_day_channel(sessions: DataFrame, campaigns: DataFrame, spend_model: str) -> DataFrame:
    if spend_model == "budget":
        return budget_spend_days(campaigns).groupBy("day", "channel").agg(
            (F.sum("spend_cents").cast("decimal(38,0)") / 100).cast(DEC).alias("spend_dec"))
    if spend_model == "cpc":
        return attributed_session_days(sessions, campaigns).groupBy("day", "channel").agg(
            F.sum("spend_dec").cast(DEC).alias("spend_dec"))
    raise ValueError(f"unknown spend model {spend_model!r}; use 'budget' or 'cpc'")


def channel_daily(sessions: DataFrame, orders: DataFrame, campaigns: DataFrame,
                  spend_model: str = "budget") -> DataFrame:
    """Sessions, conversions, CVR, revenue, spend and ROAS per day and channel."""
    s = distinct_sessions(sessions.select("session_id", "timestamp", "channel", "converted")) \
        .groupBy(F.to_date("timestamp").alias("day"), "channel").agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count(F.when(F.col("converted"), 1)).alias("conversions"))
    o = distinct_orders(orders.select("order_id", "order_date", "channel", "revenue_usd")) \
        .groupBy(F.col("order_date").alias("day"), "channel").agg(
            F.sum(money(F.col("revenue_usd"))).cast(DEC).alias("revenue_dec"))
    sp = _spend_by_day_channel(sessions, campaigns, spend_model)
    j = s.join(o, ["day", "channel"], "full").join(sp, ["day", "channel"], "full")
    revenue = F.coalesce(F.col("revenue_dec"), F.lit(0).cast(DEC))
    spend = F.coalesce(F.col("spend_dec"), F.lit(0).cast(DEC))
    return j.select(
        "day", "channel", _zero("sessions").alias("sessions"), _zero("conversions").alias("conversions"),
        ratio(F.col("conversions"), F.col("sessions")).alias("cvr"),
        revenue.cast("double").alias("revenue_usd"), spend.cast("double").alias("spend_usd"),
        ratio(revenue, spend).alias("roas"),
    )


def discount_elasticity(sessions: DataFrame) -> DataFrame:
    """Conversion lift and implied price elasticity per channel and discount tier.

    The baseline is the channel's CVR at zero discount, with or without a
    campaign. ``lift = cvr / baseline - 1``; ``elasticity = lift / -discount``.
    The per-channel window runs over the few tiers of one channel.
    """
    cells = distinct_sessions(sessions.select("session_id", "channel", "discount_pct", "converted")) \
        .groupBy("channel", "discount_pct").agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count(F.when(F.col("converted"), 1)).alias("conversions"))
    cvr = ratio(F.col("conversions"), F.col("sessions"))
    per_channel = Window.partitionBy("channel")
    baseline = F.max(F.when(F.col("discount_pct") == 0, cvr)).over(per_channel)
    out = cells.select("channel", "discount_pct", "sessions", "conversions", cvr.alias("cvr"),
                       baseline.alias("baseline_cvr"))
    lift = F.when(F.col("baseline_cvr").isNotNull() & (F.col("baseline_cvr") != 0),
                  F.col("cvr") / F.col("baseline_cvr") - 1)
    out = out.withColumn("lift", lift)
    return out.withColumn(
        "implied_elasticity",
        F.when((F.col("discount_pct") != 0) & F.col("lift").isNotNull(), F.col("lift") / (-F.col("discount_pct"))),
    )


# Two-sided 95% normal quantile for lift intervals.
Z_95 = 1.959963984540054


def discount_lift_intervals(sessions: DataFrame, z: float = Z_95) -> DataFrame:
    """95% confidence interval of each discount tier's conversion lift over the zero-discount baseline.

    Uses the log risk ratio: ``se = sqrt(1/c1 - 1/n1 + 1/c0 - 1/n0)`` for c
    conversions out of n sessions at the tier (1) and at zero discount (0);
    the interval is ``exp(log(cvr1 / cvr0) +- z * se) - 1``. It is null when
    either side has no conversions. ``significant`` says whether it excludes 0.
    """
    cells = distinct_sessions(sessions.select("session_id", "channel", "discount_pct", "converted")) \
        .groupBy("channel", "discount_pct").agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count(F.when(F.col("converted"), 1)).alias("conversions"))
    per_channel = Window.partitionBy("channel")
    base_n = F.max(F.when(F.col("discount_pct") == 0, F.col("sessions"))).over(per_channel)
    base_c = F.max(F.when(F.col("discount_pct") == 0, F.col("conversions"))).over(per_channel)
    t = cells.select("channel", "discount_pct", "sessions", "conversions",
                     base_n.alias("_n0"), base_c.alias("_c0")).where(F.col("discount_pct") != 0)
    ok = (F.col("conversions") > 0) & F.col("_c0").isNotNull() & (F.col("_c0") > 0)
    c1, n1 = F.col("conversions").cast("double"), F.col("sessions").cast("double")
    c0, n0 = F.col("_c0").cast("double"), F.col("_n0").cast("double")
    log_rr = F.log((c1 / n1) / (c0 / n0))
    se = F.sqrt(F.lit(1.0) / c1 - F.lit(1.0) / n1 + F.lit(1.0) / c0 - F.lit(1.0) / n0)
    out = t.select(
        "channel", "discount_pct", "sessions", "conversions",
        F.when(ok, F.exp(log_rr) - 1).alias("lift"),
        F.when(ok, F.exp(log_rr - F.lit(z) * se) - 1).alias("lift_low"),
        F.when(ok, F.exp(log_rr + F.lit(z) * se) - 1).alias("lift_high"),
    )
    return out.withColumn("significant", (F.col("lift_low") > 0) | (F.col("lift_high") < 0))


def campaign_facts(sessions: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per campaign_id: attributed distinct sessions, and distinct orders with revenue and margin."""
    s = distinct_sessions(sessions.select("session_id", "campaign_id")) \
        .where(F.col("campaign_id").isNotNull()) \
        .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("sessions"))
    o = distinct_orders(orders.select("order_id", "campaign_id", "revenue_usd", "gross_margin_usd")) \
        .where(F.col("campaign_id").isNotNull()) \
        .groupBy("campaign_id").agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(money(F.col("revenue_usd"))).cast(DEC).alias("revenue_dec"),
            F.sum(F.coalesce(money(F.col("gross_margin_usd")), F.lit(0).cast("decimal(18,2)"))).cast(DEC).alias("margin_dec"))
    return s, o


def campaign_roas(campaigns: DataFrame, sessions: DataFrame, orders: DataFrame,
                  spend_model: str = "budget") -> DataFrame:
    """ROAS, ROI (on gross margin) and cost per order for every stored campaign, idle ones included."""
    s, o = campaign_facts(sessions, orders)
    c = campaigns.select("campaign_id", "campaign_name", "channel", "discount_pct", "start_date",
                         "end_date", "budget_usd", "cpc_usd")
    j = c.join(s, "campaign_id", "left").join(o, "campaign_id", "left")
    n_sessions = _zero("sessions")
    if spend_model == "budget":
        spend = F.when(valid_window(F.col("start_date"), F.col("end_date")) & F.col("budget_usd").isNotNull(),
                       money(F.col("budget_usd"))).otherwise(F.lit(0).cast("decimal(18,2)")).cast(DEC)
    elif spend_model == "cpc":
        spend = F.coalesce(money(F.col("cpc_usd")) * n_sessions.cast("decimal(18,0)"), F.lit(0)).cast(DEC)
    else:
        raise ValueError(f"unknown spend model {spend_model!r}; use 'budget' or 'cpc'")
    revenue = F.coalesce(F.col("revenue_dec"), F.lit(0).cast(DEC))
    margin = F.coalesce(F.col("margin_dec"), F.lit(0).cast(DEC))
    j = j.withColumn("_spend", spend).withColumn("_rev", revenue).withColumn("_margin", margin)
    return j.select(
        "campaign_id", "campaign_name", "channel", "discount_pct",
        n_sessions.alias("sessions"), _zero("orders").alias("orders"),
        F.col("_rev").cast("double").alias("revenue_usd"),
        F.col("_margin").cast("double").alias("gross_margin_usd"),
        F.col("_spend").cast("double").alias("spend_usd"),
        ratio(F.col("_rev"), F.col("_spend")).alias("roas"),
        ratio(F.col("_margin") - F.col("_spend"), F.col("_spend")).alias("roi"),
        ratio(F.col("_spend"), _zero("orders")).alias("cost_per_order"),
    )


def product_discount_summary(orders: DataFrame) -> DataFrame:
    """Orders, units, revenue, margin and discount given per product and discount tier."""
    o = distinct_orders(orders)
    given = (money(F.col("base_price_usd")) - money(F.col("final_price_usd"))) * F.col("quantity").cast("decimal(18,0)")
    agg = o.groupBy("product", "discount_pct").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum(money(F.col("revenue_usd"))).cast(DEC).alias("_rev"),
        F.sum(F.coalesce(money(F.col("gross_margin_usd")), F.lit(0).cast("decimal(18,2)"))).cast(DEC).alias("_margin"),
        F.sum(given).cast(DEC).alias("_given"),
    )
    return agg.select(
        "product", "discount_pct", "orders", F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        F.col("_rev").cast("double").alias("revenue_usd"),
        F.col("_margin").cast("double").alias("gross_margin_usd"),
        ratio(F.col("_margin"), F.col("_rev")).alias("margin_pct"),
        F.col("_given").cast("double").alias("discount_given_usd"),
    )


def _order_sums() -> list[Column]:
    """Orders, revenue and margin of a group of orders; amounts that are null add 0."""
    nothing = F.lit(0).cast(DEC)
    return [F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum(money(F.col("revenue_usd"))).cast(DEC), nothing).alias("revenue"),
            F.coalesce(F.sum(money(F.col("gross_margin_usd"))).cast(DEC), nothing).alias("margin")]


def discount_payoff(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue and margin per session of each channel and discount tier, against no discount.

    An order counts for the tier of its session. ``is_best`` marks the channel's
    tier with the highest margin per session, the lowest discount on a tie.
    """
    by_session = distinct_orders(orders.select("order_id", "session_id", "revenue_usd", "gross_margin_usd")) \
        .groupBy("session_id").agg(*_order_sums())
    visits = distinct_sessions(sessions.select("session_id", "channel", "discount_pct"))
    cells = visits.join(by_session, "session_id", "left").groupBy("channel", "discount_pct").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("orders", "revenue", "margin")])
    # These windows run over the few tiers of one channel.
    per_channel = Window.partitionBy("channel")
    rows = cells.withColumns({"revenue_per_session": ratio(F.col("revenue"), F.col("sessions")),
                              "margin_per_session": ratio(F.col("margin"), F.col("sessions"))})
    rows = rows.withColumns({
        "baseline_margin": F.max(F.when(F.col("discount_pct") == 0, F.col("margin_per_session"))).over(per_channel),
        "is_best": F.row_number().over(per_channel.orderBy(F.desc("margin_per_session"), F.asc_nulls_last("discount_pct"))) == 1})
    return rows.select("channel", "discount_pct", "sessions", "orders", "revenue_per_session", "margin_per_session",
                       "baseline_margin", (F.col("margin_per_session") - F.col("baseline_margin")).alias("margin_gain"), "is_best")


def attributed_revenue_by_tier(orders: DataFrame) -> DataFrame:
    """Attributed orders per channel and discount tier, beside all unattributed orders of the channel."""
    attributed = F.col("campaign_id").isNotNull()
    cells = distinct_orders(orders).groupBy("channel", "discount_pct", attributed.alias("attributed")).agg(*_order_sums())
    per_channel = Window.partitionBy("channel")
    rows = cells.withColumns({f"baseline_{c}": F.coalesce(F.sum(F.when(~F.col("attributed"), F.col(c))).over(per_channel), F.lit(0))
                              for c in ("orders", "revenue", "margin")})
    return rows.where("attributed").select(
        "channel", "discount_pct", "orders", F.col("revenue").cast("double").alias("revenue_usd"),
        F.col("margin").cast("double").alias("gross_margin_usd"), "baseline_orders",
        F.col("baseline_revenue").cast("double").alias("baseline_revenue_usd"),
        F.col("baseline_margin").cast("double").alias("baseline_margin_usd"))


def top_campaigns_by_roas(campaigns: DataFrame, sessions: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """The k campaigns with the best ROAS among those with budget spend (a distributed top-k)."""
    candidates = campaign_roas(campaigns, sessions, orders).where(F.col("spend_usd") > 0)
    top = candidates.orderBy(F.col("roas").desc_nulls_last(), F.col("campaign_id").asc()).limit(int(k))
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("roas").desc_nulls_last(), F.col("campaign_id").asc())).cast("int"))
    return ranked.select("rank", "campaign_id", "channel", "revenue_usd", "spend_usd", "roas")


def campaign_spend_to_date(campaigns: DataFrame, orders: DataFrame) -> DataFrame:
    """Each campaign's cumulative budget spend, attributed revenue and ROAS, day by day.

    Orders dated before a window count from its first day; orders after it are
    outside every row. The running sums are windows over one campaign's days.
    """
    days = budget_spend_days(campaigns).select("campaign_id", "day", "spend_cents")
    windows = campaigns.where(valid_window(F.col("start_date"), F.col("end_date"))) \
        .select("campaign_id", "start_date", "end_date")
    per_day = distinct_orders(orders.select("order_id", "campaign_id", "order_date", "revenue_usd")) \
        .where(F.col("campaign_id").isNotNull()) \
        .groupBy("campaign_id", "order_date").agg(F.sum(money(F.col("revenue_usd"))).cast(DEC).alias("_rev"))
    clamped = per_day.join(windows, "campaign_id").where(F.col("order_date") <= F.col("end_date")) \
        .groupBy("campaign_id", F.greatest("order_date", "start_date").alias("day")) \
        .agg(F.sum("_rev").cast(DEC).alias("_rev"))
    j = days.join(clamped, ["campaign_id", "day"], "left")
    running = Window.partitionBy("campaign_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    spend = (F.sum("spend_cents").over(running).cast("decimal(38,0)") / 100).cast(DEC)
    revenue = F.coalesce(F.sum("_rev").over(running), F.lit(0)).cast(DEC)
    out = j.select("campaign_id", "day", spend.alias("_s"), revenue.alias("_r"))
    return out.select(
        "campaign_id", "day", F.col("_s").cast("double").alias("spend_to_date"),
        F.col("_r").cast("double").alias("revenue_to_date"), ratio(F.col("_r"), F.col("_s")).alias("roas_to_date"),
    )


def reconcile_views(campaigns: DataFrame, sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Totals that must agree across the stored orders and the four reports.

    Each total is a one-row aggregate; the pairs are brought together by a
    union and a grouped pivot.
    """

    def total(df: DataFrame, col: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum(money(F.col(col))), F.lit(0)).cast("double").alias("v"))

    def count(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("double").alias("v"))

    def side(name: str, which: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(name).alias("check_name"), F.lit(which).alias("side"), "v")

    order_revenue = total(distinct_orders(orders.select("order_id", "revenue_usd")), "revenue_usd")
    daily = channel_daily(sessions, orders, campaigns)
    daily_cpc = channel_daily(sessions, orders, campaigns, "cpc")
    pairs = [
        ("revenue_orders_vs_channel_daily", order_revenue, total(daily, "revenue_usd")),
        ("revenue_orders_vs_product_summary", order_revenue,
         total(product_discount_summary(orders), "revenue_usd")),
        ("spend_channel_daily_vs_campaign_roas", total(daily, "spend_usd"),
         total(campaign_roas(campaigns, sessions, orders), "spend_usd")),
        ("spend_cpc_channel_daily_vs_campaign_roas", total(daily_cpc, "spend_usd"),
         total(campaign_roas(campaigns, sessions, orders, "cpc"), "spend_usd")),
        ("orders_vs_conversions", count(distinct_orders(orders.select("order_id"))),
         count(distinct_sessions(sessions.select("session_id", "converted")).where(F.col("converted")))),
    ]
    rows = None
    for name, left, right in pairs:
        both = side(name, "left", left).unionByName(side(name, "right", right))
        rows = both if rows is None else rows.unionByName(both)
    out = rows.groupBy("check_name").agg(
        F.max(F.when(F.col("side") == "left", F.col("v"))).alias("left_value"),
        F.max(F.when(F.col("side") == "right", F.col("v"))).alias("right_value"),
    )
    exact = F.col("check_name") == F.lit("orders_vs_conversions")
    agrees = F.when(exact, F.col("left_value") == F.col("right_value")) \
        .otherwise(F.abs(F.col("left_value") - F.col("right_value")) < F.lit(0.005))
    return out.select("check_name", "left_value", "right_value", agrees.alias("agrees"))


def compare_attribution(campaigns: DataFrame, orders: DataFrame, channels: DataFrame) -> DataFrame:
    """Each campaign's orders and revenue when it is credited alone, and when all live campaigns share an order equally.

    Orders are summed per channel and day before they meet the campaigns live then, so
    no order is paired with its campaigns.
    """
    own = distinct_orders(orders.select("order_id", "order_date", "channel", "campaign_id", "revenue_usd"))
    totals = [F.count(F.lit(1)).alias("orders"), F.sum(money(F.col("revenue_usd"))).cast(DEC).alias("revenue")]
    single = own.where("campaign_id is not null").groupBy("campaign_id").agg(*totals)
    days = campaign_days(campaigns, channels)
    live = days.groupBy("channel", "day").agg(F.count(F.lit(1)).alias("live"))
    part = own.groupBy("channel", F.col("order_date").alias("day")).agg(*totals).join(live, ["channel", "day"]).select(
        "channel", "day", (F.col("orders") / F.col("live")).alias("orders"), (F.col("revenue").cast("double") / F.col("live")).alias("revenue"))
    shared = days.join(part, ["channel", "day"]).groupBy("campaign_id").agg(
        F.sum("orders").alias("shared_orders"), F.sum("revenue").alias("shared_revenue"))
    rows = campaigns.select("campaign_id").join(single, "campaign_id", "left").join(shared, "campaign_id", "left")
    amount = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return rows.select("campaign_id", _zero("orders").alias("single_orders"), amount("revenue").alias("single_revenue_usd"),
                       amount("shared_orders").alias("shared_orders"), amount("shared_revenue").alias("shared_revenue_usd"))
