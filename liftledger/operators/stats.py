"""Distribution estimates and model fits over the stored history.

* Percentiles use Spark's ``percentile_approx`` (a mergeable quantile sketch),
  so each task summarises its rows and no group is gathered whole.
* The elasticity fit reduces sessions to sufficient statistics (sessions and
  conversions per channel and discount) in Spark, then solves each channel's
  two-parameter likelihood exactly with ``applyInPandas`` on those few rows.
* The conversion model is an MLlib logistic regression trained with
  distributed tree aggregation.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.plans.spend import distinct_orders, distinct_sessions

# The per-channel solver runs in Python workers; ship it by value so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PERCENTILE_ACCURACY = 10_000


def duration_percentiles(sessions: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile session duration per channel."""
    s = distinct_sessions(sessions.select("session_id", "channel", "session_duration_s")) \
        .where(F.col("session_duration_s").isNotNull())
    q = F.percentile_approx("session_duration_s", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    agg = s.groupBy("channel").agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
    return agg.select("channel", "sessions", *[F.col("q")[i].cast("bigint").alias(n)
                                                for i, n in enumerate(("p50", "p90", "p99"))])


def revenue_percentiles(orders: DataFrame) -> DataFrame:
    """Median and 90th percentile order revenue per product."""
    o = distinct_orders(orders.select("order_id", "product", "revenue_usd"))
    q = F.percentile_approx("revenue_usd", [0.5, 0.9], PERCENTILE_ACCURACY)
    agg = o.groupBy("product").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return agg.select("product", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


FIT_SCHEMA = "channel string, sessions long, discounts long, base_cvr_fit double, elasticity_fit double"


def _solve_linear_rate(d: np.ndarray, n: np.ndarray, y: np.ndarray):
    """Maximise sum y log p + (n - y) log(1 - p) with p = b + c d, 0 < p < 1 at every d.

    The log-likelihood is concave in (b, c), so Newton's method with a
    feasibility-preserving line search finds the unique maximum when it lies
    inside the bounds. Returns (b, c) or None when the maximum is on a bound.
    """
    rate = y / n
    w = n / n.sum()
    dm = (w * d).sum()
    var = (w * (d - dm) ** 2).sum()
    c = (w * (d - dm) * (rate - (w * rate).sum())).sum() / var
    b = (w * rate).sum() - c * dm
    theta = np.array([b, c])
    x = np.stack([np.ones_like(d), d], axis=1)

    def loglik(t):
        p = x @ t
        if np.any(p <= 0) or np.any(p >= 1):
            return -np.inf
        return float((y * np.log(p) + (n - y) * np.log1p(-p)).sum())

    if not np.isfinite(loglik(theta)):
        p0 = np.clip(x @ theta, 1e-6, 1 - 1e-6)
        theta = np.array([float((w * p0).sum()), 0.0])
        if not np.isfinite(loglik(theta)):
            return None
    for _ in range(200):
        p = x @ theta
        r = y / p - (n - y) / (1 - p)
        grad = x.T @ r
        curv = y / p**2 + (n - y) / (1 - p) ** 2
        hess = -(x.T * curv) @ x
        try:
            step = np.linalg.solve(hess, -grad)
        except np.linalg.LinAlgError:
            return None
        base = loglik(theta)
        t = 1.0
        while t > 1e-12 and loglik(theta + t * step) < base:
            t /= 2
        if t <= 1e-12:
            break
        theta = theta + t * step
        if np.max(np.abs(t * step)) < 1e-14 * max(1.0, np.max(np.abs(theta))):
            break
    p = x @ theta
    if np.any(p <= 1e-9) or np.any(p >= 1 - 1e-9):
        return None
    grad = x.T @ (y / p - (n - y) / (1 - p))
    if np.max(np.abs(grad)) > 1e-6 * max(1.0, float(n.sum())):
        return None
    return float(theta[0]), float(theta[1])


def _fit_channel(cells: pd.DataFrame) -> pd.DataFrame:
    channel = cells["channel"].iloc[0]
    d = cells["discount_pct"].to_numpy(dtype=float)
    n = cells["sessions"].to_numpy(dtype=float)
    y = cells["conversions"].to_numpy(dtype=float)
    total = int(n.sum())
    base, elasticity = None, None
    if len(d) == 1:
        if d[0] == 0:
            base = float(y[0] / n[0])
    else:
        solved = _solve_linear_rate(d, n, y)
        if solved is not None and solved[0] != 0:
            base, slope = solved
            elasticity = -slope / base
    return pd.DataFrame([{"channel": channel, "sessions": total, "discounts": len(d),
                          "base_cvr_fit": base, "elasticity_fit": elasticity}])


def fit_channel_elasticity(sessions: DataFrame) -> DataFrame:
    """Maximum-likelihood base CVR and price elasticity per channel.

    Model: p = b x (1 + e x (-d)) = b + c d with c = -b e, fitted over the
    sessions of each channel; e = -c / b.
    """
    cells = distinct_sessions(sessions.select("session_id", "channel", "discount_pct", "converted")) \
        .groupBy("channel", "discount_pct").agg(
            F.count(F.lit(1)).alias("sessions"), F.count(F.when(F.col("converted"), 1)).alias("conversions"))
    return cells.groupBy("channel").applyInPandas(_fit_channel, FIT_SCHEMA)


CONVERSION_FEATURES = ("channel", "discount_pct", "device", "country", "hour")


def _model_frame(sessions: DataFrame) -> DataFrame:
    missing = F.lit("(null)")
    return sessions.select(
        "session_id", F.to_date("timestamp").alias("day"),
        F.col("converted").cast("double").alias("label"),
        F.coalesce(F.col("channel"), missing).alias("f_channel"),
        F.concat_ws("|", F.coalesce(F.col("channel"), missing),
                    F.coalesce(F.col("discount_pct").cast("string"), missing)).alias("f_cell"),
        F.coalesce(F.col("device"), missing).alias("f_device"),
        F.coalesce(F.col("country"), missing).alias("f_country"),
        F.hour("timestamp").cast("string").alias("f_hour"),
    )


def conversion_model(sessions: DataFrame, split_day="2025-11-01") -> DataFrame:
    """Train on sessions before ``split_day`` and score each distinct session from it on.

    Features are known when the visit starts: channel, the channel x discount
    cell, device, country (null as its own value) and hour of day. The
    unregularised logistic fit reproduces each cell's training conversion rate.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    frame = _model_frame(distinct_sessions(sessions))
    split = F.lit(split_day).cast("date")
    train = frame.where(F.col("day") < split)
    score = frame.where(F.col("day") >= split)
    cats = ["f_channel", "f_cell", "f_device", "f_country", "f_hour"]
    idx = [f"{c}_i" for c in cats]
    vec = [f"{c}_v" for c in cats]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=cats, outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep", dropLast=True),
        VectorAssembler(inputCols=vec, outputCol="features"),
        LogisticRegression(maxIter=100, regParam=0.0, tol=1e-9, standardization=False),
    ])
    model = pipeline.fit(train)
    scored = model.transform(score)
    return scored.select("session_id", vector_to_array(F.col("probability"))[1].alias("probability"))
