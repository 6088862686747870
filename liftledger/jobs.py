"""Runnable jobs over a folder of input tables (one ``<table>.parquet`` each).

Every job takes ``(spark, data_dir)`` and returns a DataFrame; parameters have
defaults, and date parameters left unset are derived from the data (for
example the last arrival day of the visit feed). Jobs that write use a fresh
folder under the session's shared checkpoint folder unless given a root.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.functions import format_id, parse_id
from liftledger.operators import attribution, feed, quality, sampling, stats
from liftledger.operators import campaigns as campaign_ops
from liftledger.operators import sessions as session_ops
from liftledger.operators.joins import lookup_join
from liftledger.operators.numbering import number_rows
from liftledger.plans import history, ingest, maintenance, periods, reports, spend, summaries, upkeep, views
from liftledger.settings import scratch_root
from liftledger.sources.store import TableStore
from liftledger.sources.tables import InputTables
from liftledger.streaming import budgets, counters, outages
from liftledger.streaming import ingest as stream_ingest
from liftledger.streaming.feed import table_source, visit_source


def _t(spark: SparkSession, data_dir: str) -> InputTables:
    return InputTables(spark, data_dir)


# Attribution --------------------------------------------------------------

def match_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a distinct visit and a campaign live on its day on the same paid channel."""
    t = _t(spark, data_dir)
    return attribution.match_campaigns(t.visits, t.campaigns, t.channels)


def attribution_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: visits by number of live campaigns, unmatched paid visits, unreachable campaigns."""
    t = _t(spark, data_dir)
    return attribution.attribution_coverage(t.visits, t.campaigns, t.channels)


def live_campaigns(spark: SparkSession, data_dir: str, channel: str | None = None, day=None) -> DataFrame:
    """Campaigns live on one channel and day; by default the busiest paid channel-day of the calendar."""
    t = _t(spark, data_dir)
    if channel is None or day is None:
        busiest = spend.live_campaign_calendar(t.campaigns).orderBy(
            F.col("live_campaigns").desc(), "day", "channel").first()
        if busiest is None:
            return attribution.live_campaigns(t.campaigns, channel or "", day or "1970-01-01")
        channel = channel or busiest["channel"]
        day = day or busiest["day"]
    return attribution.live_campaigns(t.campaigns, channel, day)


def lookup_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored session's campaign discount, flagged when it disagrees or the campaign is unknown."""
    t = _t(spark, data_dir)
    return attribution.lookup_discount(t.sessions, t.campaigns)


def overlapping_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-channel campaign pairs whose windows overlap, where attribution must choose."""
    return attribution.overlapping_campaigns(_t(spark, data_dir).campaigns)


def live_campaign_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paid channel and day: live campaigns, their discount range and budget spend."""
    return spend.live_campaign_calendar(_t(spark, data_dir).campaigns)


# Sessions and orders -------------------------------------------------------

def build_sessions(spark: SparkSession, data_dir: str, offset: int = 0) -> DataFrame:
    """Numbered sessions from the distinct visits, each attributed to at most one live campaign."""
    t = _t(spark, data_dir)
    return session_ops.build_sessions(t.visits, t.campaigns, t.channels, offset)


def derive_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One priced order per converted visit, numbered in session order."""
    t = _t(spark, data_dir)
    return session_ops.derive_orders(t.visits, t.campaigns, t.products, t.channels)


def with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """List price, category and list value of each converted visit's basket."""
    t = _t(spark, data_dir)
    return session_ops.with_product(t.visits, t.products)


def register_campaigns(spark: SparkSession, data_dir: str, offset: int = 0) -> DataFrame:
    """Campaign rows from the plans: numbered IDs, labels, end dates, amounts in cents."""
    return campaign_ops.register_campaigns(_t(spark, data_dir).campaign_plans, offset)


def union_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored campaigns plus the plans registered after the stored ID mark."""
    t = _t(spark, data_dir)
    return campaign_ops.union_campaigns(t.campaigns, t.campaign_plans)


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest numeric ID suffix of each stored table and the next ID it would hand out."""
    t = _t(spark, data_dir)
    return campaign_ops.high_water_marks(t.campaigns, t.sessions, t.purchases)


def assign_ids(spark: SparkSession, data_dir: str, offset: int = 0) -> DataFrame:
    """Gap-free renumbering of stored sessions by (timestamp, numeric suffix)."""
    s = _t(spark, data_dir).sessions.select("session_id", "timestamp") \
        .withColumn("_num", parse_id(F.col("session_id"), "S"))
    numbered = number_rows(s, ["timestamp", "_num", "session_id"], offset, "new_number",
                           dedupe_on=["timestamp", "_num", "session_id"])
    return numbered.select("session_id", "new_number", format_id(F.col("new_number"), "S", 7).alias("new_id"))


# Quality -------------------------------------------------------------------

def check_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaches of the keys between stored campaigns, sessions and orders, one row per check."""
    t = _t(spark, data_dir)
    return quality.check_integrity(t.campaigns, t.sessions, t.purchases)


def idle_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored campaigns that no stored session is attributed to."""
    t = _t(spark, data_dir)
    return quality.idle_campaigns(t.campaigns, t.sessions)


def missing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted stored sessions without an order, for repair."""
    t = _t(spark, data_dir)
    return quality.missing_orders(t.sessions, t.purchases)


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored orders pointing to an unknown session or campaign."""
    t = _t(spark, data_dir)
    return quality.orphan_orders(t.purchases, t.sessions, t.campaigns)


def price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored orders breaking a pricing rule, with the first rule they break."""
    t = _t(spark, data_dir)
    return quality.price_check(t.purchases, t.products, t.sessions)


def session_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions full-outer-matched to their orders, one wide fact row each."""
    t = _t(spark, data_dir)
    return quality.session_order_facts(t.sessions, t.purchases)


def validate_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of every required column, and whether each table would be accepted."""
    t = _t(spark, data_dir)
    return quality.validate_required({
        "campaigns": t.campaigns, "sessions": t.sessions, "purchases": t.purchases,
        "visits": t.visits, "campaign_plans": t.campaign_plans,
    })


def dedupe_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visit feed with each delivered visit once."""
    return quality.dedupe_visits(_t(spark, data_dir).visits)


def converted_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sessions that converted, as stored."""
    return _t(spark, data_dir).sessions.where(F.col("converted"))


def paid_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sessions of paid channels, as stored."""
    t = _t(spark, data_dir)
    paid = attribution.paid_channel_names(t.channels)
    return lookup_join(t.sessions, paid, "channel", "left_semi").select(*t.sessions.columns)


# Feed profiles -------------------------------------------------------------

def top_visit_days(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k busiest visit days and their share of all distinct visits."""
    return feed.top_visit_days(_t(spark, data_dir).visits, k)


def late_visit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: visits, late arrivals and the largest delay in days."""
    return feed.late_visit_profile(_t(spark, data_dir).visits)


def batch_days_touched(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Visit days an arrival day adds sessions to (default: the busiest arrival day)."""
    v = _t(spark, data_dir).visits
    return feed.batch_days_touched(v, day or feed.busiest_arrival_day(v))


def batch_summary(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Visits, conversions, units and list value of one arrival day (default: the busiest)."""
    t = _t(spark, data_dir)
    return feed.batch_summary(t.visits, t.products, day or feed.busiest_arrival_day(t.visits))


def approx_daily_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of distinct and converted visits per visit day and channel."""
    return feed.approx_daily_visits(_t(spark, data_dir).visits)


# Sampling ------------------------------------------------------------------

def assign_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible weighted test cell (default: discount tiers) for every distinct visit."""
    return sampling.assign_weighted(_t(spark, data_dir).visits)


def sample_by_probability(spark: SparkSession, data_dir: str, p: float = 0.01) -> DataFrame:
    """Distinct stored sessions kept with probability p, reproducibly from their IDs."""
    return sampling.sample_by_probability(_t(spark, data_dir).sessions, p)


# Summaries and model checks -----------------------------------------------

def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns, sessions, conversion rate, orders and revenue of the stored history."""
    t = _t(spark, data_dir)
    return summaries.run_summary(t.campaigns, t.sessions, t.purchases)


def format_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history summary as three console report lines."""
    return summaries.format_run_summary(run_summary(spark, data_dir))


def channel_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and conversion rate per channel."""
    return summaries.channel_breakdown(_t(spark, data_dir).sessions)


def rank_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels ranked by conversion rate, best first."""
    return summaries.rank_channels(_t(spark, data_dir).sessions)


def engagement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed duration and pages per channel and conversion against expected engagement."""
    t = _t(spark, data_dir)
    return summaries.engagement_profile(t.sessions, t.channels)


def traffic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of sessions per channel, device and country; channels against expected weights."""
    t = _t(spark, data_dir)
    return summaries.traffic_mix(t.sessions, t.channels)


def score_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's channel parameters and model conversion rate at its discount."""
    t = _t(spark, data_dir)
    return summaries.score_conversion(t.sessions, t.channels)


def cvr_model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against model conversion per channel and discount tier."""
    t = _t(spark, data_dir)
    return summaries.cvr_model_check(t.sessions, t.channels)


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile session duration per channel."""
    return stats.duration_percentiles(_t(spark, data_dir).sessions)


def revenue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile order revenue per product."""
    return stats.revenue_percentiles(_t(spark, data_dir).purchases)


def fit_channel_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood base conversion rate and price elasticity per channel."""
    return stats.fit_channel_elasticity(_t(spark, data_dir).sessions)


def conversion_model(spark: SparkSession, data_dir: str, split_day: str = "2025-11-01") -> DataFrame:
    """Conversion chance of sessions from the split day on, learned from earlier sessions."""
    return stats.conversion_model(_t(spark, data_dir).sessions, split_day)


# Reports -------------------------------------------------------------------

def daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's budget spread over the days of its window, to the cent."""
    return spend.daily_spend(_t(spark, data_dir).campaigns)


def daily_spend_cpc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed sessions per campaign and day priced at the cost per click."""
    t = _t(spark, data_dir)
    return spend.daily_spend_cpc(t.campaigns, t.sessions)


def channel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sessions, conversions, revenue, budget spend and ROAS per channel."""
    t = _t(spark, data_dir)
    return reports.channel_daily(t.sessions, t.purchases, t.campaigns)


def channel_daily_cpc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily channel report with cost-per-click spend."""
    t = _t(spark, data_dir)
    return reports.channel_daily(t.sessions, t.purchases, t.campaigns, "cpc")


def discount_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion lift and implied elasticity per channel and discount tier."""
    return reports.discount_elasticity(_t(spark, data_dir).sessions)


def discount_lift_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% confidence interval of each discount tier's conversion lift."""
    return reports.discount_lift_intervals(_t(spark, data_dir).sessions)


def campaign_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROAS, ROI and cost per order for every stored campaign, with budget spend."""
    t = _t(spark, data_dir)
    return reports.campaign_roas(t.campaigns, t.sessions, t.purchases)


def campaign_roas_cpc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign returns with cost-per-click spend."""
    t = _t(spark, data_dir)
    return reports.campaign_roas(t.campaigns, t.sessions, t.purchases, "cpc")


def product_discount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units, revenue, margin and discount given per product and tier."""
    return reports.product_discount_summary(_t(spark, data_dir).purchases)


def discount_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each discount tier's extra conversions outweigh its lower prices."""
    t = _t(spark, data_dir)
    return reports.discount_payoff(t.sessions, t.purchases)


def attributed_revenue_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed orders, revenue and margin per channel and tier, beside the unattributed baseline."""
    return reports.attributed_revenue_by_tier(_t(spark, data_dir).purchases)


def compare_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's revenue when credited alone, and when all campaigns live for an order share it."""
    t = _t(spark, data_dir)
    return reports.compare_attribution(t.campaigns, t.purchases, t.channels)


def top_campaigns_by_roas(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k campaigns with the best ROAS among those with spend."""
    t = _t(spark, data_dir)
    return reports.top_campaigns_by_roas(t.campaigns, t.sessions, t.purchases, k)


def campaign_spend_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative budget spend, attributed revenue and ROAS per campaign and day."""
    t = _t(spark, data_dir)
    return reports.campaign_spend_to_date(t.campaigns, t.purchases)


def discount_aftermath(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion by the discount that last ended on the channel, beside the channel's usual rate."""
    t = _t(spark, data_dir)
    return history.discount_aftermath(t.sessions, t.campaigns, t.channels)


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion, revenue and margin by channel, device and country, with all subtotals."""
    t = _t(spark, data_dir)
    return history.segment_report(t.sessions, t.purchases)


def revenue_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's monthly change in revenue, split into traffic, conversion, basket and discount."""
    t = _t(spark, data_dir)
    return history.revenue_drivers(t.sessions, t.purchases)


def reconcile_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, spend and order totals that must agree across the reports."""
    t = _t(spark, data_dir)
    return reports.reconcile_views(t.campaigns, t.sessions, t.purchases)


# Jobs that write --------------------------------------------------------------

def _store(spark: SparkSession, purpose: str, root: str | None) -> TableStore:
    return TableStore(spark, root or scratch_root(spark, purpose))


def _load_given_history(store: TableStore, t: InputTables) -> None:
    maintenance.load_history(store, t.campaigns, t.sessions, t.purchases)


def build_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build campaigns, sessions and orders from the whole feed and plans into a store; return the run summary."""
    t = _t(spark, data_dir)
    return ingest.build_history(_store(spark, "history", root), t.visits, t.campaign_plans, t.channels, t.products)


def ingest_increment(spark: SparkSession, data_dir: str, day=None, root: str | None = None) -> DataFrame:
    """Load the stored history into a store, then append the visits received on ``day``.

    ``day`` defaults to the busiest arrival day of the feed.
    """
    t = _t(spark, data_dir)
    store = _store(spark, "increment", root)
    if not store.exists("sessions"):
        _load_given_history(store, t)
    day = day or feed.busiest_arrival_day(t.visits)
    return ingest.ingest_increment(store, t.visits, t.campaign_plans, t.channels, t.products, day)


def ingest_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the stored history into a store, ingest the visit table as a stream, return per-channel totals."""
    t = _t(spark, data_dir)
    work = root or scratch_root(spark, "stream-ingest")
    store = TableStore(spark, f"{work}/store")
    if not store.exists("sessions"):
        _load_given_history(store, t)
    source, pattern = visit_source(spark, data_dir)
    stream_ingest.ingest_stream(spark, source, store, f"{work}/checkpoint", t.campaign_plans, t.channels,
                                t.products, file_pattern=pattern)
    return stream_ingest.stream_totals(store)


def stream_channel_daily(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily visit counts per channel, kept by a streaming query over the visit table."""
    work = root or scratch_root(spark, "stream-daily")
    source, pattern = visit_source(spark, data_dir)
    return counters.stream_channel_daily(spark, source, f"{work}/tables", f"{work}/checkpoint",
                                         file_pattern=pattern)


def stream_campaign_reach(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Visits each stored campaign could be credited with, from a streaming query over the visit table."""
    t = _t(spark, data_dir)
    work = root or scratch_root(spark, "stream-reach")
    source, pattern = visit_source(spark, data_dir)
    return counters.stream_campaign_reach(spark, source, t.campaigns, t.channels, f"{work}/tables",
                                          f"{work}/checkpoint", file_pattern=pattern)


def tracking_outages(spark: SparkSession, data_dir: str, root: str | None = None,
                     pause_minutes: int = outages.PAUSE_MINUTES) -> DataFrame:
    """Spells of traffic per channel and the silences after them, from a streaming query over the visit table."""
    work = root or scratch_root(spark, "stream-outages")
    source, pattern = visit_source(spark, data_dir)
    return outages.tracking_outages(spark, source, f"{work}/tables", f"{work}/checkpoint", file_pattern=pattern, pause_minutes=pause_minutes)


def budget_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Click costs of each stored campaign and when they passed its budget, from the sessions read as a stream."""
    work = root or scratch_root(spark, "stream-budgets")
    source, pattern = table_source(spark, data_dir, "sessions")
    return budgets.watch_budgets(spark, source, _t(spark, data_dir).campaigns, f"{work}/tables", f"{work}/checkpoint",
                                 file_pattern=pattern)


def export_tables_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export campaigns, sessions and purchases as header CSV folders."""
    t = _t(spark, data_dir)
    out = out_dir or scratch_root(spark, "csv-export")
    return maintenance.export_tables_csv(
        spark, {"campaigns": t.campaigns, "sessions": t.sessions, "purchases": t.purchases}, out)


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stored tables and the four reports as named views; return rows per name."""
    t = _t(spark, data_dir)
    return views.register_views(spark, t.campaigns, t.sessions, t.purchases)


def register_store_views(spark: SparkSession, root: str) -> DataFrame:
    """Register views over a table store; call again after an append to see the new rows."""
    store = TableStore(spark, root)
    return views.register_views(spark, store.read("campaigns"), store.read("sessions"), store.read("orders"))


def dedupe_stored_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the stored history into a store, then keep one row per ID in sessions and purchases."""
    t = _t(spark, data_dir)
    store = _store(spark, "repair", root)
    if not store.exists("sessions"):
        _load_given_history(store, t)
    return maintenance.repair_duplicates(store)


def backfill_arrivals(spark: SparkSession, data_dir: str, first_day=None, last_day=None, root: str | None = None) -> DataFrame:
    """Load a range of arrival days (default: the whole feed) onto the stored history; one row per day."""
    t = _t(spark, data_dir)
    store = _store(spark, "backfill", root)
    if not store.exists("sessions"):
        _load_given_history(store, t)
    return ingest.backfill_arrivals(store, t.visits, t.campaign_plans, t.channels, t.products, first_day, last_day)


def refresh_channel_report(spark: SparkSession, data_dir: str, day=None, root: str | None = None) -> DataFrame:
    """Store the daily channel report, ingest one arrival day and renew only the report days that changed.

    ``day`` defaults to the arrival day with most distinct visits.
    """
    t = _t(spark, data_dir)
    store = _store(spark, "channel-report", root)
    if not store.exists("sessions"):
        _load_given_history(store, t)
    upkeep.refresh_channel_report(store)
    day = day or feed.busiest_arrival_day(feed.distinct_visits(t.visits, "received_at"))
    ingest.backfill_arrivals(store, t.visits, t.campaign_plans, t.channels, t.products, day, day)
    return upkeep.refresh_channel_report(store)


def summarise_periods(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store a small summary per visit day and channel, then answer months, quarters and the whole feed from them."""
    store = _store(spark, "daily-visits", root)
    periods.add_visits(store, _t(spark, data_dir).visits)
    return periods.summarise_periods(store)


def quarantine_visits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write accepted and quarantined visits; return one row per visit_key and reason."""
    t = _t(spark, data_dir)
    out = out_dir or scratch_root(spark, "quarantine")
    return maintenance.write_quarantine(spark, t.visits, t.channels, t.products, out)


def read_sessions_range(spark: SparkSession, data_dir: str, first_day=None, last_day=None,
                        root: str | None = None) -> DataFrame:
    """Stored sessions of a day range, read from the day-partitioned store.

    The range defaults to the last 30 days of the stored sessions.
    """
    t = _t(spark, data_dir)
    store = _store(spark, "sessions-range", root)
    if not store.exists("sessions"):
        _load_given_history(store, t)
    if first_day is None or last_day is None:
        stored_days = store.days("sessions")
        if not stored_days:
            return store.read("sessions")
        last = stored_days[-1]
        last_day = last_day or last
        first_day = first_day or (last - datetime.timedelta(days=29))
    return store.read("sessions", first_day=first_day, last_day=last_day)
