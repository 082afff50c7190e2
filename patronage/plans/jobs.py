"""Job entry points: one function per report, each taking (spark, data_dir).

``data_dir`` is a folder holding the input tables by name
(``invoice_lines.parquet``, ``legacy_invoice_lines.parquet``,
``segment_rules.parquet``, ``segment_playbook.parquet``,
``sunset_schedule.parquet``).  Jobs that publish a table write it to the
run's table store (see ``sources.store``) and return what was written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ModelConfig
from ..operators import (approx, baskets, cleaning, cohorts, dashboard, distributions, features, history, insights,
                         models, playbook, profile, purchases, quality, scoring, targeting, tracking, upsert)
from ..session import checkpoint_dir
from ..sources import csv_files, invoices
from ..sources.schemas import FEATURES_SCHEMA, PROFILE_SCHEMA, V_RFM_COLUMNS
from ..streaming import lines as stream_lines
from .context import RunContext, input_path

# Parameters of the reports, at their defaults.
DASHBOARD_AS_OF = dt.date(2023, 12, 10)
MIGRATION_CUTOFF = dt.datetime(2023, 6, 1)
CHURN_CUTOFF = dt.datetime(2023, 6, 1)
CHURN_LABEL_DAYS = 92  # of history before the cutoff that say who stayed away
BACKFILL_DATES = tuple(dt.date(2023, month, 1) for month in range(1, 13))
BACKFILL_AT_ONCE = 4
PLAN_START = dt.datetime(2023, 6, 1)
SNAPSHOT_MONTHS = (dt.date(2022, 1, 1), dt.date(2023, 12, 1))
WIDE_PROMO_MONTHS = (7, 8, 9, 10, 11, 12)


def _ctx(spark: SparkSession, data_dir: str, cfg: ModelConfig = DEFAULT_CONFIG) -> RunContext:
    return RunContext(spark, data_dir, cfg)


def _kept(df: DataFrame) -> DataFrame:
    """``df`` computed once, for a job that reads it several times."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


# ---- sources and cleaning -------------------------------------------------

def ingest_invoice_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both exports with canonical headers and parsed types, written as one table."""
    ctx = _ctx(spark, data_dir)
    typed = invoices.ingest_exports(ctx.lines, ctx.legacy_lines)
    return ctx.store.write("typed_invoice_lines", typed)


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept lines of the current export; sale and return lines written as two tables."""
    ctx = _ctx(spark, data_dir)
    clean = ctx.clean()
    sales = ctx.store.write("sale_lines", cleaning.sale_lines(clean))
    returns = ctx.store.write("return_lines", cleaning.return_lines(clean))
    return sales.unionByName(returns)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts per cleaning rule for the load log."""
    return cleaning.cleaning_audit(_ctx(spark, data_dir).lines)


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counts per export."""
    ctx = _ctx(spark, data_dir)
    return quality.line_quality_report(invoices.ingest_exports(ctx.lines, ctx.legacy_lines))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines delivered more than once, by copies and distinct loads."""
    return quality.redelivery_report(_ctx(spark, data_dir).lines)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: lines and those loaded over a day after their invoice."""
    return quality.late_arrival_report(_ctx(spark, data_dir).lines)


def multi_country_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose invoices name several countries."""
    return quality.multi_country_customers(_ctx(spark, data_dir).lines)


# ---- features, profile and playbook ---------------------------------------

def customer_base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer RFM, order value, breadth, tenure, returns and promotion reliance."""
    ctx = _ctx(spark, data_dir)
    base, _ = features.customer_base(ctx.dated_invoices(), ctx.cfg)
    return base.select(*features.BASE_COLUMNS)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship feature table: written to the store, replacing the previous one."""
    ctx = _ctx(spark, data_dir)
    return ctx.store.write("customer_features", ctx.features(), tag=ctx.features_tag())


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-segment profile, written as the profile table."""
    ctx = _ctx(spark, data_dir)
    return ctx.store.write("segment_profile", ctx.profile(), partitions=1, tag=ctx.features_tag())


def retention_playbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """All playbook segments with live size and value, written as a report table."""
    ctx = _ctx(spark, data_dir)
    report = playbook.retention_playbook(ctx.profile(), ctx.playbook)
    return ctx.store.write("retention_playbook", report, partitions=1)


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary, unweighted and customer-weighted, written as a table."""
    ctx = _ctx(spark, data_dir)
    summary = profile.executive_summary(ctx.features(), ctx.profile())
    return ctx.store.write("executive_summary", summary, partitions=1)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features, then profile, then playbook, each written whole; row counts per table.

    Each table is replaced by a new committed version, so a run stopped part
    way leaves earlier versions in force; an exception stops the run before
    any later table is written.  Inputs and computations are deterministic,
    so a rerun writes the same rows.
    """
    ctx = _ctx(spark, data_dir)
    tag = ctx.features_tag()  # before the lines are read, so that a later file makes the tables stale
    feats = ctx.compute_features(_kept(features.dated_invoices(ctx.clean(), ctx.cfg)))
    feats = ctx.store.write("customer_features", feats, tag=tag)
    prof = ctx.store.write("segment_profile", profile.segment_profile(feats), partitions=1, tag=tag)
    book = ctx.store.write("retention_playbook", playbook.retention_playbook(prof, ctx.playbook),
                           partitions=1)
    counts = [("customer_features", feats.count()), ("segment_profile", prof.count()),
              ("retention_playbook", book.count())]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def refresh_from_csv(ctx: RunContext, delivery: str) -> DataFrame:
    """Features, profile and playbook from a CSV delivery of invoice lines, each stage reading the CSV of the last.

    Returns the features as read back.  The delivery may use either export's headers.
    """
    lines = invoices.as_export_names(invoices.cast_types(invoices.normalize_columns(
        invoices.read_lines(ctx.spark, delivery, "csv"))))
    dated = features.dated_invoices(ctx.clean(lines), ctx.cfg)
    feats = ctx.store.write_csv("csv/customer_features", ctx.compute_features(_kept(dated)))
    prof = ctx.store.write_csv("csv/segment_profile", profile.segment_profile(feats))
    ctx.store.write_csv("csv/retention_playbook", playbook.retention_playbook(prof, ctx.playbook))
    return feats


def csv_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand over the lines of the current export as CSV and run the whole refresh on CSV files."""
    ctx = _ctx(spark, data_dir)
    delivery = ctx.store.new_version("csv/invoice_lines")
    csv_files.write_csv(ctx.lines, delivery)
    return refresh_from_csv(ctx, delivery)


def _stored_features(ctx: RunContext) -> DataFrame:
    """The published feature table, its schema checked; built only if none is published."""
    if not ctx.store.exists("customer_features"):
        ctx.store.write("customer_features", ctx.features(), tag=ctx.features_tag())
    return ctx.store.read("customer_features", FEATURES_SCHEMA)


def profile_from_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rebuilt from the stored feature table alone (schema checked)."""
    ctx = _ctx(spark, data_dir)
    feats = _stored_features(ctx)
    return ctx.store.write("segment_profile", profile.segment_profile(feats), partitions=1,
                           tag=ctx.store.current_tag("customer_features"))


def playbook_from_stored_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playbook and executive summary rebuilt from the stored profile and features."""
    ctx = _ctx(spark, data_dir)
    feats = _stored_features(ctx)
    if not ctx.store.exists("segment_profile"):
        ctx.store.write("segment_profile", profile.segment_profile(feats), partitions=1,
                        tag=ctx.store.current_tag("customer_features"))
    prof = ctx.store.read("segment_profile", PROFILE_SCHEMA)
    book = ctx.store.write("retention_playbook", playbook.retention_playbook(prof, ctx.playbook),
                           partitions=1)
    ctx.store.write("executive_summary", profile.executive_summary(feats, prof), partitions=1)
    return book


def rfm_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register views v_rfm (17 feature columns) and transactions; return v_rfm."""
    ctx = _ctx(spark, data_dir)
    ctx.features().select(*V_RFM_COLUMNS).createOrReplaceTempView("v_rfm")
    invoices.typed_lines(ctx.lines, "current").drop("source").createOrReplaceTempView("transactions")
    return spark.table("v_rfm")


# ---- business queries -----------------------------------------------------

def loyalty_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.loyalty_classes(_ctx(spark, data_dir).features())


def loyal_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.loyal_quintiles(_ctx(spark, data_dir).features())


def value_tier_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.value_tier_drivers(_ctx(spark, data_dir).features())


def churn_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.churn_warnings(_ctx(spark, data_dir).features())


def country_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return insights.country_demand(ctx.features(), ctx.lines)


def country_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return insights.country_opportunity(ctx.features(), ctx.lines)


def country_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return insights.country_segment_mix(ctx.features(), ctx.lines)


def promo_sunset_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.promo_sunset_candidates(_ctx(spark, data_dir).features())


def promo_rollout_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.promo_rollout_phases(_ctx(spark, data_dir).features())


def ideal_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.ideal_customer_profile(_ctx(spark, data_dir).features())


def segment_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return insights.segment_priorities(ctx.features(), ctx.playbook)


def kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.kpi_dashboard(_ctx(spark, data_dir).features())


def promo_season_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependency and revenue loyalty with the promotion season widened to July-December."""
    ctx = _ctx(spark, data_dir)
    wide = ctx.cfg.with_promo_months(WIDE_PROMO_MONTHS)
    return scoring.promo_season_variant(ctx.features(), cleaning.clean_lines(ctx.lines, wide), wide)


def segment_migration(spark: SparkSession, data_dir: str, cutoff: dt.datetime = MIGRATION_CUTOFF) -> DataFrame:
    """Segment moves from the features at the cutoff to the features of all lines."""
    ctx = _ctx(spark, data_dir)
    before = ctx.features_before(cutoff)
    now = ctx.features()
    moved = now.select("customer_id", F.col("segment").alias("to_segment"), "monetary").join(
        before.select("customer_id", F.col("segment").alias("from_segment")), "customer_id", "left")
    return moved.groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col("monetary").cast("decimal(38,12)")).cast("double").alias("revenue"))


def segment_transition_matrix_rates(spark: SparkSession, data_dir: str,
                                    cutoff: dt.datetime = MIGRATION_CUTOFF) -> DataFrame:
    """segment_migration as rates: each move's share of the customers that left its segment."""
    moves = segment_migration(spark, data_dir, cutoff)
    # At most one row per pair of segments.
    total = F.sum("customers").over(Window.partitionBy("from_segment"))
    return moves.select("from_segment", "to_segment", "customers", total.alias("from_customers"),
                        (F.col("customers") / total).alias("transition_rate"))


def report_backfill(spark: SparkSession, data_dir: str, report_dates: Iterable[dt.date] = BACKFILL_DATES) -> DataFrame:
    """The segment report as it stood at the start of each date, written date by date.

    Each date is a table of its own, so a rerun replaces only the dates it names.
    """
    ctx = _ctx(spark, data_dir)
    ctx.dated_invoices()  # every date starts from them

    def write(date: dt.date) -> DataFrame:
        feats = ctx.features_before(dt.datetime.combine(date, dt.time()))
        report = tracking.segment_report(feats, ctx.playbook).select(F.lit(date).alias("report_date"), "*")
        return ctx.store.write(f"segment_report/{date}", report, partitions=1)
    # Most steps of one date are short, so a few dates share the cluster.
    with ThreadPoolExecutor(BACKFILL_AT_ONCE) as pool:
        written = list(pool.map(write, sorted(set(report_dates))))
    if not written:
        raise ValueError("name at least one report date")
    return reduce(DataFrame.unionAll, written)


def _segments_of(ctx: RunContext, dates: Iterable[dt.date]) -> DataFrame:
    ctx.dated_invoices()
    with ThreadPoolExecutor(BACKFILL_AT_ONCE) as pool:
        found = list(pool.map(ctx.segments_at, sorted(set(dates))))
    if not found:
        raise ValueError("name at least one report date")
    return reduce(DataFrame.unionAll, found)


def segment_history(spark: SparkSession, data_dir: str, report_dates: Iterable[dt.date] = BACKFILL_DATES) -> DataFrame:
    """Dated periods of every customer's segment over the report dates, written as the history table."""
    ctx, dates = _ctx(spark, data_dir), sorted(set(report_dates))
    return ctx.store.write("segment_history", history.segment_periods(_segments_of(ctx, dates)), tag=f"{dates[-1]:%Y%m%d}")


def extend_segment_history(spark: SparkSession, data_dir: str, report_date: dt.date) -> DataFrame:
    """Add a later report date to the stored history; only that date's segments are computed."""
    ctx, tag = _ctx(spark, data_dir), f"{report_date:%Y%m%d}"
    last = ctx.store.current_tag("segment_history")
    if last is None or tag <= last:
        raise ValueError(f"the stored history ends at {last}, so it can't be extended by {report_date}")
    periods = history.extended(ctx.store.read("segment_history"), ctx.segments_at(report_date), report_date)
    return ctx.store.write("segment_history", periods, tag=tag)


def revenue_by_segment_in_force(spark: SparkSession, data_dir: str,
                                report_dates: Iterable[dt.date] = BACKFILL_DATES) -> DataFrame:
    """Monthly revenue by the segment each customer was in when buying."""
    ctx = _ctx(spark, data_dir)
    return history.revenue_by_segment_in_force(ctx.clean(), history.segment_periods(_segments_of(ctx, report_dates)))


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by country, month and value tier with every subtotal."""
    ctx = _ctx(spark, data_dir)
    return history.revenue_subtotals(ctx.clean(), ctx.features())


def success_metrics(spark: SparkSession, data_dir: str, start: dt.datetime = PLAN_START) -> DataFrame:
    """The retention plan's metrics over the 90 days from ``start``, against their targets."""
    ctx = _ctx(spark, data_dir)
    at_end = ctx.features_before(start + dt.timedelta(days=tracking.WINDOW_DAYS))
    summary = profile.executive_summary(at_end, profile.segment_profile(at_end))
    return tracking.success_metrics(ctx.features_before(start), ctx.clean(), start, summary)


# ---- targeting lists ------------------------------------------------------

def champion_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return targeting.champion_list(_ctx(spark, data_dir).features())


def winback_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return targeting.winback_list(_ctx(spark, data_dir).features())


def lost_sunset_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return targeting.lost_sunset_list(_ctx(spark, data_dir).features())


def contact_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed playbook messages still due to each customer, with their dates."""
    ctx = _ctx(spark, data_dir)
    base, snapshot = features.customer_base(ctx.dated_invoices(), ctx.cfg)
    return targeting.contact_calendar(ctx.features(), base, snapshot)


def reactivation_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three products for every At Risk customer's message, by what sells with their last purchase."""
    ctx = _ctx(spark, data_dir)
    return targeting.reactivation_products(ctx.features(), ctx.clean())


def campaign_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-campaign audience rows, written as the audience table."""
    ctx = _ctx(spark, data_dir)
    return ctx.store.write("campaign_audiences",
                           targeting.campaign_audiences(ctx.features(), ctx.playbook))


def stratified_customer_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return targeting.stratified_customer_sample(_ctx(spark, data_dir).features())


# ---- dashboard ------------------------------------------------------------

def rfm_as_of(spark: SparkSession, data_dir: str, as_of: dt.date = DASHBOARD_AS_OF) -> DataFrame:
    return dashboard.rfm_as_of(_ctx(spark, data_dir).lines, as_of)


def ntile_segments(spark: SparkSession, data_dir: str, as_of: dt.date = DASHBOARD_AS_OF) -> DataFrame:
    """Five-way tiles and segments; the totals are kept, as a count and three sorts read them."""
    totals = rfm_as_of(spark, data_dir, as_of)
    checkpoint_dir(spark)
    return dashboard.ntile_segments(totals.checkpoint())


def pareto_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.pareto_table(_ctx(spark, data_dir).features())


# ---- distributions --------------------------------------------------------

def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.feature_summary(_ctx(spark, data_dir).features())


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.tier_counts(_ctx(spark, data_dir).features())


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return distributions.segment_distribution(ctx.features(), ctx.playbook)


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.headline_kpis(_ctx(spark, data_dir).features())


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.revenue_by_segment(_ctx(spark, data_dir).features())


def recency_revenue_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.recency_revenue_points(_ctx(spark, data_dir).features())


def dependency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.dependency_histogram(_ctx(spark, data_dir).features())


def frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.frequency_histogram(_ctx(spark, data_dir).features())


def segment_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return distributions.segment_mean_scores(ctx.features(), ctx.playbook)


def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.pareto_curve(_ctx(spark, data_dir).features())


def pareto_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.pareto_threshold(distributions.pareto_curve(_ctx(spark, data_dir).features()))


def score_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.score_heatmap(_ctx(spark, data_dir).features())


def rfm_score_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return distributions.rfm_score_cube(ctx.features(), ctx.rules())


def revenue_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.revenue_box_stats(_ctx(spark, data_dir).features())


def loyalty_revenue_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.loyalty_revenue_points(_ctx(spark, data_dir).features())


def loyalty_behaviour_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.loyalty_behaviour_points(_ctx(spark, data_dir).features())


# ---- playbook reports -----------------------------------------------------

def segment_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return playbook.segment_campaigns(ctx.playbook, ctx.profile())


def segment_positioning(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return playbook.segment_positioning(ctx.profile(), ctx.playbook)


def promo_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return playbook.promo_exposure(_ctx(spark, data_dir).profile())


def priority_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return playbook.priority_matrix(ctx.profile(), ctx.playbook)


def sunset_impact(spark: SparkSession, data_dir: str, start_date: dt.date | None = None) -> DataFrame:
    """Sunset steps dated from ``start_date``, or else from the snapshot day of the current export.

    Without sales there is no such day, and the steps have no date.
    """
    ctx = _ctx(spark, data_dir)
    snapshot = ctx.snapshot() if start_date is None else None
    start = dt.date.fromisoformat(snapshot[:10]) if snapshot else start_date
    return playbook.sunset_impact(ctx.schedule, ctx.profile(), start)


def report_display_columns(spark: SparkSession, data_dir: str, report_date: dt.date | None = None) -> DataFrame:
    """Display strings of the playbook report, dated ``report_date`` or else today."""
    ctx = _ctx(spark, data_dir)
    book = playbook.retention_playbook(ctx.profile(), ctx.playbook)
    return playbook.report_display_columns(
        book, F.current_date() if report_date is None else F.lit(report_date))


# ---- cohorts and histories ------------------------------------------------

def _all_typed(ctx: RunContext) -> DataFrame:
    return invoices.ingest_exports(ctx.lines, ctx.legacy_lines)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention(invoices.as_export_names(_all_typed(_ctx(spark, data_dir))))


def cohort_retention_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return cohorts.cohort_retention_rates(
        cohorts.cohort_retention(invoices.as_export_names(_all_typed(ctx))))


def cohort_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each acquisition month's customers spend later, relative to their first month."""
    ctx = _ctx(spark, data_dir)
    return cohorts.cohort_revenue_retention(invoices.as_export_names(_all_typed(ctx)), ctx.cfg)


def approx_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.approx_cohort_retention(invoices.as_export_names(_all_typed(_ctx(spark, data_dir))))


def monthly_rfm_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    clean = cleaning.clean_lines(invoices.as_export_names(_all_typed(ctx)), ctx.cfg)
    return cohorts.monthly_rfm_snapshots(clean, *SNAPSHOT_MONTHS)


# ---- when and what customers buy --------------------------------------------

def _all_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept lines of both exports."""
    ctx = _ctx(spark, data_dir)
    return ctx.clean(invoices.as_export_names(_all_typed(ctx)))


def _purchase_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept(purchases.purchase_days(_all_clean(spark, data_dir)))


def overdue_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who have waited longer than their own usual gap between purchases."""
    return purchases.overdue_customers(_purchase_days(spark, data_dir))


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers active within the last 90 days, for every date, with those joining and dropping out."""
    return purchases.active_customers(_purchase_days(spark, data_dir))


def customer_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers not yet lapsed by days since their first purchase."""
    return purchases.customer_survival_curve(_purchase_days(spark, data_dir))


def shopping_episodes(spark: SparkSession, data_dir: str, gap_days: int = 7) -> DataFrame:
    """Purchases of a customer that lie at most ``gap_days`` apart, merged into episodes."""
    return purchases.shopping_episodes(_all_clean(spark, data_dir), gap_days)


def net_revenue_by_purchase_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue less returns, each booked to the month of the purchase it reverses."""
    return purchases.net_revenue_by_purchase_month(_all_clean(spark, data_dir))


def product_rules(spark: SparkSession, data_dir: str, min_support: float = 0.03, min_confidence: float = 0.5) -> DataFrame:
    """Rules from products in a basket to one more product."""
    return baskets.product_rules(_ctx(spark, data_dir).clean(), min_support, min_confidence)


# ---- approximate, sampled and learned -------------------------------------

def approx_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_value_tiers(_ctx(spark, data_dir).features())


def approx_country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_country_reach(_all_typed(_ctx(spark, data_dir)))


def approx_segment_monetary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_segment_monetary_quantiles(_ctx(spark, data_dir).features())


def rfm_kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.rfm_kmeans_clusters(_ctx(spark, data_dir).features())


def churn_propensity_model(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CHURN_CUTOFF) -> DataFrame:
    """Chance that a customer known at ``cutoff`` buys nothing after it."""
    return models.churn_propensity(_ctx(spark, data_dir).clean(), cutoff, CHURN_LABEL_DAYS)


def customer_value_forecast(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CHURN_CUTOFF) -> DataFrame:
    """Revenue to expect from each customer in the half year from ``cutoff``, by both exports."""
    ctx = _ctx(spark, data_dir)
    return models.customer_value_forecast(ctx.clean(invoices.as_export_names(_all_typed(ctx))), cutoff)


# ---- incremental and streaming --------------------------------------------

def _loaded_since(ctx: RunContext, since: dt.date | None) -> DataFrame:
    return ctx.lines if since is None else ctx.lines.filter(
        F.col("loaded_at") >= tracking.timestamp(dt.datetime.combine(since, dt.time())))


def customer_base_upsert(spark: SparkSession, data_dir: str, since: dt.date | None = None) -> DataFrame:
    """Merge the current export day by day of loading into stored customer totals.

    Lines loaded before ``since`` are neither read nor compared with what is stored.
    """
    ctx = _ctx(spark, data_dir)
    log = upsert.CustomerTotalsLog(spark, ctx.store, "customer_base", ctx.cfg)
    return upsert.upsert_by_load_day(log, _loaded_since(ctx, since))


def customer_base_compaction(spark: SparkSession, data_dir: str, since: dt.date | None = None) -> DataFrame:
    """Fold all load days into the stored base of invoices, with the customer table up to date, and return the base."""
    ctx = _ctx(spark, data_dir)
    log = upsert.CustomerTotalsLog(spark, ctx.store, "customer_base", ctx.cfg)
    upsert.log_load_days(log, _loaded_since(ctx, since))
    log.fold()
    return log.invoices().select(
        "customer_id", "invoice", "is_return", "first_time", "last_time", "lines", "quantity",
        F.col("revenue").cast("double").alias("revenue"), "is_promo", F.col("last_batch").try_cast("date").alias("last_load_day"))


def _stream_root(ctx: RunContext, name: str) -> str:
    return f"{ctx.store.root}/_streams/{name}"


def streaming_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer totals kept current from the line stream, late lines included."""
    ctx = _ctx(spark, data_dir)
    log = upsert.CustomerTotalsLog(spark, ctx.store, "streaming_customer_rfm", ctx.cfg)
    stream = stream_lines.table_stream(spark, input_path(data_dir, "invoice_lines"))
    return stream_lines.customer_totals_stream(stream, log, _stream_root(ctx, "customer_rfm"))


def streaming_lapse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for customers who bought nothing for 90 days, from the line stream, late lines included."""
    ctx = _ctx(spark, data_dir)
    state = stream_lines.lapse_alert_state(spark, ctx.store)
    stream = stream_lines.table_stream(spark, input_path(data_dir, "invoice_lines"))
    return stream_lines.lapse_alert_stream(stream, state, _stream_root(ctx, "lapse_alerts"), ctx.cfg)


def streaming_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every streamed line with its status: kept lines and quarantine, exactly once."""
    ctx = _ctx(spark, data_dir)
    root = _stream_root(ctx, "clean_lines")
    stream = stream_lines.table_stream(spark, input_path(data_dir, "invoice_lines"))
    stream_lines.clean_line_stream(stream, f"{root}/clean", f"{root}/quarantine",
                                   f"{root}/_checkpoints", ctx.cfg)
    schema = cleaning.classify_lines(spark.createDataFrame([], stream_lines.LINE_SCHEMA)).schema
    return (spark.read.schema(schema).parquet(f"{root}/clean")
            .unionByName(spark.read.schema(schema).parquet(f"{root}/quarantine")))


def streaming_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sale totals from the line stream, revised by late lines."""
    ctx = _ctx(spark, data_dir)
    state = stream_lines.hourly_sales_state(spark, ctx.store)
    stream = stream_lines.table_stream(spark, input_path(data_dir, "invoice_lines"))
    return stream_lines.hourly_sales_stream(stream, state, _stream_root(ctx, "hourly_sales"), ctx.cfg)


def streaming_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort activity counts from the line stream, cohorts revised by late lines."""
    ctx = _ctx(spark, data_dir)
    state = stream_lines.cohort_activity_state(spark, ctx.store)
    stream = stream_lines.table_stream(spark, input_path(data_dir, "invoice_lines"))
    return stream_lines.cohort_activity_stream(stream, state, _stream_root(ctx, "cohort_activity"))
