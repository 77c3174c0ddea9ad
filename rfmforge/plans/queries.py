"""Named analysis jobs. Each takes (spark, input folder) and returns a DataFrame.

The folder holds the Parquet tables ``txn_lines``, ``upload_cells``, ``status_events``,
``segment_strategies`` and ``message_templates``. Jobs share one analysis context per session
and folder (see ``context``), so the clean lines and the scored buyers are built once.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmforge.operators import (
    cleaning,
    dimensions,
    queue,
    recommend,
    rfm,
    sales,
    segments,
)
from rfmforge.operators.ranking import exact_quantiles
from rfmforge.plans import runs
from rfmforge.plans.context import context
from rfmforge.session import checkpointed, ensure_checkpoint_dir
from rfmforge.stored_tables import StoredTables

# Parameters of the standard dashboard views.
FILTER_START = dt.date(2024, 1, 1)
FILTER_END = dt.date(2024, 3, 31)
FILTER_COUNTRIES = ("Germany", "France")
FILTER_TEXT = " Lantern "
CUSTOMER_FILTER_SEGMENTS = ("Champions", "At Risk")
CUSTOMER_FILTER_ID = "12"
PAGE, PAGE_SIZE = 3, 100
LOOKUP_CUSTOMER_ID = "90210.0"


def runs_root(spark: SparkSession) -> str:
    """Folder of all published runs, on the session's shared storage."""
    return os.path.join(ensure_checkpoint_dir(spark), "runs")


# Cleaning and profiles ----------------------------------------------------------------------
def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return context(spark, folder).clean()


def cleaning_stats(spark: SparkSession, folder: str) -> DataFrame:
    ctx = context(spark, folder)
    return cleaning.cleaning_stats_given_clean(ctx.source(), ctx.clean())


def cleaning_summary(spark: SparkSession, folder: str) -> DataFrame:
    ctx = context(spark, folder)
    return cleaning.cleaning_summary(ctx.source(), ctx.clean())


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.missing_profile(context(spark, folder).raw())


def input_profile(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.input_profile(context(spark, folder).clean())


def normalize_ids(spark: SparkSession, folder: str) -> DataFrame:
    ctx = context(spark, folder)
    return cleaning.normalize_ids(ctx.raw(), ctx.status_events())


def trim_p99(spark: SparkSession, folder: str) -> DataFrame:
    clean = context(spark, folder).clean()
    _, (threshold,) = exact_quantiles(clean, "TotalAmount", [0.99])
    if threshold is None:
        return clean
    return clean.where(F.col("TotalAmount") <= F.lit(threshold))


def table_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.table_fingerprint(context(spark, folder).raw(), "txn_lines")


# Buyers, scores, segments -------------------------------------------------------------------
def rfm_table(spark: SparkSession, folder: str) -> DataFrame:
    return context(spark, folder).rfm()


def score_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return context(spark, folder).scored()


def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    return context(spark, folder).customers()


def segment_customers_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.segment_customers_rfm(context(spark, folder).scored())


def rfm_score_string(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_score_string(context(spark, folder).scored())


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_summary(context(spark, folder).customers())


def score_cutpoints(spark: SparkSession, folder: str) -> DataFrame:
    return segments.score_cutpoints(context(spark, folder).scored())


def describe_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return segments.describe_rfm(context(spark, folder).rfm())


def customer_stats(spark: SparkSession, folder: str) -> DataFrame:
    return segments.customer_stats(context(spark, folder).rfm())


def monetary_p75(spark: SparkSession, folder: str) -> DataFrame:
    return segments.monetary_p75(context(spark, folder).rfm())


def priority_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return segments.priority_matrix(context(spark, folder).customers())


def revenue_risk(spark: SparkSession, folder: str) -> DataFrame:
    return segments.revenue_risk(context(spark, folder).customers())


def lifecycle_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return segments.lifecycle_funnel(context(spark, folder).customers())


def action_priorities(spark: SparkSession, folder: str) -> DataFrame:
    return segments.action_priorities(context(spark, folder).customers())


def revenue_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    return segments.revenue_scenarios(context(spark, folder).customers())


def action_cards(spark: SparkSession, folder: str) -> DataFrame:
    return segments.action_cards(context(spark, folder).customers())


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return segments.revenue_concentration(
        segments.segment_summary(context(spark, folder).customers()))


def customer_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return segments.customer_kpis(context(spark, folder).customers())


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    ctx = context(spark, folder)
    return segments.top_customers(ctx.customers(), rfm.rfm_score_string(ctx.scored()))


def customer_leaders(spark: SparkSession, folder: str) -> DataFrame:
    ctx = context(spark, folder)
    return segments.customer_leaders(ctx.customers(), rfm.rfm_score_string(ctx.scored()))


def segment_history(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.segment_history(context(spark, folder).clean())


def customer_sample(spark: SparkSession, folder: str) -> DataFrame:
    return segments.customer_sample(context(spark, folder).customers())


def feature_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return segments.feature_histogram(context(spark, folder).rfm())


def filter_customers(spark: SparkSession, folder: str) -> DataFrame:
    return segments.filter_customers(context(spark, folder).customers(),
                                     list(CUSTOMER_FILTER_SEGMENTS), CUSTOMER_FILTER_ID)


# Sales summaries ----------------------------------------------------------------------------
def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_summary(context(spark, folder).clean())


def country_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.country_summary(context(spark, folder).clean())


def product_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.product_summary(context(spark, folder).clean())


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return sales.cohort_retention(context(spark, folder).clean())


def cohort_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return sales.cohort_matrix(sales.cohort_retention(context(spark, folder).clean()))


def monthly_long(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_long(sales.monthly_summary(context(spark, folder).clean()))


def transaction_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return sales.transaction_kpis(context(spark, folder).clean())


def reconcile(spark: SparkSession, folder: str) -> DataFrame:
    clean = context(spark, folder).clean()
    return sales.reconcile(clean, sales.monthly_summary(clean), sales.country_summary(clean),
                           sales.product_summary(clean))


def country_share(spark: SparkSession, folder: str) -> DataFrame:
    return sales.country_share(context(spark, folder).clean())


def top_products_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_products(sales.product_summary(context(spark, folder).clean()), "Revenue")


def top_products_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_products(sales.product_summary(context(spark, folder).clean()), "Quantity")


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_countries(sales.country_summary(context(spark, folder).clean()))


# Dimensions and recommendations --------------------------------------------------------------
RUN_ID = "run_20250102_080000_a7f3"
TARGET_GROUPS = ("win back",)
TARGET_ID_QUERY = "10"
QUEUE_LABELS = ("act now", "follow up first")
QUEUE_STATUSES = ("to contact",)
QUEUE_ID_QUERY = "90"


def strategy_validation(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.strategy_validation(context(spark, folder).strategies())


def template_validation(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.template_validation(context(spark, folder).templates())


def _recommendations(spark: SparkSession, folder: str) -> DataFrame:
    ctx = context(spark, folder)
    strategies = dimensions.require_valid_strategies(ctx.strategies())
    return recommend.segment_recommendations(ctx.customers(), strategies)


def segment_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return _recommendations(spark, folder).select(*recommend.RECOMMENDATION_COLUMNS)


def group_overview(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.group_overview(_recommendations(spark, folder))


def high_priority_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.high_priority_metrics(_recommendations(spark, folder))


def value_risk_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.value_risk_matrix(_recommendations(spark, folder))


def top_priority_actions(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.top_priority_actions(_recommendations(spark, folder))


CARD_GROUPS = ("win back", "maintain")


def strategy_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Strategy cards of the win-back and maintain groups."""
    return recommend.strategy_cards(_recommendations(spark, folder), groups=CARD_GROUPS)


def target_customers(spark: SparkSession, folder: str) -> DataFrame:
    ctx = context(spark, folder)
    strategies = dimensions.require_valid_strategies(ctx.strategies())
    return recommend.target_customers(ctx.customers(), strategies, groups=TARGET_GROUPS,
                                      id_query=TARGET_ID_QUERY, sort_by="Recency",
                                      ascending=False, limit=100)


def recommendation_export(spark: SparkSession, folder: str) -> DataFrame:
    """The flat recommendation table of a run, also written as CSV among that run's exports."""
    ctx = context(spark, folder)
    now = dt.datetime.now(dt.timezone.utc)
    flat = recommend.recommendation_export(_recommendations(spark, folder), ctx.strategies(),
                                           RUN_ID, now.strftime("%Y-%m-%dT%H:%M:%SZ"))
    runs.export_csv(flat, os.path.join(runs.RunFolder(runs_root(spark), RUN_ID).final, "exports",
                                       f"recommendations-{now:%Y%m%dT%H%M%S%f}.csv"))
    return flat


def _published_buyers(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """``table`` of the latest run published from the same input, or of a new one."""
    ctx = context(spark, folder)
    fingerprint = cleaning.table_fingerprint(ctx.raw(), "txn_lines").first()["fingerprint"]
    run = runs.find_run(spark, runs_root(spark), fingerprint, table) or runs.publish_buyers(
        spark, runs_root(spark), ctx.raw(), {
            "customers": ctx.customers(),
            "segment_summary": segments.segment_summary(ctx.customers())})
    return spark.read.parquet(os.path.join(run, table))


def summary_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed metrics against the segment summary that an earlier run exported."""
    return recommend.summary_consistency(_recommendations(spark, folder),
                                         _published_buyers(spark, folder, "segment_summary"))


def customer_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Checks of the buyer table that an earlier run exported."""
    return recommend.customer_validation(_published_buyers(spark, folder, "customers"))


# Contact queue -------------------------------------------------------------------------------
def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    return queue.customer_features(context(spark, folder).clean())


def _queue(spark: SparkSession, folder: str) -> DataFrame:
    """The contact queue, built once and also written as CSV under a fresh run id."""
    ctx = context(spark, folder)

    def build():
        strategies = dimensions.require_valid_strategies(ctx.strategies())
        dimensions.require_valid_templates(ctx.templates())
        statuses = queue.latest_status(ctx.status_events()) \
            .where(F.col("RunId") == F.lit(RUN_ID))
        built = queue.action_queue(ctx.customers(), queue.customer_features(ctx.clean()),
                                   strategies, statuses, ctx.monetary_p75())
        built = checkpointed(built, "contact_queue")
        runs.publish_tables(spark, runs_root(spark),
                            {"contact_queue.csv": built.orderBy("queue_rank")}, runs.export_csv)
        return built
    return ctx.stage("queue", build)


def action_queue(spark: SparkSession, folder: str) -> DataFrame:
    return _queue(spark, folder)


def contact_messages(spark: SparkSession, folder: str) -> DataFrame:
    ctx = context(spark, folder)
    return queue.contact_messages(_queue(spark, folder), ctx.templates(), ctx.strategies())


def queue_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return queue.queue_metrics(_queue(spark, folder), context(spark, folder).monetary_p75())


def queue_sorted(spark: SparkSession, folder: str) -> DataFrame:
    return queue.queue_sorted(_queue(spark, folder))


def queue_sorted_by_recency(spark: SparkSession, folder: str) -> DataFrame:
    return queue.queue_positions(_queue(spark, folder))


def queue_filtered(spark: SparkSession, folder: str) -> DataFrame:
    return queue.queue_filtered(_queue(spark, folder), labels=QUEUE_LABELS,
                                statuses=QUEUE_STATUSES, id_query=QUEUE_ID_QUERY)
