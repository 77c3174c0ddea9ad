"""Segment recommendations: the ten-row strategy table with buyer and money metrics, and the
views built on it (operation groups, high priority totals, value-risk grid, top actions, target
buyers, flat export) plus checks of exported customer and summary tables.

Buyer metrics are one grouped pass over the buyer table (ten groups); the ten segment names and
the validated strategy dimension are tiny and joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmforge.functions.columns import safe_ratio, thousands
from rfmforge.operators.dimensions import GROUPS, priority_rank
from rfmforge.operators.ranking import global_rank
from rfmforge.operators.rfm import SEGMENTS

RECOMMENDATION_COLUMNS = [
    "Segment", "LocalName", "OperationGroup", "PriorityLevel", "PriorityRank", "CustomerCount",
    "CustomerShare", "MonetaryTotal", "MonetaryShare", "AverageMonetary", "AverageRecency",
    "AverageFrequency", "SegmentExists", "Actions", "RecommendationReason",
]


def _segment_order(spark) -> DataFrame:
    return spark.createDataFrame([(s, i) for i, s in enumerate(SEGMENTS)],
                                 "Segment string, SegmentOrder int")


def segment_recommendations(customers: DataFrame, strategies: DataFrame) -> DataFrame:
    """Exactly ten rows: strategy fields, priority rank and the segment's buyer metrics."""
    spark = customers.sparkSession
    per = customers.groupBy("Segment").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("Monetary").alias("_m"),
        F.sum("Recency").alias("_r"), F.sum("Frequency").alias("_f"))
    totals = customers.agg(F.count(F.lit(1)).alias("_all_n"),
                           F.coalesce(F.sum("Monetary"), F.lit(0.0)).alias("_all_m"))
    names = _segment_order(spark)
    joined = (names.join(F.broadcast(strategies), "Segment", "left")
              .join(per, "Segment", "left")
              .join(F.broadcast(totals), how="inner"))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    money = F.coalesce(F.col("_m"), F.lit(0.0))
    base = joined.select(
        "Segment", "SegmentOrder", "LocalName", "OperationGroup", "PriorityLevel",
        priority_rank(F.col("PriorityLevel")).cast("int").alias("PriorityRank"),
        n.alias("CustomerCount"),
        safe_ratio(n, F.col("_all_n")).alias("CustomerShare"),
        money.alias("MonetaryTotal"),
        safe_ratio(money, F.col("_all_m")).alias("MonetaryShare"),
        safe_ratio(money, n).alias("AverageMonetary"),
        safe_ratio(F.coalesce(F.col("_r"), F.lit(0)), n).alias("AverageRecency"),
        safe_ratio(F.coalesce(F.col("_f"), F.lit(0)), n).alias("AverageFrequency"),
        (n > 0).alias("SegmentExists"),
        "Actions",
        F.col("RecommendationReason").alias("_reason"),
    )
    exists_text = F.concat(
        thousands(F.col("CustomerCount")), F.lit(" customers, "),
        F.format_string("%.2f", F.col("CustomerShare") * 100), F.lit("% of customers, "),
        F.format_string("%.2f", F.col("MonetaryShare") * 100), F.lit("% of spend; average Recency "),
        F.format_string("%.1f", F.col("AverageRecency")), F.lit(" days, average Frequency "),
        F.format_string("%.2f", F.col("AverageFrequency")), F.lit(". "))
    reason = F.concat(F.when(F.col("SegmentExists"), exists_text)
                      .otherwise(F.lit("No customers in this segment yet. ")),
                      F.coalesce(F.col("_reason"), F.lit("")))
    return base.withColumn("RecommendationReason", reason).select(
        *RECOMMENDATION_COLUMNS, "SegmentOrder")


def group_overview(recs: DataFrame) -> DataFrame:
    """Four operation groups: segments, summed metrics and the highest priority present."""
    spark = recs.sparkSession
    groups = spark.createDataFrame([(g, i) for i, g in enumerate(GROUPS)],
                                   "OperationGroup string, _g int")
    key = F.struct(F.col("PriorityRank"), F.col("MonetaryShare"), F.col("CustomerCount"),
                   (-F.col("SegmentOrder")).alias("_o"))
    agg = recs.groupBy("OperationGroup").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("SegmentOrder", "Segment"))),
                                 lambda s: s["Segment"]), ", ").alias("Segments"),
        F.sum("CustomerCount").cast("long").alias("CustomerCount"),
        F.sum("CustomerShare").alias("CustomerShare"),
        F.sum("MonetaryTotal").alias("MonetaryTotal"),
        F.sum("MonetaryShare").alias("MonetaryShare"),
        F.max_by("PriorityLevel", key).alias("HighestPriority"))
    return groups.join(agg, "OperationGroup", "left").select(
        "OperationGroup", F.coalesce("Segments", F.lit("")).alias("Segments"),
        F.coalesce("CustomerCount", F.lit(0)).cast("long").alias("CustomerCount"),
        F.coalesce("CustomerShare", F.lit(0.0)).alias("CustomerShare"),
        F.coalesce("MonetaryTotal", F.lit(0.0)).alias("MonetaryTotal"),
        F.coalesce("MonetaryShare", F.lit(0.0)).alias("MonetaryShare"),
        "HighestPriority")


def high_priority_metrics(recs: DataFrame) -> DataFrame:
    high = F.col("PriorityLevel").isin("highest", "high")
    return recs.agg(
        F.coalesce(F.sum(F.when(high, F.col("CustomerCount"))), F.lit(0)).cast("long")
        .alias("customers"),
        F.coalesce(F.sum(F.when(high, F.col("MonetaryTotal"))), F.lit(0.0)).alias("monetary"))


def value_risk_matrix(recs: DataFrame) -> DataFrame:
    return recs.where(F.col("SegmentExists")).select(
        "Segment", "OperationGroup", "PriorityLevel", "CustomerCount", "CustomerShare",
        "MonetaryShare", "AverageRecency")


def top_priority_actions(recs: DataFrame, k: int = 3) -> DataFrame:
    order = [F.col("PriorityRank").desc(), F.col("MonetaryShare").desc(),
             F.col("CustomerCount").desc(), F.col("Segment").asc()]
    top = recs.where(F.col("SegmentExists")).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "Segment", "PriorityLevel", "OperationGroup", "CustomerCount", "MonetaryShare",
        F.element_at("Actions", 1).alias("FirstAction"))


def strategy_cards(recs: DataFrame, groups=(), levels=(), segments=()) -> DataFrame:
    """Strategy cards of the recommendation page, filtered by group, priority level and segment
    (an empty list means no condition), in segment order."""
    out = recs
    if groups:
        out = out.where(F.col("OperationGroup").isin(list(groups)))
    if levels:
        out = out.where(F.col("PriorityLevel").isin(list(levels)))
    if segments:
        out = out.where(F.col("Segment").isin(list(segments)))
    return out.select("Segment", "LocalName", "OperationGroup", "PriorityLevel",
                      F.element_at("Actions", 1).alias("FirstAction"), "CustomerCount",
                      "CustomerShare", "MonetaryTotal", "MonetaryShare", "SegmentExists")


def target_customers(customers: DataFrame, strategies: DataFrame, groups=(), levels=(),
                     segments=(), id_query: str = "", sort_by: str = "Monetary",
                     ascending: bool = False, limit: int | None = 100) -> DataFrame:
    """Target buyers by group, level, segment and id fragment (literal, case ignored)."""
    dim = strategies.select("Segment", "LocalName", "OperationGroup", "PriorityLevel",
                            F.element_at("Actions", 1).alias("RecommendedAction"))
    out = customers.join(F.broadcast(dim), "Segment")
    if groups:
        out = out.where(F.col("OperationGroup").isin(list(groups)))
    if levels:
        out = out.where(F.col("PriorityLevel").isin(list(levels)))
    if segments:
        out = out.where(F.col("Segment").isin(list(segments)))
    q = id_query.strip()
    if q:
        out = out.where(F.instr(F.lower(F.col("CustomerID")), q.lower()) > 0)
    key = sort_by if sort_by in ("Monetary", "Recency") else "Monetary"
    primary = F.col(key).asc() if ascending else F.col(key).desc()
    order = [primary, F.col("CustomerID").asc()]
    if limit is not None:
        out = out.orderBy(*order).limit(limit)
        ranked = out.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    else:
        ranked = global_rank(out, order, "rank").withColumn("rank", F.col("rank").cast("int"))
    return ranked.select("rank", "CustomerID", "Recency", "Frequency", "Monetary", "Segment",
                         "LocalName", "OperationGroup", "PriorityLevel", "RecommendedAction")


def recommendation_export(recs: DataFrame, strategies: DataFrame, run_id: str,
                          generated_at: str) -> DataFrame:
    """Ten flat rows with run id, export time and list fields joined by '; '."""
    lists = strategies.select(
        "Segment",
        F.array_join("OperationGoal", "; ").alias("OperationGoal"),
        F.array_join("Actions", "; ").alias("_actions"),
        F.array_join("SuccessMetrics", "; ").alias("SuccessMetrics"))
    return recs.join(F.broadcast(lists), "Segment", "left").select(
        F.lit(run_id).alias("run_id"), F.lit(generated_at).alias("generated_at"),
        "Segment", "LocalName", "OperationGroup", "PriorityLevel", "CustomerCount",
        "CustomerShare", "MonetaryTotal", "MonetaryShare", "AverageMonetary", "AverageRecency",
        "AverageFrequency", "SegmentExists", "RecommendationReason", "OperationGoal",
        F.col("_actions").alias("Actions"), "SuccessMetrics")


def summary_consistency(recs: DataFrame, exported_summary: DataFrame) -> DataFrame:
    """Recomputed segment metrics against an exported segment summary.

    One row per segment seen on either side: finding is 'ok', 'missing_in_summary',
    'unexpected_in_summary', 'duplicate_in_summary', 'count_mismatch' or 'money_mismatch'
    (money off by more than 0.01).
    """
    exported = exported_summary.groupBy("Segment").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first("CustomerCount").alias("summary_count"),
        F.first("MonetaryTotal").alias("summary_monetary"))
    live = recs.where(F.col("SegmentExists")).select(
        "Segment", F.col("CustomerCount").alias("recomputed_count"),
        F.col("MonetaryTotal").alias("recomputed_monetary"))
    joined = live.join(exported, "Segment", "full")
    finding = (F.when(F.col("_rows").isNull(), "missing_in_summary")
               .when(F.col("recomputed_count").isNull(), "unexpected_in_summary")
               .when(F.col("_rows") > 1, "duplicate_in_summary")
               .when(F.col("recomputed_count") != F.col("summary_count"), "count_mismatch")
               .when(F.abs(F.col("recomputed_monetary") - F.col("summary_monetary")) > 0.01,
                     "money_mismatch")
               .otherwise("ok"))
    return joined.select("Segment", "recomputed_count", "summary_count", "recomputed_monetary",
                         "summary_monetary", finding.alias("finding"))


def customer_validation(customers: DataFrame) -> DataFrame:
    """Checks of an exported customer table: one row per check with its violations."""
    required = ["CustomerID", "Recency", "Frequency", "Monetary", "Segment"]
    missing = [c for c in required if c not in customers.columns]
    spark = customers.sparkSession
    if missing:
        return spark.createDataFrame([("missing_column", len(missing), False)],
                                     "check string, violations bigint, ok boolean")

    def non_numeric(c: str):
        v = F.col(c).cast("string").try_cast("double")
        return F.count_if(v.isNull() | F.isnan(v))

    ids = customers.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("_n"),
                                              F.countDistinct("Segment").alias("_s"))
    id_checks = ids.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("duplicate_id"),
                        F.count_if(F.col("_s") > 1).alias("id_in_several_segments"))
    row_checks = customers.agg(
        F.lit(0).alias("missing_column"),
        non_numeric("Recency").alias("non_numeric_recency"),
        non_numeric("Frequency").alias("non_numeric_frequency"),
        non_numeric("Monetary").alias("non_numeric_monetary"),
        F.count_if(~F.coalesce(F.col("Segment").isin(SEGMENTS), F.lit(False)))
        .alias("unknown_segment"))
    checks = ["missing_column", "non_numeric_recency", "non_numeric_frequency",
              "non_numeric_monetary", "unknown_segment", "duplicate_id", "id_in_several_segments"]
    both = row_checks.join(F.broadcast(id_checks), how="inner")
    stack = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in checks)
    return (both.selectExpr(f"stack({len(checks)}, {stack}) AS (check, violations)")
            .withColumn("ok", F.col("violations") == 0))
