"""Segment-level summaries of the scored buyers and buyer-level statistics.

The buyer table is one row per buyer; every summary here groups it by segment (ten groups at
most, partial aggregation) and joins small literal dimensions by broadcast.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rfmforge.functions.columns import WHOLE_NUMBER_DOT_ZERO, canonical_id, safe_ratio
from rfmforge.operators.ranking import exact_quantiles
from rfmforge.operators.rfm import SEGMENTS

SUMMARY_COLUMNS = ["Segment", "CustomerCount", "MonetaryTotal", "AverageMonetary",
                   "CustomerShare", "MonetaryShare"]

# Revenue-risk groups of segments.
RISK_GROUPS = [
    ("Safe Revenue", ["Champions", "Loyal Customers"]),
    ("At Risk Revenue", ["At Risk", "Can't Lose Them", "Need Attention"]),
    ("Lost Revenue", ["Lost", "Hibernating"]),
    ("Growth Potential", ["New Customers", "Promising", "Potential Loyalists"]),
]

# Lifecycle stages from first purchase to champion.
LIFECYCLE = ["New Customers", "Potential Loyalists", "Loyal Customers", "Champions"]

# Segments that drive the action priorities.
ACTION_PRIORITY_SEGMENTS = ["Champions", "At Risk", "Can't Lose Them", "Loyal Customers",
                            "New Customers"]

# Segments with an action card (Lost has none).
ACTION_CARD_SEGMENTS = SEGMENTS[:-1]

# Revenue retention factors (champions, loyal, at risk + can't lose) per scenario and horizon.
REVENUE_SCENARIOS = [
    ("best", "Now", 1.0, 1.0, 1.0),
    ("best", "+1M", 1.05, 1.02, 0.9),
    ("best", "+2M", 1.1, 1.05, 0.7),
    ("best", "+3M", 1.15, 1.08, 0.5),
    ("best", "+6M", 1.25, 1.15, 0.2),
    ("best", "+12M", 1.4, 1.3, 0.05),
    ("worst", "Now", 1.0, 1.0, 1.0),
    ("worst", "+1M", 0.95, 0.9, 0.5),
    ("worst", "+2M", 0.9, 0.8, 0.2),
    ("worst", "+3M", 0.85, 0.7, 0.05),
    ("worst", "+6M", 0.75, 0.6, 0.0),
    ("worst", "+12M", 0.6, 0.5, 0.0),
]


def _segment_dim(spark: SparkSession, names: list[str], extra: str = "") -> DataFrame:
    rows = [(i + 1, n) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, f"_order int, Segment string{extra}")


def segment_summary(customers: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Buyers, money, average money and shares of buyers and money per segment present.

    Shares are those within each group of the columns ``by``.
    """
    per = customers.groupBy(*by, "Segment").agg(
        F.count(F.lit(1)).cast("long").alias("CustomerCount"),
        F.coalesce(F.sum("Monetary"), F.lit(0.0)).alias("MonetaryTotal"),
    )
    totals = per.groupBy(*by).agg(F.sum("CustomerCount").alias("_n"),
                                  F.sum("MonetaryTotal").alias("_m"))
    both = per.join(totals, list(by)) if by else per.join(F.broadcast(totals), how="inner")
    return both.select(
        *by, "Segment", "CustomerCount", "MonetaryTotal",
        (F.col("MonetaryTotal") / F.col("CustomerCount")).alias("AverageMonetary"),
        safe_ratio(F.col("CustomerCount"), F.col("_n")).alias("CustomerShare"),
        safe_ratio(F.col("MonetaryTotal"), F.col("_m")).alias("MonetaryShare"),
    )


def priority_matrix(customers: DataFrame) -> DataFrame:
    """Percent of buyers and of money per segment present."""
    s = segment_summary(customers)
    return s.select("Segment", (F.col("CustomerShare") * 100).alias("customer_pct"),
                    (F.col("MonetaryShare") * 100).alias("revenue_pct"))


def revenue_risk(customers: DataFrame) -> DataFrame:
    """Buyer money split into four risk groups; all four rows always present."""
    spark = customers.sparkSession
    mapping = spark.createDataFrame(
        [(g, seg, i) for i, (g, segs) in enumerate(RISK_GROUPS) for seg in segs],
        "risk_group string, Segment string, _order int")
    groups = spark.createDataFrame([(g, i) for i, (g, _) in enumerate(RISK_GROUPS)],
                                   "risk_group string, _order int")
    per_seg = customers.groupBy("Segment").agg(F.sum("Monetary").alias("_m"))
    per_group = (per_seg.join(F.broadcast(mapping), "Segment")
                 .groupBy("risk_group").agg(F.sum("_m").alias("_m")))
    full = groups.join(per_group, "risk_group", "left") \
        .select("risk_group", "_order", F.coalesce("_m", F.lit(0.0)).alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy(F.lit(1)))
    return full.select("risk_group", "revenue",
                       safe_ratio(F.col("revenue"), total).alias("share"))


def lifecycle_funnel(customers: DataFrame) -> DataFrame:
    """Buyers in the four lifecycle stages, empty stages kept with 0."""
    spark = customers.sparkSession
    stages = spark.createDataFrame([(i + 1, s) for i, s in enumerate(LIFECYCLE)],
                                   "stage_no int, Segment string")
    counts = customers.groupBy("Segment").agg(F.count(F.lit(1)).alias("_c"))
    return stages.join(counts, "Segment", "left").select(
        "stage_no", "Segment", F.coalesce("_c", F.lit(0)).cast("long").alias("customers"))


def action_priorities(customers: DataFrame) -> DataFrame:
    """Count, money and mean money of the five action-driving segments (rows always present)."""
    dim = _segment_dim(customers.sparkSession, ACTION_PRIORITY_SEGMENTS)
    agg = customers.groupBy("Segment").agg(F.count(F.lit(1)).alias("_c"),
                                           F.sum("Monetary").alias("_m"),
                                           F.avg("Monetary").alias("_a"))
    return dim.join(agg, "Segment", "left").select(
        "Segment", F.coalesce("_c", F.lit(0)).cast("long").alias("count"),
        F.coalesce("_m", F.lit(0.0)).alias("revenue"), F.col("_a").alias("avg_value"))


def revenue_scenarios(customers: DataFrame) -> DataFrame:
    """Best/worst revenue over six horizons from champion, loyal and at-risk money."""
    spark = customers.sparkSession
    money = customers.agg(
        F.coalesce(F.sum(F.when(F.col("Segment") == "Champions", F.col("Monetary"))),
                   F.lit(0.0)).alias("C"),
        F.coalesce(F.sum(F.when(F.col("Segment") == "Loyal Customers", F.col("Monetary"))),
                   F.lit(0.0)).alias("L"),
        F.coalesce(F.sum(F.when(F.col("Segment").isin("At Risk", "Can't Lose Them"),
                                F.col("Monetary"))), F.lit(0.0)).alias("R"),
    )
    factors = spark.createDataFrame(
        REVENUE_SCENARIOS, "scenario string, horizon string, fc double, fl double, fr double")
    return factors.join(F.broadcast(money), how="inner").select(
        "scenario", "horizon",
        (F.col("fc") * F.col("C") + F.col("fl") * F.col("L") + F.col("fr") * F.col("R"))
        .alias("revenue"))


def action_cards(customers: DataFrame) -> DataFrame:
    """Card figures for the nine segments with an action card that have buyers."""
    return (customers.where(F.col("Segment").isin(ACTION_CARD_SEGMENTS))
            .groupBy("Segment").agg(
                F.count(F.lit(1)).cast("long").alias("customers"),
                F.sum("Monetary").alias("revenue"),
                F.avg("Monetary").alias("avg_monetary"),
                F.avg("Recency").alias("avg_recency"),
                F.avg("Frequency").alias("avg_frequency")))


def revenue_concentration(summary: DataFrame, k: int = 3) -> DataFrame:
    """Names of the k segments with most money and their joint share of all money."""
    total = summary.agg(F.sum("MonetaryTotal").alias("_all"))
    order = [F.col("MonetaryTotal").desc(), F.col("Segment").asc()]
    top = summary.orderBy(*order).limit(k) \
        .withColumn("_i", F.row_number().over(Window.orderBy(*order)))
    agg = top.agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_i", "Segment"))),
                                 lambda s: s["Segment"]), ", ").alias("top_segments"),
        F.sum("MonetaryTotal").alias("_top"))
    return agg.join(F.broadcast(total), how="inner").select(
        F.coalesce("top_segments", F.lit("")).alias("top_segments"),
        safe_ratio(F.col("_top"), F.col("_all")).alias("top3_share"))


def customer_kpis(customers: DataFrame) -> DataFrame:
    """Buyers, money, mean order count and segments present; zeros when empty."""
    return customers.agg(
        F.countDistinct("CustomerID").cast("long").alias("customers"),
        F.coalesce(F.sum("Monetary"), F.lit(0.0)).alias("monetary"),
        F.coalesce(F.avg("Frequency"), F.lit(0.0)).alias("mean_frequency"),
        F.countDistinct("Segment").cast("long").alias("segments"),
    )


def top_customers(customers: DataFrame, score_strings: DataFrame, k: int = 20) -> DataFrame:
    """The k buyers with most money (ties by id) with scores total and segment."""
    order = [F.col("Monetary").desc(), F.col("CustomerID").asc()]
    top = customers.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.join(score_strings.select("CustomerID", "RFM_Total"), "CustomerID").select(
        "rank", "CustomerID", "Recency", "Frequency", "Monetary", "RFM_Total", "Segment")


def customer_leaders(customers: DataFrame, totals: DataFrame, k: int = 10) -> DataFrame:
    """The k buyers with most orders, the k most recent ones and the k with the best score total.

    ``totals`` holds CustomerID and RFM_Total. Ties go to the smaller CustomerID.
    """
    scored = customers.join(totals.select("CustomerID", "RFM_Total"), "CustomerID")
    lists = []
    for name, order in (("frequency", F.col("Frequency").desc()), ("recency", F.col("Recency")),
                        ("rfm_total", F.col("RFM_Total").desc())):
        leaders = scored.orderBy(order, "CustomerID").limit(k)
        lists.append(leaders.select(
            F.lit(name).alias("list"),
            F.row_number().over(Window.orderBy(order, "CustomerID")).alias("rank"),
            "CustomerID", "Recency", "Frequency", "Monetary", "RFM_Total", "Segment"))
    return lists[0].union(lists[1]).union(lists[2])


def customer_sample(customers: DataFrame, size: int = 1000, seed: int = 42) -> DataFrame:
    """Repeatable pseudo-random sample of min(size, n) buyers.

    Buyers are ordered by a seeded hash of their id; the first ``size`` are taken. The hash
    depends only on id and seed, so the sample ignores partitioning and row order and every
    buyer has the same chance. Top-k by hash is distributed (no full sort).
    """
    key = F.xxhash64(F.lit(seed), F.col("CustomerID"))
    return (customers.withColumn("_h", key).orderBy("_h", "CustomerID").limit(size)
            .select("CustomerID", "Recency", "Frequency", "Monetary", "Segment"))


def filter_customers(customers: DataFrame, segments: list[str] | None = None,
                     id_query: str = "") -> DataFrame:
    """Buyers in ``segments`` (empty = all) whose id contains the query literally."""
    out = customers
    if segments:
        out = out.where(F.col("Segment").isin(list(segments)))
    q = id_query.strip()
    if q:
        q = re.sub(WHOLE_NUMBER_DOT_ZERO, r"\1", q)
        out = out.where(F.instr(canonical_id(F.col("CustomerID")), q) > 0)
    return out


def score_cutpoints(scored: DataFrame) -> DataFrame:
    """Per score field and score: buyers and range and mean of the raw metric."""
    parts = None
    for metric, score in (("Recency", "R_Score"), ("Frequency", "F_Score"),
                          ("Monetary", "M_Score")):
        part = scored.groupBy(F.col(score).alias("score")).agg(
            F.count(F.lit(1)).cast("long").alias("customers"),
            F.min(metric).cast("double").alias("min_value"),
            F.max(metric).cast("double").alias("max_value"),
            F.avg(metric).alias("mean_value"),
        ).select(F.lit(metric).alias("metric"), F.col("score").cast("int"), "customers",
                 "min_value", "max_value", "mean_value")
        parts = part if parts is None else parts.unionByName(part)
    return parts


def describe_rfm(rfm: DataFrame) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of R, F and M."""
    spark = rfm.sparkSession
    moments = rfm.agg(*[f(c).alias(f"{c}_{name}") for c in ("Recency", "Frequency", "Monetary")
                        for name, f in (("n", F.count), ("mean", F.avg),
                                        ("std", F.stddev_samp), ("min", F.min),
                                        ("max", F.max))]).first()
    rows = []
    for metric in ("Recency", "Frequency", "Monetary"):
        n, (q25, med, q75) = exact_quantiles(rfm, metric, [0.25, 0.5, 0.75])
        mn, mx = moments[f"{metric}_min"], moments[f"{metric}_max"]
        rows.append((metric, int(moments[f"{metric}_n"]), moments[f"{metric}_mean"],
                     moments[f"{metric}_std"], None if mn is None else float(mn),
                     q25, med, q75, None if mx is None else float(mx)))
    return spark.createDataFrame(
        rows, "metric string, count bigint, mean double, std double, min double, q25 double, "
              "median double, q75 double, max double")


def customer_stats(rfm: DataFrame) -> DataFrame:
    """Mean, exact median and max order count; mean, exact median and total money."""
    spark = rfm.sparkSession
    m = rfm.agg(F.avg("Frequency").alias("mean_orders"), F.max("Frequency").alias("max_orders"),
                F.avg("Monetary").alias("mean_revenue"),
                F.coalesce(F.sum("Monetary"), F.lit(0.0)).alias("total_revenue")).first()
    _, (med_orders,) = exact_quantiles(rfm, "Frequency", [0.5])
    _, (med_rev,) = exact_quantiles(rfm, "Monetary", [0.5])
    return spark.createDataFrame(
        [(m["mean_orders"], med_orders, m["max_orders"], m["mean_revenue"], med_rev,
          m["total_revenue"])],
        "mean_orders double, median_orders double, max_orders int, mean_revenue double, "
        "median_revenue double, total_revenue double")


def monetary_p75(rfm: DataFrame) -> DataFrame:
    """Exact 75th percentile of Monetary and the buyers at or above it."""
    threshold = monetary_threshold(rfm)
    return rfm.agg(F.count_if(F.col("Monetary") >= F.lit(threshold)).cast("long")
                   .alias("buyers_at_or_above")) \
        .select(F.lit(threshold).cast("double").alias("p75"), "buyers_at_or_above")


def monetary_threshold(rfm: DataFrame, p: float = 0.75) -> float | None:
    _, (value,) = exact_quantiles(rfm, "Monetary", [p])
    return value


def feature_histogram(rfm: DataFrame, bins: int = 50) -> DataFrame:
    """Fifty equal-width bins per raw metric (last bin closed), empty bins kept."""
    spark = rfm.sparkSession
    parts = None
    bounds = rfm.agg(*[F.min(c).cast("double").alias(f"{c}_lo") for c in
                       ("Recency", "Frequency", "Monetary")],
                     *[F.max(c).cast("double").alias(f"{c}_hi") for c in
                       ("Recency", "Frequency", "Monetary")])
    bin_ids = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    for metric in ("Recency", "Frequency", "Monetary"):
        lo, hi = F.col(f"{metric}_lo"), F.col(f"{metric}_hi")
        width = (hi - lo) / bins
        x = F.col(metric).cast("double")
        b = F.when(hi == lo, F.lit(1)).otherwise(
            F.least(F.lit(bins), F.floor((x - lo) / width).cast("int") + 1))
        counts = (rfm.select(metric).join(F.broadcast(bounds), how="inner")
                  .groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("_c")))
        edges = bin_ids.join(F.broadcast(bounds), how="inner").select(
            "bin", (lo + (F.col("bin") - 1) * width).alias("bin_start"),
            (lo + F.col("bin") * width).alias("bin_end"))
        part = edges.join(counts, "bin", "left").select(
            F.lit(metric).alias("metric"), "bin", "bin_start", "bin_end",
            F.coalesce("_c", F.lit(0)).cast("long").alias("count"))
        parts = part if parts is None else parts.unionByName(part)
    return parts
