"""Recency, Frequency and Monetary per buyer, exact quintile scores and rule segments.

Scores follow a first-come rank for Frequency and Monetary -- rank r of n in the order
(value, CustomerID), score = max(1, ceil((r - 1) * q / (n - 1))) -- and linear-interpolated
quantile edges for Recency with right-closed bins and reversed labels. Both are computed exactly:
the ranks with the distributed rank of ``ranking.global_rank``, the Recency edges in integer
arithmetic from a per-day histogram of Recency (one row per distinct day, bounded by the date
span, never by the number of buyers).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmforge.functions.columns import MICROS_PER_DAY, epoch_micros
from rfmforge.operators.ranking import global_rank
from rfmforge.session import checkpointed

RFM_COLUMNS = ["CustomerID", "Recency", "Frequency", "Monetary"]
SCORE_COLUMNS = RFM_COLUMNS + ["R_Score", "F_Score", "M_Score"]
SEGMENT_COLUMNS = SCORE_COLUMNS + ["Segment"]

# The ten segment names in their display order.
SEGMENTS = [
    "Champions", "Loyal Customers", "Potential Loyalists", "New Customers", "Promising",
    "Need Attention", "At Risk", "Can't Lose Them", "Hibernating", "Lost",
]


class DuplicateQuantileEdgesError(ValueError):
    """Two Recency quantile edges coincide, so the score labels no longer fit the bins."""


def rfm_table(clean: DataFrame, reference_us: int) -> DataFrame:
    """One row per buyer: Recency (whole days before the reference time), distinct invoices,
    and Monetary (exact decimal sum, rounded to 2 places).

    ``reference_us`` is the reference time in epoch microseconds (greatest InvoiceDate + 24 h
    in the standard run). Grouping is by buyer with partial aggregation, so a buyer holding a
    large share of all lines does not load one task; the distinct invoice count is planned as a
    (buyer, invoice) pre-aggregation first.
    """
    agg = clean.groupBy("CustomerID").agg(
        F.max(epoch_micros(F.col("InvoiceDate"))).alias("_last_us"),
        F.countDistinct("InvoiceNo").alias("_freq"),
        F.sum(F.col("TotalAmount").cast("decimal(38,10)")).alias("_money"),
    )
    recency = F.floor((F.lit(reference_us) - F.col("_last_us")) / F.lit(MICROS_PER_DAY))
    return agg.select(
        "CustomerID",
        recency.cast("int").alias("Recency"),
        F.col("_freq").cast("int").alias("Frequency"),
        F.round(F.col("_money"), 2).cast("double").alias("Monetary"),
    )


def _rank_score(rank: Column, n: int, q: int) -> Column:
    """max(1, ceil((r - 1) * q / (n - 1))) in integer arithmetic; 1 when n = 1."""
    if n <= 1:
        return F.lit(1)
    num = (rank - 1) * q
    ceil = F.floor((num + (n - 2)) / F.lit(n - 1))
    return F.greatest(F.lit(1), ceil).cast("int")


def recency_edges(rfm: DataFrame, n: int, q: int) -> list[tuple[int, int, int]]:
    """Exact quantile edges e_i = x[lo] + rem / q * (x[lo+1] - x[lo]) for i = 0..q.

    Returned as (lo value, rem, hi value) so that comparisons stay in integers:
    x > e_i  <=>  q*x > q*x[lo] + rem*(x[lo+1] - x[lo]).
    """
    positions = []
    for i in range(q + 1):
        pos = i * (n - 1)
        lo, rem = divmod(pos, q)
        positions.append((lo, rem))
    need = sorted({lo for lo, _ in positions} | {min(lo + 1, n - 1) for lo, _ in positions})
    # Histogram of Recency: one row per distinct day value.
    hist = rfm.groupBy("Recency").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy("Recency")
    hist = hist.select("Recency", (F.sum("_c").over(w) - F.col("_c")).alias("_start"),
                       F.sum("_c").over(w).alias("_end"))
    spark = rfm.sparkSession
    pos_df = spark.createDataFrame([(p,) for p in need], "pos long")
    found = (pos_df.join(F.broadcast(hist), (F.col("pos") >= F.col("_start"))
                         & (F.col("pos") < F.col("_end")))
             .select("pos", "Recency").collect())
    value = {int(r["pos"]): int(r["Recency"]) for r in found}
    edges = []
    for lo, rem in positions:
        hi = value[min(lo + 1, n - 1)]
        edges.append((value[lo], rem, hi))
    return edges


def _edge_scaled(edge: tuple[int, int, int], q: int) -> int:
    lo, rem, hi = edge
    return q * lo + rem * (hi - lo)


def score_rfm(rfm: DataFrame, q: int = 5, num_partitions: int | None = None) -> DataFrame:
    """R/F/M scores 1..q. Raises DuplicateQuantileEdgesError when Recency edges repeat."""
    base = checkpointed(rfm.select(*RFM_COLUMNS))
    n = base.count()
    if n == 0:
        return base.select(*RFM_COLUMNS, *(F.lit(None).cast("int").alias(c)
                                           for c in ("R_Score", "F_Score", "M_Score")))
    edges = recency_edges(base, n, q)
    scaled = [_edge_scaled(e, q) for e in edges]
    if len(set(scaled)) != len(scaled):
        raise DuplicateQuantileEdgesError(
            f"Recency quantile edges are not distinct: {[s / q for s in scaled]}")
    # Bin j when e(j-1) < x <= e(j) (bin 1 also takes e0); R_Score = q + 1 - j.
    above = [F.when(F.col("Recency") * q > F.lit(s), 1).otherwise(0) for s in scaled[1:-1]]
    r_score = (F.lit(q) - sum(above[1:], above[0]) if above else F.lit(q)).cast("int")

    f_rank = global_rank(base, [F.col("Frequency"), F.col("CustomerID")], "_rf",
                         num_partitions)
    m_rank = global_rank(base.select("CustomerID", "Monetary"),
                         [F.col("Monetary"), F.col("CustomerID")], "_rm",
                         num_partitions)
    return (f_rank.join(m_rank.select("CustomerID", "_rm"), "CustomerID")
            .select(*RFM_COLUMNS,
                    r_score.alias("R_Score"),
                    _rank_score(F.col("_rf"), n, q).alias("F_Score"),
                    _rank_score(F.col("_rm"), n, q).alias("M_Score")))


def segment_rule(r: Column, f: Column) -> Column:
    """Shipped rule on R and F scores, first match wins; Monetary plays no part."""
    return (F.when((r >= 4) & (f == 1), "New Customers")
            .when((r >= 4) & (f == 2), "Potential Loyalists")
            .when((r >= 4) & (f == 3), "Loyal Customers")
            .when(r >= 4, "Champions")
            .when((r == 3) & (f == 1), "Promising")
            .when((r == 3) & (f == 2), "Need Attention")
            .when(r == 3, "Loyal Customers")
            .when((r == 2) & (f <= 2), "Hibernating")
            .when(r == 2, "At Risk")
            .when(f <= 3, "Lost")
            .otherwise("Can't Lose Them"))


def segment_rule_rfm(r: Column, f: Column, m: Column) -> Column:
    """Alternative rule on R, F and M scores, first match wins."""
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
            .when((r >= 3) & (f >= 3) & (m >= 3), "Loyal Customers")
            .when((r >= 4) & (f >= 3) & (m < 3), "Potential Loyalists")
            .when((r >= 4) & (f < 3), "New Customers")
            .when((r >= 3) & (f < 3) & (m >= 3), "Promising")
            .when((r == 3) & (f >= 3), "Need Attention")
            .when((r == 2) & (f >= 3) & (m >= 3), "At Risk")
            .when((r <= 2) & (f >= 4) & (m >= 4), "Can't Lose Them")
            .when((r <= 2) & (f >= 2) & (m >= 2), "Hibernating")
            .otherwise("Lost"))


def segment_customers(scored: DataFrame) -> DataFrame:
    return scored.select(*SCORE_COLUMNS,
                         segment_rule(F.col("R_Score"), F.col("F_Score")).alias("Segment"))


def segment_customers_rfm(scored: DataFrame) -> DataFrame:
    return scored.select(*SCORE_COLUMNS,
                         segment_rule_rfm(F.col("R_Score"), F.col("F_Score"),
                                          F.col("M_Score")).alias("Segment"))


def rfm_score_string(scored: DataFrame) -> DataFrame:
    """Three-digit score code 'RFM' and the score total."""
    return scored.select(
        "CustomerID",
        F.concat(F.col("R_Score").cast("string"), F.col("F_Score").cast("string"),
                 F.col("M_Score").cast("string")).alias("RFM_Score"),
        (F.col("R_Score") + F.col("F_Score") + F.col("M_Score")).cast("int").alias("RFM_Total"),
    )


def grouped_recency_edges(rfm: DataFrame, group: str, q: int) -> DataFrame:
    """Per ``group``: the q + 1 exact Recency quantile edges, times q, as ``edges_<q>``.

    Works on one row for each group and distinct number of days, however many buyers those hold.
    """
    by_day = Window.partitionBy(group).orderBy("Recency")
    days = rfm.groupBy(group, "Recency").agg(F.count(F.lit(1)).alias("_c")).select(
        group, "Recency", "_c", F.sum("_c").over(by_day).alias("_end"),
        F.sum("_c").over(Window.partitionBy(group)).alias("_n"))
    at = (days.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(q))))
          .withColumn("_low", F.expr(f"_i * (_n - 1) div {q}"))
          .withColumn("_part", F.expr(f"_i * (_n - 1) % {q}")))

    def value_at(position: Column) -> Column:
        inside = (position < F.col("_end")) & (position >= F.col("_end") - F.col("_c"))
        return F.max(F.when(inside, F.col("Recency").cast("long")))

    edges = at.groupBy(group, "_i", "_part").agg(
        value_at(F.col("_low")).alias("_a"),
        value_at(F.least(F.col("_low") + 1, F.col("_n") - 1)).alias("_b"))
    scaled = F.col("_a") * q + F.col("_part") * (F.col("_b") - F.col("_a"))
    return edges.groupBy(group).agg(F.array_sort(F.collect_list(scaled)).alias(f"edges_{q}"))


def score_within(rfm: DataFrame, group: str, buckets: tuple[int, ...] = (5,),
                 q: int = 5) -> DataFrame:
    """R, F and M scores and segment of every buyer among the buyers of the same ``group``.

    Recency takes the first number of ``buckets`` whose edges all differ in the group, shown as
    R_buckets; where none fits, R_Score, R_buckets and Segment are null. Groups are numbered in
    one distributed sort, so that one holding most buyers does not load a single task.
    """
    base = checkpointed(rfm.select(group, *RFM_COLUMNS), "grouped_rfm")
    ranked = base
    for column, rank in (("Frequency", "_rf"), ("Monetary", "_rm")):
        ranked = global_rank(ranked, [F.col(group), F.col(column), F.col("CustomerID")], rank)
    ranked = checkpointed(ranked, "grouped_ranks")
    groups = ranked.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.min("_rf").alias("_first"))
    for b in buckets:
        groups = groups.join(grouped_recency_edges(base, group, b), group)

    def rank_score(rank: str) -> Column:
        step = F.greatest(F.col("_n") - 1, F.lit(1))
        share = (F.col(rank) - F.col("_first")) * q
        return F.greatest(F.lit(1), F.floor((share + step - 1) / step)).cast("int")

    r_score, r_buckets = F.lit(None).cast("int"), F.lit(None).cast("int")
    for b in reversed(buckets):
        edges = F.col(f"edges_{b}")
        distinct = F.size(F.array_distinct(edges)) == b + 1
        scaled = F.col("Recency") * b
        above = sum(F.when(scaled > F.get(edges, F.lit(i)), 1).otherwise(0) for i in range(1, b))
        r_score = F.when(distinct, b - above).otherwise(r_score)
        r_buckets = F.when(distinct, b).otherwise(r_buckets)
    scored = ranked.join(groups, group).select(
        group, *RFM_COLUMNS, r_score.cast("int").alias("R_Score"),
        rank_score("_rf").alias("F_Score"), rank_score("_rm").alias("M_Score"),
        r_buckets.cast("int").alias("R_buckets"))
    return scored.withColumn("Segment", F.when(
        F.col("R_Score").isNotNull(), segment_rule(F.col("R_Score"), F.col("F_Score"))))


def rfm_within(clean: DataFrame, group: str) -> DataFrame:
    """Recency, Frequency and Monetary per (``group``, buyer).

    The latest purchase in a group, plus 24 hours, is the reference time of that group.
    """
    agg = clean.groupBy(group, "CustomerID").agg(
        F.max(epoch_micros(F.col("InvoiceDate"))).alias("_last_us"),
        F.countDistinct("InvoiceNo").cast("int").alias("Frequency"),
        F.round(F.sum(F.col("TotalAmount").cast("decimal(38,10)")), 2).cast("double")
        .alias("Monetary"))
    latest = clean.groupBy(group).agg(
        (F.max(epoch_micros(F.col("InvoiceDate"))) + MICROS_PER_DAY).alias("_reference_us"))
    days = F.floor((F.col("_reference_us") - F.col("_last_us")) / F.lit(MICROS_PER_DAY))
    return agg.join(latest, group).select(
        group, "CustomerID", days.cast("int").alias("Recency"), "Frequency", "Monetary")


def monthly_rfm(clean: DataFrame) -> DataFrame:
    """Recency, Frequency and Monetary of every buyer as of the end of each calendar month.

    Months run from the first to the last purchase; a buyer appears from the first own purchase
    on. Only months with purchases are computed, then carried on to the months without.
    """
    def number(date: Column) -> Column:
        return F.year(date) * 12 + F.month(date) - 1

    last = clean.agg(F.max(number(F.col("InvoiceDate")))).first()[0]
    invoices = clean.groupBy("CustomerID", "InvoiceNo",
                             number(F.col("InvoiceDate")).alias("_month")).agg(
        F.max(epoch_micros(F.col("InvoiceDate"))).alias("_last_us"),
        F.sum(F.col("TotalAmount").cast("decimal(38,10)")).alias("_money"))
    # An invoice spread over months counts once, in its first month.
    firsts = invoices.groupBy("CustomerID", "InvoiceNo").agg(F.min("_month").alias("_month"))
    orders = firsts.groupBy("CustomerID", "_month").agg(F.count(F.lit(1)).alias("_orders"))
    active = (invoices.groupBy("CustomerID", "_month")
              .agg(F.max("_last_us").alias("_last_us"), F.sum("_money").alias("_money"))
              .join(orders, ["CustomerID", "_month"], "left"))
    months = Window.partitionBy("CustomerID").orderBy("_month")
    until = F.coalesce(F.lead("_month").over(months) - 1, F.lit(last))
    state = active.select(
        "CustomerID", F.max("_last_us").over(months).alias("_last_us"),
        F.sum("_orders").over(months).cast("int").alias("Frequency"),
        F.round(F.sum("_money").over(months), 2).cast("double").alias("Monetary"),
        F.sequence("_month", until).alias("_months"))
    start = F.expr("make_date(_m div 12, _m % 12 + 1, 1)")
    end_us = F.unix_date(F.add_months(start, 1)) * F.lit(MICROS_PER_DAY)
    return state.withColumn("_m", F.explode("_months")).select(
        F.date_format(start, "yyyy-MM").alias("Month"), "CustomerID",
        F.floor((end_us - F.col("_last_us")) / F.lit(MICROS_PER_DAY)).cast("int")
        .alias("Recency"), "Frequency", "Monetary")


def segment_history(clean: DataFrame) -> DataFrame:
    """Scores and segment of every buyer at each month's end, with the segment a month before."""
    before = Window.partitionBy("CustomerID").orderBy("Month")
    return (score_within(monthly_rfm(clean), "Month").drop("R_buckets")
            .withColumn("PreviousSegment", F.lag("Segment").over(before)))
