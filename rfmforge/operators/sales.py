"""Sales summaries over clean lines: month, country, product, cohort retention, headline figures.

All are hash aggregations with partial (map-side) aggregation; distinct counts of invoices and
buyers are planned by Spark as pre-aggregations on (key, distinct column), so a hot buyer or a
hot country never lands whole in one task. Products are the exception: hardly two lines share a
product and an invoice, so their lines are dealt before they are grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmforge.functions.columns import month_of, safe_ratio
from rfmforge.session import spread

MONTHLY_COLUMNS = ["Month", "Revenue", "Orders", "Customers", "Quantity", "AverageOrderValue"]


def _sales_measures() -> list:
    return [
        F.coalesce(F.sum("TotalAmount"), F.lit(0.0)).alias("Revenue"),
        F.countDistinct("InvoiceNo").cast("long").alias("Orders"),
        F.countDistinct("CustomerID").cast("long").alias("Customers"),
        F.coalesce(F.sum("Quantity"), F.lit(0)).cast("long").alias("Quantity"),
    ]


def monthly_summary(clean: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Revenue, orders, buyers, units and average order value per 'yyyy-MM' month.

    This and the other summaries can be computed within each group of the columns ``by``.
    """
    agg = clean.groupBy(*by, month_of(F.col("InvoiceDate")).alias("Month")).agg(*_sales_measures())
    return agg.withColumn("AverageOrderValue", safe_ratio(F.col("Revenue"), F.col("Orders")))


def country_summary(clean: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Same measures per exact Country text; null Country is one group."""
    agg = clean.groupBy(*by, "Country").agg(*_sales_measures())
    return agg.withColumn("AverageOrderValue", safe_ratio(F.col("Revenue"), F.col("Orders")))


def product_summary(clean: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Revenue, orders, buyers, units per (StockCode, Description), text compared exactly.

    ``clean`` must come straight from a table. Invoices and buyers are counted from lines dealt by
    product and invoice, and by product and buyer, so that a task only holds its own small share.
    """
    key = [*by, "StockCode", "Description"]
    parts = clean.groupBy(*key).agg(F.sum("TotalAmount").alias("Revenue"),
                                    F.sum("Quantity").alias("Quantity"))
    for column in ("InvoiceNo", "CustomerID"):
        pairs = spread(clean.select(*key, column), *key, column).distinct()
        parts = parts.unionByName(pairs, allowMissingColumns=True)
    return parts.groupBy(*key).agg(
        F.coalesce(F.sum("Revenue"), F.lit(0.0)).alias("Revenue"),
        F.count("InvoiceNo").alias("Orders"), F.count("CustomerID").alias("Customers"),
        F.coalesce(F.sum("Quantity"), F.lit(0)).cast("long").alias("Quantity"))


def cohort_retention(clean: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Monthly cohort retention: of a first-purchase-month cohort, buyers active each later month.

    Buyer-months are made distinct first (one row per buyer and month with purchases), the first
    month per buyer is an aggregate joined back on the buyer (both sides buyer-level, so a buyer
    with many lines is one row here), and the cohort size is a window over the few cohort rows.
    """
    bm = clean.select(*by, "CustomerID",
                      F.trunc(F.to_date("InvoiceDate"), "MM").alias("_m")).distinct()
    first = bm.groupBy(*by, "CustomerID").agg(F.min("_m").alias("_c"))
    joined = bm.join(first, [*by, "CustomerID"])
    period = ((F.year("_m") - F.year("_c")) * 12 + F.month("_m") - F.month("_c")).cast("int")
    cells = (joined.groupBy(*by, F.date_format("_c", "yyyy-MM").alias("CohortMonth"),
                            period.alias("Period"))
             .agg(F.count(F.lit(1)).cast("long").alias("Customers")))
    w = Window.partitionBy(*by, "CohortMonth")
    size = F.max(F.when(F.col("Period") == 0, F.col("Customers"))).over(w)
    return cells.select(*by, "CohortMonth", "Period", "Customers",
                        size.cast("long").alias("CohortSize"),
                        (F.col("Customers") / size).alias("RetentionRate"))


class CohortSpanError(ValueError):
    """Cohorts span more periods than the matrix has columns."""


def cohort_matrix(retention: DataFrame, periods: int = 24) -> DataFrame:
    """One row per cohort, rate columns p0..p{periods-1}; a gap stays null.

    Raises CohortSpanError when a cohort was still active after the last column's period.
    """
    last = retention.agg(F.max("Period")).first()[0]
    if last is not None and last >= periods:
        raise CohortSpanError(f"period {last} does not fit in {periods} columns")
    wide = (retention.groupBy("CohortMonth")
            .pivot("Period", list(range(periods)))
            .agg(F.first("RetentionRate")))
    return wide.select("CohortMonth",
                       *(F.col(str(p)).cast("double").alias(f"p{p}") for p in range(periods)))


def monthly_long(monthly: DataFrame) -> DataFrame:
    """Orders and Customers per month in long form (metric, value)."""
    return monthly.unpivot("Month", ["Orders", "Customers"], "metric", "value") \
        .select("Month", "metric", F.col("value").cast("long").alias("value"))


def transaction_kpis(clean: DataFrame) -> DataFrame:
    """Revenue, orders, buyers, average order value and units over all clean lines."""
    agg = clean.agg(
        F.coalesce(F.sum("TotalAmount"), F.lit(0.0)).alias("revenue"),
        F.countDistinct("InvoiceNo").cast("long").alias("orders"),
        F.countDistinct("CustomerID").cast("long").alias("customers"),
        F.coalesce(F.sum("Quantity"), F.lit(0)).cast("long").alias("quantity"),
    )
    return agg.select("revenue", "orders", "customers",
                      safe_ratio(F.col("revenue"), F.col("orders")).alias("aov"), "quantity")


def reconcile(clean: DataFrame, monthly: DataFrame, country: DataFrame, product: DataFrame,
              by: tuple[str, ...] = ()) -> DataFrame:
    """Each summary's revenue against the clean revenue, with the export tolerance."""
    source = clean.groupBy(*by).agg(
        F.coalesce(F.sum("TotalAmount"), F.lit(0.0)).alias("source_revenue"))
    sums = None
    for name, frame in (("monthly", monthly), ("country", country), ("product", product)):
        part = frame.groupBy(*by).agg(
            F.coalesce(F.sum("Revenue"), F.lit(0.0)).alias("summary_revenue")) \
            .select(*by, F.lit(name).alias("summary"), "summary_revenue")
        sums = part if sums is None else sums.unionByName(part)
    diff = F.col("summary_revenue") - F.col("source_revenue")
    tol = F.greatest(F.lit(0.01), F.lit(1e-9) * F.abs(F.col("source_revenue")))
    both = sums.join(source, list(by)) if by else sums.join(F.broadcast(source), how="inner")
    return both.select(*by, "summary", "summary_revenue", "source_revenue",
                       diff.alias("difference"), (F.abs(diff) <= tol).alias("ok"))


class ReconciliationError(RuntimeError):
    """A sales summary does not add up to the clean revenue; nothing may be exported."""


def assert_reconciled(check: DataFrame) -> None:
    bad = check.where(~F.col("ok")).collect()
    if bad:
        raise ReconciliationError(
            "summaries do not reconcile: " + ", ".join(f"{r['summary']} off by {r['difference']}"
                                                       for r in bad))


def _ranked_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """First k rows in ``order`` with rank 1..k (distributed top-k, then a k-row window)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def country_share(clean: DataFrame, k: int = 5) -> DataFrame:
    """The k countries with most clean lines (non-null Country) and their share of lines."""
    counted = clean.where(F.col("Country").isNotNull()).groupBy("Country") \
        .agg(F.count(F.lit(1)).cast("long").alias("lines"))
    total = counted.agg(F.sum("lines").alias("_total"))
    top = _ranked_top(counted, [F.col("lines").desc(), F.col("Country").asc()], k)
    return top.join(F.broadcast(total), how="inner").select(
        "rank", "Country", "lines", (F.col("lines") / F.col("_total")).alias("share"))


def top_products(product: DataFrame, by: str, k: int = 10) -> DataFrame:
    order = [F.col(by).desc(), F.col("StockCode").asc(), F.col("Description").asc_nulls_last()]
    return _ranked_top(product, order, k).select(
        "rank", "StockCode", "Description", "Revenue", "Orders", "Customers", "Quantity")


def top_countries(country: DataFrame, k: int = 20) -> DataFrame:
    order = [F.col("Revenue").desc(), F.col("Country").asc_nulls_last()]
    return _ranked_top(country, order, k).select(
        "rank", "Country", "Revenue", "Orders", "Customers", "Quantity", "AverageOrderValue")
