"""Cleaning of raw invoice lines and the profiles around it.

Rules, applied in this order: a line needs a buyer (canonical id not blank), must not be a
cancellation (InvoiceNo starting with capital 'C'), and needs Quantity > 0 and UnitPrice > 0
(null or NaN fail). TotalAmount = Quantity x UnitPrice is added, then exact repeats over the nine
clean columns are removed (LoadedAt is not one of them, so a re-sent line is a repeat).

``cleaning_pass`` tags every raw line with the step that removes it and groups equal lines once;
both the clean table and the step counts are read from that single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmforge.functions.columns import (
    buyer_id,
    canonical_id,
    epoch_micros,
    is_cancelled,
    is_positive,
    whole_days,
)
from rfmforge.session import spread
from rfmforge.sources.tables import SOURCE_COLUMNS, TXN_COLUMNS

CLEAN_COLUMNS = SOURCE_COLUMNS + ["TotalAmount"]
# Lines are dealt by these to find repeats: those of an invoice stay together and take less space.
INVOICE_COLUMNS = ["InvoiceNo", "InvoiceDate", "CustomerID"]

STEP_MISSING_CUSTOMER = 1
STEP_CANCELLED = 2
STEP_NON_POSITIVE = 3
STEP_KEPT = 4


def tag_steps(raw: DataFrame) -> DataFrame:
    """Source columns with canonical CustomerID, TotalAmount and the cleaning step ``_step``."""
    cid = buyer_id(F.col("CustomerID"))
    step = (F.when(cid.isNull(), F.lit(STEP_MISSING_CUSTOMER))
            .when(is_cancelled(F.col("InvoiceNo")), F.lit(STEP_CANCELLED))
            .when(~(is_positive(F.col("Quantity")) & is_positive(F.col("UnitPrice"))),
                  F.lit(STEP_NON_POSITIVE))
            .otherwise(F.lit(STEP_KEPT)))
    return raw.select(
        "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
        cid.alias("CustomerID"), "Country",
        (F.col("Quantity") * F.col("UnitPrice")).alias("TotalAmount"),
        step.alias("_step"),
    )


def kept_lines(raw: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Lines passing the three filters, before repeats are removed (filters push to the scan).

    The columns ``by`` are kept in front.
    """
    cid = buyer_id(F.col("CustomerID"))
    return (raw.where(cid.isNotNull() & ~is_cancelled(F.col("InvoiceNo"))
                      & is_positive(F.col("Quantity")) & is_positive(F.col("UnitPrice")))
            .select(*by, "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
                    "UnitPrice", cid.alias("CustomerID"), "Country",
                    (F.col("Quantity") * F.col("UnitPrice")).alias("TotalAmount")))


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Clean purchase lines: filters, amount, exact repeats removed (one shuffle)."""
    return spread(kept_lines(raw), *INVOICE_COLUMNS).dropDuplicates(CLEAN_COLUMNS)


def cleaning_pass(raw: DataFrame) -> DataFrame:
    """Distinct (step, nine clean columns) with the number of raw lines behind each."""
    return (spread(tag_steps(raw), *INVOICE_COLUMNS).groupBy("_step", *CLEAN_COLUMNS)
            .agg(F.count(F.lit(1)).alias("_lines")))


def clean_from_pass(passed: DataFrame) -> DataFrame:
    return passed.where(F.col("_step") == STEP_KEPT).select(*CLEAN_COLUMNS)


def cleaning_stats_from_pass(passed: DataFrame) -> DataFrame:
    step = F.col("_step")
    lines = F.col("_lines")

    def lines_of(s: int) -> F.Column:
        return F.coalesce(F.sum(F.when(step == s, lines)), F.lit(0)).cast("long")

    return passed.agg(
        F.coalesce(F.sum(lines), F.lit(0)).cast("long").alias("original_rows"),
        lines_of(STEP_MISSING_CUSTOMER).alias("missing_customer"),
        lines_of(STEP_CANCELLED).alias("cancelled"),
        lines_of(STEP_NON_POSITIVE).alias("non_positive"),
        (lines_of(STEP_KEPT) - F.count_if(step == STEP_KEPT)).cast("long").alias("duplicates"),
        F.count_if(step == STEP_KEPT).cast("long").alias("final_rows"),
    )


def cleaning_stats(raw: DataFrame) -> DataFrame:
    """Lines removed per step, attributed in step order; the counts add up to the input."""
    return cleaning_stats_from_pass(cleaning_pass(raw))


def cleaning_stats_given_clean(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Cleaning statistics when the clean table is already built: one scan of the raw lines
    counts the three filter steps (no shuffle); repeats are the kept lines minus clean lines."""
    step = tag_steps(raw).select("_step")
    counts = step.agg(
        F.count(F.lit(1)).cast("long").alias("original_rows"),
        F.count_if(F.col("_step") == STEP_MISSING_CUSTOMER).cast("long").alias("missing_customer"),
        F.count_if(F.col("_step") == STEP_CANCELLED).cast("long").alias("cancelled"),
        F.count_if(F.col("_step") == STEP_NON_POSITIVE).cast("long").alias("non_positive"),
        F.count_if(F.col("_step") == STEP_KEPT).cast("long").alias("_kept"))
    final = clean.agg(F.count(F.lit(1)).cast("long").alias("final_rows"))
    return counts.join(F.broadcast(final), how="inner").select(
        "original_rows", "missing_customer", "cancelled", "non_positive",
        (F.col("_kept") - F.col("final_rows")).alias("duplicates"), "final_rows")


def cleaning_summary(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Removed / retained share of lines and distinct buyers, products, invoices left."""
    raw_rows = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    kept = clean.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.countDistinct("CustomerID").alias("customers"),
        F.countDistinct("StockCode").alias("products"),
        F.countDistinct("InvoiceNo").alias("invoices"),
    )
    removed = F.col("raw_rows") - F.col("clean_rows")
    pct = F.coalesce(F.try_divide(removed * 100.0, F.col("raw_rows").cast("double")), F.lit(0.0))
    return (raw_rows.join(kept, how="inner")
            .select(removed.cast("long").alias("removed_rows"),
                    pct.alias("removed_pct"),
                    (F.lit(100.0) - pct).alias("retained_pct"),
                    F.col("customers").cast("long"), F.col("products").cast("long"),
                    F.col("invoices").cast("long")))


def missing_profile(raw: DataFrame) -> DataFrame:
    """Null count and percentage per raw column; a NaN UnitPrice also counts as missing."""
    columns = list(TXN_COLUMNS)
    counts = []
    for name in columns:
        missing = F.col(name).isNull()
        if name == "UnitPrice":
            missing = missing | F.isnan(F.col(name))
        counts.append(F.count_if(missing).alias(name))
    agg = raw.agg(F.count(F.lit(1)).alias("_n"), *counts)
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = agg.selectExpr("_n", f"stack({len(columns)}, {stacked}) as (column_name, missing)")
    return long.select(
        "column_name",
        F.col("missing").cast("long").alias("missing"),
        F.coalesce(F.try_divide(F.col("missing") * 100.0, F.col("_n").cast("double")),
                   F.lit(0.0)).alias("missing_pct"),
    )


def input_profile(clean: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Lines, buyers, invoices, first and last purchase time and the span in whole days.

    One row for each group of the columns ``by``.
    """
    agg = clean.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.countDistinct("CustomerID").cast("long").alias("customers"),
        F.countDistinct("InvoiceNo").cast("long").alias("invoices"),
        F.min("InvoiceDate").alias("first_date"),
        F.max("InvoiceDate").alias("last_date"),
    )
    return agg.withColumn("span_days", whole_days(F.col("first_date"), F.col("last_date")))


def normalize_ids(*id_columns: DataFrame) -> DataFrame:
    """Every distinct raw buyer id (null included once) with its canonical form."""
    ids = None
    for frame in id_columns:
        part = frame.select(F.col("CustomerID").alias("raw_id"))
        ids = part if ids is None else ids.unionByName(part)
    distinct = ids.distinct()
    canon = canonical_id(F.col("raw_id"))
    return distinct.select(
        "raw_id",
        canon.alias("canonical_id"),
        (~F.col("raw_id").eqNullSafe(canon)).alias("is_changed"),
    )


def table_fingerprint(df: DataFrame, table_name: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Order-free, layout-free content fingerprint of a table's multiset of rows.

    Each row gets two independent 64-bit hashes over all its columns. The fingerprint digests the
    row count and the exact (decimal) sums of both hashes: sums are commutative and count every
    repeat, so reordering rows or splitting files gives the same value, while adding, removing,
    repeating or changing a line changes it except with negligible chance. One pass, partial
    aggregation, no shuffle of rows. Each group of the columns ``by`` has a fingerprint of its own.
    """
    # Hashes skip nulls, so each column's null flag is hashed too: a value that moves to a null
    # column beside it changes the fingerprint.
    cols = [x for c in df.columns if c not in by
            for x in (F.col(c).isNull(), F.col(c))]
    h1 = F.xxhash64(*cols).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second-hash"), *cols).cast("decimal(38,0)")
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).cast("long").alias("row_count"),
                              F.coalesce(F.sum(h1), F.lit(0)).alias("s1"),
                              F.coalesce(F.sum(h2), F.lit(0)).alias("s2"))
    digest = F.concat_ws(":", F.col("row_count").cast("string"), F.col("s1").cast("string"),
                         F.col("s2").cast("string"))
    return agg.select(*by, F.lit(table_name).alias("table_name"), "row_count",
                      F.sha2(digest, 256).alias("fingerprint"))


def reference_micros(clean: DataFrame) -> int | None:
    """Greatest InvoiceDate over the lines, as epoch microseconds (one small job)."""
    return clean.agg(F.max(epoch_micros(F.col("InvoiceDate")))).first()[0]
