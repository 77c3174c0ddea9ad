"""Column expressions shared by the jobs. All are built-in Spark functions (JVM side, codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# A buyer id written as a whole number with a trailing ".0" (e.g. "123.0", "-7.0").
WHOLE_NUMBER_DOT_ZERO = r"^(-?[0-9]+)\.0$"


def canonical_id(col: Column) -> Column:
    """Canonical buyer id: null becomes '', spaces trimmed, '.0' dropped after a whole number.

    '10.0' -> '10', ' 5 ' -> '5', '-7.0' -> '-7'; 'C-1.0', '10.05' and '1.00' keep their text.
    """
    trimmed = F.trim(F.coalesce(col, F.lit("")))
    # The pattern only runs on ids ending in ".0": most ids skip the regex entirely.
    return F.when(trimmed.endswith(".0"),
                  F.regexp_replace(trimmed, WHOLE_NUMBER_DOT_ZERO, "$1")).otherwise(trimmed)


def buyer_id(col: Column) -> Column:
    """Canonical buyer id, or null when the id is missing or blank."""
    return F.nullif(canonical_id(col), F.lit(""))


def is_cancelled(invoice_no: Column) -> Column:
    """Capital 'C' prefix marks a cancellation; a null invoice number is not one."""
    return F.coalesce(invoice_no.startswith("C"), F.lit(False))


def is_positive(col: Column) -> Column:
    """Strictly positive and a number: null and NaN fail (Spark orders NaN above every value)."""
    return F.coalesce((col > 0) & ~F.isnan(col), F.lit(False))


def month_of(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a zone-less timestamp (session zone is UTC)."""
    return F.unix_micros(ts.cast("timestamp"))


def whole_days(start_ts: Column, end_ts: Column) -> Column:
    """Whole days from start to end, rounded down, time of day included."""
    diff = epoch_micros(end_ts) - epoch_micros(start_ts)
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("int")


def product_key(stock_code: Column, description: Column) -> Column:
    """'StockCode | Description' with a null part written as empty text."""
    return F.concat(F.coalesce(stock_code, F.lit("")), F.lit(" | "),
                    F.coalesce(description, F.lit("")))


def contains_literal(col: Column, query: str) -> Column:
    """Case-insensitive literal substring test; a null field never matches."""
    return F.coalesce(F.instr(F.lower(col), query.lower()) > 0, F.lit(False))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


# A plain decimal number: optional sign, digits with optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Accepted date layouts, tried in this order (the last one means midnight).
DATE_LAYOUTS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm", "yyyy/MM/dd HH:mm",
                "MM/dd/yyyy HH:mm", "yyyy-MM-dd"]


def parse_number(text: Column) -> Column:
    """The trimmed text as a number when it is a plain decimal number, else null."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def parse_date(text: Column) -> Column:
    """The trimmed text as a zone-less timestamp in the first accepted layout, else null."""
    t = F.trim(text)
    parsed = [F.try_to_timestamp(t, F.lit(fmt)) for fmt in DATE_LAYOUTS]
    return F.coalesce(*parsed).cast("timestamp_ntz")


def thousands(col: Column, decimals: int = 0) -> Column:
    """Number with ',' thousands separators and fixed decimals, half-up rounding."""
    return F.format_number(col.cast("double"), decimals)
