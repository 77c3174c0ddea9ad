"""The segment-strategy and message-template dimensions and their validation.

Both dimensions have one row per segment (ten rows). Validation produces one row per check with
its violation count; jobs that use a dimension call ``require_valid_*`` first, which stops the
job with a named error when any check fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmforge.operators.rfm import SEGMENTS

# Operation groups and the segments each one owns.
GROUP_SEGMENTS = {
    "maintain": ["Champions", "Loyal Customers"],
    "nurture": ["Potential Loyalists", "New Customers", "Promising"],
    "win back": ["Need Attention", "At Risk", "Can't Lose Them"],
    "low-cost wake-up": ["Hibernating", "Lost"],
}
GROUPS = list(GROUP_SEGMENTS)

# Priority levels from highest to lowest, with their rank.
PRIORITY_RANKS = {"highest": 6, "high": 5, "medium-high": 4, "medium": 3, "medium-low": 2,
                  "low": 1}

# Words a contact text must not contain (matched ignoring case).
BANNED_TERMS = ["churn probability", "AI prediction", "conversion probability", "CLV",
                "discount", "coupon", "free gift", "stock", "compensation"]

# Placeholders a contact text may use.
PLACEHOLDERS = ["customer_id", "last_product", "top_product", "last_date", "frequency",
                "order_count"]

STRATEGY_TEXT = ["Segment", "LocalName", "OperationGroup", "PriorityLevel",
                 "CustomerCharacteristics", "RecommendationReason"]
STRATEGY_LISTS = ["OperationGoal", "Actions", "SuccessMetrics"]
TEMPLATE_TEXT = ["ShortMessage", "CareMessage", "RecommendedAction", "AvoidAction"]


class DimensionValidationError(ValueError):
    """A dimension failed validation; the message names the failed checks."""


class StrategyValidationError(DimensionValidationError):
    pass


class TemplateValidationError(DimensionValidationError):
    pass


def _blank(col: Column) -> Column:
    return col.isNull() | (F.trim(col) == "")


def _expected_group() -> Column:
    expr = None
    for group, segs in GROUP_SEGMENTS.items():
        cond = F.col("Segment").isin(segs)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr


def _segment_checks(dim: DataFrame) -> list:
    known = F.coalesce(F.col("Segment").isin(SEGMENTS), F.lit(False))
    present = [F.max(F.when(F.col("Segment") == s, 1).otherwise(0)) for s in SEGMENTS]
    return [
        (F.count(F.lit(1)) - F.count_distinct(F.coalesce(F.col("Segment"), F.lit("\u0000")))
         ).alias("duplicate_segment"),
        F.count_if(~known).alias("unknown_segment"),
        (F.lit(len(SEGMENTS)) - sum(present[1:], present[0])).alias("missing_segment"),
    ]


def _checks_long(agg: DataFrame, checks: list[str]) -> DataFrame:
    stack = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in checks)
    return (agg.selectExpr(f"stack({len(checks)}, {stack}) AS (check, violations)")
            .withColumn("ok", F.col("violations") == 0))


def strategy_validation(strategies: DataFrame) -> DataFrame:
    """Seven checks of the strategy dimension with their violation counts."""
    missing = None
    for c in STRATEGY_TEXT:
        m = _blank(F.col(c))
        missing = m if missing is None else missing | m
    for c in STRATEGY_LISTS:
        missing = missing | F.col(c).isNull() | (F.size(F.col(c)) == 0)
    known = F.coalesce(F.col("Segment").isin(SEGMENTS), F.lit(False))
    mismatch = known & ~F.coalesce(F.col("OperationGroup") == _expected_group(), F.lit(False))
    agg = strategies.agg(
        F.count_if(missing).alias("missing_field"),
        *_segment_checks(strategies),
        F.count_if(~F.coalesce(F.col("OperationGroup").isin(GROUPS), F.lit(False)))
        .alias("bad_group"),
        F.count_if(~F.coalesce(F.col("PriorityLevel").isin(list(PRIORITY_RANKS)), F.lit(False)))
        .alias("bad_priority"),
        F.count_if(mismatch).alias("group_mismatch"),
    )
    return _checks_long(agg, ["missing_field", "duplicate_segment", "unknown_segment",
                              "missing_segment", "bad_group", "bad_priority", "group_mismatch"])


def template_validation(templates: DataFrame) -> DataFrame:
    """Six checks of the message templates with their violation counts."""
    blank = None
    banned = None
    unknown = None
    allowed = F.array(*[F.lit(p) for p in PLACEHOLDERS])
    for c in TEMPLATE_TEXT:
        text = F.col(c)
        blank = _blank(text) if blank is None else blank | _blank(text)
        low = F.lower(F.coalesce(text, F.lit("")))
        hit = None
        for term in BANNED_TERMS:
            h = F.instr(low, term.lower()) > 0
            hit = h if hit is None else hit | h
        banned = hit if banned is None else banned | hit
        names = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\{([^{}]*)\}"), 1)
        bad = F.size(F.array_except(names, allowed)) > 0
        unknown = bad if unknown is None else unknown | bad
    agg = templates.agg(
        F.count_if(blank).alias("blank_text"),
        *_segment_checks(templates),
        F.count_if(banned).alias("banned_term"),
        F.count_if(unknown).alias("unknown_placeholder"),
    )
    return _checks_long(agg, ["blank_text", "duplicate_segment", "unknown_segment",
                              "missing_segment", "banned_term", "unknown_placeholder"])


def _require(report: DataFrame, error: type[DimensionValidationError], what: str) -> None:
    failed = report.where(~F.col("ok")).collect()
    if failed:
        raise error(f"{what} failed checks: "
                    + ", ".join(f"{r['check']} ({r['violations']})" for r in failed))


def require_valid_strategies(strategies: DataFrame) -> DataFrame:
    _require(strategy_validation(strategies), StrategyValidationError, "segment strategies")
    return strategies


def require_valid_templates(templates: DataFrame) -> DataFrame:
    _require(template_validation(templates), TemplateValidationError, "message templates")
    return templates


def priority_rank(level: Column) -> Column:
    expr = None
    for name, rank in PRIORITY_RANKS.items():
        expr = (F.when(level == name, F.lit(rank)) if expr is None
                else expr.when(level == name, F.lit(rank)))
    return expr.otherwise(F.lit(0))
