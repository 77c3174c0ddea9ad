"""Contact queue: purchase context per buyer, current contact status, ranked queue, messages.

Purchase context is built from aggregations that combine partially before the shuffle (max,
min of a struct, sums). The lines of the last purchase time and the "last products" top-3 use
rank / row_number filters that Spark turns into per-partition group limits before the shuffle,
so a buyer with a huge share of all lines costs no single task more than its latest rows. The
queue order is a distributed global rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmforge.functions.columns import canonical_id, thousands
from rfmforge.operators.ranking import global_rank

# Contact statuses a merchant may set; the first is the default.
STATUSES = ["to contact", "contacted", "follow up", "done", "do not contact"]

# Per segment: action label, base score and queue sort rank (higher is contacted first).
ACTION_RULES = [
    ("Can't Lose Them", "act now", 100, 10),
    ("At Risk", "follow up first", 82, 9),
    ("Champions", "maintain", 80, 8),
    ("Loyal Customers", "maintain", 75, 7),
    ("Need Attention", "follow up first", 70, 6),
    ("Potential Loyalists", "nurture", 60, 5),
    ("New Customers", "onboard", 55, 4),
    ("Promising", "watch", 45, 3),
    ("Hibernating", "low-cost touch", 35, 2),
    ("Lost", "low priority", 20, 1),
]
# At Risk buyers at or above the Monetary threshold move up to this label and base score.
AT_RISK_HIGH_VALUE = ("act now", 92)

# Fallback texts for empty purchase context in rendered messages.
FALLBACK_LAST_PRODUCT = "your recent purchase"
FALLBACK_TOP_PRODUCT = "your usual products"
FALLBACK_LAST_DATE = "your last visit"
FALLBACK_USUAL_PRODUCT = "none"

QUEUE_COLUMNS = [
    "queue_rank", "CustomerID", "Segment", "LocalName", "OperationGroup", "PriorityLevel",
    "ActionPriorityLabel", "ActionPriorityScore", "Recency", "Frequency", "Monetary",
    "LastPurchaseDate", "LastPurchasedProducts", "TopPurchasedProduct", "OrderCount",
    "TotalQuantity", "Status", "MerchantNote",
]


class UnmappedSegmentError(KeyError):
    """A buyer's segment has no strategy or action rule."""


def customer_features(clean: DataFrame) -> DataFrame:
    """Last purchase day and products, top product by units, orders and units per buyer."""
    desc = F.coalesce(F.col("Description"), F.lit(""))
    lines = clean.select("CustomerID", "InvoiceNo", "StockCode", "InvoiceDate",
                         desc.alias("Description"), "Quantity")
    per = lines.groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("_last"),
        F.countDistinct("InvoiceNo").cast("long").alias("OrderCount"),
        F.coalesce(F.sum("Quantity"), F.lit(0)).cast("double").alias("TotalQuantity"))
    # Lines of each buyer's last purchase time: rank() = 1 over the buyer's lines by time,
    # which Spark limits per task before the shuffle, so only each task's latest lines per
    # buyer move -- never a buyer's whole history.
    latest = Window.partitionBy("CustomerID").orderBy(F.col("InvoiceDate").desc())
    at_last = (lines.withColumn("_r", F.rank().over(latest)).where(F.col("_r") == 1)
               .where(F.col("Description") != "")
               .groupBy("CustomerID", "Description")
               .agg(F.min(F.struct("InvoiceNo", "StockCode")).alias("_first")))
    w = Window.partitionBy("CustomerID").orderBy("_first", "Description")
    top3 = (at_last.withColumn("_i", F.row_number().over(w)).where(F.col("_i") <= 3)
            .groupBy("CustomerID")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(
                F.struct("_i", "Description"))), lambda s: s["Description"]), ", ")
                 .alias("LastPurchasedProducts")))
    # Top product by summed units: partial sums per (buyer, product), then a struct minimum.
    units = (lines.where(F.col("Description") != "")
             .groupBy("CustomerID", "Description").agg(F.sum("Quantity").alias("_q"))
             .groupBy("CustomerID")
             .agg(F.min(F.struct((-F.col("_q")).alias("_nq"), F.col("Description")))
                  .alias("_top")))
    return (per.join(top3, "CustomerID", "left").join(units, "CustomerID", "left")
            .select("CustomerID",
                    F.date_format("_last", "yyyy-MM-dd").alias("LastPurchaseDate"),
                    F.coalesce("LastPurchasedProducts", F.lit("")).alias("LastPurchasedProducts"),
                    F.coalesce(F.col("_top.Description"), F.lit("")).alias("TopPurchasedProduct"),
                    "OrderCount", "TotalQuantity"))


def _accepted(events: DataFrame) -> Column:
    return (F.coalesce(F.col("Status").isin(STATUSES), F.lit(False))
            & (canonical_id(F.col("CustomerID")) != ""))


def status_quarantine(events: DataFrame) -> DataFrame:
    """Every rejected status write as it came, with the canonical buyer id and the broken rule."""
    buyer = canonical_id(F.col("CustomerID"))
    rule = (F.when(~F.coalesce(F.col("Status").isin(STATUSES), F.lit(False)), "status_not_allowed")
            .otherwise("customer_missing"))
    return events.where(~F.coalesce(_accepted(events), F.lit(False))).select(
        "RunId", F.coalesce(buyer, F.lit("")).alias("CustomerID"), "Status", "MerchantNote",
        "UpdatedAt", rule.alias("rule"))


def latest_status(events: DataFrame) -> DataFrame:
    """Current status per (RunId, buyer): the greatest (UpdatedAt, Status, MerchantNote) wins."""
    accepted = events.where(_accepted(events)).select(
        "RunId", canonical_id(F.col("CustomerID")).alias("CustomerID"),
        "Status", "MerchantNote", "UpdatedAt")
    best = accepted.groupBy("RunId", "CustomerID").agg(
        F.max(F.struct("UpdatedAt", "Status", "MerchantNote")).alias("_w"))
    return best.select("RunId", "CustomerID", F.col("_w.Status").alias("Status"),
                       F.coalesce(F.col("_w.MerchantNote"), F.lit("")).alias("MerchantNote"),
                       F.col("_w.UpdatedAt").alias("UpdatedAt"))


def _rules(spark) -> DataFrame:
    return spark.createDataFrame(ACTION_RULES,
                                 "Segment string, _label string, _base int, _sort int")


def action_queue(customers: DataFrame, features: DataFrame, strategies: DataFrame,
                 statuses: DataFrame, monetary_p75: float | None) -> DataFrame:
    """Every segmented buyer ranked into the contact queue (see QUEUE_COLUMNS).

    ``strategies`` must be validated; ``statuses`` is the current-status table of one run.
    A buyer whose segment has no strategy or rule fails the job.
    """
    spark = customers.sparkSession
    rules = _rules(spark)
    dim = strategies.select("Segment", "LocalName", "OperationGroup", "PriorityLevel") \
        .join(rules, "Segment")
    unmapped = (customers.select("Segment").distinct()
                .join(F.broadcast(dim), "Segment", "left_anti").collect())
    if unmapped:
        raise UnmappedSegmentError(f"no strategy for segments {[r[0] for r in unmapped]}")
    p75 = float(monetary_p75 or 0.0)
    status = statuses.select("CustomerID", "Status", "MerchantNote")
    q = (customers.join(F.broadcast(dim), "Segment")
         .join(features, "CustomerID", "left")
         .join(status, "CustomerID", "left"))
    high = (F.col("Segment") == "At Risk") & (F.col("Monetary") >= F.lit(p75))
    label = F.when(high, F.lit(AT_RISK_HIGH_VALUE[0])).otherwise(F.col("_label"))
    base = F.when(high, F.lit(AT_RISK_HIGH_VALUE[1])).otherwise(F.col("_base"))
    money_term = (F.lit(0.0) if p75 == 0 else
                  F.lit(7.0) * F.least(F.col("Monetary") / F.lit(p75), F.lit(1.0)))
    score = F.round(F.least(
        base + money_term + F.lit(2.0) * F.least(F.col("Recency") / F.lit(365.0), F.lit(1.0))
        + F.least(F.col("Frequency") / F.lit(20.0), F.lit(1.0)), F.lit(100.0)), 2)
    rows = q.select(
        "CustomerID", "Segment", "LocalName", "OperationGroup", "PriorityLevel",
        label.alias("ActionPriorityLabel"), score.cast("double").alias("ActionPriorityScore"),
        "Recency", "Frequency", "Monetary",
        F.coalesce("LastPurchaseDate", F.lit("")).alias("LastPurchaseDate"),
        F.coalesce("LastPurchasedProducts", F.lit("")).alias("LastPurchasedProducts"),
        F.coalesce("TopPurchasedProduct", F.lit("")).alias("TopPurchasedProduct"),
        F.coalesce("OrderCount", F.lit(0)).cast("long").alias("OrderCount"),
        F.coalesce("TotalQuantity", F.lit(0.0)).cast("double").alias("TotalQuantity"),
        F.coalesce("Status", F.lit(STATUSES[0])).alias("Status"),
        F.coalesce("MerchantNote", F.lit("")).alias("MerchantNote"),
        "_sort")
    order = [F.col("_sort").desc(), F.col("Monetary").desc(), F.col("Recency").desc(),
             F.col("Frequency").desc(), F.col("CustomerID").asc()]
    return global_rank(rows, order, "queue_rank").select(*QUEUE_COLUMNS)


def _render(template: Column) -> Column:
    text = F.coalesce(template, F.lit(""))
    values = {
        "{customer_id}": F.col("CustomerID"),
        "{last_product}": F.when(F.col("LastPurchasedProducts") != "",
                                 F.col("LastPurchasedProducts"))
        .otherwise(F.lit(FALLBACK_LAST_PRODUCT)),
        "{top_product}": F.when(F.col("TopPurchasedProduct") != "",
                                F.col("TopPurchasedProduct"))
        .otherwise(F.lit(FALLBACK_TOP_PRODUCT)),
        "{last_date}": F.when(F.col("LastPurchaseDate") != "", F.col("LastPurchaseDate"))
        .otherwise(F.lit(FALLBACK_LAST_DATE)),
        "{frequency}": thousands(F.col("Frequency")),
        "{order_count}": thousands(F.col("OrderCount")),
    }
    for key, value in values.items():
        text = F.replace(text, F.lit(key), value)
    return text


def contact_messages(queue: DataFrame, templates: DataFrame, strategies: DataFrame) -> DataFrame:
    """Contact reason and the four template texts with the buyer's context filled in."""
    tmpl = templates.join(strategies.select("Segment", "CustomerCharacteristics"), "Segment",
                          "left")
    q = queue.join(F.broadcast(tmpl), "Segment", "left")
    top = F.when(F.col("TopPurchasedProduct") != "", F.col("TopPurchasedProduct")) \
        .otherwise(F.lit(FALLBACK_USUAL_PRODUCT))
    reason = F.concat(
        F.lit("Spent "), thousands(F.col("Monetary")), F.lit(", bought "),
        thousands(F.col("Frequency")), F.lit(" times, no purchase for "),
        thousands(F.col("Recency")), F.lit(" days; "),
        F.coalesce(F.col("CustomerCharacteristics"), F.lit("")),
        F.lit(" Usual product: "), top, F.lit("."))
    return q.select(
        "CustomerID", reason.alias("ContactReason"),
        _render(F.col("RecommendedAction")).alias("NextBestAction"),
        _render(F.col("ShortMessage")).alias("ShortMessage"),
        _render(F.col("CareMessage")).alias("CareMessage"),
        _render(F.col("AvoidAction")).alias("AvoidAction"))


def queue_metrics(queue: DataFrame, monetary_p75: float | None) -> DataFrame:
    p75 = float(monetary_p75 or 0.0)
    return queue.agg(
        F.count(F.lit(1)).cast("long").alias("queue_size"),
        F.count_if(F.col("ActionPriorityLabel") == "act now").cast("long").alias("act_now"),
        F.count_if(F.col("Monetary") >= F.lit(p75)).cast("long").alias("high_value"),
        F.coalesce(F.sum("Monetary"), F.lit(0.0)).alias("monetary_total"))


# The queue's sort views: column sorted on, descending, with CustomerID breaking ties.
QUEUE_SORTS = {"score": "ActionPriorityScore", "monetary": "Monetary", "recency": "Recency"}


def queue_sorted(queue: DataFrame, by: str = "score") -> DataFrame:
    """The queue re-sorted by action score (default), Monetary or Recency, all descending."""
    key = QUEUE_SORTS[by]
    order = [F.col(key).desc(), F.col("CustomerID").asc()]
    cols = ["CustomerID", "ActionPriorityScore", "Segment", "Monetary"]
    if key not in cols:
        cols.append(key)
    ranked = global_rank(queue.select(*cols), order, "score_rank")
    return ranked.select("score_rank", *cols)


def queue_positions(queue: DataFrame) -> DataFrame:
    """Each queued buyer's place by absence, by spend and by number of orders."""
    views = {"recency_rank": ("Recency", "Monetary", "Frequency"),
             "monetary_rank": ("Monetary", "Recency", "Frequency"),
             "frequency_rank": ("Frequency", "Monetary", "Recency")}
    places = queue.select("CustomerID", "Recency", "Frequency", "Monetary")
    for name, keys in views.items():
        places = global_rank(places, [*(F.col(k).desc() for k in keys), F.col("CustomerID")], name)
    return queue.join(places.select("CustomerID", *views), "CustomerID").select(
        "CustomerID", "Segment", "ActionPriorityLabel", "Status", "Recency", "Frequency",
        "Monetary", *views)


def queue_filtered(queue: DataFrame, labels=(), segments=(), groups=(), statuses=(),
                   id_query: str = "") -> DataFrame:
    out = queue
    if labels:
        out = out.where(F.col("ActionPriorityLabel").isin(list(labels)))
    if segments:
        out = out.where(F.col("Segment").isin(list(segments)))
    if groups:
        out = out.where(F.col("OperationGroup").isin(list(groups)))
    if statuses:
        out = out.where(F.col("Status").isin(list(statuses)))
    q = id_query.strip()
    if q:
        out = out.where(F.instr(F.lower(F.col("CustomerID")), q.lower()) > 0)
    return out.select("queue_rank", "CustomerID", "ActionPriorityLabel", "Status", "Monetary")
