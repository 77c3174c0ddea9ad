"""Sales summaries, cohorts, linked filters, recommendations, contact queue and upload gate on
small hand-made frames with hand-computed answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rfmforge.operators import dimensions, queue, recommend, sales, segments
from rfmforge.operators.cleaning import CLEAN_COLUMNS
from rfmforge.operators.rfm import SEGMENTS

CLEAN_SCHEMA = ("InvoiceNo string, StockCode string, Description string, Quantity int, "
                "InvoiceDate timestamp_ntz, UnitPrice double, CustomerID string, Country string, "
                "TotalAmount double")
CUSTOMER_SCHEMA = ("CustomerID string, Recency int, Frequency int, Monetary double, "
                   "R_Score int, F_Score int, M_Score int, Segment string")


def ts(y, m, d, h=10):
    return dt.datetime(y, m, d, h)


@pytest.fixture()
def summary_lines(spark):
    rows = [
        ("A", "P1", "Widget", 2, ts(2024, 1, 5), 10.0, "1", "UK", 20.0),
        ("A", "P2", "Gadget", 1, ts(2024, 1, 5), 10.0, "1", "UK", 10.0),
        ("B", "P1", "Widget", 3, ts(2024, 1, 20), 10.0, "2", "France", 30.0),
        ("C", "P1", "Widget", 4, ts(2024, 2, 3), 10.0, "1", "UK", 40.0),
        ("D", "P3", None, 5, ts(2024, 2, 9), 10.0, "3", None, 50.0),
    ]
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def test_monthly_product_country(summary_lines):
    m = {r["Month"]: r for r in sales.monthly_summary(summary_lines).collect()}
    assert m["2024-01"]["Revenue"] == 60.0 and m["2024-01"]["Orders"] == 2
    assert m["2024-01"]["Customers"] == 2 and m["2024-01"]["Quantity"] == 6
    assert m["2024-01"]["AverageOrderValue"] == 30.0
    p = {(r["StockCode"], r["Description"]): r for r in
         sales.product_summary(summary_lines).collect()}
    assert p[("P1", "Widget")]["Revenue"] == 90.0 and p[("P1", "Widget")]["Orders"] == 3
    assert p[("P1", "Widget")]["Customers"] == 2 and ("P3", None) in p
    c = {r["Country"]: r["Revenue"] for r in sales.country_summary(summary_lines).collect()}
    assert c == {"UK": 70.0, "France": 30.0, None: 50.0}
    rec = sales.reconcile(summary_lines, sales.monthly_summary(summary_lines),
                          sales.country_summary(summary_lines),
                          sales.product_summary(summary_lines))
    assert all(r["ok"] for r in rec.collect())


def test_cohorts_and_pivot(summary_lines):
    cohort = {(r["CohortMonth"], r["Period"]): (r["Customers"], r["CohortSize"],
                                                r["RetentionRate"])
              for r in sales.cohort_retention(summary_lines).collect()}
    assert cohort[("2024-01", 0)] == (2, 2, 1.0)
    assert cohort[("2024-01", 1)] == (1, 2, 0.5)
    assert cohort[("2024-02", 0)] == (1, 1, 1.0)
    wide = {r["CohortMonth"]: r for r in
            sales.cohort_matrix(sales.cohort_retention(summary_lines)).collect()}
    assert wide["2024-02"]["p1"] is None and wide["2024-01"]["p1"] == 0.5


def test_reconciliation_failure_stops_export(summary_lines, spark):
    bad_month = spark.createDataFrame([("2024-01", 1.0)], "Month string, Revenue double")
    check = sales.reconcile(summary_lines, bad_month, sales.country_summary(summary_lines),
                            sales.product_summary(summary_lines))
    with pytest.raises(sales.ReconciliationError):
        sales.assert_reconciled(check)


@pytest.fixture()
def run_tables(spark):
    customers = spark.createDataFrame([
        ("1001", 10, 3, 120.5, 5, 4, 4, "Champions"),
        ("1002", 50, 3, 79.5, 2, 3, 3, "At Risk"),
    ], CUSTOMER_SCHEMA)
    lines = spark.createDataFrame([
        ("I1", "P1", "Widget", 1, ts(2024, 1, 5), 30.0, "1001.0", "UK", 30.0),
        ("I2", "P1", "Widget", 2, ts(2024, 1, 15), 20.0, "1002.0", "France", 40.0),
        ("I3", "P2", "Gadget", 1, ts(2024, 2, 1), 20.0, "1001.0", "UK", 20.0),
        ("I4", "P2", "Gadget", 3, ts(2024, 2, 10), 50.0 / 3, "1003.0", "UK", 50.0),
    ], CLEAN_SCHEMA)
    return customers, lines


def test_kpis(run_tables, spark):
    customers, lines = run_tables
    k = segments.customer_kpis(customers).first()
    assert (k["customers"], k["monetary"], k["mean_frequency"], k["segments"]) == (2, 200.0,
                                                                                   3.0, 2)
    empty = segments.customer_kpis(customers.limit(0)).first()
    assert (empty["customers"], empty["monetary"], empty["mean_frequency"],
            empty["segments"]) == (0, 0.0, 0.0, 0)
    t = sales.transaction_kpis(lines).first()
    assert (t["revenue"], t["orders"], t["customers"], t["aov"], t["quantity"]) == \
        (140.0, 4, 3, 35.0, 7)


STRATEGY_SCHEMA = ("Segment string, LocalName string, OperationGroup string, "
                   "PriorityLevel string, CustomerCharacteristics string, "
                   "OperationGoal array<string>, RecommendationReason string, "
                   "Actions array<string>, SuccessMetrics array<string>")
LEVELS = {"Champions": "high", "Loyal Customers": "high", "Potential Loyalists": "medium-high",
          "New Customers": "medium-high", "Promising": "medium", "Need Attention": "medium-high",
          "At Risk": "high", "Can't Lose Them": "highest", "Hibernating": "medium-low",
          "Lost": "low"}


@pytest.fixture()
def strategies(spark):
    group = {s: g for g, segs in dimensions.GROUP_SEGMENTS.items() for s in segs}
    # Made-up strategy texts for the test.
    rows = [(s, f"local {s}", group[s], LEVELS[s], "traits", ["goal"], "reason",
             [f"first {s}", "second"], ["metric"]) for s in SEGMENTS]
    return spark.createDataFrame(rows, STRATEGY_SCHEMA)


@pytest.fixture()
def ten_customers(spark):
    rows = [(f"{1000 + i}.0", i + 1, 10 - i, float(10 * (i + 1)), 3, 3, 3, s)
            for i, s in enumerate(SEGMENTS)]
    return spark.createDataFrame(rows, CUSTOMER_SCHEMA)


def test_recommendations(ten_customers, strategies):
    assert all(r["ok"] for r in dimensions.strategy_validation(strategies).collect())
    recs = recommend.segment_recommendations(ten_customers, strategies)
    assert recs.count() == 10
    groups = {r["OperationGroup"]: (r["CustomerCount"], r["MonetaryTotal"])
              for r in recommend.group_overview(recs).collect()}
    assert groups == {"maintain": (2, 30.0), "nurture": (3, 120.0), "win back": (3, 210.0),
                      "low-cost wake-up": (2, 190.0)}
    top = [r["Segment"] for r in recommend.top_priority_actions(recs).collect()]
    assert top == ["Can't Lose Them", "At Risk", "Loyal Customers"]
    target = recommend.target_customers(ten_customers, strategies, groups=("win back",),
                                        id_query="100", sort_by="Recency", limit=2).collect()
    assert [(r["Segment"], r["Recency"]) for r in target] == [("Can't Lose Them", 8),
                                                              ("At Risk", 7)]
    two = ten_customers.where(F.col("Segment").isin("Champions", "Lost"))
    high = recommend.high_priority_metrics(
        recommend.segment_recommendations(two, strategies)).first()
    assert (high["customers"], high["monetary"]) == (1, 10.0)
    empty = recommend.segment_recommendations(ten_customers.limit(0), strategies).collect()
    assert len(empty) == 10 and all(r["CustomerCount"] == 0 and r["CustomerShare"] == 0
                                    for r in empty)
    assert all(r["RecommendationReason"].startswith("No customers") for r in empty)
    shares = recs.agg(F.sum("CustomerShare"), F.sum("MonetaryShare")).first()
    assert shares[0] == pytest.approx(1.0) and shares[1] == pytest.approx(1.0)


def test_strategy_validation_finds_problems(strategies):
    broken = strategies.where(F.col("Segment") != "Lost").withColumn(
        "OperationGroup", F.when(F.col("Segment") == "Champions", "nurture")
        .otherwise(F.col("OperationGroup")))
    got = {r["check"]: r["violations"] for r in dimensions.strategy_validation(broken).collect()}
    assert got["missing_segment"] == 1 and got["group_mismatch"] == 1
    with pytest.raises(dimensions.StrategyValidationError):
        dimensions.require_valid_strategies(broken)


def test_template_validation(spark):
    # Made-up contact texts for the test, one with a banned word and one unknown placeholder.
    rows = [(s, "Hi {customer_id}", "care", "act", "avoid") for s in SEGMENTS]
    rows[0] = (SEGMENTS[0], "Hi {customer_id}, use this coupon", "care", "act", "avoid")
    rows[1] = (SEGMENTS[1], "Hi {name}", "care", "act", "avoid")
    df = spark.createDataFrame(rows, "Segment string, ShortMessage string, CareMessage string, "
                                     "RecommendedAction string, AvoidAction string")
    got = {r["check"]: r["violations"] for r in dimensions.template_validation(df).collect()}
    assert got["banned_term"] == 1 and got["unknown_placeholder"] == 1
    assert got["blank_text"] == 0 and got["missing_segment"] == 0


def test_customer_features_and_queue(spark, strategies):
    lines = spark.createDataFrame([
        ("I1", "S1", "Alpha", 5, ts(2025, 1, 1), 1.0, "2001", "UK", 5.0),
        ("I2", "S2", "Beta", 2, ts(2025, 2, 1), 1.0, "2001", "UK", 2.0),
        ("I3", "S1", "Alpha", 3, ts(2025, 2, 1), 1.0, "2001", "UK", 3.0),
        ("I3", "S3", "", 3, ts(2025, 2, 1), 1.0, "2001", "UK", 3.0),
        ("I9", "S3", None, 1, ts(2025, 1, 9), 1.0, "2002", "UK", 1.0),
    ], CLEAN_SCHEMA)
    f = {r["CustomerID"]: r for r in queue.customer_features(lines).collect()}
    a = f["2001"]
    assert a["LastPurchaseDate"] == "2025-02-01" and a["LastPurchasedProducts"] == "Beta, Alpha"
    assert a["TopPurchasedProduct"] == "Alpha" and a["OrderCount"] == 3
    assert a["TotalQuantity"] == 13.0
    assert f["2002"]["TopPurchasedProduct"] == "" and f["2002"]["LastPurchasedProducts"] == ""
    customers = spark.createDataFrame([
        ("2001", 10, 3, 500.0, 5, 3, 5, "At Risk"),
        ("2002", 400, 1, 5.0, 1, 1, 1, "Can't Lose Them"),
        ("2003", 30, 2, 50.0, 3, 2, 2, "At Risk"),
    ], CUSTOMER_SCHEMA)
    statuses = spark.createDataFrame([("r", "2003", "contacted", "", ts(2025, 1, 1))],
                                     "RunId string, CustomerID string, Status string, "
                                     "MerchantNote string, UpdatedAt timestamp_ntz")
    q = queue.action_queue(customers, queue.customer_features(lines), strategies, statuses,
                           100.0).orderBy("queue_rank").collect()
    assert [r["CustomerID"] for r in q] == ["2002", "2001", "2003"]
    assert q[1]["ActionPriorityLabel"] == "act now" and q[2]["ActionPriorityLabel"] == \
        "follow up first"
    assert q[1]["ActionPriorityScore"] == round(min(92 + 7 + 2 * 10 / 365 + 3 / 20, 100), 2)
    assert q[2]["Status"] == "contacted" and q[0]["Status"] == "to contact"


def test_unmapped_segment_fails(spark, strategies):
    customers = spark.createDataFrame([("1", 1, 1, 1.0, 1, 1, 1, "Unknown")], CUSTOMER_SCHEMA)
    empty = spark.createDataFrame([], CLEAN_SCHEMA)
    statuses = spark.createDataFrame([], "RunId string, CustomerID string, Status string, "
                                         "MerchantNote string, UpdatedAt timestamp_ntz")
    with pytest.raises(queue.UnmappedSegmentError):
        queue.action_queue(customers, queue.customer_features(empty), strategies, statuses, 1.0)


def test_latest_status_rules(spark):
    t = ts(2025, 1, 1)
    events = spark.createDataFrame([
        ("r", "5.0", "contacted", None, t),
        ("r", "5", "done", "b", t),                      # same time: greater status wins
        ("r", " 5 ", "follow up", "z", t - dt.timedelta(hours=1)),
        ("r", "6", "Done", "x", t),                      # wrong case: rejected
        ("r", "", "done", "x", t),                       # blank id: rejected
        ("r", "7", None, "x", t),                        # no status: rejected
    ], "RunId string, CustomerID string, Status string, MerchantNote string, "
       "UpdatedAt timestamp_ntz")
    got = [(r["CustomerID"], r["Status"], r["MerchantNote"])
           for r in queue.latest_status(events).collect()]
    assert got == [("5", "done", "b")]
    assert queue.status_quarantine(events).count() == 3


def test_products_are_counted_once_lines_are_dealt(spark, tmp_path):
    rows = [
        ("A", "P1", None, 2, ts(2024, 1, 5), 10.0, "1", "UK", 20.0),
        ("A", "P1", None, 1, ts(2024, 1, 5), 10.0, "2", "UK", 10.0),
        ("B", "P1", None, 3, ts(2024, 1, 6), 10.0, "2", "UK", 30.0),
        (None, "P1", None, 1, ts(2024, 1, 7), 10.0, "2", "UK", 10.0),
        ("B", "P1", "Widget", 1, ts(2024, 1, 6), 10.0, "2", "UK", 10.0),
    ]
    spark.createDataFrame(rows, CLEAN_SCHEMA).write.parquet(str(tmp_path / "lines"))
    products = sales.product_summary(spark.read.parquet(str(tmp_path / "lines")))
    assert {tuple(r) for r in products.collect()} == {
        ("P1", None, 70.0, 2, 2, 7), ("P1", "Widget", 10.0, 1, 1, 1)}
    # Sums are grouped before the exchange; pairs with an invoice or a buyer are dealt first.
    plan = sales.product_summary(
        spark.read.parquet(str(tmp_path / "lines")))._jdf.queryExecution().executedPlan().toString()
    dealt = [part.split("Scan")[0] for part in plan.split("Exchange")[1:] if "Scan" in part]
    assert sorted("Aggregate" in part for part in dealt) == [False, False, True]
