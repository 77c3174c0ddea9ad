"""Cleaning rules, id normalization, recency days, distributed ranks and quintile scores."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rfmforge.functions.columns import canonical_id
from rfmforge.operators import cleaning, rfm
from rfmforge.operators.ranking import exact_quantiles, global_rank, kth_smallest
from rfmforge.sources import tables
from rfmforge.sources.tables import SOURCE_COLUMNS

TXN_SCHEMA = ("InvoiceNo string, StockCode string, Description string, Quantity int, "
              "InvoiceDate timestamp_ntz, UnitPrice double, CustomerID string, Country string")

T0 = dt.datetime(2024, 1, 1, 10, 0)


def lines(spark, rows):
    return spark.createDataFrame(rows, TXN_SCHEMA)


def test_canonical_ids(spark):
    raw = ["10.0", "-7.0", "C-1.0", " 5 ", None, "10.05", "1.00", "123456", "", "  "]
    df = spark.createDataFrame([(r,) for r in raw], "x string")
    got = [r[0] for r in df.select(canonical_id(F.col("x"))).collect()]
    assert got == ["10", "-7", "C-1.0", "5", "", "10.05", "1.00", "123456", "", ""]


def test_cleaning_rules_and_stats(spark):
    nan = float("nan")
    rows = [
        ("1", "A", "x", 2, T0, 1.5, "100.0", "UK"),      # kept, id canonicalized
        ("1", "A", "x", 2, T0, 1.5, "100", "UK"),        # repeat of the line above
        ("2", "A", "x", 1, T0, 2.0, None, "UK"),         # missing buyer
        ("3", "A", "x", 1, T0, 2.0, "  ", "UK"),         # blank buyer
        ("C4", "A", "x", -1, T0, 2.0, "100", "UK"),      # cancellation
        ("c5", "A", "x", 1, T0, 2.0, "100", "UK"),       # lower-case c is not one
        ("A6", "A", "x", 1, T0, -2.0, "100", "UK"),      # adjustment, negative price
        ("7", "A", "x", 1, T0, nan, "100", "UK"),        # NaN price fails
        ("8", "A", "x", None, T0, 2.0, "100", "UK"),     # null quantity fails
        (None, "A", "x", 1, T0, 2.0, "100", None),       # null invoice is not a cancellation
        ("9", "A", None, 3, T0, 1.0, "200", "UK"),       # null description kept
    ]
    raw = lines(spark, rows)
    clean = cleaning.clean_transactions(raw)
    got = sorted((r["InvoiceNo"] or "", r["CustomerID"]) for r in clean.collect())
    assert got == [("", "100"), ("1", "100"), ("9", "200"), ("c5", "100")]
    stats = cleaning.cleaning_stats(raw).first().asDict()
    assert stats == {"original_rows": 11, "missing_customer": 2, "cancelled": 1,
                     "non_positive": 3, "duplicates": 1, "final_rows": 4}
    assert sum(v for k, v in stats.items() if k != "original_rows") == stats["original_rows"]
    amounts = {r["InvoiceNo"]: r["TotalAmount"] for r in clean.collect()}
    assert amounts["1"] == 3.0


def test_recency_counts_whole_days_with_time_of_day(spark):
    ref = T0 + dt.timedelta(days=10)
    rows = [("1", "A", "x", 1, ref - dt.timedelta(hours=23), 1.0, "a", "UK"),
            ("2", "A", "x", 1, ref - dt.timedelta(hours=25), 1.0, "b", "UK")]
    clean = cleaning.clean_transactions(lines(spark, rows))
    ref_us = int((ref - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    got = {r["CustomerID"]: r["Recency"] for r in rfm.rfm_table(clean, ref_us).collect()}
    assert got == {"a": 0, "b": 1}


def test_global_rank_matches_sorted_order(spark):
    rnd = random.Random(7)
    data = [(f"id{i:04d}", rnd.randint(0, 9)) for i in range(700)]
    df = spark.createDataFrame(data, "CustomerID string, v int").repartition(5)
    ranked = global_rank(df, [F.col("v"), F.col("CustomerID")], "r", num_partitions=6)
    got = {r["CustomerID"]: r["r"] for r in ranked.collect()}
    expected = {cid: i + 1 for i, (cid, _) in enumerate(sorted(data, key=lambda t: (t[1], t[0])))}
    assert got == expected


def test_global_rank_over_many_rows_from_several_files(spark, tmp_path):
    """Ranks are 1..n in order where range bounds come from a sample of a large input."""
    path = str(tmp_path / "rows")
    (spark.range(300_000).select(F.col("id"), (F.xxhash64("id") % 5_000).alias("v"))
     .repartition(7).write.parquet(path))
    ranked = global_rank(spark.read.parquet(path), [F.col("v"), F.col("id")], "r",
                         num_partitions=16).toPandas().sort_values(["v", "id"])
    assert ranked["r"].tolist() == list(range(1, 300_001))


def test_global_rank_plan_has_no_single_partition(spark):
    df = spark.range(100).withColumn("CustomerID", F.col("id").cast("string"))
    plan = global_rank(df, [F.col("id")], "r")._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_exact_quantiles_match_numpy(spark):
    rnd = np.random.default_rng(3)
    vals = rnd.integers(0, 50, 333).astype(float).tolist()
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    n, got = exact_quantiles(df, "x", [0.25, 0.5, 0.75, 0.99])
    assert n == 333
    np.testing.assert_allclose(got, np.percentile(vals, [25, 50, 75, 99]), rtol=1e-12)


@pytest.mark.parametrize("k", [0, 1, 1700, 2499, 2500, 4999])
def test_selection_by_narrowing_is_exact(spark, k):
    rnd = np.random.default_rng(5)
    vals = np.concatenate([np.full(1700, 7.0), rnd.normal(0, 100, 3300)])  # one heavy value
    df = spark.createDataFrame([(float(v),) for v in vals], "_v double").repartition(4)
    assert kth_smallest(df, k, len(vals), limit=40) == np.sort(vals)[k]


def _closed_form_scores(values, q=5):
    n = len(values)
    order = sorted(values, key=lambda t: (t[1], t[0]))
    out = {}
    for r, (cid, _) in enumerate(order, start=1):
        out[cid] = 1 if n == 1 else max(1, math.ceil((r - 1) * q / (n - 1)))
    return out


@pytest.mark.parametrize("n", [5, 6, 7, 11, 23, 40])
def test_frequency_scores_follow_first_come_rank(spark, n):
    rnd = random.Random(n)
    rows = [(f"c{i:03d}", rnd.randint(0, 4), rnd.randint(1, 4), float(rnd.randint(1, 9)))
            for i in range(n)]
    rows = [(cid, i % 50, f, m) for i, (cid, _, f, m) in enumerate(rows)]  # distinct recencies
    df = spark.createDataFrame(rows, "CustomerID string, Recency int, Frequency int, "
                                     "Monetary double")
    scored = {r["CustomerID"]: r for r in rfm.score_rfm(df).collect()}
    f_exp = _closed_form_scores([(c, f) for c, _, f, _ in rows])
    m_exp = _closed_form_scores([(c, m) for c, _, _, m in rows])
    assert {c: r["F_Score"] for c, r in scored.items()} == f_exp
    assert {c: r["M_Score"] for c, r in scored.items()} == m_exp
    # R: interpolated edges, right-closed bins, reversed labels.
    rec = sorted(r for _, r, _, _ in rows)
    edges = np.percentile(rec, [0, 20, 40, 60, 80, 100])
    for cid, r, _, _ in rows:
        j = 1 + sum(1 for e in edges[1:5] if r > e + 1e-9)
        assert scored[cid]["R_Score"] == 6 - j


def test_repeated_recency_edges_raise(spark):
    rows = [(f"c{i}", 5, 1, 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "CustomerID string, Recency int, Frequency int, "
                                     "Monetary double")
    with pytest.raises(rfm.DuplicateQuantileEdgesError):
        rfm.score_rfm(df)


def test_all_25_score_pairs_map_to_one_segment(spark):
    rows = [(r, f) for r in range(1, 6) for f in range(1, 6)]
    df = spark.createDataFrame(rows, "R_Score int, F_Score int")
    got = {(r["R_Score"], r["F_Score"]): r["s"] for r in
           df.select("R_Score", "F_Score",
                     rfm.segment_rule(F.col("R_Score"), F.col("F_Score")).alias("s")).collect()}
    assert len(got) == 25 and all(v in rfm.SEGMENTS for v in got.values())
    assert got[(5, 5)] == "Champions" and got[(1, 4)] == "Can't Lose Them"
    assert got[(3, 3)] == "Loyal Customers" and got[(2, 2)] == "Hibernating"
    assert got[(4, 3)] == "Loyal Customers" and got[(1, 3)] == "Lost"


def test_source_columns_are_pruned_at_the_scan(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    lines(spark, [("1", "A", "x", 1, T0, 1.0, "1", "UK")]).withColumn(
        "LoadedAt", F.lit(T0).cast("timestamp_ntz")).write.parquet(path)
    from rfmforge.sources.tables import read_source_lines
    plan = read_source_lines(spark, path)._jdf.queryExecution().executedPlan().toString()
    assert "LoadedAt" not in plan.split("ReadSchema")[1]
    assert read_source_lines(spark, path).columns == SOURCE_COLUMNS


def test_fingerprint_sees_a_value_that_moves_next_to_a_null(spark):
    schema = "Country string, CustomerID string"
    before, after = (cleaning.table_fingerprint(spark.createDataFrame(rows, schema), "t").first()
                     for rows in ([("UK", None)], [(None, "UK")]))
    assert before["fingerprint"] != after["fingerprint"]


def test_lines_are_dealt_before_repeats_are_sought(spark, tmp_path):
    columns = ", ".join(f"{c} {t.simpleString()}" for c, t in tables.TXN_COLUMNS.items())
    spark.createDataFrame([], columns).write.parquet(str(tmp_path / "lines"))
    lines = spark.read.parquet(str(tmp_path / "lines")).select(*tables.SOURCE_COLUMNS)
    for cleaned in (cleaning.clean_transactions(lines), cleaning.cleaning_pass(lines)):
        plan = cleaned._jdf.queryExecution().executedPlan().toString()
        after, before = plan.split("Exchange")
        assert "Aggregate" in after and "Aggregate" not in before
