"""CSV source, queue sort views, linked filter without lines, and loading a published run."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from rfmforge.operators import queue
from rfmforge.plans import runs
from rfmforge.sources.tables import SOURCE_COLUMNS, read_transactions_csv

CUSTOMER_SCHEMA = ("CustomerID string, Recency int, Frequency int, Monetary double, "
                   "R_Score int, F_Score int, M_Score int, Segment string")


def test_csv_source_types_cells_tolerantly(spark, tmp_path):
    path = tmp_path / "lines.csv"
    path.write_text(
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
        "536365,85123A,WHITE HANGING HEART,6,2010-12-01 08:26:00,2.55,17850.0,United Kingdom\n"
        "C536379,D,Discount,-1,2010-12-01 09:41,27.50,14527,United Kingdom\n"
        "536380,22961,JAM JAR,abc,12/01/2010 09:45,£2.50, ,France\n", encoding="utf-8")
    df = read_transactions_csv(spark, str(path))
    assert df.columns == SOURCE_COLUMNS
    rows = {r["InvoiceNo"]: r for r in df.collect()}
    assert rows["536365"]["Quantity"] == 6 and rows["536365"]["UnitPrice"] == 2.55
    assert rows["536365"]["InvoiceDate"] == dt.datetime(2010, 12, 1, 8, 26)
    assert rows["C536379"]["Quantity"] == -1
    assert rows["536380"]["Quantity"] is None and rows["536380"]["UnitPrice"] is None
    assert rows["536380"]["CustomerID"] is None
    assert rows["536380"]["InvoiceDate"] == dt.datetime(2010, 12, 1, 9, 45)


def test_queue_sort_views(spark):
    q = spark.createDataFrame([
        (1, "a", 90.0, 10, 50.0, "Champions"), (2, "b", 95.0, 300, 20.0, "At Risk"),
        (3, "c", 95.0, 40, 70.0, "Lost")],
        "queue_rank long, CustomerID string, ActionPriorityScore double, Recency int, "
        "Monetary double, Segment string")
    by_score = [r["CustomerID"] for r in queue.queue_sorted(q).orderBy("score_rank").collect()]
    assert by_score == ["b", "c", "a"]
    by_money = queue.queue_sorted(q, "monetary").orderBy("score_rank").collect()
    assert [r["CustomerID"] for r in by_money] == ["c", "a", "b"]
    by_recency = queue.queue_sorted(q, "recency").orderBy("score_rank").collect()
    assert [r["CustomerID"] for r in by_recency] == ["b", "c", "a"]


def test_load_run_keeps_buyer_tables_when_lines_are_missing(spark, tmp_path):
    run_dir = str(tmp_path / "run")
    customers = spark.createDataFrame(
        [("1", 1, 1, 1.0, 5, 5, 5, "Champions", 0, "Regular", "Regular")],
        CUSTOMER_SCHEMA + ", Cluster int, KMeans_Label string, ClusterLabel string")
    runs.write_table(customers, os.path.join(run_dir, "customers"))
    runs.write_table(spark.createDataFrame([("Champions", 1, 1.0, 1.0, 1.0, 1.0)],
                                           "Segment string, CustomerCount bigint, "
                                           "MonetaryTotal double, AverageMonetary double, "
                                           "CustomerShare double, MonetaryShare double"),
                     os.path.join(run_dir, "segment_summary"))
    runs.write_table(spark.createDataFrame([(2, 1.0, 0.5, 0.7)],
                                           "k int, inertia double, silhouette double, "
                                           "davies_bouldin double"),
                     os.path.join(run_dir, "kmeans_evaluation"))
    runs.write_table(spark.createDataFrame([("kmeans", "log", 0.5, 0.7, 0.9, None, None)],
                                           "algorithm string, transform string, "
                                           "silhouette double, davies_bouldin double, "
                                           "hopkins double, bic double, aic double"),
                     os.path.join(run_dir, "algorithm_comparison"))
    tables, report = runs.load_run(spark, run_dir)
    assert set(tables) == set(runs.RFM_TABLES)
    assert not [r for r in report.collect() if r["table_name"] == "customers" and not r["ok"]]
    partial = str(tmp_path / "partial_run")
    runs.write_table(spark.read.parquet(os.path.join(run_dir, "segment_summary")),
                     os.path.join(partial, "segment_summary"))
    with pytest.raises(runs.ContractError):
        runs.load_run(spark, partial)
