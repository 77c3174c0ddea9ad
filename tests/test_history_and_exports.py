"""Month-end history, per-upload segments, queue positions, leader lists and CSV exports."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from rfmforge.operators import queue, rfm, segments
from rfmforge.plans import queries, runs
from rfmforge.plans.context import context
from row_checks import data_folder


def scored_alone(lines, reference_us, q=5):
    """Scores of one group, from the functions that score a whole table at once."""
    table = rfm.rfm_table(lines, reference_us)
    return {r["CustomerID"]: tuple(r) for r in rfm.segment_customers(rfm.score_rfm(table, q))
            .collect()}


def test_history_equals_a_fresh_analysis_of_earlier_lines(spark):
    clean = context(spark, data_folder("odd")).clean()
    rows = rfm.segment_history(clean).collect()
    by_month = {}
    for r in rows:
        by_month.setdefault(r["Month"], {})[r["CustomerID"]] = r
    assert len(by_month) == 24
    for end in (dt.datetime(2024, 2, 1), dt.datetime(2025, 1, 1)):
        reference = int(end.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
        expected = scored_alone(clean.where(F.col("InvoiceDate") < F.lit(end)), reference)
        month = by_month[(end - dt.timedelta(days=1)).strftime("%Y-%m")]
        assert {k: tuple(r)[1:9] for k, r in month.items()} == expected
    for r in by_month["2024-06"].values():
        before = by_month["2024-05"].get(r["CustomerID"])
        assert r["PreviousSegment"] == (before and before["Segment"])


def test_queue_positions_follow_their_columns(spark):
    rows = [("c", "Lost", "x", "done", 5, 1, 2.0), ("a", "Lost", "x", "done", 5, 1, 2.0),
            ("b", "Lost", "x", "done", 5, 3, 9.0), ("d", "Lost", "x", "done", 9, 2, 1.0)]
    table = spark.createDataFrame(rows, "CustomerID string, Segment string, ActionPriorityLabel "
                                        "string, Status string, Recency int, Frequency int, "
                                        "Monetary double")
    got = {r["CustomerID"]: tuple(r)[7:] for r in queue.queue_positions(table).collect()}
    assert got == {"d": (1, 4, 2), "b": (2, 1, 1), "a": (3, 2, 3), "c": (4, 3, 4)}


def test_leaders_break_ties_by_buyer(spark):
    buyers = spark.createDataFrame(
        [("b", 3, 5, 1.0, "Lost"), ("a", 3, 5, 1.0, "Lost"), ("c", 1, 2, 1.0, "Lost")],
        "CustomerID string, Recency int, Frequency int, Monetary double, Segment string")
    totals = spark.createDataFrame([("a", 6), ("b", 9), ("c", 9)],
                                   "CustomerID string, RFM_Total int")
    got = [(r["list"], r["rank"], r["CustomerID"])
           for r in segments.customer_leaders(buyers, totals, 2).collect()]
    assert sorted(got) == [("frequency", 1, "a"), ("frequency", 2, "b"), ("recency", 1, "c"),
                           ("recency", 2, "a"), ("rfm_total", 1, "b"), ("rfm_total", 2, "c")]


def test_csv_export_reads_back_unchanged(spark, tmp_path):
    rows = [(1, 'a, "b"'), (2, "two\nlines"), (3, "  outer  "), (4, "back\\slash\\"), (5, "é")]
    table = spark.createDataFrame(rows, "id int, text string")
    root = str(tmp_path / "runs")
    run_dir = runs.publish_tables(spark, root, {"t.csv": table, "none.csv": table.where("id > 9")},
                                  runs.export_csv)
    back = runs.read_csv(spark, os.path.join(run_dir, "t.csv"), table.schema)
    assert sorted(map(tuple, back.collect())) == rows
    none = os.path.join(run_dir, "none.csv")
    assert runs.read_csv(spark, none, table.schema).count() == 0
    assert [r[0] for r in spark.read.text(none).collect()] == ['"id","text"']
