"""Incremental streaming merges (restarts, replays, late repeats) and run publication."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from rfmforge import stored_tables
from rfmforge.operators import cleaning
from rfmforge.plans import runs
from rfmforge.sources.tables import SOURCE_COLUMNS
from rfmforge.stored_tables import Change, StoredTables

T0 = dt.datetime(2024, 1, 1, 10, 0)
TXN = ("InvoiceNo string, StockCode string, Description string, Quantity int, "
       "InvoiceDate timestamp_ntz, UnitPrice double, CustomerID string, Country string, "
       "LoadedAt timestamp_ntz")


def batch_rows(start, n, late_copy_of=None):
    rows = []
    for i in range(start, start + n):
        day = T0 + dt.timedelta(days=i * 5)
        rows.append((f"INV{i}", "S1", "Thing", 1 + i % 3, day, 2.5, f"{100 + i % 7}.0", "UK",
                     day + dt.timedelta(hours=1)))
    rows.append(("C1", "S1", "Thing", -1, T0, 2.5, "100", "UK", T0))  # cancellation
    if late_copy_of is not None:
        r = late_copy_of
        rows.append(r[:-1] + (r[-1] + dt.timedelta(days=40),))  # re-sent much later
    return rows


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, TXN).write.parquet(os.path.join(folder, name))


def expected(spark, all_rows):
    raw = spark.createDataFrame(all_rows, TXN).drop("LoadedAt")
    return cleaning.clean_transactions(raw)


def as_set(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def stored(spark, root, job, table):
    return StoredTables(spark, os.path.join(root, job)).read(table, spark.range(0))


def test_stored_tables_rewrite_crowded_parts_and_drop_replaced_data(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_tables, "MOST_FOLDERS", 3)
    store = StoredTables(spark, str(tmp_path / "tables"))
    total = None
    for i in range(8):
        rows = spark.createDataFrame([("a/b: c", i), (None, i)], "part string, n long")
        total = spark.createDataFrame([("all", i + 1)], "part string, n long")
        store.commit({"rows": Change(rows, "part"), "total": Change(total, "part", replaces=True)})
    assert sorted(r["n"] for r in store.read("rows", total, ["a/b: c"]).collect()) == [*range(8)]
    assert store.read("rows", total).count() == 16
    assert [r["n"] for r in store.read("total", total).collect()] == [8]
    held = [f for part in store.state()["rows"]["parts"].values() for f in part]
    assert len(held) <= 6
    files = [f for _, _, names in os.walk(tmp_path / "tables" / "data") for f in names
             if f.startswith("part-")]
    assert len(files) <= 3 * (len(held) + 4)
    # Another writer that did not see the last commit cannot replace it.
    with pytest.raises(RuntimeError, match="another writer"):
        store.versions.switch(8, {})


def test_runs_are_never_overwritten(spark, tmp_path):
    clean = expected(spark, batch_rows(0, 10))
    root = str(tmp_path / "runs")
    target = runs.RunFolder(root, "run_test_0001")
    counts = {r["table_name"]: r["rows"] for r in
              runs.export_transaction_tables(clean, target).collect()}
    assert counts["transactions"] == clean.count()
    report = runs.run_contract_check(spark, target.staging, runs.TRANSACTION_TABLES)
    assert all(r["ok"] for r in report.collect())
    runs.publish(spark, target)
    assert os.path.isdir(os.path.join(root, "run_id=run_test_0001"))
    again = runs.RunFolder(root, "run_test_0001")
    with pytest.raises(Exception):
        runs.export_transaction_tables(clean, again)
        runs.publish(spark, again)


def test_contract_check_flags_missing_tables(spark, tmp_path):
    report = runs.run_contract_check(spark, str(tmp_path), ["customers"])
    rows = report.collect()
    assert rows[0]["check"] == "table_present" and not rows[0]["ok"]
    with pytest.raises(runs.ContractError):
        runs.require_contracts(report)


def upload_cells(spark):
    rows = []
    for i in range(40):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i * 3)
        rows.append((1, i + 1, f"INV{i}", f"S{i % 5}", "Thing", str(1 + i % 4),
                     f"{day:%Y-%m-%d} 10:00", f"{1 + (i % 7) * 1.5:.2f}", f"{500 + i % 20}",
                     "UK"))
    rows.append((2, 1, "X1", "S1", "Thing", "abc", "2024-01-01", "1.0", "9", "UK"))  # bad number
    return spark.createDataFrame(rows, "UploadId long, RowNo int, InvoiceNo string, "
                                       "StockCode string, Description string, Quantity string, "
                                       "InvoiceDate string, UnitPrice string, "
                                       "CustomerID string, Country string")


def assert_frames_agree(a, b):
    """Equal rows in any order; doubles to nine digits."""
    def rows(df):
        return sorted((tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r)
                       for r in df.select(*sorted(df.columns)).collect()), key=repr)

    assert sorted(a.columns) == sorted(b.columns)
    assert rows(a) == rows(b)
