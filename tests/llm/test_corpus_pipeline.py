"""The corpus pipeline on rows made up for the test."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from brute import ODD_TEXTS, documents


def test_stages_take_effect(spark, tmp_path):
    clean = [" ".join(f"d{i}w{j}" for j in range(60)) for i in range(40)]
    rude = [" ".join(f"r{i}w{j}" for j in range(40)) + " idiot idiot" for i in range(20)]
    shared = "\nthis footer stands below every single document"
    texts = [t + shared for t in [*clean, clean[0] + " more", *rude]]
    docs = spark.createDataFrame(
        [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(texts)],
        "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i > 40)) for i in range(len(texts))],
                          "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))

    left, columns = docs, docs.columns
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == columns
        left = spark.createDataFrame(left.collect(), left.schema)
        kept[name] = {r["doc_id"]: r["text"] for r in left.collect()}
    assert set(kept["toxicity"]) == set(range(41))
    assert sum(shared in t for t in kept["line_dedup"].values()) == 1
    assert set(kept["near_duplicates"]) == set(range(40))

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert packed and {r["doc_id"] for r in packed} <= set(range(40))


def test_stages_take_odd_rows_and_empty_tables(spark, tmp_path):
    docs = documents(spark, repeat=2).withColumn("row", F.lit("own"))
    labels = [(i, i % 2) for i in range(len(ODD_TEXTS))]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, docs, str(tmp_path))
        found = rows.collect()
        if name == "packing":
            assert {r["doc_id"] for r in found} == set(range(len(ODD_TEXTS)))
        else:
            assert rows.columns == docs.columns and {r["row"] for r in found} <= {"own"}
            # Both copies of a repeated row fare alike.
            times = Counter(r["doc_id"] for r in found)
            assert all(n % 2 == 0 for n in times.values())
        if name == "line_dedup":
            assert {0, 1} <= times.keys()       # null and empty texts stay
        assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
