"""Values of named jobs without reference SQL, recomputed from other jobs' rows with pandas."""

from __future__ import annotations

import os

import numpy as np
import pytest

from row_checks import data_folder
from rfmforge.operators.features import FEATURES
from rfmforge.plans import clustering_jobs, queries, runs


@pytest.fixture(scope="module")
def folder():
    return data_folder("odd")


@pytest.fixture(scope="module")
def clustered(spark, folder):
    """Segmented buyers with their features and K-Means tier."""
    buyers = queries.segment_customers(spark, folder).toPandas()
    for job in (clustering_jobs.log_features, clustering_jobs.kmeans_clusters):
        buyers = buyers.merge(job(spark, folder).toPandas(), on="CustomerID")
    return buyers


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_cluster_profile_and_tier_views(spark, folder, clustered):
    profile = by_key(clustering_jobs.cluster_profile(spark, folder), "KMeans_Label")
    for tier, rows in clustered.groupby("KMeans_Label"):
        got = profile.pop((tier,))
        assert (got["customers"], got["total_monetary"]) == (
            len(rows), pytest.approx(rows["Monetary"].sum()))
        assert [got["avg_recency"], got["avg_frequency"], got["avg_monetary"]] == pytest.approx(
            rows[["Recency", "Frequency", "Monetary"]].mean().tolist())
    assert not profile

    crosstab = {k: r["customers"] for k, r in by_key(
        clustering_jobs.segment_cluster_crosstab(spark, folder), "Segment", "KMeans_Label").items()}
    for (segment, tier), n in clustered.groupby(["Segment", "KMeans_Label"]).size().items():
        assert crosstab[segment, tier] == n
    assert crosstab["All", "All"] == len(clustered)
    assert all(crosstab[s, "All"] == n for s, n in clustered["Segment"].value_counts().items())

    shares = clustering_jobs.segment_cluster_share(spark, folder).toPandas()
    champions = clustered[clustered["Segment"] == "Champions"]
    to_tier = shares[shares["direction"] == "segment_to_tier"].set_index("KMeans_Label")
    assert to_tier["customers"].to_dict() == champions["KMeans_Label"].value_counts().to_dict()
    assert to_tier["pct"].sum() == pytest.approx(100)

    both = by_key(clustering_jobs.cluster_vs_segment(spark, folder), "grouping", "name")
    richest = clustered.groupby("Segment")["Monetary"].sum().nlargest(4)
    assert {name for kind, name in both if kind == "rfm"} == set(richest.index)
    for tier, rows in clustered.groupby("KMeans_Label"):
        assert both["kmeans", tier]["revenue"] == pytest.approx(rows["Monetary"].sum())


def test_evaluation_best_k_and_comparison(spark, folder, clustered):
    rows = {r["k"]: r for r in clustering_jobs.kmeans_evaluation(spark, folder).collect()}
    assert sorted(rows) == list(range(2, 16))
    inertia = [rows[k]["inertia"] for k in sorted(rows)]
    assert all(b <= a * 1.001 for a, b in zip(inertia, inertia[1:]))
    assert all(-1 <= r["silhouette"] <= 1 and r["davies_bouldin"] >= 0 for r in rows.values())
    x, own = clustered[FEATURES].to_numpy(), clustered["Cluster"].to_numpy()
    spread = sum(((x[own == c] - x[own == c].mean(0)) ** 2).sum() for c in set(own))
    assert rows[4]["inertia"] == pytest.approx(spread)

    best = clustering_jobs.best_k(spark, folder).first()
    assert best["k_by_silhouette"] == max(rows, key=lambda k: (rows[k]["silhouette"], -k))
    assert best["k_by_davies_bouldin"] == min(rows, key=lambda k: (rows[k]["davies_bouldin"], k))

    compared = by_key(clustering_jobs.algorithm_comparison(spark, folder), "algorithm", "transform")
    assert len(compared) == 4
    assert compared["kmeans", "log"]["silhouette"] == pytest.approx(rows[4]["silhouette"])
    for transform in ("log", "yeo-johnson"):
        gmm, km = compared["gmm", transform], compared["kmeans", transform]
        # Both come from one likelihood, with four means, covariances and weights (one is given).
        p = 4 * 3 + 4 * 6 + 3
        assert gmm["bic"] - gmm["aic"] == pytest.approx(p * (np.log(len(clustered)) - 2))
        assert km["bic"] is None and km["hopkins"] == gmm["hopkins"]


def test_customer_sample_is_repeatable_and_whole_where_small(spark, folder, clustered):
    sample = queries.customer_sample(spark, folder).collect()
    assert sorted(sample) == sorted(queries.customer_sample(spark, folder).collect())
    assert len({r["CustomerID"] for r in sample}) == min(1000, len(clustered))


def test_recommendation_export_joins_lists_and_is_written(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "runs_root", lambda spark: str(tmp_path))
    rows = by_key(queries.recommendation_export(spark, folder), "Segment")
    strategies = spark.read.parquet(os.path.join(folder, "segment_strategies.parquet")).collect()
    assert len(rows) == 10
    for strategy in strategies:
        got = rows[strategy["Segment"],]
        for column in ("OperationGoal", "Actions", "SuccessMetrics"):
            assert got[column] == "; ".join(strategy[column])
    (export,) = (tmp_path / f"run_id={got['run_id']}" / "exports").iterdir()
    written = runs.read_csv(spark, str(export), queries.recommendation_export(spark, folder).schema)
    assert {r["Actions"] for r in written.collect()} == {r["Actions"] for r in rows.values()}
