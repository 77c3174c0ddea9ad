"""Clustering laws and quality measures against brute-force NumPy on small point sets."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from rfmforge.operators import (
    clustering,
    features,
    kmeans,
    mixtures,
    passes,
)

FEATURE_SCHEMA = "CustomerID string, f_recency double, f_frequency double, f_monetary double"


def blobs(n_per, centres, sd, seed):
    rng = np.random.default_rng(seed)
    pts = np.vstack([rng.normal(c, sd, size=(n_per, 3)) for c in centres])
    return pts


def as_frame(spark, pts, labels=None):
    rows = []
    for i, p in enumerate(pts):
        row = (f"c{i:05d}", float(p[0]), float(p[1]), float(p[2]))
        if labels is not None:
            row = row + (str(labels[i]),)
        rows.append(row)
    schema = FEATURE_SCHEMA + (", label string" if labels is not None else "")
    return spark.createDataFrame(rows, schema)


def brute_silhouette(pts, labels):
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    labels = np.asarray(labels)
    vals = []
    for i in range(len(pts)):
        same = labels == labels[i]
        same[i] = False
        if same.sum() == 0:
            vals.append(0.0)
            continue
        a = d[i, same].mean()
        b = min(d[i, labels == k].mean() for k in set(labels) if k != labels[i])
        vals.append((b - a) / max(a, b))
    return float(np.mean(vals))


def brute_db(pts, labels):
    labels = np.asarray(labels)
    ks = sorted(set(labels))
    c = np.array([pts[labels == k].mean(0) for k in ks])
    s = np.array([np.linalg.norm(pts[labels == k] - c[i], axis=1).mean() for i, k in
                  enumerate(ks)])
    worst = [max((s[i] + s[j]) / np.linalg.norm(c[i] - c[j]) for j in range(len(ks)) if j != i)
             for i in range(len(ks))]
    return float(np.mean(worst))


def test_kmeans_start_does_not_depend_on_the_search(spark):
    rng = np.random.default_rng(9)
    df = spark.createDataFrame([(str(i), *map(float, p)) for i, p in
                                enumerate(rng.normal(size=(200, 3)))], ["CustomerID", *features.FEATURES])
    with passes.PointTable(df, features.FEATURES) as table:
        alone = table.fit(*kmeans.starts([4], 42, 2))
        search = [m for m in table.fit(*kmeans.starts([2, 4, 5], 42, 2)) if m.k == 4]
    for a, b in zip(alone, search):
        assert a.seed == b.seed and np.allclose(a.centers, b.centers)


def test_kmeans_laws(spark):
    pts = blobs(30, [0, 4, 8, 12], 0.5, 4)
    df = as_frame(spark, pts)
    res = clustering.kmeans_fits(df, [4], seed=42, n_init=3)[4]
    labels = {r["CustomerID"]: r["Cluster"] for r in res.labels.collect()}
    ids = [f"c{i:05d}" for i in range(len(pts))]
    lab = np.array([labels[i] for i in ids])
    assert sorted(set(lab)) == [0, 1, 2, 3]
    means = np.array([pts[lab == k].mean(0) for k in range(4)])
    nearest = np.argmin(((pts[:, None, :] - means[None]) ** 2).sum(-1), axis=1)
    assert (nearest == lab).all()
    again = clustering.kmeans_fits(df, [4], seed=42, n_init=3)[4]
    assert {r["CustomerID"]: r["Cluster"] for r in again.labels.collect()} == labels
    inertia = ((pts - means[lab]) ** 2).sum()
    assert res.inertia == pytest.approx(inertia, rel=1e-6)


def test_equally_good_starts_are_told_apart_by_seed_not_by_rounding():
    centers = np.zeros((2, 3))
    found = [kmeans.KMeansModel(2, seed, centers, inertia, 5, True)
             for seed, inertia in ((7, 64.28687794766348), (9, 64.28687794766347), (3, 70.0))]
    assert kmeans.best_models(found)[2].seed == 7


def test_cluster_sums_over_blocks_with_equally_near_centres(monkeypatch):
    monkeypatch.setattr(kmeans, "BLOCK_POINTS", 7)
    x = np.random.default_rng(5).integers(-2, 3, size=(100, 3)).astype(float)
    points = passes.Points(x, np.arange(100, dtype=np.uint64))
    centers = np.array([[1.0, 0, 0], [-1.0, 0, 0], [1.0, 0, 0]])
    own = kmeans.square_distances(x, centers).argmin(axis=1)
    sums, counts, cost, far = kmeans.cluster_sums(points, centers)
    assert counts.tolist() == np.bincount(own, minlength=3).tolist()
    assert np.allclose(sums, [x[own == i].sum(axis=0) for i in range(3)])
    assert cost == kmeans.square_distances(x, centers).min(axis=1).sum()
    assert far[0] == kmeans.square_distances(x, centers).min(axis=1).max()


def test_passes_over_points_of_one_file_use_all_cores(spark):
    def task_number(points):
        return {TaskContext.get().partitionId()}

    points = as_frame(spark, blobs(30, [0, 4], 0.5, 3)).coalesce(1)
    with passes.PointTable(points, features.FEATURES) as table:
        parts = table.answer({0: passes.Question(task_number, set.union)})[0]
    assert len(parts) == spark.sparkContext.defaultParallelism


def test_tier_names_follow_mean_monetary(spark):
    labels = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2), ("d", 3)],
                                   "CustomerID string, Cluster int")
    rfm = spark.createDataFrame([("a", 1, 1, 50.0), ("b", 1, 1, 5.0), ("c", 1, 1, 500.0),
                                 ("d", 1, 1, 70.0)],
                                "CustomerID string, Recency int, Frequency int, Monetary double")
    got = {r["Cluster"]: r["KMeans_Label"] for r in
           clustering.cluster_tiers(labels, rfm, 4).collect()}
    assert got == {1: "Inactive", 0: "Regular", 3: "VIP Regulars", 2: "Super VIPs"}


def test_gmm_probabilities(spark):
    df = as_frame(spark, blobs(40, [0, 5, 10, 15], 0.7, 5))
    res = clustering.gmm_fit(df, 4, 42, 2)
    rows = res.labels.collect()
    assert all(0.25 <= r["probability"] <= 1.0 + 1e-12 for r in rows)
    assert {r["GMM_Cluster"] for r in rows} <= {0, 1, 2, 3}
    bic, aic = res.model.information(len(rows))
    p = 4 * 3 + 4 * 6 + 3
    assert aic == pytest.approx(2 * p - 2 * res.log_likelihood)
    assert bic == pytest.approx(p * math.log(len(rows)) - 2 * res.log_likelihood)


def test_batched_em_log_likelihood_and_partitioning(spark, monkeypatch):
    pts = blobs(40, [0, 5, 10, 15], 0.7, 5)
    df = as_frame(spark, pts)
    one = clustering.gmm_fit(df.repartition(1), 4, 42, 5)
    monkeypatch.setattr(passes, "IN_TASK_POINTS", 0)    # from here on, passes over the table
    many = clustering.gmm_fit(df.repartition(6), 4, 42, 5)
    assert one.log_likelihood == pytest.approx(many.log_likelihood, rel=1e-9)
    g = one.model
    # The reported log-likelihood is the mixture density at the fitted parameters.
    dens = np.zeros(len(pts))
    for w, mu, cov in zip(g.weights, g.means, g.covs):
        diff = pts - mu
        inv = np.linalg.inv(cov)
        q = np.einsum("ni,ij,nj->n", diff, inv, diff)
        dens += w * np.exp(-0.5 * q) / np.sqrt((2 * np.pi) ** 3 * np.linalg.det(cov))
    assert one.log_likelihood == pytest.approx(np.log(dens).sum(), rel=1e-9)
    assert g.weights.sum() == pytest.approx(1.0)
    ml = clustering.spark_ml_gmm_fit(df, 4, 42, 5)
    assert one.log_likelihood >= ml.log_likelihood - 1e-6 * abs(ml.log_likelihood)


def test_em_survives_repeated_points(spark):
    rng = np.random.default_rng(2)
    pts = np.vstack([np.zeros((30, 3)), rng.normal(3, 1, (30, 3)), np.full((10, 3), 7.0)])
    res = clustering.gmm_fit(as_frame(spark, pts), 4, 42, 3)
    assert np.isfinite(res.log_likelihood)
    assert all(0.25 <= r["probability"] <= 1.0 + 1e-9 for r in res.labels.collect())


def _yj_ll(x, lam):
    y = np.where(x >= 0, ((x + 1) ** lam - 1) / lam if lam != 0 else np.log1p(x),
                 -((1 - x) ** (2 - lam) - 1) / (2 - lam))
    return -len(x) / 2 * np.log(y.var()) + (lam - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))


def test_yeo_johnson_exponent_is_a_maximum(spark):
    rng = np.random.default_rng(9)
    rows = [(f"c{i}", int(r), int(f), float(m)) for i, (r, f, m) in
            enumerate(zip(rng.integers(0, 700, 300), rng.geometric(0.2, 300),
                          rng.lognormal(6, 1.5, 300)))]
    rfm = spark.createDataFrame(rows, "CustomerID string, Recency int, Frequency int, "
                                      "Monetary double")
    lam = features.fit_yeo_johnson(rfm)
    for metric, idx in (("Recency", 1), ("Frequency", 2), ("Monetary", 3)):
        x = np.array([r[idx] for r in rows], dtype=float)
        best = lam[metric]
        assert _yj_ll(x, best) >= _yj_ll(x, best + 1e-3) - 1e-9
        assert _yj_ll(x, best) >= _yj_ll(x, best - 1e-3) - 1e-9
    feats = features.yeo_johnson_features(rfm, lam)
    stats = feats.agg(F.avg("f_monetary"), F.stddev_pop("f_monetary")).first()
    assert abs(stats[0]) < 1e-9 and stats[1] == pytest.approx(1.0)


@pytest.mark.parametrize("in_task, merged", [(1000, 64), (0, 64), (0, 2)])
def test_kmeans_ignores_partitioning_and_matches_spark_ml(spark, monkeypatch, in_task, merged):
    monkeypatch.setattr(passes, "IN_TASK_POINTS", in_task)
    monkeypatch.setattr(passes, "MERGED_ANSWERS", merged)
    pts = blobs(25, [0, 4, 8], 0.6, 11)
    df = as_frame(spark, pts)
    one = clustering.kmeans_fits(df.repartition(1), [3], seed=42, n_init=4)[3]
    many = clustering.kmeans_fits(df.repartition(7), [3], seed=42, n_init=4)[3]
    assert one.seed == many.seed and one.inertia == pytest.approx(many.inertia, rel=1e-9)
    labels_one = {r["CustomerID"]: r["Cluster"] for r in one.labels.collect()}
    labels_many = {r["CustomerID"]: r["Cluster"] for r in many.labels.collect()}
    assert labels_one == labels_many
    ml = clustering.spark_ml_kmeans_fits(df, [3], seed=42, n_init=4)[3]
    assert one.inertia == pytest.approx(ml.inertia, rel=1e-6)


def test_standardized_constant_feature_is_zero(spark):
    rfm = spark.createDataFrame([("a", 5, 1, 2.0), ("b", 5, 2, 4.0)],
                                "CustomerID string, Recency int, Frequency int, Monetary double")
    got = {r["CustomerID"]: r["f_recency"] for r in features.log_features(rfm).collect()}
    assert got == {"a": 0.0, "b": 0.0}


def test_emptied_cluster_moves_to_the_farthest_point(monkeypatch):
    pts = blobs(20, [0, 4, 8], 0.3, 12)
    far_off = np.array([[0.0] * 3, [0.1] * 3, [1000.0] * 3])    # no point is nearest to the last

    def start(k, seed):
        return far_off
        yield

    monkeypatch.setattr(kmeans, "start_centers", start)
    points = passes.Points(pts, np.arange(60, dtype=np.uint64))
    (model,) = passes.fit_in_memory([kmeans.kmeans(3, 1)], points)
    assert model.converged and np.bincount(model.labels(pts)).tolist() == [20, 20, 20]


def test_stored_kmeans_model_labels_buyers_as_the_fit_did(spark, tmp_path):
    rng = np.random.default_rng(13)
    rfm = spark.createDataFrame(
        [(f"c{i}", int(r), int(f), float(m)) for i, (r, f, m) in enumerate(zip(
            rng.integers(0, 700, 200), rng.geometric(0.3, 200), rng.lognormal(5, 2, 200)))],
        "CustomerID string, Recency int, Frequency int, Monetary double")
    fit = clustering.kmeans_fits(features.log_features(rfm), [4], 42, 2)[4]
    tiers = clustering.cluster_tiers(fit.labels, rfm, 4)
    clustering.kmeans_model_table(fit.model, rfm, tiers).write.parquet(str(tmp_path / "model"))
    model = spark.read.parquet(str(tmp_path / "model"))
    again = clustering.label_buyers(rfm, model).select("CustomerID", "Cluster",
                                                       "KMeans_Label").collect()
    expected = clustering.kmeans_clusters(fit.labels, rfm, 4).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, expected))
    newcomer = spark.createDataFrame([("new", 1, 900, 1e7)], rfm.schema)
    assert clustering.label_buyers(newcomer, model).first()["KMeans_Label"] == "Super VIPs"


def test_mixture_starts_say_whether_they_converged():
    points = passes.Points(blobs(60, [0, 3, 6, 9], 0.9, 14), np.arange(240, dtype=np.uint64))
    whole, cut = passes.fit_in_memory(
        [mixtures.mixture(4, 42), mixtures.mixture(4, 42, max_passes=3)], points)
    assert whole.converged and not cut.converged and cut.passes <= 4
    assert whole.log_likelihood > cut.log_likelihood


def test_exponent_search_widens_beyond_its_first_grid():
    z = np.random.default_rng(15).normal(10, 1, 2000)
    x = np.stack([z ** (1 / 25) - 1, np.zeros(2000), z], axis=1)
    h = np.arange(2000, dtype=np.uint64)
    (found,) = passes.fit_in_memory([features.best_exponents()], passes.Points(x, h))
    assert found[0] > 12 and found[1] == 1.0
    for lam in (found[0] - 0.01, found[0] + 0.01):
        assert _yj_ll(x[:, 0], found[0]) >= _yj_ll(x[:, 0], lam)
