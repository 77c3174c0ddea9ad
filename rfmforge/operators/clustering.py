"""K-Means and Gaussian-mixture clustering of buyers, and the tier views on top.

Several seeded starts are fitted and the best kept (least inertia for K-Means, largest total
log-likelihood for the mixture). All starts (and, for K-Means, all k) are fitted together (see
``passes``). The Spark ML equivalents -- one ``KMeans`` / ``GaussianMixture`` fit per start,
submitted from a thread pool -- are kept as ``spark_ml_kmeans_fits`` and ``spark_ml_gmm_fit``.

A fitted K-Means model is kept as a small table with its scaler, so that later buyers can be placed
in the same tiers.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rfmforge.operators import kmeans, mixtures
from rfmforge.operators.cluster_quality import hopkins, labeling_quality
from rfmforge.operators.features import FEATURES, feature_scale, log_features, log_metrics, with_vector
from rfmforge.operators.passes import PointTable
from rfmforge.session import ship_package

# Names of K-Means clusters by rising mean Monetary when k = 4.
TIER_NAMES_K4 = ["Inactive", "Regular", "VIP Regulars", "Super VIPs"]

SPARK_ML_GMM_TOL = 1e-3
SPARK_ML_GMM_ROUNDS = 100
FIT_THREADS = 8


@dataclass
class KMeansResult:
    k: int
    seed: int
    inertia: float
    model: object
    labels: DataFrame  # CustomerID, Cluster


@dataclass
class GmmResult:
    k: int
    seed: int
    log_likelihood: float
    model: object
    labels: DataFrame  # CustomerID, GMM_Cluster, probability
    starts: list[mixtures.Mixture] | None = None


def _fit_all(fits):
    with ThreadPoolExecutor(max_workers=FIT_THREADS) as pool:
        return list(pool.map(lambda f: f(), fits))


def labeled_points(features: DataFrame, models: dict[str, kmeans.KMeansModel | mixtures.Mixture]
                   ) -> DataFrame:
    """CustomerID, the features, and each buyer's cluster under every named model."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                x = rows[FEATURES].to_numpy(dtype=float)
                yield rows.assign(**{name: m.labels(x) for name, m in models.items()})

    ship_package(features.sparkSession)
    points = features.select("CustomerID", *(F.col(c).cast("double") for c in FEATURES))
    schema = ", ".join(f"{name} int" for name in models)
    return points.mapInPandas(run, "CustomerID string, "
                              + ", ".join(f"{c} double" for c in FEATURES) + ", " + schema)


def kmeans_fits(features: DataFrame, ks: list[int], seed: int = 42, n_init: int = 10
                ) -> dict[int, KMeansResult]:
    """Best of ``n_init`` seeded K-Means starts for every k (seeds seed, seed+1, ...)."""
    with PointTable(features, FEATURES) as table:
        best = kmeans.best_models(table.fit(*kmeans.starts(ks, seed, n_init)))
    return {k: KMeansResult(k, m.seed, m.inertia, m, labeled_points(features, {"Cluster": m})
                            .select("CustomerID", "Cluster")) for k, m in best.items()}


EVALUATION_SCHEMA = "k int, inertia double, silhouette double, davies_bouldin double"
COMPARISON_SCHEMA = ("algorithm string, transform string, silhouette double, "
                     "davies_bouldin double, hopkins double, bic double, aic double")


def evaluate_ks(features: DataFrame, fits: dict[int, KMeansResult]) -> DataFrame:
    """Inertia, silhouette and Davies-Bouldin index of the kept model for every k."""
    names = {f"c{k}": fit.model for k, fit in fits.items()}
    quality = labeling_quality(labeled_points(features, names), list(names))
    return features.sparkSession.createDataFrame(
        [(k, fits[k].inertia, *both) for k, both in zip(fits, quality)], EVALUATION_SCHEMA)


def comparison_rows(transform: str, n: int, hopkins_value: float, gmm: mixtures.Mixture,
                    quality: list[tuple[float, float]]) -> list[tuple]:
    """Rows of the K-Means and the mixture labels of one transform, from their ``quality``."""
    return [("kmeans", transform, *quality[0], hopkins_value, None, None),
            ("gmm", transform, *quality[1], hopkins_value, *map(float, gmm.information(n)))]


def compare_algorithms(fitted: dict[str, tuple[DataFrame, KMeansResult, GmmResult]],
                       seed: int = 42) -> DataFrame:
    """Quality of both algorithms for every transform: (features, K-Means, mixture) by name."""
    rows = []
    for transform, (features, km, gmm) in fitted.items():
        points = labeled_points(features, {"km": km.model, "gm": gmm.model})
        statistic, _ = hopkins(features, seed)
        rows += comparison_rows(transform, features.count(), statistic, gmm.model,
                                labeling_quality(points, ["km", "gm"]))
    return features.sparkSession.createDataFrame(rows, COMPARISON_SCHEMA)


def spark_ml_kmeans_fits(features: DataFrame, ks: list[int], seed: int = 42, n_init: int = 10
                         ) -> dict[int, KMeansResult]:
    """The same search with one Spark ML ``KMeans`` fit per (k, start), run from a thread pool."""
    vec = with_vector(features).select("CustomerID", "features").persist()
    vec.count()

    def fit(k: int, s: int):
        def run():
            model = KMeans(k=k, seed=s, maxIter=kmeans.MAX_ROUNDS, tol=0.0,
                           featuresCol="features", predictionCol="Cluster").fit(vec)
            return k, s, float(model.summary.trainingCost), model
        return run

    results = _fit_all([fit(k, seed + i) for k in ks for i in range(n_init)])
    best: dict[int, KMeansResult] = {}
    for k, s, cost, model in results:
        cur = best.get(k)
        if cur is None or cost < cur.inertia or (cost == cur.inertia and s < cur.seed):
            best[k] = KMeansResult(k, s, cost, model, None)
    for res in best.values():
        res.labels = res.model.transform(vec).select(
            "CustomerID", F.col("Cluster").cast("int").alias("Cluster"))
    return best


def tier_names(centers: DataFrame, k: int, by: tuple[str, ...] = ()) -> DataFrame:
    """Cluster -> tier_rank (1 = lowest mean Monetary) and name; k rows for each group in ``by``."""
    w = Window.partitionBy(*by).orderBy(F.col("mean_monetary").asc(), F.col("Cluster").asc())
    ranked = centers.withColumn("tier_rank", F.row_number().over(w).cast("int"))
    if k == 4:
        name = F.element_at(F.array(*[F.lit(n) for n in TIER_NAMES_K4]), F.col("tier_rank"))
    else:
        name = F.concat(F.lit("Tier "), F.col("tier_rank").cast("string"))
    return ranked.withColumn("KMeans_Label", name)


def cluster_tiers(labels: DataFrame, rfm: DataFrame, k: int, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per cluster: mean Monetary, tier rank and tier name."""
    means = labels.join(rfm.select(*by, "CustomerID", "Monetary"), [*by, "CustomerID"]) \
        .groupBy(*by, "Cluster").agg(F.avg("Monetary").alias("mean_monetary"))
    return tier_names(means, k, by).select(*by, "Cluster", "mean_monetary", "tier_rank",
                                           "KMeans_Label")


def kmeans_clusters(labels: DataFrame, rfm: DataFrame, k: int) -> DataFrame:
    tiers = cluster_tiers(labels, rfm, k).select("Cluster", "KMeans_Label")
    return labels.join(F.broadcast(tiers), "Cluster").select("CustomerID", "Cluster",
                                                             "KMeans_Label")


def kmeans_model_table(model: kmeans.KMeansModel, rfm: DataFrame, tiers: DataFrame) -> DataFrame:
    """The model as a table of k rows: cluster, tier, centre, and the scaler of the log features."""
    scale = feature_scale(rfm, log_metrics())
    centers = rfm.sparkSession.createDataFrame(
        [(i, center) for i, center in enumerate(model.centers.tolist())],
        "Cluster int, center array<double>")
    return centers.join(tiers.select("Cluster", "KMeans_Label"), "Cluster").withColumns({
        "means": F.array(*(F.lit(m) for m, _ in scale)),
        "deviations": F.array(*(F.lit(s) for _, s in scale))})


def fit_tier_model(rfm: DataFrame, k: int = 4, seed: int = 42, n_init: int = 10) -> DataFrame:
    """K-Means on the log features of ``rfm``, as a ``kmeans_model_table``."""
    fit = kmeans_fits(log_features(rfm), [k], seed, n_init)[k]
    return kmeans_model_table(fit.model, rfm, cluster_tiers(fit.labels, rfm, k))


def label_buyers(rfm: DataFrame, model: DataFrame) -> DataFrame:
    """Cluster and tier of any buyers under a ``kmeans_model_table``.

    Returns CustomerID, the features scaled as the model's buyers were, Centre (that of the nearest
    cluster), Cluster and KMeans_Label.
    """
    whole = model.agg(F.collect_list(F.struct("Cluster", "KMeans_Label", "center")).alias("_tiers"),
                      F.first("means").alias("_m"), F.first("deviations").alias("_s"))
    scaled = {name: F.when(F.get("_s", F.lit(i)) > 0, (x.cast("double") - F.get("_m", F.lit(i)))
                           / F.get("_s", F.lit(i))).otherwise(0.0)
              for i, (name, x) in enumerate(log_metrics().items())}

    def distance(center: Column) -> Column:
        return F.aggregate(F.zip_with(F.array(*scaled), center, lambda a, b: (a - b) * (a - b)),
                           F.lit(0.0), lambda total, d: total + d)

    nearest = F.array_min(F.transform("_tiers", lambda t: F.struct(
        distance(t["center"]).alias("distance"), t["Cluster"].alias("Cluster"),
        t["KMeans_Label"].alias("KMeans_Label"), t["center"].alias("Centre"))))
    return (rfm.join(F.broadcast(whole), how="inner").select("CustomerID", "_tiers", *(
        x.alias(name) for name, x in scaled.items()))
        .withColumn("_tier", nearest)
        .select("CustomerID", *scaled, "_tier.Centre", "_tier.Cluster", "_tier.KMeans_Label"))


def gmm_fit(features: DataFrame, k: int = 4, seed: int = 42, n_init: int = 5) -> GmmResult:
    """Best of ``n_init`` seeded full-covariance Gaussian mixtures by total log-likelihood."""
    with PointTable(features, FEATURES) as table:
        fitted = table.fit(*mixtures.starts(k, seed, n_init))
    best = mixtures.best_mixture(fitted)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                share = best.probabilities(rows[FEATURES].to_numpy(dtype=float))
                yield pd.DataFrame({"CustomerID": rows["CustomerID"],
                                    "GMM_Cluster": share.argmax(axis=1),
                                    "probability": share.max(axis=1)})

    labels = features.select("CustomerID", *(F.col(c).cast("double") for c in FEATURES)) \
        .mapInPandas(label, "CustomerID string, GMM_Cluster int, probability double")
    return GmmResult(k, best.seed, best.log_likelihood, best, labels, fitted)


def mixture_starts(fitted: dict[str, GmmResult], spark: SparkSession) -> DataFrame:
    """Every mixture start by transform: its likelihood, passes, and whether it converged."""
    return spark.createDataFrame(
        [(transform, m.seed, m.log_likelihood, m.passes, m.converged)
         for transform, result in fitted.items() for m in result.starts],
        "transform string, seed int, log_likelihood double, passes int, converged boolean")


def spark_ml_gmm_fit(features: DataFrame, k: int = 4, seed: int = 42, n_init: int = 5
                     ) -> GmmResult:
    """The same search with one Spark ML ``GaussianMixture`` fit per start."""
    vec = with_vector(features).select("CustomerID", "features").persist()
    vec.count()

    def fit(s: int):
        def run():
            model = GaussianMixture(k=k, seed=s, maxIter=SPARK_ML_GMM_ROUNDS, tol=SPARK_ML_GMM_TOL,
                                    featuresCol="features").fit(vec)
            return s, float(model.summary.logLikelihood), model
        return run

    results = _fit_all([fit(seed + i) for i in range(n_init)])
    s, ll, model = max(results, key=lambda r: (r[1], -r[0]))
    labels = model.transform(vec).select(
        "CustomerID", F.col("prediction").cast("int").alias("GMM_Cluster"),
        F.array_max(vector_to_array(F.col("probability"))).alias("probability"))
    return GmmResult(k, s, ll, model, labels)


def cluster_profile(clusters: DataFrame, rfm: DataFrame) -> DataFrame:
    return (clusters.join(rfm, "CustomerID").groupBy("KMeans_Label").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.sum("Monetary").alias("total_monetary"),
        F.avg("Recency").alias("avg_recency"),
        F.avg("Frequency").alias("avg_frequency"),
        F.avg("Monetary").alias("avg_monetary")))


def segment_cluster_crosstab(customers: DataFrame, clusters: DataFrame) -> DataFrame:
    """Segment x tier counts with 'All' margins (cube; grouping() tells totals from nulls)."""
    j = customers.select("CustomerID", "Segment").join(clusters, "CustomerID")
    cube = j.cube("Segment", "KMeans_Label").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.grouping("Segment").alias("_gs"), F.grouping("KMeans_Label").alias("_gk"))
    return cube.select(
        F.when(F.col("_gs") == 1, F.lit("All")).otherwise(F.col("Segment")).alias("Segment"),
        F.when(F.col("_gk") == 1, F.lit("All")).otherwise(F.col("KMeans_Label"))
        .alias("KMeans_Label"),
        "customers")


def segment_cluster_share(customers: DataFrame, clusters: DataFrame,
                          segment: str = "Champions", tier: str = "VIP Regulars",
                          top: int = 5) -> DataFrame:
    j = customers.select("CustomerID", "Segment").join(clusters, "CustomerID")
    cells = j.groupBy("Segment", "KMeans_Label").agg(F.count(F.lit(1)).alias("customers"))
    seg = cells.where(F.col("Segment") == segment)
    seg_total = seg.agg(F.sum("customers").alias("_t"))
    to_tier = seg.join(F.broadcast(seg_total), how="inner").select(
        F.lit("segment_to_tier").alias("direction"), "Segment", "KMeans_Label",
        F.col("customers").cast("long"), (F.col("customers") * 100.0 / F.col("_t")).alias("pct"))
    tier_cells = cells.where(F.col("KMeans_Label") == tier)
    tier_total = tier_cells.agg(F.sum("customers").alias("_t"))
    order = [F.col("customers").desc(), F.col("Segment").asc()]
    top_cells = tier_cells.orderBy(*order).limit(top)
    to_seg = top_cells.join(F.broadcast(tier_total), how="inner").select(
        F.lit("tier_to_segment").alias("direction"), "Segment", "KMeans_Label",
        F.col("customers").cast("long"), (F.col("customers") * 100.0 / F.col("_t")).alias("pct"))
    return to_tier.unionByName(to_seg)


def cluster_vs_segment(customers: DataFrame, clusters: DataFrame, top: int = 4) -> DataFrame:
    j = customers.select("CustomerID", "Segment", "Monetary").join(clusters, "CustomerID")
    tiers = j.groupBy("KMeans_Label").agg(F.count(F.lit(1)).cast("long").alias("customers"),
                                          F.sum("Monetary").alias("revenue")) \
        .select(F.lit("kmeans").alias("grouping"), F.col("KMeans_Label").alias("name"),
                "customers", "revenue")
    segs = customers.groupBy("Segment").agg(F.count(F.lit(1)).cast("long").alias("customers"),
                                            F.sum("Monetary").alias("revenue"))
    top_segs = segs.orderBy(F.col("revenue").desc(), F.col("Segment").asc()).limit(top) \
        .select(F.lit("rfm").alias("grouping"), F.col("Segment").alias("name"), "customers",
                "revenue")
    return tiers.unionByName(top_segs)
