"""Named clustering jobs: features, K-Means and mixture fits, quality measures, tier views.

Each takes (spark, input folder) and returns a DataFrame; fitted stages are kept in the session's
analysis context so that the tier views reuse one K-Means fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmforge.operators import cluster_quality, clustering, features
from rfmforge.plans.context import AnalysisContext, context
from rfmforge.session import checkpointed

K = 4
SEED = 42
KMEANS_STARTS = 10
GMM_STARTS = 5
EVALUATION_KS = list(range(2, 16))
MIN_EVALUATION_BUYERS = 16
SAMPLED_SILHOUETTE_SIZE = 2000


def _log_features(ctx: AnalysisContext) -> DataFrame:
    return ctx.stage("log_features",
                     lambda: checkpointed(features.log_features(ctx.rfm()), "log_features"))


def _yj_lambdas(ctx: AnalysisContext) -> dict[str, float]:
    return ctx.stage("yj_lambdas", lambda: features.fit_yeo_johnson(ctx.rfm()))


def _yj_features(ctx: AnalysisContext) -> DataFrame:
    return ctx.stage("yj_features", lambda: checkpointed(
        features.yeo_johnson_features(ctx.rfm(), _yj_lambdas(ctx)), "yj_features"))


def _kmeans(ctx: AnalysisContext, transform: str = "log") -> clustering.KMeansResult:
    def build():
        feats = _log_features(ctx) if transform == "log" else _yj_features(ctx)
        res = clustering.kmeans_fits(feats, [K], SEED, KMEANS_STARTS)[K]
        res.labels = checkpointed(res.labels, f"kmeans_{transform}")
        return res
    return ctx.stage(f"kmeans_{transform}", build)


def _kmeans_clusters(ctx: AnalysisContext) -> DataFrame:
    return ctx.stage("kmeans_clusters", lambda: checkpointed(
        clustering.kmeans_clusters(_kmeans(ctx).labels, ctx.rfm(), K), "kmeans_clusters"))


def _gmm(ctx: AnalysisContext, transform: str) -> clustering.GmmResult:
    def build():
        feats = _log_features(ctx) if transform == "log" else _yj_features(ctx)
        res = clustering.gmm_fit(feats, K, SEED, GMM_STARTS)
        res.labels = checkpointed(res.labels, f"gmm_{transform}")
        return res
    return ctx.stage(f"gmm_{transform}", build)


def _segment_points(ctx: AnalysisContext) -> DataFrame:
    return _log_features(ctx).join(ctx.customers().select("CustomerID", "Segment"), "CustomerID")


# Features ------------------------------------------------------------------------------------
def log_features(spark: SparkSession, folder: str) -> DataFrame:
    return _log_features(context(spark, folder))


def raw_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.raw_features(context(spark, folder).rfm())


def yeo_johnson_features(spark: SparkSession, folder: str) -> DataFrame:
    return _yj_features(context(spark, folder))


# Quality of the rule segments ----------------------------------------------------------------
def silhouette(spark: SparkSession, folder: str) -> DataFrame:
    ctx = context(spark, folder)
    points = _segment_points(ctx)
    (value,), _, n = cluster_quality.silhouettes(points, ["Segment"])
    labels = points.select("Segment").distinct().count()
    return spark.createDataFrame([(value, labels, n)],
                                 "silhouette double, labels int, buyers bigint")


def silhouette_sampled(spark: SparkSession, folder: str) -> DataFrame:
    ctx = context(spark, folder)
    (value,), used, n = cluster_quality.silhouettes(_segment_points(ctx), ["Segment"],
                                                    sample=SAMPLED_SILHOUETTE_SIZE, seed=SEED)
    return spark.createDataFrame([(value, used, n)],
                                 "silhouette_estimate double, sample_size bigint, buyers bigint")


def davies_bouldin(spark: SparkSession, folder: str) -> DataFrame:
    value, labels = cluster_quality.davies_bouldin(_segment_points(context(spark, folder)),
                                                   "Segment")
    return spark.createDataFrame([(value, labels)], "davies_bouldin double, labels int")


def hopkins(spark: SparkSession, folder: str) -> DataFrame:
    value, m = cluster_quality.hopkins(_log_features(context(spark, folder)), SEED)
    return spark.createDataFrame([(value, m)], "hopkins double, m int")


# K-Means -------------------------------------------------------------------------------------
def kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return _kmeans_clusters(context(spark, folder))


def _evaluation(ctx: AnalysisContext) -> DataFrame:
    def build():
        feats = _log_features(ctx)
        n = feats.count()
        if n < MIN_EVALUATION_BUYERS:
            raise ValueError(f"k evaluation needs at least {MIN_EVALUATION_BUYERS} buyers, "
                             f"got {n}")
        return clustering.evaluate_ks(
            feats, clustering.kmeans_fits(feats, EVALUATION_KS, SEED, KMEANS_STARTS))
    return ctx.stage("kmeans_evaluation", build)


def kmeans_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    return _evaluation(context(spark, folder))


def best_k(spark: SparkSession, folder: str) -> DataFrame:
    ev = _evaluation(context(spark, folder))
    return ev.agg(
        F.min_by("k", F.struct(-F.col("silhouette"), F.col("k"))).alias("k_by_silhouette"),
        F.max("silhouette").alias("silhouette"),
        F.min_by("k", F.struct(F.col("davies_bouldin"), F.col("k"))).alias("k_by_davies_bouldin"),
        F.min("davies_bouldin").alias("davies_bouldin"))


def cluster_tiers(spark: SparkSession, folder: str) -> DataFrame:
    ctx = context(spark, folder)
    return clustering.cluster_tiers(_kmeans(ctx).labels, ctx.rfm(), K)


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    ctx = context(spark, folder)
    return clustering.cluster_profile(_kmeans_clusters(ctx), ctx.rfm())


def segment_cluster_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    ctx = context(spark, folder)
    return clustering.segment_cluster_crosstab(ctx.customers(), _kmeans_clusters(ctx))


def segment_cluster_share(spark: SparkSession, folder: str) -> DataFrame:
    ctx = context(spark, folder)
    return clustering.segment_cluster_share(ctx.customers(), _kmeans_clusters(ctx))


def cluster_vs_segment(spark: SparkSession, folder: str) -> DataFrame:
    ctx = context(spark, folder)
    return clustering.cluster_vs_segment(ctx.customers(), _kmeans_clusters(ctx))


# Gaussian mixture and comparison -------------------------------------------------------------
def gmm_clusters(spark: SparkSession, folder: str) -> DataFrame:
    ctx = context(spark, folder)
    parts = [_gmm(ctx, t).labels.select(F.lit(name).alias("transform"), "CustomerID",
                                        "GMM_Cluster", "probability")
             for t, name in (("log", "log"), ("yj", "yeo-johnson"))]
    return parts[0].unionByName(parts[1])


def algorithm_comparison(spark: SparkSession, folder: str) -> DataFrame:
    ctx = context(spark, folder)
    return ctx.stage("algorithm_comparison", lambda: clustering.compare_algorithms({
        "log": (_log_features(ctx), _kmeans(ctx, "log"), _gmm(ctx, "log")),
        "yeo-johnson": (_yj_features(ctx), _kmeans(ctx, "yj"), _gmm(ctx, "yj"))}, SEED))
