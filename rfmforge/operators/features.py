"""Clustering features: standardized log / raw / Yeo-Johnson transforms of R, F and M.

Standardizing uses the population standard deviation (divisor n); a constant feature becomes 0.
The Yeo-Johnson exponent per feature maximizes the profile log-likelihood
    LL(l) = -n/2 * ln(var_pop(y_l(x))) + (l - 1) * sum(sign(x) * ln(1 + |x|)).
A whole grid of exponents for all three features is evaluated in a single pass over the buyers. The
grid is then narrowed around the best exponent, or widened where that lies on its edge.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmforge.operators.passes import Fit, Points, PointTable, Question, added

FEATURES = ["f_recency", "f_frequency", "f_monetary"]
METRICS = ["Recency", "Frequency", "Monetary"]

# Exponent search: width of the first grid around 0, points of a grid, width at which it ends.
FIRST_WIDTH = 20.0
GRID_POINTS = 41
LAST_WIDTH = 1e-4
MOST_GRIDS = 60


def standardize(df: DataFrame, columns: dict[str, Column], keep: list[str]) -> DataFrame:
    """Each expression minus its mean over all rows, divided by its population std (0 if 0)."""
    named = df.select(*keep, *(expr.cast("double").alias(f"_x_{name}")
                               for name, expr in columns.items()))
    stats = named.agg(*[F.avg(f"_x_{n}").alias(f"_m_{n}") for n in columns],
                      *[F.stddev_pop(f"_x_{n}").alias(f"_s_{n}") for n in columns])
    out = []
    for n in columns:
        x, m, s = F.col(f"_x_{n}"), F.col(f"_m_{n}"), F.col(f"_s_{n}")
        out.append(F.when(s > 0, (x - m) / s).otherwise(F.lit(0.0)).alias(n))
    return named.join(F.broadcast(stats), how="inner").select(*keep, *out)


def log_metrics() -> dict[str, Column]:
    """Recency as is, ln(1 + Frequency), ln(1 + Monetary)."""
    return {"f_recency": F.col("Recency"), "f_frequency": F.log1p(F.col("Frequency")),
            "f_monetary": F.log1p(F.col("Monetary"))}


def feature_scale(rfm: DataFrame, columns: dict[str, Column]) -> list[tuple[float, float]]:
    """Mean and population standard deviation behind each standardized feature."""
    row = rfm.agg(*(f(x.cast("double")) for x in columns.values() for f in (F.avg, F.stddev_pop)))
    values = list(row.first())
    return list(zip(values[::2], values[1::2]))


def log_features(rfm: DataFrame) -> DataFrame:
    """Recency as is, ln(1 + Frequency), ln(1 + Monetary); each standardized."""
    return standardize(rfm, log_metrics(), ["CustomerID"])


def raw_features(rfm: DataFrame) -> DataFrame:
    return standardize(rfm, {"f_recency": F.col("Recency"), "f_frequency": F.col("Frequency"),
                             "f_monetary": F.col("Monetary")}, ["CustomerID"])


def yeo_johnson(x: Column, lam: float) -> Column:
    """Yeo-Johnson power transform of x with exponent ``lam``."""
    x = x.cast("double")
    if abs(lam) < 1e-12:
        pos = F.log1p(x)
    else:
        pos = (F.pow(x + 1.0, F.lit(lam)) - 1.0) / lam
    if abs(lam - 2.0) < 1e-12:
        neg = -F.log1p(-x)
    else:
        neg = -(F.pow(1.0 - x, F.lit(2.0 - lam)) - 1.0) / (2.0 - lam)
    return F.when(x >= 0, pos).otherwise(neg)


def power(x: np.ndarray, lam: float) -> np.ndarray:
    """``yeo_johnson`` of an array."""
    away = np.abs(x)
    with np.errstate(over="ignore"):
        up = np.log1p(away) if abs(lam) < 1e-12 else (np.power(away + 1, lam) - 1) / lam
        lam = 2 - lam
        down = np.log1p(away) if abs(lam) < 1e-12 else (np.power(away + 1, lam) - 1) / lam
    return np.where(x >= 0, up, -down)


def power_moments(points: Points, grids: np.ndarray) -> tuple:
    """Number, means and summed squared deviations of every feature under its grid of exponents."""
    n, mean, squares = np.zeros((len(grids), 1)), np.zeros(grids.shape), np.zeros(grids.shape)
    for f, grid in enumerate(grids):
        x = points.x[:, f][~np.isnan(points.x[:, f])]
        if len(x):
            n[f] = len(x)
            for i, lam in enumerate(grid):
                y = power(x, lam)
                with np.errstate(invalid="ignore", over="ignore"):
                    mean[f, i] = y.mean()
                    squares[f, i] = np.square(y - mean[f, i]).sum()
    return n, mean, squares


def merged_moments(a: tuple, b: tuple) -> tuple:
    n = a[0] + b[0]
    with np.errstate(invalid="ignore", over="ignore"):
        gap = b[1] - a[1]
        share = b[0] / np.maximum(n, 1)
        return n, a[1] + gap * share, a[2] + b[2] + gap * gap * a[0] * share


def signed_logs(points: Points) -> tuple:
    return (np.nansum(np.sign(points.x) * np.log1p(np.abs(points.x)), axis=0),)


def best_exponents() -> Fit:
    """Maximum-likelihood Yeo-Johnson exponent of every feature; 1 where a feature is constant."""
    (logs,) = yield Question(signed_logs, added)
    best, width = np.zeros(len(logs)), np.full(len(logs), FIRST_WIDTH)
    for _ in range(MOST_GRIDS):
        if (width < LAST_WIDTH).all():
            break
        grids = best[:, None] + width[:, None] * np.linspace(-0.5, 0.5, GRID_POINTS)
        n, _, squares = yield Question(power_moments, merged_moments, (grids,))
        with np.errstate(divide="ignore", invalid="ignore"):
            likelihood = (-n / 2 * np.log(squares / n) + (grids - 1) * logs[:, None])
        usable = np.isfinite(likelihood) & (squares > 0)
        likelihood[~usable] = -np.inf
        first = likelihood.argmax(axis=1)
        found = usable.any(axis=1)
        best = np.where(found, grids[np.arange(len(grids)), first], 1.0)
        edge = (first == 0) | (first == GRID_POINTS - 1)
        width = np.where(found, width * np.where(edge, 2.0, 2.0 / (GRID_POINTS - 1)), 0.0)
    return best


def fit_yeo_johnson(rfm: DataFrame, metrics: list[str] = METRICS) -> dict[str, float]:
    """Maximum-likelihood exponent per metric."""
    with PointTable(rfm, metrics) as table:
        (best,) = table.fit(best_exponents)
        return dict(zip(metrics, best.tolist()))


def yeo_johnson_features(rfm: DataFrame, lambdas: dict[str, float] | None = None) -> DataFrame:
    """Yeo-Johnson transform with fitted exponents, standardized, exponents on every row."""
    lam = lambdas or fit_yeo_johnson(rfm)
    feats = standardize(rfm, {f: yeo_johnson(F.col(m), lam[m]) for f, m in zip(FEATURES, METRICS)},
                        ["CustomerID"])
    return feats.select("CustomerID", *FEATURES,
                        *[F.lit(float(lam[m])).alias(f"lambda_{m.lower()}") for m in METRICS])


def with_vector(features: DataFrame, out: str = "features") -> DataFrame:
    """Feature columns as one ML vector column (for Spark ML estimators)."""
    return features.withColumn(out, array_to_vector(F.array(*[F.col(c) for c in FEATURES])))
