"""Global ranks and exact quantiles without moving every row into one partition.

``row_number().over(Window.orderBy(...))`` sends all rows to a single task. Here the rows are
range-partitioned on the order keys and sorted inside each partition; the generated
``monotonically_increasing_id`` then carries (partition index, position in partition). The row
count of each partition -- one small row per partition -- gives prefix offsets that are joined
back by broadcast, so rank = offset of the partition + position + 1.

Range bounds come from a fresh sample in every job, so two jobs over the same input may cut it
differently. The sorted rows are therefore written once together with their positions, and both
the partition counts and the ranks are taken from that table.

Exact quantiles need only one or two order statistics each, so they avoid the full sort: a
selection narrows the candidate range with approximate-quantile sketches and counting passes
until at most ``SELECT_LIMIT`` values remain (see ``kth_smallest``).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmforge.session import checkpointed

_ROW_BITS = 33  # monotonically_increasing_id: partition index in the upper bits


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1..n in the total order ``order`` (a row_number over all rows).

    ``order`` must be a total order for a unique answer (end it with a key column).
    """
    ordered = checkpointed(df.repartitionByRange(_partitions(df, num_partitions), *order)
                           .sortWithinPartitions(*order)
                           .withColumn("_mid", F.monotonically_increasing_id()), "ranked")
    with_part = ordered.withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
    # One row per non-empty partition: bounded by the partition count, safe to broadcast.
    counts = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (with_part.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, F.col("_offset") + local + 1)
            .drop("_mid", "_part", "_offset"))


def quantile_positions(n: int, probs: list[float]) -> list[tuple[int, Fraction]]:
    """For each p: (lo, frac) with p*(n-1) = lo + frac, computed exactly."""
    out = []
    for p in probs:
        pos = Fraction(str(p)) * (n - 1)
        lo = pos.numerator // pos.denominator
        out.append((lo, pos - lo))
    return out


SELECT_LIMIT = 100_000  # values a selection step may bring to the driver
SELECT_MIN_WIDTH = 1e-4


def kth_smallest(values: DataFrame, k: int, n: int, limit: int = SELECT_LIMIT) -> float:
    """Exact k-th smallest (0-based) of the single column ``_v`` holding ``n`` values.

    Selection by narrowing: while the candidate range holds more than ``limit`` values, an
    approximate quantile sketch proposes a narrow bracket around the target rank and one
    counting pass places the target left of, on, inside or right of it. Each round is a few
    scans and shrinks the range by thousands; only the final range (at most ``limit`` values)
    reaches the driver. A value repeated a third of all rows ends the search as soon as the
    target falls on it.
    """
    v = F.col("_v")
    cond = F.lit(True)
    offset, size = 0, n
    while size > limit:
        r = k - offset
        sub = values.where(cond)
        width = max(limit / (4.0 * size), SELECT_MIN_WIDTH)
        frac = r / size
        a, b = sub.approxQuantile("_v", [max(0.0, frac - width), min(1.0, frac + width)],
                                  width / 4)
        c = sub.agg(F.count_if(v < a).alias("lt_a"), F.count_if(v <= a).alias("le_a"),
                    F.count_if(v < b).alias("lt_b"), F.count_if(v <= b).alias("le_b")).first()
        if r < c["lt_a"]:
            cond, size = cond & (v < a), c["lt_a"]
        elif r < c["le_a"]:
            return float(a)
        elif r < c["lt_b"]:
            cond, size = cond & (v > a) & (v < b), c["lt_b"] - c["le_a"]
            offset += c["le_a"]
        elif r < c["le_b"]:
            return float(b)
        else:
            cond, size = cond & (v > b), size - c["le_b"]
            offset += c["le_b"]
    rest = sorted(row[0] for row in values.where(cond).collect())  # at most ``limit`` values
    return float(rest[k - offset])


def order_statistics(df: DataFrame, value: str, positions: list[int],
                     n: int | None = None) -> dict[int, float]:
    """Values at 0-based ``positions`` of the ascending non-null ``value`` column."""
    col = df.select(F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if n is None:
        n = col.count()
    wanted = sorted(set(positions))
    if n <= SELECT_LIMIT:
        ordered = sorted(row[0] for row in col.collect())  # at most SELECT_LIMIT values
        return {p: float(ordered[p]) for p in wanted}
    return {p: kth_smallest(col, p, n) for p in wanted}


def exact_quantiles(df: DataFrame, value: str, probs: list[float],
                    num_partitions: int | None = None) -> tuple[int, list[float | None]]:
    """(n, quantiles) by linear interpolation at p*(n-1) of the ascending values."""
    n = df.where(F.col(value).isNotNull()).count()
    if n == 0:
        return 0, [None for _ in probs]
    pos = quantile_positions(n, probs)
    need = []
    for lo, frac in pos:
        need.append(lo)
        if frac:
            need.append(lo + 1)
    stats = order_statistics(df, value, need, n)
    out = []
    for lo, frac in pos:
        x_lo = float(stats[lo])
        if frac:
            x_hi = float(stats[lo + 1])
            out.append(x_lo + float(frac) * (x_hi - x_lo))
        else:
            out.append(x_lo)
    return n, out
