"""Mix document sources to target weights by Poisson replication.

A source's target repetition rate is its target size over its own size. Every document draws its
number of copies from a Poisson distribution with that mean: a hash of the document gives a
uniform number, and the distribution is inverted at it. The copies are dealt over all partitions
by hash and sorted by hash there, which shuffles them globally. A retried task draws the same
copies in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmforge.session import checkpointed


def _uniform(*key: Column) -> Column:
    """A number in (0, 1) from the hash of ``key``."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 11).cast("double") + 0.5) / 2.0**53


def poisson_steps(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson distribution, to far beyond its mean."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(-mean, F.exp(-mean), F.array(F.exp(-mean)))
    kind = "struct<log_p: double, total: double, steps: array<double>>"

    def step(state: Column, n: Column) -> Column:
        log_p = state["log_p"] + F.log(mean) - F.log(n.cast("double"))
        total = state["total"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("total"),
                        F.array_append(state["steps"], total).alias("steps")).cast(kind)

    return F.aggregate(F.sequence(F.lit(1), last), start.cast(kind), step,
                       lambda state: state["steps"])


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None,
                 exponent: float = 0.7) -> DataFrame:
    """source, its bytes, its target share and its repetition rate.

    ``weights`` gives target shares by source (any scale; a source without one has weight 0).
    Without it a source's weight is its size to the power ``exponent``, which lifts small sources.
    The mix keeps the size of the input.
    """
    sizes = docs.groupBy("source").agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("double").alias("bytes"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("bytes", F.lit(exponent)))
    else:
        given = docs.sparkSession.createDataFrame(
            [(s, float(w)) for s, w in weights.items()], "name string, weight double")
        sizes = (sizes.join(given, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
                 .fillna({"weight": 0.0}))
    totals = sizes.agg(F.sum("bytes").alias("all_bytes"), F.sum("weight").alias("all_weight"))
    share = F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight")).otherwise(0.0)
    return sizes.crossJoin(F.broadcast(totals)).select(  # one row of totals
        "source", "bytes", share.alias("share"),
        (share * F.col("all_bytes") / F.col("bytes")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None,
                exponent: float = 0.7, seed: int = 0) -> DataFrame:
    """Repeat documents so that sources reach their target shares, in a global random order.

    Returns the columns of ``docs`` and ``copy`` (from 1; replaces a column of that name). A
    document of a source with rate r appears r times on average, possibly never. Documents
    without a source form a source of their own; a null text has size 1. Rows that are equal in
    doc_id and text get equal numbers of copies. An empty table stays empty.
    """
    rates = source_rates(docs, weights, exponent).where("rate > 0")
    # Written first, so that Spark knows the table's size when it chooses the join.
    steps = checkpointed(rates.select(F.col("source").alias("of_source"),
                                      poisson_steps(F.col("rate")).alias("steps")), "mix_rates")
    # The document's own columns stay in one struct, so that no helper column can clash with them.
    rows = docs.drop("copy").select(F.struct("*").alias("row"))
    doc = F.col("row.doc_id"), F.col("row.text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.withColumn("draw", _uniform(F.lit(seed), *doc))
            .join(steps, F.col("row.source").eqNullSafe(F.col("of_source")))
            .withColumn("copies", F.size(F.filter("steps", lambda p: p < F.col("draw"))))
            .where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .withColumn("order", F.xxhash64(F.lit(seed + 1), doc[0], F.col("copy"), doc[1]))
            .repartition(parts, "order").sortWithinPartitions("order").select("row.*", "copy"))
