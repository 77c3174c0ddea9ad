"""How far the word use of text sources lies apart, in exact whole numbers.

For each language, the smoothed share of a term in a source depends only on how often the term
occurs there: its count level. A block of terms becomes a matrix with one indicator column for each
(source, level); multiplied by its transpose it yields, for every two sources at once, the joint
table of how many terms have level a in one and level b in the other. Each cell is then priced once
with the difference of the two shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmforge.llm.tokens import text_bytes
from rfmforge.llm.words import slices
from rfmforge.session import checkpointed

UNIT = 1_000_000_000
PRIOR = 5
SLICE_BYTES = 8 << 20
BLOCK_TERMS = 512
PRODUCT_TERMS = 64
PRODUCT_SOURCES = 32
# Letters and all bytes beyond ASCII make terms; A-Z count as a-z, everything else separates.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))


def count_terms(texts: pa.Array, group: np.ndarray) -> tuple:
    """For every (group, term) of some texts: group, term, occurrences and documents."""
    spaced = pa.array([t.translate(TERM_BYTES) for t in text_bytes(texts)], pa.large_binary())
    terms = pc.ascii_split_whitespace(spaced.cast(pa.large_string()))
    doc = pc.list_parent_indices(terms).to_numpy()
    coded = terms.flatten().dictionary_encode()
    size = max(1, len(coded.dictionary))
    cells, times = np.unique(doc * size + coded.indices.to_numpy(), return_counts=True)
    cells, place = np.unique(group[cells // size] * size + cells % size, return_inverse=True)
    occurrences = np.bincount(place, times, len(cells)).astype(np.int64)
    documents = np.bincount(place, minlength=len(cells))
    return cells // size, coded.dictionary.take(pa.array(cells % size)), occurrences, documents


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs of all terms, counted within each slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"], SLICE_BYTES):
                names = list(zip(batch["lang"][start:stop].to_pylist(),
                                 batch["source"][start:stop].to_pylist()))
                known = {name: i for i, name in enumerate(dict.fromkeys(names))}
                group, term, n, documents = count_terms(
                    batch["text"][start:stop], np.array([known[name] for name in names]))
                lang, source = (pa.array(x, pa.string()).take(pa.array(group))
                                for x in zip(*known))
                rows = pa.RecordBatch.from_arrays(
                    [lang, source, term.cast(pa.string()), pa.array(n), pa.array(documents)],
                    ["lang", "source", "term", "n", "docs"])
                yield rows.filter(pc.not_equal(rows["term"], ""))

    return docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def share(count: str, total: str, terms: str) -> Column:
    """1 + floor of the smoothed share of a term in billionths, from the names of its columns."""
    return F.expr(f"1 + {UNIT} * cast({count} + {PRIOR} as decimal(20,0)) "
                  f"div ({total} + {PRIOR} * {terms})")


def joint_prices(counts: np.ndarray, totals: list[int], terms: int) -> np.ndarray:
    """Summed share differences between every two columns (sources) of a terms x sources matrix."""
    sources = counts.shape[1]
    value = np.zeros((sources, sources), np.int64)
    order = np.argsort(counts.sum(axis=1))
    for at in range(0, len(counts), PRODUCT_TERMS):
        block = counts[order[at:at + PRODUCT_TERMS]]
        sides = [indicators(block[:, s:s + PRODUCT_SOURCES], totals[s:s + PRODUCT_SOURCES], terms)
                 for s in range(0, sources, PRODUCT_SOURCES)]
        for i, (left, left_price, left_starts) in enumerate(sides):
            for j, (right, right_price, right_starts) in enumerate(sides):
                joint = (left.T @ right).astype(np.int64)
                joint *= np.abs(left_price[:, None] - right_price)
                by_source = np.add.reduceat(np.add.reduceat(joint, left_starts), right_starts,
                                            axis=1)
                a, b = i * PRODUCT_SOURCES, j * PRODUCT_SOURCES
                value[a:a + len(left_starts), b:b + len(right_starts)] += by_source
    return value


def indicators(counts: np.ndarray, totals: list[int], terms: int) -> tuple:
    """Indicator columns of each source's count levels, the share at each, and where sources start.

    Products of these columns count at most PRODUCT_TERMS terms, which float32 holds exactly.
    """
    columns, prices, starts = [], [], []
    for source, total in zip(counts.T, totals):
        levels, level = np.unique(source, return_inverse=True)
        starts.append(len(prices))
        prices += [1 + UNIT * (int(c) + PRIOR) // (total + PRIOR * terms) for c in levels]
        columns.append(level[:, None] == np.arange(len(levels)))
    return (np.concatenate(columns, axis=1).astype(np.float32), np.array(prices, np.int64),
            np.array(starts))


def pair_values(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item and value for every two different sources of a language.

    The kept terms of a language are dealt into blocks by hash, and its list of sources goes to
    each block.
    """
    blocks = F.ceil(F.greatest("terms", F.lit(1)) / BLOCK_TERMS).cast("int")
    langs = groups.select("lang", blocks.alias("blocks")).distinct()
    by_block = kept.join(langs, "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "counts")
    sides = groups.select("lang", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"),
                          "source", "total", "terms")

    def price(terms: pa.Table, sources: pa.Table) -> pa.Table:
        names = sources["source"].combine_chunks()
        counts = np.zeros((terms.num_rows, len(names)), np.int64)
        lists = terms["counts"].combine_chunks()
        if len(counts):
            cells = lists.flatten()
            at = pc.index_in(cells.field("source"), names).to_numpy(zero_copy_only=False)
            counts[pc.list_parent_indices(lists).to_numpy(), at] = cells.field("n").to_numpy()
        value = joint_prices(counts, sources["total"].to_pylist(), sources["terms"][0].as_py())
        a, b = np.nonzero(~np.eye(len(names), dtype=bool))
        return pa.table({"lang": sources["lang"].take(pa.array(np.zeros(len(a), np.int64))),
                         "source": names.take(pa.array(a)), "item": names.take(pa.array(b)),
                         "value": value[a, b]})

    return (by_block.groupBy("lang", "block").cogroup(sides.groupBy("lang", "block"))
            .applyInArrow(price, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def term_values(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item and value of the terms that a source uses more than its language does."""
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    return (kept.join(langs, "lang")
            .select("lang", "term", "lang_n", "lang_total", F.inline("counts"))
            .join(groups, ["lang", "source"])
            .withColumn("value", share("n", "total", "terms")
                        - share("lang_n", "lang_total", "terms"))
            .where("value > 0").select("lang", "source", F.col("term").alias("item"), "value"))


def source_divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """For every source of a language: its distance to each other source, and its typical terms.

    A term is a run of letters and non-ASCII characters, A-Z as a-z; a language keeps the terms
    that ``min_docs`` of its documents hold. The share of a term in a source (or in the whole
    language) is 1 + floor(10^9 * (n + 5) / (N + 5 * V)), with n its occurrences there, N those of
    all kept terms and V their number. Returns lang, source, part, item, value and rank (by value,
    then item). Part ``pair`` has every other source with the differences of all shares summed up;
    part ``term`` has the ``top_terms`` terms that exceed their share in the language most.

    A null text, lang or source counts as empty text. Repeated rows count as documents of their
    own. A source without any term still has its pairs, and a language with one source has none;
    no documents give no rows. Other columns are not read.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = (term_counts(docs).groupBy("lang", "source", "term")
              .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    kept = checkpointed(
        counts.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"),
             F.collect_list(F.struct("source", "n")).alias("counts"))
        .where(F.col("docs") >= min_docs).drop("docs"), "kept_terms")
    totals = (kept.select("lang", F.inline("counts")).groupBy("lang", "source")
              .agg(F.sum("n").alias("total")))
    groups = checkpointed(
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
        .join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left")
        .fillna(0, ["total", "terms"]), "text_sources")

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pair_values(kept, groups).withColumn("rank", F.row_number().over(best))
    terms = (term_values(kept, groups).withColumn("rank", F.row_number().over(best))
             .where(F.col("rank") <= top_terms))
    return (pairs.withColumn("part", F.lit("pair"))
            .unionByName(terms.withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))
