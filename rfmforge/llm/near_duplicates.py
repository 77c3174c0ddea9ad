"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

Each document is the set of its word shingles. A signature holds one 14-bit MinHash value for
each of 4 * m hash functions, four of them packed into one long: a chunk. Two signatures that
differ in fewer than 2 * m values have, by pigeonhole, a chunk with at most one difference, so
each chunk is indexed four times with one value blanked out, and every pair under the threshold
meets in an index entry. m is chosen so that a pair at the similarity sought stays under the
threshold but for a chance of ``MISS``.

Entries are first linked to their smallest document, which joins groups of copies without listing
their pairs; only entries that still hold several groups are compared pair by pair. The groups
found this way bring together all candidates, whose links are then confirmed on their full shingle
sets. Two sets can only be similar enough if they share one of their rarest shingles, so pages that
share no more than a template are never compared. Groups too large for one task are first divided
along those rare shingles, and what still holds together is confirmed block by block.

Every table here grows with the documents, and its files say little about its size in memory. Joins
therefore merge; only a bit map of fixed size is broadcast, which keeps texts that are no candidates
out of the shuffles.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmforge.llm.components import connected_components
from rfmforge.llm.words import hash_words, mix, slices
from rfmforge.session import checkpointed

MISS = 1e-5
BITS = 14
LANE = BITS + 1  # a spare bit for each value, so that four can be compared at once
BLOCK_SHINGLES = 500_000
MARKS = 1 << 24  # bits of the map that marks documents; bounds a broadcast
SIGNATURE_TYPE = "doc_id long, n_shingles long, content binary, chunks array<long>"


def marked(rows: DataFrame, column: str, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose ``column`` may be among ``ids`` (node); for ``left_anti``, all other rows.

    Ids are marked in a map of ``MARKS`` bits by their hash, so a few other rows look marked too.
    """
    def word_and_bit(node: Column) -> tuple[Column, Column]:
        mark = F.pmod(F.xxhash64(node.cast("long")), F.lit(MARKS))
        return F.shiftright(mark, 6), F.call_function("shiftleft", F.lit(1).cast("long"),
                                                      F.pmod(mark, F.lit(64)).cast("int"))

    word, bit = word_and_bit(F.col("node"))
    bits = F.broadcast(ids.select(word.alias("word"), bit.alias("bit"))
                       .groupBy("word").agg(F.bit_or("bit").alias("bits")))
    word, bit = word_and_bit(rows[column])
    return rows.join(bits, (word == bits["word"]) & (bit.bitwiseAND(bits["bits"]) != 0), how)


def signature_chunks(similarity: float) -> int:
    """Chunks m such that a pair at ``similarity`` differs in 2 * m of 4 * m values rarely."""
    if similarity <= 0.5:
        raise ValueError("documents are linked by a similarity of more than a half only")

    def miss(m: int) -> float:
        n = 4 * m
        return sum(math.comb(n, k) * (1 - similarity) ** k * similarity ** (n - k)
                   for k in range(2 * m, n + 1))

    return next(m for m in itertools.count(1) if miss(m) <= MISS)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words.

    A shorter text is one shingle of all its words; a text without words has none.
    """
    rows, (hashes,) = hash_words(texts)
    n = np.bincount(rows, minlength=len(texts))
    first = np.cumsum(n) - n
    total = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        total[:len(hashes) - i] += mix(hashes[i:] + np.uint64(i))
    shingles = mix(total)
    out = []
    for at, count in zip(first.tolist(), n.tolist()):
        if count >= words:
            out.append(np.unique(shingles[at:at + count - words + 1]))
        else:
            part = hashes[at:at + count] + np.arange(count, dtype=np.uint64)
            out.append(mix(np.sum(mix(part), dtype=np.uint64, keepdims=True)
                           + np.uint64(count))[:count])
    return out


def _signatures(sets: list[np.ndarray], chunks: int) -> np.ndarray:
    """One row of packed chunks for each non-empty set."""
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 2**63, (4 * chunks, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.zeros((len(sets), chunks), np.int64)
    for i, (a, b) in enumerate(factors):
        least = mix(np.minimum.reduceat(values * a + b, starts))
        out[:, i // 4] |= (least >> np.uint64(64 - BITS)).astype(np.int64) << LANE * (i % 4)
    return out


def document_signatures(docs: DataFrame, words: int, chunks: int) -> DataFrame:
    """Set size, content hash (null for an empty set) and signature of every whole text."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                sets = shingle_sets(batch.column(1).slice(start, stop - start), words)
                full = [s for s in sets if len(s)]
                packed = iter(_signatures(full, chunks).tolist() if full else [])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start),
                     pa.array(map(len, sets), pa.int64()),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest()
                               if len(s) else None for s in sets], pa.binary()),
                     pa.array([next(packed) if len(s) else None for s in sets],
                              pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "content", "chunks"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(sign, SIGNATURE_TYPE))


def _index_keys(chunks: Column, m: int) -> Column:
    """Every chunk with each of its four values blanked out in turn, hashed with its place."""
    lane = (1 << LANE) - 1
    return F.array(*(F.xxhash64(F.get(chunks, F.lit(c)).bitwiseAND(
        F.lit(((1 << 4 * LANE) - 1) ^ (lane << LANE * i)).cast("long")), F.lit(4 * c + i))
        for c in range(m) for i in range(4)))


def _differences(a: str, b: str, m: int) -> Column:
    """Number of values in which two signatures differ."""
    ones = sum(((1 << BITS) - 1) << LANE * i for i in range(4))
    spare = sum(1 << LANE * i + BITS for i in range(4))
    return sum((F.bit_count((F.get(a, F.lit(c)).bitwiseXOR(F.get(b, F.lit(c)))
                             + F.lit(ones).cast("long")).bitwiseAND(F.lit(spare).cast("long")))
                for c in range(m)), F.lit(0))


def candidate_groups(signed: DataFrame, m: int) -> DataFrame:
    """node, root: groups that hold every pair of ``signed`` (id, chunks) under the threshold."""
    entries = signed.select("id", F.explode(_index_keys(F.col("chunks"), m)).alias("key"))
    least = (entries.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last"))
             .where("hub != last").select("key", "hub"))
    shared = checkpointed(entries.join(least.hint("merge"), "key"), "shared_index_entries")
    near = _differences("chunks", "other_chunks", m) < 2 * m

    spokes = shared.where("id != hub").select("id", "hub").distinct()
    other = signed.select(F.col("id").alias("hub"), F.col("chunks").alias("other_chunks"))
    links = (spokes.join(signed.hint("merge"), "id").join(other.hint("merge"), "hub").where(near)
             .select(F.col("hub").alias("a"), F.col("id").alias("b")))
    groups = connected_components(links)

    # Entries that still hold more than one group: compare members of different groups.
    grouped = (shared.select("key", "id")
               .join(groups.hint("merge"), F.col("id") == F.col("node"), "left")
               .select("key", "id", F.coalesce("root", "id").alias("group")))
    mixed = (grouped.groupBy("key").agg(F.min("group").alias("g"), F.max("group").alias("h"))
             .where("g != h").select("key"))
    members = checkpointed(grouped.join(mixed.hint("merge"), "key")
                           .join(signed.hint("merge"), "id"), "mixed_index_entries")
    others = members.select("key", F.col("group").alias("other_group"),
                            F.col("chunks").alias("other_chunks"))
    more = (members.join(others.hint("merge"), "key")
            .where(F.col("group") < F.col("other_group")).where(near)
            .select(F.col("group").alias("a"), F.col("other_group").alias("b")).distinct())
    return connected_components(groups.select(F.col("root").alias("a"), F.col("node").alias("b"))
                                .union(more))


def rare_shingles(size, percent: int):
    """How many of its rarest shingles a set of ``size`` must look at: any other set that is
    similar enough shares one of them, whatever order of rarity all sets follow."""
    return size - (size * percent + 99) // 100 + 1


def confirmed_links(ids: np.ndarray, sets: list[np.ndarray],
                    percent: int) -> list[tuple[int, int]]:
    """Links that join all documents connected by 100 * |A and B| >= percent * |A or B|.

    The first document is compared with all others, which settles most groups of copies. Every
    document left is compared with those outside its group that share a rare shingle with it.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    starts = np.cumsum(sizes) - sizes
    doc = np.repeat(np.arange(len(ids)), sizes)
    group, links = np.arange(len(ids)), []
    marked = np.zeros(len(counts), np.int64)

    order = np.lexsort([codes, counts[codes], doc])
    rare = order[np.arange(len(codes)) - starts[doc] < rare_shingles(sizes, percent)[doc]]
    rare = rare[counts[codes[rare]] > 1]
    own_rare = np.searchsorted(doc[rare], np.arange(len(ids) + 1))
    by_shingle = rare[np.argsort(codes[rare], kind="stable")]
    holders, shingles = doc[by_shingle], codes[by_shingle]

    def compare(x: int, others: np.ndarray) -> None:
        span = sizes[others]
        at = np.cumsum(span) - span
        held = codes[np.arange(span.sum()) + np.repeat(starts[others] - at, span)]
        own = codes[starts[x]:starts[x] + sizes[x]]
        marked[own] = 1
        common = np.add.reduceat(marked[held], at)
        marked[own] = 0
        for y in others[100 * common >= percent * (span + sizes[x] - common)]:
            if group[y] != group[x]:
                group[group == group[y]] = group[x]
                links.append((int(ids[x]), int(ids[y])))

    compare(0, np.arange(len(ids)))
    for x in np.flatnonzero(group != np.bincount(group).argmax()):
        mine = codes[rare[own_rare[x]:own_rare[x + 1]]]
        edges = np.searchsorted(shingles, mine), np.searchsorted(shingles, mine, "right")
        near = [holders[a:b] for a, b in zip(*edges)]
        others = np.unique(np.concatenate(near)) if near else np.zeros(0, int)
        others = others[group[others] != group[x]]
        if len(others):
            compare(x, others)
    return links


def divided_groups(large: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """node and root of candidates in ``large`` groups, divided along their rare shingles.

    Documents that share none of them are left out: they are linked with nothing.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                sets = shingle_sets(batch["text"].slice(start, stop - start), words)
                yield pa.RecordBatch.from_arrays(
                    [batch["root"][start:stop], batch["node"][start:stop],
                     pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["root", "node", "shingles"])

    sets = checkpointed(
        marked(texts, "node", large).join(large.hint("merge"), "node")
        .select("root", "node", "text")
        .mapInArrow(split, "root long, node long, shingles array<long>"), "large_group_sets")
    held = sets.select("root", "node", F.explode("shingles").alias("shingle"))
    counts = checkpointed(held.groupBy("root", "shingle").agg(
        F.count(F.lit(1)).alias("n"), F.min("node").alias("only")), "group_shingles")
    # A document's own shingles are its rarest; most pages of a template need no others.
    own = counts.where("n = 1").groupBy(F.col("only").alias("node")).agg(
        F.count(F.lit(1)).alias("own"))
    size = F.size("shingles").cast("long")
    looked = F.expr(f"size(shingles) - (size(shingles) * {percent}L + 99) div 100 + 1")
    left = (sets.where(size > 0).join(own.hint("merge"), "node", "left")
            .withColumn("left", looked - F.coalesce("own", F.lit(0))).where("left > 0"))
    rarest = Window.partitionBy("node").orderBy("n", "shingle")
    rare = checkpointed(
        left.select("root", "node", "left", F.explode("shingles").alias("shingle"))
        .join(counts.where("n > 1").select("root", "shingle", "n").hint("merge"),
              ["root", "shingle"])
        .withColumn("place", F.row_number().over(rarest)).where("place <= left")
        .select("root", "node", "shingle"), "rare_shingles")
    hubs = rare.groupBy("root", "shingle").agg(F.min("node").alias("a"))
    return connected_components(rare.join(hubs.hint("merge"), ["root", "shingle"])
                                .where("a != node").select("a", F.col("node").alias("b")).distinct())


def group_blocks(sized: DataFrame) -> DataFrame:
    """root and the number of blocks that its candidates (root, n_shingles) fill."""
    return (sized.groupBy("root").agg(F.sum("n_shingles").alias("total"))
            .select("root", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks")))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every document.

    Documents are linked when their sets of ``words``-word shingles A and B satisfy
    100 * |A and B| >= percent * |A or B|. Returns doc_id, n_shingles, component_id (smallest
    doc_id reachable over links, itself included) and kept (whether it is that document); one row
    for each input row. A text without words is linked with nothing. Rows with a null doc_id are
    linked with nothing either: component_id is null and kept is true. Repeated rows keep the same
    component. Other columns are not read.
    """
    m = signature_chunks(percent / 100)
    signed = checkpointed(document_signatures(docs, words, m), "shingle_signatures")
    # Texts with equal sets are one candidate, however many there are.
    same = (signed.where("content is not null and doc_id is not null").groupBy("content")
            .agg(F.min(F.struct("doc_id", "chunks")).alias("first"))
            .select("content", F.col("first.doc_id").alias("id"), "first.chunks"))
    same = checkpointed(same, "distinct_shingle_sets")
    groups = checkpointed(candidate_groups(same.select("id", "chunks"), m), "candidate_groups")

    sizes = signed.select(F.col("doc_id").alias("node"), "n_shingles").distinct()
    sized = checkpointed(groups.join(sizes.hint("merge"), "node"), "sized_candidates")
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    large = group_blocks(sized).where("blocks > 1").select("root")
    if not large.isEmpty():
        large = large.hint("merge")
        divided = divided_groups(sized.join(large, "root").select("node", "root"), texts, words,
                                 percent)
        sized = checkpointed(sized.join(large, "root", "left_anti").select("node", "root")
                             .union(divided).join(sizes.hint("merge"), "node"),
                             "divided_candidates")
    blocks = group_blocks(sized)
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # A group of several blocks is compared block against block, each pair of blocks in one task.
    pairs = F.when(F.col("blocks") == 1, F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))
                   ).otherwise(F.transform(
                       F.array_except(F.sequence(F.lit(0), F.col("blocks") - 1), F.array("block")),
                       lambda k: F.struct(F.least("block", k).alias("i"),
                                          F.greatest("block", k).alias("j"))))
    placed = (sized.join(blocks.hint("merge"), "root").withColumn("block", block)
              .select("node", "root", F.inline(pairs)))
    texts = (marked(texts, "node", sized).join(placed.hint("merge"), "node")
             .select("root", "i", "j", "node", "text"))

    def confirm(group: pa.Table) -> pa.Table:
        column = group.column("text").combine_chunks()
        sets = [s for start, stop in slices(column)
                for s in shingle_sets(column.slice(start, stop - start), words)]
        full = [i for i, s in enumerate(sets) if len(s)]
        links = confirmed_links(group.column("node").to_numpy()[full], [sets[i] for i in full],
                                percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    links = texts.groupBy("root", "i", "j").applyInArrow(confirm, "a long, b long")
    roots = checkpointed(connected_components(links), "near_duplicate_groups")
    component = (same.join(roots.hint("merge"), F.col("id") == F.col("node"), "left")
                 .select("content", F.coalesce("root", "id").alias("component")))
    return (signed.join(component.hint("merge"), "content", "left")
            .withColumn("component_id", F.coalesce("component", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True))
                    .alias("kept")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows with a null doc_id stay. Of rows that repeat a doc_id, all stay or all go.
    """
    extra = (near_duplicate_groups(docs, words, percent).where("not kept")
             .select(F.col("doc_id").alias("node")).distinct())
    extra = checkpointed(extra, "extra_copies")
    suspects = marked(docs, "doc_id", extra)
    return marked(docs, "doc_id", extra, "left_anti").union(
        suspects.join(extra.hint("merge"), suspects["doc_id"] == extra["node"], "left_anti"))
