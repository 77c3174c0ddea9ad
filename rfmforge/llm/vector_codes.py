"""Compress vectors to short codes: each part of a vector becomes the number of a codebook entry.

The codebooks are fitted by Lloyd's rounds in exact integer arithmetic over all vectors. Every part
keeps its entry and its exact distance between rounds. Where that entry did not move, only the
entries that did can be nearer, so the part is compared with those alone; a part whose entry moved
is compared with all entries. Vectors lie in blocks of about a megabyte, one row each, and a round
is one pass over them; only sums for each codebook entry reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmforge.session import checkpointed, drop_stages

BLOCK_BYTES = 1 << 20
LARGEST = 2**26
LABEL_SALTS = 64
FAR = np.iinfo(np.int64).max
BLOCK_SCHEMA = ("vec_ids array<long>, labels array<string>, vectors binary, codes binary, "
                "distances binary, totals array<long>")


def reassign(part: np.ndarray, book: np.ndarray, moved: np.ndarray, code: np.ndarray,
             distance: np.ndarray) -> None:
    """Give each row of ``part`` its nearest entry of ``book``, the lowest among equals, in place.

    ``moved`` marks the entries that changed since ``code`` and ``distance`` were right, and has
    one more place for rows without an entry yet.
    """
    stale = moved[code]
    distance[stale] = FAR
    code[stale] = len(book)
    stale = np.flatnonzero(stale)
    for entry, values in enumerate(book):
        rows = slice(None) if moved[entry] else stale
        new = np.square(part[rows] - values).sum(axis=1)
        old = distance[rows]
        nearer = (new < old) | ((new == old) & (entry < code[rows]))
        distance[rows] = np.where(nearer, new, old)
        code[rows] = np.where(nearer, entry, code[rows])


def to_blocks(vectors: DataFrame, scale: int, parts: int, size: int, entries: int) -> DataFrame:
    """Blocks of vectors as whole numbers, padded to equal parts, none with an entry yet."""
    width = -(-size // parts)
    step = max(1, BLOCK_BYTES // (8 * parts * width))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["embedding"].flatten().to_numpy().reshape(-1, size)
            for at in range(0, len(values), step):
                whole = np.floor(values[at:at + step] * scale)
                if np.abs(whole).max() > LARGEST:
                    raise ValueError(f"scaled components must lie within {LARGEST}")
                n = len(whole)
                block = np.zeros((n, parts * width), np.int32)
                block[:, :size] = whole
                by_part = np.ascontiguousarray(block.reshape(n, parts, width).swapaxes(0, 1))
                row = {"vec_ids": batch["vec_id"][at:at + step].to_pylist(),
                       "labels": batch["label"][at:at + step].to_pylist(),
                       "vectors": by_part.tobytes(),
                       "codes": np.full((parts, n), entries, np.uint16).tobytes(),
                       "distances": np.zeros((parts, n), np.int64).tobytes(), "totals": []}
                yield pa.RecordBatch.from_pylist([row], block_schema())

    return (vectors.select("vec_id", F.col("label").cast("string").alias("label"), "embedding")
            .mapInArrow(pack, BLOCK_SCHEMA))


def block_schema() -> pa.Schema:
    return pa.schema([("vec_ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.string())),
                      ("vectors", pa.binary()), ("codes", pa.binary()),
                      ("distances", pa.binary()), ("totals", pa.list_(pa.int64()))])


def assign(blocks: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``blocks`` with new entries and distances, and the sums and counts of each entry's parts."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                vectors = np.frombuffer(row["vectors"][0].as_buffer(), np.int32)
                vectors = vectors.reshape(parts, -1, width).astype(np.int64)
                codes = np.frombuffer(row["codes"][0].as_buffer(), np.uint16)
                codes = codes.reshape(parts, -1).copy()
                distances = np.frombuffer(row["distances"][0].as_buffer(), np.int64)
                distances = distances.reshape(parts, -1).copy()
                totals = np.zeros((parts, entries, width + 1), np.int64)
                for p in range(parts):
                    if moved[p, :entries].any():
                        reassign(vectors[p], books[p], moved[p], codes[p], distances[p])
                    np.add.at(totals[p, :, :width], codes[p], vectors[p])
                    totals[p, :, width] = np.bincount(codes[p], minlength=entries)
                yield pa.RecordBatch.from_arrays(
                    [row["vec_ids"], row["labels"], row["vectors"], pa.array([codes.tobytes()]),
                     pa.array([distances.tobytes()]),
                     pa.array([totals.ravel()], pa.list_(pa.int64()))], schema=block_schema())

    return blocks.mapInArrow(run, BLOCK_SCHEMA)


def moved_books(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry at the rounded-down mean of its parts."""
    sums = (blocks.select(F.posexplode("totals").alias("place", "value"))
            .groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
            .collect())  # one number for each place of the codebooks
    parts, entries, width = books.shape
    totals = np.zeros(parts * entries * (width + 1), object)
    for row in sums:
        totals[row["place"]] = int(row["value"])
    totals = totals.reshape(parts, entries, width + 1)
    new = books.copy()
    for p, e in np.argwhere(totals[:, :, width] > 0):
        new[p, e] = totals[p, e, :width] // totals[p, e, width]
    return new


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, label and embedding (doubles) of the vectors whose components are all finite."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.select(F.col("vec_id").cast("long"), "label", values.alias("embedding")).where(
        finite & (F.size("embedding") > 0))


def compress_vectors(vectors: DataFrame, scale: int = 4096, parts: int = 8, entries: int = 16,
                     rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors`` (vec_id, label, embedding), and the codebooks behind them.

    A component x counts as floor(scale * x). The codebook of a part starts as that part of the
    ``entries`` (256 at most) vectors with the smallest vec_id. Returns vec_id, label (as text),
    code (one byte for each part) and error (squared distance to the coded vector), and an array of
    shape (parts, entries, components of a part).

    Vectors that are null or empty or hold a null, NaN or infinite component take no part, nor do
    vectors of another length than most have (the longer among equally common ones). A length that
    does not divide by ``parts`` is filled up with zeros. Repeated rows count as often as they
    occur and get equal codes; null ids come last when the codebooks start. No vectors give no
    rows. Components beyond 2**26 once scaled raise an error, as their distances could overflow.
    """
    spark = vectors.sparkSession
    kept = usable(vectors)
    sizes = (kept.groupBy(F.size("embedding").alias("size")).count()
             .orderBy(F.desc("count"), F.desc("size")).limit(1).collect())
    if not sizes:
        return (spark.createDataFrame([], "vec_id long, label string, code binary, error long"),
                np.zeros((parts, 0, 0), np.int64))
    size = sizes[0]["size"]
    width = -(-size // parts)
    kept = kept.where(F.size("embedding") == size)
    first = [row["embedding"] for row in
             kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()]
    start = np.zeros((len(first), parts * width), np.int64)
    start[:, :size] = np.floor(np.array(first) * scale)
    books = start.reshape(-1, parts, width).swapaxes(0, 1)

    blocks = checkpointed(to_blocks(kept, scale, parts, size, len(first)), "vector_blocks")
    moved = np.ones((parts, len(first) + 1), bool)
    for done in range(rounds + 1):
        last, blocks = blocks, checkpointed(assign(blocks, books, moved), "vector_codes")
        drop_stages(last)
        if done < rounds:
            new = moved_books(blocks, books)
            moved[:, :-1] = (new != books).any(axis=2)
            books = new
    return vector_rows(blocks, parts), books


def vector_rows(blocks: DataFrame, parts: int) -> DataFrame:
    """One row for each vector of ``blocks``: vec_id, label, code, error."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                codes = np.frombuffer(batch["codes"][i].as_buffer(), np.uint16)
                codes = codes.reshape(parts, -1).T.astype(np.uint8)
                distances = np.frombuffer(batch["distances"][i].as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_ids"][i].values, batch["labels"][i].values,
                     pa.array([c.tobytes() for c in codes]),
                     pa.array(distances.reshape(parts, -1).sum(axis=0))],
                    ["vec_id", "label", "code", "error"])

    return blocks.select("vec_ids", "labels", "codes", "distances").mapInArrow(
        unpack, "vec_id long, label string, code binary, error long")


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with label_error, the error summed over equal labels (nulls are one label).

    A label's rows are spread over salts, so that one very common label does not fill one task.
    """
    salt = F.pmod(F.xxhash64("vec_id"), F.lit(LABEL_SALTS))
    codes = codes.withColumn("salt", salt)
    sums = (codes.groupBy(F.col("label").alias("of_label"), F.col("salt").alias("of_salt"))
            .agg(F.sum("error").alias("part")))
    whole = sums.groupBy(F.col("of_label").alias("all_label")).agg(
        F.sum("part").alias("label_error"))
    by_salt = sums.join(whole, F.col("of_label").eqNullSafe(F.col("all_label")))
    return (codes.join(by_salt, F.col("label").eqNullSafe(F.col("of_label"))
                       & (F.col("salt") == F.col("of_salt")))
            .drop("salt", "of_label", "of_salt", "all_label", "part"))
