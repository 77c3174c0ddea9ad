"""A token store: id arrays of many documents, with Elias-Fano coded document boundaries.

Every row of the store's Parquet table is one block: the ids of consecutive documents in one
array (two bytes an id where they fit, else four) and the documents' end offsets as an Elias-Fano
sequence. That takes about 2 + log2(ids / documents) bits a document instead of 64, and sampled
select positions find any document's offset without decoding the others. Spark's committer
publishes the files, so a lost executor leaves no half-written block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rfmforge.llm.tokens import balanced, load_encoder, text_bytes

BLOCK_IDS = 1 << 20
SAMPLE = 64  # every 64th one bit has its position stored

BLOCK_SCHEMA = pa.schema([
    ("part", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("low_width", pa.int32()), ("low", pa.binary()),
    ("high", pa.binary()), ("samples", pa.binary()), ("id_bytes", pa.int32()),
    ("ids", pa.binary())])
BLOCK_TYPE = ("part int, first long, n_ids long, doc_ids array<long>, low_width int, low binary, "
              "high binary, samples binary, id_bytes int, ids binary")


class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space."""

    def __init__(self, n: int, low_width: int, low: bytes, high: bytes, samples: bytes):
        self.n, self.low_width, self.low, self.high, self.samples = (
            n, low_width, low, high, samples)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        width = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(width)) & 1
        ones = (values >> width) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, width, np.packbits(low.astype(np.uint8), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(),
                   ones[::SAMPLE].astype("<u8").tobytes())

    def _low(self, i: int) -> int:
        first, last = i * self.low_width, (i + 1) * self.low_width
        part = int.from_bytes(self.low[first // 8:(last + 7) // 8], "little")
        return part >> first % 8 & (1 << self.low_width) - 1

    def select(self, i: int) -> int:
        """Value number ``i``, from the sampled position before it."""
        at = int(np.frombuffer(self.samples, "<u8")[i // SAMPLE])
        skip, byte = i % SAMPLE, at // 8
        bits = self.high[byte] >> at % 8 << at % 8
        while bits.bit_count() <= skip:
            skip -= bits.bit_count()
            byte += 1
            bits = self.high[byte]
        for _ in range(skip):
            bits &= bits - 1
        position = byte * 8 + (bits & -bits).bit_length() - 1
        return position - i << self.low_width | self._low(i)

    def values(self) -> np.ndarray:
        """The whole sequence."""
        high = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8),
                                            bitorder="little"))[:self.n] - np.arange(self.n)
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little",
                            count=self.n * self.low_width).reshape(self.n, self.low_width)
        return (high << self.low_width) + low.astype(np.int64) @ (1 << np.arange(self.low_width))


def _block(part: int, first: int, doc_ids: list, texts: list[bytes]) -> dict:
    ends = EliasFano.encode(np.cumsum([len(x) // 4 for x in texts]))
    ids = np.frombuffer(b"".join(texts), "<u4")
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    return {"part": part, "first": first, "n_ids": len(ids), "doc_ids": doc_ids,
            "low_width": ends.low_width, "low": ends.low, "high": ends.high,
            "samples": ends.samples, "id_bytes": width, "ids": ids.astype(f"<u{width}").tobytes()}


def encoded_documents(batches: Iterator[pa.RecordBatch], tokenizer: str,
                      end_id: int) -> Iterator[tuple[list, list[bytes]]]:
    """Lists of doc ids and of their token ids (four bytes each), with ``end_id`` at the end."""
    encoder, end = load_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
    for batch in batches:
        doc_ids = batch.column(0).to_pylist()
        last, parts = None, []
        for rows, pieces in balanced(text_bytes(batch.column(1)), encoder.boundary):
            done_ids, done = [], []
            for row, ids in zip(rows, encoder.encode(pieces)):
                if row != last and last is not None:
                    done_ids.append(doc_ids[last])
                    done.append(b"".join([*parts, end]))
                    parts = []
                last = row
                parts.append(ids)
            yield done_ids, done
        if last is not None:
            yield [doc_ids[last]], [b"".join([*parts, end])]


def write_token_store(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Encode every whole text of ``docs`` and write the store to the new folder ``path``.

    Documents are stored in ascending doc_id order, null ids first; repeated ids and rows each
    keep their own entry. A null text counts as empty and holds ``end_id`` alone. Other columns
    are not read. An empty table gives an empty store.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, size = TaskContext.get().partitionId(), 0, 0
        doc_ids, texts = [], []
        for more_ids, more in encoded_documents(batches, tokenizer, end_id):
            for doc_id, ids in zip(more_ids, more):
                doc_ids.append(doc_id)
                texts.append(ids)
                size += len(ids) // 4
                if size >= BLOCK_IDS:
                    yield pa.RecordBatch.from_pylist([_block(part, first, doc_ids, texts)],
                                                     BLOCK_SCHEMA)
                    first, size, doc_ids, texts = first + size, 0, [], []
        if texts:
            yield pa.RecordBatch.from_pylist([_block(part, first, doc_ids, texts)], BLOCK_SCHEMA)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, BLOCK_TYPE).write.parquet(path))


def _boundaries(row: dict) -> EliasFano:
    return EliasFano(len(row["doc_ids"]), row["low_width"], row["low"], row["high"],
                     row["samples"])


def stored_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """doc_id and token ids of single documents; only their own ids are taken from a block."""
    wanted = set(doc_ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                boundaries, width, found = _boundaries(row), row["id_bytes"], []
                for i, doc_id in enumerate(row["doc_ids"]):
                    if doc_id in wanted:
                        start = boundaries.select(i - 1) if i else 0
                        found.append({"doc_id": doc_id, "ids": np.frombuffer(
                            row["ids"], f"<u{width}", boundaries.select(i) - start,
                            start * width).tolist()})
                yield pa.RecordBatch.from_pylist(found, pa.schema(
                    [("doc_id", pa.int64()), ("ids", pa.list_(pa.int64()))]))

    blocks = spark.read.schema(BLOCK_TYPE).parquet(path)
    here = F.arrays_overlap("doc_ids", F.array(*map(F.lit, doc_ids)).cast("array<bigint>"))
    return blocks.where(here).mapInArrow(read, "doc_id long, ids array<long>")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: doc_id, start (ids before it), n_tokens, ids_crc32.

    The checksum covers the document's ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = len(row["doc_ids"])
                boundaries = _boundaries(row)
                ends = np.array([boundaries.select(i) for i in range(n)], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                ids = memoryview(np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
                                 .astype("<u4").tobytes())
                crc = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()),
                     pa.array(row["first"] + starts), pa.array(ends - starts),
                     pa.array(crc, pa.int64()), pa.array([row["part"]] * n, pa.int32())],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "part"])

    blocks = spark.read.schema(BLOCK_TYPE).parquet(path)
    # One row for each range partition of the writer, so safe to number in one task and broadcast.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = parts.select("part", (F.sum("size").over(Window.orderBy("part"))
                                   - F.col("size")).alias("before"))
    documents = blocks.mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long, part int")
    return (documents.join(F.broadcast(before), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens",
                    "ids_crc32"))
