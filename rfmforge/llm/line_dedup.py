"""Drop lines that repeat across documents, with an index of levelled sorted runs.

The index maps a line's 128-bit hash to the number of documents that hold it and the largest of
them. It grows by batches: a batch is merged against the runs by an anti-join, keys not seen before
become a new sorted run, and the few keys seen before go to a log of repeats. Once a level holds
``FAN`` runs they are merged into one run of the next level, so a key is rewritten only a logarithmic
number of times. Runs are bucketed and sorted by key, so merging them shuffles nothing. The index
lives in a folder and can be opened again, so that later documents are checked against earlier ones.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmforge.files import remove
from rfmforge.llm.tokens import text_bytes
from rfmforge.session import checkpointed, drop_stages, ensure_checkpoint_dir
from rfmforge.stored_tables import Versions

FAN = 3
BATCHES = 4
BLANKS = b" \t\n\x0b\x0c\r"
RUN_TYPE = "key binary, docs bigint, last bigint"


class LineIndex:
    """Line keys of many documents: how many documents hold a key, and the largest doc_id."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        """Open the index in ``folder``; a new one where it holds none, or without a folder."""
        self.spark = spark
        self.folder = folder or os.path.join(ensure_checkpoint_dir(spark),
                                             f"line-runs-{uuid.uuid4().hex}")
        self.versions = Versions(spark, self.folder)
        self.version, state = self.versions.latest()
        self.buckets = state.get("buckets") or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = state.get("levels", [[]])
        self.repeats: list[str] = state.get("repeats", [])
        self.made: set[str] = set()
        for name in self._names():
            spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({RUN_TYPE}) USING parquet CLUSTERED BY "
                      f"(key) SORTED BY (key) INTO {self.buckets} BUCKETS "
                      f"LOCATION '{self._path(name)}'")

    def _names(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def _path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def _write_run(self, keys: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (keys.repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy("key")
         .option("path", self._path(name)).saveAsTable(name))
        self.made.add(name)
        return name

    def _runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for name in self._names()]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``lines`` (doc_id, key). A document must come in one batch."""
        keys = checkpointed(lines.distinct().groupBy("key").agg(
            F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("last")), "line_batch")
        fresh, seen = keys, None
        for run in self._runs():
            again = keys.join(run.select("key"), "key", "left_semi")
            seen = again if seen is None else seen.union(again)
            fresh = fresh.join(run.select("key"), "key", "left_anti")
        if seen is not None:
            self.repeats = [*self.repeats, f"repeats-{uuid.uuid4().hex}"]
            seen.write.parquet(self._path(self.repeats[-1]))
        levels = [[*self.levels[0], self._write_run(fresh)], *self.levels[1:]]
        merged = self._compact(levels)
        self.levels, self.version = levels, self.version + 1
        self.versions.switch(self.version, {"buckets": self.buckets, "levels": levels,
                                            "repeats": self.repeats})
        drop_stages(keys)
        self._forget(merged)

    def _compact(self, levels: list[list[str]]) -> list[str]:
        """Merge full levels upwards; returns the runs that are no longer needed."""
        gone = []
        for level, names in enumerate(levels):
            if len(names) >= FAN:
                merged = self.spark.table(names[0])
                for name in names[1:]:
                    merged = merged.union(self.spark.table(name))
                if level + 1 == len(levels):
                    levels.append([])
                levels[level + 1].append(self._write_run(merged))
                levels[level] = []
                gone += names
        return gone

    def _forget(self, names: list[str]) -> None:
        """Take runs out of the catalog, and delete those that this object wrote."""
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")
            if name in self.made:
                remove(self.spark, self._path(name))

    def frequent(self, min_docs: int) -> DataFrame:
        """key and last (largest doc_id) of the keys that ``min_docs`` (2 or more) documents hold."""
        runs = self._runs()
        if not runs:
            return self.spark.createDataFrame([], "key binary, last long")
        again = self.spark.createDataFrame([], RUN_TYPE)
        if self.repeats:
            again = self.spark.read.schema(RUN_TYPE).parquet(*map(self._path, self.repeats))
        counted = again
        for run in runs:
            counted = counted.union(run.where(f"docs >= {min_docs}")).union(
                run.where(f"docs < {min_docs}").join(again.select("key"), "key", "left_semi"))
        return (counted.groupBy("key").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))
                .where(F.col("docs") >= min_docs).select("key", "last"))

    def close(self) -> None:
        """Take the runs out of the session's catalog; the index stays in its folder."""
        for name in self._names():
            self.spark.sql(f"DROP TABLE {name}")


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """doc_id, row (hash of the text) and keys: one per line, null for a line that always stays.

    A key hashes the line without surrounding white space, A-Z lower-cased; keys of fewer than
    ``min_chars`` code points are null.
    """
    def key(line: bytes) -> bytes | None:
        line = line.strip(BLANKS)
        if len(line) < min_chars or len(line.decode()) < min_chars:
            return None
        return hashlib.blake2b(line.lower(), digest_size=16).digest()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [[key(line) for line in text.split(b"\n")] for text in text_bytes(batch[2])]
            yield pa.RecordBatch.from_arrays(
                [batch[0], batch[1], pa.array(keys, pa.list_(pa.binary()))],
                ["doc_id", "row", "keys"])

    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("row"), "text")
            .mapInArrow(split, "doc_id long, row long, keys array<binary>"))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20,
                        index: LineIndex | None = None) -> DataFrame:
    """``docs`` without lines that ``min_docs`` or more documents hold, except in the last one.

    Lines are compared without surrounding white space and with A-Z lower-cased; those of fewer
    than ``min_chars`` code points stay. A dropped line stays in the document with the largest
    doc_id only. Returns the columns of ``docs`` with the new text, and n_lines (before) and
    n_dropped, which replace columns of those names. A null text becomes one empty line. Rows
    with a null doc_id neither count nor lose lines; a repeated doc_id counts as one document.

    With an ``index``, the documents added to it before count too, and these are added to it; their
    ids must be new to it.
    """
    lines = checkpointed(line_keys(docs, min_chars), "line_keys")
    single = (lines.where("doc_id is not null")
              .select("doc_id", "row", F.posexplode("keys").alias("line", "key"))
              .where("key is not null"))
    given, index = index, index or LineIndex(docs.sparkSession)
    for batch in range(BATCHES):
        index.add(single.where(F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES)) == batch)
                  .select("doc_id", "key"))
    frequent = checkpointed(index.frequent(min_docs), "frequent_lines")
    if given is None:
        index.close()
    cuts = checkpointed(
        single.join(frequent, "key").where("doc_id != last")
        .groupBy("doc_id", "row").agg(F.collect_set("line").alias("cut")), "line_cuts")

    # The document's own columns stay in one struct, so that no helper column can clash with them.
    text = F.coalesce("document.text", F.lit(""))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("cut"))
    new = F.when(F.col("cut").isNull(), text).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
    return (docs.drop("n_lines", "n_dropped").select(F.struct("*").alias("document"))
            .join(cuts, (F.col("document.doc_id") == F.col("doc_id"))
                  & (F.xxhash64("document.text") == F.col("row")), "left")
            .withColumn("lines", F.split(text, "\n"))
            .select(F.col("document").withField("text", new).alias("document"),
                    F.size("lines").cast("long").alias("n_lines"),
                    F.when(F.col("cut").isNull(), 0).otherwise(F.size("cut")).cast("long")
                    .alias("n_dropped"))
            .select("document.*", "n_lines", "n_dropped"))
