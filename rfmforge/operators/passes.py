"""Fit many models together with few passes over the points.

A fit is a generator: it yields a ``Question`` about all points, is sent the answer, and returns its
model in the end. ``run_together`` answers the open questions of all fits at once, so that a hundred
fits cost no more passes than the longest of them. The points may lie in memory, or in a Spark table
of any size: there each task answers for its rows, and the answers are merged.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmforge.session import ship_package

IN_TASK_POINTS = 200_000    # up to this many points (6 MB) go to every task, which then fits alone
MERGED_ANSWERS = 64         # answers merged by one task, and at most sent to the driver


@dataclass
class Points:
    """Coordinates, a 64-bit hash of each point's id, and its cluster number in each labeling.

    With ``weights``, a point stands for so many equal ones.
    """

    x: np.ndarray
    h: np.ndarray
    codes: np.ndarray | None = None
    weights: np.ndarray | None = None


@dataclass
class Question:
    """``measure(points, *args)`` over some points, and how two such answers merge."""

    measure: Callable
    merge: Callable
    args: tuple = ()

    def __call__(self, points: Points):
        return self.measure(points, *self.args)


Fit = Generator[Question, object, object]


def added(a: tuple, b: tuple) -> tuple:
    return tuple(x + y for x, y in zip(a, b))


def run_together(fits: list[Fit], answer: Callable[[dict[int, Question]], dict]) -> list:
    """The models of all ``fits``; ``answer`` maps open questions by fit number to answers."""
    models: list = [None] * len(fits)
    replies: dict[int, object] = {i: None for i in range(len(fits))}
    while replies:
        questions = {}
        for i, reply in replies.items():
            try:
                questions[i] = fits[i].send(reply)
            except StopIteration as end:
                models[i] = end.value
        replies = answer(questions) if questions else {}
    return models


def fit_in_memory(fits: list[Fit], points: Points) -> list:
    return run_together(fits, lambda asked: {i: q(points) for i, q in asked.items()})


def merge_answers(questions: dict[int, Question], answers: Iterator[dict]) -> dict:
    merged: dict = {}
    for part in answers:
        for i, value in part.items():
            merged[i] = questions[i].merge(merged[i], value) if i in merged else value
    return merged


class PointTable:
    """Points of a Spark table: id, coordinate columns and any label columns.

    Labels are compared as text, null as empty text; ``labels`` holds those of each column.
    """

    def __init__(self, table: DataFrame, columns: list[str], label_columns: list[str] = ()):
        ship_package(table.sparkSession)
        self.spark = table.sparkSession
        text = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in label_columns}
        self.labels = ([sorted(x) for x in table.agg(
            *(F.collect_set(t).alias(c) for c, t in text.items())).first()] if text else [])
        codes = [F.array_position(F.array(*map(F.lit, names)), text[c]).cast("int") - 1
                 for c, names in zip(label_columns, self.labels) if names]
        self.rows = table.select(
            F.array(*(F.col(c).cast("double") for c in columns)).alias("x"),
            F.xxhash64("CustomerID").alias("h"),
            F.array(*codes).cast("array<int>").alias("codes")).persist(StorageLevel.MEMORY_AND_DISK)
        self.n = self.rows.count()
        self.tasks = max(self.rows.rdd.getNumPartitions(), self.spark.sparkContext.defaultParallelism)
        self.blocks: RDD | None = None

    def __enter__(self) -> PointTable:
        return self

    def __exit__(self, *error) -> None:
        self.rows.unpersist()
        if self.blocks is not None:
            self.blocks.unpersist()

    def fit(self, *makers: Callable[[], Fit]) -> list:
        """The models of the fits that ``makers`` start.

        A table that every task can hold is sent to all of them, and each fits some models by
        itself; a larger one is passed over once for each round of questions.
        """
        if self.n > IN_TASK_POINTS:
            return run_together([make() for make in makers], self.answer)
        points = self.spark.sparkContext.broadcast(to_points(self.rows.toArrow()))

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                numbers = batch["id"].to_pylist()
                models = fit_in_memory([makers[i]() for i in numbers], points.value)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], pa.array(map(pickle.dumps, models), pa.binary())], ["id", "model"])

        tasks = min(len(makers), 4 * self.spark.sparkContext.defaultParallelism)
        models = (self.spark.range(0, len(makers), numPartitions=tasks)
                  .mapInArrow(fit, "id long, model binary").collect())
        points.unpersist()
        return [pickle.loads(row["model"]) for row in sorted(models)]

    def answer(self, questions: dict[int, Question]) -> dict:
        """Answers over all points, merged in tasks until few are left for the driver.

        The first call deals the points to all cores and keeps them in blocks that later passes read
        as they are, since a fit may take hundreds of passes.
        """
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([pickle.dumps(to_points(batch))], pa.binary())], ["points"])

        def ask(blocks: Iterator[Points]) -> list[dict]:
            return [merge_answers(questions, (
                {i: q(points) for i, q in questions.items()} for points in blocks))]

        if self.blocks is None:
            self.blocks = (self.rows.repartition(self.tasks).mapInArrow(pack, "points binary")
                           .rdd.map(lambda row: pickle.loads(row["points"]))
                           .persist(StorageLevel.MEMORY_AND_DISK))
        tasks, answers = self.tasks, self.blocks.mapPartitions(ask)
        while tasks > MERGED_ANSWERS:
            tasks = -(-tasks // MERGED_ANSWERS)
            answers = answers.repartition(tasks).mapPartitions(
                lambda parts: [merge_answers(questions, parts)])
        return merge_answers(questions, answers.collect())


def to_points(rows: pa.Table | pa.RecordBatch) -> Points:
    if isinstance(rows, pa.Table):
        rows = rows.combine_chunks().to_batches(max_chunksize=None)
        rows = rows[0] if rows else pa.RecordBatch.from_pylist(
            [], pa.schema([("x", pa.list_(pa.float64())), ("h", pa.int64()),
                           ("codes", pa.list_(pa.int32()))]))
    n = rows.num_rows
    return Points(rows["x"].flatten().to_numpy(zero_copy_only=False).reshape(n, -1 if n else 0),
                  rows["h"].to_numpy().view(np.uint64),
                  rows["codes"].flatten().to_numpy(zero_copy_only=False).reshape(n, -1 if n else 0))
