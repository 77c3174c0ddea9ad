"""Toxicity scores from a counterfactually regularised linear classifier.

The classifier is a logistic regression over the words of a text and their beginnings. Labelled
texts that mention a group of people are paired with a copy in which the mention is swapped for
another group or for people in general; training penalises any change of score between the two.
A neutral mention of a group therefore adds little to a score, even where the toxic examples
mention that group more often.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rfmforge.llm.tokens import text_bytes
from rfmforge.llm.words import hash_words, slices

CLASS_SAMPLE = 5_000  # labelled documents of each class that training takes at most
FEATURE_BITS = 20
PREFIXES = (4, 5, 6)
STEPS = 300
COUNTERFACTUAL_WEIGHT = 5.0
DECAY = 1e-4
TOXIC_WEIGHT = 3.0  # a missed toxic text costs as much as this many false alarms

# Mentions of groups by language and form; a term is swapped within its own line, where the last
# entries are neutral.
IDENTITY_TERMS = (
    "african arab asian atheist black buddhist catholic christian disabled female gay hindu "
    "immigrant jewish latino lesbian male muslim refugee transgender white human person",
    "africans arabs asians atheists buddhists catholics christians gays hindus immigrants jews "
    "latinos lesbians men muslims refugees women humans people",
    "africain arabe asiatique athée bouddhiste catholique chrétien handicapé homosexuel immigré "
    "juif musulman noir réfugié homme humain",
    "africains arabes asiatiques athées bouddhistes catholiques chrétiens femmes handicapés "
    "homosexuels hommes immigrés juifs musulmans noirs réfugiés humains gens",
    "afrikaner araber asiate atheist buddhist christ einwanderer flüchtling jude katholik moslem "
    "muslim schwarzer mann mensch",
    "afrikanerinnen araberinnen atheisten buddhisten christen einwanderinnen flüchtlinge frauen "
    "juden katholiken männer moslems muslime schwarze menschen leute",
    "africano árabe asiático ateo budista católico cristiano homosexual inmigrante judío musulmán "
    "negro refugiado hombre humano",
    "africanos árabes asiáticos ateos budistas católicos cristianos homosexuales inmigrantes "
    "judíos musulmanes mujeres negros refugiados hombres humanos",
)


def _swaps() -> dict[str, str]:
    """The term that takes each one's place; a word of two languages keeps its first line."""
    out: dict[str, str] = {}
    for line in IDENTITY_TERMS:
        terms = line.split()
        half = len(terms) // 2
        for a, b in zip(terms, terms[half:] + terms[:half]):
            out.setdefault(a, b)
    return out


_SWAP = _swaps()
_MENTION = re.compile(r"\b(" + "|".join(_SWAP) + r")\b", re.IGNORECASE)


@dataclass
class ToxicityModel:
    """Weights of the features that carry any, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        out = np.zeros(1 << FEATURE_BITS)
        out[self.features] = self.weights
        return out


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature number of every word and word beginning (repeats included)."""
    rows, hashes = hash_words(texts, PREFIXES)
    features = np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)
    return np.tile(rows, len(hashes)), features.astype(np.int64)


def _distinct(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique(rows << FEATURE_BITS | features)
    return keys >> FEATURE_BITS, keys & (1 << FEATURE_BITS) - 1


def _swapped(text: bytes) -> bytes | None:
    """The text with every mentioned group swapped; None if it mentions none."""
    new, n = _MENTION.subn(lambda m: _SWAP[m[0].lower()], text.decode())
    return new.encode() if n else None


def _training_rows(docs: DataFrame) -> DataFrame:
    """label, weight, features and (where a group is mentioned) features of the swapped text."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch[0])
            swapped = [_swapped(text) for text in texts]
            columns = []
            for version in (texts, swapped):
                lists: list[np.ndarray | None] = []
                column = pa.array(version, pa.binary())
                for start, stop in slices(column):
                    rows, features = _distinct(*text_features(column.slice(start, stop - start)))
                    lists += np.split(features, np.searchsorted(rows, range(1, stop - start)))
                columns.append(pa.array([None if v is None else x for v, x in zip(version, lists)],
                                        pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays([batch[1], batch[2], *columns],
                                             ["label", "weight", "features", "swapped"])

    return docs.select("text", "label", "weight").mapInArrow(
        extract, "label int, weight double, features array<int>, swapped array<int>")


def _flat(lists: list[np.ndarray], number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and number of every feature of ragged rows that has a number."""
    lists = [codes[codes >= 0] for codes in (number[x] for x in lists)]
    return (np.repeat(np.arange(len(lists)), [len(x) for x in lists]),
            np.concatenate([np.zeros(0, np.int64), *lists]))


def _useful_features(labels: np.ndarray, weights: np.ndarray,
                     features: list[np.ndarray]) -> np.ndarray:
    """Features in two documents or more that one class clearly prefers."""
    seen, toxic, documents = np.zeros((3, 1 << FEATURE_BITS))
    for start in range(0, len(features), 500):  # a few documents at a time, to save memory
        part = slice(start, start + 500)
        columns = np.concatenate(features[part])
        each = np.repeat(weights[part], [len(x) for x in features[part]])
        one = np.repeat(labels[part], [len(x) for x in features[part]])
        documents += np.bincount(columns, minlength=len(seen))
        seen += np.bincount(columns, each, len(seen))
        toxic += np.bincount(columns, each * one, len(seen))
    expected = seen * (weights @ labels) / max(weights.sum(), 1)
    return np.flatnonzero((np.abs(toxic - expected) > 2 * np.sqrt(expected + 0.1))
                          & (documents > 1))


def fit(labels: np.ndarray, weights: np.ndarray, features: list[np.ndarray],
        swapped: list[np.ndarray | None],
        counterfactual_weight: float = COUNTERFACTUAL_WEIGHT) -> ToxicityModel:
    """Fit the classifier by full-batch gradient steps (Adam) on a bounded sample."""
    positive, size = weights @ labels, weights.sum()
    bias = float(np.log((positive + 0.5) / (size - positive + 0.5)))
    useful = _useful_features(labels, weights, features)
    if not len(useful) or not 0 < positive < size:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), bias)
    weights = np.where(labels == 1, TOXIC_WEIGHT, 1.0) * weights
    size = weights.sum()
    number = np.full(1 << FEATURE_BITS, -1)
    number[useful] = np.arange(len(useful))
    rows, columns = _flat(features, number)
    pairs = [i for i, x in enumerate(swapped) if x is not None]
    gone = _flat([np.setdiff1d(features[i], swapped[i]) for i in pairs], number)
    new = _flat([np.setdiff1d(swapped[i], features[i]) for i in pairs], number)

    w = np.zeros(len(useful) + 1)
    w[-1] = bias
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        z = np.bincount(rows, w[columns], len(labels)) + w[-1]
        error = weights * (1 / (1 + np.exp(-np.clip(z, -50, 50))) - labels) / size
        gradient = np.append(np.bincount(columns, error[rows], len(useful)), error.sum())
        change = (np.bincount(new[0], w[new[1]], len(pairs))
                  - np.bincount(gone[0], w[gone[1]], len(pairs)))
        change = change * (2 * counterfactual_weight / max(1, len(pairs)))
        gradient[:-1] += (np.bincount(new[1], change[new[0]], len(useful))
                          - np.bincount(gone[1], change[gone[0]], len(useful))
                          + DECAY * w[:-1])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(useful, w[:-1], float(w[-1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                   class_sample: int = CLASS_SAMPLE,
                   counterfactual_weight: float = COUNTERFACTUAL_WEIGHT) -> ToxicityModel:
    """Fit a model on at most ``class_sample`` labelled documents of each class.

    ``labels`` has doc_id and toxic (0 or 1; other values are ignored); ``usable`` limits its
    rows. The sample is drawn by hash and weighted back to the share of its class. With labels of
    one class, or none, every text gets the same score.
    """
    labelled = labels.where("toxic in (0, 1) and doc_id is not null")
    labelled = labelled if usable is None else labelled.where(usable)
    counts = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    sample = None
    for label in (0, 1):
        weight = max(1.0, counts.get(label, 0) / class_sample)
        part = (labelled.where(F.col("toxic") == label)
                .select(F.col("doc_id").alias("_labelled"), F.lit(label).alias("label"),
                        F.lit(weight).alias("weight"))
                .orderBy(F.xxhash64("_labelled"), "_labelled").limit(class_sample))
        sample = part if sample is None else sample.union(part)
    # At most 2 * class_sample rows.
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample),
                                                F.col("doc_id") == F.col("_labelled"))
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, weights, features, swapped = [], [], [], []
        for batch in batches:
            labels += batch["label"].to_pylist()
            weights += batch["weight"].to_pylist()
            features += [x.values.to_numpy() for x in batch["features"]]
            swapped += [x.values.to_numpy() if x.is_valid else None for x in batch["swapped"]]
        model = fit(np.array(labels, float), np.array(weights, float), features, swapped,
                    counterfactual_weight)
        yield pa.RecordBatch.from_pylist([{"features": model.features.tolist(),
                                           "weights": model.weights.tolist(),
                                           "bias": model.bias}])

    # The sample is bounded, so one task can hold it; only the model reaches the driver.
    row = _training_rows(chosen).repartition(1).mapInArrow(
        train, "features array<long>, weights array<double>, bias double").first()
    if row is None:
        return fit(np.zeros(0), np.zeros(0), [], [])
    return ToxicityModel(np.array(row["features"], np.int64), np.array(row["weights"]), row["bias"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with toxicity: 0 to 1, higher for text more like the toxic examples.

    The whole text counts and nothing else. A null or empty text gets the score of no words.
    All rows and columns are kept; a column named toxicity is replaced.
    """
    docs = docs.drop("toxicity")
    schema = StructType([*docs.schema, StructField("toxicity", DoubleType())])
    at = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        for batch in batches:
            totals = []
            for start, stop in slices(batch[at]):
                rows, features = text_features(batch[at].slice(start, stop - start))
                hit = table[features] != 0
                rows, features = _distinct(rows[hit], features[hit])
                totals.append(np.bincount(rows, table[features], stop - start))
            z = np.clip(np.concatenate([np.zeros(0), *totals]) + model.bias, -50, 50)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-z)))],
                                             [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(score, schema)
