"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

Counts of words and word pairs are quantised on a logarithmic scale, and an n-gram at level q is
stored in a Bloom filter once for each level 1..q. A count is read back by probing level after
level until one is missing, so a few bits hold what would otherwise be a hash table entry. The
filter's size follows the number of n-grams. Workers get it by broadcast up to ``FILTER_BYTES``;
a larger one is stored by segment, and the distinct n-grams of the texts are sent to the segments.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from rfmforge.llm.words import hash_words, mix, slices
from rfmforge.session import checkpointed

FILTER_BYTES = 256 << 20  # largest filter that is broadcast
SEGMENT_TOKENS = 8 << 20  # training tokens for each segment of the filter, at most
SENT_SLICE_BYTES = 256 << 10  # text whose n-grams are sent to a stored filter together
BITS_PER_ENTRY = 12
PROBES = 3
STEPS_PER_DOUBLING = 2
PAIR_SHARE = 0.1  # weight of the pair estimate against the single word's
FREQUENT_WORDS = 500_000  # exact counts sent to every worker; rarer words are joined
END = np.uint64(0x5851F42D4C957F2D)
_PAIR = np.uint64(0xDA942042E4DD58B5)
_LEVEL = np.uint64(0x9E3779B97F4A7C15)
_SCORE_FIELDS = (StructType().add("n_tokens", "long").add("_known", "long")
                 .add("_log_counts", "double").add("score", "double")
                 .add("_unsent", ArrayType(LongType())))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every token: the words of each text, then one end."""
    rows, (words,) = hash_words(texts)
    tokens = np.full(len(words) + len(texts), END)
    tokens[np.arange(len(words)) + rows] = words
    count = np.bincount(rows, minlength=len(texts)) + 1
    return np.repeat(np.arange(len(texts)), count), tokens


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Hash of every token with the one before it; an end stands before each first word."""
    return mix(np.concatenate([[END], tokens[:-1]]) * _PAIR + tokens)


def _slices_of_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for start, stop in slices(batch[0]):
            yield _tokens(batch[0].slice(start, stop - start))[1]


def word_counts(texts: DataFrame) -> DataFrame:
    """word (hash) and n: how often each token occurs in all of ``texts`` (text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _slices_of_tokens(batches):
            words, n = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)],
                                             ["word", "n"])

    return (texts.select("text").mapInArrow(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def pair_counts(texts: DataFrame, segments: int) -> DataFrame:
    """All pairs: segment, and binary columns pairs (uint32) and n (uint32).

    A pair's hash gives its segment and its number there; size is the sum of the pairs' levels. Tasks add up their own pairs before
    they leave, so a frequent pair sends one entry for each slice of text.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _slices_of_tokens(batches):
            pairs = _pairs(tokens)
            key, n = np.unique(_in_segments(pairs, segments), return_counts=True)
            cuts = np.searchsorted(key, np.arange(segments + 1, dtype=np.uint64) << np.uint64(32))
            low, n = key.astype("<u4"), n.astype("<u4")
            full = np.flatnonzero(np.diff(cuts))
            spans = [slice(cuts[i], cuts[i + 1]) for i in full]
            yield pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int32()), pa.array([low[s].tobytes() for s in spans]),
                 pa.array([n[s].tobytes() for s in spans])], ["segment", "pairs", "n"])

    def add_up(part: pa.Table) -> pa.Table:
        low = np.frombuffer(b"".join(part["pairs"].to_pylist()), "<u4")
        n = np.frombuffer(b"".join(part["n"].to_pylist()), "<u4")
        order = np.argsort(low, kind="stable")
        pairs, starts = np.unique(low[order], return_index=True)
        total = np.add.reduceat(n[order].astype(np.int64), starts)
        return pa.table({"segment": part["segment"][:1],
                         "size": pa.array([int(level(total).sum())]), "pairs": [pairs.tobytes()],
                         "n": [np.minimum(total, 2**32 - 1).astype("<u4").tobytes()]})

    return (texts.select("text").mapInArrow(count, "segment int, pairs binary, n binary")
            .groupBy("segment").applyInArrow(add_up,
                                             "segment int, size long, pairs binary, n binary"))


def _in_segments(keys: np.ndarray, segments: int) -> np.ndarray:
    """Segment (upper half) and number within it (lower half) of 64-bit hashes."""
    return ((keys >> np.uint64(32)) % np.uint64(segments) << np.uint64(32)
            | keys & np.uint64(0xFFFFFFFF))


def level(counts: np.ndarray) -> np.ndarray:
    """Logarithmic level of counts; a count of 1 has level 1."""
    return 1 + np.floor(STEPS_PER_DOUBLING * np.log2(counts) + 1e-9).astype(np.int64)


def typical_count(levels: np.ndarray) -> np.ndarray:
    """Geometric middle of the counts of a level; 0 for level 0."""
    low = np.ceil(2.0 ** ((levels - 1) / STEPS_PER_DOUBLING) - 1e-9)
    high = np.maximum(low, np.ceil(2.0 ** (levels / STEPS_PER_DOUBLING) - 1e-9) - 1)
    return np.where(levels > 0, np.sqrt(low * high), 0.0)


def _places(numbers: np.ndarray, at: int, n_bits: int) -> Iterator[np.ndarray]:
    """Bits that stand for keys (by their number in a segment) at one level."""
    first = mix(numbers.astype(np.uint64) * _LEVEL + np.uint64(at))
    second = mix(first) | np.uint64(1)
    for i in range(PROBES):
        yield (first + np.uint64(i) * second) % np.uint64(n_bits)


def filter_segment(numbers: np.ndarray, levels: np.ndarray, n_bytes: int) -> bytes:
    """One segment of the filter, holding each key once for each of its levels."""
    bits = np.zeros(8 * n_bytes, bool)
    for at in range(1, int(levels.max(initial=0)) + 1):
        for place in _places(numbers[levels >= at], at, len(bits)):
            bits[place] = True
    return np.packbits(bits, bitorder="little").tobytes()


def read_levels(segments: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Level of each 64-bit hash: probe upwards until a level is missing."""
    place = _in_segments(keys, len(segments))
    segment, numbers = place >> np.uint64(32), place & np.uint64(0xFFFFFFFF)
    out = np.zeros(len(keys), np.int64)
    alive, at = np.arange(len(keys)), 1
    while len(alive):
        found = np.ones(len(alive), bool)
        for bit in _places(numbers[alive], at, 8 * segments.shape[1]):
            byte = segments[segment[alive], bit >> np.uint64(3)]
            found &= (byte >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        alive = alive[found]
        out[alive] = at
        at += 1
    return out


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Levels of the n-grams sent to each segment; the segment's own bits come first."""
    at, bits = -1, None
    for batch in batches:
        segment = batch["segment"].to_numpy()
        cuts = np.flatnonzero(np.diff(segment, prepend=-1, append=-1))
        for start, stop in zip(cuts, cuts[1:]):
            if segment[start] != at:
                at, bits = segment[start], np.zeros((1, 1), np.uint8)
            if batch["slice"][start].as_py() < 0:
                bits = np.frombuffer(batch["data"][start].as_py(), np.uint8)[None]
                start += 1
            sent = batch["data"].slice(start, stop - start).to_pylist()
            levels = read_levels(bits, np.frombuffer(b"".join(sent), "<u4").astype(np.uint64))
            parts = np.split(levels.astype(np.uint8), np.cumsum([len(x) // 4 for x in sent])[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch["segment"].slice(start, stop - start),
                 batch["slice"].slice(start, stop - start),
                 pa.array([x.tobytes() for x in parts[:len(sent)]], pa.binary())],
                ["segment", "slice", "levels"])


def _sent(words: np.ndarray, pairs: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of words and pairs in a stored filter, in its order, and that order.

    The segments of pairs follow those of words.
    """
    places = np.concatenate([_in_segments(words, segments), _in_segments(pairs, segments)
                             + (np.uint64(segments) << np.uint64(32))])
    order = np.argsort(places, kind="stable")
    return places[order], order


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


class LanguageModel:
    """Word and pair counts of a training corpus, ready to score texts."""

    def __init__(self, texts: DataFrame):
        self.counts = checkpointed(word_counts(texts), "word_counts")
        step = F.floor(F.log2("n") * STEPS_PER_DOUBLING + 1e-9) + 1
        by_level = [tuple(r) for r in self.counts.groupBy(step.alias("level")).agg(
            F.count(F.lit(1)), F.sum("n")).collect()]
        self.n_tokens = sum(n for _, _, n in by_level)
        self.n_words = sum(words for _, words, _ in by_level)
        self.typical_total = sum(words * float(typical_count(np.array([q]))[0])
                                 for q, words, _ in by_level)
        # Good and Turing's estimate of the share of tokens that are new words.
        once = sum(words for q, words, _ in by_level if q == 1)
        self.new_share = (once + 1) / (self.n_tokens + 2)

        self.segments = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                            -(-self.n_tokens // SEGMENT_TOKENS))
        pairs = checkpointed(pair_counts(texts, self.segments), "pair_counts")
        word_levels = sum(q * words for q, words, _ in by_level)
        pair_levels = pairs.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
        word_bytes, pair_bytes = (16 + BITS_PER_ENTRY * n // (8 * self.segments)
                                  for n in (word_levels, pair_levels))
        word_filter = self._word_filter(word_bytes)
        pair_filter = self._pair_filter(pairs, pair_bytes)
        self.filters = self.stored = None
        if self.segments * (word_bytes + pair_bytes) <= FILTER_BYTES:
            self.filters = (_join_segments(word_filter, self.segments, word_bytes),
                            _join_segments(pair_filter, self.segments, pair_bytes))
        else:
            self.stored = checkpointed(word_filter.union(pair_filter.select(
                (F.col("segment") + self.segments).alias("segment"), "bits")), "ngram_filter")

        self.frequent_level = 1 + max(
            [q for q, _, _ in by_level
             if sum(words for r, words, _ in by_level if r >= q) > FREQUENT_WORDS], default=0)
        self.rare = self.counts.where(step < self.frequent_level)
        frequent = self.counts.where(step >= self.frequent_level).toPandas().sort_values("word")
        self.frequent = frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)

    def _word_filter(self, n_bytes: int) -> DataFrame:
        segments = self.segments

        def build(part: pa.Table) -> pa.Table:
            keys = _in_segments(part["word"].to_numpy().view(np.uint64), segments)
            bits = filter_segment(keys & np.uint64(0xFFFFFFFF), level(part["n"].to_numpy()),
                                  n_bytes)
            return pa.table({"segment": part["segment"][:1], "bits": [bits]})

        segment = F.pmod(F.shiftrightunsigned("word", 32), F.lit(segments)).cast("int")
        return (self.counts.withColumn("segment", segment).groupBy("segment")
                .applyInArrow(build, "segment int, bits binary"))

    def _pair_filter(self, pairs: DataFrame, n_bytes: int) -> DataFrame:
        def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    low, n = (np.frombuffer(batch[name][i].as_py(), "<u4")
                              for name in ("pairs", "n"))
                    yield pa.RecordBatch.from_arrays(
                        [batch["segment"].slice(i, 1),
                         pa.array([filter_segment(low, level(n), n_bytes)], pa.binary())],
                        ["segment", "bits"])

        return pairs.mapInArrow(build, "segment int, bits binary")

    def _with_levels(self, docs: DataFrame) -> DataFrame:
        """Slices of ``docs`` (packed) with the levels of their n-grams from the stored filter."""
        segments = self.segments

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, stop in slices(batch[0], SENT_SLICE_BYTES):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([_packed(batch.slice(start, stop - start))])], ["docs"])

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number, data in zip(batch["slice"], batch["docs"]):
                    tokens = _tokens(_unpacked(data.as_py())[0])[1]
                    places, _ = _sent(np.unique(tokens), np.unique(_pairs(tokens)), segments)
                    full, starts = np.unique(places >> np.uint64(32), return_index=True)
                    parts = np.split(places.astype("<u4"), starts[1:])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(full.astype(np.int32)),
                         pa.array(np.full(len(full), number.as_py())),
                         pa.array([x.tobytes() for x in parts])], ["segment", "slice", "data"])

        # Written once, so that both uses below see the same slice numbers.
        packed = checkpointed(docs.mapInArrow(pack, "docs binary").withColumn(
            "slice", F.monotonically_increasing_id()), "language_model_slices")
        bits = self.stored.select("segment", F.lit(-1).cast("long").alias("slice"),
                                  F.col("bits").alias("data"))
        levels = (packed.mapInArrow(send, "segment int, slice long, data binary").union(bits)
                  .repartition("segment").sortWithinPartitions("segment", "slice")
                  .mapInArrow(_probe, "segment int, slice long, levels binary")
                  .groupBy("slice").agg(F.sort_array(F.collect_list(
                      F.struct("segment", "levels")))["levels"].alias("levels")))
        return packed.join(levels, "slice").select("docs", "levels")

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with n_tokens, n_known, base_score and score of every whole text.

        base_score adds log10((c + 1) / (N + V + 1)) over the tokens, c being a token's exact
        count in training. score is the model's log10 probability: the single-word estimate,
        with Good and Turing's share for new words, mixed with the pair estimate. A null text is
        one end. All rows are kept; columns with the names above are replaced.
        """
        docs = docs.drop("n_tokens", "n_known", "base_score", "score")
        # The other columns travel in one struct, so that no helper column can clash with them.
        kept = [name for name in docs.columns if name != "text"]
        texts = docs.select("text", F.struct(*(kept or [F.lit(0)])).alias("row"))
        schema = StructType([texts.schema["row"], *_SCORE_FIELDS])
        shared = docs.sparkSession.sparkContext.broadcast((self.filters, *self.frequent))
        typical_total, new_share, segments = self.typical_total, self.new_share, self.segments

        def score_slice(batch: pa.RecordBatch, sent_levels: bytes | None) -> pa.RecordBatch:
            filters, frequent, frequent_n = shared.value
            rows, tokens = _tokens(batch[0])
            words, which = np.unique(tokens, return_inverse=True)
            pairs, pair = np.unique(_pairs(tokens), return_inverse=True)
            if sent_levels is None:
                word_levels, pair_levels = map(read_levels, filters, (words, pairs))
            else:
                levels = np.zeros(len(words) + len(pairs), np.int64)
                levels[_sent(words, pairs, segments)[1]] = np.frombuffer(sent_levels, np.uint8)
                word_levels, pair_levels = np.split(levels, [len(words)])
            count = typical_count(word_levels)
            single = np.where(count > 0, (1 - new_share) * count / typical_total,
                              new_share)[which]
            together = typical_count(pair_levels)[pair]
            end = count[np.searchsorted(words, END)]
            before = np.concatenate([[end], count[which][:-1]])
            mixed = (1 - PAIR_SHARE) * single + PAIR_SHARE * np.minimum(
                1, together / np.maximum(before, 1))
            log_p = np.log10(np.where(before > 0, mixed, single))

            n = len(batch)
            signed = words.view(np.int64)
            at = np.minimum(np.searchsorted(frequent, signed), max(0, len(frequent) - 1))
            known = frequent[at] == signed if len(frequent) else np.zeros(len(words), bool)
            exact = np.log10(np.where(known, frequent_n[at] + 1, 1) if len(frequent)
                             else np.ones(len(words)))
            rare = ~known[which]
            unsent = np.split(signed[which][rare], np.searchsorted(rows[rare], range(1, n)))
            return pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(np.bincount(rows, minlength=n)),
                 pa.array(np.bincount(rows[~rare], minlength=n)),
                 pa.array(np.bincount(rows, exact[which], n)),
                 pa.array(np.bincount(rows, log_p, n)),
                 pa.array(unsent, pa.list_(pa.int64()))], schema.fieldNames())

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, stop in slices(batch[0]):
                    yield score_slice(batch.slice(start, stop - start), None)

        def score_packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for data, levels in zip(batch["docs"], batch["levels"]):
                    yield score_slice(_unpacked(data.as_py()), b"".join(levels.as_py()))

        estimated = (texts.mapInArrow(score, schema) if self.stored is None
                     else self._with_levels(texts).mapInArrow(score_packed, schema))
        # Written once, so that both uses below see the same row numbers.
        scored = checkpointed(estimated.withColumn("number", F.monotonically_increasing_id()),
                              "language_model_scores")
        # Counts of the words that were not sent to the workers.
        more = (scored.select("number", F.explode("_unsent").alias("word")).join(self.rare, "word")
                .groupBy("number").agg(F.count(F.lit(1)).alias("more"),
                                       F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
        size = math.log10(self.n_tokens + self.n_words + 1)
        return (scored.join(more, "number", "left").select(
            *(F.col("row").getField(name).alias(name) for name in kept), "n_tokens",
            (F.col("_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
            (F.col("_log_counts") + F.coalesce("more_logs", F.lit(0.0))
             - F.col("n_tokens") * size).alias("base_score"), "score"))


def _join_segments(built: DataFrame, segments: int, n_bytes: int) -> np.ndarray:
    """The filter as one row for each segment."""
    out = np.zeros((segments, n_bytes), np.uint8)
    for row in built.toLocalIterator():
        out[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return out


def score_documents(docs: DataFrame, train: Column) -> DataFrame:
    """Learn a model from the rows where ``train`` holds and score every row of ``docs``.

    Returns the other columns of ``docs`` (without text), the columns of ``LanguageModel.score``
    and train_tokens, the number of training tokens. Without training rows, every word is new.
    """
    model = LanguageModel(docs.where(train).select("text"))
    return model.score(docs).withColumn("train_tokens", F.lit(model.n_tokens).cast("long"))
