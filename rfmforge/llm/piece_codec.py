"""Encode texts with a merge-type piece vocabulary, and decode them again.

A word starts as single characters. An agenda holds every adjacent pair of symbols that forms a
piece; the pair with the best score merges first, the leftmost among equals, and its new neighbours
join the agenda. Characters outside the vocabulary become byte pieces. Texts are cut at lone
spaces, which no merge crosses, and each distinct word is merged once. Every new word is checked
against the ``sentencepiece`` library before it is used.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmforge.llm.tokens import PieceCounts, balanced, packed, remember, text_bytes
from rfmforge.llm.words import slices

SPACE = "▁"


def merge_symbols(symbols: list[str], scores: dict[str, float]) -> list[str]:
    """Merge adjacent symbols, best-scored pair first, until no pair is a piece."""
    symbols = [*symbols, ""]
    after = list(range(1, len(symbols) + 1))
    before = list(range(-1, len(symbols) - 1))
    end = len(symbols) - 1
    agenda = [(-scores[pair], i, pair) for i, pair in
              enumerate(map(str.__add__, symbols, symbols[1:end])) if pair in scores]
    heapify(agenda)
    while agenda:
        _, left, pair = heappop(agenda)
        right = after[left]
        if not symbols[left] or right >= end or symbols[left] + symbols[right] != pair:
            continue
        symbols[left], symbols[right] = pair, ""
        after[left] = following = after[right]
        before[following] = left
        previous = before[left]
        if previous >= 0 and (new := symbols[previous] + pair) in scores:
            heappush(agenda, (-scores[new], previous, new))
        if following < end and (new := pair + symbols[following]) in scores:
            heappush(agenda, (-scores[new], left, new))
    return [s for s in symbols if s]


class PieceCodec(PieceCounts):
    """Ids of texts by score-ordered merges, and the texts that ids stand for."""

    def __init__(self, path: str):
        super().__init__(path)
        model = self.processor
        ids = range(model.get_piece_size())
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i)
                                        or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        surfaces = [b""] * len(ids)
        for piece, i in self.ids.items():
            surfaces[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes):
            surfaces[i] = bytes([b])
        self.surfaces = pa.array(surfaces, pa.large_binary())

    def merged(self, word: str) -> list[int]:
        """Ids of one word, with the space before it."""
        if not word:
            return []
        out = []
        for symbol in merge_symbols(list(SPACE + word.replace(" ", SPACE)), self.scores):
            if symbol in self.ids:
                out.append(self.ids[symbol])
            else:
                out += [self.bytes[b] for b in symbol.encode()]
        return out

    def learn(self, words: list[bytes]) -> None:
        texts = [word.decode() for word in words]
        for word, text, expected in zip(words, texts, self.processor.encode(texts, num_threads=1)):
            ids = self.merged(text)
            if ids != expected:
                raise ValueError(f"merges give {ids} for {text!r}, the library {expected}")
            self.memo[word] = packed(ids)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        words = [self._words(text) for text in texts]
        remember(self, {w for text in words for w in text})
        return [b"".join(map(self.memo.__getitem__, text)) for text in words]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts behind lists of ids that ``encode`` gave."""
        surfaces = self.surfaces.take(ids.values)
        edges = np.frombuffer(surfaces.buffers()[1], np.int64)[ids.offsets.to_numpy()].tolist()
        joined = surfaces.buffers()[2].to_pybytes()
        return pa.array([joined[start + 1:end] for start, end in zip(edges, edges[1:])],
                        pa.binary()).cast(pa.string())


@lru_cache(maxsize=2)
def load_codec(path: str) -> PieceCodec:
    """The codec for a piece model, loaded once for each Python worker."""
    return PieceCodec(path)


def encode_documents(docs: DataFrame, model: str, end_id: int) -> DataFrame:
    """Piece ids of every document's whole text, followed by ``end_id``, and their decoded text.

    Returns doc_id, ids and decoded; one row for each input row. A null or empty text has only the
    end id and decodes to an empty text. Repeated rows and null ids are kept as they are; other
    columns are not read. ``model`` is the path of a piece model of merge type, without a
    normalization of its own, that every worker can open; a vocabulary whose merges differ from
    the library's raises an error.
    """
    end = packed([end_id])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(model)
        for batch in batches:
            for start, stop in slices(batch["text"]):
                texts = text_bytes(batch["text"][start:stop])
                parts = [[] for _ in texts]
                for rows, pieces in balanced(texts, codec.boundary):
                    for row, ids in zip(rows, codec.encode(pieces)):
                        parts[row].append(ids)
                coded = [b"".join([*part, end]) for part in parts]
                offsets = np.cumsum([0, *map(len, coded)]) // 4
                ids = pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()),
                    pa.array(np.frombuffer(b"".join(coded), np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][start:stop], ids, codec.decode(ids)],
                    ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")
