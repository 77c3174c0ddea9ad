"""Token ids and token counts of whole texts, in Arrow batches balanced by bytes.

Both tokenizers treat a word and what precedes it independently once the text is cut at a safe
boundary: white space for the word-ending BPE, one lone space for the piece model. Texts are
therefore cut there, and every distinct word of a batch is encoded once; a bounded memo keeps
words between batches. The result equals encoding the whole text in one call.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 4 << 20
MEMO_WORDS = 1_000_000

WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]+")
# One space between two characters that are neither a space nor the piece model's space mark.
LONE_SPACE = re.compile(rb"(?<=[^ ])(?<!\xe2\x96\x81) (?=[^ ])(?!\xe2\x96\x81)")
LATIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds:
    """Ids of the ``tokenizers`` library, as little-endian unsigned 32-bit integers."""

    boundary = WHITE_SPACE

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.memo: dict[bytes, bytes] = {}
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(0x61, 0x100) if LATIN_WORD.fullmatch(chr(c))]
        self.letters = {ord(c): to_bytes.pre_tokenize_str(c)[0][0] for c in letters}
        self.whole_words = self._letters_reach_the_model_whole()

    def _letters_reach_the_model_whole(self) -> bool:
        """Whether a lower-cased run of letters is one unit of this tokenizer's model."""
        probe = "Straßenöaéb"
        return (self.tokenizer.encode(probe, add_special_tokens=False).ids
                == self._model_ids(probe))

    def _model_ids(self, word: str) -> list[int]:
        return [t.id for t in
                self.tokenizer.model.tokenize(word.lower().translate(self.letters))]

    def learn(self, words: list[bytes]) -> None:
        rest = []
        for word in words:
            match = self.whole_words and LATIN_WORD.fullmatch(word.decode())
            if match and not match[2]:
                self.memo[word] = packed(self._model_ids(match[1]))
            else:
                rest.append((word, match))
        plain = [word for word, match in rest if not match]
        marks = {match[2] for _, match in rest if match}
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in plain] + sorted(marks),
                                                   add_special_tokens=False)
        ids = [packed(e.ids) for e in encoded]
        self.memo.update(zip(plain, ids))
        mark_ids = dict(zip(sorted(marks), ids[len(plain):]))
        for word, match in rest:
            if match:
                self.memo[word] = packed(self._model_ids(match[1])) + mark_ids[match[2]]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text, joined over its words."""
        words = [text.split() for text in texts]
        remember(self, {w for text in words for w in text})
        return [b"".join(map(self.memo.__getitem__, text)) for text in words]


class PieceCounts:
    """Token counts of the ``sentencepiece`` library."""

    boundary = LONE_SPACE

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_file=path)
        self.memo: dict[bytes, int] = {}

    def learn(self, words: list[bytes]) -> None:
        encoded = self.processor.encode([w.decode() for w in words], num_threads=1)
        self.memo.update(zip(words, map(len, encoded)))

    def encode(self, texts: list[bytes]) -> list[int]:
        """The number of tokens of each text, summed over its words."""
        words = [self._words(text) for text in texts]
        remember(self, {w for text in words for w in text})
        return [sum(map(self.memo.__getitem__, text)) for text in words]

    @staticmethod
    def _words(text: bytes) -> list[bytes]:
        if b"  " in text or b"\xe2\x96\x81" in text or text[:1] == b" " or text[-1:] == b" ":
            return LONE_SPACE.split(text)
        return text.split(b" ")


def remember(encoder, words: set[bytes]) -> None:
    """Encode the words that the memo lacks; start a full memo afresh."""
    if len(encoder.memo) > MEMO_WORDS:
        encoder.memo.clear()
    new = [w for w in words if w not in encoder.memo]
    if new:
        encoder.learn(new)


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordIds | PieceCounts:
    """The encoder for a ``.json`` or ``.model`` file, loaded once for each Python worker."""
    return PieceCounts(path) if path.endswith(".model") else WordIds(path)


def balanced(texts: list[bytes], boundary: re.Pattern,
             limit: int = BATCH_BYTES) -> Iterator[tuple[list[int], list[bytes]]]:
    """Batches of (text numbers, pieces) of about ``limit`` bytes; long texts are cut safely."""
    rows, pieces, size = [], [], 0
    for row, text in enumerate(texts):
        at = 0
        while True:
            room = limit - size
            cut = boundary.search(text, at + room) if len(text) - at > room else None
            piece = text[at:cut.start()] if cut else text[at:]
            rows.append(row)
            pieces.append(piece)
            size += len(piece)
            if size >= limit:
                yield rows, pieces
                rows, pieces, size = [], [], 0
            if not cut:
                break
            at = cut.end()
    if rows:
        yield rows, pieces


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 texts of an Arrow column, null as empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """Bytes and tokens of every document's whole text, and whether it exceeds ``limit`` tokens.

    Returns doc_id, n_bytes, n_tokens, over_limit; one row for each input row. A null text counts
    as empty (0 tokens). Repeated rows and null ids are kept as they are; other columns are not
    read. ``tokenizer`` is the path of a tokenizer file that every worker can open.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch in batches:
            texts = text_bytes(batch.column(1))
            tokens = np.zeros(len(texts), np.int64)
            for rows, pieces in balanced(texts, encoder.boundary):
                counts = encoder.encode(pieces)
                if isinstance(encoder, WordIds):
                    counts = [len(ids) // 4 for ids in counts]
                np.add.at(tokens, rows, counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(tokens)],
                ["doc_id", "n_bytes", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
