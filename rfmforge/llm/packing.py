"""Pack token sequences of fixed length from whole documents with next to no padding.

Documents longer than a sequence are cut into full sequences and a rest. The rests are packed
shortest pack first over the histogram of their lengths: lengths are placed longest first, each
into the emptiest open packs that take it, for all documents of a length at once. Once the space
left in open packs would hold all that is still to be placed, pieces are cut to fill it. The plan
is then joined back to the documents by their rank within a length.

Each task packs its documents in groups of about ``GROUP_TOKENS`` tokens, so that no text moves
between tasks and a group wastes less than one sequence.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmforge.llm.token_store import encoded_documents

GROUP_TOKENS = 4 << 20
PIECE_TYPE = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
              "offset long, ids binary")


def plan_packs(counts: np.ndarray, size: int) -> np.ndarray:
    """Placements of ``counts[n]`` pieces of each length n <= ``size`` into sequences.

    Rows: length, first rank, number of pieces, first sequence, offset there, first token of the
    piece, tokens placed. Piece number ``first rank + i`` of a length goes to sequence
    ``first sequence + i``.
    """
    packs: list[tuple[int, int, int]] = []  # fill, first sequence, number of sequences
    left = int(counts @ np.arange(len(counts)))
    space = sequences = 0
    plan = []
    for length in range(len(counts) - 1, 0, -1):
        todo = [(0, int(counts[length]), 0)] if counts[length] else []
        while todo:
            rank, n, cut = todo.pop()
            rest = length - cut
            if packs and (packs[0][0] + rest <= size or space >= left):
                fill, first, free = heapq.heappop(packs)
                many, take = min(n, free), min(rest, size - fill)
                if free > many:
                    heapq.heappush(packs, (fill, first + many, free - many))
                space -= many * take
            else:
                many, take, fill, first = min(n, max(1, (left - space) // size)), rest, 0, sequences
                sequences += many
                space += many * (size - take)
            plan.append((length, rank, many, first, fill, cut, take))
            left -= many * take
            if fill + take < size:
                heapq.heappush(packs, (fill + take, first, many))
            if n > many:
                todo.append((rank + many, n - many, cut))
            if take < rest:
                todo.append((rank, many, cut + take))
    return np.array(plan, np.int64).reshape(-1, 7)


def pack_group(tokens: np.ndarray, size: int) -> dict[str, np.ndarray]:
    """Pieces of documents with so many ``tokens`` each, in the order of their sequences.

    Returns arrays doc (number in ``tokens``), start, length, sequence and offset.
    """
    full = tokens // size
    doc = np.repeat(np.arange(len(tokens)), full + (tokens % size > 0))
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(np.bincount(doc, minlength=len(tokens)))
                                             - np.bincount(doc, minlength=len(tokens)),
                                             full + (tokens % size > 0))) * size
    length = np.minimum(size, tokens[doc] - start)
    by_length = np.argsort(length, kind="stable")
    counts = np.bincount(length, minlength=size + 1)
    plan = plan_packs(counts, size)
    lengths, rank, many, first, offset, cut, take = plan.T
    step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    piece = by_length[np.repeat((np.cumsum(counts) - counts)[lengths] + rank, many) + step]
    out = {"doc": doc[piece], "start": start[piece] + np.repeat(cut, many),
           "length": np.repeat(take, many), "sequence": np.repeat(first, many) + step,
           "offset": np.repeat(offset, many)}
    order = np.lexsort((out["offset"], out["sequence"]))
    return {name: values[order] for name, values in out.items()}


def pack_documents(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and pack all ids into sequences.

    One row for each piece: doc_id, start (the document's ids before it), length, doc_tokens,
    sequence_id, offset (in the sequence, gapless from 0) and ids (little-endian unsigned 32-bit
    integers). Each id lies in exactly one piece and no sequence exceeds ``size``. A null text
    counts as empty and gives ``end_id`` alone. Repeated rows and null ids are packed like any
    other; an empty table gives no pieces; other columns are not read.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        doc_ids, texts, tokens = [], [], 0
        for more_ids, more in encoded_documents(batches, tokenizer, end_id):
            doc_ids += more_ids
            texts += more
            tokens += sum(map(len, more)) // 4
            if tokens >= GROUP_TOKENS:
                pieces = pack_group(np.array([len(x) // 4 for x in texts]), size)
                yield rows(doc_ids, texts, pieces, sequence)
                sequence += int(pieces["sequence"][-1]) + 1
                doc_ids, texts, tokens = [], [], 0
        if texts:
            pieces = pack_group(np.array([len(x) // 4 for x in texts]), size)
            yield rows(doc_ids, texts, pieces, sequence)

    def rows(doc_ids: list, texts: list[bytes], pieces: dict, sequence: int) -> pa.RecordBatch:
        ends = pieces["start"] + pieces["length"]
        ids = [texts[d][4 * a:4 * b] for d, a, b in zip(pieces["doc"], pieces["start"], ends)]
        doc_tokens = np.array([len(x) // 4 for x in texts])[pieces["doc"]]
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()).take(pa.array(pieces["doc"])),
             pa.array(pieces["start"]), pa.array(pieces["length"]), pa.array(doc_tokens),
             pa.array(pieces["sequence"] + sequence), pa.array(pieces["offset"]),
             pa.array(ids, pa.binary())],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECE_TYPE)
