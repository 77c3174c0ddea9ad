"""Vector codes, piece ids and source distances against plain versions, on small rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import brute
from brute import ODD_TEXTS, documents
from rfmforge.llm import source_divergence as divergence
from rfmforge.llm import vector_codes
from rfmforge.llm.piece_codec import encode_documents, load_codec
from rfmforge.llm.source_divergence import source_divergence
from rfmforge.llm.vector_codes import compress_vectors, with_label_errors

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int, code string, salt int"


def vector_frame(spark, vectors, labels=lambda i: i % 3 or None):
    return spark.createDataFrame([(i, v, labels(i or 0), "x", 1) for i, v in vectors],
                                 VECTOR_SCHEMA)


def test_vector_codes_equal_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_BYTES", 2000)
    rng = random.Random(4)
    # Coarse values, so that distances tie, entries repeat and some stay unused.
    vectors = {i: [rng.randint(-3, 3) / 4 for _ in range(8)] for i in range(300)}
    odd = [(900, None), (901, [None] + [0.5] * 7), (902, [float("nan")] * 8),
           (903, [float("inf")] * 8), (904, []), (905, [1.0] * 3)]
    codes, books = compress_vectors(vector_frame(spark, [*vectors.items(), *odd]), scale=8,
                                    parts=4, entries=7, rounds=5)
    expected, expected_books = brute.vector_codes(vectors, 8, 4, 7, 5)
    rows = with_label_errors(codes).collect()
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in rows} == expected
    assert books.tolist() == expected_books and len(rows) == 300
    by_label = {}
    for i, (_, error) in expected.items():
        by_label[i % 3 or None] = by_label.get(i % 3 or None, 0) + error
    assert all(r["label_error"] == by_label[r["vec_id"] % 3 or None] for r in rows)


def test_parts_with_a_fixed_entry_meet_only_moved_entries():
    part = np.array([[0], [10], [20]])
    code, distance = np.array([0, 1, 1], np.uint16), np.array([1, 0, 100])
    # Entry 0 stayed at 1 with its stored distance; entry 1 moved from 10 to 21.
    vector_codes.reassign(part, np.array([[1], [21]]), np.array([False, True, True]), code,
                          distance)
    assert code.tolist() == [0, 0, 1] and distance.tolist() == [1, 81, 1]


def test_vector_codes_of_few_repeated_and_no_vectors(spark):
    rows = [(1, [0.5, 1.0, 2.0]), (1, [0.5, 1.0, 2.0]), (None, [3.0, 1.0, 2.0])]
    codes, books = compress_vectors(vector_frame(spark, rows), parts=2)
    assert sorted((r["vec_id"] or 0, r["error"]) for r in codes.collect()) == [(0, 0), (1, 0), (1, 0)]
    assert books.shape == (2, 3, 2)
    codes, _ = compress_vectors(vector_frame(spark, [(1, None)]))
    assert with_label_errors(codes).collect() == []
    with pytest.raises(Exception, match="scaled components"):
        compress_vectors(vector_frame(spark, [(1, [1e30] * 8)]))


def test_piece_ids_and_decoded_texts_equal_the_library(spark):
    library = load_codec(PIECES).processor
    rng = random.Random(5)
    # Random strings made up for the test: spaces, marks, other scripts and rare characters.
    texts = ODD_TEXTS + ["".join(rng.choices("ab e.▁ \n,éß𝄞中\x00'<0x41>", k=rng.randint(1, 60)))
                         for _ in range(300)] + ["long " * 900_000 + "z" * 70_000]
    rows = encode_documents(documents(spark, texts, repeat=2), PIECES, 2).collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        ids = library.encode(texts[r["doc_id"]] or "") + [2]
        assert r["ids"] == ids and r["decoded"] == library.decode(ids)
    assert encode_documents(documents(spark, []), PIECES, 2).collect() == []


def test_source_distances_equal_term_by_term_sums(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 16)
    monkeypatch.setattr(divergence, "PRODUCT_TERMS", 5)
    monkeypatch.setattr(divergence, "PRODUCT_SOURCES", 3)
    monkeypatch.setattr(divergence, "SLICE_BYTES", 500)
    rng = random.Random(6)
    words = [f"{a}{b}" for a in "abcÀéZ" for b in "xyzßQ中"]
    docs = [(rng.choice(["en", "de"]), rng.choice(["s0", "s0", "s1", "s2", "s3", "S", None]),
             "-".join(w for w in words if rng.random() < 0.2) + " 7\x1c" + rng.choice(words) * 2)
            for _ in range(200)]
    docs += [("en", "silent", None), ("en", "silent", "12 !"), (None, "alone", "one"),
             ("fr", "a", "rare"), ("fr", "b", ""), docs[0], docs[0]]
    frame = spark.createDataFrame([(*d, 1, "r") for d in docs],
                                  "lang string, source string, text string, n int, rank string")
    rows = source_divergence(frame, min_docs=20, top_terms=6).collect()
    expected = brute.source_divergence(docs, 20, 6)
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)
    assert {r[0] for r in expected} == {"en", "de", "fr"}
    assert source_divergence(frame.limit(0)).collect() == []
