"""The corpus jobs over a folder of small tables: what each derives from its operator's output."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest

from brute import ODD_TEXTS, vector_codes, words
from rfmforge.llm import jobs
from rfmforge.llm.tokens import load_encoder


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    # Made up for the test: every third document is toxic and says so.
    texts = [*ODD_TEXTS, *(f"w{i} w{i + 1} some words {'idiot' if i % 3 == 0 else 'fine'} " * 4
                           for i in range(60))]
    tables = {
        "documents": ([(i, t, "en", f"s{i % 2}", 0) for i, t in enumerate(texts)],
                      "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int("idiot" in (t or ""))) for i, t in enumerate(texts)],
                   "doc_id long, quality int, toxic int"),
        "embeddings": ([(i, [float(i % 7), 0.25 * i, -1.0, 2.0] * 4, i % 3) for i in range(50)],
                       "vec_id long, embedding array<float>, label int")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(path / f"{name}.parquet"))
    return str(path), texts


def rows_of(job, spark, folder):
    return {r[0]: r for r in job(spark, folder[0]).collect()}


def remainder(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def test_held_out_folds(spark, folder):
    toxic = rows_of(jobs.toxicity_scores, spark, folder)
    model = rows_of(jobs.language_model_scores, spark, folder)
    assert len(toxic) == len(model) == len(folder[1])
    for i in toxic:
        assert toxic[i]["held_out"] == (remainder(i, 5) == 0)
        assert toxic[i]["predicted"] == int(toxic[i]["score"] >= 0.5)
        assert model[i]["held_out"] == (remainder(i, 7) == 2)
    held = [i for i in toxic if i >= len(ODD_TEXTS) and toxic[i]["held_out"]]
    assert all(toxic[i]["predicted"] == ("idiot" in folder[1][i]) for i in held) and held


def test_kept_text_checksums(spark, folder):
    rows = rows_of(jobs.repeated_line_removal, spark, folder)
    for i in (0, 1, 4, 7):      # without any shared line
        assert rows[i]["kept_sha256"] == hashlib.sha256((folder[1][i] or "").encode()).hexdigest()
    assert rows[11]["n_dropped"] == 1 and rows[11]["kept_sha256"] == hashlib.sha256(
        b"only here").hexdigest()


def test_packed_pieces_hold_every_id(spark, folder):
    encode = load_encoder(jobs.tokenizer("word_bpe_49k.json")).tokenizer.encode
    pieces = jobs.packed_sequences(spark, folder[0]).collect()
    for i, text in enumerate(folder[1]):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        mine = sorted((r for r in pieces if r["doc_id"] == i), key=lambda r: r["start"])
        assert sum(r["length"] for r in mine) == len(ids) == mine[0]["doc_tokens"]
        for r in mine:
            part = ids[r["start"]:r["start"] + r["length"]]
            assert r["ids_crc32"] == zlib.crc32(part.tobytes())


def test_quality_verdicts(spark, folder):
    for i, row in rows_of(jobs.document_quality, spark, folder).items():
        n = len(words(folder[1][i]))
        assert row["n_words"] == n
        assert row["base_failed"] == (n < 10 or 100 * row["n_repeat_words"] > 20 * n)
        assert not (row["kept"] and row["base_failed"])


def test_vector_code_digests(spark, folder):
    vectors = {i: [float(i % 7), 0.25 * i, -1.0, 2.0] * 4 for i in range(50)}
    expected, books = vector_codes(vectors, 4096, 8, 16, 6)
    digest = hashlib.sha256(",".join(
        str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    rows = rows_of(jobs.vector_codes, spark, folder)
    assert {i: (r["code"], r["error"]) for i, r in rows.items()} == {
        i: (code.hex(), error) for i, (code, error) in expected.items()}
    assert {r["codebooks_sha256"] for r in rows.values()} == {digest}
    assert rows[0]["label_error"] == sum(expected[i][1] for i in range(0, 50, 3))


def test_piece_digests(spark, folder):
    library = load_encoder(jobs.tokenizer("piece_bpe_32k.model")).processor
    for i, row in rows_of(jobs.piece_round_trip, spark, folder).items():
        ids = library.encode(folder[1][i] or "") + [2]
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
