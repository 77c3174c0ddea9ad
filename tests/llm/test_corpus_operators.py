"""Corpus operators against plain versions, on small rows with odd texts."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brute import BLANKS, LOWER, ODD_TEXTS, WORD, components, documents, shingles, words
from rfmforge.llm import components as link_components
from rfmforge.llm import language_model, near_duplicates, toxicity, vector_search
from rfmforge.llm.components import connected_components
from rfmforge.llm.line_dedup import LineIndex, drop_repeated_lines
from rfmforge.llm.mixing import mix_sources, source_rates
from rfmforge.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from rfmforge.llm.packing import pack_documents, pack_group
from rfmforge.llm.quality_rules import quality_ledger, rule_ablation
from rfmforge.llm.token_store import (
    EliasFano,
    read_token_store,
    stored_documents,
    write_token_store,
)
from rfmforge.llm.tokens import LONE_SPACE, balanced, count_tokens, load_encoder
from rfmforge.llm.toxicity import fit, score_toxicity, train_toxicity
from rfmforge.llm.vector_search import top_k
from rfmforge.llm.words import slices
from rfmforge.session import checkpointed

WORD_IDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def word_ids(text: str | None) -> list[int]:
    tokenizer = load_encoder(WORD_IDS).tokenizer
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_counts_equal_the_library(spark):
    library = load_encoder(PIECES).processor
    rows = count_tokens(documents(spark, repeat=2), PIECES, 30).collect()
    assert len(rows) == 2 * len(ODD_TEXTS)
    for r in rows:
        text = ODD_TEXTS[r["doc_id"]] or ""
        n = len(library.encode(text))
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > 30)


def test_long_texts_are_cut_only_at_safe_boundaries():
    text = "a  b ▁ c " * 50 + "end"
    pieces = [p for _, batch in balanced([text.encode()], LONE_SPACE, 40) for p in batch]
    assert len(pieces) > 5 and b" ".join(pieces).decode() == text
    encoder = load_encoder(PIECES)
    assert sum(encoder.encode(pieces)) == len(encoder.processor.encode(text))


def test_token_store_round_trip(spark, tmp_path):
    docs = documents(spark)
    write_token_store(docs, WORD_IDS, str(tmp_path / "store"), 1)
    rows = sorted(read_token_store(spark, str(tmp_path / "store")).collect())
    start = 0
    for r in rows:
        ids = word_ids(ODD_TEXTS[r["doc_id"]])
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), checksum(ids))
        start += len(ids)
    assert len(rows) == len(ODD_TEXTS)


def test_single_documents_are_read_from_the_store(spark, tmp_path):
    write_token_store(documents(spark), WORD_IDS, str(tmp_path / "store"), 1)
    rows = stored_documents(spark, str(tmp_path / "store"), [0, 7, 11, 999]).collect()
    assert {r["doc_id"]: r["ids"] for r in rows} == {i: word_ids(ODD_TEXTS[i]) for i in (0, 7, 11)}


def test_columns_with_the_names_of_helpers_stay(spark):
    docs = documents(spark)
    names = ["row", "draw", "steps", "copies", "order", "of_source", "document", "lines", "cut",
             "_row", "_source", "_draw", "_extra", "key", "number", "_known", "_unsent", "more"]
    for i, name in enumerate(names):
        docs = docs.withColumn(name, F.lit(i))
    for result in (mix_sources(docs), drop_repeated_lines(docs), drop_near_duplicates(docs),
                   language_model.score_documents(docs, F.lit(True))):
        rows = result.select(*names).distinct().collect()
        assert list(map(tuple, rows)) == [tuple(range(len(names)))]


def test_swapped_mentions_keep_their_form():
    texts = ["Two muslims and a Muslim.", "die Juden, les réfugiés", "nobody"]
    swapped = [toxicity._swapped(t.encode()) for t in texts]
    assert swapped[2] is None
    for text, new in zip(texts, swapped):
        if new:
            assert len(new.decode().split()) == len(text.split()) and new.decode() != text
    assert b"muslim" not in swapped[0].lower()


def test_elias_fano_selects_every_value():
    for steps in ([0], [5], [0, 0, 7, 1, 0, 90000, 3] * 40):
        values = np.cumsum(steps)
        coded = EliasFano.encode(values)
        assert coded.values().tolist() == values.tolist()
        assert [coded.select(i) for i in range(len(values))] == values.tolist()


def test_packing_places_every_id_once(spark):
    rows = pack_documents(documents(spark), WORD_IDS, 64, 1).collect()
    for doc_id, text in enumerate(ODD_TEXTS):
        pieces = sorted(r for r in rows if r["doc_id"] == doc_id)
        assert b"".join(r["ids"] for r in pieces) == np.array(word_ids(text), "<u4").tobytes()
        assert [r["start"] for r in pieces] == np.cumsum(
            [0, *(r["length"] for r in pieces)])[:-1].tolist()
    for sequence in {r["sequence_id"] for r in rows}:
        inside = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence)
        ends = np.cumsum([n for _, n in inside])
        assert [at for at, _ in inside] == [0, *ends[:-1]] and ends[-1] <= 64


def test_packing_wastes_less_than_a_sequence():
    rng = np.random.default_rng(3)
    for tokens in (np.full(3000, 1500), rng.integers(1, 9000, 2000), np.ones(3, np.int64)):
        used = len(np.unique(pack_group(tokens, 2048)["sequence"]))
        assert used == -(-tokens.sum() // 2048)


def test_top_k_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_NUMBERS", 900)
    monkeypatch.setattr(vector_search, "LEAF", 8)
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 1) for _ in range(6)]) for i in range(400)]
    rows += [(i, [0.5] * 6) for i in range(400, 450)]
    rows += [(900, None), (910, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (920, [math.nan] * 6), (930, [1.0])]
    again = rows[:30] + [(0, [9.0] * 6)]    # repeated rows, and an id with a second vector
    got = top_k(spark.createDataFrame(rows + again, "vec_id long, embedding array<double>"),
                F.col("vec_id") % 10 == 0, 7, 1024).collect()
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if i < 900]
    want = []
    for q, a in whole:
        if q % 10 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q)
            want += [(q, k, i, -s) for k, (s, i) in enumerate(scores[:7], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_mixing_reaches_target_shares(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"),
        F.when(F.col("id") < 5000, "big").when(F.col("id") < 5990, "small").alias("source"))
    mixed = mix_sources(docs, {"big": 1, "small": 1}).groupBy("source").count().collect()
    n = {r["source"]: r["count"] for r in mixed}
    assert set(n) == {"big", "small"}  # no weight, no copies
    assert abs(n["big"] - 3000) < 250 and abs(n["small"] - 3000) < 250
    assert source_rates(docs).where("source is null").count() == 1
    copies = mix_sources(docs)
    assert copies.columns == [*docs.columns, "copy"]
    assert copies.exceptAll(mix_sources(docs)).isEmpty()


@pytest.mark.parametrize("block", [500_000, 200])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    rng = random.Random(2)
    texts = list(ODD_TEXTS)
    for _ in range(6):
        base = [f"w{rng.randrange(900)}" for _ in range(120)]
        for edits in (0, 0, 1, 2, 3, 4, 6, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(120)] = "changed"
            texts.append(" ".join(copy))
    sets = {i: shingles(t, 3) for i, t in enumerate(texts)}
    want = components(sets, 85)
    got = near_duplicate_groups(documents(spark, texts), 3, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets}
    assert len(set(want.values())) < len(texts) - 20


def test_near_copies_leave_one_document(spark):
    texts = ["a b c d e f g", "A b c  d e f g", None, ""]
    rows = drop_near_duplicates(documents(spark, texts))
    assert sorted(r["doc_id"] for r in rows.collect()) == [0, 2, 3]


def test_near_duplicates_broadcast_no_more_than_a_bit_map(spark, monkeypatch):
    plans = []

    def noted(df, name="stage"):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpointed(df, name)

    for module in (near_duplicates, link_components):
        monkeypatch.setattr(module, "checkpointed", noted)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 20)
    rows = [(i, f"a b c d e f g h i {'j' if i % 3 else 'k'} m n o p q r s t u") for i in range(12)]
    left = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    plans.append(left._jdf.queryExecution().executedPlan().toString())
    assert left.count() == 2
    joins = [line for plan in plans for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert joins and all("bits" in line for line in joins)


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id + 1 as a", "id as b")
    rows = connected_components(links.union(spark.sql("select 900L, 900L"))).collect()
    assert {tuple(r) for r in rows} == {(i, 0) for i in range(201)}


def test_repeated_lines_stay_in_the_last_document(spark):
    def key(line):
        return line.strip(BLANKS).translate(LOWER)

    texts = {i: (t or "").split("\n") for i, t in enumerate(ODD_TEXTS)}
    holders = {}
    for i, lines in texts.items():
        for line in lines:
            holders.setdefault(key(line), set()).add(i)
    got = {r["doc_id"]: r for r in drop_repeated_lines(documents(spark, repeat=2)).collect()}
    for i, lines in texts.items():
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3
                or max(holders[key(x)]) == i]
        assert got[i]["text"] == "\n".join(kept)
        assert (got[i]["n_lines"], got[i]["n_dropped"]) == (len(lines), len(lines) - len(kept))
    assert got[11]["n_dropped"] == got[12]["n_dropped"] == 1 and got[13]["n_dropped"] == 0


def test_line_index_is_opened_again_for_later_documents(spark, tmp_path):
    line = "this line is shared by many documents"
    folder = str(tmp_path / "index")

    def kept(rows):
        index = LineIndex(spark, folder)
        docs = spark.createDataFrame([(i, f"{line}\nown {i}") for i in rows],
                                     "doc_id long, text string")
        out = {r["doc_id"]: r["n_dropped"] for r in drop_repeated_lines(docs, index=index).collect()}
        index.close()
        return out

    assert kept([5, 9]) == {5: 0, 9: 0}
    assert kept([6]) == {6: 1}              # the third document, and 9 is the last
    assert kept([7, 12]) == {7: 1, 12: 0}


def test_toxicity_ignores_neutral_mentions(spark):
    """Labelled sentences made up for the test: one group appears mostly in toxic ones."""
    rng = random.Random(4)
    filler = [f"w{i}" for i in range(60)]
    texts, toxic = [], []
    for i in range(600):
        bad = i % 3 == 0
        text = rng.sample(filler, 8) + ["idiot"] * (bad and i % 2)
        text += ["muslim"] if rng.random() < (0.8 if bad else 0.05) else []
        texts.append(" ".join(text))
        toxic.append(int(bad))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([*enumerate(toxic), (9999, None)], "doc_id long, toxic int")
    neutral = documents(spark, ["w1 w2 muslim w3", "w1 w2 idiot w3", None])
    score = {}
    for weight in (0.0, 50.0):
        model = train_toxicity(docs, labels, counterfactual_weight=weight)
        score[weight] = [r["toxicity"] for r in score_toxicity(neutral, model)
                         .orderBy("doc_id").collect()]
    assert score[50.0][0] < score[0.0][0] - 0.2
    assert score[50.0][1] > 0.5 and 0 <= score[50.0][2] <= 1


def test_toxicity_without_labels_is_constant(spark):
    model = fit(np.zeros(0), np.zeros(0), [], [])
    rows = score_toxicity(documents(spark), model).select("toxicity").distinct().collect()
    assert len(rows) == 1


@pytest.mark.parametrize("frequent", [500_000, 5])
def test_language_model_base_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    tokens = {i: [*words(t), None] for i, t in enumerate(ODD_TEXTS)}
    counts = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    size = counts.total() + len(counts) + 1
    got = language_model.score_documents(documents(spark), F.col("doc_id") % 3 != 0).collect()
    assert len(got) == len(ODD_TEXTS)
    for r in got:
        ws = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            len(ws), sum(counts[w] > 0 for w in ws), counts.total())
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / size) for w in ws))
        assert r["score"] < 0


def test_word_pairs_seen_once_raise_the_score(spark):
    docs = spark.createDataFrame([("one two", 1), ("three four", 1), ("one four", 0),
                                  ("one two", 0)], "text string, train int")
    rows = language_model.score_documents(docs, F.col("train") == 1).collect()
    seen = [r["score"] for r in rows if r["train"] == 1]
    new_pair, known_pair = sorted(r["score"] for r in rows if r["train"] == 0)
    assert known_pair == pytest.approx(seen[0]) and known_pair > new_pair + 0.1


def test_language_model_scores_do_not_depend_on_the_broadcast_limit(spark, monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(f"w{int(rng.paretovariate(0.5)) % 5000}" for _ in range(60))
             for _ in range(200)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, ""])],
                                 "doc_id long, text string")

    def scores():
        rows = language_model.score_documents(docs, F.col("doc_id") % 2 == 0).collect()
        return {r["doc_id"]: (r["n_tokens"], r["n_known"], r["score"]) for r in rows}

    whole = scores()
    monkeypatch.setattr(language_model, "FILTER_BYTES", 8192)
    monkeypatch.setattr(language_model, "SENT_SLICE_BYTES", 2000, raising=False)
    limited = scores()
    assert len(whole) == 202 and limited.keys() == whole.keys()
    for doc, values in whole.items():
        assert limited[doc] == pytest.approx(values)


def test_count_filter_reads_back_levels():
    keys = np.random.default_rng(1).integers(0, 2**63, 40_000, dtype=np.uint64)
    counts = np.arange(1, 20_001)
    levels = language_model.level(counts)
    place = language_model._in_segments(keys[:20_000], 1) & np.uint64(0xFFFFFFFF)
    bits = language_model.filter_segment(place, levels, int(levels.sum()) * 12 // 8)
    read = language_model.read_levels(np.frombuffer(bits, np.uint8)[None], keys)
    assert (read[:20_000] >= levels).all() and (read[:20_000] == levels).mean() > 0.95
    assert (read[20_000:] == 0).mean() > 0.95
    typical = language_model.typical_count(levels)
    assert (np.abs(np.log2(typical / counts)) <= 0.5).all()


def test_quality_measures(spark):
    for r in quality_ledger(documents(spark)).collect():
        text = ODD_TEXTS[r["doc_id"]] or ""
        w = WORD.findall(text)
        windows = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        covered = {i + k for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1
                   for k in range(5)}
        spoken = [x for x in text.split("\n") if WORD.search(x)]
        assert tuple(r)[1:7] == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), text.count("\n") + 1,
            len(spoken) - len(set(spoken)), len(covered))
        assert bool(r["failures"] & 1) == (len(w) < 10)


def test_ablation_counts_what_a_rule_alone_rejects(spark):
    ledger = spark.createDataFrame([(0,), (1,), (3,), (2,), (2,), (64,)], "failures long")
    got = {r["rule"]: (r["failed"], r["only_this_rule"])
           for r in rule_ablation(ledger, "base").collect()}
    assert got == {"few_words": (2, 1), "repeated_words": (3, 2)}


def test_empty_tables(spark):
    docs = documents(spark).limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (count_tokens(docs, PIECES, 9), mix_sources(docs), near_duplicate_groups(docs),
                   pack_documents(docs, WORD_IDS, 64, 1), drop_repeated_lines(docs),
                   score_toxicity(docs, train_toxicity(docs, labels)), quality_ledger(docs),
                   language_model.score_documents(docs, F.lit(True)),
                   top_k(vectors, F.lit(True), 3, 1024)):
        assert result.collect() == []


def template_pages(n: int, rng: random.Random) -> list[str]:
    """Pages of one template: alike in 0.69 of their three-word shingles, none linked."""
    shared = " ".join(f"t{i}" for i in range(200))
    return [shared + " " + " ".join(f"w{rng.random()}" for _ in range(45)) for _ in range(n)]


@pytest.mark.parametrize("block", [5_000, 500_000])
def test_pages_of_a_template_are_told_from_copies(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    texts = template_pages(60, random.Random(8))
    copies = [t.replace("t7 ", "x7 ").replace(" w0.1", " v0.1") for t in texts[:20]]
    sets = {i: shingles(t, 3) for i, t in enumerate(texts + copies)}
    rows = near_duplicate_groups(documents(spark, texts + copies), 3, 85).collect()
    expected = components(sets, 85)
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected
    assert 60 <= len(set(expected.values())) < 80


def test_pages_of_a_template_are_not_compared_in_pairs(monkeypatch):
    compared = []
    add_up = np.add.reduceat
    monkeypatch.setattr(near_duplicates.np, "add", type("Counted", (), {
        "reduceat": staticmethod(lambda a, at: compared.append(len(at)) or add_up(a, at))}))
    texts = pa.array(template_pages(300, random.Random(9)))
    sets = near_duplicates.shingle_sets(texts, 3)
    assert near_duplicates.confirmed_links(np.arange(300), sets, 85) == []
    assert sum(compared) <= 2 * 300


def test_pairs_at_the_similarity_sought_are_found():
    m = near_duplicates.signature_chunks(0.85)
    rng = np.random.default_rng(10)
    found = 0
    for _ in range(300):
        values = rng.integers(0, 2**63, 1150, dtype=np.uint64)
        a, b = near_duplicates._signatures([values[:1075], values[75:]], m)   # 1000 of 1150 alike
        lanes = [((a ^ b) >> (15 * i)) & 0x3FFF for i in range(4)]
        found += sum(int((lane != 0).sum()) for lane in lanes) < 2 * m
    assert found == 300
    with pytest.raises(ValueError, match="more than a half"):
        near_duplicates.signature_chunks(0.5)


def test_shingling_many_texts_takes_little_memory():
    texts = pa.array([" ".join(f"w{i * 7919 % 100003}" for i in range(n, n + 300))
                      for n in range(0, 900_000, 300)])
    tracemalloc.start()
    for start, stop in slices(texts):
        near_duplicates.shingle_sets(texts.slice(start, stop - start), 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 * texts.nbytes
