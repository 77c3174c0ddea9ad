"""Plain single-process versions of the corpus operators, and small rows to run both on."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

WORD = re.compile("[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BLANKS = " \t\n\x0b\x0c\r"

# Made up for the tests: odd white space, other scripts, marks of the tokenizers, repeats.
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "One  two", "a ▁ b▁ c", "Straße ÀB's don't. x\x1cy",
    "<|endoftext|> a<|endoftext|>b </s>", "Σας ΟΔΟΣ ́x 12 3.4,", "a b c\x85d",
    "this line is shared by many documents\nonly here", "  THIS line is shared by many documents\t\nx",
    "this line is shared by many documents", "$$$ ### && |", "to be or not to be " * 40,
    "word " * 9, "x" * 5000,
]


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def documents(spark, texts=ODD_TEXTS, repeat: int = 1):
    """Rows of the texts, with columns whose names clash with those the operators add."""
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", -1, "c")
            for i, t in enumerate(texts)] * repeat
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, n_tokens long, copy string")


def shingles(text: str | None, n: int) -> set[tuple[str, ...]]:
    w = words(text)
    return ({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n
            else {tuple(w)} - {()})


def components(sets: dict[int, set], percent: int) -> dict[int, int]:
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in sets}


def vector_codes(vectors: dict[int, list[float]], scale: int, parts: int, entries: int,
                 rounds: int) -> tuple[dict[int, tuple[bytes, int]], list]:
    """Code and error by id, and the codebooks: every part compared with every entry each round."""
    whole = {i: [math.floor(scale * x) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(whole.values()))) // parts
    rows = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[row[p] for row in list(rows.values())[:entries]] for p in range(parts)]

    def nearest(p: int, part: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e)
                   for e, entry in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            of = {i: nearest(p, row[p])[1] for i, row in rows.items()}
            for e in range(len(books[p])):
                mine = [rows[i][p] for i in rows if of[i] == e]
                if mine:
                    books[p][e] = [sum(x) // len(mine) for x in zip(*mine)]
    best = {i: [nearest(p, row[p]) for p in range(parts)] for i, row in rows.items()}
    return {i: (bytes(e for _, e in b), sum(d for d, _ in b)) for i, b in best.items()}, books


TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def source_divergence(docs: list[tuple], min_docs: int, top: int) -> set[tuple]:
    """Rows of the audit for (lang, source, text) documents, term by term."""
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= min_docs]
        sources = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(count: Counter) -> dict[str, int]:
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        p = {s: shares(c) for s, c in sources.items()}
        for s in sources:
            parts = {
                "pair": {o: sum(abs(p[s][t] - p[o][t]) for t in kept) for o in sources if o != s},
                "term": {t: p[s][t] - whole[t] for t in kept
                         if sources[s][t] and p[s][t] > whole[t]}}
            for part, values in parts.items():
                order = sorted(values, key=lambda x: (-values[x], x.encode()))
                out |= {(lang, s, part, x, values[x], r) for r, x in enumerate(order, 1)
                        if part == "pair" or r <= top}
    return out
