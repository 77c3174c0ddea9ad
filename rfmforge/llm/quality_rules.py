"""A ledger of quality rules: measurements and one failure bit for each rule and document.

Every rule is evaluated once. A policy names the rules that count, as a bit mask, so that a new
policy, or the effect of leaving a rule out, needs only the ledger and bitwise operations, not the
texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 5

# Rule name and the condition under which a document fails it, in bit order. New rules go last.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def rule_mask(rules: tuple[str, ...]) -> int:
    """Bit mask of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(rule_mask(POLICIES[policy])).cast("long")) == 0


def _with_repeated_words(docs: DataFrame) -> DataFrame:
    """Count the words inside windows of five words that occur twice or more in the text.

    Equal windows lie side by side once the window hashes are sorted; the words that their
    sorted positions cover are then counted in one pass. Most texts repeat no window and skip
    the sorting.
    """
    n_windows = F.size("_words") - (WINDOW - 1)
    window = F.transform(
        F.sequence(F.lit(0), n_windows - 1),
        lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW))))
    docs = docs.withColumn("_windows", F.when(n_windows > 1, window))
    docs = docs.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twin = F.filter("_sorted", lambda x, i: (
        F.get("_sorted", i + 1)["h"].eqNullSafe(x["h"])
        | ((i > 0) & F.get("_sorted", F.greatest(i - 1, F.lit(0)))["h"].eqNullSafe(x["h"]))))
    starts = F.sort_array(F.transform(twin, lambda x: x["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda s, i: F.struct(i.alias("last"),
                              (s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n")),
        lambda s: s["n"])
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Measure every whole text and record which rules it fails.

    Returns doc_id, the columns of ``MEASURES`` and failures (bit i: the i-th rule failed); one
    row for each input row, repeated rows and null ids included. A null or empty text has no
    words and one line. Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", text.alias("_text"),
                        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"),
                        F.split(text, "\n").alias("_lines"))
    spoken = words.withColumn("_spoken", F.filter("_lines", lambda line: line.rlike(WORD)))
    measured = _with_repeated_words(spoken).select(
        "doc_id", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_spoken") - F.size(F.array_distinct("_spoken"))).cast("long")
        .alias("n_dup_lines"),
        "n_repeat_words")
    failures = sum((F.when(F.expr(rule), 1 << i).otherwise(0).cast("long")
                    for i, rule in enumerate(RULES.values())), F.lit(0).cast("long"))
    return measured.withColumn("failures", failures)


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those it alone rejects.

    Leaving the rule out would keep the latter. Returns rule, failed, only_this_rule; one row for
    each rule, with zeros for an empty ledger.
    """
    mask = F.lit(rule_mask(POLICIES[policy])).cast("long")
    counted = F.col("failures").bitwiseAND(mask)
    rows = []
    for rule in POLICIES[policy]:
        bit = F.lit(rule_mask((rule,))).cast("long")
        rows.append(F.struct(F.lit(rule).alias("rule"),
                             F.count_if(counted.bitwiseAND(bit) != 0).alias("failed"),
                             F.count_if(counted == bit).alias("only_this_rule")))
    return ledger.agg(F.array(*rows).alias("rules")).select(F.inline("rules"))
