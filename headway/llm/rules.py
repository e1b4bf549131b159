"""Quality rules as a bitmask ledger.

``rule_ledger`` measures each text once and evaluates every rule once: a row holds the
measurements and ``failed``, one bit per rule. A policy is a versioned set of rules;
applying one (``apply_policy``) is a bitwise AND on stored bits, and ``ablation``
counts from the same bits how many documents each rule rejects, and rejects alone.
Texts are never read again when a policy changes.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. A null text counts as one without words, and fails.
Everything here is DataFrame functions, without shuffles except in ``ablation``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.sources.tables import table_path

SPACES = " \\t\\n\\x0B\\f\\r"
SYMBOLS = "#*$%&|<>"

# Measurement names, in ledger order.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")

# Each rule rejects a document for which its condition on the measurements holds.
# A rule keeps its bit for good: new rules are added at the end.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_many_symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "n_dup_lines >= 3 AND n_dup_lines * 10 > 3 * n_lines",
    "shouting": "10 * n_capitals > 5 * word_chars",
    "word_length": "word_chars < 2 * n_words OR word_chars > 25 * n_words",
}

# Policy versions: the rules that each applies.
BASE = ("too_few_words", "repeated_phrases")
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE,
    "v1": (*BASE, "too_many_symbols", "duplicate_lines", "shouting", "word_length"),
}
CURRENT = "v1"


def policy_mask(rules: tuple[str, ...]) -> int:
    """The bits of the given rules."""
    order = list(RULES)
    return sum(1 << order.index(name) for name in rules)


def rule_ledger(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ledger: the columns ``keep``, the measurements, and ``failed`` with one bit per broken rule.

    A kept column with the name of a measurement is dropped.
    """
    # Kept columns travel in a struct, apart from the names used on the way.
    kept = ["_kept"]
    docs = docs.withColumn("_kept", F.struct(*(c for c in keep if c not in (*MEASURES, "failed"))))
    body = F.coalesce(F.col(text), F.lit(""))
    # Arrays that several measurements use are columns of their own, so that each is built once per row.
    split = docs.select(
        *kept,
        body.alias("_text"),
        F.array_remove(F.split(body, f"[{SPACES}]+"), "").alias("_words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(f"[^{SPACES}]")).alias("_lines"),
    )
    windows = split.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate("_text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.regexp_replace("_text", f"[{SYMBOLS}]+", ""))).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        (F.length("_text") - F.length(F.regexp_replace("_text", r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
        F.expr("transform(slice(_words, 1, greatest(size(_words) - 2, 0)),"
               " (w, i) -> xxhash64(w, _words[i + 1], _words[i + 2]))").alias("_windows"),
    )
    # Windows next to an equal one in sorted order are repeated; most texts have none and skip the sort.
    ordered = windows.withColumn("_ordered", F.expr(
        "if(size(array_distinct(_windows)) = size(_windows), null,"
        " sort_array(transform(_windows, (h, i) -> struct(h, i))))"))
    starts = ordered.withColumn("_starts", F.expr(
        "sort_array(transform(filter(_ordered, (x, k) ->"
        " coalesce(x.h = get(_ordered, k - 1).h, false) or coalesce(x.h = get(_ordered, k + 1).h, false)), x -> x.i))"))
    # Each repeated window adds those of its three words that the one before it did not cover.
    measured = starts.withColumn("n_repeat_words", F.expr(
        "coalesce(aggregate(transform(_starts, (p, k) -> least(3, p - coalesce(get(_starts, k - 1), p - 3))),"
        " 0L, (n, x) -> n + x), 0L)"))
    failed = sum((F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())),
                 F.lit(0))
    # Spark moves no filter below a generator; moved further, it would measure each text again, many times over.
    row = F.struct(*MEASURES, failed.cast("long").alias("failed"))
    return measured.select("_kept.*", F.inline(F.array(row)))


def apply_policy(ledger: DataFrame, policy: str = CURRENT) -> DataFrame:
    """The ledger with ``kept``: false where a rule of the policy was broken."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(policy_mask(POLICIES[policy])) == 0)


def ablation(ledger: DataFrame, policy: str = CURRENT) -> DataFrame:
    """Per rule of the policy: documents that break it, and those that dropping it alone would bring back."""
    mask = policy_mask(POLICIES[policy])
    bits = F.col("failed").bitwiseAND(mask)
    counts = ledger.groupBy(bits.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(policy_mask((name,))).cast("long").alias("bit"))
                      for name in POLICIES[policy]))
    return (counts.select("bits", "n", F.inline(rules)).groupBy("rule")
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("rejected"),
                 F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("rejected_alone")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality ledger of every document with the current policy's verdict.

    One row per document: ``doc_id``, the measurements, ``failed`` (rule bits),
    ``base_failed`` (too short or mostly repeated phrases) and ``kept``.
    """
    ledger = rule_ledger(spark.read.parquet(table_path(root, "documents")), ["doc_id"])
    return apply_policy(ledger).withColumn("base_failed", F.col("failed").bitwiseAND(policy_mask(BASE)) != 0)
