"""Quality rules for documents, as a ledger of failure bits.

Each rule is evaluated once per document. The ledger keeps the measurements and
one bit per failed rule, so that a policy, which is a set of rules, can be
applied, changed or studied later without reading the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Rule and the condition on the measurements under which a document fails it; a rule's bit is its place.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 60 * n_lines",
    "long_words": "word_chars > 20 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
}
#: Published policies. A new version is added, never changed.
POLICIES = {
    "base-1": ("few_words", "repeated_phrases"),
    "web-1": ("few_words", "repeated_phrases", "symbols", "repeated_lines", "long_words", "shouting"),
}
_WHITE = " \t\n\x0b\x0c\r"


def _windows(words: Column, count: Column) -> Column:
    """Hashes of all three-word windows."""
    window = F.transform(F.sequence(F.lit(0), count - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))
    return F.when(count >= 3, window)


def _covered(placed: Column) -> Column:
    """How many words the windows cover that occur again; ``placed`` has them in hash order, with their places."""
    size = F.size(placed)
    again = F.filter(F.transform(placed, lambda x, k: F.when(
        (F.get(placed, k - 1)["h"] == x["h"]) | (F.get(placed, k + 1)["h"] == x["h"]), x["i"])), lambda i: i.isNotNull())
    first = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(-3).alias("last"))
    return F.when(size > 0, F.aggregate(F.sort_array(again), first, lambda a, i: F.struct(
        (a["covered"] + F.least(F.lit(3), i - a["last"])).alias("covered"), i.alias("last")), lambda a: a["covered"])).otherwise(0)


def _once(column: Column) -> Column:
    """The same values, computed in their own step even where a later filter or sum uses them.

    Spark would otherwise repeat the work within expressions over arrays, once
    per element. It never copies an expression that depends on the row's number.
    """
    return F.when(F.monotonically_increasing_id() >= 0, column)


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id as ``doc_id``, the measurements, and ``failed``, the bits of the rules it fails.

    Words are parted by ASCII white space. Null and wordless texts measure 0
    throughout and fail ``few_words``. Rows are neither dropped nor merged.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), _once(F.filter(F.split(text, "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != "")).alias("words"),
                        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_WHITE)) != "").alias("lines"))
    windows = words.select("doc_id", "lines", "text", "words", F.size("words").alias("count")).withColumn("windows", _windows(F.col("words"), F.col("count")))
    windows = windows.withColumn("placed", _once(F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))))
    letters = F.array_join("words", "")
    measured = windows.select(
        "doc_id", F.col("count").cast("long").alias("n_words"), F.length(letters).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _covered(F.col("placed")).cast("long").alias("n_repeat_words"),
        F.regexp_count("text", F.lit("\\p{Lu}")).cast("long").alias("n_capitals"))
    failed = sum((F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES.values())), F.lit(0))
    return measured.withColumn("failed", failed.cast("long"))


def policy_mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def passes(policy: str) -> Column:
    """Whether a ledger row passes the named policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) == 0


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    The ledger is first counted by its failure bits, of which there are few.
    """
    mask = policy_mask(POLICIES[policy])
    counts = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("documents"))
    bits = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(policy_mask((r,))).alias("bit")) for r in POLICIES[policy])))
    return counts.select("bits", "documents", bits.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("documents")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("documents")).otherwise(0)).alias("only_this_rule"))
