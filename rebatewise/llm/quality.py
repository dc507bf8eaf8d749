"""Quality rules recorded as one bit each, and policies applied to the record.

``ledger`` measures a text and evaluates every rule once; the result holds the
measurements and a bit mask of the failed rules.  A policy is a mask of the
rules that reject a document.  Changing a policy, comparing versions of it or
asking what one rule rejects alone (``ablation``) needs only the mask, never
the texts again.  All of it is built-in Spark expressions.

Null or empty text has no words and fails the length rule.  Repeated rows and
repeated ids each get their own row.  Other columns of the input are ignored
by ``ledger`` and kept by ``keep_good``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatewise.llm.tables import read

SPACES = " \\t\\n\\x0B\\f\\r"

# Rule names in the order of their bits, each with its condition on the measurements.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "capitals": "10 * n_capitals > 3 * word_chars",
}

# Policies by version: the rules that reject a document.
POLICIES: dict[str, list[str]] = {
    "base": ["too_few_words", "repeated_phrases"],
    "v1": ["too_few_words", "repeated_phrases", "symbols", "duplicate_lines"],
    "v2": list(RULES),
}


def policy_mask(policy: str) -> int:
    """The bit mask of the rules of ``policy``."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def _repeated(ordered: Column) -> Column:
    """How many words lie in a 3-word window that occurs twice or more.

    ``ordered`` holds (hash, position) of every window, sorted, so equal windows are neighbours.
    Each repeated window covers the words up to the next repeated one, three at most.
    """
    after = F.slice(ordered, 2, F.greatest(F.size(ordered), F.lit(1)))
    twins = F.zip_with(
        ordered,
        after,
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")),
    )
    return F.sort_array(F.array_distinct(F.flatten(twins)))


def _measure(df: DataFrame) -> DataFrame:
    """Adds the measurements to ``df``, whose only columns are ``row`` and ``text``."""
    text = F.col("text")
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    steps = df.select(
        "row",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACES}]+")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]")).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    ).select(
        "row",
        "n_symbols",
        "n_capitals",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("codes"),
    )
    # Windows are hashed from the hashes of their words; the last two positions start none.
    codes = F.col("codes")
    window = F.transform(codes, lambda h, i: F.xxhash64(h, F.get(codes, i + 1), F.get(codes, i + 2)))
    measures = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines"]
    steps = steps.select("row", *measures, F.slice(window, 1, F.greatest(F.size(codes) - 2, F.lit(0))).alias("windows"))
    # Sorting pairs is the dear part, and most short texts repeat no window at all.
    none = F.size(F.array_distinct("windows")) == F.size("windows")
    pairs = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    steps = steps.select("row", *measures, F.when(~none, F.sort_array(pairs)).alias("ordered"))
    steps = steps.select("row", *measures, _repeated(F.col("ordered")).alias("at"))
    gaps = F.zip_with(
        "at",
        F.slice("at", 2, F.greatest(F.size("at"), F.lit(1))),
        lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))),
    )
    covered = F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)
    return steps.select("row", *measures, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _evaluated(df: DataFrame, text: str) -> DataFrame:
    """(row, measurements, failed_rules): every rule evaluated once; ``row`` holds all columns of ``df``."""
    texts = df.select(F.struct(*(df[c] for c in df.columns)).alias("row"), F.coalesce(df[text], F.lit("")).alias("text"))
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return _measure(texts).withColumn("failed_rules", mask.cast("long"))


def rejected_by(failed_rules: Column, policy: str) -> Column:
    """Whether a document with these failed rules is rejected under ``policy``."""
    return failed_rules.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) != 0


def ledger(df: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: its id, the measurements and the bit mask ``failed_rules``."""
    rows = _evaluated(df.select(df[id_column].alias("id"), df[text].alias("text")), "text")
    return rows.select(F.col("row.id").alias(id_column), *(c for c in rows.columns if c != "row"))


def keep_good(df: DataFrame, policy: str = "v2", text: str = "text") -> DataFrame:
    """The rows of ``df`` that ``policy`` accepts, with their columns unchanged."""
    rows = _evaluated(df, text).withColumn("at", F.monotonically_increasing_id())
    # The optimizer would push a plain filter down and evaluate the measurements inside it, nested and
    # many times over; it leaves a filter on a column that is not deterministic where it is.
    return rows.where(~rejected_by(F.col("failed_rules"), policy) & (F.col("at") >= 0)).select("row.*")


def ablation(record: DataFrame, policy: str = "v2") -> DataFrame:
    """For each rule of ``policy``: documents that fail it, and those that only it rejects.

    The ledger is first counted per mask, which leaves at most one row for each combination of rules.
    """
    mask = F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy)).cast("long"))
    counts = record.groupBy(mask.alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit")) for r in POLICIES[policy]))
    each = counts.select("failed", "n", F.explode(rules).alias("r"))
    fails = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(fails, F.col("n")).otherwise(0)).alias("fails"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    record = ledger(read(spark, tables_dir, "documents"))
    failed = F.col("failed_rules")
    return record.select("*", rejected_by(failed, "base").alias("base_failed"), (~rejected_by(failed, "v2")).alias("kept"))
