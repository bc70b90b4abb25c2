"""Document quality rules run as a short-circuit cascade, in built-in Spark functions only.

A document passes when no rule rejects it, so the order of the rules changes only
the work.  Cost and rejection rate of each rule are measured on a sample, and the rule
that rejects most documents per second of work runs first; later rules are evaluated
only for documents that every earlier rule let pass.

A null text counts as empty.  Words are runs of characters other than space, tab, line
feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetwise.llm.tables import staged

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """Rejects a document when ``rejects``, an expression over ``text`` and the measures, is true."""

    name: str
    rejects: Column


def measures(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules share to ``docs`` (doc_id, text; other columns are dropped).

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``; ``n_lines``, lines with a word;
    ``n_dup_lines``, those equal to an earlier one; ``n_repeat_words``, words that lie in a window
    of three words which occurs more than once in the document.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = docs.select("doc_id", text.alias("text"), F.array_remove(F.split(text, SPACE), "").alias("words"))
    hashed = words.select(
        "*",
        F.transform("words", lambda w: F.xxhash64(w)).alias("h"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    n = F.size("words")
    # Windows sorted by their hash, so that equal ones are neighbours.
    window = F.arrays_zip("h", F.slice("h", 2, n).alias("h2"), F.slice("h", 3, n).alias("h3"))
    windows = hashed.select(
        "doc_id",
        "text",
        n.cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.sort_array(
            F.transform(
                F.slice(window, 1, F.greatest(n - 2, F.lit(0))),
                lambda w, at: F.struct(F.xxhash64(w["h"], w["h2"], w["h3"]).alias("h"), at.alias("at")),
            )
        ).alias("windows"),
    )
    repeated = windows.withColumn(
        "windows",
        F.filter(
            "windows",
            lambda w, i: w["h"].eqNullSafe(F.get("windows", i - 1)["h"]) | w["h"].eqNullSafe(F.get("windows", i + 1)["h"]),
        ),
    )
    # Windows overlap: each one adds only the words after the end of the one before.
    covered = F.aggregate(
        F.sort_array(F.transform("windows", lambda w: w["at"])),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda a, at: F.struct((a["words"] + at + 3 - F.greatest(a["end"], at)).alias("words"), (at + 3).alias("end")),
        lambda a: a["words"].cast("bigint"),
    )
    return repeated.withColumn("n_repeat_words", covered).drop("windows")


def kept_apart(measured: DataFrame) -> DataFrame:
    """``measured`` unchanged, behind a generator that filters on later columns do not cross.

    A filter on the verdict would otherwise be moved below the measures, with a copy of
    each nested measure for every place that names it, and would never be planned.
    """
    return measured.select(F.inline(F.array(F.struct(*measured.columns))))


def base_failed() -> Column:
    """Too short to judge, or mostly repeated phrases."""
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def default_rules() -> list[Rule]:
    """Rules against symbol noise, shouting, lists of fragments, copied lines and text without words."""
    return [
        Rule("symbols", 10 * F.col("n_symbols") > F.col("n_words")),
        Rule("duplicate_lines", 2 * F.col("n_dup_lines") > F.col("n_lines")),
        Rule("word_length", (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words"))),
        Rule("capitals", 10 * F.regexp_count("text", F.lit(r"\p{Lu}")) > 3 * F.col("word_chars")),
        Rule("letters", 10 * F.regexp_count("text", F.lit(r"\p{L}")) < 6 * F.col("word_chars")),
    ]


def cascade_order(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """``rules`` ordered by documents rejected per second of work on ``sample``, a bounded table of measured documents.

    Ties and rules that reject nothing keep their given order, cheapest information first.
    """
    worth = {}
    for rule in rules:
        job = sample.agg(F.avg(F.coalesce(rule.rejects, F.lit(False)).cast("int")))
        job.collect()  # compiles the expression, which is no part of the rule's cost
        began = time.perf_counter()
        rejected = job.first()[0] or 0.0
        worth[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def first_rejection(rules: list[Rule]) -> Column:
    """Name of the first of ``rules`` that rejects the document, null if none; later rules are not evaluated."""
    chain = F.when(rules[0].rejects, rules[0].name)
    for rule in rules[1:]:
        chain = chain.when(rule.rejects, rule.name)
    return chain


def judge_documents(docs: DataFrame, rules: list[Rule] | None = None, sample_rows: int = 2_000) -> DataFrame:
    """Measures of every document with ``base_failed``, ``rejected_by`` and ``kept``.

    The rules' order is estimated on about ``sample_rows`` documents.  Documents that
    fail the base rules are not passed to the others.  An empty table gives no rows.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = staged(measures(docs.select("doc_id", "text").sample(share, seed=1)), "quality-sample")
    ordered = cascade_order(sample, rules or default_rules())
    return (
        kept_apart(measures(docs))
        .withColumn("base_failed", base_failed())
        .withColumn("rejected_by", F.when(F.col("base_failed"), "base").otherwise(first_rejection(ordered)))
        .withColumn("kept", F.col("rejected_by").isNull())
        .drop("text")
    )
