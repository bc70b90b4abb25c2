"""Text expressions: deletion neighbourhoods, tokens, digit runs, house order.

Everything here returns a ``Column`` built from Spark SQL functions and
higher-order functions, so it runs inside the JVM next to the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens are separated by runs of white space, commas and hyphens.
TOKEN_SPLIT = r"[\s,\-]+"


def _deletions_sql(s: str) -> str:
    """SQL for the strings made by deleting one character of ``s`` (empty array for '')."""
    return (
        f"IF(char_length({s}) = 0, array(), "
        f"transform(sequence(1, char_length({s})), i -> concat(substr({s}, 1, i - 1), substr({s}, i + 1))))"
    )


def deletion_keys(col: str, k: int) -> Column:
    """All distinct strings reached from ``col`` by deleting at most ``k`` characters.

    Two strings within Levenshtein distance ``k`` always share such a key
    (symmetric deletion), so an equi-join on these keys finds every pair.
    """
    if k < 0 or k > 2:
        raise ValueError("deletion keys are built for k in 0..2")
    if k == 0:
        return F.array(F.col(col))
    one = _deletions_sql(col)
    if k == 1:
        return F.expr(f"array_distinct(concat(array({col}), {one}))")
    two = f"flatten(transform({one}, t -> {_deletions_sql('t')}))"
    return F.expr(f"array_distinct(concat(array({col}), {one}, {two}))")


def edit_distance(a: Column, b: Column, limit: int | None = None) -> Column:
    """Levenshtein distance in characters; with ``limit``, -1 when it is exceeded."""
    if limit is None:
        return F.levenshtein(a, b)
    return F.levenshtein(a, b, limit)


def tokens(text: Column) -> Column:
    """Lower-cased tokens of ``text``: split on white space, ',' and '-', empties dropped."""
    parts = F.split(F.lower(text), TOKEN_SPLIT)
    return F.filter(parts, lambda t: t != "")


def digit_runs(text: Column) -> Column:
    """Number of maximal runs of ASCII digits in ``text`` (0 for null)."""
    return F.coalesce(F.size(F.regexp_extract_all(text, F.lit("[0-9]+"), 0)), F.lit(0))


def house_order(number: Column) -> Column:
    """Sort key putting plain integers first, numerically, then other numbers by code point.

    Plain means ASCII digits with no leading zero, or exactly '0'.  The key is
    a struct (not-plain flag, digit count, text): among plain integers, fewer
    digits means smaller, and equal-length digit strings compare as numbers.
    """
    plain = number.rlike("^(0|[1-9][0-9]*)$")
    return F.struct(
        (~plain).alias("other"),
        F.when(plain, F.length(number)).otherwise(F.lit(0)).alias("digits"),
        number.alias("text"),
    )
