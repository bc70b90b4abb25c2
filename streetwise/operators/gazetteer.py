"""Street catalog, gazetteer keys, the nested gazetteer and street anchors.

The gazetteer has one row per key: a street name, qualified as
``name (district)`` when the name is a homonym.  Each key nests its aliases and
its houses, one per house number.  Where several points claim one number, the
point with the greatest (source_street, hash) wins, which makes the result
independent of row order and partitioning.

The catalog, aliases and renames grow with the streets.  Joins with them are hinted
to shuffle, as broadcasting them would gather each whole on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetwise.functions.text import house_order


def street_catalog(renamed: DataFrame, aliases: DataFrame, renames: DataFrame) -> DataFrame:
    """Each renamed street with its OSM aliases; the register's old name beats OSM's."""
    streets = renamed.select("street").where(F.col("street").isNotNull()).distinct()
    a = aliases.select(
        F.col("name").alias("a_name"), "name_ru", "name_en", F.col("old_name").alias("a_old")
    )
    r = renames.select(F.col("name").alias("r_name"), F.col("old_name").alias("r_old"))
    joined = streets.join(a.hint("merge"), streets["street"] == a["a_name"], "left").join(
        r.hint("merge"), F.col("a_name") == r["r_name"], "left"
    )
    return joined.select(
        "street",
        F.col("street").alias("name"),
        "name_ru",
        "name_en",
        F.when(F.col("r_name").isNotNull(), F.col("r_old")).otherwise(F.col("a_old")).alias("old_name"),
    )


def _blank_to_null(c: str):
    return F.when(F.col(c) != "", F.col(c)).alias(c)


def collapse_catalog(catalog: DataFrame) -> DataFrame:
    """One row per street: the greatest (old_name, name_ru, name_en), nulls lowest."""
    cleaned = catalog.select("street", _blank_to_null("old_name"), _blank_to_null("name_ru"), _blank_to_null("name_en"))
    # Struct ordering is field by field with nulls lowest, which is exactly the rule.
    best = cleaned.groupBy("street").agg(F.max(F.struct("old_name", "name_ru", "name_en")).alias("b"))
    return best.select(
        "street",
        F.col("street").alias("name"),
        F.col("b.name_ru").alias("name_ru"),
        F.col("b.name_en").alias("name_en"),
        F.col("b.old_name").alias("old_name"),
    )


def key_addresses(renamed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalogued renamed points with their gazetteer key."""
    kept = renamed.where(F.col("street").isNotNull() & (F.col("street") != "")).join(
        catalog.select("street", F.col("name").alias("cat_name")).hint("merge"), "street"
    )
    qualified = F.col("district").isNotNull() & (F.col("district") != "")
    key = F.when(qualified, F.concat(F.col("cat_name"), F.lit(" ("), F.col("district"), F.lit(")"))).otherwise(
        F.col("cat_name")
    )
    return kept.select(
        key.alias("key"), "street", "number", "lat", "lon", "district", "source_street", "hash"
    )


def build_gazetteer(keyed: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per key with aliases, district and houses sorted by number.

    Points are first reduced to one per (key, number), a partial aggregation,
    so a key's house list holds distinct numbers only.
    """
    houses = keyed.groupBy("key", "number").agg(
        F.max_by(F.struct("lat", "lon"), F.struct("source_street", "hash")).alias("p"),
        F.first("street").alias("street"),
        F.first("district").alias("district"),
    )
    per_key = houses.groupBy("key").agg(
        F.first("street").alias("street"),
        F.first("district").alias("district"),
        F.array_sort(F.collect_list(F.struct("number", F.col("p.lat").alias("lat"), F.col("p.lon").alias("lon")))).alias(
            "houses"
        ),
    )
    cat = catalog.select("street", "name", "name_ru", "name_en", "old_name")
    return per_key.join(cat.hint("merge"), "street").select(
        "key",
        F.struct(
            "name",
            "name_ru",
            "name_en",
            "old_name",
            F.when(F.col("district") != "", F.col("district")).alias("district"),
        ).alias("alt"),
        "houses",
    )


def street_anchor(gazetteer: DataFrame) -> DataFrame:
    """Each key at its first house: plain integers first, numerically, then by code point."""
    houses = gazetteer.select("key", F.explode("houses").alias("h")).select("key", "h.*")
    first = houses.groupBy("key").agg(F.min_by(F.struct("number", "lat", "lon"), house_order(F.col("number"))).alias("f"))
    return first.select("key", "f.number", "f.lat", "f.lon")
