"""Flattening the JSON register of street renamings.

A feed document is a JSON object whose keys are areas, except ``lastUpdated``.
Each area holds ``newAreaName`` and ``objects``, either an array of entries or an
object of numbered entries.  The body is parsed once as ``map<string,string>``
(Spark keeps nested JSON as text), the areas are exploded, and each area's
``objects`` is parsed as whichever shape it has.  Names get the word of their
street type; an entry whose type has no word is not a street and is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetwise import schemas

_AREA = "struct<newAreaName:string, objects:string>"
_ENTRY = schemas.FEED_OBJECT.simpleString()


def parse_documents(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed areas, unparsable documents).

    Each ``doc_id`` counts once; repeated deliveries are identical copies.
    Areas: doc_id, district, objects (raw JSON text).  Failures: doc_id, city,
    fetched_at, reason.
    """
    # As the only element of an array, a body with anything after its object does not parse.
    alone = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<map<string,string>>")
    docs = feed.dropDuplicates(["doc_id"]).withColumn("parsed", F.when(F.size(alone) == 1, alone[0]))
    failed = docs.where(F.col("parsed").isNull()).select(
        "doc_id", "city", "fetched_at", F.lit("not a JSON object").alias("reason")
    )
    areas = (
        docs.where(F.col("parsed").isNotNull())
        .select("doc_id", F.explode("parsed").alias("area", "value"))
        .where(F.col("area") != "lastUpdated")
        .withColumn("a", F.from_json("value", _AREA))
        .select("doc_id", F.col("a.newAreaName").alias("district"), F.col("a.objects").alias("objects"))
    )
    return areas, failed


def area_entries(areas: DataFrame) -> DataFrame:
    """One row per entry of each area, whether ``objects`` is an array or an object.

    Entries are parsed one by one, so one that is not an object is left out alone.
    """
    text = F.ltrim(F.col("objects"))
    as_array = F.from_json("objects", "array<string>")
    as_object = F.map_values(F.from_json("objects", "map<string,string>"))
    entries = F.when(text.startswith("["), as_array).when(text.startswith("{"), as_object)
    each = areas.select("doc_id", "district", F.explode(entries).alias("entry")).where(F.ltrim("entry").startswith("{"))
    return each.select("doc_id", "district", F.from_json("entry", _ENTRY).alias("e")).select("doc_id", "district", "e.*")


def compose_street_names(entries: DataFrame, street_types: DataFrame) -> DataFrame:
    """Append type words: old name by ``type``; new name by ``newType`` if set, else ``type``.

    ``street_types`` is a fixed list of a handful of codes, so it is broadcast.
    """
    words = F.broadcast(street_types.select("type", "word"))
    kept = entries.join(words.withColumnRenamed("word", "old_word"), "type")
    target = F.when(F.col("newType").isNotNull() & (F.col("newType") != ""), F.col("newType")).otherwise(F.col("type"))
    named = kept.withColumn("target_type", target).join(
        words.select(F.col("type").alias("target_type"), F.col("word").alias("new_word")), "target_type", "left"
    )
    return named.select(
        "doc_id",
        "district",
        F.concat(F.col("oldName"), F.lit(" "), F.col("old_word")).alias("old_name"),
        F.when(F.col("new_word").isNull(), F.col("newName"))
        .otherwise(F.concat(F.col("newName"), F.lit(" "), F.col("new_word")))
        .alias("name"),
    )


def flatten_rename_feed(feed: DataFrame, street_types: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(renames: doc_id, district, old_name, name; unparsable documents)."""
    areas, failed = parse_documents(feed)
    return compose_street_names(area_entries(areas), street_types), failed
