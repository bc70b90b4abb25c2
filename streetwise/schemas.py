"""Declared schemas of every input table and of the tables the jobs write.

Inputs are always read with these schemas, never inferred: house numbers such as
``12`` must stay text, and a schema change upstream should fail loudly.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def struct(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


TAGS = MapType(StringType(), StringType())

ADDRESS_POINTS = struct(
    ("lon", DoubleType()),
    ("lat", DoubleType()),
    ("number", StringType()),
    ("street", StringType()),
    ("unit", StringType()),
    ("city", StringType()),
    ("district", StringType()),
    ("region", StringType()),
    ("postcode", StringType()),
    ("id", StringType()),
    ("hash", StringType()),
    ("updated_at", TimestampType()),
    ("loaded_at", TimestampType()),
)

RENAME_FEED = struct(
    ("doc_id", LongType()),
    ("city", StringType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

STREET_TYPES = struct(("type", StringType()), ("word", StringType()))

OSM_NODES = struct(
    ("id", LongType()),
    ("lon", DoubleType()),
    ("lat", DoubleType()),
    ("tags", TAGS),
    ("version", IntegerType()),
    ("changed_at", TimestampType()),
)

OSM_WAYS = struct(
    ("id", LongType()),
    ("nodes", ArrayType(LongType())),
    ("tags", TAGS),
    ("version", IntegerType()),
    ("changed_at", TimestampType()),
)

MEMBER = struct(("type", StringType()), ("ref", LongType()), ("role", StringType()))

OSM_RELATIONS = struct(
    ("id", LongType()),
    ("members", ArrayType(MEMBER)),
    ("tags", TAGS),
    ("version", IntegerType()),
    ("changed_at", TimestampType()),
)

CURATION_RULES = struct(
    ("rule_id", LongType()),
    ("kind", StringType()),
    ("tier", IntegerType()),
    ("district", StringType()),
    ("other_district", StringType()),
    ("street", StringType()),
    ("number", StringType()),
    ("old_name", StringType()),
    ("new_name", StringType()),
    ("added_at", TimestampType()),
)

GEOCODE_REQUESTS = struct(
    ("query_id", LongType()),
    ("text", StringType()),
    ("requested_at", TimestampType()),
    ("received_at", TimestampType()),
    ("chosen_title", StringType()),
)

SEARCH_LOG = struct(
    ("search_id", LongType()),
    ("user_id", LongType()),
    ("text", StringType()),
    ("searched_at", TimestampType()),
    ("received_at", TimestampType()),
    ("shown", ArrayType(StringType())),
    ("chosen_title", StringType()),
)

INPUTS = {
    "address_points": ADDRESS_POINTS,
    "rename_feed": RENAME_FEED,
    "street_types": STREET_TYPES,
    "osm_nodes": OSM_NODES,
    "osm_ways": OSM_WAYS,
    "osm_relations": OSM_RELATIONS,
    "curation_rules": CURATION_RULES,
    "geocode_requests": GEOCODE_REQUESTS,
    "search_log": SEARCH_LOG,
}

# Rename register entries, as parsed from one area of a feed document.
FEED_OBJECT = struct(
    ("type", StringType()),
    ("oldName", StringType()),
    ("newName", StringType()),
    ("newType", StringType()),
    ("decree", StringType()),
)

EDGE = struct(("x1", DoubleType()), ("y1", DoubleType()), ("x2", DoubleType()), ("y2", DoubleType()))

RENAMES = struct(("district", StringType()), ("old_name", StringType()), ("name", StringType()))

CROSSWALK = struct(
    ("district", StringType()),
    ("street", StringType()),
    ("old_name", StringType()),
    ("new_name", StringType()),
    ("tier", IntegerType()),
)

RENAMED = struct(
    ("street", StringType()),
    ("number", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("district", StringType()),
    ("source_street", StringType()),
    ("hash", StringType()),
)

CATALOG = struct(
    ("street", StringType()),
    ("name", StringType()),
    ("name_ru", StringType()),
    ("name_en", StringType()),
    ("old_name", StringType()),
)

ALT = struct(
    ("name", StringType()),
    ("name_ru", StringType()),
    ("name_en", StringType()),
    ("old_name", StringType()),
    ("district", StringType()),
)

HOUSE = struct(("number", StringType()), ("lat", DoubleType()), ("lon", DoubleType()))

GAZETTEER = StructType(
    [
        StructField("key", StringType(), True),
        StructField("alt", ALT, True),
        StructField("houses", ArrayType(HOUSE), True),
    ]
)

GEOCODE_RESULTS = struct(
    ("query_id", LongType()),
    ("rank", IntegerType()),
    ("title", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
)
