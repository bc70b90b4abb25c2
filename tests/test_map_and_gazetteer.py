"""Reports that set the gazetteer against delivered positions and the map."""

import math

from streetwise import schemas
from streetwise.operators import osm_streets
from streetwise.session import stage

GAZETTEER = [
    ("Мала", ("Мала", None, None, None, None), [("1", 50.0, 30.0), ("2", 50.001, 30.0)]),
    ("Шкільна (A)", ("Шкільна", None, None, None, "A"), [("1", 50.1, 30.1)]),
    ("Шкільна (B)", ("Шкільна", None, None, None, "B"), [("1", 50.2, 30.2), ("3", 50.2, 30.2)]),
]


def node(i, lon, lat, street=None, number=None, version=1):
    tags = {k: v for k, v in (("addr:street", street), ("addr:housenumber", number)) if v is not None}
    return i, lon, lat, tags or None, version, None


def way(i, nodes, version=1, **tags):
    return i, nodes, tags or None, version, None


def written(spark, out_dir):
    """The gazetteer and one map house as written tables, which are small enough for a broadcast."""
    nodes = spark.createDataFrame([node(1, 30.0, 50.0, "Мала", "1")], schemas.OSM_NODES)
    return stage(spark, f"{out_dir}/gazetteer", lambda: spark.createDataFrame(GAZETTEER, schemas.GAZETTEER)), stage(spark, f"{out_dir}/nodes", lambda: nodes)


def joins_by_broadcast(df):
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin")


def test_districts_are_linked_by_a_street_that_crosses_their_border(spark):
    def square(x):
        corners = [(x, 0.0), (x + 1.0, 0.0), (x + 1.0, 1.0), (x, 1.0), (x, 0.0)]
        return [(*a, *b) for a, b in zip(corners, corners[1:])]

    polygon = "edges array<struct<x1:double,y1:double,x2:double,y2:double>>, min_lon double, min_lat double, max_lon double, max_lat double"
    districts = spark.createDataFrame([(i, name, square(float(i)), i + 0.0, 0.0, i + 1.0, 1.0) for i, name in enumerate("ABCD")], f"relation_id bigint, name string, {polygon}")
    nodes = spark.createDataFrame([node(i, i + 0.5, 0.5) for i in range(4)], schemas.OSM_NODES)
    ways = [way(1, [0, 1], highway="x", name="S"), way(2, [1, 2], highway="x", name="S"), way(3, [3], highway="x", name="S"), way(4, [2, 3], highway="x", name="T", old_name="old")]
    clean = [("S", "A")] * 2 + [("S", "B")] * 3 + [("S", "C")] * 3 + [("S", "D")] * 9 + [("T", "C"), ("T", "D"), ("old", "D"), ("old", "C")]
    points = spark.createDataFrame([(f"h{i}", s, "1", 0.0, 0.0, d) for i, (s, d) in enumerate(clean)], "hash string, street string, number string, lon double, lat double, district string")
    homonyms = spark.createDataFrame([("S",), ("old",)], "street string")
    got = osm_streets.infer_district_overrides(points, homonyms, nodes, spark.createDataFrame(ways, schemas.OSM_WAYS), districts)
    assert set(map(tuple, got.collect())) == {("S", "A", "B", 2), ("S", "C", "B", 3), ("old", "D", "C", 1)}
