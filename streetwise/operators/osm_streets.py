"""Street information from OpenStreetMap: entities, aliases, centres, gaps and components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetwise.operators import spatial
from streetwise.operators.components import connected_components
from streetwise.sources import osm


def _tag(name: str):
    return F.try_element_at(F.col("tags"), F.lit(name))


def street_entities(ways: DataFrame, relations: DataFrame) -> DataFrame:
    """Relations with type=associatedStreet and ways with a highway tag, with their name tags."""
    rel = osm.current_relations(relations.select("id", "tags", "version")).where(_tag("type") == "associatedStreet")
    way = osm.current_ways(ways.select("id", "tags", "version")).where(F.map_contains_key("tags", "highway"))
    cols = [
        _tag("name").alias("name"),
        _tag("name:ru").alias("name_ru"),
        _tag("name:en").alias("name_en"),
        _tag("old_name").alias("old_name"),
    ]
    return rel.select(F.lit("relation").alias("entity_type"), "id", *cols).unionByName(
        way.select(F.lit("way").alias("entity_type"), "id", *cols)
    )


def extract_street_aliases(entities: DataFrame) -> DataFrame:
    """Distinct (name, name_ru, name_en, old_name) tuples of street entities."""
    return entities.select("name", "name_ru", "name_en", "old_name").distinct()


def osm_street_centers(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Named highway ways located at the centre of their nodes' bounding box."""
    way = osm.current_ways(ways.select("id", "nodes", "tags", "version")).where(
        F.map_contains_key("tags", "highway") & (F.length(_tag("name")) > 0)
    )
    refs = way.select(F.col("id").alias("way_id"), _tag("name").alias("title"), F.explode("nodes").alias("node_id"))
    pts = refs.join(
        osm.current_nodes(nodes.select("id", "lon", "lat", "version")).select(
            F.col("id").alias("node_id"), "lon", "lat"
        ),
        "node_id",
    )
    return pts.groupBy("way_id").agg(
        F.first("title").alias("title"),
        ((F.min("lon") + F.max("lon")) / 2).alias("lon"),
        ((F.min("lat") + F.max("lat")) / 2).alias("lat"),
    )


def osm_dangling_refs(nodes: DataFrame, ways: DataFrame, relations: DataFrame) -> DataFrame:
    """References from ways and relations to entities missing from the extract."""
    node_ids = nodes.select("id").distinct()
    way_ids = ways.select("id").distinct()
    rel_ids = relations.select("id").distinct()
    cur_ways = osm.current_ways(ways.select("id", "nodes", "version"))
    cur_rels = osm.current_relations(relations.select("id", "members", "version"))
    way_refs = cur_ways.select(
        F.lit("way").alias("parent_type"),
        F.col("id").alias("parent_id"),
        F.lit("node").alias("member_type"),
        F.explode("nodes").alias("ref"),
    )
    rel_refs = cur_rels.select(
        F.lit("relation").alias("parent_type"), F.col("id").alias("parent_id"), F.explode("members").alias("m")
    ).select("parent_type", "parent_id", F.col("m.type").alias("member_type"), F.col("m.ref").alias("ref"))
    refs = way_refs.unionByName(rel_refs).where(F.col("ref").isNotNull()).distinct()
    out = None
    for kind, ids in (("node", node_ids), ("way", way_ids), ("relation", rel_ids)):
        part = refs.where(F.col("member_type") == kind).join(
            ids.withColumnRenamed("id", "ref"), "ref", "left_anti"
        )
        out = part if out is None else out.unionByName(part)
    return out.select("parent_type", "parent_id", "member_type", "ref")


def osm_stale_names(entities: DataFrame, renames: DataFrame) -> DataFrame:
    """Street ways still named with an old name the register renamed."""
    w = entities.where((F.col("entity_type") == "way") & F.col("name").isNotNull()).select(
        F.col("id").alias("way_id"), "name"
    )
    r = renames.select(F.col("old_name").alias("name"), F.col("name").alias("new_name")).where(
        F.col("new_name").isNotNull()
    )
    return (
        w.join(r, "name")
        .where(F.col("name") != F.col("new_name"))
        .select("way_id", "name", "new_name")
        .distinct()
    )


def osm_missing_streets(renamed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Renamed-address streets with no OSM alias named exactly like them."""
    names = aliases.select(F.col("name").alias("street")).where(F.col("street").isNotNull()).distinct()
    return (
        renamed.where(F.col("street").isNotNull())
        .join(names, "street", "left_anti")
        .groupBy("street")
        .agg(F.count("*").alias("points"), F.countDistinct("district").alias("districts"))
    )


def street_segment_components(ways: DataFrame) -> DataFrame:
    """Connected groups of equally named highway ways that share a node, each named by its least way id."""
    way = osm.current_ways(ways.select("id", "nodes", "tags", "version")).where(
        F.map_contains_key("tags", "highway") & (F.length(_tag("name")) > 0)
    )
    named = way.select(F.col("id").alias("way_id"), _tag("name").alias("name"), "nodes")
    touching = named.select("way_id", "name", F.explode("nodes").alias("node")).where(F.col("node").isNotNull())
    least = touching.groupBy("name", "node").agg(F.min("way_id").alias("least"))
    links = touching.join(least, ["name", "node"]).select(F.col("way_id").alias("a"), F.col("least").alias("b"))
    labels = (
        named.select("way_id")
        .join(connected_components(links).withColumnRenamed("node", "way_id"), "way_id", "left")
        .select("way_id", F.coalesce("root", "way_id").alias("label"))
    )
    sizes = labels.groupBy("label").agg(F.count("*").alias("ways"))
    return (
        named.select("way_id", "name")
        .join(labels, "way_id")
        .join(sizes, "label")
        .select("way_id", "name", F.col("label").alias("component_id"), "ways")
    )


def infer_district_overrides(clean: DataFrame, homonyms: DataFrame, nodes: DataFrame, ways: DataFrame, districts: DataFrame) -> DataFrame:
    """Districts of a shared street name that hold parts of one street crossing their border.

    Two districts with clean points of the name are linked when a connected street on the
    map, named so now or formerly, has nodes in both.  In each linked group the district
    with most points (then the least name) is the main one; every other district gets a row
    (street, district, other_district = the main one, points).
    """
    way = osm.current_ways(ways.select("id", "nodes", "tags", "version")).withColumnRenamed("id", "way_id")
    parts = way.join(street_segment_components(ways).select("way_id", "component_id"), "way_id")
    named = parts.select("component_id", F.explode(F.array(_tag("name"), _tag("old_name"))).alias("street")).dropna().distinct()
    refs = parts.select("component_id", F.explode("nodes").alias("id")).distinct()
    places = refs.join(osm.current_nodes(nodes.select("id", "lon", "lat", "version")), "id").select("component_id", "lon", "lat")
    touched = (
        spatial.point_in_polygon_join(places, districts, ["relation_id"])
        .join(districts.select("relation_id", F.col("name").alias("district")), "relation_id")
        .select("component_id", "district")
        .distinct()
    )
    held = clean.join(homonyms.select("street"), "street", "left_semi").groupBy("street", "district").agg(F.count("*").alias("points"))
    crossing = named.join(touched, "component_id").join(held, ["street", "district"])
    least = crossing.groupBy("street", "component_id").agg(F.min("district").alias("least"))
    links = crossing.join(least, ["street", "component_id"]).select(F.struct("street", "district").alias("a"), F.struct("street", F.col("least").alias("district")).alias("b"))
    linked = connected_components(links)
    groups = linked.unionByName(linked.select(F.col("root").alias("node"), "root").distinct())
    members = groups.select("node.street", "node.district", "root").join(held, ["street", "district"])
    main = members.groupBy("root").agg(F.min(F.struct(-F.col("points"), "district")).alias("m")).select("root", F.col("m.district").alias("other_district"))
    return members.join(main, "root").where("district != other_district").select("street", "district", "other_district", "points")


# Reference statements, for testing against an independent engine.
_CURRENT = """
  cur_ways AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) rn FROM osm_ways) WHERE rn = 1),
  cur_rels AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) rn FROM osm_relations) WHERE rn = 1),
  cur_nodes AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) rn FROM osm_nodes) WHERE rn = 1)
"""

STREET_ENTITIES_SQL = f"""
WITH {_CURRENT}
SELECT 'relation' AS entity_type, id, tags['name'] AS name, tags['name:ru'] AS name_ru,
       tags['name:en'] AS name_en, tags['old_name'] AS old_name
FROM cur_rels WHERE tags['type'] = 'associatedStreet'
UNION ALL
SELECT 'way', id, tags['name'], tags['name:ru'], tags['name:en'], tags['old_name']
FROM cur_ways WHERE tags IS NOT NULL AND map_contains(tags, 'highway')
"""

EXTRACT_STREET_ALIASES_SQL = f"""
SELECT DISTINCT name, name_ru, name_en, old_name FROM ({STREET_ENTITIES_SQL}) s
"""

OSM_STREET_CENTERS_SQL = f"""
WITH {_CURRENT},
  refs AS (
    SELECT id AS way_id, tags['name'] AS title, unnest(nodes) AS node_id
    FROM cur_ways WHERE tags IS NOT NULL AND map_contains(tags, 'highway') AND length(tags['name']) > 0
  )
SELECT way_id, any_value(title) AS title, (min(n.lon) + max(n.lon)) / 2 AS lon, (min(n.lat) + max(n.lat)) / 2 AS lat
FROM refs JOIN cur_nodes n ON n.id = refs.node_id
GROUP BY way_id
"""

OSM_DANGLING_REFS_SQL = f"""
WITH {_CURRENT},
  refs AS (
    SELECT 'way' AS parent_type, id AS parent_id, 'node' AS member_type, unnest(nodes) AS ref FROM cur_ways
    UNION ALL
    SELECT 'relation', id, m.type, m.ref FROM (SELECT id, unnest(members) AS m FROM cur_rels)
  )
SELECT DISTINCT parent_type, parent_id, member_type, ref FROM refs
WHERE ref IS NOT NULL AND (
     (member_type = 'node' AND ref NOT IN (SELECT id FROM osm_nodes))
  OR (member_type = 'way' AND ref NOT IN (SELECT id FROM osm_ways))
  OR (member_type = 'relation' AND ref NOT IN (SELECT id FROM osm_relations)))
"""
