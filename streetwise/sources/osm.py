"""OpenStreetMap entities: one current row per entity.

Overlapping extracts deliver some entities more than once.  Rows with the same
id and version are identical, so the current entity is the row with the highest
version.  ``max_by`` is an aggregate, so duplicates are reduced map-side before
the shuffle on ``id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current(entities: DataFrame) -> DataFrame:
    """One row per ``id``: the row with the greatest ``version``."""
    rest = [c for c in entities.columns if c != "id"]
    latest = entities.groupBy("id").agg(F.max_by(F.struct(*rest), F.col("version")).alias("row"))
    # The grouping key itself stays, so filters and joins on it need no further shuffle.
    return latest.select("id", "row.*").select(*entities.columns)


def current_nodes(nodes: DataFrame) -> DataFrame:
    return current(nodes)


def current_ways(ways: DataFrame) -> DataFrame:
    return current(ways)


def current_relations(relations: DataFrame) -> DataFrame:
    return current(relations)


def _null_if_empty(tags):
    return F.when(F.size(tags) > 0, tags)


def dedupe_osm_entities(nodes: DataFrame, ways: DataFrame, relations: DataFrame) -> DataFrame:
    """Nodes, ways and relations as one table of current entities, empty tags as null."""
    parts = []
    for kind, frame in (("node", nodes), ("way", ways), ("relation", relations)):
        cur = current(frame.select("id", "version", "changed_at", "tags"))
        parts.append(
            cur.select(
                F.lit(kind).alias("entity_type"),
                "id",
                "version",
                "changed_at",
                _null_if_empty(F.col("tags")).alias("tags"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference statement of the deduplication, for testing against an independent engine.
DEDUPE_OSM_ENTITIES_SQL = """
WITH e AS (
  SELECT 'node' AS entity_type, id, version, changed_at, tags FROM osm_nodes
  UNION ALL SELECT 'way', id, version, changed_at, tags FROM osm_ways
  UNION ALL SELECT 'relation', id, version, changed_at, tags FROM osm_relations
), r AS (
  SELECT *, row_number() OVER (PARTITION BY entity_type, id ORDER BY version DESC) AS rn FROM e
)
SELECT entity_type, id, version, changed_at,
       CASE WHEN tags IS NULL OR cardinality(tags) = 0 THEN NULL ELSE tags END AS tags
FROM r WHERE rn = 1
"""
