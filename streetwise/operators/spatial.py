"""District polygons and the point-in-polygon join.

Polygons are kept as arrays of edges ``(x1, y1, x2, y2)`` in planar degrees.  A
point is inside when it lies on an edge or a ray from it towards +x crosses an
odd number of edges.  Parity needs no ring order or orientation, so holes and
several rings per district come for free.

Spark has no spatial predicate, so the join is an equi-join on grid cells:
each polygon is expanded to the cells of its bounding box and each point falls
in exactly one cell, so no (point, polygon) pair is produced twice.  Cells that
no edge touches are wholly inside or wholly outside; their status is settled
once per cell, outside cells are dropped and points in inside cells need no
test at all.  Cells an edge touches carry only the edges of their latitude band
that lie to the right of the cell, which keeps per-point arrays short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetwise.session import cut_lineage
from streetwise.sources import osm

DEFAULT_CELL_DEG = 0.01
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


# ---------------------------------------------------------------------------
# Boundaries from OSM


def way_segments(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Segments between consecutive nodes of each way, with coordinates.

    Columns: way_id, seq, a, b, x1, y1, x2, y2, and ``missing`` = number of
    the way's node references that are absent from ``nodes``.
    """
    refs = ways.select(F.col("id").alias("way_id"), F.posexplode("nodes").alias("seq", "node_id"))
    pts = refs.join(
        nodes.select(F.col("id").alias("node_id"), F.col("lon").alias("x"), F.col("lat").alias("y")),
        "node_id",
        "left",
    )
    per_way = pts.groupBy("way_id").agg(
        F.sort_array(F.collect_list(F.struct("seq", "node_id", "x", "y"))).alias("pts"),
        F.count(F.when(F.col("x").isNull(), 1)).alias("missing"),
    )
    # Consecutive pairs straight from the ordered array: no window, no extra shuffle.
    pairs = per_way.select(
        "way_id",
        "missing",
        F.explode(
            F.arrays_zip(
                F.slice("pts", 1, F.greatest(F.size("pts") - 1, F.lit(0))).alias("p"),
                F.slice("pts", 2, F.greatest(F.size("pts") - 1, F.lit(0))).alias("q"),
            )
        ).alias("s"),
    )
    return pairs.select(
        "way_id",
        "missing",
        F.col("s.p.seq").alias("seq"),
        F.col("s.p.node_id").alias("a"),
        F.col("s.q.node_id").alias("b"),
        F.col("s.p.x").alias("x1"),
        F.col("s.p.y").alias("y1"),
        F.col("s.q.x").alias("x2"),
        F.col("s.q.y").alias("y2"),
    )


def build_district_boundaries(
    nodes: DataFrame, ways: DataFrame, relations: DataFrame, admin_level: str = "7", keep=None
) -> tuple[DataFrame, DataFrame]:
    """Administrative boundary polygons of one level, and the rejected relations.

    Each entity counts once (its highest version).  A relation is valid when all
    its member ways and their nodes exist and every node is the endpoint of an
    even number of its segments, i.e. its rings close.  Returns
    ``(polygons, rejected)``; rejected rows carry ``relation_id, name, reason``.
    ``keep(frame)`` may store the assembled boundaries, which both results are read from.
    """
    rels = osm.current_relations(relations.select("id", "members", "tags", "version")).where(
        (F.try_element_at("tags", F.lit("boundary")) == "administrative")
        & (F.try_element_at("tags", F.lit("admin_level")) == admin_level)
    )
    rels = rels.select(
        F.col("id").alias("relation_id"),
        F.try_element_at("tags", F.lit("name")).alias("name"),
        F.lit(admin_level).alias("admin_level"),
        "members",
    )
    members = rels.select(
        "relation_id", F.posexplode("members").alias("mpos", "m")
    ).where(F.col("m.type") == "way").select("relation_id", "mpos", F.col("m.ref").alias("way_id"))

    # Only entities that the boundaries name are reduced to their current version.
    way_ids = members.select(F.col("way_id").alias("id")).distinct()
    wanted_ways = osm.current_ways(ways.select("id", "nodes", "version").join(way_ids, "id", "left_semi"))
    node_ids = wanted_ways.select(F.explode("nodes").alias("id")).distinct()
    wanted_nodes = osm.current_nodes(nodes.select("id", "lon", "lat", "version").join(node_ids, "id", "left_semi"))
    segs = way_segments(wanted_ways, wanted_nodes)
    # Counted over node lists, as a way with a single node has no segment that could miss it.
    absent = (
        wanted_ways.select(F.col("id").alias("way_id"), F.explode("nodes").alias("id"))
        .join(wanted_nodes.select("id"), "id", "left_anti")
        .groupBy("way_id")
        .agg(F.count("*").alias("missing"))
    )
    way_state = wanted_ways.select(F.col("id").alias("way_id")).join(absent, "way_id", "left")
    member_state = members.join(way_state.withColumn("exists", F.lit(True)), "way_id", "left")
    rel_state = member_state.groupBy("relation_id").agg(
        F.count(F.when(F.col("exists").isNull(), 1)).alias("missing_ways"),
        F.sum(F.coalesce(F.col("missing"), F.lit(0))).alias("missing_nodes"),
        F.count("*").alias("ways"),
    )
    rel_segs = members.join(segs, "way_id")
    ends = rel_segs.select("relation_id", F.explode(F.array("a", "b")).alias("node"))
    odd = (
        ends.groupBy("relation_id", "node")
        .count()
        .where(F.col("count") % 2 == 1)
        .groupBy("relation_id")
        .agg(F.count("*").alias("odd_nodes"))
    )
    polys = rel_segs.where((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2"))).groupBy("relation_id").agg(
        F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"),
        F.least(F.min("x1"), F.min("x2")).alias("min_lon"),
        F.least(F.min("y1"), F.min("y2")).alias("min_lat"),
        F.greatest(F.max("x1"), F.max("x2")).alias("max_lon"),
        F.greatest(F.max("y1"), F.max("y2")).alias("max_lat"),
    )
    judged = (
        rels.select("relation_id", "name", "admin_level")
        .join(rel_state, "relation_id", "left")
        .join(odd, "relation_id", "left")
        .join(polys, "relation_id", "left")
        .withColumn(
            "reason",
            F.when(F.coalesce(F.col("ways"), F.lit(0)) == 0, F.lit("no_member_ways"))
            .when(F.col("missing_ways") > 0, F.lit("missing_way"))
            .when(F.col("missing_nodes") > 0, F.lit("missing_node"))
            .when(F.coalesce(F.col("odd_nodes"), F.lit(0)) > 0, F.lit("open_ring"))
            .when(F.col("edges").isNull(), F.lit("no_edges")),
        )
    )
    judged = keep(judged) if keep else judged
    valid = judged.where(F.col("reason").isNull()).select(
        "relation_id", "name", "admin_level", "edges", "min_lon", "min_lat", "max_lon", "max_lat"
    )
    rejected = judged.where(F.col("reason").isNotNull()).select("relation_id", "name", "reason")
    return valid, rejected


# ---------------------------------------------------------------------------
# Point in polygon


def _on_edge(px: Column, py: Column, e: Column) -> Column:
    x1, y1, x2, y2 = e["x1"], e["y1"], e["x2"], e["y2"]
    return (
        ((x2 - x1) * (py - y1) == (y2 - y1) * (px - x1))
        & (px >= F.least(x1, x2))
        & (px <= F.greatest(x1, x2))
        & (py >= F.least(y1, y2))
        & (py <= F.greatest(y1, y2))
    )


def _crosses(px: Column, py: Column, e: Column) -> Column:
    """The +x ray from (px, py) crosses edge e, half-open in y; no division."""
    x1, y1, x2, y2 = e["x1"], e["y1"], e["x2"], e["y2"]
    lhs = (px - x1) * (y2 - y1)
    rhs = (py - y1) * (x2 - x1)
    return ((y1 > py) != (y2 > py)) & F.when(y2 > y1, lhs < rhs).otherwise(lhs > rhs)


def contains(edges: Column, px: Column, py: Column) -> Column:
    """Point (px, py) lies in the polygon with these edges, border included."""
    on = F.exists(edges, lambda e: _on_edge(px, py, e))
    crossings = F.size(F.filter(edges, lambda e: _crosses(px, py, e)))
    return on | (crossings % 2 == 1)


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def polygon_cells(polygons: DataFrame, id_cols: list[str], cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Grid cells of each polygon that may hold inside points.

    ``id_cols`` must identify a polygon.  Columns: cx, cy, the ``id_cols``,
    ``pure`` (no edge's bounding box touches the cell, so every point of it is
    inside) and ``edges`` (for touched cells: the edges that overlap the cell's
    latitude band and reach right of its left side, with a small margin).
    Cells are whole-number floors of degrees / ``cell_deg``; floors are
    monotonic, so a cell no edge box touches holds no edge point.
    """
    g = float(cell_deg)
    margin = g * 1e-6
    keyed = polygons.select(*id_cols, "edges", "min_lon", "min_lat", "max_lon", "max_lat")
    cells = keyed.select(
        *id_cols,
        F.explode(F.sequence(_cell(F.col("min_lon"), g), _cell(F.col("max_lon"), g))).alias("cx"),
        F.sequence(_cell(F.col("min_lat"), g), _cell(F.col("max_lat"), g)).alias("cys"),
    ).select(*id_cols, "cx", F.explode("cys").alias("cy"))
    edge_cells = (
        keyed.select(*id_cols, F.explode("edges").alias("e"))
        .select(
            *id_cols,
            F.explode(
                F.sequence(_cell(F.least("e.x1", "e.x2"), g), _cell(F.greatest("e.x1", "e.x2"), g))
            ).alias("cx"),
            F.sequence(_cell(F.least("e.y1", "e.y2"), g), _cell(F.greatest("e.y1", "e.y2"), g)).alias("cys"),
        )
        .select(*id_cols, "cx", F.explode("cys").alias("cy"))
        .distinct()
        .withColumn("touched", F.lit(True))
    )
    # Edges by the rows of cells whose latitude band they reach into, with a small margin.
    bands = (
        keyed.select(*id_cols, F.explode("edges").alias("e"))
        .select(*id_cols, "e", F.explode(F.sequence(_cell(F.least("e.y1", "e.y2") - F.lit(margin), g), _cell(F.greatest("e.y1", "e.y2") + F.lit(margin), g))).alias("cy"))
        .groupBy(*id_cols, "cy")
        .agg(F.collect_list("e").alias("edges"))
    )
    tagged = cells.join(edge_cells, [*id_cols, "cx", "cy"], "left").join(bands, [*id_cols, "cy"], "left")
    tagged = tagged.withColumn("edges", F.coalesce("edges", F.array().cast(tagged.schema["edges"].dataType)))
    lo_x = F.col("cx") * F.lit(g) - F.lit(margin)
    right = F.filter("edges", lambda e: F.greatest(e["x1"], e["x2"]) >= lo_x)
    center_x = (F.col("cx") + F.lit(0.5)) * F.lit(g)
    center_y = (F.col("cy") + F.lit(0.5)) * F.lit(g)
    out = tagged.select(
        "cx",
        "cy",
        *id_cols,
        F.col("touched").isNull().alias("pure"),
        F.when(F.col("touched").isNull(), contains(F.col("edges"), center_x, center_y)).alias("center_in"),
        F.when(F.col("touched").isNotNull(), right).alias("edges"),
    )
    return out.where(~F.col("pure") | F.col("center_in")).drop("center_in")


def _estimated_bytes(cells: DataFrame) -> int:
    stats = cells.agg(F.count("*").alias("n"), F.sum(F.coalesce(F.size("edges"), F.lit(0))).alias("e")).first()
    return int(stats["n"] or 0) * 96 + int(stats["e"] or 0) * 48


def point_in_polygon_join(
    points: DataFrame,
    polygons: DataFrame,
    id_cols: list[str],
    lon: str = "lon",
    lat: str = "lat",
    cell_deg: float = DEFAULT_CELL_DEG,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Inner join of points to the polygons containing them, border included.

    Returns the point columns plus ``id_cols`` of each containing polygon.  The
    cell table is broadcast only when its measured size is under
    ``broadcast_bytes``; otherwise both sides are shuffled on the cell and
    adaptive execution splits cells that hold very many points.
    """
    cells = cut_lineage(polygon_cells(polygons, id_cols, cell_deg))  # measured first, then joined
    if _estimated_bytes(cells) <= broadcast_bytes:
        cells = F.broadcast(cells)
    g = float(cell_deg)
    keyed = points.withColumn("_cx", _cell(F.col(lon), g)).withColumn("_cy", _cell(F.col(lat), g))
    joined = keyed.join(
        cells.withColumnRenamed("cx", "_cx").withColumnRenamed("cy", "_cy"), ["_cx", "_cy"]
    )
    hit = joined.where(F.col("pure") | contains(F.col("edges"), F.col(lon), F.col(lat)))
    return hit.drop("_cx", "_cy", "pure", "edges")
