import random


from streetwise import schemas
from streetwise.operators import spatial


def ring(points):
    points = [(float(x), float(y)) for x, y in points]
    return [(points[i][0], points[i][1], points[(i + 1) % len(points)][0], points[(i + 1) % len(points)][1]) for i in range(len(points))]


def polygons_df(spark, polys):
    rows = []
    for rid, (name, edges) in enumerate(polys):
        xs = [e[0] for e in edges] + [e[2] for e in edges]
        ys = [e[1] for e in edges] + [e[3] for e in edges]
        rows.append((rid, name, edges, float(min(xs)), float(min(ys)), float(max(xs)), float(max(ys))))
    schema = f"relation_id long, name string, edges array<{schemas.EDGE.simpleString()}>, min_lon double, min_lat double, max_lon double, max_lat double"
    return spark.createDataFrame(rows, schema)


def brute_contains(edges, x, y):
    inside = False
    for x1, y1, x2, y2 in edges:
        if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return True
        if (y1 > y) != (y2 > y):
            if (x - x1) * (y2 - y1) < (y - y1) * (x2 - x1) if y2 > y1 else (x - x1) * (y2 - y1) > (y - y1) * (x2 - x1):
                inside = not inside
    return inside


# Two squares sharing the edge x = 1, the left one with a square hole, and a
# concave "U" shape with a notch.
LEFT = ring([(0, 0), (1, 0), (1, 1), (0, 1)]) + ring([(0.25, 0.25), (0.5, 0.25), (0.5, 0.5), (0.25, 0.5)])
RIGHT = ring([(1, 0), (2, 0), (2, 1), (1, 1)])
U = ring([(3, 0), (4, 0), (4, 1), (3.7, 1), (3.7, 0.3), (3.3, 0.3), (3.3, 1), (3, 1)])


def join(spark, pts, cell):
    polys = polygons_df(spark, [("L", LEFT), ("R", RIGHT), ("U", U)])
    points = spark.createDataFrame(pts, "pid long, lon double, lat double")
    got = spatial.point_in_polygon_join(points, polys, ["relation_id", "name"], cell_deg=cell)
    return sorted((r.pid, r.name) for r in got.collect())


def test_hand_cases(spark):
    pts = [
        (1, 1.0, 0.5),  # on the shared edge: both
        (2, 1.0, 1.0),  # shared vertex: both
        (3, 0.4, 0.4),  # in the hole: none
        (4, 3.5, 0.8),  # in the notch of U: none
        (5, 3.5, 0.2),  # in the base of U
        (6, 0.25, 0.3),  # on the hole's edge: inside (border included)
        (7, 5.0, 5.0),  # outside everything
    ]
    for cell in (0.01, 0.3, 10.0):
        assert join(spark, pts, cell) == [(1, "L"), (1, "R"), (2, "L"), (2, "R"), (5, "U"), (6, "L")]


def test_random_points_equal_brute_force(spark):
    rnd = random.Random(7)
    pts = [(i, float(rnd.choice([rnd.uniform(-0.5, 4.5), rnd.randint(0, 8) / 2])), float(rnd.choice([rnd.uniform(-0.5, 1.5), rnd.randint(0, 4) / 4]))) for i in range(800)]
    expected = sorted(
        (pid, name)
        for pid, x, y in pts
        for name, edges in (("L", LEFT), ("R", RIGHT), ("U", U))
        if brute_contains(edges, x, y)
    )
    for cell in (0.07, 0.5):
        assert join(spark, pts, cell) == expected


def test_no_nested_loop_in_plan(spark):
    polys = polygons_df(spark, [("L", LEFT)])
    points = spark.createDataFrame([(1, 0.5, 0.5)], "pid long, lon double, lat double")
    plan = spatial.point_in_polygon_join(points, polys, ["relation_id", "name"])._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_boundaries_reject_open_rings(spark):
    # Made-up OSM extract: relation 1 is a closed square, relation 2 an open line.
    nodes = spark.createDataFrame(
        [(i, float(x), float(y), None, 1, None) for i, (x, y) in enumerate([(0, 0), (1, 0), (1, 1), (0, 1)], start=1)],
        schemas.OSM_NODES,
    )
    ways = spark.createDataFrame([(10, [1, 2, 3, 4, 1], None, 1, None), (11, [1, 2, 3], None, 1, None), (10, [1, 2], None, 0, None), (12, [77], None, 1, None)], schemas.OSM_WAYS)
    tags = {"boundary": "administrative", "admin_level": "7"}
    rels = spark.createDataFrame(
        [
            (1, [("way", 10, "outer")], {**tags, "name": "A"}, 1, None),
            (2, [("way", 11, "outer")], {**tags, "name": "B"}, 1, None),
            (3, [("way", 99, "outer")], {**tags, "name": "C"}, 1, None),
            (4, [("way", 10, "outer"), ("way", 12, "outer")], {**tags, "name": "D"}, 1, None),
        ],
        schemas.OSM_RELATIONS,
    )
    valid, rejected = spatial.build_district_boundaries(nodes, ways, rels)
    v = valid.collect()
    assert [r.name for r in v] == ["A"] and len(v[0].edges) == 4
    assert (v[0].min_lon, v[0].max_lat) == (0.0, 1.0)
    assert sorted((r.name, r.reason) for r in rejected.collect()) == [("B", "open_ring"), ("C", "missing_way"), ("D", "missing_node")]
