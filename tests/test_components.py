import random

from streetwise import schemas
from streetwise.operators import osm_streets
from streetwise.operators.components import connected_components


def test_components_equal_union_find(spark):
    pick = random.Random(3)
    # A long chain, a star, a ring with a repeated link and a loop, and random links.
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(201, 200), (201, 202), (202, 200), (202, 200), (203, 203)]
    links += [(pick.randint(300, 400), pick.randint(300, 400)) for _ in range(60)]
    root = {n: n for link in links for n in link}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    expected = {n: find(n) for n in root if find(n) != n}
    assert {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()} == expected


def test_streets_of_one_name_that_do_not_touch_stay_apart(spark):
    street = {"highway": "residential", "name": "A"}
    ways = [(1, [1, 2], street), (2, [2, 3], street), (3, [9, 8], street), (4, [3, 4], {**street, "name": "B"}), (5, [3, 9], {"name": "A"}), (6, [], street)]
    table = spark.createDataFrame([(i, nodes, tags, 1, None) for i, nodes, tags in ways], schemas.OSM_WAYS)
    got = {(r.way_id, r.component_id, r.ways) for r in osm_streets.street_segment_components(table).collect()}
    assert got == {(1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 4, 1), (6, 6, 1)}
