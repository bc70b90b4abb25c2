import itertools
import random

from streetwise import schemas
from streetwise.operators import addresses, gazetteer, matching

STREETS = "street string, district string"


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def no_rules(spark):
    return spark.createDataFrame([], schemas.CURATION_RULES)


def test_edit_distance_join_equals_brute_force(spark):
    rnd = random.Random(3)
    alphabet = "абвгдіїтупикAa "
    names = {"".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 9))) for _ in range(150)}
    names |= {"тупік", "тупик", "Шкільна вулиця", "Шкiльна вулиця", "Шкільна вулиця "}
    names = sorted(names)
    lefts, rights = names[:90] + ["тупік"], names[60:] + ["тупик"]
    left = spark.createDataFrame([(n,) for n in lefts], "old_name string")
    right = spark.createDataFrame([(n,) for n in rights], "street string")
    got = {(r.a, r.b, r.distance) for r in matching.edit_distance_join(left, right, 2).collect()}
    expected = {(a, b, lev(a, b)) for a, b in itertools.product(set(lefts), set(rights)) if 1 <= lev(a, b) <= 2}
    assert got == expected
    assert ("тупік", "тупик", 1) in got


def test_tiers_guard_on_old_name(spark):
    renames = spark.createDataFrame(
        [("D0", "Oak", "New Oak"), ("D0", "Oaks", "New Oaks"), ("D0", "Pine", "Fir"), ("D0", "Lonely", "Gone")],
        schemas.RENAMES,
    )
    streets = spark.createDataFrame([("Oak", None), ("Pinx", "D0"), ("Pine", "D1")], STREETS)
    cw = matching.build_crosswalk(renames, streets, no_rules(spark))
    got = sorted((r.tier, r.old_name, r.street, r.district) for r in cw.collect())
    assert got == [
        (0, "Oak", "Oak", None),
        (1, "Oaks", "Oak", None),  # a street matched exactly can be claimed again
        (1, "Pine", "Pinx", "D0"),  # Pine in D1 is not compatible with a D0 rename
        (4, "Lonely", None, None),
    ]


def test_deny_lists_are_per_tier_and_manual_ignores_districts(spark):
    renames = spark.createDataFrame([("D0", "Oakk", "A"), ("D0", "Swapped Words", "B")], schemas.RENAMES)
    streets = spark.createDataFrame([("Oak", None), ("Words Swapped", "D0"), ("Words Swapped", "D1")], STREETS)
    rules = spark.createDataFrame(
        [
            (1, "deny_match", 1, None, None, None, None, "Oakk", None, None),
            (2, "deny_match", 2, None, None, None, None, "Oakk", None, None),
            (3, "manual_match", None, None, None, None, None, "Swapped Words", "Words Swapped", None),
            (4, "manual_match", None, None, None, None, None, "Swapped Words", "Words Swapped", None),
            (5, "manual_match", None, None, None, None, None, "Oakk", "", None),
        ],
        schemas.CURATION_RULES,
    )
    got = sorted((r.tier, r.old_name, r.street, r.district) for r in matching.build_crosswalk(renames, streets, rules).collect())
    assert got == [(3, "Swapped Words", "Words Swapped", "D0"), (3, "Swapped Words", "Words Swapped", "D1"), (4, "Oakk", None, None)]


def test_apply_renames_one_hop_and_multiplies(spark):
    q = spark.createDataFrame(
        [("A", "1", 0.0, 0.0, None, "h1"), ("B", "1", 0.0, 0.0, None, "h2"), ("X", "1", 0.0, 0.0, "D0", "h3")],
        "street string, number string, lat double, lon double, district string, hash string",
    )
    cw = spark.createDataFrame(
        [(None, "A", "a", "B", 0), (None, "B", "b", "C", 0), (None, "X", "x", "Y", 0), ("D0", "X", "x2", "Z", 1), ("D1", "X", "x3", "W", 1)],
        schemas.CROSSWALK,
    )
    got = sorted((r.source_street, r.street) for r in matching.apply_renames(q, cw).collect())
    assert got == [("A", "B"), ("B", "C"), ("X", "Y"), ("X", "Z")]
    q2 = spark.createDataFrame([("X", "1", 0.0, 0.0, None, "h4")], "street string, number string, lat double, lon double, district string, hash string")
    assert [r.street for r in matching.apply_renames(q2, cw).collect()] == ["Y"]


def test_deletion_keys_are_never_broadcast(spark):
    names = spark.createDataFrame([("Oak street",), ("Elm street",), ("Oat street",)], "name string")
    joined = matching.edit_distance_join(names, names, 2, self_join=True)
    assert {tuple(r) for r in joined.collect()} == {("Oak street", "Oat street", 1)}
    plan = joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "SortMergeJoin [key#" in plan


def test_growing_tables_are_never_broadcast(spark):
    renames = spark.sql("select * from values ('D0', 'Oak', 'Elm'), ('D0', 'Fir', 'Ash') as t(district, old_name, name)")
    points = spark.sql("select * from values ('h1', 'Oak', '1', 1.0D, 2.0D, 'D0'), ('h2', 'Fig', '2', 1.0D, 2.0D, 'D0') as t(hash, street, number, lon, lat, district)")
    pairs = spark.sql("select * from values ('Fir', 'Fig', 1) as t(old_name, street, distance)")
    crosswalk = spark.sql("select * from values ('D0', 'Oak', 'Oak', 'Elm', 0) as t(district, street, old_name, new_name, tier)")
    catalog = spark.sql("select * from values ('Elm', 'Elm', 'r', 'e', 'Oak') as t(street, name, name_ru, name_en, old_name)")
    rules = spark.sql("select 'manual_match' as kind, 1 as tier, 'Fir' as old_name, 'Fig' as new_name")
    renamed = matching.apply_renames(points, crosswalk)
    keyed = gazetteer.key_addresses(renamed, catalog)
    joined = {
        "pairs": (matching.edit_distance_pairs(renames, points), 0),
        "exact": (matching.match_exact(renames, points), 0),
        "distance": (matching.match_distance(renames, points, pairs, crosswalk, rules, 1), 1),
        "manual": (matching.match_manual(renames, points, rules, crosswalk), 1),
        "unmatched": (matching.unmatched_renames(renames, crosswalk), 0),
        "renamed": (renamed, 0),
        "catalog": (gazetteer.street_catalog(renamed, catalog, renames), 0),
        "gazetteer": (gazetteer.build_gazetteer(keyed, catalog), 0),
        "clean": (addresses.clean_addresses(points, points.where("number = '2'")), 0),
    }
    # only the curators' rules, a short list, may be sent to every task
    found = {name: df._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin") for name, (df, _) in joined.items()}
    assert all(found[name] <= most for name, (_, most) in joined.items()), found
    assert [(r.key, r.houses[0].number) for r in joined["gazetteer"][0].collect()] == [("Elm (D0)", "1")]
