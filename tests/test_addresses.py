import math
import random

from streetwise import schemas
from streetwise.operators import addresses as addr
from streetwise.sources.addresses import split_records

LOC = "hash string, street string, number string, lon double, lat double, district string"


def test_ingest_reasons_and_one_row_per_hash(spark):
    rows = [
        (1.0, 1.0, "1", "S", None, None, None, None, None, None, "a", None, None),
        (1.0, 1.0, "1", "S", None, None, None, None, None, None, "a", None, None),
        (1.0, 1.0, "1", "", None, None, None, None, None, None, "b", None, None),
        (1.0, 1.0, None, "S", None, None, None, None, None, None, "c", None, None),
        (181.0, 1.0, "1", "S ", None, None, None, None, None, None, "d", None, None),
        (None, 1.0, "", None, None, None, None, None, None, None, "e", None, None),
    ]
    valid, quarantine = split_records(spark.createDataFrame(rows, schemas.ADDRESS_POINTS))
    assert [r.hash for r in valid.collect()] == ["a"]
    assert sorted((r.hash, r.reason) for r in quarantine.collect()) == [
        ("b", "no_street"), ("c", "no_number"), ("d", "bad_position"), ("e", "no_street")
    ]


def test_duplicates_have_no_survivor_and_homonyms_need_a_shared_number(spark):
    located = spark.createDataFrame(
        [
            ("h1", "Oak", "1", 0.0, 0.0, "D0"),
            ("h2", "Oak", "1", 0.0, 0.0, "D0"),  # same address twice: both rejected
            ("h3", "Elm", "1", 0.0, 0.0, "D0"),
            ("h4", "Elm", "2", 0.0, 0.0, "D1"),  # spans districts, no shared number
            ("h5", "Ash", "1", 0.0, 0.0, "D0"),
            ("h6", "Ash", "1", 0.0, 0.0, "D1"),  # number 1 in two districts: homonym
            ("h7", "Ash", "2", 0.0, 0.0, "D2"),
        ],
        LOC,
    )
    valid = located.drop("district").withColumn("city", located.street)
    rules = spark.createDataFrame(
        [(1, "exclude_point", None, "D9", None, "Elm", "2", None, None, None)] * 2
        + [(3, "override_district", None, "D1", "D0", "Ash", None, None, None, None)],
        schemas.CURATION_RULES,
    )
    rejected = addr.duplicate_addresses(located, valid, rules)
    assert sorted((r.hash, r.reason, r.district) for r in rejected.collect()) == [
        ("h1", "duplicate", "D0"), ("h2", "duplicate", "D0"), ("h4", "excluded", "D9")
    ]
    clean = addr.clean_addresses(located, rejected)
    assert sorted(r.hash for r in clean.collect()) == ["h3", "h5", "h6", "h7"]
    hom = addr.homonym_streets(clean).collect()
    assert [(r.street, r.districts, r.numbers) for r in hom] == [("Ash", 3, 1)]
    q = {r.hash: r.district for r in addr.qualify_addresses(clean, addr.homonym_streets(clean), rules).collect()}
    assert q == {"h3": None, "h5": "D0", "h6": "D0", "h7": "D2"}
    report = addr.cross_district_report(clean, addr.homonym_streets(clean)).collect()
    assert [(r.street, r.districts) for r in report] == [("Ash", "D0,D1,D2")]


def test_position_spread(spark):
    located = spark.createDataFrame(
        [("a", "S", "1", 30.0, 50.0, "D"), ("b", "S", "1", 30.001, 50.0, "D"), ("c", "S", "1", 30.0005, 50.0, "D"),
         ("d", "T", "1", 1.0, 1.0, "D"), ("e", "T", "1", 1.0, 1.0, "D")],
        LOC,
    )
    got = {r.street: (r.points, r.max_distance_m) for r in addr.duplicate_position_spread(located).collect()}
    assert got["T"] == (2, 0.0)
    assert got["S"][0] == 3 and abs(got["S"][1] - 71.47) < 0.1


def test_position_spread_cuts_only_large_groups_to_hulls(spark, monkeypatch):
    pick = random.Random(4)
    rows = [(f"h{i}", pick.choice(["S", None]), str(i % 3), 30 + pick.random() / 100, 50 + pick.random() / 100, "D") for i in range(300)]
    located = spark.createDataFrame(rows + [("x", "X", "1", 30.0, 50.0, "D")], LOC)

    def spread(**limits):
        return {(r.street, r.number): (r.points, round(r.max_distance_m, 6)) for r in addr.duplicate_position_spread(located, **limits).collect()}

    in_buckets = spread(bucket_points=10)

    def refuse(group):
        raise AssertionError("a small group was handed over by itself")

    monkeypatch.setattr(addr, "_hull_points", refuse)
    assert len(in_buckets) == 6 and spread() == in_buckets
    at = [(math.radians(r[3]), math.radians(r[4])) for r in rows if r[1:3] == ("S", "0")]
    angle = max(math.acos(min(1, math.sin(b) * math.sin(d) + math.cos(b) * math.cos(d) * math.cos(a - c))) for a, b in at for c, d in at)
    assert abs(in_buckets["S", "0"][1] - angle * addr.EARTH_RADIUS_M) < 0.5


def test_homonyms_are_never_broadcast(spark):
    clean = spark.sql("select * from values ('h1', 'Oak', '1', 1.0D, 2.0D, 'D0'), ('h2', 'Fig', '2', 1.0D, 2.0D, 'D1') as t(hash, street, number, lon, lat, district)")
    homonyms = spark.sql("select * from values ('Oak', 2L, 1L), ('Elm', 2L, 1L) as t(street, districts, numbers)")
    rules = spark.sql("select * from values ('override_district', 'Oak', 'D0', 'D2'), ('override_district', 'Elm', 'D0', 'D2') as t(kind, street, district, other_district)")
    got = addr.qualify_addresses(clean, homonyms, rules)
    # only the curators' rules, a short list, may be sent to every task
    assert got._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin") <= 1
    assert sorted((r.hash, r.district) for r in got.collect()) == [("h1", "D2"), ("h2", None)]
