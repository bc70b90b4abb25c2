from streetwise import schemas
from streetwise.operators import gazetteer as gz
from streetwise.sources import export


def test_collapse_takes_greatest_triple_and_blanks_are_absent(spark):
    cat = spark.createDataFrame(
        [("S", "S", "", "En", None), ("S", "S", "Ru", None, None), ("T", "T", None, None, "Old"), ("T", "T", "Zz", None, "")],
        schemas.CATALOG,
    )
    got = {r.street: (r.name_ru, r.name_en, r.old_name) for r in gz.collapse_catalog(cat).collect()}
    assert got == {"S": ("Ru", None, None), "T": (None, None, "Old")}


def test_houses_last_wins_and_anchor_order(spark):
    keyed = spark.createDataFrame(
        [
            ("K", "S", "10", 1.0, 1.0, None, "S", "h1"),
            ("K", "S", "2", 2.0, 2.0, None, "S", "h1"),
            ("K", "S", "2", 3.0, 3.0, None, "S", "h2"),
            ("K", "S", "1a", 4.0, 4.0, None, "S", "h3"),
            ("L", "S", "007", 5.0, 5.0, None, "S", "h4"),
            ("L", "S", "b", 6.0, 6.0, None, "S", "h5"),
        ],
        "key string, street string, number string, lat double, lon double, district string, source_street string, hash string",
    )
    cat = spark.createDataFrame([("S", "S", None, None, None)], schemas.CATALOG)
    g = gz.build_gazetteer(keyed, cat)
    rows = {r.key: [(h.number, h.lat) for h in r.houses] for r in g.collect()}
    assert rows["K"] == [("10", 1.0), ("1a", 4.0), ("2", 3.0)]
    anchors = {r.key: r.number for r in gz.street_anchor(g).collect()}
    assert anchors == {"K": "2", "L": "007"}


def test_gazetteer_json_round_trip(spark, out_dir):
    g = spark.createDataFrame(
        [("Kiev, \"Q\" (D)", ("N,1", "", None, "Old", "D"), [("1", 1.5, 2.5), ("2/1", 3.0, 4.0)])],
        schemas.GAZETTEER,
    )
    export.write_gazetteer(g, out_dir)
    export.write_gazetteer(g, out_dir)  # a second run replaces the first
    back = export.read_gazetteer(spark, out_dir).collect()
    assert len(back) == 1
    assert back[0].alt == {"name": "N,1", "old_name": "Old", "district": "D"}
    assert back[0].h == {"1": [1.5, 2.5], "2/1": [3.0, 4.0]}


def test_csv_export_round_trip(spark, out_dir):
    renames = spark.createDataFrame([("Д, район", "Стара \"вул\"", "Нова\nвулиця"), (None, "", "x")], schemas.RENAMES)
    renamed = spark.createDataFrame([("S", "1", 1.0, 2.0, None, "S", "h")], schemas.RENAMED)
    cat = spark.createDataFrame([("S", "S", None, "En, x", None)], schemas.CATALOG)
    counts = {r.table: r.rows for r in export.export_csv_tables(renames, renamed, cat, out_dir).collect()}
    assert counts == {"renames": 2, "renamed": 1, "street_catalog": 1}
    back = sorted(export.read_csv(spark, f"{out_dir}/renames", schemas.RENAMES).collect(), key=lambda r: r.name)
    assert tuple(back[1]) == ("Д, район", "Стара \"вул\"", "Нова\nвулиця")
    assert tuple(back[0]) == (None, "", "x")
