import json

from streetwise import schemas
from streetwise.operators import renames
from streetwise.sources import rename_feed

TYPES = [("street", "вулиця"), ("lane", "провулок"), ("impasse", "тупік")]


def feed(spark, bodies):
    return spark.createDataFrame([(i, "C", None, b) for i, b in enumerate(bodies)], schemas.RENAME_FEED)


def rules(spark, rows):
    full = list(enumerate(rows))
    return spark.createDataFrame(
        [(rid, kind, tier, d, od, st, num, old, new, None) for rid, (kind, tier, d, od, st, num, old, new) in full],
        schemas.CURATION_RULES,
    )


def test_flatten_both_shapes_types_and_failures(spark):
    doc = {
        "1": {"newAreaName": "Аа", "objects": [
            {"type": "street", "oldName": "Дуб (Село)", "newName": "Клен", "newType": ""},
            {"type": "park", "oldName": "Парк", "newName": "Сад"},
            {"type": "street", "oldName": "Липа", "newName": "Верба", "newType": "park"},
        ]},
        "2": {"newAreaName": None, "objects": {"0": {"type": "lane", "oldName": "Тиха", "newName": "Нова", "newType": "impasse"}}},
        "lastUpdated": "2026-01-01",
    }
    escaped = json.dumps(doc, ensure_ascii=True)
    plain = json.dumps(doc, ensure_ascii=False)
    flat, failed = rename_feed.flatten_rename_feed(
        feed(spark, [escaped, plain, "[1, 2]", "not json"]), spark.createDataFrame(TYPES, schemas.STREET_TYPES)
    )
    key = lambda x: (x[0], x[1] or "", x[2])
    got = sorted(((r.doc_id, r.district, r.old_name, r.name) for r in flat.collect()), key=key)
    per_doc = [
        ("Аа", "Дуб (Село) вулиця", "Клен вулиця"),
        ("Аа", "Липа вулиця", "Верба"),
        (None, "Тиха провулок", "Нова тупік"),
    ]
    assert got == sorted([(d, *r) for d in (0, 1) for r in per_doc], key=key)
    assert sorted(r.doc_id for r in failed.collect()) == [2, 3]


def test_clean_renames_order_of_steps(spark):
    flat = spark.createDataFrame(
        [(0, "Аа", "Дуб (Село) вулиця", "Клен (Х) вулиця"), (0, None, "Тиха вулиця", "Погана вулиця"), (0, None, "Тиха вулиця", "Погана вулиця")],
        "doc_id long, district string, old_name string, name string",
    )
    r = rules(
        spark,
        [
            ("correct_name", None, None, None, None, None, "Погана вулиця", "Добра вулиця"),
            ("correct_name", None, None, None, None, None, "Погана вулиця", "Альфа вулиця"),
            ("add_rename", None, "Бб район", None, None, None, "Стара вулиця", "Нова вулиця"),
        ],
    )
    got = sorted(tuple(x) for x in renames.clean_renames(flat, r).collect())
    assert got == sorted(
        [
            ("Аа район", "Дуб вулиця", "Клен вулиця"),
            (" район", "Тиха вулиця", "Альфа вулиця"),
            (" район", "Тиха вулиця", "Альфа вулиця"),
            ("Бб район", "Стара вулиця", "Нова вулиця"),
        ]
    )


def test_rename_chains(spark):
    rn = spark.createDataFrame(
        [("D", "A", "B"), ("D", "B", "C"), ("D", "X", "X"), ("D", "P", "Q"), ("D", "Q", "P"), ("E", "B", "Z"), (None, "A", "B")],
        schemas.RENAMES,
    )
    got = {(r.district, r.old_name): (r.final_name, r.hops, r.cyclic) for r in renames.rename_chain_resolution(rn).collect()}
    assert got[("D", "A")] == ("C", 2, False)
    assert got[("D", "X")] == ("X", 0, True)
    assert got[("D", "P")] == ("Q", 1, True)
    assert got[("E", "B")] == ("Z", 1, False)
    assert got[(None, "A")] == ("B", 1, False)


def test_an_odd_entry_does_not_drop_its_area_and_stray_text_is_reported(spark):
    # Deliberately damaged register documents, made up for this test.
    good = {"type": "street", "oldName": "Дуб", "newName": "Клен"}
    bodies = [
        json.dumps({"1": {"newAreaName": "Аа", "objects": [good, "note", 5, None]}, "2": {"objects": {"0": good, "1": "x"}}}),
        json.dumps({"1": {"newAreaName": "Аа", "objects": [good]}}) + " stray",
        json.dumps({"1": {"objects": [good]}}) + "," + json.dumps({"2": {"objects": [good]}}),
    ]
    areas, failed = rename_feed.parse_documents(feed(spark, bodies))
    entries = rename_feed.area_entries(areas).collect()
    assert sorted((r.doc_id, r.district or "", r.oldName) for r in entries) == [(0, "", "Дуб"), (0, "Аа", "Дуб")]
    assert sorted(r.doc_id for r in failed.collect()) == [1, 2]
