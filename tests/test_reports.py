"""Small reports and lookups on rows whose results are plain to see."""

from streetwise import schemas
from streetwise.operators import addresses, gazetteer, search

POINT = "hash string, street string, number string, lon double, lat double, district string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_street_keys_catalog_and_address_keys(spark):
    qualified = spark.createDataFrame([("S", "A"), ("S", "A"), ("S", None), ("T", None)], "street string, district string")
    assert rows(addresses.street_keys(qualified)) == [("S", "A"), ("S", None), ("T", None)]

    renamed = spark.createDataFrame(
        [("S", "1", 1.0, 2.0, "A", "old S", "h1"), ("S", "2", 1.0, 2.0, None, "S", "h2"), ("T", "1", 1.0, 2.0, None, "T", "h3"), ("", "1", 1.0, 2.0, None, "", "h4"), (None, "1", 1.0, 2.0, None, "U", "h5")],
        schemas.RENAMED,
    )
    aliases = spark.createDataFrame([("S", "ru", "en", "osm old"), ("T", None, None, "T old"), ("V", "x", "x", "x")], "name string, name_ru string, name_en string, old_name string")
    renames = spark.createDataFrame([("A", "old S", "S")], schemas.RENAMES)
    catalog = gazetteer.street_catalog(renamed, aliases, renames)
    assert rows(catalog.where("street != ''")) == [("S", "S", "ru", "en", "old S"), ("T", "T", None, None, "T old")]

    known = spark.createDataFrame([("S", "S", None, None, None)], schemas.CATALOG)
    assert rows(gazetteer.key_addresses(renamed, known).select("key", "number", "hash")) == [("S (A)", "1", "h1"), ("S", "2", "h2")]


def test_results_by_title_completion_and_lookup(spark):
    results = spark.createDataFrame([(1, 1, "Main", 1.0, 1.0), (1, 2, "Main, 5", 2.0, 2.0), (1, 3, "Main", 3.0, 3.0), (2, 1, "Side", 4.0, 4.0)], schemas.GEOCODE_RESULTS)
    assert rows(search.format_results(results)) == [(1, "Main", 1, 3.0, 3.0), (1, "Main, 5", 2, 2.0, 2.0), (2, "Side", 1, 4.0, 4.0)]
    requests = spark.createDataFrame([(1, "Ma", None, None, "Main, 5"), (1, "Ma", None, None, "Main, 5"), (2, "si", None, None, "Nowhere"), (3, "x", None, None, None)], schemas.GEOCODE_REQUESTS)
    assert rows(search.complete_query(requests, results)) == [(1, "Ma", "Main", "Main"), (2, "si", "Side", "si")]
    known = spark.createDataFrame([("Main", None, [("5", 2.0, 2.5), ("7", 9.0, 9.0)])], schemas.GAZETTEER)
    anchors = gazetteer.street_anchor(known)
    assert rows(search.lookup_title(requests, known, anchors)) == [(1, "Main, 5", True, 2.0, 2.5), (2, "Nowhere", False, None, None)]
    assert rows(search.geocode_label_rank(requests, results)) == [(1, "Main, 5", 2, 3), (2, "Nowhere", None, 1)]
