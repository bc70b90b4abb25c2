"""Closest names, title filters, the click model and CSV feeds, against plain Python."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from streetwise import schemas
from streetwise.operators import click_model, search
from streetwise.sources import csv_feeds


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_title_filters_equal_plain_python(spark):
    titles = ["Садова вулиця", "Садова вулиця (A)", "садок", "Ліс", "İstanbul", "a.b", "  x"]
    texts = ["Сад", "сад", "вулиця", "ВУЛИЦЯ (", "а", "", None, "...", "a.b", "ab", " ", "i", "немає", "Садова вулиця", "  "]
    requests = [(i, t, None, None, None) for i, t in enumerate(texts)] * 2
    got = search.title_filter_options(
        spark.createDataFrame(requests, schemas.GEOCODE_REQUESTS), spark.createDataFrame([(t, None, []) for t in titles], schemas.GAZETTEER)
    )
    expected = set()
    for i, text in enumerate(texts):
        text = "".join(c for c in text or "" if c not in ".*+?^${}()|[]\\")
        for title in titles if text else []:
            if text.lower() in title.lower():
                expected.add((i, title, title.lower().startswith(text.lower()), text in title, title.startswith(text)))
    rows = list(map(tuple, got.collect()))
    assert len(rows) == len(set(rows)) and set(rows) == expected


def expected_clicks(log):
    """The click model by a loop over each user's searches."""
    users = defaultdict(list)
    for r in {r[0]: r for r in log}.values():
        shown = list(dict.fromkeys(t for t in r[5] or [] if t is not None))
        users[r[1]].append((r[3], r[0], r[2], shown, r[6] if r[6] in shown else None))
    counts = defaultdict(Counter)
    for searches in users.values():
        searches.sort(key=lambda s: s[:2])
        later = None
        for k in range(len(searches) - 1, -1, -1):
            at, _, text, shown, choice = searches[k]
            if k + 1 < len(searches) and searches[k + 1][0] - at > timedelta(minutes=30):
                later = None
            text = " ".join(x for x in (text or "").lower().split(" ") if x)
            for title in shown[: shown.index(choice) + 1] if choice else shown:
                if text:
                    counts[text, title].update({"examined": 1, "chosen": title == choice, "kept": title == choice and not later})
            later = later or choice
    return {(*k, c["examined"], c["chosen"], c["kept"]) for k, c in counts.items()}


def test_click_model_equals_a_loop_over_each_user(spark):
    # Searches made up for this test; user 0 is a busy shared account.
    pick, start = random.Random(6), datetime(2026, 5, 1, 23, 0)
    log = []
    for i in range(600):
        shown = pick.choice([None, [], ["a", "b", None, "a", "c"], ["b", "a"], ["c"]])
        at = start + timedelta(minutes=pick.choice([10, 30]) * pick.randint(0, 300))
        log.append((i, pick.choice([0, 0, 0, 1, 2]), pick.choice(["Сад", " сад  x", "сад x", "", None, "  "]), at, at, shown, pick.choice([None, "a", "b", "c", "z"])))
    got = click_model.search_click_model(spark.createDataFrame(log + log[:50], schemas.SEARCH_LOG)).collect()
    assert {tuple(r)[:5] for r in got} == expected_clicks(log) and len(got) == len({(r.text, r.title) for r in got})
    for r in got:
        assert (r.attraction, r.satisfaction, r.relevance) == (r.chosen / r.examined, r.kept / r.chosen if r.chosen else None, r.kept / r.examined)


def test_csv_feeds_come_back_as_they_were(spark, out_dir):
    # Odd values made up for this test.
    values = ["", None, " a ", "a,b", 'q"q', '"', "\\", 'a\\"b\\', "x\ny", "x\r\ny", "\r", "\n", "007", "  ", '""', "Київ", "null", "\\N", "﻿z", "#1"]
    rows = [(i / 3 if i % 5 else None, -i * 1e-7, *(values[(i + k) % len(values)] for k in range(9))) for i in range(len(values))]
    fields = schemas.struct(*((f.name, f.dataType) for f in schemas.ADDRESS_POINTS.fields[:11]))
    table = spark.createDataFrame(rows + rows[:3], fields)
    renamed = table.select("street", "number", "unit").toDF("gibberish", "old", "new")
    table.write.options(**csv_feeds.WRITE_OPTIONS).csv(f"{out_dir}/a")
    renamed.write.options(**csv_feeds.WRITE_OPTIONS).csv(f"{out_dir}/r")
    addresses, renames = csv_feeds.load_feeds(spark, f"{out_dir}/a", f"{out_dir}/r", f"{out_dir}/tables")
    assert Counter(map(tuple, addresses.collect())) == Counter(map(tuple, table.collect()))
    assert renames.columns == ["district", "old_name", "name"] and Counter(map(tuple, renames.collect())) == Counter(map(tuple, renamed.collect()))
