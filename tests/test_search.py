import re

import pytest

from streetwise import schemas
from streetwise.operators import search
from streetwise.plans.conflation import Conflation
from streetwise.session import stage


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def toks(s):
    return [] if s is None else [t for t in re.split(r"[\s,\-]+", s.lower()) if t]


def pair(q, t):
    n = len(q)
    d = min(lev(q, t), lev(q, t[:n]))
    return (d, (1000 * (n - d)) // n) if d <= (0 if n <= 3 else 1 if n <= 6 else 2) else None


def score(qt, rows):
    tot = ex = 0
    for q in qt:
        best = e = 0
        for t, w in rows:
            p = pair(q, t)
            if p:
                best, e = max(best, w * p[1]), max(e, int(p[0] == 0))
        tot, ex = tot + best, ex + e
    return tot, ex


@pytest.fixture(scope="module")
def small(spark, data_dir):
    from streetwise.session import new_run_dir

    c = Conflation.over(spark, f"{data_dir}/sf0.001", new_run_dir(spark, "search-test"))
    gaz = {r.key: r for r in c.gazetteer.collect()}
    req = {r.query_id: r.text for r in c.src.geocode_requests.collect()}
    return c, gaz, req


def alias_rows(alt):
    return {(t, w) for f, w in search.FIELD_WEIGHTS.items() for t in toks(alt[f])}


def expected_hits(gaz, text):
    scored = []
    for key, row in gaz.items():
        s, e = score(toks(text), alias_rows(row.alt))
        if s > 0:
            scored.append((-s, -e, key))
    return [(k, -s, -e) for s, e, k in sorted(scored)[:10]]


def first_house(houses):
    plain = [h for h in houses if re.fullmatch(r"0|[1-9][0-9]*", h.number)]
    return min(plain, key=lambda h: int(h.number)) if plain else min(houses, key=lambda h: h.number)


def test_token_votes_example(spark):
    gaz = spark.createDataFrame(
        [("Alpha", ("alpha", None, None, None, None), [("1", 0.0, 0.0)]), ("Alphb", ("alphb beta", None, None, None, None), [("1", 0.0, 0.0)])],
        schemas.GAZETTEER,
    )
    idx = search.build_search_index(gaz)
    req = spark.createDataFrame([(1, "alphb beta", None, None, None)], schemas.GEOCODE_REQUESTS)
    got = {r.key: r.score for r in search.search_token_votes(req, idx).collect()}
    # "alphb": Alphb is hit 0 (exact), Alpha hit 1; "beta": Alphb is hit 0
    assert got == pytest.approx({"Alphb": 2.0, "Alpha": 0.9})


def test_substring_and_prefix(spark):
    gaz = spark.createDataFrame(
        [("Шкільна вулиця", ("Шкільна вулиця", None, None, None, None), [("1", 0.0, 0.0)]), ("Ab (C)", ("Ab", None, None, None, None), [("1", 0.0, 0.0)])],
        schemas.GAZETTEER,
    )
    req = spark.createDataFrame(
        [(1, "ЛЬНА", None, None, None), (2, "", None, None, None), (3, None, None, None, None), (4, "b (", None, None, None), (5, "шк", None, None, None), (6, "a*b", None, None, None), (7, "()", None, None, None)],
        schemas.GEOCODE_REQUESTS,
    )
    sub = sorted((r.query_id, r.key) for r in search.search_substring(req, gaz).collect())
    assert sub == [(1, "Шкільна вулиця"), (2, "Ab (C)"), (2, "Шкільна вулиця"), (4, "Ab (C)"), (5, "Шкільна вулиця")]
    pre = sorted((r.query_id, r.title) for r in search.search_prefix(req, gaz).collect())
    assert pre == [(5, "Шкільна вулиця"), (6, "Ab (C)")]


def written(spark, out_dir):
    """Requests and a gazetteer as written tables, which are small enough for a broadcast."""
    alt = lambda name: (name, None, None, None, None)
    gaz = [(name, alt(name), [("1", 0.0, 0.0)]) for name in ("Oak street", "Elm street", "Fir street", "Oak lane")]
    req = [(i, text, None, None, None) for i, text in enumerate(["oak street", "elm", "street", "fir lane"])]
    return (
        stage(spark, f"{out_dir}/requests", lambda: spark.createDataFrame(req, schemas.GEOCODE_REQUESTS)),
        stage(spark, f"{out_dir}/gazetteer", lambda: spark.createDataFrame(gaz, schemas.GAZETTEER)),
    )


def broadcasts(df):
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "BroadcastHashJoin" in line]


def test_prefix_search_broadcasts_neither_titles_nor_requests(spark, out_dir):
    found = search.search_prefix(*written(spark, out_dir))
    assert broadcasts(found) == []
    assert sorted(map(tuple, found.collect())) == [(0, "Oak street"), (1, "Elm street")]


def test_token_votes_broadcast_only_frequent_tokens(spark, out_dir):
    req, gaz = written(spark, out_dir)
    index = stage(spark, f"{out_dir}/index", lambda: search.build_search_index(gaz))
    pairs = search.token_pairs(req, index)
    assert broadcasts(pairs) == []
    found = search.search_token_votes(req, index, hot_keys=2, pairs=stage(spark, f"{out_dir}/pairs", lambda: pairs))
    # the list of frequent tokens filters others; the few sets of them that keys hold are joined once
    assert len([line for line in broadcasts(found) if "LeftSemi" not in line and "LeftAnti" not in line]) <= 1
    plain = search.search_token_votes(req, index, hot_keys=100)
    assert {(r.query_id, r.key): r.score for r in found.collect()} == pytest.approx({(r.query_id, r.key): r.score for r in plain.collect()})
