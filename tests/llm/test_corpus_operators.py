"""Operators that compare or combine documents, against brute force over small rows with odd values."""

import random
from datetime import datetime, timedelta

import numpy as np

from streetwise.llm import neighbours, packing, revisits, shingle_join
from streetwise.llm.word_tokens import WordEncoder, default_tokenizer


def test_similar_groups_equal_comparing_all_pairs(spark):
    pick = random.Random(5)
    word = lambda: pick.choice("abcdefgh") + str(pick.randint(0, 400))
    passage = [word() for _ in range(40)]
    texts = [None, "", "  ", "one two", "one  TWO", "one two three"]
    for _ in range(12):
        base = [word() for _ in range(pick.choice([5, 8, 30, 120]))] + passage * pick.randint(0, 1)
        for _ in range(pick.randint(1, 7)):
            copy = list(base)
            for _ in range(pick.randint(0, 3)):
                copy[pick.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, node int, slices int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_groups(docs, 4, 85).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert len(set(group)) < len(texts) - 10
    assert shingle_join.similar_groups(docs.limit(0)).count() == 0


def test_sets_are_those_of_the_wanted_documents(spark):
    rows = [(i, f"text number {i}") for i in range(3000)] + [(7, "text number 7"), (7, "another text"), (None, "text"), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    known = shingle_join.document_nodes(docs, 2).where("doc_id % 10 = 7 and n_shingles > 0").select("doc_id", "node").distinct()
    wanted = known.where("doc_id > 7").unionByName(shingle_join.document_nodes(docs.where("text = 'text number 7'"), 2).select("doc_id", "node").distinct())
    for chunks in (1, 4096):
        got = shingle_join.sets_of(docs, wanted, 2, chunks).collect()
        assert sorted(r.node for r in got) == sorted(r.node for r in wanted.collect()) and len(got) == 300
        assert all(shingle_join._node(np.frombuffer(r.shingles, np.uint64)) == r.node % 2**64 for r in got)


def test_similar_sets_share_a_slice():
    draw = np.random.default_rng(2)
    for percent in (80, 85):
        for n in [*range(1, 90), *range(90, 900, 37)]:
            a = draw.integers(0, 2**63, n).astype(np.uint64)
            lost = draw.integers(0, n * (100 - percent) // 100 + 1)
            new = max(0, (100 * (n - lost)) // percent - n)  # as many more as the similarity allows
            b = np.concatenate([a[lost:], draw.integers(0, 2**63, new).astype(np.uint64)])
            keys = [set(shingle_join.slice_keys(np.unique(s), percent).tolist()) for s in (a, b)]
            assert keys[0] & keys[1] or len(a) == len(b) == n - lost, (percent, n, lost, new)


def test_neighbours_find_most_of_the_nearest(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(1500, 16)).astype("float32")
    vectors[100:400] = vectors[100]  # many equal ones
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    rows += [(2000, None, ""), (2001, [0.0] * 16, ""), (2002, [float("nan")] * 16, ""), (2003, [None] * 16, "")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, score string")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10, shard_size=500).toPandas()
    found = 0
    for query, near in got.groupby("query_id"):
        scores = vectors.astype(float) @ vectors[query].astype(float)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(scores)), -scores.round(9)))[:10]
        assert near["rank"].tolist() == list(range(1, 11)) and query not in set(near["vec_id"])
        assert np.allclose(scores[near["vec_id"]], near["score"])
        found += len(set(best) & set(near["vec_id"]))
    assert got["query_id"].nunique() == 75 and found >= 0.9 * 750
    again = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10, shard_size=500, query_block=20).toPandas()
    order = ["query_id", "rank"]
    assert again.sort_values(order).reset_index(drop=True).equals(got.sort_values(order).reset_index(drop=True))
    few = table.where("vec_id in (3, 5, 2000)")  # most shards stay empty
    assert neighbours.nearest_neighbours(few, table.where("vec_id < 3"), k=10, shard_size=1).count() == 6
    assert neighbours.nearest_neighbours(table.limit(0), table, k=10).count() == 0


def test_packing_places_every_id_once_with_little_padding(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").limit(400)
    odd = spark.createDataFrame([(10**6, None), (10**6 + 1, ""), (10**6 + 2, "a")], "doc_id bigint, text string")
    packed = packing.pack_documents(docs.select("doc_id", "text").unionByName(odd), default_tokenizer()).toPandas()
    for _, pieces in packed.sort_values("start").groupby("doc_id"):
        assert (pieces["start"] == pieces["length"].cumsum() - pieces["length"]).all()
        assert pieces["length"].sum() == pieces["doc_tokens"].iloc[0]
    for _, members in packed.sort_values("offset").groupby("sequence_id"):
        assert (members["offset"] == members["length"].cumsum() - members["length"]).all()
    used = packed.groupby("sequence_id")["length"].sum()
    assert used.max() <= 2048 and used.sum() >= 0.97 * 2048 * len(used)
    assert packing.pack_documents(odd.limit(0), default_tokenizer()).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    start = datetime(2026, 1, 1)
    schema = "record_id bigint, url string, captured_at timestamp, status int, headers map<string,string>, body string"
    rows, expected = [], {}
    for i in range(300):  # one address, mostly revisits
        full = i % 7 == 3
        tag = {"ETag": f'"{i // 70}"', "Content-Length": str(i)}
        url = ["http://Example.org:80/a/", "https://example.org/a?utm_source=x#top"][i % 2]
        rows.append((i, url, start + timedelta(minutes=i), 200 if full else 304, tag, "page" if full else None))
        if not full:
            last = next((j for j in range(i - 1, -1, -1) if j % 7 == 3), None)
            expected[i] = ("no_response", None) if last is None else ("resolved", last) if last // 70 == i // 70 else ("changed", None)
    rows += [(900, None, None, 304, None, None), (901, "http://b.org", start, 304, {}, None), (902, "http://b.org", start, 200, {}, "same moment")]
    expected |= {900: ("no_response", None), 901: ("no_response", None)}
    table = spark.createDataFrame(rows, schema)
    got = revisits.resolve_revisits(table, time_slices=9).collect()
    assert {r.record_id: (r.outcome, r.refers_to) for r in got} == expected and len(got) == len(expected)
    merged = {r.record_id: {h.key: h.value for h in r.headers} for r in got}
    assert merged[5] == {"etag": '"0"', "content-length": "3"}
    assert revisits.with_bodies(revisits.resolve_revisits(table), table).where("body = 'page'").count() == sum(o == "resolved" for o, _ in expected.values())
    assert revisits.resolve_revisits(table.limit(0)).count() == 0


def test_word_encoder_reuses_known_words_for_new_spellings():
    encoder = WordEncoder(default_tokenizer())
    pick = random.Random(1)
    # Words made up for this test, with letters whose case or accents could change how points are split off.
    words = ["".join(pick.choices("aZé.,'sSt1²ΣİĶ\u0301中_-٣ª", k=pick.randint(1, 7))) for _ in range(5000)]
    for word in [*words, "Cat", ".,", "don'T."]:
        assert list(np.frombuffer(encoder.encode(word), "<u4")) == encoder.tokenizer.encode(word, add_special_tokens=False).ids
    known = encoder.encode("cat .,")
    encoder.tokenizer = None
    assert encoder.encode("CAT.,") == encoder.encode("cAt.,") == known
