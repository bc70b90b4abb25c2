"""Bulk fuzzy search of free-text requests against the gazetteer.

Requests are a table; all of them are resolved in one set of joins.

Scoring.  Text is lower-cased and split into tokens on runs of white space,
commas and hyphens.  A request token ``q`` of length ``n`` matches an index
token ``t`` at distance ``d = min(lev(q, t), lev(q, first n characters of t))``
when ``d`` is 0 (``n <= 3``), at most 1 (``n <= 6``) or at most 2; the match
scores ``weight * floor(1000 * (n - d) / n)``.  A key sums, over the request's
token positions, its best match per position; ``exact_hits`` counts positions
matched at distance 0.

Candidates.  Fuzzy token pairs come from an equi-join on deletion keys, for
whole tokens and for token prefixes (tagged with their length), and are verified
with ``levenshtein``; only distinct tokens take part.  Tokens found in very many
keys (street-type words) would pair every request with most of the gazetteer,
so they create no candidates themselves: candidates are the keys reached
through ordinary tokens, plus, per distinct set of frequent request tokens, the
best ``k`` keys by frequent tokens alone.  A key reached only through frequent
tokens scores exactly its frequent-token score, and every key ranking above it
on that score also ranks above it overall, so the top ``k`` is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streetwise.functions.text import deletion_keys, digit_runs, tokens

FIELD_WEIGHTS = {"name": 4, "name_ru": 2, "name_en": 2, "old_name": 2}
NUMBER_WEIGHT = 9
STREET_RESULTS = 10
HOUSE_RESULTS = 3
DEFAULT_HOT_KEYS = 200
_SEP = "\u0001"


def allowed_distance(n: Column) -> Column:
    return F.when(n <= 3, 0).when(n <= 6, 1).otherwise(2)


def one_per_request(requests: DataFrame) -> DataFrame:
    """Retries repeat whole rows, so one row per query_id is kept."""
    return requests.dropDuplicates(["query_id"])


def request_tokens(requests: DataFrame) -> DataFrame:
    """(query_id, pos, q): the tokens of each request with their positions."""
    return requests.select("query_id", F.posexplode(tokens(F.col("text"))).alias("pos", "q"))


# ---------------------------------------------------------------------------
# Fuzzy token pairs


def _keys_by_budget(df: DataFrame, col: str, length: Column, tag: Column) -> DataFrame:
    """Explode tagged deletion keys of ``col`` with a budget set by ``length``."""
    parts = []
    for budget, cond in ((0, length <= 3), (1, (length > 3) & (length <= 6)), (2, length > 6)):
        parts.append(
            df.where(cond).select(
                "*", F.explode(deletion_keys(col, budget)).alias("_d")
            ).select(*df.columns, F.concat(tag, F.lit(_SEP), F.col("_d")).alias("key"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fuzzy_pairs(query_tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Accepted (q, t) pairs with distance ``d`` and ``unit = floor(1000 (n - d) / n)``.

    ``query_tokens`` has a column ``q``, ``vocabulary`` a column ``t``.
    """
    q = query_tokens.select("q").distinct().withColumn("n", F.length("q"))
    t = vocabulary.select("t").distinct()
    # request side: one key per deletion, once as a whole-token key and once as a
    # key for prefixes of the request's own length
    q_keys = _keys_by_budget(q, "q", F.col("n"), F.lit("W"))
    q_keys = q_keys.unionByName(_keys_by_budget(q, "q", F.col("n"), F.col("n").cast("string")))
    t_whole = t.select("t", F.explode(deletion_keys("t", 2)).alias("_d")).select(
        "t", F.concat(F.lit("W" + _SEP), F.col("_d")).alias("key")
    )
    prefixes = t.select("t", F.explode(F.sequence(F.lit(1), F.length("t") - 1)).alias("m")).where(
        (F.col("m") >= 1) & (F.col("m") < F.length("t"))
    ).withColumn("p", F.expr("substr(t, 1, m)"))
    t_prefix = _keys_by_budget(prefixes, "p", F.col("m"), F.col("m").cast("string")).select("t", "key")
    t_keys = t_whole.unionByName(t_prefix)
    cand = q_keys.join(t_keys.hint("merge"), "key").select("q", "n", "t").distinct()
    d = F.least(F.levenshtein("q", "t"), F.levenshtein(F.col("q"), F.expr("substr(t, 1, n)")))
    return (
        cand.withColumn("d", d)
        .where(F.col("d") <= allowed_distance(F.col("n")))
        .select("q", "t", "d", ((F.lit(1000) * (F.col("n") - F.col("d"))) / F.col("n")).cast("long").alias("unit"))
    )


# ---------------------------------------------------------------------------
# Index and street search


def build_search_index(gazetteer: DataFrame) -> DataFrame:
    """(token, key, field, weight) for the name and alias fields of each key."""
    parts = []
    for field, weight in FIELD_WEIGHTS.items():
        parts.append(
            gazetteer.select(
                "key",
                F.explode(tokens(F.col(f"alt.{field}"))).alias("token"),
                F.lit(field).alias("field"),
                F.lit(weight).alias("weight"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("key").isNotNull()).select("token", "key", "field", "weight").distinct()


def _rank(df: DataFrame, part: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    w = Window.partitionBy(*part).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def token_pairs(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Accepted fuzzy pairs between the requests' tokens and the index vocabulary."""
    return fuzzy_pairs(request_tokens(one_per_request(requests)), index.select(F.col("token").alias("t")))


def frequent_profiles(idx_hot: DataFrame, k: int) -> DataFrame:
    """``profile``, ``t``, ``weight`` of each distinct set of frequent tokens that keys hold, with its first ``k`` keys.

    Keys of one profile score alike by frequent tokens, and ties go by key, so no other key
    of it can be among the ``k`` best.  There are few profiles, however many keys.
    """
    held = idx_hot.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("t", "weight"))).alias("held"))
    first = _rank(held, ["held"], [F.asc("key")], k, "r").groupBy("held").agg(F.sort_array(F.collect_list("key")).alias("keys"))
    return first.select(F.col("keys")[0].alias("profile"), "keys", F.explode("held").alias("h")).select("profile", "keys", "h.t", "h.weight")


def candidate_positions(
    requests: DataFrame,
    index: DataFrame,
    k: int = STREET_RESULTS,
    hot_keys: int = DEFAULT_HOT_KEYS,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Best match per (query_id, key, pos) for every candidate key of every request."""
    if pairs is None:
        pairs = token_pairs(requests, index)
    return token_candidates(request_tokens(one_per_request(requests)), index, pairs, k, hot_keys)


def token_candidates(qt: DataFrame, index: DataFrame, pairs: DataFrame, k: int, hot_keys: int) -> DataFrame:
    """Best match per (query_id, key, pos) for the candidate keys of tokens ``qt`` (query_id, pos, q).

    Ordinary tokens contribute through a plain join from request tokens to
    their postings.  Frequent tokens are joined the other way round: from the
    candidate keys to their frequent postings and then to the request's
    frequent token matches, so they never fan a request out to the whole
    gazetteer.  The ``k`` best keys are always among the candidates.

    Requests, pairs and postings all grow with the data, so they are shuffled, never broadcast.
    """
    hot = (
        index.groupBy("token")
        .agg(F.countDistinct("key").alias("keys"))
        .where(F.col("keys") > hot_keys)
        .select(F.col("token").alias("t"))
    )
    idx = index.withColumnRenamed("token", "t")
    idx_hot = idx.join(hot, "t", "left_semi")
    idx_cold = idx.join(hot, "t", "left_anti")
    matches = qt.join(pairs.hint("merge"), "q").select(
        "query_id", "pos", "q", "t", (F.col("d") == 0).cast("int").alias("e"), "unit"
    )
    matches_hot = matches.join(hot, "t", "left_semi")
    # the best k keys by frequent tokens alone, once per distinct multiset of such tokens
    sig = (
        matches_hot.select("query_id", "pos", "q").distinct()
        .groupBy("query_id")
        .agg(F.array_sort(F.collect_list("q")).alias("sig"))
    )
    # only requests with a frequent token have frequent postings to look up
    asks_hot = sig.select("query_id", F.lit(True).alias("asks_hot"))
    matches_cold = matches.join(hot, "t", "left_anti").join(asks_hot.hint("merge"), "query_id", "left")
    cold = matches_cold.join(idx_cold.hint("merge"), "t").select(
        "query_id", "key", "pos", (F.col("weight") * F.col("unit")).alias("s"), "e", "asks_hot"
    )
    elems = sig.select("sig").distinct().select("sig", F.posexplode("sig").alias("i", "q"))
    contrib = (
        elems.join(pairs.join(hot, "t", "left_semi").hint("merge"), "q")
        .join(frequent_profiles(idx_hot, k), "t")
        .groupBy("sig", "i", "profile")
        .agg(F.max(F.col("weight") * F.col("unit")).alias("s"), F.max((F.col("d") == 0).cast("int")).alias("e"), F.first("keys").alias("keys"))
        .groupBy("sig", "profile")
        .agg(F.sum("s").alias("score"), F.sum("e").alias("exact_hits"), F.first("keys").alias("keys"))
        .withColumn("key", F.explode("keys"))
    )
    top_hot = _rank(contrib, ["sig"], [F.desc("score"), F.desc("exact_hits"), F.asc("key")], k, "r")
    cand_hot = sig.join(top_hot.select("sig", "key").hint("merge"), "sig").select("query_id", "key")
    cands = cold.where("asks_hot").select("query_id", "key").unionByName(cand_hot).distinct()
    warm = (
        cands.join(idx_hot.select("key", "t", "weight").hint("merge"), "key")
        .join(matches_hot.hint("merge"), ["query_id", "t"])
        .select("query_id", "key", "pos", (F.col("weight") * F.col("unit")).alias("s"), "e")
    )
    return cold.drop("asks_hot").unionByName(warm).groupBy("query_id", "key", "pos").agg(F.max("s").alias("best"), F.max("e").alias("ex"))


def rank_streets(per_pos: DataFrame, k: int = STREET_RESULTS):
    """(hits, position scores of the hit keys) from candidate position scores."""
    scored = (
        per_pos.groupBy("query_id", "key")
        .agg(F.sum("best").alias("score"), F.sum("ex").cast("int").alias("exact_hits"))
        .where(F.col("score") > 0)
    )
    hits = _rank(scored, ["query_id"], [F.desc("score"), F.desc("exact_hits"), F.asc("key")], k)
    hits = hits.select("query_id", F.col("rank").cast("int"), "key", F.col("score").cast("long"), "exact_hits")
    hit_pos = per_pos.join(hits.select("query_id", "key"), ["query_id", "key"], "left_semi")
    return hits, hit_pos


def street_search(requests: DataFrame, index: DataFrame, k: int = STREET_RESULTS, hot_keys: int = DEFAULT_HOT_KEYS):
    """(hits, position scores) of the ``k`` best keys per request.

    hits: query_id, rank, key, score, exact_hits.  Position scores: query_id,
    key, pos, best, ex for the hit keys, reused by house search.
    """
    return rank_streets(candidate_positions(requests, index, k, hot_keys), k)


def search_streets(requests: DataFrame, index: DataFrame, k: int = STREET_RESULTS, hot_keys: int = DEFAULT_HOT_KEYS) -> DataFrame:
    """The ``k`` best-matching keys per request."""
    return street_search(requests, index, k, hot_keys)[0]


def classify_query(hits: DataFrame, requests: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """'street' when the text has no digit runs or as many as the key's name, else 'house'."""
    texts = one_per_request(requests).select("query_id", "text")
    names = gazetteer.select("key", F.col("alt.name").alias("alt_name"))
    j = hits.join(texts, "query_id").join(names, "key", "left")
    n_text = digit_runs(F.col("text"))
    level = F.when((n_text == 0) | (n_text == digit_runs(F.col("alt_name"))), "street").otherwise("house")
    return j.select("query_id", "rank", "key", level.alias("level"))


# ---------------------------------------------------------------------------
# Houses


def gazetteer_houses(gazetteer: DataFrame) -> DataFrame:
    return gazetteer.select("key", F.explode("houses").alias("h")).select("key", "h.number", "h.lat", "h.lon")


def search_houses(
    classified: DataFrame, hit_pos: DataFrame, requests: DataFrame, gazetteer: DataFrame, k: int = HOUSE_RESULTS
) -> DataFrame:
    """The ``k`` best houses of each house-level hit.

    A house scores, per request position, the better of its number's match
    (weight 9) and the key's alias match, which is the same for every house of
    the key.  Any number match outscores any alias match, so the winners are the
    number-matched houses, then the lowest numbers; candidates are therefore the
    number-matched houses plus the key's first ``k`` numbers, never all houses.
    """
    hits = classified.where(F.col("level") == "house").select("query_id", F.col("rank").alias("street_rank"), "key")
    qt = request_tokens(one_per_request(requests).join(hits.select("query_id").distinct(), "query_id", "left_semi"))
    houses = gazetteer_houses(gazetteer)
    hit_houses_keys = hits.select("key").distinct()
    ntok = (
        houses.join(hit_houses_keys, "key", "left_semi")
        .select("key", "number", F.explode(F.array_distinct(tokens(F.col("number")))).alias("t"))
    )
    hq = qt.join(hits.select("query_id", "key"), "query_id")
    npairs = fuzzy_pairs(hq.select("q"), ntok.select("t"))
    nbest = (
        hq.join(npairs, "q")
        .join(ntok, ["t", "key"])
        .groupBy("query_id", "key", "number", "pos")
        .agg(
            F.max(F.lit(NUMBER_WEIGHT) * F.col("unit")).alias("nscore"),
            F.max((F.col("d") == 0).cast("int")).alias("nex"),
        )
    )
    first = gazetteer.select("key", F.explode(F.slice("houses", 1, k)).alias("h")).select("key", "h.number")
    cands = (
        nbest.select("query_id", "key", "number")
        .unionByName(hits.join(first, "key").select("query_id", "key", "number"))
        .distinct()
    )
    per_pos = (
        cands.join(qt, "query_id")
        .join(hit_pos, ["query_id", "key", "pos"], "left")
        .join(nbest, ["query_id", "key", "number", "pos"], "left")
        .select(
            "query_id",
            "key",
            "number",
            F.greatest(F.coalesce("best", F.lit(0)), F.coalesce("nscore", F.lit(0))).alias("s"),
            F.greatest(F.coalesce("ex", F.lit(0)), F.coalesce("nex", F.lit(0))).alias("e"),
        )
    )
    scored = (
        per_pos.groupBy("query_id", "key", "number")
        .agg(F.sum("s").alias("score"), F.sum("e").alias("exact_hits"))
        .where(F.col("score") > 0)
        .join(hits, ["query_id", "key"])
    )
    ranked = _rank(
        scored, ["query_id", "street_rank"], [F.desc("score"), F.desc("exact_hits"), F.asc("number")], k, "house_rank"
    )
    return ranked.join(houses, ["key", "number"]).select(
        "query_id",
        F.col("street_rank").cast("int"),
        F.col("house_rank").cast("int"),
        "key",
        "number",
        "lat",
        "lon",
        F.col("score").cast("long"),
    )


def batch_geocode(classified: DataFrame, house_hits: DataFrame, anchors: DataFrame) -> DataFrame:
    """Up to 30 ranked (title, lat, lon) per request: streets first, houses under them."""
    streets = (
        classified.where(F.col("level") == "street")
        .join(anchors.select("key", "lat", "lon"), "key")
        .select("query_id", F.col("rank").alias("street_rank"), F.lit(0).alias("house_rank"), F.col("key").alias("title"), "lat", "lon")
    )
    houses = house_hits.select(
        "query_id", "street_rank", "house_rank", F.concat(F.col("key"), F.lit(", "), F.col("number")).alias("title"), "lat", "lon"
    )
    both = streets.unionByName(houses)
    w = Window.partitionBy("query_id").orderBy("street_rank", "house_rank")
    return both.withColumn("rank", F.row_number().over(w).cast("int")).select("query_id", "rank", "title", "lat", "lon")


# ---------------------------------------------------------------------------
# Other search modes


def search_token_votes(requests: DataFrame, index: DataFrame, size: int = 10, step: float = 0.1, hot_keys: int = DEFAULT_HOT_KEYS, pairs: DataFrame | None = None) -> DataFrame:
    """Each token searched alone; hit ``j < size`` earns ``1 - j * step``; summed per key."""
    pairs = token_pairs(requests, index) if pairs is None else pairs
    qt = request_tokens(one_per_request(requests))
    alone = qt.select(F.col("q").alias("query_id"), F.lit(0).alias("pos"), "q").distinct()
    found = token_candidates(alone, index, pairs, size, hot_keys)
    per = found.where(F.col("best") > 0).select(F.col("query_id").alias("q"), "key", "best", "ex")
    top = _rank(per, ["q"], [F.desc("best"), F.desc("ex"), F.asc("key")], size, "j")
    votes = qt.join(top.select("q", "key", (F.lit(1.0) - (F.col("j") - 1) * F.lit(step)).alias("v")).hint("merge"), "q")
    return votes.groupBy("query_id", "key").agg(F.sum("v").alias("score"))


GRAM = 3
_META = r"[.*+?^${}()|\[\]\\]"


def cleaned_text() -> Column:
    """The request's text without the characters that have a meaning in regular expressions."""
    return F.regexp_replace("text", _META, "")


def _grams(text: Column, size: Column) -> Column:
    """Distinct substrings of ``text`` with ``size`` characters."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda at: F.substr(text, at, size)))


def containing(texts: DataFrame, titles: DataFrame) -> DataFrame:
    """(text, title) where ``folded``, the title's form for comparison, contains the text.

    ``texts`` has the column ``text``, ``titles`` has ``title`` and ``folded``.  Titles are
    looked up by the rarest of the text's three-letter substrings, so a common street-type
    word in a longer text does not bring up all titles.  The empty text is in every title.
    """
    size = F.explode(F.array(*map(F.lit, range(GRAM + 1)))).alias("size")
    index = titles.distinct().select("title", "folded", size).where(F.length("folded") >= F.col("size"))
    index = index.withColumn("gram", F.explode(_grams(F.col("folded"), F.col("size"))))
    asked = texts.select("text").distinct().withColumn("size", F.least(F.length("text"), F.lit(GRAM)))
    asked = asked.withColumn("gram", F.explode(_grams(F.col("text"), F.col("size"))))
    known = asked.join(index.groupBy("size", "gram").count(), ["size", "gram"], "left")
    rarest = known.groupBy("text").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "size", "gram")).alias("r")).select("text", "r.size", "r.gram")
    return rarest.join(index, ["size", "gram"]).where(F.contains("folded", "text")).select("text", "title")


def title_filter_options(requests: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Titles that contain each request's text without regard to case, and which stricter settings match too.

    ``at_start``: the title starts with the text; ``same_case``: it contains the text as
    written; ``same_case_at_start``: both.  Texts are cleaned as for prefix search.
    """
    texts = one_per_request(requests).select("query_id", cleaned_text().alias("written")).where("written != ''").withColumn("text", F.lower("written"))
    titles = gazetteer.select(F.col("key").alias("title"), F.lower("key").alias("folded"))
    return texts.join(containing(texts, titles), "text").select(
        "query_id",
        "title",
        F.startswith(F.lower("title"), "text").alias("at_start"),
        F.contains("title", "written").alias("same_case"),
        F.startswith("title", "written").alias("same_case_at_start"),
    )


def search_substring(requests: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """(query_id, key) where the upper-cased key contains the upper-cased text."""
    texts = one_per_request(requests).where("text is not null").select("query_id", F.upper("text").alias("text"))
    keys = gazetteer.select(F.col("key").alias("title"), F.upper("key").alias("folded"))
    return texts.join(containing(texts, keys), "text").select("query_id", F.col("title").alias("key"))


def search_prefix(requests: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """(query_id, title) where the lower-cased title starts with the cleaned, lower-cased text."""
    texts = one_per_request(requests).select(
        "query_id", F.lower(cleaned_text()).alias("p")
    ).where(F.col("p").isNotNull() & (F.length("p") > 0))
    distinct = texts.select("p").distinct().withColumn("L", F.least(F.length("p"), F.lit(3)))
    probe = distinct.withColumn("pre", F.expr("substr(p, 1, L)"))
    titles = gazetteer.select(F.col("key").alias("title")).distinct().withColumn("_l", F.lower("title"))
    pre = titles.select(
        "title", "_l", F.explode(F.sequence(F.lit(1), F.least(F.length("_l"), F.lit(3)))).alias("L")
    ).where(F.col("L") <= F.length("_l")).withColumn("pre", F.expr("substr(_l, 1, L)"))
    hits = probe.join(pre.hint("merge"), ["L", "pre"]).where(F.col("_l").startswith(F.col("p"))).select("p", "title").distinct()
    return texts.join(hits.hint("merge"), "p").select("query_id", "title")


def format_results(results: DataFrame) -> DataFrame:
    """Per (query_id, title): the first position and the location of the last one."""
    return results.groupBy("query_id", "title").agg(
        F.min("rank").alias("position"),
        F.max_by(F.struct("lat", "lon"), F.col("rank")).alias("loc"),
    ).select("query_id", "title", "position", "loc.lat", "loc.lon")


def complete_query(requests: DataFrame, results: DataFrame) -> DataFrame:
    """The top title when the text is an exact prefix of it, else the text."""
    top = results.where(F.col("rank") == 1).select("query_id", F.col("title").alias("top"))
    j = one_per_request(requests).select("query_id", "text").join(top, "query_id")
    return j.select(
        "query_id",
        "text",
        "top",
        F.when(F.col("top").startswith(F.col("text")), F.col("top")).otherwise(F.col("text")).alias("completion"),
    )


def titles(gazetteer: DataFrame, anchors: DataFrame) -> DataFrame:
    """Every selectable title with its location: keys at their anchor, then houses."""
    streets = anchors.select(F.col("key").alias("title"), "lat", "lon", F.lit(0).alias("kind"))
    houses = gazetteer_houses(gazetteer).select(
        F.concat(F.col("key"), F.lit(", "), F.col("number")).alias("title"), "lat", "lon", F.lit(1).alias("kind")
    )
    both = streets.unionByName(houses)
    return both.groupBy("title").agg(F.min_by(F.struct("lat", "lon"), F.col("kind")).alias("loc")).select(
        "title", "loc.lat", "loc.lon"
    )


def lookup_title(requests: DataFrame, gazetteer: DataFrame, anchors: DataFrame) -> DataFrame:
    """Resolve each chosen title to coordinates, or report it as not found."""
    chosen = one_per_request(requests).where(F.col("chosen_title").isNotNull()).select("query_id", "chosen_title")
    t = titles(gazetteer, anchors).withColumnRenamed("title", "chosen_title")
    j = chosen.join(t, "chosen_title", "left")
    return j.select("query_id", "chosen_title", F.col("lat").isNotNull().alias("found"), "lat", "lon")


def geocode_label_rank(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Where each chosen title appears among the results, and how many results there were."""
    chosen = one_per_request(requests).where(F.col("chosen_title").isNotNull()).select("query_id", "chosen_title")
    per = results.groupBy("query_id").agg(F.count("*").alias("results"))
    hit = results.select("query_id", F.col("title").alias("chosen_title"), "rank").groupBy("query_id", "chosen_title").agg(
        F.min("rank").alias("rank")
    )
    return (
        chosen.join(hit, ["query_id", "chosen_title"], "left")
        .join(per, "query_id", "left")
        .select("query_id", "chosen_title", F.col("rank").cast("int"), F.coalesce("results", F.lit(0)).alias("results"))
    )
