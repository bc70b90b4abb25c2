"""Matching renames to streets: exact, edit distance 1 and 2, manual, unmatched.

``renames`` rows are (district, old_name, name); ``streets`` rows are the
distinct (street, district) keys of qualified addresses, district null for
unambiguous names.  A rename and a street are *compatible* when their
districts are equal or the street has no district.  A later tier only takes a
rename when no earlier tier has a row with the same old name whose district is
null or equals the street's: the guard is on the rename's old name, so a
street matched exactly can still be claimed by a similar old name.

The edit-distance join never compares all pairs.  Both sides explode the
strings reached by at most ``k`` deletions, equi-join on their hashes, and verify
the surviving pairs with ``levenshtein``; names are deduplicated first, so a street
name repeated on millions of points is handled once.

Renames, streets and pairs all grow with the register and the address feed, so joins
between them are hinted to shuffle: written tables are so well compressed that Spark
would take them for small and gather them whole on the driver to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetwise.functions.text import deletion_keys

TIERS = (0, 1, 2, 3, 4)


def _rows(df: DataFrame, tier: int) -> DataFrame:
    return df.select(
        F.col("district").cast("string"),
        F.col("street").cast("string"),
        F.col("old_name").cast("string"),
        F.col("new_name").cast("string"),
        F.lit(tier).cast("int").alias("tier"),
    )


def _keyed_names(side: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """The distinct names of ``side`` with a hash as ``id``, and (id, key) rows with their hashed deletion keys.

    Names or keys that share a hash only add candidates, which the distance of the names rules out.
    """
    parts = int(side.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = side.select(F.col(side.columns[0]).alias("name")).where(F.col("name").isNotNull()).distinct()
    names = names.withColumn("id", F.xxhash64("name"))
    # Dealt out by number, as a list that is small in bytes would have all its keys made by one task.
    spread = names.repartition(parts, "id")
    return names, spread.select("id", F.explode(deletion_keys("name", k)).alias("key")).select("id", F.xxhash64("key").alias("key"))


def edit_distance_join(left: DataFrame, right: DataFrame, k: int = 2, self_join: bool = False) -> DataFrame:
    """Pairs (a, b) of distinct strings at Levenshtein distance 1..k.

    ``left`` and ``right`` are single-column frames of names (any column name);
    the result has columns a, b, distance.  With ``self_join`` only pairs with
    a < b are kept.
    """
    a, b = (_keyed_names(side, k) for side in (left, right))
    # Names carry hundreds of keys each, so these are always shuffled, however short the list of names is.
    ids = a[1].select(F.col("id").alias("id_a"), "key").hint("merge").join(b[1].select(F.col("id").alias("id_b"), "key"), "key")
    pairs = (
        ids.select("id_a", "id_b")
        .distinct()
        .join(a[0].select(F.col("name").alias("a"), F.col("id").alias("id_a")).hint("merge"), "id_a")
        .join(b[0].select(F.col("name").alias("b"), F.col("id").alias("id_b")).hint("merge"), "id_b")
        .where(F.col("a") < F.col("b") if self_join else F.col("a") != F.col("b"))
    )
    return pairs.select("a", "b", F.levenshtein("a", "b", k).alias("distance")).where(F.col("distance") >= 1)


def edit_distance_pairs(renames: DataFrame, streets: DataFrame, k: int = 2) -> DataFrame:
    """Old names and street names at distance 1..k: old_name, street, distance."""
    pairs = edit_distance_join(renames.select("old_name"), streets.select("street"), k)
    return pairs.select(F.col("a").alias("old_name"), F.col("b").alias("street"), "distance")


def _compatible(r_district, s_district):
    return (r_district == s_district) | s_district.isNull()


def _open(candidates: DataFrame, prior: DataFrame | None) -> DataFrame:
    """Drop candidates whose old name an earlier tier took in a null or equal district."""
    if prior is None:
        return candidates
    p = prior.select(F.col("old_name").alias("p_old"), F.col("district").alias("p_district")).distinct().hint("merge")
    cond = (candidates["old_name"] == p["p_old"]) & (
        p["p_district"].isNull() | (p["p_district"] == candidates["district"])
    )
    return candidates.join(p, cond, "left_anti")


def match_exact(renames: DataFrame, streets: DataFrame) -> DataFrame:
    """Tier 0: equal names in compatible districts."""
    r = renames.select(F.col("district").alias("r_district"), "old_name", "name")
    s = streets.select("street", "district").hint("merge")
    joined = r.join(s, (r["old_name"] == s["street"]) & _compatible(r["r_district"], s["district"]))
    return _rows(joined.withColumnRenamed("name", "new_name"), 0)


def _deny(rules: DataFrame, tier: int) -> DataFrame:
    return (
        rules.where((F.col("kind") == "deny_match") & (F.col("tier") == tier))
        .select("old_name")
        .where(F.col("old_name").isNotNull())
        .distinct()
    )


def match_distance(
    renames: DataFrame,
    streets: DataFrame,
    pairs: DataFrame,
    prior: DataFrame | None,
    rules: DataFrame,
    k: int,
) -> DataFrame:
    """Tier ``k`` (1 or 2): distance exactly ``k``, compatible, open and not denied at this tier."""
    close = pairs.where(F.col("distance") == k).select("old_name", F.col("street").alias("p_street"))
    r = renames.join(_deny(rules, k), "old_name", "left_anti").select(
        F.col("district").alias("r_district"), "old_name", "name"
    )
    s = streets.select("street", "district").hint("merge")
    cand = r.join(close.hint("merge"), "old_name").join(
        s, (F.col("p_street") == s["street"]) & _compatible(F.col("r_district"), s["district"])
    )
    cand = cand.select("district", "street", "old_name", F.col("name").alias("new_name"))
    return _rows(_open(cand, prior), k)


def manual_rules(rules: DataFrame) -> DataFrame:
    """Curator pairs old name -> street as spelled in the addresses; empty targets dropped."""
    return (
        rules.where((F.col("kind") == "manual_match") & (F.col("new_name") != ""))
        .select("old_name", F.col("new_name").alias("target"))
        .distinct()
    )


def match_manual(renames: DataFrame, streets: DataFrame, rules: DataFrame, prior: DataFrame | None) -> DataFrame:
    """Tier 3: the curator's table, open, distinct, with no district check."""
    cand = (
        renames.select("old_name", F.col("name").alias("new_name"))
        .join(manual_rules(rules), "old_name")
        .join(streets.select(F.col("street").alias("target"), "district").hint("merge"), "target")
        .withColumn("street", F.col("target"))
        .select("district", "street", "old_name", "new_name")
    )
    return _rows(_open(cand, prior), 3).distinct()


def unmatched_renames(renames: DataFrame, prior: DataFrame) -> DataFrame:
    """Tier 4: renames whose old name no earlier tier matched, in any district."""
    left = renames.join(prior.select("old_name").distinct().hint("merge"), "old_name", "left_anti")
    return _rows(
        left.select(
            F.lit(None).cast("string").alias("district"),
            F.lit(None).cast("string").alias("street"),
            "old_name",
            F.col("name").alias("new_name"),
        ),
        4,
    )


def build_crosswalk(renames: DataFrame, streets: DataFrame, rules: DataFrame, keep=None) -> DataFrame:
    """All five tiers in order, each seeing only the ones before it.

    ``keep(tier, frame)`` may materialise each finished tier (a written stage
    or a checkpoint) and return the frame to use from then on, so later tiers
    plan against stored rows instead of re-running earlier ones.
    """
    keep = keep or (lambda tier, frame: frame)
    pairs = keep("pairs", edit_distance_pairs(renames, streets, 2))
    t0 = keep(0, match_exact(renames, streets))
    t1 = keep(1, match_distance(renames, streets, pairs, t0, rules, 1))
    p01 = t0.unionByName(t1)
    t2 = keep(2, match_distance(renames, streets, pairs, p01, rules, 2))
    p012 = p01.unionByName(t2)
    t3 = keep(3, match_manual(renames, streets, rules, p012))
    p0123 = p012.unionByName(t3)
    t4 = keep(4, unmatched_renames(renames, p0123))
    return p0123.unionByName(t4)


def tier(renames: DataFrame, streets: DataFrame, rules: DataFrame, n: int) -> DataFrame:
    """Rows of one tier, computed with the tiers before it."""
    out = {}

    def grab(t, frame):
        out[t] = frame
        return frame

    build_crosswalk(renames, streets, rules, keep=grab)
    return out[n]


def apply_renames(qualified: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """One hop of renaming; several crosswalk rows multiply a point.

    A crosswalk row with a null district matches any point of its street; a
    point with a null district matches only such rows.
    """
    c = crosswalk.where(F.col("street").isNotNull()).select(
        F.col("street").alias("c_street"), F.col("district").alias("c_district"), "new_name"
    )
    cond = (qualified["street"] == c["c_street"]) & (
        c["c_district"].isNull() | (c["c_district"] == qualified["district"])
    )
    joined = qualified.join(c.hint("merge"), cond, "left")
    return joined.select(
        F.when(F.col("c_street").isNotNull(), F.col("new_name")).otherwise(F.col("street")).alias("street"),
        "number",
        "lat",
        "lon",
        "district",
        F.col("street").alias("source_street"),
        "hash",
    )


def crosswalk_tier_summary(crosswalk: DataFrame) -> DataFrame:
    """Rows, distinct old names and distinct claimed streets per tier."""
    return crosswalk.groupBy("tier").agg(
        F.count("*").alias("rows"),
        F.countDistinct("old_name").alias("old_names"),
        F.countDistinct("street").alias("streets"),
    )


def similar_street_names(clean: DataFrame) -> DataFrame:
    """Unordered pairs of clean street names one edit apart, with their point counts."""
    counts = clean.groupBy("street").agg(F.count("*").alias("points"))
    pairs = edit_distance_join(counts.select("street"), counts.select("street"), 1, self_join=True)
    pairs = pairs.where(F.col("distance") == 1)
    return (
        pairs.join(counts.select(F.col("street").alias("a"), F.col("points").alias("points_a")), "a")
        .join(counts.select(F.col("street").alias("b"), F.col("points").alias("points_b")), "b")
        .select(F.col("a").alias("street_a"), F.col("b").alias("street_b"), "points_a", "points_b")
    )
