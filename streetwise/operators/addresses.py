"""Placing address points in districts, rejecting duplicates, qualifying homonyms.

The duplicate rule rejects *every* member of a (street, number, district)
group with more than one point, so no survivor is chosen.  Rejection is by
record hash: a rejected hash loses all of its located rows.  A homonym is a
street name under which one house number occurs in two or more districts; only
homonyms keep a district, every other name is unambiguous on its own.

Group keys are compared exactly as delivered.  Aggregations run with partial
(map-side) aggregation, and rejected groups are attached by joins against the
aggregated keys instead of windows, so a street holding a large share of all
points is never gathered into one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from streetwise.operators import spatial

GROUP = ["street", "number", "district"]
EARTH_RADIUS_M = 6371008.8


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return left.join(right, cond, how)


def locate_addresses(valid: DataFrame, districts: DataFrame, cell_deg: float = spatial.DEFAULT_CELL_DEG) -> DataFrame:
    """One row per (point, district name) whose polygon contains the point, border included."""
    pts = valid.select("hash", "street", "number", "lon", "lat")
    hits = spatial.point_in_polygon_join(pts, districts, ["relation_id"], cell_deg=cell_deg)
    # names ride along by polygon id; a polygon without a name tag still locates points
    names = districts.select("relation_id", F.col("name").alias("district"))
    located = hits.join(names, "relation_id").select("hash", "street", "number", "lon", "lat", "district")
    return located.dropDuplicates(["hash", "district"])


def unlocated_addresses(valid: DataFrame, located: DataFrame) -> DataFrame:
    """Valid records that fall in no district polygon."""
    return valid.join(located.select("hash"), "hash", "left_anti").select(
        "hash", "street", "number", "lon", "lat", "city"
    )


def duplicate_groups(located: DataFrame) -> DataFrame:
    """(street, number, district) groups with more than one located row."""
    return (
        located.groupBy(*GROUP)
        .agg(F.count("*").alias("points"), F.countDistinct("hash").alias("hashes"))
        .where(F.col("points") > 1)
    )


def exclusion_rules(rules: DataFrame) -> DataFrame:
    return (
        rules.where(F.col("kind") == "exclude_point")
        .select("street", "number", "district")
        .dropDuplicates()
    )


def duplicate_addresses(located: DataFrame, valid: DataFrame, rules: DataFrame) -> DataFrame:
    """Rejected points: every member of a duplicate group, plus curator exclusions."""
    groups = duplicate_groups(located).select(*GROUP)
    dup = _null_safe_join(located, groups, GROUP, "left_semi").select(
        "hash", "street", "number", "lon", "lat", "district", F.lit("duplicate").alias("reason")
    )
    excl = exclusion_rules(rules).withColumnRenamed("district", "rule_district")
    excluded = valid.join(excl, ["street", "number"]).select(
        "hash",
        "street",
        "number",
        "lon",
        "lat",
        F.col("rule_district").alias("district"),
        F.lit("excluded").alias("reason"),
    )
    return dup.unionByName(excluded)


def clean_addresses(located: DataFrame, rejected: DataFrame) -> DataFrame:
    """Located rows whose hash was rejected nowhere."""
    # Rejected points grow with the feed, so they are shuffled, never gathered on the driver for a broadcast.
    return located.join(rejected.select("hash").distinct().hint("merge"), "hash", "left_anti")


def homonym_streets(clean: DataFrame) -> DataFrame:
    """Names with some number occurring in two or more districts."""
    shared = (
        clean.groupBy("street", "number")
        .agg(F.countDistinct("district").alias("n"))
        .where(F.col("n") >= 2)
        .groupBy("street")
        .agg(F.count("*").alias("numbers"))
    )
    spread = clean.join(shared.select("street"), "street", "left_semi").groupBy("street").agg(
        F.countDistinct("district").alias("districts")
    )
    return spread.join(shared, "street").select("street", "districts", "numbers")


def _sorted_list(col: str):
    return F.array_join(F.array_sort(F.collect_set(col)), ",")


def cross_district_report(clean: DataFrame, homonyms: DataFrame) -> DataFrame:
    """Homonyms whose clean points lie in more than two districts, with their sorted districts."""
    return (
        clean.join(homonyms.select("street"), "street", "left_semi")
        .groupBy("street")
        .agg(F.countDistinct("district").alias("n"), _sorted_list("district").alias("districts"))
        .where(F.col("n") > 2)
        .select("street", "districts")
    )


def override_rules(rules: DataFrame) -> DataFrame:
    """Curator rules folding a street's secondary district into its main one; least wins."""
    return (
        rules.where(F.col("kind") == "override_district")
        .groupBy("street", F.col("district").alias("located_district"))
        .agg(F.min("other_district").alias("main_district"))
    )


def qualify_addresses(clean: DataFrame, homonyms: DataFrame, rules: DataFrame) -> DataFrame:
    """District for homonym points (one override hop), null for all other streets."""
    base = clean.withColumnRenamed("district", "located_district")
    # Homonyms grow with the feed and are written well compressed, so Spark would take them for small and broadcast them.
    flagged = base.join(
        homonyms.select("street", F.lit(True).alias("homonym")).hint("merge"), "street", "left"
    ).join(override_rules(rules), ["street", "located_district"], "left")
    district = F.when(F.col("homonym"), F.coalesce(F.col("main_district"), F.col("located_district")))
    return flagged.select("hash", "street", "number", "lat", "lon", "located_district", district.alias("district"))


def street_keys(qualified: DataFrame) -> DataFrame:
    """Distinct (street, district) pairs that renames are matched against."""
    return qualified.select("street", "district").distinct()


def border_points(located: DataFrame) -> DataFrame:
    """Records located in two or more districts, with their sorted district names."""
    return (
        located.groupBy("hash")
        .agg(
            F.first("street").alias("street"),
            F.first("number").alias("number"),
            F.first("lon").alias("lon"),
            F.first("lat").alias("lat"),
            F.countDistinct("district").alias("n"),
            _sorted_list("district").alias("districts"),
        )
        .where(F.col("n") >= 2)
        .select("hash", "street", "number", "lon", "lat", "districts")
    )


def district_address_summary(
    located: DataFrame, rejected: DataFrame, clean: DataFrame, homonyms: DataFrame
) -> DataFrame:
    """Located, rejected and clean points, streets and homonyms per district."""
    bad = rejected.select("hash").distinct().withColumn("bad", F.lit(1))
    loc = (
        located.join(bad, "hash", "left")
        .groupBy("district")
        .agg(F.count("*").alias("located"), F.count("bad").alias("rejected"))
    )
    cl = (
        clean.join(homonyms.select("street", F.lit(1).alias("h")), "street", "left")
        .groupBy("district")
        .agg(
            F.count("*").alias("clean"),
            F.countDistinct("street").alias("streets"),
            F.countDistinct(F.when(F.col("h") == 1, F.col("street"))).alias("homonyms"),
        )
    )
    out = _null_safe_join(loc, cl, ["district"], "left").select(
        loc["district"],
        "located",
        "rejected",
        F.coalesce("clean", F.lit(0)).alias("clean"),
        F.coalesce("streets", F.lit(0)).alias("streets"),
        F.coalesce("homonyms", F.lit(0)).alias("homonyms"),
    )
    return out


# ---------------------------------------------------------------------------
# Position spread of duplicate groups

_HULL_SCHEMA = StructType(
    [
        StructField("street", StringType()),
        StructField("number", StringType()),
        StructField("district", StringType()),
        StructField("points", LongType()),
        StructField("lon", DoubleType()),
        StructField("lat", DoubleType()),
    ]
)


def _hull(xy: np.ndarray) -> np.ndarray:
    """Vertices of the convex hull (monotone chain), collinear points kept out."""
    pts = np.unique(xy, axis=0)
    if len(pts) <= 2:
        return pts

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lower, upper = [], []
    for p in pts:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    for p in pts[::-1]:
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    return np.array(lower[:-1] + upper[:-1])


def _hull_points(pdf: pd.DataFrame) -> pd.DataFrame:
    hull = _hull(pdf[["lon", "lat"]].to_numpy(dtype=float))
    key = pdf.iloc[0]
    return pd.DataFrame(
        {
            "street": key["street"],
            "number": key["number"],
            "district": key["district"],
            "points": key["points"],
            "lon": hull[:, 0] if len(hull) else [],
            "lat": hull[:, 1] if len(hull) else [],
        }
    )


@F.pandas_udf(DoubleType())
def _widest_m(lons: pd.Series, lats: pd.Series) -> pd.Series:
    """Greatest great-circle distance in metres between any two positions of each row's lists."""
    widest = np.zeros(len(lons))
    for row, (x, y) in enumerate(zip(lons, lats)):
        if len(x) < 2:
            continue
        if len(x) > 50:
            x, y = _hull(np.column_stack([x, y])).T
        lon, lat = np.radians(x), np.radians(y)
        cos, most = np.cos(lat), 0.0
        for i in range(len(lon) - 1):
            a = np.sin((lat[i + 1 :] - lat[i]) / 2) ** 2 + cos[i] * cos[i + 1 :] * np.sin((lon[i + 1 :] - lon[i]) / 2) ** 2
            most = max(most, a.max())
        widest[row] = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(min(most, 1.0)))
    return pd.Series(widest)


def duplicate_position_spread(located: DataFrame, bucket_points: int = 5000) -> DataFrame:
    """Greatest great-circle distance between two points of each duplicate group.

    Groups of up to ``bucket_points`` points are compared as lists of positions, many
    in one call.  The farthest pair of a group lies on the convex hull of its positions
    (an affine map of lon/lat keeps hull vertices), so a larger group is first split
    into buckets of about that size, each reduced to its hull vertices by another task.
    """
    groups = duplicate_groups(located).select(*(F.col(c).alias(f"_{c}") for c in GROUP), "points")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP]

    def members(some: DataFrame) -> DataFrame:
        return located.select(*GROUP, "lon", "lat").join(some, same).select(*GROUP, "points", "lon", "lat")

    large = members(groups.where(F.col("points") > bucket_points))
    bucket = F.pmod(F.xxhash64("lon", "lat"), F.ceil(F.col("points") / bucket_points))
    hulls = large.dropDuplicates().groupBy(*GROUP, "points", bucket.alias("_b")).applyInPandas(_hull_points, _HULL_SCHEMA)
    positions = members(groups.where(F.col("points") <= bucket_points)).unionByName(hulls)
    lists = positions.groupBy(*GROUP, "points").agg(F.collect_set(F.struct("lon", "lat")).alias("at"))
    return lists.select(*GROUP, "points", _widest_m("at.lon", "at.lat").alias("max_distance_m"))
