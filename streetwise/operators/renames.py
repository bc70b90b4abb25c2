"""Cleaning flattened renames and following rename chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetwise.session import cut_lineage

DISTRICT_WORD = " район"  # appended to register area names so they equal polygon names
_QUALIFIER = r" \([^)]*\)"  # a bracketed locality after a name, e.g. "Name (Village)"


def strip_qualifiers(col: str):
    return F.regexp_replace(F.col(col), _QUALIFIER, "")


def clean_renames(flat: DataFrame, rules: DataFrame) -> DataFrame:
    """Strip localities, add the district word, correct names, append curator renames.

    Corrections map a wrong new name to the correct one (the least, if several).
    Curator-added renames are appended as given.  The result is a bag.
    """
    corrections = (
        rules.where(F.col("kind") == "correct_name")
        .groupBy(F.col("old_name").alias("wrong"))
        .agg(F.min("new_name").alias("correct"))
    )
    stripped = flat.select(
        F.concat(F.coalesce(F.col("district"), F.lit("")), F.lit(DISTRICT_WORD)).alias("district"),
        strip_qualifiers("old_name").alias("old_name"),
        strip_qualifiers("name").alias("name"),
    )
    corrected = stripped.join(corrections, stripped["name"] == corrections["wrong"], "left").select(
        "district", "old_name", F.coalesce(F.col("correct"), F.col("name")).alias("name")
    )
    added = rules.where(F.col("kind") == "add_rename").select(
        "district", "old_name", F.col("new_name").alias("name")
    )
    return corrected.unionByName(added)


def rename_chain_resolution(renames: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Follow renames within a district to each old name's final name.

    From each distinct (district, old_name) the walk moves to the least new name
    among the current name's renames in that district, until a name has no
    rename or the next name was visited already.  Walks advance together by
    pointer jumping over the functional graph ``name -> least next name``: each
    round joins every walk with the graph, so the number of rounds is the
    longest chain, and every round is a distributed join.
    """
    dkey = F.coalesce(F.col("district"), F.lit("\u0000null"))
    edges = (
        renames.where(F.col("old_name").isNotNull() & F.col("name").isNotNull())
        .withColumn("dk", dkey)
        .groupBy("dk", "old_name")
        .agg(F.first("district").alias("district"), F.min("name").alias("next"))
    )
    starts = renames.withColumn("dk", dkey).select("dk", "district", "old_name").dropDuplicates(["dk", "old_name"])
    # state: current name, visited names so far (a chain is short: each step is one rename)
    walk = starts.select(
        "dk",
        "district",
        "old_name",
        F.col("old_name").alias("cur"),
        F.array(F.col("old_name")).alias("seen"),
        F.lit(0).alias("hops"),
        F.lit(False).alias("cyclic"),
        F.lit(False).alias("done"),
    )
    step = edges.select("dk", F.col("old_name").alias("cur"), "next")
    rounds = 0
    while True:
        nxt = walk.join(step, ["dk", "cur"], "left")
        active = ~F.col("done") & F.col("next").isNotNull()
        revisit = F.array_contains("seen", F.col("next"))
        walk = nxt.select(
            "dk",
            "district",
            "old_name",
            F.when(active & ~revisit, F.col("next")).otherwise(F.col("cur")).alias("cur"),
            F.when(active & ~revisit, F.concat("seen", F.array("next"))).otherwise(F.col("seen")).alias("seen"),
            F.when(active & ~revisit, F.col("hops") + 1).otherwise(F.col("hops")).alias("hops"),
            (F.col("cyclic") | (active & revisit)).alias("cyclic"),
            (F.col("done") | ~active | revisit).alias("done"),
        )
        walk = cut_lineage(walk)
        rounds += 1
        if walk.where(~F.col("done")).limit(1).count() == 0:
            break
        if max_hops is not None and rounds >= max_hops:
            break
    return walk.select(
        "district", "old_name", F.col("cur").alias("final_name"), "hops", "cyclic"
    )
