"""How relevant titles are to typed texts, learned from logged searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

SESSION_GAP_S = 1800


def last_choices(searches: DataFrame) -> DataFrame:
    """``search_id`` of the last search with a choice of each session.

    ``searches`` has search_id, user_id, searched_at and ``choice`` (null for none).  A session
    is one user's searches, each at most ``SESSION_GAP_S`` after the one before.  Searches
    are first put together to runs within each hour, then runs to sessions, so a shared
    account with very many searches is spread over its hours.
    """
    at = F.unix_micros("searched_at")
    gap = SESSION_GAP_S * 1_000_000
    timed = searches.select("user_id", "search_id", at.alias("at"), F.col("choice").isNotNull().alias("chose")).withColumn("hour", F.floor(F.col("at") / 3_600_000_000))
    within = W.partitionBy("user_id", "hour").orderBy("at", "search_id")
    breaks = timed.withColumn("gap", F.col("at") - F.lag("at").over(within)).withColumn("run", F.sum(F.when(F.col("gap") > gap, 1).otherwise(0)).over(within))
    runs = breaks.groupBy("user_id", "hour", "run").agg(F.min("at").alias("start"), F.max("at").alias("end"), F.max(F.when(F.col("chose"), F.struct("at", "search_id"))).alias("last"))
    in_order = W.partitionBy("user_id").orderBy("start")
    sessions = runs.withColumn("gap", F.col("start") - F.lag("end").over(in_order)).withColumn("session", F.sum(F.when(F.col("gap") > gap, 1).otherwise(0)).over(in_order))
    return sessions.groupBy("user_id", "session").agg(F.max("last").alias("last")).where("last is not null").select("last.search_id")


def search_click_model(log: DataFrame) -> DataFrame:
    """For each typed text and title that users examined: how often examined, chosen and kept, and the rates.

    Users examine the shown titles down to the one they choose, all of them without a choice.  A
    choice is kept unless a later search of the session has one too.  ``attraction`` is
    chosen / examined, ``satisfaction`` kept / chosen, ``relevance`` kept / examined.
    """
    shown = F.array_distinct(F.filter(F.coalesce("shown", F.array().cast("array<string>")), lambda title: title.isNotNull()))
    searches = log.dropDuplicates(["search_id"]).withColumn("shown", shown)
    searches = searches.withColumn("choice", F.when(F.array_contains("shown", F.col("chosen_title")), F.col("chosen_title")))
    text = F.regexp_replace(F.trim(F.lower("text")), " +", " ")
    kept = last_choices(searches).withColumn("kept", F.lit(1))
    examined = F.when(F.col("choice").isNull(), F.col("shown")).otherwise(F.slice("shown", 1, F.array_position("shown", F.col("choice")).cast("int")))
    looks = searches.join(kept, "search_id", "left").select(text.alias("text"), "choice", "kept", F.explode(examined).alias("title")).where("text != ''")
    chosen = F.col("title") == F.col("choice")
    counted = looks.groupBy("text", "title").agg(F.count("*").alias("examined"), F.count_if(chosen).alias("chosen"), F.count_if(chosen & F.col("kept").isNotNull()).alias("kept"))
    return counted.withColumns(
        {
            "attraction": F.col("chosen") / F.col("examined"),
            "satisfaction": F.try_divide("kept", "chosen"),
            "relevance": F.col("kept") / F.col("examined"),
        }
    )
