"""Per-row watermarks for streams processed in arrival order.

The watermark at a row is the greatest event time among earlier-arrived rows
(strictly smaller arrival time) minus a delay.  Spark's own watermark advances
only between micro-batches, so these jobs compute the per-row value inside
each batch: the greatest event time of committed batches, combined with a
running maximum within the batch.  The running maximum is distributed: rows
are bucketed by arrival time, a small per-bucket maximum gives each bucket its
prefix, and a window inside each bucket does the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3600 * 1000 * 1000


def max_before(df: DataFrame, arrival: str, value: Column, bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Add ``_before``: the greatest ``value`` among rows with strictly smaller ``arrival``."""
    t = F.unix_micros(F.col(arrival))
    keyed = df.withColumn("_t", t).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_micros))).withColumn("_v", value)
    per_bucket = keyed.groupBy("_b").agg(F.max("_v").alias("_bm"))
    prefix = per_bucket.withColumn(
        "_prev", F.max("_bm").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_b", "_prev")
    inside = F.max("_v").over(Window.partitionBy("_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1))
    out = keyed.withColumn("_in", inside).join(prefix, "_b")
    return out.withColumn("_before", F.greatest("_in", "_prev")).drop("_t", "_b", "_v", "_in", "_prev")
