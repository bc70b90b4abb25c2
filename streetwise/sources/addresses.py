"""Ingesting the address feed: validate, quarantine and keep one row per record.

A record is identified by its ``hash``; every delivery of a hash is an identical
copy, so one row per hash is kept.  ``dropDuplicates`` runs as a partial
aggregate, which collapses a heavily repeated hash on the map side before the
shuffle.  Values are kept exactly as delivered: no trimming, case folding or
normalisation, because two spellings are two different source strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetwise import schemas
from streetwise.session import stage

ADDRESS_COLUMNS = [f.name for f in schemas.ADDRESS_POINTS.fields]


def is_blank(column: str) -> Column:
    """Null or empty."""
    return F.col(column).isNull() | (F.col(column) == "")


def has_position() -> Column:
    """Longitude and latitude are given and lie on the earth."""
    lon, lat = F.col("lon"), F.col("lat")
    return lon.isNotNull() & lat.isNotNull() & ~F.isnan(lon) & ~F.isnan(lat) & lon.between(-180, 180) & lat.between(-90, 90)


def invalid_reason() -> Column:
    """Why a record is invalid, or null when it is valid: checked in this order."""
    return F.when(is_blank("street"), "no_street").when(is_blank("number"), "no_number").when(~has_position(), "bad_position")


def one_row_per_record(points: DataFrame) -> DataFrame:
    """One row per ``hash``; copies of a record are identical, so any copy serves."""
    return points.dropDuplicates(["hash"])


def split_records(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid records, quarantined records with a ``reason``), one row per hash each."""
    records = one_row_per_record(points).withColumn("reason", invalid_reason())
    valid = records.where(F.col("reason").isNull()).select(*ADDRESS_COLUMNS)
    quarantine = records.where(F.col("reason").isNotNull())
    return valid, quarantine


def valid_addresses(points: DataFrame) -> DataFrame:
    """The valid records of the feed, one row per hash, the 13 columns unchanged."""
    return split_records(points)[0]


def ingest_address_points(spark: SparkSession, points: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean address table and its quarantine below ``out_dir``; return the clean table.

    Both tables are derived from one pass over the deduplicated records, and each
    is committed as a stage, so a restarted run reuses what is already written.
    """
    records = stage(
        spark,
        f"{out_dir}/address_records",
        lambda: one_row_per_record(points).withColumn("reason", invalid_reason()),
    )
    stage(spark, f"{out_dir}/address_quarantine", lambda: records.where(F.col("reason").isNotNull()))
    return stage(
        spark,
        f"{out_dir}/addresses",
        lambda: records.where(F.col("reason").isNull()).select(*ADDRESS_COLUMNS),
        schemas.ADDRESS_POINTS,
    )


# Reference statement of the ingest rule, for testing against an independent engine.
INGEST_ADDRESS_POINTS_SQL = """
SELECT lon, lat, number, street, unit, city, district, region, postcode, id, hash, updated_at, loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY hash ORDER BY loaded_at) AS rn FROM address_points
) t
WHERE rn = 1
  AND street IS NOT NULL AND street <> ''
  AND number IS NOT NULL AND number <> ''
  AND lon IS NOT NULL AND lat IS NOT NULL
  AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
"""
