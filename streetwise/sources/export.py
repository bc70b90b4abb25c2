"""Exported tables: the gazetteer as JSON Lines and headed CSV tables.

Each export is written to a fresh attempt folder and then published by a
commit file; the newest commit is the current export, so replacing a previous
run never deletes it underneath a reader.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetwise import schemas
from streetwise.session import commit_attempt, committed_path
from streetwise.sources.csv_feeds import READ_OPTIONS, WRITE_OPTIONS

GAZETTEER_JSON = "key string, alt map<string,string>, h map<string,array<double>>"
ALT_FIELDS = ("name", "name_ru", "name_en", "old_name", "district")


def gazetteer_records(gazetteer: DataFrame) -> DataFrame:
    """key, alt (present, non-empty fields only) and h (number -> [lat, lon]) per key."""
    pairs = []
    for f in ALT_FIELDS:
        pairs += [F.lit(f), F.col(f"alt.{f}")]
    alt = F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull() & (v != ""))
    h = F.map_from_entries(F.transform("houses", lambda x: F.struct(x["number"], F.array(x["lat"], x["lon"]))))
    return gazetteer.select("key", alt.alias("alt"), h.alias("h"))


def _publish(df_writer_fn, spark: SparkSession, out_dir: str) -> str:
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    df_writer_fn(f"{out_dir}/{attempt}")
    commit_attempt(spark, out_dir, attempt)
    return f"{out_dir}/{attempt}"


def write_gazetteer(gazetteer: DataFrame, out_dir: str, shards: int | None = None) -> str:
    """Write the gazetteer as sharded JSON Lines and publish it; returns the folder written."""
    records = gazetteer_records(gazetteer)
    if shards:
        records = records.repartition(shards, "key")
    return _publish(
        lambda p: records.write.option("encoding", "UTF-8").option("ignoreNullFields", "true").json(p),
        gazetteer.sparkSession,
        out_dir,
    )


def read_gazetteer(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published gazetteer export, read with its declared schema."""
    path = committed_path(spark, out_dir)
    if path is None:
        raise FileNotFoundError(f"no gazetteer published at {out_dir}")
    return spark.read.schema(GAZETTEER_JSON).json(path)


def write_csv(df: DataFrame, out_dir: str, order: list[str] | None = None) -> str:
    """Write a headed UTF-8 CSV table (quoted where needed, nulls empty) and publish it."""
    data = df.orderBy(*order) if order else df
    return _publish(
        lambda p: data.write.options(**WRITE_OPTIONS).csv(p),
        df.sparkSession,
        out_dir,
    )


def read_csv(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    path = committed_path(spark, out_dir)
    if path is None:
        raise FileNotFoundError(f"no table published at {out_dir}")
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def export_csv_tables(renames: DataFrame, renamed: DataFrame, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Write renames, renamed addresses and the street catalog as CSV; return rows written per table."""
    spark = renames.sparkSession
    tables = {
        "renames": (renames.select("district", "old_name", "name"), None, schemas.RENAMES),
        "renamed": (
            renamed.select("street", "number", "lat", "lon", "district", "source_street"),
            ["source_street", "district"],
            None,
        ),
        "street_catalog": (catalog.select("street", "name", "name_ru", "name_en", "old_name"), ["name"], schemas.CATALOG),
    }
    counts = []
    for name, (df, order, schema) in tables.items():
        if name == "renamed":
            # order by source street, then district; the sort key itself is not exported
            sorted_df = df.orderBy("source_street", "district").drop("source_street")
            write_csv(sorted_df, f"{out_dir}/{name}")
            schema = "street string, number string, lat double, lon double, district string"
        else:
            write_csv(df, f"{out_dir}/{name}", order)
        counts.append((name, read_csv(spark, f"{out_dir}/{name}", schema).count()))
    return spark.createDataFrame(counts, "table string, rows bigint")
