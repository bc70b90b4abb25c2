"""Reading input tables and writing intermediate ones for the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetwise.session import new_run_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The parquet table ``name`` below ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared folder and read it back.

    What follows then starts from a plain scan, and losing an executor costs no
    more than rerunning the tasks it held.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
