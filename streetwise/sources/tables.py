"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetwise import schemas


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table, ``{root}/{name}.parquet``, read with its declared schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Sources:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.overrides = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name in ("overrides", "spark", "root"):
            raise AttributeError(name)
        if name in self.overrides:
            return self.overrides[name]
        if name in schemas.INPUTS:
            return read_input(self.spark, self.root, name)
        raise AttributeError(name)
