import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from streetwise import schemas
from streetwise.plans import jobs
from streetwise.session import committed_table
from streetwise.sources import export
from streetwise.sources.tables import Sources


def land(df, arrival, folder, files=4):
    """Lay a table out as files in arrival order, for a stream to read."""
    ts = sorted(r[0] for r in df.select(F.unix_micros(arrival)).distinct().collect())
    cuts = [ts[len(ts) * i // files] for i in range(1, files)]
    bounds = [None] + cuts + [None]
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond &= F.unix_micros(arrival) >= lo
        if hi is not None:
            cond &= F.unix_micros(arrival) < hi
        df.where(cond).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def test_two_stage_job_resumes_and_matches_one_run(spark, data_dir, out_dir):
    root = f"{data_dir}/sf0.001"
    jobs.prepare_tables(spark, root, out_dir)
    first = committed_table(spark, f"{out_dir}/crosswalk", schemas.CROSSWALK).collect()
    jobs.prepare_tables(spark, root, out_dir)  # every stage is committed: nothing is redone
    assert sorted(map(tuple, committed_table(spark, f"{out_dir}/crosswalk", schemas.CROSSWALK).collect()), key=str) == sorted(
        map(tuple, first), key=str
    )
    two = jobs.gazetteer_from_tables(spark, out_dir, f"{out_dir}/json")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        one = jobs.conflate(spark, root, f"{out_dir}-single")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    norm = lambda df: sorted((r.key, tuple(r.alt), tuple(map(tuple, r.houses))) for r in df.collect())
    assert norm(two) == norm(one)
    assert Sources(spark, root).address_points.count() > 0


def test_csv_keeps_outer_spaces(spark, out_dir):
    rows = [("X вулиця ",), (" район",), ('a "b", c',)]
    export.write_csv(spark.createDataFrame(rows, "street string"), f"{out_dir}/csv")
    assert sorted(tuple(r) for r in export.read_csv(spark, f"{out_dir}/csv", "street string").collect()) == sorted(rows)
