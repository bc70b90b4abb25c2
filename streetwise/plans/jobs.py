"""The batch jobs: conflation in one run, or in two stages through written tables.

All jobs write below an output folder they are given and commit each stage as
it finishes; running a job again with the same folder resumes after the last
committed stage and yields the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetwise import schemas
from streetwise.operators import gazetteer as gz
from streetwise.plans.conflation import Conflation
from streetwise.session import committed_table, stage
from streetwise.sources import export


def prepare_tables(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """First stage: validated inputs, renames, crosswalk, renamed addresses and street catalog.

    Side tables written too: address quarantine, unparsable register documents
    and rejected boundaries.  Returns the renamed addresses.
    """
    c = Conflation.over(spark, root, out_dir)
    for side in ("quarantine", "feed_failures", "rejected_boundaries", "renames", "crosswalk"):
        getattr(c, side)
    renamed = c.renamed
    c.collapsed
    return renamed


def gazetteer_from_tables(spark: SparkSession, tables_dir: str, json_dir: str) -> DataFrame:
    """Second stage: read the renamed addresses and street catalog, build and publish the gazetteer."""
    renamed = committed_table(spark, f"{tables_dir}/renamed", schemas.RENAMED)
    catalog = committed_table(spark, f"{tables_dir}/street_catalog", schemas.CATALOG)
    if renamed is None or catalog is None:
        raise FileNotFoundError(f"the first stage has not committed its tables in {tables_dir}")
    gazetteer = stage(
        spark,
        f"{tables_dir}/gazetteer_from_tables",
        lambda: gz.build_gazetteer(gz.key_addresses(renamed, catalog), catalog),
        schemas.GAZETTEER,
    )
    if _no_export(spark, json_dir):
        export.write_gazetteer(gazetteer, json_dir)
    return gazetteer


def _no_export(spark, json_dir) -> bool:
    from streetwise.session import committed_path

    return committed_path(spark, json_dir) is None


def conflate(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Whole batch run: every side table, the gazetteer and its JSON Lines export."""
    prepare_tables(spark, root, out_dir)
    c = Conflation.over(spark, root, out_dir)
    gazetteer = c.gazetteer
    if _no_export(spark, f"{out_dir}/gazetteer_json"):
        export.write_gazetteer(gazetteer, f"{out_dir}/gazetteer_json")
    return gazetteer
