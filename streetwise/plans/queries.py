"""Named jobs over a folder of input tables: each takes (spark, root) and returns a DataFrame.

Within one Spark application, jobs over the same folder share one conflation
run, so written stages are computed once and reused.  Jobs that publish
tables write them below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetwise import schemas
from streetwise.operators import addresses as addr
from streetwise.operators import gazetteer as gz
from streetwise.operators import click_model, matching, osm_streets, renames, search
from streetwise.plans.conflation import Conflation
from streetwise.session import fingerprint, new_run_dir, shared_dir
from streetwise.sources import export, osm
from streetwise.sources.tables import Sources

_RUNS: dict = {}


def conflation(spark: SparkSession, root: str) -> Conflation:
    """The shared conflation run of ``root`` in this application; a new one when the input files have changed."""
    app = spark.sparkContext.applicationId
    key = (app, fingerprint(spark, root))
    if key not in _RUNS:
        _RUNS[key] = Conflation.over(spark, root, out_dir=f"{shared_dir(spark)}/conflation/{app}/{key[1][:12]}")
    return _RUNS[key]


def _src(spark, root) -> Sources:
    return Sources(spark, root)


# -- ingest and OSM ---------------------------------------------------------------


def ingest_address_points(spark: SparkSession, root: str) -> DataFrame:
    c = conflation(spark, root)
    c.quarantine  # written beside the clean table
    return c.valid


def flatten_rename_feed(spark: SparkSession, root: str) -> DataFrame:
    c = conflation(spark, root)
    c.feed_failures
    return c.flat_renames


def clean_renames(spark, root):
    return conflation(spark, root).renames


def dedupe_osm_entities(spark, root):
    s = _src(spark, root)
    return osm.dedupe_osm_entities(s.osm_nodes, s.osm_ways, s.osm_relations)


def build_district_boundaries(spark, root):
    c = conflation(spark, root)
    c.rejected_boundaries
    return c.districts


def street_entities(spark, root):
    return conflation(spark, root).street_entities


def extract_street_aliases(spark, root):
    return conflation(spark, root).aliases


def osm_street_centers(spark, root):
    s = _src(spark, root)
    return osm_streets.osm_street_centers(s.osm_nodes, s.osm_ways)


def osm_dangling_refs(spark, root):
    s = _src(spark, root)
    return osm_streets.osm_dangling_refs(s.osm_nodes, s.osm_ways, s.osm_relations)


def osm_stale_names(spark, root):
    c = conflation(spark, root)
    return osm_streets.osm_stale_names(c.street_entities, c.renames)


def osm_missing_streets(spark, root):
    c = conflation(spark, root)
    return osm_streets.osm_missing_streets(c.renamed, c.aliases)


def street_segment_components(spark, root):
    return osm_streets.street_segment_components(_src(spark, root).osm_ways)


# -- addresses --------------------------------------------------------------------


def locate_addresses(spark, root):
    return conflation(spark, root).located


def unlocated_addresses(spark, root):
    c = conflation(spark, root)
    return addr.unlocated_addresses(c.valid, c.located)


def duplicate_groups(spark, root):
    return addr.duplicate_groups(conflation(spark, root).located)


def duplicate_addresses(spark, root):
    return conflation(spark, root).rejected


def clean_addresses(spark, root):
    return conflation(spark, root).clean


def homonym_streets(spark, root):
    return conflation(spark, root).homonyms


def cross_district_report(spark, root):
    c = conflation(spark, root)
    return addr.cross_district_report(c.clean, c.homonyms)


def qualify_addresses(spark, root):
    return conflation(spark, root).qualified


def duplicate_position_spread(spark, root):
    return addr.duplicate_position_spread(conflation(spark, root).located)


def district_address_summary(spark, root):
    c = conflation(spark, root)
    return addr.district_address_summary(c.located, c.rejected, c.clean, c.homonyms)


def border_points(spark, root):
    return addr.border_points(conflation(spark, root).located)


def similar_street_names(spark, root):
    return matching.similar_street_names(conflation(spark, root).clean)


# -- matching ---------------------------------------------------------------------


def street_keys(spark, root):
    return conflation(spark, root).streets


def _tier(spark, root, n):
    c = conflation(spark, root)
    c.crosswalk
    return c._stage(f"crosswalk_tiers/{n}", lambda: c.tiers[n])


def match_exact(spark, root):
    return _tier(spark, root, 0)


def match_distance_1(spark, root):
    return _tier(spark, root, 1)


def match_distance_2(spark, root):
    return _tier(spark, root, 2)


def match_manual(spark, root):
    return _tier(spark, root, 3)


def unmatched_renames(spark, root):
    return _tier(spark, root, 4)


def edit_distance_pairs(spark, root):
    c = conflation(spark, root)
    return matching.edit_distance_pairs(c.renames, c.streets, 2)


def build_crosswalk(spark, root):
    return conflation(spark, root).crosswalk


def apply_renames(spark, root):
    return conflation(spark, root).renamed


def crosswalk_tier_summary(spark, root):
    return matching.crosswalk_tier_summary(conflation(spark, root).crosswalk)


def rename_chain_resolution(spark, root):
    return renames.rename_chain_resolution(conflation(spark, root).renames)


# -- catalog and gazetteer ------------------------------------------------------------


def street_catalog(spark, root):
    return conflation(spark, root).catalog


def collapse_catalog(spark, root):
    return conflation(spark, root).collapsed


def key_addresses(spark, root):
    return conflation(spark, root).keyed


def build_gazetteer(spark, root):
    return conflation(spark, root).gazetteer


def write_gazetteer(spark, root):
    c = conflation(spark, root)
    out = f"{c.out_dir}/gazetteer_json"
    export.write_gazetteer(c.gazetteer, out)
    return export.read_gazetteer(spark, out)


def export_csv_tables(spark, root):
    c = conflation(spark, root)
    return export.export_csv_tables(c.renames, c.renamed, c.collapsed, new_run_dir(spark, "csv_export"))


def conflate_gazetteer(spark, root):
    """Whole batch run into a fresh folder: side tables, the gazetteer and its export."""
    from streetwise.plans.jobs import conflate

    return conflate(spark, root, new_run_dir(spark, "conflate"))


def prepare_conflated_tables(spark, root):
    from streetwise.plans.jobs import prepare_tables

    return prepare_tables(spark, root, new_run_dir(spark, "prepare"))


def gazetteer_from_tables(spark, root):
    from streetwise.plans.jobs import gazetteer_from_tables as second_stage
    from streetwise.plans.jobs import prepare_tables

    out = new_run_dir(spark, "two_stage")
    prepare_tables(spark, root, out)
    return second_stage(spark, out, f"{out}/gazetteer_json")


def infer_district_overrides(spark, root):
    c = conflation(spark, root)
    return osm_streets.infer_district_overrides(c.clean, c.homonyms, c.src.osm_nodes, c.src.osm_ways, c.districts)


# -- search -----------------------------------------------------------------------


def search_substring(spark, root):
    c = conflation(spark, root)
    return search.search_substring(c.src.geocode_requests, c.gazetteer)


def search_prefix(spark, root):
    c = conflation(spark, root)
    return search.search_prefix(c.src.geocode_requests, c.gazetteer)


def title_filter_options(spark, root):
    c = conflation(spark, root)
    return search.title_filter_options(c.src.geocode_requests, c.gazetteer)


def search_click_model(spark, root):
    return click_model.search_click_model(_src(spark, root).search_log)


# -- incremental ------------------------------------------------------------------
