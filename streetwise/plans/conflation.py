"""The batch conflation pipeline, step by step.

``Conflation`` wires the operators over one set of input tables.  Every step is
a lazily built DataFrame, built once per instance.  With ``out_dir`` set, the
expensive steps are written as committed stages below it: a later step plans
against the written table, and a restarted run reuses every stage that was
committed before the stop.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from streetwise import schemas
from streetwise.operators import addresses as addr
from streetwise.operators import gazetteer as gz
from streetwise.operators import matching, osm_streets, renames, spatial
from streetwise.session import stage
from streetwise.sources import rename_feed
from streetwise.sources.addresses import split_records
from streetwise.sources.tables import Sources


class Conflation:
    """All intermediate tables of one conflation run."""

    def __init__(self, spark: SparkSession, sources: Sources, out_dir: str | None = None, cell_deg: float = spatial.DEFAULT_CELL_DEG):
        self.spark = spark
        self.src = sources
        self.out_dir = out_dir
        self.cell_deg = cell_deg

    @classmethod
    def over(cls, spark: SparkSession, root: str, out_dir: str | None = None) -> "Conflation":
        return cls(spark, Sources(spark, root), out_dir)

    def _stage(self, name: str, build, schema=None) -> DataFrame:
        if self.out_dir is None:
            return build()
        return stage(self.spark, f"{self.out_dir}/{name}", build, schema)

    # -- inputs ---------------------------------------------------------------
    @cached_property
    def records(self):
        return split_records(self.src.address_points)

    @cached_property
    def valid(self) -> DataFrame:
        return self._stage("addresses", lambda: self.records[0], schemas.ADDRESS_POINTS)

    @cached_property
    def quarantine(self) -> DataFrame:
        return self._stage("address_quarantine", lambda: self.records[1])

    @cached_property
    def _flat(self):
        return rename_feed.flatten_rename_feed(self.src.rename_feed, self.src.street_types)

    @cached_property
    def flat_renames(self) -> DataFrame:
        return self._stage("flat_renames", lambda: self._flat[0])

    @cached_property
    def feed_failures(self) -> DataFrame:
        return self._stage("feed_failures", lambda: self._flat[1])

    @cached_property
    def renames(self) -> DataFrame:
        return self._stage("renames", lambda: renames.clean_renames(self.flat_renames, self.src.curation_rules), schemas.RENAMES)

    @cached_property
    def _boundaries(self):
        return spatial.build_district_boundaries(
            self.src.osm_nodes, self.src.osm_ways, self.src.osm_relations, keep=lambda judged: self._stage("boundaries", lambda: judged)
        )

    @cached_property
    def districts(self) -> DataFrame:
        return self._stage("districts", lambda: self._boundaries[0])

    @cached_property
    def rejected_boundaries(self) -> DataFrame:
        return self._stage("rejected_boundaries", lambda: self._boundaries[1])

    # -- addresses --------------------------------------------------------------
    @cached_property
    def located(self) -> DataFrame:
        return self._stage("located", lambda: addr.locate_addresses(self.valid, self.districts, self.cell_deg))

    @cached_property
    def rejected(self) -> DataFrame:
        return self._stage(
            "rejected", lambda: addr.duplicate_addresses(self.located, self.valid, self.src.curation_rules)
        )

    @cached_property
    def clean(self) -> DataFrame:
        return addr.clean_addresses(self.located, self.rejected)

    @cached_property
    def homonyms(self) -> DataFrame:
        return self._stage("homonyms", lambda: addr.homonym_streets(self.clean))

    @cached_property
    def qualified(self) -> DataFrame:
        return self._stage(
            "qualified", lambda: addr.qualify_addresses(self.clean, self.homonyms, self.src.curation_rules)
        )

    @cached_property
    def streets(self) -> DataFrame:
        return self._stage("streets", lambda: addr.street_keys(self.qualified))

    # -- matching ---------------------------------------------------------------
    def _keep_tier(self, tier, frame):
        return self._stage(f"crosswalk_tiers/{tier}", lambda: frame)

    @cached_property
    def tiers(self) -> dict:
        out = {}

        def keep(tier, frame):
            out[tier] = self._keep_tier(tier, frame)
            return out[tier]

        out["all"] = matching.build_crosswalk(self.renames, self.streets, self.src.curation_rules, keep)
        return out

    @cached_property
    def crosswalk(self) -> DataFrame:
        return self._stage("crosswalk", lambda: self.tiers["all"], schemas.CROSSWALK)

    @cached_property
    def renamed(self) -> DataFrame:
        return self._stage(
            "renamed",
            lambda: matching.apply_renames(self.qualified, self.crosswalk).orderBy("source_street", "district"),
            schemas.RENAMED,
        )

    # -- OSM streets and the catalog ------------------------------------------------
    @cached_property
    def street_entities(self) -> DataFrame:
        return osm_streets.street_entities(self.src.osm_ways, self.src.osm_relations)

    @cached_property
    def aliases(self) -> DataFrame:
        return self._stage("aliases", lambda: osm_streets.extract_street_aliases(self.street_entities))

    @cached_property
    def catalog(self) -> DataFrame:
        return gz.street_catalog(self.renamed, self.aliases, self.renames)

    @cached_property
    def collapsed(self) -> DataFrame:
        return self._stage("street_catalog", lambda: gz.collapse_catalog(self.catalog), schemas.CATALOG)

    @cached_property
    def keyed(self) -> DataFrame:
        return gz.key_addresses(self.renamed, self.collapsed)

    @cached_property
    def gazetteer(self) -> DataFrame:
        return self._stage("gazetteer", lambda: gz.build_gazetteer(self.keyed, self.collapsed), schemas.GAZETTEER)

    @cached_property
    def anchors(self) -> DataFrame:
        return gz.street_anchor(self.gazetteer)
