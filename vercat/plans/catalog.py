"""The catalog: every stored table, derived from the raw inputs.

Each attribute is built when a job first asks for it, so a job pays only for
the tables it reads. Validation, first records, links, periods and coverage
shapes are stored once, as narrow rows of keys; titles, descriptions and raw
text are read from the records' own files by the views that need them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vercat.operators.ids import assign_ids
from vercat.operators.periods import close_periods
from vercat.session import materialize
from vercat.plans import datasets as ds
from vercat.plans.portals import ingest_portals, parse_location_files
from vercat.plans.validation import record_rejects, with_record_errors
from vercat.sources.tables import Inputs


class Catalog:
    """Versioned open-data catalog built from harvested records and portal seeds."""

    def __init__(self, records: DataFrame, portals: DataFrame, platforms: DataFrame, location_files: DataFrame,
                 materialize_core: bool = True):
        """``materialize_core`` writes the keys of the ingest core (checked
        records, first records, links, closed periods, coverage shapes) to the
        checkpoint folder once, so that views with many branches read them
        instead of re-deriving them per branch."""
        self.materialize_core = materialize_core
        self.raw_records = records
        self.raw_portals = portals
        self.platform_list = platforms
        self.location_files = location_files

    @classmethod
    def from_inputs(cls, spark: SparkSession, base: str) -> "Catalog":
        inputs = Inputs(spark, base)
        return cls(inputs.dataset_records, inputs.portals, inputs.platform_list, inputs.location_files)

    @property
    def spark(self) -> SparkSession:
        return self.raw_records.sparkSession

    def _core(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.materialize_core else df

    # ------------------------------------------------------------ portal side
    @cached_property
    def _locations(self) -> tuple[DataFrame, DataFrame]:
        return parse_location_files(self.location_files)

    @property
    def locations(self) -> DataFrame:
        """Locations loaded from GeoJSON files."""
        return self._locations[0]

    @property
    def bad_location_files(self) -> DataFrame:
        return self._locations[1]

    @cached_property
    def _portal_ingest(self) -> dict[str, DataFrame]:
        return ingest_portals(self.raw_portals, self.platform_list, self.locations)

    @property
    def portal(self) -> DataFrame:
        """``portal_id, name, url, description, platform, location_name, location_point``."""
        return self._portal_ingest["portal"]

    @property
    def created_locations(self) -> DataFrame:
        return self._portal_ingest["created_locations"]

    @property
    def portal_rejects(self) -> DataFrame:
        return self._portal_ingest["rejects"]

    # ----------------------------------------------------------- dataset side
    @cached_property
    def checked_records(self) -> DataFrame:
        """``seq, identifier, portal_id, errors`` of every record, validated once."""
        catalog_portals = self.raw_portals.where(F.col("url").isNotNull()).select("portal_id")
        return self._core(with_record_errors(self.raw_records, catalog_portals)
                          .select("seq", "identifier", "portal_id", "errors"))

    @property
    def valid_records(self) -> DataFrame:
        """``seq, identifier, portal_id`` of the records that can be stored."""
        return self.checked_records.where(F.size("errors") == 0).drop("errors")

    @property
    def rejects(self) -> DataFrame:
        """Quarantined records: ``seq, errors``."""
        return record_rejects(self.checked_records)

    @cached_property
    def first_records(self) -> DataFrame:
        """One row per version with the content of its first valid record."""
        return ds.first_records(self.raw_records, self.first_seqs)

    @cached_property
    def first_seqs(self) -> DataFrame:
        """``(identifier, first_seq)`` of every version."""
        return self._core(ds.first_seqs(self.valid_records))

    @cached_property
    def links(self) -> DataFrame:
        """Portal links ``(identifier, portal_id)``."""
        return self._core(ds.portal_links(self.valid_records))

    @cached_property
    def periods(self) -> DataFrame:
        """Closed validity periods ``(identifier, version_period)``."""
        return self._core(close_periods(self.first_records, self.links))

    @cached_property
    def versions(self) -> DataFrame:
        """Stored versions with closed periods (no surrogate id)."""
        cols = [c for c in ds.VERSION_COLUMNS if c != "version_period"]
        return self.first_records.select(*cols).join(self.periods, "identifier").select(*ds.VERSION_COLUMNS)

    @cached_property
    def version_ids(self) -> DataFrame:
        """``(identifier, id)``: ids consecutive in ``first_seq`` order."""
        return assign_ids(self.first_seqs, ["first_seq"]).select("identifier", "id")

    @cached_property
    def dataset(self) -> DataFrame:
        """Stored versions with ``id``, consecutive in ``first_seq`` order."""
        return self.versions.join(self.version_ids, "identifier").select("id", *ds.VERSION_COLUMNS)

    @cached_property
    def publishers(self) -> DataFrame:
        return ds.publisher_links(self.first_records)

    @cached_property
    def keywords(self) -> DataFrame:
        return ds.name_links(self.first_records, "keyword", "keyword")

    @cached_property
    def themes(self) -> DataFrame:
        return ds.name_links(self.first_records, "theme", "theme")

    @cached_property
    def distributions(self) -> DataFrame:
        return ds.distribution_rows(self.first_records)

    @cached_property
    def coverage_shapes(self) -> DataFrame:
        return self._core(ds.coverage_shapes(self.first_records))

    @cached_property
    def coverage_dictionary(self) -> DataFrame:
        return ds.coverage_dictionary(self.coverage_shapes)

    @cached_property
    def coverage_entries(self) -> DataFrame:
        """The coverage dictionary with ``id``, consecutive in order of first use."""
        return assign_ids(self.coverage_dictionary, ["first_seq", "shape_key"])

    @cached_property
    def coverage_ids(self) -> DataFrame:
        """``(identifier, coverage_id)`` for every version with a coverage."""
        return (self.coverage_links.join(self.coverage_entries.select("shape_key", F.col("id").alias("coverage_id")),
                                         "shape_key")
                .select("identifier", "coverage_id"))

    @cached_property
    def coverage_links(self) -> DataFrame:
        """``(identifier, shape_key)``."""
        return self.coverage_shapes.select("identifier", "shape_key")
