"""The stored catalog: every table as ingest wrote it, opened as of one completed batch.

A catalog is ingested once and read many times. ``StoredCatalog`` offers the
tables of ``Catalog`` to the same views and reports, but reads them from the
store: a report touches the few columns it needs, and never the raw records.
"""

from __future__ import annotations

from copy import copy
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vercat.plans.catalog import Catalog
from vercat.plans.datasets import VERSION_COLUMNS
from vercat.session import checkpoint_dir, materialize, narrow
from vercat.sources.tables import Inputs
from vercat.streaming import ingest

PORTALS = "portal_registry"
SOURCES = ["dataset_records", "feed_records", "portals", "platform_list", "location_files"]


class StoredCatalog(Catalog):
    """The tables under ``folder`` as they stood after batch ``as_of``.

    All tables are read as of the same batch, so they fit together while later batches are
    being written. ``as_of`` is by default the newest completed batch. Batches
    are completed in order, so those up to it are found by their partition
    folders, without a join. ``inputs`` serves the seeds, and the checks that are about raw records.
    """

    def __init__(self, folder: str, inputs: Inputs, as_of: int | None = None):
        super().__init__(inputs.dataset_records, inputs.portals, inputs.platform_list, inputs.location_files)
        self.folder = folder.rstrip("/")
        newest = ingest.committed(self.spark, folder).agg(F.max(ingest.BATCH)).first()[0]
        if newest is None or (as_of is not None and as_of > newest):
            raise FileNotFoundError(f"{folder} holds no completed batch{'' if as_of is None else f' {as_of}'}")
        self.as_of = newest if as_of is None else as_of

    def restricted(self, datasets: DataFrame) -> "StoredCatalog":
        """This catalog with the versions of some datasets only (``portal_dataset_id``), and what belongs to them."""
        part = copy(self)
        # Titles and texts then move by identifier only, as the views need them.
        own = narrow(materialize(self.first_records.select("identifier", "portal_dataset_id")
                                 .join(datasets, "portal_dataset_id", "left_semi").select("identifier")))
        for table in ("first_records", "links", "periods", "publishers", "keywords", "themes", "distributions", "coverage_links"):
            setattr(part, table, getattr(self, table).join(own, "identifier", "left_semi"))
        for derived in ("dataset", "coverage_shapes", "coverage_ids", "versions"):
            part.__dict__.pop(derived, None)
        return part

    def datasets_since(self, batch: int) -> DataFrame:
        """``portal_dataset_id`` of every dataset that later batches than ``batch`` gave a version or a portal link."""
        later = F.col(ingest.BATCH) > batch
        versions = self._read("versions", ingest.VERSION_SCHEMA).where(later).select("portal_dataset_id")
        linked = self._read("links", ingest.LINK_SCHEMA).where(later).select("identifier")
        return versions.unionByName(self.first_records.join(linked, "identifier", "left_semi").select("portal_dataset_id")).distinct()

    def _read(self, table: str, schema: str) -> DataFrame:
        rows = self.spark.read.schema(f"{schema}, {ingest.BATCH} long").parquet(f"{self.folder}/{table}")
        return rows.where(F.col(ingest.BATCH) <= self.as_of)

    def _table(self, table: str, schema: str) -> DataFrame:
        return self._read(table, schema).drop(ingest.BATCH)

    @cached_property
    def portal(self) -> DataFrame:
        return stored_portals(self.spark, self.folder)

    @property
    def rejects(self) -> DataFrame:
        """Quarantined records: ``seq, errors``."""
        return self._table("rejects", "seq bigint, errors array<string>")

    @cached_property
    def first_records(self) -> DataFrame:
        return self._table("versions", ingest.VERSION_SCHEMA)

    @property
    def first_seqs(self) -> DataFrame:
        return self.first_records.select("identifier", "first_seq")

    @property
    def version_ids(self) -> DataFrame:
        return self.first_records.select("identifier", "id")

    @cached_property
    def dataset(self) -> DataFrame:
        return self.first_records.drop("version_period").join(self.periods, "identifier").select("id", *VERSION_COLUMNS)

    @cached_property
    def links(self) -> DataFrame:
        return self._table("links", ingest.LINK_SCHEMA)

    @cached_property
    def periods(self) -> DataFrame:
        """``(identifier, version_period)`` as last closed."""
        return self._read("periods", ingest.PERIOD_SCHEMA).groupBy("identifier").agg(
            F.max_by("version_period", ingest.BATCH).alias("version_period"))

    @cached_property
    def publishers(self) -> DataFrame:
        return self._table("publishers", "identifier string, publisher string")

    @cached_property
    def keywords(self) -> DataFrame:
        return self._table("keywords", "identifier string, keyword string")

    @cached_property
    def themes(self) -> DataFrame:
        return self._table("themes", "identifier string, theme string")

    @cached_property
    def distributions(self) -> DataFrame:
        return self._table("distributions", "identifier string, position int, title string, access_url string, download_url string, "
                                            "format string, description string, extension string")

    @cached_property
    def coverage_links(self) -> DataFrame:
        return self._table("coverage_links", "identifier string, shape_key string")

    @cached_property
    def coverage_entries(self) -> DataFrame:
        return self._table("coverages", ingest.COVERAGE_SCHEMA)

    @property
    def coverage_dictionary(self) -> DataFrame:
        return self.coverage_entries.drop("id")

    @cached_property
    def coverage_shapes(self) -> DataFrame:
        """``(identifier, first_seq, shape_key, coordinates, status)``, each shape as it was first stored."""
        return (self.coverage_links.join(self.coverage_dictionary.drop("first_seq"), "shape_key").join(self.first_seqs, "identifier")
                .select("identifier", "first_seq", "shape_key", "coordinates", "status"))


def store_portals(inputs: Inputs, folder: str) -> None:
    """Write the portals with their platforms and locations, the locations that they brought, and the rejects."""
    seeds = Catalog(inputs.dataset_records, inputs.portals, inputs.platform_list, inputs.location_files)
    for table, rows in (("portal", seeds.portal), ("location", seeds.created_locations), ("portal_rejects", seeds.portal_rejects)):
        rows.write.mode("overwrite").parquet(f"{folder}/{PORTALS}/{table}")


def stored_portals(spark: SparkSession, folder: str) -> DataFrame:
    """``portal_id, name, url, description, platform, location_name, location_point``."""
    return spark.read.schema(ingest.PORTAL_SCHEMA).parquet(f"{folder}/{PORTALS}/portal")


def inputs_mark(inputs: Inputs, tables: list[str]) -> str:
    """A short name for the present state of the tables' files: their paths, sizes and times of change."""
    files = reduce(DataFrame.unionByName, [
        inputs.spark.read.parquet(inputs.path(t)).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        for t in tables])
    mark = files.agg(F.bit_xor(F.xxhash64(*files.columns)), F.count(F.lit(1))).first()
    return f"{mark[0] or 0:x}-{mark[1]}".replace("-", "n")


def open_catalog(spark: SparkSession, base: str, with_feed: bool = False) -> StoredCatalog:
    """The stored catalog of the input tables under ``base``, ingested first if their files are new or changed.

    Catalogs lie in the session's checkpoint folder, one for each state of the
    input files. ``dataset_records`` is batch 0; ``with_feed`` opens the catalog after
    ``feed_records`` was ingested as batch 1.
    """
    inputs = Inputs(spark, base)
    folder = f"{checkpoint_dir(spark).rstrip('/')}/catalog-{inputs_mark(inputs, SOURCES)}"
    done = {r[0] for r in ingest.committed(spark, folder).where(F.col(ingest.BATCH) <= 1).collect()}
    if 0 not in done:
        store_portals(inputs, folder)
        ingest.ingest_dataset_batch(inputs.dataset_records, stored_portals(spark, folder).select("portal_id"), folder, 0)
    if with_feed and 1 not in done:
        ingest.ingest_dataset_batch(inputs.feed_records, stored_portals(spark, folder).select("portal_id"), folder, 1)
    return StoredCatalog(folder, inputs, int(with_feed))
