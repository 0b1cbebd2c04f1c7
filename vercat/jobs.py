"""Job entry points: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds the raw input tables as ``<name>.parquet``. Every job reads
the whole of its inputs and builds only what it needs of the catalog.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vercat.functions.geo import point_geojson
from vercat.operators import ids
from vercat.plans import analysis, history, places, quality, refresh, reports, search, validation, views
from vercat.plans import datasets as ds
from vercat.plans.catalog import Catalog
from vercat.plans.portals import parse_location_files
from vercat.plans.stored import open_catalog
from vercat.session import materialize, scratch_dir
from vercat.sinks.export import export_json_lines, read_json_lines, with_differences
from vercat.sources.tables import Inputs
from vercat.streaming import ingest


def _cat(spark: SparkSession, base: str) -> Catalog:
    """The stored catalog of ``dataset_records``."""
    return open_catalog(spark, base)


def _with_feed(spark: SparkSession, base: str) -> Catalog:
    """The stored catalog after the later feed was ingested too."""
    return open_catalog(spark, base, with_feed=True)


# ----------------------------------------------------------------- ingest

def ingest_datasets(spark: SparkSession, base: str) -> DataFrame:
    """Ingest all records into a new stored catalog; its versions with closed periods, one row per identifier."""
    inputs, out = Inputs(spark, base), scratch_dir(spark, "catalog")
    ingest.ingest_dataset_batch(inputs.dataset_records, inputs.portals.where(F.col("url").isNotNull()).select("portal_id"), out, 0)
    return ingest.read_dataset_versions(spark, out)


def extend_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the later feed into the stored catalog; every version that this added or altered."""
    return ingest.batch_changes(spark, open_catalog(spark, base, with_feed=True).folder, 1)


def ingest_portals(spark: SparkSession, base: str) -> DataFrame:
    """Catalog portals with resolved platform and location."""
    return _cat(spark, base).portal


def dedup_by_identifier(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct valid seq: does the record bring a new version?"""
    from vercat.plans.datasets import new_version_flags
    return new_version_flags(_cat(spark, base).valid_records)


def link_dataset_portals(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (identifier, portal_id) links."""
    return _cat(spark, base).links


def upsert_publishers(spark: SparkSession, base: str) -> DataFrame:
    return _cat(spark, base).publishers


def upsert_keywords(spark: SparkSession, base: str) -> DataFrame:
    return _cat(spark, base).keywords


def upsert_themes(spark: SparkSession, base: str) -> DataFrame:
    return _cat(spark, base).themes


def explode_distributions(spark: SparkSession, base: str) -> DataFrame:
    return _cat(spark, base).distributions


def close_version_periods(spark: SparkSession, base: str) -> DataFrame:
    return _cat(spark, base).periods


# ------------------------------------------------------------------ views

def enrich_datasets(spark: SparkSession, base: str) -> DataFrame:
    return views.enrich_datasets(_cat(spark, base)).drop("first_seq", "version_period")


def latest_by_version(spark: SparkSession, base: str) -> DataFrame:
    latest = views.latest_winners(_cat(spark, base))
    return latest.select("portal", "portal_dataset_id", "identifier", "version", "portal_id", "portal_url", "platform")


def latest_by_modified(spark: SparkSession, base: str) -> DataFrame:
    return views.latest_by_modified(_cat(spark, base))


def version_history(spark: SparkSession, base: str) -> DataFrame:
    return views.version_history(views.version_portals(_cat(spark, base)))


def _latest(cat: Catalog) -> DataFrame:
    return views.latest_winners(cat)


def dataset_themes(spark: SparkSession, base: str) -> DataFrame:
    cat = _cat(spark, base)
    return views.collected_names(cat.themes, "theme", _latest(cat), "themes")


def dataset_keywords(spark: SparkSession, base: str) -> DataFrame:
    cat = _cat(spark, base)
    return views.collected_names(cat.keywords, "keyword", _latest(cat), "keywords")


def dataset_distributions(spark: SparkSession, base: str) -> DataFrame:
    cat = _cat(spark, base)
    return views.collected_distributions(cat, _latest(cat))


def latest_dataset_documents(spark: SparkSession, base: str) -> DataFrame:
    return views.latest_dataset_documents(_cat(spark, base))


def portal_directory(spark: SparkSession, base: str) -> DataFrame:
    return views.portal_directory(_cat(spark, base))


def portal_dataset_counts(spark: SparkSession, base: str) -> DataFrame:
    return views.portal_dataset_counts(views.latest_by_modified(_cat(spark, base)))


def portal_summary(spark: SparkSession, base: str) -> DataFrame:
    return views.portal_summary(_cat(spark, base))


# ---------------------------------------------------------------- reports

def top_themes(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_themes(_cat(spark, base))


def top_keywords(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_keywords(_cat(spark, base))


def approx_top_keywords(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_top_keywords(_cat(spark, base))


def top_publishers(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_publishers(_cat(spark, base))


def top_portals(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_portals(_cat(spark, base))


def top_platforms(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_platforms(_cat(spark, base))


def catalog_statistics(spark: SparkSession, base: str) -> DataFrame:
    return reports.catalog_statistics(_cat(spark, base))


def api_usage_summary(spark: SparkSession, base: str) -> DataFrame:
    inputs = Inputs(spark, base)
    return reports.api_usage_summary(inputs.api_usage, inputs.report_apis)


def dictionary_case_variants(spark: SparkSession, base: str) -> DataFrame:
    return reports.dictionary_case_variants(_cat(spark, base))



# ------------------------------------------------------ checks and geometry

def validate_dataset_records(spark: SparkSession, base: str) -> DataFrame:
    """Records that cannot be stored, with every reason: ``seq, errors``."""
    return _cat(spark, base).rejects


def validate_portal_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Legacy snapshot rows that break the snapshot table's rules: ``id, errors``."""
    inputs = Inputs(spark, base)
    return validation.snapshot_errors(inputs.portal_snapshots, inputs.portals)


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Repeated values in the key (first) column of every input table."""
    inputs = Inputs(spark, base)
    return quality.union_all([quality.check_unique(inputs.table(t), t, c) for t, c in quality.KEY_COLUMNS])


def check_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    """References between input tables that point at nothing."""
    inputs = Inputs(spark, base)
    portals = inputs.portals
    locations, _ = parse_location_files(inputs.location_files)
    return quality.union_all([
        quality.dangling(inputs.dataset_records, "dataset_records", "portal_id", portals, "portal_id"),
        quality.dangling(inputs.portal_snapshots, "portal_snapshots", "portal_id", portals, "portal_id"),
        quality.dangling(inputs.api_usage, "api_usage", "api_id", inputs.report_apis, "id"),
        quality.dangling(portals, "portals", "platform", inputs.platform_list, "name"),
        quality.dangling(portals, "portals", "location_name", locations, "name"),
        quality.dangling(inputs.portal_api_list, "portal_api_list", "portal_url", portals, "url"),
    ])


def fingerprint_records(spark: SparkSession, base: str) -> DataFrame:
    """SHA-256 multihash of each record's raw text, one row per distinct seq."""
    return quality.fingerprints(Inputs(spark, base).dataset_records)


def normalize_geometries(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct coverage text as a typed 2-D MultiPolygon, or its error."""
    return ds.normalize_geometries(Inputs(spark, base).dataset_records)


def clean_coverages(spark: SparkSession, base: str) -> DataFrame:
    """Shape key and validity of every parsed coverage text."""
    normalized = ds.normalize_geometries(Inputs(spark, base).dataset_records)
    return ds.clean_coverages(normalized).select("spatial", "shape_key", "status")


def datasets_covering_places(spark: SparkSession, base: str) -> DataFrame:
    """Current datasets, the later feed included, whose coverage contains each location."""
    return places.datasets_covering_places(_with_feed(spark, base))


def coverage_map(spark: SparkSession, base: str) -> DataFrame:
    """How many current datasets, the later feed included, cover each one-degree cell of the world map."""
    return places.coverage_map(_with_feed(spark, base))


def geometries_to_geojson(spark: SparkSession, base: str) -> DataFrame:
    """Location points rendered as GeoJSON text with at most six decimals."""
    locations, _ = parse_location_files(Inputs(spark, base).location_files)
    point = F.when(F.col("lon").isNotNull() & F.col("lat").isNotNull(), F.array("lon", "lat"))
    return locations.select("file_name", point_geojson(point).alias("geojson"))


def upsert_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Each version with a coverage linked to its coverage dictionary entry."""
    return _cat(spark, base).coverage_ids


def assign_ids(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive keys for the keyword dictionary, in code-point order, above 0."""
    names = ds.dictionary(_cat(spark, base).keywords, "keyword")
    return ids.assign_ids(names, ["keyword"], 0).select("keyword", "id")


# ---------------------------------------------------------------- history

def catalog_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Versions of every chain valid at 2020-01-01T00:00:00Z."""
    return history.valid_at(_cat(spark, base), dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc))


def portal_history_as_of(spark: SparkSession, base: str) -> DataFrame:
    return history.portal_history_as_of(Inputs(spark, base).portal_snapshots)


def portal_history_overlap(spark: SparkSession, base: str) -> DataFrame:
    return history.portal_history_overlap(Inputs(spark, base).portal_snapshots)


def portal_history_changes(spark: SparkSession, base: str) -> DataFrame:
    return history.portal_history_changes(Inputs(spark, base).portal_snapshots)


def portal_history_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return history.portal_history_snapshot(_cat(spark, base))


def reconcile_portal_history(spark: SparkSession, base: str) -> DataFrame:
    """Every usable legacy snapshot beside the number of datasets that the catalog has for its portal and time."""
    inputs = Inputs(spark, base)
    unusable = validation.snapshot_errors(inputs.portal_snapshots, inputs.portals)
    return history.reconcile_portal_history(inputs.portal_snapshots.join(unusable, "id", "left_anti"), _cat(spark, base))


# -------------------------------------------------------------- diagnostics

def version_chain_check(spark: SparkSession, base: str) -> DataFrame:
    return analysis.version_chain_check(_cat(spark, base))


def mirrored_datasets(spark: SparkSession, base: str) -> DataFrame:
    return analysis.mirrored_datasets(_cat(spark, base))


def mirror_clusters(spark: SparkSession, base: str) -> DataFrame:
    return analysis.mirror_clusters(_cat(spark, base))


def identifier_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return analysis.identifier_conflicts(_cat(spark, base))


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return analysis.late_arrivals(_cat(spark, base))


def late_arrivals_bounded(spark: SparkSession, base: str) -> DataFrame:
    """Late arrivals of the later feed, in which one live dataset has a third of all versions."""
    inputs = Inputs(spark, base)
    return analysis.late_arrivals(Catalog(inputs.feed_records, inputs.portals, inputs.platform_list, inputs.location_files))


def latest_disagreements(spark: SparkSession, base: str) -> DataFrame:
    return analysis.latest_disagreements(_cat(spark, base))


def portal_namesakes(spark: SparkSession, base: str) -> DataFrame:
    return analysis.portal_namesakes(_cat(spark, base))


# ----------------------------------------------------------------- search

def search_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Weighted English term vector of every latest document."""
    return search.search_vectors(_cat(spark, base))


def search_postings(spark: SparkSession, base: str) -> DataFrame:
    """The inverted index: one posting per lexeme, identifier and weight."""
    return search.search_postings(search.document_text(_cat(spark, base)))


def search_vectors_fixed(spark: SparkSession, base: str) -> DataFrame:
    """The term vectors as rows: one per document and position, with lexeme and weight."""
    return search.search_vector_rows(_cat(spark, base))


def _stored_postings(cat: Catalog) -> DataFrame:
    """The inverted index, built once and stored, as a search service reads it."""
    return materialize(search.search_postings(search.document_text(cat)))


def search_datasets(spark: SparkSession, base: str) -> DataFrame:
    """The ten best matching datasets of every search request."""
    cat = _cat(spark, base)
    return search.search_datasets(Inputs(spark, base).search_requests, _stored_postings(cat))


def search_with_facets(spark: SparkSession, base: str) -> DataFrame:
    """Per search request, how many matching datasets carry each theme."""
    cat = _cat(spark, base)
    return search.search_with_facets(Inputs(spark, base).search_requests, _stored_postings(cat), cat.themes)


# ------------------------------------------------------------------ sinks

def export_documents(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the latest documents as JSON lines to ``out`` (a new folder); return what was written."""
    docs = views.latest_dataset_documents(_cat(spark, base))
    return export_json_lines(docs, ["portal", "identifier"], out or scratch_dir(spark, "documents-json"))


def export_documents_roundtrip(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Export the latest documents, read the files back and name each column that came back different."""
    docs = materialize(views.latest_dataset_documents(_cat(spark, base)))
    path = out or scratch_dir(spark, "documents-json")
    export_json_lines(docs, ["portal", "identifier"], path)
    return with_differences(read_json_lines(spark, path, docs.schema), docs, ["portal", "identifier"], ["spatial"])


def publish_reports(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Refresh the stored views, ingest the later feed, then publish all reports as of that refresh."""
    stored, cat = scratch_dir(spark, "views"), _cat(spark, base)
    views.materialize_views([("latest_by_modified", views.latest_by_modified(cat)), ("portal_summary", views.portal_summary(cat))], stored)
    return reports.publish_reports(_with_feed(spark, base), stored, out or scratch_dir(spark, "reports"))


def materialize_views(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Store latest_by_modified, portal_summary and search_vectors under ``out``, in that order."""
    return refresh.store_views(_cat(spark, base), out or scratch_dir(spark, "views"))


def refresh_views(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Store the views, ingest the later feed, then bring the views up to date; every changed row."""
    stored = out or scratch_dir(spark, "views")
    refresh.store_views(_cat(spark, base), stored)
    return refresh.refresh_views(_with_feed(spark, base), stored)


__all__ = [name for name, value in dict(globals()).items()
           if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == __name__]
