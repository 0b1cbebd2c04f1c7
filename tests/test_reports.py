"""Rankings, collected lists and diagnostics on the small hand-built catalog, worked out by hand."""

from __future__ import annotations

import pytest
from catalog_rows import LOCATION_FILES, PLATFORMS, PORTALS, record, small_catalog

from vercat.plans import analysis, reports, views
from vercat.plans.catalog import Catalog
from vercat.plans.datasets import new_version_flags
from vercat.schemas import DATASET_RECORD, LOCATION_FILE, PLATFORM_CSV, PORTAL_RECORD


@pytest.fixture(scope="module")
def cat(spark):
    return small_catalog(spark)


def catalog_of(spark, records) -> Catalog:
    return Catalog(spark.createDataFrame(records, DATASET_RECORD), spark.createDataFrame(PORTALS, PORTAL_RECORD),
                   spark.createDataFrame(PLATFORMS, PLATFORM_CSV), spark.createDataFrame(LOCATION_FILES, LOCATION_FILE))


def found(df, *cols) -> set:
    """The rows as a set of tuples; no row may stand there twice."""
    rows = [tuple(tuple(r[c]) if isinstance(r[c], list) else r[c] for c in cols) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_rankings(cat):
    assert found(reports.top_themes(cat), "name", "dataset_count", "portal_count", "rank") == {("Water", 2, 2, 1), ("Health", 1, 1, 2)}
    assert found(reports.top_portals(cat), "name", "dataset_count", "rank") == {("Metro Portal", 3, 1), (None, 1, 2)}
    assert found(reports.top_platforms(cat), "name", "dataset_count", "portal_count", "effective_portal_count", "rank") == {
        (None, 2, 2, 1, 1), ("Catalogix", 1, 1, 1, 2)}
    assert found(reports.approx_top_keywords(cat), "name", "dataset_count", "portal_count", "rank") == {("Open Data", 2, 1.0, 1)}


STATISTICS = {("dataset", 3), ("distribution", 3), ("keyword", 2), ("theme", 2), ("publisher", 2), ("dataset coverage", 1)}


def test_statistics_count_each_dictionary_entry_once(cat):
    assert found(reports.catalog_statistics(cat), "field", "value") == STATISTICS


def test_published_reports_keep_the_state_of_the_stored_views(spark, cat, tmp_path):
    stored = str(tmp_path / "views")
    views.materialize_views([("latest_by_modified", views.latest_by_modified(cat)), ("portal_summary", views.portal_summary(cat))], stored)
    later = catalog_of(spark, cat.raw_records.collect() + [record(20, "N1", "ds-new", 30, 20, 1, theme=["Water"])])
    lines = found(reports.publish_reports(later, stored, str(tmp_path / "reports")), "report", "rank", "name", "value")
    assert {line[2:] for line in lines if line[0] == "statistics"} == STATISTICS
    assert {line[1:] for line in lines if line[0] == "top_theme"} == {(1, "Water", 2), (2, "Health", 1)}
    assert {line[1:] for line in lines if line[0] == "top_platform"} == {(1, None, 2), (2, "Catalogix", 1)}


def test_lists_repeat_for_every_portal_name_on_which_a_version_is_latest(spark):
    file = ("a file", "u", "d", "CSV", None, "csv")
    own = dict(theme=["Water", "Air"], keyword=["k", "k"], distribution=[file])
    cat = catalog_of(spark, [record(1, "X1", "ds-x", 10, 0, 1, **own), record(2, "X1", "ds-x", 30, 0, 1, **own),
                             record(3, "X0", "ds-x", 10, 1, 0, theme=["Old"])])
    latest = views.latest_winners(cat)
    assert found(views.collected_names(cat.themes, "theme", latest, "themes"), "identifier", "themes") == {("X1", ("Air", "Air", "Water", "Water"))}
    assert found(views.collected_names(cat.keywords, "keyword", latest, "keywords"), "identifier", "keywords") == {("X1", ("k", "k"))}
    files = views.collected_distributions(cat, latest).collect()
    assert len(files) == 1 and [d["title"] for d in files[0][1]] == ["a file", "a file"] and "extension" not in files[0][1][0].asDict()


def test_chains_with_gaps_and_overlaps(spark, cat):
    assert analysis.version_chain_check(cat).isEmpty()
    broken = catalog_of(spark, [record(1, "G1", "ds-g", 10, 0, 1), record(2, "G2", "ds-g", 10, 5, 2, lower=7), record(3, "G3", "ds-g", 10, 10, 3, lower=8)])
    assert found(analysis.version_chain_check(broken), "portal_id", "portal_dataset_id", "identifier", "next_identifier", "kind") == {
        (10, "ds-g", "G1", "G2", "gap"), (10, "ds-g", "G2", "G3", "overlap")}


def test_mirrors_conflicts_and_disagreements(cat):
    assert found(analysis.mirrored_datasets(cat), "identifier", "portal_ids", "portal_count") == {("A1", (10, 20), 2)}
    assert found(analysis.identifier_conflicts(cat), "identifier", "records", "variants", "kept_seq") == {("A1", 2, 2, 1)}
    assert found(analysis.latest_disagreements(cat), "portal_id", "portal_dataset_id", "by_version", "by_modified") == {(10, "ds-a", "A3", "A2")}
    assert found(reports.dictionary_case_variants(cat), "dictionary", "label", "variants", "n") == {("keyword", "Open Data", ("Open Data", "open data"), 2)}
    assert found(new_version_flags(cat.valid_records), "seq", "is_new") == {(1, True), (2, True), (3, False), (4, True), (5, True), (8, True)}
