"""Ingest, views and reports over a small hand-built catalog."""

from __future__ import annotations

from catalog_rows import small_catalog, ts

from vercat.plans import datasets as ds
from vercat.plans import reports, views


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: [(v is not None, v) for v in t])


def test_rejects_carry_every_reason(spark):
    cat = small_catalog(spark)
    assert rows(cat.rejects, "seq", "errors") == [(6, ["bad_raw"]), (7, ["unknown_portal"])]


def test_first_record_wins_and_resends_only_add_links(spark):
    cat = small_catalog(spark)
    versions = {r["identifier"]: r for r in cat.dataset.collect()}
    assert sorted(versions) == ["A1", "A2", "A3", "B1", "C1"]
    assert versions["A1"]["title"] == "Title A1"
    assert versions["B1"]["portal_dataset_id"] == "Same Title"
    assert sorted(r["id"] for r in versions.values()) == [1, 2, 3, 4, 5]
    assert rows(cat.links, "identifier", "portal_id") == [
        ("A1", 10), ("A1", 20), ("A2", 10), ("A3", 10), ("B1", 20)]


def test_periods_slot_late_versions_into_chain(spark):
    periods = {r["identifier"]: tuple(r["version_period"]) for r in small_catalog(spark).periods.collect()}
    assert periods["A1"] == (ts(0), ts(5))
    assert periods["A3"] == (ts(5), ts(10))
    assert periods["A2"] == (ts(10), None)
    assert periods["C1"] == (ts(3), None)


def test_dictionaries_are_exact_and_deduplicated(spark):
    cat = small_catalog(spark)
    assert rows(cat.keywords, "identifier", "keyword") == [("A1", "Open Data"), ("A1", "open data")]
    assert rows(cat.publishers, "identifier", "publisher") == [("A1", "City"), ("A2", " city")]
    assert rows(cat.distributions, "identifier", "position") == [("A1", 0), ("A1", 1), ("A1", 2)]
    null_row = [r for r in cat.distributions.collect() if r["position"] == 1][0]
    assert null_row["title"] is None and null_row["access_url"] is None
    assert len({r["coverage_id"] for r in cat.coverage_ids.collect()}) == 1


def test_latest_views_group_by_name_and_by_id(spark):
    cat = small_catalog(spark)
    by_version = rows(views.latest_by_version(views.enrich_datasets(cat)), "portal", "portal_dataset_id", "identifier")
    assert by_version == [(None, "ds-c", "C1"), ("Metro Portal", "Same Title", "B1"), ("Metro Portal", "ds-a", "A3")]
    by_modified = rows(views.latest_by_modified(cat), "portal_dataset_id", "portal_id", "identifier")
    assert by_modified == [("Same Title", 20, "B1"), ("ds-a", 10, "A2"), ("ds-a", 20, "A1"), ("ds-c", None, "C1")]


def test_documents_have_empty_arrays_never_null(spark):
    docs = {(r["portal"], r["identifier"]): r for r in views.latest_dataset_documents(small_catalog(spark)).collect()}
    c1 = docs[(None, "C1")]
    assert c1["version_history"] == [] and c1["keyword"] == [] and c1["distribution"] == []
    a3 = docs[("Metro Portal", "A3")]
    assert [h["identifier"] for h in a3["version_history"]] == ["A3", "A2", "A1", "A1"]


def test_reports_merge_case_variants_and_keep_null_groups(spark):
    cat = small_catalog(spark)
    assert rows(reports.top_keywords(cat), "name", "dataset_count", "portal_count", "rank") == [("Open Data", 2, 1, 1)]
    publishers = rows(reports.top_publishers(cat), "publisher", "name", "dataset_count")
    assert publishers == [(None, None, 2), (" city", " City", 1), ("City", "City", 1)]
    summary = {r["portal_id"]: (r["dataset_count"], r["region"]) for r in views.portal_summary(cat).collect()}
    assert summary == {10: (1, "Town"), 20: (2, None), 30: (None, "Newtown")}


def test_late_arrivals_count_earlier_arrivals_with_later_modified(spark):
    from vercat.plans import analysis
    got = rows(analysis.late_arrivals(small_catalog(spark)), "portal_id", "portal_dataset_id", "identifier",
               "modified", "newer_versions")
    assert got == [(10, "ds-a", "A3", ts(5), 1)]


def test_snapshot_rules(spark):
    from vercat.plans.validation import snapshot_errors
    from vercat.schemas import PORTAL_SNAPSHOT
    # Made-up legacy snapshot rows, one per rule, plus rows that must pass.
    snaps = [
        (1, 10, (ts(0), ts(5)), 3, ['{"name": "a", "count": 1}', '"bare"'], [], None),
        (2, 10, None, None, None, None, None),
        (3, 99, (ts(5), ts(1)), 1, [], [], []),
        (4, None, (ts(5), ts(5)), 1, ["{'bad': 1}"], [], ['{"name": "p"} extra']),
        (5, 10, (None, None), 0, [], ["[1, 2]"], []),
    ]
    df = spark.createDataFrame(snaps, PORTAL_SNAPSHOT)
    portals = spark.createDataFrame([(10,)], "portal_id long")
    got = rows(snapshot_errors(df, portals), "id", "errors")
    assert got == [(2, ["missing_dataset_count", "missing_period"]), (3, ["bad_period", "unknown_portal"]),
                   (4, ["bad_element"])]


def test_portal_ingest_creates_locations_for_later_rows(spark):
    from vercat.plans.portals import ingest_portals, parse_location_files
    from vercat.schemas import LOCATION_FILE, PORTAL_RECORD
    point = '{"type": "Point", "coordinates": [%s]}'
    portals = [
        (1, "A", "https://a/", "", "P", "Known", None),
        (2, "B", "https://b/", None, "p", "New Place", point % "1, 2, 3"),
        (3, "C", "https://c/", None, None, "New Place", point % "9, 9"),
        (4, "D", "https://d/", None, None, None, point % "4, 5"),
        (5, "E", None, None, None, "Known", None),
        (6, "F", "https://f/", None, None, "Nowhere", None),
    ]
    files = [("Known.geojson", '{"type":"FeatureCollection","features":[{"type":"Feature","geometry":'
                               '{"type":"Point","coordinates":[7,8]},"properties":{"name":"Known"}}]}')]
    locations, _ = parse_location_files(spark.createDataFrame(files, LOCATION_FILE))
    result = ingest_portals(spark.createDataFrame(portals, PORTAL_RECORD),
                            spark.createDataFrame([("P", "https://p/")], "name string, url string"), locations)
    got = {r["portal_id"]: (r["platform"], r["location_name"], r["location_point"]) for r in result["portal"].collect()}
    assert got == {1: ("P", "Known", [7.0, 8.0]), 2: (None, "New Place", [1.0, 2.0]),
                   3: (None, "New Place", [1.0, 2.0]), 4: (None, None, [4.0, 5.0]), 6: (None, None, None)}
    assert rows(result["rejects"], "portal_id", "reason") == [(5, "missing_url")]


def test_content_of_records_is_sorted_only_to_find_copies(spark):
    schema = "seq long, " + ", ".join(f"{c} string" for c in ds.CONTENT_COLUMNS)
    rows = [(seq, None, f"t{seq}", *[None] * (len(ds.CONTENT_COLUMNS) - 2)) for seq in (1, 2, 2, 3, 3, 3, 4)]
    records = spark.createDataFrame(rows, schema)
    firsts = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "identifier string, first_seq long")
    for copied in (None, spark.createDataFrame([(2,), (3,)], "seq long")):
        found = ds.first_records(records, firsts, copied)
        assert sorted((r.identifier, r.first_seq, r.portal_dataset_id) for r in found.collect()) == [("a", 1, "t1"), ("b", 2, "t2"), ("c", 3, "t3")]
    unique = ds.first_records(records.where("seq IN (1, 4)"), firsts, spark.createDataFrame([], "seq long"))
    plan = unique._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
