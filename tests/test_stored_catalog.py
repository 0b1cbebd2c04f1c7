"""A catalog stored in several runs, and the operators that diagnostics and place search rest on."""

from __future__ import annotations

import random
from types import SimpleNamespace

from catalog_rows import LOCATION_FILES, PLATFORMS, PORTALS, RECORDS, SQUARE, record
from helpers import spark_rows

from vercat.functions import geo
from vercat.operators.sequence import earlier_greater_counts
from vercat.plans import places
from vercat.plans.places import covering_shapes
from vercat.plans.stored import StoredCatalog
from vercat.schemas import DATASET_RECORD, LOCATION_FILE, PLATFORM_CSV, PORTAL_RECORD
from vercat.streaming import ingest

from pyspark.sql import functions as F

TABLES = {
    "versions": ingest.VERSION_SCHEMA, "links": ingest.LINK_SCHEMA, "rejects": "seq bigint, errors array<string>",
    "keywords": "identifier string, keyword string", "themes": "identifier string, theme string",
    "publishers": "identifier string, publisher string", "coverage_links": "identifier string, shape_key string",
    "distributions": "identifier string, position int, title string", "names": "kind string, name string",
    "coverages": "shape_key string, first_seq bigint, id bigint",
}


def test_several_runs_store_the_same_catalog_as_one(spark, tmp_path):
    portal_ids = spark.createDataFrame([(10,), (20,)], "portal_id bigint")
    once, parts = str(tmp_path / "once"), str(tmp_path / "parts")
    frame = lambda rows: spark.createDataFrame(rows, DATASET_RECORD)
    ingest.ingest_dataset_batch(frame(RECORDS), portal_ids, once, 0)
    rejected = [r for r in RECORDS if "BAD" in r]
    for n, rows in enumerate([rejected, RECORDS[:3], RECORDS[3:]]):  # the first run stores no version
        ingest.ingest_dataset_batch(frame(rows), portal_ids, parts, n)
    for table, schema in TABLES.items():
        stored = [ingest.read_batches(spark, out, table, schema).drop(ingest.BATCH).distinct() for out in (once, parts)]
        assert spark_rows(stored[0]) == spark_rows(stored[1]), table
    assert spark_rows(ingest.read_dataset_versions(spark, once)) == spark_rows(ingest.read_dataset_versions(spark, parts))

    changes = {r["identifier"]: (r["is_new"], r["new_portals"]) for r in ingest.batch_changes(spark, parts, 2).collect()}
    assert changes == {"A1": (False, 1), "A3": (True, 1), "B1": (True, 1), "C1": (True, 0)}
    ingest.ingest_dataset_batch(frame(RECORDS), portal_ids, parts, 3)
    assert ingest.batch_changes(spark, parts, 3).isEmpty()


def test_a_first_run_takes_all_chains_without_looking_for_them(spark, tmp_path, monkeypatch):
    looked, find = [], ingest._touched_chains
    monkeypatch.setattr(ingest, "_touched_chains", lambda *tables: looked.append(1) or find(*tables))
    portal_ids = spark.createDataFrame([(10,), (20,)], "portal_id bigint")
    for n, rows in enumerate((RECORDS[:3], RECORDS[3:])):
        ingest.ingest_dataset_batch(spark.createDataFrame(rows, DATASET_RECORD), portal_ids, str(tmp_path), n)
        assert len(looked) == n


def test_many_new_links_close_all_chains_and_few_only_theirs(spark, tmp_path, monkeypatch):
    versions = spark.createDataFrame([(f"v{i}", f"d{i // 2}") for i in range(20)], "identifier string, portal_dataset_id string")
    links = spark.createDataFrame([(f"v{i}", 10) for i in range(20)], "identifier string, portal_id bigint")
    stored, new = links.where("identifier != 'v1'"), links.where("identifier = 'v1'")
    members, near, _ = ingest._touched_chains(versions, stored.unionByName(stored), new)
    assert {r[0] for r in members.collect()} == {r[0] for r in near.collect()} == {"v0", "v1"}
    members, near, all_links = ingest._touched_chains(versions, new, stored)
    assert members is None and near.count() == all_links.count() == 20

    portal_ids, periods = spark.createDataFrame([(10,), (20,)], "portal_id bigint"), []
    for times in (0, ingest.MANY_LINKS):  # none is ever many, then all are
        monkeypatch.setattr(ingest, "MANY_LINKS", times)
        for n, rows in enumerate((RECORDS[:3], RECORDS[3:])):
            ingest.ingest_dataset_batch(spark.createDataFrame(rows, DATASET_RECORD), portal_ids, f"{tmp_path}/{times}", n)
        periods.append(spark_rows(ingest.read_batches(spark, f"{tmp_path}/{times}", "periods", ingest.PERIOD_SCHEMA)))
    assert periods[0] == periods[1] and len(periods[0]) > 4


def test_places_look_only_at_datasets_with_a_matching_shape(spark, tmp_path, monkeypatch):
    looked, latest = [], places.latest_by_modified
    monkeypatch.setattr(places, "latest_by_modified", lambda cat: looked.append(
        {r[0] for r in cat.first_records.select("portal_dataset_id").collect()}) or latest(cat))
    # The newer version of ds-d has no coverage any more.
    rows = RECORDS + [record(20, "D1", "ds-d", 10, 1, 1, spatial=SQUARE), record(21, "D2", "ds-d", 10, 2, 2)]
    inside = LOCATION_FILES[0][1].replace("[7, 8]", "[0.5, 0.5]")
    inputs = SimpleNamespace(
        dataset_records=spark.createDataFrame(rows, DATASET_RECORD), portals=spark.createDataFrame(PORTALS, PORTAL_RECORD),
        platform_list=spark.createDataFrame(PLATFORMS, PLATFORM_CSV),
        location_files=spark.createDataFrame(LOCATION_FILES + [("Inside.geojson", inside)], LOCATION_FILE))
    ingest.ingest_dataset_batch(inputs.dataset_records, inputs.portals.select("portal_id"), str(tmp_path), 0)
    found = places.datasets_covering_places(StoredCatalog(str(tmp_path), inputs))
    assert sorted(map(tuple, found.collect())) == [("Inside.geojson", "A1", "Town", "Title A1"), ("Inside.geojson", "A2", "Town", "Title A2")]
    assert looked == [{"ds-a", "ds-d"}]


def test_earlier_greater_counts_with_a_hot_group(spark):
    draw = random.Random(5)
    rows = [("hot" if i % 3 else f"g{i % 7}", i, draw.randrange(60)) for i in range(400)]
    found = earlier_greater_counts(spark.createDataFrame(rows, "g string, at bigint, v bigint"), ["g"], "at", "v", "n")
    expected = {}
    for g, at, v in rows:
        n = sum(1 for g2, at2, v2 in rows if g2 == g and at2 < at and v2 > v)
        if n:
            expected[g, at, v] = n
    assert {(r["g"], r["at"], r["v"]): r["n"] for r in found.collect()} == expected


def test_shape_keys_ignore_direction_and_start(spark):
    slanted = [[0.3, 40.3], [1.8, 40.9], [3.3, 41.5], [2.0, 45.0]]
    twice_low = [[0.0, 0.0], [2.0, 1.0], [1.0, 2.0], [0.0, 0.0], [-0.0, 3.0], [3.0, 4.0]]
    for ring in (slanted, twice_low):
        turned = [r[i:] + r[:i] for r in (ring, ring[::-1]) for i in range(len(ring))]
        df = spark.createDataFrame([([[r + r[:1]]],) for r in turned], f"mp {geo.MULTIPOLYGON_TYPE}")
        assert df.select(geo.shape_key(geo.canonical_multipolygon(F.col("mp")))).distinct().count() == 1


def test_points_in_shapes_with_holes_and_edges(spark):
    ring = lambda a, b: [[a, a], [b, a], [b, b], [a, b]]
    shapes = [("holed", [[ring(0.0, 10.0), ring(4.0, 6.0)]]), ("far", [[ring(300.0, 301.0)], [ring(-9.0, -8.0)]])]
    points = [(5.0, 5.0), (4.0, 5.0), (10.0, 3.0), (1.0, 1.0), (-8.5, -8.5), (11.0, 3.0), (0.0, 0.0)]
    found = covering_shapes(spark.createDataFrame(points, "lon double, lat double"),
                            spark.createDataFrame(shapes, f"shape_key string, polygons {geo.MULTIPOLYGON_TYPE}"))
    assert {tuple(r) for r in found.collect()} == {
        (4.0, 5.0, "holed"), (10.0, 3.0, "holed"), (1.0, 1.0, "holed"), (0.0, 0.0, "holed"), (-8.5, -8.5, "far")}
