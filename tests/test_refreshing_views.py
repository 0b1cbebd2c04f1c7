"""Views refreshed after each part of a feed equal views computed anew."""

from __future__ import annotations

from helpers import spark_rows
from pyspark.sql import functions as F

from vercat.plans import refresh
from vercat.plans.stored import StoredCatalog, store_portals, stored_portals
from vercat.sinks.publish import read_published
from vercat.sources.tables import Inputs
from vercat.streaming import ingest

VIEWS = {"latest_by_modified": ["portal_dataset_id", "portal_id"], "portal_summary": ["portal_id"], "search_vectors": ["identifier"]}


def test_refresh_equals_full_computation(spark, odd_dir, tmp_path):
    inputs, folder, kept = Inputs(spark, odd_dir), str(tmp_path / "catalog"), str(tmp_path / "views")
    store_portals(inputs, folder)
    portals, feed = stored_portals(spark, folder).select("portal_id"), inputs.feed_records
    middle = feed.agg(F.percentile_approx("seq", 0.5)).first()[0]
    ingest.ingest_dataset_batch(inputs.dataset_records, portals, folder, 0)
    counts = refresh.store_views(StoredCatalog(folder, inputs), kept)
    assert {r["view_name"]: r["row_count"] for r in counts.collect()} == {v: read_published(spark, kept, v).count() for v in VIEWS}

    for batch, part in enumerate((feed.where(F.col("seq") <= middle), feed.where(F.col("seq") > middle)), 1):
        before = {v: read_published(spark, kept, v) for v in VIEWS}
        ingest.ingest_dataset_batch(part, portals, folder, batch)
        cat = StoredCatalog(folder, inputs)
        changes = {tuple(r) for r in refresh.refresh_views(cat, kept).collect()}
        anew = str(tmp_path / f"anew{batch}")
        refresh.store_views(cat, anew)
        for view in VIEWS:
            assert spark_rows(read_published(spark, kept, view)) == spark_rows(read_published(spark, anew, view)), view
        assert changes == expected_changes(before, {v: read_published(spark, anew, v) for v in VIEWS}) and len({c[0] for c in changes}) == 3
        assert refresh.refresh_views(cat, kept).isEmpty()


def expected_changes(before: dict, after: dict) -> set:
    """The differences between two complete sets of views, row by row."""
    out = set()
    old, new = ({(r["portal_dataset_id"], r["portal_id"]): r["identifier"] for r in v["latest_by_modified"].collect()} for v in (before, after))
    for dataset, portal in old.keys() | new.keys():
        a, b = old.get((dataset, portal)), new.get((dataset, portal))
        if a != b:
            out.add(("latest_by_modified", portal, dataset, b or a, "added" if a is None else "removed" if b is None else "changed"))
    old, new = ({r["portal_id"]: (r["dataset_count"], r["modified"]) for r in v["portal_summary"].collect()} for v in (before, after))
    out |= {("portal_summary", p, None, None, "changed") for p in old if old[p] != new[p]}
    old, new = ({r["identifier"] for r in v["search_vectors"].collect()} for v in (before, after))
    return out | {("search_vectors", None, None, i, "added") for i in new - old} | {("search_vectors", None, None, i, "removed") for i in old - new}
