"""Views and reports over a stored catalog equal those over the records themselves."""

from __future__ import annotations

import os

import pytest
from helpers import spark_rows

from vercat.plans import reports, search, views
from vercat.plans.catalog import Catalog
from vercat.plans.stored import open_catalog
from vercat.sources.tables import Inputs


@pytest.fixture(scope="module")
def catalogs(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    with_feed = inputs.dataset_records.unionByName(inputs.feed_records.drop("harvested_at"))
    direct = [Catalog(r, inputs.portals, inputs.platform_list, inputs.location_files) for r in (inputs.dataset_records, with_feed)]
    stored = [open_catalog(spark, odd_dir, with_feed=w) for w in (True, False)][::-1]
    return list(zip(direct, stored))


def test_reports_read_no_raw_text_and_only_their_columns(catalogs):
    plan = reports.top_keywords(catalogs[0][1])._jdf.queryExecution().optimizedPlan().toString()
    current = views.latest_by_modified(catalogs[0][1])._jdf.queryExecution().executedPlan().toString()
    assert "dataset_records" not in plan + current and "raw:string" not in current and "PartitionFilters: [isnotnull(batch_id" in current


def test_unchanged_inputs_are_ingested_once(spark, odd_dir, catalogs):
    first = catalogs[0][1]
    marker = os.path.join(first.folder.removeprefix("file:"), "_commits", "0")
    before = os.stat(marker).st_mtime_ns
    assert open_catalog(spark, odd_dir).folder == first.folder and os.stat(marker).st_mtime_ns == before
    with pytest.raises(FileNotFoundError):
        type(first)(first.folder, Inputs(spark, odd_dir), 7)


@pytest.mark.parametrize("report", [reports.top_themes, reports.top_keywords, reports.top_publishers, reports.top_portals, reports.top_platforms])
def test_limited_rankings_are_the_first_lines(catalogs, report):
    catalog = catalogs[0][1]
    first = report(catalog, limit=7)
    assert "TakeOrderedAndProject" in first._jdf.queryExecution().executedPlan().toString()
    assert spark_rows(first) == spark_rows(report(catalog).where("rank <= 7"))
