"""Exported lines read back, and counts kept over a stream of harvested records."""

from __future__ import annotations

import datetime as dt

from catalog_rows import RECORDS
from helpers import spark_rows

from vercat.schemas import FEED_RECORD
from vercat.session import prepare
from vercat.streaming import monitor


def test_monitor_counts_do_not_depend_on_batches(spark, tmp_path):
    prepare(spark)
    portal_ids = spark.createDataFrame([(10,), (20,)], "portal_id bigint")
    known = spark.createDataFrame([("A1",)], "identifier string")
    rows = [(*r, dt.datetime(2024, 1, 1 + i % 2, 23, 59)) for i, r in enumerate(sorted(RECORDS, key=lambda r: r[0]))]
    rows = list({r[0]: r for r in rows}.values())
    frame = lambda part: spark.createDataFrame(part, FEED_RECORD)
    splits = {"once": [rows], "parts": [rows[:2], rows[1:5], rows[5:] + rows[:1]], "backwards": [rows[4:], rows[:4]]}
    results = {}
    for name, parts in splits.items():
        out = str(tmp_path / name)
        for n, part in enumerate(parts):
            monitor.count_batch(frame(part), portal_ids, known, out, n)
        monitor.count_batch(frame(parts[-1]), portal_ids, known, out, len(parts) - 1)  # a replay changes nothing
        monitor.count_batch(frame([]), portal_ids, known, out, len(parts))
        results[name] = spark_rows(monitor.read_harvest_monitor(spark, out))
    assert results["once"] == results["parts"] == results["backwards"]
    totals = monitor.read_harvest_monitor(spark, str(tmp_path / "once")).groupBy().sum("records", "rejected", "new_versions").first()
    rejected = sum("BAD" in r for r in rows)
    valid = {r[1] for r in rows if "BAD" not in r}
    assert totals[0] == len(rows) and totals[1] >= rejected and 0 < totals[2] <= len(valid - {"A1"})
