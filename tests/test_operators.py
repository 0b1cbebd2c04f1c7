"""Generic operators on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from vercat.operators.graph import connected_components, star_edges
from vercat.operators.ids import assign_ids, rank_rows
from vercat.operators.latest import top_per_group
from vercat.operators.periods import close_periods, contains, overlaps

T0 = dt.datetime(2020, 1, 1)


def ts(days):
    return None if days is None else T0 + dt.timedelta(days=days)


def test_top_per_group_picks_greatest_tuple_with_ties_and_null_keys(spark):
    rows = [("a", 1, 5, "x"), ("a", 1, 7, "y"), ("a", 0, 9, "z"), (None, 3, 1, "n1"), (None, 3, 2, "n2"),
            ("b", None, 1, "b1"), ("b", 0, 0, "b2")]
    df = spark.createDataFrame(rows, "g string, v int, s int, payload string")
    got = {r["g"]: r["payload"] for r in top_per_group(df, ["g"], [F.col("v"), F.col("s")], ["payload"]).collect()}
    assert got == {"a": "y", None: "n2", "b": "b2"}


def test_assign_ids_is_consecutive_and_independent_of_partitioning(spark):
    names = [f"k{random.Random(i).randint(0, 10**6):07d}-{i}" for i in range(300)] + ["", " a", "Z", "é"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    expected = {n: 41 + i + 1 for i, n in enumerate(sorted(names, key=lambda s: s.encode("utf-8")))}
    for parts in (1, 3, 17):
        got = assign_ids(df.repartition(parts), ["name"], 41, num_partitions=parts)
        assert {r["name"]: r["id"] for r in got.collect()} == expected


def test_rank_rows_orders_descending_with_ties_broken(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1), ("d", 5)], "name string, n long")
    got = rank_rows(df, [F.col("n").desc(), F.col("name").asc()])
    assert {r["name"]: r["rank"] for r in got.collect()} == {"d": 1, "a": 2, "b": 3, "c": 4}


def test_close_periods_across_chains_late_arrivals_and_ties(spark):
    # Chain (d, 1): v1 (day 0), v2 (day 10), v3 arrives late but sits between (day 5).
    # v4 ties v5 on modified; v6 has no portal; v7 is on two chains with different successors.
    versions = [
        ("v1", "d", ts(0), 1, (ts(0), ts(100))),
        ("v2", "d", ts(10), 2, (ts(10), None)),
        ("v3", "d", ts(5), 3, (ts(5), None)),
        ("v4", "e", ts(20), 1, (ts(20), None)),
        ("v5", "e", ts(20), 2, (ts(20), None)),
        ("v6", "f", ts(1), 1, (ts(1), ts(2))),
        ("v7", "g", ts(0), 1, (None, None)),
        ("v8", "g", ts(30), 2, (ts(30), None)),
        ("v9", "g", ts(8), 2, (ts(8), None)),
    ]
    links = [("v1", 1), ("v2", 1), ("v3", 1), ("v4", 2), ("v5", 2), ("v7", 3), ("v8", 3), ("v7", 4), ("v9", 4)]
    vdf = spark.createDataFrame(versions, "identifier string, portal_dataset_id string, modified timestamp, "
                                          "version int, version_period struct<lower:timestamp,upper:timestamp>")
    ldf = spark.createDataFrame(links, "identifier string, portal_id long")
    got = {r["identifier"]: (r["version_period"]["lower"], r["version_period"]["upper"])
           for r in close_periods(vdf, ldf).collect()}
    assert got == {
        "v1": (ts(0), ts(5)), "v3": (ts(5), ts(10)), "v2": (ts(10), None),
        "v4": (ts(20), ts(20)), "v5": (ts(20), None),
        "v6": (ts(1), ts(2)),
        "v7": (None, ts(8)), "v8": (ts(30), None), "v9": (ts(8), None),
    }


def test_contains_and_overlaps_on_boundaries(spark):
    periods = [(ts(0), ts(10)), (None, ts(10)), (ts(10), None), (ts(5), ts(5)), (None, None)]
    df = spark.createDataFrame([(p,) for p in periods], "p struct<lower:timestamp,upper:timestamp>")
    t10 = F.lit(ts(10)).cast("timestamp")
    rows = df.select(contains(F.col("p"), t10).alias("c"),
                     overlaps(F.col("p"), F.lit(ts(10)).cast("timestamp"), F.lit(ts(20)).cast("timestamp")).alias("o"))
    got = [(r["c"], r["o"]) for r in rows.collect()]
    assert got == [(False, False), (False, False), (True, True), (False, False), (True, True)]


def test_connected_components_without_all_pairs(spark):
    memberships = [("x", 5), ("x", 3), ("y", 3), ("y", 9), ("z", 7), ("z", 8), ("w", 11)]
    df = spark.createDataFrame(memberships, "grp string, node long")
    comps = connected_components(star_edges(df, "grp", "node"))
    got = {r["node"]: r["component"] for r in comps.collect()}
    assert got == {3: 3, 5: 3, 9: 3, 7: 7, 8: 7}


def test_connected_components_of_a_long_chain(spark):
    chain = spark.range(1, 301).selectExpr("id src", "id + 1 dst")
    found = connected_components(chain).collect()
    assert len(found) == 301 and {r["component"] for r in found} == {1}
    assert connected_components(chain.limit(0)).count() == 0


def test_previous_values_across_partitions_with_a_hot_key(spark):
    from vercat.operators.sequence import previous_values
    # Key 1 holds most rows, so it is cut across many partitions; key None is a group too.
    rows = [(1, i, i * 10) for i in range(200)] + [(2, 5, 1), (2, 3, 2), (None, 1, 7), (None, 2, 8), (3, None, 4),
                                                    (3, 0, 5)]
    df = spark.createDataFrame(rows, "k long, t long, v long")
    for parts in (1, 4, 13):
        got = {(r["k"], r["t"]): r["previous_v"]
               for r in previous_values(df, ["k"], [F.col("t")], ["v"], num_partitions=parts).collect()}
        expected = {(1, i): (None if i == 0 else (i - 1) * 10) for i in range(200)}
        expected.update({(2, 3): None, (2, 5): 2, (None, 1): None, (None, 2): 7, (3, None): None, (3, 0): 4})
        assert got == expected


def test_next_values_across_partitions_with_a_hot_key(spark):
    from vercat.operators.sequence import next_values
    rows = [(1, i, i * 10) for i in range(200)] + [(2, 5, 1), (2, 3, 2), (None, 1, 7), (None, 2, 8), (3, None, 4),
                                                    (3, 0, 5)]
    df = spark.createDataFrame(rows, "k long, t long, v long")
    for parts in (1, 4, 13):
        got = {(r["k"], r["t"]): r["next_v"]
               for r in next_values(df, ["k"], [F.col("t")], ["v"], num_partitions=parts).collect()}
        expected = {(1, i): (None if i == 199 else (i + 1) * 10) for i in range(200)}
        expected.update({(2, 3): 1, (2, 5): None, (None, 1): 8, (None, 2): None, (3, None): 5, (3, 0): None})
        assert got == expected


def test_top_per_group_with_one_hot_group(spark):
    # A third of the rows share one key; the winner is still found by partial aggregation.
    hot = [("hot", i % 97, i, f"h{i}") for i in range(3000)]
    cold = [(f"k{i}", i % 5, i, f"c{i}") for i in range(6000)]
    df = spark.createDataFrame(hot + cold, "g string, v int, s int, payload string").repartition(11)
    got = {r["g"]: r["payload"] for r in top_per_group(df, ["g"], [F.col("v"), F.col("s")], ["payload"]).collect()}
    best_hot = max(hot, key=lambda r: (r[1], r[2]))
    assert got["hot"] == best_hot[3]
    assert len(got) == 6001 and got["k7"] == "c7"
