"""Joins through cells of time equal comparing everything with everything. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from vercat.operators.intervals import overlapping_periods, periods_at

T0 = dt.datetime(2020, 1, 1)
FIRST, LAST = dt.datetime(1, 1, 2), dt.datetime(9999, 12, 30)
PERIOD = "struct<lower:timestamp,upper:timestamp>"


def some_time(rng: random.Random) -> dt.datetime | None:
    """Often the same few instants, so that bounds meet; now and then none or an extreme one."""
    kind = rng.random()
    if kind < 0.1:
        return None
    if kind < 0.15:
        return rng.choice([FIRST, LAST])
    return T0 + (dt.timedelta(days=rng.randrange(-9, 9)) if kind < 0.5 else dt.timedelta(microseconds=rng.randrange(-10**13, 10**13)))


def some_period(rng: random.Random) -> tuple:
    lower, upper = some_time(rng), some_time(rng)
    return (upper, lower) if lower and upper and lower > upper and rng.random() < 0.9 else (lower, upper)


def empty(p: tuple) -> bool:
    return None not in p and p[0] >= p[1]


def holds(p: tuple, t: dt.datetime) -> bool:
    return not empty(p) and (p[0] is None or p[0] <= t) and (p[1] is None or t < p[1])


def overlap(p: tuple, q: tuple) -> bool:
    return not empty(p) and not empty(q) and (p[0] is None or q[1] is None or p[0] < q[1]) and (q[0] is None or p[1] is None or q[0] < p[1])


def rows_of(rng: random.Random, n: int, make) -> list[tuple]:
    """Half of the rows have key 1; some have none; the last row stands there twice."""
    rows = [(rng.choice([1, 1, 1, 2, 3, None]), i, make(rng)) for i in range(n)]
    return rows + rows[-1:]


def test_periods_at_any_instants(spark):
    rng = random.Random(8)
    periods, instants = rows_of(rng, 250, some_period), rows_of(rng, 120, some_time)
    left, right = spark.createDataFrame(instants, "k long, i long, t timestamp"), spark.createDataFrame(periods, f"k long, p long, period {PERIOD}")
    expected = Counter((i, p) for k, i, t in instants for k2, p, span in periods if k is not None and k == k2 and t and holds(span, t))
    assert Counter((r["i"], r["p"]) for r in periods_at(left, right, "k", "t").collect()) == expected and len(expected) > 1000
    assert periods_at(left.limit(0), right, "k", "t").count() == 0


def test_overlaps_with_any_ranges(spark):
    rng = random.Random(9)
    periods, ranges = rows_of(rng, 250, some_period), rows_of(rng, 120, some_period)
    left, right = spark.createDataFrame(ranges, f"k long, i long, span {PERIOD}"), spark.createDataFrame(periods, f"k long, p long, period {PERIOD}")
    expected = Counter((i, p) for k, i, span in ranges for k2, p, other in periods if k is not None and k == k2 and overlap(span, other))
    assert Counter((r["i"], r["p"]) for r in overlapping_periods(left, right, "k", "span").collect()) == expected and len(expected) > 1000
