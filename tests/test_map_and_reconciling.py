"""The coverage map and the datasets valid in a period equal plain counting. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

from vercat.functions import geo
from vercat.plans.places import cells_covered

PERIOD = "struct<lower:timestamp,upper:timestamp>"


def area_in_cell(ring: list, lon: int, lat: int) -> float:
    """Area that a ring shares with a cell: the ring is cut along each side of the cell in turn."""
    for axis, bound, sign in ((0, lon, 1), (0, lon + 1, -1), (1, lat, 1), (1, lat + 1, -1)):
        cut = []
        for a, b in zip(ring, ring[1:] + ring[:1]):
            da, db = sign * (a[axis] - bound), sign * (b[axis] - bound)
            if da >= 0:
                cut.append(a)
            if da * db < 0:
                cut.append([p + (q - p) * da / (da - db) for p, q in zip(a, b)])
        ring = cut
    return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:] + ring[:1]))) / 2


def test_cells_of_the_map(spark):
    rng = random.Random(3)
    box = lambda a, b, c, d: [[a, b], [a, d], [c, d], [c, b]]
    shapes = {"lake": [[box(0.0, 0.0, 9.0, 9.0), box(2.0, 2.0, 6.0, 5.5)]], "on the grid": [[box(3.0, 3.0, 4.0, 4.0)]],
              "two": [[box(0.5, 0.5, 2.5, 0.7)], [box(1.5, 0.1, 7.0, 2.0)]], "beyond": [[box(-185.0, 88.5, -178.0, 95.0)]],
              "diamond": [[[[-3.0, 0.0], [0.0, 3.0], [3.0, 0.0], [0.0, -3.0]]]]}
    shapes |= {f"triangle {i}": [[[[rng.uniform(-9, 12), rng.uniform(-9, 12)] for _ in range(3)]]] for i in range(30)}
    rows = [(k, mp, n) for n, (k, mp) in enumerate(shapes.items(), 1)]
    expected = {}
    for _, mp, n in rows:
        for lon, lat in [(x, y) for x in range(-12, 14) for y in range(-12, 14)] + [(x, y) for x in range(-180, -175) for y in range(85, 90)]:
            if any(area_in_cell(p[0], lon, lat) - sum(area_in_cell(h, lon, lat) for h in p[1:]) > 1e-12 for p in mp):
                expected[lon, lat] = expected.get((lon, lat), 0) + n
    schema = f"shape_key string, polygons {geo.MULTIPOLYGON_TYPE}, datasets long"
    assert {(r["lon"], r["lat"]): r["datasets"] for r in cells_covered(spark.createDataFrame(rows, schema)).collect()} == expected
    world = cells_covered(spark.createDataFrame([("world", [[box(-180.0, -90.0, 180.0, 90.0)]], 2)], schema))
    assert world.count() == 64_800 and world.where("datasets != 2").isEmpty()
