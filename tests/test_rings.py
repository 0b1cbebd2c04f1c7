"""Self-crossing rings of any length. All shapes are made up."""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import functions as F

from vercat.functions import geo
from vercat.operators.rings import crossing_rings
from vercat.plans.datasets import clean_coverages, normalize_geometries


def round_ring(rng: random.Random, n: int, rough: float) -> list[list[float]]:
    """A ring around the origin with bays as deep as ``rough``: it never crosses itself."""
    return [[r * math.cos(2 * math.pi * i / n), r * math.sin(2 * math.pi * i / n)]
            for i in range(n) for r in [7 + math.sin(20 * math.pi * i / n) + rng.uniform(0, rough)]]


def test_grid_cells_find_what_all_pairs_find(spark):
    rng = random.Random(4)
    on_grid = [[[float(rng.randrange(6)), float(rng.randrange(6))] for _ in range(rng.randrange(4, 7))] for _ in range(300)]
    spread = [[[rng.uniform(-1, 1) * 10 ** rng.randrange(-3, 3) for _ in "xy"] for _ in range(rng.randrange(4, 7))] for _ in range(300)]
    rings = on_grid + spread + [round_ring(rng, 40, 4) for _ in range(20)]
    shapes = spark.createDataFrame([(i, [[r + r[:1]]]) for i, r in enumerate(rings)] + [(-1, None)], f"k long, mp {geo.MULTIPOLYGON_TYPE}")
    shapes = shapes.select("k", geo.canonical_multipolygon(F.col("mp")).alias("mp"))
    expected = {r["k"] for r in shapes.where(geo.multipolygon_crosses_itself(F.col("mp"))).collect()}
    assert {r["k"] for r in crossing_rings(shapes, "k", "mp").collect()} == expected
    assert 100 < len(expected) < 550


def test_a_coastline_of_a_hundred_thousand_vertices(spark):
    simple = round_ring(random.Random(6), 100_000, 0.002)
    crossed = simple[:50_000] + [simple[50_002], simple[50_001], simple[50_000]] + simple[50_003:]
    texts = [json.dumps({"type": "Polygon", "coordinates": [r + r[:1]]}) for r in (simple, crossed, simple[:3])]
    found = clean_coverages(normalize_geometries(spark.createDataFrame([(t,) for t in texts], "spatial string")))
    assert {r["spatial"]: r["status"] for r in found.select("spatial", "status").collect()} == dict(zip(texts, ["valid", "invalid", "valid"]))
