"""Self-crossing test for polygon rings of any length.

Comparing every edge of a ring with every other is fine for a rectangle, not for
a coastline. Here edges meet only inside cells of a grid. An edge is at home in
the cells, as wide as the edge is long, that its bounding box touches: four at
most. Each shorter edge visits the cells of that width that it touches. Two
edges that touch have a point in common, and so the cell around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vercat.functions import geo

#: A cell of level n is 2^n degrees wide; edges shorter or longer than these widths use the nearest level.
LEVELS = (-40, 30)

EDGES_OF_RING = """
transform(_ring, (p, i) -> named_struct(
    'i', i, 'a', p, 'b', element_at(_ring, (i + 1) % size(_ring) + 1)))"""

WITH_LEVEL = f"""
transform(_edges, e -> named_struct('i', e.i, 'a', e.a, 'b', e.b, 'level', CAST(greatest({LEVELS[0]}, least({LEVELS[1]},
    ceil(log2(greatest(abs(e.a[0] - e.b[0]), abs(e.a[1] - e.b[1])))))) AS INT)))"""


def _in_cells(edges: DataFrame) -> DataFrame:
    """One row per cell of ``_level`` that the bounding box of ``_edge`` touches."""
    for axis, name in enumerate(("_cx", "_cy")):
        ends = [F.floor(F.expr(f"{pick}(_edge.a[{axis}], _edge.b[{axis}]) / pow(2, _level)")) for pick in ("least", "greatest")]
        edges = edges.withColumn(name, F.explode(F.sequence(*ends)))
    return edges


def crossing_rings(shapes: DataFrame, key: str, polygons: str, longer_than: int = 0) -> DataFrame:
    """Distinct ``key`` of the shapes with a ring in which two edges touch that are not neighbours.

    ``polygons`` holds MultiPolygons in canonical form. Only rings with more
    than ``longer_than`` vertices are tested. Null shapes never cross. The work grows with the number of
    edges and of their different lengths; only long edges that lie
    side by side in great number are still compared with each other.
    """
    rings = (shapes.select(F.col(key).alias("_key"), F.posexplode(F.flatten(polygons)).alias("_no", "_ring"))
             .where(F.size("_ring") > max(longer_than, 3)))
    edges = (rings.select("_key", "_no", F.size("_ring").alias("_n"), F.expr(EDGES_OF_RING).alias("_edges"))
             .withColumn("_edges", F.expr(WITH_LEVEL))
             .withColumn("_levels", F.expr("array_distinct(transform(_edges, e -> e.level))"))
             .select("_key", "_no", "_n", "_levels", F.explode("_edges").alias("_edge")))
    home = _in_cells(edges.withColumn("_level", F.col("_edge.level"))).withColumnRenamed("_edge", "_home").drop("_levels", "_n")
    visits = _in_cells(edges.withColumn("_level", F.explode(F.expr("filter(_levels, l -> l >= _edge.level)"))))
    met = visits.drop("_levels").join(home, ["_key", "_no", "_level", "_cx", "_cy"])
    e, h = F.col("_edge"), F.col("_home")
    apart = F.abs(e["i"] - h["i"]).between(2, F.col("_n") - 2)
    return (met.where(apart & geo.segments_touch(e["a"], e["b"], h["a"], h["b"]))
            .select(F.col("_key").alias(key)).distinct())
