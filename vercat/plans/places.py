"""Datasets by place: which coverages contain which location points, and how many cover each part of the map."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vercat.functions import geo
from vercat.plans.catalog import Catalog
from vercat.plans.stored import StoredCatalog
from vercat.plans.views import latest_by_modified
from vercat.session import materialize, narrow

#: A cell of level n is 2^n degrees wide. The levels run from far below a metre to beyond any valid coordinate.
LEVELS = range(-20, 31)


def _axis(ring, i: int):
    return F.transform(ring, lambda p: p[i])


def covering_shapes(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Distinct ``(lon, lat, shape_key)`` where a shape contains a point.

    ``points`` holds ``lon, lat``; ``shapes`` holds ``shape_key, polygons`` in
    canonical form. Every polygon goes to the cells, of the level as wide as
    itself, that its bounding box touches, which are four at most; every point goes to its cell on every
    level. So an equi-join on the cell replaces the comparison of all points
    with all shapes.
    """
    outer = F.col("polygon")[0]
    boxed = shapes.select("shape_key", F.explode("polygons").alias("polygon")).select(
        "shape_key", "polygon", F.array_min(_axis(outer, 0)).alias("x0"), F.array_max(_axis(outer, 0)).alias("x1"),
        F.array_min(_axis(outer, 1)).alias("y0"), F.array_max(_axis(outer, 1)).alias("y1"))
    width = F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"))
    level = F.greatest(F.least(F.ceil(F.log2(width)), F.lit(LEVELS[-1])), F.lit(LEVELS[0])).cast("int")
    cells = boxed.withColumn("level", level)
    for axis in "xy":
        low, high = [F.floor(F.expr(f"{axis}{end} / pow(2, level)")) for end in (0, 1)]
        cells = cells.withColumn(f"c{axis}", F.explode(F.sequence(low, high)))
    placed = (points.select("lon", "lat").distinct().withColumn("level", F.explode(F.array(*map(F.lit, LEVELS))))
              .withColumn("cx", F.floor(F.expr("lon / pow(2, level)"))).withColumn("cy", F.floor(F.expr("lat / pow(2, level)"))))
    met = cells.select("shape_key", "polygon", "level", "cx", "cy").join(placed, ["level", "cx", "cy"])
    return met.where(geo.polygon_covers(F.col("polygon"), F.array("lon", "lat"))).select("lon", "lat", "shape_key").distinct()


def datasets_covering_places(cat: StoredCatalog) -> DataFrame:
    """``file_name, identifier, name, title``: the current datasets whose coverage includes each location's point.

    A point on the outer ring or on the edge of a hole is included. Coverages
    with a self-crossing ring match nothing. Shapes are matched first, and then only
    datasets with a version of a matching shape are looked at.
    """
    places = cat.locations.where("lon IS NOT NULL AND lat IS NOT NULL").select("file_name", "name", "lon", "lat")
    shapes = cat.coverage_dictionary.where("status = 'valid'").select(
        "shape_key", geo.canonical_multipolygon(F.col("coordinates")).alias("polygons"))
    found = materialize(covering_shapes(places, shapes))
    matching = narrow(materialize(found.select("shape_key").distinct()))
    covered = materialize(cat.coverage_links.join(matching, "shape_key", "left_semi"))
    datasets = materialize(cat.first_records.select("identifier", "portal_dataset_id")
                           .join(narrow(covered.select("identifier")), "identifier", "left_semi").select("portal_dataset_id").distinct())
    part = cat.restricted(narrow(datasets))
    current = latest_by_modified(part).select("identifier").distinct()
    titled = (covered.select("identifier", "shape_key").join(current, "identifier", "left_semi")
              .join(part.first_records.select("identifier", "title"), "identifier"))
    return (places.join(found, ["lon", "lat"]).join(titled, "shape_key")
            .select("file_name", "identifier", "name", "title"))


#: The rows of the map that an edge may reach.
ROWS = """sequence(CAST(greatest(-90, least(89, floor(greatest(-90D, least(y0, y1))))) AS INT),
                   CAST(greatest(-90, least(89, floor(least(90D, greatest(y0, y1))))) AS INT))"""


def _runs_at_edges(edges: DataFrame) -> DataFrame:
    """``shape_key, lat, lo, hi``: per edge and one-degree row of the map, the columns whose cells the edge passes through."""
    rows = edges.withColumn("lat", F.explode(F.expr(
        f"filter({ROWS}, r -> r + 1 > least(y0, y1) AND (r < greatest(y0, y1)))")))
    at = "CASE WHEN y0 = y1 THEN {x} ELSE x0 + (greatest(least({y}, greatest(y0, y1)), least(y0, y1)) - y0) * (x1 - x0) / (y1 - y0) END"
    return (rows.withColumn("_a", F.expr(at.format(x="x0", y="lat"))).withColumn("_b", F.expr(at.format(x="x1", y="lat + 1")))
            .select("shape_key", "lat", F.floor(F.expr("greatest(least(_a, _b), -181D)")).alias("lo"),
                    (F.ceil(F.expr("least(greatest(_a, _b), 181D)")) - 1).alias("hi")))


def _runs_inside(edges: DataFrame) -> DataFrame:
    """``shape_key, lat, lo, hi``: per polygon and row of the map, the columns whose cells have their centre inside."""
    met = (edges.withColumn("lat", F.explode(F.expr(f"filter({ROWS}, r -> (y0 <= r + 0.5D) != (y1 <= r + 0.5D))")))
           .withColumn("_x", F.expr("greatest(-181D, least(181D, x0 + (lat + 0.5D - y0) * (x1 - x0) / (y1 - y0)))"))
           .groupBy("shape_key", "polygon", "lat").agg(F.sort_array(F.collect_list("_x")).alias("_xs")))
    # Walking along the row, one enters the polygon at every odd crossing and leaves it at every even one.
    pairs = F.expr("transform(sequence(1, size(_xs) - 1, 2), i -> struct(ceil(_xs[i - 1] - 0.5D) AS lo, floor(_xs[i] - 0.5D) AS hi))")
    return met.select("shape_key", "lat", F.inline(pairs))


def cells_covered(shapes: DataFrame) -> DataFrame:
    """``lat, lon, datasets``: per one-degree cell of the map, the sum of ``datasets`` of the shapes that share an area with it.

    ``shapes`` holds ``shape_key, polygons, datasets``, polygons in canonical
    form with their holes inside them. A cell shares an area with a polygon if an edge passes
    through the cell, or else if its centre is inside. Cells are handled
    as runs along a row of the map, so a coverage of the whole world takes 180
    rows and not 64,800.
    """
    ring = F.explode("_polygon").alias("_ring")
    edges = (shapes.select("shape_key", F.posexplode("polygons").alias("polygon", "_polygon")).select("shape_key", "polygon", ring)
             .select("shape_key", "polygon", F.inline(F.expr("""
                 transform(_ring, (p, i) -> struct(p[0] AS x0, p[1] AS y0,
                     _ring[(i + 1) % size(_ring)][0] AS x1, _ring[(i + 1) % size(_ring)][1] AS y1))"""))))
    runs = (_runs_at_edges(edges).unionByName(_runs_inside(edges))
            .select("shape_key", "lat", F.greatest("lo", F.lit(-180)).alias("lo"), F.least("hi", F.lit(179)).alias("hi"))
            .where("lo <= hi").groupBy("shape_key", "lat", "lo").agg(F.max("hi").alias("hi")))
    # Of each run only what earlier runs of the same shape and row left over, so that a shape counts once in a cell.
    earlier = Window.partitionBy("shape_key", "lat").orderBy("lo").rowsBetween(Window.unboundedPreceding, -1)
    fresh = runs.withColumn("lo", F.greatest("lo", F.coalesce(F.max("hi").over(earlier) + 1, "lo"))).where("lo <= hi")
    steps = (fresh.join(shapes.select("shape_key", "datasets"), "shape_key")
             .select("lat", F.expr("inline(array(struct(lo AS lon, datasets AS step), struct(hi + 1 AS lon, -datasets AS step)))"))
             .groupBy("lat", "lon").agg(F.sum("step").alias("step")))
    along = Window.partitionBy("lat").orderBy("lon")
    return (steps.select("lat", "lon", F.sum("step").over(along).alias("datasets"), F.lead("lon").over(along).alias("_next"))
            .where("datasets > 0").withColumn("lon", F.explode(F.expr("sequence(lon, _next - 1)")))
            .select(F.col("lon").cast("int").alias("lon"), F.col("lat").cast("int").alias("lat"), "datasets"))


def coverage_map(cat: Catalog) -> DataFrame:
    """``lon, lat, datasets``: how many current datasets cover each one-degree cell, named by its south-west corner.

    Cells that no dataset covers have no row. Coverages with a self-crossing ring count nowhere.
    """
    valid = cat.coverage_shapes.where("status = 'valid'")
    current = latest_by_modified(cat).select("identifier").distinct()
    counted = valid.join(current, "identifier", "left_semi").groupBy("shape_key").agg(
        F.countDistinct("identifier").alias("datasets"), F.min_by("coordinates", "first_seq").alias("_c"))
    return cells_covered(counted.select("shape_key", "datasets", geo.canonical_multipolygon(F.col("_c")).alias("polygons")))
