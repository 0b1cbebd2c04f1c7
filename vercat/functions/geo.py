"""GeoJSON geometry expressions, evaluated inside the JVM.

Geometries are plain nested arrays of doubles, longitude first, tagged with
SRID 4326 (WGS 84). Areal shapes are always MultiPolygons:
``polygon -> ring -> position -> [x, y]``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WGS84_SRID = 4326

MULTIPOLYGON_TYPE = "array<array<array<array<double>>>>"
POLYGON_TYPE = "array<array<array<double>>>"
RING_TYPE = "array<array<double>>"

ERROR_INVALID_JSON = "invalid_json"
ERROR_NOT_AREAL = "not_areal"
ERROR_BAD_RING = "bad_ring"

_HEAD = "struct<type:string,coordinates:string>"
_POINT = "struct<type:string,coordinates:array<double>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element transform)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _position_ok(p: Column) -> Column:
    return p.isNotNull() & F.size(p).between(2, 3) & F.forall(p, lambda x: x.isNotNull())


def _ring_ok(r: Column) -> Column:
    return (r.isNotNull() & (F.size(r) >= 4) & F.forall(r, _position_ok)
            & (F.element_at(r, 1) == F.element_at(r, -1)))


def _multipolygon_ok(mp: Column) -> Column:
    return mp.isNotNull() & F.forall(mp, lambda poly: poly.isNotNull() & F.forall(poly, _ring_ok))


def parse_areal(text: Column, json_ok: Column) -> Column:
    """Parse GeoJSON Polygon or MultiPolygon text into a typed 2-D MultiPolygon.

    ``json_ok`` states whether ``text`` is one valid JSON value. Returns
    ``struct<srid:int, coordinates:multipolygon, error:string>``: a Polygon
    becomes a MultiPolygon of one polygon, any third coordinate is dropped and
    numbers are kept unrounded. ``error`` is ``invalid_json``, ``not_areal`` or
    ``bad_ring`` and then ``coordinates`` is null.
    """
    return _with_multipolygon(text, lambda mp, kind: let(
        _areal_error(mp, kind, json_ok), lambda error: _areal_result(mp, error)))


def areal_error(text: Column, json_ok: Column) -> Column:
    """The ``error`` of ``parse_areal`` alone."""
    return _with_multipolygon(text, lambda mp, kind: _areal_error(mp, kind, json_ok))


def _with_multipolygon(text: Column, body: Callable[[Column, Column], Column]) -> Column:
    """``body`` of the coordinates, as a MultiPolygon, and the type that GeoJSON text states, each parsed once."""
    def of_head(head: Column) -> Column:
        kind, raw = head["type"], head["coordinates"]
        mp = (F.when(kind == "Polygon", F.array(F.from_json(raw, POLYGON_TYPE)))
              .when(kind == "MultiPolygon", F.from_json(raw, MULTIPOLYGON_TYPE)))
        return let(mp, lambda m: body(m, kind))
    return let(F.from_json(text, _HEAD), of_head)


def _areal_error(mp: Column, kind: Column, json_ok: Column) -> Column:
    return (F.when(~F.coalesce(json_ok, F.lit(False)), F.lit(ERROR_INVALID_JSON))
            .when(kind.isNull() | ~kind.isin("Polygon", "MultiPolygon"), F.lit(ERROR_NOT_AREAL))
            .when(~_multipolygon_ok(mp), F.lit(ERROR_BAD_RING)))


def _areal_result(mp: Column, error: Column) -> Column:
    flat = F.transform(mp, lambda poly: F.transform(poly, lambda ring: F.transform(ring, lambda p: F.slice(p, 1, 2))))
    return F.struct(
        F.lit(WGS84_SRID).alias("srid"),
        F.when(error.isNull(), flat).cast(MULTIPOLYGON_TYPE).alias("coordinates"),
        error.alias("error"),
    )


def parse_point(text: Column) -> Column:
    """``[lon, lat]`` of GeoJSON Point text, third coordinate dropped; else null."""
    p = F.from_json(text, _POINT)
    coords = p["coordinates"]
    ok = ((p["type"] == "Point") & (F.size(coords) >= 2)
          & F.element_at(coords, 1).isNotNull() & F.element_at(coords, 2).isNotNull())
    return F.when(ok, F.slice(coords, 1, 2))


def _round6(x: Column) -> Column:
    return F.round(x, 6)


def point_geojson(lon_lat: Column) -> Column:
    """GeoJSON Point text for a ``[lon, lat]`` array, numbers rounded to 6 decimals."""
    return F.when(
        lon_lat.isNotNull(),
        F.to_json(F.struct(F.lit("Point").alias("type"),
                           F.transform(lon_lat, _round6).alias("coordinates"))),
    )


def multipolygon_geojson(coords: Column) -> Column:
    """GeoJSON MultiPolygon text, numbers rounded to 6 decimals; null stays null."""
    rounded = F.transform(coords, lambda poly: F.transform(
        poly, lambda ring: F.transform(ring, lambda p: F.transform(p, _round6))))
    return F.when(coords.isNotNull(), F.to_json(F.struct(
        F.lit("MultiPolygon").alias("type"), rounded.alias("coordinates"))))


# ---------------------------------------------------------------- canonical form

def _no_negative_zero(p: Column) -> Column:
    return F.transform(p, lambda x: F.when(x == 0.0, F.lit(0.0)).otherwise(x))


def _open(r: Column) -> Column:
    n = F.size(r)
    return F.when((n > 1) & (F.element_at(r, 1) == F.element_at(r, -1)), F.slice(r, 1, n - 1)).otherwise(r)


def _dedup_cyclic(r: Column) -> Column:
    linear = F.filter(r, lambda p, i: (i == 0) | (p != F.element_at(r, i)))
    return let(linear, lambda s: F.when(
        (F.size(s) > 1) & (F.element_at(s, 1) == F.element_at(s, -1)),
        F.slice(s, 1, F.size(s) - 1)).otherwise(s))


def _cross(a: Column, b: Column, c: Column) -> Column:
    """z of (b - a) x (c - a)."""
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _at(r: Column, i: Column) -> Column:
    """0-based cyclic access."""
    m = F.size(r)
    return F.element_at(r, ((i % m) + m) % m + 1)


def _drop_collinear(r: Column) -> Column:
    def keep(p: Column, i: Column) -> Column:
        before, after = _at(r, i - 1), _at(r, i + 1)
        # Neighbours in a fixed order, so that rounding is the same in both ring directions.
        return _cross(F.least(before, after), p, F.greatest(before, after)) != 0.0
    return F.when(F.size(r) >= 3, F.filter(r, keep)).otherwise(r)


def _rotate_to(r: Column, start: Column) -> Column:
    n = F.size(r)
    return F.concat(F.slice(r, start, n - start + 1), F.slice(r, 1, start - 1))


def _least_rotation(r: Column) -> Column:
    """The least of the ring's readings that start at a visit of the least vertex, in either direction."""
    def least_reading(ring: Column, low: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(ring)), lambda i: F.element_at(ring, i) == low)
        return F.array_min(F.transform(starts, lambda i: _rotate_to(ring, i)))
    return let(F.array_min(r), lambda low: F.least(
        least_reading(r, low), let(F.reverse(r), lambda back: least_reading(back, low))))


def clean_ring(r: Column) -> Column:
    """Open ring without repeated or exactly collinear positions, -0.0 turned to 0.0."""
    zeroed = F.transform(r, _no_negative_zero)
    step1 = let(_open(zeroed), _dedup_cyclic)
    step2 = let(step1, _drop_collinear)
    return let(step2, _dedup_cyclic)


def _three_positions(r: Column) -> Column:
    """True when the ring has at least three different positions."""
    return let(F.filter(r, lambda p: p != r[0]), lambda others: F.exists(others, lambda p: p != others[0]))


def canonical_multipolygon(mp: Column) -> Column:
    """Canonical form of a 2-D MultiPolygon: equal point sets give equal values.

    Rings are cleaned (``clean_ring``), rings with fewer than three distinct
    positions are dropped, each ring starts at its least vertex in the smaller
    direction, holes are sorted and so are polygons. Coordinates are never
    rounded.
    """
    def polygon(poly: Column) -> Column:
        rings = F.filter(F.transform(poly, clean_ring), _three_positions)
        canon = F.transform(rings, _least_rotation)
        return let(canon, lambda c: F.when(
            F.size(c) > 0,
            F.concat(F.slice(c, 1, 1), F.sort_array(F.slice(c, 2, F.greatest(F.size(c) - 1, F.lit(0)))))))
    polys = F.filter(F.transform(mp, polygon), lambda p: p.isNotNull())
    return F.sort_array(polys)


def segments_touch(a: Column, b: Column, c: Column, d: Column) -> Column:
    """True when the segments ``ab`` and ``cd`` have a point in common."""
    o1 = F.signum(_cross(a, b, c))
    o2 = F.signum(_cross(a, b, d))
    o3 = F.signum(_cross(c, d, a))
    o4 = F.signum(_cross(c, d, b))
    box_x = F.greatest(F.least(a[0], b[0]), F.least(c[0], d[0])) <= F.least(F.greatest(a[0], b[0]), F.greatest(c[0], d[0]))
    box_y = F.greatest(F.least(a[1], b[1]), F.least(c[1], d[1])) <= F.least(F.greatest(a[1], b[1]), F.greatest(c[1], d[1]))
    return (o1 * o2 <= 0) & (o3 * o4 <= 0) & box_x & box_y


def ring_crosses_itself(r: Column) -> Column:
    """True when two non-adjacent edges of the (open, cyclic) ring touch."""
    m = F.size(r)

    def edge_pair(i: Column, j: Column) -> Column:
        return ((j >= i + 2) & ~((i == 0) & (j == m - 1))
                & segments_touch(_at(r, i), _at(r, i + 1), _at(r, j), _at(r, j + 1)))

    idx = F.sequence(F.lit(0), m - 1)
    return F.when(m >= 4, F.exists(idx, lambda i: F.exists(idx, lambda j: edge_pair(i, j)))).otherwise(F.lit(False))


def multipolygon_crosses_itself(canonical: Column) -> Column:
    """True when any ring of a canonical MultiPolygon crosses itself; for short rings, as it compares all pairs of edges."""
    return F.exists(canonical, lambda poly: F.exists(poly, ring_crosses_itself))


def _ring_position(r: Column, p: Column) -> tuple[Column, Column]:
    """Whether ``p`` lies on the (open, cyclic) ring, and whether an odd number of edges lies to its right."""
    edges = F.sequence(F.lit(0), F.size(r) - 1)

    def touches(i: Column) -> Column:
        a, b = _at(r, i), _at(r, i + 1)
        return ((_cross(a, b, p) == 0.0) & p[0].between(F.least(a[0], b[0]), F.greatest(a[0], b[0]))
                & p[1].between(F.least(a[1], b[1]), F.greatest(a[1], b[1])))

    def right(i: Column) -> Column:
        a, b = _at(r, i), _at(r, i + 1)
        side = _cross(a, b, p)
        return ((a[1] <= p[1]) & (p[1] < b[1]) & (side > 0)) | ((b[1] <= p[1]) & (p[1] < a[1]) & (side < 0))

    return F.exists(edges, touches), F.size(F.filter(edges, right)) % 2 == 1


def polygon_covers(polygon: Column, p: Column) -> Column:
    """True when ``[x, y]`` lies in or on a canonical polygon and not strictly inside one of its holes."""
    def strictly_inside(hole: Column) -> Column:
        on, odd = _ring_position(hole, p)
        return odd & ~on
    on, odd = _ring_position(polygon[0], p)
    return (on | odd) & ~F.exists(F.slice(polygon, 2, F.size(polygon)), strictly_inside)


def shape_key(canonical: Column) -> Column:
    """Text key of a canonical MultiPolygon (SHA-256 of its exact JSON form)."""
    return F.sha2(F.to_json(F.struct(canonical.alias("c"))), 256)
