"""Small hand-built catalog inputs with odd rows. All text is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from vercat.plans.catalog import Catalog
from vercat.schemas import DATASET_RECORD, LOCATION_FILE, PLATFORM_CSV, PORTAL_RECORD

T0 = dt.datetime(2019, 1, 1)


def ts(days):
    return None if days is None else T0 + dt.timedelta(days=days)


SQUARE = json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]})
SQUARE_ROTATED = json.dumps({"type": "MultiPolygon",
                             "coordinates": [[[[1, 1], [0, 1], [0, 0], [1, 0], [1, 1]]]]})


def record(seq, identifier, pdid, portal, modified, version, lower=None, upper=None, **extra):
    row = {
        "seq": seq, "identifier": identifier, "portal_dataset_id": pdid, "portal_id": portal,
        "title": extra.get("title", f"Title {identifier}"), "description": extra.get("description", "About water."),
        "publisher": extra.get("publisher"), "landing_page": "https://example.org/" + identifier,
        "issued": ts(0), "modified": ts(modified), "license": None, "spatial": extra.get("spatial"),
        "version": version, "version_period": (ts(lower if lower is not None else modified), ts(upper)),
        "keyword": extra.get("keyword"), "theme": extra.get("theme"), "distribution": extra.get("distribution"),
        "raw": extra.get("raw", json.dumps({"id": identifier})),
    }
    return tuple(row[f.name] for f in DATASET_RECORD.fields)


_FIRST = record(1, "A1", "ds-a", 10, 0, 1, keyword=["Open Data", "open data", "", None, "Open Data"],
                theme=["Water"], publisher="City", spatial=SQUARE,
                distribution=[("csv", "u1", "d1", "CSV", None, "csv"), None, ("csv", "u1", "d1", "CSV", None, "csv")])

RECORDS = [
    _FIRST,
    _FIRST,                                                                # replayed row (same seq)
    record(2, "A2", "ds-a", 10, 10, 2, theme=["Water", "Health"], publisher=" city", spatial=SQUARE_ROTATED),
    record(3, "A1", "ds-a", 20, 0, 1, title="Changed later"),              # resend to a mirror portal
    record(4, "A3", "ds-a", 10, 5, 3, description=None),                   # late: between A1 and A2
    record(5, "B1", None, 20, 3, 1, title="Same Title"),                   # no portal_dataset_id
    record(6, "BAD", "ds-x", 10, 3, 1, raw='{"id": 1} trailing'),          # rejected: bad raw
    record(7, "NOPORTAL", "ds-y", 99, 3, 1),                               # rejected: unknown portal
    record(8, "C1", "ds-c", None, 3, 1),                                   # no portal link
]

PORTALS = [
    (10, "Metro Portal", "https://metro.example.org/", "", "Catalogix", "Town", None),
    (20, "Metro Portal", "https://mirror.example.org/", None, "catalogix", None, '{"type":"Point","coordinates":[1,2,3]}'),
    (30, "Empty Portal", "https://empty.example.org/", "desc", None, "Newtown", '{"type":"Point","coordinates":[5,6]}'),
]

PLATFORMS = [("Catalogix", "https://catalogix.example.org/")]

LOCATION_FILES = [
    ("Town.geojson", json.dumps({"type": "FeatureCollection", "features": [
        {"type": "Feature", "geometry": {"type": "Point", "coordinates": [7, 8]},
         "properties": {"name": "Town", "country": "Quel"}}]})),
    ("Broken.geojson", '{"type": "FeatureCollection", "features": ['),
]


def small_catalog(spark) -> Catalog:
    return Catalog(spark.createDataFrame(RECORDS, DATASET_RECORD),
                   spark.createDataFrame(PORTALS, PORTAL_RECORD),
                   spark.createDataFrame(PLATFORMS, PLATFORM_CSV),
                   spark.createDataFrame(LOCATION_FILES, LOCATION_FILE))
