"""Declared schemas of the catalog's inputs and stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampType()
PERIOD = T.StructType([T.StructField("lower", TS), T.StructField("upper", TS)])

DISTRIBUTION_ENTRY = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("accessURL", T.StringType()),
    T.StructField("downloadURL", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("extension", T.StringType()),
])

DOCUMENT_DISTRIBUTION = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("accessURL", T.StringType()),
    T.StructField("downloadURL", T.StringType()),
    T.StructField("description", T.StringType()),
])

HISTORY_ENTRY = T.StructType([
    T.StructField("identifier", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("modified", TS),
])

# Harvested dataset records, in arrival order (seq).
DATASET_RECORD = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("identifier", T.StringType()),
    T.StructField("portal_dataset_id", T.StringType()),
    T.StructField("portal_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("landing_page", T.StringType()),
    T.StructField("issued", TS),
    T.StructField("modified", TS),
    T.StructField("license", T.StringType()),
    T.StructField("spatial", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("version_period", PERIOD),
    T.StructField("keyword", T.ArrayType(T.StringType())),
    T.StructField("theme", T.ArrayType(T.StringType())),
    T.StructField("distribution", T.ArrayType(DISTRIBUTION_ENTRY)),
    T.StructField("raw", T.StringType()),
])

# Portal registry records.
PORTAL_RECORD = T.StructType([
    T.StructField("portal_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("location", T.StringType()),
])

# Seed CSV files.
PLATFORM_CSV = T.StructType([T.StructField("name", T.StringType()), T.StructField("url", T.StringType())])
PORTAL_CSV = PORTAL_RECORD
PORTAL_API_CSV = T.StructType([
    T.StructField("api_url", T.StringType()),
    T.StructField("api_key", T.StringType()),
    T.StructField("portal_url", T.StringType()),
])

LOCATION_FILE = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("body", T.StringType())])

LOCATION_PROPERTIES = ["name", "continent", "country", "province", "region", "city"]
LOCATION_DOCUMENT = (
    "struct<type:string, features:array<struct<type:string, "
    "geometry:struct<type:string, coordinates:array<double>>, "
    "properties:struct<name:string, continent:string, country:string, province:string, "
    "region:string, city:string>>>>"
)

API_USAGE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("api_id", T.LongType()),
    T.StructField("time", TS),
    T.StructField("ip", T.StringType()),
    T.StructField("location", T.StringType()),
])

REPORT_API = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("api_url", T.StringType()),
])

PORTAL_SNAPSHOT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("portal_id", T.LongType()),
    T.StructField("period", PERIOD),
    T.StructField("dataset_count", T.IntegerType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("publishers", T.ArrayType(T.StringType())),
])

SEARCH_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("requested_at", TS),
])

FEED_RECORD = T.StructType([*DATASET_RECORD.fields, T.StructField("harvested_at", TS)])

INPUT_SCHEMAS = {
    "dataset_records": DATASET_RECORD,
    "feed_records": FEED_RECORD,
    "portals": PORTAL_RECORD,
    "platform_list": PLATFORM_CSV,
    "portal_api_list": PORTAL_API_CSV,
    "location_files": LOCATION_FILE,
    "api_usage": API_USAGE,
    "report_apis": REPORT_API,
    "portal_snapshots": PORTAL_SNAPSHOT,
    "search_requests": SEARCH_REQUEST,
}
