"""Seed files of a new catalog: platforms CSV, one GeoJSON file per location,
portals CSV and portal API CSV, and the loads that resolve them by name.

Every CSV is read with a declared schema, a header and quoted (possibly
multi-line) fields. Name lookups are equi-joins against the lookup grouped by
name; a name that matches several rows fails the load with ``raise_error``
instead of picking one silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vercat.operators.ids import assign_ids
from vercat.plans.portals import parse_location_files
from vercat.schemas import PLATFORM_CSV, PORTAL_API_CSV, PORTAL_CSV


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """A header CSV with double-quoted fields that may span lines, under ``schema``."""
    return (spark.read.schema(schema)
            .option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"')
            .option("nullValue", "\0")  # so that only an unquoted empty field is null
            .option("mode", "FAILFAST")
            .csv(path))


def read_platforms(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, PLATFORM_CSV)


def read_portals(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, PORTAL_CSV)


def read_portal_apis(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, PORTAL_API_CSV)


def read_location_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, body``: each ``*.geojson`` file of ``folder`` as one text value.

    File names come back from the file metadata URI-encoded; ``+`` is protected
    before decoding so it is not read as a space.
    """
    files = (spark.read.option("wholetext", True).option("pathGlobFilter", "*.geojson").text(folder)
             .select(F.col("_metadata.file_name").alias("_encoded"), F.col("value").alias("body")))
    name = F.url_decode(F.regexp_replace(F.col("_encoded"), r"\+", "%2B"))
    return files.select(name.alias("file_name"), "body")


def load_platforms(platforms: DataFrame) -> DataFrame:
    """``id, name, url, description``: every platform row, ids in name order, no description."""
    with_ids = assign_ids(platforms.select("name", "url"), ["name", "url"])
    return with_ids.select("id", "name", "url", F.lit(None).cast("string").alias("description"))


def load_locations(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(locations, bad_files)`` from ``file_name, body`` texts; see ``parse_location_files``."""
    return parse_location_files(files)


def _unique_lookup(names: DataFrame, name_col: str, alias: str) -> DataFrame:
    """``alias, _n_<alias>``: each distinct non-null name with how many rows hold it."""
    return (names.where(F.col(name_col).isNotNull())
            .groupBy(F.col(name_col).alias(alias))
            .agg(F.count(F.lit(1)).alias(f"_n_{alias}")))


def _fail_if_ambiguous(value, count, message: str):
    return F.when(count > 1, F.raise_error(F.concat(F.lit(message), value.cast("string")))).otherwise(value)


def load_portals(portals: DataFrame, platforms: DataFrame, locations: DataFrame) -> DataFrame:
    """``portal_id, name, url, description, platform, location_name``.

    Empty name or description becomes null. Platform and location resolve by
    exact name; an ambiguous name fails the load. The location text is not read.
    """
    plat = _unique_lookup(platforms, "name", "_platform")
    locs = _unique_lookup(locations, "name", "_location")
    joined = (portals
              .join(plat, F.col("platform") == F.col("_platform"), "left")
              .join(locs, F.col("location_name") == F.col("_location"), "left"))

    def nonempty(c: str):
        return F.when(F.col(c) != "", F.col(c))

    return joined.select(
        "portal_id", nonempty("name").alias("name"), "url", nonempty("description").alias("description"),
        _fail_if_ambiguous(F.col("_platform"), F.col("_n__platform"), "platform name matches several platforms: ")
        .alias("platform"),
        _fail_if_ambiguous(F.col("_location"), F.col("_n__location"), "location name matches several locations: ")
        .alias("location_name"),
    )


def load_portal_apis(apis: DataFrame, portals: DataFrame) -> DataFrame:
    """``api_url, api_key, portal_url, portal_id``: each API row with the portal of exactly its URL.

    A URL held by several portals fails the load, so nothing is written.
    """
    by_url = (portals.where(F.col("url").isNotNull())
              .groupBy(F.col("url").alias("_url"))
              .agg(F.count(F.lit(1)).alias("_n"), F.min("portal_id").alias("_portal_id")))
    joined = apis.join(by_url, F.col("portal_url") == F.col("_url"), "left")
    portal_id = F.when(F.col("_n") > 1, F.raise_error(
        F.concat(F.lit("portal url matches several portals: "), F.col("portal_url")))).otherwise(F.col("_portal_id"))
    return joined.select("api_url", "api_key", "portal_url", portal_id.cast("long").alias("portal_id"))
