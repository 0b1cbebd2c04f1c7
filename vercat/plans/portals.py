"""Portal-side catalog: locations from GeoJSON files and portal ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vercat.functions.geo import parse_point
from vercat.functions.jsontext import is_single_json_value
from vercat.schemas import LOCATION_DOCUMENT, LOCATION_PROPERTIES


def parse_location_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Locations from ``(file_name, body)`` GeoJSON FeatureCollection texts.

    Only the first feature counts. Returns ``(locations, bad_files)``:
    locations are ``file_name, name, continent, country, province, region,
    city, lon, lat`` with properties exactly as given and the Point's first two
    coordinates (null without a Point); bad files are ``file_name, reason``
    with reason ``invalid_json`` or ``no_feature``.
    """
    doc = F.from_json(F.col("body"), LOCATION_DOCUMENT)
    valid = F.coalesce(is_single_json_value(F.col("body")), F.lit(False))
    n_features = F.coalesce(F.size(doc["features"]), F.lit(0))
    staged = files.select("file_name", valid.alias("_valid"), n_features.alias("_n"),
                          F.get(doc["features"], 0).alias("_f"))
    first = F.col("_f")
    geom = first["geometry"]
    is_point = geom["type"] == "Point"
    locations = staged.where(F.col("_valid") & (F.col("_n") >= 1)).select(
        "file_name",
        *[first["properties"][p].alias(p) for p in LOCATION_PROPERTIES],
        F.when(is_point, F.get(geom["coordinates"], 0)).alias("lon"),
        F.when(is_point, F.get(geom["coordinates"], 1)).alias("lat"),
    )
    bad = staged.where(~F.col("_valid") | (F.col("_n") < 1)).select(
        "file_name", F.when(~F.col("_valid"), F.lit("invalid_json")).otherwise(F.lit("no_feature")).alias("reason"))
    return locations, bad


def ingest_portals(portals: DataFrame, platforms: DataFrame, locations: DataFrame,
                   created_before: DataFrame | None = None) -> dict[str, DataFrame]:
    """Append portal records, resolving platform and location by exact name.

    ``portals`` are portal records (``portal_id`` is arrival order),
    ``platforms`` has ``name``, ``locations`` the output of
    ``parse_location_files``. A record whose location name is unknown but
    which carries a GeoJSON point creates a named location that later records
    reuse; a point without a name gives an unnamed location of its own.
    Records with a null url are rejected. Portals are never deduplicated.

    ``created_before`` (``name, point``) holds locations that earlier portal
    records created, for ingesting in several batches; they resolve like
    loaded ones.

    Returns ``portal`` (``portal_id, name, url, description, platform,
    location_name, location_point``), ``created_locations`` (``name, point,
    portal_id`` of the creating record) and ``rejects`` (``portal_id, reason``).
    """
    accepted = portals.where(F.col("url").isNotNull())
    rejects = portals.where(F.col("url").isNull()).select("portal_id", F.lit("missing_url").alias("reason"))

    known_platforms = platforms.select(F.col("name").alias("_platform")).dropDuplicates()
    loaded = (locations.where(F.col("name").isNotNull())
              .groupBy(F.col("name").alias("_loaded_name"))
              .agg(F.min_by(F.struct("lon", "lat"), "file_name").alias("_lp"))
              .select("_loaded_name", F.when(F.col("_lp.lon").isNotNull() & F.col("_lp.lat").isNotNull(),
                                             F.array(F.col("_lp.lon"), F.col("_lp.lat"))).alias("_lp")))
    if created_before is not None:
        earlier = (created_before.where(F.col("name").isNotNull())
                   .select(F.col("name").alias("_loaded_name"), F.col("point").alias("_lp")))
        loaded = loaded.unionByName(earlier.join(loaded.select("_loaded_name"), "_loaded_name", "left_anti"))

    staged = accepted.withColumn("_point", parse_point(F.col("location")))
    creators = (staged.where(F.col("location_name").isNotNull() & F.col("_point").isNotNull())
                .join(loaded, F.col("location_name") == F.col("_loaded_name"), "left_anti")
                .groupBy(F.col("location_name").alias("_created_name"))
                .agg(F.min("portal_id").alias("_creator"), F.min_by("_point", "portal_id").alias("_cpoint")))

    resolved = (staged
                .join(known_platforms, F.col("platform") == F.col("_platform"), "left")
                .join(loaded, F.col("location_name") == F.col("_loaded_name"), "left")
                .join(creators, F.col("location_name") == F.col("_created_name"), "left"))
    loaded_hit = F.col("_loaded_name").isNotNull()
    created_hit = ~loaded_hit & F.col("_creator").isNotNull() & (F.col("_creator") <= F.col("portal_id"))
    point = (F.when(loaded_hit, F.col("_lp"))
             .when(created_hit, F.col("_cpoint"))
             .when(F.col("location_name").isNull(), F.col("_point")))
    portal = resolved.select(
        "portal_id", "name", "url", "description",
        F.col("_platform").alias("platform"),
        F.when(loaded_hit | created_hit, F.col("location_name")).alias("location_name"),
        point.alias("location_point"),
    )
    created = creators.select(F.col("_created_name").alias("name"), F.col("_cpoint").alias("point"),
                              F.col("_creator").alias("portal_id"))
    unnamed = staged.where(F.col("location_name").isNull() & F.col("_point").isNotNull()).select(
        F.lit(None).cast("string").alias("name"), F.col("_point").alias("point"), "portal_id")
    return {"portal": portal, "created_locations": created.unionByName(unnamed), "rejects": rejects}
