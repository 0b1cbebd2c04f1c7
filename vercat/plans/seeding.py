"""Bootstrap: build a new catalog's four seed tables and publish them together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vercat.sinks.publish import new_generation, publish, table_path, write_table
from vercat.sources import seeds

# Seed files inside a seed folder.
PLATFORMS_CSV = "platforms.csv"
PORTALS_CSV = "portals.csv"
PORTAL_APIS_CSV = "portal_apis.csv"
LOCATIONS_DIR = "locations"

CATALOG_TABLES = ["platform", "location", "portal", "portal_api"]


def bootstrap_catalog(spark: SparkSession, seed_dir: str, out: str) -> DataFrame:
    """Load platforms, locations, portals and portal APIs from ``seed_dir`` into ``out``.

    The loads run in that order, each reading the tables written before it.
    All four tables (and the report of unloadable location files) go to one
    new generation, published by a single marker written last: a failing load,
    such as a portal API URL shared by several portals, publishes nothing and
    leaves the previous catalog current. Returns ``table_name, row_count``.
    """
    seed_dir = seed_dir.rstrip("/")
    generation = new_generation(spark)

    def stored(name: str) -> DataFrame:
        return spark.read.parquet(table_path(out, name, generation))

    write_table(seeds.load_platforms(seeds.read_platforms(spark, f"{seed_dir}/{PLATFORMS_CSV}")),
                out, "platform", generation)
    locations, bad_files = seeds.load_locations(seeds.read_location_files(spark, f"{seed_dir}/{LOCATIONS_DIR}"))
    write_table(locations, out, "location", generation)
    write_table(bad_files, out, "location_rejects", generation)
    portals = seeds.load_portals(seeds.read_portals(spark, f"{seed_dir}/{PORTALS_CSV}"),
                                 stored("platform"), stored("location"))
    write_table(portals, out, "portal", generation)
    apis = seeds.load_portal_apis(seeds.read_portal_apis(spark, f"{seed_dir}/{PORTAL_APIS_CSV}"), stored("portal"))
    write_table(apis, out, "portal_api", generation)
    publish(spark, out, "catalog", generation)

    counts = [(name, stored(name).count()) for name in CATALOG_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
