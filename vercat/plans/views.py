"""Read-side views: enriched versions, the two notions of latest, and documents.

``latest_by_version`` groups by portal *name* (documents and search);
``latest_by_modified`` groups by portal *id* (counts and reports). They
disagree when version order differs from time order or portals share a name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vercat.functions.geo import multipolygon_geojson, point_geojson
from vercat.operators.latest import top_per_group
from vercat.plans.catalog import Catalog
from vercat.schemas import DOCUMENT_DISTRIBUTION, HISTORY_ENTRY


def portal_columns(cat: Catalog) -> DataFrame:
    """``portal_id, portal, portal_url, platform`` of every catalog portal."""
    return cat.portal.select("portal_id", F.col("name").alias("portal"), F.col("url").alias("portal_url"), "platform")


def version_coverage(cat: Catalog) -> DataFrame:
    """``(identifier, spatial)``: the stored coverage geometry as GeoJSON (6 decimals)."""
    geojson = cat.coverage_dictionary.select("shape_key", multipolygon_geojson(F.col("coordinates")).alias("spatial"))
    return cat.coverage_links.join(geojson, "shape_key").select("identifier", "spatial")


def version_portals(cat: Catalog) -> DataFrame:
    """One narrow row per (version, portal link), or one with null portal columns.

    ``identifier, portal_dataset_id, version, first_seq, version_period,
    portal_id, portal, portal_url, platform``: what picking the latest version
    and listing histories need, without publisher or coverage.
    """
    base = cat.first_records.select("identifier", "portal_dataset_id", "version", "first_seq", "version_period")
    return (base.join(cat.links, "identifier", "left")
            .join(portal_columns(cat), "portal_id", "left"))


def enrich_datasets(cat: Catalog) -> DataFrame:
    """One row per (version, portal link), or one row with null portal columns.

    Adds publisher, portal name, URL and platform and the coverage GeoJSON.
    Also carries ``first_seq`` and the supplied ``version_period`` for the
    views built on it: closing a period never moves its lower bound, so the
    history's lower bounds do not wait for period closing.
    """
    base = cat.first_records.select("identifier", "portal_dataset_id", "title", "version", "modified",
                               "first_seq", "version_period")
    return (base
            .join(cat.links, "identifier", "left")
            .join(portal_columns(cat), "portal_id", "left")
            .join(cat.publishers, "identifier", "left")
            .join(version_coverage(cat), "identifier", "left")
            .select("identifier", "portal_dataset_id", "title", "version", "modified", "publisher",
                    "portal_id", "portal", "portal_url", "platform", "spatial", "first_seq", "version_period"))


LATEST_COLUMNS = ["identifier", "version", "portal_id", "portal_url", "platform"]


def latest_by_version(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per (portal name, portal_dataset_id): the row with the highest version.

    Ties go to the highest ``first_seq``, then the lowest ``portal_id``. Rows
    with a null portal name form one group per portal_dataset_id. ``rows``
    are ``version_portals`` or ``enrich_datasets`` rows; ``columns`` are the
    winner's columns to return.
    """
    return top_per_group(
        rows, ["portal", "portal_dataset_id"],
        [F.col("version"), F.col("first_seq"), -F.col("portal_id")],
        columns or LATEST_COLUMNS,
    )


def latest_winners(cat: Catalog) -> DataFrame:
    """``latest_by_version`` of the catalog, picked on narrow rows."""
    return latest_by_version(version_portals(cat))


def latest_by_modified(cat: Catalog) -> DataFrame:
    """Per (portal_dataset_id, portal_id): the most recently modified version.

    Versions with no portal link group under a null portal_id. Ties go to the
    highest ``first_seq``.
    """
    rows = (cat.first_records.select("identifier", "portal_dataset_id", "modified", "first_seq")
            .join(cat.links, "identifier", "left"))
    return top_per_group(rows, ["portal_dataset_id", "portal_id"],
                         [F.col("modified"), F.col("first_seq")], ["identifier", "modified"])


def version_history(enriched: DataFrame) -> DataFrame:
    """Per (portal_dataset_id, portal name): every version, highest version first.

    Each entry is ``{identifier, version, modified}`` where ``modified`` is the
    lower bound of the version's period; ties order by identifier.
    """
    entry = F.struct(
        (-F.col("version")).alias("k"), F.col("identifier").alias("i"),
        F.struct(F.col("identifier"), F.col("version"), F.col("version_period.lower").alias("modified")).alias("e"))
    return (enriched.groupBy("portal_dataset_id", "portal")
            .agg(F.sort_array(F.collect_list(entry)).alias("_h"))
            .select("portal_dataset_id", "portal",
                    F.transform("_h", lambda x: x["e"]).cast(f"array<{HISTORY_ENTRY.simpleString()}>").alias("history")))


def _wins(latest: DataFrame) -> DataFrame:
    """``(identifier, k)``: the number of latest groups each identifier wins."""
    return latest.groupBy("identifier").agg(F.count(F.lit(1)).alias("k"))


def _repeat_each(sorted_list, k):
    return F.flatten(F.transform(sorted_list, lambda x: F.array_repeat(x, k.cast("int"))))


def collected_names(links: DataFrame, name_col: str, latest: DataFrame, out_col: str) -> DataFrame:
    """Names linked to each winning identifier, each repeated once per group it wins, sorted."""
    return (links.join(_wins(latest), "identifier")
            .groupBy("identifier", "k")
            .agg(F.sort_array(F.collect_list(name_col)).alias("_n"))
            .select("identifier", _repeat_each(F.col("_n"), F.col("k")).alias(out_col)))


def collected_distributions(cat: Catalog, latest: DataFrame) -> DataFrame:
    """Files of each winning identifier in position order, each repeated k times."""
    entry = F.struct(F.col("position").alias("p"), F.struct(
        F.col("title"), F.col("format"), F.col("access_url").alias("accessURL"),
        F.col("download_url").alias("downloadURL"), F.col("description")).alias("e"))
    return (cat.distributions.join(_wins(latest), "identifier")
            .groupBy("identifier", "k")
            .agg(F.sort_array(F.collect_list(entry)).alias("_d"))
            .select("identifier",
                    _repeat_each(F.transform("_d", lambda x: x["e"]), F.col("k"))
                    .cast(f"array<{DOCUMENT_DISTRIBUTION.simpleString()}>").alias("distribution")))


DOCUMENT_COLUMNS = [
    "id", "identifier", "title", "description", "publisher", "portal_id", "portal", "portal_url", "platform",
    "landing_page", "issued", "modified", "license", "spatial", "version", "version_period",
    "version_history", "distribution", "theme", "keyword", "raw",
]


def latest_dataset_documents(cat: Catalog) -> DataFrame:
    """Each dataset's latest version per portal name as one nested document.

    Picks the winners on narrow columns first, then joins the wide content
    (description, raw) and the four collected arrays, which are empty, never
    null, when missing. A null portal matches no history.
    """
    winners = latest_winners(cat)
    latest = (winners
              .join(cat.publishers, "identifier", "left")
              .join(version_coverage(cat), "identifier", "left"))
    history = version_history(version_portals(cat)).withColumnRenamed("history", "version_history")
    content = cat.dataset.select("id", "identifier", "title", "description", "landing_page", "issued",
                                 "modified", "license", "version_period", "raw")
    docs = (latest
            .join(content, "identifier")
            .join(history, ["portal_dataset_id", "portal"], "left")
            .join(collected_distributions(cat, winners), "identifier", "left")
            .join(collected_names(cat.themes, "theme", winners, "theme"), "identifier", "left")
            .join(collected_names(cat.keywords, "keyword", winners, "keyword"), "identifier", "left"))
    empty = {
        "version_history": f"array<{HISTORY_ENTRY.simpleString()}>",
        "distribution": f"array<{DOCUMENT_DISTRIBUTION.simpleString()}>",
        "theme": "array<string>",
        "keyword": "array<string>",
    }
    for col, typ in empty.items():
        docs = docs.withColumn(col, F.coalesce(F.col(col), F.array().cast(typ)))
    return docs.select(*DOCUMENT_COLUMNS)


def portal_directory(cat: Catalog) -> DataFrame:
    """Every catalog portal with platform, location name and location point as GeoJSON."""
    return cat.portal.select("portal_id", "name", "url", "description", "platform", "location_name",
                             point_geojson(F.col("location_point")).alias("location"))


def portal_dataset_counts(latest_modified: DataFrame) -> DataFrame:
    """Per portal_id (null is one group): current dataset count and newest modified."""
    return latest_modified.groupBy("portal_id").agg(
        F.count(F.lit(1)).alias("dataset_count"), F.max("modified").alias("modified"))


def portal_summary(cat: Catalog) -> DataFrame:
    """Every catalog portal with its count, last modification, platform and location.

    A portal with no current dataset has null count and modified, not 0.
    ``region`` is the location's name and ``location`` its point as GeoJSON.
    """
    counts = portal_dataset_counts(latest_by_modified(cat))
    return (cat.portal.join(counts, "portal_id", "left")
            .select("portal_id", "name", "url", "description", "dataset_count", "modified", "platform",
                    F.col("location_name").alias("region"),
                    point_geojson(F.col("location_point")).alias("location")))


def materialize_views(named_views: list[tuple[str, DataFrame]], out: str) -> DataFrame:
    """Store each ``(name, view)`` in order under ``out``, replacing it atomically.

    Each view goes to a new generation folder and is published by its marker
    before the next view is written, so a view is stored after the views it
    depends on. Returns ``view_name, row_count`` counted from what was written.
    """
    from vercat.sinks.publish import new_generation, publish, table_path, write_table

    spark = named_views[0][1].sparkSession
    counts = []
    for name, view in named_views:
        generation = new_generation(spark)
        write_table(view, out, name, generation)
        publish(spark, out, name, generation)
        counts.append((name, spark.read.parquet(table_path(out, name, generation)).count()))
    return spark.createDataFrame(counts, "view_name string, row_count bigint")
