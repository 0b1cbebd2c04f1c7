"""Catalog reports: rankings, headline statistics and API usage.

Reports count *current* datasets, i.e. rows of ``latest_by_modified``. Ranks
are computed by a range-partitioned sort (``rank_rows``), never in one task;
rankings take a ``limit`` for their first lines only.
``current`` and ``summary`` take ``latest_by_modified`` and ``portal_summary``
as stored earlier; without them a report derives them from the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vercat.functions.text import label
from vercat.operators.ids import rank_rows
from vercat.plans.catalog import Catalog
from vercat.plans.views import latest_by_modified, portal_summary
from vercat.sinks.publish import new_generation, publish, read_published, write_table


def _name_ranking(links: DataFrame, name_col: str, current: DataFrame, limit: int | None,
                  approximate: bool = False) -> DataFrame:
    joined = links.join(current.select("identifier", "portal_id"), "identifier")
    portals = (F.hll_sketch_estimate(F.hll_sketch_agg("portal_id", 14)).cast("double") if approximate
               else F.countDistinct("portal_id"))
    agg = joined.groupBy(label(F.col(name_col)).alias("name")).agg(
        F.count(F.lit(1)).alias("dataset_count"), portals.alias("portal_count"))
    return rank_rows(agg, [F.col("dataset_count").desc(), F.col("name").asc()], limit=limit)


def top_themes(cat: Catalog, current: DataFrame | None = None, limit: int | None = None) -> DataFrame:
    """Theme labels by joined current-dataset rows and distinct portals; case variants merge."""
    return _name_ranking(cat.themes, "theme", current or latest_by_modified(cat), limit)


def top_keywords(cat: Catalog, current: DataFrame | None = None, limit: int | None = None) -> DataFrame:
    """Keyword labels by joined current-dataset rows and distinct portals."""
    return _name_ranking(cat.keywords, "keyword", current or latest_by_modified(cat), limit)


def approx_top_keywords(cat: Catalog, limit: int | None = None) -> DataFrame:
    """``top_keywords`` with HyperLogLog portal counts (under 1% standard error).

    Counts and ranks stay exact; only the distinct-portal estimate is
    approximate. A sketch starts as a short list and grows only with its label,
    so rare labels cost little and common ones have a bound.
    """
    return _name_ranking(cat.keywords, "keyword", latest_by_modified(cat), limit, approximate=True)


def top_publishers(cat: Catalog, current: DataFrame | None = None, limit: int | None = None) -> DataFrame:
    """Publishers by current-dataset rows, grouped by exact text, labelled by ``label``."""
    current = (current or latest_by_modified(cat)).select("identifier").join(cat.publishers, "identifier", "left")
    agg = current.groupBy("publisher").agg(F.count(F.lit(1)).alias("dataset_count"))
    ranked = rank_rows(agg, [F.col("dataset_count").desc(), F.col("publisher").asc_nulls_first()], limit=limit)
    return ranked.select(label(F.col("publisher")).alias("name"), "publisher", "dataset_count", "rank")


def top_portals(cat: Catalog, current: DataFrame | None = None, limit: int | None = None) -> DataFrame:
    """Portal names by current datasets; namesakes merge, no-portal rows form the null group."""
    names = cat.portal.select("portal_id", "name")
    current = (current or latest_by_modified(cat)).select("portal_id").join(names, "portal_id", "left")
    agg = current.groupBy("name").agg(F.count(F.lit(1)).alias("dataset_count"))
    return rank_rows(agg, [F.col("dataset_count").desc(), F.col("name").asc_nulls_first()], limit=limit)


def top_platforms(cat: Catalog, summary: DataFrame | None = None, limit: int | None = None) -> DataFrame:
    """Platforms by the current datasets of their portals.

    ``dataset_count`` sums non-null portal counts (null when all are null and
    then ranked first); ``effective_portal_count`` counts portals with datasets.
    """
    summary = (summary or portal_summary(cat)).select("portal_id", "platform", "dataset_count")
    platforms = cat.platform_list.select(F.col("name").alias("_pname")).dropDuplicates()
    joined = summary.join(platforms, summary["platform"] == platforms["_pname"], "left")
    agg = joined.groupBy(F.col("_pname").alias("name")).agg(
        F.sum("dataset_count").cast("long").alias("dataset_count"),
        F.countDistinct("portal_id").alias("portal_count"),
        F.countDistinct(F.when(F.col("dataset_count").isNotNull(), F.col("portal_id"))).alias("effective_portal_count"),
    )
    return rank_rows(agg, [F.col("dataset_count").desc_nulls_first(), F.col("name").asc_nulls_first()], limit=limit)


def catalog_statistics(cat: Catalog, summary: DataFrame | None = None) -> DataFrame:
    """Six headline counts: datasets (per portal pair), distributions and four dictionaries."""
    parts = [
        (summary or portal_summary(cat)).agg(F.sum("dataset_count").cast("long").alias("value")).select(
            F.lit("dataset").alias("field"), "value"),
        cat.distributions.agg(F.count(F.lit(1)).alias("value")).select(F.lit("distribution").alias("field"), "value"),
        cat.keywords.select("keyword").distinct().agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("keyword").alias("field"), "value"),
        cat.themes.select("theme").distinct().agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("theme").alias("field"), "value"),
        cat.publishers.select("publisher").distinct().agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("publisher").alias("field"), "value"),
        cat.coverage_dictionary.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("dataset coverage").alias("field"), "value"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("field", F.col("value").cast("long").alias("value"))


STATISTICS = ["dataset", "distribution", "keyword", "theme", "publisher", "dataset coverage"]


def publish_reports(cat: Catalog, stored_views: str, out: str) -> DataFrame:
    """Store every ranking and the statistics under ``out``, as of the last refresh of the stored views.

    Current datasets and portal counts are read from ``stored_views``, names and
    dictionaries from the catalog as it is now. Returns the published lines:
    ``report, rank, name, value``.
    """
    spark = cat.spark
    current, summary = (read_published(spark, stored_views, v) for v in ("latest_by_modified", "portal_summary"))
    place = F.array_position(F.array(*map(F.lit, STATISTICS)), F.col("field"))
    tables = {
        "top_theme": top_themes(cat, current), "top_keyword": top_keywords(cat, current),
        "top_publisher": top_publishers(cat, current), "top_portal": top_portals(cat, current),
        "top_platform": top_platforms(cat, summary),
        "statistics": catalog_statistics(cat, summary).select(place.alias("rank"), F.col("field").alias("name"), "value"),
    }
    generation, lines = new_generation(spark), None
    for report, table in tables.items():
        write_table(table, out, report, generation)
        publish(spark, out, report, generation)
        value = "value" if report == "statistics" else "dataset_count"
        own = read_published(spark, out, report).select(
            F.lit(report).alias("report"), F.col("rank").cast("int").alias("rank"), "name", F.col(value).cast("long").alias("value"))
        lines = own if lines is None else lines.unionByName(own)
    return lines


def api_usage_summary(usage: DataFrame, apis: DataFrame) -> DataFrame:
    """Calls and last call per called API; uncalled APIs are absent."""
    agg = usage.groupBy(F.col("api_id").alias("id")).agg(
        F.count(F.lit(1)).alias("usage_count"), F.max("time").alias("last_used"))
    names = apis.select("id", "name").dropDuplicates(["id"])
    return agg.join(names, "id", "left").select("id", "name", "usage_count", "last_used")


def dictionary_case_variants(cat: Catalog) -> DataFrame:
    """Dictionary names that share a display label: ``dictionary, label, variants, n``."""
    sources = [
        ("keyword", cat.keywords.select(F.col("keyword").alias("name"))),
        ("theme", cat.themes.select(F.col("theme").alias("name"))),
        ("publisher", cat.publishers.select(F.col("publisher").alias("name"))),
    ]
    out = None
    for dictionary, names in sources:
        grouped = (names.distinct()
                   .groupBy(label(F.col("name")).alias("label"))
                   .agg(F.sort_array(F.collect_list("name")).alias("variants"), F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") >= 2)
                   .select(F.lit(dictionary).alias("dictionary"), "label", "variants", "n"))
        out = grouped if out is None else out.unionByName(grouped)
    return out


# The same result in plain SQL over the raw tables, used to test the job.
API_USAGE_SUMMARY_SQL = """
SELECT u.api_id AS id, r.name, count(*) AS usage_count, max(u.time) AS last_used
FROM api_usage u
LEFT JOIN (SELECT id, any_value(name) AS name FROM report_apis GROUP BY id) r ON r.id = u.api_id
GROUP BY u.api_id, r.name
"""
