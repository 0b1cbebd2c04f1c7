"""Catalog diagnostics: chains, mirrors, conflicts and namesakes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vercat.operators.graph import connected_components, star_edges
from vercat.operators.sequence import earlier_greater_counts, next_values
from vercat.plans.catalog import Catalog
from vercat.plans.datasets import CONTENT_COLUMNS


def chain_rows(cat: Catalog, closed_periods: bool = False) -> DataFrame:
    """Every (chain, version): ``portal_id, portal_dataset_id, identifier, modified, version, first_seq``,
    plus the closed ``version_period`` when asked for."""
    cols = ["identifier", "portal_dataset_id", "modified", "version", "first_seq"]
    source = cat.versions.select(*cols, "version_period") if closed_periods else cat.first_records.select(*cols)
    return source.join(cat.links, "identifier")


def version_chain_check(cat: Catalog) -> DataFrame:
    """Gaps and overlaps between consecutive versions' closed periods in each chain.

    Chain order is modified, version, identifier; the next version comes from
    ``next_values``, which splits a long chain across tasks.
    """
    rows = chain_rows(cat, closed_periods=True).withColumn("lower", F.col("version_period.lower"))
    paired = next_values(rows, ["portal_dataset_id", "portal_id"],
                         [F.col("modified"), F.col("version"), F.col("identifier")], ["identifier", "lower"])
    upper, nxt = F.col("version_period.upper"), F.col("next_lower")
    kind = (F.when(upper.isNull() | nxt.isNull() | (upper > nxt), F.lit("overlap"))
            .when(upper < nxt, F.lit("gap")))
    return (paired.where(F.col("next_identifier").isNotNull())
            .withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("portal_id", "portal_dataset_id", "identifier", "next_identifier", "kind"))


def mirrored_datasets(cat: Catalog) -> DataFrame:
    """Versions linked to two or more portals, with their sorted portal ids."""
    return (cat.links.groupBy("identifier")
            .agg(F.sort_array(F.collect_list("portal_id")).alias("portal_ids"), F.count(F.lit(1)).alias("portal_count"))
            .where(F.col("portal_count") >= 2))


def mirror_clusters(cat: Catalog) -> DataFrame:
    """Connected groups of portals that share published versions; cluster id is the least portal id."""
    components = connected_components(star_edges(cat.links, "identifier", "portal_id"))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (components.join(sizes, "component")
            .where(F.col("cluster_size") >= 2)
            .select(F.col("node").alias("portal_id"), F.col("component").alias("cluster_id"), "cluster_size"))


def identifier_conflicts(cat: Catalog) -> DataFrame:
    """Identifiers delivered again with different content (every column but seq and portal_id)."""
    content = F.struct(*[F.col(c) for c in ["identifier"] + CONTENT_COLUMNS])
    fingerprint = F.sha2(F.to_json(content, {"ignoreNullFields": "false",
                                             "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256)
    hashed = cat.raw_records.select("seq", fingerprint.alias("_content"))
    per_seq = cat.valid_records.select("seq", "identifier").join(hashed, "seq").dropDuplicates(["seq"])
    return (per_seq.groupBy("identifier")
            .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("_content").alias("variants"),
                 F.min("seq").alias("kept_seq"))
            .where(F.col("variants") >= 2))


def late_arrivals(cat: Catalog) -> DataFrame:
    """Versions that arrived after a newer version (strictly later modified) of their chain.

    For each (chain, version), counts the chain's versions with a lower
    ``first_seq`` and a strictly later ``modified``, however long the chain.
    """
    rows = chain_rows(cat).select("portal_id", "portal_dataset_id", "identifier", "first_seq", "modified")
    counted = earlier_greater_counts(rows, ["portal_id", "portal_dataset_id"], "first_seq", "modified", "newer_versions")
    return counted.select("portal_id", "portal_dataset_id", "identifier", "modified", "newer_versions")


def latest_disagreements(cat: Catalog) -> DataFrame:
    """Chains whose highest version is not their most recently modified version."""
    agg = chain_rows(cat).groupBy("portal_id", "portal_dataset_id").agg(
        F.max_by("identifier", F.struct("version", "first_seq")).alias("by_version"),
        F.max_by("identifier", F.struct("modified", "first_seq")).alias("by_modified"))
    return agg.where(F.col("by_version") != F.col("by_modified"))


def portal_namesakes(cat: Catalog) -> DataFrame:
    """Exact portal names held by several catalog portals."""
    return (cat.portal.where(F.col("name").isNotNull())
            .groupBy("name")
            .agg(F.sort_array(F.collect_list("portal_id")).alias("portal_ids"), F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= 2))


# The same result in plain SQL over the raw tables, used to test the job
# (catalog portals are the portal rows with a url).
PORTAL_NAMESAKES_SQL = """
SELECT name, list_sort(list(portal_id)) AS portal_ids, count(*) AS n
FROM portals
WHERE url IS NOT NULL AND name IS NOT NULL
GROUP BY name
HAVING count(*) >= 2
"""
