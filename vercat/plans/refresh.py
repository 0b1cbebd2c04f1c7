"""Stored views kept up to date: after a harvest, only the datasets that it touched are computed again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vercat.plans.search import search_vectors
from vercat.plans.stored import StoredCatalog
from vercat.plans.views import latest_by_modified, materialize_views, portal_dataset_counts, portal_summary
from vercat.session import materialize
from vercat.sinks.publish import new_generation, publish, read_published, write_table

AS_OF = "as_of"


def _publish(rows: DataFrame, out: str, name: str) -> None:
    generation = new_generation(rows.sparkSession)
    write_table(rows, out, name, generation)
    publish(rows.sparkSession, out, name, generation)


def _note_batch(cat: StoredCatalog, out: str) -> None:
    """Write down which batch the views show; last, so that an interrupted refresh is done again."""
    _publish(cat.spark.createDataFrame([(cat.as_of,)], "batch bigint"), out, AS_OF)


def store_views(cat: StoredCatalog, out: str) -> DataFrame:
    """Compute and store latest_by_modified, portal_summary and search_vectors, in this order: ``view_name, row_count``."""
    counts = materialize_views([("latest_by_modified", latest_by_modified(cat)), ("portal_summary", portal_summary(cat)),
                                ("search_vectors", search_vectors(cat))], out)
    _note_batch(cat, out)
    return counts


def _change(before: Column, after: Column) -> Column:
    """Added, removed or changed, from a value that is null on the side where the row is missing."""
    return F.when(before.isNull(), "added").when(after.isNull(), "removed").when(before != after, "changed")


def refresh_views(cat: StoredCatalog, out: str) -> DataFrame:
    """Bring the views stored under ``out`` to the state of ``cat``; every row that changed.

    ``view_name, portal_id, portal_dataset_id, identifier, change``. A latest version can only change in a
    dataset that got a version or a portal link since the last refresh, so groups and
    term vectors are computed for these datasets alone and the others' rows
    are copied. Portals are counted again where one of their groups changed.
    Each view is replaced as a whole once it is written.
    """
    spark = cat.spark
    since = read_published(spark, out, AS_OF).first()["batch"]
    datasets = materialize(cat.datasets_since(since))
    part = cat.restricted(datasets)

    stored = read_published(spark, out, "latest_by_modified")
    winners = materialize(latest_by_modified(part))
    was = stored.join(datasets, "portal_dataset_id", "left_semi").alias("was")
    now = winners.alias("now")
    same_group = (F.col("was.portal_dataset_id") == F.col("now.portal_dataset_id")) & F.col("was.portal_id").eqNullSafe(F.col("now.portal_id"))
    groups = materialize(was.join(now, same_group, "full").select(
        F.coalesce("now.portal_id", "was.portal_id").alias("portal_id"), F.coalesce("now.portal_dataset_id", "was.portal_dataset_id").alias("portal_dataset_id"),
        F.coalesce("now.identifier", "was.identifier").alias("identifier"),
        _change(F.col("was.identifier"), F.col("now.identifier")).alias("change")).where("change IS NOT NULL"))
    _publish(stored.join(datasets, "portal_dataset_id", "left_anti").unionByName(winners).select(*stored.columns), out, "latest_by_modified")

    summary = read_published(spark, out, "portal_summary")
    recounted = groups.where("portal_id IS NOT NULL").select("portal_id").distinct()
    counts = portal_dataset_counts(read_published(spark, out, "latest_by_modified").join(recounted, "portal_id", "left_semi"))
    fresh = recounted.join(counts, "portal_id", "left").select("portal_id", F.struct("dataset_count", "modified").alias("fresh"))
    renewed = materialize(summary.join(fresh, "portal_id", "left").withColumn("old", F.struct("dataset_count", "modified")))
    count = F.coalesce("fresh", "old")
    _publish(renewed.withColumns({c: count[c] for c in ("dataset_count", "modified")}).select(*summary.columns), out, "portal_summary")
    portals = renewed.where(F.col("fresh").isNotNull() & ~F.col("fresh").eqNullSafe(F.col("old"))).select("portal_id")

    vectors = read_published(spark, out, "search_vectors")
    own = part.first_records.select("identifier")
    made = materialize(search_vectors(part))
    left, entered = (v.select("identifier").distinct() for v in (vectors.join(own, "identifier", "left_semi"), made))
    documents = materialize(left.join(entered, "identifier", "left_anti").withColumn("change", F.lit("removed")).unionByName(
        entered.join(left, "identifier", "left_anti").withColumn("change", F.lit("added"))))
    _publish(vectors.join(own, "identifier", "left_anti").unionByName(made).select(*vectors.columns), out, "search_vectors")
    _note_batch(cat, out)

    none, text = F.lit(None).cast("bigint"), F.lit(None).cast("string")
    columns = ["view_name", "portal_id", "portal_dataset_id", "identifier", "change"]
    return (groups.withColumn("view_name", F.lit("latest_by_modified")).select(*columns)
            .unionByName(portals.select(F.lit("portal_summary").alias("view_name"), "portal_id", text.alias("portal_dataset_id"),
                                        text.alias("identifier"), F.lit("changed").alias("change")))
            .unionByName(documents.select(F.lit("search_vectors").alias("view_name"), none.alias("portal_id"), text.alias("portal_dataset_id"),
                                          "identifier", "change")))
