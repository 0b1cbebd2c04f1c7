"""Counts of harvested records per portal and day, kept current while records stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vercat.plans.validation import with_record_errors
from vercat.session import materialize
from vercat.streaming.ingest import BATCH, commit_batch, read_batches, run_batches, write_batch

FIRST_SCHEMA = "identifier string, seq bigint, portal_id bigint, day date"
COUNT_SCHEMA = "portal_id bigint, day date, records bigint, rejected bigint, new_versions bigint"


def count_batch(batch: DataFrame, portal_ids: DataFrame, known: DataFrame, out: str, batch_id: int) -> None:
    """Store what a micro-batch changes in the counts under ``out``.

    A ``seq`` seen before is a copy and counts nothing. An identifier counts as
    new where its first valid record lies; if an earlier one turns up later, the
    count moves there. ``known`` holds the identifiers that the catalog had
    before. A replayed batch replaces its own changes.
    """
    spark = batch.sparkSession
    checked = with_record_errors(batch, portal_ids).select(
        "seq", "identifier", "portal_id", F.to_date("harvested_at").alias("day"), (F.size("errors") > 0).alias("bad"))
    rows = materialize(checked.dropDuplicates(["seq"]))
    # Records come nearly in order, so this bound spares reading most of what was seen.
    lowest = rows.agg(F.min("seq")).first()[0]
    seen = read_batches(spark, out, "seen", "seq bigint", before=batch_id).where(F.col("seq") >= F.lit(lowest))
    fresh = materialize(rows.join(seen, "seq", "left_anti"))
    write_batch(fresh.select("seq"), out, "seen", batch_id)

    own = (fresh.where(~F.col("bad")).groupBy("identifier").agg(F.min(F.struct("seq", "portal_id", "day")).alias("own"))
           .join(known.select("identifier"), "identifier", "left_anti"))
    before = (read_batches(spark, out, "firsts", FIRST_SCHEMA, before=batch_id)
              .groupBy("identifier").agg(F.min(F.struct("seq", "portal_id", "day")).alias("before")))
    firsts = materialize(own.join(before, "identifier", "left").where("before IS NULL OR own.seq < before.seq"))
    write_batch(firsts.select("identifier", "own.*"), out, "firsts", batch_id)

    changes = (fresh.select("portal_id", "day", F.lit(1).alias("records"), F.col("bad").cast("int").alias("rejected"), F.lit(0).alias("new"))
               .unionByName(firsts.select("own.portal_id", "own.day", F.lit(0).alias("records"), F.lit(0).alias("rejected"), F.lit(1).alias("new")))
               .unionByName(firsts.where("before IS NOT NULL").select(
                   "before.portal_id", "before.day", F.lit(0).alias("records"), F.lit(0).alias("rejected"), F.lit(-1).alias("new"))))
    write_batch(changes.groupBy("portal_id", "day").agg(F.sum("records").alias("records"), F.sum("rejected").alias("rejected"),
                                                        F.sum("new").alias("new_versions")), out, "counts", batch_id)
    commit_batch(spark, out, batch_id)


def harvest_monitor_stream(records: DataFrame, portal_ids: DataFrame, known: DataFrame, out: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Count harvested records read as a stream; see ``count_batch``."""
    return run_batches(records, lambda batch, n: count_batch(batch, portal_ids, known, out, n), checkpoint, available_now)


def read_harvest_monitor(spark: SparkSession, out: str) -> DataFrame:
    """``portal_id, day, records, rejected, new_versions`` over all completed batches."""
    return (read_batches(spark, out, "counts", COUNT_SCHEMA).drop(BATCH).groupBy("portal_id", "day")
            .agg(*[F.sum(c).alias(c) for c in ("records", "rejected", "new_versions")]))
