"""Structured Streaming ingest: dataset records, portal records and API usage.

Each stream writes through ``foreachBatch``. A micro-batch writes its rows to
``<table>/batch_id=<n>`` folders, replacing what they hold, then adds a
completion marker ``_commits/<n>``; readers only see batches with a marker.
When a run stops after writing a batch but before Spark records it as done,
the restart replays the batch with the same id, which rewrites the same
folders: nothing is added twice. Spark's checkpoint folder holds the source
offsets; the stored tables are the ingest state, so nothing expires and there
is no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from vercat.operators.ids import assign_ids
from vercat.operators.periods import close_periods
from vercat.plans import datasets as ds
from vercat.plans.portals import ingest_portals
from vercat.plans.validation import record_rejects, with_record_errors
from vercat.session import materialize

BATCH = "batch_id"

#: So many sequence numbers fit into every task's memory with ease.
FEW_COPIES = 1 << 20

#: Chains are all closed again when this many times the new links are at least as many as the stored ones.
MANY_LINKS = 10


# ------------------------------------------------------------ batch storage

def write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    """Replace the rows of ``table`` for ``batch_id`` (idempotent on replay)."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{table}/{BATCH}={batch_id}")


def _no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """An empty table that Spark knows to be empty, so that joins with it cost nothing."""
    return spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)]).where(F.lit(False))


def commit_batch(spark: SparkSession, root: str, batch_id: int) -> None:
    """Mark ``batch_id`` complete; written last, after every table of the batch."""
    (spark.range(batch_id, batch_id + 1, numPartitions=1).select(F.col("id").alias(BATCH))
     .write.mode("overwrite").parquet(f"{root.rstrip('/')}/_commits/{batch_id}"))


def committed(spark: SparkSession, root: str) -> DataFrame:
    """``batch_id`` of every completed batch (empty before the first)."""
    try:
        return spark.read.parquet(f"{root.rstrip('/')}/_commits/*").select(BATCH).distinct()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return _no_rows(spark, f"{BATCH} long")


def read_batches(spark: SparkSession, root: str, table: str, schema: str,
                 before: int | None = None) -> DataFrame:
    """Rows of ``table`` from completed batches (only those below ``before`` if given)."""
    try:
        rows = spark.read.schema(f"{schema}, {BATCH} long").parquet(f"{root.rstrip('/')}/{table}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return _no_rows(spark, f"{schema}, {BATCH} long")
    done = committed(spark, root)
    if before is not None:
        done = done.where(F.col(BATCH) < before)
    return rows.join(done, BATCH, "left_semi")


def run_batches(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start ``stream`` with ``handler(batch, batch_id)`` for every micro-batch, resuming from ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# --------------------------------------------------------------- API usage

USAGE_SUMMARY = "api_usage_summary"


def api_usage_stream(usage: DataFrame, apis: DataFrame, out: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Keep per-API call counts and last call times while usage events stream in.

    The counts are Spark's streaming aggregation state (one entry per API),
    saved in the checkpoint with every micro-batch, so a replayed batch is
    counted once. Each batch stores the complete summary as that batch's rows.
    """
    counts = usage.groupBy(F.col("api_id").alias("id")).agg(
        F.count(F.lit(1)).alias("usage_count"), F.max("time").alias("last_used"))
    names = apis.select("id", "name").dropDuplicates(["id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        summary = batch.join(names, "id", "left").select("id", "name", "usage_count", "last_used")
        write_batch(summary, out, USAGE_SUMMARY, batch_id)
        commit_batch(batch.sparkSession, out, batch_id)

    return (counts.writeStream.outputMode("complete").foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(**({"availableNow": True} if available_now else {"processingTime": "30 seconds"}))
            .start())


def read_api_usage_summary(spark: SparkSession, out: str) -> DataFrame:
    """The summary stored by the newest completed batch."""
    rows = read_batches(spark, out, USAGE_SUMMARY, "id bigint, name string, usage_count bigint, last_used timestamp")
    newest = rows.agg(F.max(BATCH).alias(BATCH))
    return rows.join(newest, BATCH).select("id", "name", "usage_count", "last_used")


# ----------------------------------------------------------------- portals

PORTAL_SCHEMA = ("portal_id bigint, name string, url string, description string, platform string, "
                 "location_name string, location_point array<double>")
CREATED_SCHEMA = "name string, point array<double>, portal_id bigint"


def portal_stream(portals: DataFrame, platforms: DataFrame, locations: DataFrame, out: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Ingest portal records as they arrive, in portal_id order.

    Locations created by records of earlier batches resolve like loaded ones,
    so a created location is visible to every later record.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = read_batches(spark, out, "location", CREATED_SCHEMA, before=batch_id)
        result = ingest_portals(batch, platforms, locations, created_before=earlier.drop(BATCH))
        write_batch(result["portal"], out, "portal", batch_id)
        write_batch(result["created_locations"], out, "location", batch_id)
        write_batch(result["rejects"], out, "portal_rejects", batch_id)
        commit_batch(spark, out, batch_id)

    return run_batches(portals, handle, checkpoint, available_now)


def read_portals(spark: SparkSession, out: str) -> DataFrame:
    """Stored portals: ``portal_id, name, url, platform, location_name, location_point``."""
    return read_batches(spark, out, "portal", PORTAL_SCHEMA).select(
        "portal_id", "name", "url", "platform", "location_name", "location_point")


# ---------------------------------------------------------------- datasets

VERSION_SCHEMA = ("id bigint, identifier string, first_seq bigint, portal_dataset_id string, title string, "
                  "description string, publisher string, landing_page string, issued timestamp, "
                  "modified timestamp, license string, spatial string, version int, "
                  "version_period struct<lower:timestamp,upper:timestamp>, keyword array<string>, "
                  "theme array<string>, distribution array<struct<title:string,accessURL:string,"
                  "downloadURL:string,format:string,description:string,extension:string>>, raw string")
LINK_SCHEMA = "identifier string, portal_id bigint"
PERIOD_SCHEMA = "identifier string, version_period struct<lower:timestamp,upper:timestamp>"
NAME_SCHEMA = "kind string, name string, id bigint"
COVERAGE_SCHEMA = ("shape_key string, coordinates array<array<array<array<double>>>>, status string, "
                   "first_seq bigint, id bigint")


def _next_ids(new: DataFrame, stored: DataFrame, order_by: list[str]) -> DataFrame:
    """``new`` with ids that go on from the largest stored one."""
    return assign_ids(new, order_by, stored.agg(F.max("id")).first()[0] or 0)


def _extend_dictionaries(spark: SparkSession, written: DataFrame, out: str, batch_id: int) -> None:
    """Store the new versions' publishers, keywords, themes and coverages, and link the versions to them."""
    links = {"publisher": ds.publisher_links(written), "keyword": ds.name_links(written, "keyword", "keyword"),
             "theme": ds.name_links(written, "theme", "theme")}
    names = None
    for kind, rows in links.items():
        write_batch(rows, out, f"{kind}s", batch_id)
        own = rows.select(F.lit(kind).alias("kind"), F.col(kind).alias("name"))
        names = own if names is None else names.unionByName(own)
    stored = read_batches(spark, out, "names", NAME_SCHEMA, before=batch_id).drop(BATCH)
    new_names = names.distinct().join(stored, ["kind", "name"], "left_anti")
    write_batch(_next_ids(new_names, stored, ["kind", "name"]), out, "names", batch_id)

    shapes = materialize(ds.coverage_shapes(written))
    write_batch(shapes.select("identifier", "shape_key"), out, "coverage_links", batch_id)
    stored = read_batches(spark, out, "coverages", COVERAGE_SCHEMA, before=batch_id).drop(BATCH)
    new_shapes = ds.coverage_dictionary(shapes).join(stored, "shape_key", "left_anti")
    write_batch(_next_ids(new_shapes, stored, ["first_seq", "shape_key"]), out, "coverages", batch_id)


def _touched_chains(all_versions: DataFrame, stored_links: DataFrame, new_links: DataFrame) -> tuple[DataFrame | None, DataFrame, DataFrame]:
    """Identifiers on a chain that new links touched, and the versions and links of all chains these are on.

    If the new links are many beside the stored ones, finding these chains costs more than
    closing all. Then all versions and links are returned, and no identifiers.
    """
    if new_links.count() * MANY_LINKS >= stored_links.count():
        return None, all_versions, stored_links.unionByName(new_links)
    all_links = materialize(stored_links.unionByName(new_links).join(all_versions.select("identifier", "portal_dataset_id"), "identifier"))
    chain = ["portal_dataset_id", "portal_id"]
    touched = new_links.join(all_versions.select("identifier", "portal_dataset_id"), "identifier").select(*chain).distinct()
    members = materialize(all_links.join(touched, chain, "left_semi").select("identifier").distinct())
    member_chains = all_links.join(members, "identifier", "left_semi").select(*chain).distinct()
    chain_links = materialize(all_links.join(member_chains, chain, "left_semi").select("identifier", "portal_id"))
    chain_versions = materialize(all_versions.join(chain_links.select("identifier").distinct(), "identifier", "left_semi"))
    return members, chain_versions, chain_links


def ingest_dataset_batch(batch: DataFrame, portal_ids: DataFrame, out: str, batch_id: int) -> None:
    """Add a batch of harvested records, of any size, to the stored catalog under ``out``.

    Rejects are quarantined with their reasons; replayed rows and known
    identifiers add no version; every valid record may add a portal link; new
    versions bring their dictionary entries, links and distributions; and the
    periods of every version on a chain the batch touched are closed again from
    the complete chains, so the result never depends on the batch split.
    Stored ids and content never change. Readers see the batch once its
    completion marker is written, so all of it or nothing.
    """
    spark = batch.sparkSession
    checked = materialize(with_record_errors(batch, portal_ids).select("seq", "identifier", "portal_id", "errors"))
    write_batch(record_rejects(checked), out, "rejects", batch_id)
    valid = checked.where(F.size("errors") == 0)

    stored_versions = read_batches(spark, out, "versions", VERSION_SCHEMA, before=batch_id).drop(BATCH)
    stored_links = read_batches(spark, out, "links", LINK_SCHEMA, before=batch_id).drop(BATCH)

    new = ds.first_seqs(valid).join(stored_versions.select("identifier"), "identifier", "left_anti")
    copied = materialize(checked.groupBy("seq").count().where("count > 1").select("seq"))
    firsts = _next_ids(new, stored_versions, ["first_seq"])
    write_batch(ds.first_records(batch, firsts, copied if copied.count() <= FEW_COPIES else None), out, "versions", batch_id)
    write_batch(ds.portal_links(valid).join(stored_links, ["identifier", "portal_id"], "left_anti"), out, "links", batch_id)
    written = read_batches_including(spark, out, "versions", VERSION_SCHEMA, batch_id).drop(BATCH)
    new_links = read_batches_including(spark, out, "links", LINK_SCHEMA, batch_id).drop(BATCH)
    _extend_dictionaries(spark, written, out, batch_id)
    write_batch(ds.distribution_rows(written), out, "distributions", batch_id)

    chained = ["identifier", "portal_dataset_id", "modified", "version", "version_period"]
    all_versions = stored_versions.select(*chained).unionByName(written.select(*chained))
    if committed(spark, out).where(F.col(BATCH) < batch_id).isEmpty():
        # Nothing was stored before, so the batch holds every chain whole.
        members, chain_versions, chain_links = None, all_versions, new_links
    else:
        members, chain_versions, chain_links = _touched_chains(all_versions, stored_links, new_links)
    reclosed = close_periods(chain_versions, chain_links)
    if members is not None:
        reclosed = reclosed.join(members, "identifier", "left_semi").unionByName(
            written.select("identifier", "version_period").join(members, "identifier", "left_anti"))
    before = latest_periods(spark, out, batch_id).withColumnRenamed("version_period", "_before")
    changed = (reclosed.join(before, "identifier", "left")
               .where(~F.col("version_period").eqNullSafe(F.col("_before"))).drop("_before"))
    write_batch(changed, out, "periods", batch_id)
    commit_batch(spark, out, batch_id)


def latest_periods(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """``(identifier, version_period)`` as last closed (by batches below ``before`` if given)."""
    return (read_batches(spark, out, "periods", PERIOD_SCHEMA, before=before)
            .groupBy("identifier").agg(F.max_by("version_period", BATCH).alias("version_period")))


def batch_changes(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """Every version that a batch added, linked to a further portal or gave another period:
    ``identifier, is_new, new_portals, version_period``, with the period after the batch."""
    def of_batch(table: str, schema: str, is_new: bool, portals: int) -> DataFrame:
        return read_batches_including(spark, out, table, schema, batch_id).select(
            "identifier", F.lit(is_new).alias("is_new"), F.lit(portals).cast("long").alias("new_portals"))

    touched = (of_batch("versions", VERSION_SCHEMA, True, 0).unionByName(of_batch("links", LINK_SCHEMA, False, 1))
               .unionByName(of_batch("periods", PERIOD_SCHEMA, False, 0))
               .groupBy("identifier").agg(F.max("is_new").alias("is_new"), F.sum("new_portals").alias("new_portals")))
    return touched.join(latest_periods(spark, out, batch_id + 1), "identifier")


def read_batches_including(spark: SparkSession, out: str, table: str, schema: str, batch_id: int) -> DataFrame:
    """Rows of ``table`` written by ``batch_id`` itself (not yet committed)."""
    return spark.read.schema(f"{schema}, {BATCH} long").parquet(f"{out.rstrip('/')}/{table}").where(F.col(BATCH) == batch_id)


def dataset_stream(records: DataFrame, portal_ids: DataFrame, out: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Ingest harvested records read as a stream in seq order; see ``ingest_dataset_batch``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_dataset_batch(batch, portal_ids, out, batch_id)

    return run_batches(records, handle, checkpoint, available_now)


def read_dataset_versions(spark: SparkSession, out: str) -> DataFrame:
    """Stored versions with their ``id`` and their newest closed period."""
    versions = read_batches(spark, out, "versions", VERSION_SCHEMA).drop(BATCH, "version_period")
    return versions.join(latest_periods(spark, out), "identifier").select("id", *ds.VERSION_COLUMNS)
