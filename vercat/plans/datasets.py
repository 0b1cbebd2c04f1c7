"""Dataset-side ingest: harvested records into versions, links and dictionaries.

Every step is set-based. The record with the lowest ``seq`` for an identifier
makes the version and supplies its content; every valid record adds a portal
link. Nothing depends on how the records were split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vercat.functions import geo
from vercat.functions.jsontext import is_single_json_value
from vercat.operators.rings import crossing_rings
from vercat.session import materialize

CONTENT_COLUMNS = [
    "portal_dataset_id", "title", "description", "publisher", "landing_page", "issued", "modified",
    "license", "spatial", "version", "version_period", "keyword", "theme", "distribution", "raw",
]

#: Rings with more vertices than this are not tested by comparing all pairs of edges.
LONG_RING = 200

VERSION_COLUMNS = [
    "identifier", "portal_dataset_id", "title", "description", "issued", "modified", "landing_page",
    "license", "raw", "version", "version_period", "first_seq",
]


def first_seqs(valid: DataFrame) -> DataFrame:
    """``(identifier, first_seq)``: the lowest seq of each identifier's valid records."""
    return valid.groupBy("identifier").agg(F.min("seq").alias("first_seq"))


def first_records(records: DataFrame, firsts: DataFrame, copied: DataFrame | None = None) -> DataFrame:
    """``firsts`` with the content of the record that each ``first_seq`` names.

    ``portal_dataset_id`` falls back to ``title`` when the record has none.
    Winners are known by number before any content moves, so a view reads and
    shuffles only the content columns it uses. Records that repeat a seq are
    copies and count once. ``copied`` names the repeated ``seq`` values if they are known and few enough for
    every task to hold: then only these records' content is sorted to find copies, and no other.
    """
    content = records.select("seq", *CONTENT_COLUMNS)
    if copied is not None:
        repeated = F.broadcast(copied.select("seq"))
        content = content.join(repeated, "seq", "left_anti").unionByName(
            content.join(repeated, "seq", "left_semi").dropDuplicates(["seq"]))
    # The few bytes per winner are hashed, so the content is not sorted for the join.
    found = firsts.hint("shuffle_hash").join(content, F.col("first_seq") == F.col("seq"))
    return ((found.dropDuplicates(["first_seq"]) if copied is None else found).drop("seq")
            .withColumn("portal_dataset_id", F.coalesce("portal_dataset_id", "title")))


def new_version_flags(valid: DataFrame) -> DataFrame:
    """``(seq, identifier, is_new)``: true only for each identifier's lowest seq."""
    pairs = valid.select("seq", "identifier").dropDuplicates(["seq"])
    first = pairs.groupBy("identifier").agg(F.min("seq").alias("_first"))
    return pairs.join(first, "identifier").select("seq", "identifier", (F.col("seq") == F.col("_first")).alias("is_new"))


def portal_links(valid: DataFrame) -> DataFrame:
    """Distinct ``(identifier, portal_id)`` over valid records with a portal."""
    return valid.where(F.col("portal_id").isNotNull()).select("identifier", "portal_id").distinct()


def publisher_links(versions: DataFrame) -> DataFrame:
    """``(identifier, publisher)`` for versions with a non-null publisher; '' is a publisher."""
    return versions.where(F.col("publisher").isNotNull()).select("identifier", "publisher")


def name_links(versions: DataFrame, list_col: str, name_col: str) -> DataFrame:
    """Distinct ``(identifier, name)`` over a version's list; nulls and '' create nothing."""
    return (versions.select("identifier", F.explode(F.array_distinct(list_col)).alias(name_col))
            .where(F.col(name_col).isNotNull() & (F.col(name_col) != "")))


def dictionary(links: DataFrame, name_col: str) -> DataFrame:
    """Distinct names of a link table, as a one-column dictionary."""
    return links.select(name_col).distinct()


def distribution_rows(versions: DataFrame) -> DataFrame:
    """One row per element of each version's distribution list, with its 0-based position.

    A missing title stays null; repeated elements stay repeated; a null element
    gives a row of nulls; null or empty lists give no rows.
    """
    e = F.col("_e")
    return versions.select("identifier", F.posexplode("distribution").alias("position", "_e")).select(
        "identifier", F.col("position").cast("int").alias("position"),
        e["title"].alias("title"), e["accessURL"].alias("access_url"), e["downloadURL"].alias("download_url"),
        e["format"].alias("format"), e["description"].alias("description"), e["extension"].alias("extension"),
    )


def normalize_geometries(texts: DataFrame, col: str = "spatial") -> DataFrame:
    """Typed 2-D MultiPolygons for each distinct non-null GeoJSON text.

    Returns ``spatial, srid, coordinates, error``; see ``geo.parse_areal``.
    """
    distinct = texts.select(F.col(col).alias("spatial")).where(F.col("spatial").isNotNull()).distinct()
    parsed = geo.parse_areal(F.col("spatial"), is_single_json_value(F.col("spatial")))
    return distinct.select("spatial", parsed.alias("_g")).select(
        "spatial", F.col("_g.srid").alias("srid"), F.col("_g.coordinates").alias("coordinates"),
        F.col("_g.error").alias("error"))


def clean_coverages(normalized: DataFrame) -> DataFrame:
    """Shape key and validity of each parsed geometry: ``spatial, coordinates, shape_key, status``.

    Equal point sets get equal keys whatever the ring start, direction,
    repeated vertices or polygon and hole order; ``status`` is ``invalid`` when
    a ring crosses itself. Texts too short for a long ring are tested in place,
    the others through cells of a grid (``operators/rings.py``).
    """
    def keyed(texts: DataFrame) -> DataFrame:
        staged = texts.where(F.col("error").isNull()).select(
            "spatial", "coordinates", geo.canonical_multipolygon(F.col("coordinates")).alias("_canon"))
        return staged.withColumn("shape_key", geo.shape_key(F.col("_canon")))

    long = F.length("spatial") > LONG_RING * len("[0,0],")
    short_ones, long_ones = keyed(normalized.where(~long)), keyed(normalized.where(long))
    crossing = crossing_rings(long_ones, "shape_key", "_canon").withColumn("_crosses", F.lit(True))
    tested = (short_ones.withColumn("_crosses", geo.multipolygon_crosses_itself(F.col("_canon"))).drop("_canon")
              .unionByName(long_ones.drop("_canon").join(crossing, "shape_key", "left")))
    return tested.select("spatial", "coordinates", "shape_key",
                         F.when(F.col("_crosses"), F.lit("invalid")).otherwise(F.lit("valid")).alias("status"))


def coverage_shapes(versions: DataFrame) -> DataFrame:
    """``(identifier, first_seq, shape_key, coordinates, status)`` for versions with a coverage."""
    with_spatial = versions.where(F.col("spatial").isNotNull()).select("identifier", "first_seq", "spatial")
    # Stored, so that each distinct text is parsed once and not again by every filter on the result.
    shapes = clean_coverages(materialize(normalize_geometries(with_spatial)))
    return with_spatial.join(shapes, "spatial").drop("spatial")


def coverage_dictionary(shapes: DataFrame) -> DataFrame:
    """One entry per shape key: the geometry of the earliest version that brought it.

    ``shape_key, coordinates, status, first_seq``; a reused shape keeps the
    geometry first stored, as a get-or-create insert would.
    """
    rep = F.struct("coordinates", "status")
    return (shapes.groupBy("shape_key")
            .agg(F.min("first_seq").alias("first_seq"), F.min_by(rep, "first_seq").alias("_r"))
            .select("shape_key", F.col("_r.coordinates").alias("coordinates"), F.col("_r.status").alias("status"),
                    "first_seq"))
