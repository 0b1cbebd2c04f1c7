"""Row rules of the stored tables, as jobs that return the offending rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vercat.functions.geo import areal_error
from vercat.functions.jsontext import is_single_json_value

REQUIRED_RECORD_COLUMNS = ["title", "identifier", "modified", "landing_page", "raw", "version", "version_period"]


def _codes(*conditions: tuple[Column, str]) -> Column:
    """Sorted list of the codes whose condition holds."""
    return F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in conditions])))


def _bad_period(period: Column) -> Column:
    lo, hi = period["lower"], period["upper"]
    return period.isNotNull() & lo.isNotNull() & hi.isNotNull() & (lo > hi)


def with_record_errors(records: DataFrame, portal_ids: DataFrame) -> DataFrame:
    """Add ``errors``: every reason a dataset record cannot be stored (empty when valid).

    ``portal_ids`` holds the catalog's ``portal_id`` values. Codes:
    ``missing_<column>`` for required nulls, ``bad_raw`` (not exactly one JSON
    value), ``bad_period`` (lower after upper), ``unknown_portal`` and
    ``bad_spatial`` (not a well-formed Polygon or MultiPolygon). Empty strings
    are values, not nulls; self-crossing rings are not errors.
    """
    known = portal_ids.select(F.col("portal_id").alias("_known_portal")).dropDuplicates()
    joined = records.join(known, records["portal_id"] == known["_known_portal"], "left")
    spatial_error = areal_error(F.col("spatial"), is_single_json_value(F.col("spatial")))
    conditions = [(F.col(c).isNull(), f"missing_{c}") for c in REQUIRED_RECORD_COLUMNS]
    conditions += [
        (F.col("raw").isNotNull() & ~is_single_json_value(F.col("raw")), "bad_raw"),
        (_bad_period(F.col("version_period")), "bad_period"),
        (F.col("portal_id").isNotNull() & F.col("_known_portal").isNull(), "unknown_portal"),
        (F.col("spatial").isNotNull() & spatial_error.isNotNull(), "bad_spatial"),
    ]
    return joined.withColumn("errors", _codes(*conditions)).drop("_known_portal")


def record_rejects(checked: DataFrame) -> DataFrame:
    """``(seq, errors)`` for each distinct seq with at least one error."""
    return (checked.where(F.size("errors") > 0)
            .select("seq", "errors")
            .dropDuplicates(["seq"]))


def snapshot_errors(snapshots: DataFrame, portal_ids: DataFrame) -> DataFrame:
    """``(id, errors)`` for legacy portal snapshot rows that break the table's rules."""
    known = portal_ids.select(F.col("portal_id").alias("_known_portal")).dropDuplicates()
    joined = snapshots.join(known, snapshots["portal_id"] == known["_known_portal"], "left")

    def bad_elements(c: str) -> Column:
        return F.coalesce(F.exists(F.col(c), lambda e: e.isNull() | ~is_single_json_value(e)), F.lit(False))

    errors = _codes(
        (F.col("period").isNull(), "missing_period"),
        (F.col("dataset_count").isNull(), "missing_dataset_count"),
        (_bad_period(F.col("period")), "bad_period"),
        (F.col("portal_id").isNotNull() & F.col("_known_portal").isNull(), "unknown_portal"),
        (bad_elements("tags") | bad_elements("categories") | bad_elements("publishers"), "bad_element"),
    )
    return (joined.select("id", errors.alias("errors"))
            .where(F.size("errors") > 0)
            .dropDuplicates(["id"]))
