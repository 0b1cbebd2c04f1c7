"""Integrity checks over the raw inputs: repeated keys and dangling references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vercat.functions.hashing import sha256_multihash

# The key column checked in each input table (its first column).
KEY_COLUMNS = [
    ("platform_list", "name"),
    ("location_files", "file_name"),
    ("portals", "portal_id"),
    ("portal_api_list", "api_url"),
    ("dataset_records", "seq"),
    ("api_usage", "id"),
    ("report_apis", "id"),
    ("portal_snapshots", "id"),
    ("search_requests", "request_id"),
]


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """``table_name, column_name, key_value, n`` for non-null key values held by several rows."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "key_value", "n"))


def dangling(df: DataFrame, table: str, column: str, target: DataFrame, target_column: str) -> DataFrame:
    """``table_name, column_name, value, n`` for non-null values that match no target value."""
    targets = target.select(F.col(target_column).alias("_t")).where(F.col("_t").isNotNull()).distinct()
    values = df.where(F.col(column).isNotNull()).select(F.col(column).alias("_v"))
    return (values.join(targets, values["_v"] == targets["_t"], "left_anti")
            .groupBy(F.col("_v").cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "n"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def fingerprints(records: DataFrame) -> DataFrame:
    """``seq, fingerprint``: the SHA-256 multihash of each distinct seq's raw text."""
    return records.select("seq", sha256_multihash(F.col("raw")).alias("fingerprint")).dropDuplicates(["seq"])


# The same results in plain SQL over the raw tables, used to test the jobs.
FINGERPRINT_RECORDS_SQL = """
SELECT DISTINCT seq, '1220' || sha256(raw) AS fingerprint FROM dataset_records
"""

DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({column} AS VARCHAR) AS key_value, "
    f"count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1"
    for table, column in KEY_COLUMNS)

# Location names a catalog loads: the first feature's name of each valid file with a feature.
_LOADED_LOCATION_NAMES = """
SELECT json_extract_string(body, '$.features[0].properties.name') AS name
FROM location_files
WHERE json_valid(body) AND coalesce(json_array_length(json_extract(body, '$.features')), 0) >= 1
"""

_REFERENCES = [
    ("dataset_records", "portal_id", "SELECT portal_id AS v FROM portals"),
    ("portal_snapshots", "portal_id", "SELECT portal_id AS v FROM portals"),
    ("api_usage", "api_id", "SELECT id AS v FROM report_apis"),
    ("portals", "platform", "SELECT name AS v FROM platform_list"),
    ("portals", "location_name", f"SELECT name AS v FROM ({_LOADED_LOCATION_NAMES})"),
    ("portal_api_list", "portal_url", "SELECT url AS v FROM portals"),
]

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({column} AS VARCHAR) AS value, "
    f"count(*) AS n FROM {table} WHERE {column} IS NOT NULL "
    f"AND {column} NOT IN (SELECT v FROM ({target}) WHERE v IS NOT NULL) GROUP BY {column}"
    for table, column, target in _REFERENCES)
