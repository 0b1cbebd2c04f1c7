"""All-or-nothing publication of Parquet tables without a table format.

A job writes each table to a fresh generation folder that no reader knows
about, and publishes the generation by writing a small marker last. Readers
resolve a table through the newest marker, so they see either the previous
complete generation or the new one, never a partial write; a job that fails
before its marker publishes nothing. Markers are only ever added, so no file
is overwritten in place. This assumes one writer per catalog folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def new_generation(spark: SparkSession) -> str:
    """A fresh generation name that sorts after every earlier one."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    token = spark.sparkContext._jvm.java.util.UUID.randomUUID().toString()[:8]
    return f"g{stamp}-{token}"


def table_path(root: str, name: str, generation: str) -> str:
    return f"{root.rstrip('/')}/{name}/{generation}"


def write_table(df: DataFrame, root: str, name: str, generation: str) -> str:
    """Write ``df`` as Parquet into its generation folder, which must not exist yet."""
    path = table_path(root, name, generation)
    df.write.mode("errorifexists").parquet(path)
    return path


def publish(spark: SparkSession, root: str, name: str, generation: str) -> None:
    """Make ``generation`` the current one of ``name`` by adding its marker."""
    marker = f"{root.rstrip('/')}/_published/{name}/{generation}"
    spark.createDataFrame([(generation,)], "generation string").coalesce(1).write.mode("errorifexists").text(marker)


def current_generation(spark: SparkSession, root: str, name: str) -> str | None:
    """The newest published generation of ``name``, or None before the first."""
    try:
        markers = spark.read.text(f"{root.rstrip('/')}/_published/{name}/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = markers.agg(F.max("value").alias("g")).first()
    return row["g"] if row else None


def read_published(spark: SparkSession, root: str, name: str, table: str | None = None) -> DataFrame:
    """The current generation of a published table (``table`` within a published set)."""
    generation = current_generation(spark, root, name)
    if generation is None:
        raise FileNotFoundError(f"nothing published as {name} under {root}")
    return spark.read.parquet(table_path(root, table or name, generation))
