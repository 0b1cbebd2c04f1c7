"""Reading the catalog's raw input tables from Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vercat.schemas import INPUT_SCHEMAS
from vercat.session import prepare


class Inputs:
    """Lazy access to the input tables stored as ``<base>/<name>.parquet``.

    Each table is projected to its declared schema (and cast to its declared
    types) right at the scan, so column pruning and filter pushdown reach the
    Parquet reader.
    """

    def __init__(self, spark: SparkSession, base: str):
        prepare(spark)
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        schema = INPUT_SCHEMAS.get(name)
        if schema is None:
            return df
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)
