"""Consecutive surrogate keys that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vercat.session import materialize


def assign_ids(df: DataFrame, order_by: list, start=0, id_col: str = "id",
               num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col = start + 1-based rank of the row in ``order_by`` order``.

    ``order_by`` holds column names or sort expressions (``desc_nulls_first``
    and the like) and must be a total order over the rows; ties are broken by
    partition layout otherwise. ``start`` is the stored maximum key, either a
    number or a one-row column expression such as a scalar subquery result.

    The rows are range-partitioned and sorted on the key, then checkpointed so
    the layout is fixed; each partition's row count (one small row per
    partition) gives its offset, and each row adds its position inside the
    partition. Nothing runs in a single task and nothing reaches the driver.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (df.repartitionByRange(n, *order_by)
                .sortWithinPartitions(*order_by)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_mono", F.monotonically_increasing_id()))
    fixed = materialize(laid_out)
    counts = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    within = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    start_col = start if not isinstance(start, (int,)) else F.lit(start)
    return (fixed.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (start_col + F.col("_offset") + within + 1).cast("long"))
            .drop("_part", "_mono", "_offset"))


def rank_rows(df: DataFrame, order_by: list, rank_col: str = "rank", limit: int | None = None) -> DataFrame:
    """Add a 1-based ``rank_col`` (int) in ``order_by`` order, computed without a global window.

    With a ``limit`` only so many first rows are kept: every task sends its own
    best ones, and the ranks are counted on what is left.
    """
    if limit is not None:
        return df.orderBy(*order_by).limit(limit).withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    return assign_ids(df, order_by, 0, rank_col).withColumn(rank_col, F.col(rank_col).cast("int"))
