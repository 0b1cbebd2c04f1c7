"""Neighbour values, running sums and order counts within groups, without putting a hot group in one task.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task,
so a key holding a third of the rows makes one task do a third of the work.
Here the rows are range-partitioned on ``(keys, order)``, which cuts a hot
key into contiguous chunks across partitions. ``lag`` runs per (partition,
key) chunk, and the first row of each chunk takes its predecessor from the
last row of the nearest earlier non-empty partition when that row has the
same key. The per-partition summary has one row per partition, so its size
is bounded by the partition count and it is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vercat.operators.ids import assign_ids
from vercat.session import materialize


def previous_values(df: DataFrame, keys: list[str], order: list[Column], columns: list[str],
                    prefix: str = "previous_", num_partitions: int | None = None) -> DataFrame:
    """Add ``<prefix><col>`` for each of ``columns``: its value on the previous row of
    the same ``keys`` group (null on a group's first row).

    ``order`` lists value expressions sorted ascending with nulls first; they
    must be a total order within each group. Null keys form groups of their
    own, compared null-safely.
    """
    return _neighbour_values(df, keys, order, columns, prefix, num_partitions, following=False)


def next_values(df: DataFrame, keys: list[str], order: list[Column], columns: list[str],
                prefix: str = "next_", num_partitions: int | None = None) -> DataFrame:
    """Add ``<prefix><col>``: the value on the next row of the same ``keys`` group
    (null on a group's last row); see ``previous_values``."""
    return _neighbour_values(df, keys, order, columns, prefix, num_partitions, following=True)


def _neighbour_values(df: DataFrame, keys: list[str], order: list[Column], columns: list[str], prefix: str,
                      num_partitions: int | None, following: bool) -> DataFrame:
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_names = [f"_o{i}" for i in range(len(order))]
    staged = df.select("*", *[o.alias(name) for o, name in zip(order, order_names)])
    ordering = [F.col(name).asc_nulls_first() for name in order_names]
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + ordering
    laid = materialize(staged.repartitionByRange(n, *sort_cols).withColumn("_part", F.spark_partition_id()))

    # Within each (partition, key) chunk: the neighbour row, and whether this row is the chunk's edge.
    chunk = Window.partitionBy("_part", *keys).orderBy(*ordering)
    edge_order = ([F.col(name).desc_nulls_last() for name in order_names] if following else ordering)
    edge = Window.partitionBy("_part", *keys).orderBy(*edge_order)
    shift = F.lead if following else F.lag
    local = laid.select("*", F.row_number().over(edge).alias("_edge"),
                        *[shift(c).over(chunk).alias(f"{prefix}{c}") for c in columns])

    # Each partition's first (or last) row, carried to the previous (or next) non-empty partition.
    position = F.struct(*[F.col(k) for k in keys], *[F.col(name) for name in order_names])
    payload = F.struct(*[F.col(k).alias(f"_k_{k}") for k in keys], *[F.col(c).alias(f"_v_{c}") for c in columns])
    pick = F.min_by if following else F.max_by
    ends = laid.groupBy("_part").agg(pick(payload, position).alias("_end"))
    carry = F.lead if following else F.lag
    carried = ends.select("_part", carry("_end").over(Window.orderBy("_part")).alias("_other"))

    joined = local.join(F.broadcast(carried), "_part", "left")
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & F.col(f"_other._k_{k}").eqNullSafe(F.col(k))
    boundary = (F.col("_edge") == 1) & F.col("_other").isNotNull() & same_key
    out = joined
    for c in columns:
        out = out.withColumn(f"{prefix}{c}",
                             F.when(boundary, F.col(f"_other._v_{c}")).otherwise(F.col(f"{prefix}{c}")))
    return out.drop("_part", "_edge", "_other", *order_names)


def running_sums(df: DataFrame, keys: list[str], order: str, column: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the sum of ``column`` over the rows of the same ``keys`` up to this one in ``order``.

    Keys must not be null. Rows are range-partitioned on ``(keys, order)``; a
    chunk that continues a key of earlier partitions starts from their sum,
    which comes from a summary of one row per partition.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = materialize(df.repartitionByRange(n, *keys, order).withColumn("_part", F.spark_partition_id()))
    key = F.struct(*keys)
    chunks = laid.groupBy("_part", key.alias("_key")).agg(F.sum(column).alias("_sum"))
    ends = chunks.groupBy("_part").agg(F.min("_key").alias("_first"), F.max("_key").alias("_last"),
                                       F.max_by("_sum", "_key").alias("_sum"))
    ends = ends.withColumn("_upto", F.sum("_sum").over(Window.partitionBy("_last").orderBy("_part")))
    in_turn = Window.orderBy("_part")
    carried = ends.select("_part", "_first", F.when(F.lag("_last").over(in_turn) == F.col("_first"),
                                                    F.lag("_upto").over(in_turn)).alias("_before"))
    local = F.sum(column).over(Window.partitionBy("_part", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    before = F.when(key == F.col("_first"), F.coalesce("_before", F.lit(0))).otherwise(0)
    return (laid.withColumn(out_col, local).join(F.broadcast(carried), "_part")
            .withColumn(out_col, F.col(out_col) + before).drop("_part", "_first", "_before"))


def earlier_greater_counts(df: DataFrame, keys: list[str], arrival: str, value: str, out_col: str,
                           counted: Column | None = None) -> DataFrame:
    """Rows of ``df`` that follow a row of their group with a greater ``value``, and how many such rows (``out_col``).

    ``counted`` tells which rows are counted, by default all; the others only
    ask. ``arrival`` is a number that is unique within a group; no column in use is
    null. The distinct values of a group are numbered. Of two different
    numbers, the greater is the one with a 1 at the highest bit where they
    differ. So each row appears once per bit of its group's largest number,
    and a running sum counts the earlier rows that agree with it above that
    bit and have a 1 where it has a 0. That takes n log n narrow rows, and a
    long group is split across tasks like any other.
    """
    numbered = assign_ids(df.select(*keys, value).distinct(), [*keys, value], id_col="_n")
    groups = numbered.groupBy(*keys).agg(F.min("_n").alias("_group"), F.max("_n").alias("_top")).where("_group < _top")
    rows = materialize(df.join(numbered, [*keys, value]).join(groups, keys))
    bits = F.expr("explode(sequence(0, length(bin(_top - _group)) - 1))")
    number = F.col("_n") - F.col("_group")
    exploded = rows.select("_group", F.col(arrival).alias("_at"), number.alias("_v"),
                           (F.lit(True) if counted is None else counted).cast("int").alias("_counts"), bits.alias("_bit")).select(
        "_group", "_at", "_bit", "_counts", F.expr("shiftright(_v, _bit + 1)").alias("_above"),
        F.expr("shiftright(_v, _bit) & 1").alias("_one"))
    exploded = exploded.withColumn("_adds", F.col("_one") * F.col("_counts"))
    found = (running_sums(exploded, ["_group", "_bit", "_above"], "_at", "_adds", "_ones").where("_one = 0 AND _ones > 0")
             .groupBy("_group", F.col("_at").alias(arrival)).agg(F.sum("_ones").cast("long").alias(out_col)))
    return rows.join(found, ["_group", arrival]).select(*df.columns, out_col)
