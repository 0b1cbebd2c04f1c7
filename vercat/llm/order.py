"""Ordering rows along a Hilbert curve, and positions in a global order.

Everything here is DataFrame functions. A curve index comes from quantised
dimensions: each is cut at approximate quantiles, so a cell holds a similar
share of the rows whatever the values' scale.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vercat.session import materialize


def _text_cuts(df: DataFrame, c: Column, shares: list[float]) -> list[str]:
    """The texts at these shares of the rows, in the full order of the values; null counts as empty."""
    counts = df.groupBy(F.coalesce(c, F.lit("")).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    fixed, offsets = laid_out(counts, ["_v"], F.col("_n"))
    upto = fixed.join(F.broadcast(offsets), "_part").select(
        "_v", (F.col("_before") + F.sum("_n").over(Window.partitionBy("_part").orderBy("_v"))).alias("_upto"))
    total = fixed.agg(F.sum("_n")).first()[0] or 0
    found = upto.agg(*[F.min(F.when(F.col("_upto") >= share * total, F.col("_v"))) for share in shares]).first()
    return [x for x in found if x is not None]


def quantised(df: DataFrame, dimensions: dict[str, Column], bits: int, accuracy: int = 1000) -> list[Column]:
    """One column per dimension with its cell, 0 to ``2**bits - 1``; a null value falls in cell 0.

    The cut points are quantiles over all rows of ``df``, approximate for numbers. They are
    ``2**bits - 1`` numbers per dimension, so bringing them to the driver is bounded.
    """
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    types = df.select(*[c.alias(f"_q{i}") for i, c in enumerate(dimensions.values())]).schema
    texts = {i for i, f in enumerate(types) if isinstance(f.dataType, StringType)}
    numbers = [F.percentile_approx(c.cast("double"), shares, accuracy).alias(f"_q{i}") for i, c in enumerate(dimensions.values()) if i not in texts]
    found = df.agg(*numbers).first() if numbers else None
    cells = []
    for i, c in enumerate(dimensions.values()):
        value = c if i in texts else c.cast("double")
        cell = F.lit(0)
        for cut in sorted(set((_text_cuts(df, c, shares) if i in texts else found[f"_q{i}"]) or [])):
            cell = cell + F.when(value > F.lit(cut), 1).otherwise(0)
        cells.append(cell.cast("long"))
    return cells


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """Position of a cell on the Hilbert curve over ``len(cells)`` dimensions of ``bits`` bits.

    Skilling's transform: from the highest bit down, each dimension either
    inverts the lower bits of the first one or swaps them with its own; a Gray
    code over the dimensions follows, and the bits are interleaved.
    """
    n = len(cells)
    if n * bits > 62:
        raise ValueError("dimensions times bits must stay within 62")
    steps = F.array(*[F.struct(F.lit(i).alias("dim"), F.lit(1 << b).cast("long").alias("bit"))
                      for b in range(bits - 1, 0, -1) for i in range(n)]) if bits > 1 else None

    def turn(x: Column, step: Column) -> Column:
        low = step["bit"] - 1
        own = F.get(x, step["dim"])
        first = F.get(x, F.lit(0))
        swap = first.bitwiseXOR(own).bitwiseAND(low)
        inverted = own.bitwiseAND(step["bit"]) != 0
        return F.transform(x, lambda v, j: F.when(inverted, F.when(j == 0, v.bitwiseXOR(low)).otherwise(v))
                           .when((j == 0) | (j == step["dim"]), v.bitwiseXOR(swap)).otherwise(v))

    def interleaved(x: Column) -> Column:
        """The bits of all dimensions, highest first, after undoing the last dimension's inversions."""
        last = F.get(x, F.lit(n - 1))
        flip = F.lit(0).cast("long")
        for b in range(bits - 1, 0, -1):
            flip = flip.bitwiseXOR(F.when(last.bitwiseAND(F.lit(1 << b)) != 0, F.lit((1 << b) - 1))
                                   .otherwise(F.lit(0)).cast("long"))
        order = F.array(*[F.struct(F.lit(i).alias("dim"), F.lit(b).alias("bit"))
                          for b in range(bits - 1, -1, -1) for i in range(n)])
        return once(flip, lambda f: F.aggregate(order, F.lit(0).cast("long"), lambda key, p: key * 2 + F.getbit(
            F.get(x, p["dim"]).bitwiseXOR(f), p["bit"])))

    turned = F.aggregate(steps, F.array(*cells), turn) if steps is not None else F.array(*cells)
    return once(turned, lambda t: once(
        F.transform(t, lambda v, j: F.aggregate(F.slice(t, 1, j + 1), F.lit(0).cast("long"),
                                                lambda a, b: a.bitwiseXOR(b))), interleaved))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def laid_out(df: DataFrame, order_by: list, weight: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """``df`` in global order, and the offset of each of its partitions.

    The rows are range-partitioned and sorted on ``order_by``, which must be a
    total order but for rows that are equal throughout, and checkpointed, so the layout
    outlives a lost executor. ``_part`` numbers the partitions. The second
    table has one row per partition: ``_part``, ``_before`` (the sum of
    ``weight``, or number of rows, in earlier partitions).
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fixed = materialize(df.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by)
                        .withColumn("_part", F.spark_partition_id())
                        .withColumn("_at", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    sums = fixed.groupBy("_part").agg(F.sum(weight if weight is not None else F.lit(1)).alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return fixed, sums.select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).cast("long").alias("_before"))


def ranked(df: DataFrame, order_by: list, rank_col: str) -> DataFrame:
    """Add the row's 0-based position in ``order_by`` order; no task gets more than a range of rows."""
    fixed, offsets = laid_out(df, order_by)
    return (fixed.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, F.col("_before") + F.col("_at")).drop("_part", "_at", "_before"))
