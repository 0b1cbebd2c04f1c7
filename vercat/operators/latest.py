"""Pick one row per group by an ordering: ``DISTINCT ON`` as an aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, keys: list[str], order: list[Column], columns: list[str]) -> DataFrame:
    """One row per ``keys`` group: the row whose ``order`` tuple is greatest.

    ``order`` lists sort expressions, most significant first; negate an
    expression to prefer low values. Null components sort lowest. Implemented
    with ``max_by`` so the winner is found by partial (map-side) aggregation:
    a hot group never lands whole in one task.
    """
    ranking = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    payload = F.struct(*[F.col(c) for c in columns])
    return (df.groupBy(*keys)
            .agg(F.max_by(payload, ranking).alias("_win"))
            .select(*keys, *[F.col("_win")[c].alias(c) for c in columns]))
