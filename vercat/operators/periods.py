"""Validity periods: closing version chains and interval lookups.

A period is ``struct<lower, upper>``, half-open ``[lower, upper)``; a null
bound is unbounded, and ``lower == upper`` is an empty period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vercat.operators.sequence import next_values


def contains(period: Column, t: Column) -> Column:
    """True when the half-open period contains instant ``t``; empty periods contain nothing."""
    lo, hi = period["lower"], period["upper"]
    return ((lo.isNull() | (lo <= t)) & (hi.isNull() | (t < hi))
            & ~(lo.isNotNull() & hi.isNotNull() & (lo >= hi)))


def overlaps(period: Column, lower: Column, upper: Column) -> Column:
    """True when the half-open period shares an instant with ``[lower, upper)``.

    Adjacent periods do not overlap and empty periods overlap nothing.
    """
    lo, hi = period["lower"], period["upper"]
    nonempty = ~(lo.isNotNull() & hi.isNotNull() & (lo >= hi))
    return nonempty & (lo.isNull() | (lo < upper)) & (hi.isNull() | (lower < hi))


def close_periods(versions: DataFrame, links: DataFrame) -> DataFrame:
    """Final ``version_period`` of each version: ``(identifier, version_period)``.

    ``versions`` holds ``identifier, portal_dataset_id, modified, version,
    version_period`` (the supplied period); ``links`` holds ``identifier,
    portal_id``. Within each chain the successor is the next version in chain
    order; a version's upper bound becomes the smallest successor ``modified``
    over all its chains, raised to the lower bound if below it. Versions with
    no successor (or no portal) keep the supplied upper bound. The result
    depends only on the final set of rows, never on arrival order. Successors
    come from ``next_values``, so one chain with very many versions is still
    split across tasks.
    """
    members = versions.select("identifier", "portal_dataset_id", "modified", "version").join(links, "identifier")
    successor = (next_values(members, ["portal_dataset_id", "portal_id"],
                             [F.col("modified"), F.col("version"), F.col("identifier")], ["modified"])
                 .groupBy("identifier")
                 .agg(F.min("next_modified").alias("_next")))
    lower = F.col("version_period.lower")
    upper = F.when(F.col("_next").isNotNull(), F.greatest(F.col("_next"), lower)).otherwise(F.col("version_period.upper"))
    return (versions.select("identifier", "version_period")
            .join(successor, "identifier", "left")
            .select("identifier", F.struct(lower.alias("lower"), upper.alias("upper")).alias("version_period")))
