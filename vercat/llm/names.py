"""Column names that don't clash with those of a caller's table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no such column in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
