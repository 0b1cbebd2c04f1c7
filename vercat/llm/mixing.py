"""Mixing sources to target weights: word budgets met by exact subset sums over text lengths."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vercat.llm.order import ranked
from vercat.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``.

    Sources by code point, null last, take ``weights`` in turn and share the
    total size. A target stops at ``most_repeats`` times its source's size,
    and the others share the excess by weight until none is above. Every round
    is one aggregation; two numbers reach the driver.
    """
    placed = ranked(sizes, [F.col("source").asc_nulls_last()], "_place")
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod("_place", F.lit(len(weights))).cast("int"))
    open_ = placed.withColumn("_w", weight).withColumn("_most", (F.col("source_size") * most_repeats).cast("double"))
    total = float(sizes.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, None
    while level != before:
        # At this level per unit of weight some sources are full; the others share what is left.
        before, full = level, F.col("_most") <= F.col("_w") * level
        left, shared = open_.agg(F.lit(total) - F.sum(F.when(full, F.col("_most")).otherwise(0.0)),
                                 F.sum(F.when(full, 0).otherwise(F.col("_w")))).first()
        if not shared:
            break
        level = max(level, left / shared)
    return open_.select("source", "source_size", F.least(F.col("_most"), F.col("_w") * F.lit(level)).alias("target"))


def fitted_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths sum to ``budget``, or as near as can be.

    Every length first gives its proportional share, so the choice keeps the
    source's mix of lengths; then the longest that still fit fill up until the
    rest is a few documents long. A bounded knapsack closes that rest exactly:
    ``reach[i]`` has bit b set if the first i lengths can sum to b.
    """
    total = int((lengths * counts).sum())
    if budget <= 0 or total == 0:
        return np.zeros_like(counts)
    if budget >= total:
        return counts.copy()
    taken = np.array([int(c) * budget // total for c in counts], dtype=np.int64)
    rest = budget - int((taken * lengths).sum())
    keep = 2 * int(lengths.max())
    for i in np.argsort(-lengths, kind="stable"):
        if rest <= keep:
            break
        more = min(int(counts[i] - taken[i]), (rest - keep) // int(lengths[i]) + 1, rest // int(lengths[i]))
        taken[i] += more
        rest -= more * int(lengths[i])
    free = counts - taken
    spare = [i for i in range(len(lengths)) if free[i] > 0 and 0 < lengths[i] <= rest]
    within, reach, items = (1 << (rest + 1)) - 1, [1], []
    for i in spare:
        if reach[-1] >> rest & 1:
            break
        left, step = min(int(free[i]), rest // int(lengths[i])), 1
        while left:  # a count as powers of two, so that each part is taken or not
            part = min(step, left)
            items.append((i, part))
            reach.append((reach[-1] | reach[-1] << part * int(lengths[i])) & within)
            left, step = left - part, step * 2
    at = reach[-1].bit_length() - 1
    for k in range(len(items), 0, -1):
        i, part = items[k - 1]
        if not reach[k - 1] >> at & 1:
            taken[i] += part
            at -= part * int(lengths[i])
    return taken


def _fit_source(groups: pd.DataFrame) -> pd.DataFrame:
    """One source's histogram of lengths with ``copies`` for all and ``extra`` documents of each length."""
    groups = groups.sort_values("size", ignore_index=True)
    size, target = int(groups["source_size"].iloc[0]), int(round(groups["target"].iloc[0]))
    copies, rest = divmod(target, size) if size else (0, 0)
    extra = fitted_counts(groups["size"].to_numpy(np.int64), groups["n"].to_numpy(np.int64), rest)
    return groups.assign(copies=copies, extra=extra)


def mixed(docs: DataFrame, seed: int = 42, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3,
          columns: list[str] | None = None) -> DataFrame:
    """Every row with how often the mix takes it: ``columns`` (``doc_id``), ``size``, ``source_size``, ``target``, ``copies``.

    Documents are counted by source and exact length. A source's target is
    some whole rounds over all its documents plus a rest, which is fitted on
    the counts by a subset sum; which documents of a length fill it depends on
    a seeded hash alone, so reruns agree. The counts of a source are as many
    rows as it has different lengths, however many documents it holds, and the
    choice within one length uses positions in a global order, so neither a
    hot source nor a hot length meets in one task.

    Null texts have size 0, a null source is a source of its own, and
    documents without words are never taken. Repeated rows count and are chosen
    like others. An empty table gives no rows.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    names = columns or ["doc_id"]
    narrow = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)], F.col("source").alias("source"),
                         size.alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))
    placed = materialize(ranked(narrow, [F.col("source").asc_nulls_last(), "size", "draw"], "place"))
    counts = materialize(placed.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first")))
    targets = source_targets(counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")),
                             weights, most_repeats)
    own = counts.alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source"))).select(
        "c.*", "t.source_size", "t.target")
    fitted = own.groupBy("source").applyInPandas(_fit_source, "source string, size long, n long, first long, "
                                                 "source_size long, target double, copies long, extra long")
    f = fitted.select(F.col("source").alias("_source"), F.col("size").alias("_size"), "first", "source_size", "target",
                      "copies", "extra")
    chosen = placed.join(f, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
    times = F.when(F.col("size") == 0, 0).otherwise(
        F.col("copies") + F.when(F.col("place") - F.col("first") < F.col("extra"), 1).otherwise(0))
    return chosen.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(names)], "size", "source_size", "target",
                         times.cast("int").alias("copies"))


def mixed_rows(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its columns.

    The choice is made on ids and text hashes, and the texts join it once. Rows
    that repeat an id and text are taken alike.
    """
    hashed = docs.select("doc_id", "text", "source", F.xxhash64("text").alias("content"))
    times = (mixed(hashed, columns=["doc_id", "content"]).where("copies > 0")
             .groupBy(F.col("doc_id").alias("taken_id"), F.col("content").alias("taken_content")).agg(F.max("copies").alias("copies")))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("content"))
    taken = rows.join(times, F.col("id").eqNullSafe(F.col("taken_id")) & (F.col("content") == F.col("taken_content")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return mixed(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
