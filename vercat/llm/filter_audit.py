"""How text filters interact: what each removes alone, in any order, and its fair share of the whole."""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GAPS = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text is short (A), repetitive (B), full of capitals (C) or holds symbols (D); see ``audited_documents``."""
    words = F.array_remove(F.split(text, GAPS), "")
    return {"words": words, "capitals": F.length(F.regexp_replace(text, "[^A-Z]+", "")), "length": F.length(text), "D": text.rlike(r"[#$%&*|]")}


def with_failures(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, mask)``: bit i of ``mask`` is set if the document fails filter i of ABCDE.

    A document fails E if a smaller id has the same text. Texts are compared by
    a 128-bit hash. The least id of each text is found with partial
    aggregation and joined back by document, not by text, so a text that a third of all documents
    share is spread over all tasks. A null id counts as larger than all others.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counted = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"),
                          F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                          F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"), *[c.alias(n) for n, c in text_failures(text).items()])
    size = F.size("words")
    failures = [size < 50, 100 * F.size(F.array_distinct("words")) < 65 * size, 100 * F.col("capitals") > 5 * F.col("length"), F.col("D")]
    mask = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failures)), F.lit(0))
    judged = counted.select("doc_id", "part", "h1", "h2", mask.alias("mask"))
    firsts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"), F.xxhash64(text).alias("f1"),
                         F.xxhash64(F.lit(1), text).alias("f2")).groupBy("f1", "f2").agg(F.min("doc_id").alias("first"))
    own = (F.col("doc_id") == F.col("first")) & (F.col("h1") == F.col("f1")) & (F.col("h2") == F.col("f2"))
    return judged.join(firsts, own, "left").select("doc_id", "part", (F.col("mask") + F.when(F.col("first").isNull(), 16).otherwise(0)).alias("mask"))


def interactions(counts: DataFrame, filters: str, measures: tuple[str, ...] = ("good", "toxic")) -> DataFrame:
    """Every order of ``filters``, step by step, from ``(part, mask, n, *measures)``, one row per part and set of failures.

    A coalition of filters removes the documents that fail any of them. That
    is a game whose worth is known for all coalitions, here 32, of each part:

    * a step of an order removes the worth of the filters so far less that of the filters before;
    * a filter's share of all removals (its Shapley value) is the potential of
      all filters less that of all others. A coalition's potential is
      its worth plus the potentials of the coalitions with one filter less,
      divided by its number of filters (Hart and Mas-Colell).

    Potentials are kept times the number of orders, so they are whole numbers
    and ``shapley`` is the sum over all orders.
    """
    n, orders = len(filters), factorial(len(filters))
    every = (1 << n) - 1
    cells = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", *measures)).alias("cells"), F.sum("n").alias("total"))

    def worth(name: str) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(every)), lambda s: F.aggregate(
            "cells", F.lit(0).cast("long"), lambda a, c: a + F.when(c["mask"].bitwiseAND(s) != 0, c[name]).otherwise(0)))

    games = cells.select("part", "total", *[worth(m).alias(f"worth_{m}") for m in ("n", *measures)])

    def next_potential(known: Column, s: Column) -> Column:
        below = [F.when(F.getbit(s, F.lit(i)) == 1, F.get(known, s - (1 << i))).otherwise(F.lit(0).cast("long")) for i in range(n)]
        return F.concat(known, F.array(F.call_function("div", orders * F.get("worth_n", s) + sum(below[1:], below[0]), F.bit_count(s)).cast("long")))

    potential = F.aggregate(F.sequence(F.lit(1), F.lit(every)), F.array(F.lit(0).cast("long")), next_potential)
    steps = [{"filter_order": "".join(o), "step": k + 1, "bit": 1 << filters.index(o[k]), "before": sum(1 << filters.index(x) for x in o[:k])}
             for o in permutations(filters) for k in range(n)]
    rows = games.select("*", potential.alias("potential")).select("*", F.inline(F.from_json(
        F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, bit: int, before: int>>")))
    after, everyone_else = F.col("before") + F.col("bit"), F.lit(every) - F.col("bit")

    def more(name: str, coalition: Column, than: Column) -> Column:
        return F.get(name, coalition) - F.get(name, than)

    removed = more("worth_n", after, F.col("before"))
    return rows.select(
        "part", "filter_order", "step", (F.col("total") - F.get("worth_n", after)).alias("kept"), removed.alias("removed"),
        (F.get("worth_n", F.col("bit")) - removed).alias("redundant"), more("worth_n", F.lit(every), everyone_else).alias("unique_fails"),
        *[more(f"worth_{m}", after, F.col("before")).alias(f"{m}_lost") for m in measures],
        more("potential", F.lit(every), everyone_else).alias("shapley"))


def audited_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters remove from the documents of each source, for all 120 orders and each step.

    A document fails A with under 50 words, B if under 65% of its words are
    distinct, C if over 5% of its characters are A to Z, D if it holds any of
    ``#$%&*|`` and E if a document with a smaller id has the same text. Texts are read whole.

    Sources are the parts; a null source counts as the empty one and a null
    text as empty. Labels without a document and documents without labels count
    nowhere as good or toxic; of repeated labels the highest counts. Repeated rows count each time. An empty
    table gives no rows. Extra columns are ignored.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(m) for c, m in (("quality", "good"), ("toxic", "toxic"))])
    counts = with_failures(docs).join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in ("good", "toxic")])
    return interactions(counts, "ABCDE")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The interaction of the five filters on all documents."""
    return audited_documents(*[spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")])
