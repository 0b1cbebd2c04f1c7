"""Exact top-k search by inner product: weighted postings are added up term by term."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vercat.operators.ids import assign_ids

TILE = 5000
TOGETHER = 16
#: Weights stay within this, so that the scores of vectors with up to 511 components fit a long.
MOST = 1 << 27


def weights(vector: Column, scale: int) -> Column:
    """Whole-number term weights ``floor(scale * x)``; null where a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    held = F.transform(vector, lambda x: F.greatest(F.lit(-MOST), F.least(F.lit(MOST), F.floor(x.cast("double") * scale))).cast("int"))
    return F.when(usable, held)


def _tiles(size: int):
    """Rows of up to ``size`` vectors: their ids, component counts and weights, end to end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, size):
                part = b.slice(at, size)
                ids, lengths = part.column(0).to_numpy(), part.column(1).value_lengths().to_numpy()
                order = np.argsort(ids, kind="stable")
                flat, starts = part.column(1).flatten().to_numpy().astype("<i4"), np.cumsum(lengths) - lengths
                moved = np.concatenate([flat[starts[i]:starts[i] + lengths[i]] for i in order]) if len(flat) else flat
                raw = [x.tobytes() for x in (ids[order].astype("<i8"), lengths[order].astype("<i4"), moved)]
                yield pa.RecordBatch.from_arrays([pa.array([int(ids.min())])] + [pa.array([x], pa.binary()) for x in raw],
                                                 ["least", "ids", "lengths", "weights"])
    return run


def _sparse(lengths: bytes, values: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, term, weight)`` of the weights that are not zero."""
    n, flat = np.frombuffer(lengths, "<i4"), np.frombuffer(values, "<i4")
    row = np.repeat(np.arange(len(n)), n)
    term = np.arange(len(flat)) - np.repeat(np.cumsum(n) - n, n)
    some = np.flatnonzero(flat)
    return row[some], term[some], flat[some].astype(np.int64)


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, of equals the first ones."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate((above, np.flatnonzero(scores == least)[:k - len(above)]))


def _listed(rows: np.ndarray, weight: np.ndarray, size: int) -> tuple[np.ndarray | None, np.ndarray]:
    """A posting list, or no rows and a weight for each of ``size`` rows if it names most of them."""
    if 2 * len(rows) < size:
        return rows, weight
    full = np.zeros(size, np.int32)
    full[rows] = weight
    return None, full


def _scored(k: int):
    """Each query's ``k`` best rows of a tile.

    The tile's weights become one posting list per term. Queries add the lists of their own
    terms, times their weights, to a score per row; nothing is skipped. Some queries
    go together, so that a posting reaches all their scores at once. A list of most
    rows is kept as a weight for every row, which needs no scattering.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, postings, most = None, [], 0
        for b in batches:
            for ids, lengths, values, q_ids, q_lengths, q_values in zip(*[c.to_pylist() for c in b.columns]):
                rows = np.frombuffer(ids, "<i8")
                if known != (ids, values):
                    row, term, weight = _sparse(lengths, values)
                    order = np.argsort(term, kind="stable")
                    cuts = np.flatnonzero(np.diff(term[order])) + 1
                    parts = zip(np.split(row[order], cuts), np.split(weight[order], cuts), np.split(term[order], cuts))
                    known, postings = (ids, values), [(int(t[0]), *_listed(r, w, len(rows))) for r, w, t in parts if len(t)]
                    most = int(np.abs(weight).max(initial=0)) * len(postings)
                queries = np.frombuffer(q_ids, "<i8")
                row, term, weight = _sparse(q_lengths, q_values)
                kind = np.int32 if most * int(np.abs(weight).max(initial=0)) < 1 << 31 else np.int64
                terms = max([t + 1 for t, _, _ in postings] + [int(term.max(initial=0)) + 1])
                found = []
                for at in range(0, len(queries), TOGETHER):
                    some = slice(*np.searchsorted(row, (at, at + TOGETHER)))
                    own = np.zeros((terms, min(TOGETHER, len(queries) - at), 1), kind)
                    own[term[some], row[some] - at, 0] = weight[some]
                    scores = np.zeros((own.shape[1], len(rows)), kind)
                    added = np.empty_like(scores)
                    for t, listed, w in postings:
                        if listed is None:
                            scores += np.multiply(own[t], w, out=added, casting="same_kind")
                        elif own[t].any():
                            scores[:, listed] += own[t] * w.astype(kind)
                    for query, mine in zip(queries[at:at + TOGETHER], scores.astype(np.int64)):
                        others = np.flatnonzero(rows != query)
                        top = others[best(mine[others], k)]
                        found.append((np.full(len(top), query), rows[top], mine[top]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["query_id", "vec_id", "score"])
    return run


def top_matches(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of every query with all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` tells which rows
    are queries. Components count as ``floor(scale * x)``, held within 2**27,
    and those that a shorter vector lacks as zero. Ties go to the smaller id. Every tile
    of queries meets every tile of vectors, in tasks of their own, and
    only a tile's best ``k`` leave it, so memory is bounded by two tiles.

    Vectors that are null or hold null or non-finite components, and rows
    without an id, take no part. An empty vector scores zero. A row that
    repeats is a candidate each time, but never for its own id, and one query.
    An empty table gives no rows. Extra columns are ignored.
    """
    rows = (vectors.where(F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("id"), weights(F.col("embedding"), scale).alias("w"),
                                                              F.coalesce(queries, F.lit(False)).alias("query")).where("w IS NOT NULL"))
    fields = "least long, ids binary, lengths binary, weights binary"
    tiles = assign_ids(rows.select("id", "w").mapInArrow(_tiles(TILE), fields), ["least", "ids", "weights"], id_col="tile")
    asked = rows.where("query").groupBy("id").agg(F.min("w").alias("w")).mapInArrow(_tiles(TILE), fields)
    count, parts = tiles.count(), int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A stated number of partitions keeps the few but laborious tiles in tasks of their own.
    asked = asked.select(F.explode(F.sequence(*[F.lit(x).cast("long") for x in (1, count)])).alias("tile"),
                         *[F.col(c).alias(f"q_{c}") for c in ("ids", "lengths", "weights")])
    met = asked.where(F.lit(count > 0)).repartition(parts, "tile").join(tiles.repartition(parts, "tile"), "tile")
    found = met.select("ids", "lengths", "weights", "q_ids", "q_lengths", "q_weights").mapInArrow(_scored(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def matches_of_every_twentieth_vector(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_matches(vectors, F.col("vec_id") % 20 == 0)
