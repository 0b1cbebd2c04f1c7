"""Near-duplicate vectors by tiled comparison in the order of their principal components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vercat.llm.order import ranked
from vercat.operators.graph import connected_components
from vercat.session import materialize

TILE = 1024
STEP = 8


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def _products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The partition's summed outer product of its unit vectors, by vector length."""
    sums: dict[int, np.ndarray] = {}
    for b in batches:
        for width, own in b.groupby(b["v"].map(len)):
            x = _unit(np.stack(own["v"].to_numpy()))
            sums[width] = sums.get(width, 0) + x.T @ x
    yield pd.DataFrame([(w, i, v) for w, m in sums.items() for i, v in enumerate(m.ravel())], columns=["width", "i", "v"])


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Per vector length, the rotation to principal axes, strongest first. Only the summed products reach the driver."""
    rows = (vectors.select("v").mapInPandas(_products, "width int, i int, v double")
            .groupBy("width", "i").agg(F.sum("v").alias("v")).collect())
    sums: dict[int, np.ndarray] = {}
    for r in rows:
        sums.setdefault(r["width"], np.zeros(r["width"] ** 2))[r["i"]] = r["v"]
    return {w: np.linalg.eigh(m.reshape(w, w))[1][:, ::-1] for w, m in sums.items()}


def _leading(axes: dict[int, np.ndarray]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(lead=[float(v @ axes[len(v)][:, 0] / np.sqrt(v @ v)) for v in b["v"]])
    return run


def similar_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows with a cosine of at least ``threshold``.

    Products are added up a few leading components at a time. What the rest
    can add is at most the product of the vectors' remaining norms, so a pair
    is dropped once sum and bound stay below the threshold. Pairs that are
    left at the end are computed anew from the vectors themselves.
    """
    ua, ub = _unit(a), _unit(b)
    ra, rb = ua @ axes, ub @ axes
    slack = threshold - 1e-9
    tail_a, tail_b = (np.sqrt(np.cumsum((r * r)[:, ::-1], axis=1)[:, ::-1]) for r in (ra, rb))
    width = axes.shape[0]
    head = min(STEP, width)
    partial = ra[:, :head] @ rb[:, :head].T
    if head < width:
        i, j = np.nonzero(partial + np.outer(tail_a[:, head], tail_b[:, head]) >= slack)
    else:
        i, j = np.nonzero(partial >= slack)
    sums = partial[i, j]
    for at in range(head, width, STEP):
        to = min(at + STEP, width)
        keep = np.zeros(len(i), bool)
        for c in range(0, len(i), 1 << 18):  # bounds the memory of the gathered rows
            part = slice(c, c + (1 << 18))
            sums[part] += np.einsum("ij,ij->i", ra[i[part], at:to], rb[j[part], at:to])
            rest = tail_a[i[part], to] * tail_b[j[part], to] if to < width else 0.0
            keep[part] = sums[part] + rest >= slack
        i, j, sums = i[keep], j[keep], sums[keep]
    exact = np.concatenate([np.einsum("ij,ij->i", a[i[c:c + (1 << 18)]], b[j[c:c + (1 << 18)]])
                            for c in range(0, len(i), 1 << 18)] or [np.zeros(0)])
    norms = np.sqrt((a * a).sum(axis=1))[i] * np.sqrt((b * b).sum(axis=1))[j]
    sure = exact / norms >= threshold
    return i[sure], j[sure]


def _spanning(i: np.ndarray, j: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what the pairs join, at most one per vector, whatever the number of pairs."""
    label = np.arange(len(ids))
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    own = np.nonzero(label != np.arange(len(ids)))[0]
    return ids[own], ids[label[own]]


def _compared(axes: dict[int, np.ndarray], threshold: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for t in b.itertuples():
                width = t.width
                a, c = (np.frombuffer(x, np.float64).reshape(-1, width) for x in (t.a, t.b))
                ids_a, ids_c = np.frombuffer(t.ids_a, np.int64), np.frombuffer(t.ids_b, np.int64)
                times_a, times_c = np.frombuffer(t.times_a, np.int64), np.frombuffer(t.times_b, np.int64)
                i, j = similar_pairs(a, c, axes[width], threshold)
                if t.same:
                    upper = i < j
                    i, j = i[upper], j[upper]
                links = np.zeros(len(ids_a) + len(ids_c), np.int64)
                np.add.at(links, i, times_c[j])
                np.add.at(links, j + len(ids_a), times_a[i])
                ids = np.concatenate((ids_a, ids_c))
                src, dst = _spanning(i, j + len(ids_a) if not t.same else j, ids)
                hit = links > 0
                yield pd.DataFrame({"id": np.concatenate((ids[hit], src)), "links": np.concatenate((links[hit], np.zeros(len(src), np.int64))),
                                    "other": pd.array(np.concatenate((ids[hit], dst)), "int64")})
    return run


def _tile(rows: pd.DataFrame) -> pd.DataFrame:
    """A tile's rows as one row of plain number blocks."""
    first = rows.iloc[0]
    return pd.DataFrame([{"label": first["label"], "width": first["width"], "tile": first["tile"], "tiles": first["tiles"],
                          "v": np.stack(rows["v"].to_numpy()).astype(np.float64).tobytes(),
                          "ids": rows["node"].to_numpy(np.int64).tobytes(), "times": rows["times"].to_numpy(np.int64).tobytes(),
                          "low": rows["lead"].min(), "high": rows["lead"].max()}])


def linked_vectors(vectors: DataFrame, threshold: float = 0.93, tile: int = TILE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row.

    Vectors with the same label link at a cosine of at least ``threshold``, in
    double precision. Equal vectors are collapsed first and counted by how
    often they occur. Each label's vectors, in the order of their leading
    principal component, are cut into tiles, and every tile meets each other
    once, as rows of their own spread over all tasks; tiles whose leading
    components lie too far apart for the threshold are never paired. A tile
    pair returns link counts and a spanning set of links, not its pairs.

    Vectors that are null, empty, zero, or hold null or non-finite components link
    with nothing, like those without a label, and so do vectors of different
    lengths. Repeated rows link with each other. An empty table gives no rows.
    """
    sound = (F.col("label").isNotNull() & F.col("v").isNotNull() & (F.size("v") > 0)
             & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
             & F.exists("v", lambda x: x != 0))
    rows = vectors.select("vec_id", "label", F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0)).alias("v"))
    rows = rows.withColumn("v", F.when(F.coalesce(sound, F.lit(False)), F.col("v")))
    distinct = (rows.where("v IS NOT NULL").groupBy("label", "v")
                .agg(F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("times")))
    distinct = materialize(distinct).withColumn("node", F.monotonically_increasing_id())
    axes = principal_axes(distinct)
    led = distinct.select("label", "node", "times", "v").mapInPandas(
        _leading(axes), "label int, node long, times long, v array<double>, lead double").withColumn("width", F.size("v"))
    placed = materialize(ranked(led, ["label", "width", "lead", "node"], "place"))
    spans = placed.groupBy("label", "width").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("n"))
    cut = placed.join(spans, ["label", "width"]).select(
        "label", "width", "node", "times", "v", "lead", F.expr(f"int((place - start) div {tile})").alias("tile"),
        F.expr(f"int((n + {tile - 1}) div {tile})").alias("tiles"))
    tiles = materialize(cut.groupBy("label", "width", "tile").applyInPandas(
        _tile, "label int, width int, tile int, tiles int, v binary, ids binary, times binary, low double, high double"))
    # Tile t meets t, t + 1, ... half-way round, so that each two tiles meet once.
    left = tiles.select("label", "width", "tiles", F.col("tile").alias("first"), F.col("v").alias("a"), F.col("ids").alias("ids_a"),
                        F.col("times").alias("times_a"), F.col("low").alias("low_a"), F.col("high").alias("high_a"),
                        F.explode(F.expr("sequence(0, tiles div 2)")).alias("step"))
    left = left.where("step * 2 < tiles or first * 2 < tiles").withColumn("tile", F.expr("(first + step) % tiles"))
    right = tiles.select("label", "width", "tile", F.col("v").alias("b"), F.col("ids").alias("ids_b"),
                         F.col("times").alias("times_b"), F.col("low").alias("low_b"), F.col("high").alias("high_b"))
    # Unit vectors with this cosine lie at most so far apart, on every axis.
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + 1e-9
    met = (left.join(right, ["label", "width", "tile"])
           .where((F.col("low_b") - F.col("high_a") <= reach) & (F.col("low_a") - F.col("high_b") <= reach))
           .select("width", (F.col("step") == 0).alias("same"), "a", "ids_a", "times_a", "b", "ids_b", "times_b"))
    found = materialize(met.mapInPandas(_compared(axes, threshold), "id long, links long, other long"))
    components = connected_components(found.where("id <> other").select(F.col("id").alias("src"), F.col("other").alias("dst")))
    counts = found.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("links"))
    nodes = (distinct.select("node", "label", "v", "least", "times").join(counts, "node", "left").join(components, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    least = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    known = nodes.join(least, "component").select(F.col("label").alias("_label"), F.col("v").alias("_v"), "times", "links", "component_id")
    return (rows.join(known, (F.col("label") == F.col("_label")) & (F.col("v") == F.col("_v")), "left")
            .select("vec_id", F.coalesce(F.col("links") + F.col("times") - 1, F.col("times") - 1, F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
