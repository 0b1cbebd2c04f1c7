"""Text quality from a quadratic discriminant over document statistics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vercat.session import materialize

MARKS = "#*$%&|<>!"
FEATURES = 12


def document_statistics(text: str | None) -> list[float]:
    """Statistics of the whole text, on scales where good texts spread evenly (logs and square roots)."""
    text = text or ""
    words = text.split()
    n = len(words) or 1
    counts = Counter(words)
    lines = [x for x in text.split("\n") if x.strip()]
    chars = len(text) or 1
    share = lambda k, of=n: float(np.sqrt(k / of))
    return [
        np.log1p(len(words)), np.log1p(chars / n), np.log1p(len(lines)),
        share(sum(map(text.count, MARKS))), share(sum(map(str.isdigit, words))), share(sum(map(str.isupper, words))),
        share(sum(map(eq, words, words[1:]))), float(np.log(len(counts) / n) if counts else 0.0) / np.log(n + 2),
        share(max(counts.values(), default=0)), share(len(lines) - len(set(lines)), len(lines) or 1),
        share(text.count(".") + text.count(",")), share(sum(map(str.isalpha, words))),
    ]


def _statistics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        yield pd.DataFrame({"doc_id": b["doc_id"], "x": [document_statistics(t) for t in b["text"]]})


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per class, the count, sum and sum of outer products of the partition's rows."""
    sums = {}
    for b in batches:
        for good, own in b.groupby("good"):
            x = np.column_stack((np.ones(len(own)), np.stack(own["x"].to_numpy())))
            sums[good] = sums.get(good, 0) + x.T @ x
    yield pd.DataFrame([(int(g), i, v) for g, m in sums.items() for i, v in enumerate(m.ravel())], columns=["good", "i", "v"])


@dataclass(frozen=True)
class Discriminant:
    """Per class, not good and good: log prior, mean, inverted Cholesky factor and log determinant of the covariance."""

    prior: np.ndarray
    mean: np.ndarray
    whiten: np.ndarray
    log_det: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of class good: the logistic of the difference in log density."""
        density = [self.prior[k] - 0.5 * (self.log_det[k] + (((x - self.mean[k]) @ self.whiten[k].T) ** 2).sum(axis=1))
                   for k in (0, 1)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fitted(moments: dict[int, np.ndarray], shrinkage: float = 0.1, ridge: float = 1e-3) -> Discriminant:
    """The discriminant from each class's summed outer products of ``(1, x)``.

    A class covariance is drawn towards the pooled one by ``shrinkage``, and
    more when the class has few rows; ``ridge`` keeps constant statistics
    invertible. A class without rows takes the pooled moments, so that without labels
    every score is one half.
    """
    empty = np.zeros((FEATURES + 1, FEATURES + 1))
    per_class = [moments.get(k, empty) for k in (0, 1)]
    pooled = per_class[0] + per_class[1]
    total = max(pooled[0, 0], 1.0)
    middle = pooled[0, 1:] / total
    prior, mean, spread = [], [], []
    for m in per_class:
        n = m[0, 0]
        mean.append(m[0, 1:] / n if n else middle)
        spread.append(m[1:, 1:] - n * np.outer(mean[-1], mean[-1]) if n else np.zeros((FEATURES, FEATURES)))
        prior.append(np.log((n + 1) / (total + 2)))
    within = (spread[0] + spread[1]) / total + ridge * np.eye(FEATURES)
    whiten, log_det = [], []
    for m, s in zip(per_class, spread):
        n = m[0, 0]
        weight = max(shrinkage, FEATURES / (FEATURES + n))
        factor = np.linalg.cholesky((1 - weight) * (s / max(n, 1.0) + ridge * np.eye(FEATURES)) + weight * within)
        whiten.append(np.linalg.inv(factor))
        log_det.append(2 * np.log(np.diag(factor)).sum())
    return Discriminant(np.array(prior), np.array(mean), np.array(whiten), np.array(log_det))


def _scored(model: Discriminant):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = np.stack(b["x"].to_numpy()) if len(b) else np.zeros((0, FEATURES))
            yield pd.DataFrame({"doc_id": b["doc_id"], "held_out": b["held_out"], "score": model.scores(x)})
    return run


def scored(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, folds: int = 5) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row.

    Learns from the labelled rows outside the held-out fold, the ids whose
    text has a CRC-32 divisible by ``folds``. All of them count: each partition
    adds up its classes' moments, and only the two sums reach the driver. The
    covariances are factored once and sent with the task. Scores depend on the
    text alone.

    Null and empty texts are scored by their (zero) statistics. Null labels
    are ignored; a document labelled twice counts as good if any label is.
    Null ids are never held out. An empty table gives no rows.
    """
    # Ids travel as text: pandas turns whole numbers beside a null into floats, which can't hold them all.
    text = docs.select(F.col("doc_id").cast("long").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"))
    held = F.coalesce(F.crc32(F.col("doc_id").cast("binary")) % folds == 0, F.lit(False))
    rows = materialize(text.mapInPandas(_statistics, "doc_id string, x array<double>")).withColumn("held_out", held)
    judged = labels.where("quality IS NOT NULL").groupBy(F.col("doc_id").cast("long").cast("string").alias("doc_id")).agg(F.max("quality").cast("int").alias("good"))
    known = rows.where(~F.col("held_out")).join(judged, "doc_id").select("good", "x")
    sums = (known.mapInPandas(_moments, "good int, i int, v double").groupBy("good", "i").agg(F.sum("v").alias("v"))).collect()
    moments: dict[int, np.ndarray] = {}
    for r in sums:
        moments.setdefault(r["good"], np.zeros((FEATURES + 1) ** 2))[r["i"]] = r["v"]
    model = fitted({k: m.reshape(FEATURES + 1, FEATURES + 1) for k, m in moments.items()})
    out = rows.select("doc_id", "held_out", "x").mapInPandas(_scored(model), "doc_id string, held_out boolean, score double")
    return out.withColumn("doc_id", F.col("doc_id").cast("long")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def documents_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return scored(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
