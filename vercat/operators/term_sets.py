"""Documents that hold every term of a set, for many term sets at once.

Common terms give every set a share of all documents, so a table of all matches
grows with documents times sets. Here documents and sets are dealt to the cells of a
grid. A task finds the matches of one cell in memory, and only what is asked of
them leaves it: the best documents of each set, or counts.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: About so many scores, and so many term sets, meet in one cell.
CELL_SCORES, CELL_SETS = 1 << 21, 1 << 14
TERMS = pa.list_(pa.string())


def best_matches(documents: DataFrame, term_sets: DataFrame, k: int) -> DataFrame:
    """``terms, identifier, score``: the ``k`` best matches of each set in each cell, so all of the ``k`` best are among them.

    ``documents`` holds ``identifier, lexemes, scores``, once per identifier, and
    ``term_sets`` distinct, non-empty arrays ``terms``. A score is the sum over a
    set's terms; equal scores go to the lesser identifier.
    """
    def best(sets: pa.Table, docs: pa.Table) -> pa.Table:
        docs = docs.sort_by("identifier")
        owners, rows, scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for n, found, total in _matches(sets["terms"], docs):
            if len(found) > k:
                first = np.argpartition(found - total * len(docs), k)[:k]
                found, total = found[first], total[first]
            owners.append(np.full(len(found), n))
            rows.append(found)
            scores.append(total)
        return pa.table({"terms": sets["terms"].take(pa.array(np.concatenate(owners))).cast(TERMS),
                         "identifier": docs["identifier"].take(pa.array(np.concatenate(rows))), "score": np.concatenate(scores)})

    return _in_cells(documents, term_sets, best, "terms array<string>, identifier string, score long")


def label_counts(documents: DataFrame, term_sets: DataFrame) -> DataFrame:
    """``terms, label, n``: how often the matches of each set carry each label; every match counts.

    ``documents`` and ``term_sets`` are as in ``best_matches``, with an array ``labels`` per document.
    """
    def counts(sets: pa.Table, docs: pa.Table) -> pa.Table:
        carried = docs["labels"].combine_chunks()
        lengths = pc.list_value_length(carried).to_numpy(zero_copy_only=False).astype(np.int64)
        first = np.cumsum(lengths) - lengths
        names, codes = _coded(carried.flatten())
        owners, labels, numbers = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for n, found, _ in _matches(sets["terms"], docs):
            own = lengths[found]
            at = np.repeat(first[found] - np.cumsum(own) + own, own) + np.arange(own.sum())
            tally = np.bincount(codes[at], minlength=1)
            present = np.flatnonzero(tally)
            owners.append(np.full(len(present), n))
            labels.append(present)
            numbers.append(tally[present])
        return pa.table({"terms": sets["terms"].take(pa.array(np.concatenate(owners))).cast(TERMS),
                         "label": names.take(pa.array(np.concatenate(labels))), "n": np.concatenate(numbers)})

    found = _in_cells(documents, term_sets, counts, "terms array<string>, label string, n long")
    return found.groupBy("terms", "label").agg(F.sum("n").alias("n"))


def _in_cells(documents: DataFrame, term_sets: DataFrame, answer: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``answer(sets, documents)`` of every cell. Both tables are read twice, so they should be stored."""
    n_scores = documents.agg(F.sum(F.size("lexemes"))).first()[0] or 0
    columns, rows = 1 + n_scores // CELL_SCORES, 1 + term_sets.count() // CELL_SETS

    def every(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    sets = term_sets.select("terms", F.pmod(F.xxhash64("terms"), F.lit(rows)).alias("_row"), every(columns).alias("_column"))
    docs = documents.select("*", F.pmod(F.xxhash64("identifier"), F.lit(columns)).alias("_column"), every(rows).alias("_row"))
    return sets.groupBy("_row", "_column").cogroup(docs.groupBy("_row", "_column")).applyInArrow(answer, schema)


def _coded(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct values, and each value's place among them."""
    coded = values.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _matches(sets: pa.ChunkedArray, docs: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(set, documents, scores)`` of every set with a match; documents are row numbers, ascending.

    Sets start from their rarest term. They are taken in order of their terms, so
    what sets with the same first terms have in common is matched once.
    """
    held = docs["lexemes"].combine_chunks()
    names, codes = _coded(held.flatten())
    order = np.argsort(codes, kind="stable")
    holders = np.repeat(np.arange(len(docs)), pc.list_value_length(held).to_numpy(zero_copy_only=False))[order]
    scores = docs["scores"].combine_chunks().flatten().to_numpy(zero_copy_only=False)[order]
    sizes = np.bincount(codes, minlength=len(names))
    ends = np.cumsum(sizes)
    place = {name: at for at, name in enumerate(names.to_pylist())}
    columns: dict[int, np.ndarray] = {}

    def scores_in(term: int, rows: np.ndarray) -> np.ndarray:
        """The term's score in each row, -1 where it is missing. Common terms are laid out as a full column."""
        own = slice(ends[term] - sizes[term], ends[term])
        if 8 * sizes[term] < len(docs):
            at = np.minimum(np.searchsorted(holders[own], rows), sizes[term] - 1)
            return np.where(holders[own][at] == rows, scores[own][at], -1)
        if term not in columns:
            columns[term] = np.full(len(docs), -1, np.int64)
            columns[term][holders[own]] = scores[own]
        return columns[term][rows]

    known = [([place.get(t) for t in terms], n) for n, terms in enumerate(sets.to_pylist())]
    ranked = sorted((sorted(terms, key=lambda t: (sizes[t], t)), n) for terms, n in known if None not in terms)
    before, path = [], []
    for terms, n in ranked:
        same = next((i for i, (a, b) in enumerate(zip(before, terms)) if a != b), min(len(before), len(terms)))
        del path[same:]
        for term in terms[same:]:
            if not path:
                own = slice(ends[term] - sizes[term], ends[term])
                path.append((holders[own], scores[own]))
                continue
            rows, total = path[-1]
            more = scores_in(term, rows)
            path.append((rows[more >= 0], (total + more)[more >= 0]))
        before = terms
        if len(path[-1][0]):
            yield n, *path[-1]


# Python workers receive this module's code with the function that uses it, as for the stemmer.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
