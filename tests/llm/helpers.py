"""Small document tables for the tests of the training-data operators. All texts are made up."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, _rank int, _hash string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty, blank and long texts, repeated rows and ids, and extra columns with clashing names."""
    long = words(1, 30_000)
    rows = [(1, words(2, 80), "en", "a"), (1, words(2, 80), "en", "a"), (2, "", "en", "a"), (3, None, "de", "b"), (4, " \n\t ", None, None),
            (5, long, "en", "a"), (None, words(3, 60), "en", "b"), (7, "one two", "en", ""), (7, "another text", None, "b"),
            (8, "Ünï çödé \U0001F600 \x1c x", "fr", "c"), (None, None, None, None)]
    return [(i, t, lang, s, None if t is None else len(t), "clash", 5, None) for i, t, lang, s in rows]


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, DOCS)
