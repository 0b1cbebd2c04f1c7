"""Repeated passages removed by aligning documents that share rare lines."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vercat.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 50
#: Most slots, of a byte each, in the table that tells which texts may take part in an alignment.
MOST_SLOTS = 1 << 22


def over_runs(x: np.ndarray, n: int, join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``join`` over the ``n`` neighbours from each position on, in about 2 log n steps over the whole array."""
    out, covered, power, width = x, 0, x, 1
    while True:
        if n & width:
            size = max(len(power) - covered, 0)
            out = join(out[:size], power[covered:]) if covered else power
            covered += width
        if covered == n:
            return out
        size = max(len(power) - width, 0)
        power, width = join(power[:size], power[width:]), 2 * width


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for two neighbouring hashes, in this order."""
    h = a * np.uint64(0x9E3779B97F4A7C15) + b
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def line_length(min_words: int) -> int:
    """Words in a line: short enough for every passage of ``min_words`` words to hold one that its own words choose."""
    return min_words - min_words // 10 * 4


def content_lines(words: np.ndarray, sizes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents laid out in lines that begin where the words say so, not where the text breaks.

    ``words`` holds the word hashes of documents of these ``sizes`` one after
    another. Of all runs of ``line_length`` words in a passage of ``min_words``
    words, the one with the least hash is a line, so equal passages share a line wherever
    they stand. Returns each line's document, first word in it, and hash.
    """
    ends = np.cumsum(sizes)
    owner, length = np.repeat(np.arange(len(sizes)), sizes), line_length(min_words)
    spare = min_words - length
    runs = over_runs(words, length, _mixed)
    least = over_runs(runs, spare + 1, np.minimum)
    if not len(least):
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(len(least))
    inside = np.where(at + min_words <= ends[owner[at]], least, np.uint64(0))
    around = np.concatenate((np.zeros(spare, np.uint64), inside, np.zeros(spare, np.uint64)))
    at = np.flatnonzero((over_runs(around, spare + 1, np.maximum) == runs) & (runs > 0))
    own, line = owner[at], runs[at].view(np.int64)
    new = np.ones(len(at), bool)
    new[1:] = (own[1:] != own[:-1]) | (line[1:] != line[:-1])
    return own[new], (at - (ends - sizes)[own])[new], line[new]


def _longest_rise(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, given in order of the first number, in which the second rises too."""
    tops, ends, back = [], [], []
    for k, (_, j) in enumerate(pairs):
        at = bisect_left(tops, j)
        back.append(ends[at - 1] if at else -1)
        if at == len(tops):
            tops.append(j)
            ends.append(k)
        else:
            tops[at], ends[at] = j, k
    out, k = [], ends[-1] if ends else -1
    while k >= 0:
        out.append(pairs[k])
        k = back[k]
    return out[::-1]


def _anchors(a: list, b: list) -> list[tuple[int, int]]:
    """Pairs of lines that occur once on both sides; if there are none, equal lines in order of occurrence."""
    once_a, once_b = Counter(a), Counter(b)
    place = {x: i for i, x in enumerate(a) if once_a[x] == 1 and once_b[x] == 1}
    if not place:
        seen: Counter = Counter()
        place = {}
        for i, x in enumerate(a):
            place[x, seen[x]] = i
            seen[x] += 1
        seen.clear()
        numbered = []
        for x in b:
            numbered.append((x, seen[x]))
            seen[x] += 1
        b = numbered
    return sorted((place[x], j) for j, x in enumerate(b) if x in place)


def patience_pairs(a: list, b: list) -> list[tuple[int, int]]:
    """Aligned positions of equal lines: unique common lines first, then the stretches between them."""
    found, open_ = [], [(0, len(a), 0, len(b))]
    while open_:
        a0, a1, b0, b1 = open_.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        i0, j0 = a0, b0
        anchors = _longest_rise(_anchors(a[a0:a1], b[b0:b1]))
        for i, j in anchors:
            found.append((a0 + i, b0 + j))
            open_.append((i0, a0 + i, j0, b0 + j))
            i0, j0 = a0 + i + 1, b0 + j + 1
        if anchors:
            open_.append((i0, a1, j0, b1))
    return sorted(found)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two arrays have in common at their beginnings."""
    at, step, size = 0, 64, min(len(a), len(b))
    while at < size:
        differ = np.flatnonzero(a[at:min(at + step, size)] != b[at:min(at + step, size)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return size


def repeated_spans(a: np.ndarray, b: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """The blocks of at least ``min_words`` words in ``b`` that ``a`` has too, as first word and end.

    Both are word hashes. Their lines are aligned by patience diff, and each aligned line grows
    word by word to a common block. Lines in no block found so far are then aligned
    again, so passages that stand in another order, or twice, are found as well.
    """
    (_, at_a, lines_a), (_, at_b, lines_b) = (content_lines(x, np.array([len(x)]), min_words) for x in (a, b))
    at_a, lines_a, at_b, lines_b = (x.tolist() for x in (at_a, lines_a, at_b, lines_b))
    left, out, length = list(range(len(at_b))), [], line_length(min_words)
    while left:
        pairs = patience_pairs(lines_a, [lines_b[j] for j in left])
        if not pairs:
            break
        tried, end = set(), 0
        for i, k in pairs:
            i, j = at_a[i], at_b[left[k]]
            tried.add(left[k])
            if j + length > end:
                start = j - _agreeing(a[:i][::-1], b[:j][::-1])
                end = j + _agreeing(a[i:], b[j:])
                if end - start >= min_words:
                    out.append((start, end))
        out = merged(out)
        starts = [s for s, _ in out]
        left = [j for j in left if j not in tried and not _inside(at_b[j], at_b[j] + length, out, starts)]
    return out


def merged(spans: list) -> list[tuple[int, int]]:
    """The spans in order, those that overlap or touch as one."""
    out: list = []
    for s, e in sorted(spans):
        if out and s <= out[-1][1]:
            out[-1] = out[-1][0], max(e, out[-1][1])
        else:
            out.append((s, e))
    return out


def _inside(start: int, end: int, spans: list, starts: list) -> bool:
    k = bisect_left(starts, start + 1) - 1
    return k >= 0 and end <= spans[k][1]


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)


def _lined(min_words: int, most: int = 1 << 18):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            # Batches of about so many words keep a worker's memory bounded.
            part = np.cumsum(b.column("words").value_lengths().to_numpy(zero_copy_only=False)) // most
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), b.num_rows]
            for own in (b.slice(s, e - s) for s, e in zip(cuts, cuts[1:]) if e > s):
                words, sizes = _flat(own.column("words"))
                owner, _, line = content_lines(words.view(np.uint64), sizes, min_words)
                rows = pa.array(owner)
                yield pa.RecordBatch.from_arrays([own.column("id").take(rows), own.column("content").take(rows), pa.array(line)], ["id", "content", "line"])
    return run


def _aligned(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            (later, later_sizes), (earlier, earlier_sizes) = _flat(b.column("later")), _flat(b.column("earlier"))
            ends = np.cumsum(later_sizes), np.cumsum(earlier_sizes)
            found = [repeated_spans(earlier[e1 - n1:e1].view(np.uint64), later[e0 - n0:e0].view(np.uint64), min_words)
                     for e0, n0, e1, n1 in zip(ends[0], later_sizes, ends[1], earlier_sizes)]
            flat = pa.array([[x for span in spans for x in span] for spans in found], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([b.column("content"), flat], ["content", "spans"])
    return run


def without_spans(text: str, spans: list[tuple[int, int]]) -> tuple[str, int]:
    """``text`` without these spans of words, and how many words went.

    Of the white space before and after a gap the one with more line breaks stays; at the ends of the text none does.
    """
    words = [m.span() for m in re.finditer(WORD, text)]
    out, at, gaps = [], 0, merged(spans)
    for s, e in gaps:
        if s:
            out.append(text[at:words[s - 1][1]])
        at = words[e][0] if e < len(words) else len(text)
        if s and e < len(words):
            out.append(max(text[words[s - 1][1]:words[s][0]], text[words[e - 1][1]:at], key=lambda x: x.count("\n")))
    return "".join(out) + text[at:], sum(e - s for s, e in gaps)


def _cut(text: Column, spans: Column) -> Column:
    @F.pandas_udf("text string, words int")
    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if p is None else without_spans(t, list(zip(p[::2].tolist(), p[1::2].tolist()))) for t, p in zip(texts, places)],
                            columns=["text", "words"])
    return cut(F.when(spans.isNotNull(), text), spans)


def _hashes(text: Column) -> Column:
    return F.transform(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""), lambda x: F.xxhash64(x))


def maybe_in(keys: DataFrame, key: Column) -> Column:
    """Whether ``key`` may be in the one column of ``keys``: a table of hash slots, never larger than ``MOST_SLOTS``.

    True for every listed key and for some others: more of them, the fuller the table is.
    """
    slots = min(MOST_SLOTS, 8 * keys.count() + 8)
    table = np.zeros(slots, np.uint8)
    table[keys.select(F.pmod(F.xxhash64(keys.columns[0]), F.lit(slots)).alias("slot")).distinct().toArrow().column(0).to_numpy()] = 1
    at = F.pmod(F.xxhash64(key), F.lit(slots)).cast("int") + 1
    return F.coalesce(F.substring(F.lit(bytearray(table.tobytes())), at, F.lit(1)) == F.lit(bytearray(b"\x01")), F.lit(False))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> tuple[DataFrame, Column]:
    """``(content, first, spans)``: what texts should lose, and whether a row of ``docs`` may be among them.

    ``content`` is the hash of a text. Where ``first`` is set, other documents
    repeat the whole text, and only the one that it names keeps it. ``spans``
    are the passages that an earlier document has in another text.

    A text is aligned with the first holder of each of its lines, never with
    all other holders, so the pairs grow with the lines however often a
    passage occurs. A line of half a passage is rare unless copied. Only texts of some pair are shuffled.
    """
    own = docs.where("text IS NOT NULL").select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("content"), _hashes(F.col("text")).alias("words"))
    lines = materialize(own.mapInArrow(_lined(min_words), "id long, content long, line long"))
    rank = F.struct(F.col("id").isNull().alias("none"), "id", "content")
    copied = lines.groupBy("content").agg(F.min(rank).alias("first"), F.max(rank).alias("_last")).where("first < _last").drop("_last")
    shared = lines.groupBy("line").agg(F.min(rank)["content"].alias("earlier"), F.min("content").alias("_a"), F.max("content").alias("_b")).where("_a < _b")
    pairs = materialize(lines.join(shared.select("line", "earlier"), "line").where("content <> earlier").select("content", "earlier").distinct())
    copied = materialize(copied)

    partners = pairs.select("content").unionByName(pairs.select(F.col("earlier").alias("content"))).distinct()
    hashed = docs.select(F.xxhash64("text").alias("content"), "text")
    texts = hashed.where(F.col("text").isNotNull() & maybe_in(partners, F.col("content"))).groupBy("content").agg(F.first("text").alias("text"))
    both = (pairs.join(texts, "content").withColumnRenamed("text", "later")
            .join(texts.select(F.col("content").alias("earlier"), F.col("text").alias("before")), "earlier"))
    spans = (both.select("content", _hashes(F.col("later")).alias("later"), _hashes(F.col("before")).alias("earlier"))
             .mapInArrow(_aligned(min_words), "content long, spans array<int>").where(F.size("spans") > 0)
             .groupBy("content").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    cuts = materialize(copied.join(spans, "content", "full"))
    return cuts, maybe_in(cuts.select("content"), F.xxhash64("text"))


def without_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, removed_col: str = "_removed") -> DataFrame:
    """``docs`` with ``text`` freed of passages that an earlier document has, and ``removed_col``, the number of words taken.

    Earlier means a smaller ``doc_id``, null last. A passage is any run of at
    least ``min_words`` equal words, wherever it begins and however it is broken
    into lines; shorter repeats stay. Null and empty texts stay as they are. Rows that
    repeat an id and text are one document and keep the same passages. An empty
    table gives no rows. Other columns pass unchanged, whatever their names.

    A passage of fewer than twice ``min_words`` words may stay if each of its
    lines stands in a still earlier document that has only a part of it.
    """
    cuts, touched = repeated_passages(docs.select("doc_id", "text"), min_words)
    names = {c: F.col("row").getField(c) for c in docs.columns}
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")

    def shown(rows: DataFrame, text: Column, removed: Column) -> DataFrame:
        return rows.select(*[(text if c == "text" else field).alias(c) for c, field in names.items()], removed.cast("int").alias(removed_col))

    joined = docs.where(touched).select(row, F.xxhash64("text").alias("content")).join(cuts, "content", "left")
    text, id_ = names["text"], names["doc_id"].cast("long")
    copy = F.coalesce(F.struct(id_.isNull(), id_) != F.struct(F.col("first.none"), F.col("first.id")), F.lit(False)) & F.col("first").isNotNull()
    cut = joined.select("row", copy.alias("copy"), _cut(text, F.when(~copy, F.col("spans"))).alias("cut"), F.col("spans").isNotNull().alias("some"))
    changed = shown(cut, F.when(F.col("copy"), "").when(F.col("some"), F.col("cut.text")).otherwise(text),
                    F.when(F.col("copy"), F.regexp_count(text, F.lit(WORD))).otherwise(F.col("cut.words")))
    return shown(docs.where(~touched).select(row), text, F.lit(0)).unionByName(changed)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages of 50 or more words that an earlier document has."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_repeated_passages(docs, removed_col="words_removed")
