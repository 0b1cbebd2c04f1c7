"""Near-duplicates by SimHash, found through Golay codewords near parts of the fingerprint."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vercat.operators.graph import connected_components
from vercat.session import materialize, stored

#: Lowest bit and width of the three parts of a 64-bit fingerprint; each fits a 23-bit Golay word.
PARTS = ((0, 22), (22, 21), (43, 21))
GENERATOR = 0xAE3  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the perfect binary Golay code
MAX_BITS = 4
#: Buckets with more members than this are not compared pair by pair.
LARGE = 32
#: Rounds in which a large bucket's members are compared with one of them, before those still apart meet each other.
ROUNDS = 2


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of the text's word shingles, as a signed number; 0 without words.

    A-Z count as a-z. A bit is set if it is set in over half of the shingles'
    XXH64 values (seed 42), repeats included. A text shorter than a shingle is
    one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle + 1)
    hashed, join = xxhash.xxh64_intdigest, b" ".join
    ones, step = np.zeros(64, np.int64), 1 << 16
    for at in range(0, last, step):
        values = np.fromiter((hashed(join(words[i:i + shingle]), 42) for i in range(at, min(last, at + step))), np.uint64)
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view(np.int64)[0])


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits of a word, and the error of at most three bits behind each remainder."""
    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - 11)
        return word

    upper = np.array([remainder(v << 11) for v in range(1 << 12)], np.int64)
    errors = np.zeros(1 << 11, np.int64)
    for n in (1, 2, 3):
        for bits in combinations(range(23), n):
            word = sum(1 << b for b in bits)
            errors[remainder(word)] = word
    return upper, errors


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the one codeword within three bits of each 23-bit word."""
    upper, errors = _golay()
    return (words ^ errors[upper[words >> 11] ^ (words & 0x7FF)]) >> 11


def near_codewords(words: np.ndarray, width: int) -> np.ndarray:
    """The codewords nearest to each word or to it with one of its ``width`` bits flipped: at most six.

    Column 0 has the word's own; repeats are -1. Two words that differ in at
    most two bits share an entry: the word half-way between them has one.
    """
    flipped = words[:, None] ^ np.concatenate(([0], 1 << np.arange(width, dtype=np.int64)))
    found = nearest_codeword(flipped)
    rest = np.sort(found[:, 1:], axis=1)
    rest[:, 1:][rest[:, 1:] == rest[:, :-1]] = -1
    rest[rest == found[:, :1]] = -1
    return np.concatenate((found[:, :1], -np.sort(-rest, axis=1)[:, :6]), axis=1)


def keys_of(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)`` such that any two fingerprints within four bits share a key.

    Of four errors over three parts, either some part has none, and then one
    of the two others has at most two: one part exactly, with a codeword near
    another. Or every part has an error, and then two parts have one each:
    codewords of both, either side flipping one bit of one part only.
    """
    parts = [(fingerprints >> at) & ((1 << width) - 1) for at, width in PARTS]
    near = [near_codewords(p, width) for p, (_, width) in zip(parts, PARTS)]
    rows, keys = [], []

    def emit(kind: int, fixed: np.ndarray, found: np.ndarray) -> None:
        row, column = np.nonzero(found >= 0)
        rows.append(row)
        keys.append((kind << 40) | (fixed[row] << 12) | found[row, column])

    kind = 0
    for i in range(3):
        for j in range(3):
            if i != j:
                emit(kind, parts[i], near[j])
                kind += 1
    for i, j in combinations(range(3), 2):
        emit(kind, near[i][:, 0], near[j])
        row, column = np.nonzero(near[i][:, 1:] >= 0)
        rows.append(row)
        keys.append((kind << 40) | (near[i][row, column + 1] << 12) | near[j][row, 0])
        kind += 1
    return np.concatenate(rows), np.concatenate(keys)


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = pa.array([fingerprint(t.as_py(), shingle) for t in b.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), found], ["id", "content", "fp"])
    return run


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        values = b.column(0).to_numpy()
        for at in range(0, len(values), 5000):
            own = values[at:at + 5000]
            row, key = keys_of(own)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(own[row])], ["key", "fp"])


def _compared(bits: int):
    """Close pairs ``(null, fp, other)`` of small buckets and members ``(key, fp, null)`` of large ones, from rows sorted by key."""
    def result(keys: np.ndarray, own: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(np.append(starts, len(keys)))
        large = np.repeat(sizes > LARGE, sizes)
        at, pairs = np.flatnonzero(~large), []
        for step in range(1, LARGE):
            at = at[at + step < len(keys)]
            at = at[keys[at] == keys[at + step]]
            if not len(at):
                break
            near = at[np.bitwise_count((own[at] ^ own[at + step]).view(np.uint64)) <= bits]
            pairs.append((own[near], own[near + step]))
        a, b = (np.concatenate(side) for side in zip(*pairs)) if pairs else (own[:0], own[:0])
        names = ["key", "fp", "other"]
        yield pa.RecordBatch.from_arrays([pa.nulls(len(a), pa.int64()), pa.array(a), pa.array(b)], names)
        yield pa.RecordBatch.from_arrays([pa.array(keys[large]), pa.array(own[large]), pa.nulls(large.sum(), pa.int64())], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, own = np.empty(0, np.int64), np.empty(0, np.int64)
        for b in batches:
            keys, own = np.concatenate((keys, b.column(0).to_numpy())), np.concatenate((own, b.column(1).to_numpy()))
            if len(keys):
                # The last bucket may go on in the next batch; of a large one, enough members stay to tell that it is large.
                end = np.searchsorted(keys, keys[-1])
                done = end if len(keys) - end <= 2 * LARGE + 1 else len(keys) - LARGE - 1
                if done:
                    yield from result(keys[:done], own[:done])
                keys, own = keys[done:], own[done:]
        if len(keys):
            yield from result(keys, own)
    return run


def _close(a: str, b: str, bits: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= bits


def fingerprint_components(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """``(node, component)`` of distinct fingerprints ``fp`` with a link of at most ``bits`` differing bits.

    Most buckets of one key hold a few fingerprints that met by chance; they are compared
    where they lie, and only close pairs go on. Pairs within a large bucket are never listed whole.
    In some rounds every member is compared with one member that the round picks, which joins
    nearly all of a large group. Then members of different components
    are compared, so a bucket that is one component already costs nothing more.
    """
    if bits > MAX_BITS:
        raise ValueError(f"the keys find pairs within {MAX_BITS} bits")
    keyed = prints.mapInArrow(_keys, "key long, fp long")
    compared = stored(keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_compared(bits), "key long, fp long, other long"))
    edges = compared.where("key IS NULL").select(F.col("fp").alias("src"), F.col("other").alias("dst")).distinct()
    members = compared.where("key IS NOT NULL").select("key", "fp", F.col("fp").alias("c"))
    if members.isEmpty():
        return connected_components(edges)
    for turn in range(ROUNDS):
        picked = members.groupBy("key").agg(F.min(F.struct(F.xxhash64(F.lit(turn), "fp").alias("draw"), "fp", "c")).alias("hub"))
        found = (members.join(picked, "key").where((F.col("c") != F.col("hub.c")) & _close("fp", "hub.fp", bits))
                 .select(F.col("fp").alias("src"), F.col("hub.fp").alias("dst")).distinct())
        edges = stored(edges.unionByName(found))
        joined = connected_components(edges).withColumnRenamed("node", "fp")
        placed = members.select("key", "fp").join(joined, "fp", "left").select("key", "fp", F.coalesce("component", "fp").alias("c"))
        open_ = placed.groupBy("key").agg(F.min("c").alias("_lo"), F.max("c").alias("_hi")).where("_lo < _hi").select("key")
        members = stored(placed.join(open_, "key"))
    right = members.select("key", F.col("fp").alias("fp2"), F.col("c").alias("c2"))
    more = (members.join(right, "key").where((F.col("c") < F.col("c2")) & _close("fp", "fp2", bits))
            .select(F.col("fp").alias("src"), F.col("fp2").alias("dst")).distinct())
    return connected_components(edges.unionByName(more))


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = MAX_BITS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Every row's ``(id, content, fp, component_id, keeper)``.

    ``component_id`` is the smallest id reachable over links of at most
    ``bits`` differing bits; ``keeper`` tells the row, by id and content hash, that
    stands for its component. Equal fingerprints are collapsed before any
    comparison. Null, empty and blank texts have fingerprint zero and are
    linked like others. Repeated rows share a component; ids may be null, and
    count after all others; an empty table gives no rows.
    """
    prints = materialize(docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("content"),
                                     F.col(text_col).cast("string").alias("text"))
                         .mapInArrow(_fingerprints(shingle), "id long, content long, fp long"))
    rank = F.struct(F.col("id").isNull().alias("none"), F.col("id").alias("id"), F.col("content").alias("content"))
    distinct = materialize(prints.groupBy("fp").agg(F.min(rank).alias("own")))
    linked = fingerprint_components(distinct.select("fp"), bits).withColumnRenamed("node", "fp")
    placed = distinct.join(linked, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    keepers = placed.groupBy("component").agg(F.min("own").alias("keeper"))
    groups = placed.select("fp", "component").join(keepers, "component").select("fp", "keeper")
    return prints.join(groups, "fp").select("id", "content", "fp", F.col("keeper.id").alias("component_id"), "keeper")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest ``doc_id``."""
    keepers = near_duplicates(docs, shingle, bits).select(F.col("keeper.id").alias("kept_id"), F.col("keeper.content").alias("kept_content")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("content"))
    kept = rows.join(keepers, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("content") == F.col("kept_content")), "left_semi")
    return kept.dropDuplicates(["id", "content"]).select("row.*")


def documents_by_simhash(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
