"""URL rules answered by cascades of Bloom filters: exact verdicts without a join.

A Bloom filter over the listed keys also accepts some other keys. When every
key that can be asked for is known, those false positives can be listed in a
second filter, the listed keys that the second accepts in a third, and so on
until a filter accepts nothing wrong. All of this is DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vercat.session import materialize


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host with its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def key(self) -> str:
        return self.host + self.path

    @property
    def shape(self) -> tuple[int, int]:
        """Labels of the host and characters of the path: what of a URL this rule's key is compared with."""
        return self.host.count(".") + 1, len(self.path)


DEFAULT_RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
                 Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))

HASHES = 4


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its bits, 64 to a word."""

    number: int
    words: tuple[int, ...]

    def positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.number * HASHES + i), key), F.lit(64 * len(self.words))) for i in range(HASHES)]

    def accepts(self, key: Column) -> Column:
        table = F.array(*[F.lit(w).cast("long") for w in self.words])
        hit = F.lit(True)
        for p in self.positions(key):
            hit = hit & (F.getbit(F.get(table, F.shiftright(p, 6).cast("int")), p.bitwiseAND(F.lit(63)).cast("int")) == 1)
        return hit


def _filter_of(keys: DataFrame, count: int, number: int, bits_per_key: int) -> Level:
    """The filter of ``keys.key``: a bitwise OR per word, aggregated before the shuffle."""
    size = max(1, -(-count * bits_per_key // 64))
    empty = Level(number, (0,) * size)
    bits = keys.select(F.explode(F.array(*empty.positions(F.col("key")))).alias("p"))
    found = bits.groupBy(F.shiftright("p", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(p & 63 as int))")).alias("v")).collect()
    words = dict((r["word"], r["v"]) for r in found)
    return Level(number, tuple(words.get(i, 0) for i in range(size)))


def cascade(listed: DataFrame, universe: DataFrame, bits_per_key: int = 8) -> list[Level]:
    """Levels that tell, for every key of ``universe``, whether it is in ``listed`` (both: column ``key``).

    Odd levels hold listed keys, even ones the false positives so far. The
    first level spends enough bits per listed key to leave about as many false
    positives as there are listed keys, so every level, and all that reaches
    the driver, is bounded by the list times the logarithm of the universe.
    """
    listed = materialize(listed.where("key IS NOT NULL").distinct())
    universe = universe.where("key IS NOT NULL").join(listed, "key", "left_anti")
    inside, outside = listed, universe
    n, others = listed.count(), universe.count()
    levels: list[Level] = []
    while n:
        spread = bits_per_key if levels else bits_per_key + 2 * max(0, (max(others, 1) // n).bit_length())
        levels.append(_filter_of(inside, n, len(levels), spread))
        wrong = materialize(outside.where(levels[-1].accepts(F.col("key"))))
        inside, outside, n = wrong, inside, wrong.count()
    return levels


def member(levels: list[Level], key: Column) -> Column:
    """Whether ``key`` is listed: the first level that refuses it decides."""
    answer = F.lit(len(levels) % 2 == 1)
    for i in range(len(levels) - 1, -1, -1):
        answer = F.when(levels[i].accepts(key), answer).otherwise(F.lit(i % 2 == 1))
    return answer


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _candidates(shapes: list[tuple[int, int]]) -> list[Column]:
    """The URL's own key for each shape of rule, null where the URL is shorter."""
    labels = F.size(F.split("host", r"\."))
    return [F.when((F.col("host") != "") & (labels >= n) & (F.length("path") >= m),
                   F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, m))) for n, m in shapes]


def judged_urls(pages: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """``(<id_col>, host, path, rule, verdict)`` for every row.

    The longest rule that fits wins; where none does, ``rule`` is null and the
    URL is allowed, for it isn't listed. A null URL, or one without ``://``,
    has an empty host and path and fits nothing. Repeated rows are judged
    alike; an empty table gives no rows; other columns are ignored. The rules
    are an argument, so their number is bounded by the caller's memory.
    """
    parsed = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    shapes = sorted({r.shape for r in rules}, key=lambda s: (-s[1], -s[0]))
    keyed = parsed.select("*", F.array(*_candidates(shapes)).alias("keys"))
    universe = keyed.select(F.explode("keys").alias("key")).distinct()
    spark = pages.sparkSession
    listed = {v: cascade(spark.createDataFrame([(r.key,) for r in rules if r.verdict == v], "key string"), universe)
              for v in ("allow", "block")}
    verdict_of = lambda k: F.when(member(listed["block"], k), "block").when(member(listed["allow"], k), "allow")
    fits = F.filter(F.transform("keys", lambda k: F.struct(F.length(k).alias("n"), k.alias("rule"), F.when(
        k.isNotNull(), verdict_of(k)).alias("verdict"))), lambda x: x["verdict"].isNotNull())
    return (keyed.select("id", "host", "path", F.array_max(fits).alias("won"))
            .select(F.col("id").alias(id_col), "host", "path", F.col("won.rule").alias("rule"),
                    F.coalesce("won.verdict", F.lit("allow")).alias("verdict")))


def pages_by_url_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judged_urls(spark.read.parquet(f"{folder}/pages.parquet"))
