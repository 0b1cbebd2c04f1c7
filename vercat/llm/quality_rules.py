"""Quality rules whose cutoffs carry a statistical guarantee against rejecting good documents.

Each rule rejects a document when one of its text statistics is too high. The
cutoff is not set by hand. It is chosen, per stratum, from those that an exact
binomial test on labelled documents certifies to reject at most a stated share
of good documents. All of this is DataFrame functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vercat.llm.order import once
from vercat.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

#: The tested statistics: name to (value per document, steps per unit, last level).
#: A statistic is rounded up to a whole number of steps, its level. Where labels are few, earlier rules are certified first.
RULES: dict[str, tuple[str, int, int]] = {
    "symbols_per_word": ("n_symbols / n_words", 20, 60),
    "repeated_words": ("n_repeat_words / n_words", 50, 50),
    "repeated_lines": ("n_dup_lines / n_lines", 50, 50),
    "capitals": ("n_capitals / word_chars", 50, 50),
}


@dataclass(frozen=True)
class Cutoffs:
    """Per stratum and rule, the lowest level that is rejected. Strata without a certified cutoff are absent."""

    levels: dict[tuple[str, str], int] = field(default_factory=dict)

    def accepts(self, stratum: Column) -> Column:
        """True where no certified rule rejects the row, which holds the columns of ``with_statistics``."""
        verdict = F.lit(True)
        for rule in RULES:
            own = {s: level for (s, r), level in self.levels.items() if r == rule}
            if own:
                cut = F.element_at(F.create_map(*[F.lit(x) for pair in sorted(own.items()) for x in pair]), stratum)
                verdict = verdict & F.coalesce(_level(rule) < cut, F.lit(True))
        return verdict


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``_s`` of counts over the whole text; null and blank texts count nothing.

    Repeated word triples are found inside the row: each triple's hash and
    position share one number, so sorting brings equal triples together. The
    few neighbours that agree are compared word by word, so no hash decides
    alone, and nothing is shuffled.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    counted = docs.select(
        "*", F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("_words"),
        F.regexp_count(text, F.lit(SYMBOL)).alias("_symbols"), F.regexp_count(text, F.lit(r"\p{Lu}")).alias("_capitals"),
        once(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("_lines"))
    hashed = counted.select("*", F.transform("_words", lambda x: F.xxhash64(x)).alias("_hashes"),
                            F.size("_words").alias("_n"), F.length(F.bin(F.size("_words").cast("long"))).alias("_bits"))
    keyed = hashed.withColumn("_keys", F.sort_array(F.expr(
        "transform(slice(_hashes, 1, greatest(_n - 2, 0)), (x, i) -> "
        "shiftleft(xxhash64(x, get(_hashes, i + 1), get(_hashes, i + 2)), _bits) | i)"))).drop("_hashes")
    # The positions of neighbours with one hash, then of those whose words agree.
    met = F.expr("filter(transform(_keys, (x, k) -> if(shiftrightunsigned(x ^ get(_keys, k + 1), _bits) = 0, "
                 "struct(cast(x & (shiftleft(1L, _bits) - 1) as int) as a, "
                 "cast(get(_keys, k + 1) & (shiftleft(1L, _bits) - 1) as int) as b), null)), p -> p is not null)")
    agree = F.filter(met, lambda p: F.forall(F.array(*map(F.lit, range(3))), lambda d: F.get("_words", p["a"] + d)
                                             == F.get("_words", p["b"] + d)))
    starts = F.sort_array(F.array_distinct(F.flatten(F.transform(agree, lambda p: F.array(p["a"], p["b"])))))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")), lambda a, x: F.struct(
        (a["n"] + x + 3 - F.greatest(a["to"], x)).alias("n"), (x + 3).alias("to")), lambda a: a["n"])
    stats = {"n_words": F.col("_n"), "word_chars": F.length(F.array_join("_words", "")), "n_symbols": F.col("_symbols"),
             "n_dup_lines": F.col("_lines.n") - F.col("_lines.distinct"), "n_repeat_words": covered,
             "n_lines": F.col("_lines.n"), "n_capitals": F.col("_capitals")}
    # Exploding the one struct keeps a later filter on it above this step. Pushed below, it would repeat these expressions.
    return (keyed.withColumn("_s", F.explode(F.array(F.struct(*[c.cast("long").alias(name) for name, c in stats.items()]))))
            .drop("_words", "_symbols", "_capitals", "_lines", "_n", "_bits", "_keys"))


def _level(rule: str) -> Column:
    """A rule's statistic as a level, 0 to its last; texts without words have level 0."""
    value, steps, last = RULES[rule]
    top, below = value.split(" / ")
    ratio = F.coalesce(F.try_divide(F.col(f"_s.{top}") * steps, F.col(f"_s.{below}")), F.lit(0.0))
    return F.least(F.ceil(ratio), F.lit(last)).cast("int")


def base_failed() -> Column:
    """Too short (under 50 words), or over half of the words lie in repeated word triples."""
    return (F.col("_s.n_words") < 50) | (100 * F.col("_s.n_repeat_words") > 50 * F.col("_s.n_words"))


def _log_factorial(n: Column) -> Column:
    """ln n!, exact to 20 and by Stirling's series (error under 1e-12) beyond."""
    x = n.cast("double")
    series = x * F.log(x) - x + F.log(x * 2 * math.pi) / 2 + 1 / (12 * x) - 1 / (360 * x ** 3) + 1 / (1260 * x ** 5)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")))).otherwise(series)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p) while k < n p, else 1.

    Terms are added from k downwards. They shrink at least as fast as a
    normal density, so what lies beyond ten deviations is below 1e-20 of the
    sum and the number of terms stays near the square root of n.
    """
    first = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p))
    terms = F.least(k, F.ceil(10 * F.sqrt(n * p)) + 10)
    start = F.struct(first.alias("term"), first.alias("sum"), k.cast("double").alias("i"), n.cast("double").alias("n"))

    def add(a: Column, _: Column) -> Column:
        term = a["term"] * a["i"] * (1 - p) / ((a["n"] - a["i"] + 1) * p)
        return F.struct(term.alias("term"), (a["sum"] + term).alias("sum"), (a["i"] - 1).alias("i"), a["n"].alias("n"))

    total = F.aggregate(F.sequence(F.lit(0), terms), start, add, lambda a: a["sum"])
    return F.when(k < n * p, total).otherwise(1.0)


def _certifiable(n_good: list[int], risk: float, failure: float) -> tuple[int, float]:
    """The fewest good labels that let a stratum certify a cutoff, and each such stratum's part of ``failure``.

    Strata with too few labels to certify anything take no part of it.
    """
    for least in sorted(set(n_good)):
        part = failure / sum(n >= least for n in n_good)
        if (1 - risk) ** least <= part:
            return least, part
    return max(n_good, default=0) + 1, failure


def fit_cutoffs(measured: DataFrame, labels: DataFrame, stratum: Column, risk: float = 0.02, failure: float = 0.05,
                cost: float = 20.0, id_col: str = "doc_id", max_strata: int = 10_000) -> Cutoffs:
    """Choose each stratum's cutoffs from the labelled rows of ``measured``.

    With probability ``1 - failure``, over all strata together, a stratum's
    rules jointly reject at most a share ``risk`` of its good documents. The
    strata that can certify a cutoff at all share ``failure`` equally.

    A region beyond a good document's level holds one of the blocks into which
    the labelled good documents cut their distribution, and the share of good
    documents in any ``m`` blocks follows one law, whichever rules cut them
    (Tukey's tolerance regions). So the binomial test of ``m - 1`` rejections
    covers all rules together. The rules take blocks in turn, in the order of
    ``RULES``: with the fewest labels only the first is certified, with more
    all are. Among a rule's certified cutoffs the one wins that rejects most
    low-quality documents, a good one counting ``cost`` times; where none gains
    anything, the rule stays off. Strata with few labels certify nothing and
    reject nothing.

    ``labels`` holds ``id_col`` and ``quality`` (1 good, 0 not); null labels
    are ignored, and a document labelled twice counts as good if any label is.
    Documents that fail the base rules are not counted: these cutoffs never
    see them. What reaches the driver is one row per stratum and rule; more than
    ``max_strata`` strata are an error.
    """
    judged = (labels.where(F.col("quality").isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg(F.max("quality").alias("_good")))
    levels = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(i).alias("turn"), _level(r).alias("level")) for i, r in enumerate(RULES)])
    rows = (measured.where(~base_failed()).select(F.col(id_col).alias("_id"), stratum.alias("stratum"), levels.alias("_l"))
            .join(judged, "_id").select("stratum", "_good", F.inline("_l")))
    counts = rows.groupBy("stratum", "rule", "turn", "level").agg(
        F.sum(F.when(F.col("_good") == 1, 1).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("_good") == 1, 0).otherwise(1)).alias("bad"))
    pair = Window.partitionBy("stratum", "rule")
    lenient_first = pair.orderBy(F.desc("level"))
    upto = counts.select("*", F.sum("good").over(lenient_first).alias("good_out"), F.sum("bad").over(lenient_first).alias("bad_out"),
                         F.sum("good").over(pair).alias("n_good"))
    n_good = [r["good"] for r in counts.where("turn = 0").groupBy("stratum").agg(F.sum("good").alias("good")).limit(max_strata + 1).collect()]
    if len(n_good) > max_strata:
        raise ValueError(f"over {max_strata} strata; choose a coarser stratum")
    least, bound = _certifiable(n_good, risk, failure)
    # The last block that a rule may take with so many good documents beyond its cutoff, counted over all rules.
    blocks = F.least(F.col("good_out") * len(RULES) + F.col("turn"), F.col("n_good"))
    certified = (upto.where(F.col("n_good") >= least).where(binomial_tail(blocks, F.col("n_good"), risk) <= bound)
                 .where("level > 0").withColumn("_gain", F.col("bad_out") - cost * F.col("good_out")))
    best = (certified.where("_gain > 0").groupBy("stratum", "rule")
            .agg(F.max_by("level", F.struct("_gain", "level")).alias("level")))
    return Cutoffs({(r["stratum"], r["rule"]): r["level"] for r in best.collect()})


def language(lang_col: str = "lang") -> Column:
    """The stratum of a document: its language; null is a stratum of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(lang_col)), F.lit(""))


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every row's statistics and verdict: ``(doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept)``.

    Null and empty texts have no words and fail the base rules. Repeated rows
    are judged alike. An empty table gives no rows. Extra columns are ignored.
    """
    measured = materialize(with_statistics(docs.select("doc_id", "text", "lang")).drop("text"))
    cutoffs = fit_cutoffs(measured, labels, language())
    return measured.select(
        "doc_id", *[F.col(f"_s.{c}").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed().alias("base_failed"), (~base_failed() & cutoffs.accepts(language())).alias("kept"))


def kept_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and the certified cutoffs, with their columns."""
    cutoffs = fit_cutoffs(with_statistics(docs.select("doc_id", "text", "lang")).drop("text"), labels, language())
    rows = with_statistics(docs.select(F.struct("*").alias("row")), "row.text")
    return rows.where(~base_failed() & cutoffs.accepts(language("row.lang"))).select("row.*")


def documents_by_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdicts of all documents."""
    return judged_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
