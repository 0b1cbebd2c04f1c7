"""Joins of instants and periods with periods, through nested cells of time.

A plain join on "the period contains the instant" compares every instant of a
key with every period of that key. Here each period is laid out in cells that
exactly tile it, wide ones inside and narrow ones towards its ends, at most
two of each width. An instant lies in one cell of each width. So an equi-join
on key and cell finds the matches, a key with very many periods is spread over
its cells, and only periods that end close to an instant are met in vain.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vercat.operators.periods import contains

#: The narrowest cells are 2^32 microseconds wide (72 minutes), those of level n 2^n times that. Two cells of the
#: widest level hold all timestamps from year 1 to 9999, counted from 2^56 microseconds before 1970.
UNIT_BITS, TOP, ORIGIN = 32, 26, 1 << 56
END = 1 << (TOP + 1)


def _unit(t: Column) -> Column:
    return F.shiftright(F.unix_micros(t) + F.lit(ORIGIN), UNIT_BITS)


def _cells_of_instant(t: Column) -> Column:
    """The cell of every level that holds ``t``; an instant before all time (null) is in the first ones."""
    unit = F.coalesce(_unit(t), F.lit(0).cast("long"))
    return F.array(*[F.struct(F.lit(n).alias("level"), F.shiftright(unit, n).alias("cell")) for n in range(TOP + 1)])


def _cells_of_period(period: Column) -> Column:
    """The fewest cells that tile the period, rounded outwards to whole narrowest cells."""
    first = F.coalesce(_unit(period["lower"]), F.lit(0).cast("long"))
    end = F.coalesce(_unit(period["upper"]) + 1, F.lit(END).cast("long"))

    def of_level(n: int) -> Column:
        # Whole cells of this level inside the period are [a, b). Pairs of them belong to the next level, single ones at either end stay.
        a, b = F.shiftright(first + F.lit((1 << n) - 1), n), F.shiftright(end, n)
        last = n == TOP
        inside = [F.when((a < b) & (F.lit(last) | (a % 2 == 1)), a), F.when((a < b) & (F.lit(last) | (b % 2 == 1)), b - 1)]
        return F.transform(F.array_distinct(F.array(*inside)), lambda c: F.when(c.isNotNull(), F.struct(F.lit(n).alias("level"), c.alias("cell"))))

    return F.filter(F.concat(*[of_level(n) for n in range(TOP + 1)]), lambda c: c.isNotNull())


def _met(instants: DataFrame, periods: DataFrame, key: str, at: Column, period: Column) -> DataFrame:
    """Pairs of rows, as structs ``_i`` and ``_p``, with the same key and a cell in common."""
    left = instants.select(F.col(key).alias("_k"), F.struct("*").alias("_i"), F.explode(_cells_of_instant(at)).alias("_c"))
    right = periods.select(F.col(key).alias("_k"), F.struct("*").alias("_p"), F.explode(_cells_of_period(period)).alias("_c"))
    return left.join(right, ["_k", "_c"]).select("_i", "_p")


def periods_at(instants: DataFrame, periods: DataFrame, key: str, at: str, period: str = "period") -> DataFrame:
    """Each row of ``instants`` with each row of ``periods`` of the same key whose period contains it.

    Columns: those of ``instants``, then those of ``periods`` without the key;
    both need different names. Periods are half-open, null bounds are
    unbounded. Null keys, instants and periods match nothing; repeated rows match
    as often as they stand there.
    """
    found = _met(instants.where(F.col(at).isNotNull()), periods.where(_not_empty(F.col(period))), key, F.col(at), F.col(period))
    return found.where(contains(F.col("_p")[period], F.col("_i")[at])).select("_i.*", *_but(periods, key))


def overlapping_periods(ranges: DataFrame, periods: DataFrame, key: str, span: str, period: str = "period") -> DataFrame:
    """Each row of ``ranges`` with each row of ``periods`` of the same key that shares an instant with it, once.

    Of two overlapping periods, the one that starts later starts within the
    other. So the pairs are the ranges that start within a period, and the periods that start
    within a range but after its start. Adjacent periods don't overlap, and
    empty ones overlap nothing. Columns and nulls are as in ``periods_at``.
    """
    ranges, periods = (df.where(_not_empty(F.col(c))) for df, c in ((ranges, span), (periods, period)))
    r, p = F.col("_r")[span], F.col("_p")[period]
    starts_within = (_met(ranges, periods, key, F.col(span)["lower"], F.col(period)).withColumnRenamed("_i", "_r")
                     .where((p["lower"].isNull() | (p["lower"] <= r["lower"])) & (p["upper"].isNull() | r["lower"].isNull() | (r["lower"] < p["upper"]))))
    later = (_met(periods.where(F.col(period)["lower"].isNotNull()), ranges, key, F.col(period)["lower"], F.col(span))
             .select(F.col("_p").alias("_r"), F.col("_i").alias("_p"))
             .where((r["lower"].isNull() | (r["lower"] < p["lower"])) & (r["upper"].isNull() | (p["lower"] < r["upper"]))))
    return reduce(DataFrame.unionByName, [starts_within, later]).select("_r.*", *_but(periods, key))


def _not_empty(period: Column) -> Column:
    return period.isNotNull() & (period["lower"].isNull() | period["upper"].isNull() | (period["lower"] < period["upper"]))


def _but(periods: DataFrame, key: str) -> list[Column]:
    return [F.col("_p")[c].alias(c) for c in periods.columns if c != key]
