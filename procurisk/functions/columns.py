"""Column helpers shared by the analyses.

Rounding: ``half_up`` rounds half away from zero (SQL ``ROUND``), ``half_even``
rounds half to even (banker's rounding, as NumPy and pandas do).  Money sums
are kept as decimals until after rounding so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up(c: str | Column, places: int = 0) -> Column:
    """Round half away from zero, returned as double."""
    return F.round(col(c), places).cast("double")


def half_even(c: str | Column, places: int = 0) -> Column:
    """Round half to even, returned as double."""
    return F.bround(col(c), places).cast("double")


def millions(c: str | Column, places: int = 2, rounding=half_up) -> Column:
    """``c / 1e6`` of a decimal (or integer) amount, rounded once, as double.

    The amount is rounded where its digits are exact, before the division.
    """
    return rounding(c, places - 6) / F.lit(1e6)


def mean(c: str | Column) -> Column:
    """Mean of a decimal column of up to two places, precise enough to be rounded once.

    ``avg`` of a decimal keeps four more places than the column, and rounding
    that again can cross a tie.  The quotient here has 13 places.
    """
    return mean_of(F.sum(col(c)), F.count(col(c)))


def mean_of(total: Column, n: Column) -> Column:
    """The same mean from a sum and a number of values."""
    return F.try_divide(total.cast("decimal(20,2)"), n.cast("decimal(10,0)"))


def as_double(c: str | Column) -> Column:
    return col(c).cast("double")


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def equals(c: str | Column, value) -> Column:
    """Exact comparison that is false, not NULL, for a NULL column."""
    return F.coalesce(col(c) == F.lit(value), F.lit(False))


def where_equals(c: str | Column, value) -> Column:
    """Filter predicate ``c = value``; a NULL row is dropped exactly as with ``equals``.

    Plain comparisons (unlike ``equals``, wrapped in ``coalesce``) can be pushed
    into the Parquet scan.
    """
    return col(c) == F.lit(value)


def where_in(c: str | Column, values) -> Column:
    """Filter predicate ``c IN values`` that the scan can push down."""
    return col(c).isin(list(values))


def is_in(c: str | Column, values) -> Column:
    return F.coalesce(col(c).isin(list(values)), F.lit(False))


def is_late(on_time_col: str | Column = "on_time_delivery") -> Column:
    """The late-delivery label: 1 when on_time_delivery is exactly 'N', else 0."""
    return F.when(equals(on_time_col, "N"), F.lit(1)).otherwise(F.lit(0)).cast("int")


def below_reorder() -> Column:
    """Inventory line below its reorder point; NULL stock or point is not below."""
    return F.coalesce(F.col("current_stock") < F.col("reorder_point"), F.lit(False))


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as double, NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))


def no_negative_zero(c: Column) -> Column:
    """Turn -0.0 into 0.0 (adding 0.0 does that in IEEE arithmetic)."""
    return c + F.lit(0.0)
