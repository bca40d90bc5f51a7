"""Arithmetic on prices: missing values, ratios and the two rounding modes.

Functions that reference their argument more than once take a column name or SQL string and build the whole
expression in one call. They appear in nearly every query plan, and streaming rebuilds its plan for each micro-batch.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.columns import ColumnOrName, as_column


def finite_or_null(value: str) -> Column:
    """Cast to double, replacing NaN and infinite values with null. Spark orders NaN above infinity."""
    return F.expr(
        f"CASE WHEN abs(double({value})) < double('Infinity') THEN double({value}) END"
    )


def round_half_away_from_zero(value: str, decimals: int) -> Column:
    """Round the scaled binary value, ties away from zero, as SQL databases do.

    Spark's built-in ``round`` converts each double to a decimal string, which is slow and resolves
    near-ties differently. The result is never negative zero.
    """
    scaled = f"({value}) * 1e{decimals}"
    is_tie = f"abs({scaled} - rint({scaled})) = 0.5D"
    return F.expr(
        f"if({is_tie}, {scaled} + signum({value}) / 2, rint({scaled})) / 1e{decimals} + 0"
    )


def round_half_even(value: str, decimals: int) -> Column:
    """Round the scaled binary value, ties to even, as NumPy does. The result is never negative zero."""
    return F.expr(f"rint(({value}) * 1e{decimals}) / 1e{decimals} + 0")


def percent_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return the percentage change from ``old`` to ``new``, or null if ``old`` is zero."""
    return F.try_divide(as_column(new) - as_column(old), old) * 100


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if either is null or the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def is_non_constant(value: ColumnOrName) -> Column:
    """Check whether a group has more than one distinct value. This aggregate is exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate two non-null columns into their Pearson correlation, or null if either is constant."""
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        is_non_constant(x) & is_non_constant(y),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)),
    )
