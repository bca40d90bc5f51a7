"""Locale-independent number formatting for reports. Ties round to even and nulls are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.columns import ColumnOrName


def format_thousands(value: ColumnOrName, decimals: int = 0) -> Column:
    """Format with thousands separators, e.g. ``1,367``, dropping the minus sign if the value rounds to zero."""
    return F.regexp_replace(F.format_number(value, decimals), r"^-(?=[0.]+$)", "")


def _format_two_decimals(value: ColumnOrName) -> Column:
    return F.translate(format_thousands(value, 2), ",", "")


def format_price(value: ColumnOrName) -> Column:
    """Format as a dollar price, e.g. ``$1205.00``."""
    return F.concat(F.lit("$"), _format_two_decimals(value))


def format_percent(value: ColumnOrName) -> Column:
    """Format as a percentage with two decimals, e.g. ``2.60%``."""
    return F.concat(_format_two_decimals(value), F.lit("%"))


def format_short_percent(value: ColumnOrName) -> Column:
    """Format as a percentage, omitting the second decimal if it is zero, e.g. ``3.96%`` or ``4.0%``."""
    return F.regexp_replace(format_percent(value), "0%", "%")
