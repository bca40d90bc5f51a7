"""Small helpers for building column lists."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(
    columns: Mapping[str, ColumnOrName] | None = None, /, **named_columns: ColumnOrName
) -> list[Column]:
    """Alias each column to its key, for use in ``select``, ``agg`` or ``struct``."""
    return [
        as_column(column).alias(name)
        for name, column in {**(columns or {}), **named_columns}.items()
    ]


def stack_rows(*rows: Mapping[str, ColumnOrName]) -> Column:
    """Explode each input row into one row per mapping, with the keys as column names."""
    return F.inline(F.array(*[F.struct(*alias_columns(row)) for row in rows]))


def numeric_array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build a potentially large array literal from JSON, since ``lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def ticker_window() -> WindowSpec:
    """Return a per-ticker window ordered by date. With one bar per date, the date range bounds partition size."""
    return Window.partitionBy("ticker").orderBy("date")
