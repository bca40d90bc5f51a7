"""Helpers for building test data and comparing results."""

import datetime as dt
import os
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from candlemill.schemas import BARS, BRONZE
from candlemill.sources.folders import HadoopPath
from candlemill.sources.landing import INPUTS
from candlemill.sources.scratch import create_small_df

FIRST_DAY = dt.date(2024, 1, 1)


def sample_dir(scale: str) -> str:
    """Return the landing directory of the sample tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(offset: int) -> dt.date:
    """Return the date ``offset`` days after Monday 2024-01-01."""
    return FIRST_DAY + dt.timedelta(days=int(offset))


def hour(offset: float) -> dt.datetime:
    """Return the timestamp ``offset`` hours after the start of 2024."""
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=float(offset))


def make_bars(
    closes: Iterable[float | None], ticker: str = "AAA", volumes: Sequence | None = None
) -> list[tuple]:
    """Build bars for consecutive days, with open = close, high = close + 1 and low = close - 1."""
    rows = []
    for i, close in enumerate(closes):
        prices = (
            [None] * 4
            if close is None
            else [float(close + offset) for offset in (0, 1, -1, 0)]
        )
        rows.append((day(i), ticker, *prices, volumes[i] if volumes else 100))
    return rows


def load(
    ticker: str,
    day_offset: int,
    close: float | None,
    hour_offset: float,
    volume: int | None = 100,
) -> tuple:
    """Build a bronze row: one version of a bar with its load timestamp."""
    return (
        day(day_offset),
        ticker,
        close,
        close,
        close,
        close,
        volume,
        hour(hour_offset),
    )


def create_bars_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_small_df(spark, rows, BARS)


def create_bronze_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_small_df(spark, rows, BRONZE)


def collect_sorted_rows(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_columns(df: DataFrame) -> dict[str, list]:
    """Collect each column's values, ordered by ticker and date."""
    return (
        df.toArrow()
        .sort_by([("ticker", "ascending"), ("date", "ascending")])
        .to_pydict()
    )


def write_landing_file(
    landing_dir: Path, name: str, rows: Sequence[tuple], part: str = "part-0"
) -> None:
    """Write ``rows`` as a Parquet part file of an input table in the landing directory."""
    schema = to_arrow_schema(INPUTS[name])
    table_dir = landing_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / f"{part}.parquet")


class Stopped(Exception):
    """Raised to simulate the process being killed."""


def fail_before_publish(table_name: str) -> AbstractContextManager:
    """Simulate a crash after a job writes the table's files but before it publishes them."""
    original_put = HadoopPath.put

    def put_or_fail(directory: HadoopPath, name: str, text: str) -> None:
        if directory.path.endswith(f"/{table_name}"):
            raise Stopped(table_name)
        original_put(directory, name, text)

    return patch.object(HadoopPath, "put", put_or_fail)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables present in a landing directory."""
    with duckdb.connect() as connection:
        for name in INPUTS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing for floating-point error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {field.name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-9,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), field.name
