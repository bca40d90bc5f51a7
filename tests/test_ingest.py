"""Tests for ingesting wide price tables, raw quote lines and bar files."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from candlemill.operators.actions import adjust_for_actions
from candlemill.operators.bars import conform_prices, add_load_timestamp
from candlemill.operators.quote_lines import (
    accepted_bars,
    validate_lines,
    rejected_lines,
)
from candlemill.operators.sheets import adjust_prices, unpivot_prices
from candlemill.schemas import BARS, CORPORATE_ACTIONS, QUOTE_LINES
from candlemill.sources.files import load_prices, read_quote_lines
from candlemill.sources.scratch import create_small_df
from tests.helpers import (
    create_bars_df,
    collect_columns,
    day,
    hour,
    make_bars,
    collect_sorted_rows,
)

# Synthetic quote lines, most of them intentionally malformed.
EXPECTED_OUTCOMES = {
    " 2024-02-29 , aaa ,1,-2.5,,NaN,null\r": "accepted",
    "2018-01-01,A,,,,,": "accepted",
    None: "blank",
    " \r": "blank",
    "DATE,x": "header",
    "\t": "field_count",
    "2024-01-02,A,1,1,1,1,1,000": "field_count",
    "2023-02-29,A,1,1,1,1,1": "bad_date",
    "2024-1-2,A,1,1,1,1,1": "bad_date",
    "2024-01-02, ,x,1,1,1,1": "no_ticker",
    "2024-01-02,A,1.,1,1,1,x": "bad_price",
    "2024-01-02,A,1,1,1,１２,1": "bad_price",
    "2024-01-02,A,1,1,1,1,1\n": "bad_volume",
    "2024-01-02,A,1,1,1,1," + "9" * 19: "bad_volume",
    "2017-12-31,A,1,1,1,1,1": "out_of_range",
    "2025-01-01,A,1,1,1,1,1": "out_of_range",
}


def test_validate_lines_assigns_first_matching_outcome(spark):
    lines = [
        ("f", line_no, text) for line_no, text in enumerate(EXPECTED_OUTCOMES, start=1)
    ]
    validated_df = validate_lines(
        create_small_df(spark, lines * 2, QUOTE_LINES), end="2025-01-01"
    )
    assert (
        dict(collect_sorted_rows(validated_df, "line_text", "outcome"))
        == EXPECTED_OUTCOMES
    )
    assert collect_sorted_rows(accepted_bars(validated_df))[-1] == (
        dt.date(2024, 2, 29),
        "aaa",
        1,
        -2.5,
        None,
        None,
        None,
        "f",
        1,
    )
    assert collect_sorted_rows(rejected_lines(validated_df), "line_no") == [
        (line_no,) for line_no in range(3, 15)
    ]


def test_unpivot_keeps_rows_with_at_least_one_value(spark):
    schema = "date date, `close_B.X` double, `volume_B.X` bigint, `close_^I` double, `volume_^I` bigint"
    wide_df = create_small_df(
        spark, [(day(0), math.nan, None, None, 7), (day(1), 2.0, 3, None, None)], schema
    )
    long_df = unpivot_prices(wide_df, ["B.X", "^I"], ["close", "volume"])
    assert collect_sorted_rows(long_df) == [
        (day(0), "^I", None, 7),
        (day(1), "B.X", 2, 3),
    ]


def test_prices_are_scaled_to_adjusted_close(spark):
    quotes = [(10.0, 12.0, 8.0, close, 5.0, 9) for close in (10.0, 0.0, math.inf)]
    schema = (
        "open double, high double, low double, close double, adj double, volume bigint"
    )
    adjusted_df = adjust_prices(create_small_df(spark, quotes, schema), adj_close="adj")
    assert collect_sorted_rows(adjusted_df) == [
        (None, None, None, 5, 9),
        (None, None, None, 5, 9),
        (5, 6, 4, 5, 9),
    ]


def test_bars_are_conformed_to_schema_with_load_timestamp(spark):
    schema = "volume double, close float, low int, high string, open double, ticker int, date string"
    raw_df = create_small_df(
        spark, [(math.nan, 1.5, 1, "2", math.inf, 7, "2024-01-01")], schema
    )
    timestamped_df = add_load_timestamp(conform_prices(raw_df), at=hour(3))
    assert timestamped_df.columns == [*BARS.names, "loaded_at"]
    assert collect_sorted_rows(timestamped_df) == [
        (day(0), "7", None, 2, 1, 1.5, None, hour(3))
    ]


def test_corporate_actions_adjust_only_earlier_bars(spark):
    actions = [
        (1, "AAA", day(1), "split", 3.0),
        (2, "AAA", day(1), "split", 2.0),
        (3, "AAA", day(1), "split", None),
        (4, "AAA", day(3), "dividend", 5.0),
        (5, "AAA", day(9), "dividend", 500.0),
    ]
    bars_df = create_bars_df(spark, make_bars([100, 50, None, 45]))
    adjusted = collect_columns(
        adjust_for_actions(bars_df, create_small_df(spark, actions, CORPORATE_ACTIONS))
    )
    assert adjusted["factor"] == [0.45, 0.9, 0.9, 1]
    assert adjusted["close"] == [45, 45, None, 45]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_load_prices_filters_by_ticker_and_half_open_date_range(
    spark, tmp_path, file_format
):
    bars = make_bars([1, 2, None, 4])
    path = str(tmp_path / "bars")
    create_bars_df(spark, bars + make_bars([9, 9], "BBB")).coalesce(1).write.save(
        path, file_format, header=True
    )
    assert (
        collect_sorted_rows(
            load_prices(spark, path, ["AAA"], day(1), day(3), file_format)
        )
        == bars[1:3]
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    files = {"a.csv": [f"line {i}\r" * (i % 3) for i in range(400)], "b.csv": ["only"]}
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines_df = read_quote_lines(spark, str(tmp_path)).withColumn(
        "file_name", F.substring_index("file_name", "/", -1)
    )
    assert collect_sorted_rows(lines_df) == [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
