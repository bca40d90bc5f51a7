"""Tests for the silver and gold layers and dashboard KPIs, using series small enough to verify by hand."""

import math

import pytest
from pyspark.sql import functions as F

from candlemill.functions.smoothing import IndicatorPeriods
from candlemill.operators import dashboard, indicators
from candlemill.operators.bars import (
    get_latest_bars_with_version_count,
    get_latest_bars,
)
from candlemill.operators.features import gold_ml_features, strict_ml_features
from candlemill.operators.silver import silver_prices
from candlemill.operators.summary import gold_ticker_summary
from candlemill.sources.landing import LandingZone
from candlemill.sources.scratch import materialize
from tests.helpers import (
    assert_same_rows,
    create_bars_df,
    collect_columns,
    day,
    hour,
    load,
    create_bronze_df,
    make_bars,
    collect_sorted_rows,
)

CASES = {
    "WORKED": ([100, 102, 101, 101, 105, 103], [1000, 1500, 1200, 900, 2000, 1300]),
    "LONG": (range(1, 61), None),
    "FALLING": ([3, 2, 1], None),
    "FLAT": ([5, 5, 5], [100, 200, None]),
    "GAP": ([10, None, 20, 18], None),
    "ONE": ([10.00004], None),
    "TWO": ([1, 2], None),
    "ZERO": ([0, 5], None),
}


@pytest.fixture(scope="module")
def silver(spark):
    rows = [
        bar
        for ticker, (closes, volumes) in CASES.items()
        for bar in make_bars(closes, ticker, volumes)
    ]
    return materialize(silver_prices(create_bars_df(spark, rows[::-1])))


def of(df, ticker):
    return df.filter(F.col("ticker") == ticker)


def test_silver_matches_worked_example(silver):
    columns = collect_columns(of(silver, "WORKED"))
    assert columns["daily_return_pct"] == [None, 2, -0.9804, 0, 3.9604, -1.9048]
    assert columns["daily_range"] == [2] * 6
    assert columns["avg_volume_20d"] == [1000, 1250, 1233.33, 1150, 1320, 1316.67]
    assert columns["sma_20"] == columns["sma_50"] == [100, 101, 101, 101, 101.8, 102]
    assert columns["rsi_14"] == [None, 100, 96.2963, 96.2963, 96.8393, 89.7532]
    assert columns["macd"] == [0, 0.1595, 0.203, 0.2346, 0.5759, 0.6772]
    assert columns["macd_signal"] == [0, 0.0319, 0.0661, 0.0998, 0.195, 0.2915]
    assert columns["macd_hist"] == [0, 0.1276, 0.1369, 0.1348, 0.3809, 0.3857]


def test_features_match_worked_example(silver):
    columns = collect_columns(gold_ml_features(of(silver, "WORKED")))
    assert columns["above_sma20"] == [0, 1, 0, 0, 1, 1]
    assert columns["dist_sma20_pct"] == [0, 0.9901, 0, 0, 3.1434, 0.9804]
    assert columns["target_up_tomorrow"] == [1, 0, 0, 1, 0, 0]


def test_summary_excludes_first_bar_per_ticker(silver):
    summary = {row.ticker: row for row in gold_ticker_summary(silver).collect()}
    assert summary["WORKED"][1:] == (
        day(1),
        day(5),
        5,
        101,
        105,
        102.4,
        0.615,
        2.3655,
        1380,
    )
    assert "ONE" not in summary
    assert summary["TWO"].volatility is None


def test_null_volume_lowers_summary_mean_but_not_period_mean(silver):
    flat_df = of(silver, "FLAT")
    assert gold_ticker_summary(flat_df).first().avg_daily_volume == 100
    assert dashboard.period_kpis(flat_df).first().period_avg_volume == 150


def test_moving_averages_use_exact_window_sizes(silver):
    columns = collect_columns(of(silver, "LONG"))
    assert (columns["sma_20"][-1], columns["sma_50"][-1]) == (50.5, 35.5)


def test_strict_features_skip_warm_up_and_leave_last_label_null(silver):
    assert gold_ml_features(of(silver, "LONG")).count() == 60
    strict_features = collect_columns(strict_ml_features(silver))
    assert strict_features["date"] == [day(i) for i in range(49, 60)]
    assert strict_features["target_up_tomorrow"] == [1] * 10 + [None]


@pytest.mark.parametrize(
    ("ticker", "expected"),
    [("TWO", [None, 100]), ("FALLING", [None, 0, 0]), ("FLAT", [None, None, None])],
)
def test_rsi_of_monotonic_series(silver, ticker, expected):
    assert collect_columns(of(silver, ticker))["rsi_14"] == expected


def test_null_close_affects_indicators_but_is_skipped_by_windows(silver):
    columns = collect_columns(of(silver, "GAP"))
    assert columns["close"] == [10, 20, 18]
    assert columns["rsi_14"] == [None, None, 0]
    after_gap = [
        columns[name][1]
        for name in ("daily_return_pct", "sma_20", "macd", "macd_signal")
    ]
    assert after_gap == [100, 15, 0.9734, 0.1947]


def test_return_is_null_after_zero_close(silver):
    assert collect_columns(of(silver, "ZERO"))["daily_return_pct"] == [None, None]


def test_flags_compare_close_with_rounded_sma(silver):
    assert collect_sorted_rows(
        gold_ml_features(of(silver, "ONE")), "sma_20", "above_sma20"
    ) == [(10, 1)]


def test_indicator_periods_are_configurable(spark):
    bars_df = create_bars_df(spark, make_bars([10, 14, 12]))
    columns = collect_columns(
        indicators.with_indicators(
            bars_df, IndicatorPeriods(rsi=4, fast=1, slow=7, signal=1)
        )
    )
    assert columns["rsi_4"] == [None, 100, 85.7143]
    assert columns["macd"] == columns["macd_signal"] == [0, 3, 0.75]


def test_period_kpis_use_returns_computed_before_filtering(silver):
    kpis_df = dashboard.period_kpis(
        dashboard.filter_period(silver, ["WORKED"], day(2), day(4).isoformat())
    )
    assert collect_sorted_rows(dashboard.format_kpis(kpis_df)) == [
        ("WORKED", "$105.00", "3.96%", "2.62%", "1,367")
    ]


def test_open_ended_empty_and_single_bar_periods(silver):
    assert dashboard.filter_period(silver, ["WORKED", "TWO"], start=day(1)).count() == 6
    assert dashboard.period_kpis(
        dashboard.filter_period(silver, ["WORKED"], day(4), day(2))
    ).isEmpty()
    endpoints_df = dashboard.period_endpoints(
        dashboard.filter_period(silver, ["WORKED"], end=day(0))
    )
    assert collect_sorted_rows(endpoints_df, "endpoint", "close") == [
        ("first", 100),
        ("last", 100),
    ]


def test_deduplication_keeps_latest_load_including_nulls(spark):
    null_load = load("AAA", 0, math.nan, 2, volume=None)
    bars_df = get_latest_bars_with_version_count(
        create_bronze_df(spark, [null_load, load("AAA", 0, 5.0, 1), null_load])
    )
    assert collect_sorted_rows(bars_df, "close", "volume", "loaded_at", "versions") == [
        (None, None, hour(2), 2)
    ]


def test_silver_is_independent_of_partitioning_other_tickers_and_later_bars(
    spark, awkward_dir, configure
):
    loads_df = LandingZone(spark, awkward_dir).read("price_bars")
    subset_filter = (F.col("ticker") > "AAA") & (F.col("date") < day(30))
    expected_df = materialize(silver_prices(get_latest_bars(loads_df))).filter(
        subset_filter
    )
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    assert_same_rows(
        silver_prices(
            get_latest_bars(
                loads_df.union(loads_df).filter(subset_filter).repartition(5)
            )
        ),
        expected_df,
    )
