"""Edge-case tests for signals, market views and data quality checks, using hand-computed examples."""

import math

import pytest

from candlemill.models.dataset import date_holdout_split
from candlemill.operators import (
    dashboard,
    market,
    quality,
    risk,
    sessions,
    signals,
    watchlists,
)
from candlemill.operators.bars import resample_bars
from candlemill.schemas import DOWNLOADS, QUOTE_SHEETS, TRADING_DAYS, WATCHLISTS
from candlemill.sources.scratch import create_small_df
from tests.helpers import (
    create_bars_df,
    collect_columns,
    day,
    hour,
    make_bars,
    collect_sorted_rows,
)


@pytest.fixture
def rows(spark):
    """Build a single-ticker DataFrame from numeric columns, with consecutive dates unless ``days`` is given."""

    def create_df(ticker="A", days=range(1000), **columns):
        values = [
            [None if value is None else float(value) for value in row]
            for row in zip(*columns.values())
        ]
        schema = ", ".join(
            ["ticker string, date date", *(f"{name} double" for name in columns)]
        )
        return create_small_df(
            spark,
            [(ticker, day(offset), *row) for offset, row in zip(days, values)],
            schema,
        ).coalesce(1)

    return create_df


@pytest.fixture
def weekdays(spark):
    return create_small_df(
        spark, [(day(offset), offset % 7 < 5) for offset in range(100)], TRADING_DAYS
    )


@pytest.fixture
def crossing(rows):
    """The short SMA touches the long SMA on day 1, crosses above it by day 4 and crosses below it on day 6."""
    baseline = [5] * 8
    closes = [10, 10, 10, 10, 20, 30, 15, 12]
    return rows(
        close=closes,
        sma_20=[4, 5, 4, 5, 6, 6, 4, 4],
        sma_50=baseline,
        macd=baseline,
        macd_signal=baseline,
    )


def test_touching_averages_do_not_signal_crossover(crossing):
    assert collect_sorted_rows(signals.crossover_signals(crossing)) == [
        ("A", day(4), "sma", "up", 20),
        ("A", day(6), "sma", "down", 15),
    ]


def test_forward_returns_require_bar_at_horizon(crossing):
    assert collect_sorted_rows(
        signals.signal_forward_returns(crossing, horizons=(1, 2))
    ) == [
        ("sma", "down", 1, 1, -20, -20, 0),
        ("sma", "up", 1, 1, 50, 50, 1),
        ("sma", "up", 2, 1, -25, -25, 0),
    ]


def test_backtest_includes_only_returns_after_signal(crossing):
    assert collect_sorted_rows(signals.crossover_backtest(crossing)) == [
        pytest.approx(("A", "macd", 7, 0, 0, 0, 20)),
        pytest.approx(("A", "sma", 7, 2, 1, -25, 20)),
    ]


def test_rsi_of_exactly_70_or_30_is_neutral(rows):
    silver_df = rows(rsi_14=[None, 70, 70.0001, 80, 70, 75, 30, 29.9999])
    zones = collect_columns(dashboard.rsi_zone_series(silver_df))["zone"]
    assert zones == [
        None,
        "neutral",
        "overbought",
        "overbought",
        "neutral",
        "overbought",
        "neutral",
        "oversold",
    ]
    assert collect_sorted_rows(signals.rsi_episodes(silver_df)) == [
        ("A", day(2), day(3), "overbought", 2, 80, False),
        ("A", day(5), day(5), "overbought", 1, 75, False),
        ("A", day(7), day(7), "oversold", 1, 29.9999, True),
    ]


def test_volume_spike_requires_three_times_previous_bar_average(rows):
    silver_df = rows(
        volume=[1, 900, 300, 599, 5],
        avg_volume_20d=[100, 100, 200, 0, 1],
        daily_return_pct=[0] * 5,
    )
    spikes_df = signals.volume_spikes(silver_df, warm_up=2)
    assert collect_sorted_rows(spikes_df, "date", "usual_volume", "volume_ratio") == [
        (day(2), 100, 3)
    ]


def test_sma_sweep_scores_only_full_windows_and_breaks_ties_by_shorter_period(rows):
    assert collect_sorted_rows(
        signals.sma_period_sweep(rows(close=[1, 2, 3, 2, 1, 2]), periods=(2, 3, 4))
    ) == [
        ("A", 2, 4, 2, 1 / 2, True),
        ("A", 3, 3, 1, 1 / 3, False),
        ("A", 4, 2, 0, 1 / 2, False),
    ]


def test_52_week_range_looks_back_363_days(rows):
    constant_columns = dict.fromkeys(
        ["daily_return_pct", "rsi_14", "macd_hist", "sma_50"], [1] * 3
    )
    current_df = rows(
        "A", (0, 1, 364), close=[99, 50, 9], sma_20=[2] * 3, **constant_columns
    )
    stale_df = rows("B", (360,), close=[2], sma_20=[2], **constant_columns)
    actual = collect_sorted_rows(
        market.latest_screener(current_df.union(stale_df)),
        "ticker",
        "trend",
        "high_52w",
        "low_52w",
        "stale_days",
    )
    assert actual == [("A", "up", 50, 9, 0), ("B", "mixed", 2, 2, 4)]


@pytest.fixture
def two_days(spark):
    returns = [
        ("B", 0, 5.0),
        ("A", 0, 5.0),
        ("C", 0, 1.0),
        ("D", 0, 0.0),
        ("E", 0, None),
        ("A", 1, -2.0),
    ]
    schema = "ticker string, date date, daily_return_pct double, close double, above_sma20 int, above_sma50 int"
    return create_small_df(
        spark,
        [
            (ticker, day(offset), pct, 1.0, int(ticker == "A"), 0)
            for ticker, offset, pct in returns
        ],
        schema,
    )


def test_top_movers_break_ties_by_ticker_and_exclude_zero_returns(two_days):
    assert collect_sorted_rows(
        market.daily_top_movers(two_days, places=2), "date", "side", "place", "ticker"
    ) == [
        (day(0), "gainer", 1, "A"),
        (day(0), "gainer", 2, "B"),
        (day(1), "loser", 1, "A"),
    ]


def test_breadth_includes_null_returns_in_ticker_count_but_not_median(two_days):
    assert collect_sorted_rows(market.market_breadth(two_days)) == [
        (day(0), 5, 3, 0, 0.2, 0, 3, 3),
        (day(1), 1, 0, 1, 1, 0, -2, 2),
    ]


def test_yearly_ranks_allow_ties_and_exclude_constant_returns(rows):
    returns_by_ticker = {"A": [1, 3, 0, 1], "B": [2, 6, 2, 3], "C": [0, 1, 4, 4]}
    a_df, b_df, c_df = (
        rows(ticker, (0, 1, 400, 401), daily_return_pct=returns)
        for ticker, returns in returns_by_ticker.items()
    )
    ranks_df = market.yearly_performance_ranks(a_df.union(b_df).union(c_df), min_days=2)
    assert collect_sorted_rows(
        ranks_df, "year", "ticker", "place", "previous_place"
    ) == [
        (2024, "A", 1, None),
        (2024, "B", 1, None),
        (2024, "C", 3, None),
        (2025, "A", 2, 1),
        (2025, "B", 1, 1),
    ]


def test_max_drawdown_uses_earliest_tied_trough(rows):
    closes_df = (
        rows("A", close=[10, 10, 5, 0, 10, 20, 10])
        .union(rows("B", close=[1, 2]))
        .union(rows("C", close=[4, 3]))
    )
    assert collect_sorted_rows(risk.max_drawdown(closes_df)) == [
        ("A", 50, day(0), day(2), day(4)),
        ("B", 0, None, None, None),
        ("C", 25, day(0), day(1), None),
    ]


def test_beta_is_regression_slope_over_common_dates(rows):
    returns_by_ticker = {
        "A": [3, 5, 9, 100],
        "FLAT": [1, 1, 1],
        "MKTFUND": [1, 2, 4, None],
    }
    stock_df, flat_df, benchmark_df = (
        rows(ticker, daily_return_pct=returns)
        for ticker, returns in returns_by_ticker.items()
    )
    expected = [("A", 3, 2, 1, 1), ("FLAT", 3, 0, 1, None), ("MKTFUND", 3, 1, 0, 1)]
    assert collect_sorted_rows(
        risk.benchmark_beta(stock_df.union(flat_df).union(benchmark_df))
    ) == [pytest.approx(row) for row in expected]


def test_value_at_risk_uses_only_prior_losses(spark, rows):
    watchlists_df = create_small_df(
        spark, [(1, None, ["A", None, "A", "unknown"]), (2, None, [])], WATCHLISTS
    )
    var_df = watchlists.watchlist_value_at_risk(
        rows(daily_return_pct=[-9, -2, -2, 1, -2, -5]), watchlists_df, days=4, worst=2
    )
    assert collect_sorted_rows(var_df) == [
        (1, day(4), 2, 5.5, False, 0),
        (1, day(5), 2, 2, True, 3),
    ]


def test_suspect_closes_flags_reverting_outliers_but_not_stock_splits(rows):
    suspect_df = quality.suspect_closes(
        rows(close=[1, 10, 50, -1, 10, 49, 10, 10, 2, 10, 10, 1, 1])
    )
    assert collect_sorted_rows(suspect_df) == [
        ("A", day(2), 50, 10, 10),
        ("A", day(8), 2, 10, 10),
    ]


def test_session_gap_spans_weekend_despite_weekend_bar(rows, weekdays):
    bars_df = rows(days=(1, 3, 4, 5, 8, 9), close=[1, 1, None, 1, 1, None])
    assert collect_sorted_rows(sessions.missing_sessions(bars_df, weekdays)) == [
        ("A", day(2), day(2), 1),
        ("A", day(4), day(7), 2),
    ]


def test_reload_requests_merge_nearby_gaps_and_restated_history(rows, weekdays):
    stored_df = rows(
        days=[offset for offset in range(60) if offset not in (8, 14, 21)],
        close=[1] * 57,
    )
    requests_df = quality.reload_requests(
        rows(days=(2, 3), close=[2, 1]), stored_df, weekdays, bridge_days=5
    )
    assert collect_sorted_rows(requests_df) == [
        ("A", day(0), day(15), 2, True),
        ("A", day(21), day(22), 1, False),
    ]


def test_download_is_complete_when_every_session_has_close(spark, weekdays):
    def make_quote_row(offset, **closes):
        return tuple(
            (
                dict.fromkeys(QUOTE_SHEETS.names)
                | {"download_id": 1, "date": day(offset)}
                | closes
            ).values()
        )

    quote_rows = [make_quote_row(4, adj_close_1=1.0, adj_close_3=1.0)] * 2
    quote_rows += [
        make_quote_row(7, adj_close_1=1.0, adj_close_3=math.nan),
        make_quote_row(5, adj_close_4=1.0),
        make_quote_row(8, adj_close_4=1.0),
    ]
    downloads_df = create_small_df(
        spark, [(1, ["A", None, "B", "C"], day(4), day(8), hour(999))], DOWNLOADS
    )
    assert collect_sorted_rows(
        sessions.download_coverage(
            create_small_df(spark, quote_rows, QUOTE_SHEETS), downloads_df, weekdays
        )
    ) == [
        (1, 1, "A", 2, 2, "complete"),
        (1, 3, "B", 2, 1, "partial"),
        (1, 4, "C", 2, 0, "empty"),
    ]


def test_weeks_run_from_monday_to_sunday(spark):
    weekly_df = resample_bars(
        create_bars_df(spark, make_bars([None, 4, 9, 2, 5, 5, 8, 10])), grains=["week"]
    )
    assert collect_sorted_rows(weekly_df.drop("ticker", "grain")) == [
        (day(0), 4, 10, 1, 8, 600, 6, None),
        (day(7), 10, 11, 9, 10, 100, 1, 25),
    ]


def test_weekend_close_is_forward_filled_to_next_session(rows, weekdays):
    assert collect_sorted_rows(
        sessions.calendar_aligned_closes(
            rows(days=(3, 5, 8), close=[4, 6, 2]), weekdays
        )
    ) == [
        ("A", day(3), 4, day(3), False, 100),
        ("A", day(4), 4, day(3), True, 100),
        ("A", day(7), 6, day(5), True, 150),
        ("A", day(8), 2, day(8), False, 50),
    ]


def test_holdout_split_prevents_label_leakage_across_cutoff(spark):
    labelled_rows = [
        ("A", day(offset), day(offset + 1) if offset < 5 else None)
        for offset in range(6)
    ] + [("B", day(0), day(9))]
    split = collect_columns(
        date_holdout_split(
            create_small_df(
                spark, labelled_rows, "ticker string, date date, next_date date"
            )
        )
    )
    assert split["split"] == [
        "train",
        "train",
        "train",
        "purged",
        "test",
        "unlabelled",
        "purged",
    ]
    assert set(split["cut_date"]) == {day(4)}
