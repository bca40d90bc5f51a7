"""Tests that the code paths for large or skewed inputs match a direct computation."""

import random
import statistics
from collections import Counter
from functools import partial
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlemill.operators import (
    changes,
    dashboard,
    history,
    ordering,
    rolling,
    watchlists,
)
from candlemill.operators.quantiles import exact_medians, build_quantile_bins
from candlemill.operators.skew import salted_join_requests
from candlemill.plans import analytics_sql, ingest_sql, inputs
from candlemill.sources.scratch import materialize, create_small_df
from tests.helpers import (
    assert_same_rows,
    create_bars_df,
    collect_columns,
    day,
    load,
    create_bronze_df,
    run_sql,
    make_bars,
    collect_sorted_rows,
)
from tests.markets import create_returns_df, generate_sector_returns
from tests.traffic import measure_shuffle_bytes

pytestmark = pytest.mark.usefixtures("as_if_large")

WATCHLIST_SCHEMA = "watchlist_id bigint, tickers array<string>"


@pytest.fixture(scope="module")
def groups() -> dict[str, list[float]]:
    rng = random.Random(3)
    return {
        "spread": [rng.gauss(0, 1) for _ in range(6000)],
        "tied": [rng.choice([-0.0, 0.0, rng.random(), -1e300]) for _ in range(3001)],
        "halves": [1.0] * 2000 + [rng.uniform(5, 6) for _ in range(2000)],
        "pair": [1.0, 2.0],
        "single": [7.0],
    }


@pytest.fixture(scope="module")
def values(spark, groups):
    rows = [
        (name, i, value)
        for name, group_values in groups.items()
        for i, value in enumerate([*group_values, None])
    ]
    return create_small_df(
        spark,
        random.Random(4).sample(rows, len(rows)),
        "name string, at bigint, value double",
    )


def test_positions_are_consecutive_across_partitions(values):
    numbered_rows = collect_sorted_rows(
        ordering.with_position(values, ["name", "at"]), "name", "at", "position"
    )
    assert [position for *_, position in numbered_rows] == list(
        range(1, len(numbered_rows) + 1)
    )
    assert ordering.with_position(values.limit(0), ["at"]).isEmpty()


def test_running_totals_reset_per_group(values, groups):
    totals = collect_sorted_rows(
        ordering.with_total_before(values, "at", ["at"], "total", by=["name"]),
        "name",
        "total",
    )
    expected = [
        (name, total)
        for name in groups
        for total in accumulate(range(len(groups[name])), initial=0)
    ]
    assert totals == sorted(expected)


def test_tied_values_have_same_count_below(values, groups):
    ranked_df = ordering.with_count_below(values, "value", "below", by=["name"])
    expected = {}
    for name, group_values in groups.items():
        for count_below, value in enumerate(sorted(group_values)):
            expected.setdefault((name, value), count_below)
    assert ranked_df.count() == sum(map(len, groups.values()))
    assert all(
        row.below == expected[row.name, row.value] for row in ranked_df.collect()
    )


def test_looks_up_bar_key_by_position(spark):
    bars_df = create_bars_df(
        spark, make_bars([1] * 3, "b") + make_bars([1] * 2, "B") + make_bars([1], "c")
    )
    assert [ordering.get_bar_key_at(bars_df, position) for position in (1, 3, 5)] == [
        ("B", day(0)),
        ("b", day(0)),
        ("b", day(2)),
    ]


@pytest.mark.parametrize("max_group_rows", [0, 3500])
def test_medians_are_exact_for_small_and_large_groups(values, groups, max_group_rows):
    medians_df = exact_medians(values, "value", ["name"], "median", max_group_rows)
    assert dict(collect_sorted_rows(medians_df)) == {
        name: statistics.median(group_values) for name, group_values in groups.items()
    }


def test_quantile_bins_sort_only_values_near_target_ranks(values):
    bins = build_quantile_bins(
        values.filter("name = 'spread'"), "value", ["name"], [0.25, 0.75]
    ).collect()
    assert len(bins) < 60
    assert {1499, 4499} <= {row.rows_before for row in bins if row.row_count == 1}


def test_salted_join_spreads_hot_key_across_partitions(spark):
    bars_df = create_bars_df(
        spark, make_bars([1] * 10, "HOT") + make_bars([1] * 10, "COLD")
    )
    requests_df = spark.range(600).withColumn(
        "ticker", F.expr("if(id < 590, 'HOT', if(id < 595, 'COLD', NULL))")
    )
    joined_rows = collect_sorted_rows(
        salted_join_requests(bars_df, requests_df, "id", per_lane=10),
        "id",
        "date",
        F.spark_partition_id(),
    )
    assert [row[:2] for row in joined_rows] == [
        (request_id, day(i)) for request_id in range(595) for i in range(10)
    ]
    assert (
        max(Counter(partition_id for *_, partition_id in joined_rows).values())
        < len(joined_rows) / 3
    )


def test_duplicate_selections_are_computed_once(spark):
    distinct_selections = [
        ("A", None, None),
        ("B", None, None),
        ("A", day(0), None),
        ("A", None, day(0)),
        ("A", day(0), day(0)),
    ]
    rows = [
        (selection_id, *distinct_selections[selection_id % len(distinct_selections)])
        for selection_id in range(100)
    ]
    selections_df = create_small_df(
        spark, rows, "selection_id long, ticker string, start_date date, end_date date"
    )

    def assert_deduplicated(df):
        assert df.count() == len(distinct_selections)
        return df

    assert (
        collect_sorted_rows(
            dashboard.compute_per_distinct_selection(selections_df, assert_deduplicated)
        )
        == rows
    )


def test_version_history_of_skewed_keys_matches_sql(spark, awkward_dir):
    versions_df = history.bar_version_history(
        inputs.read_landed(spark, awkward_dir, "price_bars"), max_group_rows=1
    )
    assert_same_rows(versions_df, run_sql(awkward_dir, ingest_sql.BAR_VERSION_HISTORY))


@pytest.mark.parametrize("max_group_rows", [1, 100])
def test_reverting_to_earlier_values_creates_new_version(spark, max_group_rows):
    loads = [
        load("A", 0, close, load_hour)
        for load_hour, close in enumerate([1.0, 1.0, None, float("nan"), 1.0])
    ]
    versions_df = history.bar_version_history(
        create_bronze_df(spark, loads * 2), max_group_rows
    )
    assert collect_sorted_rows(versions_df, "version", "close", F.hour("valid_to")) == [
        (1, 1, 2),
        (2, None, 4),
        (3, 1, None),
    ]


def test_point_in_time_returns_of_skewed_tickers_match_sql(spark, awkward_dir):
    returns_df = history.point_in_time_returns(
        inputs.read_landed(spark, awkward_dir, "price_bars"), max_group_rows=100
    )
    assert_same_rows(returns_df, run_sql(awkward_dir, ingest_sql.POINT_IN_TIME_RETURNS))


@pytest.mark.parametrize("max_group_rows", [1, 1000])
def test_point_in_time_returns_with_nightly_full_reloads(spark, max_group_rows):
    def get_close(bar_day, load_day):
        return None if (bar_day, load_day) == (3, 4) else 100.0 + bar_day + load_day / 4

    loads = [
        load("A", bar_day, get_close(bar_day, load_day), 24 * load_day)
        for load_day in range(8)
        for bar_day in range(load_day + 1)
    ]
    returns = collect_columns(
        history.point_in_time_returns(create_bronze_df(spark, loads), max_group_rows)
    )
    previous_days = dict(enumerate([0, 1, 2, 2, 4, 5, 6], 1))
    assert returns["previous_date"] == [None, *map(day, previous_days.values())]
    expected = [
        100 * (get_close(bar_day, bar_day) / get_close(previous_day, bar_day) - 1)
        for bar_day, previous_day in previous_days.items()
    ]
    assert returns["return_then"][1:] == pytest.approx(expected)


def test_chunked_watchlists_match_sql(spark, awkward_dir):
    returns_df = inputs.load_returns(spark, awkward_dir)
    watchlists_df = inputs.read_landed(spark, awkward_dir, "watchlists")
    correlations_df = watchlists.watchlist_correlations(
        returns_df, watchlists_df, part_size=3, block_size=3
    )
    assert_same_rows(
        correlations_df, run_sql(awkward_dir, analytics_sql.WATCHLIST_CORRELATIONS)
    )
    performance_df = watchlists.watchlist_performance(
        returns_df, watchlists_df, part_size=3
    )
    assert_same_rows(
        performance_df, run_sql(awkward_dir, analytics_sql.WATCHLIST_PERFORMANCE)
    )


def test_series_is_shuffled_at_most_once_per_watchlist(spark):
    rng = random.Random(6)
    returns_df = materialize(
        create_returns_df(spark, generate_sector_returns(200, 1000))
    )
    tickers = [f"T{i:04d}" for i in range(200)]
    watchlists_df = create_small_df(
        spark, [(i, rng.sample(tickers, 20)) for i in range(20)], WATCHLIST_SCHEMA
    )
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: watchlists.watchlist_correlations(
                returns_df, watchlists_df, block_size=8
            ),
        )
        < 8e6
    )


def test_value_at_risk_shuffles_few_bytes_per_watchlist_return(spark):
    returns_df = materialize(
        create_returns_df(
            spark, np.random.default_rng(7).normal(0, 2, (40, 1000)).round(4)
        )
    )
    rng = random.Random(7)
    tickers = [f"T{i:04d}" for i in range(40)]
    watchlists_df = create_small_df(
        spark, [(i, rng.sample(tickers, 20)) for i in range(60)], WATCHLIST_SCHEMA
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: watchlists.watchlist_value_at_risk(returns_df, watchlists_df)
        )
        < 5 * 60 * 20 * 1000
    )
    chunked_df = watchlists.watchlist_value_at_risk(
        returns_df, watchlists_df.limit(5), part_size=1
    )
    assert_same_rows(
        watchlists.watchlist_value_at_risk(returns_df, watchlists_df.limit(5)),
        chunked_df,
    )


def test_rolling_statistics_are_unaffected_by_outlier_outside_window(spark):
    rng = random.Random(5)
    closes = [rng.choice([None, rng.random(), rng.random()]) for _ in range(90)] + [
        0.1
    ] * 30
    closes[20] = 1e15
    bars_df = create_bars_df(spark, make_bars(closes))
    means = collect_columns(
        rolling.with_trailing_means(
            bars_df,
            {
                f"mean_{window_size}": ("close", window_size)
                for window_size in (1, 7, 10, 23)
            },
        )
    )
    stddevs = collect_columns(
        rolling.with_trailing_deviation(bars_df, "close", 23, "spread", "count")
    )

    def get_non_null_closes(end_idx, window_size):
        return [
            close
            for close in closes[max(0, end_idx + 1 - window_size) : end_idx + 1]
            if close is not None
        ]

    def assert_close(actual, expected):
        np.testing.assert_allclose(
            np.array(actual, float), np.array(expected, float), rtol=1e-12
        )

    for window_size in (1, 7, 10, 23):
        expected = [
            (
                statistics.fmean(get_non_null_closes(i, window_size))
                if get_non_null_closes(i, window_size)
                else None
            )
            for i in range(len(closes))
        ]
        assert_close(means[f"mean_{window_size}"], expected)
    windows = [get_non_null_closes(i, 23) for i in range(len(closes))]
    assert stddevs["count"] == [len(window) for window in windows]
    assert_close(
        stddevs["spread"],
        [statistics.stdev(window) if window[1:] else None for window in windows],
    )
    assert stddevs["spread"][-1] == 0


@pytest.fixture
def history_and_updates(spark):
    """Return 3,000 days of history for ten tickers, plus upserts for every other day around the end of that history."""
    bars_df = spark.range(30_100).selectExpr(
        "string(id % 10) AS ticker",
        "date_from_unix_date(int(id div 10)) AS date",
        "rand(1) AS close",
    )
    updates_df = bars_df.filter(
        "unix_date(date) >= 2980 AND unix_date(date) % 2 = 0"
    ).withColumn("close", F.lit(2.0))
    change_type = F.expr("if(unix_date(date) < 3000, 'updated', 'inserted')")
    return materialize(bars_df.filter("unix_date(date) < 3000")), materialize(
        updates_df.withColumn("change", change_type)
    )


def test_large_merge_does_not_shuffle_older_history(spark, history_and_updates):
    def run_merge():
        return changes.apply_changes(
            *history_and_updates, ["ticker", "date"], size=10**7
        )

    assert measure_shuffle_bytes(spark, run_merge) < 50_000
    assert collect_sorted_rows(
        run_merge().groupBy(F.col("close") == 2).count().toDF("new", "rows")
    ) == [(False, 29_900), (True, 150)]


def test_mark_changes_does_not_shuffle_older_history(spark, history_and_updates):
    def run_mark_changes():
        return changes.mark_changes(*history_and_updates, ["ticker", "date"])

    assert measure_shuffle_bytes(spark, run_mark_changes) < 50_000
    assert collect_sorted_rows(run_mark_changes().groupBy("change").count()) == [
        ("kept", 29_900),
        ("updated", 100),
    ]


def test_restating_one_ticker_does_not_shuffle_other_histories(
    spark, history_and_updates
):
    history_df, updates_df = history_and_updates
    incoming_df = history_df.filter("ticker = '0'").union(
        updates_df.filter("ticker != '0'").drop("change")
    )
    expanded_history_df = materialize(
        history_df.withColumn(
            "ticker", F.expr("explode(array(ticker, ticker || 'A', ticker || 'B'))")
        )
    )
    assert (
        changes.filter_matching_rows(
            expanded_history_df, incoming_df, ["ticker", "date"]
        ).count()
        == 3000 + 9 * 10
    )
    baseline_bytes, expanded_bytes = (
        measure_shuffle_bytes(
            spark,
            partial(changes.filter_matching_rows, df, incoming_df, ["ticker", "date"]),
        )
        for df in (history_df, expanded_history_df)
    )
    assert expanded_bytes < 1.1 * baseline_bytes
