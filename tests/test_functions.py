"""Tests for column expressions and array functions."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlemill.functions import matrices, numeric, smoothing, text
from candlemill.functions.dates import as_date
from candlemill.sources.scratch import create_small_df


def evaluate(spark, expression, values) -> list:
    df = create_small_df(spark, [(value,) for value in values], "x double")
    return df.select(expression).toArrow().column(0).to_pylist()


def test_rounding_modes_differ_only_on_ties(spark):
    values = [0.125, -0.125, 0.375, 0.126, None]
    assert evaluate(spark, numeric.round_half_away_from_zero("x", 2), values) == [
        0.13,
        -0.13,
        0.38,
        0.13,
        None,
    ]
    assert evaluate(spark, numeric.round_half_even("x", 2), values) == [
        0.12,
        -0.12,
        0.38,
        0.13,
        None,
    ]


def test_rounding_near_ties_uses_scaled_floating_point_value(spark):
    values = (np.arange(-2000, 2000) + 0.5) / 1e4
    scaled = values * 1e4
    rounded_half_away = np.trunc(scaled) + np.where(
        np.abs(scaled - np.trunc(scaled)) >= 0.5, np.sign(scaled), 0
    )
    assert evaluate(spark, numeric.round_half_away_from_zero("x", 4), values) == list(
        rounded_half_away / 1e4
    )
    assert evaluate(spark, numeric.round_half_even("x", 4), values) == list(
        np.round(values, 4)
    )


@pytest.mark.parametrize(
    "rounding", [numeric.round_half_away_from_zero, numeric.round_half_even]
)
def test_rounding_normalizes_negative_zero_and_preserves_large_values(spark, rounding):
    rounded_small, rounded_large = evaluate(spark, rounding("x", 2), [-0.001, 2.0**80])
    assert (math.copysign(1, rounded_small), rounded_large) == (1, 2.0**80)


def test_non_finite_values_become_null(spark):
    assert evaluate(
        spark, numeric.finite_or_null("x"), [math.nan, math.inf, -math.inf, None, -1.0]
    ) == [None] * 4 + [-1.0]


@pytest.mark.parametrize(
    ("render", "texts"),
    [
        (
            text.format_price,
            {
                1205: "$1205.00",
                -3.1: "$-3.10",
                0.125: "$0.12",
                -0.001: "$0.00",
                None: None,
            },
        ),
        (text.format_price, {1e15: "$1000000000000000.00", 1e-9: "$0.00"}),
        (text.format_percent, {2.6: "2.60%", 1234.5: "1234.50%", None: None}),
        (
            text.format_short_percent,
            {3.96: "3.96%", 4: "4.0%", -0.5: "-0.5%", 100: "100.0%", -0.0: "0.0%"},
        ),
        (
            text.format_thousands,
            {1366.67: "1,367", 2.5: "2", -0.4: "0", -1234567: "-1,234,567", None: None},
        ),
    ],
)
def test_formats_numbers_as_strings(spark, render, texts):
    assert evaluate(spark, render("x"), texts) == list(texts.values())


def test_dates_are_coerced_from_strings_and_datetimes(spark):
    inputs = [
        "2024-03-31",
        dt.date(2024, 3, 31),
        dt.datetime(2024, 3, 31, 23, 59),
        F.lit("2024-03-31"),
    ]
    *dates, is_today = (
        spark.range(1)
        .select(*map(as_date, inputs), as_date() == F.current_date())
        .first()
    )
    assert dates == [dt.date(2024, 3, 31)] * 4
    assert is_today


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.floats(-1e6, 1e6), min_size=1),
    st.sampled_from([1 / 14, 2 / 13, 2 / 27, 0.2]),
)
def test_ema_matches_recurrence_with_missing_values(values, alpha):
    ema, gap_length, expected = math.nan, 0, []
    for value in values:
        if value is None:
            gap_length += 1
        else:
            decay = (1 - alpha) ** (gap_length + 1)
            ema = (
                value
                if math.isnan(ema)
                else (decay * ema + alpha * value) / (decay + alpha)
            )
            gap_length = 0
        expected.append(ema)
    repeated_values = pd.Series(values * 2, dtype=float)
    series_ids = pd.Series(np.repeat([0, 1], len(values)))
    np.testing.assert_allclose(
        smoothing.exponential_moving_average(repeated_values, series_ids, alpha),
        expected * 2,
        atol=1e-6,
    )


def test_to_matrix_aligns_unsorted_series_by_day():
    series = pa.array(
        [
            [{"day": 9, "value": 2.0}, {"day": -4, "value": 1.0}],
            [{"day": 5, "value": 3.0}],
        ]
    )
    np.testing.assert_equal(
        matrices.to_matrix(series), [[1, np.nan, 2], [np.nan, 3, np.nan]]
    )


def test_correlations_use_only_overlapping_days_and_skip_constant_series():
    wave = np.sin(np.arange(200.0))
    # On the days where the first row has returns, the second is constant and the third has a large offset.
    matrix = np.array([wave, wave, wave])
    matrix[0, 70:], matrix[1, :70], matrix[2, :70] = np.nan, 0.1, 1e9 + wave[:70]

    overlap_days, correlations = matrices.pair_correlations(
        matrix, np.array([0, 0]), np.array([1, 2])
    )
    assert list(overlap_days) == [70, 70]
    np.testing.assert_allclose(correlations, [np.nan, 1])

    left, right, coefficients = matrices.find_correlated_pairs(
        matrix, np.arange(3), np.arange(3), 0.8, 60
    )
    assert (list(left), list(right), list(coefficients)) == (
        [0],
        [2],
        [pytest.approx(1)],
    )
    assert not matrices.find_correlated_pairs(
        matrix, np.arange(3), np.arange(3), 0.8, 71
    )[0].size
