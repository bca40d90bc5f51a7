"""Market data generators for tests. All tickers, prices and corrupted lines are synthetic."""

import math
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import day, hour, write_landing_file, load

# The fullwidth letter sorts before the emoji by code point, but after it in UTF-16.
TICKERS = ["MKTFUND", "AAA", "aaa", "AAA ", "^IDX", "B.ØX", "Ｚ", "😀", ""]
INVALID_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -3.5]
DAYS = range(-50, 70)


def _to_float32(value: float) -> float:
    return float(np.float32(value))


def _maybe_corrupt_price(
    rng: random.Random, price: float, corruption_rate: float
) -> float | None:
    return (
        rng.choice(INVALID_PRICES)
        if rng.random() < corruption_rate
        else _to_float32(price)
    )


def _make_bronze_row(
    rng: random.Random,
    ticker: str,
    day_offset: int,
    close: float,
    hour_offset: float,
    corruption_rate: float,
) -> tuple:
    prices = [
        _maybe_corrupt_price(rng, close * factor, corruption_rate)
        for factor in (rng.uniform(0.985, 1.015), 1.01, 0.99, 1)
    ]
    volume = (
        rng.choice([None, -1, 0, 2**40])
        if rng.random() < corruption_rate
        else rng.randrange(1000, 2000)
    )
    return (day(day_offset), ticker, *prices, volume, hour(hour_offset))


def _make_price_bars(rng: random.Random) -> list[tuple]:
    market_returns = {day_offset: rng.gauss(0, 0.02) for day_offset in DAYS}
    rows = []
    for i, ticker in enumerate(TICKERS):
        close, corruption_rate = rng.uniform(5, 500), 0.0 if i < 4 else 0.08
        for day_offset in DAYS[2 * i : len(DAYS) - i]:
            close *= 1 + market_returns[day_offset] + rng.gauss(0, 0.006 * i)
            if (day_offset % 7 > 4 and rng.random() < 0.9) or rng.random() < 0.05:
                continue
            delays = rng.sample(
                [15, 21, 21.5, 45, 69, 300], rng.choice([1, 1, 1, 2, 4])
            )
            rows += [
                _make_bronze_row(
                    rng,
                    ticker,
                    day_offset,
                    close,
                    24 * day_offset + delay,
                    corruption_rate,
                )
                for delay in delays
            ]
    for day_offset in DAYS[:70]:
        rows.append(
            (
                day(day_offset),
                "FLAT",
                7.25,
                7.25,
                7.25,
                7.25,
                None,
                hour(24 * day_offset),
            )
        )
        rows.append(
            (
                day(day_offset),
                "RISING",
                None,
                None,
                None,
                100.0 + day_offset,
                5,
                hour(2000),
            )
        )
        rows.append(
            (
                day(day_offset),
                "UNPRICED",
                1.0,
                1.0,
                2.0,
                None,
                5,
                hour(2000 - day_offset),
            )
        )
    rows += [
        load("SPIKED", i, close, 0)
        for i, close in enumerate([900, 9, 9.5, 950, 9.25, 0.5, 9, 1, 1])
    ]
    rows.append((day(-30_000), "ONCE", 1.0, 1.0, 1.0, 1.0, 1, hour(0)))
    reloaded_rows = [
        (*row[:7], hour(2500 + i)) for i, row in enumerate(rng.sample(rows, 40))
    ]
    return rows + reloaded_rows + rng.sample(rows, 60)


def _make_bar_updates(rng: random.Random, existing_rows: list[tuple]) -> list[tuple]:
    rows_by_key = {}
    for ticker in [*TICKERS[:6], "NEW"]:
        for day_offset in range(68, 80):
            for delay in rng.sample([15, 21, 90], rng.choice([0, 1, 1, 2])):
                row = _make_bronze_row(
                    rng,
                    ticker,
                    day_offset,
                    rng.uniform(50, 60),
                    24 * day_offset + delay,
                    0.1,
                )
                rows_by_key[row[0], row[1], row[7]] = row
    for date, ticker, *_, close, _, loaded_at in rng.sample(existing_rows, 90):
        restated_close = rng.choice(
            [None, math.nan, close, _to_float32((close or 1) * 1.03)]
        )
        restated_at = rng.choice([loaded_at, hour(-5000), hour(3000), hour(3001)])
        rows_by_key[date, ticker, restated_at] = (
            date,
            ticker,
            1.0,
            2.0,
            0.5,
            restated_close,
            10,
            restated_at,
        )
    rows = list(rows_by_key.values())
    return rows + rng.sample(rows, 20)


def _make_downloads() -> list[tuple]:
    return [
        (1, TICKERS[:8], day(0), day(30), hour(1000)),
        (2, ["AAA", None, "AAA", "UNKNOWN"], day(10), None, hour(1000)),
        (3, [*TICKERS, "TENTH"], None, day(20), hour(900)),
        (4, ["MKTFUND"], day(20), day(10), hour(1100)),
        (5, ["FAILED"], day(0), day(10), hour(1100)),
        (6, [], day(0), day(10), hour(1100)),
    ]


def _make_quote_sheets(rng: random.Random) -> list[tuple]:
    def make_quote() -> list:
        if rng.random() < 0.15:
            return [rng.choice([None, math.nan])] * 5 + [rng.choice([None, 7])]
        close = rng.uniform(50, 60)
        return [
            *[
                _maybe_corrupt_price(rng, close * factor, 0.1)
                for factor in (1, 1.01, 0.99, 1, 0.5)
            ],
            100,
        ]

    keys = [
        (download_id, day(day_offset))
        for download_id in (1, 2, 3, 4, 6, 99)
        for day_offset in range(-3, 45)
    ]
    rows = [
        (*key, *[value for _ in range(8) for value in make_quote()])
        for key in keys
        if rng.random() < 0.95
    ]
    return rows + rng.sample(rows, 20)


def _make_quote_lines(rng: random.Random) -> list[tuple]:
    dates = ["2024-02-29", " 2018-01-01", "2025-12-31"] * 6 + [
        "2017-12-31",
        "2026-01-01",
        "DaTe",
        "",
    ]
    dates += [
        "2023-02-29",
        "2024-1-2",
        "0000-01-01",
        "2024-01-02\n",
        "2024-01-02T00",
        "２０２４-01-02",
    ]
    prices = ["1.5", "-2", " 007.250 ", "", "null", "NaN", "9" * 18] * 12
    prices += [
        "1.",
        ".5",
        "+1",
        "1e3",
        "nan",
        "NULL",
        "Infinity",
        "9" * 19,
        "１２",
        "1\n",
        "\t1",
        "1d",
    ]
    volumes = ["10", "0", "5\r", "", "null", "NaN", "9" * 18] * 3 + [
        "-1",
        "1.0",
        "9" * 19,
        "1,000",
        "3\n",
    ]

    def make_line() -> str | None:
        if rng.random() < 0.1:
            return rng.choice(
                [None, "", " \r ", "\t", ",", "date", "<html>" + "busy, " * 2000]
            )
        return ",".join(
            [
                rng.choice(dates),
                rng.choice(TICKERS),
                *rng.choices(prices, k=4),
                rng.choice(volumes),
            ]
        )

    rows = [
        (file_name, line_no, make_line())
        for file_name in ("a.csv", "B.csv", "Ｚ", "😀")
        for line_no in range(1, 120)
    ]
    return rows + rng.sample(rows, 30)


def _make_corporate_actions(rng: random.Random) -> list[tuple]:
    dates = [None, day(-100), day(5), day(6), day(20), day(40), day(200)]
    action_types = ["split", "dividend", "dividend", "Split", "merger"]
    amounts = [2.0, 0.1, 0.5, 1.25, 10_000.0, *INVALID_PRICES]
    return [
        (
            action_id,
            rng.choice([*TICKERS, "UNKNOWN"]),
            rng.choice(dates),
            rng.choice(action_types),
            rng.choice(amounts),
        )
        for action_id in range(250)
    ]


def write_dirty_market_data(data_dir: Path, seed: int = 7) -> None:
    """Write all input tables, covering every kind of data quality issue the jobs must handle."""
    rng = random.Random(seed)
    ticker_choices = [*TICKERS, "FLAT", "RISING", "UNPRICED", "ONCE", "unknown", None]
    date_bounds = [None, day(-60), day(0), day(1), day(5), day(6), day(40), day(300)]
    ticker_lists = [
        None,
        [],
        ticker_choices,
        *[rng.choices(ticker_choices, k=6) for _ in range(8)],
    ]
    price_bars = _make_price_bars(rng)
    inputs = {
        "price_bars": price_bars,
        "bar_updates": _make_bar_updates(rng, price_bars),
        "downloads": _make_downloads(),
        "quote_sheets": _make_quote_sheets(rng),
        "quote_lines": _make_quote_lines(rng),
        "corporate_actions": _make_corporate_actions(rng),
        "selections": [
            (i, rng.choice(ticker_choices), *rng.choices(date_bounds, k=2))
            for i in range(150)
        ],
        "watchlists": [(i, None, tickers) for i, tickers in enumerate(ticker_lists)],
        "trading_days": [
            (day(i), i % 7 < 5 and i % 23 > 0) for i in range(-45, 90) if i % 31 != 3
        ],
    }
    for name, rows in inputs.items():
        write_landing_file(data_dir, name, rng.sample(rows, len(rows)))


def generate_sector_returns(
    num_tickers: int, num_days: int, seed: int = 1
) -> np.ndarray:
    """Generate a ticker-by-day return matrix with a market factor, four tickers per sector, and NaN where unlisted."""
    rng = np.random.default_rng(seed)
    market = rng.normal(0, 1, num_days)
    sectors = rng.normal(0, 1.3, (num_tickers // 4 + 1, num_days))
    idiosyncratic = rng.normal(0, 1, (num_tickers, num_days)) * rng.uniform(
        0.3, 1.3, (num_tickers, 1)
    )
    returns = (
        market * rng.uniform(0.3, 1.3, (num_tickers, 1))
        + sectors[np.arange(num_tickers) // 4]
        + idiosyncratic
    ).round(4)
    listed_from = np.where(
        rng.random(num_tickers) < 0.4, rng.integers(0, num_days, num_tickers), 0
    )
    returns[
        (np.arange(num_days) < listed_from[:, None])
        | (rng.random(returns.shape) < 0.02)
    ] = np.nan
    return returns


def create_returns_df(spark: SparkSession, returns: np.ndarray) -> DataFrame:
    """Convert a return matrix to a silver-layer DataFrame with tickers named T0000, T0001, etc."""
    ticker_indices, day_offsets = np.nonzero(~np.isnan(returns))
    columns = {
        "ticker": [f"T{i:04d}" for i in ticker_indices],
        "date": np.datetime64(day(0)) + day_offsets,
        "daily_return_pct": returns[ticker_indices, day_offsets],
    }
    return spark.createDataFrame(pa.table(columns))
