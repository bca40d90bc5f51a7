"""Schemas for the landing zone inputs and the warehouse tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def build_schema(
    base: Iterable[StructField] = (), /, **columns: DataType
) -> StructType:
    """Build a schema from the fields of ``base``, appending ``columns`` as nullable fields."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*base, *new_fields])


BAR_KEY = ["ticker", "date"]
LINE_KEY = ["file_name", "line_no"]
PRICES = ["open", "high", "low", "close"]
BAR_VALUES = [*PRICES, "volume"]

BARS = build_schema(
    date=DATE,
    ticker=STRING,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=LONG,
)

# Landing zone inputs

SHEET_SLOTS = range(1, 9)
SHEET_FIELDS = build_schema(
    close=DOUBLE, high=DOUBLE, low=DOUBLE, open=DOUBLE, adj_close=DOUBLE, volume=LONG
)
QUOTE_SHEETS = build_schema(
    download_id=LONG,
    date=DATE,
    **{
        f"{field.name}_{slot}": field.dataType
        for slot in SHEET_SLOTS
        for field in SHEET_FIELDS
    },
)
DOWNLOADS = build_schema(
    download_id=LONG,
    tickers=ArrayType(STRING),
    start_date=DATE,
    end_date=DATE,
    fetched_at=TIMESTAMP,
)
QUOTE_LINES = build_schema(file_name=STRING, line_no=LONG, line_text=STRING)
CORPORATE_ACTIONS = build_schema(
    action_id=LONG, ticker=STRING, ex_date=DATE, kind=STRING, amount=DOUBLE
)
SELECTIONS = build_schema(
    selection_id=LONG, ticker=STRING, start_date=DATE, end_date=DATE
)
WATCHLISTS = build_schema(watchlist_id=LONG, title=STRING, tickers=ArrayType(STRING))
TRADING_DAYS = build_schema(date=DATE, is_open=BOOLEAN)

# Bronze, silver and gold layers

BRONZE = build_schema(BARS, loaded_at=TIMESTAMP)
SILVER = build_schema(
    BARS,
    daily_return_pct=DOUBLE,
    daily_range=DOUBLE,
    avg_volume_20d=DOUBLE,
    sma_20=DOUBLE,
    sma_50=DOUBLE,
    rsi_14=DOUBLE,
    macd=DOUBLE,
    macd_signal=DOUBLE,
    macd_hist=DOUBLE,
)
SILVER_MEASURES = SILVER.names[len(BARS) :]

# About once a month, a silver row stores the state needed to resume incrementally without the full history:
# the unrounded exponential moving averages, and the start date of the rolling averages' lookback window.
SMOOTHING_STATE = build_schema(
    avg_gain=DOUBLE,
    avg_loss=DOUBLE,
    ema_fast=DOUBLE,
    ema_slow=DOUBLE,
    ema_signal=DOUBLE,
)
RESUME_STATE = build_schema(SMOOTHING_STATE, warm_from=DATE)
STORED_SILVER = build_schema(SILVER, resume=RESUME_STATE)

TICKER_SUMMARY = build_schema(
    ticker=STRING,
    first_date=DATE,
    last_date=DATE,
    total_days=LONG,
    min_price=DOUBLE,
    max_price=DOUBLE,
    avg_price=DOUBLE,
    avg_daily_return=DOUBLE,
    volatility=DOUBLE,
    avg_daily_volume=DOUBLE,
)
ML_FEATURES = build_schema(
    date=DATE,
    ticker=STRING,
    close=DOUBLE,
    daily_return_pct=DOUBLE,
    daily_range=DOUBLE,
    avg_volume_20d=DOUBLE,
    sma_20=DOUBLE,
    sma_50=DOUBLE,
    above_sma20=INT,
    above_sma50=INT,
    dist_sma20_pct=DOUBLE,
    dist_sma50_pct=DOUBLE,
    target_up_tomorrow=INT,
)

# Auxiliary tables

YEARLY_MOMENTS = build_schema(
    ticker=STRING,
    date=DATE,
    first_date=DATE,
    last_date=DATE,
    bars=LONG,
    min_close=DOUBLE,
    max_close=DOUBLE,
    close_sum=DOUBLE,
    return_units=DOUBLE,
    return_variance=DOUBLE,
    volume_sum=DOUBLE,
)
BAR_SOURCES = build_schema(ticker=STRING, date=DATE, source=STRING)
CURRENT_BARS = build_schema(BRONZE, versions=LONG)
BAR_HISTORY = build_schema(BARS, version=LONG, valid_from=TIMESTAMP, valid_to=TIMESTAMP)
QUARANTINED_BARS = build_schema(BRONZE, faults=ArrayType(STRING))
FILE_BARS = build_schema(BARS, file_name=STRING, line_no=LONG)
QUARANTINED_LINES = build_schema(QUOTE_LINES, reason=STRING)
MODEL_TREES = build_schema(
    tree=INT,
    node=INT,
    examples=LONG,
    feature=STRING,
    threshold=DOUBLE,
    left_node=INT,
    right_node=INT,
    gain=DOUBLE,
    log_odds=DOUBLE,
)
FORECASTS = build_schema(
    ticker=STRING,
    date=DATE,
    close=DOUBLE,
    train_rows=LONG,
    prob_up=DOUBLE,
    prediction=INT,
)

# Streaming tables, updated from the live feed

LIVE_KEYS = build_schema(ticker=STRING, date=DATE)
NEXT_DAY_LABELS = build_schema(
    LIVE_KEYS, close=DOUBLE, next_date=DATE, next_close=DOUBLE, target_up_tomorrow=INT
)
LIVE_SCORES = build_schema(
    LIVE_KEYS, daily_return_pct=DOUBLE, rsi_14=DOUBLE, prob_up=DOUBLE, prediction=INT
)
RSI_ALERTS = build_schema(
    LIVE_KEYS, zone=STRING, close=DOUBLE, rsi_14=DOUBLE, previous_rsi=DOUBLE
)
RESTATEMENT_ALERTS = build_schema(
    LIVE_KEYS,
    loaded_at=TIMESTAMP,
    stored_close=DOUBLE,
    new_close=DOUBLE,
    change_pct=DOUBLE,
)
HOURLY_LOADS = build_schema(
    hour_start=TIMESTAMP,
    row_count=LONG,
    missing_close=LONG,
    late_rows=LONG,
    max_lag_days=INT,
)
