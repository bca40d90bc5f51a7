"""DuckDB SQL for the base relations shared across query definitions."""


def finite(expr: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def round_even(expr: str, decimals: int) -> str:
    """Build SQL that rounds half to even, since DuckDB's ``round`` rounds half away from zero."""
    scaled = f"(({expr}) * 1e{decimals})"
    return f"(if(abs({scaled} % 1) = 0.5, 2 * round({scaled} / 2), round({scaled})) / 1e{decimals} + 0)"


def correlation(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate that returns null if either input is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def _ema_step(prev_ema: str, value: str, alpha: str, missing_count: str) -> str:
    """Build SQL for one exponential moving average update after ``missing_count`` missing values."""
    decay = f"pow(1 - {alpha}, {missing_count} + 1)"
    return f"""CASE WHEN {prev_ema} IS NULL THEN {value} WHEN {value} IS NULL OR {value} = {prev_ema} THEN {prev_ema}
                    ELSE ({decay} * {prev_ema} + {alpha} * {value}) / ({decay} + {alpha}) END"""


SERIES_WINDOW = "WINDOW series AS (PARTITION BY ticker ORDER BY date)"

BAR_VERSIONS = f"""
SELECT DISTINCT date, ticker, {finite("open")} AS open, {finite("high")} AS high, {finite("low")} AS low,
       {finite("close")} AS close, volume, loaded_at
"""
LOADED_VERSIONS = f"{BAR_VERSIONS} FROM price_bars"
LIVE_VERSIONS = f"{BAR_VERSIONS} FROM bar_updates"

LATEST_VERSION_FILTER = (
    "QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY ticker, date)"
)
LOADED_BARS = f"SELECT * FROM ({LOADED_VERSIONS}) {LATEST_VERSION_FILTER}"
LIVE_BARS = f"SELECT * FROM ({LIVE_VERSIONS}) {LATEST_VERSION_FILTER}"
PRICED_BARS = (
    f"SELECT * EXCLUDE (loaded_at) FROM ({LOADED_BARS}) WHERE close IS NOT NULL"
)

MERGED_BARS = f"""
SELECT * EXCLUDE (origin)
FROM (SELECT *, 1 AS origin FROM ({LOADED_BARS}) UNION ALL SELECT *, 2 FROM ({LIVE_BARS}))
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY loaded_at DESC, origin) = 1
"""


def build_indicators_sql(bars_sql: str) -> str:
    """Build a recursive query that computes RSI, MACD and their intermediate values for each bar."""
    return f"""
    WITH RECURSIVE moves AS (
        SELECT ticker, date, close, row_number() OVER series AS n,
               close - lag(close) OVER series AS close_change
        FROM ({bars_sql}) {SERIES_WINDOW}
    ), steps AS MATERIALIZED (
        SELECT *, if(close_change <= 0, 0, close_change) AS gain, if(close_change >= 0, 0, -close_change) AS loss,
               n - 1 - max(n) FILTER (close IS NOT NULL) OVER earlier AS close_gaps,
               n - 1 - max(n) FILTER (close_change IS NOT NULL) OVER earlier AS change_gaps
        FROM moves
        WINDOW earlier AS (PARTITION BY ticker ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ), walk(ticker, n, avg_gain, avg_loss, ema_12, ema_26, macd, signal) AS (
        SELECT DISTINCT ticker, 0::BIGINT, {", ".join(["NULL::DOUBLE"] * 6)} FROM steps
        UNION ALL
        SELECT ticker, n, avg_gain, avg_loss, fast, slow, line, {_ema_step("signal", "line", "(2 / 10)", "0")}
        FROM (
            SELECT *, {round_even("fast - slow", 4)} AS line
            FROM (
                SELECT steps.ticker, steps.n, signal,
                       {_ema_step("walk.avg_gain", "gain", "(1 / 14)", "change_gaps")} AS avg_gain,
                       {_ema_step("walk.avg_loss", "loss", "(1 / 14)", "change_gaps")} AS avg_loss,
                       {_ema_step("ema_12", "close", "(2 / 13)", "close_gaps")} AS fast,
                       {_ema_step("ema_26", "close", "(2 / 27)", "close_gaps")} AS slow
                FROM walk JOIN steps ON steps.ticker = walk.ticker AND steps.n = walk.n + 1
            )
        )
    )
    SELECT ticker, date, close, close_change, gain, loss, avg_gain, avg_loss,
           CASE WHEN avg_loss > 0 THEN {round_even("100 - 100 / (1 + avg_gain / avg_loss)", 4)}
                WHEN avg_gain > 0 THEN 100 END AS rsi_14,
           ema_12, ema_26, macd, {round_even("signal", 4)} AS macd_signal,
           {round_even("macd - macd_signal", 4)} AS macd_hist
    FROM steps JOIN walk USING (ticker, n)
    """


def build_trend_sql(bars_sql: str) -> str:
    """Build the silver query for the given bars, excluding RSI and MACD."""
    return f"""
    SELECT date, ticker, open, high, low, close, volume,
           round((close - lag(close) OVER series) / nullif(lag(close) OVER series, 0) * 100, 4) + 0
               AS daily_return_pct,
           round(high - low, 4) + 0 AS daily_range,
           round(avg(volume::DOUBLE) OVER (series ROWS 19 PRECEDING), 2) + 0 AS avg_volume_20d,
           round(avg(close) OVER (series ROWS 19 PRECEDING), 4) + 0 AS sma_20,
           round(avg(close) OVER (series ROWS 49 PRECEDING), 4) + 0 AS sma_50
    FROM ({bars_sql}) WHERE close IS NOT NULL {SERIES_WINDOW}
    """


def build_silver_sql(bars_sql: str) -> str:
    """Build the silver query for the given bars."""
    return f"""
    SELECT trend.*, rsi_14, macd, macd_signal, macd_hist
    FROM ({build_trend_sql(bars_sql)}) AS trend JOIN ({build_indicators_sql(bars_sql)}) USING (ticker, date)
    """


def build_summary_sql(trend_sql: str) -> str:
    """Build the gold summary query for the given silver rows."""
    return f"""
    SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS total_days,
           round(min(close), 2) + 0 AS min_price, round(max(close), 2) + 0 AS max_price,
           round(avg(close), 2) + 0 AS avg_price,
           round(avg(round(daily_return_pct * 1e4))) / 1e4 + 0 AS avg_daily_return,
           round(stddev_samp(daily_return_pct), 4) AS volatility,
           round(sum(volume)::DOUBLE / count(*)) + 0 AS avg_daily_volume
    FROM ({trend_sql}) WHERE daily_return_pct IS NOT NULL GROUP BY ticker
    """


def build_features_sql(trend_sql: str) -> str:
    """Build the gold features query for the given silver rows."""
    return f"""
    SELECT date, ticker, close, daily_return_pct, daily_range, avg_volume_20d, sma_20, sma_50,
           if(close > sma_20, 1, 0) AS above_sma20, if(close > sma_50, 1, 0) AS above_sma50,
           round((close - sma_20) / nullif(sma_20, 0) * 100, 4) + 0 AS dist_sma20_pct,
           round((close - sma_50) / nullif(sma_50, 0) * 100, 4) + 0 AS dist_sma50_pct,
           if(lead(close) OVER series > close, 1, 0) AS target_up_tomorrow
    FROM ({trend_sql}) {SERIES_WINDOW}
    """


def build_training_rows_sql(bars_sql: str) -> str:
    """Build the model dataset query for the given bars, dropping rows with nulls."""
    return f"""
    SELECT * FROM (
        SELECT date, ticker, daily_return_pct, daily_range, avg_volume_20d, dist_sma20_pct, dist_sma50_pct,
               above_sma20, above_sma50, rsi_14, macd, macd_signal, macd_hist, target_up_tomorrow
        FROM ({build_features_sql(build_trend_sql(bars_sql))}) LEFT JOIN ({build_indicators_sql(bars_sql)}) USING (ticker, date)
    ) WHERE COLUMNS(*) IS NOT NULL
    """


INDICATORS = build_indicators_sql(LOADED_BARS)
TREND = build_trend_sql(LOADED_BARS)
SILVER = build_silver_sql(LOADED_BARS)
RETURNS = f"SELECT ticker, date, daily_return_pct FROM ({TREND}) WHERE daily_return_pct IS NOT NULL"
SUMMARY = build_summary_sql(TREND)
FEATURES = build_features_sql(TREND)
TRAINING = build_training_rows_sql(LOADED_BARS)

HOLDOUT = f"""
SELECT *, if(position > total - (total + 4) // 5, 'test', 'train') AS split
FROM (SELECT *, row_number() OVER (ORDER BY ticker, date) AS position, count(*) OVER () AS total FROM ({TRAINING}))
"""
