"""DuckDB SQL for the queries in ``steps``."""

from candlemill.models import dataset
from candlemill.plans.dashboard_sql import (
    DASHBOARD_FILTER_OPTIONS,
    SELECTIONS_JOIN,
    PERIOD_KPIS,
)
from candlemill.plans.ingest_sql import ADJUSTED_QUOTES, REQUESTED_QUOTES
from candlemill.plans.inputs_sql import (
    SERIES_WINDOW,
    FEATURES,
    INDICATORS,
    LOADED_BARS,
    PRICED_BARS,
    RETURNS,
    SILVER,
    SUMMARY,
    TRAINING,
    TREND,
    finite,
    round_even,
)
from candlemill.plans.modelling_sql import (
    CLASS_WEIGHTS,
    MEAN_LOG_LOSS,
    build_rule_report_sql,
)
from candlemill.schemas import PRICES

UNPIVOT_PRICES = REQUESTED_QUOTES
ADJUST_PRICES = ADJUSTED_QUOTES
CONFORM_PRICES = f"SELECT * REPLACE ({', '.join(f'{finite(name)} AS {name}' for name in PRICES)}) FROM price_bars"
REFRESH_BRONZE = LOADED_BARS
REPLACE_TABLE = f"SELECT ticker, date, daily_return_pct FROM ({TREND})"
SCAN_LAYER = f"SELECT ticker, date, close FROM ({LOADED_BARS})"
AS_DATE = f"SELECT ticker, date, loaded_at::DATE AS load_date FROM ({LOADED_BARS})"
ROUND_AWAY = f"SELECT ticker, date, round(close, 2) + 0 AS close FROM ({LOADED_BARS})"
ROUND_EVEN = (
    f"SELECT ticker, date, {round_even('close', 2)} AS close FROM ({LOADED_BARS})"
)

PRICED_ROWS = PRICED_BARS
DAILY_RETURN_PCT = f"SELECT ticker, date, daily_return_pct FROM ({TREND})"
DAILY_RANGE = f"SELECT ticker, date, daily_range FROM ({TREND})"
AVG_VOLUME_20D = f"SELECT ticker, date, avg_volume_20d FROM ({TREND})"
SMA_20 = f"SELECT ticker, date, sma_20 FROM ({TREND})"
SMA_50 = f"SELECT ticker, date, sma_50 FROM ({TREND})"

CLOSE_CHANGE = f"SELECT ticker, date, close_change FROM ({INDICATORS})"
GAIN_LOSS = f"SELECT ticker, date, gain, loss FROM ({INDICATORS})"
WILDER_AVERAGE = f"SELECT ticker, date, avg_gain, avg_loss FROM ({INDICATORS})"
RSI = f"SELECT ticker, date, rsi_14 FROM ({SILVER})"
EMA = f"SELECT ticker, date, ema_12, ema_26 FROM ({INDICATORS})"
MACD = f"SELECT ticker, date, macd FROM ({SILVER})"
MACD_SIGNAL = f"SELECT ticker, date, macd_signal FROM ({SILVER})"
MACD_HIST = f"SELECT ticker, date, macd_hist FROM ({SILVER})"
WITH_INDICATORS = f"SELECT ticker, date, close, rsi_14, macd, macd_signal, macd_hist FROM ({INDICATORS})"

ROWS_WITH_RETURN = RETURNS
TICKER_COVERAGE = f"SELECT ticker, first_date, last_date, total_days FROM ({SUMMARY})"
PRICE_STATS = f"SELECT ticker, min_price, max_price, avg_price FROM ({SUMMARY})"
AVG_DAILY_RETURN = f"SELECT ticker, avg_daily_return FROM ({SUMMARY})"
VOLATILITY = f"SELECT ticker, volatility FROM ({SUMMARY})"
AVG_DAILY_VOLUME = f"SELECT ticker, avg_daily_volume FROM ({SUMMARY})"

ROWS_WITH_SMA = f"{SMA_50} WHERE sma_50 IS NOT NULL"
ABOVE_SMA20 = f"SELECT ticker, date, above_sma20 FROM ({FEATURES})"
ABOVE_SMA50 = f"SELECT ticker, date, above_sma50 FROM ({FEATURES})"
DIST_SMA20_PCT = f"SELECT ticker, date, dist_sma20_pct FROM ({FEATURES})"
DIST_SMA50_PCT = f"SELECT ticker, date, dist_sma50_pct FROM ({FEATURES})"
TARGET_UP_TOMORROW = f"SELECT ticker, date, target_up_tomorrow FROM ({FEATURES})"
LABELLED_ROWS = (
    f"{TARGET_UP_TOMORROW} {SERIES_WINDOW} QUALIFY lead(date) OVER series IS NOT NULL"
)

JOIN_INDICATORS = f"""
SELECT features.*, rsi_14, macd, macd_signal, macd_hist
FROM ({FEATURES}) AS features LEFT JOIN ({INDICATORS}) USING (ticker, date)
"""
COMPLETE_CASES = f"{JOIN_INDICATORS} WHERE {' AND '.join(f'{name} IS NOT NULL' for name in dataset.FEATURES)}"
ASSEMBLE_FEATURES = f"""
SELECT ticker, date, {", ".join(f"{name}::DOUBLE AS x{i}" for i, name in enumerate(dataset.FEATURES))}
FROM ({TRAINING})
"""
CLASS_BALANCE = f"""
SELECT coalesce(max(down_rows), 0) AS down_rows, coalesce(max(up_rows), 0) AS up_rows, max(ratio) AS ratio
FROM ({CLASS_WEIGHTS})
"""
CLASSIFICATION_REPORT = build_rule_report_sql(TRAINING)
ACCURACY = f"SELECT rule, support AS row_count, accuracy_pct FROM ({CLASSIFICATION_REPORT}) WHERE line = 'accuracy'"
LOG_LOSS = f"""
SELECT ticker, count(*) AS row_count, {MEAN_LOG_LOSS} AS log_loss
FROM (SELECT *, rsi_14 / 100 AS prob_up FROM ({TRAINING})) GROUP BY ticker
"""

TICKER_UNIVERSE = f"SELECT ticker, position FROM ({DASHBOARD_FILTER_OPTIONS})"
DATE_BOUNDS = (
    f"SELECT min(date) AS min_date, max(date) AS max_date FROM ({PRICED_BARS})"
)
SLICE_PERIOD = f"SELECT selection_id, ticker, date, close, volume, daily_return_pct FROM ({TREND}) {SELECTIONS_JOIN}"
LATEST_PRICE = f"SELECT selection_id, ticker, latest_price FROM ({PERIOD_KPIS})"
PERIOD_RETURN = f"SELECT selection_id, ticker, period_return FROM ({PERIOD_KPIS})"
PERIOD_VOLATILITY = (
    f"SELECT selection_id, ticker, period_volatility FROM ({PERIOD_KPIS})"
)
PERIOD_AVG_VOLUME = (
    f"SELECT selection_id, ticker, period_avg_volume FROM ({PERIOD_KPIS})"
)
