"""DuckDB SQL for the final state of the tables written by the queries in ``streams``."""

from candlemill.plans.analytics_sql import RSI_ZONE
from candlemill.plans.ingest_sql import LOAD_PRICES
from candlemill.plans.inputs_sql import (
    SERIES_WINDOW,
    LIVE_BARS,
    LIVE_VERSIONS,
    LOADED_BARS,
    MERGED_BARS,
    finite,
    build_silver_sql,
    build_summary_sql,
    build_trend_sql,
)

STREAM_LANDED_FILES = LOAD_PRICES
STREAM_BRONZE_UPSERT = MERGED_BARS
STREAM_SILVER_PRICES = build_silver_sql(LOADED_BARS)
STREAM_TICKER_SUMMARY = build_summary_sql(build_trend_sql(MERGED_BARS))

STREAM_NEXT_DAY_LABELS = f"""
SELECT ticker, date, close, lead(date) OVER series AS next_date, lead(close) OVER series AS next_close,
       (next_close > close)::INT AS target_up_tomorrow
FROM ({LIVE_BARS}) WHERE close IS NOT NULL {SERIES_WINDOW}
"""

STREAM_RSI_ALERTS = f"""
SELECT * FROM (
    SELECT ticker, date, {RSI_ZONE} AS zone, close, rsi_14, lag(rsi_14) OVER series AS previous_rsi
    FROM ({build_silver_sql(MERGED_BARS)}) {SERIES_WINDOW}
    QUALIFY zone IS NOT NULL AND zone IS DISTINCT FROM lag(zone) OVER series
) SEMI JOIN bar_updates USING (ticker, date)
"""

STREAM_RESTATEMENT_ALERTS = f"""
SELECT ticker, date, live.loaded_at, stored.close AS stored_close, live.close AS new_close,
       (live.close - stored.close) / stored.close * 100 AS change_pct
FROM ({LIVE_VERSIONS}) AS live JOIN ({LOADED_BARS}) AS stored USING (ticker, date)
WHERE stored.close > 0 AND live.loaded_at > stored.loaded_at AND (live.close IS NULL OR abs(change_pct) > 1)
"""

STREAM_LOAD_MONITOR = f"""
SELECT date_trunc('hour', loaded_at) AS hour_start, count(*) AS row_count,
       count(*) - count({finite("close")}) AS missing_close,
       count(*) FILTER (loaded_at::DATE > date) AS late_rows, max(loaded_at::DATE - date)::INT AS max_lag_days
FROM bar_updates GROUP BY ALL
"""
