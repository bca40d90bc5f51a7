"""DuckDB SQL for the queries in ``dashboard``."""

from candlemill.plans.inputs_sql import PRICED_BARS, SILVER, SUMMARY, TREND, round_even

SELECTIONS_JOIN = """
JOIN selections USING (ticker) WHERE date BETWEEN coalesce(start_date, date) AND coalesce(end_date, date)
"""

DASHBOARD_FILTER_OPTIONS = f"""
SELECT ticker, row_number() OVER (ORDER BY ticker) AS position,
       min(min(date)) OVER () AS min_date, max(max(date)) OVER () AS max_date
FROM ({PRICED_BARS}) GROUP BY ticker
"""

PERIOD_KPIS = f"""
SELECT selection_id, ticker, bar_count, latest_price,
       {round_even("(latest_price - first_price) / nullif(first_price, 0) * 100", 2)} AS period_return,
       period_volatility, period_avg_volume
FROM (
    SELECT selection_id, ticker, count(*) AS bar_count, arg_min(close, date) AS first_price,
           arg_max(close, date) AS latest_price, stddev_samp(daily_return_pct) AS period_volatility,
           avg(volume::DOUBLE) AS period_avg_volume
    FROM ({TREND}) {SELECTIONS_JOIN} GROUP BY ALL
)
"""

FORMAT_KPIS = f"""
SELECT selection_id,
       replace(printf('$%.2f', latest_price), '$-0.00', '$0.00') AS price_text,
       regexp_replace(printf('%.2f', period_return), '0$', '') || '%' AS return_text,
       printf('%.2f', period_volatility) || '%' AS volatility_text,
       format('{{:,}}', {round_even("period_avg_volume", 0)}::BIGINT) AS volume_text
FROM ({PERIOD_KPIS})
"""

PERIOD_ENDPOINTS = f"""
SELECT selection_id, endpoint, date, ticker, open, high, low, close, volume
FROM (SELECT *, unnest(['first', 'last']) AS endpoint FROM ({PRICED_BARS}) {SELECTIONS_JOIN})
WINDOW slice AS (PARTITION BY selection_id)
QUALIFY date = if(endpoint = 'first', min(date) OVER slice, max(date) OVER slice)
"""

PRICE_TREND_SERIES = f"SELECT selection_id, ticker, date, close, sma_20, sma_50 FROM ({TREND}) {SELECTIONS_JOIN}"

RSI_ZONE_SERIES = f"""
SELECT selection_id, ticker, date, rsi_14,
       CASE WHEN rsi_14 > 70 THEN 'overbought' WHEN rsi_14 < 30 THEN 'oversold'
            WHEN rsi_14 IS NOT NULL THEN 'neutral' END AS zone
FROM ({SILVER}) {SELECTIONS_JOIN}
"""

MACD_SERIES = f"SELECT selection_id, ticker, date, macd, macd_signal, macd_hist FROM ({SILVER}) {SELECTIONS_JOIN}"

RETURN_VS_VOLATILITY = f"SELECT ticker, avg_daily_return, volatility FROM ({SUMMARY})"
