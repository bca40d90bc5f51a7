"""DuckDB SQL for the queries in ``layers``."""

from candlemill.plans.ingest_sql import DOWNLOADED_BARS, LOAD_PRICES
from candlemill.plans.inputs_sql import (
    SERIES_WINDOW,
    FEATURES,
    HOLDOUT,
    INDICATORS,
    LOADED_BARS,
    MERGED_BARS,
    SILVER,
    SUMMARY,
    TREND,
    build_features_sql,
    build_silver_sql,
    build_summary_sql,
    build_trend_sql,
)

SILVER_PRICES = SILVER
GOLD_TICKER_SUMMARY = SUMMARY
GOLD_ML_FEATURES = FEATURES
SILVER_INCREMENTAL = build_silver_sql(MERGED_BARS)

RSI_WILDER = f"SELECT ticker, date, close_change, gain, loss, avg_gain, avg_loss, rsi_14 FROM ({INDICATORS})"
EMA_MACD = f"SELECT ticker, date, ema_12, ema_26, macd, macd_signal, macd_hist FROM ({INDICATORS})"

STRICT_ML_FEATURES = f"""
SELECT * REPLACE (if(lead(date) OVER series IS NULL, NULL, target_up_tomorrow) AS target_up_tomorrow)
FROM ({FEATURES}) {SERIES_WINDOW} QUALIFY row_number() OVER series >= 50
"""

FULL_REFRESH = f"""
WITH bronze AS MATERIALIZED ({DOWNLOADED_BARS}), silver AS MATERIALIZED ({build_silver_sql("FROM bronze")})
SELECT ticker, bronze_rows, coalesce(silver_rows, 0) AS silver_rows, coalesce(feature_rows, 0) AS feature_rows,
       coalesce(up_days, 0) AS up_days, total_days, avg_daily_return, volatility, last_rsi_14, last_macd
FROM (SELECT ticker, count(*) AS bronze_rows FROM bronze GROUP BY ticker)
LEFT JOIN (
    SELECT ticker, count(*) AS silver_rows, last(rsi_14 ORDER BY date) AS last_rsi_14,
           last(macd ORDER BY date) AS last_macd
    FROM silver GROUP BY ticker
) USING (ticker)
LEFT JOIN (
    SELECT ticker, count(*) AS feature_rows, sum(target_up_tomorrow)::BIGINT AS up_days
    FROM ({build_features_sql("FROM silver")}) GROUP BY ticker
) USING (ticker)
LEFT JOIN ({build_summary_sql("FROM silver")}) USING (ticker)
"""

# Output of the ``ingest_chosen_bars`` query, excluding the run timestamp.
CHOSEN_BARS = f"""
WITH bronze AS MATERIALIZED (
    SELECT * FROM (
        SELECT * EXCLUDE (file_name, line_no), 'file' AS source FROM ({LOAD_PRICES})
        UNION ALL SELECT *, 'download' FROM ({DOWNLOADED_BARS})
    ) AS bar
    WHERE coalesce(open, high, low, close, volume) IS NOT NULL
      AND (ticker NOT IN (SELECT ticker FROM price_bars) OR EXISTS (
          FROM selections WHERE selections.ticker = bar.ticker
          AND date BETWEEN coalesce(start_date, date) AND coalesce(end_date, date)))
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY source DESC) = 1
), silver AS MATERIALIZED ({build_silver_sql("FROM bronze")})
SELECT bronze.*, silver.daily_return_pct, rsi_14, target_up_tomorrow, total_days
FROM bronze LEFT JOIN silver USING (ticker, date)
LEFT JOIN ({build_features_sql("FROM silver")}) USING (ticker, date)
LEFT JOIN ({build_summary_sql("FROM silver")}) USING (ticker)
"""

GOLD_INCREMENTAL = f"""
WITH earlier AS MATERIALIZED ({FEATURES}), later AS MATERIALIZED ({build_features_sql(build_trend_sql(MERGED_BARS))})
SELECT changed.*, if(earlier.close IS NULL, 'inserted', 'updated') AS change,
       earlier.target_up_tomorrow AS previous_target
FROM (FROM later EXCEPT FROM earlier) AS changed LEFT JOIN earlier USING (ticker, date)
UNION ALL
SELECT *, 'deleted', target_up_tomorrow FROM earlier ANTI JOIN later USING (ticker, date)
"""

ROW_COUNTS = f"""
WITH holdout AS MATERIALIZED ({HOLDOUT})
SELECT 'raw' AS stage, count(*) AS row_count, count(DISTINCT ticker) AS ticker_count FROM price_bars
UNION ALL SELECT 'bronze', count(*), count(DISTINCT ticker) FROM ({LOADED_BARS})
UNION ALL SELECT 'silver', count(*), count(DISTINCT ticker) FROM ({TREND})
UNION ALL SELECT 'summary', count(*), count(DISTINCT ticker) FROM ({SUMMARY})
UNION ALL SELECT 'features', count(*), count(DISTINCT ticker) FROM ({FEATURES})
UNION ALL SELECT 'complete', count(*), count(DISTINCT ticker) FROM holdout
UNION ALL SELECT 'train', count(*), count(DISTINCT ticker) FROM holdout WHERE split = 'train'
UNION ALL SELECT 'test', count(*), count(DISTINCT ticker) FROM holdout WHERE split = 'test'
"""
