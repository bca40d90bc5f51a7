"""DuckDB SQL for the queries in ``analytics``."""

from candlemill.plans.inputs_sql import (
    SERIES_WINDOW,
    FEATURES,
    PRICED_BARS,
    RETURNS,
    SILVER,
    TREND,
    correlation,
)

CROSSOVER_SIGNALS = f"""
WITH silver AS MATERIALIZED ({SILVER}), sides AS (
    SELECT ticker, date, 'sma' AS signal, if(sma_20 > sma_50, 'up', 'down') AS direction, close
    FROM silver WHERE sma_20 != sma_50
    UNION ALL
    SELECT ticker, date, 'macd', if(macd > macd_signal, 'up', 'down'), close FROM silver WHERE macd != macd_signal
)
SELECT * FROM sides QUALIFY direction != lag(direction) OVER (PARTITION BY ticker, signal ORDER BY date)
"""

SIGNAL_FORWARD_RETURNS = f"""
WITH numbered AS MATERIALIZED (
    SELECT ticker, date, close, row_number() OVER series AS n FROM ({PRICED_BARS}) {SERIES_WINDOW}
), events AS (
    SELECT ticker, signal, direction, close, n, unnest([1, 5, 20]) AS horizon
    FROM ({CROSSOVER_SIGNALS}) JOIN numbered USING (ticker, date, close) WHERE close > 0
), outcomes AS (
    SELECT signal, direction, horizon, (later.close - events.close) / events.close * 100 AS return_pct
    FROM events JOIN numbered AS later ON later.ticker = events.ticker AND later.n = events.n + horizon
)
SELECT signal, direction, horizon, count(*) AS event_count, avg(return_pct) AS mean_return_pct,
       median(return_pct) AS median_return_pct, avg(if(return_pct > 0, 1, 0)) AS up_share
FROM outcomes GROUP BY ALL
"""

CROSSOVER_BACKTEST = f"""
WITH days AS (
    SELECT *, lead(close) OVER by_signal / close AS growth, lag(held, 1, false) OVER by_signal AS held_before
    FROM (
        SELECT ticker, date, close, unnest(['sma', 'macd']) AS signal,
               unnest([sma_20 > sma_50, macd > macd_signal]) AS held
        FROM ({SILVER}) WHERE close > 0
    )
    WINDOW by_signal AS (PARTITION BY ticker, signal ORDER BY date)
)
SELECT ticker, signal, count(*) AS total_days, count(*) FILTER (held) AS days_held,
       count(*) FILTER (held AND NOT held_before) AS trades,
       (exp(sum(if(held, ln(growth), 0))) - 1) * 100 AS signal_return_pct,
       (exp(sum(ln(growth))) - 1) * 100 AS hold_return_pct
FROM days WHERE growth IS NOT NULL GROUP BY ticker, signal
"""

RSI_ZONE = (
    "CASE WHEN rsi_14 > 70 THEN 'overbought' WHEN rsi_14 < 30 THEN 'oversold' END"
)

RSI_EPISODES = f"""
WITH zoned AS (
    SELECT ticker, date, rsi_14, {RSI_ZONE} AS zone, row_number() OVER series AS n,
           lead(date) OVER series IS NULL AS is_last
    FROM ({SILVER}) {SERIES_WINDOW}
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, zone, count(*) AS bar_count,
       if(zone = 'overbought', max(rsi_14), min(rsi_14)) AS extreme_rsi, bool_or(is_last) AS ongoing
FROM (SELECT *, n - row_number() OVER (PARTITION BY ticker, zone ORDER BY date) AS run FROM zoned)
WHERE zone IS NOT NULL GROUP BY ticker, zone, run
"""

VOLUME_SPIKES = f"""
SELECT ticker, date, volume, lag(avg_volume_20d) OVER series AS usual_volume,
       volume / usual_volume AS volume_ratio, daily_return_pct
FROM ({TREND}) {SERIES_WINDOW}
QUALIFY row_number() OVER series > 20 AND usual_volume > 0 AND volume >= 3 * usual_volume
"""

SMA_PREDICTIONS = " UNION ALL ".join(
    f"""(SELECT ticker, {n} AS sma_period, close > round(avg(close) OVER (series ROWS {n - 1} PRECEDING), 4) AS above,
                lead(close) OVER series > close AS rises
         FROM priced {SERIES_WINDOW} QUALIFY row_number() OVER series >= {n} AND rises IS NOT NULL)"""
    for n in (5, 10, 20, 50, 100, 200)
)

SMA_PERIOD_SWEEP = f"""
WITH priced AS MATERIALIZED ({PRICED_BARS})
SELECT ticker, sma_period, count(*) AS judged_days, count(*) FILTER (above) AS above_days,
       count(*) FILTER (above = rises) / count(*) AS hit_rate,
       row_number() OVER (PARTITION BY ticker ORDER BY hit_rate DESC, sma_period) = 1 AS is_best
FROM ({SMA_PREDICTIONS}) GROUP BY ticker, sma_period
"""

LATEST_SCREENER = f"""
SELECT ticker, date, close, daily_return_pct, rsi_14, macd_hist,
       CASE WHEN close > sma_20 AND sma_20 > sma_50 THEN 'up'
            WHEN close < sma_20 AND sma_20 < sma_50 THEN 'down' ELSE 'mixed' END AS trend,
       max(close) OVER weeks AS high_52w, min(close) OVER weeks AS low_52w,
       (max(date) OVER () - date)::INT AS stale_days
FROM ({SILVER}) WINDOW weeks AS (PARTITION BY ticker ORDER BY date RANGE INTERVAL 363 DAYS PRECEDING)
QUALIFY date = max(date) OVER (PARTITION BY ticker)
"""

DAILY_TOP_MOVERS = f"""
SELECT date, if(daily_return_pct > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY date, side ORDER BY abs(daily_return_pct) DESC, ticker))::INT AS place,
       ticker, close, daily_return_pct
FROM ({TREND}) WHERE daily_return_pct != 0 QUALIFY place <= 10
"""

MARKET_BREADTH = f"""
SELECT *, (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS advance_decline_line
FROM (
    SELECT date, count(*) AS ticker_count, count(*) FILTER (daily_return_pct > 0) AS advancers,
           count(*) FILTER (daily_return_pct < 0) AS decliners, avg(above_sma20::DOUBLE) AS above_sma20_share,
           avg(above_sma50::DOUBLE) AS above_sma50_share, median(daily_return_pct) AS median_return_pct
    FROM ({FEATURES}) GROUP BY date
)
"""

YEARLY_PERFORMANCE_RANKS = f"""
WITH ranked AS MATERIALIZED (
    SELECT *, rank() OVER (PARTITION BY year ORDER BY return_per_risk DESC) AS place
    FROM (
        SELECT year(date)::INT AS year, ticker, count(*) AS total_days, avg(daily_return_pct) AS avg_daily_return,
               stddev_samp(daily_return_pct) AS volatility,
               round(avg_daily_return / volatility, 6) + 0 AS return_per_risk
        FROM ({RETURNS}) GROUP BY 1, 2 HAVING count(*) >= 20 AND count(DISTINCT daily_return_pct) > 1
    )
)
SELECT ranked.*, previous.place AS previous_place
FROM ranked LEFT JOIN ranked AS previous ON previous.ticker = ranked.ticker AND previous.year = ranked.year - 1
"""

ROLLING_VOLATILITY = f"""
SELECT ticker, date, stddev_samp(daily_return_pct) OVER (series ROWS 19 PRECEDING) AS volatility_20,
       stddev_samp(daily_return_pct) OVER (series RANGE INTERVAL 364 DAYS PRECEDING) AS volatility_1y,
       count(daily_return_pct) OVER (series RANGE INTERVAL 364 DAYS PRECEDING) AS returns_1y
FROM ({TREND}) {SERIES_WINDOW}
"""

MAX_DRAWDOWN = f"""
WITH falls AS MATERIALIZED (
    SELECT ticker, date, close, max(close) OVER series AS peak, (peak - close) / peak * 100 AS drawdown
    FROM ({PRICED_BARS}) WHERE close > 0 {SERIES_WINDOW}
), worst AS (
    SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown DESC, date) = 1
)
SELECT ticker, worst.drawdown AS max_drawdown_pct,
       min(falls.date) FILTER (worst.drawdown > 0 AND falls.close = worst.peak) AS peak_date,
       min(worst.date) FILTER (worst.drawdown > 0) AS trough_date,
       min(falls.date) FILTER (worst.drawdown > 0 AND falls.date > worst.date AND falls.close >= worst.peak)
           AS recovery_date
FROM worst JOIN falls USING (ticker) GROUP BY ticker, worst.drawdown
"""

BENCHMARK_BETA = f"""
WITH returns AS MATERIALIZED ({RETURNS})
SELECT ticker, count(*) AS common_days, if(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS alpha, {correlation("x", "y")} AS correlation
FROM (SELECT ticker, date, daily_return_pct AS y FROM returns)
JOIN (SELECT date, daily_return_pct AS x FROM returns WHERE ticker = 'MKTFUND') USING (date)
GROUP BY ticker HAVING count(*) >= 2
"""

PAIR_CORRELATIONS = f"""
WITH returns AS MATERIALIZED ({RETURNS})
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS common_days,
       {correlation("a.daily_return_pct", "b.daily_return_pct")} AS correlation
FROM returns AS a JOIN returns AS b ON a.date = b.date AND a.ticker != b.ticker
GROUP BY ALL HAVING count(*) >= 60
"""

MEMBERS = "SELECT DISTINCT watchlist_id, unnest(tickers) AS ticker FROM watchlists"

WATCHLIST_CORRELATIONS = f"""
SELECT a.watchlist_id, pair.*
FROM ({MEMBERS}) AS a
JOIN ({MEMBERS}) AS b ON a.watchlist_id = b.watchlist_id AND a.ticker < b.ticker
JOIN ({PAIR_CORRELATIONS}) AS pair ON ticker_a = a.ticker AND ticker_b = b.ticker
"""

WATCHLIST_PERFORMANCE = f"""
WITH held AS MATERIALIZED (SELECT *, year(date)::INT AS year FROM ({MEMBERS}) JOIN ({RETURNS}) USING (ticker))
SELECT watchlist_id, year, member_count, count(*) AS total_days, avg(return_pct) AS avg_daily_return,
       min(return_pct) AS worst_day_pct, max(return_pct) AS best_day_pct, stddev_samp(return_pct) AS volatility
FROM (SELECT watchlist_id, year, date, avg(daily_return_pct) AS return_pct FROM held GROUP BY ALL)
JOIN (SELECT watchlist_id, year, count(DISTINCT ticker) AS member_count FROM held GROUP BY ALL)
     USING (watchlist_id, year)
GROUP BY ALL
"""

WATCHLIST_VALUE_AT_RISK = f"""
WITH losses AS (
    SELECT watchlist_id, date, -avg(daily_return_pct) AS loss
    FROM ({MEMBERS}) JOIN ({RETURNS}) USING (ticker) GROUP BY ALL
), history AS (
    SELECT *, list_reverse_sort(list(loss) OVER past) AS worst FROM losses
    WINDOW past AS (PARTITION BY watchlist_id ORDER BY date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING)
)
SELECT watchlist_id, date, worst[3] AS var_pct, list_avg(worst[1:3]) AS shortfall_pct,
       loss - var_pct > 1e-9 AS breach, if(breach, loss - var_pct, 0) AS excess_loss_pct
FROM history WHERE len(worst) = 250
"""

CORRELATION_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT ticker_a, ticker_b FROM ({PAIR_CORRELATIONS}) WHERE correlation >= 0.8
), reach(ticker, reached) AS (
    SELECT DISTINCT ticker, ticker FROM ({RETURNS})
    UNION
    SELECT ticker, ticker_b FROM reach JOIN links ON ticker_a = reached
)
SELECT ticker, min(reached) AS group_ticker, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE ticker_a = ticker) AS link_count
FROM reach GROUP BY ticker
"""

# Exact reference result for the approximate, hash-based search for similar tickers.
NEAREST_PEERS = f"""
SELECT ticker_a AS ticker, ticker_b AS peer,
       (row_number() OVER (PARTITION BY ticker_a ORDER BY correlation DESC, ticker_b))::INT AS place,
       common_days, correlation
FROM ({PAIR_CORRELATIONS}) WHERE correlation >= 0.7 QUALIFY place <= 5
"""
