"""Queries for trading signals, risk and market-wide analytics."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.models import clusters, factor
from candlemill.operators import (
    estimates,
    market,
    risk,
    signals,
    similarity,
    watchlists,
)
from candlemill.operators.features import with_features
from candlemill.operators.summary import gold_ticker_summary
from candlemill.plans import inputs


def crossover_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which the short SMA crosses the long SMA, or MACD crosses its signal line."""
    return signals.crossover_signals(
        inputs.silver(spark, data_dir, "close", *signals.CROSSOVER_LINES)
    )


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forward returns 1, 5 and 20 bars after each type of crossover."""
    return signals.signal_forward_returns(
        inputs.silver(spark, data_dir, "close", *signals.CROSSOVER_LINES)
    )


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each crossover signal on each ticker against buy-and-hold."""
    return signals.crossover_backtest(
        inputs.silver(spark, data_dir, "close", *signals.CROSSOVER_LINES)
    )


def rsi_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive bars in which a ticker stayed overbought or oversold."""
    return signals.rsi_episodes(inputs.silver(spark, data_dir, "rsi_14"))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with at least three times their trailing average volume."""
    silver = inputs.silver(
        spark, data_dir, "volume", "avg_volume_20d", "daily_return_pct"
    )
    return signals.volume_spikes(silver)


def sma_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate which SMA period best predicts the direction of each ticker's next close."""
    return signals.sma_period_sweep(inputs.silver(spark, data_dir, "close"))


def latest_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest indicators, trend, 52-week range and staleness."""
    return market.latest_screener(
        inputs.silver(spark, data_dir, *market.SCREENER_VALUES, "sma_20", "sma_50")
    )


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each day."""
    return market.daily_top_movers(
        inputs.silver(spark, data_dir, "close", "daily_return_pct")
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth metrics across all tickers."""
    silver = inputs.silver(
        spark, data_dir, "close", "daily_return_pct", "sma_20", "sma_50"
    )
    return market.market_breadth(with_features(silver))


def yearly_performance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers within each year by mean return per unit of volatility."""
    return market.yearly_performance_ranks(inputs.load_returns(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's rolling volatility over 20-bar and one-year windows."""
    return risk.rolling_volatility(inputs.load_returns(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum peak-to-trough drawdown."""
    return risk.max_drawdown(inputs.bars(spark, data_dir))


def benchmark_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta, alpha and correlation against the benchmark index fund."""
    return risk.benchmark_beta(inputs.load_returns(spark, data_dir))


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise ticker correlations within each watchlist."""
    watchlists_df = inputs.read_landed(spark, data_dir, "watchlists")
    return watchlists.watchlist_correlations(
        inputs.load_returns(spark, data_dir), watchlists_df
    )


def watchlist_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's equal-weight return and volatility by year."""
    watchlists_df = inputs.read_landed(spark, data_dir, "watchlists")
    return watchlists.watchlist_performance(
        inputs.load_returns(spark, data_dir), watchlists_df
    )


def watchlist_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's daily value at risk and expected shortfall, and flag VaR breaches."""
    watchlists_df = inputs.read_landed(spark, data_dir, "watchlists")
    return watchlists.watchlist_value_at_risk(
        inputs.load_returns(spark, data_dir), watchlists_df
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily return quantiles per ticker, per month and overall."""
    return estimates.approx_return_quantiles(inputs.load_returns(spark, data_dir))


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticker and bar counts per month, per year and overall."""
    return estimates.approx_active_tickers(
        inputs.read_landed(spark, data_dir, "price_bars")
    )


def approx_similar_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's five most correlated peers with an approximate search that avoids comparing all pairs."""
    return similarity.similar_tickers(inputs.load_returns(spark, data_dir))


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers linked directly or transitively by highly correlated returns."""
    return similarity.correlation_groups(inputs.load_returns(spark, data_dir))


def risk_return_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into five risk profiles by mean return and volatility."""
    silver = inputs.silver(spark, data_dir, "close", "volume", "daily_return_pct")
    return clusters.risk_return_clusters(gold_ticker_summary(silver))


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dominant market factor and each ticker's loading on it."""
    return factor.market_factor_loadings(inputs.load_returns(spark, data_dir))
