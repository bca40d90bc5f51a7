"""Dashboard queries, evaluated for all stored selections in one batch."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import dashboard
from candlemill.operators.summary import gold_ticker_summary
from candlemill.plans import inputs
from candlemill.schemas import BAR_VALUES
from candlemill.sources.warehouse import Warehouse


def _load_selection_rows(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    selections = inputs.read_landed(spark, data_dir, "selections")
    return dashboard.compute_selection_rows(
        inputs.bars(spark, data_dir), selections, columns
    )


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted tickers and allowed date range for the dashboard filters."""
    return dashboard.filter_options(inputs.silver(spark, data_dir))


def period_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each selection's latest price, return, volatility and mean volume from the silver table."""
    silver = inputs.create_silver_warehouse(spark, data_dir).silver.read()
    selections = inputs.read_landed(spark, data_dir, "selections")
    return dashboard.selection_kpis(silver, selections)


def format_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each selection's four KPIs as display strings."""
    bars = inputs.bars(spark, data_dir)
    selections = inputs.read_landed(spark, data_dir, "selections")

    def compute_kpis(distinct_selections: DataFrame) -> DataFrame:
        return dashboard.period_kpis(
            dashboard.compute_selection_rows(
                bars, distinct_selections, ["close", "volume", "daily_return_pct"]
            )
        )

    return dashboard.format_kpis(
        dashboard.compute_per_distinct_selection(selections, compute_kpis)
    )


def period_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last OHLCV bar of each selection."""
    return dashboard.period_endpoints(
        _load_selection_rows(spark, data_dir, *BAR_VALUES)
    )


def price_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the close and its 20- and 50-day moving averages for each selection."""
    return dashboard.price_trend_series(
        _load_selection_rows(spark, data_dir, "close", "sma_20", "sma_50")
    )


def rsi_zone_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selection's RSI series, labelled overbought, oversold or neutral."""
    return dashboard.rsi_zone_series(_load_selection_rows(spark, data_dir, "rsi_14"))


def macd_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MACD line, signal and histogram for each selection."""
    return dashboard.macd_series(
        _load_selection_rows(spark, data_dir, "macd", "macd_signal", "macd_hist")
    )


def return_vs_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's mean daily return and volatility from the gold summary table."""
    summary_table = Warehouse.scratch(spark).summary
    summary_table.replace(
        gold_ticker_summary(
            inputs.silver(spark, data_dir, "close", "volume", "daily_return_pct")
        )
    )
    return dashboard.return_vs_volatility(summary_table.read())
