"""Per-ticker risk metrics: rolling volatility, maximum drawdown and market beta."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.columns import alias_columns, ticker_window
from candlemill.functions.numeric import pearson, is_non_constant
from candlemill.operators.rolling import with_trailing_deviation
from candlemill.operators.silver import rows_with_return
from candlemill.schemas import BAR_KEY

BENCHMARK = "MKTFUND"


def rolling_volatility(silver: DataFrame) -> DataFrame:
    """Compute the standard deviation of each ticker's returns over trailing 20-bar and 365-day windows."""
    volatility_20 = F.stddev_samp("daily_return_pct").over(
        ticker_window().rowsBetween(-19, Window.currentRow)
    )
    returns_df = silver.select(
        *BAR_KEY, "daily_return_pct", volatility_20.alias("volatility_20")
    )
    volatility_df = with_trailing_deviation(
        returns_df, "daily_return_pct", 365, "volatility_1y", "returns_1y"
    )
    return volatility_df.drop("daily_return_pct")


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown over positive closes, with its peak, trough and recovery dates."""
    cumulative_window = ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    drawdowns_df = (
        bars.filter("close > 0")
        .select(*BAR_KEY, "close", F.max("close").over(cumulative_window).alias("peak"))
        .withColumn("drawdown", F.expr("(peak - close) / peak * 100"))
    )
    drawdown_sort_key = F.struct(-F.col("drawdown"), "date", "peak", "drawdown")
    with_trough_df = drawdowns_df.withColumn(
        "worst", F.min(drawdown_sort_key).over(Window.partitionBy("ticker"))
    )
    date_predicates = {
        "peak_date": "close = worst.peak",
        "trough_date": "date = worst.date",
        "recovery_date": "date > worst.date AND close >= worst.peak",
    }
    return with_trough_df.groupBy("ticker").agg(
        F.max("drawdown").alias("max_drawdown_pct"),
        *[
            F.expr(
                f"min(date) FILTER (WHERE worst.drawdown > 0 AND {predicate}) AS {name}"
            )
            for name, predicate in date_predicates.items()
        ],
    )


def benchmark_beta(silver: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Fit a least-squares regression of each ticker's returns on the benchmark's, over their common dates."""
    returns_df = rows_with_return(silver).select(
        *BAR_KEY, F.col("daily_return_pct").alias("own")
    )
    # Safe to broadcast: the benchmark has one row per date, so its size is bounded by the calendar.
    benchmark_df = returns_df.filter(F.col("ticker") == benchmark).select(
        "date", F.col("own").alias("market")
    )
    beta = F.when(
        is_non_constant("market"),
        F.try_divide(F.covar_pop("market", "own"), F.var_pop("market")),
    )
    aggregations = alias_columns(
        common_days=F.count("*"),
        beta=beta,
        alpha=F.avg("own") - beta * F.avg("market"),
        correlation=pearson("market", "own"),
    )
    return (
        returns_df.join(F.broadcast(benchmark_df), "date")
        .groupBy("ticker")
        .agg(*aggregations)
        .filter("common_days >= 2")
    )
