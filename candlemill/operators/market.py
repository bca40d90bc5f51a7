"""Views across all tickers: screener, movers, breadth and yearly ranks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.columns import alias_columns
from candlemill.functions.numeric import round_half_away_from_zero, is_non_constant
from candlemill.operators.ordering import with_count_below, with_total_before
from candlemill.operators.quantiles import exact_medians
from candlemill.operators.silver import rows_with_return
from candlemill.sources.scratch import materialize

SCREENER_VALUES = ["close", "daily_return_pct", "rsi_14", "macd_hist"]
DAYS_IN_52_WEEKS = 364


def latest_screener(silver: DataFrame) -> DataFrame:
    """Return each ticker's latest indicators, trend, 52-week range and days behind the latest market date."""
    last_date = F.max("date").over(Window.partitionBy("ticker"))
    trailing_year = silver.withColumn("age", F.datediff(last_date, "date")).filter(
        F.col("age") < DAYS_IN_52_WEEKS
    )
    latest_values = {
        name: F.max_by(name, "date") for name in [*SCREENER_VALUES, "sma_20", "sma_50"]
    }
    aggs = alias_columns(
        latest_values,
        date=F.max("date"),
        high_52w=F.max("close"),
        low_52w=F.min("close"),
    )
    ticker_stats = materialize(trailing_year.groupBy("ticker").agg(*aggs))

    trend = F.expr("""CASE WHEN close > sma_20 AND sma_20 > sma_50 THEN 'up'
                WHEN close < sma_20 AND sma_20 < sma_50 THEN 'down'
                ELSE 'mixed' END AS trend""")
    stale_days = F.datediff(ticker_stats.agg(F.max("date")).scalar(), "date").alias(
        "stale_days"
    )
    return ticker_stats.select(
        "ticker", "date", *SCREENER_VALUES, trend, "high_52w", "low_52w", stale_days
    )


def daily_top_movers(silver: DataFrame, places: int = 10) -> DataFrame:
    """Return the top gainers and losers for each date. Each task shuffles only its local top ``places``."""
    movers = silver.filter("daily_return_pct != 0").withColumn(
        "side", F.expr("if(daily_return_pct > 0, 'gainer', 'loser')")
    )
    rank_window = Window.partitionBy("date", "side").orderBy(
        F.desc(F.abs("daily_return_pct")), "ticker"
    )
    ranked = movers.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= places
    )
    return ranked.select("date", "side", "place", "ticker", "close", "daily_return_pct")


def market_breadth(features: DataFrame) -> DataFrame:
    """Compute daily advancers, decliners, fraction above each SMA, median return and advance-decline line."""
    inputs = materialize(
        features.select("date", "daily_return_pct", "above_sma20", "above_sma50")
    )
    daily = inputs.groupBy("date").agg(
        F.count("*").alias("ticker_count"),
        F.count_if(F.col("daily_return_pct") > 0).alias("advancers"),
        F.count_if(F.col("daily_return_pct") < 0).alias("decliners"),
        F.avg("above_sma20").alias("above_sma20_share"),
        F.avg("above_sma50").alias("above_sma50_share"),
    )
    net_advances = F.col("advancers") - F.col("decliners")
    medians = exact_medians(inputs, "daily_return_pct", ["date"], "median_return_pct")
    return (
        with_total_before(daily, net_advances, ["date"], "net_before")
        .join(medians, "date", "left")
        .select(
            *daily.columns,
            "median_return_pct",
            (F.col("net_before") + net_advances).alias("advance_decline_line")
        )
    )


def yearly_performance_ranks(silver: DataFrame, min_days: int = 20) -> DataFrame:
    """Rank tickers within each year by mean return per unit of volatility, and add the previous year's rank."""
    yearly = (
        rows_with_return(silver)
        .groupBy(F.year("date").alias("year"), "ticker")
        .agg(
            F.count("*").alias("total_days"),
            F.avg("daily_return_pct").alias("avg_daily_return"),
            F.when(
                is_non_constant("daily_return_pct"), F.stddev_samp("daily_return_pct")
            ).alias("volatility"),
        )
        .filter((F.col("total_days") >= min_days) & F.isnotnull("volatility"))
        .withColumn(
            "return_per_risk",
            round_half_away_from_zero("try_divide(avg_daily_return, volatility)", 6),
        )
    )
    ranked = with_count_below(
        materialize(yearly), -F.col("return_per_risk"), "ahead", by=["year"]
    )
    rank = F.col("ahead") + 1
    prior_year_window = (
        Window.partitionBy("ticker").orderBy("year").rangeBetween(-1, -1)
    )
    return ranked.select(
        *yearly.columns,
        *alias_columns(place=rank, previous_place=F.max(rank).over(prior_year_window))
    )
