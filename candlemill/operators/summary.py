"""The gold summary: one row per ticker, aggregated over bars with a non-null return."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.columns import alias_columns
from candlemill.functions.numeric import round_half_away_from_zero
from candlemill.operators.silver import rows_with_return

# Returns are stored to a precision of one ten-thousandth of a percent.
RETURN_SCALE = 10_000


def ticker_coverage() -> list[Column]:
    """Return aggregates for the first date, last date and bar count."""
    return alias_columns(
        first_date=F.min("date"), last_date=F.max("date"), total_days=F.count("*")
    )


def price_stats() -> list[Column]:
    """Return aggregates for the minimum, maximum and mean close."""
    return alias_columns(
        {
            f"{stat}_price": round_half_away_from_zero(f"{stat}(close)", 2)
            for stat in ("min", "max", "avg")
        }
    )


def avg_daily_return() -> list[Column]:
    """Compute the mean return. Scaling to integers makes the sum exact, so row order can't affect rounding ties."""
    scaled_mean = round_half_away_from_zero(
        f"avg(rint(daily_return_pct * {RETURN_SCALE}))", 0
    )
    return alias_columns(avg_daily_return=scaled_mean / RETURN_SCALE)


def volatility() -> list[Column]:
    """Compute the sample standard deviation of the returns, not annualised; null for a single return."""
    return alias_columns(
        volatility=round_half_away_from_zero("stddev_samp(daily_return_pct)", 4)
    )


def avg_daily_volume() -> list[Column]:
    """Compute the mean volume per bar. A bar with null volume counts as a day without trades."""
    return alias_columns(
        avg_daily_volume=round_half_away_from_zero("sum(double(volume)) / count(*)", 0)
    )


def summarize(silver: DataFrame, measures: list[Column]) -> DataFrame:
    """Aggregate ``measures`` by ticker. Each ticker's first bar has no return and is excluded from all measures."""
    return rows_with_return(silver).groupBy("ticker").agg(*measures)


def gold_ticker_summary(silver: DataFrame) -> DataFrame:
    """Build the gold summary table."""
    measures = (
        ticker_coverage()
        + price_stats()
        + avg_daily_return()
        + volatility()
        + avg_daily_volume()
    )
    return summarize(silver, measures)


def yearly_moments(silver: DataFrame) -> DataFrame:
    """Compute partial aggregates for the summary per ticker and year, with ``date`` set to the start of the year."""
    measures = alias_columns(
        first_date=F.min("date"),
        last_date=F.max("date"),
        bars=F.count("*"),
        min_close=F.min("close"),
        max_close=F.max("close"),
        close_sum=F.sum("close"),
        return_units=F.sum(F.rint(F.col("daily_return_pct") * RETURN_SCALE)),
        return_variance=F.var_pop("daily_return_pct"),
        volume_sum=F.sum(F.col("volume").cast("double")),
    )
    by_ticker_year = rows_with_return(silver).groupBy(
        "ticker", F.trunc("date", "year").alias("year_start")
    )
    return by_ticker_year.agg(*measures).withColumnRenamed("year_start", "date")


def summarize_yearly_moments(moments: DataFrame) -> DataFrame:
    """Build the gold summary table by merging the partial aggregates from ``yearly_moments``."""
    window = Window.partitionBy("ticker")
    mean_offset = F.col("return_units") / F.col("bars") - F.sum("return_units").over(
        window
    ) / F.sum("bars").over(window)
    measures = alias_columns(
        first_date=F.min("first_date"),
        last_date=F.max("last_date"),
        total_days=F.sum("bars"),
        min_price=round_half_away_from_zero("min(min_close)", 2),
        max_price=round_half_away_from_zero("max(max_close)", 2),
        avg_price=round_half_away_from_zero("sum(close_sum) / sum(bars)", 2),
        avg_daily_return=round_half_away_from_zero("sum(return_units) / sum(bars)", 0)
        / RETURN_SCALE,
        volatility=round_half_away_from_zero(
            "sqrt(try_divide(sum(bars * (return_variance + shift * shift)), sum(bars) - 1))",
            4,
        ),
        avg_daily_volume=round_half_away_from_zero("sum(volume_sum) / sum(bars)", 0),
    )
    return (
        moments.withColumn("shift", mean_offset / RETURN_SCALE)
        .groupBy("ticker")
        .agg(*measures)
    )
