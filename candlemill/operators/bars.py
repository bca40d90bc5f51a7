"""Casting, deduplicating, unioning, sorting and resampling daily bars."""

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.columns import alias_columns, stack_rows
from candlemill.functions.numeric import finite_or_null, percent_change
from candlemill.operators.ordering import with_position
from candlemill.schemas import BAR_KEY, BAR_VALUES, BARS, PRICES

GRAINS = ("week", "month")


def conform_prices(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select and cast the seven bar columns in order, followed by ``keep``. NaN and infinite prices become null."""
    return df.select(
        F.col("date").cast("date"),
        F.col("ticker").cast("string"),
        *[finite_or_null(price).alias(price) for price in PRICES],
        F.col("volume").try_cast("bigint"),
        *keep,
    )


def add_load_timestamp(bars: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Add a constant ``loaded_at`` column set to ``at``, defaulting to the query execution time."""
    loaded_at = (
        F.localtimestamp()
        if at is None
        else F.lit(at.isoformat()).cast("timestamp_ntz")
    )
    return bars.withColumn("loaded_at", loaded_at)


def get_latest_bars(loads: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Deduplicate to the latest loaded bar per ticker and date, conformed to the bar schema, plus any ``extra_aggs``.

    Rows that tie on ``loaded_at`` are exact duplicates, so each column can be aggregated independently without
    mixing versions. That keeps this a hash aggregate, which collapses frequently reloaded bars before the
    shuffle and lets unused columns be pruned from the scan.
    """
    latest_values = {name: F.max_by(name, "loaded_at") for name in BAR_VALUES}
    latest_df = loads.groupBy(*BAR_KEY).agg(
        *alias_columns(latest_values, loaded_at=F.max("loaded_at"), **extra_aggs)
    )
    return conform_prices(latest_df, keep=["loaded_at", *extra_aggs])


def get_latest_bars_with_version_count(loads: DataFrame) -> DataFrame:
    """Return ``get_latest_bars`` with a ``versions`` column counting each bar's distinct loads."""
    return get_latest_bars(loads, versions=F.count_distinct("loaded_at"))


def drop_unpriced_bars(bars: DataFrame) -> DataFrame:
    """Drop bars with a null close."""
    return bars.filter(F.col("close").isNotNull())


def sort_panel(bars: DataFrame, sort_cols: Sequence[str] = BAR_KEY) -> DataFrame:
    """Sort rows globally across partitions and prepend a 1-based ``position`` column."""
    return with_position(bars, sort_cols).select("position", *bars.columns)


def union_panels(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Union bars from named sources and count the sources that contain each ticker and date."""
    source_dfs = [
        bars.select(F.lit(source).alias("source"), *BARS.names)
        for source, bars in panels.items()
    ]
    source_count = F.count("*").over(Window.partitionBy(*BAR_KEY)).cast("int")
    return reduce(DataFrame.unionByName, source_dfs).withColumn(
        "source_count", source_count
    )


def resample_bars(bars: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Resample priced bars to weeks (starting Monday), months, quarters or years, with period returns."""
    periods = stack_rows(
        *[
            {"grain": F.lit(grain), "period_start": F.trunc("date", grain)}
            for grain in grains
        ]
    )
    aggs = alias_columns(
        open=F.min_by("open", F.when(F.col("open").isNotNull(), F.col("date"))),
        high=F.max("high"),
        low=F.min("low"),
        close=F.max_by("close", "date"),
        volume=F.try_sum("volume"),
        bar_count=F.count("*"),
    )
    # Repartition by ticker so the aggregate and the window share a single shuffle.
    partitioned_df = drop_unpriced_bars(bars).repartition("ticker")
    resampled_df = (
        partitioned_df.select("*", periods)
        .groupBy("ticker", "grain", "period_start")
        .agg(*aggs)
    )
    prev_close = F.lag("close").over(
        Window.partitionBy("ticker", "grain").orderBy("period_start")
    )
    return resampled_df.withColumn("return_pct", percent_change("close", prev_close))
