"""Trading signals derived from the silver indicators, and their performance metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.columns import ticker_window, stack_rows
from candlemill.functions.numeric import flag, percent_change
from candlemill.operators.indicators import rsi_zone
from candlemill.operators.partitions import repartition_by_ticker
from candlemill.operators.quantiles import exact_medians
from candlemill.operators.silver import moving_averages, sma
from candlemill.schemas import BAR_KEY, RSI_ALERTS
from candlemill.sources.scratch import materialize

# The (fast line, slow line) columns of each crossover signal.
CROSSOVERS = {"sma": ("sma_20", "sma_50"), "macd": ("macd", "macd_signal")}
CROSSOVER_LINES = [line for lines in CROSSOVERS.values() for line in lines]

HORIZONS = (1, 5, 20)
SWEEP_PERIODS = (5, 10, 20, 50, 100, 200)


def crossover_signals(silver: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the bars where a fast line crosses above or below its slow line. Equality alone is not a crossover."""
    direction_cols = {}
    for signal, (fast, slow) in CROSSOVERS.items():
        direction_sql = (
            f"CASE WHEN {fast} > {slow} THEN 'up' WHEN {fast} < {slow} THEN 'down' END"
        )
        direction_cols[f"{signal}_side"] = F.expr(direction_sql)
        direction_cols[f"{signal}_before"] = F.expr(
            f"lag({direction_sql}) IGNORE NULLS"
        ).over(ticker_window())
    signal_cols = [
        {
            "signal": F.lit(signal),
            "direction": f"{signal}_side",
            "before": f"{signal}_before",
        }
        for signal in CROSSOVERS
    ]
    crossovers_df = (
        silver.withColumns(direction_cols)
        .select("*", stack_rows(*signal_cols))
        .filter("direction != before")
    )
    return crossovers_df.select(*BAR_KEY, "signal", "direction", "close", *keep)


def signal_forward_returns(
    silver: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Aggregate forward returns across tickers by crossover signal, direction and horizon (in bars)."""
    future_closes = {
        f"close_in_{horizon}": F.lead("close", horizon).over(ticker_window())
        for horizon in horizons
    }
    events_df = crossover_signals(
        silver.withColumns(future_closes), keep=list(future_closes)
    ).filter("close > 0")
    forward_returns = stack_rows(
        *[
            {
                "horizon": F.lit(horizon),
                "return_pct": percent_change(f"close_in_{horizon}", "close"),
            }
            for horizon in horizons
        ]
    )
    returns_df = materialize(
        events_df.select("signal", "direction", forward_returns).filter(
            "return_pct IS NOT NULL"
        )
    )

    group_cols = ["signal", "direction", "horizon"]
    means_df = returns_df.groupBy(*group_cols).agg(
        F.count("*").alias("event_count"),
        F.avg("return_pct").alias("mean_return_pct"),
        F.avg(flag(F.col("return_pct") > 0)).alias("up_share"),
    )
    medians_df = exact_medians(
        returns_df, "return_pct", group_cols, "median_return_pct"
    )
    return means_df.join(medians_df, group_cols).select(
        *group_cols, "event_count", "mean_return_pct", "median_return_pct", "up_share"
    )


def crossover_backtest(silver: DataFrame) -> DataFrame:
    """Backtest, per ticker and signal, a strategy that is long only while the fast line is above the slow line.

    A position opens at one close and earns the return to the next, with no transaction costs. Non-positive closes
    are not tradable and are skipped. ``hold_return_pct`` is the buy-and-hold return.
    """
    backtest_cols = {"growth": F.lead("close").over(ticker_window()) / F.col("close")}
    for signal, (fast, slow) in CROSSOVERS.items():
        backtest_cols[f"{signal}_held"] = is_long = F.col(fast) > F.col(slow)
        backtest_cols[f"{signal}_before"] = F.lag(is_long, default=False).over(
            ticker_window()
        )
    signal_cols = [
        {"signal": F.lit(name), "held": f"{name}_held", "before": f"{name}_before"}
        for name in CROSSOVERS
    ]
    positions_df = (
        silver.filter("close > 0")
        .withColumns(backtest_cols)
        .filter("growth IS NOT NULL")
        .select("*", stack_rows(*signal_cols))
    )
    return positions_df.groupBy("ticker", "signal").agg(
        F.count("*").alias("total_days"),
        F.count_if("held").alias("days_held"),
        F.expr("count_if(held AND NOT before) AS trades"),
        ((F.product(F.expr("if(held, growth, 1)")) - 1) * 100).alias(
            "signal_return_pct"
        ),
        ((F.product("growth") - 1) * 100).alias("hold_return_pct"),
    )


def _with_zone_entries(silver: DataFrame) -> DataFrame:
    """Add the RSI ``zone``, ``previous_rsi`` and an ``enters`` flag for bars that move into a new zone."""
    zones_df = silver.withColumns(
        {"zone": rsi_zone(), "previous_rsi": F.lag("rsi_14").over(ticker_window())}
    )
    return zones_df.withColumn(
        "enters", F.isnotnull("zone") & ~F.equal_null("zone", rsi_zone("previous_rsi"))
    )


def rsi_alerts(silver: DataFrame) -> DataFrame:
    """Return the bars where a ticker's RSI enters the overbought or oversold zone."""
    return (
        _with_zone_entries(repartition_by_ticker(silver))
        .filter("enters")
        .select(*RSI_ALERTS.names)
    )


def rsi_episodes(silver: DataFrame) -> DataFrame:
    """Return one row per run of a ticker's consecutive bars in the same RSI zone."""
    cumulative_window = ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    episode_bars_df = _with_zone_entries(silver).withColumns(
        {
            "episode": F.count_if("enters").over(cumulative_window),
            "is_last": F.isnull(F.lead("date").over(ticker_window())),
        }
    )
    episodes_df = (
        episode_bars_df.filter("zone IS NOT NULL")
        .groupBy("ticker", "episode", "zone")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("bar_count"),
            F.expr("if(zone = 'overbought', max(rsi_14), min(rsi_14)) AS extreme_rsi"),
            F.bool_or("is_last").alias("ongoing"),
        )
    )
    return episodes_df.select(
        "ticker",
        "start_date",
        "end_date",
        "zone",
        "bar_count",
        "extreme_rsi",
        "ongoing",
    )


def volume_spikes(silver: DataFrame, factor: float = 3, warm_up: int = 20) -> DataFrame:
    """Return the bars whose volume is at least ``factor`` times the average volume as of the previous bar."""
    with_baseline_df = silver.withColumns(
        {
            "usual_volume": F.lag("avg_volume_20d").over(ticker_window()),
            "bars_seen": F.row_number().over(ticker_window()),
        }
    )
    baseline = F.col("usual_volume")
    spikes_df = with_baseline_df.filter(
        (F.col("bars_seen") > warm_up)
        & (baseline > 0)
        & (F.col("volume") >= baseline * factor)
    )
    return spikes_df.selectExpr(
        *BAR_KEY,
        "volume",
        "usual_volume",
        "volume / usual_volume AS volume_ratio",
        "daily_return_pct",
    )


def sma_period_sweep(
    silver: DataFrame, periods: Sequence[int] = SWEEP_PERIODS
) -> DataFrame:
    """Compute, per ticker and SMA period, the hit rate of ``close > SMA`` in predicting the next bar's direction.

    Only bars with a full SMA window and a next bar are evaluated.
    """
    labeled_df = silver.select(
        *BAR_KEY,
        "close",
        F.row_number().over(ticker_window()).alias("bars_seen"),
        (F.lead("close").over(ticker_window()) > F.col("close")).alias("rises"),
    )
    sma_specs = [sma(period) for period in periods]
    stacked_smas = stack_rows(
        *[{"sma_period": F.lit(spec.bars), "average": spec.name} for spec in sma_specs]
    )
    sma_df = moving_averages(labeled_df, *sma_specs).select("*", stacked_smas)
    eligible_df = sma_df.filter("bars_seen >= sma_period AND rises IS NOT NULL")
    is_above_sma = F.col("close") > F.col("average")
    scores_df = eligible_df.groupBy("ticker", "sma_period").agg(
        F.count("*").alias("judged_days"),
        F.count_if(is_above_sma).alias("above_days"),
        F.avg(flag(is_above_sma == F.col("rises"))).alias("hit_rate"),
    )
    rank_window = Window.partitionBy("ticker").orderBy(F.desc("hit_rate"), "sma_period")
    return scores_df.withColumn("is_best", F.row_number().over(rank_window) == 1)
