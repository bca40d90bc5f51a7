"""Streaming queries that monitor the live feed without modifying bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.columns import alias_columns
from candlemill.functions.numeric import finite_or_null, percent_change
from candlemill.operators.bars import get_latest_bars
from candlemill.operators.changes import UPDATED, filter_matching_rows
from candlemill.schemas import BAR_KEY, RESTATEMENT_ALERTS
from candlemill.sources.warehouse import Warehouse
from candlemill.streaming.runner import TableStream


def detect_restatements(
    updates: DataFrame, bars: DataFrame, min_change_pct: float = 1.0
) -> DataFrame:
    """Return distinct updates that null out a positive close in ``bars`` or change it by over ``min_change_pct``."""
    matched_bars = filter_matching_rows(bars, updates, BAR_KEY)
    stored_closes = matched_bars.filter("close > 0").select(
        *BAR_KEY, *alias_columns(stored_close="close", stored_at="loaded_at")
    )
    new_closes = updates.select(
        *BAR_KEY, "loaded_at", finite_or_null("close").alias("new_close")
    ).distinct()
    joined_df = new_closes.join(stored_closes, BAR_KEY).filter("loaded_at > stored_at")
    return (
        joined_df.withColumn("change_pct", percent_change("new_close", "stored_close"))
        .filter(F.isnull("new_close") | (F.abs("change_pct") > min_change_pct))
        .select(*RESTATEMENT_ALERTS.names)
    )


def restatement_alert_stream(
    updates: DataFrame,
    warehouse: Warehouse,
    baseline_bars: DataFrame,
    min_change_pct: float = 1.0,
) -> TableStream:
    """Append one alert per restatement of a bar in ``baseline_bars``, ignoring redeliveries however late they arrive.

    The baseline is deduplicated and stored once, and each micro-batch reads only the partitions that cover its bars.
    """
    alerts = warehouse.restatement_alerts
    baseline_table = warehouse.watched_bars
    baseline_table.replace(get_latest_bars(baseline_bars))

    def merge_batch(batch_df: DataFrame) -> None:
        alerts.insert_unseen(
            detect_restatements(
                batch_df, baseline_table.read_periods_of(batch_df), min_change_pct
            )
        )

    return TableStream(updates, merge_batch, warehouse.stream_progress(alerts.name))


def hourly_loads(updates: DataFrame) -> DataFrame:
    """Aggregate the row count, missing closes, late rows and maximum lag per ingestion hour."""
    lag_days = F.datediff(F.to_date("loaded_at"), "date")
    metrics = {
        "row_count": F.count("*"),
        "missing_close": F.count_if(finite_or_null("close").isNull()),
        "late_rows": F.count_if(lag_days > 0),
        "max_lag_days": F.max(lag_days),
    }
    hourly_df = updates.groupBy(F.window("loaded_at", "1 hour")).agg(
        *alias_columns(metrics)
    )
    return hourly_df.select(F.col("window.start").alias("hour_start"), *metrics)


def load_monitor_stream(updates: DataFrame, warehouse: Warehouse) -> TableStream:
    """Maintain the hourly ingestion metrics. State is only one row per hour, so windows are never evicted."""
    metrics_table = warehouse.hourly_loads

    def merge_batch(batch_df: DataFrame) -> None:
        metrics_table.merge(batch_df.withColumn("change", F.lit(UPDATED)))

    return TableStream(
        hourly_loads(updates),
        merge_batch,
        warehouse.stream_progress(metrics_table.name),
    )
