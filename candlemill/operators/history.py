"""Version history of restated bars, and point-in-time returns.

Both need every version of a bar, and the number of versions is unbounded. Skewed keys with too many rows for one
task are detected first and handled by a more expensive plan that distributes them across tasks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.columns import alias_columns
from candlemill.functions.numeric import finite_or_null, percent_change
from candlemill.operators.bars import conform_prices, get_latest_bars
from candlemill.operators.ordering import with_position
from candlemill.operators.silver import daily_return_pct
from candlemill.operators.skew import MAX_GROUP_ROWS, split_skewed_keys
from candlemill.schemas import (
    BAR_HISTORY,
    BAR_KEY,
    BAR_VALUES,
    DATE,
    DOUBLE,
    build_schema,
)
from candlemill.sources.scratch import materialize


def _build_history_with_window(versions: DataFrame) -> DataFrame:
    window = Window.partitionBy(*BAR_KEY).orderBy("valid_from")
    values = F.struct(*BAR_VALUES)
    changes = versions.withColumn(
        "same", values.eqNullSafe(F.lag(values).over(window))
    ).filter("NOT same")
    return changes.withColumns(
        {
            "version": F.row_number().over(window).cast("bigint"),
            "valid_to": F.lead("valid_from").over(window),
        }
    )


def _build_history_with_self_join(versions: DataFrame) -> DataFrame:
    """Build the version history without a window, finding adjacent rows by a self-join on global position."""
    order_by = [*BAR_KEY, "valid_from"]
    join_key = [*BAR_KEY, "position"]
    values = F.struct(*BAR_VALUES)

    numbered = with_position(versions.distinct(), order_by)
    previous = numbered.select(
        *BAR_KEY, *alias_columns(position=F.col("position") + 1, previous=values)
    )
    changed = numbered.join(previous, join_key, "left").filter(
        ~values.eqNullSafe(F.col("previous"))
    )

    changes = with_position(changed.select(*versions.columns), order_by)
    next_versions = changes.select(
        *BAR_KEY, *alias_columns(position=F.col("position") - 1, valid_to="valid_from")
    )
    start_positions = changes.groupBy(*BAR_KEY).agg(F.min("position").alias("start"))
    history = changes.join(next_versions, join_key, "left").join(
        start_positions, BAR_KEY
    )
    return history.withColumn("version", F.col("position") - F.col("start") + 1)


def bar_version_history(
    loads: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history: each bar version that differs from the previous one, with its validity period."""
    versions = conform_prices(loads, keep=["loaded_at"]).withColumnRenamed(
        "loaded_at", "valid_from"
    )
    non_skewed, skewed = split_skewed_keys(versions, BAR_KEY, max_group_rows)
    history = _build_history_with_window(non_skewed).select(*BAR_HISTORY.names)
    if skewed is None:
        return history
    return history.unionByName(
        _build_history_with_self_join(skewed).select(*BAR_HISTORY.names)
    )


def _get_first_known_closes(loads: DataFrame) -> DataFrame:
    """Return the latest version of each bar that ever had a close, with its first close and when that was loaded."""
    priced_at = F.when(finite_or_null("close").isNotNull(), F.col("loaded_at"))
    bars = get_latest_bars(
        loads, known_at=F.min(priced_at), close_then=F.min_by("close", priced_at)
    )
    return bars.filter("known_at IS NOT NULL")


def _select_close_versions(loads: DataFrame) -> DataFrame:
    return loads.select(*BAR_KEY, "loaded_at", finite_or_null("close").alias("close"))


def _prune_superseded_closes(loads: DataFrame) -> DataFrame:
    """Keep each bar's latest version per load day and interval between the ticker's ``known_at`` timestamps.

    The dropped versions were never current at any ``known_at``. The output size is bounded by the number of
    calendar days rather than the number of loads.
    """
    by_day = _get_first_known_closes(loads).groupBy(
        "ticker", F.to_date("known_at").alias("load_day")
    )
    as_of_times = materialize(by_day.agg(F.collect_set("known_at").alias("moments")))
    versions = (
        _select_close_versions(loads)
        .withColumn("load_day", F.to_date("loaded_at"))
        .join(as_of_times, ["ticker", "load_day"], "left")
        .withColumn(
            "moments_passed",
            F.expr("size(filter(moments, moment -> moment < loaded_at))"),
        )
    )
    latest_aggs = alias_columns(
        loaded_at=F.max("loaded_at"), close=F.max_by("close", "loaded_at")
    )
    return (
        versions.groupBy(*BAR_KEY, "load_day", "moments_passed")
        .agg(*latest_aggs)
        .drop("load_day", "moments_passed")
    )


def _get_close_availability_changes(closes: DataFrame) -> DataFrame:
    """Keep the versions where a bar gains or loses its close. These determine which dates had one at any time."""
    has_close = F.col("close").isNotNull()
    had_close = F.lag(has_close, default=False).over(
        Window.partitionBy(*BAR_KEY).orderBy("loaded_at")
    )
    return (
        closes.withColumn("turns", has_close != had_close).filter("turns").drop("turns")
    )


def _append_previous_close(bars: pa.Table, closes: pa.Table) -> pa.Table:
    """For one ticker, append the most recent earlier close and its date, as of each bar's ``known_at``."""
    closes = closes.sort_by([("date", "ascending"), ("loaded_at", "ascending")])
    dates, date_codes = np.unique(closes["date"].to_numpy(), return_inverse=True)
    times, time_codes = np.unique(closes["loaded_at"].to_numpy(), return_inverse=True)
    sort_keys = date_codes * len(times) + time_codes
    has_close = closes["close"].is_valid().to_numpy()

    as_of_idx = np.searchsorted(times, bars["known_at"].to_numpy())
    date_idx = np.searchsorted(dates, bars["date"].to_numpy()) - 1
    match_idx = np.full(bars.num_rows, -1)
    # Vectorized backward search, one date per iteration. Most bars match on the first iteration.
    while (pending := np.flatnonzero((match_idx < 0) & (date_idx >= 0))).size:
        version_idx = (
            np.searchsorted(
                sort_keys,
                date_idx[pending] * len(times) + as_of_idx[pending],
                side="right",
            )
            - 1
        )
        match_idx[pending] = np.where(
            (date_codes[version_idx] == date_idx[pending]) & has_close[version_idx],
            version_idx,
            -1,
        )
        date_idx[pending] -= 1

    previous = closes.take(pa.array(match_idx, mask=match_idx < 0))
    return bars.append_column("previous_date", previous["date"]).append_column(
        "previous_close", previous["close"]
    )


def _with_previous_close(loads: DataFrame, closes: DataFrame) -> DataFrame:
    """Return the loaded bars with their previous date and close, looked up in ``closes`` as of ``known_at``."""
    bars = daily_return_pct(_get_first_known_closes(loads)).select(
        *BAR_KEY,
        "known_at",
        "close_then",
        F.col("daily_return_pct").alias("return_final"),
    )
    schema = build_schema(
        bars.schema.toNullable(), previous_date=DATE, previous_close=DOUBLE
    )
    return (
        bars.groupBy("ticker")
        .cogroup(closes.groupBy("ticker"))
        .applyInArrow(_append_previous_close, schema)
    )


def _with_previous_close_by_date(loads: DataFrame) -> DataFrame:
    """Look up the previous date and close for skewed tickers.

    The per-ticker task finds previous dates from the close availability changes alone. The closes are then joined
    by ticker and date, so nightly full reloads add no rows to that task.
    """
    closes = materialize(_prune_superseded_closes(loads))
    bars = _with_previous_close(loads, _get_close_availability_changes(closes)).drop(
        "previous_close"
    )
    versions = bars.join(
        closes.withColumnRenamed("date", "previous_date"),
        ["ticker", "previous_date"],
        "left",
    )
    visible_loaded_at = F.when(
        F.col("loaded_at") <= F.col("known_at"), F.col("loaded_at")
    )
    return versions.groupBy(*bars.columns).agg(
        F.max_by("close", visible_loaded_at).alias("previous_close")
    )


def point_in_time_returns(
    loads: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute each bar's return as of the time its close first arrived, alongside its final return."""
    non_skewed, skewed = split_skewed_keys(loads, ["ticker"], max_group_rows)
    bars = _with_previous_close(non_skewed, _select_close_versions(non_skewed))
    if skewed is not None:
        bars = bars.unionByName(_with_previous_close_by_date(skewed))
    as_of_return = percent_change("close_then", "previous_close").alias("return_then")
    return bars.select(
        *BAR_KEY,
        "known_at",
        "close_then",
        "previous_date",
        as_of_return,
        "return_final",
    )
