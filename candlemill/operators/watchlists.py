"""Watchlist analytics: pairwise member correlations, and equal-weight portfolio performance and risk."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.packed import pack_series_column, flatten_series
from candlemill.operators.rolling import with_trailing_top_n
from candlemill.operators.skew import salted_join_requests
from candlemill.operators.tiles import (
    BLOCK_SIZE,
    MIN_COMMON_DAYS,
    correlate_pairs,
    collect_return_series,
)
from candlemill.sources.scratch import materialize

# Larger watchlists are split into parts of about this many members, which are distributed across tasks.
PART_SIZE = 128

# Number of member series aggregated per task. This bounds the daily rows that the task has to sort.
MEMBERS_PER_TASK = 2048

DAILY_TOTALS_SCHEMA = (
    "date array<date>, total array<double>, held array<int>, members array<int>"
)

# A loss must exceed the VaR by more than this, so that floating-point error doesn't count as a breach.
BREACH_TOLERANCE = 1e-9


def watchlist_members(watchlists: DataFrame, part_size: int = PART_SIZE) -> DataFrame:
    """Return one row per watchlist and distinct ticker, with its ``part`` and the watchlist's number of ``parts``."""
    deduplicated = watchlists.selectExpr(
        "watchlist_id", "array_distinct(array_compact(tickers)) AS members"
    )
    members = deduplicated.select(
        "watchlist_id",
        F.ceil(F.size("members") / part_size).alias("parts"),
        F.explode("members").alias("ticker"),
    )
    return members.withColumn("part", F.pmod(F.xxhash64("ticker"), "parts"))


def _pack_return_series(silver: DataFrame, min_days: int = 1) -> DataFrame:
    """Pack each ticker's returns into a single value, keeping tickers with at least ``min_days`` returns."""
    eligible_series = collect_return_series(silver).filter(
        F.size("returns") >= min_days
    )
    return materialize(
        eligible_series.withColumn("returns", pack_series_column("returns"))
    )


def watchlist_correlations(
    silver: DataFrame,
    watchlists: DataFrame,
    min_days: int = MIN_COMMON_DAYS,
    part_size: int = PART_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute the correlation of each pair of watchlist members with at least ``min_days`` return dates in common.

    The output has a row per pair. Pairs are generated from ticker symbols alone, joining part to part, and a pair in
    multiple watchlists is computed once, with the first of them. Watchlists are hashed into batches of about
    ``block_size`` members, so a series is shuffled no more often than it is listed, regardless of market size.
    """
    series = _pack_return_series(silver, min_days)
    members = materialize(
        watchlist_members(watchlists, part_size).join(series, "ticker", "left_semi")
    )
    num_batches = math.ceil((members.agg(F.sum("parts")).first()[0] or 1) / block_size)
    all_parts_expr = "explode(sequence(0, parts - 1))"
    left = members.selectExpr(
        "watchlist_id",
        "ticker AS ticker_a",
        "part AS part_a",
        f"{all_parts_expr} AS part_b",
    )
    right = members.selectExpr(
        "watchlist_id",
        "ticker AS ticker_b",
        "part AS part_b",
        f"{all_parts_expr} AS part_a",
    )
    pair_key = ["ticker_a", "ticker_b"]
    member_pairs = left.join(
        right.hint("merge"), ["watchlist_id", "part_a", "part_b"]
    ).filter("ticker_a < ticker_b")
    batch_id = F.pmod(
        F.xxhash64(
            "watchlist_id", F.least("part_a", "part_b"), F.greatest("part_a", "part_b")
        ),
        num_batches,
    )
    batched_pairs = member_pairs.select(
        "watchlist_id", *pair_key, batch_id.alias("batch")
    )

    distinct_pairs = materialize(
        batched_pairs.groupBy(*pair_key).agg(
            F.min_by("batch", "watchlist_id").alias("batch")
        )
    )
    correlations = correlate_pairs(distinct_pairs, series)
    matched = batched_pairs.join(
        correlations.filter(F.col("common_days") >= min_days), pair_key
    )
    return matched.select("watchlist_id", *pair_key, "common_days", "correlation")


def _aggregate_daily_totals(series: pa.Array) -> pa.StructArray:
    """Aggregate packed series by date into ``DAILY_TOTALS_SCHEMA``.

    Each series is counted in ``members`` once per year, on its first date in that year.
    """
    lengths, days, values = flatten_series(series)
    day_offsets = days - days.min()
    dates = np.arange(days.min(), days.max() + 1).astype("datetime64[D]")
    years = dates.astype("datetime64[Y]").astype(np.int32)[day_offsets]
    is_first_in_year = np.append(True, years[1:] != years[:-1])
    is_first_in_year[lengths.cumsum() - lengths] = True
    return_counts, member_counts = (
        np.bincount(offsets, minlength=len(dates)).astype(np.int32)
        for offsets in (day_offsets, day_offsets[is_first_in_year])
    )
    columns = {
        "date": dates,
        "total": np.bincount(day_offsets, values),
        "held": return_counts,
        "members": member_counts,
    }
    return pa.StructArray.from_arrays(
        [pa.array(column[return_counts > 0]) for column in columns.values()],
        list(columns),
    )


def _compute_equal_weight_returns(
    silver: DataFrame, watchlists: DataFrame, part_size: int
) -> DataFrame:
    """Compute the equal-weight ``return_pct`` per watchlist and date, partitioned by watchlist.

    Each member's series is shuffled as a single packed value and unpacked only in the task that aggregates its part
    of the watchlist. Each part's totals are also shuffled as a single row.
    """
    members = watchlist_members(watchlists, part_size)
    member_series = salted_join_requests(
        _pack_return_series(silver), members, "watchlist_id"
    )
    num_partitions = max(1, math.ceil(members.count() / MEMBERS_PER_TASK))

    @F.arrow_udf(DAILY_TOTALS_SCHEMA)
    def aggregate_parts(parts: pa.Array) -> pa.Array:
        totals = [_aggregate_daily_totals(part.values) for part in parts]
        offsets = np.cumsum([0, *map(len, totals)], dtype=np.int32)
        flat_totals = pa.concat_arrays(totals)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, column)
            for column in flat_totals.flatten()
        ]
        return pa.StructArray.from_arrays(
            list_arrays, [field.name for field in flat_totals.type]
        )

    return (
        member_series.repartition(num_partitions, "watchlist_id", "part")
        .groupBy("watchlist_id", "part")
        .agg(F.sort_array(F.collect_list("returns")).alias("series"))
        .select("watchlist_id", aggregate_parts("series").alias("days"))
        .select("watchlist_id", "days.*")
        .repartition(num_partitions, "watchlist_id")
        .selectExpr("watchlist_id", "inline(arrays_zip(date, total, held, members))")
        .groupBy("watchlist_id", "date")
        .agg(
            F.expr("sum(total) / sum(held) AS return_pct"),
            F.sum("members").alias("members"),
        )
        .withColumn("year", F.year("date"))
    )


def watchlist_performance(
    silver: DataFrame, watchlists: DataFrame, part_size: int = PART_SIZE
) -> DataFrame:
    """Summarize equal-weight daily returns per watchlist and year."""
    daily_returns = _compute_equal_weight_returns(silver, watchlists, part_size)
    return daily_returns.groupBy("watchlist_id", "year").agg(
        F.sum("members").alias("member_count"),
        F.count("*").alias("total_days"),
        F.avg("return_pct").alias("avg_daily_return"),
        F.min("return_pct").alias("worst_day_pct"),
        F.max("return_pct").alias("best_day_pct"),
        F.stddev_samp("return_pct").alias("volatility"),
    )


def watchlist_value_at_risk(
    silver: DataFrame,
    watchlists: DataFrame,
    days: int = 250,
    worst: int = 3,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Compute historical value at risk per watchlist and date from the preceding ``days`` returns, and flag breaches.

    VaR is the minimum of the ``worst`` largest losses, and expected shortfall is their mean. The defaults give
    one-day figures at 99% confidence. Dates with fewer than ``days`` preceding returns are omitted.
    """
    window = Window.partitionBy("watchlist_id").orderBy("date")
    losses = _compute_equal_weight_returns(silver, watchlists, part_size).selectExpr(
        "watchlist_id", "date", "0 - return_pct AS loss"
    )
    tail_losses = with_trailing_top_n(losses, "loss", window, days, worst, "greatest")
    prior_tail_losses = tail_losses.withColumn(
        "greatest", F.lag("greatest").over(window)
    )
    return prior_tail_losses.filter("greatest IS NOT NULL").selectExpr(
        "watchlist_id",
        "date",
        "array_min(greatest) AS var_pct",
        "aggregate(greatest, 0D, (total, each) -> total + each) / size(greatest) AS shortfall_pct",
        f"loss - var_pct > {BREACH_TOLERANCE} AS breach",
        "if(breach, loss - var_pct, 0) AS excess_loss_pct",
    )
