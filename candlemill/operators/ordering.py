"""Row numbers, running totals and ranks over groups of any size.

A window processes a whole group in one task. These operators range-partition the rows instead,
compute within each partition, and add the totals of the preceding partitions.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.columns import ColumnOrName, as_column, numeric_array_literal
from candlemill.sources.scratch import materialize


def _range_partition_rows(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID ``_slice`` and a ``_serial`` consecutive within it.

    Partition boundaries come from a sample, so the result is materialized before anything is derived from them.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )


def _partition_offset(partitioned: DataFrame, amount: Column, base: Column) -> Column:
    """Return the total ``amount`` of all preceding partitions, minus the ``base`` aggregate of the row's partition."""
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(F.sum(amount), base).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    running_total = 0
    for partition_id, partition_total, partition_base in partition_stats:
        offsets[partition_id] = running_total - partition_base
        running_total += partition_total
    return numeric_array_literal(offsets, "bigint")[F.col("_slice")]


def with_position(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort by ``order_by``, which must have no ties, and add a 1-based global ``position``."""
    partitioned = _range_partition_rows(df, order_by)
    position = (
        _partition_offset(partitioned, F.lit(1), F.min("_serial"))
        + F.col("_serial")
        + 1
    )
    return partitioned.select(*df.columns, position.alias("position"))


def with_total_before(
    df: DataFrame,
    amount: ColumnOrName,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive running total of an integer ``amount`` per ``by`` group. ``order_by`` must have no ties."""
    partitioned = _range_partition_rows(
        df.withColumn("_amount", F.zeroifnull(amount)), [*by, *order_by]
    )
    partition_key = [*by, "_slice"]

    def sum_preceding(group_cols: Sequence[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*group_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum("_amount").over(window), F.lit(0))

    summed = partitioned.withColumn("_within", sum_preceding(partition_key, "_serial"))
    if by:
        totals = partitioned.groupBy(*partition_key).agg(
            F.sum("_amount").alias("_amount")
        )
        summed = summed.join(
            totals.select(
                *partition_key, sum_preceding(by, "_slice").alias("_carried")
            ),
            partition_key,
        )
    else:
        summed = summed.withColumn(
            "_carried", _partition_offset(partitioned, F.col("_amount"), F.lit(0))
        )
    return summed.select(
        *df.columns, (F.col("_carried") + F.col("_within")).alias(output_col)
    )


def with_count_below(
    df: DataFrame, value: ColumnOrName, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the number of rows in the same ``by`` group with a strictly smaller value.

    Rows with a null value are dropped. ``df`` is read twice.
    """
    non_null = df.withColumn("_value", as_column(value)).filter(
        F.col("_value").isNotNull()
    )
    value_counts = non_null.groupBy(*by, "_value").agg(F.count("*").alias("_ties"))
    ranked = with_total_before(value_counts, "_ties", ["_value"], output_col, by)
    return non_null.join(ranked, [*by, "_value"]).select(*df.columns, output_col)


def get_bar_key_at(bars: DataFrame, position: int) -> tuple[str, dt.date]:
    """Return the (ticker, date) key at a 1-based position in key order, using per-ticker counts to avoid a full sort."""
    ticker_counts = bars.groupBy("ticker").agg(F.count("*").alias("size"))
    offsets = with_total_before(ticker_counts, "size", ["ticker"], "before")
    ticker, ticker_offset = (
        offsets.filter(F.col("before") < position)
        .agg(F.max("ticker"), F.max("before"))
        .first()
    )
    dates = bars.filter(F.col("ticker") == ticker).select("date").orderBy("date")
    return ticker, dates.offset(position - ticker_offset - 1).first()["date"]
