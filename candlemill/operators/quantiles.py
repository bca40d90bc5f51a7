"""Exact order statistics without a full sort or collecting a group into one task.

A mergeable quantile sketch first gives lower and upper bounds for each target rank. Rows outside these
intervals are only counted, and only the distinct values inside them are sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.columns import alias_columns
from candlemill.operators.ordering import with_total_before
from candlemill.operators.skew import (
    MAX_GROUP_ROWS,
    materialize_lookup,
    split_skewed_keys,
)

# An approximate quantile has a relative rank error of at most 1/SKETCH_ACCURACY; the bounds allow twice that.
SKETCH_ACCURACY = 2000
RANK_MARGIN = 2 / SKETCH_ACCURACY


def build_quantile_bins(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    quantiles: Sequence[float],
    **aggregations: Column,
) -> DataFrame:
    """Split each group's non-null values into consecutive bins, with one bin per distinct value near ``quantiles``.

    Each bin has ``min_value``, ``max_value``, ``row_count``, ``rows_before`` and any extra ``aggregations``.
    The row at rank ceil(quantile * group size) shares its bin only with equal values.
    ``df`` is scanned twice.
    """
    non_null_df = df.filter(F.col(value_col).isNotNull())
    bound_quantiles = [
        quantile + margin
        for quantile in quantiles
        for margin in (-RANK_MARGIN, RANK_MARGIN)
    ]
    bounds_df = non_null_df.groupBy(*group_cols).agg(
        F.percentile_approx(value_col, bound_quantiles, SKETCH_ACCURACY).alias("_edges")
    )

    lower_bounds_reached = F.expr(
        " + ".join(
            f"int({value_col} >= _edges[{i}])"
            for i in range(0, len(bound_quantiles), 2)
        )
    )
    upper_bounds_exceeded = F.expr(
        " + ".join(
            f"int({value_col} > _edges[{i}])" for i in range(1, len(bound_quantiles), 2)
        )
    )
    bins_df = (
        non_null_df.join(materialize_lookup(bounds_df), list(group_cols))
        .groupBy(
            *group_cols,
            upper_bounds_exceeded.alias("_stretch"),
            F.when(
                lower_bounds_reached > upper_bounds_exceeded, F.col(value_col)
            ).alias("_exact"),
        )
        .agg(
            *alias_columns(
                min_value=F.min(value_col),
                max_value=F.max(value_col),
                row_count=F.count("*"),
                **aggregations,
            )
        )
        .drop("_stretch", "_exact")
    )
    return with_total_before(
        bins_df, "row_count", ["min_value"], "rows_before", group_cols
    )


def _compute_medians_from_bins(
    df: DataFrame, value_col: str, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    bins_df = build_quantile_bins(df, value_col, group_cols, [0.5])
    group_sizes_df = bins_df.groupBy(*group_cols).agg(F.sum("row_count").alias("size"))

    def get_value_at_rank(rank: Column) -> Column:
        # The upper middle row is in the lower one's bin or first in the next bin, so its value is a bin minimum.
        return F.max(F.when(F.col("rows_before") < rank, F.col("min_value")))

    midpoint = F.col("size") / 2
    median = (
        get_value_at_rank(F.ceil(midpoint)) + get_value_at_rank(F.floor(midpoint) + 1)
    ) / 2
    return (
        bins_df.join(group_sizes_df, list(group_cols))
        .groupBy(*group_cols)
        .agg(median.alias(output_col))
    )


def exact_medians(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    output_col: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute the exact median of each group that has a non-null value. ``df`` is scanned multiple times.

    Spark's ``median`` holds a group's values in memory, so it is only used for groups known to be small.
    """
    non_skewed_df, skewed_df = split_skewed_keys(
        df.filter(F.col(value_col).isNotNull()), group_cols, max_group_rows
    )
    medians_df = non_skewed_df.groupBy(*group_cols).agg(
        F.median(value_col).alias(output_col)
    )
    return (
        medians_df
        if skewed_df is None
        else medians_df.unionByName(
            _compute_medians_from_bins(skewed_df, value_col, group_cols, output_col)
        )
    )
