"""Rolling statistics over each ticker's bars, at a cost that barely grows with the window size.

Spark recomputes a sliding window frame for every row. Subtracting cumulative sums would avoid that, but
a single outlier would then cause precision loss in all later rows. These operators only sum values that lie
inside the window.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

SERIES_WINDOW_SPEC = "PARTITION BY ticker ORDER BY date"

# Maximum sliding frame size. Longer sums are built from partial sums of this many bars.
STRIDE = 10


def _with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        "*", *[f"{sql} AS {name}" for name, sql in expressions.items()]
    )


def with_trailing_means(
    df: DataFrame, mean_specs: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Add trailing means, ignoring nulls. ``mean_specs`` maps each output column to (input column, window size)."""
    window_exprs, lag_exprs, mean_cols = {}, {}, []
    for output_col, (value_col, window_size) in mean_specs.items():
        terms = []
        for offset in range(0, window_size, STRIDE):
            chunk_size = min(STRIDE, window_size - offset)
            partial_sum_col = f"_{value_col}_sum_{chunk_size}"
            window_exprs[partial_sum_col] = (
                f"sum(coalesce(double({value_col}), 0)) OVER ({SERIES_WINDOW_SPEC} ROWS {chunk_size - 1} PRECEDING)"
            )
            if offset:
                lag_exprs[f"{partial_sum_col}_{offset}"] = (
                    f"lag({partial_sum_col}, {offset}, 0) OVER ({SERIES_WINDOW_SPEC})"
                )
            terms.append(f"{partial_sum_col}_{offset}" if offset else partial_sum_col)
        count_col = f"_{value_col}_seen"
        window_exprs[count_col] = (
            f"count({value_col}) OVER ({SERIES_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"
        )
        lag_exprs[f"{count_col}_{window_size}"] = (
            f"lag({count_col}, {window_size}, 0) OVER ({SERIES_WINDOW_SPEC})"
        )
        mean_cols.append(
            F.expr(
                f"try_divide({' + '.join(terms)}, {count_col} - {count_col}_{window_size}) AS {output_col}"
            )
        )
    return (
        _with_sql_columns(_with_sql_columns(df, window_exprs), lag_exprs).select(
            *df.columns, *mean_cols
        )
        if mean_specs
        else df
    )


def with_trailing_deviation(
    df: DataFrame, value_col: str, window_days: int, output_col: str, count_col: str
) -> DataFrame:
    """Add a column's sample standard deviation and non-null count over the trailing ``window_days`` days.

    Dates are bucketed into periods of that length. A row's window is then a prefix of its own period plus a suffix
    of the previous one, and both are running aggregates. To allow this, every row is duplicated into the next period.
    """
    duplicated_df = df.selectExpr("*", "explode(array(0, 1)) AS _echo").withColumns(
        {
            "_lap": F.expr(f"floor(unix_date(date) / {window_days}) + _echo"),
            "_day": F.expr(f"pmod(unix_date(date), {window_days})"),
        }
    )
    frames = {
        "own": (f"if(_echo = 0, {value_col}, NULL)", "_day RANGE UNBOUNDED PRECEDING"),
        "old": (
            f"if(_echo = 1, {value_col}, NULL)",
            "_day DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
        ),
    }
    partial_aggs = {
        f"_{period}_{agg_func}": f"{agg_func}({value_sql}) OVER (PARTITION BY ticker, _lap ORDER BY {frame})"
        for period, (value_sql, frame) in frames.items()
        for agg_func in ("count", "avg", "var_pop", "min", "max")
    }
    # Merge the partial aggregates with the parallel variance formula of Chan, Golub and LeVeque (1983).
    count_sql = "(_own_count + _old_count)"
    sum_squares_sql = f"""coalesce(_own_count * _own_var_pop, 0) + coalesce(_old_count * _old_var_pop, 0)
        + coalesce(try_divide(pow(_own_avg - _old_avg, 2) * _own_count * _old_count, {count_sql}), 0)"""
    stddev_sql = f"""CASE WHEN {count_sql} < 2 THEN NULL
        WHEN least(_own_min, _old_min) = greatest(_own_max, _old_max) THEN 0
        ELSE sqrt(({sum_squares_sql}) / ({count_sql} - 1)) END"""
    result_cols = [
        F.expr(stddev_sql).alias(output_col),
        F.expr(count_sql).alias(count_col),
    ]
    return (
        _with_sql_columns(duplicated_df, partial_aggs)
        .filter("_echo = 0")
        .select(*df.columns, *result_cols)
    )


def with_trailing_top_n(
    df: DataFrame,
    value_col: str,
    window: WindowSpec,
    window_size: int,
    n: int,
    output_col: str,
) -> DataFrame:
    """Add the ``n`` largest values of the ``window_size`` rows ending at each row; null until the window is full.

    The window grows one prime factor at a time by merging the top values of smaller windows, so 250 rows need
    seventeen short arrays instead of a full sort.
    """
    df, current_size = df.withColumn(output_col, F.array(value_col)), 1
    while current_size < window_size:
        factor = next(
            factor
            for factor in range(2, window_size + 1)
            if window_size // current_size % factor == 0
        )
        merged = F.concat(
            output_col,
            *[
                F.lag(output_col, step * current_size).over(window)
                for step in range(1, factor)
            ],
        )
        df, current_size = (
            df.withColumn(output_col, F.slice(F.sort_array(merged, asc=False), 1, n)),
            current_size * factor,
        )
    return df
