"""Approximate aggregations using mergeable sketches, which shuffle a summary per group instead of its rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.columns import stack_rows
from candlemill.operators.silver import rows_with_return

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# Maximum rank error of a quantile, as a fraction of the row count.
RANK_ERROR = 0.0005

# 2**14 HyperLogLog registers give distinct counts with a standard error of 0.8 percent.
REGISTER_BITS = 14


def approx_return_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns per ticker, per month and overall."""
    members = {
        "ticker": "ticker",
        "month": F.date_format("date", "yyyy-MM"),
        "all": F.lit("all"),
    }
    scopes = stack_rows(
        *[
            {"scope": F.lit(scope), "member": member}
            for scope, member in members.items()
        ]
    )
    quantiles = F.percentile_approx(
        "daily_return_pct", list(QUANTILES.values()), round(1 / RANK_ERROR)
    )
    return (
        rows_with_return(silver)
        .select("daily_return_pct", scopes)
        .groupBy("scope", "member")
        .agg(F.count("*").alias("row_count"), quantiles.alias("found"))
        .selectExpr(
            "scope",
            "member",
            "row_count",
            *[f"found[{i}] AS {name}" for i, name in enumerate(QUANTILES)],
        )
    )


def approx_active_tickers(loads: DataFrame) -> DataFrame:
    """Count rows and estimate distinct tickers and bars per month, per year and overall, in a single scan."""
    monthly_sketches = loads.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("raw_rows"),
        F.hll_sketch_agg(F.xxhash64("ticker"), REGISTER_BITS).alias("tickers"),
        F.hll_sketch_agg(F.xxhash64("ticker", "date"), REGISTER_BITS).alias("bars"),
    )
    periods = F.expr(
        "explode(array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all'))"
    )
    return (
        monthly_sketches.withColumn("period", periods)
        .groupBy("period")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("ticker_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("bars")).alias("bar_estimate"),
        )
    )
