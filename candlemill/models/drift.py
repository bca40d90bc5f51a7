"""Feature drift detection against the model's training distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.models.dataset import FEATURES, TRAIN
from candlemill.operators.quantiles import build_quantile_bins
from candlemill.sources.scratch import materialize

NUM_BINS = 10

# The fraction used for empty bins, and the conventional PSI threshold above which a feature has drifted.
MIN_BIN_FRACTION = 0.0001
PSI_THRESHOLD = 0.25


def _bin_edges(baseline_df: DataFrame, row_count: int) -> DataFrame:
    """Compute the exact inner decile edges per feature. A value's bin index is the number of edges it exceeds."""
    bins_df = build_quantile_bins(
        baseline_df,
        "value",
        ["feature"],
        [edge / NUM_BINS for edge in range(1, NUM_BINS)],
    )
    ranks = F.explode(
        F.lit([-(-edge * row_count // NUM_BINS) for edge in range(1, NUM_BINS)])
    )
    edges_df = bins_df.withColumn("rank", ranks).filter(
        "rank > rows_before AND rank <= rows_before + row_count"
    )
    return edges_df.groupBy("feature").agg(F.collect_list("min_value").alias("edges"))


def feature_drift(df: DataFrame, threshold: float = PSI_THRESHOLD) -> DataFrame:
    """Compute the population stability index ``psi`` per feature and month, from a date split's ``cut_date`` on.

    Compares each month's distribution with the training set's, binned by training deciles.
    Returns no rows if the training set is empty.
    """
    is_baseline = F.col("split") == TRAIN
    filtered_df = df.filter(is_baseline | (F.col("date") >= F.col("cut_date")))
    dated_df = filtered_df.withColumn(
        "month_start", F.when(~is_baseline, F.trunc("date", "month"))
    )
    long_df = dated_df.unpivot("month_start", FEATURES, "feature", "value")
    edges_df = _bin_edges(
        long_df.filter("month_start IS NULL"), df.filter(is_baseline).count()
    )

    bin_index = F.expr(
        " + ".join(f"int(value > edges[{edge}])" for edge in range(NUM_BINS - 1))
    )
    binned_df = long_df.join(F.broadcast(edges_df), "feature").withColumn(
        "bin", bin_index
    )
    bin_fractions = F.array(
        *[
            F.expr(f"greatest(count_if(bin = {i}) / count(*), {MIN_BIN_FRACTION}D)")
            for i in range(NUM_BINS)
        ]
    )
    by_month = binned_df.groupBy("feature", "month_start")
    histograms_df = materialize(
        by_month.agg(F.count("*").alias("row_count"), bin_fractions.alias("shares"))
    )

    baseline_df = histograms_df.filter("month_start IS NULL").selectExpr(
        "feature", "shares AS usual"
    )
    psi_sql = "aggregate(zip_with(shares, usual, (p, q) -> (p - q) * ln(p / q)), 0D, (total, term) -> total + term) AS psi"
    joined_df = histograms_df.filter("month_start IS NOT NULL").join(
        F.broadcast(baseline_df), "feature"
    )
    return joined_df.selectExpr(
        "feature", "month_start", "row_count", psi_sql
    ).withColumn("drifted", F.col("psi") > threshold)
