"""Pre-training diagnostics of how the features relate to each other and to the label."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numeric import is_non_constant
from candlemill.models.dataset import FEATURES
from candlemill.operators.features import LABEL
from candlemill.operators.quantiles import build_quantile_bins
from candlemill.sources.scratch import materialize, create_small_df

CONTINUOUS_FEATURES = [name for name in FEATURES if not name.startswith("above_")]


def indicator_deciles(df: DataFrame) -> DataFrame:
    """Compute the up rate in each exact decile of each continuous feature. Tied values share a decile."""
    materialized_df = materialize(df.select(*CONTINUOUS_FEATURES, LABEL))
    long_df = materialized_df.unpivot(LABEL, CONTINUOUS_FEATURES, "feature", "value")
    bins_df = build_quantile_bins(
        long_df, "value", ["feature"], [i / 10 for i in range(1, 10)], ups=F.sum(LABEL)
    )
    decile = F.expr(
        f"int(10 * rows_before DIV {max(1, materialized_df.count())}) + 1"
    ).alias("decile")
    return bins_df.groupBy("feature", decile).agg(
        F.sum("row_count").alias("row_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        (F.sum("ups") / F.sum("row_count")).alias("up_rate"),
    )


def indicator_correlations(df: DataFrame) -> DataFrame:
    """Compute pairwise correlations of the features and the label in one pass; null if either variable is constant.

    A single aggregate over all pairs would be too wide for code generation. Instead, each variable gets its
    own group and is paired with the next half of the variable list, wrapping around at the end.
    """
    variables = sorted([*FEATURES, LABEL])
    offsets = range(1, len(variables) // 2 + 1)
    rotations = [variables[i:] + variables[:i] for i in range(len(variables))]
    structs_sql = ", ".join(
        f"struct({i} AS at, {', '.join(f'double({names[offset]}) AS x{offset}' for offset in (0, *offsets))})"
        for i, names in enumerate(rotations)
    )
    moments_df = (
        df.selectExpr(f"inline(array({structs_sql}))")
        .groupBy("at")
        .agg(
            F.count("*"),
            F.when(is_non_constant("x0"), F.stddev_pop("x0")),
            *[F.covar_pop("x0", f"x{offset}") for offset in offsets],
        )
    )

    row_count, stddevs, covariances = 0, {}, {}
    for i, row_count, stddev, *group_covs in moments_df.collect():
        stddevs[variables[i]] = stddev
        covariances |= {
            frozenset((variables[i], rotations[i][offset])): group_covs[offset - 1]
            for offset in offsets
        }

    def compute_correlation(a: str, b: str) -> float | None:
        if not (stddevs.get(a) and stddevs.get(b)):
            return None
        return max(
            -1.0, min(1.0, covariances[frozenset((a, b))] / (stddevs[a] * stddevs[b]))
        )

    pairs = [
        (a, b, row_count, compute_correlation(a, b))
        for a, b in combinations(variables, 2)
    ]
    schema = (
        "variable_a string, variable_b string, row_count bigint, correlation double"
    )
    return create_small_df(df.sparkSession, pairs, schema)
