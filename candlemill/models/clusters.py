"""Risk profiles from k-means clustering of tickers by return and volatility percentile rank."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.columns import alias_columns
from candlemill.models.boosting import task_count
from candlemill.operators.ordering import with_count_below
from candlemill.sources.scratch import materialize, create_small_df

# Maps each score column to the summary metric it ranks.
SCORES = {"return_score": "avg_daily_return", "risk_score": "volatility"}

MAX_STARTS = 20


def percentile_rank_scores(summary: DataFrame) -> DataFrame:
    """Score each ticker with non-null volatility by the fraction of such tickers strictly below it on each metric."""
    metrics_df = materialize(
        summary.select("ticker", *SCORES.values()).filter("volatility IS NOT NULL")
    )
    long_df = metrics_df.unpivot("ticker", list(SCORES.values()), "measure", "value")
    pct_rank = F.col("below") / max(1, metrics_df.count())
    score_cols = {
        score: F.max(F.when(F.col("measure") == metric, pct_rank))
        for score, metric in SCORES.items()
    }
    return (
        with_count_below(long_df, "value", "below", by=["measure"])
        .groupBy("ticker")
        .agg(*alias_columns(score_cols))
    )


def _assign_converged_labels(
    scores_df: DataFrame, clusters: int, seed: int
) -> DataFrame:
    """Add a converged k-means cluster ``label``, so that each ticker is closest to its own cluster's centroid."""
    distinct_df = scores_df.groupBy(*SCORES).agg(F.count("*").alias("tickers"))
    num_points = distinct_df.count()
    if num_points <= clusters:
        return scores_df.withColumn("label", F.xxhash64(*SCORES))

    # Initial centroids are sampled by position, so partitioning and row order must depend only on the data.
    partitioned_df = distinct_df.repartition(
        task_count(num_points), F.xxhash64(*SCORES)
    ).sortWithinPartitions(*SCORES)
    assembler = VectorAssembler(inputCols=list(SCORES), outputCol="features")
    points_df = materialize(assembler.transform(partitioned_df))
    estimator = KMeans(
        k=clusters,
        predictionCol="label",
        weightCol="tickers",
        initMode="random",
        tol=1e-10,
        maxIter=10_000,
    )
    # In rare cases k-means leaves a cluster empty, so retry with a different seed.
    for attempt in range(MAX_STARTS):
        model = estimator.setSeed(seed + attempt).fit(points_df)
        if all(model.summary.clusterSizes):
            return model.transform(assembler.transform(scores_df)).drop("features")
    raise RuntimeError(
        f"None of {MAX_STARTS} starts of k-means kept {clusters} clusters; ask for fewer."
    )


def risk_return_clusters(
    summary: DataFrame, clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Group tickers into non-empty clusters, assigning each ticker to its nearest centroid.

    Clusters are numbered by ascending risk. Fewer are returned only if there are too few distinct points.
    """
    labelled_df = _assign_converged_labels(
        materialize(percentile_rank_scores(summary)), clusters, seed
    )
    centroids = labelled_df.groupBy("label").avg("return_score", "risk_score").collect()
    centroids_by_risk = sorted(
        centroids, key=lambda centroid: (centroid[2], centroid[1])
    )
    profiles_df = create_small_df(
        summary.sparkSession,
        [
            (cluster_id, *centroid)
            for cluster_id, centroid in enumerate(centroids_by_risk, start=1)
        ],
        "cluster int, label bigint, center_return double, center_risk double",
    )
    return labelled_df.join(F.broadcast(profiles_df), "label").drop("label")
