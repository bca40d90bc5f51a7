"""The market factor: the first principal component of the tickers' standardised returns.

For the date-by-ticker matrix Z, Z'Z grows quadratically with the ticker count and is never materialized. ZZ' has
the same largest eigenvalue, and its eigenvector has only one entry per date. A block Krylov method finds that
eigenvector in a few distributed passes, each of which multiplies ZZ' by a block of vectors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.matrices import to_matrix
from candlemill.operators.tiles import (
    BLOCK_SIZE,
    MIN_COMMON_DAYS,
    collect_return_series,
)
from candlemill.sources.scratch import materialize, create_small_df

LOADINGS_SCHEMA = (
    "ticker string, total_days bigint, loading double, explained_share double"
)

VECTORS_PER_PASS = 16
TOLERANCE = 1e-8


def _standardise_batches(
    batches: Iterator[pa.RecordBatch], days: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each block of tickers with its standardised returns (its rows of Z')."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_SIZE):
            block = batch.slice(start, BLOCK_SIZE)
            matrix = to_matrix(block["returns"], days)
            centred = matrix - np.nanmean(matrix, axis=1, keepdims=True)
            yield block, np.nan_to_num(
                centred / np.nanstd(matrix, axis=1, ddof=1, keepdims=True)
            )


def _multiply(
    series_df: DataFrame, days: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Multiply ZZ' by ``vectors``. Each task computes a partial product for its tickers, summed in one shuffle."""
    vector_cols = [f"v{i}" for i in range(vectors.shape[1])]

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(vectors)
        for _, z_scores in _standardise_batches(batches, days):
            product += z_scores.T @ (z_scores @ vectors)
        yield pa.record_batch([days, *product.T], names=["day", *vector_cols])

    partials_df = series_df.mapInArrow(
        compute_partial_product,
        ", ".join(["day int", *[f"{name} double" for name in vector_cols]]),
    )
    return np.array(sorted(partials_df.groupBy("day").sum(*vector_cols).collect()))[
        :, 1:
    ]


def _leading_eigenpair(
    series_df: DataFrame, days: np.ndarray, seed: int
) -> tuple[float, np.ndarray]:
    basis = np.empty((len(days), 0))
    products = np.empty((len(days), 0))
    krylov_block = np.random.default_rng(seed).standard_normal(
        (len(days), VECTORS_PER_PASS)
    )
    while True:
        directions = np.linalg.qr(np.hstack([basis, krylov_block])).Q[
            :, basis.shape[1] :
        ]
        krylov_block = _multiply(series_df, days, directions)
        basis = np.hstack([basis, directions])
        products = np.hstack([products, krylov_block])
        ritz_values, ritz_coeffs = np.linalg.eigh(basis.T @ products)
        eigenvalue = ritz_values[-1]
        eigenvector = basis @ ritz_coeffs[:, -1]
        # The eigenvector error is roughly the residual divided by the eigengap, unless the top two eigenvalues tie.
        eigengap = max(eigenvalue - ritz_values[-2], 1e-4 * eigenvalue)
        residual = np.linalg.norm(
            products @ ritz_coeffs[:, -1] - eigenvalue * eigenvector
        )
        if residual <= TOLERANCE * eigengap or basis.shape[1] == len(days):
            return float(eigenvalue), eigenvector


def market_factor_loadings(
    silver: DataFrame, min_days: int = MIN_COMMON_DAYS, seed: int = 42
) -> DataFrame:
    """Compute each ticker's ``loading`` on the market factor, and the factor's explained variance ratio.

    The loadings have unit norm and a non-negative sum. Missing returns are imputed with the ticker's mean.
    """
    is_eligible = f"size(returns) >= {min_days} AND array_min(returns.value) < array_max(returns.value)"
    series_df = materialize(collect_return_series(silver).filter(is_eligible))
    day_counts = sorted(
        series_df.select(F.explode("returns.day").alias("day"))
        .groupBy("day")
        .count()
        .collect()
    )
    if not day_counts:
        return create_small_df(silver.sparkSession, [], LOADINGS_SCHEMA)
    days = np.array([day for day, _ in day_counts], np.int32)
    eigenvalue, eigenvector = _leading_eigenpair(series_df, days, seed)

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, z_scores in _standardise_batches(batches, days):
            yield block.drop_columns("returns").append_column(
                "loading", pa.array(z_scores @ eigenvector / np.sqrt(eigenvalue))
            )

    counted_df = series_df.withColumn("total_days", F.size("returns").cast("bigint"))
    loadings_df = materialize(
        counted_df.mapInArrow(
            compute_loadings, "ticker string, total_days bigint, loading double"
        )
    )
    # A standardised series of n values has a sum of squares of n - 1.
    loading_sum, total_variance = loadings_df.agg(
        F.sum("loading"), F.sum(F.col("total_days") - 1)
    ).first()
    signed_loading = F.col("loading") * (-1 if loading_sum < 0 else 1)
    return loadings_df.withColumns(
        {
            "loading": signed_loading,
            "explained_share": F.lit(eigenvalue / total_variance),
        }
    )
