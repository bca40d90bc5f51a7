"""Locality-sensitive hashing (LSH) of return series, so that correlated series are likely to share a bucket.

Correlation is computed over two tickers' common days only, so series are hashed per *frame*, a set of days.
Every half-year is a frame. A sparsely traded ticker also defines frames from its own trading days, over
proportionally longer periods, and all tickers are hashed on those too. Tickers with the same trading schedule share
frames, so the cost scales with the number of schedules rather than the number of sparsely traded tickers.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.matrices import to_matrix
from candlemill.functions.packed import pack_series_column
from candlemill.sources.scratch import materialize

PERIOD_DAYS = 182
PERIOD_SESSIONS = 126

# MinHash signature size. Trading schedules with the same signature are treated as identical.
SCHEDULE_SAMPLES = 3

# Target bucket size, and the minimum number of hyperplanes per hash table regardless of the ticker count.
BUCKET_SIZE = 256
MIN_PLANES = 4

# Probability that a pair at the correlation threshold shares no bucket: per period, and over half an average history.
PERIOD_MISS_RATE = 0.3
OVERALL_MISS_RATE = 0.01

BUCKET_KEY = ["frame", "table", "code"]


def choose_lsh_params(
    num_tickers: int,
    avg_series_length: float,
    threshold: float,
    bucket_size: int = BUCKET_SIZE,
) -> tuple[int, int]:
    """Return the number of hash tables and of random hyperplanes per table for the given market size.

    Two centred series fall on the same side of a random hyperplane with probability 1 - angle / pi
    (Charikar, 2002). More hyperplanes keep the buckets small, and more tables restore recall.
    """
    num_planes = max(
        MIN_PLANES, math.ceil(math.log2(max(1, num_tickers / bucket_size)))
    )
    table_miss_rate = max(
        OVERALL_MISS_RATE, 1 - (1 - math.acos(threshold) / math.pi) ** num_planes
    )
    shared_periods = max(1, avg_series_length / PERIOD_SESSIONS / 2)
    max_miss_rate = min(PERIOD_MISS_RATE, OVERALL_MISS_RATE ** (1 / shared_periods))
    return math.ceil(math.log(max_miss_rate, table_miss_rate)), num_planes


def _compute_bucket_codes(
    returns: pa.Array, num_tables: int, num_planes: int, seed: int
) -> pa.Array:
    num_slots = (pc.max(pc.struct_field(returns.flatten(), "day")).as_py() or 0) + 1
    matrix = to_matrix(returns, np.arange(num_slots))
    centred = np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))
    sign_bits = (
        centred
        @ np.random.default_rng(seed).standard_normal(
            (num_slots, num_tables * num_planes)
        )
        > 0
    )
    codes = sign_bits.reshape(len(returns) * num_tables, num_planes) @ (
        1 << np.arange(num_planes)
    )
    return pa.ListArray.from_arrays(
        np.arange(0, len(codes) + 1, num_tables, dtype=np.int32), codes
    )


def _assign_lsh_buckets(
    returns_df: DataFrame, num_tables: int, num_planes: int, seed: int
) -> DataFrame:
    """Return one row per ticker, ``frame`` and hash ``table``, with the packed ``returns`` and bucket ``code``."""

    @F.arrow_udf("array<bigint>")
    def bucket_codes_udf(returns: pa.Array) -> pa.Array:
        return _compute_bucket_codes(returns, num_tables, num_planes, seed)

    returns_agg = F.expr(
        "collect_list(named_struct('day', slot, 'value', value)) AS returns"
    )
    frame_series_df = returns_df.groupBy("ticker", "frame").agg(returns_agg)
    hashed_df = materialize(
        frame_series_df.withColumns(
            {
                "codes": bucket_codes_udf("returns"),
                "returns": pack_series_column("returns"),
            }
        )
    )
    return hashed_df.selectExpr(
        "ticker", "frame", "returns", "posexplode(codes) AS (table, code)"
    )


def _build_sparse_ticker_frames(series_df: DataFrame) -> DataFrame:
    """Return the ``frame`` ID and trading ``days`` for each period of each sparsely traded ticker."""
    expected_sessions_sql = f"(array_max(returns.day) - array_min(returns.day) + 1) * {PERIOD_SESSIONS / PERIOD_DAYS}D"
    sparse_df = series_df.withColumn(
        "doublings", F.expr(f"int(rint(log2({expected_sessions_sql} / size(returns))))")
    ).filter("doublings > 0")
    period = F.expr(f"floor(day / shiftleft({PERIOD_DAYS}L, doublings)) AS period")
    days_df = sparse_df.select(
        "ticker", "doublings", F.explode("returns.day").alias("day")
    )
    periods_df = days_df.groupBy("ticker", "doublings", period).agg(
        F.collect_list("day").alias("days")
    )
    minhash_sql = f"slice(array_sort(transform(days, day -> xxhash64(day))), 1, {SCHEDULE_SAMPLES})"
    return materialize(
        periods_df.selectExpr(
            "ticker", f"xxhash64(doublings, period, {minhash_sql}) AS frame", "days"
        )
    )


def bucket_returns(
    series_df: DataFrame, threshold: float, bucket_size: int, seed: int
) -> DataFrame:
    """Assign series to LSH buckets: one row per ``BUCKET_KEY`` and ``ticker``, with its ``returns`` in that frame."""
    num_tickers, avg_series_length = series_df.agg(
        F.count("*"), F.zeroifnull(F.avg(F.size("returns")))
    ).first()
    returns_df = series_df.select("ticker", F.inline("returns"))
    period_returns_df = returns_df.selectExpr(
        "*", f"floor(day / {PERIOD_DAYS}) AS frame", f"pmod(day, {PERIOD_DAYS}) AS slot"
    )
    period_buckets_df = _assign_lsh_buckets(
        period_returns_df,
        *choose_lsh_params(num_tickers, avg_series_length, threshold, bucket_size),
        seed,
    )

    sparse_frames_df = _build_sparse_ticker_frames(series_df)
    slot = F.row_number().over(Window.partitionBy("frame").orderBy("day")) - 1
    frame_days_df = (
        sparse_frames_df.select("frame", F.explode("days").alias("day"))
        .distinct()
        .withColumn("slot", slot)
    )
    frame_returns_df = returns_df.join(frame_days_df, "day")
    frame_buckets_df = _assign_lsh_buckets(
        frame_returns_df,
        *choose_lsh_params(num_tickers, PERIOD_SESSIONS, threshold, bucket_size),
        seed,
    )
    sparse_bucket_keys_df = frame_buckets_df.join(
        sparse_frames_df, ["ticker", "frame"], "left_semi"
    ).select(*BUCKET_KEY)
    return period_buckets_df.unionByName(
        frame_buckets_df.join(sparse_bucket_keys_df, BUCKET_KEY, "left_semi")
    )
