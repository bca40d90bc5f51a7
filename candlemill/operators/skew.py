"""Data skew helpers that keep a hot key from overloading a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.sources.scratch import materialize

# Maximum number of rows to broadcast, assuming narrow rows.
MAX_BROADCAST_ROWS = 500_000

# Maximum number of rows per key for a single task to process.
MAX_GROUP_ROWS = 200_000

# Target number of requests per replica of a ticker's series, up to MAX_SALT_BUCKETS replicas.
REQUESTS_PER_SALT_BUCKET = 256
MAX_SALT_BUCKETS = 4096

# Only the most requested tickers are salted. Any other accounts for less than 1 / MAX_HOT_TICKERS of the requests.
MAX_HOT_TICKERS = 10_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if the known ``row_count`` is at most ``MAX_BROADCAST_ROWS``."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join, and broadcast it if it is small enough.

    The optimizer estimates an aggregate to be as large as its input. It would only see the actual size after
    starting to shuffle the other side.
    """
    materialized = materialize(df)
    return broadcast_if_small(materialized, materialized.count())


def split_skewed_keys(
    df: DataFrame, key_columns: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows of keys with at most ``max_rows`` rows, and rows of skewed keys (None if none exist)."""
    skewed_keys = materialize(
        df.groupBy(*key_columns).count().filter(F.col("count") > max_rows)
    )
    if not (key_count := skewed_keys.count()):
        return df, None
    lookup = broadcast_if_small(skewed_keys, key_count)
    return df.join(lookup, list(key_columns), "left_anti"), df.join(
        lookup, list(key_columns), "left_semi"
    )


def salted_join_requests(
    series: DataFrame,
    requests: DataFrame,
    request_id_col: str,
    per_lane: int = REQUESTS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join each request to all rows of its ticker, salting the join key for hot tickers.

    The output is far larger than the input, which AQE skew handling doesn't detect. Requests for a hot ticker are
    therefore hashed into salt buckets of about ``per_lane`` requests, and only that ticker's rows are replicated to each.
    """
    request_counts = requests.groupBy("ticker").count()
    hot_tickers = (
        request_counts.filter(F.col("count") > per_lane)
        .orderBy(F.desc("count"), "ticker")
        .limit(MAX_HOT_TICKERS)
    )
    bucket_counts = F.broadcast(
        hot_tickers.selectExpr(
            "ticker", f"least(ceil(count / {per_lane}), {MAX_SALT_BUCKETS}) AS _lanes"
        )
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return df.join(bucket_counts, "ticker", "left").select(
            *df.columns, F.expr(salt_expr).alias("_lane")
        )

    salted_requests = with_salt(
        requests, f"pmod(xxhash64({request_id_col}), coalesce(_lanes, 1))"
    )
    replicated_series = with_salt(
        series.join(request_counts, "ticker", "left_semi"),
        "explode(sequence(0, coalesce(_lanes, 1) - 1))",
    )
    return replicated_series.join(
        salted_requests.hint("merge"), ["ticker", "_lane"]
    ).drop("_lane")
