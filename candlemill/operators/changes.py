"""Change sets: rows marked 'inserted', 'updated' or 'deleted' in a ``change`` column, one per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.columns import ColumnOrName
from candlemill.operators.skew import MAX_BROADCAST_ROWS
from candlemill.sources.scratch import materialize

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "kept"


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` value for each key. Each task shuffles only one row per key."""
    value_cols = [name for name in df.columns if name not in key]
    deduplicated = df.groupBy(*key).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    )
    return deduplicated.select(
        *[name if name in key else f"_winner.{name}" for name in df.columns]
    )


def _split_by_candidate_keys(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that cannot.

    A key set too large to broadcast still has few tickers, and most historical rows fall outside their date ranges.
    """
    if {"ticker", "date"} <= set(keys.columns):
        date_ranges = materialize(
            keys.groupBy("ticker").agg(
                F.min("date").alias("_from"), F.max("date").alias("_to")
            )
        )
        if date_ranges.count() <= MAX_BROADCAST_ROWS:
            joined = df.join(F.broadcast(date_ranges), "ticker", "left")
            in_range = F.expr("(date BETWEEN _from AND _to) IS TRUE")
            return joined.filter(in_range).select(*df.columns), joined.filter(
                ~in_range
            ).select(*df.columns)
    return df, df.limit(0)


def filter_matching_rows(
    stored: DataFrame, incoming: DataFrame, key: list[str]
) -> DataFrame:
    """Return the stored rows whose key appears in ``incoming``.

    A small batch filters the table during the scan. A batch too large to broadcast still has few distinct dates,
    so only the stored rows on those dates and within its per-ticker date ranges are shuffled.
    """
    stored, _ = _split_by_candidate_keys(stored, incoming.select(*key))
    if "date" in key:
        stored = stored.join(
            F.broadcast(incoming.select("date").distinct()), "date", "left_semi"
        )
    return stored.join(incoming.select(*key).distinct(), key, "left_semi")


def filter_newer_rows(
    stored: DataFrame, incoming: DataFrame, key: list[str], order_by: Sequence[str]
) -> DataFrame:
    """Return incoming rows (one per key) that are new or strictly greater than the stored row by ``order_by``."""
    existing = filter_matching_rows(stored, incoming, key).select(
        *key, F.struct(*order_by).alias("_held")
    )
    change_type = F.when(F.col("_held").isNull(), INSERTED).when(
        F.struct(*order_by) > F.col("_held"), UPDATED
    )
    classified = incoming.join(existing, key, "left").select(
        *incoming.columns, change_type.alias("change")
    )
    return classified.filter(F.col("change").isNotNull())


def filter_unseen_rows(
    stored: DataFrame, incoming: DataFrame, key: list[str]
) -> DataFrame:
    """Return incoming rows (one per key) whose key is not stored yet, marked as inserts."""
    return incoming.join(
        filter_matching_rows(stored, incoming, key), key, "left_anti"
    ).withColumn("change", F.lit(INSERTED))


def diff_rows(
    before: DataFrame,
    after: DataFrame,
    key: list[str],
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the change set that turns ``before`` into ``after``, using null-safe comparison.

    Deleted rows keep their old values. ``previous`` maps extra output columns to the columns whose
    old value they hold.
    """
    value_cols = [name for name in before.columns if name not in key]
    struct_sql = f"struct({', '.join(value_cols)})"
    joined = before.selectExpr(*key, f"{struct_sql} AS _old").join(
        after.selectExpr(*key, f"{struct_sql} AS _new"), key, "full"
    )
    return joined.filter("_old IS DISTINCT FROM _new").selectExpr(
        *[
            name if name in key else f"coalesce(_new, _old).{name} AS {name}"
            for name in before.columns
        ],
        f"CASE WHEN _old IS NULL THEN '{INSERTED}' WHEN _new IS NULL THEN '{DELETED}' ELSE '{UPDATED}' END AS change",
        *[f"_old.{column} AS {name}" for name, column in (previous or {}).items()],
    )


def apply_changes(
    df: DataFrame, changes: DataFrame, key: list[str], size: int | None = None
) -> DataFrame:
    """Apply a change set. Only candidate rows are shuffled, or none if its ``size`` is small enough to broadcast."""
    changed_keys = changes.select(*key)
    if size is not None and size <= MAX_BROADCAST_ROWS:
        unchanged = df.join(F.broadcast(changed_keys), key, "left_anti").select(
            *df.columns
        )
    else:
        candidates, out_of_range = _split_by_candidate_keys(df, changed_keys)
        unchanged = out_of_range.unionByName(
            candidates.join(changed_keys, key, "left_anti")
        )
    return unchanged.unionByName(
        changes.filter(F.col("change") != DELETED).select(*df.columns)
    )


def mark_changes(df: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """Add each row's ``change`` type from the change set, defaulting to 'kept'."""
    candidates, out_of_range = _split_by_candidate_keys(df, changes.select(*key))
    marked = candidates.join(changes.select(*key, "change"), key, "left").unionByName(
        out_of_range, allowMissingColumns=True
    )
    return marked.select(
        *df.columns, F.coalesce("change", F.lit(UNCHANGED)).alias("change")
    )
