"""Training data, train/test splits and class weights for the direction model."""

import datetime as dt
import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.columns import alias_columns
from candlemill.operators.features import LABEL, with_features
from candlemill.operators.indicators import INDICATORS
from candlemill.operators.ordering import get_bar_key_at, with_position
from candlemill.operators.partitions import repartition_by_ticker, left_join_by_hash
from candlemill.operators.silver import select_silver_columns, compute_trend_rows
from candlemill.schemas import BAR_KEY
from candlemill.sources.scratch import materialize_columnar

# Input columns of the direction model, in feature vector order.
FEATURES = [
    "daily_return_pct",
    "daily_range",
    "avg_volume_20d",
    "dist_sma20_pct",
    "dist_sma50_pct",
    "above_sma20",
    "above_sma50",
    "rsi_14",
    "macd",
    "macd_signal",
    "macd_hist",
]
TRAINING_COLUMNS = ["date", "ticker", *FEATURES, LABEL]

TRAIN = "train"
TEST = "test"
TEST_FRACTION = 0.2


def drop_unlabelled_rows(features: DataFrame) -> DataFrame:
    """Drop rows with a null label."""
    return features.filter(F.col(LABEL).isNotNull())


def join_indicators(features: DataFrame, silver: DataFrame) -> DataFrame:
    """Left join the RSI and MACD columns onto the gold features; they are null for bars missing from silver."""
    return left_join_by_hash(
        features, silver.select(*BAR_KEY, *INDICATORS), ["date", "ticker"]
    )


def drop_incomplete_rows(
    df: DataFrame, feature_cols: Sequence[str] = tuple(FEATURES)
) -> DataFrame:
    """Drop rows with any missing feature value."""
    return df.dropna(subset=list(feature_cols))


def build_training_rows(features: DataFrame, silver: DataFrame) -> DataFrame:
    """Build complete, labelled training rows from the stored gold features and silver indicators."""
    return drop_incomplete_rows(
        join_indicators(drop_unlabelled_rows(features), silver)
    ).select(*TRAINING_COLUMNS)


def build_training_rows_from_bars(
    bars: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build the training rows directly from bars, with one shuffle and no join.

    ``extra_cols`` may include silver columns, ``next_date`` and ``next_close``.
    """
    return drop_incomplete_rows(
        select_silver_columns(
            with_features(compute_trend_rows(bars)), [*TRAINING_COLUMNS, *extra_cols]
        )
    )


def build_training_rows_from_silver(silver: DataFrame) -> DataFrame:
    """Build the training rows from stored silver alone, sorting each series in partitions sized from the table."""
    return drop_incomplete_rows(with_features(repartition_by_ticker(silver))).select(
        *TRAINING_COLUMNS
    )


def feature_assembler(feature_cols: Sequence[str] = tuple(FEATURES)) -> VectorAssembler:
    """Create the pipeline stage that assembles the unscaled features into the ``features`` vector column."""
    return VectorAssembler(inputCols=list(feature_cols), outputCol="features")


def assemble_features(
    df: DataFrame, feature_cols: Sequence[str] = tuple(FEATURES)
) -> DataFrame:
    """Add the vector column ``features``."""
    return feature_assembler(feature_cols).transform(df)


def held_out(count: int, fraction: float = TEST_FRACTION) -> int:
    """Return ``fraction`` of ``count``, rounded up. Uses exact arithmetic, as floats would round 0.07 * 100 up to 8."""
    return math.ceil(Fraction(str(fraction)) * count)


def holdout_split(df: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add a ``split`` column that holds out exactly the last ``test_fraction`` of rows in ticker and date order.

    This holds out the last tickers, not the latest dates. Each row is compared with the first test row's key,
    which avoids sorting or shuffling the rows.
    """
    df = materialize_columnar(df)
    row_count = df.count()
    is_test = F.lit(False)
    if test_size := held_out(row_count, test_fraction):
        ticker, date = get_bar_key_at(df, row_count - test_size + 1)
        is_test = (F.col("ticker") > ticker) | (
            (F.col("ticker") == ticker) & (F.col("date") >= date)
        )
    return df.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def numbered_holdout_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Add a ``position`` row number and use it to derive the same split as ``holdout_split``."""
    numbered_df = with_position(df, BAR_KEY)
    row_count = numbered_df.count()
    is_test = F.col("position") > row_count - held_out(row_count, test_fraction)
    return numbered_df.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def get_train_test_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets defined by the ``split`` column."""
    return df.filter(F.col("split") == TRAIN), df.filter(F.col("split") == TEST)


def distinct_dates(df: DataFrame) -> list[dt.date]:
    """Return the sorted distinct dates. There is at most one per calendar day, so they are safe to collect."""
    return sorted(row["date"] for row in df.select("date").distinct().collect())


def date_holdout_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Hold out the latest dates for testing. Requires ``next_date``, which is renamed to ``label_date``.

    Rows with an unknown label are marked 'unlabelled'. Rows before ``cut_date`` whose label date is on or
    after it are marked 'purged'.
    """
    dated_df = materialize_columnar(df.withColumnRenamed("next_date", "label_date"))
    dates = distinct_dates(dated_df)
    cutoff = F.lit(dates[-held_out(len(dates), test_fraction)] if dates else None).cast(
        "date"
    )
    split = (
        F.when(F.col("label_date").isNull(), "unlabelled")
        .when(F.col("date") >= cutoff, TEST)
        .when(F.col("label_date") >= cutoff, "purged")
        .otherwise(TRAIN)
    )
    return dated_df.withColumns({"cut_date": cutoff, "split": split})


class ClassBalance(NamedTuple):
    """Row counts for the down (0) and up (1) classes."""

    down_rows: int
    up_rows: int

    @property
    def rows(self) -> int:
        """Total number of labelled rows."""
        return self.down_rows + self.up_rows

    @property
    def has_both(self) -> bool:
        """Whether both classes are present."""
        return self.down_rows > 0 and self.up_rows > 0

    @property
    def ratio(self) -> float | None:
        """Ratio of down rows to up rows, to 2 decimals. Used as the up class weight to balance the classes."""
        return (
            round(100 * self.down_rows / self.up_rows) / 100 if self.up_rows else None
        )

    def columns(self) -> list[Column]:
        """Return both counts and the ratio as literal columns."""
        return alias_columns(
            down_rows=F.lit(self.down_rows).cast("bigint"),
            up_rows=F.lit(self.up_rows).cast("bigint"),
            ratio=F.lit(self.ratio).cast("double"),
        )


def class_balance(train_df: DataFrame) -> ClassBalance:
    """Count the rows in each class."""
    return ClassBalance(
        *train_df.agg(
            F.count_if(F.col(LABEL) == 0), F.count_if(F.col(LABEL) == 1)
        ).first()
    )


def class_weight(up_weight: float | None) -> Column:
    """Return a weight column with ``up_weight`` for up rows and 1 for down rows."""
    return F.when(F.col(LABEL) == 1, F.lit(up_weight).cast("double")).otherwise(1.0)


def add_class_weights(train_df: DataFrame) -> DataFrame:
    """Add the class balance columns and a ``weight`` column that corrects for class imbalance."""
    balance = class_balance(train_df)
    return train_df.select(
        "*", *balance.columns(), class_weight(balance.ratio).alias("weight")
    )
