"""Gold ML features: the close relative to its moving averages, and the next-day direction label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.columns import ticker_window
from candlemill.functions.numeric import flag, round_half_away_from_zero
from candlemill.operators.bars import drop_unpriced_bars
from candlemill.schemas import ML_FEATURES, NEXT_DAY_LABELS

LABEL = "target_up_tomorrow"
SMA_LENGTHS = (20, 50)


def above_sma(bars: int) -> Column:
    """Build ``above_sma<bars>``: 1 if the close is strictly above the stored SMA, else 0."""
    return flag(F.col("close") > F.col(f"sma_{bars}")).alias(f"above_sma{bars}")


def dist_sma_pct(bars: int) -> Column:
    """Build ``dist_sma<bars>_pct``: the percent distance of the close from the stored SMA."""
    return round_half_away_from_zero(
        f"try_divide(close - sma_{bars}, sma_{bars}) * 100", 4
    ).alias(f"dist_sma{bars}_pct")


def rows_with_sma(silver: DataFrame) -> DataFrame:
    """Drop bars whose ``sma_50`` is null."""
    return silver.filter(F.col("sma_50").isNotNull())


def target_up_tomorrow(
    priced_bars: DataFrame, unknown_as_null: bool = False
) -> DataFrame:
    """Add ``next_date``, ``next_close`` and the label: 1 if the next bar closes strictly higher, else 0.

    A ticker's last bar has no next close. It is labelled 0, or null with ``unknown_as_null``.
    """
    lead_cols = {
        f"next_{name}": F.lead(name).over(ticker_window()) for name in ("date", "close")
    }
    is_up = F.col("next_close") > F.col("close")
    return priced_bars.withColumns(lead_cols).withColumn(
        LABEL, is_up.cast("int") if unknown_as_null else flag(is_up)
    )


def with_features(silver: DataFrame, unknown_as_null: bool = False) -> DataFrame:
    """Add the trend flags, SMA distances and label, keeping all other columns."""
    trend_cols = [
        feature(length)
        for feature in (above_sma, dist_sma_pct)
        for length in SMA_LENGTHS
    ]
    return target_up_tomorrow(rows_with_sma(silver), unknown_as_null).select(
        "*", *trend_cols
    )


def gold_ml_features(silver: DataFrame) -> DataFrame:
    """Build the gold feature table."""
    return with_features(silver).select(*ML_FEATURES.names)


def strict_ml_features(silver: DataFrame) -> DataFrame:
    """Build gold features, excluding the SMA warm-up period and leaving unknown labels null."""
    features = with_features(silver, unknown_as_null=True)
    numbered = features.withColumn("bars_seen", F.row_number().over(ticker_window()))
    return numbered.filter(F.col("bars_seen") >= max(SMA_LENGTHS)).select(
        *ML_FEATURES.names
    )


def next_day_labels(bars: DataFrame) -> DataFrame:
    """Pair each priced bar with the next one and label it. The label is null if there is no next bar yet."""
    return target_up_tomorrow(drop_unpriced_bars(bars), unknown_as_null=True).select(
        *NEXT_DAY_LABELS.names
    )
