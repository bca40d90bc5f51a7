"""Select the bars to load by source priority, ticker and date range."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.changes import deduplicate_by_key
from candlemill.schemas import BAR_KEY, BAR_VALUES, BARS


def deduplicate_by_source_priority(sources: Mapping[str, DataFrame]) -> DataFrame:
    """For each ticker and date, keep the whole bar from the first ``source`` with any non-null value."""
    ranked_sources = [
        bars.select(
            *BARS.names, F.lit(source).alias("source"), F.lit(-rank).alias("preference")
        )
        for rank, (source, bars) in enumerate(sources.items())
    ]
    candidates = reduce(DataFrame.unionByName, ranked_sources).dropna(
        how="all", subset=BAR_VALUES
    )
    return deduplicate_by_key(candidates, BAR_KEY, ["preference"]).drop("preference")


def filter_selected_bars(
    bars: DataFrame, selections: DataFrame, known_tickers: DataFrame | None = None
) -> DataFrame:
    """Keep bars that match any selection or, if ``known_tickers`` is given, whose ticker is not in it.

    A selection has a ``ticker`` and an inclusive range from ``start_date`` to ``end_date``; a null bound is open.
    Overlapping selections do not duplicate bars. Only the longest range per ticker and start date is kept, so each
    bar is checked against at most one range per calendar date.
    """
    longest = selections.groupBy("ticker", "start_date").agg(
        F.expr("max(coalesce(end_date, DATE '9999-12-31')) AS last")
    )
    ranges = longest.groupBy("ticker").agg(
        F.expr("sort_array(collect_list(struct(start_date, last))) AS _ranges")
    )
    joined = bars.join(ranges, "ticker", "left")
    is_selected = F.expr(
        "exists(_ranges, range -> date BETWEEN coalesce(range.start_date, date) AND range.last)"
    )
    if known_tickers is not None:
        joined = joined.join(
            known_tickers.selectExpr("ticker", "true AS _known").distinct(),
            "ticker",
            "left",
        )
        is_selected |= F.col("_known").isNull()
    return joined.filter(is_selected).select(*bars.columns)
