"""Ingest selected tickers and dates from files and downloads into bronze, then rebuild silver and gold."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from candlemill.functions.dates import HISTORY_START, DateLike
from candlemill.jobs.housekeeping import load_quote_files
from candlemill.jobs.layers import build_gold, build_silver, replace_and_report
from candlemill.operators.bars import add_load_timestamp
from candlemill.operators.choices import (
    filter_selected_bars,
    deduplicate_by_source_priority,
)
from candlemill.operators.features import LABEL
from candlemill.schemas import BAR_KEY, BRONZE
from candlemill.sources.scratch import materialize
from candlemill.sources.warehouse import Warehouse


def ingest_selected_bars(
    warehouse: Warehouse,
    selections: DataFrame | None,
    lines: DataFrame | None = None,
    other_sources: Mapping[str, DataFrame] | None = None,
    known_tickers: DataFrame | None = None,
    start: DateLike = HISTORY_START,
    end: DateLike | None = None,
) -> None:
    """Overwrite bronze with the selected bars, rebuild silver and both gold tables, and log their row counts.

    ``selections`` has ``ticker``, ``start_date`` and ``end_date`` columns; None selects every bar. If ``known_tickers``
    is given, any other ticker is treated as new and loaded in full. The ``lines`` of landed files are validated
    against the range [``start``, ``end``), and invalid lines are quarantined. Bars from files take priority over
    ``other_sources``, which are ranked in the order given. Each bar's source is recorded in a separate lineage table.
    """
    sources = (
        {}
        if lines is None
        else {"file": load_quote_files(lines, warehouse, start, end)}
    )
    bars = deduplicate_by_source_priority(sources | dict(other_sources or {}))
    selected_bars = materialize(
        bars
        if selections is None
        else filter_selected_bars(bars, selections, known_tickers)
    )
    warehouse.bar_sources.replace(selected_bars)
    replace_and_report(warehouse.bronze, add_load_timestamp(selected_bars))
    build_silver(warehouse)
    build_gold(warehouse)


def audit_loaded_bars(warehouse: Warehouse) -> DataFrame:
    """Join each bronze bar to its source and its downstream silver and gold values."""
    metric_columns = ["daily_return_pct", "rsi_14"]
    return (
        warehouse.bronze.read()
        .join(warehouse.bar_sources.read(), BAR_KEY, "left")
        .join(warehouse.silver.read([*BAR_KEY, *metric_columns]), BAR_KEY, "left")
        .join(warehouse.features.read([*BAR_KEY, LABEL]), BAR_KEY, "left")
        .join(warehouse.summary.read(["ticker", "total_days"]), "ticker", "left")
        .select(*BRONZE.names, "source", *metric_columns, LABEL, "total_days")
    )
