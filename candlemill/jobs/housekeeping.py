"""Maintenance jobs for raw inputs: loading text files, and compacting, validating and exporting bars."""

from pyspark.sql import DataFrame

from candlemill.functions.dates import HISTORY_START, DateLike
from candlemill.operators.bars import (
    get_latest_bars_with_version_count,
    get_latest_bars,
    sort_panel,
)
from candlemill.operators.history import bar_version_history
from candlemill.operators.quality import bar_quality_report, find_invalid_bars
from candlemill.operators.quote_lines import (
    accepted_bars,
    validate_lines,
    rejected_lines,
)
from candlemill.schemas import BARS
from candlemill.sources.scratch import materialize
from candlemill.sources.warehouse import Warehouse


def load_quote_files(
    lines: DataFrame,
    warehouse: Warehouse,
    start: DateLike = HISTORY_START,
    end: DateLike | None = None,
) -> DataFrame:
    """Overwrite the bars loaded from text files, quarantine invalid lines, and return the stored bars."""
    validated_lines = materialize(validate_lines(lines, start, end))
    warehouse.quarantined_lines.replace(rejected_lines(validated_lines))
    return warehouse.file_bars.replace(accepted_bars(validated_lines))


def compact_loads(loads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write and return the latest version of each loaded bar, with its version count."""
    return warehouse.compacted_bronze.replace(get_latest_bars_with_version_count(loads))


def record_history(loads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write and return the distinct versions of each loaded bar, with their validity intervals."""
    return warehouse.bar_history.replace(bar_version_history(loads))


def validate_bars(
    loads: DataFrame, trading_days: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Quarantine bars whose latest version is invalid, and return a data quality report per ticker."""
    invalid_bars = warehouse.quarantined_bars.replace(
        find_invalid_bars(get_latest_bars(loads), trading_days)
    )
    return bar_quality_report(loads, invalid_bars)


def export_panel(bars: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write and return the bars with row numbers. File name order matches ticker and date order."""
    return warehouse.table("sorted_panel", ["position"]).replace(
        sort_panel(bars.select(*BARS.names))
    )
