"""Jobs that write the dashboard tables and market reports."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from candlemill.concurrency import side_by_side
from candlemill.jobs.layers import replace_and_report
from candlemill.models import clusters, factor
from candlemill.operators import dashboard, estimates, market, risk, signals, similarity
from candlemill.schemas import BAR_KEY
from candlemill.sources.warehouse import Warehouse


class Report(NamedTuple):
    """A report definition: its transformation, key columns and source warehouse table."""

    compute: Callable[[DataFrame], DataFrame]
    key: list[str]
    layer: str = "silver"


REPORTS = {
    "crossover_signals": Report(signals.crossover_signals, [*BAR_KEY, "signal"]),
    "crossover_backtest": Report(signals.crossover_backtest, ["ticker", "signal"]),
    "signal_forward_returns": Report(
        signals.signal_forward_returns, ["signal", "direction", "horizon"]
    ),
    "rsi_episodes": Report(signals.rsi_episodes, ["ticker", "start_date"]),
    "volume_spikes": Report(signals.volume_spikes, BAR_KEY),
    "sma_period_sweep": Report(signals.sma_period_sweep, ["ticker", "sma_period"]),
    "latest_screener": Report(market.latest_screener, ["ticker"]),
    "daily_top_movers": Report(market.daily_top_movers, ["date", "side", "place"]),
    "market_breadth": Report(market.market_breadth, ["date"], "features"),
    "yearly_performance_ranks": Report(
        market.yearly_performance_ranks, ["year", "ticker"]
    ),
    "rolling_volatility": Report(risk.rolling_volatility, BAR_KEY),
    "max_drawdown": Report(risk.max_drawdown, ["ticker"]),
    "benchmark_beta": Report(risk.benchmark_beta, ["ticker"]),
    "approx_return_quantiles": Report(
        estimates.approx_return_quantiles, ["scope", "member"]
    ),
    "approx_similar_tickers": Report(similarity.similar_tickers, ["ticker", "peer"]),
    "correlation_groups": Report(similarity.correlation_groups, ["ticker"]),
    "risk_return_clusters": Report(
        clusters.risk_return_clusters, ["ticker"], "summary"
    ),
    "market_factor_loadings": Report(factor.market_factor_loadings, ["ticker"]),
}


def build_reports(warehouse: Warehouse, names: Sequence[str]) -> list[DataFrame]:
    """Rebuild the ``report_<name>`` table for each named entry in ``REPORTS`` from its source table."""

    def build_report(name: str) -> DataFrame:
        compute, key, layer = REPORTS[name]
        return replace_and_report(
            warehouse.table(f"report_{name}", key),
            compute(getattr(warehouse, layer).read()),
        )

    return side_by_side(warehouse.spark, build_report, dict.fromkeys(names))


def build_dashboard(warehouse: Warehouse, selections: DataFrame) -> None:
    """Rebuild the ``dashboard_*`` tables from the silver and summary tables."""

    def write_table(name: str, key: list[str], df: DataFrame) -> DataFrame:
        return replace_and_report(warehouse.table(f"dashboard_{name}", key), df)

    silver = warehouse.silver.read()
    write_table("filter_options", ["ticker"], dashboard.filter_options(silver))
    write_table(
        "return_vs_volatility",
        ["ticker"],
        dashboard.return_vs_volatility(warehouse.summary.read()),
    )

    selected_bars = dashboard.join_selections(silver, selections)
    kpis = write_table(
        "kpis", ["selection_id"], dashboard.selection_kpis(silver, selections)
    )
    write_table("kpi_text", ["selection_id"], dashboard.format_kpis(kpis))
    write_table(
        "price_trend",
        ["selection_id", "date"],
        dashboard.price_trend_series(selected_bars),
    )
    write_table(
        "rsi_zones", ["selection_id", "date"], dashboard.rsi_zone_series(selected_bars)
    )
    write_table("macd", ["selection_id", "date"], dashboard.macd_series(selected_bars))
