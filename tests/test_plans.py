"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from candlemill.operators import dashboard, partitions, signals
from candlemill.operators.silver import silver_prices
from candlemill.plans import analytics, ingest, inputs, layers, modelling, steps
from candlemill.sources.files import load_prices
from tests.helpers import day, load, sample_dir

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_silver_shuffles_bronze_once(spark, plan_of):
    operators = parse_plan_operators(
        plan_of(
            silver_prices(
                inputs.read_landed(spark, sample_dir("sf0.001"), "price_bars")
            )
        )
    )
    assert [
        operators.count(operator) for operator in ("Exchange", "Sort", "MapInArrow")
    ] == [1, 1, 1]


@pytest.mark.parametrize(
    "query",
    [
        modelling.training_rows,
        layers.strict_ml_features,
        layers.rsi_wilder,
        ingest.resampled_bars,
        ingest.missing_sessions,
        analytics.max_drawdown,
        analytics.rolling_volatility,
        analytics.sma_period_sweep,
    ],
)
def test_loads_are_deduplicated_before_single_shuffle_by_ticker(spark, plan_of, query):
    operators = parse_plan_operators(plan_of(query(spark, sample_dir("sf0.001"))))
    assert operators.count("Exchange") == 2
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"} & set(
        operators
    )


@pytest.mark.parametrize(
    "query", [analytics.rolling_volatility, modelling.training_rows]
)
def test_ticker_partition_count_scales_with_input_size(
    spark, plan_of, monkeypatch, query
):
    monkeypatch.setattr(partitions, "FILE_BYTES_PER_TASK", 1000)
    partition_counts = []
    for scale in ("sf0.001", "sf0.01"):
        (num_partitions,) = re.findall(
            r"hashpartitioning\(ticker#\d+, (\d+)\)",
            plan_of(query(spark, sample_dir(scale))),
        )
        partition_counts.append(int(num_partitions))
    assert partition_counts[1] > 2 * partition_counts[0]


def test_rsi_alerts_use_many_partitions_for_large_silver_table(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(partitions, "FILE_BYTES_PER_TASK", 1000)
    silver_df = inputs.read_landed(
        spark, sample_dir("sf0.01"), "price_bars"
    ).withColumnRenamed("open", "rsi_14")
    (num_partitions,) = re.findall(
        r"hashpartitioning\(ticker#\d+, (\d+)\)", plan_of(signals.rsi_alerts(silver_df))
    )
    assert int(num_partitions) > 100


def test_unused_columns_and_arrow_udfs_are_pruned(spark, plan_of):
    plan = plan_of(steps.daily_return_pct(spark, sample_dir("sf0.001")))
    assert (
        "ReadSchema: struct<date:date,ticker:string,close:double,loaded_at:timestamp_ntz>"
        in plan
    )
    assert "MapInArrow" not in plan


def test_top_movers_apply_window_group_limit_before_shuffle(spark, plan_of):
    operators = parse_plan_operators(
        plan_of(analytics.daily_top_movers(spark, sample_dir("sf0.001")))
    )
    assert operators[operators.index("WindowGroupLimit") + 1] == "Exchange"


def test_ticker_and_date_filters_are_pushed_down(spark, plan_of):
    loaded_df = load_prices(
        spark, f"{sample_dir('sf0.001')}/price_bars.parquet", ["A", "B"], day(0), day(9)
    )
    filtered_df = dashboard.filter_period(
        inputs.read_landed(spark, sample_dir("sf0.001"), "price_bars"),
        ["A", "B"],
        day(0),
    )
    for df in (loaded_df, filtered_df):
        pushed_filters = re.search(r"PushedFilters: (.*)", plan_of(df))[1]
        assert "In(ticker, [A,B])" in pushed_filters
        assert "GreaterThanOrEqual(date,2024-01-01)" in pushed_filters


def test_tickers_are_filtered_before_computing_indicators(spark, plan_of):
    bars_df, selections_df = (
        inputs.read_landed(spark, sample_dir("sf0.001"), name)
        for name in ("price_bars", "selections")
    )
    plan = plan_of(dashboard.compute_selection_rows(bars_df, selections_df, ["rsi_14"]))
    assert (
        plan.index("Join type: LeftSemi")
        < re.search(r"^\(\d+\) MapInArrow", plan, re.MULTILINE).start()
    )
