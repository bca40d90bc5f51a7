"""Tests that sketch-based estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from candlemill.operators.estimates import QUANTILES
from candlemill.plans import analytics, inputs_sql
from tests.helpers import run_sql, sample_dir


def test_approx_quantiles_are_observed_returns_within_rank_tolerance(spark):
    groups = defaultdict(list)
    for row in run_sql(
        sample_dir("sf0.1"), f"{inputs_sql.RETURNS} ORDER BY daily_return_pct"
    ).to_pylist():
        for group in [
            ("ticker", row["ticker"]),
            ("month", f"{row['date']:%Y-%m}"),
            ("all", "all"),
        ]:
            groups[group].append(row["daily_return_pct"])

    estimates = analytics.approx_return_quantiles(spark, sample_dir("sf0.1")).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        returns = groups[row.scope, row.member]
        assert row.row_count == len(returns)
        for name, fraction in QUANTILES.items():
            min_rank = bisect_left(returns, row[name]) + 1
            max_rank = bisect_right(returns, row[name])
            tolerance = 0.001 * len(returns) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= fraction * len(returns) <= max_rank + tolerance
            )


def test_distinct_counts_are_within_five_percent(spark):
    counts_sql = """
        SELECT period, count(*), count(DISTINCT ticker), count(DISTINCT (ticker, date))
        FROM (SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period FROM price_bars)
        GROUP BY period
    """
    exact_counts = {
        row["period"]: list(row.values())[1:]
        for row in run_sql(sample_dir("sf0.1"), counts_sql).to_pylist()
    }
    estimates = analytics.approx_active_tickers(spark, sample_dir("sf0.1")).collect()
    assert len(estimates) == len(exact_counts)
    for period, raw_row_count, *approx_counts in estimates:
        assert raw_row_count == exact_counts[period][0]
        assert all(
            abs(approx - exact) <= max(2, 0.05 * exact)
            for approx, exact in zip(approx_counts, exact_counts[period][1:])
        )
