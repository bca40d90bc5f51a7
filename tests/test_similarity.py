"""Tests that correlation groups, nearest peers and market factor loadings match a direct computation."""

import random

import numpy as np
import pandas as pd
import pytest

from candlemill.functions.packed import pack_series, unpack_series
from candlemill.models.factor import market_factor_loadings
from candlemill.operators.components import connected_components
from candlemill.operators.peer_hashing import BUCKET_SIZE, choose_lsh_params
from candlemill.operators.screening import find_tile_candidates
from candlemill.operators.similarity import (
    correlation_groups,
    build_neighbourhood_tiles,
    similar_tickers,
)
from candlemill.operators.tiles import collect_return_series
from candlemill.plans import analytics, analytics_sql
from candlemill.sources.scratch import create_small_df
from tests.helpers import run_sql, sample_dir, collect_sorted_rows
from tests.markets import create_returns_df, generate_sector_returns


def compute_correlation_matrix(returns: np.ndarray) -> np.ndarray:
    correlations = pd.DataFrame(returns.T).corr(min_periods=60).to_numpy(copy=True)
    np.fill_diagonal(correlations, np.nan)
    return correlations


def number(ticker: str) -> int:
    return int(ticker[1:])


def test_connected_components_handle_long_chains(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(9, leaf) for leaf in range(3, 9)],
        (4, 9),
        (50, 50),
    ]
    roots = dict(
        collect_sorted_rows(
            connected_components(
                create_small_df(spark, edges, "a int, b int"), "a", "b"
            )
        )
    )
    assert roots == dict.fromkeys(range(101, 160), 100) | dict.fromkeys(range(4, 10), 3)


def test_correlation_groups_are_exact_across_tiles(spark, as_if_large):
    returns = generate_sector_returns(90, 200)
    adjacency = compute_correlation_matrix(returns) >= 0.7
    reachability = np.linalg.matrix_power(
        adjacency | np.eye(len(adjacency), dtype=bool), len(adjacency)
    )
    groups_df = correlation_groups(
        create_returns_df(spark, returns), threshold=0.7, block_size=20
    )
    assert reachability.sum(axis=1).max() > 2
    assert [
        (number(ticker), number(root), *sizes)
        for ticker, root, *sizes in collect_sorted_rows(groups_df)
    ] == [
        (i, reachability[i].argmax(), reachability[i].sum(), adjacency[i].sum())
        for i in range(len(returns))
    ]


def test_series_are_assigned_only_to_tiles_with_candidate_pairs(spark):
    returns = generate_sector_returns(90, 300)
    returns[::7, 5] = 9900
    returns[:30, 120:] = np.nan
    returns[30] = 0.1
    correlations = compute_correlation_matrix(returns)
    candidates = collect_sorted_rows(
        find_tile_candidates(
            collect_return_series(create_returns_df(spark, returns)),
            0.8,
            60,
            block_size=15,
        ),
        "ticker",
    )
    strict_matches, relaxed_matches = (
        set(np.flatnonzero((correlations >= threshold).any(axis=1)))
        for threshold in (0.8, 0.77)
    )
    assert (
        strict_matches
        and strict_matches
        <= {number(ticker) for (ticker,) in candidates}
        <= relaxed_matches
    )
    assert len(candidates) <= (correlations >= 0.77).sum()


def validate_and_get_recall(peers_df, returns: np.ndarray) -> float:
    """Assert that peer correlations meet the threshold, are exact and are in rank order, then return top-5 recall."""
    correlations = compute_correlation_matrix(returns)
    has_return = ~np.isnan(returns)
    peers = {}
    for ticker, rank, peer, overlap_days, correlation in collect_sorted_rows(
        peers_df, "ticker", "place", "peer", *peers_df.columns[3:]
    ):
        ticker_idx, peer_idx = number(ticker), number(peer)
        peers.setdefault(ticker_idx, []).append(peer_idx)
        assert rank == len(peers[ticker_idx]) <= 5
        assert overlap_days == (has_return[ticker_idx] & has_return[peer_idx]).sum()
        assert (
            0.7
            <= correlation
            == pytest.approx(correlations[ticker_idx, peer_idx], abs=1e-12)
        )
    assert all(
        np.all(np.diff(correlations[ticker_idx, peer_indices]) < 0)
        for ticker_idx, peer_indices in peers.items()
    )
    top_pairs = [
        (ticker_idx, peer_idx)
        for ticker_idx, row in enumerate(correlations)
        for peer_idx in np.argsort(-row)[:5]
    ]
    return np.mean(
        [
            peer_idx in peers.get(ticker_idx, [])
            for ticker_idx, peer_idx in top_pairs
            if correlations[ticker_idx, peer_idx] >= 0.7
        ]
    )


def test_lsh_finds_nearest_peers_with_high_recall(spark):
    returns = generate_sector_returns(400, 700)
    assert (
        validate_and_get_recall(
            similar_tickers(
                create_returns_df(spark, returns), bucket_size=25, block_size=60
            ),
            returns,
        )
        >= 0.95
    )


def test_recall_is_high_for_dense_cluster_of_tickers(spark):
    rng = np.random.default_rng(2)
    returns = rng.normal(0, 3, 150) + rng.normal(0, 1, (200, 150))
    assert (
        validate_and_get_recall(
            similar_tickers(create_returns_df(spark, returns), block_size=80), returns
        )
        >= 0.99
    )


def test_finds_peers_among_thinly_traded_tickers(spark):
    monthly_returns = np.full((12, 3000), np.nan)
    monthly_returns[:, ::30] = generate_sector_returns(12, 100)
    assert (
        validate_and_get_recall(
            similar_tickers(create_returns_df(spark, monthly_returns)), monthly_returns
        )
        == 1
    )


def test_matches_thinly_traded_tickers_to_daily_traded_peers(spark):
    rng = np.random.default_rng(4)
    daily_returns = rng.normal(0, 2, (10, 1500))
    fortnightly_mask = np.arange(1500) % 14 == np.arange(10)[:, None] % 3
    has_quote = np.where(
        np.arange(10)[:, None] < 7,
        fortnightly_mask,
        rng.random(daily_returns.shape) < 0.07,
    )
    returns = np.r_[
        daily_returns,
        np.where(
            has_quote, daily_returns + rng.normal(0, 0.2, daily_returns.shape), np.nan
        ),
    ]
    assert (
        validate_and_get_recall(
            similar_tickers(create_returns_df(spark, returns)), returns
        )
        == 1
    )


def test_recall_is_high_for_large_market_with_default_settings(spark):
    returns = generate_sector_returns(2000, 300)
    assert (
        validate_and_get_recall(
            similar_tickers(create_returns_df(spark, returns)), returns
        )
        >= 0.95
    )


def test_tile_assignments_are_deduplicated_across_neighbourhoods(spark):
    rows = [
        (f"{group}{i}", f"{group}{j}")
        for group in "AB"
        for i in range(10)
        for j in range(10)
    ]
    assignments = collect_sorted_rows(
        build_neighbourhood_tiles(
            create_small_df(spark, rows, "ticker string, reaches string"), block_size=5
        )
    )
    assert {row[:2] for row in assignments} == {
        (0, 0),
        (0, 1),
        (1, 1),
        (2, 2),
        (2, 3),
        (3, 3),
    }
    assert len(assignments) == 2 * 20


@pytest.mark.parametrize(
    ("odd", "bytes_a_day"),
    [(-99.9999, 3), (1 / 3, 9), (1e300, 9), (np.inf, 9), (np.nan, 9)],
)
def test_packed_series_are_compact_and_lossless(odd, bytes_a_day):
    days = np.arange(-700, 2100)[np.arange(2800) % 7 < 5]
    values = np.append(
        np.random.default_rng(5).normal(0, 2, len(days) - 1).round(4), odd
    )
    packed = pack_series(days[::-1], values[::-1])
    np.testing.assert_equal(unpack_series(packed), (days, values))
    assert len(packed) < bytes_a_day * len(days)


def test_lsh_cost_grows_subquadratically():
    (small_table_count, _), (large_table_count, num_planes) = choose_lsh_params(
        10_000, 2000, 0.7
    ), choose_lsh_params(1_000_000, 2000, 0.7)
    assert large_table_count < 10 * small_table_count
    assert 1_000_000 / 2**num_planes <= BUCKET_SIZE


def test_short_histories_get_more_hash_tables():
    assert (
        choose_lsh_params(10_000, 100, 0.7)[0]
        > 3 * choose_lsh_params(10_000, 2000, 0.7)[0]
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_recall_is_high_on_sample_data(spark, scale):
    approx_pairs = set(
        collect_sorted_rows(
            analytics.approx_similar_tickers(spark, sample_dir(scale)), "ticker", "peer"
        )
    )
    exact_rows = run_sql(sample_dir(scale), analytics_sql.NEAREST_PEERS).to_pylist()
    assert (
        np.mean([(row["ticker"], row["peer"]) in approx_pairs for row in exact_rows])
        >= 0.9
    )


@pytest.mark.parametrize(
    "returns",
    [
        generate_sector_returns(70, 300),
        np.random.default_rng(3).normal(0, 1, (90, 70)),
        generate_sector_returns(1, 400),
    ],
    ids=["market", "noise", "one ticker"],
)
def test_loadings_match_first_principal_component(spark, returns):
    constant_returns = np.full((1, returns.shape[1]), 0.1)
    tickers, day_counts, loadings, explained_variance_ratios = zip(
        *collect_sorted_rows(
            market_factor_loadings(
                create_returns_df(spark, np.r_[returns, constant_returns])
            )
        )
    )

    returns_pdf = pd.DataFrame(returns.T).dropna(axis="columns", thresh=60)
    standardised = (
        ((returns_pdf - returns_pdf.mean()) / returns_pdf.std()).fillna(0).to_numpy()
    )
    eigenvalues, eigenvectors = np.linalg.eigh(standardised.T @ standardised)
    assert list(map(number, tickers)) == list(returns_pdf.columns)
    assert list(day_counts) == list(returns_pdf.count())
    np.testing.assert_allclose(
        loadings, eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum()), atol=1e-7
    )
    np.testing.assert_allclose(
        explained_variance_ratios, eigenvalues[-1] / eigenvalues.sum()
    )
