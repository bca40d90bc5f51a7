"""Tests comparing dual-tree search with a brute-force reference."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from candlemill.llm import queries, queries_sql
from candlemill.llm.cover_tree import EXPANSION, NO_SCORE, CoverTree, DualTreeSearch
from candlemill.llm.search import top_k_inner_products
from candlemill.sources.scratch import create_small_df
from tests.helpers import assert_same_rows, sample_dir, collect_sorted_rows
from tests.llm.corpora import write_table

RNG = np.random.default_rng(1)
VECTOR_DATASETS = {
    "clusters": RNG.integers(-300, 300, (40, 12))[RNG.integers(0, 40, 3000)]
    + RNG.integers(-4, 5, (3000, 12)),
    "noise": RNG.integers(-60, 60, (1200, 64)),
    "ties": RNG.integers(-1, 2, (1500, 3)),
    "beyond a double": 2**29 + RNG.integers(0, 3, (300, 8)),
    "fewer than k": RNG.integers(-9, 9, (3, 4)),
}


def brute_force_knn(vectors: np.ndarray, query_ids: np.ndarray, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        neighbor_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(neighbor_ids, 1)
        ]
    return rows


def run_dual_tree_search(vectors: np.ndarray) -> DualTreeSearch:
    ids = np.arange(len(vectors))
    return DualTreeSearch(
        CoverTree.build(ids[::5], vectors[::5], 8), CoverTree.build(ids, vectors), 5
    ).run()


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(np.arange(3000), VECTOR_DATASETS["clusters"])
    assert sorted(tree.ids) == list(range(3000)) and len(tree.start) > 40
    for node, (start, stop) in enumerate(zip(tree.start, tree.stop)):
        assert (
            np.linalg.norm(tree.vectors[start:stop] - tree.vectors[start], axis=1).max()
            <= tree.radius[node] + 1e-9
        )
        if len(children := tree.children(node)):
            assert [start, *tree.stop[children]] == [*tree.start[children], stop]
            centers = tree.vectors[tree.start[children]]
            scale = tree.radius[node] / EXPANSION
            distances = np.linalg.norm(centers[:, None] - centers, axis=2)[
                np.triu_indices(len(children), 1)
            ]
            assert tree.radius[children].max() <= scale < distances.min()


@pytest.mark.parametrize("shape", VECTOR_DATASETS)
def test_search_matches_brute_force(shape):
    result = run_dual_tree_search(VECTOR_DATASETS[shape])
    scored_indices = zip(*np.nonzero(result.scores != NO_SCORE))
    rows = [
        (
            result.queries.ids[row],
            col + 1,
            result.ids[row, col],
            result.scores[row, col],
        )
        for row, col in scored_indices
    ]
    assert sorted(rows) == brute_force_knn(
        VECTOR_DATASETS[shape], np.sort(result.queries.ids), 5
    )


def test_most_pairs_of_clustered_vectors_are_pruned():
    assert run_dual_tree_search(VECTOR_DATASETS["clusters"]).products < 0.2 * 600 * 3000


def test_block_partitioned_search_matches_brute_force_on_skewed_data(spark):
    vectors = VECTOR_DATASETS["clusters"][:600].copy()
    vectors[::3] = vectors[0]
    vectors_df = create_small_df(
        spark, list(enumerate(vectors.tolist())), "vec_id long, vector array<long>"
    )
    neighbors_df = top_k_inner_products(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, 5, block_components=1500
    )
    assert collect_sorted_rows(neighbors_df) == brute_force_knn(
        vectors, np.arange(0, 600, 4), 5
    )


def test_search_handles_edge_case_rows_and_empty_input(spark):
    rows = [(0, [2, 1]), (1, [3]), (1, [3]), (1, [4, 4]), (2, []), (3, [1, 4, 9])]
    rows += [(4, None), (5, [9, None]), (None, [9])]
    vectors_df = create_small_df(
        spark, rows, "vec_id long, vector array<long>"
    ).selectExpr("*", "1 AS block", "2 AS score")
    neighbors_df = top_k_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, 5)
    assert collect_sorted_rows(neighbors_df) == [
        (0, 1, 1, 6),
        (0, 2, 3, 6),
        (0, 3, 2, 0),
    ]
    assert top_k_inner_products(vectors_df, vectors_df.limit(0), 5).isEmpty()


def test_query_rounds_down_and_drops_invalid_vectors(spark, tmp_path):
    vectors = [
        [1.0, -0.001],
        [0.5, 0.5],
        [-0.001, 0.0],
        None,
        [math.nan, 1.0],
        [math.inf, 1.0],
        [None, 1.0],
    ]
    embeddings = pa.array(vectors, pa.list_(pa.float32()))
    write_table(
        tmp_path, "embeddings", vec_id=[0, 1, 2, 50, 100, 3, 4], embedding=embeddings
    )
    assert collect_sorted_rows(queries.nearest_embeddings(spark, str(tmp_path))) == [
        (0, 1, 1, 255 * 128),
        (0, 2, 2, -256),
    ]


def test_query_matches_reference_sql_on_sample_data(spark):
    data_dir = sample_dir("sf0.1")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
        )
        expected = pa.table(connection.sql(queries_sql.NEAREST_EMBEDDINGS))
    assert_same_rows(queries.nearest_embeddings(spark, data_dir), expected)
