"""Tests comparing SimHash near-duplicate groups with a brute-force all-pairs reference."""

import random

import numpy as np
import pytest
import xxhash

from candlemill.llm.simhash import (
    build_covering_codes,
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_edges,
)
from candlemill.sources.scratch import create_small_df
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(1, len(words) - 3)) if words else []
    hashes = [
        xxhash.xxh64(b" ".join(words[start : start + 4]), seed=42).intdigest()
        for start in shingle_starts
    ]
    return to_signed_int64(
        sum(
            (2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)) << bit
            for bit in range(64)
        )
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_near_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and hamming_distance(a, b) <= max_distance
    ]


def flip_random_bits(rng: random.Random, bits: int, count: int, among: int = 64) -> int:
    return bits ^ sum(1 << bit for bit in rng.sample(range(among), count))


def test_fingerprint_probes_exactly_the_anchors_within_radius(spark):
    covering_code = build_covering_codes(9)[0]
    bit_strings = np.arange(2**covering_code.width)
    anchors = bit_strings[
        sum(
            np.bitwise_count(bit_strings & check) % 2
            for check in covering_code.parity_checks()
        )
        == 0
    ]
    fingerprints_df = create_small_df(
        spark, [(bits,) for bits in range(0, 2**16, 1999)], "fingerprint long"
    )
    radius = 1 + covering_code.threshold
    expected = [
        (codeword, bits)
        for (bits,) in collect_sorted_rows(fingerprints_df)
        for codeword in anchors[np.bitwise_count(anchors ^ bits) <= radius]
    ]
    assert [
        (anchor // 64, bits)
        for anchor, bits in collect_sorted_rows(covering_code.visits(fingerprints_df))
    ] == sorted(expected)
    assert all(
        hamming_distance(anchor // 64, bits) <= 1
        for anchor, bits in collect_sorted_rows(covering_code.homes(fingerprints_df))
    )


@pytest.mark.parametrize("limit", [1, 4, 7])
def test_finds_all_edges_regardless_of_differing_bit_positions(spark, limit):
    rng = random.Random(limit)
    centers = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = list(
        {
            to_signed_int64(bits)
            for center in centers
            for bits in (center, flip_random_bits(rng, center, limit + center % 2))
        }
    )
    edges_df = find_near_duplicate_edges(
        create_small_df(
            spark, [(bits,) for bits in fingerprints], "fingerprint long"
        ).coalesce(1),
        limit,
    )
    assert {tuple(sorted(edge)) for edge in collect_sorted_rows(edges_df)} == set(
        brute_force_near_pairs(fingerprints, limit)
    )


def test_skewed_anchor_is_split_and_emits_star_edges_instead_of_all_pairs(spark):
    rng = random.Random(1)
    fingerprints = list(
        {
            to_signed_int64(flip_random_bits(rng, 2**63, rng.randint(0, 6), among=14))
            for _ in range(600)
        }
    )
    fingerprints_df = create_small_df(
        spark, [(bits,) for bits in fingerprints], "fingerprint long"
    ).coalesce(1)
    edges = collect_sorted_rows(
        find_near_duplicate_edges(fingerprints_df, 4, lane_fingerprints=40)
    )
    pairs = brute_force_near_pairs(fingerprints, 4)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    )
    assert len(edges) < len(pairs) / 5


@pytest.fixture(scope="module")
def grouped() -> list[tuple]:
    """Return (doc_id, text, fingerprint, minimum doc_id in group) rows, including a long chain of near-duplicates."""
    words = generate_text(1, 700).split()
    chain = [
        (100 - step, " ".join(words[2 * step : 2 * step + 600])) for step in range(40)
    ]
    case_variants = [(None, chain[0][1].upper()), (20, "a b"), (21, "A\nB")]
    rows = [(*row, simhash(row[1])) for row in EDGE_CASE_ROWS + chain + case_variants]
    fingerprints = [bits for *_, bits in rows]
    groups = find_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, 4)
    )
    rows_with_id = [row for row in rows if row[0] is not None]
    member_ids = {
        bits: [doc_id for doc_id, _, other in rows_with_id if other in groups[bits]]
        for bits in fingerprints
    }
    assert any(
        hamming_distance(left, right) > 4
        for left in fingerprints
        for right in groups[left]
    )
    return [(*row, min(member_ids[row[2]], default=None)) for row in rows]


def test_groups_near_duplicates_transitively(spark, grouped):
    groups_df = near_duplicate_groups(
        create_documents_df(spark, [row[:2] for row in grouped])
    )
    assert collect_sorted_rows(groups_df) == sort_rows(
        (doc_id, *rest) for doc_id, _, *rest in grouped
    )


def test_deduplication_keeps_one_row_per_group(spark, grouped):
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, [row[:2] for row in grouped])
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        {row[:2] for row in grouped if row[0] == row[3]}
    )


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
