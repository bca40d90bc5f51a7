"""Tests that sequence packing preserves the tokenizer's ids exactly and adds little padding."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlemill.llm.corpus import get_tokenizer_path
from candlemill.llm.packing import assemble_sequences, pack_documents
from candlemill.llm.packing_plan import (
    enumerate_exact_fits,
    least_squares_patterns,
    non_negative_least_squares,
    plan_patterns,
)
from candlemill.llm.queries import PACKING_TOKENIZER
from candlemill.llm.token_ids import (
    TRAILING_PUNCTUATION,
    TOKEN_ID_DTYPE,
    LETTERS,
    Encoder,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text


def ids_of(packed: bytes) -> list[int]:
    return np.frombuffer(packed, TOKEN_ID_DTYPE).tolist()


def validate_and_get_fill_ratio(chunks: list, rows: list[tuple], window: int) -> float:
    """Assert that each token is in exactly one chunk and that sequences have no gaps, then return the fill ratio."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    expected_tokens = Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    packed_tokens = [
        (chunk, token)
        for chunk in chunks
        for token in enumerate(ids_of(chunk.ids), chunk.start)
    ]
    assert (
        Counter(
            (chunk.doc_id, chunk.doc_tokens, *token) for chunk, token in packed_tokens
        )
        == expected_tokens
    )
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert (
            chunk.offset == sequence_lengths[chunk.sequence_id]
            and chunk.length == len(ids_of(chunk.ids)) > 0
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= window
    )
    return sum(sequence_lengths.values()) / (window * len(sequence_lengths))


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name):
    rng = random.Random(1)
    fragments = [*"ab^^'sT1.É́ \x1c\x85 \n\t😀Σ", "<|endoftext|>"]
    texts = [text or "" for _, text in EDGE_CASE_ROWS[:5]] + [
        "".join(rng.choices(fragments, k=12)) for _ in range(400)
    ]
    texts += [
        "".join(rng.choices(f"{LETTERS}{TRAILING_PUNCTUATION}{' ' * 20}", k=40))
        for _ in range(200)
    ] + ["Long" * 30 + "."] * 2
    encoder = Encoder(get_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    for text in texts:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert ids_of(*encoder.encode(pa.array([text])).to_pylist()) == expected


def test_combinations_fill_the_window_exactly():
    assert sorted(enumerate_exact_fits(6, 3)) == [
        (1, 1, 4),
        (1, 2, 3),
        (1, 5),
        (2, 2, 2),
        (2, 4),
        (3, 3),
        (6,),
    ]


@pytest.mark.parametrize("shape", [(12, 5), (8, 30)])
def test_nnls_solution_satisfies_kkt_conditions(shape):
    rng = np.random.default_rng(1)
    matrix = rng.integers(0, 3, shape).astype(float)
    target = rng.integers(0, 1000, shape[0]).astype(float)
    solution = non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-5
        and np.abs(neg_gradient[solution > 0]).max() < 1e-5
    )


def test_least_squares_finds_exact_packing_missed_by_greedy_longest_first():
    histogram = Counter({5: 2 * 10**9, 4: 2 * 10**9, 3: 2 * 10**9})
    assert least_squares_patterns(histogram, 12) == [(Counter([3, 4, 5]), 2 * 10**9)]
    assert not histogram


@settings(deadline=None, max_examples=60)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**10)))
def test_packing_plan_accounts_for_every_chunk(histogram):
    patterns, length_counts = plan_patterns(histogram, 40, max_padding=1)
    for lengths, repeats in patterns:
        assert repeats > 0 and 39 <= sum(lengths.elements()) <= 40
        length_counts.update(
            {length: count * repeats for length, count in lengths.items()}
        )
    assert length_counts == histogram


def test_packing_edge_case_rows_is_lossless_and_order_independent(spark):
    rng = random.Random(2)
    rows = EDGE_CASE_ROWS + [
        (100 + i, generate_text(i, int(rng.lognormvariate(4.5, 1)))) for i in range(300)
    ]
    packed = pack_documents(
        create_documents_df(spark, rows), get_tokenizer_path(PACKING_TOKENIZER)
    )
    assert validate_and_get_fill_ratio(packed.collect(), rows, 2048) > 0.98
    assert collect_sorted_rows(
        pack_documents(
            create_documents_df(spark, rows[::-1]),
            get_tokenizer_path(PACKING_TOKENIZER),
        )
    ) == collect_sorted_rows(packed)


def test_splits_documents_instead_of_padding_when_no_pattern_fits(spark):
    rows = [(i, "a " * 36) for i in range(80)]
    packed = pack_documents(
        create_documents_df(spark, rows),
        get_tokenizer_path(PACKING_TOKENIZER),
        window=64,
    )
    assert validate_and_get_fill_ratio(packed.collect(), rows, 64) > 0.98

    sequences = sorted(assemble_sequences(packed, window=64).collect())
    assert [len(ids_of(sequence.ids)) for sequence in sequences] == [64] * 46 + [16]
    padded = assemble_sequences(
        packed.filter("sequence_id = 0 AND offset = 0"), window=64, pad_id=7
    ).first()
    assert ids_of(padded.ids)[36:] == [1] + [7] * 27 and padded.lengths == [37]


def test_empty_input_produces_no_chunks(spark):
    assert pack_documents(
        create_documents_df(spark, []), get_tokenizer_path(PACKING_TOKENIZER)
    ).isEmpty()
