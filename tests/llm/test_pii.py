"""Tests for PII detection with regex patterns and a skip-chain CRF. All names, addresses and numbers are synthetic."""

import itertools
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm import queries
from candlemill.llm.pii import find_personal_data, fit_tagger, mask_personal_data
from candlemill.llm.pii_examples import generate_synthetic_examples
from candlemill.llm.pii_patterns import find_pattern_spans
from candlemill.llm.skip_chain import Field, Graph
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    write_table,
)


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(digits(value)) <= 19 and passes_luhn(digits(value)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}
FRAGMENTS = [
    *"a_.@+- (é😀٣0",
    "255",
    "256",
    "1.2",
    "0001.",
    "x@y.z",
    "+49",
    "4111 1111",
    "-1111-1111",
]

MASKING_CASES = {
    "Yesterday Okafor wrote. We met Dr. Amara Okafor in Berlin, and then ÓKAFOR's son and Amara left Berlin.": (
        "Yesterday [NAME] wrote. We met Dr. [NAME] in Berlin, and then [NAME]'s son and [NAME] left Berlin."
    ),
    "Use +1 (415) 555-2671 abroad and 555-2671 in town, for order 99887766.": (
        "Use [PHONE] abroad and [PHONE] in town, for order 99887766."
    ),
    "She lives at 12 Larkspur Street. Tel: (030) 1234567": "She lives at [ADDRESS]. Tel: ([PHONE]",
    "The account number is 123-45-6789, so quote 123456789.": "The account number is [ACCOUNT], so quote [ACCOUNT].",
    "😀 write to <renée.b@example.org> from 10.0.0.1": "😀 write to <[EMAIL]> from [IP]",
    'set password="tulip42" and type tulip42': 'set password="[CREDENTIAL]" and type [CREDENTIAL]',
    "see a@b.org Or +1 415 555 2671 Today": "see [EMAIL] Or [PHONE] Today",
    "Pay with 4111 1111 1111 1111, not 4111111111111112.": "Pay with [CARD], not 4111111111111112.",
}
NON_PII_TEXTS = [
    "Yesterday Okafor flooded, and Okafor is a town.",
    "Nobody knew the name. Rivers rose in March 2021.",
    "On 12/05/2020 at 10:30 they sold 1,250,000 units: 3 4 5 17 2345678.",
    "Chant Again " * 400,
    "BUY NOW!! " * 400,
    generate_text(3, 3000).title(),
]


@pytest.fixture(scope="module")
def field(spark) -> Field:
    return fit_tagger(generate_synthetic_examples(spark))


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=30).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_pattern_matching_takes_linear_time_on_long_runs():
    runs = ["a" * 200_000, "7" * 200_000 + ".1.1.1", "1 " * 100_000, "a@b.c"]
    assert [span.kind for span in find_pattern_spans(" @ ".join(runs))] == ["email"]


@pytest.mark.parametrize(
    ("skips", "error"), [([], 0.002), ([(0, 3), (1, 4)], 0.03)], ids=["chain", "loops"]
)
def test_marginals_match_exact_enumeration(skips, error):
    rng = np.random.default_rng(1)
    chain_edges = [(0, 1), (1, 2), (2, 3), (3, 4)]
    model = Field(rng.normal(0, 1.5, (3, 5)), np.array([1.0, 0.8]))
    edges = [np.array(pairs, int).reshape(-1, 2) for pairs in (chain_edges, skips)]
    exact = np.zeros((3, 5))
    for labels in map(np.array, itertools.product(range(3), repeat=5)):
        mismatch_counts = [np.count_nonzero(np.diff(labels[pairs])) for pairs in edges]
        exact[labels, range(5)] += np.exp(
            model.unary[labels, range(5)].sum() - model.penalties @ mismatch_counts
        )
    marginals = model.marginals(
        Graph(5, np.column_stack([range(5), range(5)]), np.ones(5), edges)
    )
    assert marginals == pytest.approx(exact / exact.sum(axis=0), abs=error)


def test_masks_pii_and_preserves_other_text(spark, field):
    masked_df = mask_personal_data(
        create_documents_df(spark, enumerate([*MASKING_CASES, *NON_PII_TEXTS])), field
    )
    assert [text for _, text in collect_sorted_rows(masked_df, "doc_id", "text")] == [
        *MASKING_CASES.values(),
        *NON_PII_TEXTS,
    ]


def test_long_range_label_propagation_requires_skip_edges(spark, field):
    long_text_df = create_documents_df(
        spark, [(1, f"so Okafor {generate_text(1, 20_000)} said Mrs Okafor")]
    )
    linear_chain_crf = Field(field.unary, field.penalties * [1, 0])
    assert [
        len(find_personal_data(long_text_df, model).first().spans)
        for model in (field, linear_chain_crf)
    ] == [2, 1]


def test_tagger_has_high_precision_and_recall_on_held_out_examples(spark, field):
    examples = generate_synthetic_examples(spark, 1000).collect()[800:]
    tagged_rows = find_personal_data(
        create_documents_df(spark, enumerate(example.text for example in examples)),
        field,
    ).collect()
    predicted_spans = {
        (row.doc_id, *span[:3]) for row in tagged_rows for span in row.spans
    }
    expected_spans = {
        (doc_id, *span)
        for doc_id, example in enumerate(examples)
        for span in example.spans
    }
    assert len(predicted_spans & expected_spans) > 0.9 * max(
        len(predicted_spans), len(expected_spans)
    )


def test_edge_case_rows_pass_through_unchanged(spark, field):
    masked_df = mask_personal_data(create_documents_df(spark, EDGE_CASE_ROWS), field)
    assert masked_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_sorted_rows(masked_df, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)
    assert collect_sorted_rows(
        find_personal_data(create_documents_df(spark, EDGE_CASE_ROWS[:2]), field)
    ) == [(1, []), (2, [])]
    assert find_personal_data(create_documents_df(spark, []), field).isEmpty()


def test_query_hashes_pattern_spans_and_lists_all_spans(spark, tmp_path):
    write_table(
        tmp_path, "documents", doc_id=[1, 2], text=["😀 Mr Okafor 1.2.3.4 a@b.cd", None]
    )
    pattern_spans = "email:20:26,ip:12:19"
    assert collect_sorted_rows(queries.personal_data(spark, str(tmp_path))) == [
        (
            1,
            1,
            1,
            0,
            0,
            sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},name:5:11",
        ),
        (2, 0, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]
