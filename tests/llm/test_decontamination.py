"""Tests for detecting verbatim and re-parameterised benchmark items. All questions are synthetic."""

import pytest

from candlemill.llm import decontamination
from candlemill.llm.decontamination import drop_contaminated, find_contamination
from candlemill.sources.scratch import create_small_df
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)

QUESTION_TEMPLATE = "{} walks {} {} to the market and meets {} there. How far has {} walked when {} returns home?"
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format(
    "Maria", "3.5", "km", "Jonas", "Maria", "Jonas"
)
PASSAGE = generate_text(40, 60)
BENCHMARK_ITEMS = [
    (1, BENCHMARK_QUESTION),
    (2, PASSAGE),
    (3, PASSAGE),
    (4, "What is 12 times 7?"),
    (5, "Yes, indeed."),
    (6, None),
    (7, ""),
]

# Case name -> (text embedded in a document, expected benchmark item id, whether the match is re-parameterised).
CASES = {
    "verbatim": (BENCHMARK_QUESTION, 1, False),
    "in lower case": (BENCHMARK_QUESTION.lower(), 1, False),
    "shouted, with other punctuation": (
        BENCHMARK_QUESTION.upper().replace(" ", "!!\n"),
        1,
        False,
    ),
    "other parameters": (
        QUESTION_TEMPLATE.format("Óscar", "twelve", "miles", "Li", "Óscar", "Li"),
        1,
        True,
    ),
    "a unit stuck to its number": (
        BENCHMARK_QUESTION.replace("3.5 km", "1,200m"),
        1,
        True,
    ),
    "one name split in two": (
        QUESTION_TEMPLATE.format("Ann", "4", "km", "Bob", "Cem", "Dee"),
        None,
        False,
    ),
    "two names merged": (
        QUESTION_TEMPLATE.format("Ann", "4", "km", "Ann", "Ann", "Ann"),
        None,
        False,
    ),
    "slots of another type": (
        QUESTION_TEMPLATE.format("7", "Ann", "km", "8", "7", "8"),
        None,
        False,
    ),
    "a part of a passage": (" ".join(PASSAGE.split()[20:33]), 2, False),
    "an edited passage": (
        " ".join(word if i % 10 else "x" for i, word in enumerate(PASSAGE.split())),
        2,
        False,
    ),
    "a phrase of a passage": (" ".join(PASSAGE.split()[20:29]), None, False),
    "at the end of a long text": (f"{generate_text(1, 20_000)} {PASSAGE}", 2, False),
    "a short item": ("what is 12 times 7", 4, False),
    "a template that is too short to tell": ("what is 3 times 5", None, False),
    "an item that is too short to tell": ("Yes, indeed.", None, False),
}
ROWS = [
    (100 + i, f"{generate_text(i, 9)} {text} {generate_text(-i, 9)}")
    for i, (text, *_) in enumerate(CASES.values())
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_small_df(
        spark, BENCHMARK_ITEMS, "item_id long, text string"
    ).selectExpr("*", "1 AS item", "2 AS size")


@pytest.fixture(scope="module")
def found(spark, benchmark) -> list[tuple]:
    report = find_contamination(
        create_documents_df(spark, ROWS + EDGE_CASE_ROWS), benchmark
    )
    return collect_sorted_rows(
        report, "doc_id", "contaminated", "n_items", "item_id", "reparameterised"
    )


@pytest.mark.parametrize(("at", "case"), list(enumerate(CASES)))
def test_flags_only_contaminated_documents(found, at, case):
    _, item_id, reparameterised = CASES[case]
    assert [row[1:] for row in found if row[0] == 100 + at] == [
        (bool(item_id), int(bool(item_id)), item_id, reparameterised)
    ]


def test_edge_case_rows_are_not_flagged(found):
    ids = [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert [row for row in found if row[0] in ids] == sort_rows(
        (doc_id, False, 0, None, False) for doc_id in ids
    )


def test_drops_only_contaminated_rows_without_broadcast(spark, benchmark, monkeypatch):
    for limit in ("MAX_BROADCAST_TEMPLATES", "MAX_BROADCAST_DOCUMENTS"):
        monkeypatch.setattr(decontamination, limit, 0)
    clean_df = drop_contaminated(
        create_documents_df(
            spark,
            [
                *EDGE_CASE_ROWS,
                (5, BENCHMARK_QUESTION),
                (5, BENCHMARK_QUESTION),
                (None, PASSAGE),
            ],
        ),
        benchmark,
    )
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)


def test_handles_empty_inputs(spark, benchmark):
    assert collect_sorted_rows(
        find_contamination(create_documents_df(spark, ROWS[:1]), benchmark.limit(0)),
        "contaminated",
    ) == [(False,)]
    assert find_contamination(create_documents_df(spark, []), benchmark).isEmpty()
