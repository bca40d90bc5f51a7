"""Tests for weakly supervised toxicity classification on a synthetic corpus with injected abusive terms."""

import random

import numpy as np
import pytest

from candlemill.llm.label_model import UNKNOWN, LabelModel
from candlemill.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from candlemill.llm.toxicity_voters import ONCE, REPEATED, SPARSE, extract_terms
from candlemill.sources.scratch import create_small_df
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"
KNOWN_ABUSE = ["idiot", "SCUM!", "worthless,"]
INVENTED_ABUSE = ["grobnak", "zurl", "vexmirk", "Plögg"]


def is_toxic(doc_id: int) -> bool:
    return doc_id % 10 < 2


def make_document_text(doc_id: int) -> str:
    rng = random.Random(doc_id)
    words = generate_text(doc_id, 40).split()
    for abusive_term in (
        rng.sample([KNOWN_ABUSE, INVENTED_ABUSE][doc_id % 2], 2)
        if is_toxic(doc_id)
        else []
    ):
        words.insert(rng.randrange(len(words)), abusive_term)
    return " ".join(words)


CORPUS = [(doc_id, make_document_text(doc_id)) for doc_id in range(100, 1000)]
DUPLICATE_DOCS = [
    (doc_id, "the quiet harbour idiot of the north scum")
    for doc_id in range(2000, 2300)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(is_toxic(doc_id))) for doc_id in range(100, 600)] + [
        (doc_id, 1) for doc_id, _ in DUPLICATE_DOCS
    ]
    edge_case_labels = [(100, 1), (102, None), (None, 1), (77_777, 1)]
    return fit_toxicity(
        create_documents_df(spark, CORPUS + DUPLICATE_DOCS + EDGE_CASE_ROWS),
        create_small_df(spark, labels + edge_case_labels, LABEL_SCHEMA),
    )


def test_label_model_learns_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(200_000) < 0.2
    vote_rates = np.array([[0.02, 0.05, 0.2, 0.01, 0.1], [0.7, 0.6, 0.5, 0.4, 0.8]])
    independent_votes = rng.random((len(y_true), 5)) < vote_rates[y_true.astype(int)]
    votes = np.column_stack(
        [independent_votes, independent_votes[:, 2] ^ (rng.random(len(y_true)) < 0.02)]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    label_model = LabelModel.fit(
        patterns, counts, np.full(len(counts), UNKNOWN), 1 - 0.4 ** patterns.sum(axis=1)
    )
    assert label_model.prior == pytest.approx(0.2, abs=0.02)
    assert label_model.accuracies == pytest.approx(
        [y_true[vote_column == 1].mean() for vote_column in votes.T], abs=0.03
    )
    assert label_model.parents[5] == 2 or label_model.parents[2] == 5
    assert label_model.posterior(np.array([[0, 0, 1, 0, 0, 1]])) < 0.05


def test_classifies_unlabeled_documents_including_out_of_lexicon_abuse(spark, model):
    scored_rows = collect_sorted_rows(
        score_toxicity(create_documents_df(spark, CORPUS[500:]), model)
    )
    assert (
        np.mean([predicted == is_toxic(doc_id) for doc_id, _, predicted in scored_rows])
        > 0.99
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored_rows
    )


def test_benign_words_in_duplicated_toxic_text_get_no_weight(model):
    assert not {"quiet", "harbour", "north", "quiet*"} & set(model.weights)


def test_keeps_edge_case_rows_and_drops_long_text_ending_in_abuse(spark, model):
    filtered_df = drop_toxic(
        create_documents_df(
            spark, [*EDGE_CASE_ROWS, (5, f"{generate_text(1, 30_000)} zurl, «grobnak»")]
        ),
        model,
    )
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(
        EDGE_CASE_ROWS
    )


def test_frequency_markers_count_each_occurrence_once_and_account_for_text_length(
    spark,
):
    texts = [
        None,
        "you there",
        "Grobnak!",
        "zurl zurl",
        f"zurl {generate_text(1, 500)} grobnaks",
    ]
    terms = extract_terms("text", ["you"], ["zurl", "grobnak", "grobn*"]).alias("terms")
    actual = dict(
        create_documents_df(spark, enumerate(texts)).select("doc_id", terms).collect()
    )
    expected = [
        [],
        ["you"],
        [ONCE, "grobn*", "grobnak"],
        [REPEATED, "zurl"],
        [REPEATED, SPARSE, "grobn*", "zurl"],
    ]
    assert actual == dict(enumerate(expected))


def test_fixed_labeling_functions_train_model_without_labels(spark):
    corpus_df = create_documents_df(spark, CORPUS)
    scored_rows = collect_sorted_rows(
        score_toxicity(
            corpus_df, fit_toxicity(corpus_df, create_small_df(spark, [], LABEL_SCHEMA))
        )
    )
    assert [doc_id for doc_id, _, predicted in scored_rows if predicted] == list(
        range(100, 1000, 10)
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:6]], ids=["empty", "harmless"])
def test_predicts_non_toxic_when_no_labeling_function_fires(spark, rows):
    corpus_df = create_documents_df(spark, rows)
    scored_df = score_toxicity(
        corpus_df,
        fit_toxicity(corpus_df, create_small_df(spark, [(1, 0)], LABEL_SCHEMA)),
    )
    assert collect_sorted_rows(scored_df, "predicted") == [(0,)] * len(rows)
