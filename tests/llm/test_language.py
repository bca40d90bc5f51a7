"""Tests for language identification on synthetic languages, including two pairs with overlapping syllables."""

import numpy as np
import pytest

from candlemill.llm.corpus import sample_per_label
from candlemill.llm.language import (
    NUM_FEATURES,
    fit_identifier,
    fit_linear_svm,
    identify_languages,
)
from candlemill.sources.scratch import create_small_df
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_documents_df,
    sort_rows,
    generate_text,
)

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (lang, generate_text(seed, 25, lang))
        for lang in SYLLABLES
        for seed in range(300 if lang == "en" else 40)
    ]
    invalid_rows = [(None, generate_text(1, 9)), ("de", None), ("fr", "12 34")]
    return fit_identifier(
        create_small_df(spark, rows + invalid_rows, LABELLED_SCHEMA),
        texts_per_language=60,
    )


def test_pairwise_classifiers_are_grouped_by_language_family(identifier):
    assert {
        family: (classifier.classes, len(classifier.machines))
        for family, classifier in identifier.contests.items()
    } == {
        None: (["germanic", "romance", "xx"], 3),
        "germanic": (["en", "nl"], 1),
        "romance": (["es", "pt"], 1),
        "xx": (["xx"], 0),
    }


def test_identifies_held_out_texts(spark, identifier):
    labels = [lang for lang in SYLLABLES for _ in range(40)]
    rows = [
        (i, generate_text(1000 + i, 15, lang).title()) for i, lang in enumerate(labels)
    ]
    predictions = collect_sorted_rows(
        identify_languages(create_documents_df(spark, rows), identifier)
    )
    assert np.mean([row[1] == lang for row, lang in zip(predictions, labels)]) > 0.97
    assert all(0.25 < row[2] <= 1 for row in predictions)


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, identifier):
    rows = [
        *EDGE_CASE_ROWS,
        (8, "12 + 34 😀"),
        (9, f"{generate_text(1, 3000, 'es')} {generate_text(1, 30_000, 'nl')}"),
        (10, "a"),
    ]
    predictions = collect_sorted_rows(
        identify_languages(create_documents_df(spark, rows), identifier)
    )
    assert [row[:1] for row in predictions] == sort_rows(row[:1] for row in rows)
    assert [
        (doc_id, score) for doc_id, lang, score, _ in predictions if lang == "und"
    ] == [(1, 0), (2, 0), (3, 0), (8, 0)]
    assert [
        (lang, family) for doc_id, lang, _, family in predictions if doc_id == 9
    ] == [("nl", "germanic")]
    assert identify_languages(create_documents_df(spark, []), identifier).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("es", "hola")] * 2, ("es", 1))]
)
def test_fits_with_fewer_than_two_languages(spark, rows, expected):
    model = fit_identifier(create_small_df(spark, rows, LABELLED_SCHEMA))
    assert collect_sorted_rows(
        identify_languages(create_documents_df(spark, [(1, "text")]), model),
        "lang_pred",
        "score",
    ) == [expected]


def test_fits_with_one_text_per_language(spark):
    rows = [(lang, generate_text(1, 200, lang)) for lang in SYLLABLES]
    model = fit_identifier(create_small_df(spark, rows, LABELLED_SCHEMA))
    assert list(model.predict([text for _, text in rows])[0]) == list(SYLLABLES)


def test_linear_svm_finds_maximum_margin():
    features = [(np.array([0]), np.array([value])) for value in (2.0, 5.0, -2.0, -9.0)]
    weights = fit_linear_svm(features, np.array([1, 1, -1, -1]))
    assert weights[[0, NUM_FEATURES]] == pytest.approx([0.5, 0], abs=0.1)


def test_sampling_caps_each_label_and_keeps_all_rows_of_rare_labels(spark):
    df = spark.range(3000).selectExpr("if(id < 2990, 'common', 'rare') AS label", "id")
    sample = collect_sorted_rows(sample_per_label(df, "label", 100))
    assert [label for label, *_ in sample] == ["common"] * 100 + ["rare"] * 10
    assert (
        collect_sorted_rows(sample_per_label(df.repartition(3), "label", 100)) == sample
    )
