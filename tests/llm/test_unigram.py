"""Tests comparing token counts and lattice likelihoods with exhaustive enumeration of segmentations."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlemill.llm.corpus import get_tokenizer_path
from candlemill.llm.likelihood import (
    DISCOUNT,
    EM_ITERATIONS,
    log_marginals,
    score_documents,
)
from candlemill.llm.queries import SUBWORD_VOCABULARY
from candlemill.llm.token_counts import count_tokens, viterbi_token_counts
from candlemill.llm.unigram import WORD_START, Trie, Vocabulary, evaluate_at_terminals
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)

# Use integer scores so that many segmentations tie.
TINY_VOCABULARY = Vocabulary(
    {"▁": -2, "a": -1, "b": -2, "ab": -3, "▁a": -2, "aba": -5, "bé": -4, "▁abab": -7},
    byte_score=-6,
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_sentencepiece(get_tokenizer_path(SUBWORD_VOCABULARY))


def find_prefix_pieces(
    text: str, vocabulary: Vocabulary
) -> list[tuple[int, float, int]]:
    """Return (character length, score, token count) for each piece that prefixes the text, including byte fallback."""
    scores = vocabulary.scores
    num_bytes = len(text[0].encode())
    byte_fallback = (
        [] if text[0] in scores else [(1, num_bytes * vocabulary.byte_score, num_bytes)]
    )
    return byte_fallback + [
        (end, scores[text[:end]], 1)
        for end in range(1, len(text) + 1)
        if text[:end] in scores
    ]


def enumerate_segmentations(text: str) -> list[tuple[float, int]]:
    if not text:
        return [(0, 0)]
    prefixes = find_prefix_pieces(text, TINY_VOCABULARY)
    return [
        (score + suffix_score, tokens + suffix_tokens)
        for end, score, tokens in prefixes
        for suffix_score, suffix_tokens in enumerate_segmentations(text[end:])
    ]


def reference_backward_pass(word: str, vocabulary: Vocabulary) -> tuple[int, float]:
    """Compute a word's Viterbi token count and log marginal by backward recursion, without a trie."""
    text = WORD_START + word
    best = {len(text): (0.0, 0)}
    log_beta = {len(text): 0.0}
    for pos in reversed(range(len(text))):
        prefixes = find_prefix_pieces(text[pos : pos + 16], vocabulary)
        best[pos] = min(
            (best[pos + length][0] - score, best[pos + length][1] + tokens)
            for length, score, tokens in prefixes
        )
        log_beta[pos] = np.logaddexp.reduce(
            [score + log_beta[pos + length] for length, score, _ in prefixes]
        )
    return best[0][1], log_beta[0]


def reference_em_step(words: set[str], vocabulary: Vocabulary) -> Vocabulary:
    """Run one expectation-maximization (EM) iteration word by word, without a trie."""
    piece_counts = dict.fromkeys(vocabulary.scores, 0.0)
    byte_count = 0.0
    for text in (WORD_START + word for word in words):
        lattice = [
            find_prefix_pieces(text[pos : pos + 16], vocabulary)
            for pos in range(len(text))
        ]
        log_beta, node_posteriors = {len(text): 0.0}, Counter({0: 1.0})
        for pos in reversed(range(len(text))):
            log_beta[pos] = np.logaddexp.reduce(
                [score + log_beta[pos + length] for length, score, _ in lattice[pos]]
            )
        for pos, pieces in enumerate(lattice):
            for length, score, tokens in pieces:
                edge_posterior = node_posteriors[pos] * math.exp(
                    score + log_beta[pos + length] - log_beta[pos]
                )
                node_posteriors[pos + length] += edge_posterior
                if text[pos : pos + length] in piece_counts:
                    piece_counts[text[pos : pos + length]] += edge_posterior
                else:
                    byte_count += edge_posterior * tokens
    return Vocabulary.from_counts(piece_counts, byte_count)


def split_words(text: bytes) -> list[str]:
    return [word.decode() for word in text.split()]


@settings(deadline=None)
@given(st.lists(st.text("abé😀", max_size=7), max_size=12))
def test_trie_results_match_exhaustive_enumeration(words):
    word_array = pa.array(words, pa.string())
    segmentations = [enumerate_segmentations(WORD_START + word) for word in words]
    counts = evaluate_at_terminals(
        word_array, lambda trie: viterbi_token_counts(trie, TINY_VOCABULARY)
    )
    marginals = evaluate_at_terminals(
        word_array, lambda trie: log_marginals(trie, TINY_VOCABULARY)
    )
    assert counts.tolist() == [
        min((-score, tokens) for score, tokens in paths)[1] for paths in segmentations
    ]
    assert marginals.tolist() == pytest.approx(
        [
            math.log(sum(math.exp(score) for score, _ in paths))
            for paths in segmentations
        ]
    )


def test_trie_has_one_node_per_distinct_prefix():
    words = ["ab", "aba", "abb", "b"]
    assert Trie(pa.array(words)).size == len(
        {(WORD_START + word)[:end] for word in words for end in range(5)}
    )


def test_vocabulary_is_a_probability_distribution(vocabulary):
    assert sum(map(math.exp, vocabulary.scores.values())) + 256 * math.exp(
        vocabulary.byte_score
    ) == pytest.approx(1)
    assert vocabulary.scores["▁the"] > vocabulary.scores["▁ocean"]
    assert "<s>" not in vocabulary.scores


def test_counts_tokens_in_edge_case_rows(spark, vocabulary):
    doc_words = [
        (doc_id, split_words((text or "").encode())) for doc_id, text in EDGE_CASE_ROWS
    ]
    token_counts = {
        word: reference_backward_pass(word, vocabulary)[0]
        for word in {word for _, words in doc_words for word in words}
    }
    expected = [
        (doc_id, len(words), sum(map(token_counts.get, words)))
        for doc_id, words in doc_words
    ]
    assert collect_sorted_rows(
        count_tokens(create_documents_df(spark, EDGE_CASE_ROWS), vocabulary)
    ) == sort_rows(expected)
    assert collect_sorted_rows(
        count_tokens(create_documents_df(spark, EDGE_CASE_ROWS[:1]), vocabulary)
    ) == [(1, 0, 0)]
    assert count_tokens(create_documents_df(spark, []), vocabulary).isEmpty()


@pytest.mark.parametrize("common_words", [0, 300])
def test_scores_are_the_same_whether_words_are_broadcast_or_joined(
    spark, vocabulary, common_words
):
    rows = [*EDGE_CASE_ROWS, (9, f"UNSEEN {generate_text(5, 30).upper()} ünï")]
    doc_words = [
        (doc_id, split_words((text or "").encode().lower())) for doc_id, text in rows
    ]
    counts = Counter(
        token for doc_id, words in doc_words if doc_id != 9 for token in [*words, None]
    )
    fitted_vocabulary, known_words, num_train_words = (
        vocabulary,
        set(counts) - {None},
        counts.total() - counts[None],
    )
    for _ in range(EM_ITERATIONS):
        fitted_vocabulary = reference_em_step(known_words, fitted_vocabulary)

    def compute_log_marginal(word: str) -> float:
        subword_score = (
            math.log(DISCOUNT * len(known_words))
            + reference_backward_pass(word, fitted_vocabulary)[1]
        )
        word_score = (
            math.log(counts[word] - DISCOUNT) if word in known_words else -math.inf
        )
        return np.logaddexp(word_score, subword_score) - math.log(num_train_words)

    marginals = {
        word: compute_log_marginal(word)
        for word in {word for _, words in doc_words for word in words}
    }
    total = counts.total()
    eos_prob = (counts[None] + 1) / (counts.total() + 2)

    def compute_expected_metrics(words: list[str]) -> tuple:
        train_counts = [counts[token] for token in [*words, None]]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in train_counts
        )
        lattice_score = sum(
            marginals[word] + math.log(1 - eos_prob) for word in words
        ) + math.log(eos_prob)
        return (
            len(train_counts),
            np.count_nonzero(train_counts),
            total,
            base_score,
            lattice_score / math.log(10),
        )

    scored_df = score_documents(
        create_documents_df(spark, rows),
        vocabulary,
        F.col("doc_id").eqNullSafe(9),
        common_words,
    )
    expected = sort_rows(
        (doc_id, doc_id == 9, *compute_expected_metrics(words))
        for doc_id, words in doc_words
    )
    assert collect_sorted_rows(scored_df) == [
        pytest.approx(row, abs=1e-6) for row in expected
    ]


def test_held_out_score_is_comparable_to_word_count_baseline(spark, vocabulary):
    rows = [(doc_id, generate_text(doc_id, 400)) for doc_id in range(70)]
    scored_df = score_documents(
        create_documents_df(spark, rows), vocabulary, F.col("doc_id") % 7 == 2
    ).filter("held_out")
    score, base_score = scored_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert 1.1 * base_score < score < 0


def test_scoring_handles_empty_training_set(spark):
    assert collect_sorted_rows(
        score_documents(
            create_documents_df(spark, [(1, None)]), TINY_VOCABULARY, F.lit(True)
        )
    ) == [(1, True, 1, 0, 0, 0, math.log10(0.5))]
    assert score_documents(
        create_documents_df(spark, []), TINY_VOCABULARY, F.lit(False)
    ).isEmpty()
