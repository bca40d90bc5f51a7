"""Compute each document's probability under a unigram subword model, marginalised over all segmentations.

Pieces never span whitespace, so a document's lattice is a chain of word lattices, and its marginal probability is the
product of the word marginals. Each distinct word's lattice is therefore evaluated only once for the whole corpus.

The model is fitted on the training documents. Each training word is also treated as a single piece, which adds one
path through its lattice. All other words are segmented into vocabulary pieces, whose probabilities are estimated by
expectation-maximisation.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import Words, slice_by_bytes
from candlemill.llm.corpus import broadcast_model, null_to_empty, materialize
from candlemill.llm.lexicon import MAX_COMMON_WORDS, sum_over_words
from candlemill.llm.unigram import TRIE_BYTES, Trie, Vocabulary, evaluate_at_terminals

WORD_COUNT_SCHEMA = "word string, uses long, train_uses long"

# Absolute discount on each training word's count, reserving mass for the subword model (Ney, Essen and Kneser, 1994).
DISCOUNT = 0.75

EM_ITERATIONS = 2


def log_marginals(trie: Trie, vocabulary: Vocabulary) -> np.ndarray:
    """Return each prefix's log probability, marginalised over its segmentations with the forward algorithm."""
    forward = np.zeros(trie.size)
    for level in trie.lattice(vocabulary):
        forward[level.nodes] = np.logaddexp.reduceat(
            forward[level.sources] + level.scores, level.firsts
        )
    return forward


def expected_piece_counts(trie: Trie, vocabulary: Vocabulary) -> np.ndarray:
    """Return each piece's expected count over all segmentations of the trie's words, with the byte token count last."""
    forward = log_marginals(trie, vocabulary)
    counts = np.zeros(vocabulary.piece_states.max(initial=0) + 1)
    node_counts = np.bincount(trie.terminals, minlength=trie.size).astype(float)
    for level in reversed(list(trie.lattice(vocabulary))):
        edge_counts = node_counts[level.targets] * np.exp(
            forward[level.sources] + level.scores - forward[level.targets]
        )
        np.add.at(node_counts, level.sources, edge_counts)
        np.add.at(counts, level.states, edge_counts * level.tokens)
    return counts[np.append(vocabulary.piece_states, 0)]


def fit_pieces(words: DataFrame, vocabulary: Vocabulary) -> Vocabulary:
    """Re-estimate the piece probabilities with one expectation-maximisation iteration over the ``word`` column."""
    vocabulary_bc = broadcast_model(words.sparkSession, vocabulary)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(vocabulary_bc.value.scores) + 1)
        for sorted_words in (batch["word"].sort() for batch in batches):
            for row_slice in slice_by_bytes(sorted_words, TRIE_BYTES):
                piece_counts += expected_piece_counts(
                    Trie(sorted_words[row_slice]), vocabulary_bc.value
                )
        yield pa.record_batch(
            [np.flatnonzero(piece_counts), piece_counts[piece_counts > 0]],
            names=["piece", "uses"],
        )

    totals = (
        words.select("word")
        .mapInArrow(count_pieces, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
    )
    counts_by_id = dict(zip(*totals.toArrow().to_pydict().values()))
    counts = {
        piece: counts_by_id.get(piece_id, 0)
        for piece_id, piece in enumerate(vocabulary.scores)
    }
    return Vocabulary.from_counts(counts, counts_by_id.get(len(counts), 0))


def _split_lowercase_words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        words = _split_lowercase_words(rows["text"])
        is_train = rows["trains"].to_numpy(zero_copy_only=False)[words.owners]
        counts = [
            np.bincount(codes, minlength=len(words.distinct))
            for codes in (words.codes, words.codes[is_train])
        ]
        yield pa.record_batch(
            [words.distinct, *counts], names=["word", "uses", "train_uses"]
        )


def _build_scored_lexicon(
    texts: DataFrame, held_out: Column, vocabulary: Vocabulary
) -> DataFrame:
    """Return each distinct ``word`` with its counts (``uses``, ``train_uses``) and log10 ``marginal`` probability.

    Pieces are fitted on deduplicated training words, because unseen words resemble rare words more than common ones.
    """
    partial_counts = texts.select("text", (~held_out).alias("trains")).mapInArrow(
        _count_words, WORD_COUNT_SCHEMA
    )
    counts = partial_counts.groupBy("word").agg(
        F.sum("uses").alias("uses"), F.sum("train_uses").alias("train_uses")
    )
    sorted_counts = materialize(counts.sortWithinPartitions("word"), "word-counts")
    for _ in range(EM_ITERATIONS):
        vocabulary = fit_pieces(sorted_counts.filter("train_uses > 0"), vocabulary)
    vocabulary_bc = broadcast_model(texts.sparkSession, vocabulary)

    def add_marginals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marginals = evaluate_at_terminals(
                batch["word"], lambda trie: log_marginals(trie, vocabulary_bc.value)
            )
            yield batch.append_column("marginal", pa.array(marginals / math.log(10)))

    return materialize(
        sorted_counts.mapInArrow(
            add_marginals, f"{WORD_COUNT_SCHEMA}, marginal double"
        ),
        "lexicon",
    )


def _word_log_probability(train_words: int, distinct_words: int) -> Column:
    """Return a word's log10 probability, interpolating the subword model with the whole-word estimate, if any."""
    if not train_words:
        return F.col("marginal")
    subword_log_prob = F.col("marginal") + math.log10(
        DISCOUNT * distinct_words / train_words
    )
    word_prob = (F.col("train_uses") - DISCOUNT) / train_words
    return F.when(
        word_prob > 0, F.log10(word_prob + F.pow(10.0, subword_log_prob))
    ).otherwise(subword_log_prob)


def score_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Return each document's log10 probability as ``score``, with a word-frequency baseline as ``base_score``.

    Each text is tokenised into ASCII-lowercased words plus one end-of-sequence (EOS) token. ``score`` marginalises
    over all segmentations of the words. Piece, whole-word and EOS probabilities are estimated from the training
    documents: those where ``held_out``, a predicate on ``doc_id``, is false. ``base_score`` uses their whole-token
    frequencies with add-one smoothing, and maps all unseen words to one unknown token without segmenting them. The
    other columns are ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training) and
    ``train_tokens``.

    A null or empty text contains only EOS. Sums are in log space, so long texts don't underflow. Duplicates and rows
    with a null id count in training like any other row. Each input row produces one output row, so an empty input
    returns no rows.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    lexicon = _build_scored_lexicon(texts, held_out, vocabulary)
    train_count = F.col("train_uses")
    eos_count = texts.filter(~held_out).count()
    train_words, distinct_words = lexicon.agg(
        F.zeroifnull(F.sum(train_count)), F.count_if(train_count > 0)
    ).first()
    train_tokens = train_words + eos_count
    distinct_tokens = distinct_words + (eos_count > 0)
    eos_prob = (eos_count + 1) / (train_tokens + 2)

    marginal = _word_log_probability(train_words, distinct_words)
    metrics = {
        "words": F.lit(1),
        "known": train_count > 0,
        "log_count": F.log10(train_count + 1),
        "marginal": marginal,
    }
    sums = sum_over_words(
        texts,
        _split_lowercase_words,
        lexicon.withColumns(metrics),
        list(metrics),
        max_common_words,
    )
    n_tokens = F.col("words").cast("long") + 1
    base_score = (
        F.col("log_count")
        + math.log10(eos_count + 1)
        - n_tokens * math.log10(train_tokens + distinct_tokens + 1)
    )
    return sums.select(
        "doc_id",
        held_out.alias("held_out"),
        n_tokens.alias("n_tokens"),
        (F.col("known").cast("long") + int(eos_count > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (
            F.col("marginal")
            + F.col("words") * math.log10(1 - eos_prob)
            + math.log10(eos_prob)
        ).alias("score"),
    )
