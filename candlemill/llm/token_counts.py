"""Token counting for a unigram vocabulary, using a trie of pre-tokens to share Viterbi work across common prefixes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import Words, slice_by_bytes
from candlemill.llm.corpus import broadcast_model, null_to_empty
from candlemill.llm.unigram import Trie, Vocabulary, evaluate_at_terminals


def viterbi_token_counts(trie: Trie, vocabulary: Vocabulary) -> np.ndarray:
    """Return the token count of each prefix's most likely segmentation, breaking ties by fewest tokens."""
    best_scores = np.zeros(trie.size)
    counts = np.zeros(trie.size, np.int64)
    int64_max = np.iinfo(np.int64).max
    for level in trie.lattice(vocabulary):
        path_scores = best_scores[level.sources] + level.scores
        best_scores[level.nodes] = np.maximum.reduceat(path_scores, level.firsts)
        lengths = np.where(
            path_scores == best_scores[level.targets],
            counts[level.sources] + level.tokens,
            int64_max,
        )
        counts[level.nodes] = np.minimum.reduceat(lengths, level.firsts)
    return counts


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and ``n_tokens`` without materializing token ids.

    Texts are split into pre-tokens on ASCII whitespace, with case preserved and no length limit. Each trie is built
    locally from a batch of thousands of documents, so no shuffle is needed. Null and empty texts have zero words and
    tokens. Each input row yields one output row, including duplicates and null ids, so empty input gives empty output.
    """
    broadcast_vocab = broadcast_model(documents.sparkSession, vocabulary)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            words = Words.of(chunk["text"])
            counts = evaluate_at_terminals(
                words.distinct,
                lambda trie: viterbi_token_counts(trie, broadcast_vocab.value),
            )
            columns = [
                chunk["doc_id"],
                words.sum_by_text(np.ones_like(counts)),
                words.sum_by_text(counts),
            ]
            yield pa.record_batch(columns, names=["doc_id", "n_words", "n_tokens"])

    texts_df = documents.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return texts_df.mapInArrow(
        count_partition_tokens, "doc_id long, n_words long, n_tokens long"
    )
