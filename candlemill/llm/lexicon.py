"""Aggregate word-level metrics by document. Each metric is computed once per distinct word in the corpus."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import Words, slice_by_bytes
from candlemill.llm.corpus import materialize

# Limits for the broadcast table of frequent words: number of words, and bytes per word.
MAX_COMMON_WORDS = 600_000
MAX_COMMON_WORD_BYTES = 64


def _select_frequent_words(lexicon: DataFrame, max_words: int) -> DataFrame:
    """Return up to ``max_words`` of the most frequent short words, keeping only whole frequency buckets."""
    frequency_bucket = F.floor(4 * F.log2("uses"))
    short_words = lexicon.filter(F.octet_length("word") <= MAX_COMMON_WORD_BYTES)
    num_words = 0
    for bucket, size in sorted(
        short_words.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        num_words += size
        if num_words > max_words:
            return short_words.filter(frequency_bucket > bucket)
    return short_words


def sum_over_words(
    texts: DataFrame,
    tokenize: Callable[[pa.Array], Words],
    lexicon: DataFrame,
    metrics: Sequence[str],
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id`` and the sum of each metric over the words in its text.

    ``texts`` needs a long ``doc_id`` and a non-null ``text``. ``lexicon`` needs a row for every ``word``, with its
    corpus frequency in ``uses``. The most frequent words are summed map-side using a broadcast lookup table. The rest
    are joined, and are rare enough not to cause skew.
    """
    metric_cols = [F.col(metric).cast("double") for metric in metrics]
    lookup = (
        _select_frequent_words(lexicon, max_common_words)
        .select("word", *metric_cols)
        .toArrow()
        .combine_chunks()
    )
    lookup_bc = texts.sparkSession.sparkContext.broadcast(lookup)
    keys = ["doc_id", "text_hash"]

    def sum_common_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            words = tokenize(rows["text"])
            indices = pc.index_in(words.distinct, lookup_bc.value["word"])
            sums = [
                words.sum_by_text(
                    lookup_bc.value[name].take(indices).fill_null(0).to_numpy()
                )
                for name in metrics
            ]
            is_rare = indices.is_null().to_numpy(zero_copy_only=False)[words.codes]
            offsets = np.searchsorted(words.owners[is_rare], np.arange(len(rows) + 1))
            rare_words = pa.ListArray.from_arrays(
                offsets, words.distinct.take(words.codes[is_rare])
            )
            yield pa.record_batch(
                [*rows.select(keys).columns, rare_words, *sums],
                names=[*keys, "rare", *metrics],
            )

    schema = ", ".join(
        [
            "doc_id long, text_hash long, rare array<string>",
            *(f"{name} double" for name in metrics),
        ]
    )
    partial_sums = materialize(
        texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
            sum_common_words, schema
        ),
        "word-sums",
    )
    rare_df = partial_sums.select(*keys, F.explode("rare").alias("word")).join(
        lexicon, "word"
    )
    combined = partial_sums.selectExpr(*keys, "1 AS copies", *metrics).union(
        rare_df.select(*keys, F.lit(0), *metric_cols)
    )
    # Duplicate rows share a grouping key, so divide their totals by the row count and explode back to one row each.
    per_copy = [(F.sum(name) / F.sum("copies")).alias(name) for name in metrics]
    totals = combined.groupBy(*keys).agg(F.sum("copies").alias("copies"), *per_copy)
    return totals.selectExpr(
        "doc_id", *metrics, "explode(sequence(1, copies)) AS copy"
    ).drop("copy")
