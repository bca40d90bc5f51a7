"""PII detection and masking with regex patterns and a skip-chain conditional random field (CRF).

The patterns detect PII with a recognisable format, and their spans are always kept. The CRF uses them as features and
adds names, street addresses, account numbers, credentials, local phone numbers and non-ASCII e-mail addresses.
Its skip edges propagate a label from a mention with a cue word to every matching mention in the document.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from candlemill.llm.batches import slice_by_bytes
from candlemill.llm.corpus import limit_arrow_batch_size, null_to_empty
from candlemill.llm.pii_mentions import FEATURES, build_mention_graph
from candlemill.llm.pii_patterns import PATTERNS, Span, find_pattern_spans
from candlemill.llm.skip_chain import Field

PII_TYPES = (*PATTERNS, "name", "address", "account", "credential")
LABELS = (None, *PII_TYPES)

SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)

# The CRF is trained on at most this many annotated texts, in this many partitions whose weights are then averaged.
MAX_EXAMPLES = 4000
TRAINING_PARTITIONS = 4

# Approximate number of text bytes processed in one run of message passing.
MAX_BYTES_PER_BATCH = 1 << 20


def _fit_partition(examples: pa.Table) -> pa.Table:
    """Fit the CRF on one partition of the annotated texts and return its node count and weights."""
    examples = examples.sort_by("text")
    texts = examples["text"].to_pylist()
    annotations = examples["spans"].to_pylist()
    graph, mention_offsets = build_mention_graph(
        texts, [find_pattern_spans(text) for text in texts]
    )
    char_labels = [np.zeros(len(text), np.int8) for text in texts]
    for labels, spans in zip(char_labels, annotations):
        for span in spans:
            labels[span["start"] : span["end"]] = LABELS.index(span["kind"])
    true_labels = np.array(
        [char_labels[text_idx][start] for text_idx, start, _ in mention_offsets],
        np.int64,
    )
    crf = Field.fit(graph, true_labels, len(FEATURES), len(LABELS))
    return pa.table(
        {
            "nodes": [graph.nodes],
            "unary": [crf.unary.ravel()],
            "penalties": [crf.penalties],
        }
    )


def fit_tagger(
    annotated_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    num_partitions: int = TRAINING_PARTITIONS,
) -> Field:
    """Fit the CRF on at most ``max_examples`` rows with ``text`` and ``spans`` (kind, start, end) columns.

    Each partition is fitted in a separate task, and the weights are averaged (Mann et al., 2009). Rows with null
    text or null spans are dropped. Raises ``ValueError`` if no mentions remain.
    """
    sample_df = (
        annotated_df.select("text", "spans")
        .dropna()
        .orderBy(F.xxhash64("text"))
        .limit(max_examples)
    )
    partitioned_df = sample_df.withColumn(
        "part", F.pmod(F.xxhash64("text"), F.lit(num_partitions))
    ).repartitionByRange(num_partitions, "part")
    schema = "nodes long, unary array<double>, penalties array<double>"
    partition_models = sorted(
        partitioned_df.groupBy("part")
        .applyInArrow(_fit_partition, schema)
        .where("nodes > 0")
        .collect()
    )
    if not partition_models:
        raise ValueError("The annotated texts hold nothing to learn from.")
    node_counts, *weights = zip(*partition_models)
    unary, penalties = (
        np.average(values, axis=0, weights=node_counts) for values in weights
    )
    return Field(unary.reshape(len(LABELS), -1), penalties)


def _is_covered_by_pattern(
    mention_offsets: np.ndarray, pattern_spans: list[list[Span]]
) -> np.ndarray:
    """Return a boolean mask of the mentions that are fully contained in a pattern span."""
    spans = [(-1, 0, 0)] + [
        (text_idx, start, end)
        for text_idx, text_spans in enumerate(pattern_spans)
        for _, start, end in text_spans
    ]
    # Pack the text index into the high bits so that the offsets of all texts share one sort order.
    spans, mentions = (
        (rows[:, :1] << 32) + rows[:, 1:]
        for rows in (np.array(sorted(spans)), mention_offsets)
    )
    running_max_end = np.maximum.accumulate(spans[:, 1])
    return (
        running_max_end[np.searchsorted(spans[:, 0], mentions[:, 0], "right") - 1]
        >= mentions[:, 1]
    )


def _tag_texts(texts: list[str], crf: Field) -> Iterator[tuple[list[Span], list[Span]]]:
    """Return the pattern spans and the additional CRF spans for each text."""
    pattern_spans = [find_pattern_spans(text) for text in texts]
    graph, mention_offsets = build_mention_graph(texts, pattern_spans)
    labels = crf.marginals(graph).argmax(axis=0)
    labels[_is_covered_by_pattern(mention_offsets, pattern_spans)] = 0
    chained_nodes = set(graph.edges[0][:, 1].tolist())
    crf_spans: list[list[Span]] = [[] for _ in texts]
    for node in np.flatnonzero(labels).tolist():
        text_idx, start, end = mention_offsets[node].tolist()
        if node in chained_nodes and labels[node - 1] == labels[node]:
            start = crf_spans[text_idx].pop().start
        crf_spans[text_idx].append(Span(LABELS[labels[node]], start, end))
    return zip(pattern_spans, crf_spans)


def _derive_from_spans(
    crf: Field, derive_fn: Callable, return_type: pa.DataType
) -> Column:
    """Build a column by applying ``derive_fn`` to each text, its pattern spans and its CRF spans."""

    def process_chunk(texts: list[str]) -> pa.Array:
        return pa.array(
            [
                derive_fn(text, *spans)
                for text, spans in zip(texts, _tag_texts(texts, crf))
            ],
            return_type,
        )

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                process_chunk(texts[chunk].to_pylist())
                for chunk in slice_by_bytes(texts, MAX_BYTES_PER_BATCH)
            ]
        )

    return F.arrow_udf(process_batch, from_arrow_type(return_type))(
        null_to_empty("text")
    )


def _list_spans(
    _: str, pattern_spans: list[Span], crf_spans: list[Span]
) -> list[tuple]:
    spans = [(*span, True) for span in pattern_spans] + [
        (*span, False) for span in crf_spans
    ]
    return sorted(spans, key=lambda span: (PII_TYPES.index(span[0]), span[1:]))


def _mask_spans(text: str, pattern_spans: list[Span], crf_spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(
        pattern_spans + crf_spans, key=lambda span: (span.start, -span.end)
    ):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(documents: DataFrame, crf: Field) -> DataFrame:
    """Return each document's ``doc_id`` and PII ``spans`` (kind, start, end, ``by_pattern``).

    Spans are sorted in ``PII_TYPES`` order, then by start, and may overlap. Offsets are in code points, and the end
    is exclusive. Texts are scanned in full, in linear time; null or empty text has no spans. Every input row
    produces one output row, including duplicates and rows with a null id. No shuffle is required.
    """
    limit_arrow_batch_size(documents.sparkSession)
    return documents.select(
        "doc_id", _derive_from_spans(crf, _list_spans, SPANS_ARROW_TYPE).alias("spans")
    )


def mask_personal_data(documents: DataFrame, crf: Field) -> DataFrame:
    """Replace each PII span in ``text`` with its type, such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged into one mask with the type of the earliest span, or the longest on a tie. Null text
    stays null, and text without PII is unchanged.
    """
    limit_arrow_batch_size(documents.sparkSession)
    masked_text = _derive_from_spans(crf, _mask_spans, pa.string())
    return documents.withColumn("text", F.when(F.col("text").isNotNull(), masked_text))
