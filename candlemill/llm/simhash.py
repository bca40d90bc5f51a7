"""Near-duplicate detection with SimHash fingerprints and an anchor-point similarity join over a covering code.

Every bit string lies within the covering radius of some codeword, its *home* anchor. If two strings are within ``t``
bits, each is within radius + ``t`` of the other's home anchor. Replicating each string to all anchors in that range,
and comparing it with the strings assigned to them, therefore finds every matching pair (Afrati et al., "Fuzzy Joins
Using MapReduce", 2012).

Over all 64 bits that would be tens of thousands of anchors per fingerprint. The scheme is therefore applied to each
half: fingerprints within 4 bits are within 2 in the low half or within 1 in the high half. With a Hamming code of
2**27 anchors per half, each fingerprint probes about 190 anchors, with no false negatives.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.columns import ColumnOrName
from candlemill.llm.corpus import (
    limit_arrow_batch_size,
    null_to_empty,
    row_key,
    materialize,
    unique_column_name,
)
from candlemill.operators.components import connected_components

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
COVERING_RADIUS = 1

# Fingerprints that share a home anchor are split into buckets of about this size, which are compared in separate tasks.
FINGERPRINTS_PER_BUCKET = 512

# Maximum number of comparisons a task holds in memory at once.
MAX_COMPARISONS_PER_BATCH = 1 << 20


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0]


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's signed 64-bit SimHash: the bits set in over half of the XXH64 hashes of its word shingles.

    The text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. Null texts and texts without words have the fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return F.arrow_udf(hash_batch, "long")(null_to_empty(text).cast("binary"))


@dataclass(frozen=True)
class CoveringCode:
    """A Hamming code, lengthened to ``width`` bits, over the fingerprint segment starting at ``first_bit``.

    Every non-zero syndrome corresponds to a single-bit flip, so the covering radius is 1.
    """

    first_bit: int
    width: int
    threshold: int

    def parity_checks(self) -> list[int]:
        """Return the parity-check masks. A codeword has an even number of bits set under each mask."""
        n_checks = (self.width + 1).bit_length() - 1
        syndromes = [bit % (2**n_checks - 1) + 1 for bit in range(self.width)]
        return [
            sum((syndrome >> i & 1) << bit for bit, syndrome in enumerate(syndromes))
            for i in range(n_checks)
        ]

    def _flips_by_syndrome(self, max_weight: int) -> list[list[int]]:
        """For each syndrome, list the XOR masks of up to ``max_weight`` bits that yield a codeword, fewest bits first."""
        checks = self.parity_checks()
        flips: list[list[int]] = [[] for _ in range(2 ** len(checks))]
        for weight in range(max_weight + 1):
            for bits in combinations(range(self.width), weight):
                mask = sum(1 << bit for bit in bits)
                flips[
                    sum(
                        (mask & check).bit_count() % 2 << i
                        for i, check in enumerate(checks)
                    )
                ].append(mask)
        return flips

    def _at_anchors(self, fingerprints: DataFrame, flips: list[list[int]]) -> DataFrame:
        bits = f"(shiftrightunsigned(fingerprint, {self.first_bit}) & {2**self.width - 1}L)"
        parities = [
            f"bit_count(bits & {check}L) % 2 * {2**i}"
            for i, check in enumerate(self.parity_checks())
        ]
        flip_masks = F.from_json(F.lit(json.dumps(flips)), "array<array<bigint>>")[
            F.expr(" + ".join(parities))
        ]
        exploded_df = fingerprints.selectExpr(
            "fingerprint", f"{bits} AS bits"
        ).withColumn("flip", F.explode(flip_masks))
        return exploded_df.selectExpr(
            f"(bits ^ flip) * {FINGERPRINT_BITS} + {self.first_bit} AS anchor",
            "fingerprint",
        )

    def homes(self, fingerprints: DataFrame) -> DataFrame:
        """Assign each ``fingerprint`` to its nearest ``anchor``."""
        return self._at_anchors(
            fingerprints,
            [flips[:1] for flips in self._flips_by_syndrome(COVERING_RADIUS)],
        )

    def visits(self, fingerprints: DataFrame) -> DataFrame:
        """Replicate each ``fingerprint`` to every ``anchor`` within the covering radius plus the threshold."""
        return self._at_anchors(
            fingerprints, self._flips_by_syndrome(COVERING_RADIUS + self.threshold)
        )


def build_covering_codes(max_distance: int) -> list[CoveringCode]:
    """Build covering codes over fingerprint segments, each with a threshold of at most 2.

    Any two fingerprints within ``max_distance`` bits are within the threshold in at least one segment.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits.")
    n_segments = max(2, max_distance // 3 + 1)
    bounds = [FINGERPRINT_BITS * i // n_segments for i in range(n_segments + 1)]
    thresholds = [(max_distance - i) // n_segments for i in range(n_segments)]
    return [
        CoveringCode(low, high - low, limit)
        for low, high, limit in zip(bounds, bounds[1:], thresholds)
        if limit >= 0
    ]


def _reduce_to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce ``edges`` to at most one per node, pointing to its component's smallest node. Connectivity is preserved."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[roots[endpoints[:, 0]] != roots[endpoints[:, 1]]]):
        np.minimum.at(roots, roots[endpoints].max(axis=1), roots[endpoints].min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return np.column_stack([nodes, nodes[roots]])[roots != np.arange(len(nodes))]


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    lane_fingerprints: int = FINGERPRINTS_PER_BUCKET,
) -> DataFrame:
    """Return edges ``(one, other)`` that connect near duplicates among the distinct fingerprints.

    The connected components match those of all pairs within ``max_distance``. Each task reduces its pairs to star
    graphs, so it never emits every pair in a large cluster of near duplicates.
    """
    first_code, *other_codes = build_covering_codes(max_distance)
    index_df = first_code.homes(fingerprints)
    probes_df = first_code.visits(fingerprints)
    for code in other_codes:
        index_df = index_df.union(code.homes(fingerprints))
        probes_df = probes_df.union(code.visits(fingerprints))

    bucket_counts_df = index_df.groupBy("anchor").agg(
        F.ceil(F.count("*") / lane_fingerprints).alias("lanes")
    )
    salted_df = index_df.join(bucket_counts_df, "anchor").withColumn(
        "lane", F.pmod(F.xxhash64("fingerprint"), "lanes")
    )
    buckets_df = salted_df.groupBy("anchor", "lane").agg(
        F.collect_list("fingerprint").alias("hosts")
    )
    replicated_df = probes_df.join(bucket_counts_df, "anchor").withColumn(
        "lane", F.expr("explode(sequence(0, lanes - 1))")
    )
    candidates_df = replicated_df.join(buckets_df, ["anchor", "lane"]).filter(
        F.array_min("hosts") < F.col("fingerprint")
    )
    step = max(1, MAX_COMPARISONS_PER_BATCH // lane_fingerprints)

    def find_matches(batch: pa.RecordBatch) -> np.ndarray:
        candidates = batch["hosts"].flatten().to_numpy()
        probes = np.repeat(
            batch["fingerprint"].to_numpy(), batch["hosts"].value_lengths().to_numpy()
        )
        is_match = (candidates < probes) & (
            np.bitwise_count((candidates ^ probes).view(np.uint64)) <= max_distance
        )
        return np.column_stack([probes[is_match], candidates[is_match]])

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            edges = [
                _reduce_to_star_edges(find_matches(batch.slice(start, step)))
                for start in range(0, len(batch), step)
            ]
            yield pa.record_batch(
                list(_reduce_to_star_edges(np.concatenate(edges)).T),
                names=["one", "other"],
            )

    return candidates_df.select("fingerprint", "hosts").mapInArrow(
        compare_batches, "one long, other long"
    )


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's ``row`` key, ``doc_id`` and ``fingerprint``, with its group's ``first`` id and row key.

    Fingerprints are deduplicated before the similarity join, so exact duplicates add no comparisons.
    """
    limit_arrow_batch_size(documents.sparkSession)
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        documents.select(row_key().alias("row"), "doc_id", fingerprint_col),
        "fingerprints",
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct-fingerprints",
    )

    components_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance), "one", "other"
    )
    joined_df = distinct_df.join(
        components_df, F.col("fingerprint") == F.col("node"), "left"
    )
    members_df = joined_df.select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    # Materialize because Spark can't split a skewed partition in a join that directly follows an aggregation.
    canonical_df = materialize(
        members_df.groupBy("root").agg(F.min("first").alias("first")), "group-firsts"
    )
    return fingerprints_df.join(
        members_df.drop("first").join(canonical_df, "root"), "fingerprint"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. The full text is hashed, and
    null and empty texts are matched like any other. Each input row yields one output row, including duplicates. Rows
    with a null id still connect other rows, and their component id is null only if every id in the group is null.
    """
    groups_df = _assign_duplicate_groups(documents, shingle_words, max_distance)
    return groups_df.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest ``doc_id``, with all its columns.

    Null ids sort last, identical rows are deduplicated, and all texts without words form a single group.
    """
    canonical_df = _assign_duplicate_groups(
        documents, shingle_words, max_distance
    ).filter("row = first.row")
    join_key = unique_column_name(documents, "row")
    deduplicated_df = documents.withColumn(join_key, row_key()).dropDuplicates(
        [join_key]
    )
    return deduplicated_df.join(
        canonical_df.select(F.col("row").alias(join_key)), join_key, "left_semi"
    ).drop(join_key)
