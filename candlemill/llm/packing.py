"""Pack tokenised documents into context-length sequences, using a least-squares plan over their lengths.

The plan assigns a position to the n-th piece of each length. Spark ranks the pieces within each length and joins them
to the plan, so the driver holds only the histogram and the plan, both bounded by the context length.
"""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.columns import numeric_array_literal
from candlemill.llm.corpus import limit_arrow_batch_size, materialize
from candlemill.llm.packing_plan import plan_patterns
from candlemill.llm.token_ids import TOKEN_ID_DTYPE, tokenize_into_pieces
from candlemill.sources.scratch import create_small_df

CONTEXT_LENGTH = 2048
EOS_TOKEN_ID = 1

# Maximum padding fraction of a greedily packed sequence. Pieces that can't be packed within it are split instead.
MAX_PADDING = 0.01

# Each length is salted for ranking, so that a bucket holds at most about 1 / MAX_SALT_BUCKETS of all tokens.
MAX_SALT_BUCKETS = 1 << 16

# A run places ``count`` pieces of one ``length``, starting at rank ``first_rank``. Beginning at position ``origin``
# in the concatenated sequences, it places ``abreast`` consecutive pieces every ``stride`` tokens.
RUN_SCHEMA = (
    "length long, first_rank long, count long, origin long, abreast long, stride long"
)


def _plan_runs(
    histogram: Mapping[int, int], window: int, max_padding: float
) -> list[tuple]:
    """Return the packing plan as ``RUN_SCHEMA`` rows. Leftover pieces are concatenated at the end."""
    patterns, leftovers = plan_patterns(histogram, window, int(max_padding * window))
    runs, next_rank, position = [], Counter(), 0
    for lengths, repeats in patterns:
        origin = position
        for length, pieces_per_sequence in sorted(lengths.items(), reverse=True):
            runs.append(
                (
                    length,
                    next_rank[length],
                    pieces_per_sequence * repeats,
                    origin,
                    pieces_per_sequence,
                    window,
                )
            )
            next_rank[length] += pieces_per_sequence * repeats
            origin += pieces_per_sequence * length
        position += repeats * window
    for length, count in sorted(leftovers.items(), reverse=True):
        runs.append((length, next_rank[length], count, position, 1, length))
        position += count * length
    return runs


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], window: int
) -> DataFrame:
    """Add a zero-based ``rank`` within each piece length. Frequent lengths are salted to avoid skew."""
    token_counts = [length * histogram.get(length, 0) for length in range(window + 1)]
    total = max(1, sum(token_counts))
    num_buckets = numeric_array_literal(
        [1 + MAX_SALT_BUCKETS * count // total for count in token_counts], "int"
    )[F.col("length")]
    salted = pieces.withColumn(
        "lane", F.pmod(F.xxhash64("doc_id", "start"), num_buckets)
    )
    preceding_buckets = (
        Window.partitionBy("length")
        .orderBy("lane")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_offset = F.coalesce(F.sum("count").over(preceding_buckets), F.lit(0)).alias(
        "before"
    )
    bucket_offsets = (
        salted.groupBy("length", "lane").count().select("length", "lane", rank_offset)
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("doc_id", "start", F.crc32("ids"))
    )
    ranked = salted.withColumn("place", local_rank).join(
        F.broadcast(bucket_offsets), ["length", "lane"]
    )
    return ranked.withColumn("rank", F.col("before") + F.col("place") - 1)


def pack_pieces(
    pieces: DataFrame, window: int = CONTEXT_LENGTH, max_padding: float = MAX_PADDING
) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to pieces of 1 to ``window`` tokens. ``pieces`` is read three times."""
    histogram = dict(pieces.groupBy("length").count().collect())
    runs = create_small_df(
        pieces.sparkSession, _plan_runs(histogram, window, max_padding), RUN_SCHEMA
    )
    positioned = (
        _rank_within_length(pieces, histogram, window)
        .join(F.broadcast(runs), "length")
        .withColumn("nth", F.col("rank") - F.col("first_rank"))
        .filter("nth >= 0 AND nth < count")
        .withColumn(
            "position",
            F.expr("origin + nth div abreast * stride + nth % abreast * length"),
        )
        .withColumn("room", window - F.col("position") % window)
    )
    split_sql = """inline(if(
        length <= room,
        array(struct(0L AS skipped, length AS taken)),
        array(struct(0L AS skipped, room AS taken), struct(room AS skipped, length - room AS taken))))"""
    return positioned.selectExpr("*", split_sql).selectExpr(
        "doc_id",
        "start + skipped AS start",
        "taken AS length",
        "doc_tokens",
        f"substring(ids, skipped * {TOKEN_ID_DTYPE.itemsize} + 1, taken * {TOKEN_ID_DTYPE.itemsize}) AS ids",
        f"(position + skipped) div {window} AS sequence_id",
        f"(position + skipped) % {window} AS offset",
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    window: int = CONTEXT_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Tokenise and pack documents into sequences of at most ``window`` tokens, returning one row per piece.

    The columns are ``doc_id``, ``start`` and ``length`` within the document, ``doc_tokens`` (including ``eos_id``),
    ``ids``, ``sequence_id`` and ``offset``. Sequence ids and the offsets within each sequence start at 0 and leave no
    gaps. A document is split every ``window`` tokens, and once more only if no sequence could otherwise be filled.

    A null or empty text produces only the EOS token. Every input row is packed, including duplicates and rows with a
    null id, and an empty input returns no rows. The result doesn't depend on input order or partitioning.
    """
    limit_arrow_batch_size(documents.sparkSession)
    pieces = materialize(
        tokenize_into_pieces(documents, tokenizer_path, window, eos_id), "pieces"
    )
    return pack_pieces(pieces, window, max_padding)


def assemble_sequences(
    packed: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``lengths`` for attention masking.

    The ids are padded to ``window`` tokens, unless the token count is a power of two.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    padded = F.call_function(
        "rpad",
        ids,
        padded_length * TOKEN_ID_DTYPE.itemsize,
        F.lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        padded.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )
