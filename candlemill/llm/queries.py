"""Named corpus queries. Each applies one operator, with standard parameters, to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import (
    decontamination,
    language,
    likelihood,
    packing,
    pii,
    search,
    sharding,
    simhash,
    toxicity,
)
from candlemill.llm.corpus import in_fold, null_to_empty, read_table, get_tokenizer_path
from candlemill.llm.pii_examples import generate_synthetic_examples
from candlemill.llm.pii_patterns import PATTERNS
from candlemill.llm.token_counts import count_tokens
from candlemill.llm.unigram import Vocabulary

PACKING_TOKENIZER = "word_bpe_49k.json"
SUBWORD_VOCABULARY = "piece_bpe_32k.model"

# The holdout split excluded from each model's training data, as (number of folds, remainder).
LANGUAGE_HOLDOUT = (4, 2)
LIKELIHOOD_HOLDOUT = (7, 2)
TOXICITY_HOLDOUT = (5, 0)

NUM_SHARDS = 24
RECORD_HEADER_BYTES = 8

EMBEDDING_SCALE = 256
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, along with per-type counts and a digest of its pattern matches."""
    pii_df = pii.find_personal_data(
        read_table(spark, data_dir, "documents"),
        pii.fit_tagger(generate_synthetic_examples(spark)),
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_matches(pii_type: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == pii_type))
            .cast("long")
            .alias(f"n_{pii_type}")
        )

    digest = F.sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_matches, PATTERNS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of 75% of the documents."""
    documents = read_table(spark, data_dir, "documents")
    is_holdout = in_fold(*LANGUAGE_HOLDOUT)
    predictions_df = language.identify_languages(
        documents, language.fit_identifier(documents.filter(~is_holdout))
    )
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "family"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and subword tokens in each document."""
    vocabulary = Vocabulary.from_sentencepiece(get_tokenizer_path(SUBWORD_VOCABULARY))
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    packed_df = packing.pack_documents(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(PACKING_TOKENIZER)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned if one more were added."""
    text = null_to_empty("text").cast("binary")
    size = (F.length(text).cast("long") + RECORD_HEADER_BYTES).alias("size")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id", size, F.crc32(text).alias("text_crc32")
    )
    scaled_out_shard = sharding.shard_for_key("doc_id", [1.0] * (NUM_SHARDS + 1)).alias(
        "grown_shard"
    )
    sharded_df = sharding.assign_shards(records, [1.0] * NUM_SHARDS)
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        scaled_out_shard,
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability over all subword segmentations, and under a word-count model."""
    vocabulary = Vocabulary.from_sentencepiece(get_tokenizer_path(SUBWORD_VOCABULARY))
    return likelihood.score_documents(
        read_table(spark, data_dir, "documents"),
        vocabulary,
        in_fold(*LIKELIHOOD_HOLDOUT),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, excluding self-matches."""
    vector = search.quantise_embedding("embedding", EMBEDDING_SCALE).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return search.top_k_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity labels in the training split."""
    return read_table(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_HOLDOUT))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained using weak supervision and 80% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    scored_df = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity(documents, training_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id", in_fold(*TOXICITY_HOLDOUT).alias("held_out"), "score", "predicted"
    )
