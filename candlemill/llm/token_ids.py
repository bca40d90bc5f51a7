"""Tokenize documents and split their token ids into pieces that fit a context window."""

from collections.abc import Callable, Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from candlemill.llm.batches import Words, slice_by_bytes
from candlemill.llm.corpus import broadcast_model, null_to_empty

# Token ids are stored as packed little-endian uint32 values, which a data loader can memory-map directly.
TOKEN_ID_DTYPE = np.dtype("<u4")

PIECE_SCHEMA = StructType(
    [
        *(
            StructField(name, LongType())
            for name in ("doc_id", "start", "length", "doc_tokens")
        )
    ]
    + [StructField("ids", BinaryType())]
)

# Each worker caches token ids for the words in its first text slices, which cover the common words.
MAX_CACHED_SLICES = 24

# Limits on the bytes of text split into words at once and passed to the tokenizer per call, respectively.
MAX_SLICE_BYTES = 3 << 19
MAX_BYTES_PER_CALL = 4 << 10

# A plain word is a sequence of Latin letters (the stem) with optional trailing punctuation.
LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
TRAILING_PUNCTUATION = '.,;:!?")%&*#$'
PLAIN_WORD_PATTERN = f"^[{LETTERS}]+[{TRAILING_PUNCTUATION}]*$"

# A fast path is enabled only if it matches the full tokenizer's output on these probes.
SPACING_PROBE = " It's  a\tprobe,\n\nof 12 Wörter. \r\n"
PLAIN_PROBES = [
    LETTERS,
    f"CamelCase{TRAILING_PUNCTUATION}",
    *LETTERS,
    *(f"Word{ending}" for ending in TRAILING_PUNCTUATION),
]


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> pa.Array:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return pa.array(
        [np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings],
        pa.binary(),
    )


def _encode_in_batches(
    encode: Callable[[list[str]], pa.Array], texts: pa.Array
) -> list[pa.Array]:
    return [
        encode(texts[row_slice].to_pylist())
        for row_slice in slice_by_bytes(texts, MAX_BYTES_PER_CALL)
    ]


class _WordCache:
    """A cache of token ids by word. Only cache misses are passed to ``encode``."""

    def __init__(self, encode: Callable[[list[str]], pa.Array]):
        self._encode = encode
        self._words = pa.chunked_array([[""]])
        self._ids = pa.chunked_array([[b""]])

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word."""
        dict_array = words.dictionary_encode()
        # Build the hash table from the batch rather than the cache to keep it small.
        indices = pc.index_in(self._words, dict_array.dictionary)
        hits = indices.drop_null().to_numpy()
        cached_ids = self._ids.filter(indices.is_valid())
        misses = np.flatnonzero(
            np.bincount(hits, minlength=len(dict_array.dictionary)) == 0
        )
        new_words = dict_array.dictionary.take(misses)
        new_ids = pa.concat_arrays(_encode_in_batches(self._encode, new_words))
        if (
            len(misses)
            and self._words.num_chunks < MAX_CACHED_SLICES
            and new_words.nbytes <= MAX_SLICE_BYTES
        ):
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._ids = pa.chunked_array([*self._ids.chunks, new_ids])
        code_to_row = np.argsort(np.concatenate([hits, misses]))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            code_to_row[dict_array.indices.to_numpy()]
        )


class _StemEncoder:
    """An encoder for models with an end-of-word suffix that skips costly normalization and pre-tokenization."""

    def __init__(self, tokenizer: Tokenizer):
        normalize = tokenizer.normalizer.normalize_str
        split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {
            ord(letter): split(normalize(letter))[0][0] for letter in LETTERS
        } | {ord(" "): " "}
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = CharDelimiterSplit(" ")
        suffix = tokenizer.model.end_of_word_suffix
        ids = range(tokenizer.get_vocab_size())
        self._ends_word = np.array(
            [token.endswith(suffix) for token in map(tokenizer.id_to_token, ids)]
        )

    def encode(self, stems: list[str]) -> pa.Array:
        """Return the token ids of each stem."""
        ids = np.frombuffer(
            _encode_each(self._bare, [" ".join(stems).translate(self._spelling)])[
                0
            ].as_py(),
            TOKEN_ID_DTYPE,
        )
        offsets = (
            TOKEN_ID_DTYPE.itemsize
            * np.flatnonzero(np.append(True, self._ends_word[ids]))
        ).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
        )


class Encoder:
    """A ``tokenizers`` wrapper that encodes each distinct word once if the tokenizer drops whitespace between words."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _in_full(self, texts: list[str]) -> pa.Array:
        return _encode_each(self._tokenizer, texts)

    @cached_property
    def _words(self) -> _WordCache | None:
        """The word cache, or None if encoding word by word differs from encoding the full text."""
        text_ids, *word_ids = self._in_full(
            [SPACING_PROBE, *SPACING_PROBE.split()]
        ).to_pylist()
        return (
            _WordCache(partial(_encode_each, self._tokenizer))
            if text_ids == b"".join(word_ids)
            else None
        )

    @cached_property
    def _stems(self) -> _WordCache | None:
        """The stem cache, or None if plain words can't be encoded as a lowercase stem followed by its punctuation."""
        tokenizer = self._tokenizer
        end_of_word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if not end_of_word_suffix or None in (
            tokenizer.normalizer,
            tokenizer.pre_tokenizer,
        ):
            return None
        cache = _WordCache(_StemEncoder(tokenizer).encode)
        return (
            cache
            if self._by_stems(cache, pa.array(PLAIN_PROBES)).equals(
                self._in_full(PLAIN_PROBES)
            )
            else None
        )

    def _by_stems(self, stem_cache: _WordCache, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN)
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, TRAILING_PUNCTUATION)), ""
        )
        remainders = pc.if_else(is_plain, pc.utf8_ltrim(words, LETTERS), words)
        return pc.binary_join_element_wise(
            stem_cache.ids_of(stems), self._words.ids_of(remainders), b""
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        if self._words is None:
            return pa.concat_arrays(_encode_in_batches(self._in_full, texts))
        words = Words.of(texts.cast(pa.string()))
        ids = (
            self._by_stems(self._stems, words.distinct)
            if self._stems
            else self._words.ids_of(words.distinct)
        )
        offsets = np.searchsorted(words.owners, np.arange(len(texts) + 1))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, ids.take(words.codes)), b""
        )


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, window_size: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into pieces of ``window_size`` tokens.

    The last piece may be shorter. The tokenizer file is read on the driver and broadcast to the executors.
    """
    encoder = broadcast_model(documents.sparkSession, Encoder(tokenizer_path))
    eos_bytes = np.array([eos_id], TOKEN_ID_DTYPE).tobytes()
    schema = to_arrow_schema(PIECE_SCHEMA)

    def generate_pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.value.encode(batch["text"])
        ):
            tokens = np.frombuffer(ids.as_py() + eos_bytes, TOKEN_ID_DTYPE)
            for start in range(0, len(tokens), window_size):
                piece = tokens[start : start + window_size]
                yield doc_id, start, len(piece), len(tokens), piece.tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"], MAX_SLICE_BYTES)
        ):
            yield pa.record_batch(list(zip(*generate_pieces(chunk))), schema=schema)

    texts_df = documents.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return texts_df.mapInArrow(tokenize_batches, PIECE_SCHEMA)
