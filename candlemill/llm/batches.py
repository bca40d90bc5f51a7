"""Word tokenization of text batches on executors, using Arrow and NumPy arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_BYTES = 16 << 20


def slice_by_bytes(texts: pa.Array, target_bytes: int = MAX_SLICE_BYTES) -> list[slice]:
    """Split a batch of non-null texts into slices of roughly ``target_bytes``, keeping each text intact."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // target_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return [slice(start, stop) for start, stop in zip(boundaries, boundaries[1:])]


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    ``texts`` is the number of texts and ``distinct`` is the vocabulary. For each word occurrence, ``codes`` holds
    its vocabulary index and ``owners`` holds the index of its text.
    """

    texts: int
    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize the texts on ASCII whitespace, dropping empty tokens."""
        tokens = pc.ascii_split_whitespace(texts)
        non_empty = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(non_empty).dictionary_encode()
        text_idx = pc.list_parent_indices(tokens).filter(non_empty)
        return cls(
            len(texts), words.dictionary, words.indices.to_numpy(), text_idx.to_numpy()
        )

    def sum_by_text(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, one per vocabulary entry, over the word occurrences in each text."""
        return np.bincount(self.owners, weights[self.codes], self.texts).astype(
            weights.dtype
        )
