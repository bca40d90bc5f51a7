"""A unigram subword vocabulary and its segmentation lattice over a trie of words.

In a unigram model, a segmentation's probability is the product of its piece probabilities (Kudo, 2018). The forward
value of a prefix is independent of what follows, so it is stored once per trie node and shared by all words below it.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from candlemill.llm.batches import slice_by_bytes

# Marks the space before a word, as in SentencePiece vocabularies.
WORD_START = "▁"

CODE_POINT_BITS = 21

# Approximate size in bytes of each batch of sorted words that shares a trie.
TRIE_BYTES = 1 << 18

# Additive smoothing gives unused pieces a nonzero probability. Kept small because most of a vocabulary is unused.
SMOOTHING_PSEUDOCOUNT = 0.01


class Vocabulary:
    """Subword pieces with natural-log probabilities. Out-of-vocabulary characters fall back to byte tokens."""

    def __init__(self, scores: Mapping[str, float], byte_score: float):
        self.scores = dict(scores)
        self.byte_score = byte_score
        # Build an automaton that matches pieces right to left. States are piece suffixes; 0 is the empty suffix.
        suffixes = sorted(
            {"", *(piece[start:] for piece in scores for start in range(len(piece)))}
        )
        state_ids = {suffix: state_id for state_id, suffix in enumerate(suffixes)}
        transitions = sorted(
            (
                state_ids[suffix[1:]] << CODE_POINT_BITS | ord(suffix[0]),
                state_ids[suffix],
            )
            for suffix in suffixes[1:]
        )
        self._moves, self._targets = np.array(
            [*transitions, (np.iinfo(np.int64).max, 0)]
        ).T.copy()
        self._state_scores = np.array(
            [scores.get(suffix, -np.inf) for suffix in suffixes]
        )
        self.piece_states = np.array([state_ids[piece] for piece in scores], np.int64)

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Vocabulary":
        """Load a SentencePiece model, normalising so that piece and byte token probabilities sum to 1.

        Unigram scores are already log probabilities. BPE scores are ranks, which are converted to probabilities
        using Zipf's law. Each of the 256 byte tokens gets the lowest piece probability.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        piece_ids = list(range(len(model)))
        predicates = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        reserved_flags = zip(*(predicate(piece_ids) for predicate in predicates))
        pieces = zip(
            model.id_to_piece(piece_ids), model.get_score(piece_ids), reserved_flags
        )
        scores = {piece: score for piece, score, flags in pieces if not any(flags)}
        if all(score.is_integer() for score in scores.values()):
            ranked_pieces = sorted(scores, key=scores.get, reverse=True)
            scores = {
                piece: -math.log(rank) for rank, piece in enumerate(ranked_pieces, 1)
            }
        min_score = min(scores.values())
        log_total = math.log(
            sum(map(math.exp, scores.values())) + 256 * math.exp(min_score)
        )
        return cls(
            {piece: score - log_total for piece, score in scores.items()},
            min_score - log_total,
        )

    @classmethod
    def from_counts(
        cls, counts: Mapping[str, float], byte_token_count: float = 0
    ) -> "Vocabulary":
        """Build a vocabulary from smoothed counts, splitting ``byte_token_count`` evenly over the 256 byte tokens."""
        total = (
            sum(counts.values())
            + byte_token_count
            + SMOOTHING_PSEUDOCOUNT * (len(counts) + 256)
        )
        scores = {
            piece: math.log((count + SMOOTHING_PSEUDOCOUNT) / total)
            for piece, count in counts.items()
        }
        return cls(
            scores, math.log((byte_token_count / 256 + SMOOTHING_PSEUDOCOUNT) / total)
        )

    def read_back(
        self, states: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prepend a character to each suffix and return the new states (0 if no piece matches) and their scores."""
        keys = states << CODE_POINT_BITS | code_points
        indices = np.searchsorted(self._moves, keys)
        states = np.where(self._moves[indices] == keys, self._targets[indices], 0)
        return states, self._state_scores[states]


class TrieLevel(NamedTuple):
    """The ``nodes`` at one depth and the pieces ending at them, sorted by node, with per-node offsets in ``firsts``.

    ``states`` identifies each piece by its vocabulary automaton state, with 0 for byte fallback.
    """

    nodes: slice
    firsts: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    scores: np.ndarray
    tokens: np.ndarray
    states: np.ndarray


class Trie:
    """A prefix tree of sorted words, each prefixed with ``WORD_START``. Nodes are numbered by depth from root 0."""

    def __init__(self, words: pa.Array):
        code_points = np.frombuffer(
            WORD_START.join(["", *words.to_pylist()]).encode("utf-32-le"), np.uint32
        )
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64) + 1
        ends = np.cumsum(lengths)
        positions = np.arange(len(code_points))
        starts = np.repeat(ends - lengths, lengths)
        depths = positions - starts
        prev_lengths = np.repeat(np.append(0, lengths)[:-1], lengths)
        # Each word adds one node per character, starting at its first mismatch with the previous word.
        is_mismatch = (depths >= prev_lengths) | (
            code_points != code_points[positions - prev_lengths]
        )
        is_new = np.maximum.accumulate(np.where(is_mismatch, positions, -1)) >= starts
        depth_order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        node_ids = np.empty_like(positions)
        node_ids[depth_order] = np.cumsum(is_new[depth_order])
        node_positions = depth_order[is_new[depth_order]]

        self.size = len(node_positions) + 1
        self.terminals = node_ids[ends - 1]
        self._characters = np.append(0, code_points[node_positions])
        self._parents = np.append(
            0, np.where(depths[node_positions] > 0, node_ids[node_positions - 1], 0)
        )
        self._level_starts = np.cumsum(
            np.append(1, np.bincount(depths[node_positions]))
        ).tolist()

    def _pieces(self, vocabulary: Vocabulary) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield source, target, score, token count and state arrays for all pieces in the trie, shortest first."""
        targets = sources = np.arange(1, self.size)
        states, scores = vocabulary.read_back(
            np.zeros_like(targets), self._characters[targets]
        )
        oov_nodes = targets[scores == -np.inf]
        num_bytes = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], self._characters[oov_nodes], "right"
        )
        yield self._parents[
            oov_nodes
        ], oov_nodes, num_bytes * vocabulary.byte_score, num_bytes, np.zeros_like(
            num_bytes
        )
        while len(targets):
            sources = self._parents[sources]
            matches = np.flatnonzero(scores > -np.inf)
            yield sources[matches], targets[matches], scores[matches], np.ones_like(
                matches
            ), states[matches]
            active = np.flatnonzero((states > 0) & (sources > 0))
            sources = sources[active]
            targets = targets[active]
            states, scores = vocabulary.read_back(
                states[active], self._characters[sources]
            )

    def lattice(self, vocabulary: Vocabulary) -> Iterator[TrieLevel]:
        """Yield the lattice levels in topological order, so every piece starts at a node in an earlier level."""
        columns = [np.concatenate(chunks) for chunks in zip(*self._pieces(vocabulary))]
        target_order = np.argsort(columns[1], kind="stable")
        columns = [column[target_order] for column in columns]
        offsets = np.cumsum(np.append(0, np.bincount(columns[1], minlength=self.size)))
        for start, stop in zip(self._level_starts, self._level_starts[1:]):
            edges = slice(offsets[start], offsets[stop])
            nodes = slice(start, stop)
            yield TrieLevel(
                nodes,
                offsets[nodes] - edges.start,
                *(column[edges] for column in columns)
            )


def evaluate_at_terminals(
    words: pa.Array, forward: Callable[[Trie], np.ndarray]
) -> np.ndarray:
    """Batch the words into tries and return the ``forward`` value at each word's terminal node, in input order."""
    sort_indices = pc.sort_indices(words).to_numpy()
    sorted_words = words.take(sort_indices)
    tries = (
        Trie(sorted_words[batch_slice])
        for batch_slice in slice_by_bytes(sorted_words, TRIE_BYTES)
    )
    values = np.concatenate([forward(trie)[trie.terminals] for trie in tries])
    values[sort_indices] = values.copy()
    return values
