"""Extraction of candidate PII tokens, their features and the edges between them.

Only capitalised words, numbers and addresses with an at sign are *mentions*. Every other token is fixed as non-PII,
which breaks the chain at that token and leaves about a tenth of the tokens for the CRF to label.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.corpus import FUNCTION_WORDS
from candlemill.llm.pii_patterns import PATTERNS, Span
from candlemill.llm.skip_chain import Graph

# Token delimiters that are treated as spaces, and punctuation that is stripped from both ends of a mention.
SEPARATORS = r"[\t-\r\x{a0},:;/|=<>]"
PUNCTUATION = ".!?'\"()[]{}*#$%&_-@«»“”„‘’¿¡…"

# Cue words that signal nearby PII, in English, German, French and Spanish.
CUES = {
    "title": "mr mrs ms miss dr prof herr herrn frau monsieur madame mme señor señora sra doña",
    "greeting": "dear hello sincerely regards liebe lieber bonjour cordialement estimado estimada atentamente",
    "naming": "name named surname heiße heißt nom m'appelle s'appelle nombre llamo",
    "street": "street road avenue lane boulevard straße strasse platz rue calle avenida",
    "residence": "address lives resides adresse wohnt habite dirección vive",
    "phone": "phone tel telephone mobile fax call telefon téléphone teléfono",
    "account": "account iban ssn passport konto reisepass compte passeport cuenta pasaporte dni",
    "login": "password passphrase token passwort kennwort contraseña",
}
# A cue followed by a full stop does not apply to the next token, unless it is one of these abbreviations.
ABBREVIATIONS = "mr mrs ms dr prof mme sra tel".split()
CUE_ID_BY_WORD = {
    spelling: cue_id
    for cue_id, words in enumerate(CUES.values())
    for word in words.split()
    for spelling in ((word, f"{word}.") if word in ABBREVIATIONS else (word,))
}
# Up to MAX_LINKING_WORDS of these may appear between a cue and the mention it applies to.
LINKING_WORDS = "is was at on me number no. nr. ist lautet in est au es en".split()
MAX_LINKING_WORDS = 2

SHAPES = WORD, CAPITALS, SHORT_NUMBER, DIGIT_GROUP, LONG_NUMBER, MAILBOX = range(6)
CONTEXTS = IS_CUE, AFTER_CUE, SOON_AFTER_CUE, BEFORE_CUE = range(4)
FEATURES = [
    *(("shape", shape) for shape in SHAPES),
    *(("pattern", pii_type) for pii_type in PATTERNS),
    *(
        (context, shape, cue)
        for context in CONTEXTS
        for shape in SHAPES
        for cue in CUES
    ),
]

# Numbers are matched on their trailing digits, so a phone number matches with or without its prefixes.
MIN_DISTINCTIVE_DIGITS = 7
MIN_DISTINCTIVE_LETTERS = 3


def _to_numpy_mask(condition: pa.Array) -> np.ndarray:
    return condition.to_numpy(zero_copy_only=False)


def _lookup_cue_ids(words: pa.Array) -> np.ndarray:
    """Return the cue type id of each word, or -1 if it is not a cue."""
    indices = (
        pc.index_in(pc.utf8_lower(words), pa.array(list(CUE_ID_BY_WORD)))
        .fill_null(-1)
        .to_numpy()
    )
    return np.array([*CUE_ID_BY_WORD.values(), -1])[indices]


class _Mentions:
    """The mentions in a batch of texts, which are concatenated with a full stop before each text."""

    def __init__(self, texts: Sequence[str]):
        delimiter = " . "
        self.text = delimiter.join(["", *texts, ""])
        self.text_starts = np.cumsum(
            [len(delimiter), *(len(text) + len(delimiter) for text in texts)]
        )
        parts = pc.split_pattern(
            pc.replace_substring_regex(pa.array([self.text]), SEPARATORS, " "), " "
        ).flatten()
        lengths = pc.utf8_length(parts).to_numpy().astype(np.int64)
        self.tokens = parts.filter(lengths > 0)
        token_ends = (np.cumsum(lengths + 1) - 1)[lengths > 0]

        candidate_indices = np.flatnonzero(
            _to_numpy_mask(pc.match_substring_regex(self.tokens, r"[\p{Lu}0-9@]"))
        )
        left_trimmed = pc.utf8_ltrim(self.tokens.take(candidate_indices), PUNCTUATION)
        words = pc.replace_substring_regex(
            pc.utf8_rtrim(left_trimmed, PUNCTUATION), "['’]s$", ""
        )
        is_mention = _to_numpy_mask(
            pc.match_substring_regex(words, r"^\p{Lu}|[0-9]|@.+\.")
        )
        is_mention = is_mention & ~_to_numpy_mask(
            pc.is_in(pc.utf8_lower(words), pa.array(list(FUNCTION_WORDS)))
        )
        self.places = candidate_indices[is_mention]
        self.words = words.filter(is_mention)
        self.starts = (
            token_ends[candidate_indices] - pc.utf8_length(left_trimmed).to_numpy()
        )[is_mention]
        self.ends = self.starts + pc.utf8_length(self.words).to_numpy()
        self.owners = np.searchsorted(self.text_starts, self.starts, "right") - 1

        self.digits = pc.replace_substring_regex(self.words, "[^0-9]+", "")
        n_digits = pc.binary_length(self.digits).to_numpy()
        more_digits_follow = np.append(
            (np.diff(self.places) == 1) & (n_digits[1:] > 0), False
        )[: len(n_digits)]
        shape_masks = {
            MAILBOX: _to_numpy_mask(pc.match_substring_regex(self.words, r"@.+\.")),
            LONG_NUMBER: n_digits >= MIN_DISTINCTIVE_DIGITS,
            DIGIT_GROUP: (n_digits > 0) & more_digits_follow,
            SHORT_NUMBER: n_digits > 0,
            CAPITALS: _to_numpy_mask(pc.utf8_is_upper(self.words)),
        }
        self.shapes = np.select(list(shape_masks.values()), list(shape_masks), WORD)

    def cue_features(self) -> Iterator[np.ndarray]:
        """Yield arrays of (mention, feature) rows for the cue words in and around the mentions."""
        prev_indices = self.places - 1
        for _ in range(MAX_LINKING_WORDS):
            prev_indices = prev_indices - _to_numpy_mask(
                pc.is_in(
                    pc.ascii_lower(self.tokens.take(prev_indices)),
                    pa.array(LINKING_WORDS),
                )
            )
        ends_with_alnum = _to_numpy_mask(
            pc.match_substring_regex(self.tokens.take(self.places), r"[\pL0-9]$")
        )
        for context, cue_ids in (
            (IS_CUE, _lookup_cue_ids(self.words)),
            (
                np.where(prev_indices == self.places - 1, AFTER_CUE, SOON_AFTER_CUE),
                _lookup_cue_ids(self.tokens.take(prev_indices)),
            ),
            (
                BEFORE_CUE,
                np.where(
                    ends_with_alnum,
                    _lookup_cue_ids(
                        pc.ascii_rtrim(self.tokens.take(self.places + 1), ".")
                    ),
                    -1,
                ),
            ),
        ):
            feature_ids = (
                len(SHAPES)
                + len(PATTERNS)
                + (context * len(SHAPES) + self.shapes) * len(CUES)
                + cue_ids
            )
            yield np.column_stack(
                [np.flatnonzero(cue_ids >= 0), feature_ids[cue_ids >= 0]]
            )

    def pattern_features(self, pattern_spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Return (mention, feature) rows for the mentions that overlap a pattern span."""
        rows = [
            (mention, FEATURES.index(("pattern", pii_type)))
            for text_start, spans in zip(self.text_starts, pattern_spans)
            for pii_type, start, end in spans
            for mention in range(
                self.ends.searchsorted(text_start + start, "right"),
                self.starts.searchsorted(text_start + end),
            )
        ]
        return np.array(rows, np.int64).reshape(-1, 2)

    def chain_edges(
        self, cue_mentions: np.ndarray, pattern_mentions: np.ndarray
    ) -> np.ndarray:
        """Return edges between adjacent mentions separated only by a space, or by ") " after a digit group.

        Pattern matches are excluded because they already have boundaries. Sentence-initial words without a cue
        feature are excluded because they may be capitalised only due to their position.
        """
        is_chainable = self.shapes != MAILBOX
        is_chainable[pattern_mentions] = False
        left = np.flatnonzero(
            (np.diff(self.places) == 1) & is_chainable[:-1] & is_chainable[1:]
        )
        gaps = [
            self.text[end:start]
            for end, start in zip(
                self.ends[left].tolist(), self.starts[left + 1].tolist()
            )
        ]
        starts_sentence = _to_numpy_mask(
            pc.match_substring_regex(self.tokens.take(self.places[left] - 1), "[.!?]$")
        )
        is_space_gap, is_paren_gap = (
            np.array([gap == separator for gap in gaps], bool)
            for separator in (" ", ") ")
        )
        is_contiguous = is_space_gap | (
            is_paren_gap & (self.shapes[left] == DIGIT_GROUP)
        )
        left = left[
            is_contiguous
            & ~(
                starts_sentence
                & (self.shapes[left] == WORD)
                & ~np.isin(left, cue_mentions)
            )
        ]
        return np.column_stack([left, left + 1])

    def things(self) -> np.ndarray:
        """Return an entity id per mention, shared by matches in one text, ignoring case, accents and number prefixes."""
        normalised = pc.replace_substring_regex(
            pc.utf8_normalize(pc.utf8_lower(self.words), "NFD"), r"\pM", ""
        )
        match_keys = pc.if_else(
            self.shapes == LONG_NUMBER,
            pc.utf8_slice_codeunits(self.digits, -MIN_DISTINCTIVE_DIGITS),
            normalised,
        )
        min_lengths = np.where(
            np.isin(self.shapes, [SHORT_NUMBER, DIGIT_GROUP]),
            MIN_DISTINCTIVE_DIGITS - 1,
            MIN_DISTINCTIVE_LETTERS,
        )
        is_distinctive = (self.ends - self.starts >= min_lengths) & (
            _lookup_cue_ids(self.words) < 0
        )
        entity_ids = (
            self.owners * len(self.places)
            + match_keys.dictionary_encode().indices.to_numpy()
        )
        return np.where(is_distinctive, entity_ids, -1 - np.arange(len(self.places)))


def build_mention_graph(
    texts: Sequence[str], pattern_spans: Sequence[Sequence[Span]]
) -> tuple[Graph, np.ndarray]:
    """Build the CRF graph from texts and their pattern spans. Also return each node's text index, start and end.

    The graph lists chain edges first, then skip edges. Skip edges link a mention to the first and the previous
    mention of the same entity, so their count is linear in the text length. Mentions of one entity split the
    potential of their shape feature, so it counts once per entity however often that entity is mentioned.
    """
    mentions = _Mentions(texts)
    _, first_mentions, entity_ids, mention_counts = np.unique(
        mentions.things(), return_index=True, return_inverse=True, return_counts=True
    )
    order = np.argsort(entity_ids, kind="stable")
    edges_to_previous = np.column_stack([order[:-1], order[1:]])[
        np.diff(entity_ids[order]) == 0
    ]
    edges_to_first = np.column_stack(
        [first_mentions[entity_ids[edges_to_previous[:, 1]]], edges_to_previous[:, 1]]
    )
    skip_edges = np.concatenate(
        [
            edges_to_previous,
            edges_to_first[edges_to_first[:, 0] != edges_to_previous[:, 0]],
        ]
    )

    cue_features = np.concatenate(list(mentions.cue_features()))
    pattern_features = mentions.pattern_features(pattern_spans)
    indicator_features = np.concatenate([cue_features, pattern_features])
    features = np.concatenate(
        [
            np.column_stack([np.arange(len(entity_ids)), mentions.shapes]),
            indicator_features,
        ]
    )
    values = np.concatenate(
        [1 / mention_counts[entity_ids], np.ones(len(indicator_features))]
    )
    graph = Graph(
        len(entity_ids),
        features,
        values,
        [mentions.chain_edges(cue_features[:, 0], pattern_features[:, 0]), skip_edges],
    )
    text_offsets = mentions.text_starts[mentions.owners]
    return graph, np.column_stack(
        [mentions.owners, mentions.starts - text_offsets, mentions.ends - text_offsets]
    )
