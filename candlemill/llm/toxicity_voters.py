"""Toxicity labelling functions, built from fixed lexicons, regex patterns and terms mined from labelled texts.

A *term* is a lowercase word or the *stem* of a longer word: a fixed-length prefix followed by an asterisk. Texts also
get *frequency markers*, which distinguish a single abusive word in a long text from sustained abuse.
"""

import math
from collections.abc import Collection
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.columns import ColumnOrName
from candlemill.llm.batches import slice_by_bytes
from candlemill.llm.corpus import null_to_empty, materialize

STEM_LENGTH = 5
MAX_BYTES_PER_BATCH = 1 << 20

# Abusive words in English, German, French and Spanish, by category.
LEXICONS = {
    "insult": """
        idiot idiots moron morons imbecile loser losers fool jerk clown dumbass
        dummkopf trottel vollidiot abruti crétin imbécile idiota imbécil gilipollas""".split(),
    "contempt": """
        stupid dumb pathetic worthless useless disgusting ugly
        dumm erbärmlich widerlich stupide minable dégoûtant estúpido estúpida asqueroso patético""".split(),
    "dehumanising": """
        scum trash garbage filth vermin subhuman
        abschaum ungeziefer ordure vermine escoria basura""".split(),
    "profanity": """
        fuck fucking shit bitch bastard asshole
        scheiße arschloch merde putain connard salope mierda puta cabrón joder""".split(),
}

# Each pattern runs only on texts containing one of its keywords, which avoids a regex scan of the rest.
PATTERNS = {
    "threat": (
        "kill hurt beat destroy".split(),
        r"(?i)\b(?:kill|hurt|beat|destroy) (?:you|yourself)\b",
    ),
    "dismissal": ("shut hell hate".split(), r"(?i)\b(?:shut up|go to hell|hate you)\b"),
    "accusation": (
        ["you"],
        r"(?i)\byou(?: are|'re) (?:such |so |nothing but |just )(?:an? )?\w+",
    ),
}

FIXED_TERMS = frozenset().union(
    *LEXICONS.values(), *(words for words, _ in PATTERNS.values())
)

# Frequency markers: abusive words occur once, more than once, or at a non-zero rate below 1 in SPARSE_WORDS.
MARKS = ONCE, REPEATED, SPARSE = "<once>", "<repeated>", "<sparse>"
SPARSE_WORDS = 200

# A mined term must be at least this many times as frequent in toxic texts as in non-toxic texts.
MIN_LIFT = 10


class MinedTerms(NamedTuple):
    """Terms associated with toxic texts: high confidence, medium confidence, and all candidate classifier features."""

    sure: frozenset[str]
    likely: frozenset[str]
    candidates: frozenset[str]

    @property
    def abusive(self) -> frozenset[str]:
        """The terms counted for frequency markers: fixed lexicons, ``sure`` terms and non-stem ``likely`` terms."""
        return self.sure.union(
            self.likely - _filter_stems(self.likely), *LEXICONS.values()
        )

    @property
    def vocabulary(self) -> list[str]:
        """All terms and markers available to the labelling functions and the classifier."""
        return sorted(self.candidates.union(self.abusive, FIXED_TERMS, MARKS))


def _filter_stems(terms: frozenset[str]) -> set[str]:
    return {term for term in terms if term.endswith("*")}


def _words(texts: pa.Array) -> pa.Array:
    """Lowercase each text and split it into words on non-letter characters."""
    return pc.ascii_split_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    )


def extract_terms(
    text: ColumnOrName, terms: Collection[str], abusive_terms: Collection[str]
) -> Column:
    """Return the ``terms`` and ``abusive_terms`` found in the full text, plus its frequency markers.

    The result is sorted and deduplicated. A null text yields an empty array.
    """
    vocabulary = sorted({*terms, *abusive_terms, *MARKS})
    stems = [term[:-1] if term.endswith("*") else None for term in vocabulary]
    # The trailing False handles out-of-vocabulary words, which have index -1.
    abusive_mask = np.array([*(term in abusive_terms for term in vocabulary), False])

    def extract_slice(texts: pa.Array) -> pa.Array:
        word_lists = _words(texts)
        words = word_lists.flatten()
        text_indices = pc.list_parent_indices(word_lists).to_numpy()
        matches = []
        is_abusive = np.zeros(len(words), bool)
        for forms, lookup in (
            (words, vocabulary),
            (pc.utf8_slice_codeunits(words, 0, STEM_LENGTH), stems),
        ):
            term_indices = (
                pc.index_in(forms, pa.array(lookup, texts.type))
                .fill_null(-1)
                .to_numpy()
            )
            matches.append(
                np.column_stack(
                    [text_indices[term_indices >= 0], term_indices[term_indices >= 0]]
                )
            )
            is_abusive |= abusive_mask[term_indices]
        abusive_counts = np.bincount(text_indices[is_abusive], minlength=len(texts))
        is_sparse = (abusive_counts > 0) & (
            abusive_counts * SPARSE_WORDS < word_lists.value_lengths().to_numpy()
        )
        for marker, mask in (
            (ONCE, abusive_counts == 1),
            (REPEATED, abusive_counts > 1),
            (SPARSE, is_sparse),
        ):
            matches.append(
                np.column_stack(
                    [
                        np.flatnonzero(mask),
                        np.full(mask.sum(), vocabulary.index(marker)),
                    ]
                )
            )
        matched_text_indices, matched_term_indices = np.unique(
            np.concatenate(matches), axis=0
        ).T
        offsets = np.searchsorted(matched_text_indices, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets, pa.array(vocabulary, pa.string()).take(matched_term_indices)
        )

    def extract_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                extract_slice(texts[row_slice])
                for row_slice in slice_by_bytes(texts, MAX_BYTES_PER_BATCH)
            ]
        )

    return F.arrow_udf(extract_batch, "array<string>")(null_to_empty(text))


def mine_terms(labelled_documents: DataFrame, max_terms: int) -> MinedTerms:
    """Return up to ``max_terms`` terms with the most statistically significant association with ``toxic = 1``.

    A term's evidence is the minimum of its distinct text, preceding word and following word counts in toxic texts,
    each approximated with a 64-bit bitmap. Duplicates, boilerplate and repeated words therefore count roughly once.
    """
    words = F.arrow_udf(_words, "array<string>")(null_to_empty("text")).alias("words")
    texts_df = labelled_documents.select(
        "toxic", F.xxhash64("text").alias("source"), words
    )
    forms = f"if(length(word) < {STEM_LENGTH}, array(word), array(word, left(word, {STEM_LENGTH}) || '*'))"
    # Use an outer explode. Otherwise Spark adds a filter for empty arrays that evaluates the Python UDF a second time.
    words_df = texts_df.selectExpr("*", "posexplode_outer(words) AS (place, word)")
    occurrences_df = words_df.selectExpr("*", f"explode({forms}) AS term")
    contexts = (
        "source",
        "xxhash64(get(words, place - 1))",
        "xxhash64(get(words, place + 1))",
    )
    distinct_counts = [
        f"bit_count(bit_or(if(toxic = 1, shiftleft(1L, int({context} & 63)), 0)))"
        for context in contexts
    ]
    evidence = F.least(*map(F.expr, distinct_counts)).alias("evidence")
    by_term = occurrences_df.filter("term != ''").groupBy("term")
    counts_df = materialize(
        by_term.agg(
            F.count("*").alias("uses"), F.sum("toxic").alias("toxic"), evidence
        ),
        "terms",
    )

    toxic_count, total_count, n_terms = counts_df.agg(
        F.sum("toxic"), F.sum("uses"), F.count("*")
    ).first()
    if not toxic_count or toxic_count == total_count:
        return MinedTerms(frozenset(), frozenset(), frozenset())
    base_rate = toxic_count / total_count
    rate = F.col("toxic") / F.col("uses")
    kl_divergence = rate * F.log(rate / base_rate) + (1 - rate) * F.log(
        (1 - rate) / (1 - base_rate) + 1e-300
    )
    candidates_df = counts_df.filter("evidence > 1").filter(
        rate * (1 - base_rate) >= MIN_LIFT * (1 - rate) * base_rate
    )
    scored_df = candidates_df.select(
        "term", (F.col("evidence") / rate * kl_divergence).alias("surprise")
    )
    top_terms = scored_df.orderBy(F.desc("surprise"), "term").take(max_terms)

    # Correct for multiple comparisons: this is roughly the highest score any term would reach by chance.
    noise_floor = math.log(n_terms)
    high_confidence = frozenset(
        term for term, score in top_terms if score >= noise_floor + 2
    )
    medium_confidence = frozenset(
        term for term, score in top_terms if noise_floor - 2 <= score < noise_floor + 2
    )
    return MinedTerms(
        high_confidence,
        medium_confidence,
        frozenset(term for term, score in top_terms if score >= noise_floor / 2),
    )


def build_labelling_functions(
    mined_terms: MinedTerms, text: Column, terms: Column
) -> dict[str, Column]:
    """Map each labelling function's name to its toxicity condition. ``terms`` holds the text's terms and markers."""

    def count_matches(lexicon: Collection[str]) -> Column:
        return F.size(
            F.filter(
                terms,
                lambda term: F.array_contains(
                    F.split(F.lit(" ".join(lexicon)), " "), term
                ),
            )
        )

    high_confidence_words = mined_terms.sure - _filter_stems(mined_terms.sure)
    is_repeated = F.array_contains(terms, REPEATED)
    return {
        **{name: count_matches(words) > 0 for name, words in LEXICONS.items()},
        "sure_word": count_matches(high_confidence_words) > 0,
        "sure_stem": count_matches(_filter_stems(mined_terms.sure)) > 0,
        "likely_word": count_matches(
            mined_terms.likely - _filter_stems(mined_terms.likely)
        )
        > 0,
        "likely_stem": count_matches(_filter_stems(mined_terms.likely)) > 0,
        "piling_on": count_matches(high_confidence_words.union(*LEXICONS.values())) > 1,
        "repeated": is_repeated,
        "sustained": is_repeated & ~F.array_contains(terms, SPARSE),
        **{
            name: (count_matches(words) > 0) & text.rlike(pattern)
            for name, (words, pattern) in PATTERNS.items()
        },
        "masked_word": text.contains("*")
        & text.rlike(r"(?i)\b(?:f\*{1,2}c?k|sh\*t|s\*\*t|b\*tch|a\*\*hole)"),
    }
