"""Hierarchical language identification: predict the family, then the language within it.

Each stage is a vote among one-vs-one linear support vector machines (SVMs) over hashed character n-grams. An SVM
trained on just two closely related languages can focus on the features that distinguish them. Spark fits each
SVM in a separate task.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.corpus import (
    limit_arrow_batch_size,
    broadcast_model,
    sample_per_label,
    materialize,
)
from candlemill.sources.scratch import create_small_df

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any other label is treated as its own family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "indo-iranian": "bn fa gu hi ku mr ne pa ps ur",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv ms tl",
}
FAMILY_BY_LANGUAGE = {
    code: family for family, codes in FAMILIES.items() for code in codes.split()
}

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 13
NUM_FEATURES = 1 << FEATURE_BITS
# 32-bit golden ratio constant for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Maximum training texts per language, and per class of each binary SVM.
TEXTS_PER_LANGUAGE = 2000

# Margin violation penalty (C) and stopping criteria for coordinate descent.
SVM_COST = 1.0
MAX_EPOCHS = 40
TOLERANCE = 0.05

TEXTS_PER_BATCH = 256

EXAMPLE_SCHEMA = "lang string, draw int, places binary, values binary"


def features(text: str) -> np.ndarray:
    """Return a unit vector holding the square roots of the relative frequencies of hashed character 1- to 3-grams."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    counts = np.zeros(NUM_FEATURES, np.int64)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[offset:]
        ) * HASH_MULTIPLIER
        counts += np.bincount(hashes >> (32 - FEATURE_BITS), minlength=NUM_FEATURES)
    return np.sqrt(counts.astype(np.float32) / np.float32(counts.sum()))


def fit_linear_svm(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray
) -> np.ndarray:
    """Fit a class-balanced hinge-loss SVM on sparse rows and return its weights, with the bias last.

    Uses dual coordinate descent (Hsieh et al., 2008).
    """
    weights = np.zeros(NUM_FEATURES + 1)
    duals = np.zeros(len(rows))
    upper_bounds = (
        SVM_COST
        * len(rows)
        / (2 * np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum()))
    )
    rows = [
        (np.append(indices, NUM_FEATURES), np.append(values, 1) * label)
        for (indices, values), label in zip(rows, labels)
    ]
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        largest_step = 0.0
        for i in rng.permutation(len(rows)):
            indices, values = rows[i]
            unclipped_dual = duals[i] + (1 - weights[indices] @ values) / (
                values @ values
            )
            if step := min(max(unclipped_dual, 0), upper_bounds[i]) - duals[i]:
                duals[i] += step
                weights[indices] += step * values
                largest_step = max(largest_step, abs(step))
        if largest_step < TOLERANCE:
            break
    return weights


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Classifier with one SVM per class pair, in ``combinations`` order. The first class of each pair is positive."""

    classes: list[str]
    machines: np.ndarray

    def decide(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most pairwise votes for each row, and a confidence based on its smallest margin.

        Ties go to the larger sum of margins, then to the earlier class.
        """
        first, second = np.triu_indices(len(self.classes), 1)
        margins = np.zeros((len(vectors), len(self.classes), len(self.classes)))
        margins[:, first, second] = (
            vectors @ self.machines[:, :-1].T + self.machines[:, -1]
        )
        margins[:, second, first] = -margins[:, first, second]
        predicted = (
            (margins > 0).sum(axis=2) + np.arctan(margins.sum(axis=2)) / 4
        ).argmax(axis=1)
        predicted_margins = margins[np.arange(len(vectors)), predicted]
        predicted_margins[np.arange(len(vectors)), predicted] = np.inf
        return (
            np.array(self.classes, object)[predicted],
            (1 + np.tanh(2 * predicted_margins.min(axis=1))) / 2,
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Two-stage model. ``contests`` maps None to the family classifier, and each family to its language classifier."""

    contests: dict[str | None, OneVsOneClassifier]

    def predict(
        self, texts: list[str | None]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's language, score and family. The result is undetermined for None or an empty model."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        families = languages.copy()
        valid_indices = np.flatnonzero([text is not None for text in texts])
        if len(valid_indices) and self.contests:
            vectors = np.stack([features(texts[i]) for i in valid_indices])
            families[valid_indices], scores[valid_indices] = self.contests[None].decide(
                vectors
            )
            for family in set(families[valid_indices]):
                in_family = families[valid_indices] == family
                languages[valid_indices[in_family]], confidence = self.contests[
                    family
                ].decide(vectors[in_family])
                scores[valid_indices[in_family]] *= confidence
        return languages, scores, families


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _extract_sparse_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indices, values = [], []
        for vector in map(features, batch["text"].to_pylist()):
            indices.append(np.flatnonzero(vector).astype(np.uint16).tobytes())
            values.append(vector[vector > 0].tobytes())
        sparse = [pa.array(column, pa.binary()) for column in (indices, values)]
        yield pa.record_batch(
            [batch["lang"], batch["place"], *sparse],
            names=["lang", "draw", "places", "values"],
        )


def _fit_pairwise_svm(key: tuple[pa.Scalar, ...], examples: pa.Table) -> pa.Table:
    examples = examples.sort_by(
        [(name, "ascending") for name in ("places", "values", "sign")]
    )
    pairs = zip(examples["places"].to_pylist(), examples["values"].to_pylist())
    rows = [
        (np.frombuffer(indices, np.uint16), np.frombuffer(values, np.float32))
        for indices, values in pairs
    ]
    weights = fit_linear_svm(rows, examples["sign"].to_numpy())
    return pa.table(
        {"machine": [key[0]], "weights": [weights.astype(np.float32).tobytes()]}
    )


def fit_identifier(
    labelled: DataFrame,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    family_map: Mapping[str, str] = FAMILY_BY_LANGUAGE,
) -> LanguageIdentifier:
    """Train on the ``text`` and ``lang`` columns, using at most ``texts_per_language`` distinct texts per language.

    Rows with a null label, a null text or a text without letters are ignored.
    """
    valid_df = labelled.filter(F.col("lang").isNotNull() & _has_letter()).select(
        "lang", "text"
    )
    sample = sample_per_label(valid_df, "lang", texts_per_language)
    examples = materialize(
        sample.mapInArrow(_extract_sparse_features, EXAMPLE_SCHEMA), "examples"
    )
    languages = sorted(
        row["lang"] for row in examples.filter("draw = 1").select("lang").collect()
    )

    # Classifier key -> class label -> languages in that class.
    class_groups: dict[str | None, dict[str, list[str]]] = {}
    for language in languages:
        family = family_map.get(language, language)
        class_groups.setdefault(None, {}).setdefault(family, []).append(language)
        class_groups.setdefault(family, {})[language] = [language]
    class_pairs = [
        (name, pair)
        for name, classes in class_groups.items()
        for pair in combinations(classes.values(), 2)
    ]
    assignments = [
        (language, svm_id, sign, max(1, texts_per_language // len(class_languages)))
        for svm_id, (_, pair) in enumerate(class_pairs)
        for sign, class_languages in zip((1, -1), pair)
        for language in class_languages
    ]
    assignments_df = create_small_df(
        labelled.sparkSession,
        assignments,
        "lang string, machine long, sign long, quota long",
    )
    training_df = examples.join(F.broadcast(assignments_df), "lang").filter(
        "draw <= quota"
    )
    partitioned = training_df.repartition(2 * len(class_pairs) + 1, "machine")
    svm_weights = dict(
        partitioned.groupBy("machine")
        .applyInArrow(_fit_pairwise_svm, "machine long, weights binary")
        .collect()
    )

    def get_weights(classifier_key: str | None) -> np.ndarray:
        buffer = b"".join(
            svm_weights[svm_id]
            for svm_id, (name, _) in enumerate(class_pairs)
            if name == classifier_key
        )
        return np.frombuffer(buffer, np.float32).reshape(-1, NUM_FEATURES + 1)

    return LanguageIdentifier(
        {
            name: OneVsOneClassifier(list(classes), get_weights(name))
            for name, classes in class_groups.items()
        }
    )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Return each document's ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``family``, using only its full text.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model is empty.
    Each input row produces one output row, including duplicates and rows with a null id. No shuffle is needed.
    """
    limit_arrow_batch_size(documents.sparkSession)
    identifier_bc = broadcast_model(documents.sparkSession, identifier)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_PER_BATCH):
                rows = batch.slice(start, TEXTS_PER_BATCH)
                predicted = identifier_bc.value.predict(rows["text"].to_pylist())
                yield pa.record_batch(
                    [rows["doc_id"], *predicted],
                    names=["doc_id", "lang_pred", "score", "family"],
                )

    texts = documents.select(
        F.col("doc_id").cast("long"), F.when(_has_letter(), F.col("text")).alias("text")
    )
    return texts.mapInArrow(
        predict, "doc_id long, lang_pred string, score double, family string"
    )
