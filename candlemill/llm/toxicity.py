"""Toxicity scoring with weak supervision.

Labelling functions based on lexicons and patterns vote on every document. A generative label model estimates their
accuracies and correlations from the votes, and assigns each document a probabilistic label. A linear classifier is
then trained on those labels, so it learns from the whole corpus rather than only the hand-labelled subset.
"""

import json
import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.columns import ColumnOrName
from candlemill.llm.corpus import (
    limit_arrow_batch_size,
    null_to_empty,
    sample_per_label,
    materialize,
)
from candlemill.llm.label_model import UNKNOWN, LabelModel
from candlemill.llm.toxicity_voters import (
    MinedTerms,
    mine_terms,
    extract_terms,
    build_labelling_functions,
)
from candlemill.sources.scratch import create_small_df

THRESHOLD = 0.5

# Limits for lexicon mining: documents sampled per label, and total mined terms.
DOCUMENTS_PER_LABEL = 5000
MAX_MINED_TERMS = 2000

# Lasso penalty in nats per unit of weight, relative to the log loss summed over the whole corpus.
L1_PENALTY = 0.3
MAX_ITERATIONS = 60
EXAMPLES_PER_TASK = 200_000


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over terms and frequency markers, with its label model and labelling function names."""

    weights: dict[str, float]
    intercept: float
    abusive: frozenset[str]
    label_model: LabelModel
    voter_names: list[str]

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a text is toxic. Null and empty texts score like texts with no known terms."""
        weight_map = F.from_json(F.lit(json.dumps(self.weights)), "map<string, double>")
        terms = extract_terms(text, self.weights, self.abusive)
        log_odds = F.aggregate(
            terms,
            F.lit(self.intercept),
            lambda acc, term: acc + F.zeroifnull(weight_map[term]),
        )
        return 1 / (1 + F.exp(-log_odds))


def _deduplicate_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one label per labelled document, resolving conflicting labels to toxic."""
    valid_df = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    deduplicated_df = valid_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return materialize(
        deduplicated_df.join(documents.select("doc_id"), "doc_id", "left_semi"),
        "labels",
    )


def _aggregate_votes(
    documents: DataFrame, labels: DataFrame, mined_terms: MinedTerms
) -> tuple[DataFrame, list[str]]:
    """Return document counts by ``terms``, ``votes`` bitmask and ``known`` label, and the labelling function names."""
    texts_df = documents.select("doc_id", null_to_empty("text").alias("text"))
    terms_df = texts_df.withColumn(
        "terms", extract_terms("text", mined_terms.vocabulary, mined_terms.abusive)
    )
    conditions = build_labelling_functions(mined_terms, F.col("text"), F.col("terms"))
    votes = sum(
        F.shiftleft(condition.cast("int"), bit)
        for bit, condition in enumerate(conditions.values())
    )
    votes_df = terms_df.select("doc_id", "terms", votes.alias("votes")).join(
        labels, "doc_id", "left"
    )
    counts_df = votes_df.groupBy(
        "terms", "votes", F.coalesce("toxic", F.lit(UNKNOWN)).alias("known")
    ).count()
    return materialize(counts_df, "ballots"), list(conditions)


def _fit_lasso_logistic(
    examples: DataFrame, vocabulary: list[str], n_documents: int
) -> tuple[dict[str, float], float]:
    """Fit lasso logistic regression on soft labels by emitting each example once per class, weighted by ``posterior``."""
    stack_expr = "stack(2, 1D, count * posterior, 0D, count * (1 - posterior)) AS (label, weight)"
    n_partitions = math.ceil(examples.count() / EXAMPLES_PER_TASK)
    sorted_df = examples.coalesce(n_partitions).sortWithinPartitions(
        "terms", "votes", "known"
    )
    weighted_df = sorted_df.selectExpr("terms", stack_expr)
    features_df = CountVectorizerModel.from_vocabulary(
        vocabulary, "terms", "features", binary=True
    ).transform(weighted_df)
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=L1_PENALTY / n_documents,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    model = estimator.fit(features_df)
    weights = {
        term: float(weight)
        for term, weight in zip(vocabulary, model.coefficients.toArray())
        if weight
    }
    return weights, model.intercept


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    documents_per_label: int = DOCUMENTS_PER_LABEL,
    max_terms: int = MAX_MINED_TERMS,
) -> ToxicityModel:
    """Train a toxicity model on all ``documents``, using the ``doc_id`` and ``toxic`` (0 or 1) columns of ``labels``.

    The labels are used to mine lexicons, from at most ``documents_per_label`` documents each, and to anchor the label
    model. If ``labels`` is empty, only the fixed labelling functions provide supervision. Null labels and labels with
    unknown or null ids are ignored. Votes are collected to the driver only as counts per distinct vote pattern, whose
    size is bounded by the number of labelling functions.
    """
    limit_arrow_batch_size(documents.sparkSession)
    known_labels_df = _deduplicate_labels(documents, labels)
    sample_df = F.broadcast(
        sample_per_label(known_labels_df, "toxic", documents_per_label)
    )
    mined_terms = mine_terms(
        documents.select("doc_id", "text").join(sample_df, "doc_id"), max_terms
    )
    votes_df, lf_names = _aggregate_votes(documents, known_labels_df, mined_terms)

    pattern_counts = np.array(
        sorted(votes_df.groupBy("votes", "known").agg(F.sum("count")).collect()),
        np.int64,
    )
    patterns, known_labels, counts = pattern_counts.reshape(-1, 3).T
    votes = patterns[:, None] >> np.arange(len(lf_names)) & 1
    label_model = LabelModel.fit(
        votes, counts, known_labels, first_guess=1 - 0.4 ** votes.sum(axis=1)
    )
    if not patterns.any():
        log_odds = math.log(label_model.prior / (1 - label_model.prior))
        return ToxicityModel({}, log_odds, mined_terms.abusive, label_model, lf_names)

    posteriors = np.where(
        known_labels == UNKNOWN, label_model.posterior(votes), known_labels
    ).clip(1e-6, 1 - 1e-6)
    rows = list(zip(patterns.tolist(), known_labels.tolist(), posteriors.tolist()))
    posteriors_df = create_small_df(
        documents.sparkSession, rows, "votes int, known int, posterior double"
    )
    examples_df = votes_df.join(F.broadcast(posteriors_df), ["votes", "known"])
    weights, intercept = _fit_lasso_logistic(
        examples_df, mined_terms.vocabulary, int(counts.sum())
    )
    return ToxicityModel(weights, intercept, mined_terms.abusive, label_model, lf_names)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each document's ``doc_id``, ``score`` and ``predicted`` label, which is 1 at or above the threshold.

    The score depends only on the document's full text, and null and empty texts are scored too. Each input row yields
    one output row, including duplicates and null ids.
    """
    limit_arrow_batch_size(documents.sparkSession)
    scored_df = documents.select("doc_id", model.score("text").alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, with all their columns. No shuffle is needed."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.filter(model.score("text") < threshold)
