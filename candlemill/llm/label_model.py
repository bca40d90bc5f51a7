"""Generative label model for weak supervision with noisy, correlated labelling functions (LFs).

Each LF fires or abstains, conditioned on the mostly unobserved label and on one other LF, its parent. The parents form
a tree of the strongest dependencies given the label (Chow and Liu, 1968), so correlated LFs aren't double-counted.
The tree and firing rates are learned jointly by expectation-maximisation. See also Ratner et al.,
"Data Programming" (2016).
"""

from dataclasses import dataclass

import numpy as np

UNKNOWN = -1

MAX_ITERATIONS = 200
TOLERANCE = 1e-7

# Per-label pseudocounts that smooth each firing rate. This weak prior assumes only that firing indicates label 1.
PRIOR_DOCUMENTS = 1.0
PRIOR_FIRING_RATES = np.array([0.01, 0.3])


def _fit_chow_liu_tree(joint: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the spanning tree that maximises conditional mutual information.

    ``joint`` holds counts indexed by ``[label, i, vote, j, vote]``. An LF is its own parent if no edge justifies
    two extra parameters under the Bayesian information criterion (BIC).
    """
    marginal_i = joint.sum(axis=4, keepdims=True)
    marginal_j = joint.sum(axis=2, keepdims=True)
    expected = (
        marginal_i
        * marginal_j
        / np.maximum(marginal_i.sum(axis=2, keepdims=True), 1e-300)
    )
    mutual_info = (joint * np.log((joint + 1e-12) / (expected + 1e-12))).sum(
        axis=(0, 2, 4)
    )
    bic_penalty = np.log(max(joint[:, 0, :, 0].sum(), 2))
    parents = np.arange(len(mutual_info))
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        candidate_edges = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(
            candidate_edges.argmax(), candidate_edges.shape
        )
        in_tree[child] = True
        if mutual_info[parent, child] > bic_penalty:
            parents[child] = parent
    return parents


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters: the ``prior`` of label 1, each LF's parent, and the rates ``firing[label, LF, parent vote]``.

    ``accuracies`` holds each LF's estimated precision: the fraction of documents it fires on that have label 1.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of 0/1 votes."""
        rates = self.firing[:, np.arange(votes.shape[1]), votes[:, self.parents]]
        log_likelihoods = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        log_odds = (
            np.log(self.prior / (1 - self.prior))
            + log_likelihoods[1]
            - log_likelihoods[0]
        )
        return (1 + np.tanh(log_odds / 2)) / 2

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        first_guess: np.ndarray,
    ) -> "LabelModel":
        """Fit by EM on distinct vote rows, each with a count, a label or ``UNKNOWN``, and an initial posterior."""
        posteriors = first_guess
        for _ in range(MAX_ITERATIONS):
            model = cls._most_likely(
                votes, counts, np.where(labels == UNKNOWN, posteriors, labels)
            )
            previous = posteriors
            posteriors = model.posterior(votes)
            if np.abs(posteriors - previous).max(initial=0) < TOLERANCE:
                break
        return model

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, counts: np.ndarray, posteriors: np.ndarray
    ) -> "LabelModel":
        lf_ids = np.arange(votes.shape[1])
        weights = np.stack([1 - posteriors, posteriors]) * counts
        one_hot = (
            np.stack([1 - votes, votes], axis=2)
            .reshape(len(votes), 2 * len(lf_ids))
            .astype(float)
        )
        joint = np.stack([one_hot.T * weight @ one_hot for weight in weights]).reshape(
            2, len(lf_ids), 2, len(lf_ids), 2
        )
        parents = _fit_chow_liu_tree(joint)

        counts_by_parent = joint[:, lf_ids, :, parents].transpose(1, 0, 2, 3)
        marginal_counts = counts_by_parent.sum(axis=3, keepdims=True)
        vote_counts = np.where(
            (parents == lf_ids)[:, None, None], marginal_counts, counts_by_parent
        )
        firing_counts = (
            vote_counts[:, :, 1] + PRIOR_DOCUMENTS * PRIOR_FIRING_RATES[:, None, None]
        )
        accuracies = (marginal_counts[1, :, 1, 0] + 0.5) / (
            marginal_counts[:, :, 1, 0].sum(axis=0) + 1
        )
        prior = (weights[1].sum() + 0.5) / (weights.sum() + 2)
        return cls(
            prior,
            parents,
            firing_counts / (vote_counts.sum(axis=2) + PRIOR_DOCUMENTS),
            accuracies,
        )
