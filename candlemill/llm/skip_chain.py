"""A skip-chain conditional random field, with loopy belief propagation (Sutton and McCallum, 2004).

Nodes are tokens. Chain edges connect adjacent tokens, and skip edges connect distant mentions of the same entity,
which creates cycles. Edges penalize label disagreement without favouring any particular label, so repetition alone
cannot turn a word into an entity, while one unambiguous mention propagates its label to all the others.
"""

from dataclasses import dataclass

import numpy as np

MAX_SWEEPS = 12
TOLERANCE = 0.01

TRAINING_STEPS = 40
LEARNING_RATE = 0.5
WEIGHT_DECAY = 0.01
INITIAL_PENALTY = 3.0


@dataclass(frozen=True)
class Graph:
    """A token graph for any number of documents. Edges never cross document boundaries.

    ``features`` holds a (node, feature) row per entry in ``values``, and ``edges`` an array of node pairs per edge type.
    """

    nodes: int
    features: np.ndarray
    values: np.ndarray
    edges: list[np.ndarray]


def _sum_by_index(
    indices: np.ndarray, values_by_label: np.ndarray, size: int
) -> np.ndarray:
    return np.array([np.bincount(indices, row, size) for row in values_by_label], float)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


@dataclass(frozen=True)
class Field:
    """CRF log potentials: ``unary[label, feature]`` weights and label disagreement ``penalties`` per edge type."""

    unary: np.ndarray
    penalties: np.ndarray

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Return the node marginals and the expected number of label disagreements per edge type.

        Each sweep passes messages in both directions along every edge with an endpoint that has not converged.
        """
        node_ids, feature_ids = graph.features.T
        beliefs = _sum_by_index(
            node_ids, self.unary.take(feature_ids, 1) * graph.values, graph.nodes
        )
        endpoints = np.concatenate(graph.edges).T
        edge_types = np.repeat(
            np.arange(len(graph.edges)), [len(pairs) for pairs in graph.edges]
        )
        mismatch_potential = np.exp(-self.penalties)[edge_types]
        messages = np.zeros((len(beliefs), *endpoints.shape))
        active = np.arange(len(edge_types))
        for _ in range(MAX_SWEEPS):
            active_endpoints = endpoints.take(active, 1)
            old_messages = messages.take(active, 2)
            cavity_probs = _softmax(beliefs.take(active_endpoints, 1) - old_messages)
            new_messages = np.log(
                mismatch_potential[active]
                + (1 - mismatch_potential[active]) * cavity_probs[:, ::-1]
            )
            messages[:, :, active], delta = new_messages, new_messages - old_messages
            beliefs += _sum_by_index(
                active_endpoints.ravel(), delta.reshape(len(beliefs), -1), graph.nodes
            )
            unconverged = np.zeros(graph.nodes, bool)
            unconverged[active_endpoints[np.ptp(delta, axis=0) > TOLERANCE]] = True
            if not len(active := np.flatnonzero(unconverged[endpoints].any(axis=0))):
                break
        match_probs = (
            _softmax(beliefs.take(endpoints, 1) - messages).prod(axis=1).sum(axis=0)
        )
        mismatch_probs = (
            mismatch_potential
            * (1 - match_probs)
            / (match_probs + mismatch_potential * (1 - match_probs))
        )
        return _softmax(beliefs), np.bincount(
            edge_types, mismatch_probs, len(graph.edges)
        )

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return marginal probabilities indexed by ``[label, node]``. They are exact for acyclic graphs."""
        return self._propagate(graph)[0]

    def _gradient(
        self, graph: Graph, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the log-likelihood gradient from the difference between observed and expected statistics."""
        marginals, expected = self._propagate(graph)
        errors = (np.arange(len(marginals))[:, None] == labels) - marginals
        node_ids, feature_ids = graph.features.T
        observed = [
            np.count_nonzero(labels[pairs[:, 0]] != labels[pairs[:, 1]])
            for pairs in graph.edges
        ]
        return (
            _sum_by_index(
                feature_ids,
                errors.take(node_ids, 1) * graph.values,
                self.unary.shape[1],
            ),
            expected - observed,
        )

    @classmethod
    def fit(
        cls, graph: Graph, labels: np.ndarray, n_features: int, n_labels: int
    ) -> "Field":
        """Maximize the likelihood of the node labels with Adam, keeping the penalties non-negative."""
        model = cls(
            np.zeros((n_labels, n_features)), np.full(len(graph.edges), INITIAL_PENALTY)
        )
        parameters = (model.unary, model.penalties)
        moments = [
            (np.zeros_like(weights), np.zeros_like(weights)) for weights in parameters
        ]
        for step in range(1, TRAINING_STEPS + 1):
            step_size = (
                LEARNING_RATE
                * (1 - step / (TRAINING_STEPS + 1))
                * (1 - 0.9**step) ** 0.5
                / (1 - 0.7**step)
            )
            for weights, gradient, (first_moment, second_moment) in zip(
                parameters, model._gradient(graph, labels), moments
            ):
                regularized_gradient = gradient - WEIGHT_DECAY * weights
                first_moment += 0.3 * (regularized_gradient - first_moment)
                second_moment += 0.1 * (regularized_gradient**2 - second_moment)
                weights += step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
            np.maximum(model.penalties, 0, out=model.penalties)
        return model
