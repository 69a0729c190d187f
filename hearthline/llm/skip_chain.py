"""Skip-chain conditional random field (CRF), with edges between adjacent tokens and between similar distant tokens.

Skip edges introduce cycles, so marginals are approximated by loopy belief propagation (Sutton and McCallum,
"Collective Segmentation and Labeling of Distant Entities in Information Extraction", 2004).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from hearthline.llm.batches import lengths_to_offsets

FREE = -1
NUM_ITERATIONS = 8
DAMPING = 0.2
# The log-potential that rules out a label.
LOG_ZERO = -1e9


@dataclass(frozen=True)
class Graph:
    """Per-token feature ids and observed labels (or UNLABELLED), with edges as (earlier token, later token, type)."""

    features: np.ndarray
    evidence: np.ndarray
    edges: np.ndarray

    @classmethod
    def union(cls, graphs: Sequence[Graph]) -> Graph:
        """Return the disjoint union of the graphs, for batched message passing."""
        offsets = lengths_to_offsets([len(graph.evidence) for graph in graphs])
        return cls(
            np.concatenate([graph.features for graph in graphs]),
            np.concatenate([graph.evidence for graph in graphs]),
            np.concatenate(
                [
                    graph.edges + (offset, offset, 0)
                    for graph, offset in zip(graphs, offsets)
                ]
            ),
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Normalise each column of logits into a probability distribution."""
    weights = np.exp(logits - logits.max(axis=0))
    return weights / weights.sum(axis=0)


@dataclass(frozen=True)
class SkipChainCRF:
    """A CRF with unary log-potentials by (feature, label) and pairwise by (edge type, earlier label, later label)."""

    unary: np.ndarray
    pairwise: np.ndarray

    def _propagate(
        self, graph: Graph, evidence: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return beliefs indexed by (label, token) and cavity distributions indexed by (label, endpoint, edge)."""
        num_labels = self.unary.shape[1]
        num_tokens = len(evidence)
        unary_scores = self.unary[graph.features].sum(axis=1).T.copy()
        unary_scores[
            (evidence != FREE) & (evidence != np.arange(num_labels)[:, None])
        ] = LOG_ZERO
        endpoints = graph.edges[:, :2].T
        by_type = [
            (np.flatnonzero(graph.edges[:, 2] == i), np.exp(scores))
            for i, scores in enumerate(self.pairwise)
        ]
        incoming = np.zeros((num_labels, 2, len(graph.edges)))

        def aggregate_messages() -> tuple[np.ndarray, np.ndarray]:
            log_beliefs = unary_scores + [
                np.bincount(endpoints.ravel(), messages.ravel(), num_tokens)
                for messages in incoming
            ]
            return log_beliefs, _softmax(log_beliefs[:, endpoints] - incoming)

        for _ in range(NUM_ITERATIONS):
            cavities = aggregate_messages()[1]
            outgoing = np.empty_like(incoming)
            for edges, potential in by_type:
                outgoing[:, 0, edges] = potential @ cavities[:, 1, edges]
                outgoing[:, 1, edges] = potential.T @ cavities[:, 0, edges]
            incoming = DAMPING * incoming + (1 - DAMPING) * np.log(outgoing)
        log_beliefs, cavities = aggregate_messages()
        return _softmax(log_beliefs), cavities

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the probability of each label for each token, given the graph's evidence."""
        return self._propagate(graph, graph.evidence)[0].T

    def _expected_counts(self, graph: Graph, evidence: np.ndarray) -> list[np.ndarray]:
        beliefs, cavities = self._propagate(graph, evidence)
        width = graph.features.shape[1]
        unary = [
            np.bincount(
                graph.features.ravel(), np.repeat(belief, width), len(self.unary)
            )
            for belief in beliefs
        ]
        pairwise = np.exp(self.pairwise)
        for edge_type, potential in enumerate(pairwise):
            earlier, later = cavities[:, :, graph.edges[:, 2] == edge_type].swapaxes(
                0, 1
            )
            potential *= (
                earlier / (earlier * (potential @ later)).sum(axis=0)
            ) @ later.T
        return [np.column_stack(unary), pairwise]

    def fitted(
        self, graph: Graph, labels: np.ndarray, steps: int, rate: float, penalty: float
    ) -> SkipChainCRF:
        """Fit a new CRF by maximum likelihood, with L2 regularisation towards this model's weights.

        Some ``labels`` may be UNLABELLED. The gradient is the expected feature counts given the labels minus the
        expected counts given only the evidence. Weights are updated with Adam.
        """
        model = SkipChainCRF(self.unary.copy(), self.pairwise.copy())
        params = [(model.unary, self.unary), (model.pairwise, self.pairwise)]
        moments = [np.zeros((2, *weights.shape)) for weights, _ in params]
        for step in range(1, steps + 1):
            clamped = model._expected_counts(graph, labels)
            unclamped = model._expected_counts(graph, graph.evidence)
            for (weights, prior), (mean, mean_square), observed, expected in zip(
                params, moments, clamped, unclamped
            ):
                gradient = observed - expected - penalty * (weights - prior)
                mean += 0.2 * (gradient - mean)
                mean_square += 0.1 * (gradient**2 - mean_square)
                # An epsilon of 1 stops rare features, whose gradients are small, from updating as fast as common ones.
                weights += (
                    rate
                    * mean
                    / (1 - 0.8**step)
                    / (1 + np.sqrt(mean_square / (1 - 0.9**step)))
                )
        return model
