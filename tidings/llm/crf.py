"""A conditional random field over an arbitrary graph, with loopy belief propagation (Sutton and McCallum, 2004).

Arrays are indexed by label on the first axis and by node or edge on the last, so many documents can be batched
as disconnected components of one graph. Each component converges independently of the rest of the batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tidings.llm.descent import Adam, softmax

UNLABELLED = -1
# Padding feature: it indexes the last column of a fitted model's weights, which is all zeros.
NO_FEATURE = -1
_CERTAINTY = 1e9
# Initialise with a strong disagreement penalty. Starting from zero, training would end while a single uncertain
# node could still outweigh an edge.
_INITIAL_DISAGREEMENT_WEIGHT = -8.0
# Process nodes and edges in chunks of this size to keep temporary arrays small.
_CHUNK_SIZE = 1 << 15


class Graph(NamedTuple):
    features: np.ndarray
    """Index of the active feature for each (template, node)."""
    known: np.ndarray
    """The label each node is clamped to, or ``UNLABELLED``."""
    edges: list[np.ndarray]
    """Edge endpoints, one array per edge type. All edges of a type share one potential table."""


def _chunk_slices(count: int) -> Iterator[slice]:
    return (slice(start, start + _CHUNK_SIZE) for start in range(0, count, _CHUNK_SIZE))


@dataclass(frozen=True)
class RandomField:
    weights: np.ndarray
    """Feature weights, indexed by (label, feature)."""
    potentials: np.ndarray
    """Pairwise log potentials, indexed by (edge type, first endpoint's label, second endpoint's label)."""
    tolerance: float = 1e-2
    """A node has converged once a sweep changes none of its log beliefs by more than this."""
    max_sweeps: int = 100
    """Iteration limit, since propagation may never converge on cycles. Unconverged nodes keep their last beliefs."""

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label at each node."""
        return softmax(self._propagate(graph)[0], axis=0)

    def decode(self, graph: Graph) -> np.ndarray:
        """Return the most likely label for each node."""
        return self._propagate(graph)[0].argmax(axis=0)

    def _local_scores(self, graph: Graph) -> np.ndarray:
        scores = np.zeros((len(self.weights), len(graph.known)), self.weights.dtype)
        for chunk in _chunk_slices(len(graph.known)):
            scores[:, chunk] = sum(
                self.weights.take(template, axis=1)
                for template in graph.features[:, chunk]
            )
        clamped = np.flatnonzero(graph.known != UNLABELLED)
        scores[graph.known[clamped], clamped] += _CERTAINTY
        return scores

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, list[np.ndarray]]:
        """Run belief propagation and return the node beliefs and final messages to each endpoint, in log space.

        The first sweep updates every edge. Later sweeps only update edges with an unconverged endpoint.
        """
        beliefs = self._local_scores(graph)
        messages = [
            np.zeros((len(beliefs), *endpoints.shape), beliefs.dtype)
            for endpoints in graph.edges
        ]
        delta = np.empty_like(beliefs)
        is_active = np.ones(len(graph.known), bool)
        for _ in range(self.max_sweeps):
            delta[:] = 0
            for endpoints, table, msgs in zip(
                graph.edges, np.exp(self.potentials), messages
            ):
                for chunk in _chunk_slices(endpoints.shape[1]):
                    active_edges = chunk.start + np.flatnonzero(
                        is_active[endpoints[:, chunk]].any(axis=0)
                    )
                    nodes = endpoints[:, active_edges]
                    old = msgs.take(active_edges, axis=2)
                    cavity = softmax(beliefs.take(nodes, axis=1) - old, axis=0)
                    msgs[:, :, active_edges] = new = np.log(
                        np.stack([table @ cavity[:, 1], table.T @ cavity[:, 0]], axis=1)
                    )
                    for label_delta, msg_delta in zip(delta, new - old):
                        np.add.at(label_delta, nodes.ravel(), msg_delta.ravel())
            beliefs += delta
            is_active = np.abs(delta, out=delta).max(axis=0) > self.tolerance
            if not is_active.any():
                break
        return beliefs, messages

    def _expected_counts(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Return the expected counts of each label per node and of each label pair per edge type."""
        beliefs, messages = self._propagate(graph)
        pair_counts = []
        for endpoints, table, msgs in zip(
            graph.edges, np.exp(self.potentials), messages
        ):
            first, second = softmax(
                beliefs.take(endpoints, axis=1) - msgs, axis=0
            ).swapaxes(0, 1)
            pair_counts.append(
                table * ((first / (first * (table @ second)).sum(axis=0)) @ second.T)
            )
        return softmax(beliefs, axis=0), np.stack(pair_counts)


def fit_random_field(
    graph: Graph,
    labels: np.ndarray,
    n_labels: int,
    n_features: int,
    tied_edge_types: Sequence[int] = (),
    steps: int = 60,
    l2_penalty: float = 0.6,
) -> RandomField:
    """Fit a CRF by maximising the L2-regularised likelihood of ``labels``, as approximated by belief propagation.

    ``UNLABELLED`` nodes are marginalised out, so weak labels need not cover a whole text. Edge potentials are zero
    for equal labels and at most zero otherwise. Each of the ``tied_edge_types`` uses one penalty for all disagreements.
    Such edges propagate evidence without favouring any label, so a large cluster cannot reinforce an unsupported one.
    """
    shapes = (n_labels, n_features + 1), (len(graph.edges), n_labels, n_labels)
    weights, potentials = parameters = [np.zeros(shape, np.float32) for shape in shapes]
    # Loosely converged beliefs are accurate enough for the gradient direction.
    model = RandomField(weights, potentials, tolerance=0.3, max_sweeps=8)
    optimizer = Adam(parameters, rate=0.3, steps=steps)
    observed = graph._replace(known=labels)
    features = graph.features.ravel().astype(np.intp) % (n_features + 1)
    off_diagonal = ~np.eye(n_labels, dtype=bool)
    potentials[list(tied_edge_types)] = _INITIAL_DISAGREEMENT_WEIGHT * off_diagonal
    for _ in range(steps):
        node_grad, pair_grad = map(
            np.subtract, model._expected_counts(graph), model._expected_counts(observed)
        )
        weight_grad = [
            np.bincount(features, np.tile(grad, len(graph.features)), n_features + 1)
            for grad in node_grad
        ]
        for edge_type in tied_edge_types:
            pair_grad[edge_type] = pair_grad[edge_type][off_diagonal].sum()
        optimizer.step(
            [
                weight_grad + l2_penalty * weights,
                pair_grad + l2_penalty / off_diagonal.sum() * potentials,
            ]
        )
        np.minimum(potentials, 0, out=potentials)
        potentials[:, ~off_diagonal] = weights[:, NO_FEATURE] = 0
    return RandomField(weights, potentials)
