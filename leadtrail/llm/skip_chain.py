"""A skip-chain conditional random field (Sutton and McCallum, 2004).

Chain edges connect adjacent tokens. Skip edges connect mentions of the same entity at any
distance. Together they form cycles, so marginals are estimated by loopy belief propagation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO_NODE = -1

_TOLERANCE = 1e-2
# Loopy belief propagation may not converge. After this many iterations, use the current beliefs.
_MAX_ITERATIONS = 50


@dataclass(frozen=True)
class Graph:
    """The nodes and edges of a batch of documents.

    ``features`` has one row per feature template, holding each node's feature id.
    ``successors`` has one row per edge type, holding each node's successor or ``NO_NODE``.
    Each node has at most one predecessor per edge type.
    """

    features: np.ndarray
    successors: np.ndarray

    def edges(self, edge_type: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the source and destination nodes of all edges of the given type."""
        src = np.flatnonzero(self.successors[edge_type] != NO_NODE)
        return src, self.successors[edge_type][src]


@dataclass(frozen=True)
class SkipChainModel:
    """Log-potentials: ``unary`` by feature and label, ``pairwise`` by edge type and label pair."""

    unary: np.ndarray
    pairwise: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        shape: tuple[int, int],
        steps: int = 50,
        step_size: float = 0.5,
        l2_penalty: float = 0.3,
    ) -> SkipChainModel:
        """Maximise the L2-regularised likelihood of ``labels`` using AdaGrad.

        ``shape`` is ``(num_features, num_labels)``.
        """
        used_features, features = np.unique(graph.features, return_inverse=True)
        graph = Graph(features.reshape(graph.features.shape), graph.successors)
        targets = np.eye(shape[1], dtype=np.float32)[labels]
        model = cls(
            np.zeros((len(used_features), shape[1]), np.float32),
            np.zeros((len(graph.successors), shape[1], shape[1]), np.float32),
        )
        params = model.unary, model.pairwise
        accumulators = [np.ones_like(param) for param in params]
        for _ in range(steps):
            for param, acc, gradient in zip(
                params, accumulators, model._slopes(graph, targets)
            ):
                gradient -= l2_penalty * param
                acc += gradient**2
                param += step_size * gradient / np.sqrt(acc)
        unary = np.zeros(shape, np.float32)
        unary[used_features] = model.unary
        return cls(unary, model.pairwise)

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label at each node."""
        return _softmax(self._propagate(graph)[0])

    def decode(self, graph: Graph, confidence: float) -> np.ndarray:
        """Predict each node's most likely nonzero label, or 0 if ``P(label != 0) < confidence``.

        Mentions in a cycle can reinforce a label that none of them has evidence for. A label is
        therefore kept only if it is connected to a node whose own features favour a nonzero label.
        """
        probs = self.marginals(graph)
        is_confident = 1 - probs[:, 0] >= confidence
        nodes = np.flatnonzero(is_confident)
        frontier = nodes[_softmax(self._evidence(graph.features[:, nodes]))[:, 0] < 0.5]
        predecessors = np.full_like(graph.successors, NO_NODE)
        for edge_type, row in enumerate(predecessors):
            src, dst = graph.edges(edge_type)
            row[dst] = src
        neighbours = np.vstack([graph.successors, predecessors])

        labels = np.zeros(len(probs), np.int64)
        while len(frontier):
            labels[frontier] = 1 + probs[frontier, 1:].argmax(axis=1)
            adjacent = np.setdiff1d(neighbours[:, frontier], [NO_NODE])
            frontier = adjacent[is_confident[adjacent] & (labels[adjacent] == 0)]
        return labels

    def _evidence(self, features: np.ndarray) -> np.ndarray:
        return sum(self.unary.take(feature_ids, axis=0) for feature_ids in features)

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Return log-beliefs and each node's incoming log-messages by edge type and direction.

        Only nodes whose belief changed send new messages, so a document's result is independent
        of the other documents in the graph.
        """
        beliefs = self._evidence(graph.features)
        messages = np.zeros((len(self.pairwise), 2, *beliefs.shape), np.float32)
        schedule = []
        for edge_type, potentials in enumerate(np.exp(self.pairwise)):
            src, dst = graph.edges(edge_type)
            forward, backward = messages[edge_type]
            schedule.append((src, dst, potentials, forward, backward))
            schedule.append((dst, src, potentials.T, backward, forward))

        changed = np.ones(len(beliefs), bool)
        for _ in range(_MAX_ITERATIONS):
            pending, changed = changed, np.zeros_like(changed)
            for senders, receivers, potentials, incoming, reverse in schedule:
                active = pending[senders]
                senders = senders[active]
                receivers = receivers[active]
                message = np.log(
                    _softmax(beliefs[senders] - reverse[senders]) @ potentials
                )
                delta = message - incoming[receivers]
                incoming[receivers] = message
                beliefs[receivers] += delta
                changed[receivers] |= (np.abs(delta) > _TOLERANCE).any(axis=1)
            if not changed.any():
                break
        return beliefs, messages

    def _slopes(
        self, graph: Graph, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unary and pairwise gradients: observed minus expected counts."""
        beliefs, messages = self._propagate(graph)
        errors = np.tile((targets - _softmax(beliefs)).T, len(graph.features))
        feature_ids = graph.features.ravel()
        unary = np.column_stack(
            [np.bincount(feature_ids, x, len(self.unary)) for x in errors]
        )

        pairwise = np.zeros_like(self.pairwise)
        for edge_type, potentials in enumerate(np.exp(self.pairwise)):
            src, dst = graph.edges(edge_type)
            forward, backward = messages[edge_type]
            left = _softmax(beliefs[src] - backward[src])
            right = _softmax(beliefs[dst] - forward[dst])
            totals = (left @ potentials * right).sum(axis=1, keepdims=True)
            expected = (left / totals).T @ right * potentials
            pairwise[edge_type] = targets[src].T @ targets[dst] - expected
        return unary, pairwise


def _softmax(logits: np.ndarray) -> np.ndarray:
    columns = np.ascontiguousarray(logits.T)
    weights = np.exp(columns - columns.max(axis=0))
    return (weights / weights.sum(axis=0)).T
