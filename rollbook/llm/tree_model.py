"""A tree-structured conditional random field that labels each node as content (1) or non-content (0).

A node's features give its unary score, and a table for its kind gives the pairwise score of each parent-child state
pair. On a tree, one upward and one downward pass of sum-product message passing give exact marginals. Trees are
batched together, and each pass is vectorized over all nodes at the same depth.

Siblings are not independent evidence: a thousand comments say no more about their container than a few do. Messages
to a node with many children are therefore down-weighted so that their total weight is capped at ``WITNESSES``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

from rollbook.llm.batches import find_runs, sigmoid

WITNESSES = 3

_STEPS, _LEARNING_RATE, _RIDGE = 200, 0.5, 0.2


class Forest:
    """A batch of trees. Each node has a parent index (-1 for roots), a kind and features; parents precede children.

    Attributes:
        levels: Node indices grouped by depth, starting at depth 1.
        shares: The weight applied to each node's message to its parent.
    """

    def __init__(
        self,
        parents: Sequence[int],
        kinds: Sequence[int],
        features: Sequence[Sequence[int]],
    ):
        depths = []
        for parent in parents:
            depths.append(depths[parent] + 1 if parent >= 0 else 0)
        depth_order = np.argsort(depths, kind="stable")
        self.levels = np.split(depth_order, find_runs(np.sort(depths))[0][1:])[1:]
        self.parents = np.array(parents, int)
        self.kinds = np.array(kinds, int)
        self.shares = np.minimum(
            1, WITNESSES / np.bincount(self.parents + 1)[self.parents + 1]
        )
        self.features = np.fromiter(chain.from_iterable(features), int)
        self.owners = np.arange(len(parents)).repeat(
            [len(node_features) for node_features in features]
        )


@dataclass(frozen=True)
class TreeModel:
    """A CRF with feature ``weights`` and ``edges`` log-potentials indexed by kind, parent state and child state."""

    weights: np.ndarray
    edges: np.ndarray

    @classmethod
    def fit(
        cls, forest: Forest, labels: np.ndarray, n_features: int, n_kinds: int
    ) -> "TreeModel":
        """Fit the model by maximising the L2-penalised log-likelihood of the labels with AdaGrad."""
        model = cls(np.zeros(n_features), np.zeros((n_kinds, 2, 2)))
        sq_grad_sums = [
            np.full(param.shape, 1e-8) for param in (model.weights, model.edges)
        ]
        for _ in range(_STEPS):
            for param, grad, sq_grad_sum in zip(
                (model.weights, model.edges),
                model.gradients(forest, labels),
                sq_grad_sums,
            ):
                penalised_grad = grad - _RIDGE * param
                sq_grad_sum += penalised_grad**2
                param += _LEARNING_RATE * penalised_grad / np.sqrt(sq_grad_sum)
        return model

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return the marginal probability that each node is content."""
        edges, (beliefs, upward_messages) = self.edges[forest.kinds], self._pass_upward(
            forest
        )
        for level in forest.levels:
            outside_logits = beliefs[forest.parents[level]] - upward_messages[level]
            child_state_scores = np.logaddexp(
                edges[level, 0], edges[level, 1] + outside_logits[:, None]
            )
            beliefs[level] += child_state_scores[:, 1] - child_state_scores[:, 0]
        return sigmoid(beliefs)

    def gradients(
        self, forest: Forest, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the labels' log-likelihood with respect to ``weights`` and ``edges``.

        The likelihood is the product of each label's probability given its parent's label. A node's log-odds affect
        its own factor and, through its message, those of its ancestors.
        """
        inside_logits, _ = self._pass_upward(forest)
        has_parent = forest.parents >= 0
        node_indices = np.arange(len(labels))
        cond_probs = sigmoid(
            np.diff(self.edges[forest.kinds])[:, :, 0] * has_parent[:, None]
            + inside_logits[:, None]
        )
        errors = labels - cond_probs[node_indices, labels[forest.parents]]
        node_grads = errors.copy()
        message_grads = np.zeros(len(labels))
        for level in forest.levels:
            message_grads[level] = (
                node_grads[forest.parents[level]] * forest.shares[level]
            )
            node_grads[level] += message_grads[level] * (
                cond_probs[level, 1] - cond_probs[level, 0]
            )
        edge_grads = (
            np.stack([1 - cond_probs, cond_probs], axis=2)
            * np.outer(message_grads, [-1, 1])[:, :, None]
        )
        edge_grads[node_indices, labels[forest.parents]] += np.outer(
            errors * has_parent, [-1, 1]
        )
        kind_grads = np.tensordot(
            np.eye(len(self.edges))[forest.kinds].T, edge_grads, axes=1
        )
        return (
            np.bincount(forest.features, node_grads[forest.owners], len(self.weights)),
            kind_grads,
        )

    def _pass_upward(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's log-odds given its subtree, and its message to its parent."""
        edges = self.edges[forest.kinds]
        upward_messages = np.zeros(len(forest.parents))
        inside_logits = np.bincount(
            forest.owners, self.weights[forest.features], len(forest.parents)
        ).astype(float)
        for level in reversed(forest.levels):
            parent_state_scores = np.logaddexp(
                edges[level, :, 0], edges[level, :, 1] + inside_logits[level, None]
            )
            upward_messages[level] = (
                parent_state_scores[:, 1] - parent_state_scores[:, 0]
            )
            np.add.at(
                inside_logits,
                forest.parents[level],
                forest.shares[level] * upward_messages[level],
            )
        return inside_logits, upward_messages
