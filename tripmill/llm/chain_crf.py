"""Inference and training for a linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tripmill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)


@dataclass(frozen=True)
class LabelledSequences:
    """Labelled tokens, split into sequences by `offsets`. The token at index `owners[i]` has feature `features[i]`."""

    owners: np.ndarray
    features: np.ndarray
    labels: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF with emission `weights[label, feature]` and `transitions[previous, label]` scores."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def train(
        cls,
        batches: Iterable[LabelledSequences],
        n_labels: int,
        n_features: int,
        lr: float = 0.1,
    ) -> ChainCrf:
        """Maximize the conditional likelihood of the labels, taking one AdaGrad step per batch."""
        model = cls(
            np.zeros((n_labels, n_features), np.float32), np.zeros((n_labels, n_labels))
        )
        weight_sq_sum = np.ones_like(model.weights)
        transition_sq_sum = np.ones_like(model.transitions)
        for batch in batches:
            active_features, weight_grad, transition_grad = model.gradient(batch)
            weight_sq_sum[:, active_features] += weight_grad**2
            transition_sq_sum += transition_grad**2
            model.weights[:, active_features] += (
                lr * weight_grad / np.sqrt(weight_sq_sum[:, active_features])
            )
            model.transitions[:] += lr * transition_grad / np.sqrt(transition_sq_sum)
        return model

    def gradient(
        self, batch: LabelledSequences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active features, and the weight and transition gradients (observed minus expected counts)."""
        potentials = _compute_potentials(
            self.scores(batch.owners, batch.features, len(batch.labels))
        )
        forward, backward = self._messages(potentials, batch.offsets)
        observed = np.eye(len(self.transitions))[batch.labels]
        errors = observed - _normalize_rows(forward * backward)
        active_features, feature_indices = np.unique(
            batch.features, return_inverse=True
        )
        weight_grad = np.array(
            [np.bincount(feature_indices, error[batch.owners]) for error in errors.T]
        )

        next_idx = concat_ranges(
            batch.offsets[:-1] + 1, np.maximum(np.diff(batch.offsets) - 1, 0)
        )
        exp_trans = np.exp(self.transitions)
        alpha = forward[next_idx - 1]
        beta = (potentials * backward)[next_idx]
        expected = exp_trans * (
            alpha.T @ (beta / ((alpha @ exp_trans) * beta).sum(axis=1, keepdims=True))
        )
        return (
            active_features,
            weight_grad,
            observed[next_idx - 1].T @ observed[next_idx] - expected,
        )

    def scores(
        self, token_indices: np.ndarray, features: np.ndarray, n_tokens: int
    ) -> np.ndarray:
        """Return the emission scores: the sum of the feature weights for each token and label."""
        return np.column_stack(
            [
                np.bincount(token_indices, weights[features], n_tokens)
                for weights in self.weights
            ]
        )

    def marginals(
        self, scores: np.ndarray, token_indices: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each token's label probabilities given its whole sequence. `token_indices` select rows of `scores`."""
        potentials = (
            _compute_potentials(scores).astype(np.float32).take(token_indices, axis=0)
        )
        forward, backward = self._messages(potentials, offsets)
        return _normalize_rows(forward * backward)

    def _messages(
        self, potentials: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return scaled forward and backward messages. Only forward messages include their own token's potentials.

        Tokens are packed by position, longest sequence first, with each sequence interleaved with its reverse.
        Each iteration therefore advances all sequences in both directions at once.
        """
        lengths = np.diff(offsets)
        seq_ids = offsets_to_row_indices(offsets)
        n_labels = len(self.transitions)
        positions = np.arange(len(seq_ids)) - offsets[seq_ids]
        bounds = lengths_to_offsets(np.bincount(positions))
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))[seq_ids]
        fwd_idx = 2 * (bounds[positions] + ranks)
        bwd_idx = 2 * (bounds[lengths[seq_ids] - 1 - positions] + ranks) + 1
        token_indices = np.empty(2 * len(seq_ids), np.int64)
        token_indices[fwd_idx] = token_indices[bwd_idx] = np.arange(len(seq_ids))
        packed = potentials.take(token_indices, axis=0).reshape(-1, 2 * n_labels)

        exp_trans = np.exp(self.transitions - self.transitions.max())
        zeros = np.zeros((n_labels, n_labels))
        block_trans = np.block([[exp_trans, zeros], [zeros, exp_trans.T]]).astype(
            potentials.dtype
        )
        incoming = np.ones_like(packed)
        sum_mask = np.sign(block_trans)
        bounds = bounds.tolist()
        for prev_start, start, end in zip(bounds, bounds[1:], bounds[2:]):
            active_rows = slice(prev_start, prev_start + end - start)
            message = (incoming[active_rows] * packed[active_rows]).dot(block_trans)
            np.divide(message, message.dot(sum_mask), out=incoming[start:end])
        incoming = incoming.reshape(-1, n_labels)
        return incoming.take(fwd_idx, axis=0) * potentials, incoming.take(
            bwd_idx, axis=0
        )


def _compute_potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=1, keepdims=True))


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.dot(np.ones((rows.shape[1], 1), rows.dtype))
