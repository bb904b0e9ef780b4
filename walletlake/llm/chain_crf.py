"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_ITERATIONS = 200
_LEARNING_RATE = 0.2
_PENALTY = 1.0
# Standard decay rates for Adam's first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SMOOTHING = 0.9, 0.999


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF. ``weights`` are the emission weights for label 1; ``transitions[a, b]`` scores a -> b."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray) -> list[bool]:
        """Return the most likely label sequence using Viterbi decoding. Ties resolve to label 1."""
        if not len(features):
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        first_score, *scores = (features @ self.weights).tolist()
        best_0 = 0.0
        best_1 = first_score
        backpointers = []
        for score in scores:
            backpointers.append(
                (
                    best_1 + trans_10 >= best_0 + trans_00,
                    best_1 + trans_11 >= best_0 + trans_01,
                )
            )
            best_0, best_1 = (
                max(best_0 + trans_00, best_1 + trans_10),
                max(best_0 + trans_01, best_1 + trans_11) + score,
            )
        labels = [best_1 >= best_0]
        for previous_labels in reversed(backpointers):
            labels.append(previous_labels[labels[-1]])
        return labels[::-1]

    @classmethod
    def fit(
        cls, sequences: Sequence[tuple[np.ndarray, np.ndarray]], n_features: int
    ) -> ChainCrf:
        """Fit on ``(features, labels)`` pairs by maximizing the L2-regularized log-likelihood with Adam."""
        max_length = max((len(labels) for _, labels in sequences), default=1)
        features = np.zeros((max_length, len(sequences), n_features))
        one_hot = np.zeros((max_length, 2, len(sequences)))
        for index, (values, labels) in enumerate(sequences):
            features[: len(labels), index] = values
            one_hot[np.arange(len(labels)), labels.astype(int), index] = 1
        observed_counts = np.einsum("tas,tbs->ab", one_hot[:-1], one_hot[1:])
        mask = one_hot.sum(axis=1) > 0
        flat_features = features.reshape(-1, n_features)
        parameters, first_moment, second_moment = (
            np.zeros(n_features + 4) for _ in range(3)
        )
        model = cls(parameters[:-4], parameters[-4:].reshape(2, 2))
        for step in range(1, _ITERATIONS + 1):
            marginals, expected_counts = model.expectations(features, mask)
            gradient = np.append(
                (one_hot[:, 1] - marginals).ravel() @ flat_features,
                observed_counts - expected_counts,
            )
            gradient -= _PENALTY * parameters
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SMOOTHING) * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - _SMOOTHING**step)) + 1e-8
            parameters += (
                _LEARNING_RATE * first_moment / (1 - _MOMENTUM**step) / denominator
            )
        return model

    def expectations(
        self, features: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the label 1 marginals and the expected transition counts, using forward-backward.

        Arrays are indexed by position, then by sequence; ``mask`` is false at padded positions.
        """
        odds = np.exp(np.clip(features @ self.weights, -50, 50))
        emissions = np.stack((np.ones_like(odds), odds), axis=1)
        exp_transitions = np.exp(self.transitions)
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        expected_counts = np.zeros((2, 2))
        for t in range(1, len(emissions)):
            forward[t] *= exp_transitions.T @ (
                forward[t - 1] / forward[t - 1].sum(axis=0)
            )
        for t in range(len(emissions) - 1, 0, -1):
            backward_message = emissions[t] * backward[t]
            backward_message /= backward_message.sum(axis=0)
            backward[t - 1] = np.where(mask[t], exp_transitions @ backward_message, 1)
            forward_message = (
                forward[t - 1]
                * mask[t]
                / (forward[t - 1] * backward[t - 1]).sum(axis=0)
            )
            expected_counts += exp_transitions * (forward_message @ backward_message.T)
        unnormalized_marginals = forward * backward
        return (
            mask * unnormalized_marginals[:, 1] / unnormalized_marginals.sum(axis=1),
            expected_counts,
        )
