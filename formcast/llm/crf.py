"""A linear-chain conditional random field in numpy, for batches of sequences.

Each position has a fixed number of features, given as rows of a weight table.
Sequences lie end to end; they are worked on in blocks of similar length, so
one long sequence does not pad the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BLOCK_CELLS = 40_000


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


def blocks(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (sequences, positions, mask); positions[i, t] is where step t of sequence i lies."""
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    at = 0
    while at < len(order):
        longest = int(lengths[order[at]])
        own = order[at : at + max(1, BLOCK_CELLS // longest)]
        steps = np.arange(longest)
        mask = steps < lengths[own, None]
        yield own, np.where(mask, starts[own, None] + steps, 0), mask
        at += len(own)


@dataclass
class Chain:
    """Weights of features by label, of label pairs in a row, and of first labels."""

    weights: np.ndarray
    pairs: np.ndarray
    first: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The probability of each label at each position, by forward-backward."""
        out = np.zeros((len(features), len(self.first)))
        for _, positions, mask in blocks(lengths):
            node, _, _ = self._beliefs(self.weights[features[positions]].sum(axis=2), mask)
            out[positions[mask]] = node[mask]
        return out

    def _beliefs(self, scores: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Label probabilities, expected label pairs, and log normalisers of a block."""
        n, steps, labels = scores.shape
        ahead = np.empty_like(scores)
        ahead[:, 0] = scores[:, 0] + self.first
        for t in range(1, steps):
            moved = _log_sum(ahead[:, t - 1, :, None] + self.pairs, 1) + scores[:, t]
            ahead[:, t] = np.where(mask[:, t, None], moved, ahead[:, t - 1])
        total = _log_sum(ahead[:, -1], 1)
        back = np.zeros_like(scores)
        pairs = np.zeros((labels, labels))
        for t in range(steps - 2, -1, -1):
            later = scores[:, t + 1] + back[:, t + 1]
            live = mask[:, t + 1]
            joint = ahead[:, t, :, None] + self.pairs + later[:, None, :]
            back[:, t] = np.where(live[:, None], _log_sum(self.pairs + later[:, None, :], 2), 0)
            pairs += np.exp(joint[live] - total[live, None, None]).sum(axis=0)
        return np.exp(ahead + back - total[:, None, None]), pairs, total

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The likeliest labels of each sequence, by Viterbi."""
        out = np.zeros(len(features), dtype=np.int64)
        for _, positions, mask in blocks(lengths):
            scores = self.weights[features[positions]].sum(axis=2)
            n, steps, labels = scores.shape
            best, came = scores[:, 0] + self.first, np.zeros(scores.shape, dtype=np.int8)
            for t in range(1, steps):
                moved = best[:, :, None] + self.pairs
                live = mask[:, t, None]
                came[:, t] = np.where(live, moved.argmax(axis=1), np.arange(labels))
                best = np.where(live, moved.max(axis=1) + scores[:, t], best)
            label = best.argmax(axis=1)
            path = np.empty((n, steps), dtype=np.int64)
            for t in range(steps - 1, -1, -1):
                path[:, t] = label
                label = came[np.arange(n), t, label]
            out[positions[mask]] = path[mask]
        return out


def fit(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, n_features: int, n_labels: int, steps: int = 150, penalty: float = 1.0, rate: float = 0.1) -> Chain:
    """Maximise the penalised likelihood of the labels, by Adam over all sequences at once."""
    model = Chain(np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels)), np.zeros(n_labels))
    parts = (model.weights, model.pairs, model.first)
    means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    laid_out = list(blocks(lengths))
    for step in range(1, steps + 1):
        slopes = [-penalty * p for p in parts]
        for _, positions, mask in laid_out:
            own = features[positions]
            node, pairs, _ = model._beliefs(model.weights[own].sum(axis=2), mask)
            wrong = np.eye(n_labels)[labels[positions]] - node
            wrong[~mask] = 0
            for label in range(n_labels):
                slopes[0][:, label] += np.bincount(own.ravel(), np.repeat(wrong[..., label].ravel(), own.shape[2]), n_features)
            both = mask[:, 1:]
            np.add.at(slopes[1], (labels[positions][:, :-1][both], labels[positions][:, 1:][both]), 1)
            slopes[1] -= pairs
            slopes[2] += wrong[:, 0].sum(axis=0)
        for part, slope, mean, square in zip(parts, slopes, means, squares, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            part += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model
