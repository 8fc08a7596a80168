"""A linear-chain conditional random field (Lafferty et al., 2001) for batches of sequences, implemented in NumPy.

Sequences are concatenated into one token array and processed one position at a time, vectorised across the batch.
Label 0 is the "outside" label, and also serves as the implicit start and end state of every sequence.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 12


@dataclass(frozen=True)
class Crf:
    emission: np.ndarray  # Shape: (n_features, n_labels)
    transition: (
        np.ndarray
    )  # Shape: (n_labels, n_labels), indexed by [label, next label]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return emission scores per token and label. Each column of `features` holds one token's feature ids."""
        scores = self.emission.take(features[0], axis=0)
        for row in features[1:]:
            scores += self.emission.take(row, axis=0)
        return scores

    def bundled(self, bundles: np.ndarray) -> Crf:
        """Return an equivalent CRF with one feature per column of `bundles`, summing that column's feature weights."""
        return Crf(self.scores(bundles), self.transition)

    def surely_outside(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of tokens that the best path must label "outside", however the last sequence continues.

        Sequences can be split safely at these tokens. A token's gain over "outside" is bounded by that of its best label
        with the best incoming and outgoing transitions. The best path leaves "outside" only in spans whose total gain
        is non-negative, and prefix sums find all such spans.
        """
        transition = self.transition
        transition_gains = (
            transition.max(axis=0)
            - transition[0, 0]
            + np.maximum(transition[:, 0] - transition[0, 0], 0)
        )
        gains = (
            np.ascontiguousarray(scores.T[1:] + transition_gains[1:, None]).max(axis=0)
            - scores[:, 0]
        )
        prefix_sums = np.cumsum(
            np.concatenate([[0], gains, [(transition - transition[0]).max()]]),
            dtype=np.float64,
        )
        return np.maximum.accumulate(prefix_sums[::-1])[
            -2:0:-1
        ] < np.minimum.accumulate(prefix_sums[:-2])

    def decode(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the most likely labels. `is_start` marks the first token of each sequence.

        Viterbi decoding runs only on spans where the best path can leave "outside", which are rare and short in most
        text. The result is identical to decoding every token.
        """
        scores = self.scores(features)
        is_candidate = ~self.surely_outside(scores)
        labels = np.zeros(len(scores), np.int64)
        labels[is_candidate] = viterbi(
            scores[is_candidate],
            self.transition,
            (is_start | ~np.roll(is_candidate, 1))[is_candidate],
        )
        return labels


def _group_by_position(is_start: np.ndarray) -> list[np.ndarray]:
    """Group token indices by their position within their sequence."""
    indices = np.arange(len(is_start))
    position = indices - np.maximum.accumulate(np.where(is_start, indices, 0))
    return np.split(
        np.argsort(position, kind="stable"), np.cumsum(np.bincount(position))[:-1]
    )


def viterbi(
    scores: np.ndarray, transition: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    positions = _group_by_position(is_start)
    is_last = np.append(is_start[1:], True)
    best_scores = scores.copy()
    best_scores[positions[0]] += transition[0]
    for tokens in positions[1:]:
        best_scores[tokens] += (best_scores[tokens - 1, :, None] + transition).max(
            axis=1
        )
    labels = np.zeros(len(scores) + 1, np.int64)
    for tokens in reversed(positions):
        next_labels = np.where(is_last[tokens], 0, labels[tokens + 1])
        labels[tokens] = (best_scores[tokens] + transition.T[next_labels]).argmax(
            axis=1
        )
    return labels[:-1]


def forward_backward(
    scores: np.ndarray, transition: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""
    positions = _group_by_position(is_start)
    is_last = np.append(is_start[1:], True)
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transition = np.exp(transition)

    def normalize(values: np.ndarray) -> np.ndarray:
        return values / values.sum(axis=1, keepdims=True)

    forward = normalize(exp_scores * exp_transition[0])
    backward = np.tile(exp_transition[:, 0], (len(scores), 1))
    for tokens in positions[1:]:
        forward[tokens] = normalize(
            exp_scores[tokens] * (forward[tokens - 1] @ exp_transition)
        )
    for tokens in reversed(positions[1:]):
        backward[tokens - 1] = normalize(
            (exp_scores[tokens] * backward[tokens]) @ exp_transition.T
        )
    marginals = normalize(forward * backward)

    non_initial = np.flatnonzero(~is_start)
    left = forward[non_initial - 1]
    right = exp_scores[non_initial] * backward[non_initial]
    counts = exp_transition * (
        left.T @ (right / ((left @ exp_transition) * right).sum(axis=1, keepdims=True))
    )
    counts[0] += marginals[is_start].sum(axis=0)
    counts[:, 0] += marginals[is_last].sum(axis=0)
    return marginals, counts


def train(
    bundles: np.ndarray,
    features: np.ndarray,
    is_start: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    *,
    max_iter: int = 60,
    l2_penalty: float = 0.5,
) -> Crf:
    """Fit a CRF by maximising the L2-regularised likelihood of `labels`. `shape` is (n_features, n_labels).

    `features` holds each token's column indices into `bundles`, which has the format expected by `Crf.bundled`.
    """
    n_features, n_labels = shape
    observed_counts = np.zeros((n_labels, n_labels))
    np.add.at(observed_counts, (np.where(is_start, 0, np.roll(labels, 1)), labels), 1)
    np.add.at(observed_counts, (labels[np.append(is_start[1:], True)], 0), 1)

    def sum_by_feature(token_values: np.ndarray) -> np.ndarray:
        return _sum_errors_by_feature(
            _sum_errors_by_feature(token_values, features, bundles.shape[1]),
            bundles,
            n_features,
        )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        model = Crf(weights[:n_features], weights[n_features:])
        errors, expected_counts = forward_backward(
            model.bundled(bundles).scores(features), model.transition, is_start
        )
        errors[np.arange(len(labels)), labels] -= 1
        return (
            np.concatenate([sum_by_feature(errors), expected_counts - observed_counts])
            + l2_penalty * weights
        )

    frequencies = np.concatenate(
        [sum_by_feature(np.eye(n_labels)[labels]), observed_counts]
    )
    weights = _minimize_lbfgs(
        compute_gradient, 1 / np.sqrt(frequencies + 10), max_iter
    ).astype(np.float32)
    return Crf(weights[:n_features], weights[n_features:])


def _minimize_lbfgs(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    preconditioner: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a strictly convex function with L-BFGS from zero. `preconditioner` estimates the inverse Hessian diagonal."""
    x = np.zeros_like(preconditioner)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    grad = grad_fn(x)
    scale = 0.1 / max(np.abs(grad * preconditioner).max(), 1)
    for _ in range(max_iter):
        if np.abs(grad).max() < 1e-6:
            break
        step, alphas = -grad, []
        for past_step, grad_diff in reversed(history):
            alphas.append(np.vdot(past_step, step) / np.vdot(past_step, grad_diff))
            step -= alphas[-1] * grad_diff
        step *= scale * preconditioner
        for past_step, grad_diff in history:
            step += (
                alphas.pop() - np.vdot(grad_diff, step) / np.vdot(past_step, grad_diff)
            ) * past_step
        step /= max(np.abs(step).max(), 1)
        while np.vdot(new_grad := grad_fn(x + step), step) > -0.5 * np.vdot(grad, step):
            step /= 2
        history.append((step, grad_diff := new_grad - grad))
        x = x + step
        grad = new_grad
        scale = np.vdot(step, grad_diff) / np.vdot(
            grad_diff, preconditioner * grad_diff
        )
    return x


def _sum_errors_by_feature(
    errors: np.ndarray, features: np.ndarray, n_features: int
) -> np.ndarray:
    """Sum the rows of `errors` by feature id. Column i of `features` lists the feature ids of row i."""
    feature_ids = features.ravel().astype(np.intp)
    return np.column_stack(
        [
            np.bincount(feature_ids, np.tile(error, len(features)), n_features)
            for error in errors.T
        ]
    )
