"""A linear-chain conditional random field (CRF) with boolean labels.

A label sequence scores ``features @ weights`` for each true position, plus the transition weight
``stickiness`` for each pair of equal adjacent labels. With a bias feature and start and end
indicator features, this is as expressive as a full transition matrix.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LinearChainCRF:
    weights: np.ndarray
    stickiness: float

    def decode(self, features: np.ndarray) -> list[bool]:
        """Return the highest-scoring label sequence using Viterbi. Ties resolve to true."""
        best_false = best_true = 0.0
        backpointers = []
        for score in (features @ self.weights).tolist():
            stay_false = best_false + self.stickiness
            stay_true = best_true + self.stickiness
            backpointers.append((best_true >= stay_false, stay_true >= best_false))
            best_false, best_true = (
                max(stay_false, best_true),
                max(stay_true, best_false) + score,
            )
        label, labels = best_true >= best_false, []
        for prev_labels in reversed(backpointers):
            labels.append(bool(label))
            label = prev_labels[labels[-1]]
        return labels[::-1]


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: Sequence[int],
    penalty: float = 1.0,
) -> LinearChainCRF:
    """Fit a CRF by maximum conditional likelihood with an L2 ``penalty``.

    ``features`` and ``labels`` have one row per position of the concatenated sequences, and
    ``lengths`` gives the length of each sequence.
    """
    loss_fn = build_log_loss(features, labels, lengths, penalty)
    params = _minimize(loss_fn, np.zeros(features.shape[1] + 1))
    return LinearChainCRF(params[:-1], float(params[-1]))


LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


def build_log_loss(
    features: np.ndarray, labels: np.ndarray, lengths: Sequence[int], penalty: float
) -> LossFunction:
    """Build the penalised negative log-likelihood and its gradient over ``[*weights, stickiness]``."""
    lengths = np.asarray(lengths, np.int64)
    starts = np.cumsum(lengths) - lengths
    # Group indices by time step, from the second onward, to vectorise each step across sequences.
    time_steps = [starts[lengths > t] + t for t in range(1, lengths.max(initial=0))]
    successors = np.concatenate([np.zeros(0, np.int64), *time_steps])
    ends = (starts + lengths - 1)[lengths > 0]
    observed = np.append(
        labels @ features, np.sum(labels[successors] == labels[successors - 1])
    )

    def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = features @ params[:-1]
        transition_weight = params[-1]

        def compute_message(log_odds: np.ndarray) -> np.ndarray:
            return np.logaddexp(log_odds + transition_weight, 0) - np.logaddexp(
                log_odds, transition_weight
            )

        # Forward-backward: each position's log-odds given the sequence up to it, and from it onward.
        forward, backward = scores.copy(), scores.copy()
        for indices in time_steps:
            forward[indices] += compute_message(forward[indices - 1])
        for indices in reversed(time_steps):
            backward[indices - 1] += compute_message(backward[indices])

        left = forward[successors - 1]
        right = backward[successors]
        log_partition = (
            np.logaddexp(left, transition_weight).sum()
            + np.logaddexp(forward[ends], 0).sum()
        )
        same_label_probs = _sigmoid(
            transition_weight
            + np.logaddexp(left + right, 0)
            - np.logaddexp(left, right)
        )
        expected = np.append(
            _sigmoid(forward + backward - scores) @ features, same_label_probs.sum()
        )
        loss = log_partition - observed @ params + penalty / 2 * params @ params
        return loss, expected - observed + penalty * params

    return compute_loss


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimize(loss_fn: LossFunction, params: np.ndarray) -> np.ndarray:
    """Minimize a low-dimensional, strictly convex loss using BFGS with backtracking line search."""
    identity = inverse_hessian = np.eye(len(params))
    loss, gradient = loss_fn(params)
    for _ in range(_MAX_ITERATIONS):
        step = -inverse_hessian @ gradient
        if -gradient @ step <= _TOLERANCE * (1 + abs(loss)):
            break
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 4
        gradient_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if (curvature := gradient_delta @ step) > 0:
            projection = identity - np.outer(step, gradient_delta) / curvature
            inverse_hessian = (
                projection @ inverse_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
    return params
