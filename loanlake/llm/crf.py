"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

A label sequence scores the sum of the emission scores of items labelled 1, plus
``transitions[a, b]`` for each label ``a`` followed by ``b`` (Lafferty, McCallum and Pereira, 2001).
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 100
_LBFGS_HISTORY_SIZE = 12


class Chains:
    """Sequence boundaries in a flat array: chain ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, offsets: np.ndarray) -> None:
        boundaries = np.zeros(offsets[-1] + 1, bool)
        boundaries[offsets] = True
        self.is_first = boundaries[:-1]
        self.is_last = boundaries[1:]
        self.followers = np.flatnonzero(~self.is_first)
        self.longest = int(np.diff(offsets).max(initial=1))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_forward_log_odds(
    emissions: np.ndarray,
    transitions: np.ndarray,
    is_first: np.ndarray,
    max_length: int,
) -> np.ndarray:
    """Compute each item's log-odds of label 1, given its chain up to and including that item.

    Each step is a 2x2 matrix, and the step into a chain's first item resets the state. Prefix
    products use recursive doubling, so the number of array passes is logarithmic in chain length.
    """
    prev_probs = _sigmoid(np.roll(emissions, 1))
    products = (
        np.stack([1 - prev_probs, prev_probs])[:, None]
        * np.exp(transitions)[:, :, None]
    )
    products[..., is_first] = 1
    for shift in (1 << level for level in range((max_length - 1).bit_length())):
        combined = np.einsum(
            "abn,bcn->acn", products[..., :-shift], products[..., shift:]
        )
        products[..., shift:] = combined / combined.sum(axis=(0, 1))
    alpha_0, alpha_1 = products.sum(axis=0)
    return emissions + np.log(alpha_1 / alpha_0)


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, chains: Chains
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's forward and backward log-odds. Both include its own emission score."""
    forward = _compute_forward_log_odds(
        emissions, transitions, chains.is_first, chains.longest
    )
    backward = _compute_forward_log_odds(
        emissions[::-1], transitions.T, chains.is_last[::-1], chains.longest
    )
    return forward, backward[::-1]


@dataclass(frozen=True)
class LinearChainCRF:
    """A linear-chain CRF with emission scores ``features @ weights``."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(
        self, feature_blocks: Iterable[np.ndarray], chains: Chains
    ) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its entire chain."""
        emissions = np.concatenate(
            [features @ self.weights for features in feature_blocks]
        )
        forward, backward = _forward_backward(emissions, self.transitions, chains)
        return _sigmoid(forward + backward - emissions)

    def loss(
        self, features: np.ndarray, chains: Chains, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient w.r.t. weights and transitions."""
        emissions = features @ self.weights
        pair_ends = chains.followers
        forward, backward = _forward_backward(emissions, self.transitions, chains)
        log_odds = forward + backward - emissions
        # One row for each of the four label combinations of two adjacent items.
        pair_log_probs = np.outer([0, 0, 1, 1], forward[pair_ends - 1]) + np.outer(
            [0, 1, 0, 1], backward[pair_ends]
        )
        pair_log_probs += self.transitions.reshape(4, 1)
        pair_log_probs -= np.logaddexp.reduce(pair_log_probs, axis=0)
        observed_pairs = 2 * labels[pair_ends - 1] + labels[pair_ends]
        # A chain's probability factorizes as P(y[0]) times the product of P(y[i] | y[i - 1]).
        item_nll = np.logaddexp(0, np.where(labels, -log_odds, log_odds))
        pair_nll = -pair_log_probs[observed_pairs, np.arange(len(pair_ends))]
        loss = (
            item_nll.sum()
            + (pair_nll - item_nll[pair_ends - 1] - item_nll[pair_ends]).sum()
        )
        transition_gradient = np.exp(pair_log_probs).sum(axis=1) - np.bincount(
            observed_pairs, minlength=4
        )
        return loss, np.concatenate(
            [(_sigmoid(log_odds) - labels) @ features, transition_gradient]
        )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex function using L-BFGS with a backtracking line search."""
    value, gradient = objective(x)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.insert(0, delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[0] * delta_grad
        delta_x, delta_grad = (
            history[-1] if history else (gradient, gradient * (1 + abs(value)))
        )
        step = step * (delta_x @ delta_grad) / (delta_grad @ delta_grad + 1e-300)
        for (delta_x, delta_grad), alpha in zip(history, alphas):
            step = step + (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
        while not (trial := objective(x + step))[0] <= value + 1e-4 * (gradient @ step):
            step = step / 2
        if value - trial[0] <= 1e-5 * abs(value):
            return x + step
        history = [*history[1 - _LBFGS_HISTORY_SIZE :], (step, trial[1] - gradient)]
        x, (value, gradient) = x + step, trial
    return x


def fit_crf(
    features: np.ndarray,
    chains: Chains,
    labels: np.ndarray,
    penalty: float,
    stiffness: float,
) -> LinearChainCRF:
    """Fit a CRF by L2-regularized maximum likelihood.

    ``penalty`` is the regularization strength for the weights, ``stiffness`` for the transitions.
    """
    penalties = np.repeat([penalty, stiffness], [features.shape[1], 4])

    def build_model(parameters: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(parameters[:-4], parameters[-4:].reshape(2, 2))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = build_model(parameters).loss(features, chains, labels)
        return loss + penalties @ parameters**2 / 2, gradient + penalties * parameters

    return build_model(_minimize_lbfgs(objective, np.zeros(len(penalties))))
