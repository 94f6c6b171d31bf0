"""Linear models on sparse features, trained by follow-the-regularised-leader updates."""

from __future__ import annotations

import numpy as np


def probabilities(scores: np.ndarray) -> np.ndarray:
    """Sigmoid of a single column of scores, softmax over several."""
    if scores.shape[-1] == 1:
        return 1 / (1 + np.exp(-np.clip(scores, -35, 35)))
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(
    examples: list[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    n_features: int,
    *,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.01,
    l2: float = 0.01,
    passes: int = 4,
) -> np.ndarray:
    """Weights (n_features, outputs) of a logistic model.

    An example is the pair of its distinct feature numbers and their values; `targets`
    has a row of output probabilities for each.  Weights stay exactly zero until their
    gradients outweigh `l1`.
    """
    outputs = targets.shape[1]
    z, n = np.zeros((n_features, outputs)), np.zeros((n_features, outputs))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n)) / alpha + l2)

    order = np.random.RandomState(7)
    for _ in range(passes):
        for k in order.permutation(len(examples)):
            at, values = examples[k]
            zk, nk = z[at], n[at]
            w = weights(zk, nk)
            gradient = values[:, None] * (probabilities(values @ w) - targets[k])
            squared = gradient * gradient
            z[at] = zk + gradient - (np.sqrt(nk + squared) - np.sqrt(nk)) / alpha * w
            n[at] = nk + squared
    return weights(z, n)
