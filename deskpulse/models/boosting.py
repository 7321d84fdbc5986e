"""Boosted regression trees for short series, small enough to fit one per group inside a task."""

from __future__ import annotations

import numpy as np

#: Fewest rows on either side of a split.
LEAF = 5


def _add_tree(x: np.ndarray, y: np.ndarray, new: np.ndarray, depth: int, fitted: np.ndarray, predicted: np.ndarray) -> None:
    """Fill ``fitted`` and ``predicted`` with the values of a least-squares tree of ``y`` at ``x`` and ``new``."""
    fitted[:], predicted[:] = y.mean(), y.mean()
    if depth == 0 or len(y) < 2 * LEAF:
        return
    order = np.argsort(x, axis=0, kind="stable")
    ranked, sums = np.take_along_axis(x, order, axis=0), np.cumsum(y[order], axis=0)
    left = np.arange(1, len(y))[:, None]
    gain = sums[:-1] ** 2 / left + (sums[-1] - sums[:-1]) ** 2 / (len(y) - left) - sums[-1] ** 2 / len(y)
    gain[(ranked[1:] == ranked[:-1]) | (left < LEAF) | (len(y) - left < LEAF)] = 0
    row, column = np.unravel_index(np.argmax(gain), gain.shape)
    if gain[row, column] <= 1e-9:
        return
    old_side, new_side = x[:, column] <= ranked[row, column], new[:, column] <= ranked[row, column]
    for old, fresh in ((old_side, new_side), (~old_side, ~new_side)):
        inner, outer = np.empty(old.sum()), np.empty(fresh.sum())
        _add_tree(x[old], y[old], new[fresh], depth - 1, inner, outer)
        fitted[old], predicted[fresh] = inner, outer


def boosted_forecast(x: np.ndarray, y: np.ndarray, new: np.ndarray, trees: int = 100, depth: int = 3,
                     rate: float = 0.1) -> np.ndarray:
    """Predictions at ``new`` of least-squares boosting fitted on ``x`` and ``y``."""
    fitted, predicted = np.full(len(y), y.mean()), np.full(len(new), y.mean())
    for _ in range(trees):
        step, ahead = np.empty(len(y)), np.empty(len(new))
        _add_tree(x, y - fitted, new, depth, step, ahead)
        fitted += rate * step
        predicted += rate * ahead
    return predicted
