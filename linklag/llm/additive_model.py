"""A generalised additive model with pairwise interactions, for yes-or-no labels.

Every feature is cut into bins. Boosting goes round the features in turn and
gives each a shallow tree on that feature alone, fitted to what the others have
left unexplained; a feature's trees add up to one value per bin. The pairs of
features that explain most of the rest then get trees of their own, each with
one cut of both features, which add up to a grid of values. A score is the sum of the looked-up values, so every decision can
be read from the tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_SHRINK = 1.0  # added to every leaf's weight, so that small leaves stay near zero


@dataclass
class AdditiveModel:
    """Lookup tables in log odds; ``cuts`` are the upper borders of each feature's bins but the last."""

    start: float
    cuts: list[np.ndarray]
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, rows: np.ndarray) -> np.ndarray:
        """The bin of every value; a value equal to a border lies below it."""
        columns = [np.searchsorted(cuts, rows[:, i]) for i, cuts in enumerate(self.cuts)]
        return np.stack(columns, axis=1) if columns else np.zeros((len(rows), 0), np.int64)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for every row of features."""
        bins = self.bins(rows)
        total = np.full(len(rows), self.start)
        for i, table in enumerate(self.single):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-total))


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> tuple[np.ndarray, float]:
    """The best step for every bin by a tree of ``depth`` cuts, and the loss it saves."""
    total, mass = slope.sum(), weight.sum() + _SHRINK
    if depth and len(slope) > 1:
        left, below = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1] + _SHRINK
        gain = left**2 / below + (total - left) ** 2 / (mass - below + _SHRINK)
        cut = int(gain.argmax()) + 1
        halves = [_tree(slope[part], weight[part], depth - 1) for part in (slice(cut), slice(cut, None))]
        return np.concatenate([step for step, _ in halves]), sum(saved for _, saved in halves)
    return np.full(len(slope), -total / mass), total**2 / mass


def _crossing(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best step for every cell of a grid by one cut of each feature, and the loss it saves."""

    def quarters(cells: np.ndarray) -> np.ndarray:
        """Sums of the four quarters for every crossing of two cuts."""
        sums = cells.cumsum(0).cumsum(1)
        corner, top, side = sums[:-1, :-1], sums[:-1, -1:], sums[-1:, :-1]
        return np.stack([corner, top - corner, side - corner, sums[-1, -1] - top - side + corner])

    if min(slope.shape) < 2:
        return np.zeros(slope.shape), 0.0
    slopes, weights = quarters(slope), quarters(weight) + _SHRINK
    gain = (slopes**2 / weights).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    steps = (-slopes[:, i, j] / weights[:, i, j]).reshape(2, 2)
    sizes = [(cut + 1, size - cut - 1) for cut, size in zip((i, j), slope.shape)]
    return steps.repeat(sizes[0], 0).repeat(sizes[1], 1), float(gain[i, j])


def fit(
    rows: np.ndarray,
    labels: np.ndarray,
    bins: int = 32,
    rounds: int = 150,
    rate: float = 0.1,
    interactions: int = 8,
) -> AdditiveModel:
    """Learn from rows of features and their labels 0 or 1.

    Without labels of both kinds, every score is the share of ones, smoothed
    by one row of each kind. The same rows in the same order give the same model.
    """
    ones = float(labels.sum())
    start = float(np.log((ones + 1) / (len(labels) - ones + 1)))
    if ones in (0, len(labels)):
        return AdditiveModel(start, [], [], {})
    steps = np.linspace(0, 1, bins + 1)[1:-1]
    model = AdditiveModel(start, [np.unique(np.quantile(column, steps, method="lower")) for column in rows.T], [], {})
    binned = model.bins(rows)
    width = [len(cuts) + 1 for cuts in model.cuts]
    total = np.full(len(rows), start)

    def grid(cell: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        size = int(np.prod(shape))
        slope = np.bincount(cell, chance - labels, size)
        return slope.reshape(shape), np.bincount(cell, chance * (1 - chance), size).reshape(shape)

    def boost(tree: Callable, cells: list[np.ndarray], shapes: list[tuple[int, ...]]) -> list[np.ndarray]:
        tables = [np.zeros(shape) for shape in shapes]
        for _ in range(rounds):
            for cell, shape, table in zip(cells, shapes, tables):
                step = rate * tree(*grid(cell, shape))[0]
                table += step
                total[:] += step.ravel()[cell]
        return tables

    model.single = boost(_tree, list(binned.T), [(w,) for w in width])
    both = {(i, j): binned[:, i] * width[j] + binned[:, j] for i, j in combinations(range(len(width)), 2)}
    saved = {pair: _crossing(*grid(cell, (width[pair[0]], width[pair[1]])))[1] for pair, cell in both.items()}
    chosen = sorted(saved, key=lambda pair: (-saved[pair], pair))[:interactions]
    tables = boost(_crossing, [both[pair] for pair in chosen], [(width[i], width[j]) for i, j in chosen])
    model.pairs = dict(zip(chosen, tables))
    return model
