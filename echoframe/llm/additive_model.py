"""Generalised additive model with pairwise interactions, for two classes.

Each feature is cut into bins and has a lookup table of log-odds. The tables are
grown by boosting that visits the features in turn and adds a shallow tree over
one feature at a time; the pairs that explain most of what is left then get
two-way tables in the same manner. A score adds up one entry of each table.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 32
PAIR_BINS = 8
ROUNDS = 150
PAIR_ROUNDS = 60
PAIRS = 6
RATE = 0.1
#: Added to the weight of each leaf, which pulls small leaves to zero.
SHRINK = 5.0


def _leaf(grad: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return grad / (weight + SHRINK)


def _best_cut(grad: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut through bins along the first axis."""
    left, left_weight = np.cumsum(grad)[:-1], np.cumsum(weight)[:-1]
    total, total_weight = grad.sum(), weight.sum()
    if not len(left):
        return 0.0, 0
    gain = (left ** 2 / (left_weight + SHRINK) + (total - left) ** 2 / (total_weight - left_weight + SHRINK)
            - total ** 2 / (total_weight + SHRINK))
    return float(gain.max()), int(gain.argmax()) + 1


def _tree(grad: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values by bin of a tree of at most ``depth`` levels over one feature."""
    gain, cut = _best_cut(grad, weight) if depth else (0.0, 0)
    if gain <= 0:
        return np.full(len(grad), _leaf(grad.sum(), weight.sum()))
    return np.concatenate((_tree(grad[:cut], weight[:cut], depth - 1), _tree(grad[cut:], weight[cut:], depth - 1)))


def _pair_tree(grad: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts one feature, then the other on each side."""
    best = (0.0, np.zeros_like(grad))
    for turned in (False, True):
        g, w = (grad.T, weight.T) if turned else (grad, weight)
        for cut in range(1, len(g)):
            gain, values = 0.0, np.empty_like(g)
            for side in (slice(None, cut), slice(cut, None)):
                sums, weights = g[side].sum(0), w[side].sum(0)
                more, _ = _best_cut(sums, weights)
                gain += more + sums.sum() ** 2 / (weights.sum() + SHRINK)
                values[side] = _tree(sums, weights, 1)
            if gain > best[0]:
                best = gain, values.T if turned else values
    return best


@dataclass
class AdditiveModel:
    base: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pair_cuts: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        total = np.full(len(features), self.base)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.cuts[k], features[:, k], side="right")]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.pair_cuts[i], features[:, i], side="right"),
                           np.searchsorted(self.pair_cuts[j], features[:, j], side="right")]
        return 1 / (1 + np.exp(-total))


def _cuts(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """A model of ``labels`` (0 or 1). With a single class, or no rows, it gives a constant."""
    positive = (labels.sum() + 0.5) / (len(labels) + 1)
    width = features.shape[1]
    model = AdditiveModel(float(np.log(positive / (1 - positive))), [], [], [], {})
    if len(labels) == 0:
        return model
    columns = [features[:, k] for k in range(width)]
    model.cuts, model.pair_cuts = [_cuts(c, BINS) for c in columns], [_cuts(c, PAIR_BINS) for c in columns]
    model.tables = [np.zeros(len(c) + 1) for c in model.cuts]
    bins = [np.searchsorted(c, x, side="right") for c, x in zip(model.cuts, columns)]
    total = np.full(len(labels), model.base)

    def sums(place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return (np.bincount(place, labels - chance, size), np.bincount(place, chance * (1 - chance), size))

    for _ in range(ROUNDS):
        for table, place in zip(model.tables, bins):
            step = RATE * _tree(*sums(place, len(table)))
            table += step
            total += step[place]

    coarse = [np.searchsorted(c, x, side="right") for c, x in zip(model.pair_cuts, columns)]
    shapes = {(i, j): (len(model.pair_cuts[i]) + 1, len(model.pair_cuts[j]) + 1) for i, j in combinations(range(width), 2)}
    places = {(i, j): coarse[i] * shape[1] + coarse[j] for (i, j), shape in shapes.items()}
    grid = lambda pair: [x.reshape(shapes[pair]) for x in sums(places[pair], shapes[pair][0] * shapes[pair][1])]
    chosen = sorted(shapes, key=lambda pair: -_pair_tree(*grid(pair))[0])[:PAIRS]
    model.pairs = {pair: np.zeros(shapes[pair]) for pair in chosen}
    for _ in range(PAIR_ROUNDS):
        for pair in chosen:
            step = RATE * _pair_tree(*grid(pair))[1]
            model.pairs[pair] += step
            total += step.ravel()[places[pair]]
    return model
