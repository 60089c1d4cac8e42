"""A generalised additive model with pairwise interactions, trained by cyclic boosting.

A row's log-odds are a sum of lookup table entries, with one table per feature and one per selected
feature pair. See Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise
interactions" (KDD, 2013).
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Feature indices of a model term: one for a main effect, two for a pairwise interaction.
Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``smoothing`` is an L2 penalty that shrinks low-support leaves."""

    bins: int = 64
    cycles: int = 60
    pairs: int = 6
    pair_cycles: int = 40
    learning_rate: float = 0.1
    tree_depth: int = 2
    smoothing: float = 2.0


@dataclass
class AdditiveModel:
    """Bin edges for each feature, an intercept, and a bin-indexed lookup table for each term."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of each value, with shape ``(n_features, n_samples)``."""
        return np.array(list(map(np.searchsorted, self.edges, features.T)))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of ``features``."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[list(term)])]
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    With an empty training set, the model predicts 0.5 for every row.
    """
    prior = (labels.sum() + 1) / (len(labels) + 2)
    edges = [_compute_bin_edges(column, params.bins) for column in features.T]
    model = AdditiveModel(edges, float(np.log(prior / (1 - prior))), {})
    booster = _Booster(model, model.bins(features), labels, params)
    booster.run([(feature,) for feature in range(len(edges))], params.cycles)
    pairs = sorted(
        combinations(range(len(edges)), 2), key=booster.interaction_gain, reverse=True
    )
    booster.run(pairs[: params.pairs], params.pair_cycles)
    return model


class _Booster:
    """Updates each term's table in turn with a shallow tree fitted to the log loss gradient."""

    def __init__(
        self,
        model: AdditiveModel,
        bins: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams,
    ) -> None:
        self._model = model
        self._bins = bins
        self._labels = labels
        self._boosting = params
        self._log_odds = np.zeros(len(labels))
        self._advance(model.intercept)

    def run(self, terms: list[Term], cycles: int) -> None:
        cell_indices = {term: self._cells(term) for term in terms}
        for _ in range(cycles):
            for term in terms:
                histogram = self._histogram(term, cell_indices[term])
                delta = self._boosting.learning_rate * self._tree(histogram)
                self._model.tables[term] = self._model.tables.get(term, 0) + delta
                self._advance(delta.ravel()[cell_indices[term]])

    def interaction_gain(self, pair: Term) -> float:
        """Return the gain of the best four-quadrant split for a feature pair."""
        return float(
            self._gain(_compute_quadrant_sums(self._histogram(pair, self._cells(pair))))
            .sum(0)
            .max()
        )

    def _advance(self, delta: np.ndarray | float) -> None:
        self._log_odds += delta
        predicted = _sigmoid(self._log_odds)
        self._derivatives = self._labels - predicted, predicted * (1 - predicted)

    def _shape(self, term: Term) -> list[int]:
        return [len(self._model.edges[feature]) + 1 for feature in term]

    def _cells(self, term: Term) -> np.ndarray:
        return np.ravel_multi_index(self._bins[list(term)], self._shape(term))

    def _histogram(self, term: Term, cell_indices: np.ndarray) -> np.ndarray:
        """Sum the negative gradients and the Hessians for each cell of a term's table."""
        shape = self._shape(term)
        sums = [
            np.bincount(cell_indices, weights, int(np.prod(shape)))
            for weights in self._derivatives
        ]
        return np.reshape(sums, [2, *shape])

    def _tree(self, histogram: np.ndarray) -> np.ndarray:
        if histogram.ndim == 2:
            return self._interval_tree(histogram, self._boosting.tree_depth)
        quadrants = _compute_quadrant_sums(histogram)
        gains = self._gain(quadrants).sum(0)
        row, column = np.unravel_index(gains.argmax(), gains.shape)
        rows, columns = np.indices(gains.shape)
        return self._leaf(quadrants[:, :, row, column])[
            2 * (rows > row) + (columns > column)
        ]

    def _interval_tree(self, histogram: np.ndarray, depth: int) -> np.ndarray:
        total = histogram.sum(axis=1, keepdims=True)
        if depth == 0 or histogram.shape[1] == 1:
            return np.repeat(self._leaf(total), histogram.shape[1])
        left = histogram.cumsum(axis=1)[:, :-1]
        gains = self._gain(left) + self._gain(total - left)
        # Empty bins cause tied splits. Choose the middle one to leave a margin on both sides.
        best_splits = np.flatnonzero(gains == gains.max())
        children = np.split(histogram, [best_splits[len(best_splits) // 2] + 1], axis=1)
        return np.concatenate(
            [self._interval_tree(child, depth - 1) for child in children]
        )

    def _leaf(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] / (sums[1] + self._boosting.smoothing)

    def _gain(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] * self._leaf(sums)


def _compute_quadrant_sums(histogram: np.ndarray) -> np.ndarray:
    """Return the four quadrant sums for a split after each row and column of a 2D histogram."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left],
        axis=1,
    )


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return bin edges: half at quantiles, and half evenly spaced for resolution in the tails."""
    if not len(values):
        return np.empty(0)
    fractions = np.linspace(0, 1, bins // 2 + 1)[1:-1]
    return np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
