"""Weighted shingles, their ProbMinHash signatures, and their exact probability Jaccard similarity.

See Ertl, "ProbMinHash" (IEEE TKDE, 2020), and Moulton and Jiang, "Maximally consistent sampling and
the Jaccard index of probability distributions" (ICDM, 2018). When no shingle repeats, the
similarity reduces to the standard Jaccard index.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from firstlook.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    mix64,
    list_parent_indices,
    concat_ranges,
    segment_sum,
)
from firstlook.llm.words import Words, window_hashes


@dataclass
class Shingles:
    """Distinct shingle hashes and their counts for a batch of texts, sorted within each text."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words, width: int) -> "Shingles":
        """Build shingles of ``width`` consecutive words.

        A shorter text produces a single shingle, and a text with no words produces none.
        """
        hashes, _, bounds = window_hashes(words.hashes, words.bounds, width)
        lengths = np.diff(words.bounds)
        is_short = (lengths > 0) & (lengths < width)
        hashes = np.insert(
            hashes, bounds[:-1][is_short], _hash_full_texts(words, is_short)
        )
        bounds = bounds + lengths_to_bounds(is_short)
        for start, stop in pairwise(bounds.tolist()):
            hashes[start:stop].sort()
        is_run_start = np.ones(len(hashes) + 1, bool)
        is_run_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            hashes[run_starts[:-1]],
            np.diff(run_starts),
            np.searchsorted(run_starts, bounds),
        )

    @classmethod
    def concatenate(cls, parts: list["Shingles"]) -> "Shingles":
        """Concatenate batches of shingles, preserving text order."""
        return cls(
            np.concatenate([part.hashes for part in parts]),
            np.concatenate([part.weights for part in parts]),
            lengths_to_bounds(np.concatenate([np.diff(part.bounds) for part in parts])),
        )

    def similarity(self, left_index: int, right_index: int) -> float:
        """Compute the probability Jaccard similarity of two texts.

        This is the sum, over shared shingles ``i``, of ``1 / sum_j max(x_j / x_i, y_j / y_i)``.
        After sorting by ``x / y``, the maximum is the ``y`` term up to ``i`` and the ``x`` term
        after it, so the inner sums can be computed with prefix sums.
        """
        left, right = (
            slice(*self.bounds[index : index + 2])
            for index in (left_index, right_index)
        )
        positions = np.searchsorted(self.hashes[right], self.hashes[left])
        is_shared = self.hashes[right].take(positions, mode="clip") == self.hashes[left]
        x = self.weights[left][is_shared]
        y = self.weights[right][positions[is_shared]]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_sums = self.weights[left].sum() - np.cumsum(x)
        y_sums = self.weights[right].sum() - y.sum() + np.cumsum(y)
        return float(np.sum(1 / (x_sums / x + y_sums / y)))


def compute_signatures(shingles: Shingles, n_slots: int) -> np.ndarray:
    """Compute a ProbMinHash signature with ``n_slots`` slots for each text.

    Each shingle is a Poisson process seeded by its hash, with its weight as the rate. Arrivals go
    to random slots, and each slot keeps the shingle that arrives first. The probability that two
    texts match in a slot equals their similarity.

    A shingle is pruned once its arrival time reaches the largest slot minimum of its text, since
    it can no longer update any slot. A text therefore costs about
    ``n_shingles + n_slots * log(n_slots)`` draws rather than ``n_shingles * n_slots``.
    """
    n_texts = len(shingles.bounds) - 1
    min_times = np.full(n_texts * n_slots, np.inf)
    signatures = np.zeros(n_texts * n_slots, np.uint64)
    hashes = shingles.hashes
    weights = shingles.weights
    text_indices = list_parent_indices(shingles.bounds)
    last_times = np.zeros(len(hashes))
    n_draws = 0
    while len(hashes):
        # Draw more arrivals per iteration as fewer shingles remain active.
        draw_indices = np.arange(
            n_draws, n_draws := n_draws + 1 + n_draws // 2, dtype=np.uint64
        )
        random_bits = mix64(hashes + (GOLDEN_GAMMA * (draw_indices + 1))[:, None]).view(
            np.uint32
        )
        wait_times = -np.log((random_bits[:, ::2] + 0.5) / 2**32) / weights
        times = last_times + (
            wait_times if len(draw_indices) == 1 else wait_times.cumsum(axis=0)
        )
        slots = text_indices * n_slots + (
            random_bits[:, 1::2].astype(np.int64) * n_slots >> 32
        )
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        min_indices = np.nonzero(times == min_times[slots])
        signatures[slots[min_indices]] = hashes[min_indices[1]]
        stop_times = min_times.reshape(n_texts, n_slots).max(axis=1)
        active = np.flatnonzero(times[-1] < stop_times[text_indices])
        hashes = hashes[active]
        weights = weights[active]
        text_indices = text_indices[active]
        last_times = times[-1, active]
    return signatures.reshape(n_texts, n_slots)


def _hash_full_texts(words: Words, text_mask: np.ndarray) -> np.ndarray:
    starts = words.bounds[:-1][text_mask]
    lengths = np.diff(words.bounds)[text_mask]
    positions = concat_ranges(np.zeros_like(starts), lengths).astype(np.uint64)
    terms = mix64(
        words.hashes[concat_ranges(starts, lengths)] + GOLDEN_GAMMA * positions
    )
    return segment_sum(terms, lengths_to_bounds(lengths), np.uint64)
