"""Balanced k-d tree partitioning and nearest-neighbour search within a single task.

Coordinates are arrays with two rows, x and y. All distances are squared. Distances to boxes and to
points are rounded the same way, so a box is never farther away than a point inside it and no
floating-point tolerance is needed.
"""

import numpy as np

_SITE_BATCH_SIZE = 2048
_MAX_DISTANCES_PER_BATCH = 2**19


class KDTree:
    """A 2D tree split at medians while every leaf box keeps at least ``min_leaf_size`` points.

    Ties on the split axis are broken by the other coordinate, then by ``tiebreakers``.
    """

    def __init__(
        self, coords: np.ndarray, tiebreakers: np.ndarray, min_leaf_size: int
    ) -> None:
        n = len(tiebreakers)
        ranks = np.stack(
            [
                np.lexsort((tiebreakers, *keys)).argsort()
                for keys in (coords[::-1], coords)
            ]
        )
        self._order = np.arange(n)
        self._bounds = np.array([0, n])
        self._levels = []
        while n // (n_boxes := 2 << len(self._levels)) >= min_leaf_size:
            ordered = coords[:, self._order]
            starts = self._bounds[:-1]
            spread = np.maximum.reduceat(ordered, starts, 1) - np.minimum.reduceat(
                ordered, starts, 1
            )
            axes = spread.argmax(0)
            box = np.repeat(np.arange(len(axes)), np.diff(self._bounds))
            self._order = self._order[
                np.argsort(box * n + ranks[axes[box], self._order])
            ]
            self._bounds = np.arange(n_boxes + 1) * n // n_boxes
            medians = self._order[self._bounds[1::2]]
            self._levels.append(
                (axes, *coords[[axes, 1 - axes], medians], tiebreakers[medians])
            )

    def members(self) -> np.ndarray:
        """Return one row of point indices per box, padded with the point count as a sentinel."""
        slots = self._bounds[:-1, None] + np.arange(np.diff(self._bounds).max())
        is_used = slots < self._bounds[1:, None]
        return np.where(is_used, self._order.take(slots, mode="clip"), len(self._order))

    def home(self, coords: np.ndarray, tiebreakers: np.ndarray | int = 0) -> np.ndarray:
        """Return the index of the leaf box containing each query point."""
        query_idx = np.arange(coords.shape[1])
        box = np.zeros(coords.shape[1], np.int64)
        for axes, splits, secondary_splits, tie_splits in self._levels:
            primary = coords[axes[box], query_idx]
            secondary = coords[1 - axes[box], query_idx]
            right_on_tie = np.where(
                secondary == secondary_splits[box],
                tiebreakers >= tie_splits[box],
                secondary > secondary_splits[box],
            )
            box = 2 * box + np.where(
                primary == splits[box], right_on_tie, primary > splits[box]
            )
        return box

    def within(
        self, coords: np.ndarray, sq_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired query and box indices for all boxes within each query's ``sq_radius``."""
        query_idx = np.arange(len(sq_radius))
        box = np.zeros(len(sq_radius), np.int64)
        sq_offsets = np.zeros(coords.shape)
        for axes, splits, *_ in self._levels:
            offset = coords[axes[box], query_idx] - splits[box]
            far_sq_offsets = sq_offsets.copy()
            far_sq_offsets[axes[box], np.arange(len(box))] = offset * offset
            visit_far = far_sq_offsets[0] + far_sq_offsets[1] <= sq_radius[query_idx]
            near_child = 2 * box + (offset > 0)
            query_idx = np.append(query_idx, query_idx[visit_far])
            box = np.append(near_child, near_child[visit_far] ^ 1)
            sq_offsets = np.append(sq_offsets, far_sq_offsets[:, visit_far], 1)
        return query_idx, box


class NearestNeighbourSearch:
    """Finds the ``size`` nearest points, or all if there are fewer. Ties go to the lower index.

    ``sites`` holds the distinct coordinates, and ``site_of`` maps each point to its site index.
    """

    def __init__(self, coords: np.ndarray, size: int) -> None:
        order = np.lexsort(coords)
        sorted_coords = coords[:, order]
        is_new_site = np.append(
            True, (sorted_coords[:, 1:] != sorted_coords[:, :-1]).any(0)
        )
        site_idx = is_new_site.cumsum() - 1
        self.sites = sorted_coords[:, is_new_site]
        self.site_of = site_idx[order.argsort()]
        self.size = min(size, len(order))
        # Only the first `size` points at each site can ever be returned as neighbours.
        self._kept = np.sort(
            order[np.arange(len(order)) - np.flatnonzero(is_new_site)[site_idx] < size]
        )
        self._boxes = KDTree(coords[:, self._kept], self._kept, self.size)
        self._members = self._boxes.members()
        self._places = np.append(coords[:, self._kept], [[np.nan], [np.nan]], 1)

    def rough_reach(self, sites: np.ndarray) -> np.ndarray:
        """Return an upper bound on each site's squared search radius, using only its leaf box."""
        return self._squares(
            sites, self._members[self._boxes.home(sites), : self.size]
        ).max(1)

    def nearest(
        self, sites: np.ndarray, sq_radius: np.ndarray | float = np.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return neighbour indices and squared distances per site, exact within ``sq_radius``."""
        sq_dists = np.empty((sites.shape[1], self.size))
        point_idx = np.empty(sq_dists.shape, np.int64)
        sq_radius = np.broadcast_to(sq_radius, len(sq_dists))
        for batch in _split_into_batches(np.arange(len(sq_dists)), _SITE_BATCH_SIZE):
            batch_sites = sites[:, batch]
            _, leaf_sq_dists = self._best(batch_sites, self._boxes.home(batch_sites))
            site_idx, box = self._boxes.within(
                batch_sites, np.minimum(leaf_sq_dists[:, -1], sq_radius[batch])
            )
            box = box[site_idx.argsort()]
            counts = np.bincount(site_idx)
            starts = counts.cumsum() - counts
            # Group sites by candidate box count so each group can be searched as one matrix.
            for count in np.unique(counts):
                group_size = max(
                    _MAX_DISTANCES_PER_BATCH // (count * self._members.shape[1]), 1
                )
                for group in _split_into_batches(
                    np.flatnonzero(counts == count), group_size
                ):
                    boxes = box[starts[group, None] + np.arange(count)]
                    point_idx[batch[group]], sq_dists[batch[group]] = self._best(
                        batch_sites[:, group], boxes
                    )
        return self._kept[point_idx], sq_dists

    def _best(
        self, sites: np.ndarray, boxes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates = np.sort(self._members[boxes].reshape(len(boxes), -1))
        sq_dists = self._squares(sites, candidates)
        top_k = sq_dists.argsort(kind="stable")[:, : self.size]
        return np.take_along_axis(candidates, top_k, 1), np.take_along_axis(
            sq_dists, top_k, 1
        )

    def _squares(self, sites: np.ndarray, point_idx: np.ndarray) -> np.ndarray:
        dx, dy = self._places.take(point_idx, 1) - sites[:, :, None]
        return dx * dx + dy * dy


def _split_into_batches(items: np.ndarray, size: int) -> list[np.ndarray]:
    return [items[start : start + size] for start in range(0, len(items), size)]
