"""An M-tree over integer vectors with best-first maximum inner product search.

See Ciaccia, Patella and Zezula, "M-tree" (VLDB, 1997). The inner product is not a metric, so each
vector is augmented with an extra dimension that places it on a common sphere, and queries are zero
in that dimension. The Euclidean distance between a query and a vector then decreases as their
inner product increases.
"""

import io
from dataclasses import dataclass

import numpy as np

_QUERY_BATCH_SIZE = 256
_NO_SCORE = np.iinfo(np.int64).min + 1

# Relative tolerance that widens distance bounds, set well above floating-point error.
_TOLERANCE = 1e-6


@dataclass
class MTree:
    """An M-tree stored as arrays with one row per page of entries. The last page is the root.

    Each entry holds a row index into ``vectors`` (-1 if unused) and its distance to the page's
    routing vector. Internal entries also hold a child page and its covering radius.
    """

    ids: np.ndarray
    vectors: np.ndarray
    entries: np.ndarray
    children: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, page_size: int = 32
    ) -> "MTree":
        """Bulk-load one or more vectors bottom-up, grouping nearby vectors into full pages."""
        points = np.column_stack([vectors, _compute_augmented_dimension(vectors)])
        order = _order_by_proximity(points, np.arange(len(points)), page_size)
        entries = order
        children = np.full(len(order), -1)
        radii = np.zeros(len(order))
        pages, subtree_size = [], page_size
        while True:
            routers = []
            covering_radii = []
            first_page = len(pages)
            for page_index, start in enumerate(range(0, len(entries), page_size)):
                page = slice(start, start + page_size)
                subtree_points = points[
                    order[page_index * subtree_size : (page_index + 1) * subtree_size]
                ]
                router = entries[page][
                    _euclidean_distances(
                        points[entries[page]], subtree_points.mean(axis=0)
                    ).argmin()
                ]
                router_distances = _euclidean_distances(
                    points[entries[page]], points[router]
                )
                pages.append(
                    (entries[page], children[page], radii[page], router_distances)
                )
                routers.append(router)
                covering_radii.append(
                    _euclidean_distances(subtree_points, points[router]).max()
                )
            if len(routers) == 1:
                return cls(
                    ids,
                    vectors,
                    *(_pad_and_stack(rows, page_size) for rows in zip(*pages))
                )
            entries = np.array(routers)
            radii = np.array(covering_radii)
            children = np.arange(first_page, len(pages))
            subtree_size = subtree_size * page_size

    def to_bytes(self) -> bytes:
        """Serialize the tree as a NumPy archive."""
        archive = io.BytesIO()
        np.savez(archive, **vars(self))
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "MTree":
        """Deserialize a tree written by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(content)))


class TopKSearch:
    """Finds the top ``k`` hits for each query in one tree and counts distance computations.

    Each query has its own priority queue of pages, ordered by distance lower bound. Queries
    advance in lockstep, one page each per step, so the work can be vectorized with NumPy.
    """

    def __init__(self, tree: MTree, k: int) -> None:
        self.distances_computed = 0
        self._tree, self._k = tree, k
        self._floats = tree.vectors.astype(float)
        self._sphere = np.square(self._floats).sum(axis=1).max()

    def run(self, ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the query ids, vector ids and scores of the hits, excluding self-matches by id."""
        n_dims = self._tree.vectors.shape[1]
        queries = np.pad(
            queries[:, :n_dims], [(0, 0), (0, max(n_dims - queries.shape[1], 0))]
        )
        batch_results = [
            self._run_in_step(
                ids[start:][:_QUERY_BATCH_SIZE], queries[start:][:_QUERY_BATCH_SIZE]
            )
            for start in range(0, len(ids), _QUERY_BATCH_SIZE)
        ]
        return tuple(np.concatenate(column) for column in zip(*batch_results))

    def _run_in_step(
        self, ids: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        tree = self._tree
        float_queries = queries.astype(float)
        # The squared distance that corresponds to an inner product of zero.
        base_sq_distances = np.square(float_queries).sum(axis=1) + self._sphere
        tolerance = _TOLERANCE * np.sqrt(base_sq_distances)
        top_k = _TopKResults(len(ids), self._k)
        search_radii = np.full(len(ids), np.finfo(float).max)
        queues = np.full((len(ids), len(tree.entries)), np.inf)
        queues[:, -1] = 0
        # The distance to a page's routing vector is known once its parent has been visited.
        router_distances = np.full(queues.shape, np.nan)
        while True:
            nearest = queues.argmin(axis=1)
            active = np.flatnonzero(
                queues[np.arange(len(ids)), nearest] <= search_radii
            )
            if not len(active):
                return top_k.as_columns(ids)
            pages = nearest[active]
            queues[active, pages] = np.inf
            lower_bounds = np.abs(
                router_distances[active, pages, None] - tree.parent_distances[pages]
            )
            is_pruned = lower_bounds - tree.radii[pages] > search_radii[active, None]
            active_index, slot = np.nonzero((tree.entries[pages] >= 0) & ~is_pruned)
            query = active[active_index]
            entry = (pages[active_index], slot)
            row = tree.entries[entry]
            child = tree.children[entry]

            products = np.einsum(
                "ij,ij->i", float_queries.take(query, 0), self._floats.take(row, 0)
            )
            distances = np.sqrt(np.maximum(base_sq_distances[query] - 2 * products, 0))
            self.distances_computed += len(row)

            is_internal = child >= 0
            queues[query[is_internal], child[is_internal]] = (
                distances - tree.radii[entry]
            )[is_internal]
            router_distances[query[is_internal], child[is_internal]] = distances[
                is_internal
            ]

            is_hit = (
                ~is_internal
                & (distances <= search_radii[query])
                & (tree.ids[row] != ids[query])
            )
            if np.abs(products[is_hit]).max(initial=0) >= 2**63:
                raise OverflowError(
                    "an inner product does not fit 64 bits; use a smaller scale"
                )
            query, row = query[is_hit], row[is_hit]
            top_k.offer(
                query, tree.ids[row], (queries[query] * tree.vectors[row]).sum(axis=1)
            )
            full_queries = query[top_k.scores[query, -1] > _NO_SCORE]
            sq_radii = np.maximum(
                base_sq_distances[full_queries] - 2.0 * top_k.scores[full_queries, -1],
                0,
            )
            search_radii[full_queries] = np.sqrt(sq_radii) + tolerance[full_queries]


class _TopKResults:
    """The running top-k hits for each query, ranked by score with ties going to the smaller id."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.scores = np.full((n_queries, k), _NO_SCORE)
        self.ids = np.zeros((n_queries, k), np.int64)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        k = self.scores.shape[1]
        updated = np.unique(queries)
        queries = np.concatenate([np.repeat(updated, k), queries])
        ids = np.concatenate([self.ids[updated].ravel(), ids])
        scores = np.concatenate([self.scores[updated].ravel(), scores])
        order = np.lexsort([ids, -scores, queries])
        top_indices = order[
            queries[order].searchsorted(updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated] = scores[top_indices], ids[top_indices]

    def as_columns(self, query_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        is_filled = self.scores > _NO_SCORE
        return (
            query_ids[np.nonzero(is_filled)[0]],
            self.ids[is_filled],
            self.scores[is_filled],
        )


def _compute_augmented_dimension(vectors: np.ndarray) -> np.ndarray:
    sq_norms = np.square(vectors.astype(float)).sum(axis=1)
    return np.sqrt(sq_norms.max() - sq_norms)


def _euclidean_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    offsets = points - centre
    return np.sqrt(np.einsum("ij,ij->i", offsets, offsets))


def _order_by_proximity(
    points: np.ndarray, rows: np.ndarray, page_size: int
) -> np.ndarray:
    """Recursively partition rows between two distant pivots, always at a page boundary."""
    if len(rows) <= page_size:
        return rows
    subset = points[rows]
    first_pivot = subset[_euclidean_distances(subset, subset[0]).argmax()]
    second_pivot = subset[_euclidean_distances(subset, first_pivot).argmax()]
    split_index = page_size << ((len(rows) - 1) // page_size).bit_length() - 1
    halves = np.split(
        rows[np.argsort(subset @ (second_pivot - first_pivot), kind="stable")],
        [split_index],
    )
    return np.concatenate(
        [_order_by_proximity(points, half, page_size) for half in halves]
    )


def _pad_and_stack(rows: tuple[np.ndarray, ...], width: int) -> np.ndarray:
    padded = np.full((len(rows), width), -1, rows[0].dtype)
    for target, row in zip(padded, rows):
        target[: len(row)] = row
    return padded
