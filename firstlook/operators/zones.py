"""Find connected components (zones) of grid cells by hierarchical tile merging.

Components are first labelled within square tiles, one task per tile. A zone that does not touch its
tile's border is complete. For the other zones, the border cells carry over to the next iteration,
which uses much wider tiles, until one tile spans the grid. Tile geometry bounds each task's input,
and the number of iterations grows with the logarithm of the grid width, not with zone diameter.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from firstlook.functions.sql import literal, quote_all
from firstlook.operators.reshape import union_all
from firstlook.storage.scratch import checkpoint_and_measure

FIRST_TILE_SIDE = 256
TILE_GROWTH = 16


def connected_zones(cells: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row per connected component of cells that share a side (4-connectivity).

    ``cells`` must have unique integer ``x`` and ``y`` pairs. Each row holds the sums of ``measures``
    and is keyed by ``zone_x`` and ``zone_y``, the zone's first cell when ordered by x, then y.
    """
    open_cells, bounds = checkpoint_and_measure(
        cells.selectExpr(
            "x",
            "y",
            "x AS zone_x",
            "y AS zone_y",
            *quote_all(measures),
            "TRUE AS is_open",
        ),
        left="min(x)",
        right="max(x)",
        bottom="min(y)",
        top="max(y)",
        n_open="count(*)",
    )
    completed_zones = [open_cells.limit(0)]
    side, n_open = FIRST_TILE_SIDE, bounds["n_open"]
    while n_open:
        merged, metrics = checkpoint_and_measure(
            _merge_tiles(open_cells, measures, side, bounds), n_open="count_if(is_open)"
        )
        completed_zones.append(merged.where("NOT is_open"))
        open_cells = merged.where("is_open")
        side = side * TILE_GROWTH
        n_open = metrics["n_open"]
    return union_all(completed_zones).select("zone_x", "zone_y", *quote_all(measures))


def _merge_tiles(
    open_cells: DataFrame, measures: Sequence[str], side: int, bounds: dict[str, int]
) -> DataFrame:
    measures = list(measures)

    def borders_another_tile(
        coord: pd.Series, min_coord: int, max_coord: int
    ) -> pd.Series:
        offset = (coord - min_coord) % side
        return ((offset == 0) & (coord > min_coord)) | (
            (offset == side - 1) & (coord < max_coord)
        )

    def merge_zones(tile: pd.DataFrame) -> pd.DataFrame:
        # Sort so that the first row of each zone holds the zone's key.
        tile = tile.sort_values(["zone_x", "zone_y"], ignore_index=True)
        labels = _label_components(len(tile), _find_edges(tile))
        on_border = borders_another_tile(
            tile.x, bounds["left"], bounds["right"]
        ) | borders_another_tile(tile.y, bounds["bottom"], bounds["top"])
        is_root = labels == np.arange(len(tile))
        merged = tile[["x", "y"]].assign(
            zone_x=tile.zone_x.to_numpy()[labels], zone_y=tile.zone_y.to_numpy()[labels]
        )
        merged[measures] = (
            tile[measures].groupby(labels).transform("sum").mul(is_root, axis=0)
        )
        merged["is_open"] = on_border.groupby(labels).transform("any")
        return merged[on_border | is_root]

    return (
        open_cells.selectExpr(
            "*",
            f"(x - {literal(bounds['left'])}) DIV {side} AS tile_x",
            f"(y - {literal(bounds['bottom'])}) DIV {side} AS tile_y",
        )
        .groupBy("tile_x", "tile_y")
        .applyInPandas(merge_zones, open_cells.schema)
    )


def _find_edges(tile: pd.DataFrame) -> np.ndarray:
    """Return row index pairs for cells that share a side or already belong to the same zone."""
    edges = []
    for axis, fixed_axis, distance in (
        ("x", "y", 1),
        ("y", "x", 1),
        ("zone_x", "zone_y", 0),
    ):
        order = np.lexsort((tile[axis], tile[fixed_axis]))
        deltas = np.diff(tile[[axis, fixed_axis]].to_numpy()[order], axis=0)
        is_connected = (deltas == (distance, 0)).all(axis=1)
        edges.append(np.stack([order[:-1][is_connected], order[1:][is_connected]]))
    return np.concatenate(edges, axis=1)


def _label_components(size: int, edges: np.ndarray) -> np.ndarray:
    """Label each row with its component's lowest row index, using hooking and pointer jumping."""
    parent = np.arange(size)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parent
