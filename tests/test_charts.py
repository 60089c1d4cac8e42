import math

import numpy as np
import pytest

from firstlook.functions.sql import Descending
from firstlook.operators import charts, groups, ordering, zones
from tests.support.compare import assert_same_rows, collect_rows


def test_histogram_matches_numpy_at_and_near_bin_edges(table):
    edges = np.linspace(-0.7, 2.9, 11)
    series = {
        "tenths": [0, 0.1, 0.2, 0.3, 0.6, 0.7, 1],
        "edges": [*edges, *np.nextafter(edges[1:], -9), *np.nextafter(edges[:-1], 9)],
        "constant": [5, 5],
    }
    rows = [(name, x) for name, values in series.items() for x in values]
    df = table(
        "g string, `x.y` double",
        [*rows, ("tenths", math.nan), ("none", None), (None, 1)],
    )
    expected = []
    for name, values in series.items():
        counts, bin_edges = (array.tolist() for array in np.histogram(values, 10))
        expected += [
            (name, "x.y", i, *bin_edges[i : i + 2], counts[i]) for i in range(10)
        ]
    assert sorted(collect_rows(charts.histogram(df, ["x.y"], by=["g"]))) == sorted(
        expected
    )


def test_histogram_counts_all_values_when_bin_width_is_below_double_precision(table):
    df = table("x double, y double", [(1e18, 1e18), (1e18, 1e18 + 128)])
    non_empty_bins = (
        charts.histogram(df, ["x", "y"])
        .filter("n > 0")
        .select("column_name", "bin", "n")
    )
    assert_same_rows(non_empty_bins, [("x", 9, 2), ("y", 5, 1), ("y", 9, 1)])


def test_histogram_requires_at_least_one_bin(spark):
    with pytest.raises(ValueError, match="at least one bin"):
        charts.histogram(spark.range(3), ["id"], bins=0)


def test_ungrouped_line_series_keeps_missing_values_as_null(table):
    monthly_df = table("month bigint, n double", [(9, 1), (2, math.nan), (1, 5)])
    assert collect_rows(charts.line_series(monthly_df, "n", ["month"])) == [
        (0, 1, 5),
        (1, 2, None),
        (2, 9, 1),
    ]


def flood_fill(cells: set[tuple[int, int]]) -> list[tuple]:
    unvisited, components = set(cells), []
    while unvisited:
        zone = [min(unvisited)]
        unvisited.remove(zone[0])
        for x, y in zone:
            neighbours = unvisited & {(x - 1, y), (x + 1, y), (x, y - 1), (x, y + 1)}
            unvisited -= neighbours
            zone += neighbours
        components.append((*zone[0], len(zone), sum(x / 2 for x, _ in zone)))
    return components


@pytest.mark.parametrize("tile_side", [zones.FIRST_TILE_SIDE, 5])
def test_connected_zones_merge_across_tiles(table, monkeypatch, tile_side):
    monkeypatch.setattr(zones, "FIRST_TILE_SIDE", tile_side)
    monkeypatch.setattr(zones, "TILE_GROWTH", 3)
    rng = np.random.default_rng(0)
    random_cells = {
        (x, y) for x in range(-30, 0) for y in range(-15, 15) if rng.random() < 0.55
    }
    zigzag_path = {(x, y) for x in range(2, 30, 2) for y in range(20)}
    zigzag_path |= {(x, 19 if x % 4 == 1 else 0) for x in range(3, 30, 2)}
    cells = random_cells | zigzag_path | {(40, 40), (41, 41)}
    df = table(
        "x bigint, y bigint, n bigint, mass double",
        [(x, y, 1, x / 2) for x, y in cells],
    )
    assert_same_rows(zones.connected_zones(df, ["n", "mass"]), flood_fill(cells))


def test_ranked_output_can_be_reranked_and_used_in_bar_series(table):
    rooms_df = table("room string, n bigint", [("a", 1), ("b", 3), ("b", 2)])
    counts_df = groups.value_counts(rooms_df, ["room"])
    bars_df = charts.bar_series(counts_df, "value", "n", ["position"])
    assert collect_rows(bars_df) == [(0, "b", 2), (1, "a", 1)]
    sliced_df = ordering.rank_slice(
        ordering.sort_rows(rooms_df, "n", []), "n", 1, 3, []
    )
    bars_df = charts.bar_series(
        sliced_df, "room", "position", [Descending("position")], limit=5
    )
    assert collect_rows(bars_df) == [(0, "a", 2), (1, "b", 1)]
