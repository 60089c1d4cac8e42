from pathlib import Path

import numpy as np
import pytest

from firstlook.operators import neighbours
from firstlook.operators.boxes import NearestNeighbourSearch
from tests.support.compare import collect_rows


def test_neighbours_are_exact_with_clusters_ties_and_outliers(table, monkeypatch):
    monkeypatch.setattr(neighbours, "STRETCH_POINTS", 16)
    rng = np.random.default_rng(0)
    coords = np.concatenate(
        [
            rng.normal(40, 1e-6, (100, 2)),
            rng.integers(-3, 3, (100, 2)),
            rng.uniform(-180, 180, (30, 2)),
            np.full((100, 2), -0.0),
        ]
    ).tolist()
    kinds = {0: "one", **dict.fromkeys(range(1, 330, 80), "few")}
    rows = [(i, kinds.get(i, "many"), *point) for i, point in enumerate(coords)]
    points = table(
        "id bigint, kind string, x double, y double", [*rows, (-1, "many", None, 0)]
    )
    result_df = neighbours.nearest_neighbours(
        points, "id", "x", "y", "id", 6, by=["kind"]
    )

    def find_nearest_ids(point_id: int, kind: str, x: float, y: float) -> list[int]:
        candidates = [row for row in rows if row[1] == kind and row[0] != point_id]
        ranked = sorted(
            ((a - x) * (a - x) + (b - y) * (b - y), n) for n, _, a, b in candidates
        )
        return [n for _, n in ranked[:6]]

    expected = {row[0]: find_nearest_ids(*row) for row in rows}
    assert dict(collect_rows(result_df.select("id", "neighbours.key"))) == expected


@pytest.mark.parametrize("k", [1, 10, 700])
def test_ties_across_partitions_are_broken_by_lowest_key(table, monkeypatch, k):
    monkeypatch.setattr(neighbours, "STRETCH_POINTS", 40)
    rng = np.random.default_rng(1)
    line = np.column_stack([np.zeros(150), np.arange(150) / 8])
    coords = np.concatenate(
        [rng.integers(-6, 6, (300, 2)), line, np.ones((149, 2)), [[1e9, 0]]]
    )
    rng.shuffle(coords)
    rows = [(f"{n:03}", *point) for n, point in enumerate(coords.tolist())]
    points = table("`a.key` string, y double, x double", rows[::-1]).selectExpr(
        "*", "timestamp_seconds(int(`a.key`)) AS row", "map(1, array(x)) AS kind"
    )
    result_df = neighbours.nearest_neighbours(points, "a.key", "y", "x", "row", k)
    assert result_df.dtypes[:-1] == points.dtypes

    expected = []
    for i, sq_distances in enumerate(((coords[:, None] - coords) ** 2).sum(2)):
        nearest = [n for n in sq_distances.argsort(kind="stable").tolist() if n != i][
            :k
        ]
        expected.append(
            (
                rows[i][0],
                sq_distances[nearest].tolist(),
                [rows[n][0] for n in nearest],
                nearest,
            )
        )
    values_expr = "transform(neighbours.value, value -> unix_seconds(value))"
    actual_df = result_df.selectExpr(
        "`a.key`", "neighbours.squared_distance", "neighbours.key", values_expr
    )
    assert sorted(collect_rows(actual_df)) == expected


def test_shuffle_size_is_bounded_for_skewed_point_density(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "STRETCH_POINTS", 1024)
    n = 20_000
    spiral = (
        f"pow(2, -id / 1000) * {trig_fn}(id) AS {trig_fn}" for trig_fn in ("cos", "sin")
    )
    points = spark.range(n).selectExpr("id", *spiral)
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for root in local_dirs
            for path in Path(str(root)).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    result_df = neighbours.nearest_neighbours(points, "id", "cos", "sin", "id", 10)
    sizes = result_df.selectExpr("size(neighbours)")
    assert collect_rows(sizes) == [(10,)] * n
    assert (
        0
        < sum(path.stat().st_size for path in list_shuffle_files() - files_before)
        < 300 * n
    )


def test_search_radius_stays_small_for_points_on_split_boundary():
    line = np.stack([np.zeros(5000), np.random.default_rng(2).permutation(5000)])
    search = NearestNeighbourSearch(np.append(line, [[-1e4, 1e4], [0, 0]], 1), 11)
    assert np.quantile(search.rough_reach(line), 0.99) <= 22**2
