import math

import numpy as np
import pytest

from firstlook.operators import outliers, quantiles, skew, trimming
from tests.support.compare import assert_same_rows, collect_rows

PROBS = [0, 0.001, 0.25, 1 / 3, 0.5, 0.99, 1]


@pytest.fixture(scope="module")
def samples() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    return {
        "ids": 1e10 + rng.permutation(3000),
        "a third equal": np.concatenate(
            [rng.normal(40, 1e-3, 2000), np.full(1000, 40.0)]
        ),
        "neighbouring doubles": 1 + np.finfo(float).eps * rng.integers(0, 500, 1000),
        "all magnitudes": rng.choice([-1, 1], 1000)
        * 10 ** rng.uniform(-300, 300, 1000),
        "huge": rng.uniform(1e300, 1e305, 200),
        "zeros": np.array([0.0, -0.0, 0.0, 5e-324]),
        "single": np.array([7.0]),
    }


@pytest.mark.parametrize("many_passes", [False, True])
def test_quantiles_are_exact_for_any_distribution(
    table, monkeypatch, samples, many_passes
):
    if many_passes:
        monkeypatch.setattr(quantiles, "FINE_CELLS", 16)
    rows = [
        (name, value) for name, values in samples.items() for value in values.tolist()
    ]
    df = table(
        "sample string, x double", [*rows, ("ids", None), ("ids", math.nan), (None, 1)]
    )
    result = quantiles.describe_distributions(df, ["x"], PROBS, ["sample"]).collect()
    assert {row.sample: row.n for row in result} == {
        name: len(x) for name, x in samples.items()
    }
    for row in result:
        np.testing.assert_allclose(
            row.quantiles, np.quantile(samples[row.sample], PROBS), rtol=1e-12
        )
        for prob, value in zip(PROBS, row.quantiles):
            low, high = (
                np.quantile(samples[row.sample], prob, method=m)
                for m in ("lower", "higher")
            )
            assert low <= value <= high


def test_stddev_is_numerically_stable_for_large_ids(spark):
    ids = spark.range(0, 60_000, 1, 1).selectExpr("10000000000 + id DIV 300 AS id")
    [stats] = quantiles.describe_distributions(ids, ["id"], [0.5]).collect()
    assert stats.std == pytest.approx(
        np.std(np.arange(60_000) // 300, ddof=1), rel=1e-10
    )


def test_weights_are_equivalent_to_repeated_rows(table):
    weighted_df = table(
        "x bigint, n bigint", [(10**9 + x, x % 3 + 1) for x in range(50)]
    )
    repeated = [x for x, n in collect_rows(weighted_df) for _ in range(n)]
    [stats] = quantiles.describe_distributions(
        weighted_df, ["x"], PROBS, weight="n"
    ).collect()
    assert stats.quantiles == pytest.approx(
        np.quantile(repeated, PROBS).tolist(), abs=1e-6
    )


@pytest.mark.parametrize("probs", [[], [1.5], [-0.1]])
def test_invalid_probabilities_are_rejected(spark, probs):
    with pytest.raises(ValueError, match="probabilities"):
        quantiles.exact_quantiles(spark.range(3), ["id"], probs)


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_whiskers_end_at_data_points_but_never_inside_iqr(
    table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    groups = {
        "spread": [1, 2, 3, 4, 100],
        "flat": [0, 0, 0, 100],
        "edge": [1, 2, 3, 4, 7],
        "no": [None],
    }
    df = table(
        "g string, x bigint", [(g, x) for g, values in groups.items() for x in values]
    )
    stats_df = outliers.box_stats(df, ["x"], ["g"]).select(
        "g", "whisker_low", "whisker_high", "n_outliers"
    )
    assert_same_rows(
        stats_df,
        [
            ("spread", 1, 4, 1),
            ("flat", 0, 25, 1),
            ("edge", 1, 7, 0),
            ("no", None, None, 0),
        ],
    )
    outliers_df = outliers.box_outliers(df, "x", ["g"]).select("g", "x", "side")
    assert_same_rows(outliers_df, [("spread", 100, "high"), ("flat", 100, "high")])


def trim_by_brute_force(values: list[int]) -> tuple:
    remaining, iterations = np.array(values), 0
    while True:
        q1, q3 = np.quantile(remaining, [0.25, 0.75])
        inliers = remaining[
            (remaining >= q1 - 1.5 * (q3 - q1)) & (remaining <= q3 + 1.5 * (q3 - q1))
        ]
        if len(inliers) == len(remaining):
            return (
                iterations,
                len(values),
                len(remaining),
                *map(float, (remaining.min(), remaining.max(), remaining.mean())),
            )
        remaining, iterations = inliers, iterations + 1


@pytest.mark.parametrize("task_values", [trimming.TASK_VALUES, 12])
def test_single_task_and_distributed_trimming_match_brute_force(
    table, monkeypatch, task_values
):
    monkeypatch.setattr(trimming, "TASK_VALUES", task_values)
    groups = {
        "shrinks into a task": [4**power for power in range(14)],
        "stays large": [*range(30), *range(30), 50, 1000, -900],
        "small": [5, 5, 5, 5, 9],
        "single": [0],
    }
    rows = [(g, x) for g, values in groups.items() for x in values] + [
        (None, 1),
        ("small", None),
    ]
    trimmed_df = trimming.trim_outliers_iteratively(
        table("g string, x bigint", rows), "x", ["g"]
    )
    assert_same_rows(
        trimmed_df, [(g, *trim_by_brute_force(values)) for g, values in groups.items()]
    )
