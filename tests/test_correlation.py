import math

import numpy as np
import pytest

from firstlook.operators import correlation
from tests.support.compare import assert_same_rows


def compute_correlation(x: np.ndarray, y: np.ndarray) -> tuple[int, float | None]:
    is_complete = ~np.isnan(x) & ~np.isnan(y)
    x, y = x[is_complete], y[is_complete]
    is_defined = len(set(x)) > 1 and len(set(y)) > 1
    return len(x), float(np.corrcoef(x, y)[0, 1]) if is_defined else None


@pytest.mark.parametrize("by", [[], ["g"]], ids=["whole table", "as a group"])
def test_correlation_uses_pairwise_complete_rows(table, setting, by):
    rng = np.random.default_rng(0)
    base = rng.normal(size=600)
    is_early = np.arange(600) < 250
    columns = {
        "base": base,
        "gappy": np.where(
            rng.random(600) < 0.3, math.nan, -2 * base + rng.normal(size=600)
        ),
        "far_from_zero": 1e7 + base + rng.normal(size=600),
        "constant": np.full(600, 0.1),
        "early": np.where(is_early, base**2, math.nan),
        "constant_while_early": np.where(is_early, 0.3, base),
        "once": np.where(np.arange(600) == 9, 1, math.nan),
        "never": np.full(600, math.nan),
    }
    rows = np.column_stack(list(columns.values())).tolist()
    df = table(", ".join(f"{name} double" for name in columns), rows)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    matrix = correlation.correlation_matrix(
        df.selectExpr("*", "1 AS g"), list(columns), by
    )
    assert_same_rows(
        matrix.select("col_x", "col_y", "n", "r"),
        [
            (x, y, *compute_correlation(columns[x], columns[y]))
            for x in columns
            for y in columns
        ],
    )


def test_correlation_is_computed_per_group(table):
    rows = [
        ("up", 1, 2),
        ("up", 2, 4),
        ("up", 3, None),
        ("down", 1, 9),
        ("down", 5, 0),
        (None, 1, 1),
    ]
    pairs = correlation.pairwise_correlation(
        table("g string, x int, y int", rows), ["x", "y"], ["g"]
    )
    assert_same_rows(
        pairs.filter("x_pos < y_pos").select("g", "n", "r"),
        [("up", 2, 1), ("down", 2, -1)],
    )
