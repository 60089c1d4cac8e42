"""Test that operators match pandas on data with missing values and accept arbitrary column names."""

import math

import numpy as np
import pandas as pd
import pytest

from firstlook.operators import (
    correlation,
    groups,
    ordering,
    profile,
    rows,
    summary,
)
from tests.support.compare import assert_same_rows, collect_rows

NUMERIC_COLUMNS = ["id", "x", "n"]


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    rng = np.random.default_rng(0)
    places = rng.choice([None, "a", "A", "b ", "b"], 200).tolist()
    measures = [
        [x, x, x, 0.0, None, math.nan][i % 6]
        for i, x in enumerate(rng.normal(size=200))
    ]
    counts = rng.choice([None, -1, 0, 0, 1, 2, 3, 90], 200).tolist()
    return list(zip(range(200), places, measures, counts))


@pytest.fixture(scope="module")
def df(table, records):
    return table("id bigint, place string, x double, n bigint", records)


@pytest.fixture(scope="module")
def frame(records) -> pd.DataFrame:
    return pd.DataFrame(records, columns=["id", "place", "x", "n"])


def as_rows(result: pd.DataFrame | pd.Series) -> list[tuple]:
    pdf = result.reset_index().astype(object)
    return list(pdf.where(pdf.notna(), None).itertuples(index=False, name=None))


def test_summary_statistics_match_pandas(df, frame):
    assert_same_rows(summary.describe_numeric(df), as_rows(frame.describe().T))
    null_rates = profile.null_profile(df).select("column_name", "missing_share")
    assert_same_rows(null_rates, as_rows(frame.isna().mean()))
    matrix = correlation.correlation_matrix(df, NUMERIC_COLUMNS).select(
        "col_x", "col_y", "r"
    )
    assert_same_rows(matrix, as_rows(frame[NUMERIC_COLUMNS].corr().stack()))


def test_grouped_aggregations_match_pandas(df, frame):
    counts = groups.value_counts(df, ["place"]).select("value", "n")
    assert_same_rows(counts, as_rows(frame.place.value_counts()))
    means = groups.group_mean(df, ["place", "n"], ["x"]).drop("n_rows")
    assert_same_rows(means, as_rows(frame.groupby(["place", "n"]).x.mean()))
    stats = summary.describe_numeric(df, ["x"], by=["place"]).drop("column_name")
    assert_same_rows(stats, as_rows(frame.groupby("place").x.describe()))


def test_filters_and_sorting_match_pandas(df, frame):
    def collect_ids(result) -> list[int]:
        return [id_ for [id_] in collect_rows(result.select("id"))]

    assert (
        collect_ids(rows.filter_not_equal(df, "x", 0))
        == frame.query("x != 0").id.tolist()
    )
    assert (
        collect_ids(rows.drop_where(df, "x < 0"))
        == frame.query("not x < 0").id.tolist()
    )
    sorted_pdf = frame.sort_values(["x", "id"], ascending=[False, True])
    assert (
        collect_ids(ordering.sort_rows(df, "x", ["id"], ascending=False))
        == sorted_pdf.id.tolist()
    )
