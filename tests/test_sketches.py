"""Test that approximate queries stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from firstlook.analyses.listings import map_sample
from firstlook.plans.listings import maps, prices, statistics
from firstlook.sources.tables import read_table
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_dirs) -> str:
    return data_dirs[request.param]


@pytest.fixture
def listings(data_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/listings.parquet")


def assert_rank_within(
    values: pd.Series, estimate: float, prob: float, tolerance: float
) -> None:
    assert (values < estimate).sum() <= (prob + tolerance) * len(values) + 1
    assert (values <= estimate).sum() >= (prob - tolerance) * len(values) - 1


def test_approx_describe(spark, data_dir, listings):
    summary = statistics.approx_describe(spark, data_dir).collect()
    assert sorted(row.column_name for row in summary) == sorted(
        listings.select_dtypes("number")
    )
    for name, n, mean, *quantiles in summary:
        values = listings[name].dropna()
        assert n == len(values)
        if values.empty:
            assert {mean, *quantiles} == {None}
            continue
        assert mean == pytest.approx(values.mean())
        assert [values.min(), *sorted(quantiles)[1:4], values.max()] == quantiles
        for estimate, prob in zip(quantiles[1:4], (0.25, 0.5, 0.75)):
            assert_rank_within(values, estimate, prob, 0.001)


def test_neighbourhood_price_quantiles(spark, data_dir, listings):
    groups = dict(list(listings.dropna(subset="price").groupby("neighbourhood").price))
    result = prices.approx_neighbourhood_prices(spark, data_dir).collect()
    assert {row.neighbourhood: row.n for row in result} == {
        g: len(x) for g, x in groups.items()
    }
    for name, _, *quantiles in result:
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(groups[name])
        for estimate, prob in zip(quantiles, (0.5, 0.9, 0.99)):
            assert_rank_within(groups[name], estimate, prob, 0.005)


def test_distinct_counts(spark, data_dir, listings):
    result = statistics.approx_distinct_counts(spark, data_dir).collect()
    assert {
        row.column_name: row.n_present for row in result
    } == listings.count().to_dict()
    for name, n_present, estimate in result:
        exact_count = listings[name].nunique()
        assert abs(estimate - exact_count) <= max(1, 0.05 * exact_count)
        assert min(1, n_present) <= estimate <= n_present


def test_frequent_hosts(spark, data_dir, listings):
    counts = listings.host_id.value_counts()
    total = counts.sum()
    result = statistics.approx_frequent_hosts(spark, data_dir).collect()
    assert set(counts[counts >= 0.002 * total].index) <= {row.host_id for row in result}
    for host, estimate, n_total in result:
        assert n_total == total and counts[host] >= 0.001 * total
        assert abs(estimate - counts[host]) <= 0.001 * total


def test_map_sample_is_representative_of_each_neighbourhood(spark, data_dir, listings):
    columns = ["price", "longitude", "latitude", "id"]
    groups = dict(
        list(
            listings.dropna(subset=columns)
            .drop_duplicates("id")
            .groupby("neighbourhood")
        )
    )
    result = maps.map_point_sample(spark, data_dir).collect()
    assert sorted(row.neighbourhood for row in result) == sorted(groups)
    for name, n_listings, n_sampled, weight, ids in result:
        candidates = groups[name]
        sample = candidates[candidates.id.isin(ids)]
        assert (n_listings, n_sampled) == (len(candidates), min(len(candidates), 200))
        assert ids == sorted(sample.id) and weight == n_listings / len(ids)
        for column in columns:
            thresholds = candidates[column].to_numpy()[:, None]
            sample_cdf, population_cdf = (
                (df[column].to_numpy() <= thresholds).mean(1)
                for df in (sample, candidates)
            )
            assert np.abs(sample_cdf - population_cdf).max() <= 0.25


def test_map_sample_depends_on_seed_but_not_row_order(spark, data_dirs):
    listings = read_table(spark, data_dirs["awkward"], "listings")
    sampled_rows = collect_rows(map_sample(listings, size=5))
    assert_same_rows(
        map_sample(listings.orderBy("price").repartition(5), size=5), sampled_rows
    )
    assert sorted(collect_rows(map_sample(listings, size=5, seed=1))) != sorted(
        sampled_rows
    )
