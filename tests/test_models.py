"""Test that models beat their baselines on held-out data and handle edge cases."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from firstlook.jobs.predictions import publish_predictions
from firstlook.models.districts import fit_districts
from firstlook.models.forecast import backtest_homicides
from firstlook.models.price import NUMERIC_FEATURES, predict_prices
from firstlook.models.recovery import impute_recoveries
from firstlook.plans.crime.gaps import learned_imputation
from firstlook.plans.crime.trends import crime_forecast
from firstlook.plans.listings.maps import listing_map_clusters
from firstlook.plans.listings.prices import price_model
from firstlook.sources.tables import read_table
from tests.support.compare import assert_same_rows, collect_rows

MONTH_KEY_COLUMNS = ["area_id", "vano", "mes"]


def stored(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def test_price_model_beats_median_baseline(spark, data_dirs, tmp_path):
    scored_df = predict_prices(read_table(spark, data_dirs["sample"], "listings"))
    output = publish_predictions(scored_df, str(tmp_path))
    priced = output.read("predictions").toPandas().query("price > 0")
    holdout = priced[priced.held_out]
    train_median = priced[~priced.held_out].price.median()
    error = np.log(holdout.predicted_price / holdout.price).abs().mean()
    baseline_error = np.log(train_median / holdout.price).abs().mean()
    assert error <= 0.65 * baseline_error
    expected_metrics = {
        "rows": len(holdout),
        "error": error,
        "baseline_error": baseline_error,
    }
    assert output.notes["evaluation"] == pytest.approx(expected_metrics)


@pytest.mark.parametrize("room_types", [16, 40])
def test_price_model_handles_any_room_type_cardinality(spark, room_types):
    listings = spark.range(4000).selectExpr(
        "id",
        f"string(id div 5 % {room_types}) AS room_type",
        f"bigint(20 * pow(1.2, id div 5 % {room_types})) AS price",
        *(
            f"string(NULL) AS {name}"
            for name in ("neighbourhood_group", "neighbourhood")
        ),
        *(f"id % 7 AS {name}" for name in NUMERIC_FEATURES),
    )
    assert collect_rows(predict_prices(listings).selectExpr("avg(error) < 0.001")) == [
        (True,)
    ]


def test_price_model_scores_every_listing_without_holdout_leakage(spark, data_dirs):
    result = price_model(spark, data_dirs["awkward"]).toPandas()
    assert sorted(result.id) == sorted(set(stored(data_dirs["awkward"], "listings").id))
    assert (result.held_out == (result.id % 5 == 0)).all()
    assert result.predicted_price.between(0, math.inf, inclusive="neither").all()
    listings = read_table(spark, data_dirs["awkward"], "listings")
    perturbed_df = predict_prices(
        listings.withColumn("price", F.expr("if(id % 5 = 0, 77777, price)"))
    )
    assert_same_rows(
        perturbed_df.select("id", "predicted_price"),
        zip(result.id, result.predicted_price),
    )


@pytest.mark.parametrize("which", ["id = 0", "id = 1", "price = 50"])
def test_price_model_handles_minimal_or_empty_training_data(spark, data_dirs, which):
    listings = read_table(spark, data_dirs["awkward"], "listings").where(which)
    predicted = predict_prices(listings).toPandas().predicted_price
    assert len(predicted) and predicted.between(0, math.inf, inclusive="neither").all()


def test_recovery_imputation_beats_mean_baseline(spark, data_dirs):
    result = learned_imputation(spark, data_dirs["sample"]).toPandas()
    holdout = result[result.held_out]
    baseline_error = (
        (holdout.observed - result[~result.held_out].observed.mean()).abs().mean()
    )
    assert len(holdout) >= 500
    assert (holdout.observed - holdout.estimate).abs().mean() <= 0.2 * baseline_error


def test_imputation_estimates_every_month_without_holdout_leakage(spark, data_dirs):
    months = read_table(spark, data_dirs["awkward"], "crime_months")
    imputed_df = impute_recoveries(months)
    result = imputed_df.toPandas()
    assert len(result) == months.count()
    assert (
        result.held_out
        == (result.observed.notna() & ((result.vano + result.mes) % 5 == 0))
    ).all()
    assert result.estimate.between(0, math.inf, inclusive="left").all()
    assert result.filled.equals(result.observed.fillna(result.estimate))
    perturbed_counts = F.expr(
        "recuperacao_veiculos + if((vano + mes) % 5 = 0, 1000, 0)"
    )
    perturbed_df = impute_recoveries(
        months.withColumn("recuperacao_veiculos", perturbed_counts)
    )
    assert_same_rows(
        perturbed_df.select(*MONTH_KEY_COLUMNS, "estimate"),
        collect_rows(imputed_df.select(*MONTH_KEY_COLUMNS, "estimate")),
    )
    assert impute_recoveries(months, held_out="TRUE").toPandas().estimate.isna().all()


def test_forecast_beats_seasonal_naive_baseline(spark, data_dirs):
    backtest = crime_forecast(spark, data_dirs["sample"]).toPandas().dropna()
    error = (backtest.forecast - backtest.actual).abs().mean()
    baseline_error = (backtest.baseline - backtest.actual).abs().mean()
    assert len(backtest) >= 200
    assert error <= 0.85 * baseline_error


def test_forecast_covers_test_period_without_leakage(spark, data_dirs):
    months = read_table(spark, data_dirs["awkward"], "crime_months")
    counts = {
        (a, 12 * y + m): n
        for a, y, m, n in collect_rows(months.select(*MONTH_KEY_COLUMNS, "hom_doloso"))
    }
    cutoff = max(month for _, month in counts) - 12
    backtest_df = backtest_homicides(months)
    assert_same_rows(
        backtest_df.selectExpr("area_id", "12 * vano + mes", "actual", "baseline"),
        [
            (a, t, n, counts.get((a, t - 12)))
            for (a, t), n in counts.items()
            if t > cutoff
        ],
    )
    assert backtest_df.toPandas().forecast.between(0, math.inf, inclusive="left").all()
    perturbed_counts = F.expr(f"if(12 * vano + mes > {cutoff}, 5000, hom_doloso)")
    perturbed_df = backtest_homicides(months.withColumn("hom_doloso", perturbed_counts))
    assert_same_rows(
        perturbed_df.select(*MONTH_KEY_COLUMNS, "forecast"),
        collect_rows(backtest_df.select(*MONTH_KEY_COLUMNS, "forecast")),
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_clusters_are_compact_and_listings_map_to_nearest_centroid(
    spark, data_dirs, data
):
    axes = ["longitude", "latitude"]
    centre_axes = ["centre_longitude", "centre_latitude"]
    result = listing_map_clusters(spark, data_dirs[data]).toPandas()
    geolocated = stored(data_dirs[data], "listings").dropna(subset=axes)
    assert sorted(result.id) == sorted(set(geolocated.id))
    assert sorted(set(result.cluster)) == list(range(20))
    points = result[axes].to_numpy()
    centroids = result[centre_axes].to_numpy()
    sq_distances = ((points - centroids) ** 2).sum(axis=1)
    all_sq_distances = ((points[:, None] - np.unique(centroids, axis=0)) ** 2).sum(
        axis=2
    )
    np.testing.assert_allclose(sq_distances, all_sq_distances.min(axis=1))
    means = result.groupby("cluster")[axes].transform("mean").to_numpy()
    assert np.linalg.norm(means - centroids, axis=1).max() <= 0.01
    assert sq_distances.sum() <= 0.1 * ((points - points.mean(axis=0)) ** 2).sum()


def test_few_nearby_locations_each_form_a_cluster(table):
    rows = [(i, 1e-5 * (i % 3), 0, 10 * i) for i in range(6)]
    listings = table("id bigint, longitude double, latitude double, price bigint", rows)
    members, districts = fit_districts(listings)
    assert_same_rows(
        members.select("id", "centre_longitude"), [row[:2] for row in rows]
    )
    assert_same_rows(
        districts.select("n_listings", "mean_price"), [(2, 15), (2, 25), (2, 35)]
    )
