"""Nightly price statistics per neighbourhood, with robustness checks."""

from pyspark.sql import DataFrame, SparkSession

from firstlook.analyses import listings as analyses
from firstlook.jobs.predictions import publish_predictions
from firstlook.models.price import predict_prices
from firstlook.operators import groups, sketches
from firstlook.operators.trimming import trim_outliers_iteratively
from firstlook.sources.tables import read_table
from firstlook.storage.scratch import new_scratch_folder
from firstlook.streaming.counters import PRICE_COLUMNS, listing_prices
from firstlook.streaming.replay import replay_table


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price, minimum stay and review rate per neighbourhood."""
    measures = ["price", "minimum_nights", "reviews_per_month"]
    return groups.group_mean(
        read_table(spark, data_dir, "listings"), ["neighbourhood"], measures
    )


def top_groups_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten neighbourhoods by mean price, with their sample sizes."""
    listings = read_table(spark, data_dir, "listings")
    return groups.top_groups_by_mean(
        listings, "neighbourhood", "price"
    ).withColumnsRenamed({"mean": "mean_price", "n_values": "n_priced"})


def supported_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten priciest neighbourhoods among those with at least ten priced listings."""
    listings = read_table(spark, data_dir, "listings")
    deduplicated = analyses.deduplicate_listings(listings, "neighbourhood", "price")
    return groups.supported_group_means(
        deduplicated, "neighbourhood", "price", min_values=10
    ).selectExpr(
        "position",
        "neighbourhood",
        "mean AS mean_price",
        "n_values AS n_listings",
        "overall_position",
    )


def dearest_neighbourhood_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings in the neighbourhood with the highest mean price in each borough."""
    return analyses.get_priciest_neighbourhood_listings(
        read_table(spark, data_dir, "listings")
    )


def neighbourhood_rank_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rankings by mean, median and mean without outliers to show outlier sensitivity."""
    return analyses.compare_neighbourhood_rankings(
        read_table(spark, data_dir, "listings")
    )


def neighbourhood_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag price outliers within each neighbourhood and room type."""
    return analyses.find_price_outliers(read_table(spark, data_dir, "listings"))


def repeated_fence_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively remove prices outside each neighbourhood's IQR fences until no outliers remain."""
    listings = read_table(spark, data_dir, "listings")
    return trim_outliers_iteratively(listings, "price", ["neighbourhood"]).selectExpr(
        "* EXCEPT (min_value, max_value, mean)",
        "bigint(min_value) AS min_price",
        "bigint(max_value) AS max_price",
        "mean AS mean_price",
    )


def approx_neighbourhood_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 prices per neighbourhood, within 0.5% rank error."""
    return sketches.approx_group_quantiles(
        read_table(spark, data_dir, "listings"),
        ["neighbourhood"],
        "price",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
        rank_error=0.005,
    )


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every listing's price with a model trained on 80% of the listings."""
    scored = predict_prices(read_table(spark, data_dir, "listings"))
    return publish_predictions(scored, new_scratch_folder(spark, "prices")).read(
        "predictions"
    )


def stream_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts and mean prices per neighbourhood and room type from the listings stream."""
    source = replay_table(spark, data_dir, "listings", PRICE_COLUMNS)
    prices = listing_prices(
        spark, source, new_scratch_folder(spark, "live-prices")
    ).read("prices")
    return prices.select(
        "neighbourhood",
        "room_type",
        "n_listings",
        "n_priced",
        "mean_price",
        "max_price",
    )
