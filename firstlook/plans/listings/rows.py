"""Previewing, filtering, sorting and converting listings."""

from pyspark.sql import DataFrame, SparkSession

from firstlook.analyses.listings import deduplicate_listings
from firstlook.concurrency import run_concurrently
from firstlook.functions.sql import literal
from firstlook.jobs.cleaning import clean_listings
from firstlook.operators import ordering, rows, scalars, summary
from firstlook.operators.reshape import union_labelled
from firstlook.sources.schemas import LISTING_MEASURES
from firstlook.sources.tables import read_table
from firstlook.storage.scratch import new_scratch_folder

# The neighbourhood used by the drill-down queries.
NEIGHBOURHOOD = "Quillmere"


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the five listings with the lowest ids."""
    return ordering.head_rows(read_table(spark, data_dir, "listings"), ["id"])


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the listing id and the six measure columns."""
    return rows.select_columns(
        read_table(spark, data_dir, "listings"), ["id", *LISTING_MEASURES]
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the listings to one neighbourhood."""
    listings = read_table(spark, data_dir, "listings")
    return rows.filter_equals(listings, "neighbourhood", NEIGHBOURHOOD).select(
        "id", "name", "host_id", "room_type", "price", "minimum_nights"
    )


def filtered_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for one neighbourhood."""
    listings = read_table(spark, data_dir, "listings")
    return summary.filtered_count(listings, f"neighbourhood = {literal(NEIGHBOURHOOD)}")


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all listings by price in ascending and descending order, with nulls last in both."""
    prices = read_table(spark, data_dir, "listings").select("id", "price")
    sorted_asc, sorted_desc = run_concurrently(
        spark,
        lambda: ordering.sort_rows(prices, "price", ["id"]),
        lambda: ordering.sort_rows(prices, "price", ["id"], ascending=False),
    )
    return union_labelled({"asc": sorted_asc, "desc": sorted_desc}, "direction").select(
        "direction", "position", "id", "price"
    )


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value placeholders and NaN with null in every column of the listings."""
    return scalars.normalize_missing(read_table(spark, data_dir, "listings"))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's ``last_review`` as a date, failing on invalid values."""
    reviews = read_table(spark, data_dir, "listings").select("id", "last_review")
    return scalars.parse_dates(reviews, "last_review")


def round_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each listing's coordinates and review rate for display, using half-even rounding."""
    decimals = {"latitude": 3, "longitude": 2, "reviews_per_month": 1}
    listings = deduplicate_listings(
        read_table(spark, data_dir, "listings"), *decimals, "price"
    )
    return scalars.round_numeric(listings, decimals)


def listings_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cleaned copy of the listings and return an audit of each listing's outcome."""
    listings = read_table(spark, data_dir, "listings")
    return clean_listings(listings, new_scratch_folder(spark, "cleaned")).read("audit")
