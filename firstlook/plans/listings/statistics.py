"""Exact and approximate column statistics for the listings."""

from pyspark.sql import DataFrame, SparkSession

from firstlook.analyses import listings as analyses
from firstlook.operators import (
    charts,
    correlation,
    groups,
    profile,
    quantiles,
    sketches,
    summary,
)
from firstlook.sources.schemas import LISTING_MEASURES
from firstlook.sources.tables import read_table


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the listings' columns with their data types and non-null counts."""
    return profile.schema_profile(read_table(spark, data_dir, "listings"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the listings' columns by their share of missing values."""
    return profile.null_profile(read_table(spark, data_dir, "listings"))


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean nightly price and the mean minimum stay."""
    listings = read_table(spark, data_dir, "listings")
    return summary.column_means(listings, ["price", "minimum_nights"])


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles, including the tails, for low- and high-cardinality columns."""
    return quantiles.exact_quantiles(
        read_table(spark, data_dir, "listings"),
        ["price", "reviews_per_month", "latitude", "longitude", "id"],
        [0, 0.01, 0.25, 0.5, 0.75, 0.99, 1],
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the room types, neighbourhoods and host names."""
    listings = read_table(spark, data_dir, "listings")
    return groups.value_counts(listings, ["room_type", "neighbourhood", "host_name"])


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each room type's share of all rows."""
    return groups.value_shares(read_table(spark, data_dir, "listings"), "room_type")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a room type or location into multiple groups."""
    listings = read_table(spark, data_dir, "listings")
    return groups.spelling_variants(
        listings, ["room_type", "neighbourhood", "neighbourhood_group"]
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the six rental measures using pairwise-complete rows."""
    listings = read_table(spark, data_dir, "listings")
    return correlation.correlation_matrix(listings, LISTING_MEASURES).drop(
        "x_pos", "y_pos"
    )


def histogram_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 15-bin histogram of every numeric column, each over its own range."""
    return charts.histogram_all(read_table(spark, data_dir, "listings"))


def host_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each host's reported listing count against the actual count."""
    return analyses.audit_host_counts(read_table(spark, data_dir, "listings"))


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the numeric columns in one pass, with quartiles within 0.1% rank error."""
    return sketches.approx_describe(
        read_table(spark, data_dir, "listings"), rank_error=0.001
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, to distinguish keys from categorical columns."""
    return sketches.approx_distinct_counts(read_table(spark, data_dir, "listings"))


def approx_frequent_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hosts that account for at least 0.2% of the rows, with approximate counts."""
    listings = read_table(spark, data_dir, "listings")
    return sketches.approx_frequent_values(listings, "host_id", min_share=0.002)


def listing_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate counts, shares and mean prices by borough and room type, with margins."""
    margins = {"neighbourhood_group": "borough", "room_type": "room"}
    return groups.crosstab(read_table(spark, data_dir, "listings"), margins, "price")
