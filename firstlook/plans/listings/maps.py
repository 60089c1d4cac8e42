"""Geospatial queries over the listings."""

from pyspark.sql import DataFrame, SparkSession

from firstlook.analyses import listings as analyses
from firstlook.models.districts import fit_districts
from firstlook.operators import charts
from firstlook.operators.reshape import aggregate
from firstlook.sources.tables import read_table
from firstlook.storage.output import publish
from firstlook.storage.scratch import new_scratch_folder


def scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listing prices into a spatial grid of at most 100 by 100 cells."""
    listings = read_table(spark, data_dir, "listings")
    cells = charts.scatter_grid(listings, "longitude", "latitude", "price")
    return cells.withColumnRenamed("mean", "mean_price")


def expensive_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous high-price zones, ignoring neighbourhood boundaries."""
    return analyses.find_expensive_zones(read_table(spark, data_dir, "listings"))


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 200 listings per neighbourhood, keeping small neighbourhoods visible on maps."""
    sample = analyses.map_sample(read_table(spark, data_dir, "listings"))
    return aggregate(
        publish(new_scratch_folder(spark, "map-sample"), sample=sample).read("sample"),
        ["neighbourhood", "n_listings"],
        "count(*) AS n_sampled",
        "max(weight) AS weight",
        "sort_array(collect_list(id)) AS sample_ids",
    )


def listing_map_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 20 geographic clusters (districts) and assign each listing to the nearest one."""
    assignments, districts = fit_districts(read_table(spark, data_dir, "listings"))
    publish(new_scratch_folder(spark, "districts"), districts=districts)
    return assignments


def nearby_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's price with the ten nearest of its room type, across area boundaries."""
    return analyses.compare_nearby_prices(read_table(spark, data_dir, "listings"))
