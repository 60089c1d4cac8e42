"""Cluster listings into geographic districts by their coordinates.

Many neighbourhoods are too small for a reliable mean price, so listings are grouped into a few
large districts.
"""

import math

from pyspark.sql import DataFrame, Row

from firstlook.analyses.listings import deduplicate_listings
from firstlook.functions.sql import item_at, literal
from firstlook.models.centres import Centre, learn_centres, with_nearest
from firstlook.operators.reshape import aggregate, drop_missing
from firstlook.storage.scratch import checkpoint, checkpoint_and_measure

AXES = ("longitude", "latitude")

# Side length, in degrees, of the grid cells used to pre-aggregate listings for k-means.
CELL_SIZE = 0.002

# Convergence tolerance: maximum distance, in degrees, from a centre to its listings' centroid.
TOLERANCE = 0.005


def fit_districts(listings: DataFrame, k: int = 20) -> tuple[DataFrame, DataFrame]:
    """Return the nearest centre for each listing with coordinates, and a per-district summary.

    The k-means iterations run on grid cells, whose count scales with the area covered rather than
    the number of listings. Centres are then checked against the listings and refined if needed.
    """
    points_df = checkpoint(
        deduplicate_listings(drop_missing(listings, AXES), *AXES, "price")
    )
    centres = _init_centres(points_df, k)
    while True:
        assignments_df = _with_centre(with_nearest(points_df, AXES, centres), centres)
        districts_df = checkpoint(
            aggregate(
                assignments_df,
                ["cluster", *(f"centre_{axis}" for axis in AXES)],
                "count(*) AS n_listings",
                "avg(price) AS mean_price",
                *(f"avg({axis}) AS {axis}" for axis in AXES),
                "max(distance) AS reach",
                *(f"max_by({axis}, distance) AS far_{axis}" for axis in AXES),
            )
        )
        refined_centres = _refine_centres(centres, districts_df.collect(), k)
        if refined_centres is None:
            return (
                assignments_df.drop("price", "distance"),
                districts_df.drop("reach", *AXES, *(f"far_{axis}" for axis in AXES)),
            )
        centres = refined_centres


def _init_centres(points_df: DataFrame, k: int) -> list[Centre]:
    cell_exprs = (
        f"floor({axis} / {literal(CELL_SIZE)}) AS {axis}_cell" for axis in AXES
    )
    aggregated_df = aggregate(
        points_df.selectExpr("*", *cell_exprs),
        [f"{axis}_cell" for axis in AXES],
        "count(*) AS n",
        *(f"avg({axis}) AS {axis}" for axis in AXES),
    )
    cells_df, metrics = checkpoint_and_measure(aggregated_df, cells="count(*)")
    return (
        learn_centres(cells_df, AXES, k, TOLERANCE / 2, weight="n")
        if metrics["cells"]
        else []
    )


def _with_centre(assignments_df: DataFrame, centres: list[Centre]) -> DataFrame:
    return assignments_df.selectExpr(
        "*",
        *(
            f"double({item_at((centre[i] for centre in centres), 'int(cluster)')}) AS centre_{axis}"
            for i, axis in enumerate(AXES)
        ),
    )


def _refine_centres(
    centres: list[Centre], districts: list[Row], k: int
) -> list[Centre] | None:
    """Return updated centres, or None if they have converged.

    Pre-aggregation can leave fewer than ``k`` centres, in which case the listings farthest from
    their centres seed new clusters. Otherwise, all centres move to their cluster centroids if any
    is more than ``TOLERANCE`` away.
    """
    by_radius = sorted(districts, key=lambda district: -district.reach)
    farthest_points = [
        (row.far_longitude, row.far_latitude) for row in by_radius if row.reach > 0
    ]
    if len(districts) < k and farthest_points:
        return [*(centres[row.cluster] for row in districts), *farthest_points][:k]
    means = {row.cluster: (row.longitude, row.latitude) for row in districts}
    if all(
        math.dist(centres[cluster], mean) <= TOLERANCE
        for cluster, mean in means.items()
    ):
        return None
    return sorted(means.values())
