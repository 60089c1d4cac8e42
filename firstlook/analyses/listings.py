"""Analyses of rental listings.

Scraped listings may contain exact duplicate rows. Each analysis documents how it handles
duplicates.
"""

from pyspark.sql import DataFrame

from firstlook.functions.sql import Descending, literal, over
from firstlook.operators.groups import normalize_spellings
from firstlook.operators.neighbours import nearest_neighbours
from firstlook.operators.ordering import head_rows, rank_columns
from firstlook.operators.outliers import box_outliers, box_stats
from firstlook.operators.reshape import aggregate, drop_missing
from firstlook.operators.rows import select_columns
from firstlook.operators.skew import join_group_stats
from firstlook.operators.zones import connected_zones
from firstlook.storage.scratch import checkpoint, checkpoint_and_measure

# Categorical string columns.
CATEGORY_COLUMNS = ("neighbourhood_group", "neighbourhood", "room_type")


def deduplicate_listings(listings: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``id`` with the given columns, dropping duplicates before the shuffle."""
    return select_columns(listings, ["id", *columns]).distinct()


def validate_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate listings, normalize category spellings, and add ``n_copies`` and ``status``.

    ``status`` is 'rejected' for a non-positive price, 'repaired' if a spelling changed, and 'kept'
    otherwise.
    """
    categories = f"array({', '.join(CATEGORY_COLUMNS)})"
    deduplicated = checkpoint(
        aggregate(listings, listings.columns, "count(*) AS n_copies")
    )
    with_originals = deduplicated.selectExpr(
        "struct(*) AS row", f"{categories} AS stored", *CATEGORY_COLUMNS
    )
    return normalize_spellings(with_originals, CATEGORY_COLUMNS).selectExpr(
        *(
            name if name in CATEGORY_COLUMNS else f"row.{name}"
            for name in deduplicated.columns
        ),
        f"""CASE WHEN row.price <= 0 THEN 'rejected'
                 WHEN stored != {categories} THEN 'repaired'
                 ELSE 'kept' END AS status""",
    )


def compare_nearby_prices(listings: DataFrame, k: int = 10) -> DataFrame:
    """Compare each price with the median of the ``k`` nearest listings of the same room type.

    Duplicates count once. Distances are Euclidean, in degrees.
    """
    priced = deduplicate_listings(
        listings, "room_type", "price", "longitude", "latitude"
    ).dropna()
    neighbours = nearest_neighbours(
        priced, "id", "longitude", "latitude", "price", k, ["room_type"]
    )
    middle_sum = " + ".join(
        f"double(get(prices, (n - {offset}) >> 1))" for offset in (1, 0)
    )
    return (
        neighbours.selectExpr(
            "*", "size(neighbours) AS n", "sort_array(neighbours.value) AS prices"
        )
        .selectExpr(
            "id",
            "room_type",
            "price",
            "bigint(n) AS n_neighbours",
            "get(neighbours, 0).key AS nearest_id",
            "sqrt(array_max(neighbours.squared_distance)) AS radius",
            f"({middle_sum}) / 2 AS local_median",
        )
        .selectExpr("*", "try_divide(price, local_median) AS price_ratio")
    )


def audit_host_counts(listings: DataFrame) -> DataFrame:
    """Reconcile each host's source-reported listing count with the actual count."""
    host_counts = aggregate(
        listings.filter("host_id IS NOT NULL"),
        ["host_id"],
        "count(DISTINCT id) AS n_listings",
        "count(*) AS n_rows",
        "min(calculated_host_listings_count) AS stated_min",
        "max(calculated_host_listings_count) AS stated_max",
    )
    return host_counts.selectExpr(
        "*",
        """CASE WHEN stated_min IS NULL THEN 'unstated'
                WHEN stated_min != stated_max THEN 'inconsistent'
                WHEN stated_min = n_listings THEN 'match'
                WHEN stated_min > n_listings THEN 'overstated'
                ELSE 'understated' END AS status""",
    )


def get_priciest_neighbourhood_listings(listings: DataFrame) -> DataFrame:
    """Return distinct listings in each borough's top neighbourhood by mean price, keeping ties."""
    group_cols = ["neighbourhood_group", "neighbourhood"]
    valid_listings = drop_missing(listings, group_cols)
    mean_prices = aggregate(
        deduplicate_listings(valid_listings, *group_cols, "price"),
        group_cols,
        "avg(price) AS mean_price",
        "count(*) AS n_listings",
    ).filter("mean_price IS NOT NULL")
    window = over(["neighbourhood_group"], [Descending("mean_price")])
    top_ranked = (
        mean_prices.selectExpr("*", f"rank() {window} AS rank")
        .filter("rank = 1")
        .drop("rank")
    )
    return deduplicate_listings(
        join_group_stats(valid_listings, top_ranked, group_cols),
        *group_cols,
        "name",
        "room_type",
        "price",
        "mean_price",
        "n_listings",
    )


def compare_neighbourhood_rankings(listings: DataFrame) -> DataFrame:
    """Rank neighbourhoods by mean, median and outlier-excluded mean price, including duplicates."""
    price_stats = box_stats(
        listings.filter("price IS NOT NULL"), ["price"], ["neighbourhood"]
    )
    return rank_columns(
        price_stats.selectExpr(
            "neighbourhood",
            "n",
            "mean AS mean_price",
            "median AS median_price",
            "fenced_mean",
        ),
        "neighbourhood",
        {
            "mean_price": "mean_rank",
            "median_price": "median_rank",
            "fenced_mean": "fenced_rank",
        },
    )


def find_price_outliers(listings: DataFrame) -> DataFrame:
    """Find IQR price outliers per neighbourhood and room type. Duplicates count once."""
    group_cols = ["neighbourhood", "room_type"]
    priced = drop_missing(listings, [*group_cols, "price"]).select(
        "id", *group_cols, "price"
    )
    return (
        box_outliers(priced, "price", group_cols, peers=priced.distinct())
        .drop("side")
        .distinct()
    )


def find_expensive_zones(listings: DataFrame, cells_per_degree: int = 200) -> DataFrame:
    """Find connected grid cells whose mean price exceeds the overall mean, including duplicates."""
    valid_listings = drop_missing(listings, ["longitude", "latitude", "price"])
    cells = aggregate(
        valid_listings.selectExpr(
            f"floor(longitude * {cells_per_degree}) AS x",
            f"floor(latitude * {cells_per_degree}) AS y",
            "price",
        ),
        ["x", "y"],
        "1L AS n_cells",
        "count(*) AS n_rows",
        "sum(double(price)) AS total",
    )
    cells, global_stats = checkpoint_and_measure(cells, mean="sum(total) / sum(n_rows)")
    expensive_cells = cells.filter(f"total / n_rows > {literal(global_stats['mean'])}")
    return connected_zones(expensive_cells, ["n_cells", "n_rows", "total"]).selectExpr(
        "* EXCEPT (total)", "total / n_rows AS mean_price"
    )


def map_sample(listings: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Return a stratified sample of up to ``size`` distinct listings per neighbourhood.

    Listings are ordered by a hash of their id, so the sample is deterministic for a given ``seed``.
    ``weight`` is how many of the neighbourhood's ``n_listings`` each sampled listing represents.
    """
    required_cols = ["neighbourhood", "longitude", "latitude", "price"]
    candidates = deduplicate_listings(
        drop_missing(listings, required_cols), *required_cols
    )
    hashed = candidates.selectExpr("*", f"xxhash64(id, {literal(seed)}) AS draw")
    listing_counts = aggregate(candidates, ["neighbourhood"], "count(*) AS n_listings")
    return (
        head_rows(hashed, ["draw", "id"], size, by=["neighbourhood"])
        .join(listing_counts, "neighbourhood")
        .selectExpr(
            "id",
            *required_cols,
            "n_listings",
            f"n_listings / least(n_listings, {size}) AS weight",
        )
    )
