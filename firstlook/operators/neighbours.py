"""Exact 2D k-nearest-neighbour search that is robust to spatial skew.

A k-d tree built from a sample splits each group (``kind``) into spatial partitions (``stretch``)
with similar point counts. A local search gives every point a radius (``reach``) guaranteed to
contain its neighbours. The few points whose radius crosses a boundary query the partitions it
overlaps, which return their nearest points as halo points. Each partition then runs the final
search over its local and halo points. Only points are shuffled, never pairs or neighbour lists.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from firstlook.functions.sql import is_in, quote, quote_all
from firstlook.operators.boxes import KDTree, NearestNeighbourSearch
from firstlook.operators.reshape import drop_missing, nan_to_null
from firstlook.storage.scratch import checkpoint_and_measure

# Large groups are split into spatial partitions of roughly one to two times this many points.
STRETCH_POINTS = 32_768

# Approximate sample size per STRETCH_POINTS points, used to choose partition boundaries.
_SAMPLED_POINTS = 32

# Target task size. The task count scales with the table so that tasks stay about this size.
_POINTS_PER_TASK = 250_000

_PARTITION_KEYS = ["kind", "stretch"]
_POINT_COLUMNS = ["x", "y", "key", "value"]


def nearest_neighbours(
    df: DataFrame, key: str, x: str, y: str, value: str, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``neighbours`` array of up to ``k`` nearest other rows in the same group.

    Each element has ``squared_distance``, ``key`` and ``value``, sorted by distance, then ``key``.
    ``key`` must be unique. Rows with a missing coordinate or group key are dropped.
    """
    sc = df.sparkSession.sparkContext
    checkpointed, metrics = checkpoint_and_measure(
        drop_missing(df, [x, y, *by]), n="count(*)"
    )
    points = checkpointed.selectExpr(
        "struct(*) AS row",
        f"struct({', '.join(quote_all(by)) or 0}) AS kind",
        f"double({quote(x)}) AS x",
        f"double({quote(y)}) AS y",
        f"{quote(key)} AS key",
        f"{quote(value)} AS value",
    )
    # Search for one extra neighbour because each point also matches itself.
    size = k + 1
    trees = sc.broadcast(_build_partition_trees(points, max(STRETCH_POINTS, 2 * size)))
    partitioned = _assign_spatial_partitions(nan_to_null(points), trees)
    n_tasks = max(math.ceil(metrics["n"] / _POINTS_PER_TASK), sc.defaultParallelism)
    halo = _find_halo_points(
        partitioned,
        _find_cross_partition_queries(partitioned, trees, size, n_tasks),
        size,
        n_tasks,
    )
    neighbours_expr = (
        f"slice(filter(closest, other -> other.key != row.{quote(key)}), 1, {k})"
    )
    return _with_nearest_points(partitioned, halo, size, n_tasks).selectExpr(
        "row.*", f"{neighbours_expr} AS neighbours"
    )


def _build_partition_trees(
    points: DataFrame, points_per_partition: int
) -> dict[int, KDTree]:
    """Build a k-d tree from a sample of each large group, keyed by group hash.

    The trees only affect how work is distributed, not the result.
    """
    min_leaf_size = min(_SAMPLED_POINTS, points_per_partition)
    hashed = points.selectExpr(
        "xxhash64(kind) AS kind", "x", "y", "xxhash64(key) AS lot"
    )
    sample = (
        hashed.sample(min_leaf_size / points_per_partition, seed=0)
        .toArrow()
        .to_pandas()
    )
    return {
        int(group_hash): KDTree(
            group[["x", "y"]].to_numpy().T, group["lot"].to_numpy(), min_leaf_size
        )
        for group_hash, group in sample.groupby("kind")
        if len(group) >= 2 * min_leaf_size
    }


def _assign_spatial_partitions(points: DataFrame, trees: Broadcast) -> DataFrame:
    """Add the spatial partition ID as ``stretch``. Groups without a tree get a single partition."""

    @F.arrow_udf("bigint")
    def get_partition_id(
        group_hash: pa.Array, x: pa.Array, y: pa.Array, key_hash: pa.Array
    ) -> pa.Array:
        group_hashes = group_hash.to_numpy()
        coords = np.stack([x, y])
        key_hashes = key_hash.to_numpy()
        partition_ids = np.zeros(len(group_hashes), np.int64)
        for tree_key in trees.value.keys() & np.unique(group_hashes).tolist():
            in_group = group_hashes == tree_key
            partition_ids[in_group] = trees.value[tree_key].home(
                coords[:, in_group], key_hashes[in_group]
            )
        return pa.array(partition_ids)

    return points.withColumn(
        "stretch", get_partition_id(F.xxhash64("kind"), "x", "y", F.xxhash64("key"))
    )


def _find_cross_partition_queries(
    partitioned: DataFrame, trees: Broadcast, size: int, n_tasks: int
) -> DataFrame:
    """Return one query per distinct location and other partition within its search radius.

    ``stretch`` is the target partition, ``home`` the source, and ``reach`` the squared radius.
    """

    def build_queries(partition_key: tuple, points: pa.Table) -> pa.Table:
        group_key, source_id = partition_key
        tree = trees.value[points["map"][0].as_py()]
        search = NearestNeighbourSearch(_places(points), size)
        radius_padding = np.inf if search.size < size else 0
        site_idx, target_ids = tree.within(
            search.sites, search.rough_reach(search.sites) + radius_padding
        )
        boundary_sites = search.sites[
            :, np.unique(site_idx[target_ids != source_id.as_py()])
        ]
        sq_radii = search.nearest(boundary_sites)[1][:, -1] + radius_padding
        site_idx, target_ids = tree.within(boundary_sites, sq_radii)
        columns = [
            pa.repeat(group_key, len(site_idx)),
            target_ids,
            *boundary_sites[:, site_idx],
            sq_radii[site_idx],
        ]
        queries = pa.table(
            [*columns, pa.repeat(source_id, len(site_idx))], schema.names
        )
        return queries.filter(target_ids != source_id.as_py())

    sites = partitioned.selectExpr(*_PARTITION_KEYS, "x", "y", "xxhash64(kind) AS map")
    schema = sites.selectExpr("* EXCEPT (map)", "x AS reach", "stretch AS home").schema
    sites_with_tree = sites.where(is_in("map", trees.value))
    return _group_by_spatial_partition(sites_with_tree, n_tasks).applyInArrow(
        build_queries, schema
    )


def _find_halo_points(
    partitioned: DataFrame, queries: DataFrame, size: int, n_tasks: int
) -> DataFrame:
    """Return the nearest points in each query's radius, deduplicated per requesting partition."""

    def select_halo_points(points: pa.Table, partition_queries: pa.Table) -> pa.Table:
        if not (len(points) and len(partition_queries)):
            return points.slice(0, 0)
        points = points.sort_by("key")
        sq_radii = partition_queries["reach"].to_numpy()
        neighbour_idx, sq_distances = NearestNeighbourSearch(
            _places(points), size
        ).nearest(_places(partition_queries), sq_radii)
        query_idx, ranks = np.nonzero(sq_distances <= sq_radii[:, None])
        source_ids = partition_queries["home"].to_numpy()
        partition_ids, point_idx = np.unique(
            [source_ids[query_idx], neighbour_idx[query_idx, ranks]], axis=1
        )
        return points.take(point_idx).set_column(
            _PARTITION_KEYS.index("stretch"), "stretch", [partition_ids]
        )

    local_points = partitioned.select(*_PARTITION_KEYS, *_POINT_COLUMNS)
    return _apply_cogrouped(
        select_halo_points, local_points, queries, local_points.schema, n_tasks
    )


def _with_nearest_points(
    partitioned: DataFrame, halo: DataFrame, size: int, n_tasks: int
) -> DataFrame:
    """Return each ``row`` with its nearest local and halo points as ``closest``."""

    def find_nearest(local_points: pa.Table, halo_points: pa.Table) -> pa.Table:
        tables = [
            local_points.select(_POINT_COLUMNS),
            halo_points.select(_POINT_COLUMNS),
        ]
        points = pa.concat_tables(tables, promote_options="default")
        sort_idx = pc.sort_indices(points["key"]).to_numpy()
        points = points.take(sort_idx).combine_chunks()
        search = NearestNeighbourSearch(_places(points), size)
        site_idx, inverse_idx = np.unique(
            search.site_of[sort_idx.argsort()[: len(local_points)]], return_inverse=True
        )
        neighbour_idx, sq_distances = (
            result[inverse_idx].ravel()
            for result in search.nearest(search.sites[:, site_idx])
        )
        neighbours = points.select(["key", "value"]).take(neighbour_idx)
        neighbours = neighbours.add_column(
            0, "squared_distance", [sq_distances]
        ).to_struct_array()
        offsets = np.arange(len(local_points) + 1) * search.size
        closest = pa.ListArray.from_arrays(offsets, neighbours.combine_chunks())
        return pa.table({"row": local_points["row"], "closest": closest})

    neighbour_type = StructType().add("squared_distance", "double")
    for name in ("key", "value"):
        neighbour_type.add(name, partitioned.schema[name].dataType)
    schema = StructType([partitioned.schema["row"]]).add(
        "closest", ArrayType(neighbour_type)
    )
    return _apply_cogrouped(find_nearest, partitioned, halo, schema, n_tasks)


def _apply_cogrouped(
    func: Callable,
    left_df: DataFrame,
    right_df: DataFrame,
    schema: StructType,
    n_tasks: int,
) -> DataFrame:
    """Cogroup two DataFrames by spatial partition and apply ``func`` to each cogroup."""
    # Spark passes timestamps in the session time zone but only accepts UTC in the result.
    arrow_schema = to_arrow_schema(schema)
    cogrouped = _group_by_spatial_partition(left_df, n_tasks).cogroup(
        _group_by_spatial_partition(right_df, n_tasks)
    )
    return cogrouped.applyInArrow(
        lambda left, right: func(left, right).cast(arrow_schema), schema
    )


def _group_by_spatial_partition(points: DataFrame, n_tasks: int) -> GroupedData:
    return points.repartition(n_tasks, *_PARTITION_KEYS).groupBy(*_PARTITION_KEYS)


def _places(points: pa.Table) -> np.ndarray:
    return np.stack([points[axis].to_numpy() for axis in "xy"])
