"""Exact top-k inner product search over a forest of M-trees.

Vectors are hash-partitioned into shards of bounded size, with one tree per shard. Queries are sent
to the trees in blocks of bounded size, so neither side is broadcast or has to fit in memory.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firstlook.functions.sql import Descending
from firstlook.llm.arrays import group_batches_by_key
from firstlook.llm.mtree import MTree, TopKSearch
from firstlook.operators.ordering import head_rows
from firstlook.operators.reshape import aggregate
from firstlook.storage.scratch import checkpoint_and_measure

VECTORS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 16384


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise each ``embedding`` component ``x`` to ``floor(scale * x)``.

    Returns ``vec_id`` and ``vector``. Rows are dropped if the id or embedding is null, or if any
    component is null, non-finite or overflows 64 bits after scaling.
    """
    in_range_expr = f"coalesce(abs({scale} * double(x)) < {float(2**63)}D, FALSE)"
    return embeddings.filter(
        f"vec_id IS NOT NULL AND forall(embedding, x -> {in_range_expr})"
    ).selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({scale} * double(x))) AS vector",
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    vectors_per_shard: int = VECTORS_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must have the schema returned by :func:`quantise`. Scores are exact, ties go to the
    smaller id, and a query never matches its own id. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. The result is empty if
    either input is empty.
    """
    vectors, n_shards = _assign_hash_buckets(vectors, vectors_per_shard, "shard")
    queries, n_blocks = _assign_hash_buckets(queries, queries_per_block, "block")
    shards = _repartition_by_group(vectors, n_shards, "shard")
    trees = shards.mapInArrow(_build_trees, "shard bigint, tree binary")
    tiles = trees.selectExpr(
        "*", f"explode(sequence(0L, {n_blocks - 1})) AS block"
    ).unionByName(
        queries.selectExpr("*", f"explode(sequence(0L, {n_shards - 1})) AS shard"),
        allowMissingColumns=True,
    )
    hits = _repartition_by_group(
        tiles, n_shards * n_blocks, "shard", "block"
    ).mapInArrow(
        partial(_search_tiles, k), "query_id bigint, vec_id bigint, score bigint"
    )
    ranked = head_rows(hits, [Descending("score"), "vec_id"], k, ["query_id"], first=1)
    return ranked.selectExpr("query_id", "int(position) AS rank", "vec_id", "score")


def _assign_hash_buckets(
    vectors: DataFrame, bucket_size: int, bucket_col: str
) -> tuple[DataFrame, int]:
    """Deduplicate by id and assign rows to buckets of about ``bucket_size``.

    Hashing the id spreads identical vectors across buckets. Also returns the number of buckets.
    """
    deduplicated, metrics = checkpoint_and_measure(
        aggregate(vectors, ["vec_id"], "min(vector) AS vector"), rows="count(*)"
    )
    n_buckets = metrics["rows"] // bucket_size + 1
    return (
        deduplicated.selectExpr(
            "*", f"pmod(xxhash64(vec_id), {n_buckets}) AS {bucket_col}"
        ),
        n_buckets,
    )


def _repartition_by_group(df: DataFrame, n_groups: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` and sort within partitions.

    Groups are small but compute-heavy, so the partition count is based on groups, not bytes.
    """
    max_partitions = 4 * df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        min(2 * n_groups, max_partitions), *keys
    ).sortWithinPartitions(*keys)


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in group_batches_by_key(batches, ["shard"]):
        tree = MTree.build(shard["vec_id"].to_numpy(), _to_matrix(shard["vector"]))
        yield pa.record_batch({"shard": shard["shard"][:1], "tree": [tree.to_bytes()]})


def _search_tiles(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in group_batches_by_key(batches, ["shard", "block"]):
        queries = tile.select(["vec_id", "vector"]).drop_null()
        for tree in tile["tree"].drop_null() if len(queries) else []:
            search = TopKSearch(MTree.from_bytes(tree.as_py()), k)
            hits = search.run(
                queries["vec_id"].to_numpy(), _to_matrix(queries["vector"])
            )
            yield pa.record_batch(list(hits), ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
