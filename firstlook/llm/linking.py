"""Link similar members within groups of any size, without materializing all pairs.

Each task builds connected components within one block of a group. Once a member joins a component,
it is not compared with that component again. The output links each member to its component's root.

A group too large for one block is hash-partitioned into several, with a few pivots replicated to
each. Members of the largest pivot component are *settled*: they are already connected, so a huge
group of near duplicates takes linear work. Every other member is then compared against every
block, so no link is missed.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firstlook.llm.arrays import group_batches_by_key
from firstlook.operators.reshape import aggregate
from firstlook.operators.skew import join_group_stats
from firstlook.storage.scratch import checkpoint, checkpoint_and_measure

# Takes a block's payloads and returns a predicate that compares one row against other rows.
Comparison = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

_NUM_PIVOTS = 8
_BLOCK_KEYS = ["group_id", "block", "other_block"]


def link_within_groups(
    members: DataFrame, payloads: DataFrame, comparison: Comparison, block_weight: int
) -> DataFrame:
    """Return links (``node``, ``root``) with the same connectivity as all similar pairs in groups.

    ``members`` has ``group_id``, ``id`` and ``weight``, and should be cheap to read repeatedly.
    ``payloads`` maps each ``id`` to the ``payload`` to compare. Each block has a total weight of
    about ``block_weight``, and a task holds at most two blocks at a time.
    """
    plans, metrics = checkpoint_and_measure(
        _plan_blocks(members, block_weight), n_split="count_if(blocks > 1)"
    )
    planned_members = checkpoint(
        join_group_stats(members, plans, ["group_id"]).selectExpr(
            "group_id",
            "id",
            "weight",
            "blocks",
            "array_contains(pivots, id) AS is_pivot",
        )
    )
    blocks_expr = (
        f"if(is_pivot, sequence(0L, blocks - 1), array({_hash_bucket_expr('blocks')}))"
    )
    assignments = planned_members.selectExpr(
        "group_id",
        "id",
        f"explode({blocks_expr}) AS block",
        "0L AS other_block",
        "is_pivot",
        "FALSE AS is_settled",
    )
    links = _link_blocks(assignments, payloads, comparison)
    if metrics["n_split"]:
        links = checkpoint(links)
        split_links = join_group_stats(
            links, plans.filter("blocks > 1").select("group_id"), ["group_id"]
        )
        pair_assignments = _pair_blocks(
            planned_members.filter("blocks > 1"), split_links, block_weight
        )
        links = links.unionByName(_link_blocks(pair_assignments, payloads, comparison))
    return links.selectExpr("greatest(node, root) AS node", "least(node, root) AS root")


def _plan_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Return each multi-member group's number of ``blocks``, and its ``pivots`` if it is split."""
    pivots_expr = ", ".join(
        f"min_by(id, xxhash64(id, {seed}))" for seed in range(_NUM_PIVOTS)
    )
    group_stats = aggregate(
        members,
        ["group_id"],
        "count(*) AS size",
        f"ceil(sum(weight) / {block_weight}) AS blocks",
        f"array({pivots_expr}) AS pivots",
    )
    return group_stats.filter("size > 1").selectExpr(
        "group_id", "blocks", "if(blocks > 1, pivots, array()) AS pivots"
    )


def _pair_blocks(members: DataFrame, links: DataFrame, block_weight: int) -> DataFrame:
    """Rebucket split groups, unsettled members first, and pair unsettled blocks with all blocks."""
    component_sizes = aggregate(links, ["group_id", "root"], "count(*) AS size")
    largest_components = aggregate(
        component_sizes, ["group_id"], "max_by(root, struct(size, root)) AS root"
    )
    settled = join_group_stats(
        links, largest_components, ["group_id", "root"]
    ).selectExpr("group_id", "explode(array(node, root)) AS id", "TRUE AS is_settled")
    flagged = checkpoint(
        members.join(settled.distinct(), ["group_id", "id"], "left").fillna(False)
    )
    plans = aggregate(
        flagged,
        ["group_id"],
        f"ceil(sum(if(is_settled, 0, weight)) / {block_weight}) AS open_blocks",
        f"ceil(sum(if(is_settled, weight, 0)) / {block_weight}) AS settled_blocks",
    )
    block_expr = f"if(is_settled, open_blocks + {_hash_bucket_expr('settled_blocks')}, {_hash_bucket_expr('open_blocks')})"
    partners_expr = "sequence(0L, open_blocks + if(is_settled, 0, settled_blocks) - 1)"
    return (
        join_group_stats(flagged, plans.filter("open_blocks > 0"), ["group_id"])
        .selectExpr("*", f"{block_expr} AS own", f"explode({partners_expr}) AS partner")
        .selectExpr(
            "group_id",
            "id",
            "least(own, partner) AS block",
            "greatest(own, partner) AS other_block",
            "is_pivot",
            "is_settled",
        )
    )


def _hash_bucket_expr(n_buckets_col: str) -> str:
    return f"pmod(xxhash64(group_id, id), {n_buckets_col})"


def _link_blocks(
    dealt: DataFrame, payloads: DataFrame, comparison: Comparison
) -> DataFrame:
    return (
        join_group_stats(payloads, dealt, ["id"])
        .repartition(*_BLOCK_KEYS)
        .sortWithinPartitions(*_BLOCK_KEYS)
        .mapInArrow(
            partial(_link_similar_members, comparison),
            "group_id bigint, node bigint, root bigint",
        )
    )


def _link_similar_members(
    comparison: Comparison, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    links = []
    for block in group_batches_by_key(batches, _BLOCK_KEYS):
        ids, group_id = block["id"].to_pylist(), block["group_id"][0].as_py()
        is_pivot = block["is_pivot"].to_pylist()
        is_settled = block["is_settled"].to_numpy(zero_copy_only=False)
        for component in _find_components(comparison(block["payload"]), is_settled):
            # Prefer a pivot as the root so that a component can be matched across blocks.
            _, root = min((not is_pivot[row], ids[row]) for row in component)
            links += [
                (group_id, ids[row], root) for row in component if ids[row] != root
            ]
        if len(links) >= 100_000:
            yield _links_to_batch(links)
            links = []
    if links:
        yield _links_to_batch(links)


def _find_components(
    is_similar: Callable[[int, np.ndarray], np.ndarray], is_settled: np.ndarray
) -> Iterator[list[int]]:
    """Yield the row indices of each connected component. Settled rows start as one component."""
    component = np.flatnonzero(is_settled).tolist()
    unvisited = np.flatnonzero(~is_settled)
    while len(unvisited):
        if not component:
            component = [int(unvisited[0])]
            unvisited = unvisited[1:]
        for row in component:
            if not len(unvisited):
                break
            is_match = is_similar(row, unvisited)
            component += unvisited[is_match].tolist()
            unvisited = unvisited[~is_match]
        yield component
        component = []


def _links_to_batch(links: list[tuple[int, int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(links, np.int64).T), ["group_id", "node", "root"]
    )
