import math

import pytest

from firstlook.functions.sql import Descending
from firstlook.operators import ordering, skew
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows


@pytest.mark.parametrize(
    ("ascending", "ids"), [(True, [3, 1, 5, 2, 4]), (False, [1, 5, 3, 2, 4])]
)
def test_missing_values_sort_last_in_both_directions(table, ascending, ids):
    prices = table(
        "id bigint, price double", [(5, 2), (4, None), (3, 1), (2, math.nan), (1, 2)]
    )
    sorted_df = ordering.sort_rows(prices, "price", ["id"], ascending)
    assert collect_rows(sorted_df.select("position", "id")) == list(enumerate(ids))


def test_duplicates_span_partitions_and_get_unique_row_numbers(spark):
    skewed_df = spark.range(0, 6000, 1, 12).selectExpr("if(id % 10 = 0, id, 7) AS key")
    numbered = collect_rows(
        ordering.number_rows(skewed_df, ["key"]).selectExpr("*", "spark_partition_id()")
    )
    keys, positions, partitions = zip(*numbered)
    assert list(keys) == sorted(keys)
    assert positions == tuple(range(6000))
    assert max(map(partitions.count, set(partitions))) < 3000


def test_row_index_is_stable_after_filter_and_repartition(spark):
    indexed_df = ordering.row_index(
        spark.range(100).repartition(7), [Descending("id")], "id % 2 = 1"
    )
    filtered_df = indexed_df.repartition(2).filter("id < 4")
    assert_same_rows(filtered_df, [(2, 97, 48), (0, 99, 49)])
    assert_same_rows(
        indexed_df.filter("id = 98").union(filtered_df),
        [(98, 1, 0), (2, 97, 48), (0, 99, 49)],
    )


@pytest.mark.parametrize("top_k_labels", [ordering.TOP_K_LABELS, 1])
def test_label_lookup_is_independent_of_top_k_threshold(
    spark, monkeypatch, top_k_labels
):
    monkeypatch.setattr(ordering, "TOP_K_LABELS", top_k_labels)
    result_df = ordering.lookup_by_label(
        spark.range(50), [Descending("id")], [0, 48, 50, -1]
    )
    assert_same_rows(result_df, [(0, 49), (48, 1)])


def test_top_k_limits_each_partition_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id", "id % 2 AS half")
    assert "TakeOrderedAndProject" in get_physical_plan(
        ordering.top_k(df, "half", 3, ["id"])
    )
    assert "row_number(), 3, Partial" in get_physical_plan(
        ordering.top_k(df, "id", 3, [], by=["half"])
    )


@pytest.mark.parametrize("hot_key_rows", [skew.HOT_KEY_ROWS, 50])
def test_sequence_rows_is_independent_of_hot_key_threshold(
    table, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
    sizes = {"hot": 200, "warm": 60, "cold": 3, "single": 1}
    rows = [(key, 10 * i) for key, size in sizes.items() for i in reversed(range(size))]
    sequenced_df = ordering.sequence_rows(
        table("key string, at bigint", rows), ["key"], ["at"], "at"
    )
    expected = [
        (key, at, at // 10 + 1, at + 10 if at // 10 + 1 < sizes[key] else None)
        for key, at in rows
    ]
    assert_same_rows(sequenced_df, expected)


def test_join_spreads_hot_key_across_partitions_when_stats_exceed_broadcast_limit(
    spark, monkeypatch, setting
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(0, 900, 1, 8).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = skew.join_group_stats(
        df, spark.range(800).selectExpr("id AS key", "-id AS figure"), ["key"], "left"
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(
        joined_df,
        [(key, id_, -key if key < 800 else None) for id_, key in collect_rows(df)],
    )
    key_partitions = collect_rows(joined_df.selectExpr("key", "spark_partition_id()"))
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 1


def test_small_group_stats_are_broadcast(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "BroadcastHashJoin" in get_physical_plan(
        skew.join_group_stats(spark.range(100), spark.range(3), ["id"])
    )
