import math
from decimal import Decimal

import pytest

from firstlook.analyses import crime
from firstlook.operators import (
    cleaning,
    groups,
    profile,
    series,
    sketches,
    skew,
    summary,
)
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows


def test_profile_supports_mixed_types_and_special_column_names(table):
    mixed_df = table(
        "`Adj Close` float, `a.b` array<int>, n decimal(5,2), s struct<x:int>",
        [
            (math.nan, [1], Decimal("1.5"), None),
            (None, None, Decimal("2.5"), {"x": None}),
        ],
    )
    profile_df = profile.table_profile(mixed_df).select(
        "column_name", "data_type", "n_missing", "missing_rank"
    )
    assert collect_rows(profile_df) == [
        ("Adj Close", "float", 2, 1),
        ("a.b", "array<int>", 1, 2),
        ("s", "struct<x:int>", 1, 3),
        ("n", "decimal(5,2)", 0, 4),
    ]
    assert_same_rows(
        summary.describe_numeric(mixed_df),
        [
            ("Adj Close", 0, *[None] * 7),
            ("n", 2, 2, math.sqrt(0.5), 1.5, 1.75, 2, 2.25, 2.5),
        ],
    )


def test_approx_distinct_counts_supports_nested_types(spark):
    nested_df = spark.range(6).selectExpr(
        "map('k', id % 2) AS m", "if(id < 3, array(id), NULL) AS a"
    )
    assert collect_rows(sketches.approx_distinct_counts(nested_df)) == [
        ("m", 6, 2),
        ("a", 3, 3),
    ]


def test_profile_scans_wide_table_once(spark, data_dirs):
    monthly_df = spark.read.parquet(f"{data_dirs['sample']}/crime_months.parquet")
    assert get_physical_plan(profile.table_profile(monthly_df)).count("ReadSchema") == 1


def test_missing_value_bitmasks_support_more_than_64_columns(spark):
    columns = [f"c{index}" for index in range(70)]
    null_conditions = {"c0": "id = 0", "c62": "id < 2", "c69": "id BETWEEN 1 AND 2"}
    wide_df = spark.range(12).selectExpr(
        "1L AS area_id",
        "2000L AS vano",
        "id + 1 AS mes",
        *(
            f"if({null_conditions.get(name, 'FALSE')}, NULL, 1L) AS {name}"
            for name in columns
        ),
    )
    patterns_df = profile.missing_patterns(wide_df).select("pattern", "n_rows")
    assert_same_rows(patterns_df, [("c0,c62", 1), ("c62,c69", 1), ("c69", 1), ("", 9)])
    periods_df = crime.find_missing_periods(wide_df, columns).select(
        "column_name", "n_months", "kind"
    )
    assert_same_rows(
        periods_df, [("c0", 1, "leading"), ("c62", 2, "leading"), ("c69", 2, "inner")]
    )
    incomplete_df = crime.compute_seasonality(wide_df, columns).filter(
        "mes = 12 AND n_years = 0"
    )
    assert_same_rows(
        incomplete_df.select("column_name"), [(name,) for name in null_conditions]
    )


def test_value_shares_counts_null_keys_only_in_total(table):
    rooms_df = table("room string", [("a",), ("a",), ("b",), (None,)])
    assert_same_rows(
        groups.value_shares(rooms_df, "room"), [("a", 2, 0.5), ("b", 1, 0.25)]
    )


def test_all_missing_column_has_zero_sum_and_null_mean(table):
    sparse_df = table("x double, y double", [(None, 0.125), (math.nan, math.nan)])
    assert collect_rows(summary.filtered_sum(sparse_df, "x", "TRUE")) == [(0,)]
    assert collect_rows(summary.column_means(sparse_df, ["x", "y"], digits=2)) == [
        ("x", 0, None),
        ("y", 1, 0.12),
    ]


def test_ratio_of_means_ignores_nulls_per_column(table):
    monthly_df = table(
        "found bigint, a bigint, b bigint",
        [(1, 1, None), (None, 1, 2), (None, 2, None)],
    )
    assert collect_rows(summary.ratio_of_means(monthly_df, "found", ["a", "b"])) == [
        (1.333, 2, 1, 30.0)
    ]


def test_ratio_of_means_preserves_fractional_values(table):
    monthly_df = table(
        "found double, a double, b decimal(3, 1)", [(0.4, 1.4, Decimal("1.4"))] * 2
    )
    assert collect_rows(summary.ratio_of_means(monthly_df, "found", ["a", "b"])) == [
        (1.4, 1.4, 0.4, 14.29)
    ]


def test_value_shares_sorts_descending_and_group_mean_sorts_by_key(spark):
    df = spark.range(100).selectExpr("id", "int(sqrt(id)) AS key").repartition(3)
    assert [row[0] for row in collect_rows(groups.value_shares(df, "key"))] == list(
        range(9, -1, -1)
    )
    assert [
        row[0] for row in collect_rows(groups.group_mean(df, ["key"], ["id"]))
    ] == list(range(10))


def test_hot_key_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 200)
    df = spark.range(0, 2000, 1, 4).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key", "1L AS n"
    )
    for result_df, expected in (
        (series.share_of_group(df, "n", ["key"]).select("key", "pct"), [0.1] * 1000),
        (
            series.series_position(df, ["key"], ["id"]).select("key", "position"),
            range(1000),
        ),
    ):
        hot_key_rows = [
            row
            for row in collect_rows(result_df.selectExpr("*", "spark_partition_id()"))
            if not row[0]
        ]
        assert sorted(value for _, value, _ in hot_key_rows) == list(expected)
        assert len({partition_id for *_, partition_id in hot_key_rows}) > 1


def test_share_of_group_rounds_half_to_even(table):
    monthly_df = table("year bigint, n bigint", [(1, 1), (1, 31), (1, None), (2, 0)])
    expected = [(1, 1, 32, 3.12), (1, 31, 32, 96.88), (1, None, 32, 0), (2, 0, 0, None)]
    assert_same_rows(series.share_of_group(monthly_df, "n", ["year"]), expected)


@pytest.mark.parametrize(("strategy", "fill"), [("mean", 4), ("median", 2.5)])
def test_imputes_missing_values_except_in_all_null_columns(table, strategy, fill):
    sparse_df = table(
        "x double, y bigint", [(x, None) for x in (1, 2, 3, 10, None, math.nan)]
    )
    imputed_df = cleaning.impute_missing(sparse_df, ["x", "y"], strategy)
    assert collect_rows(imputed_df) == [(x, None) for x in (1, 2, 3, 10, fill, fill)]


def test_drop_sparse_columns_keeps_exactly_half_missing_column(table):
    sparse_df = table(
        "none bigint, half double, zero bigint", [(None, 1, 0), (None, math.nan, 0)]
    )
    pruned_df, decisions_df = cleaning.drop_sparse_columns(sparse_df)
    assert pruned_df.columns == ["half", "zero"]
    assert_same_rows(
        decisions_df,
        [
            ("none", 2, 1, False, None),
            ("half", 1, 0.5, True, 0),
            ("zero", 0, 0, True, 1),
        ],
    )
