import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from firstlook.operators import rows, scalars, series, summary
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture
def counts(table):
    return table("`new.deaths` double", [(-1,), (0,), (2,), (None,), (math.nan,)])


def test_drop_where_keeps_rows_with_null_predicate(counts):
    assert collect_rows(rows.drop_where(counts, "`new.deaths` < 0")) == [
        (0,),
        (2,),
        (None,),
        (None,),
    ]
    is_positive = F.col("`new.deaths`") > 0
    assert collect_rows(rows.drop_where(counts, is_positive)) == [
        (-1,),
        (0,),
        (None,),
        (None,),
    ]


def test_equal_and_not_equal_filters_are_complementary(counts):
    assert collect_rows(rows.filter_equals(counts, "new.deaths", 0)) == [(0,)]
    assert collect_rows(rows.filter_not_equal(counts, "new.deaths", 0)) == [
        (-1,),
        (2,),
        (None,),
        (None,),
    ]


def test_date_filter_matches_only_midnight_in_timestamp_column(table):
    df = table(
        "at timestamp_ntz", [(datetime(2020, 7, 20),), (datetime(2020, 7, 20, 1),)]
    )
    assert collect_rows(rows.filter_on_date(df, "at", "2020-07-20")) == [
        (datetime(2020, 7, 20),)
    ]


def test_global_min_and_max_include_ties_and_skip_missing_values(table):
    months = table(
        "month bigint, n double",
        [(1, 272), (2, 831), (3, 272), (4, math.nan), (5, 300)],
    )
    expected = [("min", 1, 272), ("min", 3, 272), ("max", 2, 831)]
    assert_same_rows(rows.rows_at_extreme(months, "n"), expected)


def test_first_occurrence_can_differ_from_smallest_nonzero(table):
    days = table("day bigint, n bigint", [(1, 0), (2, 3), (3, 1)])
    assert collect_rows(series.first_occurrence(days, [], "day", {"n": "onset"})) == [
        (3, 2)
    ]
    assert collect_rows(rows.smallest_nonzero(days, "n", ["day"])) == [(3, 1)]
    assert collect_rows(rows.smallest_nonzero(days.filter("n = 0"), "n", ["day"])) == []


def test_null_markers_require_exact_match(table):
    df = table(
        "text string, x float", [("NA", math.nan), ("", 0), (" NA", 1), ("Null", None)]
    )
    normalized_df = scalars.normalize_missing(df)
    assert collect_rows(normalized_df) == [
        (None, None),
        (None, 0),
        (" NA", 1),
        ("Null", None),
    ]
    assert collect_rows(scalars.normalize_missing(normalized_df)) == collect_rows(
        normalized_df
    )
    assert normalized_df.schema == df.schema


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("text", "pattern"),
    [("2020-13-01", None), ("2020-1-5", None), ("31/02/2020", "dd/MM/yyyy")],
)
def test_parse_dates_raises_on_invalid_input(table, setting, ansi, text, pattern):
    setting("spark.sql.ansi.enabled", ansi)
    with pytest.raises(Exception, match=f"not a day written as .*{text}"):
        scalars.parse_dates(table("day string", [(text,)]), "day", pattern).collect()


def test_parse_dates_accepts_custom_pattern_and_is_idempotent(table):
    parsed_df = scalars.parse_dates(
        table("day string", [("29/02/2020",), (None,)]), "day", "dd/MM/yyyy"
    )
    assert collect_rows(scalars.parse_dates(parsed_df, "day")) == [
        (date(2020, 2, 29),),
        (None,),
    ]


def test_days_between_timestamps_are_rounded_down(table):
    night = datetime(2020, 1, 1, 23)
    morning = datetime(2020, 1, 2, 1)
    df = table("a timestamp_ntz, b timestamp_ntz", [(night, morning), (morning, night)])
    assert collect_rows(scalars.days_between(df, "a", "b").select("days")) == [
        (0,),
        (-1,),
    ]


def test_round_numeric_rounds_half_to_even_and_preserves_other_columns(table):
    df = table(
        "x double, n bigint, s string",
        [(x, 15, "a") for x in (0.25, 0.35, -0.75, math.nan)],
    )
    assert collect_rows(scalars.round_numeric(df, 1)) == [
        (x, 15, "a") for x in (0.2, 0.4, -0.8, None)
    ]


def test_filters_are_pushed_down_and_treat_nan_as_null(spark, data_dirs, counts):
    panel = spark.read.parquet(f"{data_dirs['sample']}/epidemic_days.parquet")
    deaths_filter = "GreaterThan(new_deaths,100.0)"
    for result_df, pushed_filter in (
        (rows.filter_project(panel, ["new_deaths > 100"], ["location"]), deaths_filter),
        (summary.filtered_count(panel, F.col("new_deaths") > 100), deaths_filter),
        (rows.filter_not_equal(panel, "iso_code", "X"), "Not(EqualTo(iso_code,X))"),
        (rows.drop_where(panel, "iso_code < 'B'"), "GreaterThanOrEqual(iso_code,B)"),
    ):
        assert pushed_filter in get_physical_plan(result_df)
    assert collect_rows(rows.filter_rows(counts, "`new.deaths` > 0")) == [(2,)]
    assert collect_rows(rows.filter_rows(counts, "`new.deaths` IS NULL")) == [
        (None,),
        (None,),
    ]


def test_mixed_timestamp_formats_preserve_time_of_day(table):
    # A DST transition skips the first hour of this date in the session time zone.
    cases = {
        "2018-11-04": datetime(2018, 11, 4),
        "2018-11-04 00:05": datetime(2018, 11, 4, 0, 5),
        "2018-11-04 23:05:30": datetime(2018, 11, 4, 23, 5, 30),
        "2018-11-04T00:05:30.250001": datetime(2018, 11, 4, 0, 5, 30, 250001),
        None: None,
    }
    parsed_df = scalars.parse_timestamps(
        table("at string", [(text,) for text in cases]), "at"
    )
    assert collect_rows(parsed_df) == [(timestamp,) for timestamp in cases.values()]


@pytest.mark.parametrize(
    "text", ["2020-06-31", "2020-07-21 25:00", "2020-07-21 09:05Z", "", "2020"]
)
def test_parse_timestamps_raises_on_invalid_input(table, text):
    with pytest.raises(Exception, match="not a date or time"):
        scalars.parse_timestamps(table("at string", [(text,)]), "at").collect()
