"""Test each job's secondary output tables. Primary tables are covered by test_queries."""

import json
from datetime import date

import pytest

from firstlook.cli import main
from firstlook.sources import schemas
from firstlook.storage.output import Output
from tests.support import made_up
from tests.support.compare import assert_same_rows, collect_rows, run_sql


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that appends a temporary output directory and returns its Output."""

    def run_command(*args: str) -> Output:
        main([*args, str(tmp_path / "out")])
        output = Output(spark, str(tmp_path / "out"))
        assert sorted(json.loads(capsys.readouterr().out)["tables"]) == output.names
        return output

    return run_command


def test_rental_report(run, tmp_path):
    output = run(
        "report",
        "listings",
        made_up.write_files(tmp_path / "in", made_up.LISTING_FILES),
    )
    assert output.notes["records"] == {"total": 26, "good": 11, "bad": 15}
    assert_same_rows(
        output.read("dearest_neighbourhood").select("price"), [(700,), (4000,)]
    )
    first_ids = output.read("first_rows").select("position", "id")
    assert_same_rows(first_ids, enumerate([8, 10**18 - 1, 11, 1, 1]))
    types = output.read("columns").select("column_name", "data_type")
    assert_same_rows(types, schemas.LISTING_FILES.types.items())
    price_stats = output.read("numeric_summary").filter("column_name = 'price'")
    assert collect_rows(price_stats.select("n", "median", "max_value")) == [
        (10, 90, 4000)
    ]
    assert output.read("histograms").count() == 10 * 15
    assert output.read("correlations").count() == 6 * 6
    n_geolocated = (
        output.read("listings").dropna(subset=["longitude", "latitude"]).count()
    )
    assert (
        collect_rows(output.read("price_map").selectExpr("sum(n)"))
        == [(n_geolocated,)]
        == [(9,)]
    )


def test_crime_report_processes_each_file_independently(run, tmp_path):
    output = run(
        "report", "crime", made_up.write_files(tmp_path / "in", made_up.CRIME_FILES)
    )

    def read_for_file(table_name: str, file_name: str = "a.csv"):
        return output.read(table_name).filter(f"file_name = '{file_name}'")

    assert output.notes["records"] == {"total": 14, "good": 11, "bad": 3}
    robberies = read_for_file("transit_robberies").select("position", "value")
    assert_same_rows(robberies, enumerate([5, 4, 6, 7, None, 8]))
    assert_same_rows(
        read_for_file("homicide_histogram").filter("n > 0").select("bin", "n"),
        [(0, 3), (9, 2)],
    )
    assert_same_rows(
        read_for_file("first_rows", "b.csv").select("position", "mes"), [(0, 1), (1, 2)]
    )
    column_profile = read_for_file("columns", "b.csv").filter(
        "column_name = 'dano_publico'"
    )
    assert collect_rows(column_profile.select("data_type", "missing_pct")) == [
        ("bigint", 50)
    ]
    homicide_stats = read_for_file("numeric_summary").filter(
        "column_name = 'hom_doloso'"
    )
    assert collect_rows(
        homicide_stats.select("n", "min_value", "median", "max_value")
    ) == [(5, 272, 300, 831)]
    assert read_for_file("correlations").count() == 5 * 5


def test_epidemic_report_defaults_to_the_latest_date(run, tmp_path):
    output = run(
        "report",
        "epidemic",
        made_up.write_files(tmp_path / "in", made_up.EPIDEMIC_FILES),
    )
    world = output.read("report").filter("section = 'world'").select("item", "value")
    assert_same_rows(world, [("total_cases", 900), ("new_cases", 9)])
    assert output.notes["records"] == {"total": 13, "good": 10, "bad": 3}
    assert output.read("cleaned").columns == schemas.EPIDEMIC_DAYS.columns
    assert (output.read("panel").count(), output.read("cleaned").count()) == (8, 7)
    assert_same_rows(
        output.read("box_plots").select("stage", "n_rows"),
        [("before", 8), ("after", 7)],
    )
    lower_bounds = (
        output.read("histograms").filter("bin = 0").select("column_name", "lo")
    )
    assert_same_rows(lower_bounds, [("new_deaths", -4), ("new_deaths_clean", 0)])
    death_stats = output.read("numeric_summary").filter("column_name = 'total_deaths'")
    assert collect_rows(death_stats.select("mean")) == [(17.7,)]
    curve_start = (
        output.read("curves").filter("position = 1").select("date", "log_total_cases")
    )
    assert collect_rows(curve_start) == [(date(2020, 2, 27), 0)]
    assert {
        file.name: file.read_bytes().decode() for file in (tmp_path / "in").iterdir()
    } == (made_up.EPIDEMIC_FILES)


def test_any_csv_folder_can_be_profiled(run, tmp_path):
    output = run(
        "profile",
        "--csv",
        made_up.write_files(tmp_path / "in", made_up.SHARE_PRICE_FILES),
    )
    close_stats = output.read("numeric_summary").filter("column_name = 'Adj Close'")
    assert collect_rows(close_stats.select("n", "mean")) == [(2, 3.1)]
    assert output.read("columns").count() == 8


def test_csv_report_infers_schema_of_single_file(run, tmp_path):
    made_up.write_files(
        tmp_path, {"one.csv": 'n,x,note\n+3,5e-01,"a\né"\nNULL,.25,None\n-1,,\n'}
    )
    output = run("report", "csv", str(tmp_path / "one.csv"))
    assert_same_rows(
        output.read("report"),
        [
            ("n", 0, "bigint", 2, 1, 1, 8**0.5, -1, 3, None),
            ("x", 1, "double", 2, 1, 0.375, 32**-0.5, 0.25, 0.5, None),
            ("note", 2, "string", 1, 2, None, None, None, None, 3),
        ],
    )
    assert collect_rows(output.read("first_rows").select("n")) == [(3,), (None,), (-1,)]
    assert_same_rows(output.read("numeric_summary").select("q1"), [(0,), (0.3125,)])
    made_up.write_files(tmp_path, {"one.csv": "note\nno numbers\n"})
    rerun = run("report", "csv", str(tmp_path / "one.csv"))
    assert (rerun.read("report").count(), rerun.read("numeric_summary").count()) == (
        1,
        0,
    )


def test_tidy_reports_row_counts_and_is_idempotent(run, data_dirs):
    output = run("tidy", f"{data_dirs['awkward']}/listings.parquet")
    cleaned_df = output.read("cleaned")
    counts = output.notes["rows"]
    assert (
        cleaned_df.columns
        == output.read("rejected").columns
        == schemas.LISTINGS.columns
    )
    assert (counts["total"], counts["copies"]) == (633, 230) and counts["rejected"] > 0
    rerun = run("tidy", *output.paths("cleaned"))
    assert collect_rows(
        rerun.read("audit").select("status", "n_copies").distinct()
    ) == [("kept", 1)]
    assert_same_rows(
        rerun.read("cleaned").fillna(-1), collect_rows(cleaned_df.fillna(-1))
    )


def test_clean_drops_only_rows_with_negative_deaths(run, data_dirs):
    output = run("clean", f"{data_dirs['awkward']}/epidemic_days.parquet")
    expected_sql = (
        "SELECT location, date FROM epidemic_days WHERE (new_deaths < 0) IS NOT TRUE"
    )
    assert output.read("cleaned").columns == schemas.EPIDEMIC_DAYS.columns
    assert_same_rows(
        output.read("cleaned").select("location", "date"),
        collect_rows(run_sql(expected_sql, data_dirs["awkward"])),
    )


def test_prune_preserves_row_count_and_column_order(run, spark, data_dirs):
    source = f"{data_dirs['awkward']}/crime_months.parquet"
    output = run("prune", source)
    retained_columns = (
        output.read("decisions")
        .filter("kept")
        .orderBy("new_position")
        .select("column_name")
    )
    assert output.read("pruned").columns == [
        name for [name] in collect_rows(retained_columns)
    ]
    assert "roubo_taxi" not in output.read("pruned").columns
    assert output.read("pruned").count() == spark.read.parquet(source).count()


def test_queries_can_be_listed_run_and_shown(run, data_dirs, capsys):
    main(["queries"])
    assert (
        "table_shape: Count each table's rows and columns." in capsys.readouterr().out
    )
    output = run("query", "table_shape", data_dirs["empty"], "--output")
    main(["show", output.folder, "table_shape"])
    assert "crime_months |0     |57" in capsys.readouterr().out
