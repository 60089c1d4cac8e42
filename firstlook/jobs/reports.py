"""Report jobs: generic table profiling and analyses of raw CSV datasets."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlook.analyses import crime, epidemic, shares
from firstlook.concurrency import run_concurrently
from firstlook.functions.sql import item_at, literal, quote
from firstlook.jobs.loading import RECORD_ORDER, load
from firstlook.operators import charts, groups, profile, sketches, summary
from firstlook.operators.correlation import correlation_matrix
from firstlook.operators.ordering import head_rows, top_k
from firstlook.operators.reshape import aggregate, numeric_columns, union_all
from firstlook.operators.rows import filter_on_date, latest_snapshot
from firstlook.operators.scalars import round_numeric
from firstlook.operators.skew import join_group_stats
from firstlook.sources import schemas
from firstlook.sources.csv_scan import scan_csv
from firstlook.sources.file_names import skipped_files
from firstlook.storage.output import OutputTransaction, Output
from firstlook.storage.scratch import checkpoint


def profile_report(table: DataFrame, output_folder: str) -> Output:
    """Profile any table based on its schema.

    Publishes ``columns``, ``missing_patterns`` and ``distinct_counts``, plus ``numeric_summary``
    and ``histograms`` if the table has numeric columns.
    """
    builders = {
        "columns": lambda: profile.table_profile(table),
        "missing_patterns": lambda: profile.missing_patterns(table),
        "distinct_counts": lambda: sketches.approx_distinct_counts(table),
    }
    output = Output(table.sparkSession, output_folder)
    with output.draft() as draft:
        if numeric_columns(table):
            derived = {
                "numeric_summary": _build_numeric_summary,
                "histograms": lambda stats: charts.histogram_all(
                    table, statistics=stats
                ),
            }
            _write_tables(
                draft, lambda: summary.column_statistics(table), derived, builders
            )
        else:
            draft.replace_all(builders)
    return output


def csv_report(spark: SparkSession, input_path: str, output_folder: str) -> Output:
    """Profile a CSV file or folder of any size, inferring the schema.

    ``report`` has one row per column with its inferred type and missing count, plus the mean,
    standard deviation, min and max of numeric columns or the total length of string columns. Also
    publishes the typed rows as ``records``, a ``first_rows`` preview, and a ``numeric_summary``
    that is empty if there are no numeric columns.
    """
    order_by = ["_file_name", "_record_no"]
    output = Output(spark, output_folder)
    with output.draft() as draft:
        draft.notes["skipped_files"] = skipped_files(spark, input_path)
        draft.replace(
            "records",
            scan_csv(spark, input_path, origin=order_by[0], record_no=order_by[1]),
        )
        records = draft.read("records")
        table = records.drop(*order_by)

        def compute_statistics() -> DataFrame:
            if numeric_columns(table):
                return summary.column_statistics(table)
            return summary.column_statistics(spark.range(0)).limit(0)

        derived = {
            "numeric_summary": _build_numeric_summary,
            "report": partial(_build_column_report, table),
        }
        independent = {"first_rows": lambda: records.orderBy(*order_by).limit(5)}
        _write_tables(draft, compute_statistics, derived, independent)
    return output


def listings_report(
    spark: SparkSession, input_folder: str, output_folder: str
) -> Output:
    """Analyse rentals: size, missing values, means, room types, boroughs and neighbourhood prices.

    ``report`` holds the key metrics as section, item and value. The other tables hold the loaded
    and rejected records, a preview, summaries, and chart data.
    """
    output = Output(spark, output_folder)
    with output.draft() as draft:
        load(draft, "listings", input_folder, schemas.LISTING_FILES)
        records = draft.read("listings")
        listings = records.drop(*RECORD_ORDER)
        independent = {
            "correlations": lambda: correlation_matrix(
                listings, schemas.LISTING_MEASURES
            ),
            "columns": lambda: profile.table_profile(listings),
            "first_rows": lambda: head_rows(records, RECORD_ORDER),
        }
        stats, top_neighbourhoods, room_stats, _ = run_concurrently(
            spark,
            lambda: summary.column_statistics(listings),
            lambda: checkpoint(
                groups.top_groups_by_mean(listings, "neighbourhood", "price")
            ),
            lambda: checkpoint(_aggregate_rooms_by_borough(listings)),
            lambda: draft.replace_all(independent),
        )
        most_expensive = top_neighbourhoods.selectExpr(
            "min_by(neighbourhood, position)"
        ).scalar()
        draft.replace_all(
            {
                "report": lambda: _build_listing_key_metrics(
                    draft.read("columns"), stats, room_stats, top_neighbourhoods
                ),
                "histograms": lambda: charts.histogram_all(listings, statistics=stats),
                "price_map": lambda: charts.scatter_grid(
                    listings, "longitude", "latitude", "price", statistics=stats
                ),
                "numeric_summary": lambda: _build_numeric_summary(stats),
                "dearest_neighbourhood": lambda: records.filter(
                    F.col("neighbourhood") == most_expensive
                ),
            }
        )
    return output


def crime_report(spark: SparkSession, input_folder: str, output_folder: str) -> Output:
    """Analyse each area's crime file separately: completeness, recovery rate, monthly extremes.

    ``report`` has one row per file. The other tables, all broken down by file, hold the loaded and
    rejected records, a preview, summaries, and chart data.
    """
    output = Output(spark, output_folder)
    by, month_columns = ["file_name"], ["vano", "mes"]
    with output.draft() as draft:
        load(draft, "records", input_folder, schemas.CRIME_FILES, with_header_size=True)
        records = draft.read("records")
        counts = records.drop("record_no", "header_size")
        derived = {
            "numeric_summary": _build_numeric_summary,
            "homicide_histogram": lambda stats: charts.histogram(
                counts, [schemas.HOMICIDES], by=by, statistics=stats
            ),
        }
        independent = {
            "report": lambda: crime.summarize_crime_files(records),
            "transit_robberies": lambda: charts.line_series(
                records, schemas.TRANSIT_ROBBERIES, [*month_columns, "record_no"], by
            ),
            "correlations": lambda: correlation_matrix(
                counts, crime.HEATMAP_COLUMNS, by
            ),
            "columns": lambda: profile.table_profile(counts, by),
            "first_rows": lambda: _get_first_records(records.drop("header_size"), by),
        }
        _write_tables(
            draft,
            lambda: summary.column_statistics(counts, by=by),
            derived,
            independent,
        )
    return output


def epidemic_report(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    report_date: date | None = None,
) -> Output:
    """Analyse an epidemic export: most affected locations, world totals, outliers and onset dates.

    ``report`` holds the key metrics as section, item, position and value. The other tables hold
    the loaded and cleaned panels, rejected records, a preview, summaries, and chart data. Rankings
    are computed for ``report_date``, which defaults to the latest date in the export.
    """
    output = Output(spark, output_folder)
    with output.draft() as draft:
        load(
            draft,
            "panel",
            input_folder,
            schemas.EPIDEMIC_DAYS,
            key=schemas.EPIDEMIC_KEY,
        )
        records = draft.read("panel")
        panel = records.drop(*RECORD_ORDER)

        def build_report(stats: DataFrame) -> DataFrame:
            draft.replace("box_plots", epidemic.summarize_cleaning_impact(panel, stats))
            return _build_epidemic_key_metrics(
                panel, draft.read("box_plots"), report_date
            )

        derived = {
            "report": build_report,
            "numeric_summary": lambda stats: round_numeric(
                _build_numeric_summary(
                    stats.filter(F.col("column_name").isin(panel.columns))
                ),
                1,
            ),
            "histograms": lambda stats: epidemic.compute_death_histograms(panel, stats),
        }
        independent = {
            "curves": lambda: charts.log_series(
                panel, ["total_cases", "total_deaths"], ["date"], ["location"]
            ),
            "cleaned": lambda: epidemic.cleaned(panel),
            "columns": lambda: profile.table_profile(panel),
            "first_rows": lambda: head_rows(records, RECORD_ORDER),
        }
        _write_tables(
            draft,
            lambda: epidemic.compute_panel_statistics(panel),
            derived,
            independent,
        )
    return output


def share_price_report(
    spark: SparkSession, input_folder: str, output_folder: str
) -> Output:
    """Analyse daily share prices: each file's coverage, return, volatility and largest declines.

    ``report`` has one row per file. ``days`` holds the last record per file and date.
    """
    output = Output(spark, output_folder)
    with output.draft() as draft:
        load(
            draft,
            "days",
            input_folder,
            schemas.SHARE_PRICE_FILES,
            key=["file_name", "Date"],
        )
        draft.replace("report", shares.summarize_share_prices(draft.read("days")))
    return output


def _write_tables(
    draft: OutputTransaction,
    statistics: Callable[[], DataFrame],
    derived: Mapping[str, Callable[[DataFrame], DataFrame]],
    independent: Mapping[str, Callable[[], DataFrame]],
) -> None:
    """Write all tables concurrently, computing the statistics once for the ``derived`` tables."""

    def write_derived() -> None:
        stats = statistics()
        draft.replace_all(
            {name: partial(build, stats) for name, build in derived.items()}
        )

    run_concurrently(draft.spark, write_derived, lambda: draft.replace_all(independent))


def _build_numeric_summary(statistics: DataFrame) -> DataFrame:
    return statistics.drop(*summary.METADATA_COLUMNS)


def _build_column_report(table: DataFrame, statistics: DataFrame) -> DataFrame:
    count_exprs = ", ".join(
        f"struct(count({quote(name)}) AS n_present, "
        f"bigint({f'sum(length({quote(name)}))' if dtype == 'string' else 'NULL'}) AS n_chars)"
        for name, dtype in table.dtypes
    )
    column_counts = (
        table.selectExpr("count(*) AS n_records", f"array({count_exprs}) AS columns")
        .selectExpr("n_records", "posexplode(columns) AS (place, counts)")
        .selectExpr("*", f"{item_at(table.columns, 'place')} AS column_name")
    )
    return column_counts.join(statistics, "column_name", "left").selectExpr(
        "column_name",
        "bigint(place) AS position",
        f"{item_at([dtype for _, dtype in table.dtypes], 'place')} AS inferred_type",
        "counts.n_present",
        "n_records - counts.n_present AS n_missing",
        "mean",
        "std",
        "min_value",
        "max_value",
        "counts.n_chars",
    )


def _get_first_records(records: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the first records per group, sorting only the order columns instead of wide rows."""
    first_keys = head_rows(records.select(*RECORD_ORDER), RECORD_ORDER, by=by)
    return join_group_stats(records, first_keys, RECORD_ORDER).select(
        "position", *records.columns
    )


def _aggregate_rooms_by_borough(listings: DataFrame) -> DataFrame:
    agg_exprs = (
        "count(*) AS n",
        "sum(double(price)) AS total",
        "count(price) AS n_prices",
    )
    return aggregate(listings, ["room_type", "neighbourhood_group"], *agg_exprs)


def _build_listing_key_metrics(
    column_profile: DataFrame,
    statistics: DataFrame,
    room_stats: DataFrame,
    top_neighbourhoods: DataFrame,
) -> DataFrame:
    """Build the key listing metrics, reading only small materialized tables."""
    room_counts = aggregate(
        room_stats.filter("room_type IS NOT NULL"), ["room_type"], "sum(n) AS n"
    )
    borough_prices = aggregate(
        room_stats.filter("neighbourhood_group IS NOT NULL"),
        ["neighbourhood_group"],
        "try_divide(sum(total), sum(n_prices)) AS mean_price",
    )
    sections = [
        _unpivot_metrics(
            column_profile.filter("position = 0"),
            _figure("size", "'rows'", "n_rows"),
            _figure("size", "'columns'", "n_columns"),
        ),
        _unpivot_metrics(
            column_profile,
            _figure("missing_share", "column_name", "try_divide(n_missing, n_rows)"),
        ),
        _unpivot_metrics(
            statistics.filter("column_name IN ('price', 'minimum_nights')"),
            _figure("mean", "column_name", "mean"),
        ),
        _unpivot_metrics(
            room_counts.withColumn(
                "share", F.col("n") / room_stats.selectExpr("sum(n)").scalar()
            ),
            _figure("room_count", "room_type", "n"),
            _figure("room_share", "room_type", "share"),
        ),
        _unpivot_metrics(
            borough_prices,
            _figure("borough_price", "neighbourhood_group", "mean_price"),
        ),
        _unpivot_metrics(
            top_neighbourhoods,
            _figure("top_price", "neighbourhood", "mean"),
            _figure("top_rows", "neighbourhood", "n_rows"),
        ),
    ]
    return union_all(sections).drop("position")


def _build_epidemic_key_metrics(
    panel: DataFrame, box_plots: DataFrame, report_date: date | None
) -> DataFrame:
    snapshot = (
        filter_on_date(panel, "date", report_date)
        if report_date
        else latest_snapshot(panel, "date")
    )
    top_cases = top_k(snapshot, "total_cases", 6, ["location"])
    top_deaths = top_k(
        epidemic.exclude_world_totals(snapshot), "total_deaths", 5, ["location"]
    )
    world_totals = snapshot.filter(epidemic.IS_WORLD)
    sections = [
        _unpivot_metrics(
            top_cases, _figure("top_cases", "location", "total_cases", "position")
        ),
        _unpivot_metrics(
            top_deaths, _figure("top_deaths", "location", "total_deaths", "position")
        ),
        _unpivot_metrics(
            world_totals,
            _figure("world", "'total_cases'", "max(total_cases)"),
            _figure("world", "'new_cases'", "max(new_cases)"),
        ),
        _unpivot_metrics(
            box_plots.filter("stage = 'before'"),
            _figure("fences", "'lower'", "lower_fence"),
            _figure("fences", "'upper'", "upper_fence"),
        ),
        _unpivot_metrics(box_plots, _figure("rows", "stage", "n_rows")),
        _unpivot_metrics(
            epidemic.find_onset_dates(panel),
            _figure("onset_lag", "location", "lag_days"),
        ),
    ]
    return union_all(sections)


def _figure(section: str, item: str, value: str, position: str = "NULL") -> str:
    """Build the struct expression for one report metric.

    All arguments except ``section`` are SQL expressions and may be aggregates.
    """
    return (
        f"struct({literal(section)} AS section, {item} AS item, "
        f"bigint({position}) AS position, double({value}) AS value)"
    )


def _unpivot_metrics(df: DataFrame, *metric_exprs: str) -> DataFrame:
    metrics = df.selectExpr(f"array({', '.join(metric_exprs)}) AS figures")
    return metrics.selectExpr("inline_outer(figures)")
