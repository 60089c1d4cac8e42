"""Test that merge and streaming results are independent of batching, arrival order and restarts."""

import os
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firstlook.analyses.revisions import build_revision_history
from firstlook.catalog import discover_queries, get_query_sql
from firstlook.jobs.panel import merge_updates, refresh
from firstlook.operators import skew
from firstlook.sources.schemas import EPIDEMIC_DAYS, LISTING_FILES
from firstlook.sources.tables import read_table
from firstlook.storage.files import Folder
from firstlook.storage.output import PARTS_TO_MERGE, Output
from firstlook.streaming.counters import feed_quality, listing_prices
from firstlook.streaming.ingest import ingest_listings
from firstlook.streaming.panel import (
    daily_totals,
    follow_feed,
    live_panel,
    top_locations,
)
from firstlook.streaming.runner import Inbox
from tests.support import csv_rules, file_queries, made_up
from tests.support.compare import assert_same_rows, collect_rows, run_sql

TABLES = made_up.generate_edge_case_tables()

INVALID_IDS = [
    (row["update_id"],)
    for row in TABLES["epidemic_updates"]
    if row.get("location") is None
    or not csv_rules.is_parsable_as(row.get("date") or "", "date")
]


@pytest.fixture
def panel_and_feed(spark, data_dirs):
    return [
        read_table(spark, data_dirs["awkward"], name)
        for name in ("epidemic_days", "epidemic_updates")
    ]


@pytest.fixture
def assert_result_of(data_dirs):
    """Assert that a DataFrame matches the named query's SQL result on the edge-case tables."""

    def assert_matches_query(query_name: str, df) -> None:
        expected = run_sql(
            get_query_sql(discover_queries()[query_name]), data_dirs["awkward"]
        )
        assert_same_rows(df.select(expected.column_names), collect_rows(expected))

    return assert_matches_query


@pytest.fixture
def stop_once(monkeypatch):
    """Inject a single failure just before or just after the job commits a given version."""
    original_create_text = Folder.create_text

    def inject_failure(version: int, when: str) -> None:
        def failing_create_text(folder: Folder, name: str, text: str) -> None:
            is_target_version = int(Path(name).stem) == version
            if not is_target_version or when == "after":
                original_create_text(folder, name, text)
            if is_target_version:
                monkeypatch.setattr(Folder, "create_text", original_create_text)
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(Folder, "create_text", failing_create_text)

    return inject_failure


def test_merge_rewrites_only_affected_month_partitions(spark, panel_and_feed, tmp_path):
    panel_df, updates_df = panel_and_feed
    output = merge_updates(
        panel_df, updates_df.filter("date LIKE '2020-07-%'"), str(tmp_path)
    )
    rewritten_partitions = [
        path[-10:] for path in output.paths("versions") if "/00000002-" in path
    ]
    assert rewritten_partitions == ["2020-07-01"] and len(output.paths("versions")) > 1


def test_interrupted_refresh_preserves_committed_releases(
    spark, data_dirs, tmp_path, stop_once
):
    names = ("epidemic_days", "epidemic_updates")
    stop_once(4, "before")
    with pytest.raises(InterruptedError):
        refresh(
            *(read_table(spark, data_dirs["sample"], name) for name in names),
            str(tmp_path),
        )
    rankings_df = Output(spark, str(tmp_path)).read("rankings")
    assert rankings_df.select("release_day").distinct().count() == 7


def test_revision_history_matches_sql_with_hot_keys(
    panel_and_feed, monkeypatch, assert_result_of
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)
    assert_result_of(
        "epidemic_revision_history", build_revision_history(*panel_and_feed)
    )


@pytest.fixture
def run_with_stops(spark, tmp_path, stop_once):
    """Run a stream, restarting after each of two injected failures. Needs three or more batches."""

    def run(job, files_per_batch: int = 1, **options) -> Output:
        job_args = (
            spark,
            Inbox(str(tmp_path / "in"), files_per_batch),
            str(tmp_path / "out"),
        )
        for version, when in ((1, "after"), (3, "before")):
            stop_once(version, when)
            with pytest.raises(Exception, match="stopped by the test"):
                job(*job_args, **options)
        return job(*job_args, **options)

    return run


def write_input_table(tmp_path: Path, table_name: str) -> None:
    made_up.write_part_files(tmp_path / "in", table_name, TABLES[table_name])


def test_rows_written_scale_with_batch_size(spark, tmp_path):
    def write_input_batch(batch_id: int, locations: int) -> None:
        rows = [
            {
                "update_id": 10_000 * batch_id + 10 * location_id + month,
                "published_at": datetime(2020, 8, 1, batch_id),
                "withdrawn": False,
                "location": f"Place {location_id}",
                "date": f"2020-0{month}-01",
                "new_cases": batch_id,
                "total_deaths": batch_id,
            }
            for location_id in range(locations)
            for month in range(1, 7)
        ]
        file = made_up.write_table(
            tmp_path / "in" / f"{batch_id}.parquet", "epidemic_updates", rows
        )
        os.utime(file, (batch_id, batch_id))

    for batch_id in range(1, 11):
        write_input_batch(batch_id, locations=500 if batch_id == 1 else 2)
    inbox = Inbox(str(tmp_path / "in"), files_per_batch=1)
    output = follow_feed(
        spark, inbox, str(tmp_path / "out"), [daily_totals, top_locations]
    )
    rows_written = [
        sum(pq.read_metadata(file).num_rows for file in version_dir.rglob("*.parquet"))
        for version_dir in sorted((tmp_path / "out").glob("0*"))
    ]
    assert [
        batch_id for batch_id, count in enumerate(rows_written, 1) if count > 25
    ] == [1, PARTS_TO_MERGE]
    assert live_panel(output).count() == 3000
    assert_same_rows(output.read("daily_totals").drop("date"), [(500, 498 + 20, 0)] * 6)


def test_feed_quality_stream_matches_sql_after_restarts(
    tmp_path, run_with_stops, assert_result_of
):
    write_input_table(tmp_path, "epidemic_updates")
    assert_result_of(
        "stream_feed_quality", run_with_stops(feed_quality).read("quality")
    )


def test_listing_prices_stream_matches_sql_after_restarts(
    tmp_path, run_with_stops, assert_result_of
):
    write_input_table(tmp_path, "listings")
    assert_result_of(
        "stream_listing_prices", run_with_stops(listing_prices).read("prices")
    )


def test_ingests_each_file_exactly_once(tmp_path, run_with_stops):
    files = made_up.LISTING_FILES | {
        "same_text.csv": made_up.LISTING_FILES["plain.csv"]
    }
    made_up.write_files(tmp_path / "in", files)
    output = run_with_stops(ingest_listings, files_per_batch=2)
    assert_same_rows(output.read("load_log"), file_queries.load_log(files))
    valid_rows = csv_rules.get_valid_rows(files, LISTING_FILES)
    assert_same_rows(output.read("listings"), [row.values() for row in valid_rows])
    assert_same_rows(
        output.read("rejected"), csv_rules.get_rejected_rows(files, LISTING_FILES)
    )


def test_withdrawal_restores_previous_value_and_supersedes_late_update(spark, tmp_path):
    def process_updates(*updates: tuple) -> Output:
        rows = [
            {
                "update_id": hour,
                "published_at": datetime(2020, 8, 1, hour),
                "withdrawn": deaths is None,
                "location": "Zed",
                "date": day,
                "total_deaths": deaths,
            }
            for hour, day, deaths in updates
        ]
        made_up.write_table(
            tmp_path / "in" / f"{len(updates)}.parquet", "epidemic_updates", rows
        )
        return follow_feed(
            spark, Inbox(str(tmp_path / "in")), str(tmp_path / "out"), [top_locations]
        )

    process_updates((1, "2020-06-30", 5), (2, "2020-07-01", 7), (4, "2020-07-01", None))
    output = process_updates((3, "2020-07-01", 9))
    assert collect_rows(output.read("top_locations")) == [
        (1, "Zed", date(2020, 6, 30), 5)
    ]
    assert live_panel(output).select(EPIDEMIC_DAYS.columns).count() == 1
