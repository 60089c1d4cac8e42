"""Batch and streaming processing of the update feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from firstlook.analyses.revisions import (
    PUBLISHED_DATE,
    get_panel_as_of,
    build_revision_history,
    filter_valid_updates,
)
from firstlook.jobs.panel import get_current_panel, merge_updates, refresh
from firstlook.operators import scalars
from firstlook.sources.schemas import EPIDEMIC_DAYS, EPIDEMIC_KEY
from firstlook.sources.tables import read_table
from firstlook.storage.output import Output, publish
from firstlook.storage.scratch import new_scratch_folder
from firstlook.streaming.counters import feed_quality
from firstlook.streaming.panel import (
    ViewUpdater,
    daily_totals,
    follow_feed,
    live_panel,
    top_locations,
)
from firstlook.streaming.replay import replay_table


def days_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay in days between each valid update's event date and publication date."""
    updates = filter_valid_updates(read_table(spark, data_dir, "epidemic_updates"))
    update_dates = updates.selectExpr(
        "update_id", *EPIDEMIC_KEY, f"{PUBLISHED_DATE} AS published_day"
    )
    return scalars.days_between(
        update_dates.distinct(), "date", "published_day", "delay_days"
    )


def epidemic_panel_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new records, revisions and withdrawals into a stored copy of the panel."""
    output = merge_updates(
        *_read_panel_and_updates(spark, data_dir), new_scratch_folder(spark, "merged")
    )
    return get_current_panel(output).select(
        *EPIDEMIC_DAYS.columns, "origin", "update_id"
    )


def epidemic_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each daily release to the panel and publish its top five locations by deaths."""
    output = refresh(
        *_read_panel_and_updates(spark, data_dir),
        new_scratch_folder(spark, "refreshed"),
    )
    return output.read("rankings")


def epidemic_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every published version per location and date, with its validity interval."""
    history = build_revision_history(*_read_panel_and_updates(spark, data_dir))
    return publish(new_scratch_folder(spark, "history"), history=history).read(
        "history"
    )


def epidemic_panel_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2020, 7, 25, 12)
) -> DataFrame:
    """Rebuild a point-in-time snapshot of the panel, to reproduce an earlier analysis."""
    return get_panel_as_of(*_read_panel_and_updates(spark, data_dir), as_of)


def stream_panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming updates into a table of the latest version per location and date."""
    panel = live_panel(_follow(spark, data_dir))
    return panel.select(*EPIDEMIC_DAYS.columns, "update_id", "published_at")


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain worldwide daily case and death totals, with revisions replacing earlier values."""
    return _follow(spark, data_dir, daily_totals).read("daily_totals")


def stream_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live ranking of the top five locations by their latest death count."""
    return _follow(spark, data_dir, top_locations).read("top_locations")


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the stream for duplicates, invalid messages and anomalies per publication date."""
    source = replay_table(spark, data_dir, "epidemic_updates")
    return feed_quality(spark, source, new_scratch_folder(spark, "feed-quality")).read(
        "quality"
    )


def _read_panel_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    panel = read_table(spark, data_dir, "epidemic_days")
    return panel, read_table(spark, data_dir, "epidemic_updates")


def _follow(spark: SparkSession, data_dir: str, *views: ViewUpdater) -> Output:
    source = replay_table(spark, data_dir, "epidemic_updates")
    return follow_feed(spark, source, new_scratch_folder(spark, "live-panel"), views)
