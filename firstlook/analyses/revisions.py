"""Process the epidemic panel's change feed: inserts, revisions and withdrawals (deletes).

Each update is a full new version of the row for one location and date. Conflicts are resolved by
latest publication time, then highest id. Messages may be redelivered as exact duplicates.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firstlook.analyses.epidemic import exclude_world_totals
from firstlook.functions.dates import date_or_null
from firstlook.functions.sql import item_at, literal, literal_list, over
from firstlook.operators.ordering import last_per_key, sequence_rows, top_k
from firstlook.operators.reshape import aggregate, nan_to_null
from firstlook.operators.scalars import derive_measures
from firstlook.sources.schemas import EPIDEMIC_DAYS, EPIDEMIC_KEY, EPIDEMIC_MEASURES
from firstlook.storage.scratch import checkpoint

UPDATE_ORDER = ("published_at", "update_id")

EVENT_DATE = date_or_null("date")
IS_VALID = f"(location IS NOT NULL AND {EVENT_DATE} IS NOT NULL)"
PUBLISHED_DATE = "CAST(published_at AS DATE)"

RANKING_SCHEMA = (
    StructType()
    .add("release_day", "date")
    .add("position", "long")
    .add("date", "date")
    .add("location", "string")
    .add("total_deaths", "double")
)

_VERSION_COLUMNS = ("iso_code", *EPIDEMIC_MEASURES, "withdrawn", *UPDATE_ORDER)


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Keep updates with a non-null location and a valid date, and parse the date."""
    return derive_measures(updates.filter(IS_VALID), {"date": "try_cast(date AS DATE)"})


def invalid_updates(updates: DataFrame) -> DataFrame:
    """Return the invalid updates as received, with a rejection ``reason``."""
    reason = "if(location IS NULL, 'no_location', 'bad_date') AS reason"
    return updates.filter(f"NOT {IS_VALID}").selectExpr("*", reason)


def to_initial_versions(panel: DataFrame) -> DataFrame:
    """Convert a loaded panel to the :func:`apply_updates` schema, ordered before any update."""
    return nan_to_null(panel).selectExpr(
        *EPIDEMIC_KEY,
        "iso_code",
        *EPIDEMIC_MEASURES,
        "FALSE AS withdrawn",
        "CAST(NULL AS TIMESTAMP_NTZ) AS published_at",
        "bigint(NULL) AS update_id",
        "'kept' AS origin",
    )


def apply_updates(versions: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert valid updates, keeping the latest version per location and date.

    Withdrawn rows are kept as tombstones so a late-arriving older update cannot restore them. This
    makes the merge idempotent and order-independent. ``origin`` gives each row's status relative
    to the initial load: 'kept', 'updated' or 'inserted'.
    """
    fields = ", ".join(_VERSION_COLUMNS)
    existing = versions.selectExpr(*EPIDEMIC_KEY, f"struct({fields}) AS old", "origin")
    incoming = last_per_key(updates, EPIDEMIC_KEY, UPDATE_ORDER).selectExpr(
        *EPIDEMIC_KEY, f"struct({fields}) AS new"
    )
    # Nulls sort first within a struct, so the missing side of the join never compares as newer.
    is_newer = "struct(new.published_at, new.update_id) > struct(old.published_at, old.update_id)"
    origin = (
        "CASE WHEN old IS NULL THEN 'inserted' "
        "WHEN new IS NOT NULL AND origin = 'kept' THEN 'updated' ELSE origin END"
    )
    return (
        existing.join(incoming, list(EPIDEMIC_KEY), "full")
        .selectExpr(
            *EPIDEMIC_KEY, f"if({is_newer}, new, old) AS winner", f"{origin} AS origin"
        )
        .select(*EPIDEMIC_KEY, "winner.*", "origin")
    )


def get_panel_as_of(panel: DataFrame, updates: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot using the updates published at or before ``as_of``."""
    published_updates = filter_valid_updates(
        updates.filter(f"published_at <= {literal(as_of)}")
    )
    snapshot = apply_updates(to_initial_versions(panel), published_updates).filter(
        "NOT withdrawn"
    )
    return snapshot.select(*EPIDEMIC_DAYS.columns)


def build_revision_history(panel: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per location and date, with versions numbered from 1."""
    columns = [*EPIDEMIC_KEY, *UPDATE_ORDER, "withdrawn", *EPIDEMIC_MEASURES]
    valid_updates = filter_valid_updates(updates).select(*columns)
    versions = (
        to_initial_versions(panel)
        .select(*columns)
        .unionByName(valid_updates.distinct())
    )
    return sequence_rows(
        versions.selectExpr("*", "update_id IS NOT NULL AS is_update"),
        EPIDEMIC_KEY,
        ["is_update", *UPDATE_ORDER],
        peek="published_at",
        sizes_from=valid_updates,
    ).selectExpr(
        *EPIDEMIC_KEY,
        "position AS version",
        "update_id",
        "withdrawn",
        "published_at AS valid_from",
        "next AS valid_to",
        *EPIDEMIC_MEASURES,
    )


def compute_release_rankings(
    versions: DataFrame, updates: DataFrame, releases: Sequence[date], k: int = 5
) -> DataFrame:
    """For each release, rank the top ``k`` locations by total deaths on the panel's latest date.

    ``releases`` must be in ascending order. ``versions`` is the panel before the first release, and
    ``updates`` holds the valid updates published on the release dates. To avoid one merge per
    release, all rankings are derived from the interval of releases in which each version is valid.
    """
    columns = [*EPIDEMIC_KEY, "withdrawn", "total_deaths"]
    active_versions = versions.filter("NOT withdrawn")
    is_recent = F.expr("date") >= _latest_date_lower_bound(active_versions, updates)
    since_expr = f"array_position(array({literal_list(releases)}), {PUBLISHED_DATE}) - 1 AS since"
    changes = last_per_key(
        updates.filter(is_recent).selectExpr(*columns, *UPDATE_ORDER, since_expr),
        [*EPIDEMIC_KEY, "since"],
        UPDATE_ORDER,
    )
    until_expr = (
        f"lead(since, 1, {len(releases)}) {over(EPIDEMIC_KEY, ['since'])} - 1 AS until"
    )
    intervals = checkpoint(
        active_versions.filter(is_recent)
        .selectExpr(*columns, "-1L AS since")
        .unionByName(changes.select(*columns, "since"))
        .selectExpr("*", until_expr)
        .filter("NOT withdrawn AND until >= 0")
    )
    per_release = intervals.selectExpr(
        "*", "explode(sequence(greatest(since, 0), until)) AS release"
    )
    # One row per release, so this is small enough to broadcast.
    latest_dates = aggregate(per_release, ["release"], "max(date) AS date")
    candidates = (
        exclude_world_totals(intervals)
        .join(F.broadcast(latest_dates), "date")
        .filter("release BETWEEN since AND until AND total_deaths IS NOT NULL")
    )
    ranked = top_k(candidates, "total_deaths", k, ["location"], by=["release"])
    return ranked.selectExpr(
        f"{item_at(releases, 'int(release)')} AS release_day",
        "position",
        "date",
        "location",
        "total_deaths",
    )


def _latest_date_lower_bound(active_versions: DataFrame, updates: DataFrame) -> Column:
    """Return the last date with more rows than withdrawals. No earlier date can be the latest."""
    row_deltas = active_versions.selectExpr("date", "1 AS change").unionByName(
        updates.filter("withdrawn").selectExpr("date", "-1 AS change")
    )
    non_empty_dates = aggregate(
        row_deltas, ["date"], "sum(change) AS rows_left"
    ).filter("rows_left > 0")
    return non_empty_dates.selectExpr("coalesce(max(date), DATE '0001-01-01')").scalar()
