"""Incrementally apply published updates to a stored epidemic panel.

The ``versions`` table holds the current version for each location and date, including withdrawn
records. It is partitioned by month, and a merge rewrites only the affected months.
"""

from collections.abc import Collection, Sequence
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, Row

from firstlook.analyses import revisions
from firstlook.concurrency import run_concurrently
from firstlook.functions.arithmetic import exact_sum
from firstlook.functions.sql import is_in, literal
from firstlook.operators.reshape import aggregate
from firstlook.storage.output import OutputTransaction, Output, Tables

MONTH = "string(trunc(date, 'month'))"

DAYS_PER_BATCH = 7


def get_current_panel(tables: Tables) -> DataFrame:
    """Return the current panel, excluding withdrawn records."""
    return tables.read("versions").filter("NOT withdrawn").drop("withdrawn")


def merge_updates(panel: DataFrame, updates: DataFrame, output_folder: str) -> Output:
    """Upsert updates into the stored panel, initializing it from ``panel`` if it does not exist.

    Updates that cannot be applied are published as ``invalid_updates``.
    """
    output = _open_or_create_panel(panel, output_folder)
    with output.draft() as draft:
        run_concurrently(
            draft.spark,
            lambda: _upsert(draft, updates),
            lambda: draft.replace(
                "invalid_updates", revisions.invalid_updates(updates)
            ),
        )
    return output


def refresh(
    panel: DataFrame,
    updates: DataFrame,
    output_folder: str,
    through: date | None = None,
    days_per_batch: int = DAYS_PER_BATCH,
) -> Output:
    """Apply unprocessed updates from the full feed and append new releases to ``rankings``.

    A release is all the updates published on one day. Pass ``through``, an inclusive cutoff, to
    exclude an incomplete day. A backlog is processed in batches of ``days_per_batch`` days. Each
    batch rewrites the panel once and commits separately, so an interrupted run resumes after the
    last committed batch.

    The notes store a fingerprint of each day's updates to detect late-arriving data. Days whose
    fingerprint has changed are reapplied first, and published rankings are left unchanged.
    """
    output = _open_or_create_panel(panel, output_folder)
    if "rankings" not in output.names:
        with output.draft() as draft:
            draft.declare("rankings", revisions.RANKING_SCHEMA)
            draft.declare("invalid_updates", revisions.invalid_updates(updates).schema)
    days = _collect_publication_days(
        updates if through is None else _filter_published_through(updates, through)
    )
    applied = output.notes.get("applied", {})
    pending_days = [
        row for row in days if applied.get(row.day.isoformat()) != row.fingerprint
    ]
    high_watermark = output.notes.get("applied_through", "")
    late_days = [row for row in pending_days if row.day.isoformat() <= high_watermark]
    if late_days:
        with output.draft() as draft:
            _backfill_release_rankings(
                draft, panel, updates, days[: days.index(late_days[-1]) + 1]
            )
            _apply_daily_updates(draft, updates, late_days)
    for start in range(len(late_days), len(pending_days), days_per_batch):
        batch = pending_days[start : start + days_per_batch]
        with output.draft() as draft:
            before = draft.read("versions")
            run_concurrently(
                draft.spark,
                partial(
                    _rank_releases,
                    draft,
                    before,
                    updates,
                    _get_release_dates(batch),
                    _get_release_dates(batch),
                ),
                partial(_apply_daily_updates, draft, updates, batch),
            )
    return output


def _open_or_create_panel(panel: DataFrame, output_folder: str) -> Output:
    output = Output(panel.sparkSession, output_folder)
    if "versions" not in output.names:
        with output.draft() as draft:
            draft.replace_parts("versions", revisions.to_initial_versions(panel), MONTH)
    return output


def _upsert(draft: OutputTransaction, updates: DataFrame) -> None:
    valid = revisions.filter_valid_updates(updates)
    months = [month for [month] in valid.selectExpr(MONTH).distinct().collect()]
    merged = revisions.apply_updates(draft.read("versions", months), valid)
    draft.replace_parts("versions", merged, MONTH, months)


def _collect_publication_days(updates: DataFrame) -> list[Row]:
    """Collect a ``(day, is_release, fingerprint)`` row per publication day, sorted by day."""
    days = aggregate(
        updates.selectExpr("*", f"{revisions.PUBLISHED_DATE} AS day"),
        ["day"],
        f"bool_or({revisions.IS_VALID}) AS is_release",
        f"string({exact_sum('xxhash64(update_id)')}) AS fingerprint",
    )
    return sorted(days.collect())


def _apply_daily_updates(
    draft: OutputTransaction, updates: DataFrame, days: Sequence[Row]
) -> None:
    """Apply updates published on ``days``. Previously applied or rejected updates are no-ops."""
    daily_updates = _filter_published_on(updates, [row.day for row in days])
    invalid = revisions.invalid_updates(daily_updates)
    new_invalid = invalid.join(draft.read("invalid_updates"), "update_id", "left_anti")
    run_concurrently(
        draft.spark,
        lambda: _upsert(draft, daily_updates),
        lambda: draft.append("invalid_updates", new_invalid),
    )
    applied = draft.notes.setdefault("applied", {})
    applied.update((row.day.isoformat(), row.fingerprint) for row in days)
    draft.notes["applied_through"] = max(applied)


def _backfill_release_rankings(
    draft: OutputTransaction, panel: DataFrame, updates: DataFrame, days: Sequence[Row]
) -> None:
    """Replay the feed to backfill rankings for days whose only valid updates arrived late."""
    ranked_days = {
        day
        for [day] in draft.read("rankings").select("release_day").distinct().collect()
    }
    releases = _get_release_dates(days)
    _rank_releases(
        draft,
        revisions.to_initial_versions(panel),
        updates,
        releases,
        set(releases) - ranked_days,
    )


def _rank_releases(
    draft: OutputTransaction,
    before: DataFrame,
    updates: DataFrame,
    releases: Sequence[date],
    wanted: Collection[date],
) -> None:
    if wanted:
        valid = revisions.filter_valid_updates(_filter_published_on(updates, releases))
        rankings = revisions.compute_release_rankings(before, valid, releases)
        draft.append("rankings", rankings.filter(is_in("release_day", wanted)))


def _get_release_dates(days: Sequence[Row]) -> list[date]:
    return [row.day for row in days if row.is_release]


def _filter_published_through(updates: DataFrame, day: date) -> DataFrame:
    return updates.filter(f"published_at <= {literal(datetime.combine(day, time.max))}")


def _filter_published_on(updates: DataFrame, days: Sequence[date]) -> DataFrame:
    """Filter by publication day. The redundant timestamp range enables predicate pushdown."""
    start_filter = f"published_at >= {literal(datetime.combine(min(days), time.min))}"
    day_filter = is_in(revisions.PUBLISHED_DATE, days)
    return _filter_published_through(updates, max(days)).filter(
        f"{start_filter} AND {day_filter}"
    )
