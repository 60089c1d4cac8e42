"""Maintain a live panel and its materialized views from the epidemic update feed.

A revision supersedes the previous version however late it arrives, so a watermark must never evict
a key. State is therefore stored in a merge-on-read table, ``winners``. A batch only appends its
latest version of each key, and readers select the latest across batches. Superseded versions are
dropped during compaction. Views are refreshed incrementally from the keys in the batch, so the
panel is scanned but never shuffled, and write volume scales with the batch size.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firstlook.analyses.epidemic import exclude_world_totals
from firstlook.analyses.revisions import (
    UPDATE_ORDER,
    invalid_updates,
    filter_valid_updates,
)
from firstlook.concurrency import run_concurrently
from firstlook.operators.ordering import last_per_key, top_k
from firstlook.operators.reshape import aggregate, union_all
from firstlook.operators.skew import join_group_stats
from firstlook.sources.schemas import EPIDEMIC_KEY, EPIDEMIC_UPDATES
from firstlook.storage.output import OutputTransaction, Output, Tables
from firstlook.streaming.runner import Inbox, run_stream

# Refreshes a materialized view, given the previously stored versions and a batch's new versions.
ViewUpdater = Callable[[OutputTransaction, DataFrame, DataFrame], None]

_DEATH_TOTALS_SCHEMA = "location string, date date, total_deaths double, edition bigint"


def follow_feed(
    spark: SparkSession,
    inbox: Inbox,
    output_folder: str,
    views: Sequence[ViewUpdater] = (),
) -> Output:
    """Upsert incoming updates into ``winners``, and refresh ``views`` after every batch.

    Read the panel with :func:`live_panel`. Updates that cannot be applied are appended to
    ``invalid_updates``.
    """

    def process_batch(draft: OutputTransaction, batch_df: DataFrame) -> None:
        def upsert() -> None:
            latest_updates = _get_latest_versions(filter_valid_updates(batch_df))
            draft.declare("winners", latest_updates.schema)
            earlier = draft.read("winners")
            added = draft.append("winners", latest_updates, reduce=_get_latest_versions)
            run_concurrently(
                spark, *(partial(view, draft, earlier, added) for view in views)
            )

        run_concurrently(
            spark,
            upsert,
            lambda: draft.append("invalid_updates", invalid_updates(batch_df)),
        )

    feed = inbox.reader(spark).schema(EPIDEMIC_UPDATES.ddl).parquet(inbox.folder)
    return run_stream(feed, inbox, output_folder, process_batch)


def live_panel(tables: Tables) -> DataFrame:
    """Return the currently active rows. Filters on location or date are pushed down to the scan."""
    return _get_active_versions(tables.read("winners"))


def daily_totals(
    draft: OutputTransaction, earlier: DataFrame, added: DataFrame
) -> None:
    """Refresh ``daily_totals``: the number of reporting locations, cases and deaths per date.

    For each updated key, the old values are subtracted and the new ones added. The measures are
    whole numbers, so no rounding error accumulates.
    """

    def compute_delta(versions: DataFrame, sign: int) -> DataFrame:
        signed_exprs = (
            f"{sign} * coalesce({name}, 0) AS {name}"
            for name in ("new_cases", "new_deaths")
        )
        active_versions = exclude_world_totals(_get_active_versions(versions))
        return active_versions.selectExpr(
            "date", f"{sign}L AS n_locations", *signed_exprs
        )

    old_versions = join_group_stats(earlier, added.select(*EPIDEMIC_KEY), EPIDEMIC_KEY)
    deltas = [
        compute_delta(old_versions, -1),
        compute_delta(old_versions.unionByName(added), 1),
    ]
    draft.declare("daily_totals", deltas[0].schema)
    sum_exprs = (f"sum({name}) AS {name}" for name in deltas[0].columns[1:])
    totals = aggregate(
        union_all([draft.read("daily_totals"), *deltas]), ["date"], *sum_exprs
    )
    draft.replace("daily_totals", totals.filter("n_locations > 0"))


def top_locations(
    draft: OutputTransaction, earlier: DataFrame, added: DataFrame, k: int = 5
) -> None:
    """Refresh ``top_locations``: the top ``k`` locations by latest reported death total.

    ``figures`` gets a new row for each location in the batch. Dates before a location's latest
    total are considered only if the batch may retract that total.
    """
    draft.declare("figures", StructType.fromDDL(_DEATH_TOTALS_SCHEMA))
    get_latest_totals = partial(last_per_key, keys=["location"], order_by=["edition"])
    has_death_total = "(NOT withdrawn AND total_deaths IS NOT NULL)"
    latest_dates = get_latest_totals(draft.read("figures")).selectExpr(
        "location", "date AS since"
    )
    updated_locations = aggregate(
        exclude_world_totals(added).join(latest_dates, "location", "left"),
        ["location"],
        f"if(bool_or(date = since AND NOT {has_death_total}), NULL, max(since)) AS since",
    )
    versions = join_group_stats(
        earlier.unionByName(added), updated_locations, ["location"]
    )
    draft.notes["figures_edition"] = edition = draft.notes.get("figures_edition", 0) + 1
    death_totals = aggregate(
        _get_latest_versions(versions.filter("since IS NULL OR date >= since")),
        ["location"],
        f"max(date) FILTER (WHERE {has_death_total}) AS date",
        f"max_by(total_deaths, date) FILTER (WHERE {has_death_total}) AS total_deaths",
        f"{edition}L AS edition",
    )
    draft.append("figures", death_totals, reduce=get_latest_totals)
    candidates = (
        get_latest_totals(draft.read("figures"))
        .drop("edition")
        .filter("date IS NOT NULL")
    )
    draft.replace("top_locations", top_k(candidates, "total_deaths", k, ["location"]))


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return last_per_key(versions, EPIDEMIC_KEY, UPDATE_ORDER)


def _get_active_versions(versions: DataFrame) -> DataFrame:
    return _get_latest_versions(versions).filter("NOT withdrawn").drop("withdrawn")
