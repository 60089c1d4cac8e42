"""Running aggregates over deduplicated streams, counting each message exactly once.

Spark's state store tracks the ids seen so far. There is no watermark, since a duplicate may arrive
at any time, so a large stream needs the RocksDB state store, which :mod:`firstlook.session`
configures. Each batch's new messages are aggregated and merged into the stored aggregates.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from firstlook.analyses.revisions import EVENT_DATE, PUBLISHED_DATE
from firstlook.operators.reshape import aggregate, drop_missing, nan_to_null
from firstlook.sources.schemas import EPIDEMIC_UPDATES, LISTINGS
from firstlook.storage.output import OutputTransaction, Output
from firstlook.streaming.runner import Inbox, run_stream

PRICE_COLUMNS = ("id", "neighbourhood", "room_type", "price")

_IS_ACTIVE = "day IS NOT NULL AND NOT withdrawn"

# Predicates for the feed's data quality counters. "day" is the event date of a valid update.
_COUNTER_PREDICATES = {
    "n_updates": "TRUE",
    "n_invalid": "day IS NULL",
    "n_withdrawn": "day IS NOT NULL AND withdrawn",
    "n_backdated": f"{_IS_ACTIVE} AND day < published_day",
    "n_missing_deaths": f"{_IS_ACTIVE} AND new_deaths IS NULL",
    "n_negative_deaths": f"{_IS_ACTIVE} AND new_deaths < 0",
}


def listing_prices(spark: SparkSession, inbox: Inbox, output_folder: str) -> Output:
    """Maintain ``prices``: listing count, mean and max price per neighbourhood and room type."""
    group_keys = ["neighbourhood", "room_type"]
    agg_funcs = {
        "n_listings": "sum",
        "n_priced": "sum",
        "price_total": "sum",
        "max_price": "max",
    }

    def process_batch(draft: OutputTransaction, batch_df: DataFrame) -> None:
        increments = batch_df.selectExpr(
            *group_keys,
            "1L AS n_listings",
            "bigint(price IS NOT NULL) AS n_priced",
            "double(price) AS price_total",
            "price AS max_price",
        )
        totals = _merge_aggregates(draft, "prices", increments, group_keys, agg_funcs)
        mean_expr = "try_divide(price_total, n_priced) AS mean_price"
        draft.replace("prices", totals.selectExpr("*", mean_expr))

    listings = inbox.reader(spark).schema(LISTINGS.ddl).parquet(inbox.folder)
    unique_listings = _deduplicate_stream(
        drop_missing(listings, group_keys).select(*PRICE_COLUMNS), "id"
    )
    return run_stream(unique_listings, inbox, output_folder, process_batch)


def feed_quality(spark: SparkSession, inbox: Inbox, output_folder: str) -> Output:
    """Maintain ``quality``: delivery counts and data quality counters per publication day."""
    agg_funcs = dict.fromkeys(["n_deliveries", *_COUNTER_PREDICATES], "sum")

    def process_batch(draft: OutputTransaction, batch_df: DataFrame) -> None:
        draft.replace(
            "quality",
            _merge_aggregates(draft, "quality", batch_df, ["published_day"], agg_funcs),
        )

    feed = inbox.reader(spark).schema(EPIDEMIC_UPDATES.ddl).parquet(inbox.folder)
    messages = nan_to_null(feed).selectExpr(
        "update_id",
        f"{PUBLISHED_DATE} AS published_day",
        f"if(location IS NULL, NULL, {EVENT_DATE}) AS day",
        "withdrawn",
        "new_deaths",
    )
    deliveries = messages.selectExpr("published_day", "1L AS n_deliveries")
    quality_flags = _deduplicate_stream(messages, "update_id").selectExpr(
        "published_day",
        *(
            f"if({predicate}, 1L, 0L) AS {name}"
            for name, predicate in _COUNTER_PREDICATES.items()
        ),
    )
    increments = deliveries.unionByName(quality_flags, allowMissingColumns=True)
    return run_stream(increments, inbox, output_folder, process_batch)


def _deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream, keeping the first row for each ``key``.

    Streaming ``dropDuplicates`` shuffles every row, so a heavily duplicated message would skew a
    single task. Each task therefore deduplicates its Arrow batches locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def _merge_aggregates(
    draft: OutputTransaction,
    table: str,
    increments: DataFrame,
    group_keys: Sequence[str],
    agg_funcs: Mapping[str, str],
) -> DataFrame:
    """Combine a table's aggregates with ``increments``, using the per-column ``agg_funcs``."""
    draft.declare(table, increments.schema)
    combined_df = draft.read(table).unionByName(increments)
    return aggregate(
        combined_df,
        group_keys,
        *(f"{func}({name}) AS {name}" for name, func in agg_funcs.items()),
    )
