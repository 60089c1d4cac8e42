"""Jobs that write a cleaned copy of a table and an audit of the changes."""

from pyspark.sql import DataFrame

from firstlook.analyses import epidemic
from firstlook.analyses.listings import CATEGORY_COLUMNS, validate_listings
from firstlook.concurrency import run_concurrently
from firstlook.operators.cleaning import drop_sparse_columns
from firstlook.storage.output import Output, publish


def clean_panel(panel: DataFrame, output_folder: str) -> Output:
    """Publish ``cleaned``, the epidemic panel without negative daily deaths, and its ``audit``."""
    output = Output(panel.sparkSession, output_folder)
    with output.draft() as draft:
        draft.replace_all(
            {
                "audit": lambda: epidemic.summarize_cleaning_impact(panel),
                "cleaned": lambda: epidemic.cleaned(panel),
            }
        )
        if not draft.read("cleaned").filter(epidemic.IS_NEGATIVE_CORRECTION).isEmpty():
            raise RuntimeError("the cleaned copy still holds negative daily deaths")
    return output


def clean_listings(listings: DataFrame, output_folder: str) -> Output:
    """Publish ``cleaned`` and ``rejected`` listings, with one ``audit`` row per listing.

    Nothing is published unless the cleaned, rejected and dropped duplicate counts sum to the input
    row count. The counts are stored in ``notes["rows"]``.
    """
    validated = validate_listings(listings)
    target_expr = "if(status = 'rejected', 'rejected', 'cleaned')"
    table_columns = dict.fromkeys(("cleaned", "rejected"), listings.columns)
    audit = validated.select("id", *CATEGORY_COLUMNS, "price", "n_copies", "status")
    output = Output(listings.sparkSession, output_folder)
    with output.draft() as draft:
        (cleaned, rejected), _ = run_concurrently(
            draft.spark,
            lambda: draft.split(validated, target_expr, table_columns),
            lambda: draft.replace("audit", audit),
        )
        duplicate_count = draft.read("audit").selectExpr(
            "coalesce(sum(n_copies - 1), 0)"
        )
        total, *counts = run_concurrently(
            draft.spark,
            listings.count,
            cleaned.count,
            rejected.count,
            lambda: duplicate_count.first()[0],
        )
        draft.notes["rows"] = dict(
            zip(("total", *table_columns, "copies"), (total, *counts))
        )
        if sum(counts) != total:
            raise RuntimeError(f"the listings do not add up: {draft.notes['rows']}")
    return output


def prune_columns(
    df: DataFrame, output_folder: str, max_missing_share: float = 0.5
) -> Output:
    """Drop sparse columns and publish the ``pruned`` table with the per-column ``decisions``."""
    pruned, decisions = drop_sparse_columns(df, max_missing_share)
    return publish(output_folder, pruned=pruned, decisions=decisions)
