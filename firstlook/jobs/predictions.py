"""Publish model predictions and evaluation metrics."""

import logging

from pyspark.sql import DataFrame

from firstlook.storage.output import Output
from firstlook.storage.scratch import measure

log = logging.getLogger(__name__)


def publish_predictions(scored: DataFrame, output_folder: str) -> Output:
    """Publish scored rows as ``predictions`` and record the held-out error.

    In ``scored``, ``error`` and ``baseline_error`` are set on held-out rows and null elsewhere.
    Their means are stored in ``notes["evaluation"]``.
    """
    output = Output(scored.sparkSession, output_folder)
    scored, evaluation = measure(
        scored,
        rows="count(error)",
        error="avg(error)",
        baseline_error="avg(baseline_error)",
    )
    with output.draft() as draft:
        draft.replace("predictions", scored.drop("error", "baseline_error"))
        draft.notes["evaluation"] = evaluation.get
    log.info(
        "mean error on %(rows)d held-out rows: %(error)s (baseline: %(baseline_error)s)",
        output.notes["evaluation"],
    )
    return output
