"""Models trained on the tables.

Predictive models return ``error`` and ``baseline_error`` columns, which are populated only for
held-out rows. :func:`firstlook.jobs.predictions.publish_predictions` reports their means.
"""
