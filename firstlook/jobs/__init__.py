"""Batch jobs that publish tables to an output folder and return it as an ``Output``.

Jobs publish atomically on completion and are idempotent: a rerun, even after an interruption,
replaces the published output without creating duplicates. Inputs are never modified.
"""
