"""Spark SQL expression builders for use in ``selectExpr``, ``where`` and ``F.expr``.

Expressions are built as strings and passed to Spark in a single call. Building the same tree from
``Column`` objects takes several JVM calls per node, which adds seconds on a wide table.
"""
