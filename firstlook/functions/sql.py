"""Identifiers, literals, sort orders and window clauses."""

import math
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

Scalar = str | int | float | bool | date | None


@dataclass(frozen=True)
class Descending:
    """A descending sort key. Plain column names sort in ascending order."""

    column: str


SortKey = str | Descending

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    """Quote each column name as a SQL identifier."""
    return [quote(name) for name in names]


def literal(value: Scalar) -> str:
    """Format a value as a SQL literal. Floats keep full precision; integers become ``bigint``."""
    match value:
        case None:
            return "NULL"
        case bool():
            return str(value).upper()
        case int():
            return f"{value}L"
        case float():
            text = repr(float(value))
            return f"{text}D" if math.isfinite(value) else f"double('{text}')"
        case datetime():
            sql_type = "TIMESTAMP_LTZ" if value.tzinfo else "TIMESTAMP_NTZ"
            return f"{sql_type} '{value.isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case str():
            # Escape the brace in "${...}" to prevent Spark's variable substitution.
            escaped = (
                value.replace("\\", "\\\\")
                .replace("'", "\\'")
                .replace("${", "$\\u007b")
            )
            return f"'{escaped}'"
    raise TypeError(f"cannot write a {type(value).__name__} as a constant")


def literal_list(values: Iterable[Scalar]) -> str:
    """Format values as comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def literal_map(entries: dict) -> str:
    """Format a small dictionary as a SQL map literal."""
    return f"map({literal_list(part for entry in entries.items() for part in entry)})"


def is_in(value: str, constants: Collection[Scalar]) -> str:
    """Build an ``IN`` predicate, or ``FALSE`` if ``constants`` is empty."""
    return f"({value} IN ({literal_list(constants)}))" if constants else "FALSE"


def item_at(values: Iterable[Scalar], index: str) -> str:
    """Look up the zero-based ``index`` in an array literal of ``values``."""
    return f"array({literal_list(values)})[{index}]"


def over(
    partition_by: Sequence[str], order_by: Sequence[SortKey] = (), frame: str = ""
) -> str:
    """Build a window ``OVER`` clause. Nulls sort last in both directions."""
    clauses = []
    if partition_by:
        clauses.append("PARTITION BY " + ", ".join(quote_all(partition_by)))
    if order_by:
        clauses.append("ORDER BY " + ", ".join(map(_sort_expr, order_by)))
    return f"OVER ({' '.join([*clauses, frame])})"


def _sort_expr(key: SortKey) -> str:
    if isinstance(key, Descending):
        return f"{quote(key.column)} DESC NULLS LAST"
    return f"{quote(key)} ASC NULLS LAST"
