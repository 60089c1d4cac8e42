"""Arithmetic expressions that return null, rather than an error or infinity, when undefined."""


def percentage(part: str, total: str) -> str:
    """Return ``100 * part / total`` without rounding."""
    return f"try_divide(100 * double({part}), {total})"


def log10_or_null(value: str) -> str:
    """Return the base-10 logarithm, or null for non-positive values (undefined on a log scale)."""
    return f"if({value} > 0, log10({value}), NULL)"


def exact_sum(value: str) -> str:
    """Sum an integer column as a decimal to avoid 64-bit overflow."""
    return f"sum(CAST({value} AS DECIMAL(20, 0)))"


def rounded_quotient(numerator: str, denominator: str, digits: int) -> str:
    """Divide two doubles, scale by ``10 ** digits`` and round half to even."""
    return (
        f"rint(try_divide(double({numerator}) * {10**digits}, double({denominator})))"
    )


def scaled_quotient(numerator: str, denominator: str, digits: int) -> str:
    """Divide two integers exactly, scale by ``10 ** digits`` and round half to even.

    Doubles give the exact result when the scaled numerator is below ``2 ** 52``: ties are exactly
    representable and no other quotient rounds to a tie. Larger values fall back to slower decimal
    arithmetic.
    """
    scaled = f"double({numerator}) * {10**digits}"
    double_quotient = f"bigint({rounded_quotient(numerator, denominator, digits)})"
    decimal_numerator = f"CAST({numerator} AS DECIMAL(28, 0)) * {10**digits}"
    decimal_quotient = _divide_half_even(
        decimal_numerator, f"CAST({denominator} AS DECIMAL(28, 0))"
    )
    return f"""CASE WHEN abs({scaled}) < {2**52} THEN CAST({double_quotient} AS DECIMAL(28, 0))
                    WHEN {denominator} != 0 THEN CAST({decimal_quotient} AS DECIMAL(28, 0)) END"""


def unscale(scaled: str, digits: int) -> str:
    """Convert the fixed-point result of :func:`scaled_quotient` to a double."""
    return f"(double({scaled}) / {10**digits})"


def rounded_percentage(part: str, total: str, digits: int) -> str:
    """Return ``100 * part / total`` for two integers, with exact half-even rounding."""
    return unscale(scaled_quotient(part, total, digits + 2), digits)


def pearson(x: str, y: str) -> str:
    """Aggregate two non-null columns to their Pearson correlation, or null if either is constant.

    Constant columns are detected with min and max, because merging partial variances can give a
    value slightly above zero.
    """
    ratio = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return (
        f"if(min({x}) < max({x}) AND min({y}) < max({y}), {clamp(ratio, -1, 1)}, NULL)"
    )


def clamp(value: str, low: float, high: float) -> str:
    """Clamp ``value`` to the range ``[low, high]``, preserving nulls."""
    return (
        f"CASE WHEN {value} < {low}D THEN {low}D WHEN {value} > {high}D THEN {high}D "
        f"ELSE {value} END"
    )


def _divide_half_even(numerator: str, denominator: str) -> str:
    """Divide two integer-valued decimals, rounding half to even.

    A SQL lambda binds the operands so that each appears only once in the generated expression.
    """
    # Remainder relative to the next lower even quotient, in [0, 2 * abs(denominator)).
    remainder = "pmod(top, 2 * abs(bottom))"
    increment = f"if(2 * {remainder} <= abs(bottom), 0BD, if(2 * {remainder} < 3 * abs(bottom), 1BD, 2BD))"
    quotient = f"(top - {remainder} + abs(bottom) * {increment}) / bottom"
    return f"zip_with(array({numerator}), array({denominator}), (top, bottom) -> {quotient})[0]"
