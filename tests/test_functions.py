import math
from datetime import date, datetime
from fractions import Fraction
from itertools import product

import pytest

from firstlook.functions.arithmetic import log10_or_null, percentage, scaled_quotient
from firstlook.functions.dates import date_or_null
from firstlook.functions.sql import literal, quote
from tests.support.compare import collect_rows
from tests.support.csv_rules import is_parsable_as


def test_literal_round_trips_values(spark):
    values = [None, True, -(2**63), 0.1 + 0.2, 5e-324, math.inf, date(2020, 2, 29)]
    values += [
        datetime(2020, 1, 1, 0, 0, 0, 7),
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "a\n温",
    ]
    assert collect_rows(spark.range(1).selectExpr(*map(literal, values))) == [
        tuple(values)
    ]


def test_literal_raises_on_unsupported_type():
    with pytest.raises(TypeError):
        literal(object())


def test_quote_escapes_special_column_names(spark):
    names = ["Adj Close", "a.b", "back`tick", "select"]
    assert (
        spark.range(1).selectExpr(*(f"id AS {quote(name)}" for name in names)).columns
        == names
    )


def test_date_or_null_parses_only_valid_iso_dates(table):
    years = ["0000", "0001", "0004", "1900", "2000", "2019", "2020", "2100", "9996"]
    date_strings = [
        f"{y}-{m:02}-{d:02}" for y, m, d in product(years, range(14), range(33))
    ]
    date_strings += [
        "",
        "2020-1-01",
        "20200101",
        "2020-01-01 ",
        "2020-01-01\n",
        "+020-01-01",
        "today",
    ]
    parsed_df = table("text string", [(text,) for text in date_strings]).selectExpr(
        date_or_null("text")
    )
    assert collect_rows(parsed_df) == [
        (date.fromisoformat(t) if is_parsable_as(t, "date") else None,)
        for t in date_strings
    ]


@pytest.mark.parametrize("digits", [0, 3])
def test_scaled_quotient_uses_exact_half_even_rounding(table, digits):
    numerators = [*range(-8, 9), 25, 2675, 10**18 - 1, 5 * 10**17 + 1, -(2**63)]
    pairs = list(product(numerators, [-16, -2, 1, 2, 3, 16, 2000, 10**6, 10**18]))
    quotients = table("a bigint, b bigint", pairs).selectExpr(
        scaled_quotient("a", "b", digits)
    )
    assert collect_rows(quotients) == [
        (round(Fraction(a * 10**digits, b)),) for a, b in pairs
    ]


def test_undefined_arithmetic_returns_null(spark):
    divisions = percentage("1", "id"), scaled_quotient("1", "id", 2)
    logarithms = log10_or_null("0"), log10_or_null("-1"), log10_or_null("100")
    assert collect_rows(spark.range(1).selectExpr(*divisions, *logarithms)) == [
        (*[None] * 4, 2)
    ]
