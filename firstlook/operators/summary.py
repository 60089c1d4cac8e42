"""Summary statistics of columns, over the whole table or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import IntegralType

from firstlook.functions.arithmetic import (
    exact_sum,
    rounded_quotient,
    scaled_quotient,
    unscale,
)
from firstlook.functions.missing import value_of
from firstlook.functions.sql import quote
from firstlook.operators.quantiles import QUARTILES, describe_distributions
from firstlook.operators.reshape import (
    aggregate,
    aggregate_columns,
    drop_missing,
    numeric_columns,
)
from firstlook.operators.rows import filter_rows

# Decimal places for the means and the percentage in a ratio of means.
MEAN_DIGITS = 3
PERCENT_DIGITS = 2

METADATA_COLUMNS = ("column_no", "n_rows")


def describe_numeric(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quartiles of numeric columns."""
    return column_statistics(df, columns, by).drop(*METADATA_COLUMNS)


def column_statistics(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Eagerly compute and checkpoint :func:`describe_numeric` plus ``column_no`` and ``n_rows``.

    Pass the result to histograms, maps and box plots of the same columns to skip their initial
    scans.
    """
    names = ("min_value", "q1", "median", "q3", "max_value")
    stats = describe_distributions(
        df, columns or numeric_columns(df, by), (0, *QUARTILES, 1), by
    )
    return stats.selectExpr(
        "* EXCEPT (std, quantiles)",
        "if(n > 1 AND quantiles[0] = quantiles[4], 0, std) AS std",
        *(f"quantiles[{index}] AS {name}" for index, name in enumerate(names)),
    )


def column_means(
    df: DataFrame, columns: Sequence[str], digits: int | None = None
) -> DataFrame:
    """Return one row per column with its non-missing count and optionally rounded ``mean``."""
    mean = (
        "double(avg({0}))"
        if digits is None
        else f"double(bround(avg({{0}}), {digits}))"
    )
    return aggregate_columns(df, columns, {"n": "count({0})", "mean": mean}).drop(
        "column_no"
    )


def column_extremes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``min_value`` and ``max_value``, cast to the columns' common type."""
    statistics = {"min_value": "min({0})", "max_value": "max({0})"}
    return aggregate_columns(df, columns, statistics).drop("column_no")


def filtered_count(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Return a single row with ``n_rows``, the number of rows that match ``predicate``."""
    return filter_rows(df, predicate).selectExpr("count(*) AS n_rows")


def filtered_sum(df: DataFrame, column: str, predicate: Column | str) -> DataFrame:
    """Sum ``column`` as ``total`` over the rows that match ``predicate``. An empty sum is 0."""
    total = f"coalesce(sum({quote(column)}), 0) AS total"
    return filter_rows(df, predicate).selectExpr(total)


def ratio_of_means(
    df: DataFrame, numerator: str, denominators: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean of ``numerator`` as a percentage of the summed means of ``denominators``.

    Each mean skips missing values independently, so this is not a ratio of sums. The result has
    ``by``, a ``mean_<column>`` for each column, and ``pct``.
    """
    ratio = MeanRatio(numerator, denominators)
    return ratio.finish(aggregate(drop_missing(df, by), by, *ratio.aggregates(df)))


class MeanRatio:
    """The aggregate and finalize steps of :func:`ratio_of_means`, for use in a larger aggregation."""

    def __init__(self, numerator: str, denominators: Sequence[str]) -> None:
        self._columns = [*denominators, numerator]
        self._places = range(len(self._columns))

    def aggregates(self, df: DataFrame) -> list[str]:
        """Return the sum and count expressions. Sums are exact if all columns are integers."""
        values = [value_of(df, column) for column in self._columns]
        types = [df.schema[column].dataType for column in self._columns]
        all_integral = all(isinstance(data_type, IntegralType) for data_type in types)
        build_sum = exact_sum if all_integral else "sum(double({}))".format
        return [
            *(f"{build_sum(value)} AS _sum_{i}" for i, value in enumerate(values)),
            *(f"count({value}) AS _count_{i}" for i, value in enumerate(values)),
        ]

    def finish(self, grouped: DataFrame) -> DataFrame:
        """Replace the sums and counts with the rounded means and ``pct``."""
        means = [f"_mean_{i}" for i in self._places]
        divide = (
            rounded_quotient
            if ("_sum_0", "double") in grouped.dtypes
            else scaled_quotient
        )
        scaled = grouped.selectExpr(
            "*",
            *(
                f"{divide(f'_sum_{i}', f'_count_{i}', MEAN_DIGITS)} AS {mean}"
                for i, mean in enumerate(means)
            ),
        )
        pct = divide(means[-1], " + ".join(means[:-1]), PERCENT_DIGITS + 2)
        return scaled.selectExpr(
            f"* EXCEPT ({', '.join([*means, *self._partials()])})",
            *(
                f"{unscale(mean, MEAN_DIGITS)} AS {quote(f'mean_{column}')}"
                for mean, column in zip(means, self._columns)
            ),
            f"{unscale(pct, PERCENT_DIGITS)} AS pct",
        )

    def _partials(self) -> list[str]:
        return [
            f"_{agg_name}_{i}" for agg_name in ("sum", "count") for i in self._places
        ]
