"""Exact quantiles at scale, without sorting rows or collecting a group's values.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory. This module
counts values in ordered buckets instead, which allows map-side aggregation regardless of skew.
Cumulative counts identify the buckets that contain the target ranks. A bucket is *resolved* if its
minimum or maximum gives the required value. Otherwise it is *open*, and the next pass splits it
into finer buckets, reading only the affected columns.

Counts and prices usually resolve in the first pass, and IDs or coordinates in two or three. Every
pass resolves at least 12 of a double's 53 bits, so the number of passes is bounded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from firstlook.functions.sql import (
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    item_at,
    literal,
    literal_list,
    over,
    quote,
    quote_all,
)
from firstlook.operators.reshape import (
    aggregate,
    drop_missing,
    unpivot_numeric,
    union_all,
)
from firstlook.operators.skew import join_column_stats
from firstlook.storage.scratch import checkpoint_and_measure

QUARTILES = (0.25, 0.5, 0.75)

# The first pass buckets values by rounding to this many significant bits. This works without
# knowing the value range and gives every integer up to 4,096 its own bucket.
COARSE_BITS = 12

# An open bucket is split into this many equal-width buckets, or into its distinct values if it
# has at most this many rows.
FINE_CELLS = 8192


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact quantiles, returning one row per group, column and probability.

    The result has ``by``, ``column_name``, ``prob``, ``n`` and ``value``. The value is linearly
    interpolated at the zero-based sorted position ``(n - 1) * prob``.
    """
    return (
        describe_distributions(df, columns, probs, by)
        .selectExpr(
            *quote_all(by),
            "column_name",
            "n",
            "posexplode(quantiles) AS (_place, value)",
        )
        .selectExpr(
            *quote_all(by),
            "column_name",
            f"{item_at(map(float, probs), '_place')} AS prob",
            "n",
            "value",
        )
    )


def describe_distributions(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute counts, mean, standard deviation and exact quantiles for each group and column.

    The result has ``by``, ``column_no``, ``column_name``, ``n_rows``, ``n`` (non-missing count),
    ``mean``, ``std`` (with divisor ``n - 1``) and ``quantiles``, an array in the order of
    ``probs``. If ``weight`` names a column, it is used as a frequency weight and ``std`` is not
    computed.
    """
    if not probs or not all(0 <= prob <= 1 for prob in probs):
        raise ValueError(f"probabilities must lie from 0 to 1, got {list(probs)}")
    search = _QuantileSearch(
        drop_missing(df, by), columns, [float(prob) for prob in probs], by, weight
    )
    resolved_groups = []
    groups = search.first_pass()
    while True:
        groups, metrics = checkpoint_and_measure(
            groups, open_columns="collect_set(if(_open, column_no, NULL))"
        )
        if not metrics["open_columns"]:
            return search.interpolate(union_all([*resolved_groups, groups]))
        resolved_groups.append(groups.filter("NOT _open"))
        groups = search.next_pass(groups.filter("_open"), metrics["open_columns"])


class _QuantileSearch:
    """Exact quantile search by iterative bucket refinement.

    Each bucket tracks its minimum ``_lo``, maximum ``_hi``, value count ``_size``, and ``_below``,
    the number of the group's values in lower buckets. Between passes, each group is a single row
    with its ``_totals``, the buckets containing a target rank (``_cells``), and an ``_open`` flag
    that is set if any of them still needs splitting.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        probs: Sequence[float],
        by: Sequence[str],
        weight: str | None,
    ) -> None:
        self._df = df
        self._columns = columns
        self._probs = probs
        self._by = by
        self._keys = [*by, "column_no"]
        self._carried = [*by, weight] if weight else by
        self._weight = quote(weight) if weight else "1L"
        # Center values on their bucket to avoid losing precision on large values such as IDs.
        self._variance = "double(NULL)" if weight else "var_pop(_value - _cell)"

    def first_pass(self) -> DataFrame:
        """Count all values in coarse buckets and roll the buckets up into group totals."""
        values = unpivot_numeric(self._df, self._columns, self._carried).selectExpr(
            *quote_all(self._keys),
            "_value",
            f"{self._weight} AS _weight",
            _coarse_bucket_expr("_value"),
        )
        if not self._by:
            column_indices = self._df.sparkSession.range(0, len(self._columns), 1, 1)
            values = values.union(
                column_indices.selectExpr("int(id)", "NULL", "0L", "NULL")
            )
        buckets = aggregate(
            values,
            [*self._keys, "_cell"],
            "min(_value) AS _lo",
            "max(_value) AS _hi",
            "sum(_weight) AS _rows",
            "if(_cell IS NULL, 0, sum(_weight)) AS _size",
            "sum(_value * _weight) AS _sum",
            f"{self._variance} AS _variance",
        )
        group_window = over(self._keys, ["_lo"], UNBOUNDED_FRAME)
        ranked_buckets = buckets.selectExpr(
            "*",
            f"sum(_size) {over(self._keys, ['_lo'], CUMULATIVE_FRAME)} - _size AS _below",
            f"sum(_size) {group_window} AS _n",
            f"sum(_sum) {group_window} AS _total",
        )
        sum_squares = (
            "sum(_size * (_variance + pow(try_divide(_sum, _size) - _total / _n, 2)))"
        )
        return self._wanted_cells(
            ranked_buckets,
            f"""struct(sum(_rows) AS n_rows, max(_n) AS n, max(_total) / max(_n) AS mean,
                       sqrt(try_divide({sum_squares}, max(_n) - 1)) AS std)""",
        )

    def next_pass(self, groups: DataFrame, open_columns: Sequence[int]) -> DataFrame:
        """Rescan ``open_columns`` and split each open bucket into finer buckets."""
        keys = quote_all(self._keys)
        parents = groups.selectExpr(
            *keys, "_totals", "_totals.n AS _n", "inline_outer(_cells)"
        )
        to_split = parents.filter("_split").selectExpr(
            "* EXCEPT (_totals)", _coarse_bucket_expr("_lo")
        )
        values = unpivot_numeric(
            self._df, self._columns, self._carried, only=open_columns
        )
        candidates = join_column_stats(
            values.selectExpr("*", _coarse_bucket_expr("_value")),
            to_split,
            self._by,
            also=["_cell"],
        ).filter("_value >= _lo AND _value <= _hi")
        bucket_id = f"floor((_value - _lo) / (_hi - _lo) * {FINE_CELLS})"
        children = aggregate(
            candidates.selectExpr(
                "*", f"if(_size <= {FINE_CELLS}, _value, {bucket_id}) AS _fine"
            ),
            [*self._keys, "_below", "_fine"],
            "max(_n) AS _n",
            "min(_value) AS _lo",
            "max(_value) AS _hi",
            f"sum({self._weight}) AS _size",
        )
        # Keep each split bucket with size 0 to carry the totals. Its children start at its offset.
        buckets = parents.selectExpr(
            "* EXCEPT (_size, _split)", "if(_split, 0, _size) AS _size"
        )
        window = over([*self._keys, "_below"], ["_lo"], CUMULATIVE_FRAME)
        ranked_buckets = (
            buckets.unionByName(children, allowMissingColumns=True)
            .repartition(*keys)
            .selectExpr(
                "* EXCEPT (_below)", f"_below + sum(_size) {window} - _size AS _below"
            )
        )
        required_buckets = ranked_buckets.filter(
            f"_totals IS NOT NULL OR {self._wants_rank(0)}"
        )
        return self._wanted_cells(required_buckets, "any_value(_totals, TRUE)")

    def interpolate(self, groups: DataFrame) -> DataFrame:
        """Linearly interpolate the quantiles from each group's resolved buckets."""
        lower = _value_at_rank("floor(place)")
        upper = _value_at_rank("ceil(place)")
        ranks = f"transform(array({literal_list(self._probs)}), prob -> (_totals.n - 1) * prob)"
        bounds = f"transform({ranks}, place -> struct({lower} AS a, {upper} AS b, place % 1 AS t))"
        return groups.selectExpr(
            *quote_all(self._keys),
            f"{item_at(self._columns, 'column_no')} AS column_name",
            "_totals.*",
            f"transform({bounds}, s -> least(s.b, s.a + (s.b - s.a) * s.t)) AS quantiles",
        )

    def _wanted_cells(self, ranked_buckets: DataFrame, totals_expr: str) -> DataFrame:
        flagged_buckets = ranked_buckets.selectExpr(
            "*",
            f"{self._wants_rank(0)} AS _wanted",
            f"coalesce(_lo < _hi AND {self._wants_rank(1)}, FALSE) AS _split",
        )
        return aggregate(
            flagged_buckets,
            self._keys,
            f"{totals_expr} AS _totals",
            "collect_list(if(_wanted, struct(_lo, _hi, _size, _below, _split), NULL)) AS _cells",
            "bool_or(_split) AS _open",
        )

    def _wants_rank(self, margin: int) -> str:
        """Build a predicate for buckets with a target rank, ignoring ``margin`` ranks per end."""
        offsets = (f"(_n - 1) * {literal(prob)} - _below" for prob in self._probs)
        checks = (
            f"({offset} > {margin - 1} AND {offset} < _size - {margin})"
            for offset in offsets
        )
        return f"(_size > {2 * margin} AND ({' OR '.join(checks)}))"


def _coarse_bucket_expr(value: str) -> str:
    """Build SQL that rounds ``value`` to ``COARSE_BITS`` bits using Veltkamp splitting.

    The rounding preserves order. The value is scaled down first to avoid overflow, then scaled back
    by a slightly smaller factor to repopulate the low bits, which Spark's aggregation hashes.
    """
    shift = 2.0 ** (53 - COARSE_BITS)
    scaled = f"({value} * {literal(0.5 / shift)})"
    product = f"({scaled} * {literal(shift + 1)})"
    rounded = (
        f"({product} - ({product} - {scaled})) * {literal(2 * shift * (1 - 1e-9))}"
    )
    return f"nanvl({rounded}, {value}) AS _cell"


def _value_at_rank(rank: str) -> str:
    """Build SQL for the value at ``rank``.

    This is the minimum or maximum of the last bucket that starts at or below that rank.
    """
    bucket = f"array_max(filter(_cells, cell -> cell._below <= {rank}))"
    return f"transform(array({bucket}), cell -> if({rank} = cell._below, cell._lo, cell._hi))[0]"
