"""Brute-force Python reference implementations of the queries over raw files."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np

from firstlook.sources import schemas
from tests.support import csv_rules
from tests.support.csv_rules import (
    NULL_VALUES,
    get_rejected_rows,
    is_parsable_as,
    get_valid_rows,
    read_archive,
)

LAYOUTS = {
    "listing_files": schemas.LISTING_FILES,
    "crime_files": schemas.CRIME_FILES,
    "epidemic_files": schemas.EPIDEMIC_DAYS,
}

SHARE_PRICE_LAYOUT = schemas.Layout(
    {
        "Date": "date",
        **dict.fromkeys(["Open", "High", "Low", "Close", "Adj Close"], "double"),
        "Volume": "bigint",
    }
)


def csv_scan(data_dir: str) -> Iterator[tuple]:
    for record in csv_rules.parse_all_records(
        read_archive(data_dir, "share_price_files")
    ):
        yield record.file_name, *record.values(SHARE_PRICE_LAYOUT).values()


def share_price_report(data_dir: str) -> Iterator[tuple]:
    prices_by_file = defaultdict(dict)
    for row in get_valid_rows(
        read_archive(data_dir, "share_price_files"), SHARE_PRICE_LAYOUT
    ):
        prices_by_file[row["file_name"]][row["Date"]] = row["Adj Close"]
    for name, prices_by_date in prices_by_file.items():
        days = sorted(
            day for day, price in prices_by_date.items() if price and price > 0
        )
        prices = np.array([prices_by_date[day] for day in days])
        returns = (prices[1:] / prices[:-1] - 1).tolist()
        period_stats = (
            (days[0], days[-1], float(prices[-1] / prices[0] - 1))
            if days
            else [None] * 3
        )
        volatility = float(np.std(returns, ddof=1)) if len(returns) > 1 else None
        worst_day = min(zip(returns, days[1:]), default=(None, None))
        drawdown = max(
            (1 - prices / np.maximum.accumulate(prices)).tolist(), default=None
        )
        yield name, len(prices_by_date), len(
            days
        ), *period_stats, volatility, *worst_day, drawdown


def csv_type_inference(data_dir: str) -> Iterator[tuple]:
    for archive in [*LAYOUTS, "share_price_files"]:
        for file_name, content in read_archive(data_dir, archive).items():
            header, records = csv_rules.parse_csv(file_name, content)
            rows = [
                record.fields for record in records if len(record.fields) == len(header)
            ]
            for position, column in enumerate(header):
                non_null = [
                    row[position] for row in rows if row[position] not in NULL_VALUES
                ]
                dtype = next(
                    dtype
                    for dtype in ("bigint", "double", "date", "string")
                    if all(is_parsable_as(field, dtype) for field in non_null)
                )
                counts = len(non_null), len(rows) - len(non_null)
                yield archive, file_name, column, position, (
                    dtype if non_null else "double"
                ), *counts


def csv_reject_report(data_dir: str) -> Iterator[tuple]:
    for archive, layout in LAYOUTS.items():
        for *row, _fields in get_rejected_rows(read_archive(data_dir, archive), layout):
            yield archive, *row


def listings_csv_load(data_dir: str) -> Iterator[tuple]:
    return (tuple(row.values()) for row in _read_valid_rows(data_dir, "listing_files"))


def crime_csv_load(data_dir: str) -> Iterator[tuple]:
    for row in _deduplicate_keep_last(
        _read_valid_rows(data_dir, "crime_files"), "file_name", "vano", "mes"
    ):
        yield tuple(value for name, value in row.items() if name != "record_no")


def epidemic_csv_load(data_dir: str) -> Iterator[tuple]:
    for row in _deduplicate_keep_last(
        _read_valid_rows(data_dir, "epidemic_files"), "location", "date"
    ):
        file_name, record_no, *values = row.values()
        yield *values, file_name, record_no


def stream_csv_ingest(data_dir: str) -> Iterator[tuple]:
    return load_log(read_archive(data_dir, "listing_files"))


def load_log(files: dict[str, str]) -> Iterator[tuple]:
    for name, content in files.items():
        valid = get_valid_rows({name: content}, schemas.LISTING_FILES)
        rejected = get_rejected_rows({name: content}, schemas.LISTING_FILES)
        latest_review = max(_get_non_null_values(valid, "last_review"), default=None)
        yield name, len(valid + rejected), len(valid), len(rejected), len(
            set(_get_non_null_values(valid, "id"))
        ), latest_review


def listings_report(data_dir: str) -> Iterator[tuple]:
    rows = _read_valid_rows(data_dir, "listing_files")
    yield "size", "rows", len(rows)
    yield "size", "columns", 16
    for column in schemas.LISTING_FILES.columns:
        yield "missing_share", column, _mean([row[column] is None for row in rows])
    for column in ("price", "minimum_nights"):
        yield "mean", column, _mean(_get_non_null_values(rows, column))
    for room_type, count in Counter(_get_non_null_values(rows, "room_type")).items():
        yield "room_count", room_type, count
        yield "room_share", room_type, count / len(rows)
    for borough, group_rows in _group_by(rows, "neighbourhood_group").items():
        yield "borough_price", borough, _mean(_get_non_null_values(group_rows, "price"))
    ranking = sorted(
        (-_mean(prices), name, len(group_rows))
        for name, group_rows in _group_by(rows, "neighbourhood").items()
        if (prices := _get_non_null_values(group_rows, "price"))
    )
    for negated_mean, name, row_count in ranking[:10]:
        yield "top_price", name, -negated_mean
        yield "top_rows", name, row_count


def crime_report(data_dir: str) -> Iterator[tuple]:
    files = read_archive(data_dir, "crime_files")
    for name, rows in _group_by(
        _read_valid_rows(data_dir, "crime_files"), "file_name"
    ).items():
        header, _ = csv_rules.parse_csv(name, files[name])
        n_columns_with_nulls = sum(
            len(_get_non_null_values(rows, column)) < len(rows) for column in header
        )
        robbed, stolen, recovered = means = [
            _round_ratio(sum(values), len(values), 3)
            for values in (
                _get_non_null_values(rows, column) for column in schemas.VEHICLE_COUNTS
            )
        ]
        recovery_rate = (
            None if None in means else _round_ratio(100 * recovered, robbed + stolen, 2)
        )
        metrics = [
            *means,
            recovery_rate,
            *_find_extreme_month(rows, min),
            *_find_extreme_month(rows, max),
        ]
        as_floats = (float(x) if isinstance(x, Fraction) else x for x in metrics)
        yield name, len(rows), n_columns_with_nulls, len(
            header
        ) - n_columns_with_nulls, *as_floats


def epidemic_report(data_dir: str) -> Iterator[tuple]:
    rows = _deduplicate_keep_last(
        _read_valid_rows(data_dir, "epidemic_files"), "location", "date"
    )
    snapshot = {
        row["location"]: row for row in rows if row["date"] == schemas.EXPORT_DATE
    }
    for section, measure, limit, excluded_location in (
        ("top_cases", "total_cases", 6, None),
        ("top_deaths", "total_deaths", 5, "World"),
    ):
        ranking = sorted(
            (row[measure] is None, -(row[measure] or 0), location, row[measure])
            for location, row in snapshot.items()
            if location != excluded_location
        )
        for position, (*_, location, value) in enumerate(ranking[:limit], start=1):
            yield section, location, position, value
    for measure in ("total_cases", "new_cases"):
        yield "world", measure, None, snapshot.get("World", {}).get(measure)
    deaths = _get_non_null_values(rows, "new_deaths")
    q1, q3 = np.quantile(deaths or [0], [0.25, 0.75]).tolist()
    yield "fences", "lower", None, q1 - 1.5 * (q3 - q1) if deaths else None
    yield "fences", "upper", None, q3 + 1.5 * (q3 - q1) if deaths else None
    yield "rows", "before", None, len(rows)
    yield "rows", "after", None, len(rows) - sum(value < 0 for value in deaths)
    for location, days in _group_by(rows, "location").items():
        first_case, first_death = (
            min((day["date"] for day in days if (day[measure] or 0) > 0), default=None)
            for measure in ("new_cases", "new_deaths")
        )
        yield "onset_lag", location, None, (
            (first_death - first_case).days if first_case and first_death else None
        )


def _find_extreme_month(rows: list[dict], agg_func) -> tuple:
    count = agg_func(_get_non_null_values(rows, "hom_doloso"), default=None)
    if count is None:
        return (None,) * 5
    year, month = min(
        (row["vano"], row["mes"]) for row in rows if row["hom_doloso"] == count
    )
    year_total = sum(_get_non_null_values(_group_by(rows, "vano")[year], "hom_doloso"))
    return count, year, month, year_total, _round_ratio(100 * count, year_total, 2)


def _read_valid_rows(data_dir: str, archive: str) -> list[dict]:
    return get_valid_rows(read_archive(data_dir, archive), LAYOUTS[archive])


def _deduplicate_keep_last(rows: Iterable[dict], *key_columns: str) -> list[dict]:
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )


def _get_non_null_values(rows: Iterable[dict], column: str) -> list:
    return [row[column] for row in rows if row[column] is not None]


def _group_by(rows: Iterable[dict], column: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        if row[column] is not None:
            groups[row[column]].append(row)
    return groups


def _mean(values: list) -> float | None:
    return sum(values) / len(values) if values else None


def _round_ratio(numerator, denominator, digits: int) -> Fraction | None:
    return round(Fraction(numerator) / denominator, digits) if denominator else None
