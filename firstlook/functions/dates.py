"""Strict date parsing and date arithmetic, independent of time zone."""

from firstlook.functions.sql import literal

# Matches a valid yyyy-MM-dd date, using regex syntax supported by both Spark and Arrow. Validating
# with a regex is much cheaper than letting a failed cast throw.
_YEAR = "(?:[1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = f"(?:[0-9]{{2}}{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"
_COMMON_DAY = (
    "(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
    "|(?:0[13-9]|1[0-2])-(?:29|30)"
    "|(?:0[13578]|1[02])-31)"
)
ISO_DAY_PATTERN = f"{_YEAR}-{_COMMON_DAY}|{_LEAP_YEAR}-02-29"

_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,6})?)?"


def regex_full_match(text: str, pattern: str) -> str:
    """Check that all of ``text`` matches a regex. A trailing newline is not ignored."""
    anchored = rf"\A(?:{pattern})\z"
    return f"{text} RLIKE {literal(anchored)}"


def date_or_null(text: str) -> str:
    """Parse ``text`` strictly as a yyyy-MM-dd date, returning null if it is invalid."""
    return f"if({regex_full_match(text, ISO_DAY_PATTERN)}, CAST({text} AS DATE), NULL)"


def date_or_error(text: str) -> str:
    """Parse ``text`` strictly as yyyy-MM-dd, preserving nulls and raising on invalid input."""
    error_message = f"concat('not a day written as yyyy-MM-dd: \"', {text}, '\"')"
    return f"if({text} IS NULL, NULL, coalesce({date_or_null(text)}, raise_error({error_message})))"


def timestamp_or_error(text: str) -> str:
    """Parse a date with an optional time, preserving nulls and raising on invalid input."""
    is_valid = regex_full_match(text, f"(?:{ISO_DAY_PATTERN})(?:[ T]{_TIME_PATTERN})?")
    error_message = f"concat('not a date or time: \"', {text}, '\"')"
    parsed = f"CAST({text} AS TIMESTAMP_NTZ)"
    return f"if({text} IS NULL OR {is_valid}, {parsed}, raise_error({error_message}))"


def elapsed_days(start: str, end: str) -> str:
    """Return the days elapsed between two timestamps, rounded down (23:00 to 01:00 is 0 days)."""
    micros = f"timestampdiff(MICROSECOND, {start}, {end})"
    micros_per_day = literal(24 * 60 * 60 * 1_000_000)
    return f"(({micros} - pmod({micros}, {micros_per_day})) DIV {micros_per_day})"
