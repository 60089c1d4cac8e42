"""CSV record boundary detection, shared by all read paths.

A quote opens a quoted field only at the start of a field, and only if a later quote in the file
closes it. Any other quote is a literal character. A record ends at the first line break outside
quoted fields. Empty lines are skipped.
"""

import codecs
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

_QUOTED_CONTENT = rb'[^"]*+(?:""[^"]*+)*+'
_OPENING_QUOTE = rb'"(?<![^,\n]")'

QUOTED_FIELD = re.compile(rb'%s(%s)"' % (_OPENING_QUOTE, _QUOTED_CONTENT))

_QUOTED = _OPENING_QUOTE + _QUOTED_CONTENT + b'"'
_CLOSING_QUOTE = re.compile(_QUOTED_CONTENT + b'"')
_RECORD = re.compile(rb'(?:[^"\n]++|%s|")*+\n?' % _QUOTED)
_EMPTY_LINES = re.compile(rb"(?:\r?\n)*+")

# Stops before a record whose quoted field is not closed within the current buffer.
_COMPLETE_RECORDS = re.compile(rb'(?:(?:[^"\n]++|%s|(?<=[^,\n])")*+\n)*+' % _QUOTED)


def lines_of(text: bytes) -> list[bytes]:
    """Return the non-empty lines, without line terminators."""
    return list(filter(None, (text + b"\n").replace(b"\r\n", b"\n").split(b"\n")))


def count_records(text: bytes) -> int:
    """Count the CSV records in ``text``."""
    return len(lines_of(QUOTED_FIELD.sub(b"_", text)))


def split_header(text: bytes) -> tuple[bytes, bytes]:
    """Split file content into its header and body, removing any byte order mark."""
    text = text.removeprefix(codecs.BOM_UTF8)
    end = _RECORD.match(text, _EMPTY_LINES.match(text).end()).end()
    return text[:end], text[end:]


def chunk_records(text: bytes, max_bytes: int) -> Iterator[bytes]:
    """Yield complete records in chunks of up to ``max_bytes``. A longer record is yielded alone."""
    start = 0
    while start < len(text):
        end = _COMPLETE_RECORDS.match(text, start, start + max_bytes).end()
        if end == start:
            end = _RECORD.match(text, start).end()
        yield text[start:end]
        start = end


def closes_quote(lines: bytes) -> bool:
    """Return whether ``lines`` would close a quoted field opened earlier in the file."""
    return bool(_CLOSING_QUOTE.match(lines))


class Split(NamedTuple):
    """A leading record fragment, complete records, a trailing fragment and final quote state."""

    head: bytes
    whole: bytes
    tail: bytes
    ends_inside: bool


def split_lines(lines: bytes, starts_in_quotes: bool, closes_later: bool) -> Split:
    """Split consecutive lines into complete records and leading and trailing fragments.

    ``starts_in_quotes`` means that the lines start inside a quoted field. ``closes_later`` means
    that a later quote in the file would close a field left open.
    """
    quote_prefix = b'"' if starts_in_quotes else b""
    text = quote_prefix + lines
    complete_end = _COMPLETE_RECORDS.match(text).end() if closes_later else len(text)
    if starts_in_quotes and not complete_end:
        return Split(lines, b"", b"", True)
    head_end = _RECORD.match(text).end() if starts_in_quotes else 0
    head = text[len(quote_prefix) : head_end]
    return Split(
        head, text[head_end:complete_end], text[complete_end:], complete_end < len(text)
    )


def split_line_batches(
    line_batches: Iterable[bytes], starts_in_quotes: bool, closes_later: bool
) -> Iterator[Split]:
    """Apply :func:`split_lines` to a stream of line batches, buffering only an incomplete record.

    Only the first split can have a head, and only the last can have a tail.
    """
    buffer, in_quotes = [], starts_in_quotes
    for lines in line_batches:
        head, complete_records, tail, in_quotes = split_lines(lines, in_quotes, True)
        buffer.append(head)
        if in_quotes and not tail:
            continue
        if starts_in_quotes:
            yield Split(b"".join(buffer), complete_records, b"", False)
        else:
            yield Split(b"", b"".join([*buffer, complete_records]), b"", False)
        buffer, starts_in_quotes = [tail], False
    yield split_lines(b"".join(buffer), starts_in_quotes, closes_later)
