"""Escape and detect raw file names that Spark's readers would skip or misread."""

import logging
import re
from urllib.parse import quote

from pyspark.sql import SparkSession

from firstlook.storage.files import Folder

log = logging.getLogger(__name__)

COMPRESSED_SUFFIX_PATTERN = "[.](gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"

# Spark skips names with a leading dot or underscore, cannot open names containing a colon,
# and treats some suffixes specially.
_ESCAPE_PREFIX = "~escaped~"
_NEEDS_ESCAPING = re.compile(
    rf"^([._]|{_ESCAPE_PREFIX}|$)|[/:\0]|\._COPYING_$|{COMPRESSED_SUFFIX_PATTERN}"
)

# Spark reports file names URL-encoded.
_STORED_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B'))"

# SQL expression for the original, unescaped name of a row's source file.
FILE_NAME_EXPR = (
    f"if(startswith(_metadata.file_name, '{_ESCAPE_PREFIX}'), "
    f"url_decode(substring({_STORED_NAME_EXPR}, {len(_ESCAPE_PREFIX) + 1})), {_STORED_NAME_EXPR})"
)


def escape_file_name(name: str) -> str:
    """Escape ``name`` so Spark can read the file. :data:`FILE_NAME_EXPR` reverses the escaping."""
    if not _NEEDS_ESCAPING.search(name):
        return name
    return _ESCAPE_PREFIX + quote(name, safe="").replace(".", "%2E")


def skipped_files(spark: SparkSession, folder: str) -> list[str]:
    """Log and return the hidden names that Spark skips in a folder, excluding ``_SUCCESS``."""
    names = [name for name in Folder(spark, folder).hidden() if name != "_SUCCESS"]
    if names:
        log.warning("not read from %s, since Spark skips such names: %s", folder, names)
    return names
