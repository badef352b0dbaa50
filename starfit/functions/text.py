"""Strict parsing of delimited text. Malformed values parse to null instead of failing the job."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    replace,
    split,
    when,
)

GENRE_SEPARATOR = "|"
_SENTINEL = "\n"

# A cast alone would also accept tabs, exponents, "NaN" and type suffixes such as "4f".
_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def split_fields(line: Column, separator: str) -> Column:
    """Split ``line`` on a literal separator, keeping empty fields. Quotes are treated as ordinary characters."""
    regex_split = split(line, re.escape(separator))
    if len(separator) < 2:
        return regex_split
    # A multi-character separator is recompiled as a regex for every row; a single-character sentinel avoids that.
    sentinel_split = split(replace(line, lit(separator), lit(_SENTINEL)), _SENTINEL)
    return when(line.contains(_SENTINEL), regex_split).otherwise(sentinel_split)


def parse_integer(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer, allowing leading and trailing spaces."""
    return when(text.rlike(_INTEGER), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a double in the format of :func:`parse_integer`, optionally followed by a decimal point and digits."""
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def split_genres(genres: Column) -> Column:
    """Split a delimited genre string into its distinct, non-empty genres, without normalizing them."""
    return array_distinct(array_remove(split_fields(genres, GENRE_SEPARATOR), ""))
