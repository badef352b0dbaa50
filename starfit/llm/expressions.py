"""Column expressions for words and word spans.

A span is a ``struct<start, end>`` of zero-based word positions, with ``end`` exclusive.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    flatten,
    get,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPANS_TYPE = "array<struct<start: int, end: int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Sum an integer array."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract the words of ``text`` in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def span(start: Column, end: Column) -> Column:
    """Build the half-open span ``[start, end)``."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into a sorted array. Null input returns an empty array."""

    def merge_sorted_bounds(starts: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    sorted_bounds = struct(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    )
    merged = let(
        sorted_bounds,
        lambda bounds: merge_sorted_bounds(bounds["starts"], bounds["ends"]),
    )
    return coalesce(merged, array().cast(SPANS_TYPE))


def n_covered(spans: Column) -> Column:
    """Count the words covered by ``spans``, which must not overlap."""
    return total(transform(spans, lambda s: s["end"] - s["start"]))


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words covered by ``spans``, which must be merged. Remaining words keep their trailing whitespace."""

    def drop_covered(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(words))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
        )

    cleaned = array_join(
        let(
            extract_words(
                text, f"{WHITESPACE_PATTERN}*{WORD_PATTERN}{WHITESPACE_PATTERN}*"
            ),
            drop_covered,
        ),
        "",
    )
    return when(size(spans) > 0, cleaned).otherwise(text)
