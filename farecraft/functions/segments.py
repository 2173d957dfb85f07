"""Expressions for segment lists: delimited strings with one entry per leg, such as ``ATL||CLT``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat_ws,
    element_at,
    lit,
    replace,
    split,
    substring_index,
    when,
)

from farecraft.functions.values import as_column, count_occurrences, read_distance

SEPARATOR = "||"
_SEPARATOR_PATTERN = r"\|\|"
_SEPARATOR_PLACEHOLDER = "\x1f"


def split_segments(packed: Column | str) -> Column:
    """Split a segment list into an array, keeping empty entries. Null input yields null."""
    # Spark recompiles the pattern for every row unless it is a single character, so splitting
    # on a one-character placeholder takes half the time.
    fast_split = split(
        replace(packed, lit(SEPARATOR), lit(_SEPARATOR_PLACEHOLDER)),
        _SEPARATOR_PLACEHOLDER,
    )
    has_placeholder = as_column(packed).contains(_SEPARATOR_PLACEHOLDER)
    return when(has_placeholder, split(packed, _SEPARATOR_PATTERN)).otherwise(
        fast_split
    )


def count_segments(packed: Column | str) -> Column:
    return count_occurrences(packed, SEPARATOR) + 1


def segment_entries(packed: Column | str) -> Column:
    """Split a segment list into an array. Null input yields an empty array."""
    return coalesce(split_segments(packed), array())


def pack_segments(entries: Column | str) -> Column:
    """Join an array into a segment list. Strings pass through; null becomes an empty string."""
    return concat_ws(SEPARATOR, entries)


def first_segment(packed: Column | str) -> Column:
    return substring_index(packed, SEPARATOR, 1)


def last_segment(packed: Column | str) -> Column:
    # Searching from the right matches a full split unless there are three consecutive pipes.
    is_ambiguous = as_column(packed).contains("|||")
    last_from_split = element_at(split(packed, _SEPARATOR_PATTERN), -1)
    return when(is_ambiguous, last_from_split).otherwise(
        substring_index(packed, SEPARATOR, -1)
    )


def summed_distance(packed: Column | str) -> Column:
    """Sum a list of segment distances, returning null if any entry fails to parse."""
    return aggregate(
        split_segments(packed),
        lit(0).cast("bigint"),
        lambda total, entry: total + read_distance(entry),
    )
