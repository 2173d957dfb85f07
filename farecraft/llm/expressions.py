"""String and array column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    element_at,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
    zip_with,
)

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE_PATTERN = r"[^\x20\x09-\x0D]"

_PREFIX_SUM_CHUNK_SIZE = 256


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract all non-overlapping matches, left to right. Null text is treated as empty."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), group)


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return extract_matches(text, f"{NON_SPACE_PATTERN}+")


def word_count(text: Column | str) -> Column:
    return size(words(text)).cast("long")


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that distinguishes documents even with null or duplicate ids."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("text_hash"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than for every array element."""
    return transform(F.array(value), lambda x: func(x))[0]


def _prefix_sums_from(initial: Column, values: Column) -> Column:
    return aggregate(
        values,
        F.array(initial),
        lambda acc, x: array_append(acc, element_at(acc, -1) + x),
    )


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array.

    Appending copies the array, so the sums are built in small chunks to keep long arrays cheap.
    """

    def split_into_chunks(array: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(array), lit(1)), lit(_PREFIX_SUM_CHUNK_SIZE)
        )
        return transform(
            starts, lambda start: F.slice(array, start, _PREFIX_SUM_CHUNK_SIZE)
        )

    def accumulate_chunks(chunks: Column) -> Column:
        totals = transform(
            chunks, lambda chunk: aggregate(chunk, lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(_prefix_sums_from(lit(0), totals), 1, size(chunks))
        return flatten(
            zip_with(
                offsets,
                chunks,
                lambda offset, chunk: F.slice(
                    _prefix_sums_from(offset, chunk), 2, _PREFIX_SUM_CHUNK_SIZE
                ),
            )
        )

    return bind_once(bind_once(values, split_into_chunks), accumulate_chunks)
