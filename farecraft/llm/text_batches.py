"""Vectorised helpers for processing Arrow batches of text in Spark tasks."""

import sys
import unicodedata
from collections.abc import Callable, Iterator
from enum import IntEnum
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from farecraft.llm.expressions import null_to_empty

_SLICE_BYTES = 2**19
_ROW_OVERHEAD_BYTES = 512


class CharacterClass(IntEnum):
    """Coarse Unicode character classes. The first three members are the letter classes."""

    LOWER, UPPER, UNCASED, MARK, DIGIT, SPACE, LINE_END = range(7)
    PAUSE, EMPHASIS, PUNCTUATION, SYMBOL, OTHER = range(7, 12)


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to ``CharacterClass``."""
    char_class = CharacterClass
    class_by_category = {
        "Ll": char_class.LOWER,
        "Lu": char_class.UPPER,
        "L": char_class.UNCASED,
        "M": char_class.MARK,
        "N": char_class.DIGIT,
        "Z": char_class.SPACE,
        "P": char_class.PUNCTUATION,
        "S": char_class.SYMBOL,
    }
    categories = list(map(unicodedata.category, map(chr, range(sys.maxunicode + 1))))
    for category in set(categories):
        class_by_category.setdefault(
            category, class_by_category.get(category[0], char_class.OTHER)
        )
    table = np.fromiter(map(class_by_category.get, categories), np.uint8)
    overrides = {
        "\t": char_class.SPACE,
        "\n\v\f\r": char_class.LINE_END,
        ".,;:": char_class.PAUSE,
        "!?": char_class.EMPHASIS,
        "#*%&@\\": char_class.SYMBOL,
        "�": char_class.OTHER,
    }
    for characters, value in overrides.items():
        table[to_code_points(characters)] = value
    return table


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Arrow can decode it."""
    return make_valid_utf8(null_to_empty(text))


def to_utf8_bytes(text: Column | str) -> Column:
    return null_to_empty(text).cast("binary")


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about 512 KiB to bound memory usage."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES
    )
    split_points = np.flatnonzero(np.diff(cumulative_bytes // _SLICE_BYTES)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``func`` to slices of non-null texts and any extra columns."""

    def apply_in_slices(texts, *extra_columns):
        columns = (texts, *extra_columns)
        results = [
            func(*(column[rows] for column in columns))
            for rows in iter_batch_slices(texts)
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_slices, return_type)


def compute_histograms(
    row_indices: np.ndarray, bins: np.ndarray, num_rows: int, width: int
) -> np.ndarray:
    """Return per-row bin counts as a matrix of shape (``num_rows``, ``width``)."""
    return np.bincount(row_indices * width + bins, minlength=num_rows * width).reshape(
        num_rows, width
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
