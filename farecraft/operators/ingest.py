"""Parse the lines of delivered CSV files into typed offers.

Spark's CSV reader maps columns by position for every file in a directory, infers types from the
data and drops line numbers. Column order varies within a delivery, so this module parses each line
against the header of its own file.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_xor,
    col,
    collect_set,
    concat,
    count,
    expr,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from farecraft.functions import values
from farecraft.operators.skew import broadcast_if_small, skew_safe_join
from farecraft.schemas import OFFER_COLUMNS

_QUOTE = '"'
_QUOTED_PATTERN = '"[^"]*+"'
_FIELD_AND_COMMA_PATTERN = f'((?:[^",]++|{_QUOTED_PATTERN})*+),'
_PARSERS_BY_TYPE = {
    "string": lambda text: nullif(text, lit("")),
    "date": values.read_date,
    "boolean": values.read_flag,
    "double": values.read_decimal,
    "int": values.read_integer,
}


class Lines(NamedTuple):
    """A delivery's raw ``rows`` (file_name, line_no, line_text) and per-file metadata.

    ``files`` has one row per file with its ``header``, line count (``lines``) and ``checksum``,
    computed in a single pass.
    """

    rows: DataFrame
    files: DataFrame


class DeliverySummary(NamedTuple):
    """Line and header counts, plus a deterministic ``fingerprint`` to detect duplicate deliveries."""

    lines: int
    headers: int
    fingerprint: str


def line_checksum(column_name: str) -> Column:
    """Hash a line. Hashes are summed per file, so the file checksum is independent of read order."""
    return xxhash64(column_name).cast("decimal(20,0)")


def describe_lines(numbered_lines: DataFrame) -> Lines:
    """Compute each file's header, line count and checksum from lines that are already numbered."""
    header = when(col("line_no") == 1, col("line_text"))
    file_stats = numbered_lines.groupBy("file_name").agg(
        get(collect_set(header), 0).alias("header"),
        count("*").alias("lines"),
        F.sum(line_checksum("line_text")).alias("checksum"),
    )
    return Lines(numbered_lines, broadcast_if_small(file_stats))


def summarise_delivery(lines: Lines) -> DeliverySummary:
    digest = bit_xor(xxhash64("file_name", "header", col("checksum").cast("string")))
    line_count, header_count, digest = lines.files.agg(
        F.sum("lines"), count("header"), F.hex(digest)
    ).first()
    return DeliverySummary(
        line_count or 0, header_count, f"delivery-{line_count or 0}-{digest or 0}"
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(
        field.substr(lit(2), length(field) - 2), lit(_QUOTE * 2), lit(_QUOTE)
    )
    return when(field.startswith(_QUOTE) & field.endswith(_QUOTE), unescaped).otherwise(
        field
    )


def _split_fields(line: Column) -> Column:
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA_PATTERN))
    return when(line.contains(_QUOTE), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _validate_lines(lines: Lines) -> DataFrame:
    """Return data lines with their offer column positions (``places``) and any rejection ``reason``."""
    text = col("line_text")
    expected_columns = split(lit(",".join(map(values.camel_case, OFFER_COLUMNS))), ",")
    positions = transform(
        expected_columns, lambda name: (array_position("names", name) - 1).cast("int")
    )
    headers = (
        lines.files.withColumn("names", _split_fields(col("header")))
        .select("file_name", "header", size("names"), positions)
        .toDF("file_name", "header", "width", "places")
    )
    unquoted = when(
        text.contains(_QUOTE), regexp_replace(text, _QUOTED_PATTERN, "")
    ).otherwise(text)
    rejection_reason = values.first_failed_rule(
        {
            "no_header": isnull("header"),
            "empty_line": text == "",
            "unclosed_quote": unquoted.contains(_QUOTE),
            "repeated_header": text == col("header"),
            "field_count": values.count_occurrences(unquoted, ",") + 1 != col("width"),
        }
    )
    data_lines = lines.rows.filter(col("line_no") != 1)
    return skew_safe_join(data_lines, headers, ["file_name"]).withColumn(
        "reason", rejection_reason
    )


def parse_lines(lines: Lines) -> DataFrame:
    """Parse each data line into a typed offer; rejected lines keep ``line_text`` and a ``reason``.

    Empty, missing and unparseable values become null.
    """
    is_valid = isnull("reason")
    text = col("line_text")
    typed_columns = (
        _PARSERS_BY_TYPE[dtype](expr(f"get(fields, places[{index}])")).alias(name)
        for index, (name, dtype) in enumerate(OFFER_COLUMNS.items())
    )
    return (
        _validate_lines(lines)
        .withColumn("fields", when(is_valid, _split_fields(text)))
        .select(
            "file_name",
            "line_no",
            *typed_columns,
            when(~is_valid, text).alias("line_text"),
            "reason",
        )
    )


def parse_offers(lines: Lines) -> DataFrame:
    """Return one typed offer per valid data line."""
    return parse_lines(lines).filter(isnull("reason")).drop("line_text", "reason")


def get_rejected_lines(lines: Lines) -> DataFrame:
    """Return the data lines that ``parse_offers`` drops, each with its rejection reason."""
    return (
        _validate_lines(lines)
        .filter(isnotnull("reason"))
        .select(*lines.rows.columns, "reason")
    )
