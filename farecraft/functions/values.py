"""Strict parsers for raw strings, and small conversion helpers.

Spark's casts are lenient: they trim whitespace and accept ``2024-4`` as a date and ``NaN`` as a
fare. These parsers validate the exact format first and return null for anything else. None of them
depends on the session time zone or ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    format_string,
    lit,
    nanvl,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}T\d\d:\d\d:\d\d\.\d{{3}}[+-]\d\d:\d\d"
_DURATION_PATTERN = r"\AP(?=T?\d)(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?)?\z"
_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def _cast_if_matches(text: Column | str, pattern: str, kind: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(kind))


def read_date(text: Column | str) -> Column:
    """Parse a date in ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def read_time(text: Column | str) -> Column:
    """Parse a timestamp in ``yyyy-MM-ddTHH:mm:ss.SSS[+-]HH:mm`` format."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp")


def read_epoch(text: Column | str) -> Column:
    """Parse a timestamp into whole seconds since the Unix epoch."""
    return unix_seconds(read_time(text))


def read_distance(text: Column | str) -> Column:
    """Parse a distance of one to six digits."""
    return _cast_if_matches(text, r"\d{1,6}", "int")


def read_integer(text: Column | str, kind: str = "int") -> Column:
    """Parse an optionally signed integer that fits in the data type ``kind``."""
    return _cast_if_matches(text, _INTEGER_PATTERN, kind)


def read_decimal(text: Column | str) -> Column:
    """Parse an optionally signed decimal with no exponent, digit grouping or currency symbol."""
    return _cast_if_matches(text, _DECIMAL_PATTERN, "double")


def read_number(text: Column | str) -> Column:
    """Parse a finite number with an optional exponent."""
    number = _cast_if_matches(
        text, rf"{_DECIMAL_PATTERN}(?:[eE]{_INTEGER_PATTERN})?", "double"
    )
    return when(F.abs(number) < float("inf"), number)


def read_flag(text: Column | str) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    return _cast_if_matches(text, "(?i:true|false)", "boolean")


def read_duration_minutes(text: Column | str) -> Column:
    """Parse a ``P[nD][T[nH][nM]]`` duration into minutes. At least one component is required."""
    days, hours, minutes = (
        concat(lit("0"), regexp_extract(text, _DURATION_PATTERN, group)).try_cast(
            "decimal(19,0)"
        )
        for group in (1, 2, 3)
    )
    total_minutes = (days * 1440 + hours * 60 + minutes).try_cast("bigint")
    return when(as_column(text).rlike(_DURATION_PATTERN), total_minutes)


def count_occurrences(text: Column | str, substring: str) -> Column:
    """Count non-overlapping occurrences of ``substring``, left to right, without splitting."""
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(substring)))
    return integer_divide(removed_bytes, len(substring.encode()))


def first_word(text: Column | str) -> Column:
    """Return the first token delimited by Unicode whitespace, or null if there is none."""
    return regexp_substr(text, lit(r"\P{IsWhite_Space}+"))


def null_if_nan(number: Column | str) -> Column:
    return nanvl(number, lit(None))


def is_valid_fare(fare: Column) -> Column:
    """Check that a fare is finite and positive. NaN fails, as Spark orders it above infinity."""
    return (fare > 0) & (fare < float("inf"))


def valid_fare_or_null(fare: Column) -> Column:
    """Return the fare if it is finite and positive, otherwise null."""
    return when(is_valid_fare(fare), fare)


def decimal_text(number: Column) -> Column:
    """Format a double as the shortest string that round-trips, with at least one decimal place.

    A plain cast uses scientific notation below 0.001 and from ten million up. Those values are
    converted to fixed-point notation when they fit in ``decimal(38,18)``.
    """
    shortest = number.cast("string")
    padded = format_string("%.18f", shortest.try_cast("decimal(38,18)").cast("double"))
    fixed_point = regexp_replace(padded, r"(?<=\d)0+\z", "")
    has_exponent = shortest.contains("E")
    return when(
        has_exponent & (fixed_point.try_cast("double") == number), fixed_point
    ).otherwise(shortest)


def integer_divide(dividend: Column | str, divisor: int) -> Column:
    """Perform integer division, which unlike ``/`` stays exact beyond 2**53."""
    return call_function("div", dividend, lit(divisor))


def time_bucket(instant: Column | str, bucket_micros: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the Unix epoch."""
    epoch_micros = unix_micros(instant)
    return integer_divide(
        epoch_micros - pmod(epoch_micros, bucket_micros), bucket_micros
    )


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(time_bucket(instant, MICROS_PER_DAY).cast("int"))


def truncate_to_utc_hour(instant: Column | str) -> Column:
    return timestamp_micros(time_bucket(instant, MICROS_PER_HOUR) * MICROS_PER_HOUR)


def first_failed_rule(rules: dict[str, Column]) -> Column:
    """Return the name of the first rule whose failure condition is true, or null if none is."""
    return coalesce(*(when(is_violated, name) for name, is_violated in rules.items()))


def camel_case(name: str) -> str:
    """Convert a column name to its CSV header and JSON form: ``flight_date`` to ``flightDate``."""
    head, *rest = name.split("_")
    return head + "".join(word.capitalize() for word in rest)
