"""Project offers to the ``flight_info`` serving table schema and validate its constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    length,
    octet_length,
    when,
)

from farecraft.functions.segments import pack_segments
from farecraft.functions.values import first_failed_rule, integer_divide, null_if_nan
from farecraft.operators.skew import assign_row_ids
from farecraft.schemas import FLIGHT_INFO

MAX_TEXT_LENGTH = 255
BATCH_ROWS = 1000


def nonstop_flag(is_non_stop: Column) -> Column:
    """Return 1 for a non-stop offer and 0 otherwise, including when the flag is null."""
    return when(is_non_stop, 1).otherwise(0)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, because databases reject NaN."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns({name: null_if_nan(name) for name in float_cols})


def project_flight_info(offers: DataFrame) -> DataFrame:
    """Project offers to the table's 14 columns, dropping the offer id, search time and airlines."""
    columns = {
        "start_airport": col("starting_airport"),
        "dest_airport": col("destination_airport"),
        "travel_duration": col("travel_duration"),
        "departure_date": col("flight_date"),
        "total_fare": null_if_nan("total_fare"),
        "total_distance": col("total_travel_distance"),
        "is_not_stop": nonstop_flag(col("is_non_stop")),
        "arrival_date": col("segments_arrival_time_raw"),
        "segment_departure_time": pack_segments("segments_departure_time_raw"),
        "segment_arrival_time": pack_segments("segments_arrival_time_raw"),
        "segment_departure_airport": pack_segments("segments_departure_airport_code"),
        "segment_arrival_airport": pack_segments("segments_arrival_airport_code"),
        "segment_aircraft_type": pack_segments("segments_equipment_description"),
        "segment_distance": pack_segments("segments_distance"),
    }
    return offers.select(*(column.alias(name) for name, column in columns.items()))


def dedup_flight_info(offers: DataFrame) -> DataFrame:
    """Project and deduplicate offers, so those differing only in dropped columns become one row."""
    return project_flight_info(offers).distinct()


def rejection_reason() -> Column:
    """Return the first table constraint a row violates, or null if the row is valid."""
    string_cols = [
        name for name, dtype in FLIGHT_INFO.columns.items() if dtype == "string"
    ]
    fare = col("total_fare")
    # Byte length is much cheaper than character length, so check it first to skip most rows.
    is_too_long = (greatest(*map(octet_length, string_cols)) > MAX_TEXT_LENGTH) & (
        greatest(*map(length, string_cols)) > MAX_TEXT_LENGTH
    )
    return first_failed_rule(
        {
            "missing_key": (
                isnull("start_airport")
                | isnull("dest_airport")
                | isnull("departure_date")
            ),
            "too_long": is_too_long,
            "out_of_range": (fare < 0)
            | (fare == float("inf"))
            | (col("total_distance") < 0),
        }
    )


def split_rejects(flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split flights into valid rows and rejected rows, the latter with a ``reason`` column."""
    validated = flights.withColumn("reason", rejection_reason())
    return validated.filter(isnull("reason")).drop("reason"), validated.filter(
        isnotnull("reason")
    )


def count_flights(flights: DataFrame) -> DataFrame:
    """Return a single row with the total, accepted and rejected row counts for a load."""
    return flights.select(rejection_reason().alias("reason")).agg(
        count("*").alias("total_rows"),
        count_if(isnull("reason")).alias("accepted_rows"),
        count("reason").alias("rejected_rows"),
    )


def assign_batch_numbers(flights: DataFrame, batch_size: int = BATCH_ROWS) -> DataFrame:
    """Assign row ids and fixed-size batch numbers to distinct flights, ordered by all columns."""
    batch_no = integer_divide("row_id", batch_size)
    numbered_flights = assign_row_ids(flights, flights.columns)
    return numbered_flights.select(
        "row_id", batch_no.alias("batch_no"), *flights.columns
    )


def slice_batch(
    numbered_flights: DataFrame, start: int, size: int = BATCH_ROWS
) -> DataFrame:
    """Return the flights with ``row_id`` in ``[start, start + size)``, ready to be loaded."""
    in_batch = col("row_id").between(start, start + size - 1)
    return numbered_flights.filter(in_batch).drop("row_id", "batch_no")
