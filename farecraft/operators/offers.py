"""Shared transformations that filter and deduplicate offers and explode them into legs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    lit,
    posexplode_outer,
)

from farecraft.functions.segments import segment_entries
from farecraft.functions.values import is_valid_fare, read_distance, read_epoch
from farecraft.schemas import ROUTE_DAY

# Maps each leg column to the segment list column it is derived from.
LEG_SOURCE_COLUMNS = {
    "departure_airport": "segments_departure_airport_code",
    "arrival_airport": "segments_arrival_airport_code",
    "departure_time": "segments_departure_time_raw",
    "arrival_time": "segments_arrival_time_raw",
    "airline_code": "segments_airline_code",
    "airline_name": "segments_airline_name",
    "aircraft_type": "segments_equipment_description",
    "distance": "segments_distance",
}
LINK_KEYS = ("departure_airport", "arrival_airport")


def get_source_columns(*leg_columns: str) -> list[str]:
    return [LEG_SOURCE_COLUMNS[name] for name in leg_columns]


def filter_priced_offers(itineraries: DataFrame) -> DataFrame:
    """Keep comparable offers: those with both airports, a flight date and a finite, positive fare."""
    has_required_keys = col("starting_airport").isNotNull()
    for name in ROUTE_DAY[1:]:
        has_required_keys &= col(name).isNotNull()
    return itineraries.filter(has_required_keys & is_valid_fare(col("total_fare")))


def deduplicate_offers(itineraries: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``itinerary_id`` and ``columns``, dropping duplicates of offers collected more than once."""
    return itineraries.select("itinerary_id", *columns).distinct()


def explode_segments(
    df: DataFrame, output_column: str, *source_columns: str
) -> DataFrame:
    """Return one row per entry across ``source_columns``. A null list does not affect the others."""
    return df.select(
        explode(concat(*map(segment_entries, source_columns))).alias(output_column)
    )


def zip_segments(df: DataFrame, *leg_columns: str) -> DataFrame:
    """Return one row per leg, with a 1-based ``leg_no`` and the given ``LEG_SOURCE_COLUMNS`` keys.

    The lists are zipped by position, so a code is never paired with another leg's name. A shorter
    or null list is padded with nulls, and a row whose lists are all null yields one all-null leg.
    """
    source_columns = get_source_columns(*leg_columns)
    passthrough_columns = [name for name in df.columns if name not in source_columns]
    segment_arrays = df.select(
        *passthrough_columns,
        *(
            segment_entries(LEG_SOURCE_COLUMNS[name]).alias(name)
            for name in leg_columns
        ),
    )
    legs = segment_arrays.select(
        *passthrough_columns,
        posexplode_outer(arrays_zip(*leg_columns)).alias("at", "leg"),
    )
    return legs.select(
        *passthrough_columns, coalesce(col("at") + 1, lit(1)).alias("leg_no"), "leg.*"
    )


def parse_legs(itineraries: DataFrame) -> DataFrame:
    """Return every offer's legs, with times parsed to epoch seconds and distances to numbers."""
    legs = zip_segments(
        deduplicate_offers(itineraries, *LEG_SOURCE_COLUMNS.values()),
        *LEG_SOURCE_COLUMNS,
    )
    return legs.select(
        "itinerary_id",
        "leg_no",
        *LINK_KEYS,
        read_epoch("departure_time").alias("departure_epoch"),
        read_epoch("arrival_time").alias("arrival_epoch"),
        "airline_code",
        "airline_name",
        "aircraft_type",
        read_distance("distance").alias("distance"),
    )


def count_legs(itineraries: DataFrame, *leg_columns: str) -> DataFrame:
    """Count the ``legs`` for each combination of ``leg_columns`` values.

    Trips repeat across searches, so the segment lists are pre-aggregated and each is split only once.
    """
    trip_counts = itineraries.groupBy(*get_source_columns(*leg_columns)).count()
    return (
        zip_segments(trip_counts, *leg_columns)
        .groupBy(*leg_columns)
        .agg(F.sum("count").alias("legs"))
    )
