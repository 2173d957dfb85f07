"""Define the model's input features and convert their values to categories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from farecraft.functions.segments import first_segment, last_segment, summed_distance
from farecraft.functions.values import read_date, read_epoch, null_if_nan
from farecraft.operators.skew import skew_safe_join
from farecraft.schemas import HISTORY_FIELDS, PREFERENCE_FIELDS

USER, FLIGHT = "user", "flight"
TOWER_FIELDS = {USER: PREFERENCE_FIELDS, FLIGHT: HISTORY_FIELDS}

# Numeric fields are also treated as categorical, but are compared and sorted numerically.
FARE_FIELD = "total_fare"
INTEGER_FIELDS = (
    "segments_departure_time_epoch",
    "segments_arrival_time_epoch",
    "segments_distance",
)
NUMERIC_FIELDS = (FARE_FIELD, *INTEGER_FIELDS)

MISSING_CATEGORY = "None"


def value_text(field: str) -> Column:
    """Return a field's value as a canonical string, or null if it is null or NaN."""
    value = col(field)
    if field == "is_non_stop":
        return when(value, "True").when(~value, "False")
    if field == FARE_FIELD:
        return fare_to_string(value)
    return value.cast("string")


def fare_to_string(fare: Column) -> Column:
    # Adding zero normalizes -0.0 to 0.0.
    return (null_if_nan(fare) + 0.0).cast("string")


def category_of(field: str) -> Column:
    """Return a field's category. Null, NaN and the string ``None`` map to the same category."""
    return coalesce(value_text(field), lit(MISSING_CATEGORY))


def select_features(df: DataFrame, tower: str, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols`` followed by the tower's fields in encoding order."""
    return df.select(*keep_cols, *TOWER_FIELDS[tower])


def stringify_categoricals(df: DataFrame) -> DataFrame:
    """Convert string, date and boolean features to category strings, leaving numerics unchanged."""
    fields = [
        name for name in (*PREFERENCE_FIELDS, *HISTORY_FIELDS) if name in df.columns
    ]
    return df.withColumns(
        {name: category_of(name) for name in fields if name not in NUMERIC_FIELDS}
    )


def build_training_pairs(
    preferences: DataFrame, flight_records: DataFrame
) -> DataFrame:
    """Join each flight record to its user's preferences, dropping unmatched records."""
    return skew_safe_join(flight_records, preferences, ["user_id"], "inner")


def _trip_fields(
    departures_col: str, arrivals_col: str, aircraft_col: str, distances_col: str
) -> dict[str, Column]:
    return {
        "total_fare": null_if_nan("total_fare"),
        "segments_departure_time_epoch": read_epoch(first_segment(departures_col)),
        "segments_arrival_time_epoch": read_epoch(last_segment(arrivals_col)),
        "segments_aircraft_description": col(aircraft_col),
        "segments_distance": summed_distance(distances_col),
    }


def add_ticket_features(tickets: DataFrame) -> DataFrame:
    """Add the history fields to candidate tickets, so tickets and history share a vocabulary."""
    not_stop = col("not_stop")
    return tickets.withColumns(
        {
            "flight_date": read_date("departure_date"),
            "starting_airport": col("start_airport"),
            "destination_airport": col("dest_airport"),
            "is_non_stop": when(not_stop.isin(0, 1), not_stop == 1),
            **_trip_fields(
                "segment_departure_time",
                "segment_arrival_time",
                "segment_aircraft_type",
                "segment_distance",
            ),
        }
    )


def build_offer_features(offers: DataFrame) -> DataFrame:
    """Return each offer's id and history fields, parsed the same way as for tickets."""
    fields = _trip_fields(
        "segments_departure_time_raw",
        "segments_arrival_time_raw",
        "segments_equipment_description",
        "segments_distance",
    )
    return select_features(offers.withColumns(fields), FLIGHT, "itinerary_id")
