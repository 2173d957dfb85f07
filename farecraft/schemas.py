"""Schemas and storage settings for every table that the jobs read or write."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and storage settings.

    Tables with a ``key`` support upserts; all others are append-only. ``dated_by`` names the column
    used to partition files by month. ``served`` tables belong to the booking application and are
    written to its database when a job is configured with one. ``distinct`` tables are deduplicated
    using a row hash stored in their files.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    served: bool = False
    distinct: bool = False

    @property
    def ddl(self) -> str:
        return _to_ddl(self.columns)

    @property
    def casts(self) -> list[str]:
        """SQL expressions that select each column by name and cast it to its declared type."""
        return [
            f"CAST(`{name}` AS {data_type})" for name, data_type in self.columns.items()
        ]

    @property
    def digest(self) -> str:
        """SQL for a row's SHA-256 hash, truncated to 128 bits. Adding zero normalises -0.0 to 0.0."""
        column_exprs = ", ".join(
            f"CAST(`{name}` AS {data_type}){' + 0' * (data_type == 'double')} AS `{name}`"
            for name, data_type in self.columns.items()
        )
        json_expr = f"to_json(struct({column_exprs}), map('ignoreNullFields', 'true'))"
        return f"unhex(left(sha2({json_expr}, 256), 32))"


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


ROUTE = ("starting_airport", "destination_airport")
ROUTE_DAY = (*ROUTE, "flight_date")
TRIP = (*ROUTE, "segments_departure_time_raw", "segments_airline_code")

SEGMENT_LIST_COLUMNS = (
    "segments_departure_time_raw",
    "segments_arrival_time_raw",
    "segments_departure_airport_code",
    "segments_arrival_airport_code",
    "segments_airline_code",
    "segments_airline_name",
    "segments_equipment_description",
    "segments_distance",
)

# Input features of the model's user tower and flight tower, in encoding order.
PREFERENCE_FIELDS = (
    "price_sensitivity",
    "preferred_airlines",
    "stopover_preference",
    "travel_class",
    "flight_time_preference",
    "airport_preference",
    "aircraft_type_preference",
    "flight_duration_preference",
    "travel_distance_preference",
)
HISTORY_FIELDS = (
    "flight_date",
    "starting_airport",
    "destination_airport",
    "travel_duration",
    "is_non_stop",
    "total_fare",
    "segments_departure_time_epoch",
    "segments_arrival_time_epoch",
    "segments_aircraft_description",
    "segments_distance",
)

OFFER_COLUMNS = {
    "flight_date": "date",
    **_string_columns(*ROUTE, "travel_duration"),
    "is_non_stop": "boolean",
    "total_fare": "double",
    "total_travel_distance": "int",
    **_string_columns(*SEGMENT_LIST_COLUMNS),
}
TICKET_COLUMNS = {
    **_string_columns(
        "ticket_ref",
        "departure_date",
        "start_airport",
        "dest_airport",
        "travel_duration",
    ),
    "not_stop": "int",
    "total_fare": "double",
    **_string_columns("segment_departure_time", "segment_arrival_time"),
    **_string_columns("segment_aircraft_type", "segment_distance"),
}
_FLIGHT_RECORD_COLUMNS = {
    "flight_date": "date",
    **_string_columns(*ROUTE, "travel_duration"),
    "is_non_stop": "boolean",
    "base_fare": "double",
    "total_fare": "double",
    "segments_departure_time_epoch": "bigint",
    "segments_arrival_time_epoch": "bigint",
    **_string_columns("segments_airline_name", "segments_aircraft_description"),
    "segments_duration_in_seconds": "int",
    "segments_distance": "int",
}
_LINE_COLUMNS = {"file_name": "string", "line_no": "bigint"}
_ROUTE_DAY_COLUMNS = {**_string_columns(*ROUTE), "flight_date": "date"}

# Offers.
ITINERARIES = TableSpec(
    "itineraries",
    {"itinerary_id": "bigint", "searched_at": "timestamp", **OFFER_COLUMNS},
)
ITINERARY_LINES = TableSpec("itinerary_lines", {**_LINE_COLUMNS, "line_text": "string"})
DELIVERED_OFFERS = TableSpec("delivered_offers", {**_LINE_COLUMNS, **OFFER_COLUMNS})
BROKEN_LINES = TableSpec(
    "broken_lines", {**ITINERARY_LINES.columns, "reason": "string"}
)
FLIGHT_INFO = TableSpec(
    "flight_info",
    {
        **_string_columns("start_airport", "dest_airport", "travel_duration"),
        "departure_date": "date",
        "total_fare": "double",
        "total_distance": "int",
        "is_not_stop": "int",
        **_string_columns(
            "arrival_date", "segment_departure_time", "segment_arrival_time"
        ),
        **_string_columns("segment_departure_airport", "segment_arrival_airport"),
        **_string_columns("segment_aircraft_type", "segment_distance"),
    },
    dated_by="departure_date",
    served=True,
    distinct=True,
)
FLIGHT_INFO_REJECTS = TableSpec(
    "flight_info_rejects",
    {**FLIGHT_INFO.columns, "reason": "string"},
    dated_by="departure_date",
    distinct=True,
)

# Fares.
PREDICT_PRICE_INFO = TableSpec(
    "predict_price_info",
    {**_string_columns("start_airport", "dest_airport", "price"), "date": "date"},
    served=True,
)
ROUTE_PRICES = TableSpec(
    "route_prices",
    {**_ROUTE_DAY_COLUMNS, "price": "double"},
    key=ROUTE_DAY,
    dated_by="flight_date",
)
CURRENT_FARES = TableSpec(
    "current_fares",
    {
        **_string_columns(*TRIP),
        "itinerary_id": "bigint",
        "total_fare": "double",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
    },
    key=TRIP,
    dated_by="segments_departure_time_raw",
)

# Dimensions and their source lookup tables.
_CITY_COLUMNS = {
    "city_id": "bigint",
    **_string_columns("city_name", "city_code", "latitude", "longitude"),
}
LOCATION_RESPONSES = TableSpec(
    "location_responses",
    {
        "response_id": "bigint",
        **_string_columns("sub_type", "keyword"),
        "status_code": "int",
        "body": "string",
    },
)
STORED_CITIES = TableSpec("stored_cities", _CITY_COLUMNS)
AIRLINE_LOOKUP = TableSpec(
    "airline_lookup", _string_columns("airline_name", "country", "alliance_key")
)
ALLIANCE_LOOKUP = TableSpec(
    "alliance_lookup",
    {"alliance_key": "string", "alliance_id": "bigint", "alliance_name": "string"},
)
AIRLINE_ALLIANCE_INFO = TableSpec(
    "airline_alliance_info",
    {"alliance_id": "bigint", "alliance_name": "string"},
    served=True,
)
AIRCRAFT_TYPE_INFO = TableSpec(
    "aircraft_type_info",
    _string_columns("aircraft_type_name", "manufacturer"),
    served=True,
)
AIRLINE_INFO = TableSpec(
    "airline_info",
    {**_string_columns("airline_name", "country"), "alliance_id": "bigint"},
    served=True,
)
CITY_INFO = TableSpec("city_info", _CITY_COLUMNS, served=True)
AIRPORT_INFO = TableSpec(
    "airport_info",
    {
        **_string_columns("airport_code", "airport_name"),
        "city_id": "bigint",
        **_string_columns("latitude", "longitude"),
    },
    served=True,
)
UNRESOLVED_AIRPORTS = TableSpec(
    "unresolved_airports", _string_columns("airport_code", "reason", "city_keyword")
)

# Travellers.
USER_INFO = TableSpec(
    "user_info",
    {
        "user_id": "bigint",
        "name": "string",
        "age": "int",
        **_string_columns("gender", "email", "user_type", "user_name"),
    },
    served=True,
)
USER_PREFERENCE = TableSpec(
    "user_preference",
    {"user_id": "bigint", **_string_columns(*PREFERENCE_FIELDS)},
    served=True,
)
USER_FLIGHT_RECORDS = TableSpec(
    "user_flight_records",
    {"record_id": "bigint", "user_id": "bigint", **_FLIGHT_RECORD_COLUMNS},
    served=True,
)

# Ranking.
_REQUEST_COLUMNS = {
    "request_id": "bigint",
    "user_id": "bigint",
    "received_at": "timestamp",
}
RANKING_REQUESTS = TableSpec(
    "ranking_requests",
    {
        **_REQUEST_COLUMNS,
        "candidate_tickets": f"array<struct<{_to_ddl(TICKET_COLUMNS)}>>",
    },
)
REQUEST_BODIES = TableSpec(
    "request_bodies",
    {"request_id": "bigint", "received_at": "timestamp", "body": "string"},
)
UNUSABLE_REQUESTS = TableSpec(
    "unusable_requests", {"request_id": "bigint", **_string_columns("reason", "body")}
)
REPLIES = TableSpec("replies", {"request_id": "bigint", "reply": "string"})
RANKED_TICKETS = TableSpec(
    "ranked_tickets",
    {
        "request_id": "bigint",
        "pos": "int",
        "scored": "boolean",
        "score": "double",
        "rank": "int",
    },
)
RECOMMENDATIONS = TableSpec(
    "recommendations",
    {"user_id": "bigint", "rank": "int", "itinerary_id": "bigint", "score": "double"},
)

# Model and training.
MODEL_WEIGHTS = TableSpec(
    "model_weights",
    {
        "weight_id": "bigint",
        **_string_columns("tower", "field_name", "category"),
        "idx": "int",
        "weights": "array<float>",
    },
)
VOCABULARY = TableSpec(
    "vocabulary",
    {
        "tower": "string",
        "idx": "int",
        **_string_columns("field_name", "text_value"),
        "number_value": "double",
        "category": "string",
    },
)
OPTIMIZER_STATE = TableSpec(
    "optimizer_state",
    {
        "slot": "int",
        "weights": "array<double>",
        "first_moment": "array<double>",
        "second_moment": "array<double>",
    },
)
EPOCH_LOSSES = TableSpec(
    "epoch_losses", {"epoch": "int", "pairs": "bigint", "loss": "double"}
)
CONTRASTIVE_LOSSES = TableSpec(
    "rival_losses",
    {"epoch": "int", "pairs": "bigint", "rivals": "bigint", "loss": "double"},
)
MODEL_COMPARISON = TableSpec(
    "model_comparison",
    {
        "model": "string",
        "records": "bigint",
        "mean_reciprocal_rank": "double",
        "first_share": "double",
    },
)
STEP_LOSSES = TableSpec(
    "step_losses", {"step": "int", "pairs": "bigint", "loss": "double"}
)

# Tables maintained by the streaming jobs.
PROCESSED_OFFERS = TableSpec(
    "seen_offers",
    {"itinerary_id": "bigint", "searched_at": "timestamp", **_string_columns(*ROUTE)},
    dated_by="searched_at",
)
HOURLY_TRAFFIC = TableSpec(
    "hourly_traffic",
    {
        "hour_start": "timestamp",
        "airport_code": "string",
        "departures": "bigint",
        "arrivals": "bigint",
    },
    key=("hour_start", "airport_code"),
    dated_by="hour_start",
)
CHEAPEST_FARES = TableSpec(
    "cheapest_fares",
    {
        **_ROUTE_DAY_COLUMNS,
        "total_fare": "double",
        "itinerary_id": "bigint",
        "searched_at": "timestamp",
    },
    key=ROUTE_DAY,
    dated_by="flight_date",
)
CODE_LISTS = TableSpec(
    "code_lists",
    {
        **_string_columns("kind", "item"),
        "first_seen": "timestamp",
        "last_seen": "timestamp",
    },
    key=("kind", "item"),
)
FARE_DROP_ALERTS = TableSpec(
    "fare_drop_alerts",
    {
        **_ROUTE_DAY_COLUMNS,
        "searched_at": "timestamp",
        "fare": "double",
        "previous_low": "double",
    },
    key=(*ROUTE_DAY, "searched_at"),
    dated_by="flight_date",
)
PROCESSED_REQUESTS = TableSpec(
    "seen_requests", {**_REQUEST_COLUMNS, "tickets": "bigint"}, dated_by="received_at"
)
REQUEST_SESSIONS = TableSpec(
    "request_sessions",
    {
        "user_id": "bigint",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "requests": "bigint",
        "tickets": "bigint",
    },
    key=("user_id", "session_end"),
)
ANSWERED_TICKETS = TableSpec(
    "answered_tickets",
    {
        "request_id": "bigint",
        "rank": "int",
        "pos": "int",
        "ticket_ref": "string",
        "received_at": "timestamp",
    },
    dated_by="received_at",
)
PROCESSED_RECORDS = TableSpec(
    "seen_records",
    {"record_id": "bigint", "flight_date": "date"},
    dated_by="flight_date",
)
MODEL_VERSIONS = TableSpec(
    "model_versions",
    {
        "version": "int",
        "steps": "int",
        "pairs": "bigint",
        "loss_before": "double",
        "loss_after": "double",
        "label": "string",
    },
)
