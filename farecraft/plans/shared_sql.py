"""Reusable DuckDB expressions and subqueries for the jobs' reference SQL.

The reference SQL favours simplicity over scalability and shares no code with the Spark operators,
so it serves as an independent check on their results.
"""

ROUTE = "starting_airport, destination_airport"
ROUTE_DAY = f"{ROUTE}, flight_date"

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
NUMERIC_FIELDS = (
    "total_fare",
    "segments_departure_time_epoch",
    "segments_arrival_time_epoch",
    "segments_distance",
)


def split_segments(column: str) -> str:
    return f"string_split({column}, '||')"


def is_valid_fare(fare: str = "total_fare") -> str:
    return f"(isfinite({fare}) AND {fare} > 0)"


def nan_to_null(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def cast_if_matches(expr: str, pattern: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS {data_type}) END"


def date(expr: str) -> str:
    return cast_if_matches(expr, r"\d{4}-\d\d-\d\d", "DATE")


def parse_distance(expr: str) -> str:
    return cast_if_matches(expr, r"\d{1,6}", "INTEGER")


def epoch_millis(expr: str) -> str:
    """Parse an ISO 8601 timestamp string to epoch milliseconds, or null if it is malformed."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}[+-]((0\d|1[0-7]):[0-5]\d|18:00)"
    return f"epoch_ms({cast_if_matches(expr, pattern, 'TIMESTAMPTZ')})"


def epoch_seconds(expr: str) -> str:
    return f"floor({epoch_millis(expr)} / 1000)::BIGINT"


def first_word(expr: str) -> str:
    return rf"nullif(regexp_extract({expr}, '[^\p{{Z}}\t-\r\x85]+'), '')"


def text_value(field: str) -> str:
    """Return a model field's category as a string, or null for a non-missing numeric value."""
    if field in NUMERIC_FIELDS:
        return f"CASE WHEN {field} IS NULL OR isnan({field}) THEN 'None' END"
    if field == "is_non_stop":
        return "CASE is_non_stop WHEN true THEN 'True' WHEN false THEN 'False' ELSE 'None' END"
    return f"coalesce({field}::VARCHAR, 'None')"


def unpivot_fields(relation: str, id_columns: str, fields: tuple[str, ...]) -> str:
    """Unpivot ``relation`` to one row per input row and model field."""
    return " UNION ALL ".join(f"""
        SELECT {id_columns}, {field_no} AS field_no, '{field}' AS field_name,
               {text_value(field)} AS text_value,
               ({nan_to_null(field) if field in NUMERIC_FIELDS else "NULL"})::DOUBLE AS number_value,
               {"number_value" if field in NUMERIC_FIELDS else field} IS NOT NULL AS is_present
        FROM {relation}""" for field_no, field in enumerate(fields))


def join_vocabulary(relation: str, id_columns: str, tower: str) -> str:
    """Left join each field value of ``relation`` to its category's vocabulary index and weights."""
    return f"""
    SELECT v.*, w.idx, w.weights
    FROM ({unpivot_fields(relation, id_columns, PREFERENCE_FIELDS if tower == "user" else HISTORY_FIELDS)}) v
    LEFT JOIN (
        SELECT field_name, idx, weights,
               CASE WHEN field_name IN {NUMERIC_FIELDS} THEN TRY_CAST(category AS DOUBLE) END AS number,
               CASE WHEN number IS NULL THEN category END AS label
        FROM model_weights WHERE tower = '{tower}' AND idx >= 0
    ) w ON v.field_name = w.field_name AND v.text_value IS NOT DISTINCT FROM w.label
       AND v.number_value IS NOT DISTINCT FROM w.number"""


def vectors(relation: str, id_columns: str, tower: str) -> str:
    """Compute each row's embedding ``vector`` as the bias plus the sum of all matching weights."""
    return f"""
    SELECT {id_columns}, list_reduce(
        list_prepend(bias, coalesce(found, [])),
        lambda total, more: list_transform(total, lambda x, place: x + more[place])
    ) AS vector
    FROM (
        SELECT {id_columns}, list(weights::DOUBLE[] ORDER BY field_no) FILTER (idx IS NOT NULL) AS found
        FROM ({join_vocabulary(relation, id_columns, tower)}) GROUP BY ALL
    ), (SELECT weights::DOUBLE[] AS bias FROM model_weights WHERE tower = '{tower}' AND idx = -1)"""


def cosine_similarity(left: str, right: str) -> str:
    norms = (
        f"greatest(sqrt(list_dot_product({vector}, {vector})), 1e-6)"
        for vector in (left, right)
    )
    return f"list_dot_product({left}, {right}) / ({' * '.join(norms)})"


def trip_fields(departures: str, arrivals: str, aircraft: str, distances: str) -> str:
    """Build the select list that derives the last five ``HISTORY_FIELDS`` from a ticket or offer."""
    return f"""
    {nan_to_null("total_fare")} AS total_fare,
    {epoch_seconds(split_segments(departures) + "[1]")} AS segments_departure_time_epoch,
    {epoch_seconds(split_segments(arrivals) + "[-1]")} AS segments_arrival_time_epoch,
    {aircraft} AS segments_aircraft_description,
    list_reduce(
        list_transform({split_segments(distances)}, lambda miles: ({parse_distance("miles")})::BIGINT),
        lambda total, more: total + more
    ) AS segments_distance"""


DISTINCT_OFFERS = "(SELECT DISTINCT * FROM itineraries)"

IS_PRICED = f"""starting_airport IS NOT NULL AND destination_airport IS NOT NULL
    AND flight_date IS NOT NULL AND {is_valid_fare()}"""

PRICED_OFFERS = f"(SELECT DISTINCT * FROM itineraries WHERE {IS_PRICED})"

DAILY_FARES = (
    f"(SELECT {ROUTE_DAY}, min(total_fare) AS fare FROM {PRICED_OFFERS} GROUP BY ALL)"
)

TICKETS = """(
    SELECT request_id, user_id, received_at, (place - 1)::INTEGER AS pos, ticket.*
    FROM (
        SELECT request_id, user_id, received_at, unnest(candidate_tickets) AS ticket,
               generate_subscripts(candidate_tickets, 1) AS place
        FROM (SELECT DISTINCT ON (request_id) * FROM ranking_requests)
    )
)"""

PLACE_HITS = """(
    SELECT sub_type, keyword, hit ->> 'name' AS name, hit ->> 'iataCode' AS iata_code,
           hit ->> '$.address.cityName' AS city_name,
           hit ->> '$.address.countryCode' AS country_code,
           TRY_CAST(hit ->> '$.geoCode.latitude' AS DOUBLE) AS latitude,
           TRY_CAST(hit ->> '$.geoCode.longitude' AS DOUBLE) AS longitude
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.data[0]') END AS hit
        FROM location_responses
        WHERE status_code = 200 AND keyword IS NOT NULL AND sub_type IN ('AIRPORT', 'CITY')
        QUALIFY response_id = max(response_id) OVER (PARTITION BY sub_type, keyword)
    )
    WHERE json_type(hit) = 'OBJECT'
)"""


def explode_legs(offers: str) -> str:
    """Explode the segment lists of ``offers`` into one row per offer and leg."""
    segment_columns = {
        "departure_airport": "segments_departure_airport_code",
        "arrival_airport": "segments_arrival_airport_code",
        "departure_time": "segments_departure_time_raw",
        "arrival_time": "segments_arrival_time_raw",
        "airline_code": "segments_airline_code",
        "airline_name": "segments_airline_name",
        "aircraft_type": "segments_equipment_description",
        "distance_text": "segments_distance",
    }
    length_exprs = ", ".join(
        f"len({split_segments(column)})" for column in segment_columns.values()
    )
    leg_exprs = ", ".join(
        f"{split_segments(column)}[leg_no] AS {alias}"
        for alias, column in segment_columns.items()
    )
    return f"""(
    SELECT *, {leg_exprs}
    FROM (
        SELECT *, unnest(generate_series(1, greatest(1, {length_exprs})))::INTEGER AS leg_no
        FROM {offers}
    ))"""
