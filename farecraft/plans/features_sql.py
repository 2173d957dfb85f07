"""DuckDB SQL reference queries for the feature engineering jobs."""

from farecraft.plans import shared_sql as sql
from farecraft.plans.shared_sql import HISTORY_FIELDS, NUMERIC_FIELDS, PREFERENCE_FIELDS


def ticket_features_query(tickets: str) -> str:
    trip_columns = sql.trip_fields(
        "segment_departure_time",
        "segment_arrival_time",
        "segment_aircraft_type",
        "segment_distance",
    )
    return f"""
    SELECT request_id, pos, user_id, {sql.date("departure_date")} AS flight_date,
           start_airport AS starting_airport, dest_airport AS destination_airport, travel_duration,
           CASE not_stop WHEN 1 THEN true WHEN 0 THEN false END AS is_non_stop, {trip_columns}
    FROM {tickets}"""


CANDIDATE_FEATURES = ticket_features_query(sql.TICKETS)

_PAIR_FIELDS = ", ".join(
    f"{sql.nan_to_null(field) if field in NUMERIC_FIELDS else sql.text_value(field)} AS {field}"
    for field in (*PREFERENCE_FIELDS, *HISTORY_FIELDS)
)

TRAINING_PAIRS = f"""
SELECT record_id, user_id, {_PAIR_FIELDS}
FROM user_flight_records JOIN user_preference USING (user_id)
"""

VOCABULARY = f"""
SELECT tower, (row_number() OVER (
           PARTITION BY tower ORDER BY field_no, number_value NULLS LAST, text_value) - 1
       )::INTEGER AS idx, field_name, text_value, number_value
FROM (
    SELECT DISTINCT * EXCLUDE (is_present) FROM (
        {sql.unpivot_fields("user_preference", "'user' AS tower", PREFERENCE_FIELDS)}
        UNION ALL {sql.unpivot_fields("user_flight_records", "'flight'", HISTORY_FIELDS)}
    )
)
"""

ENCODED_RECORDS = f"""
SELECT record_id, coalesce(list(idx ORDER BY idx) FILTER (idx IS NOT NULL), []) AS indices
FROM ({sql.join_vocabulary("user_flight_records", "record_id", "flight")}) GROUP BY ALL
"""

DENSE_FEATURES = f"""
WITH held AS (
    SELECT record_id, field_no, text_value, number_value
    FROM ({sql.unpivot_fields("user_flight_records", "record_id", HISTORY_FIELDS)}) WHERE is_present
), frequent AS (
    SELECT field_no, text_value, number_value FROM held GROUP BY field_no, text_value, number_value
    QUALIFY row_number() OVER (
        PARTITION BY field_no ORDER BY count(*) DESC, number_value, text_value) <= 10
), placed AS (
    SELECT *, row_number() OVER (ORDER BY field_no, number_value, text_value) - 1 AS idx
    FROM frequent
), active AS (
    SELECT record_id, list(idx) AS indices FROM held JOIN placed
        ON held.field_no = placed.field_no
        AND held.text_value IS NOT DISTINCT FROM placed.text_value
        AND held.number_value IS NOT DISTINCT FROM placed.number_value
    GROUP BY ALL
)
SELECT record_id,
       list_transform(range(108), lambda idx: coalesce(list_contains(indices, idx), false)::FLOAT)
           AS features
FROM user_flight_records LEFT JOIN active USING (record_id)
"""

VOCABULARY_COVERAGE = f"""
WITH candidate AS ({CANDIDATE_FEATURES}), seen AS (
    {sql.join_vocabulary("user_flight_records", "'history' AS source", "flight")}
    UNION ALL {sql.join_vocabulary("candidate", "'candidates' AS source", "flight")}
)
SELECT source, field_name, count(field_no) AS total_rows,
       count(field_no) - count(idx) AS unknown_rows,
       count(DISTINCT (text_value, number_value)) FILTER (idx IS NULL AND field_no IS NOT NULL)
           AS unknown_values
FROM (
    SELECT source, unnest({list(HISTORY_FIELDS)}) AS field_name
    FROM (VALUES ('history'), ('candidates')) sources(source)
) LEFT JOIN seen USING (source, field_name)
GROUP BY ALL
"""

TOWER_EMBEDDINGS = f"""
SELECT 'user' AS tower, user_id AS entity_id, vector AS embedding
FROM ({sql.vectors("user_preference", "user_id", "user")})
UNION ALL SELECT 'flight', * FROM ({sql.vectors("user_flight_records", "record_id", "flight")})
"""
