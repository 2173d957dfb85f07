"""DuckDB SQL reference queries for the ranking jobs."""

from farecraft.plans import shared_sql as sql
from farecraft.plans.features_sql import ticket_features_query
from farecraft.plans.shared_sql import PRICED_OFFERS, ROUTE, ROUTE_DAY, TICKETS

_USER_VECTORS = f"({sql.vectors('user_preference', 'user_id', 'user')})"

_VALIDATED_BODIES = """(
    SELECT request_id, document, CASE
        WHEN coalesce(body, '') = '' THEN 'empty_body'
        WHEN document IS NULL THEN 'malformed_json'
        WHEN json_type(document) <> 'OBJECT' THEN 'not_an_object'
        WHEN json_type(document, '$.candidate_tickets') IS DISTINCT FROM 'ARRAY'
            THEN 'no_ticket_array'
        WHEN len(list_filter(
            json_type(document, '$.candidate_tickets[*]'), lambda kind: kind <> 'OBJECT')) > 0
            THEN 'ticket_not_an_object'
    END AS reason
    FROM (
        SELECT DISTINCT request_id, body, CASE WHEN json_valid(body) THEN body END AS document
        FROM request_bodies
    )
)"""


def _json_text(key: str) -> str:
    return f"""CASE WHEN json_type(ticket, '$.{key}') NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
        THEN ticket ->> '{key}' END"""


def _json_integer(json_column: str, key: str, sql_type: str) -> str:
    return sql.cast_if_matches(f"({json_column} ->> '{key}')", "[+-]?[0-9]+", sql_type)


_FARE = sql.cast_if_matches(
    "(ticket ->> 'totalFare')",
    "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?",
    "DOUBLE",
)

UNUSABLE_REQUESTS = (
    f"SELECT request_id, reason FROM {_VALIDATED_BODIES} WHERE reason IS NOT NULL"
)

POSTED_TICKETS = f"""
SELECT request_id, (place - 1)::INTEGER AS pos, user_id, {_json_text("ticketRef")} AS ticket_ref,
       {_json_text("departureDate")} AS departure_date, {_json_text("startAirport")} AS start_airport,
       {_json_text("destAirport")} AS dest_airport, {_json_text("travelDuration")} AS travel_duration,
       {_json_integer("ticket", "notStop", "INTEGER")} AS not_stop,
       CASE WHEN isfinite({_FARE}) THEN {_FARE} END AS total_fare,
       {_json_text("segmentDepartureTime")} AS segment_departure_time,
       {_json_text("segmentArrivalTime")} AS segment_arrival_time,
       {_json_text("segmentAircraftType")} AS segment_aircraft_type,
       {_json_text("segmentDistance")} AS segment_distance
FROM (
    SELECT request_id, user_id, unnest(tickets) AS ticket, generate_subscripts(tickets, 1) AS place
    FROM (
        SELECT request_id, {_json_integer("document", "user_id", "BIGINT")} AS user_id,
               json_extract(document, '$.candidate_tickets[*]') AS tickets
        FROM {_VALIDATED_BODIES} WHERE reason IS NULL
    )
)
"""


def _ranked_tickets_query(tickets: str) -> str:
    return f"""(
    WITH ticket AS (FROM {tickets}), candidate AS ({ticket_features_query("ticket")})
    SELECT ticket.*, {sql.cosine_similarity("u.vector", "f.vector")} AS score,
           (row_number() OVER (PARTITION BY request_id ORDER BY score DESC, pos))::INTEGER AS rank
    FROM ticket JOIN ({sql.vectors("candidate", "request_id, pos", "flight")}) f
        USING (request_id, pos)
    LEFT JOIN {_USER_VECTORS} u USING (user_id))"""


CANDIDATE_SCORES = (
    f"SELECT request_id, pos, user_id, score FROM {_ranked_tickets_query(TICKETS)}"
)

RANKED_CANDIDATES = f"""
SELECT request_id, pos, score IS NOT NULL AS scored, score, rank FROM {_ranked_tickets_query(TICKETS)}
"""

QUEUED_TICKET_ORDER = (
    f"SELECT request_id, rank, pos, ticket_ref FROM {_ranked_tickets_query(TICKETS)}"
)

# Omit the ticket JSON because its whitespace and key order are unspecified.
POSTED_TICKET_ORDER = f"""
SELECT request_id, rank, pos, ticket_ref FROM {_ranked_tickets_query(f"({POSTED_TICKETS})")}
"""

RERANK_EFFECT = f"""
SELECT user_type, count(*) AS requests, count(*) FILTER (top_pos <> 0) AS changed,
       count(*) FILTER (top_fare = lowest_fare) AS top_is_cheapest,
       avg(first_fare) AS mean_first_fare, avg(top_fare) AS mean_top_fare
FROM (
    SELECT request_id, user_id, min(pos) FILTER (rank = 1) AS top_pos, min(fare) AS lowest_fare,
           min(fare) FILTER (rank = 1) AS top_fare, min(fare) FILTER (pos = 0) AS first_fare
    FROM (SELECT *, CASE WHEN {sql.is_valid_fare()} THEN total_fare END AS fare FROM {_ranked_tickets_query(TICKETS)})
    WHERE score IS NOT NULL GROUP BY ALL
) LEFT JOIN user_info USING (user_id) GROUP BY ALL
"""


def _cheapest_offer_vectors_query(partition_by: str) -> str:
    trip_columns = sql.trip_fields(
        "segments_departure_time_raw",
        "segments_arrival_time_raw",
        "segments_equipment_description",
        "segments_distance",
    )
    return f"""(
    WITH offer AS (
        SELECT itinerary_id, {ROUTE_DAY}, travel_duration, is_non_stop, {trip_columns}
        FROM (
            FROM {PRICED_OFFERS}
            QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY total_fare, itinerary_id) = 1
        )
    ) {sql.vectors("offer", f"itinerary_id, {ROUTE_DAY}", "flight")})"""


RECOMMENDATIONS = f"""
WITH usual AS (
    SELECT user_id, {ROUTE} FROM user_flight_records
    WHERE starting_airport IS NOT NULL AND destination_airport IS NOT NULL GROUP BY user_id, {ROUTE}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, {ROUTE}) = 1
)
SELECT user_id,
       (row_number() OVER (
           PARTITION BY user_id ORDER BY score DESC, itinerary_id))::INTEGER AS rank,
       itinerary_id, score
FROM (
    SELECT user_id, itinerary_id, {sql.cosine_similarity("u.vector", "o.vector")} AS score
    FROM usual JOIN {_USER_VECTORS} u USING (user_id)
    JOIN {_cheapest_offer_vectors_query(ROUTE_DAY)} o USING ({ROUTE})
) QUALIFY rank <= 5
"""

RANKING_QUALITY = f"""
SELECT user_type, count(*) AS records, avg(rivals) AS mean_rivals,
       avg(1 / rank) AS mean_reciprocal_rank, avg((rank = 1)::INTEGER) AS first_share
FROM (
    SELECT record_id, user_id, count(*) AS rivals, 1 + count(*) FILTER (
        {sql.cosine_similarity("u.vector", "o.vector")} - {sql.cosine_similarity("u.vector", "f.vector")} > 1e-9) AS rank
    FROM ({sql.vectors("user_flight_records", f"record_id, user_id, {ROUTE_DAY}", "flight")}) f
    JOIN {_USER_VECTORS} u USING (user_id)
    JOIN {_cheapest_offer_vectors_query(f"{ROUTE_DAY}, segments_departure_time_raw")} o USING ({ROUTE_DAY})
    GROUP BY ALL
) LEFT JOIN user_info USING (user_id) GROUP BY ALL
"""
