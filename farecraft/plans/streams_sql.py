"""DuckDB reference SQL for the streaming jobs' tables after all input has been processed."""

from farecraft.plans import shared_sql as sql
from farecraft.plans.shared_sql import PRICED_OFFERS, ROUTE_DAY

CHEAPEST_FARES = f"""
SELECT {ROUTE_DAY}, total_fare, itinerary_id, searched_at FROM {PRICED_OFFERS}
QUALIFY row_number() OVER (PARTITION BY {ROUTE_DAY} ORDER BY total_fare, itinerary_id) = 1
"""

FARE_DROP_ALERTS = f"""
SELECT *, min(fare) OVER (
    PARTITION BY {ROUTE_DAY} ORDER BY searched_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) AS previous_low
FROM (
    SELECT {ROUTE_DAY}, searched_at, min(total_fare) AS fare
    FROM {PRICED_OFFERS} WHERE searched_at IS NOT NULL GROUP BY ALL
) QUALIFY fare < previous_low
"""

HOURLY_TRAFFIC = f"""
SELECT to_timestamp(floor(epoch_us(searched_at) / 3600e6) * 3600) AS hour_start, airport_code,
       count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals
FROM (
    SELECT searched_at, unnest([{sql.ROUTE}]) AS airport_code, unnest([true, false]) AS leaves
    FROM {sql.DISTINCT_OFFERS}
) WHERE searched_at IS NOT NULL AND airport_code IS NOT NULL GROUP BY ALL
"""

CODE_SIGHTINGS = f"""
SELECT kind, item, min(searched_at) AS first_seen, max(searched_at) AS last_seen
FROM (
    SELECT searched_at, unnest(['airport', 'airport', 'airline', 'aircraft']) AS kind,
           unnest([departure_airport, arrival_airport, airline_name, aircraft_type]) AS item
    FROM {sql.explode_legs("itineraries")}
) WHERE item <> '' GROUP BY ALL
"""

REQUEST_SESSIONS = """
WITH request AS (
    SELECT DISTINCT request_id, user_id, received_at, coalesce(len(candidate_tickets), 0) AS held
    FROM ranking_requests WHERE user_id IS NOT NULL AND received_at IS NOT NULL
), marked AS (
    SELECT *, epoch_us(received_at) - epoch_us(lag(received_at) OVER (
        PARTITION BY user_id ORDER BY received_at)) > 30 * 60e6 AS follows_pause
    FROM request
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (
        PARTITION BY user_id ORDER BY received_at) AS visit
    FROM marked
)
SELECT user_id, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*) AS requests, sum(held)::BIGINT AS tickets
FROM numbered GROUP BY user_id, visit
"""
