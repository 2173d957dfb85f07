"""DuckDB reference queries for the fare jobs."""

from farecraft.plans import shared_sql as sql
from farecraft.plans.dimensions_sql import BUSIEST_AIRPORTS
from farecraft.plans.offers_sql import DELIVERED_OFFERS
from farecraft.plans.shared_sql import (
    DAILY_FARES,
    DISTINCT_OFFERS,
    PRICED_OFFERS,
    ROUTE,
    ROUTE_DAY,
)

_TRIP_KEYS = f"{ROUTE}, segments_departure_time_raw, segments_airline_code"
_TRIP_OFFERS = f"""(
    FROM itineraries WHERE {sql.is_valid_fare()} AND searched_at IS NOT NULL
    AND starting_airport || destination_airport || segments_departure_time_raw
        || segments_airline_code IS NOT NULL
)"""

PRICE_INFO = f"""
WITH busiest AS (SELECT airport_code FROM ({BUSIEST_AIRPORTS}))
SELECT starting_airport AS start_airport, destination_airport AS dest_airport,
       min({sql.nan_to_null("total_fare")})::VARCHAR AS price, flight_date AS date
FROM itineraries
WHERE starting_airport IN (FROM busiest) AND destination_airport IN (FROM busiest) GROUP BY ALL
"""

CHEAPEST_OFFERS = f"""
SELECT * FROM (SELECT * REPLACE ({sql.nan_to_null("total_fare")} AS total_fare) FROM itineraries)
QUALIFY row_number() OVER (
    PARTITION BY {ROUTE_DAY} ORDER BY total_fare NULLS LAST, itinerary_id) = 1
"""

MERGED_PRICES = f"""
SELECT {ROUTE_DAY}, least(fare, delivered) AS price, fare AS previous_price,
       CASE WHEN fare IS NULL THEN 'inserted' WHEN delivered < fare THEN 'lowered' ELSE 'kept' END
           AS outcome
FROM {DAILY_FARES} FULL JOIN (
    SELECT {ROUTE_DAY}, min(total_fare) AS delivered
    FROM ({DELIVERED_OFFERS}) WHERE {sql.IS_PRICED} GROUP BY ALL
) USING ({ROUTE_DAY})
"""

CURRENT_FARES = f"""
SELECT {_TRIP_KEYS}, itinerary_id, total_fare,
       min(searched_at) OVER (PARTITION BY {_TRIP_KEYS}) AS first_seen,
       searched_at AS last_seen
FROM {_TRIP_OFFERS}
QUALIFY row_number() OVER (
    PARTITION BY {_TRIP_KEYS} ORDER BY searched_at DESC, total_fare, itinerary_id) = 1
"""

FARE_CHANGES = f"""
SELECT *, lag(searched_at) OVER trip AS previous_searched_at, lag(fare) OVER trip AS previous_fare
FROM (SELECT {_TRIP_KEYS}, searched_at, min(total_fare) AS fare FROM {_TRIP_OFFERS} GROUP BY ALL)
WINDOW trip AS (PARTITION BY {_TRIP_KEYS} ORDER BY searched_at) QUALIFY fare <> previous_fare
"""

STALE_FARES = f"""
SELECT request_id, pos, {sql.nan_to_null("t.total_fare")} AS ticket_fare, o.searched_at AS seen_at,
       o.total_fare AS seen_fare, ticket_fare <> seen_fare AS stale
FROM {sql.TICKETS} t LEFT JOIN (FROM itineraries WHERE {sql.is_valid_fare()}) o
    ON o.starting_airport = t.start_airport AND o.destination_airport = t.dest_airport
    AND o.segments_departure_time_raw = t.segment_departure_time
    AND o.segments_arrival_time_raw = t.segment_arrival_time AND o.searched_at <= t.received_at
QUALIFY row_number() OVER (
    PARTITION BY request_id, pos ORDER BY o.searched_at DESC, o.total_fare) = 1
"""

ROUTE_SUMMARY = f"""
SELECT {ROUTE}, count(*) AS offers, count(DISTINCT flight_date) AS flight_days,
       min(total_fare) AS min_fare, median(total_fare) AS median_fare, avg(total_fare) AS mean_fare,
       max(total_fare) AS max_fare, count(*) FILTER (is_non_stop) / count(*) AS non_stop_share
FROM {PRICED_OFFERS} GROUP BY ALL
"""

FLEXIBLE_DATES = f"""
SELECT {ROUTE}, own.flight_date, own.fare, other.flight_date AS best_date, other.fare AS best_fare
FROM {DAILY_FARES} own JOIN {DAILY_FARES} other USING ({ROUTE})
WHERE abs(other.flight_date - own.flight_date) <= 3
QUALIFY row_number() OVER (
    PARTITION BY {ROUTE}, own.flight_date
    ORDER BY other.fare, abs(other.flight_date - own.flight_date), other.flight_date) = 1
"""

ROUND_TRIPS = f"""
SELECT there.starting_airport, there.destination_airport, there.flight_date,
       back.flight_date AS return_date, there.fare AS outbound_fare, back.fare AS return_fare,
       there.fare + back.fare AS round_trip_fare
FROM {DAILY_FARES} there JOIN {DAILY_FARES} back
    ON back.starting_airport = there.destination_airport
    AND back.destination_airport = there.starting_airport
    AND back.flight_date - there.flight_date BETWEEN 1 AND 14
WHERE there.starting_airport <> there.destination_airport
QUALIFY row_number() OVER (
    PARTITION BY there.starting_airport, there.destination_airport, there.flight_date
    ORDER BY back.fare, back.flight_date) = 1
"""

NONSTOP_PREMIUMS = f"""
SELECT {ROUTE_DAY}, min(total_fare) FILTER (is_non_stop) AS non_stop_fare,
       min(total_fare) FILTER (is_non_stop IS NOT true) AS connecting_fare,
       non_stop_fare / connecting_fare AS fare_ratio
FROM {PRICED_OFFERS} GROUP BY {ROUTE_DAY}
"""

BOOKING_CURVE = f"""
SELECT days_ahead, count(*) AS offers, avg(total_fare) AS mean_fare, avg(level) AS fare_index
FROM (
    SELECT *, total_fare / avg(total_fare) OVER (PARTITION BY {ROUTE}) AS level
    FROM (
        SELECT *, (flight_date - make_timestamp(epoch_us(searched_at))::DATE)::INTEGER AS days_ahead
        FROM {PRICED_OFFERS}
    ) WHERE days_ahead >= 0
) GROUP BY ALL
"""

PARETO_OPTIMAL_OFFERS = f"""
WITH timed AS (
    SELECT itinerary_id, {ROUTE_DAY}, total_fare,
           1440 * ('0' || regexp_extract(travel_duration, '([0-9]+)D', 1))::BIGINT
           + 60 * ('0' || regexp_extract(travel_duration, '([0-9]+)H', 1))::BIGINT
           + ('0' || regexp_extract(travel_duration, '([0-9]+)M', 1))::BIGINT AS duration_minutes
    FROM {PRICED_OFFERS}
    WHERE regexp_full_match(travel_duration, 'P([0-9]+D)?(T([0-9]+H)?([0-9]+M)?)?')
      AND travel_duration NOT IN ('P', 'PT')
)
SELECT * FROM timed own WHERE NOT EXISTS (
    FROM timed other
    WHERE other.starting_airport = own.starting_airport AND other.flight_date = own.flight_date
      AND other.destination_airport = own.destination_airport
      AND other.total_fare <= own.total_fare AND other.duration_minutes <= own.duration_minutes
      AND (other.total_fare < own.total_fare OR other.duration_minutes < own.duration_minutes
           OR other.itinerary_id < own.itinerary_id)
)
"""

CITY_PAIR_FARES = f"""
WITH airport AS (SELECT keyword, city_name FROM {sql.PLACE_HITS} WHERE sub_type = 'AIRPORT')
SELECT a.city_name AS start_city, b.city_name AS dest_city, flight_date, itinerary_id, {ROUTE},
       total_fare, count(DISTINCT ({ROUTE})) OVER cities AS airport_pairs
FROM {PRICED_OFFERS}
JOIN airport a ON a.keyword = starting_airport JOIN airport b ON b.keyword = destination_airport
WHERE a.city_name <> b.city_name
WINDOW cities AS (PARTITION BY a.city_name, b.city_name, flight_date)
QUALIFY row_number() OVER (cities ORDER BY total_fare, itinerary_id) = 1
"""

SELF_TRANSFERS = f"""
WITH flight AS (
    SELECT {ROUTE_DAY}, total_fare, {sql.epoch_millis("segments_departure_time_raw")} AS departs,
           {sql.epoch_millis("segments_arrival_time_raw")} AS arrives
    FROM {PRICED_OFFERS}
    WHERE is_non_stop AND starting_airport <> destination_airport AND arrives > departs
)
SELECT a.starting_airport, b.destination_airport, a.flight_date,
       first(b.starting_airport ORDER BY
           round((a.total_fare + b.total_fare)::VARCHAR::DECIMAL(38, 18), 2), b.starting_airport
       ) AS via_airport,
       min(a.total_fare + b.total_fare) AS total_fare
FROM flight a JOIN flight b ON b.starting_airport = a.destination_airport
WHERE b.departs - a.arrives BETWEEN 60 * 60000 AND 360 * 60000
  AND b.destination_airport <> a.starting_airport
GROUP BY ALL
"""

AIRLINE_SHARES = f"""
SELECT {ROUTE}, airline_name, count(*) AS offers, count(*) / min(route_offers) AS share,
       min(total_fare) AS min_fare,
       count(DISTINCT flight_date) FILTER (total_fare = lowest) AS days_cheapest
FROM (
    SELECT *, {sql.split_segments("segments_airline_name")}[1] AS airline_name,
           count(*) OVER (PARTITION BY {ROUTE}) AS route_offers,
           min(total_fare) OVER (PARTITION BY {ROUTE_DAY}) AS lowest
    FROM {PRICED_OFFERS} WHERE airline_name <> ''
) GROUP BY ALL
"""

ALLIANCE_MIX = f"""
WITH offer AS (
    SELECT itinerary_id, min(total_fare) FILTER ({sql.is_valid_fare()}) AS fare,
           bool_or(coalesce(airline_name, '') = '') AS is_unknown,
           count(DISTINCT airline_name) AS airlines, list(DISTINCT alliance_id) AS alliances
    FROM (
        SELECT *, unnest(coalesce({sql.split_segments("segments_airline_name")}, [NULL])) AS airline_name
        FROM {DISTINCT_OFFERS}
    )
    LEFT JOIN airline_lookup USING (airline_name) LEFT JOIN alliance_lookup USING (alliance_key)
    GROUP BY itinerary_id
), allied AS (
    SELECT *, CASE WHEN NOT is_unknown AND len(alliances) = 1 THEN alliances[1] END AS alliance_id
    FROM offer
)
SELECT CASE WHEN is_unknown THEN 'unknown' WHEN airlines = 1 THEN 'one_airline'
            WHEN alliance_id IS NOT NULL THEN 'one_alliance' ELSE 'mixed' END AS kind,
       alliance_id, count(*) AS offers, avg(fare) AS mean_fare
FROM allied GROUP BY ALL
"""

FLEET_BREAKDOWN = f"""
SELECT airline_name, manufacturer, count(*) AS legs, count(DISTINCT aircraft_type) AS aircraft_types
FROM (SELECT *, {sql.first_word("aircraft_type")} AS manufacturer FROM {sql.explode_legs(DISTINCT_OFFERS)})
WHERE airline_name <> '' AND manufacturer IS NOT NULL
GROUP BY CUBE (airline_name, manufacturer) HAVING count(*) > 0
"""
