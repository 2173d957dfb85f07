"""DuckDB reference queries for the code lists and dimension tables."""

from farecraft.plans import shared_sql as sql
from farecraft.plans.shared_sql import PLACE_HITS, split_segments

ENDPOINT_AIRPORTS = """
SELECT starting_airport AS airport_code FROM itineraries
UNION SELECT destination_airport FROM itineraries
"""

AIRPORT_TRAFFIC = """
SELECT airport_code, count(*) FILTER (leaves) AS departures,
       count(*) FILTER (NOT leaves) AS arrivals,
       count(*) AS traffic
FROM (
    SELECT starting_airport AS airport_code, true AS leaves FROM itineraries
    UNION ALL SELECT destination_airport, false FROM itineraries
)
WHERE airport_code IS NOT NULL GROUP BY ALL
"""

BUSIEST_AIRPORTS = f"""
SELECT (row_number() OVER (ORDER BY traffic DESC, airport_code))::INTEGER AS rank, *
FROM ({AIRPORT_TRAFFIC}) QUALIFY rank <= 100
"""

AIRLINE_SEQUENCES = """
SELECT DISTINCT segments_airline_code AS airline_code, segments_airline_name AS airline_name
FROM itineraries
"""

AIRCRAFT_SEQUENCES = """
SELECT DISTINCT segments_equipment_description AS aircraft_type FROM itineraries
"""

AIRLINE_COMBINATIONS = f"""
SELECT DISTINCT airline_code, unnest({split_segments("segments_airline_name")}) AS airline_name
FROM (SELECT *, unnest({split_segments("segments_airline_code")}) AS airline_code FROM itineraries)
"""

CODE_LIST_PREVIEW = f"""
SELECT list_name, (row_number() OVER (
           PARTITION BY list_name
           ORDER BY item NULLS FIRST, item_name NULLS FIRST))::INTEGER AS pos,
       item, item_name
FROM (
    SELECT 'airlines', * FROM ({AIRLINE_SEQUENCES})
    UNION ALL SELECT 'airports', *, NULL FROM ({ENDPOINT_AIRPORTS})
    UNION ALL SELECT 'aircraft', *, NULL FROM ({AIRCRAFT_SEQUENCES})
) lists(list_name, item, item_name)
QUALIFY pos <= 20
"""

SEGMENT_AIRPORTS = f"""
SELECT unnest({split_segments("segments_departure_airport_code")}) AS airport_code FROM itineraries
UNION SELECT unnest({split_segments("segments_arrival_airport_code")}) FROM itineraries
"""

AIRLINE_PAIRS = f"""
SELECT unnest({split_segments("segments_airline_code")}) AS airline_code,
       unnest({split_segments("segments_airline_name")}) AS airline_name
FROM itineraries WHERE segments_airline_code IS NOT NULL AND segments_airline_name IS NOT NULL
UNION SELECT NULL, NULL
FROM itineraries WHERE segments_airline_code IS NULL OR segments_airline_name IS NULL
"""

AIRCRAFT_TYPES = f"""
SELECT DISTINCT unnest({split_segments("segments_equipment_description")}) AS aircraft_type
FROM itineraries
"""

AIRCRAFT_DIMENSION = f"""
SELECT aircraft_type AS aircraft_type_name, {sql.first_word("aircraft_type")} AS manufacturer
FROM ({AIRCRAFT_TYPES}) WHERE manufacturer IS NOT NULL
"""

AIRLINE_DIMENSION = f"""
SELECT airline_name, coalesce(country, 'Unknown') AS country, alliance_id
FROM (SELECT coalesce(airline_name, '') AS airline_name FROM ({AIRLINE_PAIRS}))
LEFT JOIN airline_lookup USING (airline_name) LEFT JOIN alliance_lookup USING (alliance_key)
"""

FLAT_PLACES = f"""
SELECT * REPLACE (
    if(sub_type = 'CITY', coalesce(iata_code, ''), iata_code) AS iata_code,
    if(sub_type = 'CITY', coalesce(country_code, ''), country_code) AS country_code
) FROM {PLACE_HITS}
"""

_LOOKUPS = f"""(
    SELECT code.airport_code AS code, airport.keyword IS NOT NULL AS has_airport,
           airport.iata_code AS airport_code, airport.name AS airport_name,
           airport.city_name AS city_keyword, city.name AS city_name,
           coalesce(city.iata_code, '') AS city_code,
           city.latitude::VARCHAR AS latitude, city.longitude::VARCHAR AS longitude
    FROM ({SEGMENT_AIRPORTS}) code
    LEFT JOIN (FROM {PLACE_HITS} WHERE sub_type = 'AIRPORT') airport
        ON airport.keyword = code.airport_code
    LEFT JOIN (
        FROM {PLACE_HITS}
        WHERE sub_type = 'CITY' AND name IS NOT NULL AND latitude + longitude IS NOT NULL
    ) city ON city.keyword = airport.city_name
)"""

UNRESOLVED_AIRPORTS = f"""
SELECT code AS airport_code, if(has_airport, 'no_city', 'no_airport') AS reason, city_keyword
FROM {_LOOKUPS} WHERE city_name IS NULL
"""

AIRPORTS_WITH_DEFAULTS = f"""
SELECT keyword, coalesce(iata_code, 'N/A') AS airport_code,
       coalesce(name, 'Unknown') AS airport_name,
       0::BIGINT AS city_id, coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude
FROM {PLACE_HITS} WHERE sub_type = 'AIRPORT' AND keyword IN ({SEGMENT_AIRPORTS})
"""

CITY_DIMENSION = f"""
SELECT * FROM stored_cities
UNION ALL
SELECT (SELECT coalesce(max(city_id), 0) FROM stored_cities)
           + row_number() OVER (ORDER BY city_name),
       city_name, city_code, latitude, longitude
FROM (
    SELECT * FROM {_LOOKUPS} ANTI JOIN stored_cities USING (city_name)
    WHERE city_name IS NOT NULL QUALIFY code = min(code) OVER (PARTITION BY city_name)
)
"""

AIRPORT_DIMENSION = f"""
SELECT airport_code, airport_name, city_id, latitude, longitude
FROM {_LOOKUPS}
JOIN (SELECT city_name, min(city_id) AS city_id FROM ({CITY_DIMENSION}) GROUP BY ALL)
    USING (city_name)
"""
