"""DuckDB reference SQL for the traveller jobs."""

from farecraft.plans import shared_sql as sql

BACKFILLED_PREFERENCES = """
SELECT *, false AS defaulted FROM user_preference
UNION ALL
SELECT user_id, defaults.* EXCLUDE (is_business), true
FROM (FROM user_info ANTI JOIN user_preference USING (user_id))
JOIN (VALUES
    (true, '不敏感', 'Delta', '直飞', '商务舱', '早班机', '首选',
     'Boeing 737-800', '长途', '长距离'),
    (false, '中等', '任意', '不限', '经济舱', '不限', '首选', '任意', '不限', '不限')
) defaults(is_business) ON is_business = (user_type IS NOT DISTINCT FROM '商务旅行者')
"""

REQUESTER_PREFERENCES = """
SELECT * FROM user_preference WHERE user_id IN (SELECT user_id FROM ranking_requests)
"""

STORED_HISTORY = f"""
SELECT * REPLACE (
    {sql.nan_to_null("base_fare")} AS base_fare, {sql.nan_to_null("total_fare")} AS total_fare
) FROM user_flight_records
"""

TRAVEL_PROFILES = f"""
WITH flight AS (SELECT DISTINCT * EXCLUDE (record_id), true AS flown FROM user_flight_records)
SELECT user_id, user_type, count(flown) AS flights,
       count(*) FILTER (is_non_stop) AS non_stop_flights,
       coalesce(sum(total_fare) FILTER ({sql.is_valid_fare()}), 0) AS total_spent,
       min(flight_date) AS first_date, max(flight_date) AS last_date, top_airline
FROM user_info LEFT JOIN flight USING (user_id)
LEFT JOIN (
    SELECT user_id, segments_airline_name AS top_airline FROM flight
    WHERE segments_airline_name <> '' GROUP BY user_id, top_airline
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, top_airline) = 1
) USING (user_id)
GROUP BY ALL
"""

PREFERENCE_ADHERENCE = """
WITH pair AS (FROM user_flight_records JOIN user_preference USING (user_id)), verdict AS (
    SELECT user_id, 'airline' AS wish, segments_airline_name = preferred_airlines AS is_met
    FROM pair WHERE preferred_airlines NOT IN ('', '任意')
    UNION ALL
    SELECT user_id, 'aircraft', segments_aircraft_description = aircraft_type_preference
    FROM pair WHERE aircraft_type_preference NOT IN ('', '任意')
    UNION ALL
    SELECT user_id, 'direct', is_non_stop FROM pair WHERE stopover_preference = '直飞'
)
SELECT user_type, wish, count(DISTINCT user_id) AS users, count(*) AS flights,
       count(*) FILTER (is_met) AS met, met / flights AS met_share
FROM verdict LEFT JOIN user_info USING (user_id) GROUP BY user_type, wish
"""

PAID_VS_CHEAPEST = f"""
SELECT user_id, count(*) AS flights, sum(total_fare) AS paid, sum(fare) AS cheapest,
       count(*) FILTER (total_fare > fare) AS dearer_flights
FROM user_flight_records JOIN {sql.DAILY_FARES} USING ({sql.ROUTE_DAY})
WHERE {sql.is_valid_fare()} GROUP BY ALL
"""
