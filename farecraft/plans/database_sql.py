"""DuckDB reference query for the row counts of a flight database built from a delivery."""

from farecraft.plans import dimensions_sql, fares_sql, offers_sql

_OUTPUTS = {
    "flight_info": offers_sql.FLIGHT_INFO,
    "predict_price_info": fares_sql.PRICE_INFO,
    "unique_airports": dimensions_sql.SEGMENT_AIRPORTS,
    "unique_airlines": dimensions_sql.AIRLINE_PAIRS,
    "unique_aircraft_types": dimensions_sql.AIRCRAFT_TYPES,
    "airline_alliance_info": "SELECT * FROM alliance_lookup",
    "aircraft_type_info": dimensions_sql.AIRCRAFT_DIMENSION,
    "airline_info": dimensions_sql.AIRLINE_DIMENSION,
    "city_info": dimensions_sql.CITY_DIMENSION,
    "airport_info": dimensions_sql.AIRPORT_DIMENSION,
}

_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({query})"
    for name, query in _OUTPUTS.items()
)

# The CTE shadows the itineraries table, so each output query reads the delivered offers instead.
ROW_COUNTS = (
    f"WITH itineraries AS MATERIALIZED ({offers_sql.DELIVERED_OFFERS}) {_COUNTS}"
)
