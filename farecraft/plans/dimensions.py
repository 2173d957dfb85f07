"""Jobs that extract code lists from offers, export them, and build the dimension tables."""

from pyspark.sql import DataFrame, SparkSession

from farecraft.operators import code_lists, places
from farecraft.plans import loading
from farecraft.schemas import ITINERARIES, LOCATION_RESPONSES
from farecraft.session import checkpoint_reliably
from farecraft.sources.catalog import Source, Warehouse, read_table
from farecraft.sources.csv_files import (
    UNIQUE_AIRCRAFT_TYPES,
    UNIQUE_AIRLINES,
    UNIQUE_AIRPORTS,
    scan_code_list,
    write_csv_extract,
)
from farecraft.sources.jdbc import Database
from farecraft.sources.lookups import (
    read_airlines,
    read_alliances,
    read_existing_cities,
)


def endpoint_airports(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct origin and destination airports."""
    return code_lists.distinct_endpoint_airports(read_table(spark, source, ITINERARIES))


def airport_traffic(spark: SparkSession, source: Source) -> DataFrame:
    """Count the departing and arriving offers for each airport."""
    return code_lists.airport_traffic(read_table(spark, source, ITINERARIES))


def top_airports(
    spark: SparkSession, source: Source, k: int = code_lists.TOP_AIRPORTS
) -> DataFrame:
    """Rank the busiest airports by departures plus arrivals."""
    return code_lists.top_airports(airport_traffic(spark, source), k)


def airline_sequences(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct airline sequences across itineraries."""
    return code_lists.distinct_airline_sequences(read_table(spark, source, ITINERARIES))


def aircraft_sequences(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct aircraft sequences across itineraries."""
    return code_lists.distinct_aircraft_sequences(
        read_table(spark, source, ITINERARIES)
    )


def airline_code_name_combinations(spark: SparkSession, source: Source) -> DataFrame:
    """List the airline codes and names that co-occur within an itinerary."""
    return code_lists.airline_code_name_combinations(
        read_table(spark, source, ITINERARIES)
    )


def preview_code_lists(
    spark: SparkSession, source: Source, rows: int = code_lists.PREVIEW_ROWS
) -> DataFrame:
    """Preview the first rows of a delivery's airport, airline and aircraft lists."""
    lists_by_name = {
        "airports": endpoint_airports(spark, source),
        "airlines": airline_sequences(spark, source),
        "aircraft": aircraft_sequences(spark, source),
    }
    return code_lists.preview_lists(lists_by_name, rows)


def export_airport_codes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the distinct airport codes across all legs to CSV."""
    warehouse = Warehouse(spark, output)
    offers = read_table(spark, source, ITINERARIES)
    write_csv_extract(warehouse, UNIQUE_AIRPORTS, code_lists.segment_airports(offers))
    return scan_code_list(warehouse, UNIQUE_AIRPORTS)


def export_airlines(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the distinct airline code and name pairs, matched by leg position, to CSV."""
    warehouse = Warehouse(spark, output)
    offers = read_table(spark, source, ITINERARIES)
    write_csv_extract(warehouse, UNIQUE_AIRLINES, code_lists.distinct_airlines(offers))
    return scan_code_list(warehouse, UNIQUE_AIRLINES)


def export_aircraft_types(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the distinct aircraft descriptions across all legs to CSV."""
    warehouse = Warehouse(spark, output)
    offers = read_table(spark, source, ITINERARIES)
    write_csv_extract(
        warehouse, UNIQUE_AIRCRAFT_TYPES, code_lists.distinct_aircraft_types(offers)
    )
    return scan_code_list(warehouse, UNIQUE_AIRCRAFT_TYPES)


def load_aircraft_type_info(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Export the aircraft list and use it to build the aircraft dimension, with manufacturers."""
    warehouse = Warehouse(spark, output, database)
    export_aircraft_types(spark, source, warehouse.folder)
    return loading.load_aircraft_types(warehouse)


def load_airline_info(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Load the alliance table, export the airline list, and build the airline dimension."""
    warehouse = Warehouse(spark, output, database)
    alliances = read_alliances(spark, source)
    loading.load_alliances(warehouse, alliances)
    export_airlines(spark, source, warehouse.folder)
    return loading.load_airlines(warehouse, read_airlines(spark, source), alliances)


def flatten_location_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten stored location search responses into one row per airport or city keyword."""
    return places.extract_place_hits(read_table(spark, source, LOCATION_RESPONSES))


def _read_codes_and_responses(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    codes = code_lists.segment_airports(read_table(spark, source, ITINERARIES))
    return codes, read_table(spark, source, LOCATION_RESPONSES)


def unresolved_airports(spark: SparkSession, source: Source) -> DataFrame:
    """Report the airport codes excluded from the airport dimension, with the reason for each."""
    lookups = places.resolve_airport_city(*_read_codes_and_responses(spark, source))
    return places.filter_unresolved_airports(lookups)


def airports_with_defaults(
    spark: SparkSession, source: Source, default_city_id: int = places.DEFAULT_CITY_ID
) -> DataFrame:
    """Build airport rows from airport lookups only, filling missing values with defaults."""
    return places.build_airports_with_defaults(
        *_read_codes_and_responses(spark, source), default_city_id
    )


def upsert_city_info(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Upsert each airport's city into the city dimension by name, preserving existing ids."""
    lookups = checkpoint_reliably(
        places.resolve_airport_city(*_read_codes_and_responses(spark, source))
    )
    warehouse = Warehouse(spark, output, database)
    return loading.upsert_city_dim(
        warehouse, lookups, read_existing_cities(spark, source)
    )


def load_airport_info(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Export the airport list and use it to build the airport dimension, with city foreign keys."""
    warehouse = Warehouse(spark, output, database)
    export_airport_codes(spark, source, warehouse.folder)
    lookups = loading.look_up_airports(
        warehouse, read_table(spark, source, LOCATION_RESPONSES)
    )
    loading.upsert_city_dim(warehouse, lookups, read_existing_cities(spark, source))
    return loading.load_airports(warehouse, lookups)
