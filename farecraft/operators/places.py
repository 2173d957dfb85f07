"""Airport and city dimensions, built from stored place search API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    try_variant_get,
    when,
)

from farecraft.functions.documents import parse_document
from farecraft.functions.values import decimal_text, first_failed_rule
from farecraft.operators.skew import assign_row_ids, first_per_group

PLACE_SCHEMA = """struct<
    name string,
    iataCode string,
    address struct<cityName string, countryCode string>,
    geoCode struct<latitude double, longitude double>
>"""

# Defaults for airport rows when a response field is missing or the city lookup is skipped.
AIRPORT_DEFAULTS = {
    "airport_code": "N/A",
    "airport_name": "Unknown",
    "latitude": 0.0,
    "longitude": 0.0,
}
DEFAULT_CITY_ID = 0

_AIRPORT, _CITY = "AIRPORT", "CITY"
_HTTP_OK = 200


def extract_place_hits(responses: DataFrame) -> DataFrame:
    """Return the first search hit, if any, in each keyword's latest successful response."""
    latest_responses = (
        responses.filter(col("status_code") == _HTTP_OK)
        .filter(col("sub_type").isin(_AIRPORT, _CITY) & isnotnull("keyword"))
        .groupBy("sub_type", "keyword")
        .agg(max_by("body", "response_id").alias("body"))
    )
    first_hit = try_variant_get(parse_document(col("body")), "$.data[0]", PLACE_SCHEMA)
    default_code = when(col("sub_type") == _CITY, "")
    return (
        latest_responses.withColumn("hit", first_hit)
        .filter(isnotnull("hit"))
        .select(
            "sub_type",
            "keyword",
            "hit.name",
            coalesce("hit.iataCode", default_code).alias("iata_code"),
            col("hit.address.cityName").alias("city_name"),
            coalesce("hit.address.countryCode", default_code).alias("country_code"),
            "hit.geoCode.latitude",
            "hit.geoCode.longitude",
        )
    )


def extract_airport(responses: DataFrame) -> DataFrame:
    """Return the airport hit for each searched code. The hit may be a different airport."""
    return (
        extract_place_hits(responses)
        .filter(col("sub_type") == _AIRPORT)
        .select("keyword", "iata_code", "name", "city_name", "latitude", "longitude")
        .withColumnsRenamed(
            {
                "iata_code": "airport_code",
                "name": "airport_name",
                "city_name": "city_keyword",
            }
        )
    )


def extract_city(responses: DataFrame) -> DataFrame:
    """Return the city hits that have a name and coordinates, formatted for the city table."""
    return (
        extract_place_hits(responses)
        .filter(col("sub_type") == _CITY)
        .dropna(subset=["name", "latitude", "longitude"])
        .select(
            col("keyword").alias("city_keyword"),
            col("name").alias("city_name"),
            col("iata_code").alias("city_code"),
            decimal_text(col("latitude")).alias("latitude"),
            decimal_text(col("longitude")).alias("longitude"),
        )
    )


def resolve_airport_city(airport_codes: DataFrame, responses: DataFrame) -> DataFrame:
    """Resolve each code (``keyword``) to its airport and city, setting ``reason`` on failure."""
    airports = extract_airport(responses).drop("latitude", "longitude")
    reason = first_failed_rule(
        {"no_airport": isnull("found"), "no_city": isnull("city_name")}
    )
    return (
        airport_codes.select(col("airport_code").alias("keyword"))
        .join(airports.withColumn("found", lit(True)), "keyword", "left")
        .join(extract_city(responses), "city_keyword", "left")
        .withColumn("reason", reason)
        .drop("found")
    )


def filter_unresolved_airports(lookups: DataFrame) -> DataFrame:
    """Return the failed lookups from the output of ``resolve_airport_city``."""
    return lookups.filter(isnotnull("reason")).select(
        col("keyword").alias("airport_code"), "reason", "city_keyword"
    )


def find_missing_cities(lookups: DataFrame, existing_cities: DataFrame) -> DataFrame:
    """Return the resolved cities not in ``existing_cities``, with new ids assigned in name order.

    Cities are deduplicated by name, keeping the row with the lowest searched airport code.
    """
    new_city_lookups = lookups.filter(isnull("reason")).join(
        existing_cities, "city_name", "left_anti"
    )
    new_cities = assign_row_ids(
        first_per_group(new_city_lookups, ["city_name"], "keyword"), ["city_name"]
    )
    max_id = existing_cities.agg(coalesce(F.max("city_id"), lit(0))).scalar()
    return new_cities.withColumn("city_id", max_id + 1 + col("row_id")).select(
        *existing_cities.columns
    )


def build_airport_dim(lookups: DataFrame, cities: DataFrame) -> DataFrame:
    """Build one airport row per resolved code, using its city's id and coordinates."""
    city_ids = cities.groupBy("city_name").agg(F.min("city_id").alias("city_id"))
    return (
        lookups.filter(isnull("reason"))
        .join(city_ids, "city_name")
        .select("airport_code", "airport_name", "city_id", "latitude", "longitude")
    )


def build_airports_with_defaults(
    airport_codes: DataFrame,
    responses: DataFrame,
    default_city_id: int = DEFAULT_CITY_ID,
) -> DataFrame:
    """Build airport rows without a city lookup, using airport coordinates and null defaults."""
    requested_codes = airport_codes.select(col("airport_code").alias("keyword"))
    return (
        extract_airport(responses)
        .join(requested_codes, "keyword", "left_semi")
        .withColumn("city_id", lit(default_city_id).cast("bigint"))
        .select(
            "keyword",
            "airport_code",
            "airport_name",
            "city_id",
            "latitude",
            "longitude",
        )
        .fillna(AIRPORT_DEFAULTS)
    )
