"""Airline and alliance lookup tables, with built-in defaults for sources that lack them."""

from pyspark.sql import DataFrame, SparkSession

from farecraft import schemas
from farecraft.schemas import TableSpec
from farecraft.sources.catalog import Source, has_table, create_literal_df, read_table

# Lookup key, ID and display name of each alliance.
ALLIANCES = (
    ("Star Alliance", 1, "Star Alliance"),
    ("OneWorld", 2, "One World"),
    ("SkyTeam", 3, "SkyTeam"),
)

# Carriers sold by the application, mapped to their alliance key. All are based in HOME_COUNTRY.
HOME_COUNTRY = "United States"
CARRIERS = {
    "Alaska Airlines": "OneWorld",
    "American Airlines": "OneWorld",
    "Boutique Air": None,
    "Cape Air": None,
    "Contour Airlines": None,
    "Delta": "SkyTeam",
    "Frontier Airlines": None,
    "Hawaiian Airlines": None,
    "JetBlue Airways": "SkyTeam",
    "Key Lime Air": None,
    "Silver Airways": None,
    "Southern Airways Express": None,
    "Spirit Airlines": None,
    "Sun Country Airlines": None,
    "United": "Star Alliance",
}


def _read_table_or_default(
    spark: SparkSession, source: Source, spec: TableSpec, default_rows: list
) -> DataFrame:
    if has_table(spark, source, spec):
        return read_table(spark, source, spec)
    return create_literal_df(spark, spec, default_rows)


def read_alliances(spark: SparkSession, source: Source) -> DataFrame:
    return _read_table_or_default(
        spark, source, schemas.ALLIANCE_LOOKUP, list(ALLIANCES)
    )


def read_airlines(spark: SparkSession, source: Source) -> DataFrame:
    carriers = [(name, HOME_COUNTRY, alliance) for name, alliance in CARRIERS.items()]
    return _read_table_or_default(spark, source, schemas.AIRLINE_LOOKUP, carriers)


def read_existing_cities(spark: SparkSession, source: Source) -> DataFrame:
    """Read the cities that exist before a load. The result is empty on a fresh installation."""
    return _read_table_or_default(spark, source, schemas.STORED_CITIES, [])
