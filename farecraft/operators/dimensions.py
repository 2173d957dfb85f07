"""Build the alliance, airline and aircraft dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from farecraft.functions.values import first_word

UNKNOWN_COUNTRY = "Unknown"


def alliance_dim(alliances: DataFrame) -> DataFrame:
    return alliances.select("alliance_id", "alliance_name")


def extract_aircraft_manufacturers(aircraft_types: DataFrame) -> DataFrame:
    """Return each non-blank aircraft type with its manufacturer, the first word of its name."""
    return aircraft_types.select(
        col("aircraft_type").alias("aircraft_type_name"),
        first_word("aircraft_type").alias("manufacturer"),
    ).filter(isnotnull("manufacturer"))


def enrich_airline_country(df: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add ``country``, looked up by exact match on ``airline_name``."""
    joined = df.join(airlines.select("airline_name", "country"), "airline_name", "left")
    return joined.fillna({"country": UNKNOWN_COUNTRY})


def enrich_airline_alliance(
    df: DataFrame, airlines: DataFrame, alliances: DataFrame
) -> DataFrame:
    """Add ``alliance_id``, joining on ``alliance_key`` because the display name may differ."""
    members = airlines.join(alliances, "alliance_key").select(
        "airline_name", "alliance_id"
    )
    return df.join(members, "airline_name", "left")


def airline_dim(
    code_name_pairs: DataFrame, airlines: DataFrame, alliances: DataFrame
) -> DataFrame:
    """Build one row per code and name pair. The code is dropped, so names can be duplicated."""
    names = code_name_pairs.select("airline_name").fillna("")
    return enrich_airline_alliance(
        enrich_airline_country(names, airlines), airlines, alliances
    )


def find_orphan_ids(df: DataFrame, dimension: DataFrame, id_column: str) -> DataFrame:
    """Return the non-null ids in ``df`` that have no matching row in ``dimension``."""
    return df.select(id_column).dropna().join(dimension, id_column, "left_anti")
