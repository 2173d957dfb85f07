"""User accounts, user preferences, and synthetic seed data for a new installation."""

from datetime import UTC, datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    date_sub,
    explode,
    lit,
    sequence,
    translate,
    when,
)

from farecraft.functions.draws import random_choice, random_integer, random_double
from farecraft.functions.values import integer_divide
from farecraft.schemas import PREFERENCE_FIELDS

# The application's category codes: business traveller, travel enthusiast and family holidaymaker;
# male and female; and the preference values "any" and "direct flights".
PERSONAS = ("商务旅行者", "旅行发烧友", "家庭度假者")
BUSINESS_PERSONA = PERSONAS[0]
GENDERS = ("男", "女")
ANY_PREFERENCE = "任意"
DIRECT_PREFERENCE = "直飞"

# Default values for each preference, as (business travellers, all other users).
DEFAULT_PREFERENCES = {
    "price_sensitivity": ("不敏感", "中等"),
    "preferred_airlines": ("Delta", "任意"),
    "stopover_preference": ("直飞", "不限"),
    "travel_class": ("商务舱", "经济舱"),
    "flight_time_preference": ("早班机", "不限"),
    "airport_preference": ("首选", "首选"),
    "aircraft_type_preference": ("Boeing 737-800", "任意"),
    "flight_duration_preference": ("长途", "不限"),
    "travel_distance_preference": ("长距离", "不限"),
}

# Inclusive ranges and fixed values for generated users and flights.
BUSINESS_AGE_RANGE = (25, 50)
OTHER_AGE_RANGE = (18, 60)
NAME_SUFFIX_RANGE = (1, 1000)
FLIGHTS_PER_USER_RANGE = (5, 15)
DAYS_AGO_RANGE = (1, 365)
BASE_FARE_RANGE = (200.0, 1000.0)
DISTANCE_RANGE = (500, 1500)
FARE_TAX_MULTIPLIER = 1.2
SEED_ROUTE = ("ATL", "BOS")
SEED_DURATION = "PT2H29M"
SEED_FLIGHT_SECONDS = 7200
DEFAULT_AIRLINE = "Delta"
DEFAULT_AIRCRAFT = "Airbus A321"


def _by_persona(
    business_value: Column | str | bool, other_value: Column | str
) -> Column:
    return when(col("user_type") == BUSINESS_PERSONA, business_value).otherwise(
        other_value
    )


def build_identity_columns(user_type: Column, suffix: Column) -> dict[str, Column]:
    """Build a generated user's name, user name and email columns. Values may not be unique."""
    name = concat(lit("User_"), user_type, suffix.cast("string"))
    local_part = translate(name, ascii_uppercase, ascii_lowercase)
    return {
        "name": name,
        "user_name": name,
        "email": concat(local_part, lit("@example.com")),
    }


def generate_users(
    spark: SparkSession, users_per_persona: int, first_id: int, seed: int
) -> DataFrame:
    """Generate users for each persona in order, with sequential ids starting at ``first_id``."""
    persona_index = integer_divide("id", max(users_per_persona, 1)).cast("int")
    users = spark.range(users_per_persona * len(PERSONAS)).select(
        (col("id") + first_id).alias("user_id"),
        lit(list(PERSONAS))[persona_index].alias("user_type"),
    )
    ages = (
        random_integer(bounds, seed, "age", "user_id")
        for bounds in (BUSINESS_AGE_RANGE, OTHER_AGE_RANGE)
    )
    name_suffix = random_integer(NAME_SUFFIX_RANGE, seed, "name", "user_id")
    return users.withColumns(
        {
            "age": _by_persona(*ages),
            "gender": random_choice(GENDERS, seed, "gender", "user_id"),
            **build_identity_columns(col("user_type"), name_suffix),
        }
    )


def build_default_preferences(users: DataFrame) -> DataFrame:
    """Build each user's default preferences.

    The business defaults apply only when ``user_type`` exactly matches ``BUSINESS_PERSONA``.
    """
    defaults = (
        _by_persona(*DEFAULT_PREFERENCES[name]).alias(name)
        for name in PREFERENCE_FIELDS
    )
    return users.select("user_id", *defaults)


def build_missing_preferences(users: DataFrame, preferences: DataFrame) -> DataFrame:
    """Build default preferences for the users who have none."""
    return build_default_preferences(users.join(preferences, "user_id", "left_anti"))


def filter_user_preference(
    preferences: DataFrame, user_id: int | None = None
) -> DataFrame:
    """Return the preferences for ``user_id``, or all preferences if it is ``None``."""
    return (
        preferences
        if user_id is None
        else preferences.filter(col("user_id") == user_id)
    )


def filter_preferences_by_users(preferences: DataFrame, df: DataFrame) -> DataFrame:
    """Return the preferences of the users who appear at least once in ``df``."""
    return preferences.join(df.select("user_id").distinct(), "user_id", "left_semi")


def resolve_wildcard(preference_col: str, default: str) -> Column:
    """Return the preference column with the "any" wildcard replaced by ``default``."""
    return when(col(preference_col) == ANY_PREFERENCE, default).otherwise(
        col(preference_col)
    )


def derive_record_measures(records: DataFrame, as_of: datetime) -> DataFrame:
    """Derive the date, total fare and times from ``days_ago``, ``base_fare`` and ``as_of``."""
    departure_epoch = int(as_of.timestamp())
    return records.withColumns(
        {
            "flight_date": date_sub(lit(as_of.astimezone(UTC).date()), col("days_ago")),
            "total_fare": col("base_fare") * FARE_TAX_MULTIPLIER,
            "segments_departure_time_epoch": lit(departure_epoch).cast("bigint"),
            "segments_arrival_time_epoch": lit(
                departure_epoch + SEED_FLIGHT_SECONDS
            ).cast("bigint"),
            "segments_duration_in_seconds": lit(SEED_FLIGHT_SECONDS),
        }
    ).drop("days_ago")


def generate_flight_records(
    users: DataFrame, preferences: DataFrame, as_of: datetime, seed: int
) -> DataFrame:
    """Generate a seed flight history, numbered by ``record_no``, for each user with preferences."""
    num_flights = random_integer(FLIGHTS_PER_USER_RANGE, seed, "flights", "user_id")
    key_cols = ("user_id", "record_no")
    records = (
        users.join(preferences, "user_id")
        .withColumn("record_no", explode(sequence(lit(1), num_flights)))
        .select(
            *key_cols,
            lit(SEED_ROUTE[0]).alias("starting_airport"),
            lit(SEED_ROUTE[1]).alias("destination_airport"),
            lit(SEED_DURATION).alias("travel_duration"),
            _by_persona(
                True, random_choice((True, False), seed, "stops", *key_cols)
            ).alias("is_non_stop"),
            random_integer(DAYS_AGO_RANGE, seed, "date", *key_cols).alias("days_ago"),
            random_double(BASE_FARE_RANGE, seed, "fare", *key_cols).alias("base_fare"),
            random_integer(DISTANCE_RANGE, seed, "distance", *key_cols).alias(
                "segments_distance"
            ),
            resolve_wildcard("preferred_airlines", DEFAULT_AIRLINE).alias(
                "segments_airline_name"
            ),
            resolve_wildcard("aircraft_type_preference", DEFAULT_AIRCRAFT).alias(
                "segments_aircraft_description"
            ),
        )
    )
    return derive_record_measures(records, as_of)
