"""Aggregations over users' flight history.

An agency account can own a large share of all records, so records are either aggregated before
being joined to account data, or joined with a skew-safe join that can split a hot ``user_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from farecraft.functions.values import valid_fare_or_null
from farecraft.operators.fares import min_daily_fares
from farecraft.operators.offers import filter_priced_offers
from farecraft.operators.skew import first_per_group, skew_safe_join
from farecraft.operators.users import ANY_PREFERENCE, DIRECT_PREFERENCE
from farecraft.schemas import ROUTE, ROUTE_DAY


def with_persona(user_stats: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``user_type`` to per-user aggregates; it is null for a user without an account."""
    return user_stats.join(users.select("user_id", "user_type"), "user_id", "left")


def build_travel_profiles(users: DataFrame, records: DataFrame) -> DataFrame:
    """Return each account's flight counts, spend, date range and top airline, ignoring duplicates."""
    airline = col("segments_airline_name")
    top_airline = F.min(
        when(airline != "", struct(-col("flights"), airline.alias("name")))
    )
    user_stats = (
        records.drop("record_id")
        .distinct()
        .groupBy("user_id", airline)
        .agg(
            count("*").alias("flights"),
            count_if("is_non_stop").alias("non_stop_flights"),
            F.sum(valid_fare_or_null(col("total_fare"))).alias("total_spent"),
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
        )
        .groupBy("user_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("flights", "non_stop_flights", "total_spent")
            ),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            top_airline["name"].alias("top_airline"),
        )
    )
    return (
        users.select("user_id", "user_type")
        .join(user_stats, "user_id", "left")
        .fillna(0, ["flights", "non_stop_flights", "total_spent"])
    )


def count_preference_matches(
    users: DataFrame, preferences: DataFrame, records: DataFrame
) -> DataFrame:
    """Count flights per persona that match stated airline, aircraft and direct-flight preferences."""
    airline = col("preferred_airlines")
    aircraft = col("aircraft_type_preference")
    preference_checks = {
        "airline": (
            ~airline.isin("", ANY_PREFERENCE),
            airline == col("segments_airline_name"),
        ),
        "aircraft": (
            ~aircraft.isin("", ANY_PREFERENCE),
            aircraft == col("segments_aircraft_description"),
        ),
        "direct": (col("stopover_preference") == DIRECT_PREFERENCE, col("is_non_stop")),
    }
    check_results = (
        struct(
            lit(name).alias("wish"),
            is_stated.alias("is_stated"),
            is_met.alias("is_met"),
        )
        for name, (is_stated, is_met) in preference_checks.items()
    )
    user_stats = (
        skew_safe_join(records, preferences, ["user_id"], "inner")
        .select("user_id", inline(array(*check_results)))
        .filter("is_stated")
        .groupBy("user_id", "wish")
        .agg(count("*").alias("flights"), count_if("is_met").alias("met"))
    )
    return (
        with_persona(user_stats, users)
        .groupBy("user_type", "wish")
        .agg(
            count("*").alias("users"),
            F.sum("flights").alias("flights"),
            F.sum("met").alias("met"),
        )
        .withColumn("met_share", col("met") / col("flights"))
    )


def compare_paid_to_lowest_fares(records: DataFrame, offers: DataFrame) -> DataFrame:
    """Compare the fares each user paid with the lowest offers for the same routes and dates."""
    return (
        skew_safe_join(
            filter_priced_offers(records),
            min_daily_fares(offers, "lowest"),
            ROUTE_DAY,
            "inner",
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("flights"),
            F.sum("total_fare").alias("paid"),
            F.sum("lowest").alias("cheapest"),
            count_if(col("total_fare") > col("lowest")).alias("dearer_flights"),
        )
    )


def find_most_frequent_routes(records: DataFrame) -> DataFrame:
    """Return each user's most flown route, breaking ties by ascending origin, then destination."""
    route_counts = records.dropna(subset=list(ROUTE)).groupBy("user_id", *ROUTE).count()
    return first_per_group(route_counts, ["user_id"], -col("count"), *ROUTE).drop(
        "count"
    )
