"""Market reports on offers: fare levels, airlines, alliances and fleets.

Shares and fare indices are computed on aggregates, whose size per route is bounded by the number of
dates and airlines, never by joining totals back to individual offers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode_outer,
    isnotnull,
    try_divide,
    when,
)

from farecraft.functions.segments import first_segment, split_segments
from farecraft.functions.values import first_word, valid_fare_or_null, utc_date
from farecraft.operators.dimensions import enrich_airline_alliance
from farecraft.operators.offers import (
    count_legs,
    get_source_columns,
    deduplicate_offers,
    filter_priced_offers,
)
from farecraft.operators.skew import exact_medians
from farecraft.schemas import ROUTE, ROUTE_DAY
from farecraft.session import checkpoint_reliably


def summarise_routes(itineraries: DataFrame) -> DataFrame:
    """Return each route's offer and flight-day counts, fare statistics and non-stop share."""
    fare_counts = checkpoint_reliably(
        deduplicate_offers(
            filter_priced_offers(itineraries), *ROUTE_DAY, "total_fare", "is_non_stop"
        )
        .groupBy(*ROUTE_DAY, "total_fare")
        .agg(count("*").alias("count"), count_if("is_non_stop").alias("non_stop"))
    )
    fare = col("total_fare")
    offer_count = F.sum("count")
    route_stats = fare_counts.groupBy(*ROUTE).agg(
        offer_count.alias("offers"),
        count_distinct("flight_date").alias("flight_days"),
        F.min(fare).alias("min_fare"),
        (F.sum(fare * col("count")) / offer_count).alias("mean_fare"),
        F.max(fare).alias("max_fare"),
        (F.sum("non_stop") / offer_count).alias("non_stop_share"),
    )
    medians = exact_medians(fare_counts, ROUTE, "total_fare", "median_fare")
    return route_stats.join(medians, list(ROUTE)).select(
        *ROUTE,
        *("offers", "flight_days"),
        *("min_fare", "median_fare", "mean_fare", "max_fare"),
        "non_stop_share",
    )


def compute_booking_curve(itineraries: DataFrame) -> DataFrame:
    """Return mean fares by days from search to flight, both absolute and indexed to the route mean."""
    days_ahead = datediff("flight_date", utc_date("searched_at")).alias("days_ahead")
    route_window = Window.partitionBy(*ROUTE)
    return (
        deduplicate_offers(
            filter_priced_offers(itineraries), *ROUTE, "total_fare", days_ahead
        )
        .filter(col("days_ahead") >= 0)
        .groupBy(*ROUTE, "days_ahead")
        .agg(count("*").alias("offers"), F.sum("total_fare").alias("fares"))
        .withColumn(
            "route_mean",
            F.sum("fares").over(route_window) / F.sum("offers").over(route_window),
        )
        .groupBy("days_ahead")
        .agg(
            F.sum("offers").alias("offers"),
            (F.sum("fares") / F.sum("offers")).alias("mean_fare"),
            (F.sum(col("fares") / col("route_mean")) / F.sum("offers")).alias(
                "fare_index"
            ),
        )
    )


def compute_airline_shares(itineraries: DataFrame) -> DataFrame:
    """Return each first-leg airline's share of a route's offers and how many days it is cheapest."""
    airline = first_segment("segments_airline_name").alias("airline_name")
    return (
        deduplicate_offers(
            filter_priced_offers(itineraries), *ROUTE_DAY, "total_fare", airline
        )
        .filter(col("airline_name") != "")
        .groupBy(*ROUTE_DAY, "airline_name")
        .agg(count("*").alias("offers"), F.min("total_fare").alias("fare"))
        .repartition(*ROUTE)
        .withColumn("lowest", F.min("fare").over(Window.partitionBy(*ROUTE_DAY)))
        .groupBy(*ROUTE, "airline_name")
        .agg(
            F.sum("offers").alias("offers"),
            F.min("fare").alias("min_fare"),
            count_if(col("fare") == col("lowest")).alias("days_cheapest"),
        )
        .withColumn(
            "share", col("offers") / F.sum("offers").over(Window.partitionBy(*ROUTE))
        )
        .select(*ROUTE, "airline_name", "offers", "share", "min_fare", "days_cheapest")
    )


def summarise_alliance_mix(
    itineraries: DataFrame, airlines: DataFrame, alliances: DataFrame
) -> DataFrame:
    """Return offer counts and mean fares by carrier mix: one airline, one alliance, mixed or unknown."""
    airlines_column = "segments_airline_name"
    metric_columns = ("offers", "priced", "fares")
    legs = (
        deduplicate_offers(
            itineraries,
            airlines_column,
            valid_fare_or_null(col("total_fare")).alias("fare"),
        )
        .groupBy(airlines_column)
        .agg(
            count("*").alias("offers"),
            count("fare").alias("priced"),
            F.sum("fare").alias("fares"),
        )
        .withColumn("airline_name", explode_outer(split_segments(airlines_column)))
    )
    min_airline_name = F.min("airline_name")
    alliance_id = F.min("alliance_id")
    is_unknown = min_airline_name.isNull() | (min_airline_name == "")
    is_single_alliance = (count("alliance_id") == count("*")) & (
        alliance_id == F.max("alliance_id")
    )
    carrier_mix = (
        when(is_unknown, "unknown")
        .when(min_airline_name == F.max("airline_name"), "one_airline")
        .when(is_single_alliance, "one_alliance")
        .otherwise("mixed")
    )
    return (
        enrich_airline_alliance(legs, airlines, alliances)
        .groupBy(airlines_column, *metric_columns)
        .agg(
            carrier_mix.alias("kind"),
            when(is_single_alliance & ~is_unknown, alliance_id).alias("alliance_id"),
        )
        .groupBy("kind", "alliance_id")
        .agg(
            F.sum("offers").alias("offers"),
            try_divide(F.sum("fares"), F.sum("priced")).alias("mean_fare"),
        )
    )


def summarise_fleet(itineraries: DataFrame) -> DataFrame:
    """Count legs and aircraft types by airline and manufacturer; a null key marks a subtotal."""
    leg_columns = ("airline_name", "aircraft_type")
    return (
        count_legs(
            deduplicate_offers(itineraries, *get_source_columns(*leg_columns)),
            *leg_columns,
        )
        .withColumn("manufacturer", first_word("aircraft_type"))
        .filter((col("airline_name") != "") & isnotnull("manufacturer"))
        .cube("airline_name", "manufacturer")
        .agg(
            F.sum("legs").alias("legs"),
            count_distinct("aircraft_type").alias("aircraft_types"),
        )
    )
