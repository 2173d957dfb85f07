"""Find the cheapest fares and compare alternative dates, itineraries and airports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    datediff,
    greatest,
    isnotnull,
    isnull,
    least,
    struct,
    transform,
    unix_date,
    when,
)

from farecraft.functions.values import decimal_text, read_duration_minutes, null_if_nan
from farecraft.operators.code_lists import TOP_AIRPORTS, airport_traffic, top_airports
from farecraft.operators.offers import filter_priced_offers
from farecraft.operators.places import extract_airport
from farecraft.operators.skew import first_per_group, value_bucket, with_running_best
from farecraft.schemas import ROUTE, ROUTE_DAY
from farecraft.session import checkpoint_reliably


def filter_offers_by_airports(offers: DataFrame, airports: DataFrame) -> DataFrame:
    """Keep the offers whose origin and destination are both in ``airports``."""
    filtered = offers
    for endpoint_col in ROUTE:
        filtered = filtered.join(
            airports.select(col("airport_code").alias(endpoint_col)),
            endpoint_col,
            "left_semi",
        )
    return filtered.select(*offers.columns)


def cheapest_fare(offers: DataFrame) -> DataFrame:
    """Return the cheapest offer per route and day, breaking ties by lowest id.

    A null or NaN fare is selected only if the group has no other fare, and is returned as null.
    """
    cleaned = offers.withColumn("total_fare", null_if_nan("total_fare"))
    order = (isnull("total_fare"), "total_fare", "itinerary_id")
    return first_per_group(cleaned, ROUTE_DAY, *order).select(*offers.columns)


def project_price_info(fares: DataFrame) -> DataFrame:
    """Project route-day fares to the ``predict_price_info`` schema, where price is a string."""
    return fares.select(
        col("starting_airport").alias("start_airport"),
        col("destination_airport").alias("dest_airport"),
        decimal_text(col("total_fare")).alias("price"),
        col("flight_date").alias("date"),
    )


def build_price_info(offers: DataFrame, airports: int = TOP_AIRPORTS) -> DataFrame:
    """Return the lowest daily fare for each route between the busiest ``airports``."""
    busiest_airports = top_airports(airport_traffic(offers), airports)
    min_fares = offers.groupBy(*ROUTE_DAY).agg(
        F.min(null_if_nan("total_fare")).alias("total_fare")
    )
    return project_price_info(filter_offers_by_airports(min_fares, busiest_airports))


def min_daily_fares(offers: DataFrame, output_col: str = "fare") -> DataFrame:
    """Return the lowest valid fare per route and day, so at most one row per route and date."""
    return (
        filter_priced_offers(offers)
        .groupBy(*ROUTE_DAY)
        .agg(F.min("total_fare").alias(output_col))
    )


def find_cheapest_flexible_dates(offers: DataFrame, days: int = 3) -> DataFrame:
    """Find the cheapest date within +/- ``days``, breaking ties by nearest date, then earliest."""
    epoch_day = unix_date("flight_date")
    date_window = (
        Window.partitionBy(*ROUTE).orderBy(epoch_day).rangeBetween(-days, days)
    )
    candidates = transform(
        "nearby",
        lambda daily_fare: struct(
            daily_fare["fare"].alias("best_fare"),
            F.abs(datediff(daily_fare["flight_date"], "flight_date")).alias(
                "days_away"
            ),
            daily_fare["flight_date"].alias("best_date"),
        ),
    )
    return (
        min_daily_fares(offers)
        .withColumn(
            "nearby", collect_list(struct("flight_date", "fare")).over(date_window)
        )
        .withColumn("best", array_min(candidates))
        .select(*ROUTE_DAY, "fare", "best.best_date", "best.best_fare")
    )


def find_cheapest_round_trips(offers: DataFrame, max_stay_days: int = 14) -> DataFrame:
    """Pair each outbound route-day with the cheapest return 1 to ``max_stay_days`` days later."""
    origin, destination = map(col, ROUTE)
    # Both directions of a route share a window partition, so each can look ahead to the other.
    return_window = (
        Window.partitionBy("airports").orderBy("day_no").rangeBetween(1, max_stay_days)
    )
    is_forward = origin < destination
    return_option = struct(
        col("fare").alias("return_fare"), col("flight_date").alias("return_date")
    )
    cheapest_return = when(
        is_forward, F.min(when(~is_forward, return_option)).over(return_window)
    ).otherwise(F.min(when(is_forward, return_option)).over(return_window))
    return (
        min_daily_fares(offers.filter(origin != destination))
        .withColumn("airports", struct(least(*ROUTE), greatest(*ROUTE)))
        .withColumn("day_no", unix_date("flight_date"))
        .withColumn("back", cheapest_return)
        .filter(isnotnull("back"))
        .select(
            *ROUTE_DAY,
            "back.return_date",
            col("fare").alias("outbound_fare"),
            "back.return_fare",
            (col("fare") + col("back.return_fare")).alias("round_trip_fare"),
        )
    )


def compute_nonstop_premiums(offers: DataFrame) -> DataFrame:
    """Return the cheapest non-stop and connecting fares, and their ratio, per route and day."""
    is_non_stop = col("is_non_stop").eqNullSafe(True)
    fare = col("total_fare")
    return (
        filter_priced_offers(offers)
        .groupBy(*ROUTE_DAY)
        .agg(
            F.min(when(is_non_stop, fare)).alias("non_stop_fare"),
            F.min(when(~is_non_stop, fare)).alias("connecting_fare"),
        )
        .withColumn("fare_ratio", col("non_stop_fare") / col("connecting_fare"))
    )


def find_pareto_optimal_offers(offers: DataFrame) -> DataFrame:
    """Return the offers that are cheaper than every faster offer for the same route and day."""
    keep_cols = ("itinerary_id", *ROUTE_DAY, "total_fare")
    fare_order = ("total_fare", "itinerary_id")
    priced_offers = filter_priced_offers(offers).select(*keep_cols, "travel_duration")
    duration_minutes = read_duration_minutes("travel_duration").alias(
        "duration_minutes"
    )
    cheapest_per_duration = first_per_group(
        priced_offers, [*ROUTE_DAY, "travel_duration"], *fare_order
    )
    with_running_min = with_running_best(
        checkpoint_reliably(
            cheapest_per_duration.select(*keep_cols, duration_minutes)
        ).dropna(),
        "fare_to_beat",
        F.min,
        col("total_fare"),
        keys=ROUTE_DAY,
        order=["duration_minutes", *fare_order],
        band=value_bucket("duration_minutes"),
    )
    is_cheaper = col("total_fare") < col("fare_to_beat")
    return with_running_min.filter(isnull("fare_to_beat") | is_cheaper).drop(
        "fare_to_beat"
    )


def find_cheapest_city_pair_offers(
    offers: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the cheapest offer per city pair and day, across all airports of both cities."""
    airport_cities = extract_airport(responses).select("keyword", "city_keyword")
    cheapest_offer = F.min(struct("total_fare", "itinerary_id", *ROUTE))
    group_keys = ("start_city", "dest_city", "flight_date")
    return (
        cheapest_fare(
            filter_priced_offers(offers).select(
                *ROUTE_DAY, "itinerary_id", "total_fare"
            )
        )
        .join(airport_cities.toDF("starting_airport", "start_city"), "starting_airport")
        .join(
            airport_cities.toDF("destination_airport", "dest_city"),
            "destination_airport",
        )
        .filter(col("start_city") != col("dest_city"))
        .groupBy(*group_keys)
        .agg(cheapest_offer.alias("best"), count("*").alias("airport_pairs"))
        .select(
            *group_keys,
            *(f"best.{name}" for name in ("itinerary_id", *ROUTE, "total_fare")),
            "airport_pairs",
        )
    )
