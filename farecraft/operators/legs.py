"""Leg-level analysis of offers: consistency checks, distance imputation and layover statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    exists,
    explode,
    inline,
    isnotnull,
    isnull,
    substring,
    transform,
    unix_micros,
    when,
    zip_with,
)

from farecraft.functions.segments import count_segments, split_segments
from farecraft.functions.values import (
    MICROS_PER_MINUTE,
    is_valid_fare,
    read_distance,
    read_time,
)
from farecraft.operators.offers import (
    LEG_SOURCE_COLUMNS,
    LINK_KEYS,
    count_legs,
    get_source_columns,
    deduplicate_offers,
    zip_segments,
)
from farecraft.operators.skew import exact_medians, skew_safe_join
from farecraft.schemas import SEGMENT_LIST_COLUMNS
from farecraft.session import checkpoint_reliably

_TIME_COLUMNS = ("departure_time", "arrival_time")


def _drop_first(array_col: Column) -> Column:
    return F.slice(array_col, 2, array_size(array_col))


def _any_pair_matches(left: Column, right: Column, predicate) -> Column:
    return array_contains(zip_with(left, right, predicate), True)


def find_inconsistencies(itineraries: DataFrame) -> DataFrame:
    """Return one row per offer and failed consistency check.

    Duplicate offers fail the same checks, so deduplication runs last, when few rows remain.
    """
    origins, destinations, departure_times, arrival_times = map(
        col, (*LINK_KEYS, *_TIME_COLUMNS)
    )
    parsed = itineraries.withColumns(
        {name: split_segments(LEG_SOURCE_COLUMNS[name]) for name in LINK_KEYS}
        | {
            name: transform(split_segments(LEG_SOURCE_COLUMNS[name]), read_time)
            for name in _TIME_COLUMNS
        }
        | {"lengths": array(*map(count_segments, SEGMENT_LIST_COLUMNS))}
    )
    failure_conditions = {
        "missing_key": (
            isnull("starting_airport")
            | isnull("destination_airport")
            | isnull("flight_date")
        ),
        "bad_fare": isnull("total_fare") | ~is_valid_fare(col("total_fare")),
        "uneven_lists": array_min("lengths") != array_max("lengths"),
        "wrong_flag": col("is_non_stop") != (array_size(origins) == 1),
        "broken_route": (
            (element_at(origins, 1) != col("starting_airport"))
            | (element_at(destinations, -1) != col("destination_airport"))
            | _any_pair_matches(
                destinations,
                _drop_first(origins),
                lambda dest, next_origin: dest != next_origin,
            )
        ),
        "unreadable_time": exists(departure_times, isnull)
        | exists(arrival_times, isnull),
        "time_order": (
            _any_pair_matches(
                departure_times, arrival_times, lambda start, end: end < start
            )
            | _any_pair_matches(
                arrival_times,
                _drop_first(departure_times),
                lambda start, end: end < start,
            )
        ),
    }
    failed_checks = array(
        *(when(condition, name) for name, condition in failure_conditions.items())
    )
    return (
        parsed.select("itinerary_id", explode(failed_checks).alias("fault"))
        .dropna()
        .distinct()
    )


def estimate_distances(itineraries: DataFrame) -> DataFrame:
    """Estimate the total distance of offers that lack one by summing their leg distances.

    A missing or unparseable leg distance is imputed with the median for that link across all offers.
    """
    leg_columns = (*LINK_KEYS, "distance")
    source_columns = get_source_columns(*leg_columns)
    distance_counts = (
        count_legs(deduplicate_offers(itineraries, *source_columns), *leg_columns)
        .filter((col("departure_airport") != "") & (col("arrival_airport") != ""))
        .select(
            *LINK_KEYS,
            read_distance("distance").alias("miles"),
            col("legs").alias("count")
        )
        .filter(isnotnull("miles"))
    )
    median_distances = exact_medians(
        checkpoint_reliably(distance_counts), LINK_KEYS, "miles", "usual"
    )
    offers_to_impute = deduplicate_offers(
        itineraries.filter(isnull("total_travel_distance")), *source_columns
    )
    # The departure list defines which legs exist. An offer without it keeps one leg with a null distance.
    is_leg = isnotnull("departure_airport")
    legs = (
        zip_segments(offers_to_impute, *leg_columns)
        .filter(is_leg | (col("leg_no") == 1))
        .withColumn("own", when(is_leg, read_distance("distance")))
    )
    miles = coalesce("own", "usual")
    return (
        skew_safe_join(legs, median_distances, LINK_KEYS)
        .groupBy("itinerary_id")
        .agg(
            when(count(miles) == count("*"), F.sum(miles)).alias("estimated_distance"),
            count_if(isnull("own") & isnotnull("usual"))
            .cast("int")
            .alias("filled_legs"),
        )
    )


def _layovers(itineraries: DataFrame) -> DataFrame:
    """Return each layover between consecutive legs, with the ``count`` of offers that include it."""
    source_columns = get_source_columns(*LINK_KEYS, *_TIME_COLUMNS)
    trip_counts = (
        deduplicate_offers(itineraries, *source_columns)
        .groupBy(*source_columns)
        .count()
    )
    origins, destinations, departure_times, arrival_times = map(
        split_segments, source_columns
    )
    stops = trip_counts.select(
        "count",
        destinations.alias("airport_code"),
        arrival_times.alias("lands"),
        _drop_first(origins).alias("onward_airport"),
        _drop_first(departure_times).alias("leaves"),
    ).select(
        "count", inline(arrays_zip("airport_code", "lands", "onward_airport", "leaves"))
    )
    layover_micros = unix_micros(read_time("leaves")) - unix_micros(read_time("lands"))
    return stops.filter(
        (col("airport_code") == col("onward_airport")) & (col("airport_code") != "")
    ).select(
        "airport_code",
        "count",
        (layover_micros / MICROS_PER_MINUTE).alias("minutes"),
        (substring("lands", 1, 10) != substring("leaves", 1, 10)).alias("is_overnight"),
    )


def summarise_layovers(itineraries: DataFrame) -> DataFrame:
    """Return the layover count, duration statistics and overnight count per connecting airport."""
    overnight_count = F.sum(when(col("is_overnight"), col("count")).otherwise(0))
    duration_counts = checkpoint_reliably(
        _layovers(itineraries)
        .groupBy("airport_code", "minutes")
        .agg(F.sum("count").alias("count"), overnight_count.alias("overnight"))
    ).filter(col("minutes") >= 0)
    airport_stats = duration_counts.groupBy("airport_code").agg(
        F.sum("count").alias("layovers"),
        F.min("minutes").alias("min_minutes"),
        F.max("minutes").alias("max_minutes"),
        F.sum("overnight").alias("overnight"),
    )
    medians = exact_medians(
        duration_counts, ["airport_code"], "minutes", "median_minutes"
    )
    return airport_stats.join(medians, "airport_code").select(
        "airport_code",
        "layovers",
        "min_minutes",
        "median_minutes",
        "max_minutes",
        "overnight",
    )
