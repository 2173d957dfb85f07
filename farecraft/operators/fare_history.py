"""Track fare changes across searches.

Each operator first aggregates offers to one fare per search time, then processes the timeline in
hourly buckets, so that a frequently searched trip does not skew a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, unix_micros, when

from farecraft.functions.values import (
    MICROS_PER_HOUR,
    is_valid_fare,
    time_bucket,
    null_if_nan,
)
from farecraft.operators.skew import skew_safe_join, with_running_best
from farecraft.schemas import ROUTE, ROUTE_DAY, TRIP
from farecraft.session import checkpoint_reliably

# Join keys that identify a trip, mapped from ticket field to offer column.
_TICKET_TO_TRIP_COLUMNS = {
    "start_airport": ROUTE[0],
    "dest_airport": ROUTE[1],
    "segment_departure_time": "segments_departure_time_raw",
    "segment_arrival_time": "segments_arrival_time_raw",
}


def _filter_valid_observations(offers: DataFrame, keys: Sequence[str]) -> DataFrame:
    return offers.filter(is_valid_fare(col("total_fare"))).dropna(
        subset=[*keys, "searched_at"]
    )


def select_fare_observations(offers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select each valid ``fare`` with its ``keys`` and search time, dropping rows with nulls."""
    return _filter_valid_observations(offers, keys).select(
        *keys, "searched_at", col("total_fare").alias("fare")
    )


def _min_fare_per_search(fares: DataFrame, keys: Sequence[str]) -> DataFrame:
    return fares.groupBy(*keys, "searched_at").agg(F.min("fare").alias("fare"))


def detect_fare_changes(offers: DataFrame) -> DataFrame:
    """Return the searches where a trip's fare differs from the previous search."""
    with_previous = with_running_best(
        _min_fare_per_search(select_fare_observations(offers, TRIP), TRIP),
        "previous",
        F.max,
        struct("searched_at", "fare"),
        keys=TRIP,
        order=["searched_at"],
        band=time_bucket("searched_at", MICROS_PER_HOUR),
    )
    return with_previous.filter(col("fare") != col("previous.fare")).select(
        *TRIP,
        "searched_at",
        "fare",
        col("previous.searched_at").alias("previous_searched_at"),
        col("previous.fare").alias("previous_fare"),
    )


def record_lows(fares: DataFrame) -> DataFrame:
    """Return the searches that set a new minimum fare for a route and day, with ``previous_low``.

    The first search is included, with a null ``previous_low``. Additional searches can only lower
    the running minimum, so a search filtered out here never becomes a record low later.
    """
    with_previous_low = with_running_best(
        _min_fare_per_search(fares, ROUTE_DAY),
        "previous_low",
        F.min,
        col("fare"),
        keys=ROUTE_DAY,
        order=["searched_at"],
        band=time_bucket("searched_at", MICROS_PER_HOUR),
    )
    return with_previous_low.filter(
        isnull("previous_low") | (col("fare") < col("previous_low"))
    )


def to_trip_observations(offers: DataFrame) -> DataFrame:
    """Project valid offers to the current fares table schema, one observation per offer."""
    return _filter_valid_observations(offers, TRIP).select(
        *TRIP,
        "itinerary_id",
        "total_fare",
        col("searched_at").alias("first_seen"),
        col("searched_at").alias("last_seen"),
    )


def latest_per_trip(sightings: DataFrame) -> DataFrame:
    """Deduplicate to the latest observation per trip, breaking ties by lowest fare, then lowest id.

    The aggregation is associative and commutative, so it can be applied incrementally in any order.
    """
    latest = F.min(struct(-unix_micros("last_seen"), "total_fare", "itinerary_id"))
    return (
        sightings.groupBy(*TRIP)
        .agg(
            latest.alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select(
            *TRIP, "latest.itinerary_id", "latest.total_fare", "first_seen", "last_seen"
        )
    )


def compare_prices(prices: DataFrame, previous: DataFrame) -> DataFrame:
    """Add ``previous_price`` and an ``outcome`` (inserted, lowered or kept) to route-day prices."""
    outcome = (
        when(isnull("previous_price"), "inserted")
        .when(col("price") < col("previous_price"), "lowered")
        .otherwise("kept")
    )
    previous = previous.withColumnRenamed("price", "previous_price")
    return prices.join(previous, list(ROUTE_DAY), "left").withColumn("outcome", outcome)


def join_last_seen_fares(tickets: DataFrame, offers: DataFrame) -> DataFrame:
    """As-of join each ticket to the latest fare observed for its trip at request time.

    Searches and distinct request times are unioned into one timeline. This avoids joining each
    ticket to every search, and simultaneous requests for the same trip share a single lookup.
    """
    trip_keys = list(_TICKET_TO_TRIP_COLUMNS.values())
    requested_tickets = tickets.select(
        "request_id",
        "pos",
        null_if_nan("total_fare").alias("ticket_fare"),
        *(
            col(ticket_col).alias(trip_col)
            for ticket_col, trip_col in _TICKET_TO_TRIP_COLUMNS.items()
        ),
        col("received_at").alias("at"),
    )
    requested_tickets = checkpoint_reliably(requested_tickets)
    lookups = requested_tickets.select(*trip_keys, "at").dropna().distinct()
    matching_offers = skew_safe_join(
        offers, requested_tickets.select(*trip_keys).distinct(), trip_keys, "left_semi"
    )
    observations = _min_fare_per_search(
        select_fare_observations(matching_offers, trip_keys), trip_keys
    ).select(
        *trip_keys,
        col("searched_at").alias("at"),
        struct("searched_at", "fare").alias("search"),
    )
    timeline = with_running_best(
        lookups.unionByName(observations, allowMissingColumns=True),
        "latest",
        F.max,
        col("search"),
        keys=trip_keys,
        order=["at", isnull("search")],
        band=time_bucket("at", MICROS_PER_HOUR),
    )
    return skew_safe_join(
        requested_tickets, timeline.filter(isnull("search")), [*trip_keys, "at"]
    ).select(
        "request_id",
        "pos",
        "ticket_fare",
        col("latest.searched_at").alias("seen_at"),
        col("latest.fare").alias("seen_fare"),
        (col("ticket_fare") != col("latest.fare")).alias("stale"),
    )
