"""Self-transfer itineraries made up of two separately ticketed non-stop flights.

Joining every arrival at a hub to every departure is quadratic in the hub's offers, so this uses a
binned range join. Time is split into blocks as long as the allowed layover range, which puts an
arrival's valid departures in the tail of one block and the head of the next. Within a tail or a
head, the connection check reduces to comparing one number, ``reach``. A flight can therefore be
pruned before the join if another on its route costs no more and has at least as good a reach. This
leaves few flights per route and block, and partitions each hub's work by block.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    inline,
    isnull,
    lit,
    min_by,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
)

from farecraft.functions.values import MICROS_PER_MINUTE, read_time, time_bucket
from farecraft.operators.offers import filter_priced_offers
from farecraft.operators.skew import preceding_rows_window
from farecraft.schemas import ROUTE_DAY
from farecraft.session import checkpoint_reliably

MIN_LAYOVER_MINUTES = 60
MAX_LAYOVER_MINUTES = 360

_TRANSFER_JOIN_KEYS = ["via_airport", "block", "is_tail"]


def _get_non_stop_flights(offers: DataFrame) -> DataFrame:
    """Return each distinct non-stop flight with valid times, at its lowest fare."""
    return (
        filter_priced_offers(offers)
        .filter(
            col("is_non_stop") & (col("starting_airport") != col("destination_airport"))
        )
        .groupBy(*ROUTE_DAY, "segments_departure_time_raw", "segments_arrival_time_raw")
        .agg(F.min("total_fare").alias("fare"))
        .select(
            *ROUTE_DAY,
            "fare",
            read_time("segments_departure_time_raw").alias("departs"),
            read_time("segments_arrival_time_raw").alias("arrives"),
        )
        .filter(col("arrives") > col("departs"))
    )


def _explode_time_blocks(
    timestamp: Column, block_micros: int, head_shift: int
) -> Column:
    """Explode a timestamp into a tail row for its block and a head row ``head_shift`` blocks on."""
    block = time_bucket(timestamp, block_micros)
    offset = pmod(unix_micros(timestamp), block_micros)
    tail = struct(
        block.alias("block"), lit(True).alias("is_tail"), offset.alias("reach")
    )
    head = struct(
        (block + head_shift).alias("block"),
        lit(False).alias("is_tail"),
        (-offset).alias("reach"),
    )
    return inline(array(tail, head))


def _drop_dominated_flights(
    flights: DataFrame, route_cols: list[str], best_reach_first: Column
) -> DataFrame:
    min_prior_fare = F.min("fare").over(
        preceding_rows_window(
            [*_TRANSFER_JOIN_KEYS, *route_cols], best_reach_first, "fare"
        )
    )
    with_prior_fare = flights.withColumn("rival", min_prior_fare)
    return with_prior_fare.filter(isnull("rival") | (col("fare") < col("rival"))).drop(
        "rival"
    )


def find_self_transfers(
    offers: DataFrame,
    min_layover_minutes: int = MIN_LAYOVER_MINUTES,
    max_layover_minutes: int = MAX_LAYOVER_MINUTES,
) -> DataFrame:
    """Return the cheapest self-transfer and its connecting airport per origin, destination and day.

    Both layover bounds are inclusive. Total fares are compared to the cent, with ties broken by
    lowest airport code.
    """
    if max_layover_minutes <= min_layover_minutes:
        raise ValueError("The longest wait must exceed the shortest.")
    block_micros = (max_layover_minutes - min_layover_minutes) * MICROS_PER_MINUTE
    flights = checkpoint_reliably(_get_non_stop_flights(offers))
    earliest_departure = timestamp_micros(
        unix_micros("arrives") + min_layover_minutes * MICROS_PER_MINUTE
    )
    inbound = flights.select(
        "starting_airport",
        col("destination_airport").alias("via_airport"),
        "flight_date",
        "fare",
        _explode_time_blocks(earliest_departure, block_micros, head_shift=1),
    )
    onward = flights.select(
        col("starting_airport").alias("via_airport"),
        "destination_airport",
        "fare",
        _explode_time_blocks(col("departs"), block_micros, head_shift=0),
    )
    inbound = _drop_dominated_flights(
        inbound, ["starting_airport", "flight_date"], asc("reach")
    )
    onward = _drop_dominated_flights(
        onward, ["destination_airport"], desc("reach")
    ).withColumnsRenamed({"fare": "onward_fare", "reach": "onward_reach"})
    cheapest_via = min_by("via_airport", struct(F.round("fare", 2), "via_airport"))
    return (
        inbound.join(onward, _TRANSFER_JOIN_KEYS)
        .filter(col("onward_reach") >= col("reach"))
        .filter(col("starting_airport") != col("destination_airport"))
        .groupBy(*ROUTE_DAY, "via_airport")
        .agg(F.min(col("fare") + col("onward_fare")).alias("fare"))
        .groupBy(*ROUTE_DAY)
        .agg(cheapest_via.alias("via_airport"), F.min("fare").alias("total_fare"))
    )
