"""Tables maintained from a stream of offers. Each function returns an unstarted stream writer."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import DataStreamWriter

from farecraft import schemas
from farecraft.functions.values import truncate_to_utc_hour
from farecraft.operators.code_lists import (
    airport_traffic,
    extract_code_observations,
    first_and_last_seen,
)
from farecraft.operators.fare_history import record_lows, select_fare_observations
from farecraft.operators.fares import cheapest_fare
from farecraft.operators.offers import filter_priced_offers
from farecraft.plans.loading import append_flights
from farecraft.schemas import ROUTE_DAY, TableSpec
from farecraft.sources.catalog import Warehouse, append_new_records
from farecraft.streaming.runner import for_each_batch


def maintain_flight_info(offers: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append rows to ``flight_info`` or its rejects table, dropping duplicates however late."""
    return for_each_batch(
        offers,
        warehouse.checkpoint(schemas.FLIGHT_INFO),
        lambda batch_df, _: append_flights(warehouse, batch_df),
    )


def _merge_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    reduce_fn: Callable[[DataFrame], DataFrame],
    group_keys: Sequence[str] = (),
) -> DataStreamWriter:
    table = warehouse.table(spec)

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        table.merge(batch_df, reduce_fn, label, group_keys)

    return for_each_batch(stream_df, warehouse.checkpoint(spec), merge_batch)


def maintain_cheapest_fares(
    offers: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain the cheapest offer for each route and day."""
    priced_df = filter_priced_offers(offers).select(*schemas.CHEAPEST_FARES.columns)
    return _merge_batches(priced_df, warehouse, schemas.CHEAPEST_FARES, cheapest_fare)


def maintain_code_lists(offers: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Track when each airport, airline and aircraft type was first and last seen."""
    observations_df = extract_code_observations(offers)
    return _merge_batches(
        observations_df, warehouse, schemas.CODE_LISTS, first_and_last_seen
    )


def maintain_fare_drop_alerts(
    offers: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Track the searches that set a new lowest fare for a route and day.

    The table also stores the first search for each route and day, with a null ``previous_low``.
    This is enough state to insert, update or retract alerts when an offer arrives late.
    """
    fares_df = select_fare_observations(offers, ROUTE_DAY)
    return _merge_batches(
        fares_df, warehouse, schemas.FARE_DROP_ALERTS, record_lows, ROUTE_DAY
    )


def maintain_hourly_traffic(
    offers: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Count deduplicated offers from and to each airport per hour of search time."""
    processed_table = warehouse.table(schemas.PROCESSED_OFFERS)
    table = warehouse.table(schemas.HOURLY_TRAFFIC)

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("departures", "arrivals"))
        return counts_df.groupBy(*table.layout.key).agg(*totals)

    def count_new_offers(batch_df: DataFrame, label: str) -> None:
        new_df = append_new_records(
            processed_table, batch_df.distinct(), "itinerary_id", label
        )
        hourly_df = new_df.withColumn("hour_start", truncate_to_utc_hour("searched_at"))
        table.merge(airport_traffic(hourly_df, "hour_start"), sum_counts, label)

    valid_df = offers.select(*processed_table.layout.columns).filter(
        isnotnull("searched_at")
    )
    return for_each_batch(
        valid_df, warehouse.checkpoint(table.layout), count_new_offers
    )
