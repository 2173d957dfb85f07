"""Fare jobs: cheapest fares, fare history, market summaries and fare prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farecraft import schemas
from farecraft.operators import (
    estimates,
    fare_history,
    fare_models,
    fares,
    market,
    transfers,
)
from farecraft.operators.code_lists import TOP_AIRPORTS
from farecraft.operators.requests import queued_tickets
from farecraft.operators.skew import split_evenly
from farecraft.plans import loading
from farecraft.schemas import ITINERARIES, ROUTE_DAY
from farecraft.session import checkpoint_reliably
from farecraft.sources.catalog import Source, Warehouse, read_table
from farecraft.sources.csv_files import read_itinerary_lines
from farecraft.sources.jdbc import Database
from farecraft.sources.lookups import read_airlines, read_alliances


def cheapest_route_fares(
    spark: SparkSession, source: Source, airports: int = TOP_AIRPORTS
) -> DataFrame:
    """Find the cheapest daily fare for each route between the busiest airports."""
    return fares.build_price_info(read_table(spark, source, ITINERARIES), airports)


def load_price_info(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: Database | None = None,
    airports: int = TOP_AIRPORTS,
) -> DataFrame:
    """Append the cheapest fares between the busiest airports to ``predict_price_info``."""
    prices = cheapest_route_fares(spark, source, airports)
    return Warehouse(spark, output, database).store(schemas.PREDICT_PRICE_INFO, prices)


def cheapest_offers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full record of the single cheapest offer for each route and day."""
    return fares.cheapest_fare(read_table(spark, source, ITINERARIES))


def merge_price_delivery(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Merge a CSV delivery into the stored cheapest fares, upserting only new and lower prices.

    A new table is first seeded from the source's offers. ``delivery`` is a folder of CSV files and
    defaults to ``source``. Returns the merged table with the merge outcome for each price.
    """
    warehouse = Warehouse(spark, output)
    table = warehouse.table(schemas.ROUTE_PRICES)
    if table.is_new():
        table.upsert(
            fares.min_daily_fares(read_table(spark, source, ITINERARIES), "price")
        )
    previous_prices = table.read()
    label, offers = loading.ingest_delivery(
        warehouse, read_itinerary_lines(spark, delivery or source)
    )
    incoming_prices = checkpoint_reliably(fares.min_daily_fares(offers, "price"))
    comparison_df = fare_history.compare_prices(
        incoming_prices, table.read_near(incoming_prices, ROUTE_DAY)
    )
    table.upsert(comparison_df.filter(col("outcome") != "kept"), label)
    return fare_history.compare_prices(table.read(), previous_prices)


def upsert_current_fares(
    spark: SparkSession, source: Source, output: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Upsert the latest observed fare for each trip, committing in ``deliveries`` batches.

    Late-arriving and duplicate offers never overwrite newer ones, so the job can be run
    incrementally on any new offers.
    """
    table = Warehouse(spark, output).table(schemas.CURRENT_FARES)
    observations = fare_history.to_trip_observations(
        read_table(spark, source, ITINERARIES)
    )
    for batch in split_evenly(observations, "itinerary_id", deliveries):
        table.merge(batch, fare_history.latest_per_trip)
    return table.read()


def fare_changes(spark: SparkSession, source: Source) -> DataFrame:
    """List every change in a trip's fare between consecutive searches."""
    return fare_history.detect_fare_changes(read_table(spark, source, ITINERARIES))


def stale_candidate_fares(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each candidate ticket's fare with the latest observed fare as of the request time."""
    tickets = queued_tickets(read_table(spark, source, schemas.RANKING_REQUESTS))
    return fare_history.join_last_seen_fares(
        tickets, read_table(spark, source, ITINERARIES)
    )


def route_fare_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the fares and the share of non-stop offers for each route."""
    return market.summarise_routes(read_table(spark, source, ITINERARIES))


def approx_fare_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate fare quantiles for each route."""
    return estimates.estimate_fare_quantiles(read_table(spark, source, ITINERARIES))


def flexible_date_fares(
    spark: SparkSession, source: Source, days: int = 3
) -> DataFrame:
    """Find, for each route and day, the cheapest flight date up to ``days`` days before or after."""
    return fares.find_cheapest_flexible_dates(
        read_table(spark, source, ITINERARIES), days
    )


def round_trip_fares(
    spark: SparkSession, source: Source, longest_stay: int = 14
) -> DataFrame:
    """Find the cheapest return flight for each outbound route and day."""
    return fares.find_cheapest_round_trips(
        read_table(spark, source, ITINERARIES), longest_stay
    )


def nonstop_premium(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the cheapest non-stop with the cheapest connecting offer per route and day."""
    return fares.compute_nonstop_premiums(read_table(spark, source, ITINERARIES))


def fare_by_days_ahead(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the booking curve: fares by days to departure, relative to each route's mean fare."""
    return market.compute_booking_curve(read_table(spark, source, ITINERARIES))


def best_value_offers(spark: SparkSession, source: Source) -> DataFrame:
    """Find the Pareto-optimal offers by fare and travel time for each route and day."""
    return fares.find_pareto_optimal_offers(read_table(spark, source, ITINERARIES))


def city_pair_fares(spark: SparkSession, source: Source) -> DataFrame:
    """Find the cheapest offer for each city pair and day, across all their airports."""
    responses = read_table(spark, source, schemas.LOCATION_RESPONSES)
    return fares.find_cheapest_city_pair_offers(
        read_table(spark, source, ITINERARIES), responses
    )


def self_transfer_fares(
    spark: SparkSession,
    source: Source,
    shortest_wait: int = transfers.MIN_LAYOVER_MINUTES,
    longest_wait: int = transfers.MAX_LAYOVER_MINUTES,
) -> DataFrame:
    """Find the cheapest way to combine two separate non-stop tickets into one trip."""
    offers = read_table(spark, source, ITINERARIES)
    return transfers.find_self_transfers(offers, shortest_wait, longest_wait)


def airline_route_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each airline's share of offers per route, and the number of days it is cheapest."""
    return market.compute_airline_shares(read_table(spark, source, ITINERARIES))


def alliance_offer_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute offer counts and mean fares for single-airline, single-alliance and mixed trips."""
    offers = read_table(spark, source, ITINERARIES)
    return market.summarise_alliance_mix(
        offers, read_airlines(spark, source), read_alliances(spark, source)
    )


def fleet_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Count offered legs by airline and aircraft manufacturer, with subtotals."""
    return market.summarise_fleet(read_table(spark, source, ITINERARIES))


def predict_offer_fares(spark: SparkSession, source: Source) -> DataFrame:
    """Train a fare model and predict offer fares for the last week of flight dates."""
    return fare_models.predict_fares(read_table(spark, source, ITINERARIES))


def forecast_cheapest_fares(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast each route's cheapest fare for the last seven flight days from the earlier ones."""
    return fare_models.forecast_fares(read_table(spark, source, ITINERARIES))
