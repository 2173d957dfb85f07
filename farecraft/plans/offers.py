"""Jobs that ingest, load and audit offers and explode them into legs."""

from pyspark.sql import DataFrame, SparkSession

from farecraft import schemas
from farecraft.operators import estimates, flight_info, ingest, legs
from farecraft.operators.offers import parse_legs
from farecraft.plans import loading
from farecraft.schemas import ITINERARIES
from farecraft.sources.catalog import Source, Warehouse, read_table
from farecraft.sources.csv_files import read_itinerary_lines
from farecraft.sources.jdbc import Database


def ingest_itinerary_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest offer CSV files with header rows into a typed table, quarantining malformed lines."""
    return loading.ingest_delivery(
        Warehouse(spark, output), read_itinerary_lines(spark, source)
    ).offers


def broken_csv_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return malformed CSV lines with their file name, line number and rejection reason."""
    return ingest.get_rejected_lines(read_itinerary_lines(spark, source))


def load_flight_info(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Clean, deduplicate and load offers into ``flight_info``, routing invalid rows to rejects."""
    warehouse = Warehouse(spark, output, database)
    loading.load_with_rejects(warehouse, read_table(spark, source, ITINERARIES))
    return warehouse.table(schemas.FLIGHT_INFO).read()


def load_flight_info_from_csv(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    database: Database | None = None,
    table_name: str | None = None,
    batches: int = loading.MIN_LOAD_BATCHES,
    max_batches: int | None = None,
) -> DataFrame:
    """Load CSV files into ``flight_info`` in batches, resuming where an earlier run stopped.

    ``table_name`` overrides the target table. New rows are split into at least ``batches`` batches,
    and this run commits at most ``max_batches`` of them.
    """
    name_overrides = {schemas.FLIGHT_INFO.name: table_name} if table_name else None
    warehouse = Warehouse(spark, output, database, name_overrides)
    delivery = loading.ingest_delivery(warehouse, read_itinerary_lines(spark, source))
    loading.load_in_batches(warehouse, delivery, batches, max_batches)
    return warehouse.table(schemas.FLIGHT_INFO).read()


def _read_distinct_flights(spark: SparkSession, source: Source) -> DataFrame:
    return flight_info.dedup_flight_info(read_table(spark, source, ITINERARIES))


def flight_info_rejects(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rows that fail ``flight_info`` validation, each with its rejection reason."""
    return flight_info.split_rejects(_read_distinct_flights(spark, source))[1]


def count_flights(spark: SparkSession, source: Source) -> DataFrame:
    """Count total, accepted and rejected rows after deduplication, without loading them."""
    return flight_info.count_flights(_read_distinct_flights(spark, source))


def flight_info_batches(
    spark: SparkSession, source: Source, batch_rows: int = flight_info.BATCH_ROWS
) -> DataFrame:
    """Assign consecutive row IDs and deterministic batch numbers to the distinct flight rows."""
    return flight_info.assign_batch_numbers(
        _read_distinct_flights(spark, source), batch_rows
    )


def approx_distinct_flights(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct ``flight_info`` rows per origin airport."""
    return estimates.estimate_distinct_flights(read_table(spark, source, ITINERARIES))


def itinerary_legs(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each offer's segment lists into one typed row per leg."""
    return parse_legs(read_table(spark, source, ITINERARIES))


def itinerary_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find offers whose columns and segment lists are inconsistent."""
    return legs.find_inconsistencies(read_table(spark, source, ITINERARIES))


def fill_missing_distances(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing total distances from matching legs in other offers."""
    return legs.estimate_distances(read_table(spark, source, ITINERARIES))


def layover_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute layover counts and durations for each connecting airport."""
    return legs.summarise_layovers(read_table(spark, source, ITINERARIES))
