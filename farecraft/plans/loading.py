"""Load steps for the flight database. Each step is idempotent and safe to restart."""

import logging
from collections.abc import Callable
from contextlib import closing
from itertools import count, islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnotnull, isnull

from farecraft import schemas
from farecraft.operators import dimensions, ingest, places
from farecraft.operators.flight_info import dedup_flight_info, rejection_reason
from farecraft.operators.skew import filter_by_row_bitmap
from farecraft.schemas import TableSpec
from farecraft.session import Staging, checkpoint_reliably
from farecraft.sources import csv_files
from farecraft.sources.catalog import Warehouse, in_portions, filter_new_rows

log = logging.getLogger(__name__)

MIN_LOAD_BATCHES = 4

_FLIGHT_TABLES = (schemas.FLIGHT_INFO, schemas.FLIGHT_INFO_REJECTS)


class Delivery(NamedTuple):
    """Typed offers ingested from a set of CSV files, labelled with the files' fingerprint."""

    label: str
    offers: DataFrame


class LoadReport(NamedTuple):
    """Row counts for a load: distinct input rows, and how many are now loaded or rejected."""

    distinct_rows: int
    loaded: int
    rejected: int

    @property
    def is_complete(self) -> bool:
        return self.distinct_rows == self.loaded + self.rejected


def insert_missing(warehouse: Warehouse, spec: TableSpec, df: DataFrame) -> DataFrame:
    """Insert missing dimension rows in one commit, preserving duplicates, and return the table."""
    table = warehouse.table(spec)
    df = df.select(*spec.columns)
    table.append(df if table.is_new() else df.exceptAll(table.read()))
    return table.read()


def ingest_delivery(warehouse: Warehouse, lines: ingest.Lines) -> Delivery:
    """Write a delivery's typed offers, quarantine malformed lines and reconcile the line counts.

    Lines are parsed and staged in a single pass, then each partition's files move into its table.
    """
    summary = ingest.summarise_delivery(lines)
    label = summary.fingerprint
    offers_table = warehouse.table(schemas.DELIVERED_OFFERS)
    progress = warehouse.progress("ingest")
    if label not in progress.finished():
        quarantine_table = warehouse.table(schemas.BROKEN_LINES)
        with Staging(warehouse.spark, warehouse.folder) as staging:
            parsed_df = ingest.parse_lines(lines).withColumn(
                "broken", isnotnull("reason")
            )
            parsed_df.write.parquet(
                staging_dir := staging.new_folder(), partitionBy="broken"
            )
            offers_table.adopt(f"{staging_dir}/broken=false", label)
            quarantine_table.adopt(f"{staging_dir}/broken=true", label)
        num_valid, num_malformed = (
            table.read_commit(label).count()
            for table in (offers_table, quarantine_table)
        )
        message = f"{summary.lines} lines, {summary.headers} headers, {num_valid} kept, {num_malformed} broken"
        if summary.headers + num_valid + num_malformed != summary.lines:
            raise RuntimeError(f"Lines went missing: {message}.")
        log.info(message)
        progress.record(label)
    return Delivery(label, offers_table.read_commit(label))


def _find_new_flights(
    warehouse: Warehouse, offers: DataFrame, staging: Staging
) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated flights with any rejection ``reason``, and the subset not yet stored."""
    target_table, rejects_table = map(warehouse.table, _FLIGHT_TABLES)
    flights = staging.keep(
        dedup_flight_info(offers).withColumn("reason", rejection_reason())
    )
    if target_table.is_new() and rejects_table.is_new():
        return flights, flights

    def exclude_existing(df: DataFrame) -> DataFrame:
        accepted_df = df.filter("reason IS NULL")
        rejected_df = df.filter("reason IS NOT NULL")
        return filter_new_rows(accepted_df, target_table).unionByName(
            filter_new_rows(rejected_df, rejects_table)
        )

    return flights, filter_by_row_bitmap(flights, exclude_existing)


def _append_flight_batches(
    warehouse: Warehouse,
    fresh: DataFrame,
    min_batches: int = 1,
    max_batches: int | None = None,
    after_batch: Callable[[], None] = lambda: None,
) -> None:
    target_table, rejects_table = map(warehouse.table, _FLIGHT_TABLES)
    rejected_df = fresh.filter("reason IS NOT NULL")
    if rejects_table.is_new() or not rejected_df.isEmpty():
        rejects_table.append(rejected_df)
    accepted_df = fresh.filter("reason IS NULL")
    with closing(
        in_portions(accepted_df, target_table, at_least=min_batches, is_stored=True)
    ) as batches:
        for batch_df in islice(batches, max_batches):
            target_table.append(batch_df)
            after_batch()


def append_flights(warehouse: Warehouse, offers: DataFrame) -> None:
    """Deduplicate offers and append the new rows to ``flight_info`` or its rejects table."""
    with Staging(warehouse.spark) as staging:
        _append_flight_batches(
            warehouse, _find_new_flights(warehouse, offers, staging)[1]
        )


def load_with_rejects(
    warehouse: Warehouse,
    offers: DataFrame,
    min_batches: int = 1,
    max_batches: int | None = None,
    after_batch: Callable[[], None] = lambda: None,
) -> LoadReport:
    """Load offers like ``append_flights``, then reconcile the row counts of both tables.

    The offers are scanned once. New rows are split into at least ``min_batches`` batches, more for
    larger volumes, and this run commits at most ``max_batches`` of them. Existing rows are
    skipped, so a later run resumes wherever this one stopped.
    """

    def count_table_rows() -> list[int]:
        tables = map(warehouse.table, _FLIGHT_TABLES)
        return [0 if table.is_new() else table.read().count() for table in tables]

    def count_accepted_and_rejected(df: DataFrame) -> tuple[int, int]:
        return tuple(df.agg(count_if(isnull("reason")), F.count("reason")).first())

    with Staging(warehouse.spark) as staging:
        counts_before, (flights, new_flights) = count_table_rows(), _find_new_flights(
            warehouse, offers, staging
        )
        input_counts = count_accepted_and_rejected(flights)
        new_counts = (
            input_counts
            if new_flights is flights
            else count_accepted_and_rejected(new_flights)
        )
        _append_flight_batches(
            warehouse, new_flights, min_batches, max_batches, after_batch
        )
    counts_by_table = zip(input_counts, new_counts, counts_before, count_table_rows())
    report = LoadReport(
        sum(input_counts),
        *(
            total - new + after - before
            for total, new, before, after in counts_by_table
        ),
    )
    log.info("%d distinct rows: %d loaded, %d rejected", *report)
    if max_batches is None and not report.is_complete:
        raise RuntimeError(f"The load does not add up: {report}.")
    return report


def load_in_batches(
    warehouse: Warehouse,
    delivery: Delivery,
    min_batches: int = MIN_LOAD_BATCHES,
    max_batches: int | None = None,
) -> None:
    """Load a delivery into ``flight_info``, recording each batch. Skip it if already loaded."""
    table_name = warehouse.table(schemas.FLIGHT_INFO).layout.name
    progress = warehouse.progress(f"{table_name}/{delivery.label}")
    completed_steps = progress.finished()
    batch_numbers = count(len(completed_steps) + 1)

    def record_batch() -> None:
        progress.record(f"batch-{next(batch_numbers)}")

    if "all" in completed_steps:
        return
    report = load_with_rejects(
        warehouse, delivery.offers, min_batches, max_batches, record_batch
    )
    if report.is_complete:
        progress.record("all")


def load_aircraft_types(warehouse: Warehouse) -> DataFrame:
    """Load ``aircraft_type_info`` from the previously written aircraft extract."""
    aircraft_types = csv_files.scan_code_list(
        warehouse, csv_files.UNIQUE_AIRCRAFT_TYPES
    )
    dim_df = dimensions.extract_aircraft_manufacturers(aircraft_types)
    return insert_missing(warehouse, schemas.AIRCRAFT_TYPE_INFO, dim_df)


def load_alliances(warehouse: Warehouse, alliances: DataFrame) -> DataFrame:
    dim_df = dimensions.alliance_dim(alliances)
    return insert_missing(warehouse, schemas.AIRLINE_ALLIANCE_INFO, dim_df)


def load_airlines(
    warehouse: Warehouse, airlines: DataFrame, alliances: DataFrame
) -> DataFrame:
    """Load ``airline_info`` from the previously written airline extract."""
    airline_codes = csv_files.scan_code_list(warehouse, csv_files.UNIQUE_AIRLINES)
    dim_df = dimensions.airline_dim(airline_codes, airlines, alliances)
    return insert_missing(warehouse, schemas.AIRLINE_INFO, dim_df)


def look_up_airports(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Resolve the codes in the airport extract and checkpoint the result for downstream steps."""
    airport_codes = csv_files.scan_code_list(warehouse, csv_files.UNIQUE_AIRPORTS)
    return checkpoint_reliably(places.resolve_airport_city(airport_codes, responses))


def upsert_city_dim(
    warehouse: Warehouse, lookups: DataFrame, seed_cities: DataFrame | None = None
) -> DataFrame:
    """Seed ``city_info`` from ``seed_cities`` if it is new, then insert any missing cities."""
    table = warehouse.table(schemas.CITY_INFO)
    if seed_cities is not None and table.is_new():
        table.append(seed_cities)
    table.append(places.find_missing_cities(lookups, table.read()))
    return table.read()


def load_airports(warehouse: Warehouse, lookups: DataFrame) -> DataFrame:
    """Load ``airport_info`` and publish unresolved codes. ``city_info`` must be loaded first."""
    warehouse.publish(
        schemas.UNRESOLVED_AIRPORTS, places.filter_unresolved_airports(lookups)
    )
    dim_df = places.build_airport_dim(
        lookups, warehouse.table(schemas.CITY_INFO).read()
    )
    return insert_missing(warehouse, schemas.AIRPORT_INFO, dim_df)


def check_foreign_keys(warehouse: Warehouse) -> None:
    """Raise if any ``city_id`` or ``alliance_id`` has no matching row in its dimension table."""
    for child_spec, parent_spec, id_column in (
        (schemas.AIRPORT_INFO, schemas.CITY_INFO, "city_id"),
        (schemas.AIRLINE_INFO, schemas.AIRLINE_ALLIANCE_INFO, "alliance_id"),
    ):
        child_df = warehouse.table(child_spec).read()
        parent_df = warehouse.table(parent_spec).read()
        orphan_row = dimensions.find_orphan_ids(child_df, parent_df, id_column).first()
        if orphan_row:
            raise RuntimeError(
                f"{parent_spec.name} lacks the {id_column} {orphan_row[0]}."
            )
