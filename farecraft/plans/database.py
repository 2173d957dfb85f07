"""Restartable end-to-end jobs that load offers into the flight database."""

import logging
from collections.abc import Callable
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from farecraft import schemas
from farecraft.operators import code_lists
from farecraft.operators.fares import build_price_info
from farecraft.plans import loading
from farecraft.sources import csv_files, files
from farecraft.sources.catalog import Source, Warehouse, create_literal_df, read_table
from farecraft.sources.jdbc import Database
from farecraft.sources.lookups import (
    read_airlines,
    read_alliances,
    read_existing_cities,
)

log = logging.getLogger(__name__)

_EXTRACTS = (
    csv_files.UNIQUE_AIRPORTS,
    csv_files.UNIQUE_AIRLINES,
    csv_files.UNIQUE_AIRCRAFT_TYPES,
)
_TABLES = (
    schemas.FLIGHT_INFO,
    schemas.PREDICT_PRICE_INFO,
    schemas.AIRLINE_ALLIANCE_INFO,
    schemas.AIRCRAFT_TYPE_INFO,
    schemas.AIRLINE_INFO,
    schemas.CITY_INFO,
    schemas.AIRPORT_INFO,
)
_TABLE_GROWTH = schemas.TableSpec(
    "growth", {"table_name": "string", "rows_before": "bigint", "rows_after": "bigint"}
)

# Stages in execution order, each mapped to its upstream dependencies.
STAGES = {
    "flight_info": (),
    "predict_price_info": (),
    "unique_airports": (),
    "unique_airlines": (),
    "unique_aircraft_types": (),
    "airline_alliance_info": (),
    "aircraft_type_info": ("unique_aircraft_types",),
    "airline_info": ("unique_airlines", "airline_alliance_info"),
    "city_info": ("unique_airports",),
    "airport_info": ("city_info",),
    "link_check": ("airline_info", "airport_info"),
}


def _build_dimension_stages(
    warehouse: Warehouse,
    offers: DataFrame,
    lookups: Source,
    get_seed_cities: Callable[[], DataFrame | None],
) -> dict[str, Callable[[], object]]:
    """Build the stages after flights and prices. ``get_seed_cities`` seeds a new city table."""
    spark = warehouse.spark

    def make_export_stage(
        extract: csv_files.CsvExtract, list_codes: Callable
    ) -> Callable[[], None]:
        return lambda: csv_files.write_csv_extract(
            warehouse, extract, list_codes(offers)
        )

    @cache
    def get_airport_lookups() -> DataFrame:
        responses = read_table(spark, lookups, schemas.LOCATION_RESPONSES)
        return loading.look_up_airports(warehouse, responses)

    return {
        "unique_airports": make_export_stage(
            csv_files.UNIQUE_AIRPORTS, code_lists.segment_airports
        ),
        "unique_airlines": make_export_stage(
            csv_files.UNIQUE_AIRLINES, code_lists.distinct_airlines
        ),
        "unique_aircraft_types": make_export_stage(
            csv_files.UNIQUE_AIRCRAFT_TYPES, code_lists.distinct_aircraft_types
        ),
        "airline_alliance_info": lambda: loading.load_alliances(
            warehouse, read_alliances(spark, lookups)
        ),
        "aircraft_type_info": lambda: loading.load_aircraft_types(warehouse),
        "airline_info": lambda: loading.load_airlines(
            warehouse, read_airlines(spark, lookups), read_alliances(spark, lookups)
        ),
        "city_info": lambda: loading.upsert_city_dim(
            warehouse, get_airport_lookups(), get_seed_cities()
        ),
        "airport_info": lambda: loading.load_airports(warehouse, get_airport_lookups()),
        "link_check": lambda: loading.check_foreign_keys(warehouse),
    }


def _count_table_rows(warehouse: Warehouse) -> DataFrame:
    outputs = {spec.name: warehouse.table(spec).read() for spec in _TABLES} | {
        extract.name: csv_files.scan_code_list(warehouse, extract)
        for extract in _EXTRACTS
        if files.exists(warehouse.spark, extract.path(warehouse))
    }
    counts = (
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in outputs.items()
    )
    return reduce(DataFrame.unionByName, counts)


def build_flight_database(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    database: Database | None = None,
    lookups: str | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Run the offer, extract and dimension stages in order, and return each output's row count.

    ``source`` contains the delivery and, unless ``lookups`` names another folder, the lookup tables.
    Pass ``stage`` to run just one of ``STAGES``. Completed stages are recorded in ``output`` and
    skipped on reruns, so each delivery needs its own output folder.
    """
    if stage not in (None, *STAGES):
        raise ValueError(
            f"There is no stage {stage!r}. Choose from {', '.join(STAGES)}."
        )
    warehouse = Warehouse(spark, output, database)
    delivery = loading.ingest_delivery(
        warehouse, csv_files.read_itinerary_lines(spark, source)
    )
    progress = warehouse.progress("build")
    finished = progress.finished()
    if finished and delivery.label not in finished:
        raise ValueError(
            f"{warehouse.folder} holds a build of other files. Choose a new folder."
        )
    progress.record(delivery.label)
    (label, offers), lookups = delivery, lookups or source
    actions = {
        "flight_info": lambda: loading.load_with_rejects(warehouse, offers),
        "predict_price_info": lambda: warehouse.store(
            schemas.PREDICT_PRICE_INFO, build_price_info(offers), label
        ),
        **_build_dimension_stages(
            warehouse, offers, lookups, lambda: read_existing_cities(spark, lookups)
        ),
    }
    for name, dependencies in STAGES.items():
        if stage in (None, name) and name not in finished:
            if not finished.issuperset(dependencies):
                raise ValueError(
                    f"Stage {name} needs {' and '.join(dependencies)} to have run."
                )
            actions[name]()
            progress.record(name)
            finished.add(name)
            log.info("Finished stage %s", name)
    return _count_table_rows(warehouse)


def load_existing_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: Database | None = None,
    tables: dict | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Load offers, prices and dimensions into existing tables, and return before/after row counts.

    The seven target tables are in ``database`` if given, otherwise in the ``output`` folder.
    ``tables`` maps the library's names to the target names where they differ. Nothing is written if
    a target table or column is missing. The load is insert-only and adds just the missing rows:
    flights in batches, at most ``max_batches`` per run, and every other table in a single write.
    To resume, rerun with the same ``output``, which stores the side outputs and initial row counts.
    """
    warehouse = Warehouse(spark, output, database, tables)
    targets = list(map(warehouse.existing_table, _TABLES))

    def count_rows() -> dict[str, int]:
        return {target.layout.name: target.read().count() for target in targets}

    baseline = warehouse.table(_TABLE_GROWTH)
    if baseline.is_new():
        baseline.append(
            create_literal_df(
                spark, _TABLE_GROWTH, [(*item, None) for item in count_rows().items()]
            )
        )
    offers = read_table(spark, source, schemas.ITINERARIES)
    if loading.load_with_rejects(warehouse, offers, 2, max_batches).is_complete:
        loading.insert_missing(
            warehouse, schemas.PREDICT_PRICE_INFO, build_price_info(offers)
        )
        for action in _build_dimension_stages(
            warehouse, offers, source, lambda: None
        ).values():
            action()
    rows_before = {row.table_name: row.rows_before for row in baseline.read().collect()}
    counts = [
        (name, rows_before.get(name), rows_after)
        for name, rows_after in count_rows().items()
    ]
    return create_literal_df(spark, _TABLE_GROWTH, counts)
