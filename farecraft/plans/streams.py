"""Streaming jobs that process all available input and return their target table.

With an ``inbox``, a job processes the Parquet files added there since its last run on the same
``output``. Without one, it backfills from the source table's files in several micro-batches. In
both modes, runs are resumable and idempotent.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import DataStreamWriter

from farecraft import schemas
from farecraft.schemas import ITINERARIES, RANKING_REQUESTS, USER_PREFERENCE, TableSpec
from farecraft.sources.catalog import (
    Source,
    Warehouse,
    filter_new_rows,
    get_plain_parquet_path,
    read_table,
)
from farecraft.sources.jdbc import Database
from farecraft.sources.models import load_model
from farecraft.streaming import offers, requests, training
from farecraft.streaming.runner import (
    create_backfill_streams,
    drain,
    read_parquet_stream,
)

BACKFILL_BATCHES = 3


def _run_backfill(
    build_writer: Callable[[DataFrame, Warehouse], DataStreamWriter],
    warehouse: Warehouse,
    source: Source,
    table_spec: TableSpec,
    inbox: str | None,
) -> None:
    spark = warehouse.spark
    if inbox:
        drain(build_writer(read_parquet_stream(spark, inbox, table_spec), warehouse))
        return
    job_name = getattr(build_writer, "func", build_writer).__name__
    for path in _ensure_parquet_paths(warehouse, source, table_spec):
        for stream_name, stream_df in create_backfill_streams(
            spark, path, table_spec, BACKFILL_BATCHES
        ).items():
            checkpoint_path = warehouse.path(f"checkpoints/{job_name}-{stream_name}")
            drain(
                build_writer(stream_df, warehouse).option(
                    "checkpointLocation", checkpoint_path
                )
            )


def _ensure_parquet_paths(
    warehouse: Warehouse, source: Source, table_spec: TableSpec
) -> list[str]:
    """Return a table's Parquet paths, first exporting rows with new ids if it is not plain Parquet."""
    if path := get_plain_parquet_path(warehouse.spark, source, table_spec):
        return [path]
    export_table = warehouse.table(
        TableSpec(f"exported_{table_spec.name}", table_spec.columns)
    )
    source_df = read_table(warehouse.spark, source, table_spec)
    if not (
        new_rows_df := filter_new_rows(source_df, export_table, source_df.columns[0])
    ).isEmpty():
        export_table.append(new_rows_df)
    return [commit.folder for commit in export_table.commits()]


def stream_flight_info(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: Database | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Incrementally load offers into ``flight_info``, deduplicating rows."""
    warehouse = Warehouse(spark, output, database)
    _run_backfill(offers.maintain_flight_info, warehouse, source, ITINERARIES, inbox)
    return warehouse.table(schemas.FLIGHT_INFO).read()


def stream_cheapest_fares(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Upsert the cheapest offer per route and day as offers arrive."""
    warehouse = Warehouse(spark, output)
    _run_backfill(offers.maintain_cheapest_fares, warehouse, source, ITINERARIES, inbox)
    return warehouse.table(schemas.CHEAPEST_FARES).read()


def stream_fare_drop_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Emit an alert whenever a search finds a new lowest fare for a route and day."""
    warehouse = Warehouse(spark, output)
    _run_backfill(
        offers.maintain_fare_drop_alerts, warehouse, source, ITINERARIES, inbox
    )
    return (
        warehouse.table(schemas.FARE_DROP_ALERTS)
        .read()
        .filter(isnotnull("previous_low"))
    )


def stream_airport_traffic(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Incrementally count departing and arriving offers per airport and hour of search time."""
    warehouse = Warehouse(spark, output)
    _run_backfill(offers.maintain_hourly_traffic, warehouse, source, ITINERARIES, inbox)
    return warehouse.table(schemas.HOURLY_TRAFFIC).read()


def stream_code_lists(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Track the distinct airports, airlines and aircraft types in incoming offers."""
    warehouse = Warehouse(spark, output)
    _run_backfill(offers.maintain_code_lists, warehouse, source, ITINERARIES, inbox)
    return warehouse.table(schemas.CODE_LISTS).read()


def stream_request_sessions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Sessionize each user's ranking requests as they arrive."""
    warehouse = Warehouse(spark, output)
    _run_backfill(
        requests.maintain_sessions, warehouse, source, RANKING_REQUESTS, inbox
    )
    return warehouse.table(schemas.REQUEST_SESSIONS).read()


def stream_rerank_requests(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    inbox: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Rank the candidate tickets of incoming requests, processing each request exactly once."""
    warehouse = Warehouse(spark, output)
    build_writer = partial(
        requests.answer_requests,
        preferences=read_table(spark, source, USER_PREFERENCE),
        model=load_model(spark, model or source),
    )
    _run_backfill(build_writer, warehouse, source, RANKING_REQUESTS, inbox)
    return warehouse.table(schemas.ANSWERED_TICKETS).read().drop("received_at")


def stream_model_updates(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    inbox: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Train incrementally on new flight records and return each published version with its losses."""
    warehouse = Warehouse(spark, output)
    build_writer = partial(
        training.update_model,
        preferences=read_table(spark, source, USER_PREFERENCE),
        model=load_model(spark, model or source),
    )
    _run_backfill(build_writer, warehouse, source, schemas.USER_FLIGHT_RECORDS, inbox)
    return warehouse.table(schemas.MODEL_VERSIONS).read().drop("label")
