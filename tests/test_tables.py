"""Writes to Parquet and database tables are atomic and idempotent."""

import math
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, raise_error, when

from farecraft import schemas
from farecraft.plans import (
    dimensions,
    dimensions_sql,
    fares_sql,
    offers,
    offers_sql,
    restarts,
    travellers,
    travellers_sql,
)
from farecraft.plans.database import load_existing_tables
from farecraft.schemas import TableSpec
from farecraft.sources import jdbc
from farecraft.sources.catalog import (
    Warehouse,
    create_literal_df,
    filter_new_rows,
    read_table,
)
from farecraft.sources.parquet import KeyedTable, ParquetTable
from tests.support import assert_same_rows, read_rows, run_sql, write_table

NOTES = TableSpec(
    "notes",
    {"id": "bigint", "day": "date", "note": "string"},
    dated_by="day",
    served=True,
)
KEYED_NOTES = replace(NOTES, key=("id", "day"))
APRIL, MAY = date(2024, 4, 30), date(2024, 5, 1)


@pytest.fixture
def database(tmp_path) -> jdbc.Database:
    """Embedded in-memory Derby database that runs in Spark's JVM and needs no server or port."""
    return jdbc.Database(
        f"jdbc:derby:memory:{tmp_path.name};create=true", connections=2
    )


@pytest.fixture(params=["parquet", "database"])
def table(request, spark, output, database):
    return Warehouse(
        spark, output, database if request.param == "database" else None
    ).table(NOTES)


def create_notes_df(spark, *rows):
    return create_literal_df(spark, NOTES, rows)


def create_partially_failing_df(spark):
    note = when(col("id") < 7, "fine").otherwise(raise_error("made to fail"))
    return spark.range(0, 8, 1, 8).select(
        "id", lit(APRIL).alias("day"), note.alias("note")
    )


def test_appends_accumulate_and_are_idempotent_per_label(spark, table):
    assert table.is_new() and table.read().count() == 0
    table.append(create_notes_df(spark, (1, APRIL, "")), "first")
    table.append(create_notes_df(spark, (2, None, None)))
    table.append(create_notes_df(spark, (3, MAY, "again")), "first")
    assert table.has("first") and not table.has("second")
    assert_same_rows(table.read(), [(1, APRIL, ""), (2, None, None)])


def test_failed_append_commits_no_rows_and_can_be_retried(spark, table):
    with pytest.raises(Exception, match="made to fail"):
        table.append(create_partially_failing_df(spark), "load")
    assert table.read().count() == 0
    table.append(create_notes_df(spark, (1, APRIL, "x")), "load")
    assert_same_rows(table.read(), [(1, APRIL, "x")])


def test_retried_tasks_write_each_row_exactly_once(spark, table):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made to die")

    ids_df = spark.range(0, 4000, 1, 4).mapInArrow(fail_on_first_attempt, "id bigint")
    table.append(ids_df.withColumns({"day": lit(MAY), "note": lit("x")}))
    assert_same_rows(table.read(), [(row_id, MAY, "x") for row_id in range(4000)])


def test_filter_new_rows_excludes_existing_rows(spark, table):
    table.append(
        create_notes_df(
            spark, (1, APRIL, None), (2, None, "x"), (1, MAY, "x"), (4, APRIL, "x")
        )
    )
    incoming_df = create_notes_df(
        spark, (1, APRIL, None), (1, APRIL, ""), (2, None, "x")
    )
    assert_same_rows(
        table.read_near(incoming_df, ["id"]), [(1, APRIL, None), (2, None, "x")]
    )
    assert_same_rows(filter_new_rows(incoming_df, table), [(1, APRIL, "")])


def test_read_ignores_files_without_success_marker(spark, output):
    table = Warehouse(spark, output).table(NOTES)
    table.append(create_notes_df(spark, (1, APRIL, "kept")))
    no_marker_writer = create_notes_df(spark, (2, APRIL, "cut off")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(
        f"{table.path}/commit=0000000001.load.attempt/month=202404"
    )
    table.append(create_notes_df(spark, (2, APRIL, "retried")), "load")
    assert_same_rows(table.read(), [(1, APRIL, "kept"), (2, APRIL, "retried")])


def test_replace_retains_old_files_for_open_readers(spark, output):
    table = Warehouse(spark, output).table(NOTES)
    table.append(create_notes_df(spark, (1, APRIL, "old")))
    snapshot_df = table.read()
    table.replace(create_notes_df(spark, (2, MAY, "new")))
    assert_same_rows(snapshot_df, [(1, APRIL, "old")])
    assert_same_rows(read_table(spark, output, NOTES), [(2, MAY, "new")])
    assert table.superseded() == [table.commits()[0].folder]


def test_read_table_reads_plain_parquet_and_raises_on_missing_table(spark, output):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_table(spark, output, NOTES)
    create_notes_df(spark, (1, APRIL, "plain")).write.parquet(f"{output}/notes")
    assert_same_rows(read_table(spark, output, NOTES), [(1, APRIL, "plain")])


def test_append_rejects_path_traversal_in_label(spark, output):
    with pytest.raises(ValueError, match="label"):
        Warehouse(spark, output).table(NOTES).append(
            create_notes_df(spark), "../elsewhere"
        )


def test_revise_writes_only_changed_rows(spark, output):
    table = Warehouse(spark, output).table(KEYED_NOTES)
    table.upsert(
        create_notes_df(
            spark, (1, MAY, None), (2, MAY, "old"), (3, MAY, "gone"), (4, MAY, "other")
        )
    )
    updated_df = create_notes_df(spark, (1, MAY, None), (2, MAY, None), (5, MAY, "new"))
    table.revise(table.read().filter("id < 4"), updated_df)
    assert_same_rows(table.read(), [*updated_df.collect(), (4, MAY, "other")])
    assert_same_rows(table.read_commit().select("id"), [(2,), (3,), (5,)])


def test_compaction_preserves_rows_deletes_and_labels(spark, output, monkeypatch):
    monkeypatch.setattr(KeyedTable, "COMPACT_AFTER", 2)
    table = Warehouse(spark, output).table(KEYED_NOTES)
    table.upsert(create_notes_df(spark, (1, MAY, "a"), (2, MAY, "a")), "first")
    table.revise(table.read(), create_notes_df(spark, (2, MAY, "b")))
    table.upsert(create_notes_df(spark, (3, APRIL, "c")))
    table.upsert(create_notes_df(spark, (1, MAY, "replayed")), "first")
    table.upsert(create_notes_df(spark, (3, APRIL, "d")))
    assert len(table.superseded()) == 3
    assert_same_rows(table.read(), [(2, MAY, "b"), (3, APRIL, "d")])


def test_duplicate_inserts_from_task_retry_are_not_committed(
    spark, database, monkeypatch
):
    table = Warehouse(spark, None, database).table(NOTES)
    original_write = jdbc.write_table_append
    repeat_counts = [2]

    def duplicate_first_write(df, *args):
        for _ in range(
            repeat_counts.pop() if repeat_counts and not df.isEmpty() else 1
        ):
            original_write(df, *args)

    monkeypatch.setattr(jdbc, "write_table_append", duplicate_first_write)
    table.append(create_notes_df(spark, (1, MAY, "x")))
    assert not repeat_counts
    assert_same_rows(table.read(), [(1, MAY, "x")])


def test_configured_table_is_used_but_not_auto_created(spark, output, database):
    mapped_config = replace(database, tables={NOTES.name: "Jottings"})
    with pytest.raises(LookupError, match="no table Jottings"):
        Warehouse(spark, output, mapped_config).table(NOTES)
    jdbc.create_table(spark, database, replace(NOTES, name="Jottings"))
    Warehouse(spark, output, mapped_config).store(
        NOTES, create_notes_df(spark, (1, MAY, "x"))
    )
    assert_same_rows(read_table(spark, mapped_config, NOTES), [(1, MAY, "x")])


def test_jdbc_config_repr_hides_credentials():
    # Dummy password used only in this test.
    assert "sesame" not in repr(
        jdbc.Database("jdbc:x://h?password=sesame", {"password": "sesame"})
    )


def test_flight_history_round_trips_through_database(
    spark, awkward, tmp_path, output, database
):
    spec = schemas.USER_FLIGHT_RECORDS
    source_dir = str(tmp_path)
    storable_rows = [
        row for row in read_rows(awkward, spec) if math.inf not in row.values()
    ]
    write_table(tmp_path, spec, storable_rows)
    for _ in range(2):
        stored_df = travellers.append_and_scan_history(
            spark, source_dir, output, database
        )
    assert stored_df.rdd.getNumPartitions() == database.connections
    assert_same_rows(stored_df, run_sql(source_dir, travellers_sql.STORED_HISTORY))
    assert_same_rows(read_table(spark, database, spec), stored_df)
    assert not Path(output, spec.name).exists()


def test_out_of_range_value_fails_entire_append(spark, awkward, output, database):
    with pytest.raises(Exception, match="outside the range"):
        travellers.append_and_scan_history(spark, awkward, output, database, appends=1)
    assert read_table(spark, database, schemas.USER_FLIGHT_RECORDS).isEmpty()


@pytest.mark.parametrize(
    "job, expected",
    [
        (restarts.load_flight_info_in_two_runs, offers_sql.DELIVERED_FLIGHT_INFO),
        (dimensions.load_airport_info, dimensions_sql.AIRPORT_DIMENSION),
    ],
    ids=["flights", "airports"],
)
def test_database_loads_match_reference_sql(
    spark, awkward, output, database, job, expected
):
    assert_same_rows(job(spark, awkward, output, database), run_sql(awkward, expected))


def test_tiered_compaction_merges_appends_and_preserves_labels(
    spark, output, monkeypatch
):
    monkeypatch.setattr(ParquetTable, "COMPACT_AFTER", 2)
    table = Warehouse(spark, output).table(NOTES)
    for row_id in (0, 1, 2, 3, 4, 0):
        table.append(create_notes_df(spark, (row_id, MAY, "x")), f"load-{row_id}")
    assert len(table.read().inputFiles()) == 2
    assert_same_rows(table.read(), [(row_id, MAY, "x") for row_id in range(5)])
    assert_same_rows(table.read_commit("load-1"), [(1, MAY, "x")])


def test_digest_lookup_is_pruned_to_incoming_departure_dates(spark, awkward, output):
    stored_df = offers.load_flight_info(spark, awkward, output)
    single_day_df = stored_df.filter(
        col("departure_date") == stored_df.first().departure_date
    )
    digests_df = (
        Warehouse(spark, output).table(schemas.FLIGHT_INFO).digests_near(single_day_df)
    )
    assert digests_df.dtypes == [("digest", "binary")]
    assert digests_df.count() == single_day_df.count() < stored_df.count()


APPLICATION_TABLES = {
    "Flights": (schemas.FLIGHT_INFO, offers_sql.FLIGHT_INFO),
    "Prices": (schemas.PREDICT_PRICE_INFO, fares_sql.PRICE_INFO),
    "Alliances": (
        schemas.AIRLINE_ALLIANCE_INFO,
        "SELECT alliance_id, alliance_name FROM alliance_lookup",
    ),
    "Aircraft": (schemas.AIRCRAFT_TYPE_INFO, dimensions_sql.AIRCRAFT_DIMENSION),
    "Airlines": (schemas.AIRLINE_INFO, dimensions_sql.AIRLINE_DIMENSION),
    "Cities": (schemas.CITY_INFO, dimensions_sql.CITY_DIMENSION),
    "Airports": (schemas.AIRPORT_INFO, dimensions_sql.AIRPORT_DIMENSION),
}


@pytest.mark.parametrize("in_database", [False, True], ids=["parquet", "database"])
def test_batched_load_into_mapped_tables_resumes_after_interruption(
    spark, awkward, output, database, in_database, monkeypatch
):
    table_names = {spec.name: name for name, (spec, _) in APPLICATION_TABLES.items()}
    flight_count = run_sql(awkward, offers_sql.FLIGHT_INFO).num_rows
    database = (
        replace(database, rows_per_commit=flight_count // 3) if in_database else None
    )
    setup_warehouse = Warehouse(spark, output, database)
    warehouse = Warehouse(spark, output, database, table_names)

    def run_load(**overrides):
        return load_existing_tables(
            spark, awkward, output, database, table_names | overrides
        )

    for name, (spec, _) in APPLICATION_TABLES.items():
        columns = {
            column.upper(): data_type
            for column, data_type in reversed(spec.columns.items())
        }
        reversed_spec = TableSpec(name, columns, served=True)
        setup_warehouse.table(
            replace(reversed_spec, dated_by=spec.dated_by and spec.dated_by.upper())
        ).append(create_literal_df(spark, reversed_spec, []))
    warehouse.table(schemas.CITY_INFO).append(
        cities_df := read_table(spark, awkward, schemas.STORED_CITIES)
    )
    with pytest.raises(LookupError, match="no table Absent"):
        run_load(airport_info="Absent")
    with pytest.raises(LookupError, match="Cities lacks airport_code"):
        run_load(airport_info="Cities")

    flights_table = warehouse.table(schemas.FLIGHT_INFO)
    original_append = type(flights_table).append

    def append_then_interrupt(table, *args):
        original_append(table, *args)
        if table.layout.name == "Flights":
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(type(flights_table), "append", append_then_interrupt)
        run_load()
    assert 0 < flights_table.read().count() < flight_count * (0.4 if in_database else 1)
    reports = [run_load(), run_load()]
    expected_counts = []
    for name, (spec, query) in APPLICATION_TABLES.items():
        assert_same_rows(
            warehouse.table(spec).read(), expected := run_sql(awkward, query)
        )
        expected_counts.append(
            (name, cities_df.count() * (name == "Cities"), expected.num_rows)
        )
    for report in reports:
        assert_same_rows(report, expected_counts)
