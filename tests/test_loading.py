"""Tests for loading CSV files into the flight database, including resuming interrupted loads."""

import csv
import gzip
from collections import defaultdict
from functools import partial
from pathlib import Path

import pytest

from farecraft import schemas
from farecraft.operators import flight_info, ingest, skew
from farecraft.plans import (
    database,
    database_sql,
    dimensions,
    fares,
    loading,
    offers,
    offers_sql,
)
from farecraft.session import Staging, get_checkpoint_dir
from farecraft.sources import csv_files, files
from farecraft.sources.catalog import Warehouse, create_literal_df, read_table
from tests.support import (
    assert_same_rows,
    create_df,
    read_rows,
    to_sorted_rows,
    run_sql,
    write_table,
)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_before_progress_marker(monkeypatch, step: str) -> None:
    """Crash the next run after `step` completes but before its progress marker is written."""
    original_record = files.ProgressTracker.record
    pending_steps = {step}

    def record_or_crash(tracker, name):
        if name in pending_steps:
            pending_steps.clear()
            raise SimulatedCrash
        original_record(tracker, name)

    monkeypatch.setattr(files.ProgressTracker, "record", record_or_crash)


@pytest.fixture(scope="module")
def csv_folder(small, tmp_path_factory) -> str:
    """Write the stored lines as three CSV files: plain UTF-8, Windows (BOM and CRLF), and gzip."""
    folder = tmp_path_factory.mktemp("delivery")
    lines = defaultdict(list)
    for row in sorted(
        read_rows(small, schemas.ITINERARY_LINES), key=lambda row: row["line_no"]
    ):
        lines[row["file_name"]].append(row["line_text"] + "\n")
    plain, windows, gzipped = sorted(lines)
    (folder / plain).write_text("".join(lines[plain]), "utf-8")
    (folder / windows).write_text("".join(lines[windows]), "utf-8-sig", newline="\r\n")
    (folder / f"{gzipped}.gz").write_bytes(
        gzip.compress("".join(lines[gzipped]).encode())
    )
    return str(folder)


def test_line_numbers_are_preserved_across_file_splits(
    spark, small, csv_folder, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = csv_files.scan_lines(spark, csv_folder)
    actual = lines.rows.selectExpr(
        "replace(file_name, '.gz') AS file_name", "line_no", "line_text"
    )
    assert_same_rows(actual, read_table(spark, small, schemas.ITINERARY_LINES))


def test_scan_parses_single_file_into_typed_offers(spark, tmp_path):
    path = tmp_path / "offers.csv"
    path.write_text(
        'totalFare,remark,isNonStop,startingAirport\n248.60,"a, b",TRUE,ATL\ncut,off\n'
    )
    offers_df = csv_files.scan_itineraries(spark, str(path))
    actual = offers_df.select(
        "line_no", "starting_airport", "total_fare", "is_non_stop"
    )
    assert_same_rows(actual, [(2, "ATL", 248.6, True)])


def test_rejects_empty_input_folder_and_duplicate_file_names(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        offers.ingest_itinerary_csv(spark, str(tmp_path))
    for day in ("monday", "tuesday"):
        (tmp_path / day).mkdir()
        (tmp_path / day / "offers.csv").write_text("totalFare\n1.0\n")
    with pytest.raises(ValueError, match="offers.csv recurs"):
        csv_files.scan_lines(spark, f"{tmp_path}/*")


def test_header_valid_and_malformed_line_counts_reconcile(spark, awkward, output):
    for _ in range(2):
        valid_df = offers.ingest_itinerary_csv(spark, awkward, output)
    malformed_df = read_table(spark, output, schemas.BROKEN_LINES)
    lines = read_rows(awkward, schemas.ITINERARY_LINES)
    assert sum(
        line["line_no"] == 1 for line in lines
    ) + valid_df.count() + malformed_df.count() == len(lines)
    assert {row.reason for row in malformed_df.collect()} == {
        "no_header",
        "empty_line",
        "unclosed_quote",
        "repeated_header",
        "field_count",
    }


def test_load_is_exactly_once_after_crash_before_progress_marker(
    spark, small, csv_folder, output, monkeypatch
):
    expected = run_sql(small, offers_sql.DELIVERED_FLIGHT_INFO)
    table = Warehouse(spark, output).table(schemas.FLIGHT_INFO)
    crash_before_progress_marker(monkeypatch, "batch-2")
    with pytest.raises(SimulatedCrash):
        offers.load_flight_info_from_csv(spark, csv_folder, output)
    assert 0 < table.read().count() < expected.num_rows
    assert_same_rows(
        offers.load_flight_info_from_csv(spark, csv_folder, output), expected
    )
    commits = table.commits()
    offers.load_flight_info_from_csv(spark, csv_folder, output)
    assert table.commits() == commits


def test_loaded_and_rejected_counts_sum_to_distinct_count(spark, awkward, output):
    for _ in range(2):
        offers.load_flight_info(spark, awkward, output)
    rejects_df = read_table(spark, output, schemas.FLIGHT_INFO_REJECTS)
    assert_same_rows(rejects_df, run_sql(awkward, offers_sql.REJECTED_FLIGHTS))
    offers_df = read_table(spark, awkward, schemas.ITINERARIES)
    report = loading.load_with_rejects(Warehouse(spark, output), offers_df)
    assert_same_rows([report], run_sql(awkward, offers_sql.FLIGHT_COUNTS))


def test_slice_batch_returns_exactly_the_requested_batch(spark, awkward):
    batched_df = offers.flight_info_batches(spark, awkward, batch_rows=100)
    second_batch = flight_info.slice_batch(batched_df, 100, 100)
    assert second_batch.count() == 100
    assert_same_rows(
        second_batch,
        batched_df.filter("batch_no = 1").select(*schemas.FLIGHT_INFO.columns),
    )


def test_build_resumed_after_crashes_matches_uninterrupted_build(
    spark, small, csv_folder, output, monkeypatch
):
    def build():
        return database.build_flight_database(spark, csv_folder, output, lookups=small)

    for stage in ("predict_price_info", "airline_info", "airport_info"):
        crash_before_progress_marker(monkeypatch, stage)
        with pytest.raises(SimulatedCrash):
            build()
    assert_same_rows(build(), run_sql(small, database_sql.ROW_COUNTS))
    output_paths = sorted(Path(output).rglob("*"))
    build()
    assert sorted(Path(output).rglob("*")) == output_paths
    assert read_table(spark, output, schemas.UNRESOLVED_AIRPORTS).count() > 0


def test_build_rejects_unknown_stage_unmet_dependency_and_changed_input(
    spark, tiny, awkward, output
):
    with pytest.raises(ValueError, match="no stage"):
        database.build_flight_database(spark, tiny, output, stage="typo")
    with pytest.raises(ValueError, match="needs unique_airports"):
        database.build_flight_database(spark, tiny, output, stage="city_info")
    with pytest.raises(ValueError, match="other files"):
        database.build_flight_database(spark, awkward, output)


def test_orphaned_id_fails_foreign_key_check(spark, output):
    warehouse = Warehouse(spark, output)
    rows = [("Alpha", "Aland", None), ("Beta", "Bland", 4)]
    warehouse.store(
        schemas.AIRLINE_INFO, create_literal_df(spark, schemas.AIRLINE_INFO, rows)
    )
    with pytest.raises(RuntimeError, match="alliance_id 4"):
        loading.check_foreign_keys(warehouse)


@pytest.mark.parametrize(
    "extract", [csv_files.UNIQUE_AIRPORTS, csv_files.UNIQUE_AIRLINES]
)
def test_extract_round_trips_as_single_standard_csv_file(spark, output, extract):
    values = [
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        'a"b',
        "\\",
        '\\"',
        "#a",
        "NA",
        "null",
        "任意",
    ]
    values += ["\t", "a\nb", "a\r\nb", "a\r", "\n", "\ufeffa", "x" * 9000]
    values += extract.headers.values()
    rows = [(value,) for value in values]
    if len(extract.headers) == 2:
        rows = [(code, name) for code in [*values, None] for name in [*values, None]]
    spec = schemas.TableSpec(extract.name, dict.fromkeys(extract.headers, "string"))
    warehouse = Warehouse(spark, output)
    for rows_to_write in (rows[:3], rows):
        csv_files.write_csv_extract(
            warehouse, extract, create_literal_df(spark, spec, rows_to_write)
        )
    assert_same_rows(csv_files.scan_code_list(warehouse, extract), rows)
    (path,) = Path(output).glob("[!.]*")
    assert path.name == f"{extract.name}.csv"
    with path.open(encoding="utf-8", newline="") as csv_file:
        header, *csv_rows = csv.reader(csv_file)
    assert header == list(extract.headers.values())
    assert_same_rows(csv_rows, [[value or "" for value in row] for row in rows])


@pytest.mark.parametrize(
    "job",
    [
        dimensions.upsert_city_info,
        dimensions.load_airline_info,
        fares.upsert_current_fares,
    ],
)
def test_load_is_idempotent(spark, awkward, output, job):
    first_run = to_sorted_rows(job(spark, awkward, output))
    assert_same_rows(job(spark, awkward, output), first_run)


def test_price_merge_is_idempotent(spark, small, csv_folder, output):
    first_run = fares.merge_price_delivery(spark, small, output)
    second_run = fares.merge_price_delivery(spark, small, output, delivery=csv_folder)
    assert {row.outcome for row in first_run.collect()} == {
        "inserted",
        "lowered",
        "kept",
    }
    assert {row.outcome for row in second_run.collect()} == {"kept"}
    assert_same_rows(
        *(
            prices.select(*schemas.ROUTE_PRICES.columns)
            for prices in (first_run, second_run)
        )
    )


def test_missing_lookup_tables_fall_back_to_built_in_defaults(spark, tmp_path, output):
    airline_names = "Delta||Alaska Airlines||Cape Air||Example Air"
    offer = {"itinerary_id": 1, "segments_airline_code": "DL||AS||9K||ZZ"}
    write_table(
        tmp_path,
        schemas.ITINERARIES,
        [offer | {"segments_airline_name": airline_names}],
    )
    assert_same_rows(
        dimensions.load_airline_info(spark, str(tmp_path), output),
        [
            ("Delta", "United States", 3),
            ("Alaska Airlines", "United States", 2),
            ("Cape Air", "United States", None),
            ("Example Air", "Unknown", None),
        ],
    )
    assert_same_rows(
        read_table(spark, output, schemas.AIRLINE_ALLIANCE_INFO),
        [(1, "Star Alliance"), (2, "One World"), (3, "SkyTeam")],
    )


def test_deduplicates_offers_differing_only_in_airline_or_signed_zero(spark, output):
    offer = {"starting_airport": "A", "destination_airport": "B", "flight_date": 19_800}
    warehouse = Warehouse(spark, output)
    for airline, fare in (("Alpha", 0.0), ("Beta", -0.0)):
        variant = offer | {"segments_airline_name": airline, "total_fare": fare}
        report = loading.load_with_rejects(
            warehouse, create_df(spark, schemas.ITINERARIES, [variant])
        )
        assert report == (1, 1, 0)
    assert warehouse.table(schemas.FLIGHT_INFO).read().count() == 1


def test_dropped_rows_fail_row_count_reconciliation(
    spark, awkward, output, monkeypatch
):
    monkeypatch.setattr(
        loading, "in_portions", lambda df, *_, **__: (batch for batch in [df.limit(3)])
    )
    with pytest.raises(RuntimeError, match="does not add up"):
        offers.load_flight_info(spark, awkward, output)


def test_load_can_stop_and_resume_within_a_small_file(spark, tmp_path, output):
    lines = [f"ATL,BOS,2024-05-01,{fare}" for fare in (1, 2, 3)]
    header = "startingAirport,destinationAirport,flightDate,totalFare"
    (tmp_path / "offers.csv").write_text("\n".join([header, *lines]))
    source = str(tmp_path / "offers.csv")
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    staged_before = set(checkpoint_dir.glob("staged-*"))
    load = partial(
        offers.load_flight_info_from_csv, spark, source, output, table_name="Flights"
    )
    assert 0 < load(max_batches=1).count() < 3
    assert load().count() == 3
    assert Path(output, "Flights").exists() and not Path(output, "flight_info").exists()
    assert {
        *checkpoint_dir.glob("staged-*"),
        *Path(output).glob("staged-*"),
    } == staged_before


def test_csv_files_and_stored_lines_have_same_delivery_summary(spark, tmp_path):
    (tmp_path / "a.csv").write_text("totalFare\n1\n1\n")
    rows = [("a.csv", 1, "totalFare"), ("a.csv", 2, "1"), ("a.csv", 3, "1")]
    stored_lines = ingest.describe_lines(
        create_literal_df(spark, schemas.ITINERARY_LINES, rows)
    )
    summary = ingest.summarise_delivery(csv_files.scan_lines(spark, str(tmp_path)))
    assert summary == ingest.summarise_delivery(stored_lines) and summary[:2] == (3, 1)


def test_resumed_load_stages_flights_once_per_run(spark, output, monkeypatch):
    offer = {"starting_airport": "A", "destination_airport": "B", "flight_date": 19_800}
    offers_df = create_df(
        spark, schemas.ITINERARIES, [offer | {"total_fare": n} for n in range(-2, 30)]
    )
    warehouse = Warehouse(spark, output)
    original_keep = Staging.keep
    keep_calls = []
    monkeypatch.setattr(
        Staging, "keep", lambda *args: keep_calls.append(args) or original_keep(*args)
    )
    assert (
        0
        < loading.load_with_rejects(warehouse, offers_df, 2, max_batches=1).loaded
        < 30
    )
    assert loading.load_with_rejects(warehouse, offers_df, 2) == (32, 30, 2)
    assert len(keep_calls) == 2
    stored_df = warehouse.table(schemas.FLIGHT_INFO).read().select("total_fare")
    assert_same_rows(stored_df, [(float(fare),) for fare in range(30)])


@pytest.mark.parametrize("max_broadcast_bytes", [2**27, 0], ids=["broadcast", "joined"])
def test_row_bitmap_filter_returns_exactly_the_matching_rows(
    spark, output, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    spark.range(0, 140_000, 1, 2).write.parquet(output)
    filtered_df = skew.filter_by_row_bitmap(
        spark.read.parquet(output), lambda df: df.filter("id % 7 < 3")
    )
    assert filtered_df.columns == ["id"]
    assert sorted(filtered_df.toArrow()["id"].to_pylist()) == [
        n for n in range(140_000) if n % 7 < 3
    ]
