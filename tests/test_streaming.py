"""Tests that streaming jobs produce correct tables despite late data, duplicates and crashes."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from farecraft import schemas
from farecraft.plans import offers_sql, ranking_sql, streams, streams_sql
from farecraft.sources.catalog import Warehouse, read_table
from farecraft.sources.models import load_model
from farecraft.sources.parquet import ParquetTable
from farecraft.streaming.training import STEPS_PER_BATCH
from tests.dense_model import DenseModel
from tests.support import assert_same_rows, read_rows, run_sql, write_table

NOON = datetime(2024, 4, 30, 12, tzinfo=UTC)


def at(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


@pytest.fixture
def deliver(spark, awkward, tmp_path, output):
    """Return a function that writes rows to the inbox and runs a job on all available input."""
    inbox = tmp_path / "inbox"

    def run(job, spec, rows):
        folder = Path(inbox, str(len(list(inbox.glob("*")))))
        folder.mkdir(parents=True)
        if rows:
            write_table(folder, spec, rows)
        return job(spark, awkward, output, inbox=str(inbox))

    return run


def crash_after_next_commit(monkeypatch) -> None:
    original_commit = ParquetTable._commit

    def commit_and_crash(*args):
        monkeypatch.setattr(ParquetTable, "_commit", original_commit)
        original_commit(*args)
        raise RuntimeError("made to crash")

    monkeypatch.setattr(ParquetTable, "_commit", commit_and_crash)


@pytest.mark.parametrize(
    "job, layout, expected",
    [
        (streams.stream_flight_info, schemas.ITINERARIES, offers_sql.FLIGHT_INFO),
        (
            streams.stream_cheapest_fares,
            schemas.ITINERARIES,
            streams_sql.CHEAPEST_FARES,
        ),
        (
            streams.stream_fare_drop_alerts,
            schemas.ITINERARIES,
            streams_sql.FARE_DROP_ALERTS,
        ),
        (
            streams.stream_airport_traffic,
            schemas.ITINERARIES,
            streams_sql.HOURLY_TRAFFIC,
        ),
        (streams.stream_code_lists, schemas.ITINERARIES, streams_sql.CODE_SIGHTINGS),
        (
            streams.stream_request_sessions,
            schemas.RANKING_REQUESTS,
            streams_sql.REQUEST_SESSIONS,
        ),
        (
            streams.stream_rerank_requests,
            schemas.RANKING_REQUESTS,
            ranking_sql.QUEUED_TICKET_ORDER,
        ),
    ],
    ids=["flights", "cheapest", "alerts", "traffic", "codes", "sessions", "reranking"],
)
def test_batch_replayed_after_crash_is_applied_exactly_once(
    awkward, deliver, monkeypatch, job, layout, expected
):
    rows = read_rows(awkward, layout)
    deliver(job, layout, rows[::2])
    crash_after_next_commit(monkeypatch)
    with pytest.raises(Exception, match="made to crash"):
        deliver(job, layout, rows[1::2])
    assert_same_rows(deliver(job, layout, []), run_sql(awkward, expected))


def test_late_offers_insert_update_and_retract_alerts(deliver):
    def process_searches(*searches):
        route = {
            "starting_airport": "A",
            "destination_airport": "B",
            "flight_date": 19_900,
        }
        offers = [
            route | {"searched_at": at(minute), "total_fare": fare}
            for minute, fare in searches
        ]
        alerts = deliver(streams.stream_fare_drop_alerts, schemas.ITINERARIES, offers)
        return alerts.select("searched_at", "fare", "previous_low")

    assert_same_rows(
        process_searches((0, 300.0), (100, 200.0), (200, 100.0)),
        [(at(100), 200.0, 300.0), (at(200), 100.0, 200.0)],
    )
    assert_same_rows(
        process_searches((-50, 400.0), (50, 150.0)),
        [(at(0), 300.0, 400.0), (at(50), 150.0, 300.0), (at(200), 100.0, 150.0)],
    )


def test_late_request_merges_two_sessions(deliver):
    def process_requests(*minutes):
        requests = [
            {"request_id": minute, "user_id": 1, "received_at": at(minute)}
            for minute in minutes
        ]
        return deliver(
            streams.stream_request_sessions, schemas.RANKING_REQUESTS, requests
        )

    assert process_requests(0, 60, 91).count() == 3
    assert_same_rows(
        process_requests(30, 60), [(1, at(0), at(60), 3, 0), (1, at(91), at(91), 1, 0)]
    )


def test_model_is_trained_once_per_batch_and_published(
    spark, awkward, output, deliver, monkeypatch
):
    expected = DenseModel(read_rows(awkward, schemas.MODEL_WEIGHTS))
    records = read_rows(awkward, schemas.USER_FLIGHT_RECORDS)
    versions = []
    for version, batch in enumerate((records[::2], records[1::2]), start=1):
        pairs = expected.pairs(read_rows(awkward, schemas.USER_PREFERENCE), batch)
        losses = [expected.step(*pairs) for _ in range(STEPS_PER_BATCH)]
        versions.append(
            (version, expected.steps, len(pairs[0]), losses[0], expected.loss(*pairs))
        )

    def train_on_batch(batch):
        return deliver(streams.stream_model_updates, schemas.USER_FLIGHT_RECORDS, batch)

    train_on_batch(records[::2])
    crash_after_next_commit(monkeypatch)
    with pytest.raises(Exception, match="made to crash"):
        train_on_batch(records[1::2])
    assert_same_rows(train_on_batch([{"record_id": 10**9, "user_id": 999}]), versions)
    published = DenseModel(load_model(spark, output).weights.toArrow().to_pylist())
    assert published.weights == pytest.approx(expected.weights, abs=1e-7)


@pytest.mark.parametrize(
    "job",
    [job for name, job in vars(streams).items() if name.startswith("stream_")],
    ids=lambda job: job.__name__,
)
def test_backfill_is_idempotent(spark, awkward, output, job):
    first_run = job(spark, awkward, output).toArrow()
    commit_dirs = set(Path(output).glob("*/commit=*"))
    assert first_run.num_rows and len(commit_dirs) >= streams.BACKFILL_BATCHES
    assert_same_rows(job(spark, awkward, output), first_run)
    assert set(Path(output).glob("*/commit=*")) == commit_dirs


def test_duplicate_flight_records_do_not_retrain_model(awkward, deliver):
    records = read_rows(awkward, schemas.USER_FLIGHT_RECORDS)
    for _ in range(2):
        versions = deliver(
            streams.stream_model_updates, schemas.USER_FLIGHT_RECORDS, records * 2
        )
    ((version, pair_count),) = versions.select("version", "pairs").collect()
    assert version == 1 and pair_count <= len(records)


def test_backfills_from_upstream_job_output(spark, awkward, tmp_path, output):
    upstream = Warehouse(spark, str(tmp_path / "earlier"))
    offers_spec = schemas.ITINERARIES
    for parity in (0, 1):
        batch_df = read_table(spark, awkward, offers_spec).filter(
            f"pmod(itinerary_id, 2) = {parity}"
        )
        upstream.store(offers_spec, batch_df.repartition(3))
        cheapest_df = streams.stream_cheapest_fares(spark, upstream.folder, output)
    assert_same_rows(cheapest_df, run_sql(awkward, streams_sql.CHEAPEST_FARES))
    assert all("/month=" in path for path in cheapest_df.inputFiles())
