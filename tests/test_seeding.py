"""Tests that synthetic users and flights are valid, deterministic, and usable for training."""

from datetime import date

import numpy as np
import pytest

from farecraft.operators import users
from farecraft.plans import features, travellers
from farecraft.schemas import (
    PREFERENCE_FIELDS,
    USER_FLIGHT_RECORDS,
    USER_INFO,
    USER_PREFERENCE,
)
from farecraft.sources.catalog import read_table
from tests.support import assert_same_rows, read_rows

BUSINESS_PREFERENCES = (
    "不敏感",
    "Delta",
    "直飞",
    "商务舱",
    "早班机",
    "首选",
    "Boeing 737-800",
    "长途",
    "长距离",
)
OTHER_PREFERENCES = (
    "中等",
    "任意",
    "不限",
    "经济舱",
    "不限",
    "首选",
    "任意",
    "不限",
    "不限",
)


def assert_uniform(values, low: int, high: int) -> None:
    counts = np.bincount(np.asarray(values) - low)
    assert len(counts) == high - low + 1 and counts.all()
    chi_square = ((counts - counts.mean()) ** 2 / counts.mean()).sum()
    assert chi_square < len(counts) + 5 * np.sqrt(2 * len(counts))


def test_seeded_user_ids_continue_from_max_id_in_persona_order(spark, awkward, output):
    existing_ids = [row["user_id"] for row in read_rows(awkward, USER_INFO)]
    seeded = travellers.seed_users(spark, awkward, output).orderBy("user_id").collect()
    assert [row.user_id - max(existing_ids) for row in seeded] == list(
        range(1, 3 * len(existing_ids) + 1)
    )
    assert [row.user_type for row in seeded] == list(
        np.repeat(users.PERSONAS, len(existing_ids))
    )
    for row in seeded:
        assert row.name == row.user_name and row.name.startswith(
            f"User_{row.user_type}"
        )
        assert row.email == f"{row.name.lower()}@example.com"
        preferences = tuple(row[name] for name in PREFERENCE_FIELDS)
        assert preferences == (
            BUSINESS_PREFERENCES if row.user_type == "商务旅行者" else OTHER_PREFERENCES
        )
    second_run = travellers.seed_users(spark, awkward, output, per_persona=1).collect()
    assert sorted(row.user_id - seeded[-1].user_id for row in second_run) == [1, 2, 3]


def test_random_values_are_uniform_independent_and_unaffected_by_partitioning(spark):
    users_df = users.generate_users(spark, 6000, first_id=1, seed=3)
    users_pdf = users_df.toArrow().to_pandas()
    is_business = users_pdf.user_type == "商务旅行者"
    name_suffix = users_pdf.name.str.extract(r"(\d+)$")[0].astype(int)
    is_female = users_pdf.gender == "女"
    assert_uniform(users_pdf.age[is_business], 25, 50)
    assert_uniform(users_pdf.age[~is_business], 18, 60)
    assert_uniform(name_suffix, 1, 1000)
    assert_uniform(2 * (name_suffix % 2) + is_female, 0, 3)

    def generate_flights(df):
        preferences = users.build_default_preferences(df)
        return users.generate_flight_records(
            df, preferences, travellers.SEED_REFERENCE_TIME, seed=3
        )

    assert (
        generate_flights(users_df)
        .exceptAll(generate_flights(users_df.repartition(3)))
        .isEmpty()
    )
    flights = generate_flights(users_df).toArrow().to_pandas()
    days_ago = np.array([(date(2024, 6, 14) - day).days for day in flights.flight_date])
    assert_uniform(flights.groupby("user_id").size(), 5, 15)
    assert_uniform(days_ago, 1, 365)
    assert_uniform(flights.segments_distance, 500, 1500)
    assert_uniform(flights.base_fare.astype(int), 200, 999)
    assert flights.is_non_stop[flights.user_id <= 6000].all()
    assert_uniform(flights.is_non_stop[flights.user_id > 6000].astype(int), 0, 1)
    correlations = np.corrcoef([days_ago, flights.base_fare, flights.segments_distance])
    assert np.abs(correlations - np.eye(3)).max() < 0.01


def test_generated_flights_are_stored_and_match_user_preferences(
    spark, awkward, output
):
    flights = travellers.seed_flight_records(spark, awkward, output)
    stored_df = read_table(spark, output, USER_FLIGHT_RECORDS)
    assert_same_rows(stored_df.drop("record_id"), flights.drop("record_no"))
    assert stored_df.select("record_id").distinct().count() == stored_df.count()
    preferences = {row["user_id"]: row for row in read_rows(awkward, USER_PREFERENCE)}
    flights = flights.collect()
    user_ids = {row["user_id"] for row in read_rows(awkward, USER_INFO)}
    assert {row.user_id for row in flights} == user_ids & preferences.keys()
    for row in flights:
        airline = preferences[row.user_id]["preferred_airlines"]
        aircraft = preferences[row.user_id]["aircraft_type_preference"]
        assert row.segments_airline_name == ("Delta" if airline == "任意" else airline)
        assert row.segments_aircraft_description == (
            "Airbus A321" if aircraft == "任意" else aircraft
        )
        assert row.total_fare == pytest.approx(1.2 * row.base_fare)
        assert row[3:6] == ("ATL", "BOS", "PT2H29M")
        assert (
            row[9:11] == (1718323200, 1718330400)
            and row.segments_duration_in_seconds == 7200
        )


def test_seeding_empty_warehouse_produces_training_pairs(spark, empty, output):
    assert travellers.seed_users(spark, empty).count() == 0
    assert travellers.seed_users(spark, empty, output, per_persona=10).count() == 30
    flight_count = travellers.seed_flight_records(spark, output, output).count()
    assert travellers.seed_flight_records(spark, output, output).isEmpty()
    assert features.training_pairs(spark, output).count() == flight_count
    assert features.fit_vocabulary(spark, output).where("tower = 'user'").count() == 17


def test_preference_backfill_is_idempotent(spark, awkward, output):
    first_run = travellers.backfill_user_preferences(spark, awkward, output)
    second_run = travellers.backfill_user_preferences(spark, awkward, output)
    assert second_run.where("defaulted").isEmpty()
    assert_same_rows(second_run.drop("defaulted"), first_run.drop("defaulted"))


def test_user_preferences_filters_by_user_id(spark, awkward):
    assert [
        row.user_id for row in travellers.user_preferences(spark, awkward, 3).collect()
    ] == [3]
    assert travellers.user_preferences(spark, awkward, 0).isEmpty()


def test_record_ids_are_contiguous_and_independent_of_input_file_count(
    spark, tiny, tmp_path
):
    results = []
    for num_files in (1, 4):
        folder = str(tmp_path / str(num_files))
        for spec in (USER_INFO, USER_PREFERENCE):
            read_table(spark, tiny, spec).repartition(num_files).write.parquet(
                f"{folder}/{spec.name}"
            )
        travellers.seed_flight_records(spark, folder, folder)
        results.append(read_table(spark, folder, USER_FLIGHT_RECORDS).toArrow())
    assert_same_rows(*results)
    assert sorted(results[0]["record_id"].to_pylist()) == list(
        range(1, len(results[0]) + 1)
    )
