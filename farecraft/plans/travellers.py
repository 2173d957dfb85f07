"""Traveller jobs: seed synthetic accounts and flight histories, and analyse real ones."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from farecraft import schemas
from farecraft.operators import history, personas, users
from farecraft.operators.flight_info import nan_to_null
from farecraft.operators.skew import assign_row_ids
from farecraft.schemas import USER_FLIGHT_RECORDS, USER_INFO, USER_PREFERENCE
from farecraft.session import checkpoint_reliably
from farecraft.sources.catalog import (
    Source,
    Warehouse,
    in_portions,
    filter_new_rows,
    read_table,
)
from farecraft.sources.jdbc import Database

SEED = 42
SEED_REFERENCE_TIME = datetime(2024, 6, 14, tzinfo=UTC)


def seed_users(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: Database | None = None,
    per_persona: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Generate, store and return new accounts for the three personas, with default preferences.

    ``per_persona`` defaults to the total number of accounts in the source. New ids start after the
    maximum id in the source or the target.
    """
    warehouse = Warehouse(spark, output, database)
    accounts_table = warehouse.table(USER_INFO)
    preferences_table = warehouse.table(USER_PREFERENCE)
    existing_df = read_table(spark, source, USER_INFO)
    max_id = (
        existing_df.unionByName(accounts_table.read()).agg(F.max("user_id")).first()[0]
        or 0
    )
    per_persona = existing_df.count() if per_persona is None else per_persona
    generated_df = users.generate_users(spark, per_persona, max_id + 1, seed)
    # Write accounts last: until they are committed, a retry generates the same ids and commit label.
    commit_label = f"seed-{seed}-after-{max_id}-each-{per_persona}"
    preferences_table.append(
        users.build_default_preferences(generated_df), commit_label
    )
    accounts_table.append(generated_df, commit_label)
    return (
        accounts_table.read()
        .filter(col("user_id") > max_id)
        .join(preferences_table.read(), "user_id")
    )


def seed_flight_records(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: Database | None = None,
    as_of: datetime = SEED_REFERENCE_TIME,
    seed: int = SEED,
) -> DataFrame:
    """Generate an initial flight history for each user, store it as training data, and return it.

    Users who already have flights in the target are skipped, so the job is safe to rerun. Record
    ids are assigned consecutively after the current maximum, ordered by user and ``record_no``.
    """
    table = Warehouse(spark, output, database).table(USER_FLIGHT_RECORDS)
    accounts_df = read_table(spark, source, USER_INFO).select("user_id", "user_type")
    new_users_df = filter_new_rows(accounts_df, table, "user_id")
    preferences_df = read_table(spark, source, USER_PREFERENCE)
    flights_df = users.generate_flight_records(
        new_users_df, preferences_df, as_of, seed
    )
    max_id = (
        0 if table.is_new() else table.read().agg(F.max("record_id")).first()[0] or 0
    )
    flights_df = assign_row_ids(flights_df, ["user_id", "record_no"])
    records_df = flights_df.withColumn("record_id", max_id + 1 + col("row_id"))
    for batch_df in in_portions(records_df, table, together=["user_id"]):
        table.append(batch_df)
    return flights_df.select(
        "user_id", "record_no", *list(USER_FLIGHT_RECORDS.columns)[2:]
    )


def backfill_user_preferences(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Insert persona defaults for accounts without preferences, leaving existing rows unchanged.

    An empty target is first initialised from the source's preferences. ``defaulted`` flags the
    default rows inserted by this run.
    """
    table = Warehouse(spark, output, database).table(USER_PREFERENCE)
    if table.is_new():
        table.append(read_table(spark, source, USER_PREFERENCE))
    accounts_df = read_table(spark, source, USER_INFO)
    missing_df = checkpoint_reliably(
        users.build_missing_preferences(accounts_df, table.read())
    )
    table.append(missing_df)
    defaulted_df = missing_df.select("user_id", lit(True).alias("defaulted"))
    return (
        table.read().join(defaulted_df, "user_id", "left").fillna({"defaulted": False})
    )


def requester_preferences(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the stored preferences of all users who sent ranking requests."""
    requests_df = read_table(spark, source, schemas.RANKING_REQUESTS)
    return users.filter_preferences_by_users(
        user_preferences(spark, source), requests_df
    )


def user_preferences(
    spark: SparkSession, source: Source, user_id: int | None = None
) -> DataFrame:
    """Look up the stored preferences for ``user_id``, or for all users if it is omitted."""
    return users.filter_user_preference(
        read_table(spark, source, USER_PREFERENCE), user_id
    )


def append_and_scan_history(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: Database | None = None,
    table_name: str = USER_FLIGHT_RECORDS.name,
    appends: int = 2,
) -> DataFrame:
    """Append the flight history to a table in several commits, and return the full table."""
    table_spec = replace(USER_FLIGHT_RECORDS, name=table_name)
    table = Warehouse(spark, output, database).table(table_spec)
    records_df = nan_to_null(read_table(spark, source, USER_FLIGHT_RECORDS))
    new_records_df = filter_new_rows(records_df, table, "record_id")
    for batch_df in in_portions(new_records_df, table, ["record_id"], at_least=appends):
        table.append(batch_df)
    return table.read()


def user_travel_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each account's deduplicated flight history."""
    records_df = read_table(spark, source, USER_FLIGHT_RECORDS)
    return history.build_travel_profiles(
        read_table(spark, source, USER_INFO), records_df
    )


def preference_adherence(spark: SparkSession, source: Source) -> DataFrame:
    """Measure, by persona, how often users' flights match their stated preferences."""
    table_specs = (USER_INFO, USER_PREFERENCE, USER_FLIGHT_RECORDS)
    return history.count_preference_matches(
        *(read_table(spark, source, spec) for spec in table_specs)
    )


def paid_vs_cheapest_fare(spark: SparkSession, source: Source) -> DataFrame:
    """Compare what each user paid with the cheapest offer seen for the same route and day."""
    records_df = read_table(spark, source, USER_FLIGHT_RECORDS)
    return history.compare_paid_to_lowest_fares(
        records_df, read_table(spark, source, schemas.ITINERARIES)
    )


def classify_user_type(spark: SparkSession, source: Source) -> DataFrame:
    """Infer each user's persona from their age and flight history."""
    records_df = read_table(spark, source, USER_FLIGHT_RECORDS)
    return personas.classify_personas(read_table(spark, source, USER_INFO), records_df)


def cluster_travellers(
    spark: SparkSession, source: Source, segments: int = 3
) -> DataFrame:
    """Cluster travellers by their flight history, for comparison with the predefined personas."""
    return personas.segment_travellers(
        read_table(spark, source, USER_FLIGHT_RECORDS), segments
    )
