"""Feature engineering jobs that build model input from preferences, flights and tickets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farecraft import schemas
from farecraft.operators import estimates, features, vocabulary
from farecraft.operators.features import FLIGHT, USER
from farecraft.operators.flight_info import nan_to_null
from farecraft.operators.requests import queued_tickets
from farecraft.schemas import USER_FLIGHT_RECORDS, USER_PREFERENCE
from farecraft.sources.catalog import Source, Warehouse, read_table
from farecraft.sources.models import load_model


def candidate_features(spark: SparkSession, source: Source) -> DataFrame:
    """Convert candidate tickets to the ten typed feature columns of the flight history schema."""
    tickets_df = queued_tickets(read_table(spark, source, schemas.RANKING_REQUESTS))
    features_df = features.add_ticket_features(tickets_df)
    return features.select_features(features_df, FLIGHT, "request_id", "pos", "user_id")


def training_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Join each flight record to its user's preferences and convert categoricals to strings."""
    records_df = nan_to_null(read_table(spark, source, USER_FLIGHT_RECORDS))
    pairs_df = features.build_training_pairs(
        read_table(spark, source, USER_PREFERENCE), records_df
    )
    return features.stringify_categoricals(pairs_df).select(
        "record_id", "user_id", *schemas.PREFERENCE_FIELDS, *schemas.HISTORY_FIELDS
    )


def fit_vocabulary(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Assign a one-hot index to each distinct preference and history value and save the mapping."""
    vocab_df = vocabulary.fit_vocabulary(
        read_table(spark, source, USER_PREFERENCE),
        read_table(spark, source, USER_FLIGHT_RECORDS),
    )
    return (
        Warehouse(spark, output).publish(schemas.VOCABULARY, vocab_df).drop("category")
    )


def approx_vocabulary_width(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the cardinality of each feature to size the model before training."""
    user_sizes_df = estimates.estimate_vocabulary_sizes(
        read_table(spark, source, USER_PREFERENCE), USER
    )
    flight_sizes_df = estimates.estimate_vocabulary_sizes(
        read_table(spark, source, USER_FLIGHT_RECORDS), FLIGHT
    )
    return user_sizes_df.unionByName(flight_sizes_df)


def encode_flight_records(
    spark: SparkSession, source: Source, model: str | None = None
) -> DataFrame:
    """One-hot encode the flight history with the saved vocabulary and return the active indices."""
    vocab = load_model(spark, model or source).vocabulary
    encoded_df = vocab.one_hot_encode(
        read_table(spark, source, USER_FLIGHT_RECORDS), FLIGHT
    )
    return encoded_df.select("record_id", "indices")


def dense_flight_features(
    spark: SparkSession, source: Source, width: int = vocabulary.DENSE_WIDTHS[FLIGHT]
) -> DataFrame:
    """Export flight records as zero-padded one-hot vectors over the most frequent values."""
    records_df = read_table(spark, source, USER_FLIGHT_RECORDS)
    frequent_vocab = vocabulary.Vocabulary.of_frequent_values(records_df, FLIGHT)
    return frequent_vocab.pad_features(records_df, FLIGHT, width).select(
        "record_id", "features"
    )


def vocabulary_coverage(
    spark: SparkSession, source: Source, model: str | None = None
) -> DataFrame:
    """Report per-field out-of-vocabulary statistics for flight history and candidate tickets."""
    vocab = load_model(spark, model or source).vocabulary
    history_coverage_df, candidate_coverage_df = (
        vocab.coverage(df, FLIGHT).select(lit(source_name).alias("source"), "*")
        for source_name, df in (
            ("history", read_table(spark, source, USER_FLIGHT_RECORDS)),
            ("candidates", candidate_features(spark, source)),
        )
    )
    return history_coverage_df.unionByName(candidate_coverage_df)


def tower_embeddings(
    spark: SparkSession, source: Source, model: str | None = None
) -> DataFrame:
    """Compute embeddings for all users and flight records with the saved two-tower model."""
    two_tower_model = load_model(spark, model or source)
    user_embeddings_df, flight_embeddings_df = (
        two_tower_model.tower_embedding(read_table(spark, source, table), tower).select(
            lit(tower).alias("tower"), col(id_column).alias("entity_id"), "embedding"
        )
        for tower, table, id_column in (
            (USER, USER_PREFERENCE, "user_id"),
            (FLIGHT, USER_FLIGHT_RECORDS, "record_id"),
        )
    )
    return user_embeddings_df.unionByName(flight_embeddings_df)
