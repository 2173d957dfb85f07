"""Jobs that run the corpus operators on a directory of Parquet tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from farecraft.llm import (
    language,
    licenses,
    mixing,
    neighbours,
    packing,
    quality,
    repeats,
    secret_scan,
    simhash,
)
from farecraft.llm.expressions import document_key, word_count
from farecraft.session import checkpoint_reliably

HELD_OUT_FOLDS = 5
QUERY_SAMPLE_INTERVAL = 50


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw documents table from the ``source`` directory."""
    return spark.read.parquet(f"{source}/documents.parquet")


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_documents(spark, source).select("doc_id", "text")
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def packing_plan(spark: SparkSession, source: str) -> DataFrame:
    """Assign document pieces to bins of 2,048 words, keeping near duplicates in separate bins."""
    docs = read_documents(spark, source)
    sized_df = docs.select("doc_id", "text", "source", word_count("text").alias("size"))
    return packing.assign_documents_to_bins(
        simhash.find_near_duplicate_groups(sized_df),
        identity=col("doc_id"),
        size=col("size"),
        source=col("source"),
        cluster=col("component_id"),
    )


def languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS
    docs = read_documents(spark, source).withColumn("held_out", fold == 0)
    model = language.train_language_model(docs.filter(~col("held_out")))
    predictions_df = language.identify_languages(docs, model)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "family")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's counts, distances from the nearest language, and ``kept`` flag."""
    docs = read_documents(spark, source)
    assessed_df = quality.assess_quality(
        docs.select("doc_id", "text"), quality.fit_language_references(docs)
    )
    return assessed_df.drop("text")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling 5, 2, 1."""
    metrics_df = checkpoint_reliably(
        read_documents(spark, source).select(
            "source",
            document_key("doc_id", "text").alias("key"),
            word_count("text").alias("size"),
            mixing.prose_quality_weight("text").alias("quality"),
        )
    )
    plan_df = mixing.plan_mix(
        metrics_df,
        mixing.assign_cyclic_weights(metrics_df),
        size=col("size"),
        quality=col("quality"),
        identity=col("key"),
    )
    return plan_df.select(
        col("key.id").alias("doc_id"),
        *("size", "mix.source_size", "mix.target"),
        (col("size") * col("mix.copies")).alias("taken"),
        *("mix.copies", "source", "quality"),
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return removal counts and a hash of the rest."""
    cleaned_df = repeats.remove_repeated_substrings(
        read_documents(spark, source).select("doc_id", "text")
    )
    return cleaned_df.select(
        *("doc_id", "n_bytes", "n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's top confirmed licence family and all its families, comma-separated."""
    docs = read_documents(spark, source).select("doc_id", "text")
    model = licenses.train_license_model(licenses.build_training_paragraphs(docs))
    return licenses.scan_licenses(docs, model).select(
        *("doc_id", "license", "probability", "similarity", "paragraph"),
        array_join("licenses", ",").alias("licenses"),
    )


def secrets_found(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern-matched ones."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    docs = read_documents(spark, source)
    kinds = secret_scan.PATTERN_KINDS
    model = secret_scan.train_secret_model(secret_scan.generate_training_samples(docs))
    return secret_scan.find_secrets(docs, model).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors_df = spark.read.parquet(f"{source}/embeddings.parquet")
    queries_df = vectors_df.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors_df), queries_df
    )
