"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from farecraft.llm import mixing, packing, quality, secret_scan, simhash
from farecraft.llm.expressions import document_key, word_count
from farecraft.llm.queries import read_documents
from farecraft.session import IterationCheckpointer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return quality.drop_low_quality(docs, quality.fit_language_references(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` for the masked texts. No rows are dropped."""
    model = secret_scan.train_secret_model(secret_scan.generate_training_samples(docs))
    masked_df = secret_scan.redact_secrets(docs, model)
    is_masked = col("text").contains(secret_scan.MASK)
    return masked_df.withColumn(
        "n_chars", when(is_masked, length("text")).otherwise(col("n_chars"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match source weights that cycle through 5, 2, 1.

    A null source is treated as a separate source.
    """
    return mixing.mix_sources(
        docs,
        mixing.assign_cyclic_weights(docs),
        size=word_count("text"),
        quality=mixing.prose_quality_weight("text"),
        identity=document_key("doc_id", "text"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all words into sequences of up to 2,048 words. Copies of a text never share one."""
    return packing.pack_sequences(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields no sequences.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back,
    replacing the previous checkpoint.
    """
    docs = read_documents(spark, sf_dir)
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        docs = checkpointer.keep(stage(spark, docs, sf_dir))
    return docs
