"""Helpers for creating file streams and running checkpointed streaming queries."""

import math
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from farecraft.schemas import TableSpec
from farecraft.sources import files

FILES_PER_BATCH = 1000


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    spec: TableSpec,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir`` with the declared schema."""
    return spark.readStream.schema(spec.ddl).load(
        input_dir,
        format="parquet",
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
    )


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_dir: str,
    batch_fn: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Return a writer that calls ``batch_fn(batch_df, label)``. Labels are stable on replay."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_fn(batch_df, f"{query_id}-batch-{batch_id}")

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(process_batch)


def drain(writer: DataStreamWriter) -> None:
    """Process all data available since the last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def create_backfill_streams(
    spark: SparkSession, path: str, spec: TableSpec, num_batches: int
) -> dict[str, DataFrame]:
    """Stream an existing table's files in about ``num_batches`` or more micro-batches.

    Returns streams keyed by deterministic names. There is a single stream unless the table has too
    few files, in which case rows are split round-robin across several streams.
    """
    file_count = max(len(spark.read.schema(spec.ddl).parquet(path).inputFiles()), 1)
    num_slices = math.ceil(num_batches / file_count)
    files_per_batch = math.ceil(file_count / num_batches)
    parent_dir, name = path.rsplit("/", 1)
    # The file stream source accepts a single file only if it is given as a glob pattern.
    source_path = f"{parent_dir}/{{{name}}}" if files.is_file(spark, path) else path
    stream_df = spark.readStream.schema(spec.ddl).load(
        source_path,
        format="parquet",
        maxFilesPerTrigger=min(files_per_batch, FILES_PER_BATCH),
    )
    return {
        f"{zlib.crc32(path.encode()):08x}-{index + 1}-of-{num_slices}": stream_df.filter(
            col("_metadata.row_index") % num_slices == index
        )
        for index in range(num_slices)
    }
