"""The Spark session, and the shared folder in which jobs keep their intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from farecraft.sources import files

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterations and micro-batches repeat the same stages, so let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "farecraft", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``DEFAULT_SPARK_CONF``, extended or overridden by ``conf``."""
    return (
        SparkSession.builder.appName(name)
        .config(map=DEFAULT_SPARK_CONF | (conf or {}))
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session falls back to a temporary folder, which lasts as long as the process. On a
    cluster, files on one machine's disk would be invisible to the others and lost with it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="farecraft-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path inside the shared folder."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and truncate its lineage with a checkpoint that survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Like ``checkpoint_reliably``, but limit Arrow batches sent to Python workers to about 1 MiB.

    By default, a batch of long strings grows with its partition up to 64 MiB, and a worker buffers
    multiple batches. Spark reads the limit at execution time, so it cannot be set on a lazy DataFrame.
    """
    with _temporary_conf(
        df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", "1m"
    ):
        return checkpoint_reliably(df)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each action's shuffle files are deleted when it completes."""
    return _temporary_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


class Staging:
    """Context manager that stages intermediate Parquet tables and deletes them on exit.

    Each table is written to a new directory under ``parent``, which defaults to the checkpoint
    directory. Unlike checkpoints, staged tables support column pruning and file skipping.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self.spark = spark
        self._parent = parent or get_checkpoint_dir(spark)
        self._folders = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._free(len(self._folders))

    def new_folder(self) -> str:
        self._folders.append(f"{self._parent}/staged-{uuid.uuid4().hex}")
        return self._folders[-1]

    def keep(
        self, df: DataFrame, partition_column: str | None = None, num_buckets: int = 0
    ) -> DataFrame:
        """Write ``df`` to Parquet, clean up its shuffle files, and read it back.

        Files are partitioned by ``partition_column`` if given. With ``num_buckets``, they are
        bucketed by that column instead, so grouping by it avoids a shuffle.
        """
        path = self.new_folder()
        table_name = f"staged_{uuid.uuid4().hex}"
        with eager_shuffle_cleanup(df.sparkSession):
            if not num_buckets:
                df.write.parquet(path, partitionBy=partition_column)
                return self.spark.read.schema(df.schema).parquet(path)
            df.write.bucketBy(num_buckets, partition_column).saveAsTable(
                table_name, "parquet", path=path
            )
        # The DataFrame retains the bucket spec, and dropping an external table leaves its files intact.
        staged_df = self.spark.table(table_name)
        self.spark.sql(f"DROP TABLE {table_name}")
        return staged_df

    def _free(self, count: int) -> None:
        for _ in range(count):
            fs, hadoop_path = files.resolve_hadoop_path(
                self.spark, self._folders.pop(0)
            )
            fs.delete(hadoop_path, True)


class IterationCheckpointer(Staging):
    """Holds the latest state of an iteration in the shared folder, so that disk use stays level."""

    def keep(
        self, df: DataFrame, partition_column: str | None = None, num_buckets: int = 0
    ) -> DataFrame:
        """Stage ``df``, then delete its shuffle files and the previous iteration's data."""
        staged_df = super().keep(df, partition_column, num_buckets)
        self._free(len(self._folders) - 1)
        return staged_df


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognises as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
