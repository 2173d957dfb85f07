"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def move_into(spark: SparkSession, path: str, target_dir: str, name: str) -> None:
    """Move a file or directory to ``target_dir/name`` with a single rename."""
    fs, target_path = resolve_hadoop_path(spark, f"{target_dir}/{name}")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve_hadoop_path(spark, path)[1], target_path):
        raise OSError(f"Could not move {path} into {target_dir}.")


@contextmanager
def replacing_file(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a temporary directory for a single Spark part file, which then replaces ``path``.

    Readers of ``path`` never see a partial file, and a failed write leaves the old file intact.
    """
    parent_dir, name = path.rsplit("/", 1)
    temp_dir = f"{parent_dir}/_{name}.{uuid.uuid4().hex}"
    fs, temp_path = resolve_hadoop_path(spark, temp_dir)
    try:
        yield temp_dir
        (part_file,) = glob(spark, f"{temp_dir}/part-*")
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        context.rename(
            hadoop.Path(part_file), fs.makeQualified(hadoop.Path(path)), options
        )
    finally:
        fs.delete(temp_path, True)


class ProgressTracker:
    """Track a job's completed steps with marker files so that a restart can skip them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def finished(self) -> set[str]:
        return {path.rsplit("/", 1)[1] for path in glob(self.spark, f"{self.folder}/*")}

    def record(self, step: str) -> None:
        touch(self.spark, f"{self.folder}/{step}")
