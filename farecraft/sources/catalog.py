"""Resolve input and output tables for jobs."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, least, lit, xxhash64

from farecraft.operators.skew import skew_safe_join, null_safe_anti_join
from farecraft.schemas import TableSpec
from farecraft.session import Staging, checkpoint_reliably, new_folder
from farecraft.sources import files
from farecraft.sources.jdbc import (
    Database,
    JdbcTable,
    create_table,
    read_database_table,
)
from farecraft.sources.parquet import KeyedTable, ParquetTable

ROWS_PER_FILE_COMMIT = 500_000_000

_MAX_REREADS = 8

Source = str | Database
Table = ParquetTable | JdbcTable


def has_table(spark: SparkSession, source: Source, spec: TableSpec) -> bool:
    """Return whether the table exists in a directory. Always true for a JDBC source."""
    return isinstance(source, Database) or any(
        files.exists(spark, f"{source}/{spec.name}{suffix}")
        for suffix in (".parquet", "")
    )


def read_table(spark: SparkSession, source: Source, spec: TableSpec) -> DataFrame:
    """Read an input table with its declared schema.

    ``source`` is a directory containing the table as Parquet (``<name>.parquet`` or ``<name>``),
    an upstream job's output directory, or a database.
    """
    if isinstance(source, Database):
        resolved_spec = replace(spec, name=source.tables.get(spec.name, spec.name))
        return read_database_table(spark, source, resolved_spec)
    if path := get_plain_parquet_path(spark, source, spec):
        return spark.read.schema(spec.ddl).parquet(path)
    return Warehouse(spark, source).table(spec).read()


def get_plain_parquet_path(
    spark: SparkSession, source: Source, spec: TableSpec
) -> str | None:
    """Return the path of a plain Parquet table, or None for a JDBC or commit-based table."""
    if isinstance(source, Database):
        return None
    path = f"{source}/{spec.name}"
    if files.exists(spark, f"{path}.parquet"):
        return f"{path}.parquet"
    return None if files.glob(spark, f"{path}/commit=*") else path


def create_literal_df(
    spark: SparkSession, spec: TableSpec, rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid starting Python workers."""
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(spec.columns)
    }
    return spark.createDataFrame(pa.table(columns), spec.ddl).coalesce(1)


def filter_new_rows(df: DataFrame, table: Table, *keys: str) -> DataFrame:
    """Return the rows of ``df`` that have no match in ``table`` on ``keys``.

    Without keys, entire rows are compared by digest to avoid shuffling the stored rows. In that
    case ``df`` is read twice, so it should already be materialized.
    """
    if table.is_new():
        return df
    if not keys:
        hashed_df = df.withColumn("digest", expr(table.layout.digest))
        return skew_safe_join(
            hashed_df, table.digests_near(df), ["digest"], "left_anti"
        ).drop("digest")
    df = checkpoint_reliably(df)
    return null_safe_anti_join(df, table.read_near(df, keys), keys)


def in_portions(
    df: DataFrame,
    table: Table,
    together: Sequence[str] = (),
    at_least: int = 1,
    is_stored: bool = False,
) -> Iterator[DataFrame]:
    """Split a large load into chunks sized for one commit each, to be appended sequentially.

    Rows with equal values in the ``together`` columns go to the same chunk. If multiple chunks are
    requested and the data allows it, the first is a non-empty proper subset. Empty input yields no
    chunks. If ``df`` is already materialized (``is_stored``) and there are only a few chunks, they
    are read directly from it without a staging copy.
    """
    is_jdbc = isinstance(table, JdbcTable)
    max_rows = table.database.rows_per_commit if is_jdbc else ROWS_PER_FILE_COMMIT
    row_count = df.count()
    num_chunks = min(row_count, max(at_least, math.ceil(row_count / max_rows)))
    if num_chunks <= 1:
        yield from [df] * num_chunks
        return
    key_hash = xxhash64(*together or df.columns).cast("double")
    low, high = df.agg(F.min(key_hash), F.max(key_hash)).first()
    chunk_id = least(
        floor((key_hash - low) / (high - low or 1) * num_chunks), lit(num_chunks - 1)
    )
    if is_stored and num_chunks <= _MAX_REREADS:
        yield from (df.filter(chunk_id == index) for index in range(num_chunks))
        return
    with Staging(df.sparkSession) as staging:
        staged_df = staging.keep(
            df.withColumn("portion", chunk_id).hint("rebalance", "portion"), "portion"
        )
        for index in range(num_chunks):
            yield staged_df.filter(col("portion") == index).drop("portion")


def append_new_records(
    table: ParquetTable, df: DataFrame, id_column: str, label: str
) -> DataFrame:
    """Append and return the rows with new IDs. Reusing a label returns its original rows."""
    if not table.has(label):
        table.append(filter_new_rows(df, table, id_column), label)
    return table.read_commit(label)


class Warehouse:
    """A job's output location: a directory, plus an optional database for application tables.

    If ``folder`` is omitted, outputs go to a new directory under ``spark.checkpoint.dir``.
    ``names`` maps the library's table names to the caller's, extending ``database.tables``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        database: Database | None = None,
        names: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = folder or new_folder(spark, "warehouse")
        self.database = database
        self.names = {**(database.tables if database else {}), **(names or {})}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, spec: TableSpec) -> Table:
        """Get or create a table. A database table with a name override must already exist."""
        if self.database and spec.served:
            if spec.name in self.names:
                return self.existing_table(spec)
            create_table(self.spark, self.database, spec)
        return self._open(spec)

    def existing_table(self, spec: TableSpec) -> Table:
        """Return a table after validating that it exists with all declared columns in any order."""
        table = self._open(spec)
        if (columns := table.stored_columns()) is None:
            raise LookupError(f"There is no table {table.layout.name}.")
        if missing_columns := set(spec.columns) - set(map(str.lower, columns)):
            raise LookupError(
                f"{table.layout.name} lacks {', '.join(sorted(missing_columns))}."
            )
        return table

    def _open(self, spec: TableSpec) -> Table:
        spec = replace(spec, name=self.names.get(spec.name, spec.name))
        if self.database and spec.served:
            return JdbcTable(self.spark, self.database, spec)
        table_cls = KeyedTable if spec.key else ParquetTable
        return table_cls(self.spark, self.path(spec.name), spec)

    def store(
        self, spec: TableSpec, df: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Append ``df`` to a table and read the full table back."""
        table = self.table(spec)
        table.append(df, label)
        return table.read()

    def publish(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a result table with ``df`` and read it back."""
        table = self.table(spec)
        table.replace(df)
        return table.read()

    def progress(self, job_name: str) -> files.ProgressTracker:
        return files.ProgressTracker(self.spark, self.path(f"progress/{job_name}"))

    def checkpoint(self, spec: TableSpec) -> str:
        """Return the checkpoint location of the streaming query that maintains a table."""
        return self.path(f"checkpoints/{spec.name}")
