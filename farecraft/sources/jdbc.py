"""JDBC tables with the same atomicity and idempotency guarantees as the Parquet tables."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farecraft.operators.skew import prefilter_by_key_hash
from farecraft.schemas import TableSpec
from farecraft.session import checkpoint_reliably, create_empty_df

_LOAD_LOG = TableSpec("load_log", {"table_name": "string", "label": "string"})


@dataclass(frozen=True)
class Database:
    """Caller-supplied JDBC connection settings.

    ``options`` are passed through to Spark's JDBC source (``user``, ``password`` and so on).
    ``connections`` limits how many tasks access the database concurrently, and large loads commit
    about ``rows_per_commit`` rows at a time. ``tables`` overrides table names, for example
    ``{"city_info": "City_Info"}``; a table listed there must already exist and is never created.
    """

    url: str = field(repr=False)
    options: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    batch_size: int = 1000
    rows_per_commit: int = 1_000_000
    tables: dict[str, str] = field(default_factory=dict)

    def settings(self) -> dict[str, str | int]:
        return {
            "url": self.url,
            "numPartitions": self.connections,
            "batchsize": self.batch_size,
            "fetchsize": self.batch_size,
            **self.options,
        }


def _quote_identifier(spark: SparkSession, database: Database, column: str) -> str:
    dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(database.url)
    return dialect.quoteIdentifier(column)


def _fetch_one(spark: SparkSession, database: Database, query: str) -> tuple:
    """Run an aggregate query in the database and return its single result row."""
    return tuple(
        spark.read.load(format="jdbc", query=query, **database.settings()).first()
    )


def _get_table_columns(
    spark: SparkSession, database: Database, table: str
) -> list[str] | None:
    try:
        return scan_table(spark, database, table).columns
    except Py4JJavaError as error:
        # SQLSTATE class 42 indicates a statement error rather than a connection failure.
        cause, gateway = error.java_exception, spark.sparkContext._gateway
        while cause and not is_instance_of(gateway, cause, "java.sql.SQLException"):
            cause = cause.getCause()
        if cause and (cause.getSQLState() or "").startswith("42"):
            return None
        raise


def _resolve_column_name(table_columns: Sequence[str], column: str) -> str:
    return next(
        (name for name in table_columns if name.lower() == column.lower()), column
    )


def scan_table(
    spark: SparkSession, database: Database, table: str, split_by: str | None = None
) -> DataFrame:
    """Read a full table, optionally range-partitioned on a numeric or date column ``split_by``."""
    reader = spark.read.format("jdbc").options(dbtable=table, **database.settings())
    if split_by:
        split_by = _resolve_column_name(reader.load().columns, split_by)
        column = _quote_identifier(spark, database, split_by)
        bounds_query = (
            f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}"
        )
        low, high = _fetch_one(spark, database, bounds_query)
        if low is not None:
            reader = reader.options(
                partitionColumn=split_by, lowerBound=low, upperBound=high
            )
    return reader.load()


def write_table_append(rows: DataFrame, database: Database, table: str) -> None:
    """Insert rows in batches from the executors, creating the table if it is missing."""
    rows.write.save(format="jdbc", mode="append", dbtable=table, **database.settings())


def create_table(spark: SparkSession, database: Database, layout: TableSpec) -> None:
    """Create a table if it does not exist."""
    if _get_table_columns(spark, database, layout.name) is None:
        write_table_append(create_empty_df(spark, layout.ddl), database, layout.name)


class JdbcTable:
    """An append-only database table.

    Spark commits each task's inserts separately, so a failed job could leave a partial write and a
    retried task could insert duplicates. Each append therefore loads a staging table, validates its
    row count, and copies the rows to the target in one transaction that also logs the commit label.
    """

    ATTEMPTS = 3

    def __init__(self, spark: SparkSession, database: Database, layout: TableSpec):
        self.spark = spark
        self.database = database
        self.layout = layout

    def stored_columns(self) -> list[str] | None:
        """Return the column names in the database's casing, or None if the table does not exist."""
        return _get_table_columns(self.spark, self.database, self.layout.name)

    def has(self, label: str) -> bool:
        create_table(self.spark, self.database, _LOAD_LOG)
        # Disable predicate pushdown: some databases cannot compare Spark's long text column type.
        log_df = self.spark.read.load(
            format="jdbc",
            dbtable=_LOAD_LOG.name,
            **(self.database.settings() | {"pushDownPredicate": "false"}),
        )
        matches_commit = (col("table_name") == self.layout.name) & (
            col("label") == label
        )
        return not log_df.filter(matches_commit).isEmpty()

    def is_new(self) -> bool:
        return scan_table(self.spark, self.database, self.layout.name).isEmpty()

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows`` atomically. This is a no-op if ``label`` is already committed."""
        label = label or uuid.uuid4().hex
        if self.has(label):
            return
        rows = checkpoint_reliably(rows.selectExpr(*self.layout.casts))
        expected_count = (rows.count(),)
        for _ in range(self.ATTEMPTS):
            with self._staging_table(rows) as staging_table:
                staged_count = _fetch_one(
                    self.spark,
                    self.database,
                    f"SELECT COUNT(*) AS n FROM {staging_table}",
                )
                if staged_count == expected_count:
                    self._publish(staging_table, label)
                    return
        raise RuntimeError(
            f"Retried tasks kept repeating rows meant for {self.layout.name}."
        )

    def read(self) -> DataFrame:
        return read_database_table(self.spark, self.database, self.layout)

    def read_near(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the stored rows matching ``rows`` on ``keys``, possibly with false positives."""
        return prefilter_by_key_hash(self._in_period_of(rows), rows, rows.count(), keys)

    def digests_near(self, rows: DataFrame) -> DataFrame:
        """Return the digests of the stored rows in the date range of ``rows``."""
        return self._in_period_of(rows).selectExpr(f"{self.layout.digest} AS digest")

    def _in_period_of(self, rows: DataFrame) -> DataFrame:
        if not self.layout.dated_by:
            return self.read()
        date_col = col(self.layout.dated_by)
        min_date, max_date = rows.agg(F.min(date_col), F.max(date_col)).first()
        return self.read().filter(
            date_col.between(min_date, max_date) | date_col.isNull()
        )

    @contextmanager
    def _transaction(self) -> Iterator:
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.database.options.items():
            properties.setProperty(name, value)
        driver_manager = self.spark._jvm.java.sql.DriverManager
        connection = driver_manager.getConnection(self.database.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    @contextmanager
    def _staging_table(self, rows: DataFrame) -> Iterator[str]:
        staging_table = f"staging_{uuid.uuid4().hex[:16]}"
        write_table_append(rows.limit(0), self.database, staging_table)
        try:
            write_table_append(rows, self.database, staging_table)
            yield staging_table
        finally:
            with self._transaction() as connection:
                connection.createStatement().executeUpdate(
                    f"DROP TABLE {staging_table}"
                )

    def _publish(self, staging_table: str, label: str) -> None:
        table_columns = self.stored_columns()
        target_columns = [
            _resolve_column_name(table_columns, name) for name in self.layout.columns
        ]
        insert_columns, select_columns, log_columns = (
            ", ".join(
                _quote_identifier(self.spark, self.database, name) for name in names
            )
            for names in (target_columns, self.layout.columns, _LOAD_LOG.columns)
        )
        with self._transaction() as connection:
            connection.createStatement().executeUpdate(
                f"INSERT INTO {self.layout.name} ({insert_columns}) SELECT {select_columns} FROM {staging_table}"
            )
            log_statement = connection.prepareStatement(
                f"INSERT INTO {_LOAD_LOG.name} ({log_columns}) VALUES (?, ?)"
            )
            log_statement.setString(1, self.layout.name)
            log_statement.setString(2, label)
            log_statement.executeUpdate()


def read_database_table(
    spark: SparkSession, database: Database, layout: TableSpec
) -> DataFrame:
    """Read a table with its declared schema, partitioned on its date or leading bigint column."""
    first_column, data_type = next(iter(layout.columns.items()))
    split_by = layout.dated_by or (first_column if data_type == "bigint" else None)
    return scan_table(spark, database, layout.name, split_by).selectExpr(*layout.casts)
