"""Parquet tables with atomic, idempotent commits.

Every write goes to a new ``commit=<number>.<label>.<attempt>`` directory and becomes visible only
once Spark writes its ``_SUCCESS`` marker. A job that fails mid-write therefore leaves the table
unchanged, and a retried write with an already committed label is skipped. Files are never
overwritten or deleted. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    date_from_unix_date,
    isnull,
    lit,
    max_by,
    month,
    struct,
    substring,
    substring_index,
    timestamp_micros,
    unix_date,
    unix_micros,
    year,
)

from farecraft.functions.values import read_date, utc_date
from farecraft.operators.skew import prefilter_by_key_hash
from farecraft.schemas import TableSpec
from farecraft.session import checkpoint_reliably, create_empty_df
from farecraft.sources import files

_SNAPSHOT, _MERGED = "snapshot", "merged"
_TIME_CONVERTERS = {
    "date": (unix_date, date_from_unix_date),
    "timestamp": (unix_micros, timestamp_micros),
}


class Commit(NamedTuple):
    number: int
    label: str
    folder: str

    @classmethod
    def at(cls, commit_dir: str) -> "Commit":
        number, label, _ = commit_dir.rsplit("=", 1)[1].split(".")
        return cls(int(number), label, commit_dir)

    @property
    def first(self) -> int:
        """The number of the oldest commit covered by this one."""
        if merged_match := re.fullmatch(rf"{_MERGED}-(\d+)-to-\d+", self.label):
            return int(merged_match[1])
        return 0 if self.label.startswith(_SNAPSHOT) else self.number


class ParquetTable:
    """A table that supports appends and full overwrites by snapshot.

    Date-partitioned tables use tiered compaction: every ``COMPACT_AFTER`` commits of the same tier
    are merged into one, so reads scan few directories and each row is rewritten only a logarithmic
    number of times.
    """

    COMPACT_AFTER = 24
    _bookkeeping = ("digest binary", "commit string")

    def __init__(self, spark: SparkSession, path: str, layout: TableSpec):
        self.spark = spark
        self.path = path
        self.layout = layout

    def commits(self, label: str = "*") -> list[Commit]:
        """List the completed commits, oldest first, optionally filtered by label."""
        markers = files.glob(self.spark, f"{self.path}/commit=*.{label}.*/_SUCCESS")
        return [Commit.at(marker.removesuffix("/_SUCCESS")) for marker in markers]

    def has(self, label: str) -> bool:
        return bool(self.commits(label))

    def stored_columns(self) -> list[str] | None:
        """Return the column names in the table's files, or None if the table does not exist."""
        if sample_files := self.read().inputFiles()[:1]:
            return self.spark.read.parquet(*sample_files).columns
        return None if self.is_new() else list(self.layout.columns)

    def is_new(self) -> bool:
        """Return whether the table has no commits, so a load can skip deduplicating against it."""
        return not self._live_commits()

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df`` atomically. No rows are added if ``label`` is already committed."""
        digest_exprs = [f"{self.layout.digest} AS digest"] * self.layout.distinct
        self._commit(df.selectExpr(*self.layout.casts, *digest_exprs), label)
        if self.layout.key or not self.layout.dated_by:
            return
        recent = self._live_commits()[-self.COMPACT_AFTER :]
        if (
            len(recent) == self.COMPACT_AFTER
            and len({c.number - c.first for c in recent}) == 1
        ):
            compacted_df = self._scan(recent).hint("rebalance", "month")
            self.append(
                compacted_df, f"{_MERGED}-{recent[0].first}-to-{recent[-1].number}"
            )

    def adopt(self, source_dir: str, label: str) -> None:
        """Commit a directory of unpartitioned Parquet files, if it exists, by moving it here."""
        if not self.has(label):
            commit_dir = self._next_folder(label)
            if files.exists(self.spark, source_dir):
                files.move_into(self.spark, source_dir, *commit_dir.rsplit("/", 1))
            files.touch(self.spark, f"{commit_dir}/_SUCCESS")

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``. Readers never see old and new rows mixed."""
        self.append(df, f"{_SNAPSHOT}-{uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        """Read the current state of the table. Later commits are not visible in the result."""
        commits = self._live_commits()
        return self._current(self._scan(commits), commits)

    def read_near(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the stored rows matching ``df`` on ``keys``, possibly with false positives.

        Date-partitioned tables are pruned to the date range of ``df``, so equal keys must imply
        equal dates.
        """
        commits = self._live_commits()
        stored_df = self._scan(commits)
        if commits:
            row_count, date_filter = self._count_and_period(df)
            stored_df = prefilter_by_key_hash(
                stored_df.filter(date_filter), df, row_count, keys
            )
        return self._current(stored_df, commits)

    def digests_near(self, df: DataFrame) -> DataFrame:
        """Return the stored digests in the date range of ``df``, computing any that are missing."""
        stored_df = self._scan(self._live_commits()).filter(
            self._count_and_period(df)[1]
        )
        computed_df = stored_df.filter("digest IS NULL").selectExpr(self.layout.digest)
        return stored_df.select("digest").dropna().union(computed_df)

    def read_commit(self, label: str | None = None) -> DataFrame:
        """Read the commit with the given label, or the latest commit by default."""
        commits = self.commits(label) if label else self._live_commits()
        if not commits:
            raise FileNotFoundError(f"{self.path} has no commit {label or 'yet'}.")
        return self._scan(commits[-1:]).select(*self.layout.columns)

    def superseded(self) -> list[str]:
        """List superseded commit directories, whose Parquet files a retention job can delete."""
        live_commits = self._live_commits()
        return [
            commit.folder for commit in self.commits() if commit not in live_commits
        ]

    def _live_commits(self) -> list[Commit]:
        """Find the live commits with one directory listing, without inspecting superseded ones."""
        live_commits = []
        for commit in map(
            Commit.at, reversed(files.glob(self.spark, f"{self.path}/commit=*"))
        ):
            is_needed = not live_commits or commit.number < live_commits[0].first
            if is_needed and files.exists(self.spark, f"{commit.folder}/_SUCCESS"):
                live_commits.insert(0, commit)
        return live_commits

    def _current(self, stored_df: DataFrame, commits: list[Commit]) -> DataFrame:
        """Return the current rows from ``stored_df``, a raw scan of ``commits``."""
        return stored_df.select(*self.layout.columns)

    def _month(self) -> Column:
        """Return the partition value as yyyyMM, or 0 for rows without a date."""
        date_column = self.layout.dated_by
        if date_column is None:
            return lit(0)
        date_expr = {
            "date": col,
            "timestamp": utc_date,
            "string": lambda column: read_date(substring(column, 1, 10)),
        }[self.layout.columns[date_column]](date_column)
        return coalesce(year(date_expr) * 100 + month(date_expr), lit(0))

    def _count_and_period(self, df: DataFrame) -> tuple[int, Column]:
        """Return the row count of ``df`` and a predicate that prunes a scan to its date range."""
        date_column = self.layout.dated_by
        to_epoch, from_epoch = _TIME_CONVERTERS.get(
            self.layout.columns.get(date_column), (None, None)
        )
        epoch = to_epoch(date_column) if to_epoch else lit(0)
        row_count, months, *bounds = df.agg(
            count("*"), collect_set(self._month()), F.min(epoch), F.max(epoch)
        ).first()
        date_filter = col("month").isin(months) if date_column else lit(True)
        if from_epoch:
            start, end = (from_epoch(lit(bound or 0)) for bound in bounds)
            date_filter &= col(date_column).between(start, end) | isnull(date_column)
        return row_count, date_filter

    def _next_folder(self, label: str) -> str:
        number = max((commit.number + 1 for commit in self._live_commits()), default=0)
        return f"{self.path}/commit={number:010}.{label}.{uuid.uuid4().hex[:8]}"

    def _commit(self, df: DataFrame, label: str | None) -> None:
        if label and not re.fullmatch(r"[A-Za-z0-9_-]+", label):
            raise ValueError(
                f"A label takes letters, digits, '_' and '-', not {label!r}."
            )
        if label and self.has(label):
            return
        writer = df.write
        if date_column := self.layout.dated_by:
            sorted_df = df.withColumn("month", self._month()).sortWithinPartitions(
                "month", date_column
            )
            writer = sorted_df.write.partitionBy("month")
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(self._next_folder(label or uuid.uuid4().hex))

    def _scan(self, commits: list[Commit]) -> DataFrame:
        partition_fields = ("month int",) if self.layout.dated_by else ()
        schema = ", ".join((self.layout.ddl, *self._bookkeeping, *partition_fields))
        if not commits:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(commit.folder for commit in commits))


class KeyedTable(ParquetTable):
    """A merge-on-read table with one row per key.

    Commits contain only changed rows, and reads return the latest version of each key. After
    ``COMPACT_AFTER`` commits the table is compacted into a snapshot, which later reads start from.
    """

    _bookkeeping = ("removed boolean", "commit string")

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Insert or update rows by key. ``df`` must not contain duplicate keys."""
        self._apply(df.withColumn("removed", lit(False)), label)

    def revise(
        self, before_df: DataFrame, after_df: DataFrame, label: str | None = None
    ) -> None:
        """Replace the stored rows ``before_df`` with ``after_df``, writing only the changes."""
        keys = list(self.layout.key)
        value_struct = struct(*self._values())
        joined_df = before_df.select(*keys, value_struct.alias("old")).join(
            after_df.select(*keys, value_struct.alias("new")), keys, "full"
        )
        changed_df = joined_df.filter(~col("old").eqNullSafe(col("new")))
        self._apply(
            changed_df.select(*keys, "new.*", isnull("new").alias("removed")), label
        )

    def merge(
        self,
        df: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
        label: str | None = None,
        group_keys: Sequence[str] = (),
    ) -> None:
        """Merge ``df`` with the stored rows that share its ``group_keys`` (default: table key).

        ``reduce_fn`` reduces rows in the table's schema per group. It must give the same result
        whether it is applied to all rows at once or to its own partial results.
        """
        if self.is_new():
            self.upsert(reduce_fn(df), label)
        elif not (label and self.has(label)):
            incoming_df = checkpoint_reliably(reduce_fn(df))
            existing_df = checkpoint_reliably(
                self.read_near(incoming_df, group_keys or self.layout.key)
            )
            self.revise(
                existing_df, reduce_fn(existing_df.unionByName(incoming_df)), label
            )

    def _current(self, stored_df: DataFrame, commits: list[Commit]) -> DataFrame:
        if len(commits) > 1:
            commit_number = substring_index("commit", ".", 1).cast("bigint")
            latest = (
                max_by(name, "number").alias(name)
                for name in (*self._values(), "removed")
            )
            stored_df = (
                stored_df.withColumn("number", commit_number)
                .groupBy(*self.layout.key)
                .agg(*latest)
            )
        return stored_df.filter(~col("removed").eqNullSafe(True)).select(
            *self.layout.columns
        )

    def _values(self) -> list[str]:
        return [name for name in self.layout.columns if name not in self.layout.key]

    def _apply(self, changes_df: DataFrame, label: str | None) -> None:
        self._commit(changes_df.selectExpr(*self.layout.casts, "removed"), label)
        if len(self._live_commits()) > self.COMPACT_AFTER:
            self.replace(self.read())
