"""Join, sampling and literal table helpers for corpus operators, using only the DataFrame API."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    from_json,
    inline,
    lit,
    row_number,
    struct,
    xxhash64,
)

from farecraft.functions.draws import random_double


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting any columns with the same names."""
    temp_col = unique_column_name(df, "_record")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def attach(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Match ``join_key`` to the ``key`` column of ``lookup_df`` and add its other columns.

    Keys may be skewed. Also joining on their hash forces dedicated shuffles for this join, so
    adaptive query execution can split the skewed partitions.
    """
    key_col = unique_column_name(df, "_key")
    lookup_col = unique_column_name(df, "_found")
    lookup_key = col(lookup_col)["key"]
    joined_df = df.withColumn(key_col, join_key).join(
        lookup_df.select(struct("*").alias(lookup_col)),
        (xxhash64(key_col) == xxhash64(lookup_key)) & (col(key_col) == lookup_key),
        how,
    )
    new_columns = {
        name: col(lookup_col)[name] for name in lookup_df.columns if name != "key"
    }
    return joined_df.withColumns(new_columns).drop(key_col, lookup_col)


def deduplicate_by_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Keep the first row per key. Each task drops its local duplicates before the shuffle."""
    row_number_col = unique_column_name(df, "_place")
    ranked_df = df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(key).orderBy(order_by))
    )
    return ranked_df.filter(col(row_number_col) == 1).drop(row_number_col)


def sample_distinct_values(
    df: DataFrame, column: str, limit: int, seed: int
) -> DataFrame:
    """Sample up to ``limit`` distinct non-null values of a column, independent of partitioning."""
    values_df = df.select(column).dropna()
    distinct_count = values_df.agg(approx_count_distinct(column)).first()[0]
    sample_key = random_double((0, distinct_count), seed, "sample", column)
    return (
        values_df.filter(sample_key < 2 * limit)
        .distinct()
        .orderBy(sample_key, column)
        .limit(limit)
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit} {description}.")
    return rows


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal, passing it to Spark as a single JSON string."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a DataFrame of model parameters or examples without running Python on executors."""
    return spark.range(0, 1, 1, 1).select(
        inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )
