"""Fit one-hot vocabularies and encode rows with them.

Fares and times are also categorical, so a vocabulary can grow with the data. It is therefore kept
as a DataFrame throughout, and only the fields that fit within the size limit are broadcast.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_prepend,
    array_repeat,
    asc,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    flatten,
    isnull,
    lit,
    octet_length,
    posexplode,
    row_number,
    sort_array,
    when,
    zip_with,
)

from farecraft.operators.features import (
    FARE_FIELD,
    FLIGHT,
    INTEGER_FIELDS,
    TOWER_FIELDS,
    USER,
    category_of,
    fare_to_string,
    value_text,
)
from farecraft.operators.skew import MAX_BROADCAST_BYTES, assign_row_ids, skew_safe_join
from farecraft.session import checkpoint_reliably

# Dense input width of each tower, and the number of values per field that fit the flight tower.
DENSE_WIDTHS = {USER: 17, FLIGHT: 108}
DENSE_VALUES_PER_FIELD = 10

_BYTES_PER_CATEGORY = 64


def _unpivot_fields(
    df: DataFrame, tower: str, text_of: Callable[[str], Column]
) -> DataFrame:
    """Unpivot a tower's fields into one (field_no, category) row per input row and field."""
    categories = array(*map(text_of, TOWER_FIELDS[tower]))
    return df.select(posexplode(categories).alias("field_no", "category"))


def _with_field_names(df: DataFrame, tower: str) -> DataFrame:
    field_name = lit(list(TOWER_FIELDS[tower]))[col("field_no")]
    return df.withColumns({"tower": lit(tower), "field_name": field_name})


def _with_numeric_values(df: DataFrame) -> DataFrame:
    """Add ``number_value`` for numeric fields, plus ``exact_value`` for integer fields."""
    field = col("field_name")
    category = col("category")
    is_integer = field.isin(*INTEGER_FIELDS)
    return df.withColumns(
        {
            "number_value": when(
                is_integer | (field == FARE_FIELD), category.try_cast("double")
            ),
            "exact_value": when(is_integer, category.try_cast("bigint")),
        }
    )


def with_typed_values(categories: DataFrame) -> DataFrame:
    """Add ``number_value`` if a category is numeric, else ``text_value``. Bias rows get neither."""
    is_text = isnull("number_value") & (col("idx") >= 0)
    return _with_numeric_values(categories).withColumn(
        "text_value", when(is_text, col("category"))
    )


def _value_order() -> list[Column]:
    return [asc_nulls_last("number_value"), asc("exact_value"), asc("category")]


def fit_vocabulary(preferences: DataFrame, records: DataFrame) -> DataFrame:
    """Index each tower's distinct values from 0, by field and then numeric value or code point."""
    user_values, flight_values = (
        _with_field_names(_unpivot_fields(df, tower, category_of).distinct(), tower)
        for tower, df in ((USER, preferences), (FLIGHT, records))
    )
    values = _with_numeric_values(user_values.unionByName(flight_values))
    indexed_df = assign_row_ids(
        values, ["field_no", *_value_order()], within="tower", name="idx"
    )
    return with_typed_values(indexed_df).select(
        "tower",
        col("idx").cast("int"),
        "field_name",
        "text_value",
        "number_value",
        "category",
    )


def _canonical_category() -> Column:
    """Normalise a stored category to the ``category_of`` format, so ``5`` matches ``5.0``."""
    field = col("field_name")
    category = col("category")
    as_decimal = category.try_cast("decimal(38,18)")
    numeric_text = when(
        field == FARE_FIELD, fare_to_string(category.try_cast("double"))
    ).when(
        field.isin(*INTEGER_FIELDS) & (as_decimal % 1 == 0),
        as_decimal.try_cast("bigint").cast("string"),
    )
    return coalesce(numeric_text, category)


class Vocabulary:
    """A category lookup table with tower, field_name, category, idx and any extra columns.

    ``text_of`` converts a field's value to its category string. A null result never matches.
    """

    def __init__(
        self,
        table: DataFrame,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
        text_of: Callable[[str], Column] = category_of,
    ):
        self.table = table.filter(col("idx") >= 0).withColumn(
            "category", _canonical_category()
        )
        self.max_broadcast_bytes = max_broadcast_bytes
        self.text_of = text_of

    @classmethod
    def of_frequent_values(
        cls, df: DataFrame, tower: str, values_per_field: int = DENSE_VALUES_PER_FIELD
    ) -> "Vocabulary":
        """Fit on each field's most frequent non-null values, breaking ties by the lower value."""
        grouped = (
            _unpivot_fields(df, tower, value_text)
            .dropna()
            .groupBy("field_no", "category")
        )
        frequency_window = Window.partitionBy("field_no").orderBy(
            desc("count"), *_value_order()
        )
        index_window = Window.partitionBy("tower").orderBy("field_no", *_value_order())
        table = (
            _with_numeric_values(_with_field_names(grouped.count(), tower))
            .withColumn("place", row_number().over(frequency_window))
            .filter(col("place") <= values_per_field)
            .withColumn("idx", row_number().over(index_window) - 1)
        )
        return cls(checkpoint_reliably(table), text_of=value_text)

    @cached_property
    def _sizes(self) -> list[Row]:
        field_sizes = self.table.groupBy("tower", "field_name").agg(
            count("*").alias("categories"),
            F.sum(octet_length("category")).alias("text_bytes"),
        )
        return sorted(
            field_sizes.collect(), key=lambda size: (size.categories, size.field_name)
        )

    def width(self, tower: str) -> int:
        """Return the length of a tower's one-hot vector."""
        return sum(size.categories for size in self._sizes if size.tower == tower)

    def _wide_fields(self, tower: str, value_bytes: int) -> list[str]:
        """Return the fields that overflow the broadcast limit, filled lowest cardinality first."""
        wide_fields, total_bytes = [], 0
        for size in self._sizes:
            if size.tower == tower:
                total_bytes += size.text_bytes + size.categories * (
                    _BYTES_PER_CATEGORY + value_bytes
                )
                if total_bytes > self.max_broadcast_bytes:
                    wide_fields.append(size.field_name)
        return wide_fields

    def attach(
        self,
        df: DataFrame,
        tower: str,
        output_col: str,
        value: Column,
        combine: Callable[[list[Column]], Column],
        value_bytes: int = 8,
    ) -> DataFrame:
        """Look up ``value`` for each field's category and combine the results into ``output_col``.

        ``combine`` receives one column per field, null for out-of-vocabulary values.
        Low-cardinality fields, which contain the hot keys, share one broadcast table. Each wide
        (high-cardinality) field gets its own skew-safe join. Those joins run first, so the values
        looked up from the broadcast table are never shuffled.
        """
        fields = TOWER_FIELDS[tower]
        wide_fields = self._wide_fields(tower, value_bytes)
        field_no = array_position(lit(list(fields)), col("field_name"))
        lookup_df = self.table.filter(col("tower") == tower).select(
            "field_name",
            concat_ws(":", field_no.cast("string"), "category").alias("_entry"),
            value.alias("_value"),
        )
        broadcast_df = broadcast(
            lookup_df.filter(~col("field_name").isin(wide_fields)).drop("field_name")
        )
        joined_df = df
        match_cols = [f"_match_{field}" for field in fields]
        for field in sorted(fields, key=lambda field: field not in wide_fields):
            position = fields.index(field) + 1
            match_col = f"_match_{field}"
            key_col = f"_entry_{field}"
            key_expr = concat(lit(f"{position}:"), self.text_of(field))
            if field in wide_fields:
                field_df = lookup_df.filter(col("field_name") == field).drop(
                    "field_name"
                )
                joined_df = skew_safe_join(
                    joined_df.withColumn(key_col, key_expr),
                    field_df.toDF(key_col, match_col),
                    [key_col],
                )
            else:
                joined_df = joined_df.join(
                    broadcast_df.toDF(key_col, match_col),
                    key_expr == col(key_col),
                    "left",
                )
        return joined_df.select(
            *df.columns, combine(list(map(col, match_cols))).alias(output_col)
        )

    def categories_in(self, df: DataFrame, tower: str) -> DataFrame:
        """Return the vocabulary rows whose values occur in ``df``."""
        values = _with_field_names(
            _unpivot_fields(df, tower, self.text_of).distinct(), tower
        )
        return self.table.join(values, ["tower", "field_name", "category"], "left_semi")

    def one_hot_encode(self, df: DataFrame, tower: str) -> DataFrame:
        """Add ``indices``, the sorted one-hot indices of each row's in-vocabulary values."""

        def collect_active_indices(indices: list[Column]) -> Column:
            return sort_array(array_compact(array(*indices)))

        return self.attach(df, tower, "indices", col("idx"), collect_active_indices)

    def pad_features(
        self, df: DataFrame, tower: str, width: int | None = None
    ) -> DataFrame:
        """Add ``features``, each row's dense one-hot vector zero-padded to a fixed width."""
        width = DENSE_WIDTHS[tower] if width is None else width
        if width < self.width(tower):
            raise ValueError(
                f"A width of {width} cannot hold {self.width(tower)} categories."
            )
        zero = lit(0).cast("float")
        one = lit(1).cast("float")
        indices = col("indices")

        def build_segment(prev_index: Column, index: Column) -> Column:
            """Return the zeros between two indices, then a 1. A null ``index`` gives the padding."""
            zeros = array_repeat(zero, coalesce(index, lit(width)) - prev_index - 1)
            return concat(zeros, array_repeat(one, index.isNotNull().cast("int")))

        features = flatten(zip_with(array_prepend(indices, -1), indices, build_segment))
        return (
            self.one_hot_encode(df, tower)
            .withColumn("features", features)
            .drop("indices")
        )

    def coverage(self, df: DataFrame, tower: str) -> DataFrame:
        """Count out-of-vocabulary rows and distinct values per field. Empty input gives zeros."""
        counts = (
            _unpivot_fields(df, tower, self.text_of)
            .groupBy("field_no", "category")
            .count()
        )
        is_unknown = isnull("idx")
        category_stats = (
            _with_field_names(counts, tower)
            .join(self.table, ["tower", "field_name", "category"], "left")
            .select(
                "field_name",
                col("count").alias("total_rows"),
                when(is_unknown, col("count")).alias("unknown_rows"),
                when(is_unknown, 1).alias("unknown_values"),
            )
        )
        all_fields = df.sparkSession.range(0, len(TOWER_FIELDS[tower]), 1, 1).toDF(
            "field_no"
        )
        totals = (
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in category_stats.columns[1:]
        )
        return (
            category_stats.unionByName(
                _with_field_names(all_fields, tower), allowMissingColumns=True
            )
            .groupBy("field_name")
            .agg(*totals)
        )
