"""Skew-safe joins, row numbering, running aggregates and medians.

The standard approaches (a window partitioned by key, ``percentile``, a join against an aggregate)
send all rows for a key to one task. These helpers give the same results while spreading a hot key
across many tasks, so they scale even when one key holds a third of all rows.
"""

from collections import Counter
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    conv,
    desc,
    explode,
    floor,
    getbit,
    isnotnull,
    lit,
    log1p,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    substring,
    to_json,
    xxhash64,
)

from farecraft.session import checkpoint_reliably

# Upper bound on broadcast size. Operators fall back to a regular join for anything larger.
MAX_BROADCAST_BYTES = 128 * 2**20

_BYTES_PER_HASH = 64
_BYTES_PER_BITMAP = 4096
_BANDS_PER_E_FOLD = 256


def _key_hash(*keys: str) -> Column:
    """Hash ``keys`` into a leading sort key.

    It leaves grouping unchanged but lets Spark's sort skip most string comparisons.
    """
    return xxhash64(*keys).alias("_key_hash")


def skew_safe_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts``, which may have hot keys, to a ``lookup`` of any size with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small, and otherwise splits skewed
    partitions across tasks. However, it only splits shuffles introduced for the join itself, which
    is not the case when the lookup is an aggregate on the same keys. Adding the key hash to the
    join keys forces a dedicated shuffle on both sides.
    """
    facts, lookup = (df.select("*", _key_hash(*keys)) for df in (facts, lookup))
    return facts.join(lookup, ["_key_hash", *keys], how).drop("_key_hash")


def null_safe_anti_join(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows with no match in ``existing_df`` on ``keys``, treating nulls as equal."""
    key_struct = struct(*keys)
    return skew_safe_join(
        df.withColumn("_identity", key_struct),
        existing_df.select(key_struct.alias("_identity")),
        ["_identity"],
        "left_anti",
    ).drop("_identity")


def prefilter_by_key_hash(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    incoming_count: int,
    keys: Sequence[str],
) -> DataFrame:
    """Drop nearly all existing rows whose ``keys`` are not in ``incoming_df``, without a shuffle.

    This broadcasts one hash per incoming row, so nothing is dropped if ``incoming_count`` is too
    high for a broadcast.
    """
    if incoming_count * _BYTES_PER_HASH > MAX_BROADCAST_BYTES:
        return existing_df
    key_hashes = broadcast(incoming_df.select(_key_hash(*keys)))
    return existing_df.join(
        key_hashes, xxhash64(*keys) == col("_key_hash"), "left_semi"
    )


def filter_by_row_bitmap(
    scan_df: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows of a Parquet scan that are kept by ``filter_fn``, which may use joins.

    Only row positions pass through the shuffles in ``filter_fn``. The result is a bitmap with one
    bit per row, used to filter later scans. If the bitmap is too large to broadcast, the filtered
    rows are checkpointed instead.
    """
    row_number = col("_metadata.row_index") + 1
    indexed_df = scan_df.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        bitmap_bucket_number(row_number).alias("_bucket"),
        bitmap_bit_position(row_number).alias("_bit"),
    )
    buckets = filter_fn(indexed_df).groupBy("_file", "_bucket")
    bitmaps = checkpoint_reliably(
        buckets.agg(bitmap_construct_agg("_bit").alias("_bits"))
    )
    byte = conv(F.hex(substring("_bits", (col("_bit") / 8).cast("int") + 1, 1)), 16, 10)
    is_bit_set = getbit(byte.cast("int"), (col("_bit") % 8).cast("int")) == 1
    can_broadcast = bitmaps.count() * _BYTES_PER_BITMAP <= MAX_BROADCAST_BYTES
    joined_df = indexed_df.join(
        broadcast(bitmaps) if can_broadcast else bitmaps, ["_file", "_bucket"]
    )
    filtered_df = joined_df.filter(is_bit_set).select(*scan_df.columns)
    return filtered_df if can_broadcast else checkpoint_reliably(filtered_df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if it fits the session's broadcast threshold.

    AQE would make the same choice, but only after shuffling the other side of the join.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    df = checkpoint_reliably(df)
    row_bytes = octet_length(to_json(struct("*")))
    return (
        broadcast(df) if (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold else df
    )


def split_evenly(df: DataFrame, id_column: str, num_splits: int) -> list[DataFrame]:
    """Split ``df`` by id hash into roughly equal parts, with each row in exactly one part."""
    split_id = pmod(xxhash64(id_column), num_splits)
    return [df.filter(split_id == i) for i in range(num_splits)]


def first_per_group(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return each group's first row in ascending ``order``. Each task emits one row per group."""
    value_cols = [name for name in df.columns if name not in keys]
    first_row = min_by(struct(*value_cols), struct(*order))
    grouped = df.groupBy(_key_hash(*keys), *keys)
    return grouped.agg(first_row.alias("_first")).select(*keys, "_first.*")


def assign_row_ids(
    df: DataFrame,
    order: Sequence[Column | str],
    within: str | None = None,
    name: str = "row_id",
) -> DataFrame:
    """Assign consecutive ids from 0. ``order`` must be a total order for deterministic ids.

    Rows are range partitioned, sorted and numbered within each partition; only per-partition
    summaries are collected to compute the offsets. Numbering restarts for each value of ``within``,
    which must be a low-cardinality, non-null column.
    """
    group_cols = [within] if within else []
    sorted_df = checkpoint_reliably(
        df.repartitionByRange(*group_cols, *order)
        .sortWithinPartitions(*group_cols, *order)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range", *group_cols)
        .agg(F.min("_place").alias("first"), F.count("*").alias("size"))
        .toArrow()
        .sort_by("first")
    )
    next_ids, offsets = Counter(), []
    for partition in partition_stats.to_pylist():
        offsets.append(next_ids[partition.get(within)] - partition["first"])
        next_ids[partition.get(within)] += partition["size"]
    offsets_table = partition_stats.select(["_range", *group_cols]).append_column(
        "_shift", pa.array(offsets, pa.int64())
    )
    offsets_df = broadcast(df.sparkSession.createDataFrame(offsets_table))
    joined_df = sorted_df.join(offsets_df, ["_range", *group_cols])
    return joined_df.select((col("_place") + col("_shift")).alias(name), *df.columns)


def value_bucket(value: Column | str) -> Column:
    """Map a non-negative value to a monotonic log-scale bucket, each about 0.4% wide."""
    return floor(log1p(value) * _BANDS_PER_E_FOLD)


def preceding_rows_window(
    keys: Sequence[Column | str], *order: Column | str
) -> WindowSpec:
    """Return a window over all preceding rows in the partition, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_best(
    df: DataFrame,
    name: str,
    agg_fn: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    band: Column,
) -> DataFrame:
    """Add the running ``agg_fn`` (``F.min`` or ``F.max``) of ``value`` over a key's preceding rows.

    ``band`` splits ``order`` into consecutive buckets, such as the hours of a timestamp. A window
    partition holds only one band's rows, plus one carry-over row aggregating all earlier bands.
    """
    banded_df = df.withColumns({"_band": band, "_value": value, "_carried": lit(False)})
    band_keys = [_key_hash(*keys, "_band"), *keys, "_band"]
    prior_bands_window = preceding_rows_window([_key_hash(*keys), *keys], "_band")
    carry_over_df = (
        banded_df.groupBy(*band_keys)
        .agg(agg_fn("_value").alias("_value"))
        .select(
            *keys, "_band", agg_fn("_value").over(prior_bands_window).alias("_value")
        )
        .filter(isnotnull("_value"))
        .withColumn("_carried", lit(True))
    )
    band_window = preceding_rows_window(band_keys, desc("_carried"), *order)
    return (
        banded_df.unionByName(carry_over_df, allowMissingColumns=True)
        .withColumn(name, agg_fn("_value").over(band_window))
        .filter(~col("_carried"))
        .select(*df.columns, name)
    )


def exact_medians(
    value_counts: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Compute the exact median of a non-negative ``value`` for each key.

    ``value_counts`` holds the keys, the value and its frequency as ``count``. Totals per band
    locate the median, so only the bands containing it are sorted by value. For an even total, the
    two middle values are averaged.
    """
    count = col("count")
    preceding_count = col("_before")
    total = col("_total")
    # The zero-based median positions are (total - 1) // 2 and total // 2.
    contains_median = (2 * preceding_count <= total) & (
        2 * (preceding_count + count) >= total
    )
    banded_df = value_counts.select(
        *keys, value, count, value_bucket(value).alias("_band")
    )
    median_bands = (
        banded_df.groupBy(*keys, "_band")
        .agg(F.sum(count).alias("count"))
        .withColumn(
            "_before",
            coalesce(F.sum(count).over(preceding_rows_window(keys, "_band")), lit(0)),
        )
        .withColumn("_total", F.sum(count).over(Window.partitionBy(*keys)))
        .filter(contains_median)
        .drop("count")
    )
    preceding_in_band = coalesce(
        F.sum(count).over(preceding_rows_window([*keys, "_band"], value)), lit(0)
    )
    return (
        banded_df.join(median_bands, [*keys, "_band"])
        .withColumn("_before", preceding_count + preceding_in_band)
        .filter(contains_median)
        .groupBy(*keys)
        .agg((F.min(value) / 2 + F.max(value) / 2).alias(name))
    )


def build_tile_pairs(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 1024
) -> DataFrame:
    """Collect each key's left and right rows into paired array columns ``left`` and ``right``.

    Use this when a matrix product is more efficient than one row per pair. A side with more than
    about ``tile_rows`` distinct rows for a key is split into tiles. Each left tile is paired with
    each right tile exactly once, and the pairs are distributed across all tasks. Keys missing from
    either side are dropped.
    """
    sides = {"left": checkpoint_reliably(left), "right": checkpoint_reliably(right)}
    left_tile_counts, right_tile_counts = (
        df.groupBy(*keys).agg(ceil(F.count("*") / tile_rows).alias(f"_{side}_tiles"))
        for side, df in sides.items()
    )
    tile_counts = left_tile_counts.join(right_tile_counts, list(keys))

    def build_tiles(side: str, other_side: str) -> DataFrame:
        value_cols = [name for name in sides[side].columns if name not in keys]
        tile_id = pmod(xxhash64(*value_cols), f"_{side}_tiles").alias(f"_{side}_tile")
        other_tile_ids = sequence(lit(0), col(f"_{other_side}_tiles") - 1)
        return (
            skew_safe_join(sides[side], tile_counts, keys, "inner")
            .groupBy(*keys, tile_id, f"_{other_side}_tiles")
            .agg(collect_list(struct(*value_cols)).alias(side))
            .select(
                *keys,
                f"_{side}_tile",
                side,
                explode(other_tile_ids).alias(f"_{other_side}_tile"),
            )
        )

    tile_pairs = build_tiles("left", "right").join(
        build_tiles("right", "left").hint("merge"), [*keys, "_left_tile", "_right_tile"]
    )
    return tile_pairs.select(*keys, "left", "right")
