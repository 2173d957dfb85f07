"""Near-duplicate detection using SimHash (Charikar, 2002) and exact, tiled Hamming distance search.

Distinct fingerprints are sorted by popcount and split into tiles. Each pair of tiles is compared
exhaustively using XOR and popcount, unless their popcounts differ by more than the radius.

To keep the work proportional to corpus size, fingerprints are first hashed into buckets of roughly
constant size under several bit masks, so that any two within the radius share a bucket. Oversized
buckets are split into chunks (*slabs*), and slab pairs are distributed across tasks. Neither step
introduces false negatives.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from farecraft.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    merged,
    to_star_edges,
)
from farecraft.llm.expressions import document_key
from farecraft.llm.frames import attach, deduplicate_by_key, unique_column_name
from farecraft.llm.text_batches import make_text_udf, to_utf8_bytes
from farecraft.operators.skew import skew_safe_join
from farecraft.session import checkpoint_reliably

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
HAMMING_RADIUS = 4

_TILE_ROWS = 256
_SHINGLES_PER_BATCH = 2**15


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's 64-bit SimHash as a long: the bitwise majority of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than a
    shingle is treated as a single shingle; a null text, or one without words, hashes to zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return make_text_udf(fingerprint_batch, "long")(to_utf8_bytes(text))


def build_bucket_masks(radius: int, num_buckets: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``radius`` match under at least one.

    The masks are wide enough to fill ``num_buckets``. Since ``radius`` differing bits affect at
    most ``radius`` blocks of bits, there is one mask for each way of omitting that many blocks.
    """
    num_blocks = max(radius, 1)
    while (
        num_blocks < FINGERPRINT_BITS
        and 2 ** ((num_blocks - radius) * (FINGERPRINT_BITS // num_blocks))
        < num_buckets
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_candidate_slab_pairs(
    distinct: DataFrame, radius: int, slab_rows: int
) -> DataFrame:
    """Return pairs of slabs, as arrays, that share a bucket and have popcounts within the radius.

    ``right`` is null when a slab is paired with itself. Buckets are sized to fill half a slab.
    """
    num_buckets = max(1, math.ceil(2 * distinct.count() / slab_rows))
    bucket_ids = [
        pmod(xxhash64(col("node").bitwiseAND(mask)), num_buckets)
        + mask_index * num_buckets
        for mask_index, mask in enumerate(build_bucket_masks(radius, num_buckets))
    ]
    bucketed = distinct.select(
        "node",
        bit_count("node").alias("ones"),
        explode(array(*bucket_ids)).alias("bucket"),
    )

    def cumulative_count(popcount_offset: int) -> Column:
        window = Window.partitionBy("bucket").orderBy("ones")
        running_total = F.sum("count").over(
            window.rangeBetween(Window.unboundedPreceding, popcount_offset)
        )
        return coalesce(running_total, lit(0))

    layout = bucketed.groupBy("bucket", "ones").count()
    layout = layout.withColumns(
        {
            "before": cumulative_count(-1),
            "lowest": floor(cumulative_count(-radius - 1) / slab_rows),
            "highest": floor((cumulative_count(radius) - 1) / slab_rows),
        }
    )
    slab_id = floor(
        (col("before") + pmod(xxhash64("node", "bucket"), "count")) / slab_rows
    )
    slabs = checkpoint_reliably(
        skew_safe_join(bucketed, layout, ["bucket", "ones"], "inner")
        .groupBy("bucket", slab_id.alias("slab"))
        .agg(
            collect_list("node").alias("nodes"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )
    left = slabs.select("bucket", "slab", explode(sequence("slab", "highest")), "nodes")
    right = slabs.select("bucket", explode(sequence("lowest", "slab")), "slab", "nodes")
    join_keys = ["bucket", "lower", "upper"]
    upper_slabs = right.toDF(*join_keys, "right").filter("lower < upper").hint("merge")
    return (
        left.toDF(*join_keys, "left")
        .join(upper_slabs, join_keys, "left")
        .select("left", "right")
    )


def _tiles(
    popcounts: np.ndarray, start: int, stop: int
) -> list[tuple[slice, int, int]]:
    """Split a range of sorted popcounts into (slice, min popcount, max popcount) tiles."""
    tiles = [
        slice(offset, min(offset + _TILE_ROWS, stop))
        for offset in range(start, stop, _TILE_ROWS)
    ]
    return [
        (tile, int(popcounts[tile.start]), int(popcounts[tile.stop - 1]))
        for tile in tiles
    ]


def _compare_slabs(slabs: list[np.ndarray], radius: int) -> pa.RecordBatch:
    """Return the edges within one slab or between two, reduced to at most one per fingerprint."""
    fingerprints = np.concatenate(
        [slab[np.argsort(np.bitwise_count(slab))] for slab in slabs]
    )
    popcounts = np.bitwise_count(fingerprints)
    roots = np.arange(len(fingerprints))
    right_tiles = _tiles(
        popcounts, len(fingerprints) - len(slabs[-1]), len(fingerprints)
    )
    for left, left_min, left_max in _tiles(popcounts, 0, len(slabs[0])):
        for right, right_min, right_max in right_tiles:
            if (
                right.start < left.start
                or max(right_min - left_max, left_min - right_max) > radius
            ):
                continue
            within_radius = (
                np.bitwise_count(fingerprints[left, None] ^ fingerprints[right])
                <= radius
            )
            rows, columns = np.divmod(
                np.flatnonzero(within_radius), within_radius.shape[1]
            )
            roots = merged(roots, rows + left.start, columns + right.start)
    return to_star_edges(np.stack([fingerprints, fingerprints[roots]]).view(np.int64))


def _generate_edges(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(batch["left"], batch["right"]):
            slabs = [
                slab.values.to_numpy().view(np.uint64) for slab in pair if slab.is_valid
            ]
            yield _compare_slabs(slabs, radius)


def _cluster_fingerprints(
    fingerprints: DataFrame, member_id: Column, radius: int, slab_rows: int
) -> DataFrame:
    """Cluster the distinct fingerprints into connected components.

    Returns each fingerprint as ``node``, with its minimum ``member_id`` as ``first`` and its
    component's ``root``.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"The radius must be from 0 to {FINGERPRINT_BITS - 1}.")
    distinct = checkpoint_reliably(
        fingerprints.groupBy("fingerprint").agg(F.min(member_id)).toDF("node", "first")
    )
    pairs = _build_candidate_slab_pairs(distinct, radius, slab_rows)
    parents = connected_components(
        pairs.mapInArrow(partial(_generate_edges, radius=radius), EDGE_SCHEMA)
    )
    root = coalesce("parent", "node").alias("root")
    return distinct.join(parents, "node", "left").select("node", "first", root)


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    slab_rows: int = 8192,
) -> DataFrame:
    """Replace the text column with ``fingerprint`` and ``component_id`` columns.

    Fingerprints are connected if they differ in at most ``radius`` bits, and ``component_id`` is
    the smallest ID in the connected component. Null and empty texts are grouped like any other, and
    duplicate rows are preserved. Rows with a null ID are also assigned to their group;
    ``component_id`` is null only if every ID in the group is null.
    """
    fingerprints = docs.withColumn(
        "fingerprint", fingerprint(text, shingle_words)
    ).drop(text)
    fingerprints = checkpoint_reliably(fingerprints)
    clusters = _cluster_fingerprints(fingerprints, col(id_column), radius, slab_rows)
    component_ids = clusters.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = skew_safe_join(clusters, component_ids, ["root"]).select(
        col("node").alias("key"), "component_id"
    )
    return attach(fingerprints, col("fingerprint"), groups)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    slab_rows: int = 8192,
) -> DataFrame:
    """Keep exactly one unmodified row per group, as defined by ``find_near_duplicate_groups``.

    The row with the smallest ID is kept, with nulls sorted last. Ties are broken by the remaining
    columns, so the result is deterministic.
    """
    key = document_key(id_column, text)
    key_column = unique_column_name(docs, "_key")
    fingerprints = docs.select(
        key.alias("key"), fingerprint(text, shingle_words).alias("fingerprint")
    )
    clusters = _cluster_fingerprints(
        checkpoint_reliably(fingerprints),
        struct(isnull("key.id"), "key"),
        radius,
        slab_rows,
    )
    canonical_keys = (
        clusters.groupBy("root")
        .agg(F.min("first")["key"].alias(key_column))
        .drop("root")
    )
    tiebreak_columns = [
        f"`{column.replace('`', '``')}`" for column in docs.drop(text).columns
    ]
    deduplicated = deduplicate_by_key(
        docs.withColumn(key_column, key), key_column, to_json(struct(*tiebreak_columns))
    )
    return deduplicated.join(canonical_keys, key_column, "left_semi").drop(key_column)
