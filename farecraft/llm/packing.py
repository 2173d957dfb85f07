"""Best-fit packing of documents into training sequences (Ding et al., 2024), with conflicts.

Only documents longer than a sequence are split. Pieces are placed longest first, each in the
fullest bin with enough capacity and no conflict. Pieces are hash-partitioned into shards of roughly
constant size, regardless of source or cluster, and each shard is packed independently.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from farecraft.llm.expressions import (
    NON_SPACE_PATTERN,
    SPACE,
    document_key,
    extract_matches,
    word_count,
)
from farecraft.session import checkpoint_reliably

_BINS_PER_SHARD = 2**24
_SEQUENCE_CHUNK_SIZE = 2**16


@dataclass(frozen=True)
class PackingConstraints:
    """Per-bin constraints, in addition to the limit of one piece per duplicate cluster.

    A bin holds up to ``capacity`` tokens from at most ``max_sources`` sources (None: unlimited).
    Sources paired in ``kept_apart`` never share a bin; a source may be paired with itself.
    """

    capacity: int = 2048
    max_sources: int | None = 4
    kept_apart: Sequence[tuple[str | None, str | None]] = ()

    def __post_init__(self):
        if self.capacity < 1 or (self.max_sources is not None and self.max_sources < 1):
            raise ValueError("A bin needs room for at least one token and one source.")


def pack_best_fit(
    lengths: Sequence[int],
    sources: Sequence,
    clusters: Sequence[int],
    rules: PackingConstraints,
) -> Iterator[tuple[int, int]]:
    """Yield each piece's best-fitting compatible bin and offset. Ties go to the oldest bin.

    Open bins are tuples (remaining capacity, bin id, source bitmap, cluster bitmap) in sorted
    order. The search scans forward from the first bin with enough capacity. Bins that contain the
    current cluster are excluded until the cluster changes, so a long run of duplicates checks each
    of them only once.
    """
    source_bits = {
        source: 1 << bit for bit, source in enumerate(dict.fromkeys(sources))
    }
    repeated_clusters = [
        cluster for cluster, count in Counter(clusters).items() if count > 1
    ]
    cluster_bits = {cluster: 1 << bit for bit, cluster in enumerate(repeated_clusters)}
    conflict_masks = Counter()
    for left, right in rules.kept_apart:
        conflict_masks[left] |= source_bits.get(right, 0)
        conflict_masks[right] |= source_bits.get(left, 0)
    max_sources = rules.max_sources or len(source_bits)

    open_bins = []
    excluded_bins = []
    next_bin_id = 0
    current_cluster = None
    for length, source, cluster in zip(lengths, sources, clusters):
        while excluded_bins and cluster != current_cluster:
            insort(open_bins, excluded_bins.pop())
        source_bit = source_bits[source]
        cluster_bit = cluster_bits.get(cluster, 0)
        current_cluster = cluster
        index = bisect_left(open_bins, (length,))
        while index < len(open_bins):
            _, _, bin_sources, bin_clusters = open_bins[index]
            too_many_sources = (bin_sources | source_bit).bit_count() > max_sources
            if bin_clusters & cluster_bit:
                excluded_bins.append(open_bins.pop(index))
            elif too_many_sources or bin_sources & conflict_masks[source]:
                index += 1
            else:
                break
        else:
            open_bins.append((rules.capacity, next_bin_id, 0, 0))
            next_bin_id += 1
        remaining, bin_id, bin_sources, bin_clusters = open_bins.pop(index)
        yield bin_id, rules.capacity - remaining
        if remaining := remaining - length:
            insort(
                open_bins,
                (
                    remaining,
                    bin_id,
                    bin_sources | source_bit,
                    bin_clusters | cluster_bit,
                ),
            )


def _explode_range(df: DataFrame, count: Column, index_column: str) -> DataFrame:
    """Repeat each row ``count`` times with a 0-based index, in chunks to avoid one large array."""
    chunk_starts = sequence(lit(0), count - 1, lit(_SEQUENCE_CHUNK_SIZE))
    indices = sequence(
        index_column, least(col(index_column) + _SEQUENCE_CHUNK_SIZE, count) - 1
    )
    return df.withColumn(index_column, explode(chunk_starts)).withColumn(
        index_column, explode(indices)
    )


def assign_documents_to_bins(
    docs: DataFrame,
    rules: PackingConstraints = PackingConstraints(),
    *,
    identity: Column,
    size: Column,
    source: Column,
    cluster: Column,
    shard_pieces: int = 8192,
) -> DataFrame:
    """Assign document pieces to bins. Only the four given narrow columns are read and shuffled.

    Returns a row per piece: ``doc_id`` (the ``identity``), ``source``, ``cluster``, ``copy``,
    ``piece``, its ``start`` and ``length`` in the document, and its ``bin_id`` and ``offset``.

    Duplicate rows are all assigned and numbered by ``copy``. Null is treated as a regular source,
    and a document with a null cluster conflicts only with its own copies. A document whose size is
    null or not positive gets one row of length 0 with a null bin. Ties in length are broken by
    hash, so the result does not depend on the order or partitioning of the input.
    """
    metadata_df = docs.select(
        identity.alias("doc_id"),
        source.cast("string").alias("source"),
        cluster.alias("cluster"),
        greatest(size.cast("long"), lit(0)).alias("size"),
    )
    distinct_df = checkpoint_reliably(metadata_df.groupBy(*metadata_df.columns).count())
    piece_count = greatest(ceil(col("size") / rules.capacity), lit(1))
    total_pieces = distinct_df.agg(F.sum(piece_count * col("count"))).first()[0] or 1
    pieces_df = _explode_range(
        _explode_range(distinct_df, col("count"), "copy"), piece_count, "piece"
    )
    start = col("piece") * rules.capacity
    pieces_df = pieces_df.select(
        *("doc_id", "source", "cluster", "copy", "piece"),
        start.alias("start"),
        least(col("size") - start, lit(rules.capacity)).alias("length"),
    )
    row_hash = xxhash64(to_json(struct("*")))
    cluster_key = xxhash64(
        isnull("cluster"), "cluster", when(isnull("cluster"), col("doc_id"))
    )
    shard = pmod(row_hash, math.ceil(total_pieces / shard_pieces))
    sharded_df = pieces_df.withColumns(
        {"lot": row_hash, "clan": cluster_key, "shard": shard}
    )

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("length", "descending"), ("clan", "ascending"), ("lot", "ascending")]
        )
        is_empty = table["length"].to_numpy() == 0
        non_empty = table.slice(0, np.count_nonzero(~is_empty))
        assignments = pack_best_fit(
            *(non_empty[name].to_pylist() for name in ("length", "source", "clan")),
            rules,
        )
        positions = np.zeros((len(table), 2), np.int64)
        positions[~is_empty] = np.fromiter(assignments, (np.int64, 2))
        bin_ids = table["shard"].to_numpy() * _BINS_PER_SHARD + positions[:, 0]
        table = table.append_column("bin_id", pa.array(bin_ids, mask=is_empty))
        return table.append_column("offset", pa.array(positions[:, 1], mask=is_empty))

    null_long = lit(None).cast("long")
    schema = sharded_df.withColumns({"bin_id": null_long, "offset": null_long}).schema
    return (
        sharded_df.groupBy("shard")
        .applyInArrow(pack_shard, schema)
        .drop("lot", "clan", "shard")
    )


def pack_sequences(
    docs: DataFrame,
    rules: PackingConstraints = PackingConstraints(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
    cluster: str | None = None,
    separator: str = "\n\n",
) -> DataFrame:
    """Pack texts into sequences by word count, returning a row per bin with its ``text``.

    ``doc_ids``, ``sources`` and ``lengths`` describe the pieces in order, and ``n_words`` is their
    total. Without a ``cluster`` column, identical texts form the clusters, so copies of a document
    from different epochs never share a bin. Texts without words are dropped. See
    ``assign_documents_to_bins`` for the assignment rules.
    """
    doc_key = document_key(id_column, text)
    assignments_df = assign_documents_to_bins(
        docs,
        rules,
        identity=doc_key,
        size=word_count(text),
        source=col(source),
        cluster=col(cluster) if cluster else xxhash64(text),
    )
    piece_pattern = f"{NON_SPACE_PATTERN}++(?:{SPACE}++{NON_SPACE_PATTERN}++){{0,{rules.capacity - 1}}}+"
    piece_texts_df = (
        docs.select(
            doc_key.alias("doc_id"),
            extract_matches(text, piece_pattern).alias("pieces"),
        )
        .select("doc_id", posexplode_outer("pieces").alias("piece", "text"))
        .withColumn("piece", col("piece").cast("long"))
        .dropDuplicates(["doc_id", "piece"])
    )
    piece_struct = struct("offset", col("doc_id.id"), "source", "length", "text")
    return (
        assignments_df.join(piece_texts_df, ["doc_id", "piece"])
        .groupBy("bin_id")
        .agg(
            F.sum("length").alias("n_words"),
            sort_array(collect_list(piece_struct)).alias("held"),
        )
        .select(
            "bin_id",
            "n_words",
            col("held.id").alias("doc_ids"),
            col("held.source").alias("sources"),
            col("held.length").alias("lengths"),
            array_join("held.text", separator).alias("text"),
        )
    )
