"""Cosine nearest-neighbour search using randomly rotated binary quantization (Gao and Long, 2024).

Each unit vector's residual from the centroid is randomly rotated and quantized to its sign bits.
With three scalar factors, those bits give an unbiased estimate of any inner product and an error
bound. A candidate is reranked exactly only if its upper bound could place it in the top k.

Each task holds one block of queries in memory, streams one index shard (a "slab") in tiles, and
emits only the top k per query. Pruning gets more effective as those results improve. Queries and
indexed vectors are hash-partitioned by id, so duplicate vectors do not cause skew.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from farecraft.functions.batches import to_list_array, to_matrix
from farecraft.llm.expressions import bind_once
from farecraft.llm.frames import collect_bounded, create_literal_df
from farecraft.session import checkpoint_reliably

MAX_DIMENSIONALITIES = 1024

_MIN_CODE_BITS = 128
_BLOCK_BYTES = 2**26
_BLOCKS_PER_SLAB = 4
_TILE_ROWS = 2**10
_MAX_SCORES_PER_BATCH = 2**18
_ROUNDING_TOLERANCE = 1e-5
_CODE_SCHEMA = "code array<tinyint>, scale float, slack float, shift float"


@dataclass(frozen=True)
class BinaryQuantizedIndex:
    """Quantized vectors (``rows``), with the centroid and row count for each dimensionality."""

    rows: DataFrame
    centres: Mapping[int, np.ndarray]
    counts: Mapping[int, int]
    seed: int


def select_valid_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    """Select finite, non-zero vectors and deduplicate by ``id``, keeping the minimum ``vector``."""
    values = col("vector")
    is_finite = forall(values, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return (
        df.select(col(id_column).cast("long").alias("id"), col(vector).alias("vector"))
        .filter(isnotnull("id") & is_finite & exists(values, lambda x: x != 0))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors, scaled losslessly so squaring cannot overflow, and their norms."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return a random orthonormal projection with one output dimension per code bit."""
    num_bits = max(_MIN_CODE_BITS, 64 * math.ceil(dimensions / 64))
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((num_bits, dimensions))
    )
    return (q * np.sign(np.diag(r))).T


def _quantize_batch(
    batch: pa.RecordBatch, centroid: np.ndarray, rotation: np.ndarray
) -> pa.RecordBatch:
    """Append the packed sign bits and their scalar correction factors.

    For a query's rotated residual q, the cosine is about ``scale`` * (signs . q) + ``shift`` plus a
    query-only term, with a standard error of at most ``slack`` * |q|.
    """
    vectors, norms = _rescale_vectors(to_matrix(batch["vector"]))
    residuals = vectors / norms[:, None] - centroid
    rotated = residuals @ rotation
    num_bits = rotation.shape[1]
    squared_norms = (rotated * rotated).sum(axis=1)
    scale = squared_norms / np.maximum(np.abs(rotated).sum(axis=1), 1e-300)
    error_factor = np.sqrt(
        np.maximum(num_bits * scale**2 - squared_norms, 0) / (num_bits - 1)
    )
    batch = batch.append_column(
        "code", to_list_array(np.packbits(rotated > 0, axis=1).view(np.int8))
    )
    for name, values in {
        "scale": scale,
        "slack": error_factor,
        "shift": residuals @ centroid,
    }.items():
        batch = batch.append_column(name, pa.array(values.astype(np.float32)))
    return batch


def _l2_normalize(vector: Column) -> Column:
    def divide(values: Column, by: Column) -> Column:
        return bind_once(by, lambda divisor: transform(values, lambda x: x / divisor))

    def l2_norm(values: Column) -> Column:
        return sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + x * x))

    scaled = divide(vector, array_max(transform(vector, lambda x: F.abs(x))))
    return bind_once(scaled, lambda values: divide(values, l2_norm(values)))


def build_index(
    df: DataFrame,
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
    seed: int = 0,
) -> BinaryQuantizedIndex:
    """Build a binary-quantized index of all valid vectors.

    Rows with a null id are dropped, as are vectors that are null, empty or zero or that contain a
    null or non-finite value. Rows are deduplicated by id. Vectors of each dimensionality are
    indexed separately.
    """
    vectors_df = checkpoint_reliably(select_valid_vectors(df, id_column, vector))
    means = (
        vectors_df.select(
            size("vector").alias("length"), posexplode(_l2_normalize(col("vector")))
        )
        .groupBy("length", "pos")
        .agg(F.count("*").alias("rows"), F.round(avg("col"), 4).alias("mean"))
        .groupBy("length", "rows")
        .agg(sort_array(collect_list(struct("pos", "mean")))["mean"])
    )
    means = collect_bounded(means, MAX_DIMENSIONALITIES, "lengths of vector")
    centres = {dim: np.array(mean) for dim, _, mean in means}

    def quantize_partition(batches):
        rotations = {}
        for batch in batches:
            dims = pc.list_value_length(batch["vector"])
            for dim in pc.unique(dims).to_pylist():
                if dim not in rotations:
                    rotations[dim] = _random_rotation(dim, seed)
                dim_batch = batch.filter(pc.equal(dims, dim))
                yield _quantize_batch(dim_batch, centres[dim], rotations[dim])

    quantized_df = vectors_df.mapInArrow(
        quantize_partition,
        f"id long, vector {dict(vectors_df.dtypes)['vector']}, {_CODE_SCHEMA}",
    )
    return BinaryQuantizedIndex(
        quantized_df, centres, {dim: count for dim, count, _ in means}, seed
    )


def _top_k_per_group(
    groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's top ``k`` scores in order, breaking ties by smaller id."""
    order = np.lexsort((ids, -scores, groups))
    return order[
        np.arange(len(order)) - np.searchsorted(groups[order], groups[order]) < k
    ]


class _IndexTile:
    """A tile of indexed vectors, unpacked for scoring.

    Identical vectors tie, so only the ``k + 1`` with the smallest ids can be in any query's top k.
    """

    def __init__(self, table: pa.Table, k: int):
        matrix = to_matrix(table["vector"])
        group_ids = np.unique(
            matrix.view(f"V{matrix[0].nbytes}").ravel(), return_inverse=True
        )[1]
        table = table.take(
            _top_k_per_group(
                group_ids, np.zeros(len(table)), table["id"].to_numpy(), k + 1
            )
        )
        self.vectors, self.norms = _rescale_vectors(to_matrix(table["vector"]))
        bits = np.unpackbits(to_matrix(table["code"]).view(np.uint8), axis=1)
        self.signs = bits * np.float32(2) - 1
        self.ids, self.scale, self.slack, self.shift = (
            table[name].to_numpy() for name in ("id", "scale", "slack", "shift")
        )


class _TopKSearch:
    """The running top ``k`` ``scores`` and neighbour ids (``found``) for a block of queries."""

    def __init__(
        self,
        queries: pa.Table,
        centres: Mapping[int, np.ndarray],
        seed: int,
        k: int,
        confidence: float,
    ):
        self.k, self.ids = k, queries["id"].to_numpy()
        self.vectors, self.norms = _rescale_vectors(to_matrix(queries["vector"]))
        unit_vectors = self.vectors / self.norms[:, None]
        centroid = centres[self.vectors.shape[1]]
        self.rotated = (
            (unit_vectors - centroid) @ _random_rotation(len(centroid), seed)
        ).astype(np.float32)
        self.reach = np.float32(confidence) * np.linalg.norm(self.rotated, axis=1)
        self.own_terms = unit_vectors @ centroid
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.zeros((len(queries), k), np.int64)

    def scan(self, table: pa.Table) -> None:
        """Rerank the indexed rows whose upper bound reaches a query's ``k``-th best score."""
        tile = _IndexTile(table, self.k)
        num_chunks = min(
            len(self.ids), 1 + len(self.ids) * len(tile.ids) // _MAX_SCORES_PER_BATCH
        )
        for chunk in np.array_split(np.arange(len(self.ids)), num_chunks):
            estimates = (self.rotated[chunk] @ tile.signs.T) * tile.scale + tile.shift
            unscored = self.ids[chunk, None] != tile.ids
            if np.isneginf(self.scores[chunk, -1]).any():
                # Score the top candidates exactly to initialize the pruning threshold.
                num_probes = min(4 * self.k + 1, len(tile.ids))
                probe_mask = (
                    estimates
                    >= np.partition(estimates, -num_probes, axis=1)[:, [-num_probes]]
                )
                self._rerank(chunk, tile, unscored & probe_mask)
                unscored &= ~probe_mask
            threshold = (
                self.scores[chunk, -1] - self.own_terms[chunk] - _ROUNDING_TOLERANCE
            )
            upper_bounds = estimates + self.reach[chunk, None] * tile.slack
            self._rerank(
                chunk,
                tile,
                unscored & (upper_bounds >= threshold.astype(np.float32)[:, None]),
            )

    def results(self) -> pa.RecordBatch:
        has_result = np.isfinite(self.scores)
        columns = (
            self.ids[has_result.nonzero()[0]],
            self.found[has_result],
            self.scores[has_result],
        )
        return pa.record_batch(list(columns), ["query_id", "vec_id", "score"])

    def _rerank(self, chunk: np.ndarray, tile: _IndexTile, mask: np.ndarray) -> None:
        """Compute exact cosines for the (query, vector) pairs in ``mask`` and update the top k."""
        rows, columns = np.divmod(np.flatnonzero(mask), len(tile.ids))
        rows, num_splits = (
            chunk[rows],
            1 + len(rows) * tile.vectors.shape[1] // _MAX_SCORES_PER_BATCH,
        )
        pairs = zip(
            np.array_split(rows, num_splits), np.array_split(columns, num_splits)
        )
        dot_products = [
            (self.vectors[i] * tile.vectors[j]).sum(axis=1) for i, j in pairs
        ]
        cosines = np.concatenate(dot_products) / (
            self.norms[rows] * tile.norms[columns]
        )
        meets_threshold = cosines >= self.scores[rows, -1]
        scores = np.append(self.scores[chunk], cosines[meets_threshold])
        ids = np.append(self.found[chunk], tile.ids[columns[meets_threshold]])
        top_k = _top_k_per_group(
            np.append(chunk.repeat(self.k), rows[meets_threshold]), scores, ids, self.k
        )
        top_k = top_k.reshape(len(chunk), self.k)
        self.scores[chunk], self.found[chunk] = scores[top_k], ids[top_k]


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield rows in fixed-size tiles, so that results do not depend on Spark's batch boundaries."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        aligned_end = len(table) - len(table) % _TILE_ROWS
        yield from (
            table.slice(offset, _TILE_ROWS)
            for offset in range(0, aligned_end, _TILE_ROWS)
        )
        buffered = [
            remainder
            for remainder in table.slice(aligned_end).to_batches()
            if len(remainder)
        ]
    if buffered:
        yield pa.Table.from_batches(buffered)


def _search_partition(
    batches: Iterator[pa.RecordBatch], start: Callable[[pa.Table], _TopKSearch]
) -> Iterator[pa.RecordBatch]:
    """Search one partition, in which query rows (null ``code``) must precede the index rows."""
    query_batches, index_batches = [], ()
    for batch in batches:
        query_batches.append(batch.slice(0, num_queries := batch["code"].null_count))
        if num_queries < len(batch):
            index_batches = chain([batch.slice(num_queries)], batches)
            break
    search = (
        start(pa.Table.from_batches(query_batches))
        if any(map(len, query_batches))
        else None
    )
    for tile in _iter_tiles(index_batches):
        if search:
            search.scan(tile)
    if search:
        yield search.results()


def _plan_task_grids(
    query_counts: Mapping[int, int], index_counts: Mapping[int, int], block_bytes: int
) -> list[dict]:
    """Plan a ``blocks`` x ``slabs`` task grid per dimensionality, with task ids from ``first``.

    Slab size grows with the square root of the index size, so that a small index is spread over
    several tasks and a large one needs little query replication.
    """
    grids, num_tasks = [], 0
    for dim in sorted(query_counts.keys() & index_counts.keys()):
        block_rows = max(1, block_bytes // (8 * dim + 64))
        slab_rows = min(
            32 * math.sqrt(index_counts[dim]), _BLOCKS_PER_SLAB * block_rows
        )
        num_blocks = math.ceil(query_counts[dim] / block_rows)
        num_slabs = math.ceil(index_counts[dim] / slab_rows)
        grids.append(
            {
                "length": dim,
                "blocks": num_blocks,
                "slabs": num_slabs,
                "first": num_tasks,
            }
        )
        num_tasks += num_blocks * num_slabs
    return grids


def find_nearest_neighbours(
    index: BinaryQuantizedIndex,
    queries: DataFrame,
    k: int = 5,
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
    confidence: float = 2.5,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query: (query_id, rank, vec_id, score).

    The score is the exact cosine in double precision, and ties go to the smaller id. A query is
    compared with every indexed vector of the same dimensionality except the one with its own id.
    Queries are filtered and deduplicated as in ``build_index``. Error bounds are ``confidence``
    standard errors wide; higher values improve recall. Each task holds about ``block_bytes`` of
    queries, and the index is shuffled once per query block.
    """
    if k < 1:
        raise ValueError("Ask for at least one neighbour.")
    queries_df = checkpoint_reliably(select_valid_vectors(queries, id_column, vector))
    dim_counts_df = queries_df.groupBy(size("vector")).count()
    query_counts = dict(
        collect_bounded(dim_counts_df, MAX_DIMENSIONALITIES, "lengths of vector")
    )
    grids = _plan_task_grids(query_counts, index.counts, block_bytes)
    grid_schema = "length int, blocks int, slabs int, first int"
    grids_df = broadcast(create_literal_df(queries_df.sparkSession, grids, grid_schema))

    def assign_tasks(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        return (
            df.join(grids_df, size("vector") == col("length"))
            .withColumn(hash_axis, pmod(F.hash("id"), f"{hash_axis}s"))
            .withColumn(
                replica_axis, explode(sequence(lit(0), col(f"{replica_axis}s") - 1))
            )
            .select(expr("first + block * slabs + slab").alias("task"), *df.columns)
        )

    search_factory = partial(
        _TopKSearch, centres=index.centres, seed=index.seed, k=k, confidence=confidence
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        assign_tasks(index.rows, "slab", "block")
        .unionByName(
            assign_tasks(queries_df, "block", "slab"), allowMissingColumns=True
        )
        .repartitionById(
            sum(grid["blocks"] * grid["slabs"] for grid in grids) or 1, "task"
        )
        .sortWithinPartitions(
            when(isnotnull("code"), col("id")).asc_nulls_first(), "id"
        )
        .mapInArrow(
            partial(_search_partition, start=search_factory),
            "query_id long, vec_id long, score double",
        )
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )
