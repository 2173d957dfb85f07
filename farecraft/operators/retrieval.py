"""Exact and approximate top-k offer retrieval for each user."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, explode, expr, lit, row_number

from farecraft.functions import batches, vectors
from farecraft.functions.cells import IvfCells
from farecraft.functions.draws import random_double
from farecraft.operators.fares import cheapest_fare
from farecraft.operators.features import FLIGHT, build_offer_features
from farecraft.operators.history import find_most_frequent_routes
from farecraft.operators.model import TwoTowerModel
from farecraft.operators.offers import filter_priced_offers
from farecraft.operators.skew import (
    MAX_BROADCAST_BYTES,
    skew_safe_join,
    build_tile_pairs,
)
from farecraft.schemas import ROUTE
from farecraft.session import checkpoint_reliably

_MATCH_SCHEMA = "user_id bigint, itinerary_id bigint, score double"
_CELLS_PER_SQRT_ROWS = 4
_LLOYD_STEPS = 4
_VECTORS_PER_TASK = 2**15


def get_cheapest_daily_offers(offers: DataFrame, model: TwoTowerModel) -> DataFrame:
    """Return the cheapest offer with a valid fare per route and day, with its tower input."""
    cheapest_offers = model.represent(
        build_offer_features(cheapest_fare(filter_priced_offers(offers))), FLIGHT
    )
    return cheapest_offers.select(*ROUTE, "itinerary_id", "flight_input")


def _keep_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "itinerary_id")
    ranked = matches.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select(
        "user_id", "rank", "itinerary_id", "score"
    )


def exact_top_offers(
    users: DataFrame,
    catalogue: DataFrame,
    keys: Sequence[str],
    model: TwoTowerModel,
    k: int,
) -> DataFrame:
    """Return each user's top ``k`` offers among those matching on ``keys``.

    Ties are broken by lowest itinerary id. Tasks emit only each user's top ``k`` per offer tile.
    """
    embed = model.embed

    def top_k_per_tile(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            user_fields, offer_fields = batches.flatten_struct_fields(
                batch["left"]
            ), batches.flatten_struct_fields(batch["right"])
            tile_slices = zip(
                batches.get_list_slices(batch["left"]),
                batches.get_list_slices(batch["right"]),
            )
            yield pa.concat_batches(
                vectors.build_top_k_batch(
                    user_fields["user_id"][user_slice],
                    embed(user_fields["user_input"][user_slice]),
                    offer_fields["itinerary_id"][offer_slice],
                    embed(offer_fields["flight_input"][offer_slice]),
                    k,
                )
                for user_slice, offer_slice in tile_slices
            )

    tile_pairs = build_tile_pairs(users, catalogue, keys)
    return _keep_top_k(tile_pairs.mapInArrow(top_k_per_tile, _MATCH_SCHEMA), k)


def recommend_on_most_flown_route(
    preferences: DataFrame,
    records: DataFrame,
    offers: DataFrame,
    model: TwoTowerModel,
    k: int = 5,
) -> DataFrame:
    """Return each user's top ``k`` of the cheapest daily offers on their most frequent route."""
    users = model.represent_users(preferences).join(
        find_most_frequent_routes(records), "user_id"
    )
    return exact_top_offers(
        users, get_cheapest_daily_offers(offers, model), ROUTE, model, k
    )


def _repartition_and_count(df: DataFrame, id_column: str) -> tuple[DataFrame, int]:
    """Checkpoint and count ``df``, then repartition it by row count.

    The rows are narrow, so partitions are sized for the downstream vector computation.
    """
    row_count = (df := checkpoint_reliably(df)).count()
    return df.repartition(1 + row_count // _VECTORS_PER_TASK, id_column), row_count


def _aggregate_cell_stats(
    inputs_df: DataFrame, model: TwoTowerModel, cells: IvfCells
) -> tuple[np.ndarray, ...]:
    """Return per-cell counts and sums, and overall second moments, of normalised embeddings.

    ``inputs_df`` holds one column of tower inputs. Each partition computes partial sums and Spark
    combines them, so the driver collects only one row per cell plus the moment matrix.
    """
    embed = model.embed
    dim = model.hidden
    num_cells = len(cells.centres)

    def compute_partial_sums(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_cells + dim, 1 + dim))
        for batch in record_batches:
            unit_vectors = vectors.directions(embed(batches.to_matrix(batch[0])))
            np.add.at(
                sums, cells.nearest(unit_vectors), np.insert(unit_vectors, 0, 1, axis=1)
            )
            sums[num_cells:, 1:] += unit_vectors.T @ unit_vectors
        yield pa.record_batch(
            {"line": np.arange(len(sums)), "sums": batches.to_list_array(sums)}
        )

    elementwise_sum = expr(
        f"array({', '.join(f'sum(sums[{i}])' for i in range(1 + dim))})"
    )
    grouped = inputs_df.mapInArrow(
        compute_partial_sums, "line bigint, sums array<double>"
    ).groupBy("line")
    sums = batches.to_matrix(
        grouped.agg(elementwise_sum.alias("sums")).toArrow().sort_by("line")["sums"]
    )
    return sums[:num_cells, 0], sums[:num_cells, 1:], sums[num_cells:, 1:]


def _fit_cells(
    catalogue: DataFrame,
    num_offers: int,
    profiles: DataFrame,
    model: TwoTowerModel,
    seed: int,
) -> IvfCells:
    """Fit IVF cells by k-means on all offers, weighting distance by user embedding moments."""
    identity = np.eye(model.hidden)
    user_counts, _, user_moments = _aggregate_cell_stats(
        profiles.select("user_input"), model, IvfCells(identity, identity[:1])
    )
    metric = user_moments / user_counts.sum() + 0.05 * identity / model.hidden
    num_cells = min(
        math.ceil(_CELLS_PER_SQRT_ROWS * num_offers**0.5),
        MAX_BROADCAST_BYTES // (8 * model.hidden),
    )
    sample_key = random_double((0, num_offers), seed, "centre", "itinerary_id")
    initial_sample = (
        catalogue.filter(sample_key < 2 * num_cells + 32)
        .orderBy(sample_key)
        .limit(num_cells)
        .toArrow()
    )
    cells = IvfCells(
        metric,
        vectors.directions(
            model.embed(batches.to_matrix(initial_sample["flight_input"]))
        ),
    )
    for _ in range(_LLOYD_STEPS):
        sizes, sums, moments = _aggregate_cell_stats(
            catalogue.select("flight_input"), model, cells
        )
        sizes, sums = sizes[sizes > 0], sums[sizes > 0]
        centroids = sums / sizes[:, None]
        scatter = (moments - sums.T @ centroids) / max(num_offers - len(sizes), 1)
        cells = IvfCells(metric, centroids, sizes, scatter)
    return cells


def assign_search_cells(
    profiles: DataFrame,
    catalogue: DataFrame,
    model: TwoTowerModel,
    k: int,
    recall: float,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the profiles with a row per ``cell`` to probe, and the offers with their ``cell``."""
    profiles, num_profiles = _repartition_and_count(profiles, "user_id")
    catalogue, num_offers = _repartition_and_count(catalogue, "itinerary_id")
    if not (num_profiles and num_offers):
        return tuple(
            df.limit(0).withColumn("cell", lit(0)) for df in (profiles, catalogue)
        )
    embed = model.embed
    fitted_cells = _fit_cells(catalogue, num_offers, profiles, model, seed)

    def embed_and_normalise(inputs: pa.Array) -> np.ndarray:
        return vectors.directions(embed(batches.to_matrix(inputs)))

    @arrow_udf("bigint")
    def find_nearest_cell(inputs: pa.Array) -> pa.Array:
        return pa.array(fitted_cells.nearest(embed_and_normalise(inputs)))

    indexed_offers = checkpoint_reliably(
        catalogue.withColumn("cell", find_nearest_cell("flight_input"))
    )
    cell_counts = indexed_offers.groupBy("cell").count().toArrow()
    sizes = np.bincount(
        cell_counts["cell"], cell_counts["count"], len(fitted_cells.centres)
    )
    cells = IvfCells(
        fitted_cells.metric, fitted_cells.centres, sizes, fitted_cells.scatter
    )

    @arrow_udf("array<bigint>")
    def select_probe_cells(inputs: pa.Array) -> pa.Array:
        query_indices, cell_ids = cells.worth_searching(
            embed_and_normalise(inputs), k, recall
        )
        return pa.ListArray.from_arrays(
            query_indices.searchsorted(np.arange(len(inputs) + 1)), cell_ids
        )

    return (
        profiles.withColumn("cell", explode(select_probe_cells("user_input"))),
        indexed_offers,
    )


def approximate_top_offers(
    preferences: DataFrame,
    offers: DataFrame,
    model: TwoTowerModel,
    k: int = 10,
    recall: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return each user's approximate top ``k`` of the cheapest daily offers across all routes.

    To avoid a cross join of users and offers, the offers are clustered into the cells of an
    inverted file (IVF) index. Each distinct preference profile probes the cells expected to hold
    the fraction ``recall`` of its true top ``k``. The returned scores are exact.
    """
    users = checkpoint_reliably(model.represent_users(preferences))
    profiles = users.groupBy("user_input").agg(F.min("user_id").alias("user_id"))
    catalogue = get_cheapest_daily_offers(offers, model).drop(*ROUTE)
    top_offers = exact_top_offers(
        *assign_search_cells(profiles, catalogue, model, k, recall, seed),
        ["cell"],
        model,
        k,
    )
    user_to_profile = skew_safe_join(
        users, profiles.toDF("user_input", "profile"), ["user_input"]
    ).drop("user_input")
    profile_offers = top_offers.withColumnRenamed("user_id", "profile")
    return skew_safe_join(user_to_profile, profile_offers, ["profile"], "inner").drop(
        "profile"
    )
