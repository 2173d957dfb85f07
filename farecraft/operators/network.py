"""Graph algorithms on the airport network: shortest paths, PageRank and connected components.

Offers are first aggregated to one row per link. Each pass then chains several iterations into one
query and checkpoints the result, so that losing an executor costs at most one pass.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from farecraft.operators.offers import (
    LINK_KEYS,
    count_legs,
    get_source_columns,
    deduplicate_offers,
    filter_priced_offers,
)
from farecraft.operators.skew import MAX_BROADCAST_BYTES, skew_safe_join
from farecraft.schemas import ROUTE
from farecraft.session import checkpoint_reliably

DAMPING = 0.85

_HOPS_PER_PASS = 4
_WALKS_PER_PASS = 8
_MAX_WALK_PASSES = 200
_BYTES_PER_EDGE = 96


def count_links(offers: DataFrame, *extra_keys: str) -> DataFrame:
    """Count the ``legs`` between each pair of distinct, non-empty airport codes."""
    origin, destination = map(col, LINK_KEYS)
    return count_legs(offers, *LINK_KEYS, *extra_keys).filter(
        (origin != "") & (destination != "") & (origin != destination)
    )


def _materialize_edges(edges: DataFrame, max_broadcast_bytes: int) -> DataFrame:
    """Checkpoint the edges, and broadcast them if their estimated size is within the limit."""
    edges = checkpoint_reliably(edges)
    string_lengths = [
        octet_length(name) for name, dtype in edges.dtypes if dtype == "string"
    ]
    size_bytes = (
        edges.agg(F.sum(sum(string_lengths, lit(_BYTES_PER_EDGE)))).first()[0] or 0
    )
    return broadcast(edges) if size_bytes <= max_broadcast_bytes else edges


def _distinct_nodes(edges: DataFrame, *subgraph_keys: str) -> DataFrame:
    return edges.select(
        *subgraph_keys, explode(array("node", "neighbour")).alias("node")
    ).distinct()


def _propagate_minimum(
    labels: DataFrame,
    edges: DataFrame,
    message: Column,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Propagate each node's ``value`` along the edges, keeping the minimum, until convergence.

    ``message`` is the candidate value sent to a neighbour. Any other label columns define
    independent groups, and also act as join keys if the edges have them. Only values that improved
    in the last hop are marked ``fresh`` and propagated. A self-loop on each node carries its current
    value forward, so each hop reads its input only once.
    """
    group_keys = [name for name in labels.columns if name not in ("node", "value")]
    subgraph_keys = [name for name in group_keys if name in edges.columns]
    self_loops = _distinct_nodes(edges, *subgraph_keys).withColumns(
        {"neighbour": col("node"), "stays": lit(True)}
    )
    transitions = _materialize_edges(
        edges.withColumns({"stays": lit(False), "fresh": lit(True)}).unionByName(
            self_loops.withColumn("fresh", explode(lit([True, False]))),
            allowMissingColumns=True,
        ),
        max_broadcast_bytes,
    )
    current_value = when(col("stays"), col("value"))
    min_value = F.min(coalesce(current_value, message))
    labels = labels.withColumn("fresh", lit(True))
    while True:
        if not subgraph_keys:
            # Groups that share edges are equal in size; partitioning by group avoids a shuffle per hop.
            labels = labels.repartition(*group_keys)
        for _ in range(_HOPS_PER_PASS):
            labels = (
                labels.join(transitions, [*subgraph_keys, "node", "fresh"])
                .groupBy(*group_keys, col("neighbour").alias("node"))
                .agg(
                    min_value.alias("value"),
                    (~min_value.eqNullSafe(F.min(current_value))).alias("fresh"),
                )
            )
        labels = checkpoint_reliably(labels)
        if labels.filter("fresh").count() == 0:
            return labels.drop("fresh")


def shortest_paths(
    edges: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Compute the minimum total ``cost`` from each airport to every other reachable airport.

    ``edges`` has three columns: source, destination and a positive cost.
    """
    edges = checkpoint_reliably(edges.toDF("node", "neighbour", "cost"))
    initial_labels = _distinct_nodes(edges).select(
        col("node").alias("start"),
        "node",
        lit(0).cast(edges.schema["cost"].dataType).alias("value"),
    )
    paths = _propagate_minimum(
        initial_labels, edges, col("value") + col("cost"), max_broadcast_bytes
    )
    return paths.filter(col("start") != col("node")).toDF(
        "from_airport", "to_airport", "cost"
    )


def compute_fewest_legs(offers: DataFrame) -> DataFrame:
    """Compute the minimum number of legs between airports, ignoring dates and airlines."""
    links = count_links(offers).select(*LINK_KEYS, lit(1))
    return shortest_paths(links).withColumnRenamed("cost", "legs")


def find_cheapest_ticket_chains(offers: DataFrame) -> DataFrame:
    """Return the lowest chained-ticket fare and the lowest single-ticket fare per airport pair."""
    direct_fares = checkpoint_reliably(
        filter_priced_offers(offers)
        .groupBy(*ROUTE)
        .agg(F.min("total_fare"))
        .toDF("from_airport", "to_airport", "direct_fare")
    )
    chain_fares = shortest_paths(direct_fares).withColumnRenamed("cost", "chain_fare")
    return chain_fares.join(direct_fares, ["from_airport", "to_airport"], "left")


def find_airline_components(
    offers: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Find the connected components of each airline's network, labelled by minimum airport code."""
    bidirectional_edges = (
        struct(col(node).alias("node"), col(neighbour).alias("neighbour"))
        for node, neighbour in (LINK_KEYS, LINK_KEYS[::-1])
    )
    edges = checkpoint_reliably(
        count_links(offers, "airline_code")
        .filter(col("airline_code") != "")
        .select("airline_code", inline(array(*bidirectional_edges)))
        .distinct()
    )
    initial_labels = _distinct_nodes(edges, "airline_code").withColumn(
        "value", col("node")
    )
    component_labels = _propagate_minimum(
        initial_labels, edges, col("value"), max_broadcast_bytes
    )
    members = component_labels.toDF("airline_code", "airport_code", "component")
    component_keys = ["airline_code", "component"]
    component_sizes = members.groupBy(*component_keys).agg(count("*").alias("airports"))
    return skew_safe_join(members, component_sizes, component_keys, "inner").select(
        *members.columns, "airports"
    )


def _extrapolation_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return weights summing to 1 that minimise the norm of the combined score deltas.

    ``gram_matrix`` holds the pairwise dot products of the deltas.
    """
    scale = np.sqrt(np.diag(gram_matrix))
    weights = np.linalg.solve(
        gram_matrix / np.outer(scale, scale) + 1e-13 * np.eye(len(scale)), 1 / scale
    )
    weights /= scale
    return (weights / weights.sum()).tolist()


def _transition_struct(
    fresh: bool, stays: bool = False, base: float = 0.0, share: Column | float = 0.0
) -> Column:
    """Build a transition that emits ``base + share * score`` for a latest (``fresh``) or older score.

    With ``stays``, the score is retained as history and its age is incremented; otherwise it
    contributes to the neighbour's next score.
    """
    fields = {"fresh": fresh, "stays": stays, "base": base, "share": share}
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def _run_power_iterations(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one pass and return each node's initial and per-iteration scores as the array ``walked``."""
    age = when(col("stays"), col("age") + 1).otherwise(0).alias("age")
    next_score = F.sum(col("base") + col("share") * col("score")).alias("score")
    is_latest = col("age") == 0
    scores = scores.withColumn("age", lit(0))
    for _ in range(_WALKS_PER_PASS):
        contributions = scores.withColumn("fresh", is_latest).join(
            transitions, ["node", "fresh"]
        )
        scores = contributions.groupBy(col("neighbour").alias("node"), age).agg(
            next_score
        )
    oldest_first = sort_array(collect_list(struct("age", "score")), asc=False)["score"]
    return checkpoint_reliably(scores.groupBy("node").agg(oldest_first.alias("walked")))


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Build the transitions for one iteration: one per link, plus self-loops on each node."""
    out_weights = edges.groupBy("node").agg(F.sum("legs").alias("leaving"))
    link_transition = array(
        _transition_struct(fresh=True, share=damping * col("legs") / col("leaving"))
    )
    # Self-loops add the constant term to a node's next score and carry its score history forward.
    self_loops = array(
        _transition_struct(fresh=True, base=1.0),
        _transition_struct(fresh=True, stays=True, share=1.0),
        _transition_struct(fresh=False, stays=True, share=1.0),
    )
    weighted_edges = edges.join(out_weights, "node").select(
        "node", "neighbour", inline(link_transition)
    )
    return weighted_edges.union(
        _distinct_nodes(edges).select("node", "node", inline(self_loops))
    )


def _collect_convergence_stats(score_history: DataFrame) -> list[Row]:
    """Collect one row of convergence statistics per iteration of a pass.

    ``total`` is the sum of the final scores, ``change`` is the L1 norm of the iteration's score
    delta, and ``products`` holds that delta's dot products with every delta in the pass.
    """
    deltas = [f"(walked[{i + 1}] - walked[{i}])" for i in range(_WALKS_PER_PASS)]
    dot_products = ", ".join(f"sum(step * {delta})" for delta in deltas)
    return sorted(
        score_history.selectExpr(
            "*", f"posexplode(array({', '.join(deltas)})) AS (step_no, step)"
        )
        .groupBy("step_no")
        .agg(
            F.sum("score").alias("total"),
            F.sum(F.abs("step")).alias("change"),
            expr(f"array({dot_products})").alias("products"),
        )
        .collect()
    )


def pagerank(
    links: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-11,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Compute each airport's PageRank over ``links`` weighted by ``legs``; the scores sum to 1.

    Dangling nodes redistribute their score uniformly, as teleportation does, so they only rescale
    the solution of ``x = 1 + damping * inflow``, which is normalised at the end. After each pass the
    iterates are combined by reduced rank extrapolation (Sidi, 2008), which saves most of the steps
    that plain power iteration needs. Extrapolation is disabled if it ever converges more slowly than
    the rate that power iteration guarantees.
    """
    edges = checkpoint_reliably(
        links.select(*LINK_KEYS, "legs").toDF("node", "neighbour", "legs")
    )
    transitions = _materialize_edges(
        _build_transitions(edges, damping), max_broadcast_bytes
    )
    scores = _distinct_nodes(edges).withColumn("score", lit(1 / (1 - damping)))
    extrapolate, previous_change = True, float("inf")
    for _ in range(_MAX_WALK_PASSES):
        score_history = _run_power_iterations(scores, transitions).withColumn(
            "score", element_at("walked", -1)
        )
        stats = _collect_convergence_stats(score_history)
        total, change = (stats[-1].total, stats[-1].change) if stats else (1.0, 0.0)
        if change <= tolerance * total:
            return score_history.select("node", col("score") / total).toDF(
                "airport_code", "score"
            )
        extrapolate &= change <= previous_change * damping**_WALKS_PER_PASS
        previous_change = change
        if extrapolate:
            weights = _extrapolation_weights(np.array([row.products for row in stats]))
            extrapolated = sum(
                weight * col("walked")[i] for i, weight in enumerate(weights, start=1)
            )
            score_history = score_history.withColumn("score", extrapolated)
        scores = score_history.select("node", "score")
    raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}.")


def compute_hub_scores(itineraries: DataFrame) -> DataFrame:
    """Compute PageRank over the legs of the deduplicated offers."""
    return pagerank(
        count_links(deduplicate_offers(itineraries, *get_source_columns(*LINK_KEYS)))
    )
