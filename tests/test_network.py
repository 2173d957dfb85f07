"""Tests that graph algorithms converge on long, slow-mixing graphs, with or without broadcast."""

import numpy as np
import pytest

from farecraft.operators import network as operators
from farecraft.plans import network, shared_sql
from farecraft.schemas import ITINERARIES, TableSpec
from farecraft.sources.catalog import create_literal_df
from tests.support import assert_same_rows, create_df, to_sorted_rows, run_sql

LINKS = TableSpec(
    "links",
    {"departure_airport": "string", "arrival_airport": "string", "legs": "bigint"},
)
CHAIN_LINKS = [(f"A{i:02}", f"A{i + 1:02}", 1) for i in range(10)]


def solve_exact_pagerank(edges: list[tuple]) -> list[tuple]:
    airports = sorted({code for edge in edges for code in edge[:2]})
    adjacency = np.zeros((len(airports), len(airports)))
    for src, dst, legs in edges:
        adjacency[airports.index(src), airports.index(dst)] = legs
    adjacency[adjacency.sum(1) == 0] = 1
    transition = 0.85 * (adjacency / adjacency.sum(1, keepdims=True)).T
    teleport = np.full(len(airports), 0.15 / max(len(airports), 1))
    return list(
        zip(
            airports,
            np.linalg.solve(np.eye(len(airports)) - transition, teleport).tolist(),
        )
    )


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_pagerank_matches_exact_solution(spark, request, tables):
    folder = request.getfixturevalue(tables)
    edges_sql = f"""
        SELECT departure_airport, arrival_airport, count(*)
        FROM {shared_sql.explode_legs(shared_sql.DISTINCT_OFFERS)}
        WHERE departure_airport NOT IN ('', arrival_airport) AND arrival_airport <> ''
        GROUP BY ALL"""
    expected = solve_exact_pagerank(to_sorted_rows(run_sql(folder, edges_sql)))
    assert_same_rows(network.airport_pagerank(spark, folder), expected)


def test_pagerank_handles_cycle_spider_trap_and_dangling_node(spark):
    edges = [
        *CHAIN_LINKS,
        ("A10", "A00", 5),
        ("A03", "END", 1),
        ("A05", "X", 1),
        ("X", "Y", 2),
        ("Y", "X", 9),
    ]
    scores = operators.pagerank(
        create_literal_df(spark, LINKS, edges), max_broadcast_bytes=0
    )
    assert_same_rows(scores, solve_exact_pagerank(edges))


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_shortest_paths_prefer_cheaper_multi_hop_path_over_direct_edge(
    spark, max_broadcast_bytes
):
    edges = create_literal_df(spark, LINKS, [*CHAIN_LINKS, ("A00", "A10", 11)])
    assert_same_rows(
        operators.shortest_paths(edges, max_broadcast_bytes),
        [
            (f"A{src:02}", f"A{dst:02}", dst - src)
            for dst in range(11)
            for src in range(dst)
        ],
    )


def test_long_directed_chain_is_one_connected_component(spark):
    offers = [
        {
            "segments_departure_airport_code": dst,
            "segments_arrival_airport_code": src,
            "segments_airline_code": "ZZ",
        }
        for src, dst, _ in CHAIN_LINKS
    ]
    assert_same_rows(
        operators.find_airline_components(create_df(spark, ITINERARIES, offers)),
        [("ZZ", f"A{i:02}", "A00", 11) for i in range(11)],
    )
