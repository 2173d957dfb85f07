"""Tests that SimHash fingerprints and near-duplicate groups match an all-pairs brute force."""

import random

import pytest
from pyspark.sql.functions import col

from farecraft.llm import components, queries, simhash
from tests.llm import brute_force, corpus
from tests.support import assert_same_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_fingerprints_and_groups_match_brute_force(spark, tiny):
    fingerprints = {
        row["doc_id"]: brute_force.fingerprint(row["text"])
        for row in corpus.read_rows(tiny)
    }
    groups = brute_force.find_connected_components(fingerprints, 4)
    assert len(set(groups.values())) < len(groups)
    expected = [
        (doc_id, f"{bits:016x}", groups[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert_same_rows(queries.near_duplicates(spark, tiny), expected)


@pytest.mark.parametrize("radius, slab_rows", [(4, 16), (0, 64), (9, 2000)])
def test_finds_all_edges_across_bucket_slab_and_tile_boundaries(
    spark, monkeypatch, radius, slab_rows
):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1]
    for _ in range(900):
        base_fingerprint = rng.choice(
            [fingerprints[0], fingerprints[-1], rng.getrandbits(64)]
        )
        fingerprints.append(
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 1)))
        )
    monkeypatch.setattr(
        simhash, "fingerprint", lambda text_col, _: col(text_col).cast("long")
    )
    docs_df = corpus.create_documents_df(
        spark, [str(bits - (bits >> 63 << 64)) for bits in fingerprints]
    )
    groups_df = simhash.find_near_duplicate_groups(
        docs_df, radius=radius, slab_rows=slab_rows
    )
    expected = brute_force.find_connected_components(
        dict(enumerate(fingerprints)), radius
    )
    assert_same_rows(groups_df.select("doc_id", "component_id"), list(expected.items()))


@pytest.mark.parametrize("buckets", [1, 2, 5000, 10**8])
def test_at_least_one_bucket_mask_excludes_any_four_differing_bits(buckets):
    masks = simhash.build_bucket_masks(4, buckets)
    rng = random.Random(0)
    assert all(2 ** (mask % 2**64).bit_count() >= buckets for mask in masks)
    for _ in range(500):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & differing_bits for mask in masks)


def test_connected_components_merges_path_and_star_graphs_across_partitions(
    spark, configure, monkeypatch
):
    configure(NO_COALESCE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", 30)
    edges_df = spark.range(1, 600).selectExpr(
        "if(id < 300, id, 1000) node", "if(id < 300, id - 1, id) parent"
    )
    expected = [(n, 0) for n in range(1, 300)] + [
        (n, 300) for n in (*range(301, 600), 1000)
    ]
    assert_same_rows(components.connected_components(edges_df), expected)


def test_grouping_preserves_edge_case_rows_and_deduplication_keeps_one_per_group(spark):
    rows = corpus.generate_edge_case_rows()
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows), "fingerprint", "component_id"
    )
    fingerprints = [brute_force.fingerprint(row.get("text")) for row in rows]
    min_id_by_fingerprint = {
        bits: min(
            (
                r["doc_id"]
                for r, fp in zip(rows, fingerprints)
                if fp == bits and "doc_id" in r
            ),
            default=None,
        )
        for bits in fingerprints
    }
    grouped_rows = corpus.collect_rows(simhash.find_near_duplicate_groups(docs_df))
    assert_same_rows(
        [
            (row["doc_id"], row["fingerprint"] % 2**64, row["component_id"])
            for row in grouped_rows
        ],
        [
            (row.get("doc_id"), bits, min_id_by_fingerprint[bits])
            for row, bits in zip(rows, fingerprints)
        ],
    )
    deduplicated_rows = corpus.collect_rows(simhash.drop_near_duplicates(docs_df))
    assert list(
        deduplicated_rows[0]
    ) == docs_df.columns and corpus.preserves_conflicting_columns(
        grouped_rows + deduplicated_rows
    )
    assert_same_rows(
        [(brute_force.fingerprint(r["text"]), r["doc_id"]) for r in deduplicated_rows],
        [*min_id_by_fingerprint.items()],
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        simhash.find_near_duplicate_groups(
            corpus.create_documents_df(spark, [])
        ).count()
        == 0
    )
