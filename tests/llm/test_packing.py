"""Tests that packing assigns each token exactly once to the best-fit bin the constraints allow."""

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from farecraft.llm import packing, queries
from farecraft.llm.packing import PackingConstraints
from tests.llm import brute_force, corpus
from tests.support import assert_same_rows


def is_valid_bin(chunks: list[tuple], rules: PackingConstraints) -> bool:
    lengths, sources, clusters = zip(*chunks)
    source_pairs = {
        (a, b) for i, a in enumerate(sources) for j, b in enumerate(sources) if i != j
    }
    return (
        sum(lengths) <= rules.capacity
        and len(set(clusters)) == len(clusters)
        and len(set(sources)) <= (rules.max_sources or len(sources))
        and not source_pairs & set(rules.kept_apart)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 12),
            st.sampled_from(["a", "b", "c", None]),
            st.integers(0, 6),
        )
    ),
    st.sampled_from([None, 1, 2]),
    st.sampled_from([(), [("a", None)], [("b", "b"), ("c", "absent")]]),
)
def test_successor_search_matches_linear_scan(
    chunks, max_sources, incompatible_sources
):
    rules = PackingConstraints(12, max_sources, incompatible_sources)
    bins = [[] for _ in chunks]
    expected = []
    for chunk in chunks:
        bin_loads = [
            (
                sum(c[0] for c in bin_chunks)
                if is_valid_bin([*bin_chunks, chunk], rules)
                else -1
            )
            for bin_chunks in bins
        ]
        expected.append((bin_loads.index(max(bin_loads)), max(bin_loads)))
        bins[expected[-1][0]].append(chunk)
    columns = [[chunk[field] for chunk in chunks] for field in range(3)]
    assert list(packing.pack_best_fit(*columns, rules)) == expected


def validate_and_count_bins(assignments: list[dict], rules: PackingConstraints) -> int:
    bins = defaultdict(list)
    for row in sorted(
        (row for row in assignments if row["length"]), key=lambda row: row["offset"]
    ):
        assert row["offset"] == sum(length for length, *_ in bins[row["bin_id"]])
        bins[row["bin_id"]].append((row["length"], row["source"], row["cluster"]))
    assert all(is_valid_bin(chunks, rules) for chunks in bins.values())
    return len(bins)


def test_packs_stored_documents_efficiently_and_separates_near_duplicates(spark, small):
    assignments = corpus.collect_rows(queries.packing_plan(spark, small))
    sizes = {
        row["doc_id"]: len(brute_force.words(row["text"]))
        for row in corpus.read_rows(small)
    }
    assert_same_rows(
        [(row["doc_id"], row["start"], row["length"]) for row in assignments],
        [
            (doc_id, start, min(2048, size - start))
            for doc_id, size in sizes.items()
            for start in range(0, size, 2048)
        ],
    )
    assert (
        sum(sizes.values())
        / (2048 * validate_and_count_bins(assignments, PackingConstraints()))
        > 0.95
    )


def test_packing_with_skewed_source_and_cluster_is_independent_of_partitioning(spark):
    rules = PackingConstraints(capacity=100, max_sources=2)
    id_col = col("id")
    column_exprs = {
        "identity": id_col,
        "size": when(id_col > 0, id_col * 7 % 130 - 2),
        "source": when(id_col % 3 > 0, id_col % 11),
        "cluster": when(id_col % 3 == 1, -1).otherwise(id_col),
    }
    single_partition_df, multi_partition_df = (
        packing.assign_documents_to_bins(
            spark.range(0, 3000, 1, num_partitions),
            rules,
            shard_pieces=500,
            **column_exprs,
        )
        for num_partitions in (1, 7)
    )
    assert_same_rows(single_partition_df, multi_partition_df)
    validate_and_count_bins(
        assignments := corpus.collect_rows(single_partition_df), rules
    )
    assert sum(row["length"] for row in assignments) == sum(
        max(n * 7 % 130 - 2, 0) for n in range(3000)
    )
    assert len({row["doc_id"] for row in assignments}) == 3000
    assert all((row["bin_id"] is None) == (row["length"] == 0) for row in assignments)


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = corpus.generate_edge_case_rows()
    unpacked = []
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows), "bin_id", "piece"
    )
    for sequence in corpus.collect_rows(
        packing.pack_sequences(docs_df, PackingConstraints(capacity=500))
    ):
        word_iter = iter(sequence_words := brute_force.words(sequence["text"]))
        chunks = [
            " ".join(next(word_iter) for _ in range(length))
            for length in sequence["lengths"]
        ]
        assert len(sequence_words) == sequence["n_words"] <= 500 and len(
            set(chunks)
        ) == len(chunks)
        unpacked += zip(sequence["doc_ids"], chunks)
    tokenized_docs = [
        (row.get("doc_id"), brute_force.words(row.get("text"))) for row in rows
    ]
    expected = [
        (doc_id, " ".join(words[start : start + 500]))
        for doc_id, words in tokenized_docs
        for start in range(0, len(words), 500)
    ]
    assert_same_rows(unpacked, expected)


def test_rejects_zero_capacity():
    with pytest.raises(ValueError, match="needs room"):
        PackingConstraints(capacity=0)
