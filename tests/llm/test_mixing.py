"""Tests for source mixing: full epochs first, then quality-weighted sampling for the remainder."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, lit, when

from farecraft.llm import mixing, queries
from tests.llm import brute_force, corpus
from tests.support import assert_same_rows


def assert_valid_mix(mixed_rows: list[dict]) -> None:
    rows_by_source = defaultdict(list)
    for row in mixed_rows:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in brute_force.compute_target_sizes(sizes).items():
        rows, epochs = rows_by_source[source], int(target / (sizes[source] or 1) + 1e-9)
        assert all(
            (r["source_size"], r["target"]) == (sizes[source], pytest.approx(target))
            for r in rows
        )
        assert {row["copies"] for row in rows if row["size"]} <= {
            epochs,
            min(epochs + 1, 3),
        }
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )


def test_stored_sources_match_target_sizes_within_tolerance(spark, small):
    mixed_rows = corpus.collect_rows(queries.source_mix(spark, small))
    expected_sizes = [
        (row["doc_id"], len(brute_force.words(row["text"])))
        for row in corpus.read_rows(small)
    ]
    assert_same_rows(
        [(row["doc_id"], row["size"]) for row in mixed_rows], expected_sizes
    )
    assert_valid_mix(mixed_rows)


def test_small_sources_are_capped_at_three_epochs_and_banding_does_not_affect_result(
    spark, tmp_path, monkeypatch
):
    doc_counts = {"hot": 400, "B": 3, "a": 45, "é": 60, "": 20, None: 30}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        {"doc_id": n, "text": corpus.generate_text(n, n % 40), "source": s}
        for n, s in enumerate(sources)
    ]
    pq.write_table(
        corpus.to_arrow_table([*rows, {"source": "void"}]),
        tmp_path / "documents.parquet",
    )
    mixed_table = queries.source_mix(spark, str(tmp_path)).toArrow()
    assert_valid_mix(mixed_table.to_pylist())
    assert set(mixed_table["copies"].to_pylist()) == {0, 1, 2, 3}
    monkeypatch.setattr(mixing, "_BANDS_PER_E_FOLD", ())
    assert_same_rows(queries.source_mix(spark, str(tmp_path)), mixed_table)


def test_exclusion_probability_decays_exponentially_with_quality(spark):
    docs_df = spark.range(12_000).select(
        "id", lit("web").alias("source"), (col("id") % 3).alias("q")
    )
    quality = when(col("q") > 0, col("q") ** 2).when(col("id") % 2 == 0, float("nan"))
    options = {"size": lit(1), "quality": quality, "identity": col("id"), "share": 0.3}
    sampled_counts = dict(
        mixing.mix_sources(docs_df, mixing.assign_cyclic_weights(docs_df), **options)
        .groupBy("q")
        .count()
        .collect()
    )
    assert sum(sampled_counts.values()) == 3600 and 0 not in sampled_counts
    assert np.log(1 - sampled_counts[2] / 4000) / np.log(
        1 - sampled_counts[1] / 4000
    ) == pytest.approx(4, rel=0.15)


def test_upsamples_edge_case_rows_unchanged_and_drops_unweighted_sources(spark):
    rows = corpus.generate_edge_case_rows()
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    weights_df = spark.createDataFrame(
        [(None, 1.0), ("books", 1.0), ("", -1.0)], "source string, weight double"
    )
    options = {
        "size": length("text"),
        "quality": col("n_chars"),
        "identity": col("doc_id"),
    }
    mixed_rows = corpus.collect_rows(mixing.mix_sources(docs_df, weights_df, **options))
    assert list(
        mixed_rows[0]
    ) == docs_df.columns and corpus.preserves_conflicting_columns(mixed_rows)
    expected = [
        (r.get("doc_id"), r.get("text"))
        for r in rows
        if r.get("source") in (None, "books")
    ]
    assert_same_rows([(row["doc_id"], row["text"]) for row in mixed_rows], expected * 3)
