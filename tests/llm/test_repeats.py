"""Tests for suffix sorting and exact substring deduplication under varying memory limits."""

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farecraft.llm import queries, repeats
from farecraft.llm.induced_sort import sort_suffixes
from farecraft.llm.spill import ScratchSpace, SpillingPriorityQueue, sort_by_key
from farecraft.session import Staging
from tests.llm import brute_force, corpus
from tests.support import assert_same_rows


def test_priority_queue_pops_spilled_records_in_stable_order(tmp_path):
    keys = np.random.default_rng(0).integers(-20, 20, 3000)
    records = np.stack([keys, np.arange(3000)])
    with ScratchSpace(
        f"file://{tmp_path}", memory_bytes=4000, block_records=50
    ) as scratch:
        queue = SpillingPriorityQueue(scratch)
        for block in np.hsplit(records, 30):
            queue.push(sort_by_key([block]))
        assert len(list(tmp_path.glob("*/*"))) == 10
        blocks = []
        while (block := queue.pop()) is not None:
            blocks.append(block)
    assert np.array_equal(np.hstack(blocks)[1], np.argsort(keys, kind="stable"))
    assert not list(tmp_path.iterdir())


@settings(deadline=None, max_examples=150)
@given(
    st.sampled_from([1, 2, 3, 9]).flatmap(
        lambda max_symbol: st.lists(
            st.lists(st.integers(1, max_symbol), max_size=40), min_size=1, max_size=5
        )
    ),
    st.sampled_from([3, 300]),
    st.sampled_from([(300, 2), (600, 7), (10**6, 16), (10**6, 1000)]),
)
def test_induced_sort_matches_brute_force_suffix_order_and_lcp(
    tmp_path_factory, strings, depth, scratch_limits
):
    strings = [*strings, strings[0][1:] * 2]
    text = np.array(
        [symbol for string in strings for symbol in (*string, 0)], np.uint16
    )
    with ScratchSpace(str(tmp_path_factory.getbasetemp()), *scratch_limits) as scratch:
        actual = [
            pair
            for block in sort_suffixes(text, 10, depth, scratch)
            for pair in zip(*block[1:])
        ]
    assert actual == brute_force.build_suffix_array(strings, depth)


def test_shard_sort_peak_memory_is_well_below_suffix_array_size(tmp_path):
    strings = [corpus.generate_text(seed, 40).encode() for seed in range(2000)]
    strings.append(b"#" + strings[7][10:150] + b"#")
    batches = [
        pa.array(strings[offset : offset + 20]) for offset in range(0, len(strings), 20)
    ]
    tracemalloc.start()
    with ScratchSpace(str(tmp_path), memory_bytes=2**17, block_records=1024) as scratch:
        runs = np.hstack(list(repeats.find_repeated_windows(batches, 100, scratch)))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert runs.T.tolist() == [[7, 10, 41], [2000, 1, 41]]
    assert peak_bytes < 12 * sum(map(len, strings)) / 3


def test_repeated_passages_match_brute_force(spark, tiny):
    rows = corpus.read_rows(tiny)
    expected = [
        (
            row["doc_id"],
            size := len(row["text"].encode()),
            size - len(kept_bytes),
            len(spans),
        )
        + (hashlib.sha256(kept_bytes).hexdigest(),)
        for row, (spans, kept_bytes) in zip(
            rows, brute_force.remove_repeated_spans([r["text"] for r in rows], 200)
        )
    ]
    assert any(0 < removed < size for _, size, removed, *_ in expected)
    assert_same_rows(queries.repeated_passages(spark, tiny), expected)


@pytest.mark.parametrize("min_bytes, shard_bytes", [(200, 10_000), (21, 2**16)])
def test_edge_cases_and_shard_overflow_match_brute_force(spark, min_bytes, shard_bytes):
    rng = random.Random(0)
    passage = corpus.generate_text(8, 90, "fr")
    other_text = corpus.generate_text(9)
    texts = [
        corpus.generate_text(100 + n, 30) + passage[: rng.randint(150, 400)] + str(n)
        for n in range(150)
    ]
    texts += [
        f"<{other_text[:min_bytes]}>",
        other_text[:min_bytes],
        *[other_text[300 : 299 + min_bytes]] * 2,
    ]
    texts += [f"é{other_text[500:]}è", f"©{other_text[500:]}é"]
    texts += [
        f"<{(f'{n}:' + 'x' * n) * 400:.{min_bytes + n + n % 9}}>" for n in range(70)
    ]
    rows = corpus.to_arrow_table(
        [*corpus.generate_edge_case_rows(), *texts]
    ).to_pylist()
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows), "kept"
    )
    deduplicated = repeats.remove_repeated_substrings(
        docs_df, min_bytes=min_bytes, shard_bytes=shard_bytes, memory_bytes=9000
    )
    deduplicated = corpus.collect_rows(
        deduplicated.withColumn("left", repeats.decode_kept_bytes())
    )
    assert corpus.preserves_conflicting_columns(deduplicated)
    assert all(
        row["left"] == row["kept"].decode(errors="replace") for row in deduplicated
    )
    expected = brute_force.remove_repeated_spans(
        [row["text"] for row in rows], min_bytes
    )
    assert_same_rows(
        [
            (r["doc_id"], [tuple(span.values()) for span in r["removed"]], r["kept"])
            for r in deduplicated
        ],
        [(row["doc_id"], *result) for row, result in zip(rows, expected)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        repeats.remove_repeated_substrings(
            corpus.create_documents_df(spark, [])
        ).count()
        == 0
    )


def test_spills_to_relative_staging_path_as_resolved_by_spark(
    spark, tmp_path, monkeypatch
):
    relative_path = os.path.relpath(tmp_path / "shared folder")
    monkeypatch.setattr(
        repeats, "Staging", lambda session: Staging(session, relative_path)
    )
    passage = corpus.generate_text(1, 60)
    docs_df = corpus.create_documents_df(spark, [f"{n}{passage}{n}" for n in range(10)])
    deduplicated_df = repeats.remove_repeated_substrings(docs_df, memory_bytes=256)
    assert sorted(row["kept"] for row in corpus.collect_rows(deduplicated_df)) == [
        f"{n}{n}".encode() for n in range(10)
    ]
    assert not any((tmp_path / "shared folder").iterdir())
