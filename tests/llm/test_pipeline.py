"""End-to-end tests that each pipeline stage's output carries through to the packed sequences."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm import brute_force, corpus


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    long_text = corpus.generate_text(50, 3000)
    injected_texts = {
        101: " ".join(f"{word}###" for word in corpus.generate_text(51).split()),
        102: long_text,
        103: f"{long_text} more",
        # This is a fake credential.
        104: f"{corpus.generate_text(52)} password = hunter22 {corpus.generate_text(53)}",
    }
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "en", "source": "web"}
        for doc_id, text in injected_texts.items()
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, [*corpus.generate_edge_case_rows(), *rows]),
        "kept",
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        stage_outputs.append(
            corpus.collect_rows(docs_df := spark.read.parquet(str(tmp_path / name)))
        )
    filtered, deduplicated, redacted, mixed, packed = stage_outputs

    def count_doc_ids(stage_rows: list[dict]) -> Counter:
        return Counter(row["doc_id"] for row in stage_rows)

    assert count_doc_ids(filtered) == Counter(
        [7, 8, 9, 20, 20, 20, 20, None, -7, 102, 103, 104]
    )
    assert (
        count_doc_ids(deduplicated)
        == count_doc_ids(redacted)
        == Counter([7, 8, 20, 20, None, -7, 102, 104])
    )
    (changed_row,) = (row for row in redacted if row not in deduplicated)
    assert changed_row["text"] == injected_texts[104].replace("hunter22", "[SECRET]")
    assert changed_row["n_chars"] == len(changed_row["text"])
    assert all(row in redacted for row in mixed) and count_doc_ids(mixed)[-7] == 3
    assert corpus.preserves_conflicting_columns(mixed)
    word_counts = [
        Counter(word for row in stage_rows for word in brute_force.words(row["text"]))
        for stage_rows in (mixed, packed)
    ]
    assert word_counts[0] == word_counts[1]


def test_pipeline_outputs_densely_packed_sequences_without_secrets(spark, tiny):
    sequences = corpus.collect_rows(corpus_pipeline.run(spark, tiny))
    assert sum(row["n_words"] for row in sequences) > 0.85 * 2048 * len(sequences)
    assert not any(brute_force.find_pattern_spans(row["text"]) for row in sequences)


def test_empty_input_returns_no_sequences(spark, tmp_path):
    pq.write_table(corpus.to_arrow_table([]), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
