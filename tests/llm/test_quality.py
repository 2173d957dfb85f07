"""Tests for quality counts and for filtering low-quality text that passes the base rules."""

import random

import numpy as np
import pytest

from farecraft.llm import quality, queries
from tests.llm import brute_force, corpus

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_jensen_shannon_distance_is_zero_for_equal_and_one_for_disjoint_distributions():
    distances = quality.jensen_shannon_distance(
        np.array([[4, 0], [0, 9], [1, 1]]), [1.0, 0.0]
    )
    assert distances == pytest.approx([0, 1, 0.5579230453])


def test_counts_match_brute_force_and_verdicts_agree_with_labels(spark, small):
    assessed_by_id = {
        row["doc_id"]: row
        for row in corpus.collect_rows(queries.quality_verdicts(spark, small))
    }
    for row in corpus.read_rows(small):
        assert tuple(
            map(assessed_by_id[row["doc_id"]].get, COUNT_COLUMNS)
        ) == brute_force.compute_quality_counts(row["text"])
    kept_by_label = {0: [], 1: []}
    for label in corpus.read_rows(small, "labels"):
        if not assessed_by_id[label["doc_id"]]["base_failed"]:
            kept_by_label[label["quality"]].append(
                assessed_by_id[label["doc_id"]]["kept"]
            )
    assert np.mean(kept_by_label[1]) > 0.99 and np.mean(kept_by_label[0]) < 0.2


def test_each_histogram_detects_low_quality_text_despite_duplicates(spark):
    words = corpus.generate_text(0, 300).split()
    low_quality_texts = [
        " ".join(f"{word}$$$" for word in words),
        " ".join(words).upper(),
        " ".join(word for word in words if len(word) > 5),
    ]
    clean_texts = [
        corpus.generate_text(seed, 12 + 9 * seed, lang)
        for seed in range(25)
        for lang in ("en", "fr")
    ]
    rows = [
        {"text": text, "lang": ("en", "fr")[i % 2]}
        for i, text in enumerate(clean_texts)
    ]
    rows += [{"text": text, "lang": "en"} for text in low_quality_texts] * 30
    rows += [{"text": clean_texts[-1], "lang": lang} for lang in ("en", None)]
    docs_df = corpus.create_documents_df(spark, rows)
    assessed_rows = corpus.collect_rows(
        quality.assess_quality(docs_df, quality.fit_language_references(docs_df))
    )
    assert not any(row["base_failed"] for row in assessed_rows)
    assert all(row["kept"] == (row["text"] in clean_texts) for row in assessed_rows)
    assert {
        row["reference_lang"] for row in assessed_rows if row["text"] == clean_texts[-1]
    } == {"fr"}


def test_edge_case_counts_are_exact_and_short_texts_have_null_distance(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "é#", "\n", "\r", " "], k=n))
        for n in range(120)
    ]
    rows = [*corpus.generate_edge_case_rows(), *random_texts]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows), "kept", "n_words"
    )
    references = quality.fit_language_references(docs_df)
    assessed_rows = corpus.collect_rows(quality.assess_quality(docs_df, references))
    assert len(assessed_rows) == len(rows) and corpus.preserves_conflicting_columns(
        assessed_rows
    )
    for row in assessed_rows:
        assert tuple(map(row.get, COUNT_COLUMNS)) == brute_force.compute_quality_counts(
            row["text"]
        )
        assert (row["word_distance"] is None) == (row["n_words"] < 50)
        assert not (row["kept"] and row["base_failed"])
    filtered_df = quality.drop_low_quality(docs_df, references)
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.count() == sum(row["kept"] for row in assessed_rows) > 0
    )


@pytest.mark.parametrize(
    "texts, langs",
    [([], []), ([None, "too short"], []), ([corpus.generate_text(0)], ["und"])],
)
def test_fitting_references_requires_text_but_not_labels(spark, texts, langs):
    references = quality.fit_language_references(
        corpus.create_documents_df(spark, texts)
    )
    assert [reference.lang for reference in references] == langs
    docs_df = corpus.create_documents_df(spark, [corpus.generate_text(0), "too short"])
    assert [
        row.doc_id for row in quality.drop_low_quality(docs_df, references).collect()
    ] == [0]
