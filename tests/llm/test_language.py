"""Tests for training the language identification model and predicting on unseen documents."""

import zlib

import numpy as np
from pyspark.sql.functions import lit, unhex

from farecraft.llm import language, queries
from tests.llm import corpus
from tests.support import assert_same_rows


def generate_labelled_rows(seeds: range, num_words: int) -> list[dict]:
    return [
        {"text": corpus.generate_text(seed, num_words, lang), "lang": lang}
        for seed in seeds
        for lang in corpus.LANGUAGES
    ]


def test_identifies_language_of_held_out_documents(spark, small):
    labels = {row["doc_id"]: row["lang"] for row in corpus.read_rows(small)}
    predictions = corpus.collect_rows(queries.languages(spark, small))
    assert len(predictions) == len(labels) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0) for r in predictions
    )
    assert (
        np.mean(
            [
                r["lang_pred"] == labels[r["doc_id"]]
                for r in predictions
                if r["held_out"]
            ]
        )
        > 0.98
    )


def test_distinguishes_languages_within_a_family_in_short_texts(spark):
    majority_class_rows = [
        {"text": corpus.generate_text(seed), "lang": "en"} for seed in range(500)
    ]
    greek_rows = [{"text": "Ο σκύλος και η γάτα παίζουν", "lang": "el"}] * 300
    train_df = corpus.create_documents_df(
        spark, generate_labelled_rows(range(30), 60) + majority_class_rows + greek_rows
    )
    model = language.train_language_model(train_df, max_training_rows=180)
    assert {
        family.name: (family.languages, len(family.duels)) for family in model.families
    } == {
        "germanic": (["de", "en", "nl"], 3),
        "romance": (["es", "fr"], 1),
        "el": (["el"], 0),
    }
    test_df = corpus.create_documents_df(
        spark, generate_labelled_rows(range(1000, 1040), 8)
    )
    predictions = corpus.collect_rows(language.identify_languages(test_df, model))
    assert np.mean([row["lang_pred"] == row["lang"] for row in predictions]) > 0.95
    retrained_model = language.train_language_model(
        train_df.repartition(5), max_training_rows=180
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_edge_case_rows_are_classified_from_full_text_or_undetermined(spark):
    mixed_language_row = {
        "doc_id": 99,
        "text": f"{corpus.generate_text(1, 3000)} {corpus.generate_text(1, 30_000, 'fr')}",
    }
    rows = [
        *corpus.generate_edge_case_rows(),
        mixed_language_row,
        *generate_labelled_rows(range(10), 60),
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows), "score"
    )
    model = language.train_language_model(docs_df)
    predictions = corpus.collect_rows(language.identify_languages(docs_df, model))
    assert len(predictions) == len(rows) and corpus.preserves_conflicting_columns(
        predictions
    )
    for row in predictions:
        assert (
            (row["lang_pred"] != "und")
            == any(map(str.isalpha, row["text"] or ""))
            == (row["score"] > 0)
        )
        assert row["doc_id"] != 99 or row["lang_pred"] == "fr"
    # These bytes are deliberately invalid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        unhex(lit("FF20C3")).cast("string").alias("text")
    )
    assert (
        language.identify_languages(invalid_utf8_df, model)
        .select("lang_pred")
        .first()[0]
        == "und"
    )


def test_predicts_undetermined_without_training_labels(spark):
    model = language.train_language_model(corpus.create_documents_df(spark, []))
    predictions_df = language.identify_languages(
        corpus.create_documents_df(spark, ["some words"]), model
    )
    assert_same_rows(
        predictions_df.select("lang_pred", "score", "family"), [("und", 0.0, None)]
    )
