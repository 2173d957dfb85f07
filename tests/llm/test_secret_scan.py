"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import string

import pytest
from pyspark.sql.functions import array_repeat, col, lit

from farecraft.llm import queries, secret_scan
from farecraft.llm.expressions import prefix_sums
from tests.llm import brute_force, corpus


@pytest.fixture(scope="module")
def model(spark):
    docs_df = corpus.create_documents_df(spark, corpus.generate_edge_case_rows())
    return secret_scan.train_secret_model(
        secret_scan.generate_training_samples(docs_df)
    )


def get_secret_spans(row: dict) -> list[tuple]:
    return [(span["kind"], span["start"], span["end"]) for span in row["secrets"]]


def test_secret_scan_matches_brute_force_with_jvm_only_plan(spark, small):
    scanned_df = queries.secrets_found(spark, small)
    actual_by_id = {
        row.pop("doc_id"): tuple(row.values())
        for row in corpus.collect_rows(scanned_df)
    }
    for row in corpus.read_rows(small):
        serialized_spans = ",".join(
            ":".join(map(str, span))
            for span in brute_force.find_pattern_spans(row["text"])
        )
        counts = map(serialized_spans.count, secret_scan.PATTERN_KINDS)
        assert actual_by_id[row["doc_id"]] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
    assert any(row[0] for row in actual_by_id.values()) and corpus.is_jvm_only_plan(
        scanned_df
    )


def test_spans_use_code_point_offsets_for_edge_cases_and_dense_matches(spark, model):
    fragments = [
        "token",
        "API_key",
        "apikey'",
        "paſſwd",
        "=",
        ": ",
        '"',
        " ",
        "abc",
        "𝔘é",
        "\n",
    ]
    fragments += ["AKIA", "ABCD1234", "0123456789ab", "secret=", "toKen="]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        "token=token = abcdefg",
        "𝔘 password: hunter22 " * 3000,
        "AKIA" + "Z" * 15,
        "AKIA" + "Z" * 16,
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, [*corpus.generate_edge_case_rows(), *texts]),
        "secrets",
    )
    scanned_rows = corpus.collect_rows(secret_scan.find_secrets(docs_df, model))
    assert len(
        scanned_rows
    ) == docs_df.count() and corpus.preserves_conflicting_columns(scanned_rows)
    for row in scanned_rows:
        assert [
            span for span in get_secret_spans(row) if span[0] != "random"
        ] == brute_force.find_pattern_spans(row["text"])


def test_model_distinguishes_unseen_random_strings_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [string.ascii_letters + string.digits, "0123456789ABCDEF"]
    random_keys = [
        "".join(rng.choices(alphabets[i % 2], k=rng.randint(28, 48)))
        for i in range(200)
    ]
    benign_tokens = """AbstractSingletonProxyFactoryBean internationalization_settings
        usr/share/documentation/examples getElementsByClassName 12345678901234567890123
        quarterly-report-2024-final-draft counterrevolutionaries convertUtf8ToBase64String
        MAX_CONNECTIONS_PER_HOST""".split()
    docs_df = corpus.create_documents_df(
        spark, [f"é {token}." for token in random_keys + benign_tokens]
    )
    spans_by_token = {
        r["text"][2:-1]: get_secret_spans(r)
        for r in corpus.collect_rows(secret_scan.find_secrets(docs_df, model))
    }
    assert (
        sum(spans_by_token[key] == [("random", 2, 2 + len(key))] for key in random_keys)
        >= 196
    )
    assert not [token for token in benign_tokens if spans_by_token[token]]


def test_redaction_merges_overlapping_secrets_and_preserves_other_text(spark, model):
    expected_by_input = {
        f'𝔘 token = "{"3f" * 20}" and passwd=abcdef': '𝔘 token = "#" and passwd=#',
        f"AKIA{'Q7' * 8}{'ab' * 12} x9Kq2LmZ7vRt4WbN8yHc3JdF": "# #",
        **{text: text for text in (None, "", "token = short", corpus.generate_text(0))},
    }
    docs_df = corpus.create_documents_df(spark, list(expected_by_input)).withColumn(
        "before", col("text")
    )
    redacted_df = secret_scan.redact_secrets(docs_df, model, mask="#")
    assert dict(redacted_df.select("before", "text").collect()) == expected_by_input


def test_model_ratios_are_zero_without_valid_samples(spark):
    samples_df = spark.createDataFrame(
        [(None, True), ("abc", None)], "sample string, is_secret boolean"
    )
    assert not any(secret_scan.train_secret_model(samples_df).ratios)


def test_prefix_sums_carry_across_chunk_boundaries(spark):
    lengths_df = spark.createDataFrame([(n,) for n in (0, 1, 256, 257, 700)], "n int")
    for length, sums in lengths_df.select(
        "n", prefix_sums(array_repeat(lit(2), "n"))
    ).collect():
        assert sums == list(range(2, 2 * length + 1, 2))
