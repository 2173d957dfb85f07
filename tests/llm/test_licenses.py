"""Tests that license detection generalizes to unseen notices and ignores incidental mentions."""

import pytest

from farecraft.llm import licenses, queries
from tests.llm import corpus

STORED_NOTICES = {
    "Apache": "Apache License",
    "CC-BY-NC": "CC BY-NC",
    "GPL": "General Public License",
    "MIT": "MIT License",
    "proprietary": "All rights reserved",
}
UNSEEN_NOTICES = {
    "Our little parser is released under the MIT licence, so enjoy it.": "MIT",
    "# licensed under the apache license, version 2.0 (the 'License');": "Apache",
    "The library is distributed under the GNU Lesser General Public License v3 or later.": "LGPL",
    "The server is available under the GNU Affero General Public License.": "AGPL",
    "This tool is published under the GNU General Public License, version 3.": "GPL",
    "Photo by a reader, licensed under CC BY-SA 2.0": "CC-BY-SA",
    "Maps are available under CC BY 4.0 unless stated.": "CC-BY",
    "© 2031 Example Press. ALL RIGHTS RESERVED": "proprietary",
    f"{corpus.generate_text(1, 200).replace('\n', ' ')} SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Licensed under the Imaginary Community License.": "unknown",
    "A professor at MIT lost a fishing license.": "unknown",
    "Apache helicopters flew under the bridge.": "unknown",
    "Der Hund spielt mit der Katze.": "unknown",
    "We reserved a table.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return licenses.train_license_model(
        licenses.build_training_paragraphs(corpus.create_documents_df(spark, []))
    )


def test_detects_stored_notices_with_jvm_only_plan(spark, small):
    scanned_df = queries.document_licenses(spark, small)
    licenses_by_doc = {
        row["doc_id"]: row["licenses"] for row in corpus.collect_rows(scanned_df)
    }
    assert licenses_by_doc == {
        row["doc_id"]: ",".join(
            family for family, marker in STORED_NOTICES.items() if marker in row["text"]
        )
        for row in corpus.read_rows(small)
    }
    assert corpus.is_jvm_only_plan(scanned_df)


def test_classifies_unseen_notices(spark, model):
    scanned_df = licenses.scan_licenses(
        corpus.create_documents_df(spark, list(UNSEEN_NOTICES)), model
    )
    assert dict(scanned_df.select("text", "license").collect()) == UNSEEN_NOTICES


def test_prediction_without_matching_template_is_not_confirmed(spark, model):
    docs_df = corpus.create_documents_df(
        spark,
        ["Binary forms, following conditions, must retain, without modification."],
    )
    (prediction,) = licenses.find_licenses(docs_df, model).collect()
    assert (
        prediction.family == "BSD"
        and prediction.similarity < 0.5
        and not prediction.confirmed
    )


def test_aggregates_license_families_across_paragraphs_for_edge_case_rows(spark, model):
    dual_license_text = f"Released under the MIT License.\r\n{corpus.generate_text(0, 20_000)}\nAll rights reserved."
    rows = [
        *corpus.generate_edge_case_rows(),
        *[{"doc_id": 20, "text": dual_license_text}] * 2,
        {"text": dual_license_text},
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows), "license", "paragraph"
    )
    scanned_rows = corpus.collect_rows(licenses.scan_licenses(docs_df, model))
    assert len(scanned_rows) == len(rows) and corpus.preserves_conflicting_columns(
        scanned_rows
    )
    for row in scanned_rows:
        assert row["licenses"] == (
            ["MIT", "proprietary"] if row["text"] == dual_license_text else []
        )
        assert (
            (row["license"] == "unknown")
            == (row["probability"] is None)
            == (not row["licenses"])
        )
    assert len({row["probability"] for row in scanned_rows}) == 2
    assert licenses.scan_licenses(docs_df.limit(0), model).count() == 0
