"""Tests that corpus jobs return the same results when shuffle files are lost mid-run."""

import pytest

import corpus_pipeline
from farecraft.llm import queries
from tests.outages import losing_machines
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "job", [corpus_pipeline.run, queries.repeated_passages, queries.nearest_embeddings]
)
def test_jobs_with_materialized_steps_recover_from_executor_loss(spark, tiny, job):
    expected = job(spark, tiny).toArrow()
    with losing_machines(spark):
        assert_same_rows(job(spark, tiny), expected)
