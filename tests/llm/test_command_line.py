"""Tests for running corpus jobs from the command line."""

from farecraft import cli
from farecraft.llm import queries
from tests.llm import corpus


def test_cli_saves_job_result(spark, tiny, output):
    cli.main(["near_duplicates", tiny, "--save", output], [queries])
    assert spark.read.parquet(output).count() == len(corpus.read_rows(tiny))
