"""Tests that the CLI exposes every job and forwards its options."""

import json
from datetime import date

import pytest

from farecraft import cli


def test_help_lists_every_job_with_a_description(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert all(
        name in help_words and job.__doc__ for name, job in cli.discover_jobs().items()
    )


def test_prints_job_result(spark, tiny, capsys):
    cli.main(["top_airports", tiny, "--k", "3"])
    table_lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    assert [line.split("|")[1].strip() for line in table_lines] == [
        "rank",
        "1",
        "2",
        "3",
    ]


def test_jobs_write_to_and_read_from_a_database(spark, empty, tmp_path, output):
    config_path = tmp_path / "database.json"
    config_path.write_text(
        json.dumps({"url": "jdbc:derby:memory:cli;create=true", "connections": 2})
    )
    cli.main(
        ["seed_users", empty, "--per-persona", "2", "--database", str(config_path)]
    )
    cli.main(
        [
            "seed_flight_records",
            str(config_path),
            "--as-of",
            "2030-01-01T00:00Z",
            "--save",
            output,
        ]
    )
    flights = spark.read.parquet(output).collect()
    assert {row.user_id for row in flights} == {1, 2, 3, 4, 5, 6}
    assert all(
        date(2029, 1, 1) <= row.flight_date < date(2030, 1, 1) for row in flights
    )
