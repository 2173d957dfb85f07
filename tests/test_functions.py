"""Tests for column expressions on inputs that lenient parsing would mishandle."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from farecraft.functions import segments, values


def evaluate(spark, expression, inputs: list, data_type=pa.string()) -> list:
    input_df = spark.createDataFrame(pa.table({"input": pa.array(inputs, data_type)}))
    return input_df.select(expression(col("input"))).toArrow()[0].to_pylist()


@pytest.mark.parametrize(
    "reader, readable, unreadable",
    [
        (
            values.read_epoch,
            {"1970-01-01T05:30:01.999+05:30": 1, "1969-12-31T23:59:59.500-00:00": -1},
            [
                "1970-01-01T00:00:00.000Z",
                "1970-01-01T00:00:60.000+00:00",
                "1970-01-01T00:00:00+00:00",
            ],
        ),
        (
            values.read_distance,
            {"0": 0, "000123": 123},
            ["1234567", "-1", "1\n", " 1", "１", ""],
        ),
        (
            values.read_integer,
            {"-2147483648": -(2**31), "+7": 7},
            ["2147483648", "7.0", "7 "],
        ),
        (
            values.read_decimal,
            {"-.5": -0.5, "248.60": 248.6},
            ["NaN", "1e3", "1,204", "9d", "."],
        ),
        (values.read_number, {"1E3": 1000.0, "5": 5.0}, ["1e999", "Infinity", "0x10"]),
        (values.read_flag, {"tRuE": True, "FALSE": False}, ["1", "t", "yes", "true "]),
        (
            values.read_duration_minutes,
            {
                "P1DT40M": 1480,
                "PT2H5M": 125,
                "P2D": 2880,
                "PT0M": 0,
                "P9999999D": 14399998560,
            },
            ["P", "PT", "PT5", "PT1M2H", "PT1.5H", "PT1S", "P99999999999999999999D"],
        ),
        (
            values.first_word,
            {"\u3000Boeing\xa0737": "Boeing", "a": "a"},
            ["", " \t\u2003"],
        ),
        (
            segments.summed_distance,
            {"1||02": 3, "999999||999999": 1999998},
            ["1||", "1||None", ""],
        ),
    ],
)
def test_parsers_accept_strict_format_and_return_null_otherwise(
    spark, reader, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, None])
    assert evaluate(spark, reader, list(expected)) == list(expected.values())


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("|a é\x1f", max_size=8), min_size=150, max_size=200))
def test_segments_split_left_to_right_and_round_trip(spark, texts):
    def build_segment_struct(packed_col):
        entries = segments.split_segments(packed_col)
        return struct(
            entries,
            segments.count_segments(packed_col),
            segments.first_segment(packed_col),
            segments.last_segment(packed_col),
            segments.pack_segments(entries),
        )

    for text, result in zip(texts, evaluate(spark, build_segment_struct, texts)):
        entries = text.split("||")
        assert list(result.values()) == [
            entries,
            len(entries),
            entries[0],
            entries[-1],
            text,
        ]


def test_decimal_text_formats_compactly_and_round_trips(spark):
    texts = [
        "199.0",
        "248.6",
        "0.0",
        "-0.0005",
        "10000000.0",
        "12345678.9",
        "1.0E300",
        "1.0E-30",
    ]
    assert (
        evaluate(spark, values.decimal_text, list(map(float, texts)), pa.float64())
        == texts
    )
