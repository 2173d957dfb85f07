"""Tests for skew handling and for query plans that avoid unnecessary scans and shuffles."""

import random
import re
import statistics
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id

from farecraft import session
from farecraft.operators import skew
from farecraft.plans import dimensions, fares, features, offers, travellers
from farecraft.schemas import PROCESSED_OFFERS, TableSpec
from farecraft.sources.catalog import Warehouse, create_literal_df
from tests.support import assert_same_rows

READINGS = TableSpec("readings", {"key": "string", "at": "bigint", "value": "double"})
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def readings() -> list[tuple]:
    """Return skewed rows: about half share one key; values span zero to millions with many ties."""
    rng = random.Random(3)
    keys = [rng.choice(["hot", f"key {rng.randint(0, 400)}"]) for _ in range(2000)]
    values = [rng.choice([0.0, 5.0, round(rng.lognormvariate(2, 4), 1)]) for _ in keys]
    return rng.sample(list(zip(keys, range(len(keys)), values)), len(keys))


def test_skew_safe_join_splits_hot_key_when_joining_an_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    facts = spark.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 8 > 0, 0, id) key", "xxhash64(id) x"
    )
    totals = spark.range(1000).toDF("key").groupBy("key").count()

    def get_aggregate_plan(joined_df):
        return get_final_plan(joined_df.groupBy("key").agg(F.max("x"), F.max("count")))

    assert "skew=true" not in get_aggregate_plan(facts.join(totals, "key", "left"))
    assert "skew=true" in get_aggregate_plan(
        skew.skew_safe_join(facts, totals, ["key"])
    )


def test_row_id_assignment_is_distributed_across_partitions(spark, readings, configure):
    configure(NO_COALESCE_CONF)
    numbered_df = skew.assign_row_ids(
        create_literal_df(spark, READINGS, readings), ["key", "at"]
    )
    assert_same_rows(
        numbered_df, [(row_id, *row) for row_id, row in enumerate(sorted(readings))]
    )
    max_partition_rows = (
        numbered_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < len(readings) / 5


@pytest.mark.parametrize("band_width", [1, 37, 10_000])
def test_running_max_is_independent_of_band_width(spark, readings, band_width):
    expected, previous_values = [], defaultdict(list)
    for key, at, value in sorted(readings):
        expected.append((key, at, value, max(previous_values[key], default=None)))
        previous_values[key].append(value)
    result = skew.with_running_best(
        create_literal_df(spark, READINGS, readings),
        "highest",
        F.max,
        col("value"),
        keys=["key"],
        order=["at"],
        band=floor(col("at") / band_width),
    )
    assert_same_rows(result, expected)


def test_medians_are_exact(spark, readings):
    values_by_key = defaultdict(list)
    for key, at, value in readings:
        values_by_key[key] += [value] * (1 + at % 3)
    counts = create_literal_df(spark, READINGS, readings).withColumn(
        "count", 1 + col("at") % 3
    )
    assert_same_rows(
        skew.exact_medians(counts, ["key"], "value", "median"),
        [(key, statistics.median(values)) for key, values in values_by_key.items()],
    )


def test_tiles_are_bounded_and_cover_each_pair_exactly_once(spark):
    left = spark.range(300).selectExpr("if(id < 290, 0, id) AS key", "id")
    right = spark.range(295).selectExpr("if(id < 200, 0, id) AS key", "id")
    tiles = skew.build_tile_pairs(left, right, ["key"], tile_rows=50).collect()
    assert max(len(side) for tile in tiles for side in (tile.left, tile.right)) < 75
    pairs = [
        (left_row.id, right_row.id)
        for tile in tiles
        for left_row in tile.left
        for right_row in tile.right
    ]
    expected = [
        (left_id, right_id) for left_id in range(290) for right_id in range(200)
    ]
    assert sorted(pairs) == expected + [(row_id, row_id) for row_id in range(290, 295)]


@pytest.mark.parametrize(
    "job",
    [
        offers.itinerary_legs,
        offers.itinerary_audit,
        offers.flight_info_batches,
        offers.layover_stats,
        fares.cheapest_offers,
        fares.fare_changes,
        fares.stale_candidate_fares,
        fares.self_transfer_fares,
        travellers.paid_vs_cheapest_fare,
        features.dense_flight_features,
    ],
)
def test_relational_jobs_avoid_python_udfs_single_partitions_and_cross_joins(
    spark, tiny, job
):
    forbidden_pattern = (
        "Python|Arrow|SinglePartition|CartesianProduct|BroadcastNestedLoopJoin"
    )
    assert not re.findall(forbidden_pattern, get_final_plan(job(spark, tiny)))


def test_top_airports_uses_one_scan_pruned_to_two_columns(spark, tiny):
    plan = get_final_plan(dimensions.top_airports(spark, tiny))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert [re.sub(r"#\d+", "", scan) for scan in scans] == [
        "starting_airport,destination_airport"
    ]


def test_user_id_filter_is_pushed_down_to_scan(spark, tiny):
    assert "EqualTo(user_id,7)" in get_final_plan(
        travellers.user_preferences(spark, tiny, 7)
    )


def test_read_near_prunes_scan_to_batch_time_range(spark, output):
    def create_searches_df(*days):
        rows = [
            (day, datetime(2024, 4, 1, tzinfo=UTC) + timedelta(day), "A", "B")
            for day in days
        ]
        return create_literal_df(spark, PROCESSED_OFFERS, rows)

    processed_table = Warehouse(spark, output).table(PROCESSED_OFFERS)
    processed_table.append(create_searches_df(0, 1, 2, 3, 40))
    matched_df = processed_table.read_near(create_searches_df(1, 3), ["itinerary_id"])
    assert_same_rows(matched_df, create_searches_df(1, 3))
    scan_metadata = (
        matched_df._jdf.queryExecution().sparkPlan().collectLeaves().head().metadata()
    )
    assert "202404" in scan_metadata.apply("PartitionFilters")
    assert "GreaterThanOrEqual(searched_at" in scan_metadata.apply("PushedFilters")
    assert "Exchange hashpartitioning" not in get_final_plan(matched_df)


def test_encoding_uses_one_broadcast_and_no_shuffle(spark, tiny):
    plan = get_final_plan(features.encode_flight_records(spark, tiny))
    assert (
        plan.count("+- BroadcastExchange") == 1
        and "Exchange hashpartitioning" not in plan
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_uses_checkpoint_dir_from_session_config():
    checkpoint_dirs = []
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    context.setCheckpointDir = checkpoint_dirs.append
    fake_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert session.new_folder(fake_spark, "staged").startswith("hdfs:///shared/staged-")
    assert checkpoint_dirs == ["hdfs:///shared"]
