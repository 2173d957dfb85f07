"""Tests that approximate aggregates stay within their stated error bounds."""

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from farecraft.operators import estimates
from farecraft.plans import (
    fares,
    features,
    features_sql,
    offers,
    offers_sql,
    shared_sql,
)
from farecraft.schemas import ITINERARIES
from tests.support import create_df, to_sorted_rows, run_sql


@pytest.fixture(params=["small", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_flights(spark, folder):
    flights_query = offers_sql.validated_flights_query("itineraries")
    exact_counts, row_counts = (
        dict(
            to_sorted_rows(
                run_sql(
                    folder, f"SELECT {origin_col}, count(*) FROM {relation} GROUP BY 1"
                )
            )
        )
        for origin_col, relation in (
            ("start_airport", flights_query),
            ("starting_airport", "itineraries"),
        )
    )
    result = to_sorted_rows(offers.approx_distinct_flights(spark, folder))
    assert {origin: count for origin, count, _ in result} == row_counts
    assert {origin: estimate for origin, _, estimate in result} == pytest.approx(
        exact_counts, rel=0.05
    )


def test_vocabulary_width(spark, folder):
    count_query = (
        f"SELECT field_name, count(*) FROM ({features_sql.VOCABULARY}) GROUP BY ALL"
    )
    exact_counts = dict(to_sorted_rows(run_sql(folder, count_query)))
    result = to_sorted_rows(features.approx_vocabulary_width(spark, folder))
    assert len(result) == 19
    for _, field, estimate in result:
        assert estimate == pytest.approx(exact_counts.get(field, 0), rel=0.05)


def test_fare_quantiles(spark, folder):
    fares_query = f"""
        SELECT {shared_sql.ROUTE}, list(total_fare) FROM itineraries
        WHERE {shared_sql.IS_PRICED} GROUP BY ALL"""
    fares_by_route = {
        (origin, destination): sorted(route_fares)
        for origin, destination, route_fares in to_sorted_rows(
            run_sql(folder, fares_query)
        )
    }
    result = to_sorted_rows(fares.approx_fare_quantiles(spark, folder))
    assert len(result) == len(fares_by_route)
    for origin, destination, count, *approx_quantiles in result:
        route_fares = fares_by_route[origin, destination]
        assert count == len(route_fares) and approx_quantiles == sorted(
            approx_quantiles
        )
        for quantile, estimate in zip((0.1, 0.5, 0.9), approx_quantiles):
            ranks = [
                rank for rank, fare in enumerate(route_fares, 1) if fare == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )


def test_error_bounds_hold_for_a_single_high_volume_route(spark):
    offer = {"starting_airport": "A", "destination_airport": "B", "flight_date": 19_800}
    skewed_df = (
        create_df(spark, ITINERARIES, [offer])
        .withColumn("itinerary_id", explode(sequence(lit(1), lit(200_000))))
        .withColumn("total_fare", col("itinerary_id").cast("double"))
        .repartition(8)
    )
    assert estimates.estimate_distinct_flights(skewed_df).first()[2] == pytest.approx(
        200_000, rel=0.03
    )
    approx_quantiles = estimates.estimate_fare_quantiles(skewed_df).first()[3:]
    assert approx_quantiles == pytest.approx((20_000, 100_000, 180_000), abs=2000)
