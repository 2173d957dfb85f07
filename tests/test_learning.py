"""Tests that trained models beat simple baselines on held-out rows, without data leakage."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from farecraft.operators import fare_models, personas
from farecraft.operators.users import PERSONAS
from farecraft.plans import fares, shared_sql, travellers
from farecraft.schemas import ITINERARIES, USER_FLIGHT_RECORDS, USER_INFO
from farecraft.sources.catalog import read_table
from tests.support import assert_same_rows, create_df, run_sql


def split_by_last_week(data_dir, relation):
    pdf = run_sql(data_dir, f"FROM {relation}").to_pandas()
    cutoff_date = pdf.flight_date.max() - timedelta(6)
    return (
        pdf[pdf.flight_date < cutoff_date],
        pdf[pdf.flight_date >= cutoff_date],
        cutoff_date,
    )


def test_predicted_fares_beat_median_baseline(spark, small):
    train, test, _ = split_by_last_week(small, shared_sql.PRICED_OFFERS)
    result = fares.predict_offer_fares(spark, small).toArrow().to_pandas()
    assert sorted(result.itinerary_id) == sorted(test.itinerary_id)
    mae = (result.predicted_fare - result.total_fare).abs().mean()
    assert mae <= 0.8 * (result.total_fare - train.total_fare.median()).abs().mean()


def test_forecasts_beat_median_baseline(spark, small):
    train, _, _ = split_by_last_week(small, shared_sql.DAILY_FARES)
    result = fares.forecast_cheapest_fares(spark, small).toArrow().to_pandas()
    assert (
        len(result)
        == 7 * train.groupby(["starting_airport", "destination_airport"]).ngroups
    )
    mae = (result.forecast_fare - result.actual_fare).abs().mean()
    assert mae < (result.actual_fare - train.fare.median()).abs().mean()


@pytest.mark.parametrize(
    "model", [fare_models.predict_fares, fare_models.forecast_fares]
)
def test_held_out_fares_do_not_leak_and_edge_case_predictions_are_valid(
    spark, awkward, model
):
    offers_df = read_table(spark, awkward, ITINERARIES)
    is_held_out = (
        col("flight_date") >= split_by_last_week(awkward, shared_sql.DAILY_FARES)[2]
    )
    perturbed_fare = col("total_fare") * when(is_held_out, 9).otherwise(1)
    original_result, perturbed_result = (
        model(df).drop("total_fare", "actual_fare").toArrow()
        for df in (offers_df, offers_df.withColumn("total_fare", perturbed_fare))
    )
    assert original_result.num_rows and all(
        0 < fare < float("inf") for fare in original_result[-1].to_pylist()
    )
    assert_same_rows(perturbed_result, original_result, tolerance=1e-7)


@pytest.mark.parametrize(
    "model", [fare_models.predict_fares, fare_models.forecast_fares]
)
def test_predicts_from_one_training_offer_and_returns_no_rows_without_any(spark, model):
    route = {"starting_airport": "A", "destination_airport": "B"}
    train_offer = route | {
        "itinerary_id": 1,
        "flight_date": 19_800,
        "total_fare": 120.0,
    }
    held_out_offer = route | {
        "itinerary_id": 2,
        "flight_date": 19_807,
        "total_fare": 999.0,
    }
    assert model(create_df(spark, ITINERARIES, [held_out_offer])).count() == 0
    predictions = [
        row[-1]
        for row in model(
            create_df(spark, ITINERARIES, [train_offer, held_out_offer])
        ).collect()
    ]
    assert predictions and predictions == pytest.approx([120.0] * len(predictions))


def test_persona_classifier_beats_majority_class_baseline(spark, small):
    result = travellers.classify_user_type(spark, small).toArrow().to_pandas()
    labelled = result[result.user_type.isin(PERSONAS)]
    test = result[result.subset == "test"]
    assert result.predicted_type.isin(PERSONAS).all()
    assert set(test.user_id) == set(labelled.user_id[labelled.user_id % 5 == 0])
    assert (result.subset != "unlabelled").sum() == len(labelled)
    baseline_accuracy = test.user_type.value_counts(normalize=True).max()
    assert (test.predicted_type == test.user_type).mean() >= baseline_accuracy + 0.1


def test_held_out_labels_do_not_leak_into_predictions(spark, awkward):
    users_df, records_df = (
        read_table(spark, awkward, table_spec)
        for table_spec in (USER_INFO, USER_FLIGHT_RECORDS)
    )
    perturbed_label = when(col("user_id") % 5 == 0, PERSONAS[1]).otherwise(
        col("user_type")
    )
    assert_same_rows(
        *(
            personas.classify_personas(df, records_df).select(
                "user_id", "predicted_type"
            )
            for df in (users_df, users_df.withColumn("user_type", perturbed_label))
        )
    )


@pytest.mark.parametrize("labelled_id, expected", [(1, PERSONAS[2]), (5, None)])
def test_classifier_handles_one_or_zero_training_labels(spark, labelled_id, expected):
    users = [
        {"user_id": labelled_id, "user_type": PERSONAS[2]},
        {"user_id": 2, "age": 30},
    ]
    result = personas.classify_personas(
        create_df(spark, USER_INFO, users), create_df(spark, USER_FLIGHT_RECORDS, [])
    )
    assert [row.predicted_type for row in result.collect()] == [expected, expected]


def test_clusters_converge_and_have_low_within_cluster_variance(spark, small):
    result = travellers.cluster_travellers(spark, small).toArrow()
    features_query = f"""
        SELECT user_id, count(*) AS flights, avg(total_fare) AS mean_fare,
               count(*) FILTER (is_non_stop) / count(*) AS non_stop_share
        FROM user_flight_records WHERE {shared_sql.is_valid_fare()} GROUP BY ALL"""
    assert_same_rows(result.drop_columns("segment"), run_sql(small, features_query))
    points = np.column_stack(
        [np.log(result["flights"]), result["mean_fare"], result[3]]
    )
    points, cluster_ids = (points - points.mean(0)) / points.std(0), result[
        "segment"
    ].to_numpy()
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(0) for cluster_id in range(3)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == cluster_ids).mean() >= 0.98
    assert ((points - centroids[cluster_ids]) ** 2).sum() <= 0.7 * (points**2).sum()


@pytest.mark.parametrize("distinct_points", [1, 2, 3])
def test_up_to_k_distinct_points_each_get_their_own_cluster(spark, distinct_points):
    total_fares = [100.0] * 50 + [100.5, 9000.0][: distinct_points - 1]
    records = [
        {"record_id": i, "user_id": i, "total_fare": fare}
        for i, fare in enumerate(total_fares)
    ]
    result = personas.segment_travellers(create_df(spark, USER_FLIGHT_RECORDS, records))
    assert {row.segment for row in result.collect()} == set(range(distinct_points))


@pytest.mark.parametrize(
    "job",
    [
        fares.predict_offer_fares,
        fares.forecast_cheapest_fares,
        travellers.classify_user_type,
        travellers.cluster_travellers,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
