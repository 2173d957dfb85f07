"""Tests for training with negative samples and holdout evaluation, verified pair by pair."""

import shutil

import numpy as np
import pytest
from farecraft.functions import vectors
from farecraft.plans import features
from farecraft.schemas import ROUTE_DAY, USER_FLIGHT_RECORDS, USER_PREFERENCE
from farecraft.sources.catalog import read_table
from farecraft.sources.models import load_model
from tests.dense_model import DenseModel
from tests.support import write_table

TIME_COLUMNS = ("segments_departure_time_epoch", "segments_arrival_time_epoch")


def compute_score_margins(model: DenseModel, examples: list[tuple]) -> list[np.ndarray]:
    users = model.directions(model.one_hot("user", [user for user, *_ in examples]))[0]
    trips = [
        trip for _, positive, negatives in examples for trip in (positive, *negatives)
    ]
    flights = model.directions(model.one_hot("flight", trips))[0]
    groups = np.split(
        flights, np.cumsum([1 + len(negatives) for *_, negatives in examples])
    )
    return [group[0] @ user - group[1:] @ user for user, group in zip(users, groups)]


def load_dense_model(spark, folder) -> DenseModel:
    return DenseModel(load_model(spark, folder).weights.toArrow().to_pylist())


def test_summed_margins_and_gradient_match_pairwise_reference():
    weights = vectors.append_zero_row(np.random.default_rng(2).normal(size=(8, 3)))
    users = np.array([[0], [1], [-1], [-1], [0], [-1]])
    flights = np.arange(2, 8)[:, None]
    tiles, trips = np.array([[0, 0, 0, 0, 1, 1], [5, 6, 5, 7, 5, 6]])[:, :, None]
    batch = {"user_input": users, "tile": tiles, "trip": trips}

    def sum_margins(params: np.ndarray) -> float:
        positives, negatives = [0, 1, 1, 4], [3, 2, 3, 5]
        scores = [
            vectors.score_pairs(params, users[positives], flights[idx])
            for idx in (positives, negatives)
        ]
        return (scores[0] - scores[1]).sum()

    value, slots, gradient = vectors.compute_sparse_gradient(
        weights, users, flights, vectors.summed_leads, batch
    )
    assert value == pytest.approx(sum_margins(weights))
    for (row, dim), derivative in np.ndenumerate(gradient):
        delta = np.zeros_like(weights)
        delta[slots[row], dim] = 1e-6
        assert derivative == pytest.approx(
            (sum_margins(weights + delta) - sum_margins(weights - delta)) / 2e-6,
            abs=1e-6,
        )
