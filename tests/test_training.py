"""Training losses and weights match a dense single-machine model regardless of partitioning."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from farecraft.functions import vectors
from farecraft.functions.batches import to_list_array
from farecraft.operators.model import TwoTowerModel
from farecraft.operators.vocabulary import fit_vocabulary
from farecraft.plans import features
from farecraft.schemas import MODEL_WEIGHTS, USER_FLIGHT_RECORDS, USER_PREFERENCE
from farecraft.sources.catalog import read_table
from farecraft.sources.models import load_model
from tests.dense_model import DenseModel
from tests.support import read_rows

PAIR_TABLES = (USER_PREFERENCE, USER_FLIGHT_RECORDS)


def read_pair_tables(spark, data_dir):
    return [read_table(spark, data_dir, spec) for spec in PAIR_TABLES]


def to_dense_model(weights_df) -> DenseModel:
    return DenseModel(weights_df.toArrow().to_pylist())


def build_dense_pairs(model: DenseModel, data_dir):
    return model.pairs(*(read_rows(data_dir, spec) for spec in PAIR_TABLES))


@pytest.mark.parametrize("scale", [1.0, 1e-8], ids=["usual", "below the norm floor"])
def test_gradient_matches_finite_differences(scale):
    weights = vectors.append_zero_row(
        np.random.default_rng(1).normal(size=(7, 3)) * scale
    )
    users = np.array([[0, 1], [0, 2], [0, -1]])
    flights = np.array([[3, 4], [3, 4], [3, 5]])
    _, row_indices, gradient = vectors.compute_sparse_gradient(weights, users, flights)
    assert sorted(row_indices) == [0, 1, 2, 3, 4, 5]
    for row_index, row_gradient in zip(row_indices, gradient):
        for dim, derivative in enumerate(row_gradient):
            perturbation = np.zeros_like(weights)
            perturbation[row_index, dim] = 1e-6 * scale
            loss_plus, loss_minus = (
                vectors.compute_sparse_gradient(
                    weights + sign * perturbation, users, flights
                )[0]
                for sign in (1, -1)
            )
            assert derivative == pytest.approx(
                (loss_plus - loss_minus) / (2e-6 * scale), rel=1e-5
            )


def test_initial_weights_are_seeded_uniform_and_bounded(spark, tiny):
    vocabulary = fit_vocabulary(*read_pair_tables(spark, tiny))
    rows = TwoTowerModel.untrained(vocabulary, seed=1).weights.toArrow().to_pylist()
    for tower in ("user", "flight"):
        weights = np.array([row["weights"] for row in rows if row["tower"] == tower])
        scaled_weights = weights * np.sqrt(len(weights) - 1)
        assert weights.shape[1] == 64 and np.abs(scaled_weights).max() <= 1
        assert np.quantile(scaled_weights, [0, 0.25, 0.5, 0.75, 1]) == pytest.approx(
            [-1, -0.5, 0, 0.5, 1], abs=0.06
        )
    same_seed_model, other_seed_model = (
        to_dense_model(TwoTowerModel.untrained(vocabulary.repartition(5), seed).weights)
        for seed in (1, 2)
    )
    assert np.array_equal(same_seed_model.weights, DenseModel(rows).weights)
    assert (
        abs(
            np.corrcoef(
                same_seed_model.weights.ravel(), other_seed_model.weights.ravel()
            )[0, 1]
        )
        < 0.02
    )
