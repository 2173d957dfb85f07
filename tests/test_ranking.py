"""Tests for ranking results, candidate retrieval, and models too large to broadcast."""

import json

import numpy as np
import pytest
from farecraft.functions import vectors
from farecraft.operators import retrieval
from farecraft.operators.fares import cheapest_fare
from farecraft.operators.features import build_offer_features
from farecraft.operators.model import TwoTowerModel
from farecraft.operators.offers import filter_priced_offers
from farecraft.operators.skew import build_tile_pairs
from farecraft.plans import features
from farecraft.schemas import ITINERARIES, MODEL_WEIGHTS, USER_PREFERENCE
from farecraft.sources import models
from farecraft.sources.catalog import read_table
from tests.dense_model import DenseModel
from tests.support import create_df, read_rows, write_table


def test_top_k_breaks_ties_by_lowest_id():
    offers = np.array([[1, 0], [0.1, 0], [3, 0], [0, 1]]) / 7
    ids = np.array([30, 10, 20, 5])
    _, top_indices = vectors.top_k_matches(np.array([[0.3, 0.1]]), offers, ids, 2)
    assert sorted(ids[top_indices]) == [10, 20]


def test_dense_features_reject_insufficient_width(spark, awkward):
    with pytest.raises(ValueError, match="cannot hold"):
        features.dense_flight_features(spark, awkward, width=17)


def validate_and_compute_recall(spark, folder, results_df, users=None) -> float:
    """Validate ranks and scores against brute-force scoring and return recall@10."""
    model = DenseModel(read_rows(folder, MODEL_WEIGHTS))
    users = users or read_rows(folder, USER_PREFERENCE)
    catalogue = build_offer_features(
        cheapest_fare(filter_priced_offers(read_table(spark, folder, ITINERARIES)))
    )
    catalogue = catalogue.toArrow().to_pylist()
    index_by_id = {
        offer["itinerary_id"]: index for index, offer in enumerate(catalogue)
    }
    tower_inputs = (model.one_hot("user", users), model.one_hot("flight", catalogue))
    user_vectors, offer_vectors = (
        model.directions(inputs)[0] for inputs in tower_inputs
    )
    by_user = results_df.toArrow().to_pandas().sort_values("rank").groupby("user_id")
    hits = []
    assert by_user.ngroups == len(users)
    for user, scores in zip(users, user_vectors @ offer_vectors.T):
        top_k = by_user.get_group(user["user_id"])
        assert (
            list(top_k["rank"]) == list(range(1, 11)) and top_k.itinerary_id.is_unique
        )
        assert np.allclose(
            top_k.score, scores[top_k.itinerary_id.map(index_by_id)], rtol=0, atol=1e-12
        )
        sort_keys = list(zip(-top_k.score, top_k.itinerary_id))
        assert sort_keys == sorted(sort_keys)
        hits += list(top_k.score >= np.sort(scores)[-10] - 1e-9)
    return float(np.mean(hits))


def test_recall_holds_for_users_with_outlier_preferences(spark, small):
    base_user, *other_users = read_rows(small, USER_PREFERENCE)
    outliers = sorted(
        other_users, key=lambda user: len(user.items() & base_user.items())
    )[:12]
    majority_users = [base_user | {"user_id": -i} for i in range(1, 3000)]
    preferences = create_df(spark, USER_PREFERENCE, majority_users + outliers)
    offers = read_table(spark, small, ITINERARIES)
    model = models.load_model(spark, small)
    results_df = retrieval.approximate_top_offers(preferences, offers, model).where(
        "user_id >= 0"
    )
    assert validate_and_compute_recall(spark, small, results_df, outliers) >= 0.85


def test_fraction_of_pairs_scored_decreases_as_catalogue_grows(spark, tiny, small):
    model = models.load_model(spark, small)
    fractions = []
    users = model.represent_users(read_table(spark, small, USER_PREFERENCE))
    for folder in (tiny, small):
        catalogue = retrieval.get_cheapest_daily_offers(
            read_table(spark, folder, ITINERARIES), model
        )
        probes, indexed = retrieval.assign_search_cells(
            users, catalogue, model, k=10, recall=0.95, seed=0
        )
        assert indexed.count() == catalogue.count()
        fractions.append(
            probes.join(indexed, "cell").count() / users.count() / indexed.count()
        )
    assert fractions[1] < 0.7 * fractions[0] and fractions[1] < 0.2


def test_recall_holds_for_model_too_large_to_broadcast(spark, tiny):
    tables = (read_table(spark, tiny, spec) for spec in (USER_PREFERENCE, ITINERARIES))
    model = TwoTowerModel(
        read_table(spark, tiny, MODEL_WEIGHTS), max_broadcast_bytes=2**19
    )
    assert not model.fits_broadcast
    assert (
        validate_and_compute_recall(
            spark, tiny, retrieval.approximate_top_offers(*tables, model)
        )
        >= 0.9
    )


def test_empty_users_or_offers_return_no_recommendations(spark, tiny, empty):
    for users_folder, offers_folder in ((tiny, empty), (empty, tiny)):
        results_df = retrieval.approximate_top_offers(
            read_table(spark, users_folder, USER_PREFERENCE),
            read_table(spark, offers_folder, ITINERARIES),
            models.load_model(spark, tiny),
        )
        assert results_df.count() == 0
