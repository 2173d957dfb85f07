"""Dense NumPy reference implementation of the two-tower model, used to verify the Spark version."""

import math
from collections import defaultdict

import numpy as np

from farecraft.schemas import HISTORY_FIELDS, PREFERENCE_FIELDS

FIELDS = {"user": PREFERENCE_FIELDS, "flight": HISTORY_FIELDS}


def _matches(value, category: str) -> bool:
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return category == "None"
    if isinstance(value, int | float) and not isinstance(value, bool):
        return category != "None" and float(category) == value
    return category == str(value)


class DenseModel:
    def __init__(self, weight_rows: list[dict]):
        rows = sorted(weight_rows, key=lambda row: (row["tower"], row["idx"]))
        self.weights = np.array([row["weights"] for row in rows], np.float64)
        self.categories = defaultdict(list)
        for feature_index, row in enumerate(rows):
            self.categories[row["tower"], row["field_name"]].append(
                (feature_index, row["category"])
            )
        self.mean = self.variance = 0
        self.steps = 0

    def one_hot(self, tower: str, rows: list[dict]) -> np.ndarray:
        matrix = np.zeros((len(rows), len(self.weights)))
        matrix[:, self.categories[tower, "bias"][0][0]] = 1
        for field in FIELDS[tower]:
            for feature_index, category in self.categories[tower, field]:
                matrix[:, feature_index] = [
                    _matches(row[field], category) for row in rows
                ]
        return matrix

    def pairs(
        self, preferences: list[dict], records: list[dict]
    ) -> tuple[np.ndarray, np.ndarray]:
        preferences_by_user = {row["user_id"]: row for row in preferences}
        matched_records = [
            row for row in records if row["user_id"] in preferences_by_user
        ]
        users = [preferences_by_user[row["user_id"]] for row in matched_records]
        return self.one_hot("user", users), self.one_hot("flight", matched_records)

    def directions(self, one_hot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embeddings = one_hot @ self.weights
        norms = np.linalg.norm(embeddings, axis=1, keepdims=True).clip(1e-6)
        return embeddings / norms, norms

    def scores(self, users: np.ndarray, flights: np.ndarray) -> np.ndarray:
        return np.sum(self.directions(users)[0] * self.directions(flights)[0], axis=1)

    def loss(self, users: np.ndarray, flights: np.ndarray) -> float:
        return float(1 - self.scores(users, flights).mean())

    def step(self, users: np.ndarray, flights: np.ndarray) -> float:
        """Run one Adam step and return the loss before the update."""
        (u, u_norm), (f, f_norm) = self.directions(users), self.directions(flights)
        cosine = np.sum(u * f, axis=1, keepdims=True)
        cosine_gradient = users.T @ ((f - cosine * u) / u_norm) + flights.T @ (
            (u - cosine * f) / f_norm
        )
        gradient = -cosine_gradient / len(users)
        self.steps += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.variance = 0.999 * self.variance + 0.001 * gradient**2
        gradient_rms = np.sqrt(self.variance / (1 - 0.999**self.steps))
        self.weights -= (
            0.001 * self.mean / (1 - 0.9**self.steps) / (gradient_rms + 1e-8)
        )
        return float(1 - cosine.mean())
