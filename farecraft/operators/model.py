"""The two-tower model: linear user and flight towers, scored by cosine similarity."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    lit,
    when,
)

from farecraft.functions import batches, vectors
from farecraft.functions.draws import random_bits
from farecraft.operators.features import FLIGHT, TOWER_FIELDS, USER
from farecraft.operators.skew import MAX_BROADCAST_BYTES, assign_row_ids
from farecraft.operators.vocabulary import Vocabulary

HIDDEN_WIDTH = 64

_BYTES_PER_WEIGHT = 4


class TwoTowerModel:
    """Model weights and vocabulary, stored with the schema of the ``model_weights`` table.

    A tower's embedding is its bias plus the weights of the row's in-vocabulary values.
    ``represent`` adds an input column that ``embed`` converts to that embedding on the executors.
    If the weights fit in a broadcast, the column holds a few weight indices (*slots*), which keeps
    downstream shuffles small. Otherwise the weights are joined in and the column holds the
    embedding itself, although the user tower still uses slots if it can be broadcast on its own.
    Both strategies give the same results.
    """

    def __init__(
        self, weights: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        self.weights = weights
        self.max_broadcast_bytes = max_broadcast_bytes
        self.vocabulary = Vocabulary(weights, max_broadcast_bytes)

    @classmethod
    def untrained(
        cls,
        vocabulary_df: DataFrame,
        seed: int,
        hidden_width: int = HIDDEN_WIDTH,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> "TwoTowerModel":
        """Initialise a model with seeded uniform weights bounded by 1 / sqrt(tower input width)."""
        vocabulary = Vocabulary(vocabulary_df, max_broadcast_bytes)
        biases = vocabulary_df.sparkSession.range(0, 1, 1, 1).select(
            explode(lit(list(TOWER_FIELDS))).alias("tower"),
            lit("bias").alias("field_name"),
            lit("").alias("category"),
            lit(-1).alias("idx"),
        )
        user_bound, flight_bound = (
            max(vocabulary.width(tower), 1) ** -0.5 for tower in (USER, FLIGHT)
        )
        bound = when(col("tower") == USER, user_bound).otherwise(flight_bound)

        @arrow_udf("array<float>")
        def sample_weights(seeds: pa.Array, bounds: pa.Array) -> pa.Array:
            samples = (
                vectors.random_uniform_rows(seeds.to_numpy(), hidden_width)
                * bounds.to_numpy()[:, None]
            )
            return batches.to_list_array(samples.astype(np.float32))

        weights = (
            biases.unionByName(vocabulary_df.select(*biases.columns))
            .select(
                (_weight_slot(vocabulary, col("tower")) + 1)
                .cast("bigint")
                .alias("weight_id"),
                "*",
            )
            .withColumn(
                "weights",
                sample_weights(random_bits(seed, "weights", "weight_id"), bound),
            )
        )
        model = cls(weights, max_broadcast_bytes)
        model.vocabulary, model.hidden = vocabulary, hidden_width
        return model

    def limited_to(self, flights: DataFrame) -> "TwoTowerModel":
        """Prune flight categories absent from ``flights`` if the model is too large to broadcast.

        Scores for these flights are unchanged. A model pruned to a few days of flights usually
        fits in a broadcast.
        """
        if self.fits_broadcast:
            return self
        used_categories = self.vocabulary.categories_in(
            flights, FLIGHT
        ).withColumnRenamed("idx", "_idx")
        reindexed = assign_row_ids(used_categories, ["_idx"]).withColumn(
            "idx", col("row_id").cast("int")
        )
        retained = self.weights.filter((col("tower") == USER) | (col("idx") < 0))
        return TwoTowerModel(
            retained.union(reindexed.select(*retained.columns)),
            self.max_broadcast_bytes,
        )

    @cached_property
    def _biases(self) -> dict[str, list[float]]:
        return dict(
            self.weights.filter(col("idx") == -1).select("tower", "weights").collect()
        )

    @cached_property
    def hidden(self) -> int:
        return len(self._biases[USER])

    @property
    def slot_count(self) -> int:
        return sum(self.vocabulary.width(tower) + 1 for tower in TOWER_FIELDS)

    @property
    def fits_broadcast(self) -> bool:
        return (
            self.slot_count * self.hidden * _BYTES_PER_WEIGHT
            <= self.max_broadcast_bytes
        )

    @property
    def _broadcast_slots(self) -> int:
        """The number of leading slots to broadcast: all, only the user tower's, or none."""
        user_slot_count = self.vocabulary.width(USER) + 1
        user_tower_fits = (
            user_slot_count * self.hidden * _BYTES_PER_WEIGHT
            <= self.max_broadcast_bytes
        )
        return (
            self.slot_count
            if self.fits_broadcast
            else user_slot_count * user_tower_fits
        )

    def by_slot(self) -> DataFrame:
        """Return the weights table with ``slot``, each row's global index across both towers."""
        return self.weights.withColumn(
            "slot", _weight_slot(self.vocabulary, col("tower"))
        )

    def with_slots(self, df: DataFrame, tower: str) -> DataFrame:
        """Add ``<tower>_input``: the bias slot and one slot per field, -1 if out of vocabulary."""
        bias_slot = lit(0 if tower == USER else self.vocabulary.width(USER) + 1)
        return self.vocabulary.attach(
            df,
            tower,
            f"{tower}_input",
            _weight_slot(self.vocabulary, lit(tower)),
            lambda slots: array(
                bias_slot, *(coalesce(slot, lit(-1)) for slot in slots)
            ),
        )

    def represent(self, df: DataFrame, tower: str) -> DataFrame:
        """Add ``<tower>_input``, which ``embed`` converts to the tower's embedding."""
        if self.fits_broadcast or (tower == USER and self._broadcast_slots):
            return self.with_slots(df, tower)
        bias = np.array(self._biases[tower])
        zeros = array_repeat(lit(0).cast("float"), len(bias))

        @arrow_udf("array<double>")
        def sum_with_bias(flat_weights: pa.Array) -> pa.Array:
            field_weights = batches.to_matrix(flat_weights).reshape(
                len(flat_weights), -1, len(bias)
            )
            return batches.to_list_array(
                bias + field_weights.sum(axis=1, dtype=np.float64)
            )

        return self.vocabulary.attach(
            df,
            tower,
            f"{tower}_input",
            col("weights"),
            lambda matches: sum_with_bias(
                concat(*(coalesce(match, zeros) for match in matches))
            ),
            value_bytes=_BYTES_PER_WEIGHT * self.hidden,
        )

    def represent_users(self, preferences: DataFrame) -> DataFrame:
        return self.represent(preferences, USER).select("user_id", "user_input")

    @cached_property
    def embed(self) -> Callable[[np.ndarray], np.ndarray]:
        """An executor-side function that maps a matrix of tower inputs to their embeddings."""
        if not self._broadcast_slots:
            return lambda inputs: inputs
        weights_to_broadcast = self.by_slot().filter(
            col("slot") < self._broadcast_slots
        )
        table = weights_to_broadcast.select("slot", "weights").toArrow().sort_by("slot")
        matrix = vectors.append_zero_row(batches.to_matrix(table["weights"]))
        broadcast_matrix = self.weights.sparkSession.sparkContext.broadcast(matrix)

        def embed_inputs(inputs: np.ndarray) -> np.ndarray:
            return (
                inputs
                if inputs.dtype.kind == "f"
                else vectors.sum_embeddings(broadcast_matrix.value, inputs)
            )

        return embed_inputs

    def represent_pairs(
        self, flights: DataFrame, join_users: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Add ``flight_input`` and apply ``join_users``, in the order that avoids shuffling embeddings."""
        if self.fits_broadcast:
            return join_users(self.represent(flights, FLIGHT))
        return self.represent(join_users(flights), FLIGHT)

    def tower_embedding(self, df: DataFrame, tower: str) -> DataFrame:
        """Add ``embedding``: the tower's output vector, with no activation or scaling."""
        embed = self.embed

        @arrow_udf("array<double>")
        def compute_embedding(inputs: pa.Array) -> pa.Array:
            return batches.to_list_array(embed(batches.to_matrix(inputs)))

        encoded = self.represent(df, tower)
        return encoded.select(
            *df.columns, compute_embedding(f"{tower}_input").alias("embedding")
        )

    def with_scores(self, pairs: DataFrame) -> DataFrame:
        """Replace ``user_input`` and ``flight_input`` with their ``score``, null if the user is missing."""
        embed = self.embed

        @arrow_udf("double")
        def cosine_score(user_inputs: pa.Array, flight_inputs: pa.Array) -> pa.Array:
            has_user = user_inputs.is_valid().to_numpy(zero_copy_only=False)
            embeddings = (
                embed(batches.to_matrix(inputs.filter(has_user)))
                for inputs in (user_inputs, flight_inputs)
            )
            scores = np.zeros(len(user_inputs))
            scores[has_user] = vectors.cosine_similarity(*embeddings)
            return pa.array(scores, mask=~has_user)

        input_columns = ("user_input", "flight_input")
        return pairs.withColumn("score", cosine_score(*input_columns)).drop(
            *input_columns
        )


def _weight_slot(vocabulary: Vocabulary, tower: Column) -> Column:
    """Map ``idx`` to a slot, in the order: user bias, user categories, flight bias, flight categories."""
    return col("idx") + when(tower == USER, 1).otherwise(vocabulary.width(USER) + 2)
