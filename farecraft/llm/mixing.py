"""Mix data sources to target weights by weighted sampling (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit its target. To fill the remainder, every
document draws an exponential sampling key divided by its quality weight, and documents are selected
in key order until their cumulative size reaches the remaining budget.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    struct,
    try_divide,
    when,
)

from farecraft.functions.draws import random_double
from farecraft.llm.expressions import (
    NON_SPACE_PATTERN,
    bind_once,
    extract_matches,
    words,
)
from farecraft.llm.frames import attach, unique_column_name
from farecraft.operators.skew import (
    assign_row_ids,
    broadcast_if_small,
    preceding_rows_window,
)
from farecraft.session import checkpoint_reliably

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)

_QUALITY_RANGE = (1e-9, 1e9)
_BANDS_PER_E_FOLD = (16, 4096)
_PLAIN_WORD_PATTERN = rf"(?<!{NON_SPACE_PATTERN})\p{{L}}[\p{{Ll}}\p{{Lo}}\p{{M}}'-]*+[.,;:!?]?(?!{NON_SPACE_PATTERN})"


def prose_quality_weight(text: Column | str) -> Column:
    """Return a cheap quality weight from 0.01 to 1.

    The weight is the fraction of plain words, penalised for low lexical diversity.
    """

    def compute_weight(tokens: Column) -> Column:
        num_tokens = greatest(F.size(tokens), lit(1))
        diversity = least(
            F.size(array_distinct(tokens)) / F.pow(num_tokens, 0.7), lit(1.0)
        )
        return greatest(
            F.size(extract_matches(text, _PLAIN_WORD_PATTERN)) / num_tokens * diversity,
            lit(0.01),
        )

    return bind_once(words(text), compute_weight)


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, source: str = "source"
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, in code point order with null last."""
    sources = docs.select(col(source).alias("source")).distinct()
    indexed_df = assign_row_ids(sources, [asc_nulls_last("source")])
    weight_index = (col("row_id") % len(weights)).cast("int")
    return indexed_df.select(
        "source", lit(list(map(float, weights)))[weight_index].alias("weight")
    )


def _null_safe_source_key(source: str) -> Column:
    """Wrap the source column in a struct to make it a null-safe join key."""
    return struct(col(source).alias("name"))


def _allocate_source_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's size cap."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    size_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * size_per_weight >= cap
        num_capped, total_size, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * size_per_weight, cap))
        size_per_weight = (share * total_size - capped_size) / uncapped_weight
        prev_num_capped = num_capped


def _find_sampling_cutoffs(draws: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find each source's cutoff draw, where cumulative size exceeds the ``left`` budget column.

    Prefix sums are computed over coarse bands of draws, then over fine bands within the one where
    the budget runs out. Only the final band, at most a ten-thousandth of a source, is fully sorted.
    """
    preceding_size = coalesce(
        F.sum("size").over(preceding_rows_window(["key"], "step")), lit(0)
    )
    bands = [floor(log("draw") * resolution) for resolution in _BANDS_PER_E_FOLD]
    cutoffs = budgets.withColumn("step", lit(0))
    for parent_band, band in pairwise([lit(0), *bands, col("draw")]):
        cutoff_bands = broadcast_if_small(
            cutoffs.select(struct("key", "step").alias("key"), "left")
        )
        cutoffs = (
            attach(
                draws, struct("key", parent_band.alias("step")), cutoff_bands, "inner"
            )
            .groupBy("key", "left", band.alias("step"))
            .agg(F.sum("size").alias("size"))
            .withColumn("left", col("left") - preceding_size)
            .filter("0 <= left and left < size")
        )
    includes_cutoff = expr("2 * left > size").alias("takes_cut")
    return cutoffs.select("key", col("step").alias("cut"), includes_cutoff)


def _plan(
    draws: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target size, full epoch count, and cutoff for the partial epoch."""
    weight = F.max(greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0)))
    source_weights = weights.groupBy(_null_safe_source_key("source").alias("key")).agg(
        weight.alias("weight")
    )
    source_sizes = draws.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = checkpoint_reliably(
        source_sizes.join(source_weights, "key", "left").fillna(0.0, "weight")
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    sources = _allocate_source_targets(sources, share, max_epochs).withColumn(
        "epochs", epochs
    )
    remaining = col("target") - col("epochs") * col("source_size")
    return sources.join(
        _find_sampling_cutoffs(draws, sources.select("key", remaining.alias("left"))),
        "key",
        "left",
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column,
    quality: Column,
    identity: Column,
    source: str = "source",
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
    name: str = "mix",
) -> DataFrame:
    """Add a struct column ``name`` with each row's ``source_size``, ``target`` and ``copies``.

    ``weights`` has the columns ``source`` and ``weight``. The budget, ``share`` of the total size,
    is split by weight into per-source targets, each capped at ``max_epochs`` times the source's
    size. Documents are never split, and the last one is included if over half of it fits, so a
    source misses its target by at most half a document.

    Null is treated as a regular source, and a source without a positive weight contributes nothing.
    A null or negative size counts as 0. Rows with a null, NaN or non-positive quality are sampled
    last. The random draw depends only on ``seed`` and ``identity``, so reruns are deterministic and
    duplicate rows count as one document of their combined size. The input rows are not shuffled as
    long as there are few enough sources to broadcast the plan.
    """
    min_quality, max_quality = map(lit, _QUALITY_RANGE)
    weight = least(
        greatest(nanvl(quality.cast("double"), min_quality), min_quality), max_quality
    )
    draw = -log(random_double((1e-300, 1.0), seed, "mix", identity)) / weight
    size = greatest(size.cast("long"), lit(0))
    draws = docs.select(
        _null_safe_source_key(source).alias("key"),
        size.alias("size"),
        draw.alias("draw"),
    )
    plan_name = unique_column_name(docs, "_plan")
    draw_name = unique_column_name(docs, "_draw")
    plans = _plan(checkpoint_reliably(draws), weights, share, max_epochs)
    plans = broadcast_if_small(plans.select("key", struct("*").alias(plan_name)))
    plan_col = col(plan_name)
    draw_col = col(draw_name)
    is_selected = (draw_col < plan_col["cut"]) | (
        (draw_col == plan_col["cut"]) & plan_col["takes_cut"]
    )
    mix_struct = struct(
        plan_col["source_size"].alias("source_size"),
        plan_col["target"].alias("target"),
        (plan_col["epochs"] + when(is_selected, 1).otherwise(0)).alias("copies"),
    )
    planned_df = attach(
        docs.withColumn(draw_name, draw), _null_safe_source_key(source), plans
    )
    return planned_df.withColumn(name, mix_struct).drop(plan_name, draw_name)


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Emit each row, unchanged, once per copy that ``plan_mix`` assigns it with ``options``."""
    name = unique_column_name(docs, "_mix")
    planned_df = plan_mix(docs, weights, name=name, **options)
    copies = array_repeat(lit(0), col(name)["copies"].cast("int"))
    return planned_df.withColumn(name, explode(copies)).drop(name)
