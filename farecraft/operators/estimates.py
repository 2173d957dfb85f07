"""Single-pass approximate aggregations with bounded error and small state, even for hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    percentile_approx,
    xxhash64,
)

from farecraft.operators.features import TOWER_FIELDS, category_of
from farecraft.operators.flight_info import project_flight_info
from farecraft.operators.network import count_links
from farecraft.operators.offers import filter_priced_offers
from farecraft.schemas import ROUTE
from farecraft.session import checkpoint_reliably

# 2**14 registers give a standard error of 0.8%, and small groups are counted almost exactly.
_HLL_LG_CONFIG_K = 14
# A quantile's rank error is at most 1 / accuracy of a route's offer count.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def _approx_distinct_count(*columns: Column) -> Column:
    sketch = hll_sketch_agg(xxhash64(*columns), _HLL_LG_CONFIG_K)
    return hll_sketch_estimate(sketch)


def estimate_distinct_flights(offers: DataFrame) -> DataFrame:
    """Return the exact offer count and approximate distinct ``flight_info`` count per origin."""
    flights = project_flight_info(offers)
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*map(col, flights.columns), *map(isnull, flights.columns)]
    return flights.groupBy(col("start_airport").alias("starting_airport")).agg(
        count("*").alias("offers"),
        _approx_distinct_count(*hash_inputs).alias("distinct_flights"),
    )


def estimate_fare_quantiles(offers: DataFrame) -> DataFrame:
    """Estimate each route's p10, p50 and p90 fares. Values are observed, never interpolated."""
    quantiles = percentile_approx(
        "total_fare", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_priced_offers(offers)
        .groupBy(*ROUTE)
        .agg(count("*").alias("offers"), quantiles.alias("quantiles"))
        .select(
            *ROUTE,
            "offers",
            *(col("quantiles")[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def find_frequent_links(
    offers: DataFrame, min_share: float = 0.002, tolerance: float = 0.0005
) -> DataFrame:
    """Return the links whose share of all legs is at least ``min_share`` minus ``tolerance``.

    Counts are exact: link cardinality is so low relative to offers that each task's partial
    aggregates are smaller than a sketch would be.
    """
    links = checkpoint_reliably(count_links(offers))
    return links.filter(
        col("legs") >= (min_share - tolerance) * links.agg(F.sum("legs")).scalar()
    )


def estimate_vocabulary_sizes(df: DataFrame, tower: str) -> DataFrame:
    """Estimate the number of one-hot categories in ``df`` for each field of a tower."""
    fields = TOWER_FIELDS[tower]
    cardinalities = df.agg(
        *(_approx_distinct_count(category_of(name)).alias(name) for name in fields)
    )
    return cardinalities.withColumn("tower", lit(tower)).unpivot(
        "tower", list(fields), "field_name", "categories"
    )
