"""Extract the airports, airlines and aircraft types that occur in offers."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from farecraft.functions.segments import segment_entries, split_segments
from farecraft.operators.offers import (
    LINK_KEYS,
    explode_segments,
    get_source_columns,
    zip_segments,
)
from farecraft.schemas import ROUTE

TOP_AIRPORTS = 100
PREVIEW_ROWS = 20

_AIRLINE_COLUMNS = ("airline_code", "airline_name")


def explode_endpoints(offers: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each offer into an origin row and a destination row in a single scan."""
    endpoints = offers.select(
        *keep_cols, posexplode(array(*ROUTE)).alias("end", "airport_code")
    )
    return endpoints.select(
        *keep_cols, "airport_code", (col("end") == 0).alias("is_departure")
    )


def distinct_endpoint_airports(offers: DataFrame) -> DataFrame:
    """Return the distinct origin and destination airports, including null."""
    return explode_endpoints(offers).select("airport_code").distinct()


def segment_airports(offers: DataFrame) -> DataFrame:
    """Return the distinct airports on any leg, including stopovers."""
    source_cols = get_source_columns(*LINK_KEYS)
    return explode_segments(
        offers.select(*source_cols).distinct(), "airport_code", *source_cols
    ).distinct()


def airport_traffic(offers: DataFrame, *group_cols: str) -> DataFrame:
    """Count offers from and to each airport, optionally by ``group_cols``. Excludes stopovers."""
    return (
        explode_endpoints(offers, *group_cols)
        .filter(isnotnull("airport_code"))
        .groupBy(*group_cols, "airport_code")
        .agg(
            count_if("is_departure").alias("departures"),
            count_if(~col("is_departure")).alias("arrivals"),
            count("*").alias("traffic"),
        )
    )


def top_airports(traffic: DataFrame, k: int = TOP_AIRPORTS) -> DataFrame:
    """Return the ``k`` busiest airports with their ``rank``, breaking ties by lowest code."""
    order = (desc("traffic"), asc("airport_code"))
    rank = row_number().over(Window.orderBy(*order))
    return traffic.orderBy(*order).limit(k).select(rank.alias("rank"), *traffic.columns)


def distinct_airline_sequences(offers: DataFrame) -> DataFrame:
    """Return the distinct airline code and name lists, without splitting them into segments."""
    return (
        offers.select(*get_source_columns(*_AIRLINE_COLUMNS))
        .distinct()
        .toDF(*_AIRLINE_COLUMNS)
    )


def distinct_aircraft_sequences(offers: DataFrame) -> DataFrame:
    """Return the distinct equipment lists, without splitting them into segments."""
    return (
        offers.select(*get_source_columns("aircraft_type"))
        .distinct()
        .toDF("aircraft_type")
    )


def distinct_aircraft_types(offers: DataFrame) -> DataFrame:
    """Return the distinct aircraft types, including blank values."""
    sequences = distinct_aircraft_sequences(offers)
    return explode_segments(sequences, "aircraft_type", "aircraft_type").distinct()


def distinct_airlines(offers: DataFrame) -> DataFrame:
    """Return distinct code and name pairs, zipped by leg. If either list is null, both are null."""
    source_cols = get_source_columns(*_AIRLINE_COLUMNS)
    has_both = isnotnull(source_cols[0]) & isnotnull(source_cols[1])
    sequences = offers.select(
        *(when(has_both, col(name)).alias(name) for name in source_cols)
    )
    return (
        zip_segments(sequences.distinct(), *_AIRLINE_COLUMNS)
        .select(*_AIRLINE_COLUMNS)
        .distinct()
    )


def airline_code_name_combinations(offers: DataFrame) -> DataFrame:
    """Return the distinct code and name pairs that co-occur in a trip, regardless of leg."""
    combinations = distinct_airline_sequences(offers)
    for name in _AIRLINE_COLUMNS:
        combinations = combinations.withColumn(
            name, explode(array_distinct(split_segments(name)))
        )
    return combinations.distinct()


def preview_lists(
    lists: dict[str, DataFrame], num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows of each named one- or two-column list as ``item`` and ``item_name``."""

    def build_preview(list_name: str, df: DataFrame) -> DataFrame:
        item, item_name, *_ = (*map(col, df.columns), lit(None).cast("string"))
        first_rows = df.orderBy(*df.columns).limit(num_rows)
        labeled = first_rows.select(lit(list_name), item, item_name)
        return labeled.toDF("list_name", "item", "item_name")

    previews = reduce(
        DataFrame.unionByName, (build_preview(*entry) for entry in lists.items())
    )
    pos = row_number().over(
        Window.partitionBy("list_name").orderBy("item", "item_name")
    )
    return previews.select("list_name", pos.alias("pos"), "item", "item_name")


def extract_code_observations(offers: DataFrame) -> DataFrame:
    """Return one row per airport, airline and aircraft type in an offer, with its search time."""
    columns_by_kind = {
        "airport": get_source_columns(*LINK_KEYS),
        "airline": get_source_columns("airline_name"),
        "aircraft": get_source_columns("aircraft_type"),
    }
    tagged_items = (
        struct(
            lit(kind).alias("kind"),
            concat(*map(segment_entries, source_cols)).alias("items"),
        )
        for kind, source_cols in columns_by_kind.items()
    )
    return (
        offers.select("searched_at", inline(array(*tagged_items)))
        .select("kind", explode("items"), "searched_at", "searched_at")
        .toDF("kind", "item", "first_seen", "last_seen")
        .filter(col("item") != "")
    )


def first_and_last_seen(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("kind", "item").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
