"""Sessionisation of search requests by user, with a 30-minute inactivity timeout.

Sessions and bursts share one schema: a time interval with totals. A user has at most one of each
per half hour, so even the most active user's row count is bounded by the time range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
)

from farecraft.functions.values import MICROS_PER_MINUTE, time_bucket
from farecraft.operators.skew import preceding_rows_window

SESSION_GAP_MICROS = 30 * MICROS_PER_MINUTE


def aggregate_request_bursts(requests: DataFrame) -> DataFrame:
    """Aggregate deduplicated requests into one burst per user and 30-minute bucket.

    A burst never spans two sessions.
    """
    return (
        requests.groupBy(
            "user_id", time_bucket("received_at", SESSION_GAP_MICROS).alias("slot")
        )
        .agg(
            F.min("received_at").alias("session_start"),
            F.max("received_at").alias("session_end"),
            count("*").alias("requests"),
            F.sum("tickets").alias("tickets"),
        )
        .drop("slot")
    )


def find_mergeable_sessions(sessions: DataFrame, new_bursts: DataFrame) -> DataFrame:
    """Return the stored sessions that could merge with ``new_bursts``; older ones are not read."""
    min_start_micros = (
        new_bursts.agg(F.min(unix_micros("session_start"))).first()[0] or 0
    )
    cutoff = timestamp_micros(lit(min_start_micros - SESSION_GAP_MICROS))
    return sessions.filter(col("session_end") >= cutoff)


def merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge each user's bursts and sessions, which may overlap, into complete sessions."""
    order_cols = ("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        preceding_rows_window(["user_id"], *order_cols)
    )
    gap_micros = unix_micros("session_start") - unix_micros(max_previous_end)
    running_window = Window.partitionBy("user_id").orderBy(*order_cols)
    return (
        intervals.withColumn("follows_pause", gap_micros > SESSION_GAP_MICROS)
        .withColumn("session", count_if("follows_pause").over(running_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("requests").alias("requests"),
            F.sum("tickets").alias("tickets"),
        )
        .drop("session")
    )
