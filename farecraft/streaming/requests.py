"""Tables maintained from a stream of ranking requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, lit
from pyspark.sql.streaming import DataStreamWriter

from farecraft import schemas
from farecraft.operators import sessions
from farecraft.operators.model import TwoTowerModel
from farecraft.operators.ranking import rerank_candidates, score_candidates
from farecraft.operators.requests import queued_tickets
from farecraft.operators.users import filter_preferences_by_users
from farecraft.session import checkpoint_reliably
from farecraft.sources.catalog import Warehouse, append_new_records, filter_new_rows
from farecraft.streaming.runner import for_each_batch


def answer_requests(
    requests: DataFrame,
    warehouse: Warehouse,
    preferences: DataFrame,
    model: TwoTowerModel,
) -> DataStreamWriter:
    """Append each request's ranked tickets exactly once, reusing the model across micro-batches."""
    table = warehouse.table(schemas.ANSWERED_TICKETS)

    def rank_batch(batch_df: DataFrame, label: str) -> None:
        tickets_df = checkpoint_reliably(
            queued_tickets(filter_new_rows(batch_df, table, "request_id"))
        )
        scored_df = score_candidates(
            tickets_df, filter_preferences_by_users(preferences, tickets_df), model
        )
        table.append(rerank_candidates(scored_df), label)

    return for_each_batch(requests, warehouse.checkpoint(table.layout), rank_batch)


def maintain_sessions(requests: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each user's search sessions. A late request may extend a session or merge two."""
    processed_table = warehouse.table(schemas.PROCESSED_REQUESTS)
    table = warehouse.table(schemas.REQUEST_SESSIONS)

    def update_sessions(batch_df: DataFrame, label: str) -> None:
        new_df = append_new_records(
            processed_table, batch_df.distinct(), "request_id", label
        )
        bursts_df = checkpoint_reliably(sessions.aggregate_request_bursts(new_df))
        existing_df = checkpoint_reliably(
            sessions.find_mergeable_sessions(
                table.read_near(bursts_df, ["user_id"]), bursts_df
            )
        )
        table.revise(
            existing_df,
            sessions.merge_sessions(existing_df.unionByName(bursts_df)),
            label,
        )

    ticket_count = coalesce(array_size("candidate_tickets"), lit(0)).alias("tickets")
    valid_df = requests.select(
        "request_id", "user_id", "received_at", ticket_count
    ).dropna()
    return for_each_batch(valid_df, warehouse.checkpoint(table.layout), update_sessions)
