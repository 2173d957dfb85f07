"""Incremental model training on a stream of flight records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from farecraft import schemas
from farecraft.operators.model import TwoTowerModel
from farecraft.operators.pairs import Pairs
from farecraft.operators.trainers import start_training
from farecraft.sources.catalog import Warehouse, append_new_records, create_literal_df
from farecraft.sources.models import persist_model
from farecraft.streaming.runner import for_each_batch

STEPS_PER_BATCH = 3


def update_model(
    records: DataFrame,
    warehouse: Warehouse,
    preferences: DataFrame,
    model: TwoTowerModel,
    steps_per_batch: int = STEPS_PER_BATCH,
) -> DataStreamWriter:
    """Run a few Adam steps on each micro-batch and publish a new model version for ranking.

    The vocabulary of ``model`` stays fixed. Each batch writes the optimizer state and weights before
    committing its row to ``model_versions``. The next batch resumes from the state referenced by the
    latest committed row, so a batch replayed after a restart begins from the same state. Processed
    record IDs are tracked, so each record is trained on only once even if it is redelivered.
    """
    state_table = warehouse.table(schemas.OPTIMIZER_STATE)
    versions_table = warehouse.table(schemas.MODEL_VERSIONS)
    processed_table = warehouse.table(schemas.PROCESSED_RECORDS)

    def train_on_batch(batch_df: DataFrame, batch_label: str) -> None:
        if versions_table.has(batch_label):
            return
        deduplicated_df = batch_df.dropDuplicates(["record_id"])
        new_records_df = append_new_records(
            processed_table,
            deduplicated_df.select(*processed_table.layout.columns),
            "record_id",
            batch_label,
        )
        pairs = Pairs.encode(
            model,
            preferences,
            deduplicated_df.join(new_records_df, "record_id", "left_semi"),
        )
        if pairs.count == 0:
            return
        version, resume_args = 1, ()
        if not versions_table.is_new():
            latest = versions_table.read_commit().first()
            version = latest.version + 1
            resume_args = (state_table.read_commit(latest.label), latest.steps)
        with start_training(model, pairs, *resume_args) as trainer:
            losses = [trainer.step() for _ in range(steps_per_batch)]
            version_row = (
                version,
                trainer.steps,
                pairs.count,
                losses[0],
                trainer.loss(),
                batch_label,
            )
            state_table.append(trainer.state(), batch_label)
            persist_model(warehouse, trainer.weights(), batch_label)
        versions_table.append(
            create_literal_df(warehouse.spark, schemas.MODEL_VERSIONS, [version_row]),
            batch_label,
        )

    return for_each_batch(
        records, warehouse.checkpoint(schemas.MODEL_VERSIONS), train_on_batch
    )
