"""Model persistence. Weights and vocabulary share one table so that they stay in sync."""

from pyspark.sql import DataFrame, SparkSession

from farecraft.operators.model import TwoTowerModel
from farecraft.schemas import MODEL_WEIGHTS
from farecraft.sources.catalog import Source, Warehouse, read_table


def persist_model(
    warehouse: Warehouse, weights_df: DataFrame, version: str | None = None
) -> None:
    """Publish a new model version, leaving earlier versions unchanged."""
    warehouse.table(MODEL_WEIGHTS).append(weights_df, version)


def load_model(
    spark: SparkSession, source: Source, version: str | None = None
) -> TwoTowerModel:
    """Load a saved ``version`` (default: latest), or else an unversioned ``model_weights`` table."""
    if isinstance(source, str):
        weights_table = Warehouse(spark, source).table(MODEL_WEIGHTS)
        if version or not weights_table.is_new():
            return TwoTowerModel(weights_table.read_commit(version))
    return TwoTowerModel(read_table(spark, source, MODEL_WEIGHTS))
