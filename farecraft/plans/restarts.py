"""Load jobs that deliberately stop once and resume, to test recovery on a storage backend."""

from pyspark.sql import DataFrame, SparkSession

from farecraft.plans.database import build_flight_database
from farecraft.plans.offers import load_flight_info_from_csv
from farecraft.sources.catalog import Warehouse
from farecraft.sources.jdbc import Database


def load_flight_info_in_two_runs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Load the first batch from the CSV files, then resume in a second run to load the rest."""
    output = Warehouse(spark, output).folder
    load_flight_info_from_csv(spark, source, output, database, max_batches=1)
    return load_flight_info_from_csv(spark, source, output, database)


def build_flight_database_in_two_runs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Build ``flight_info``, then resume in a second run to build the remaining tables."""
    output = Warehouse(spark, output).folder
    build_flight_database(spark, source, output, database, stage="flight_info")
    return build_flight_database(spark, source, output, database)
