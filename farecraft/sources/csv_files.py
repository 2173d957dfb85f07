"""CSV I/O for incoming offer files and for code lists exported to downstream tools."""

import uuid
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    min_by,
    monotonically_increasing_id,
    raise_error,
    when,
)

from farecraft import schemas
from farecraft.operators.ingest import (
    Lines,
    line_checksum,
    parse_offers,
    describe_lines,
)
from farecraft.operators.skew import broadcast_if_small, skew_safe_join
from farecraft.sources import files
from farecraft.sources.catalog import Warehouse, has_table, read_table

# Standard CSV quoting, with Spark's default whitespace trimming disabled.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvExtract:
    """The name of a code list extract and its mapping from column names to CSV headers."""

    name: str
    headers: dict[str, str]

    def path(self, warehouse: Warehouse) -> str:
        return warehouse.path(f"{self.name}.csv")


UNIQUE_AIRPORTS = CsvExtract("unique_airports", {"airport_code": "airport_code"})
UNIQUE_AIRLINES = CsvExtract(
    "unique_airlines", {"airline_code": "airlineCode", "airline_name": "airlineName"}
)
UNIQUE_AIRCRAFT_TYPES = CsvExtract(
    "unique_aircraft_types", {"aircraft_type": "segmentsEquipmentDescription"}
)


def scan_lines(spark: SparkSession, path: str) -> Lines:
    """Read every line of the CSV files at ``path`` as (file_name, line_no, line_text).

    Large files are split across tasks. A first pass counts the lines per block and extracts the
    headers, so that tasks can assign line numbers without copying or sorting the text. Both passes
    must use the same file splits, so the session's ``spark.sql.files.minPartitionNum`` is pinned
    to its current value; by default it varies with the number of executors.
    """
    conf_key = "spark.sql.files.minPartitionNum"
    spark.conf.set(
        conf_key,
        spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism,
    )
    raw_df = spark.read.text(path, pathGlobFilter="*.{csv,CSV}*")
    name_counts = Counter(
        file_path.rsplit("/", 1)[1] for file_path in raw_df.inputFiles()
    )
    if not name_counts:
        raise FileNotFoundError(f"{path} holds no CSV files.")
    if duplicates := [name for name, count in name_counts.items() if count > 1]:
        raise ValueError(
            f"A delivery's files need distinct names, but {duplicates[0]} recurs."
        )
    lines_df = raw_df.select(
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    first_block_text = when(col("block") == 0, col("line_text"))
    cumulative_window = Window.partitionBy("file_name").orderBy("block")
    block_stats_df = broadcast_if_small(
        lines_df.withColumns(
            {"opening": first_block_text, "checksum": line_checksum("line_text")}
        )
        .groupBy("file_name", "block")
        .agg(
            min_by("opening", "read_order").alias("header"),
            F.count("*").alias("lines"),
            F.sum("checksum").alias("checksum"),
            F.max("read_order").alias("last"),
        )
        .withColumn("shift", F.sum("lines").over(cumulative_window) - col("last"))
    )
    file_aggs = F.max("header").alias("header"), *(
        F.sum(c).alias(c) for c in ("lines", "checksum")
    )
    in_block_range = (col("last") - col("read_order")).between(0, col("lines") - 1)
    line_no = when(in_block_range, col("read_order") + col("shift")).otherwise(
        raise_error(
            "The files changed, or were cut differently, after their lines were counted."
        )
    )
    joined_df = skew_safe_join(lines_df, block_stats_df, ["file_name", "block"])
    return Lines(
        joined_df.select("file_name", line_no.alias("line_no"), "line_text"),
        broadcast_if_small(block_stats_df.groupBy("file_name").agg(*file_aggs)),
    )


def scan_itineraries(spark: SparkSession, path: str) -> DataFrame:
    """Parse the CSV files at ``path`` into typed offers, without requiring a warehouse."""
    return parse_offers(scan_lines(spark, path))


def read_itinerary_lines(spark: SparkSession, source: str) -> Lines:
    """Read raw lines from the source's ``itinerary_lines`` table, falling back to its CSV files."""
    if has_table(spark, source, schemas.ITINERARY_LINES):
        return describe_lines(read_table(spark, source, schemas.ITINERARY_LINES))
    return scan_lines(spark, source)


def write_csv_extract(
    warehouse: Warehouse, extract: CsvExtract, codes_df: DataFrame
) -> None:
    """Overwrite an extract as a single CSV file. Intended for small, deduplicated code lists."""
    renamed_df = codes_df.select(
        *(col(name).alias(header) for name, header in extract.headers.items())
    )
    with files.replacing_file(warehouse.spark, extract.path(warehouse)) as temp_dir:
        renamed_df.repartition(1).write.options(**_CSV_OPTIONS).csv(temp_dir)


def scan_code_list(warehouse: Warehouse, extract: CsvExtract) -> DataFrame:
    """Read an extract back exactly as it was written, validating its header."""
    return (
        warehouse.spark.read.options(
            **_CSV_OPTIONS, multiLine=True, enforceSchema=False
        )
        # Use a sentinel that matches no real value, so quoted empty strings are not read as null.
        .option("nullValue", uuid.uuid4().hex)
        .schema(", ".join(f"{header} string" for header in extract.headers.values()))
        .csv(extract.path(warehouse))
        .toDF(*extract.headers)
    )
