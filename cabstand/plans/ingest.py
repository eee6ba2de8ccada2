"""Ingestion of CSV exports into typed tables."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabstand.schema import PICKUP_DATE
from cabstand.scratch import scratch_scope
from cabstand.sources.csv import CsvFiles, CsvFormat, read_with_widened_types
from cabstand.sources.filesystem import SharedPath
from cabstand.sources.parquet import SCHEMA_FILE, read_parquet, write_parquet

logger = logging.getLogger(__name__)


def default_quarantine_path(path: str) -> str:
    """Return the default location for lines rejected while loading into ``path``."""
    return f"{path.rstrip('/')}_quarantine"


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Check if a path ends in ``parquet`` or holds a Parquet table. Others are treated as CSV."""
    if path.rstrip("/").endswith("parquet"):
        return True
    directory = SharedPath(spark, path)
    file_name = directory.first_data_file()
    return (
        file_name.endswith(".parquet")
        if file_name
        else (directory / SCHEMA_FILE).exists()
    )


def read_trips(
    spark: SparkSession, path: str, quarantine: str, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Read trips from Parquet or validated CSV. Rejected CSV lines overwrite ``quarantine``."""
    if is_parquet(spark, path):
        return read_parquet(spark, path)
    valid_df, rejected_df = CsvFiles.at(spark, path, csv_format).validate()
    write_quarantine(rejected_df, quarantine)
    return valid_df


@scratch_scope()
def convert_csv(
    spark: SparkSession,
    csv_path: str,
    output: str,
    quarantine: str | None = None,
    csv_format: CsvFormat = CsvFormat(),
) -> None:
    """Overwrite the table at ``output`` with the valid records from CSV files.

    The table is partitioned by ``pickup_date`` if the files have that column.
    """
    csv_files = CsvFiles.at(spark, csv_path, csv_format)
    schema = csv_files.schema()
    rejected_df = csv_files.convert(schema, output, _partition_columns(schema.names))
    write_quarantine(rejected_df, quarantine or default_quarantine_path(output))


@scratch_scope()
def convert_csv_leniently(
    spark: SparkSession,
    csv_path: str,
    output: str,
    partitions: int = 8,
    csv_format: CsvFormat = CsvFormat(),
) -> None:
    """Like :func:`convert_csv`, but set invalid values to null and widen all numbers to double."""
    records_df = read_with_widened_types(
        CsvFiles.at(spark, csv_path, csv_format), partitions=partitions
    )
    write_parquet(
        records_df, output, _partition_columns(records_df.columns), overwrite=True
    )


def write_quarantine(rejected_df: DataFrame, quarantine: str) -> None:
    """Overwrite the quarantine table with the rejected lines and log their count."""
    observation = Observation()
    write_parquet(
        rejected_df.observe(observation, F.count("*").alias("lines")),
        quarantine,
        overwrite=True,
    )
    logger.info("%d lines set aside in %s", observation.get["lines"], quarantine)


def _partition_columns(columns: list[str]) -> list[str]:
    return [PICKUP_DATE] if PICKUP_DATE in columns else []
