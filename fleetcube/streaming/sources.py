"""Streaming sources with declared schemas: the report feed, map requests and raw log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcube.settings import MAP_REQUESTS_SCHEMA, PINGS_SCHEMA

# Braces make a pattern of the exact name: a stream accepts one file only by pattern.
PINGS_TABLE = "{pings}.parquet"
REQUESTS_TABLE = "{map_requests}.parquet"


def table_stream(spark: SparkSession, folder: str, pattern: str | None, schema,
                 max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files at the paths in ``folder`` that match ``pattern`` (all in it when None).

    A matching path may be one file or a folder of part files. The pattern stands in
    the path, as a filter on names would be held against the part files.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}" if pattern else folder)


def ping_stream(spark: SparkSession, folder: str, max_files: int | None = None,
                pattern: str | None = PINGS_TABLE) -> DataFrame:
    """The report feed as a stream; new matching files in ``folder`` arrive as new deliveries."""
    return table_stream(spark, folder, pattern, PINGS_SCHEMA, max_files)


def request_stream(spark: SparkSession, folder: str, max_files: int | None = None,
                   pattern: str | None = REQUESTS_TABLE) -> DataFrame:
    """Logged map requests as a stream."""
    return table_stream(spark, folder, pattern, MAP_REQUESTS_SCHEMA, max_files)


def log_file_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Raw log text files under ``folder`` as a stream of lines, each with its file's path.

    Each file is read once; the checkpoint remembers which files were taken.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    lines = reader.text(folder)
    return lines.select(F.col("_metadata.file_path").alias("file_name"), "value")
