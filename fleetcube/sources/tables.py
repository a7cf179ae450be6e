"""Readers for the fleet tables, each with its declared schema (nothing is inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcube.settings import (CUBE_BATCHES_SCHEMA, CUBE_SCHEMA, LOG_LINES_SCHEMA,
                                MAP_REQUESTS_SCHEMA, PINGS_SCHEMA)

SCHEMAS = {
    "log_lines": LOG_LINES_SCHEMA,
    "pings": PINGS_SCHEMA,
    "cube_batches": CUBE_BATCHES_SCHEMA,
    "map_requests": MAP_REQUESTS_SCHEMA,
    # Tables of the same layout: files delivered again, whole working days, and a year of cubes of one fleet.
    "log_corrections": LOG_LINES_SCHEMA,
    "fleet_days": PINGS_SCHEMA,
    "fleet_cubes": CUBE_BATCHES_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The log_lines table."""
    return read_table(spark, folder, "log_lines")


def read_pings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pings")


def read_cube_batches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cube_batches")


def read_map_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "map_requests")


def scan_log_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read raw log files as text, one row per line, with the file each line came from.

    Works on any Hadoop file system URI and glob. Headers get no special
    treatment; they fail the speed test downstream like any other bad line.
    """
    lines = spark.read.text(paths)
    return lines.select(F.input_file_name().alias("file_name"), "value")


def read_cube(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored cube with its schema, columns in cube order.

    Giving the schema keeps the partition columns ``direction`` and
    ``dayofweek`` at their declared types.
    """
    return spark.read.schema(CUBE_SCHEMA).parquet(path).select(*CUBE_SCHEMA.names)
