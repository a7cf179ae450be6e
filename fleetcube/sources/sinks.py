"""Sinks of the speed cube and the maps: JSON Lines export and relational tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcube.settings import CUBE_SCHEMA


def map_json_lines(points: DataFrame) -> DataFrame:
    """One JSON object per map row in the service's response shape.

    Keys come in the order x, y, bucket, longitude, latitude, speed; x, y and
    speed are strings with exactly three decimals (trailing zeros kept).
    """
    def three_places(c: str):
        return F.col(c).cast("decimal(20,3)").cast("string")

    body = F.struct(three_places("x").alias("x"), three_places("y").alias("y"),
                    F.col("bucket"), F.col("longitude"), F.col("latitude"),
                    three_places("speed").alias("speed"))
    return points.select(F.to_json(body).alias("json"))


# Column types of the cube in a relational database; coordinates and sums keep three decimals.
JDBC_CUBE_COLUMN_TYPES = ("dayofweek INTEGER, hour INTEGER, direction BIGINT, latitude DECIMAL(9,3), "
                          "longitude DECIMAL(9,3), speed_sum DECIMAL(18,3), speed_count BIGINT")


def write_cube_jdbc(cube: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a database table with the cube, whatever it held before.

    The table is made anew with three-decimal coordinate columns, as an existing
    one may hold fewer decimals or refuse the null keys of unreadable times.
    """
    props = dict(properties or {})
    (cube.write.mode("overwrite")
         .option("createTableColumnTypes", JDBC_CUBE_COLUMN_TYPES)
         .jdbc(url, table, properties=props))


def read_cube_jdbc(spark: SparkSession, url: str, table: str,
                   properties: dict[str, str] | None = None) -> DataFrame:
    """Read a cube table back from a database with the cube's column types."""
    raw = spark.read.jdbc(url, table, properties=dict(properties or {}))
    cols = {c.lower(): c for c in raw.columns}
    return raw.select(*[F.col(cols[f.name]).cast(f.dataType).alias(f.name) for f in CUBE_SCHEMA.fields])
