"""The weekly speed cube: additive sums and counts per slot, direction and cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcube.settings import CUBE_KEY, CUBE_SCHEMA


def aggregate_cube(observations: DataFrame) -> DataFrame:
    """Sum and count speeds by the five cube keys.

    Every observation counts, repeats included, and null keys form their own
    groups. The plan is a partial aggregate before the shuffle and a final one
    after it, so at most one row per key and task crosses the network; a hot
    key costs no more than any other.
    """
    return (observations.groupBy(*CUBE_KEY)
            .agg(F.sum("speed_milli").cast("decimal(18,3)").alias("speed_sum"),
                 F.count(F.lit(1)).alias("speed_count"))
            .select(*CUBE_SCHEMA.names))


def merge_cubes(*cubes: DataFrame) -> DataFrame:
    """Add cubes by key (nulls matching nulls); new keys are inserted."""
    union = cubes[0].select(*CUBE_SCHEMA.names)
    for other in cubes[1:]:
        union = union.unionByName(other.select(*CUBE_SCHEMA.names))
    return (union.groupBy(*CUBE_KEY)
            .agg(F.sum("speed_sum").cast("decimal(18,3)").alias("speed_sum"),
                 F.sum("speed_count").alias("speed_count"))
            .select(*CUBE_SCHEMA.names))


def cube_layout(cube: DataFrame) -> DataFrame:
    """Arrange a cube for storage partitioned by direction and dayofweek.

    The cube is bounded by cells x slots x directions, so one shuffle of it is
    cheap; each partition folder then gets one file, sorted by latitude and
    longitude so that box queries skip row groups by their min/max statistics.
    """
    return (cube.repartition("direction", "dayofweek")
                .sortWithinPartitions("latitude", "longitude"))


CUBE_PARTITIONS = ["direction", "dayofweek"]


def current_loads(batches: DataFrame) -> DataFrame:
    """Rows of the current cube: for each batch, only its latest load.

    A batch loaded again replaces its earlier, possibly partial, load. The
    latest-load table has one row per batch, so adaptive execution broadcasts
    it once its measured size is small and falls back to a shuffle join if not.
    """
    latest = batches.groupBy("batch_id").agg(F.max("loaded_at").alias("loaded_at"))
    return batches.join(latest, ["batch_id", "loaded_at"], "left_semi")


def current_cube_rows(batches: DataFrame) -> DataFrame:
    """The current cube rows without batch columns; batches add up downstream."""
    return current_loads(batches).select(*CUBE_SCHEMA.names)
