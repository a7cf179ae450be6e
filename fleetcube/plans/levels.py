"""Months in which the speed of a cell changes and stays changed for a while, as where a street is dug up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcube.operators.cube import current_loads
from fleetcube.session import use_utc
from fleetcube.settings import CELL, DEFAULT
from fleetcube.sources.tables import read_table

# The median of the square of a standard normal value.
MEDIAN_SQUARE = 0.4549


def segment_starts(values: np.ndarray, weights: np.ndarray, penalty: float) -> list[int]:
    """Where new levels begin when ``values`` are cut into levels with the least weighted squared
    distance from their means, each cut costing ``penalty``."""
    n = len(values)
    w, wx, wxx = (np.concatenate([[0], np.cumsum(s)]) for s in (weights, weights * values, weights * values ** 2))
    best, cut = np.zeros(n + 1), np.zeros(n + 1, int)
    best[0] = -penalty
    for end in range(1, n + 1):
        begin = np.arange(end)
        spread = wxx[end] - wxx[begin] - (wx[end] - wx[begin]) ** 2 / (w[end] - w[begin])
        costs = best[:end] + spread + penalty
        cut[end] = np.argmin(costs)
        best[end] = costs[cut[end]]
    starts, at = [], n
    while cut[at]:
        at = cut[at]
        starts.append(int(at))
    return starts[::-1]


def level_changes(cube: DataFrame, penalty: float = 16.0, direction: int = DEFAULT.direction) -> DataFrame:
    """Each month with which a cell's speed takes another level, from current monthly cube rows.

    A cell's month is measured by how far its reports lie from the city's mean speeds at their weekdays and
    hours, so that a month with more reports at night is no faster for it. How much chance moves
    such a measure is taken from all cells' steps from month to month, most of which are no change of level.
    A level must then explain ``penalty`` times that variance, so 16 asks for four standard deviations. Cells
    with fewer than two months have no change; rows without a readable time are left out.
    """
    rows = cube.where((F.col("direction") == direction) & F.col("dayofweek").isNotNull() & F.col("hour").isNotNull())
    # A row for each hour of the week.
    usual = F.broadcast(rows.groupBy("dayofweek", "hour").agg(
        (F.sum("speed_sum") / F.sum("speed_count")).cast("double").alias("usual")))
    months = (rows.join(usual, ["dayofweek", "hour"]).groupBy(*CELL, "period_start")
              .agg(F.sum("speed_count").alias("n"), F.sum(F.col("speed_sum").cast("double")).alias("total"),
                   F.sum(F.col("usual") * F.col("speed_count")).alias("expected"))
              .select(*CELL, "period_start", "n", (F.col("total") / F.col("n")).alias("speed"),
                      ((F.col("total") - F.col("expected")) / F.col("n")).alias("off")))
    before = Window.partitionBy(*CELL).orderBy("period_start")
    step = (F.col("off") - F.lag("off").over(before)) ** 2 / (1 / F.col("n") + 1 / F.lag("n").over(before))
    noise = months.select(step.alias("step")).agg((F.percentile_approx("step", 0.5) / MEDIAN_SQUARE).alias("noise"))
    series = (months.groupBy(*CELL)
              .agg(F.sort_array(F.collect_list(F.struct("period_start", "n", "speed", "off"))).alias("m"))
              .where(F.size("m") > 1).crossJoin(F.broadcast(noise))  # a single row
              .select(*CELL, "noise", *(F.col(f"m.{c}").alias(c) for c in ("period_start", "n", "speed", "off"))))

    def changes(batches):
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                n, speed, off = (np.array(row[c], float) for c in ("n", "speed", "off"))
                noise = max(row["noise"] or 0, 1e-6)
                cuts = segment_starts(off, n / noise, penalty)
                for begin, at, end in zip([0, *cuts], cuts, [*cuts[1:], len(n)]):
                    old, new = slice(begin, at), slice(at, end)
                    change = np.average(off[new], weights=n[new]) - np.average(off[old], weights=n[old])
                    speeds = [np.average(speed[level], weights=n[level]) for level in (old, new)]
                    found.append((row["longitude"], row["latitude"], row["period_start"][at], *speeds, change,
                                  abs(change) / np.sqrt(noise / n[old].sum() + noise / n[new].sum())))
            kinds = [pa.float64(), pa.float64(), pa.date32(), *[pa.float64()] * 4]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(list(zip(*found)) or [[]] * 7, kinds)],
                [*CELL, "period_start", "speed_before", "speed_after", "change", "deviations"])

    return series.mapInArrow(changes, "longitude double, latitude double, period_start date, speed_before double, "
                                      "speed_after double, change double, deviations double")


def speed_level_changes(spark: SparkSession, folder: str, penalty: float = 16.0) -> DataFrame:
    """Changes of level in the stored monthly cubes of a part of the fleet."""
    use_utc(spark)
    return level_changes(current_loads(read_table(spark, folder, "fleet_cubes")), penalty)
