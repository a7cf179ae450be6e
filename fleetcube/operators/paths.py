"""Shortest ways over a grid of cells, solved tile by tile.

Each round solves the tiles that were offered a faster way in. Inside a tile
that is Dijkstra's algorithm over its own cells. Only cells that became faster
pass times on, and only those next to another tile reach it. The number
of rounds so depends on how many tiles a way crosses, not on how many cells.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcube.functions.geo import EARTH_RADIUS_MILES
from fleetcube.operators.grid import EIGHT
from fleetcube.sources.store import settled

TILE = 128  # cells along each side

CELLS = "tx long, ty long, gx long, gy long, mph double, seconds double, improved boolean"


def miles_between(lon1, lat1, lon2, lat2):
    """Great-circle distance in miles of positions in degrees; works on arrays."""
    p1, p2 = np.radians(lat1), np.radians(lat2)
    half = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_MILES * np.arcsin(np.minimum(1.0, np.sqrt(half)))


def _crossing(gx, gy, mph, other_gx, other_gy, other_mph, unit: float):
    """Seconds between two touching cells: half the way at the speed of each."""
    miles = miles_between(gx * unit, gy * unit, other_gx * unit, other_gy * unit)
    return 3600 * (miles / 2 / mph + miles / 2 / other_mph)


def _solve_tile(cells: pd.DataFrame, unit: float) -> pd.DataFrame:
    """Spread the ``offered`` times over one tile's cells; ``improved`` marks those that became faster."""
    gx, gy, mph = (cells[c].to_numpy() for c in ("gx", "gy", "mph"))
    old = cells["seconds"].fillna(np.inf).to_numpy()
    best = np.minimum(old, cells["offered"].fillna(np.inf).to_numpy())
    place = {cell: k for k, cell in enumerate(zip(gx.tolist(), gy.tolist()))}
    queue = [(best[k], k) for k in np.flatnonzero(best < old).tolist()]
    heapq.heapify(queue)
    while queue:
        seconds, k = heapq.heappop(queue)
        if seconds > best[k]:
            continue
        for dx, dy in EIGHT:
            n = place.get((gx[k] + dx, gy[k] + dy))
            if n is not None:
                there = seconds + _crossing(gx[k], gy[k], mph[k], gx[n], gy[n], mph[n], unit)
                if there < best[n]:
                    best[n] = there
                    heapq.heappush(queue, (there, n))
    return cells.drop(columns="offered").assign(seconds=np.where(np.isinf(best), np.nan, best), improved=best < old)


def least_times(cells: DataFrame, start: tuple[int, int], unit: float = 0.001, tile: int = TILE) -> DataFrame:
    """Least seconds from cell ``start`` to every cell that touching cells lead to: ``(gx, gy, seconds)``.

    ``cells`` has distinct grid positions gx, gy in whole steps of ``unit`` degrees, and a speed
    ``mph`` above 0. Cells touch at sides and corners. A start that is no cell reaches nothing.
    """
    at = [F.floor(F.col(c) / tile).cast("long").alias(t) for c, t in (("gx", "tx"), ("gy", "ty"))]
    state = settled(cells.select(*at, "gx", "gy", "mph", F.lit(None).cast("double").alias("seconds"),
                                 F.lit(False).alias("improved")))
    offers = state.where((F.col("gx") == start[0]) & (F.col("gy") == start[1])).select(
        "tx", "ty", "gx", "gy", F.lit(0.0).alias("offered"))
    while not offers.isEmpty():
        tiles = offers.select("tx", "ty").distinct()
        solved = (state.join(tiles, ["tx", "ty"], "left_semi").join(offers.drop("tx", "ty"), ["gx", "gy"], "left")
                  .groupBy("tx", "ty").applyInPandas(lambda own: _solve_tile(own, unit), CELLS))
        rest = state.join(tiles, ["tx", "ty"], "left_anti").withColumn("improved", F.lit(False))
        state = settled(rest.unionByName(solved))
        offers = settled(_offers(state, at, unit))
    return state.where(F.col("seconds").isNotNull()).select("gx", "gy", "seconds")


def _offers(state: DataFrame, at: list, unit: float) -> DataFrame:
    """Faster times that improved cells offer to touching cells of other tiles."""
    moves = F.array(*[F.struct((F.col("gx") + dx).alias("gx"), (F.col("gy") + dy).alias("gy")) for dx, dy in EIGHT])
    sent = (state.where("improved").select(
        F.col("tx").alias("from_tx"), F.col("ty").alias("from_ty"), F.col("gx").alias("from_gx"),
        F.col("gy").alias("from_gy"), F.col("mph").alias("from_mph"), F.col("seconds").alias("from_seconds"),
        F.explode(moves).alias("to")).select("*", "to.gx", "to.gy").select("*", *at)
        .where((F.col("tx") != F.col("from_tx")) | (F.col("ty") != F.col("from_ty"))))

    @F.pandas_udf("double")
    def crossing(gx: pd.Series, gy: pd.Series, mph: pd.Series, x: pd.Series, y: pd.Series, v: pd.Series) -> pd.Series:
        return _crossing(gx, gy, mph, x, y, v, unit)

    met = sent.drop("tx", "ty").join(state.select("tx", "ty", "gx", "gy", "mph", "seconds"), ["gx", "gy"])
    return (met.withColumn("offered", F.col("from_seconds") + crossing("from_gx", "from_gy", "from_mph", "gx", "gy", "mph"))
            .where(F.col("seconds").isNull() | (F.col("offered") < F.col("seconds")))
            .groupBy("tx", "ty", "gx", "gy").agg(F.min("offered").alias("offered")))
