"""Neighbourhood operators on grid cells: connected regions, smoothing and hole filling.

Cells are addressed by whole grid units (thousandths of a degree on the
default grid), so neighbour tests are exact integer comparisons. Steps join
cells with their shifted copies or search blocks of the grid, so no cell set is
ever gathered in one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcube.llm.graph import connected_components
from fleetcube.sources.store import settled

FOUR = [(1, 0), (-1, 0), (0, 1), (0, -1)]
EIGHT = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0)]


def shifted(cells: DataFrame, offsets: list[tuple[int, int]], value: str, include_self: bool) -> DataFrame:
    """Each cell's ``value`` sent to every offset cell (and itself when asked)."""
    moves = ([(0, 0)] if include_self else []) + offsets
    targets = F.array(*[F.struct((F.col("gx") + dx).alias("gx"), (F.col("gy") + dy).alias("gy"))
                        for dx, dy in moves])
    return (cells.select(F.explode(targets).alias("t"), F.col(value).alias("v"))
                 .select(F.col("t.gx").alias("gx"), F.col("t.gy").alias("gy"), "v"))


# Width in cells of the blocks whose regions are found at once; bounds the memory of a task.
BLOCK = 256


def _regions_in_block(cells: pd.DataFrame) -> pd.DataFrame:
    """Each cell of one block with the smallest cell it reaches within the block."""
    found = dict.fromkeys(sorted(zip(cells["gx"].tolist(), cells["gy"].tolist())))
    for first in found:
        if found[first] is None:
            found[first], todo = first, [first]
            while todo:
                x, y = todo.pop()
                for dx, dy in EIGHT:
                    near = x + dx, y + dy
                    if found.get(near, near) is None:
                        found[near] = first
                        todo.append(near)
    return pd.DataFrame([(*cell, *first) for cell, first in found.items()], columns=["gx", "gy", "rx", "ry"])


def connected_regions(cells: DataFrame) -> DataFrame:
    """Label 8-connected cells with their region's smallest cell (by gx, then gy).

    ``cells`` has integer columns gx, gy. Blocks of the grid are searched on their own. Only the
    regions that touch across the edge of a block are then joined, in rounds whose number grows with the logarithm
    of the blocks a region winds through, not with its length in cells.
    """
    def block(x: Column, y: Column) -> Column:
        return F.struct(F.floor(x / BLOCK), F.floor(y / BLOCK))

    def node(x: str, y: str) -> Column:
        """A cell as one number, in the order of gx, then gy."""
        return F.shiftleft(F.col(x).cast("long"), 32) + F.col(y) + (1 << 31)

    keys = cells.select(F.col("gx").cast("long"), F.col("gy").cast("long")).distinct()
    labels = settled(keys.groupBy(F.floor(F.col("gx") / BLOCK), F.floor(F.col("gy") / BLOCK))
                     .applyInPandas(_regions_in_block, "gx long, gy long, rx long, ry long")
                     .select("gx", "gy", node("rx", "ry").alias("region")))
    at_edge = labels.where(F.pmod("gx", F.lit(BLOCK)).isin(0, BLOCK - 1) | F.pmod("gy", F.lit(BLOCK)).isin(0, BLOCK - 1))
    moves = F.array(*[F.struct((F.col("gx") + dx).alias("x"), (F.col("gy") + dy).alias("y")) for dx, dy in EIGHT])
    across = (at_edge.select("gx", "gy", F.col("region").alias("a"), F.inline(moves))
              .where(block(F.col("gx"), F.col("gy")) != block(F.col("x"), F.col("y")))
              .select("a", F.col("x").alias("gx"), F.col("y").alias("gy")))
    roots = connected_components(across.join(at_edge, ["gx", "gy"]).select("a", F.col("region").alias("b")))
    whole = labels.join(roots, F.col("region") == F.col("node"), "left").withColumn("root", F.coalesce("root", "region"))
    return whole.select("gx", "gy", F.shiftright("root", 32).alias("region_gx"),
                        (F.col("root").bitwiseAND((1 << 32) - 1) - (1 << 31)).alias("region_gy"))


def neighbour_average(cells: DataFrame, value: str, rounds: int) -> DataFrame:
    """``rounds`` times, replace every cell's value by the plain mean of its own and its
    four neighbours' values, counting only neighbours that are cells; all at once."""
    keys = cells.select("gx", "gy")
    current = cells.select("gx", "gy", F.col(value).alias("v"))
    for _ in range(rounds):
        offered = shifted(current, FOUR, "v", include_self=True)
        current = offered.join(keys, ["gx", "gy"]).groupBy("gx", "gy").agg(F.avg("v").alias("v"))
    return current.withColumnRenamed("v", value)


def neighbour_mean_outside(cells: DataFrame, value: str) -> DataFrame:
    """For every non-cell with at least one of its eight neighbours a cell: the plain mean of
    those neighbours' values and how many there are."""
    offered = shifted(cells, EIGHT, value, include_self=False)
    return (offered.join(cells.select("gx", "gy"), ["gx", "gy"], "left_anti")
            .groupBy("gx", "gy").agg(F.avg("v").alias(value), F.count(F.lit(1)).alias("n_neighbours")))
