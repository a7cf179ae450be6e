"""Per-vehicle sequence operators that stay balanced when one vehicle sends a large share of the feed.

Ordering a vehicle's reports with a window over the vehicle alone would put
all of a chatty vehicle's reports in one task. Instead reports are ordered and
grouped within (vehicle, day), and only the few rows that this leaves of each
day are put in order over the vehicle's days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _within_day(entity: str, order: list[str]):
    return Window.partitionBy(entity, "day").orderBy(*order)


def with_neighbours(df: DataFrame, entity: str, order: list[str], carry: list[str]) -> DataFrame:
    """Add ``day``, ``rec`` (the ``order`` and ``carry`` columns of a row), ``prev`` (``rec`` of the
    row before on the same day, null for the day's first) and ``last_of_day``.

    Rows are ordered by ``order``, whose first column is a time.
    """
    w = _within_day(entity, order)
    return (df.withColumn("day", F.to_date(order[0]))
            .withColumn("rec", F.struct(*order, *carry))
            .withColumn("prev", F.lag("rec").over(w))
            .withColumn("last_of_day", F.lead("rec").over(w).isNull()))


def number_runs(df: DataFrame, entity: str, order: list[str], starts: Column) -> DataFrame:
    """Number the runs of each day from 1 on as ``run``; ``starts`` marks the rows that open one."""
    return df.withColumn("run", F.sum(F.when(starts, 1).otherwise(0)).over(_within_day(entity, order)))


def numbered_over_days(pieces: DataFrame, entity: str, order: list[str], starts: Column) -> DataFrame:
    """Number whole runs as ``whole``, given ``pieces`` of them; ``starts`` marks pieces that continue none.

    ``starts`` may look back with ``before``. There are few pieces a day, so all of one
    entity fit a task.
    """
    w = Window.partitionBy(entity).orderBy(*order)
    marked = pieces.withColumn("before", F.lag(F.struct(*pieces.columns)).over(w))
    return marked.withColumn("whole", F.sum(F.when(starts, 1).otherwise(0)).over(w)).drop("before")


def joined_over_days(pieces: DataFrame, entity: str, order: list[str], starts: Column, *sums) -> DataFrame:
    """Aggregate ``pieces`` of runs to whole runs, see ``numbered_over_days``."""
    return numbered_over_days(pieces, entity, order, starts).groupBy(entity, "whole").agg(*sums).drop("whole")


def with_previous(df: DataFrame, entity: str, order: list[str], carry: list[str]) -> DataFrame:
    """Add ``prev``, the ``order`` and ``carry`` columns of an entity's row before, whatever day that lies in.

    Rows are ordered within each day; only each day's first and last row are then ordered over all days.
    """
    near = with_neighbours(df, entity, order, carry)
    edges = near.where(F.col("prev").isNull() | F.col("last_of_day"))
    before = F.lag("rec").over(Window.partitionBy(entity).orderBy(*order))
    firsts = edges.withColumn("before", before).where(F.col("prev").isNull()).withColumn("prev", F.col("before"))
    columns = [*df.columns, "prev"]
    return near.where(F.col("prev").isNotNull()).select(*columns).unionByName(firsts.select(*columns))
