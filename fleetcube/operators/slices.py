"""Sums of many cube slices at once, each slice a span of days, of hours and a box, at its own moment.

The cube is dealt out by map tile and each tile meets the requests that touch it, in the order of time. A tile
keeps running sums over days and hours, so a slice costs four look-ups a cell, however many weekly slots it spans.
Requests that ask the same of a tile are answered together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tiles are a fiftieth of a degree wide, 20 by 20 cells of the default grid.
TILES_PER_DEGREE = 50
# Place 0 of both holds the rows without a day or hour, which count where nothing is asked of it.
DAYS, HOURS = 8, 25
# Different slices answered at once; bounds the memory of a task.
AT_ONCE = 250
# Requests in one row of answers. Spark holds all that it lists from a row, so this bounds memory too.
TOGETHER = 100
SPANS = ["day_from", "day_to", "hour_from", "hour_to"]
CELLS = {"x": "double", "y": "double", "longitude": "double", "latitude": "double", "total": "long", "n": "long"}
SUMS = f"requests array<long>, cells array<struct<{', '.join(f'{c}: {kind}' for c, kind in CELLS.items())}>>"


class _Tile:
    """The cells of one tile with their sums by day and hour, as of the last change."""

    def __init__(self):
        self.places: dict[complex, int] = {}
        self.positions = np.empty((2, 0))
        self.sums = np.zeros((2, DAYS, HOURS, 0), np.int64)
        self.running = None

    def change(self, rows: dict[str, np.ndarray]) -> None:
        cells, first, cell = np.unique(rows["west"] + 1j * rows["south"], return_index=True, return_inverse=True)
        first = first[[c not in self.places for c in cells.tolist()]]
        self.positions = np.hstack([self.positions, [rows["x"][first], rows["y"][first]]])
        at = np.array([self.places.setdefault(c, len(self.places)) for c in cells.tolist()])[cell]
        if len(first):
            self.sums = np.concatenate([self.sums, np.zeros((2, DAYS, HOURS, len(first)), np.int64)], axis=-1)
        for sums, added in zip(self.sums, (rows["total"], rows["n"])):
            np.add.at(sums, (rows["day_from"], rows["hour_from"], at), added)
        self.running = None

    def answer(self, rows: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Rows of ``SUMS``: the requests that ask the same, and the cells that they get."""
        if self.running is None:
            self.running = np.pad(self.sums, ((0, 0), (1, 0), (1, 0), (0, 0))).cumsum(axis=1).cumsum(axis=2)
        cells = np.array(list(self.places), complex)
        lon, lat = cells.real, cells.imag
        # Boxes that hold the whole tile ask the same of it.
        box = [np.maximum(rows["west"], lon.min()), np.minimum(rows["east"], lon.max()),
               np.maximum(rows["south"], lat.min()), np.minimum(rows["north"], lat.max())]
        asked = [*(rows[c] for c in SPANS), *box]
        order = np.lexsort(asked)
        asked = [c[order] for c in asked]
        differs = np.any([c[1:] != c[:-1] for c in asked], axis=0)
        turns = np.concatenate([[0], np.flatnonzero(differs) + 1])
        place = np.arange(len(order)) - np.repeat(turns, np.diff(turns, append=len(order)))
        first = np.append(np.flatnonzero(place % TOGETHER == 0), len(order))
        requests = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(rows["request_id"][order]))
        for low in range(0, len(requests), AT_ONCE):
            day, to_day, hour, to_hour, west, east, south, north = (c[first[low:-1][:AT_ONCE], None] for c in asked)
            day, to_day, hour, to_hour = day[:, 0], to_day[:, 0] + 1, hour[:, 0], to_hour[:, 0] + 1
            total, n = (r[to_day, to_hour] - r[day, to_hour] - r[to_day, hour] + r[day, hour] for r in self.running)
            inside = (n > 0) & (lon >= west) & (lon <= east) & (lat >= south) & (lat <= north)
            at = np.nonzero(inside)[1]
            found = pa.StructArray.from_arrays(
                [pa.array(c) for c in (*self.positions[:, at], lon[at], lat[at], total[inside], n[inside])],
                list(CELLS))
            ends = np.concatenate([[0], np.cumsum(inside.sum(axis=1))])
            yield pa.RecordBatch.from_arrays(
                [requests.slice(low, AT_ONCE), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)],
                ["requests", "cells"])


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, tile = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
        turns = np.flatnonzero((np.diff(rows["tile"]) != 0) | (np.diff(rows["asks"].astype(np.int8)) != 0)) + 1
        for start, end in zip([0, *turns], [*turns, batch.num_rows]):
            if rows["tile"][start] != number:
                number, tile = rows["tile"][start], _Tile()
            if not rows["asks"][start]:
                tile.change({name: column[start:end] for name, column in rows.items()})
            elif tile.places:
                yield from tile.answer({name: column[start:end] for name, column in rows.items()})


def sums_by_request(sums: DataFrame) -> DataFrame:
    """Rows of ``SUMS`` as one row for each request and cell."""
    # Requests are told apart last, so each cell is read once for all that share it.
    return sums.select("requests", F.inline("cells")).select(F.explode("requests").alias("request_id"), *CELLS)


def _tile(lon: Column, lat: Column) -> Column:
    return F.floor(lat * TILES_PER_DEGREE) * 100_000 + F.floor(lon * TILES_PER_DEGREE)


def tile_extents(cube: DataFrame) -> DataFrame:
    """The tiles that hold cells, each only as wide as its cells, so few boxes meet one in vain."""
    return cube.groupBy(_tile(F.col("longitude"), F.col("latitude")).alias("tile")).agg(
        F.min("longitude").alias("tile_west"), F.max("longitude").alias("tile_east"),
        F.min("latitude").alias("tile_south"), F.max("latitude").alias("tile_north"))


def slice_sums(changes: DataFrame, requests: DataFrame, tiles: DataFrame, shared: bool = False) -> DataFrame:
    """The sums of the cells in each slice, one row for each request and cell.

    With ``shared``, requests that get the same cells stand in one row with them: ``SUMS``, see ``sums_by_request``.

    ``changes`` are cube rows with the ``moment`` from which they count and the place ``x``, ``y`` of their cell on
    the plot; negative sums take rows back.
    A request sees the changes up to its own ``moment``. Sums are in thousandths of a mph.
    ``tiles`` are the ``tile_extents`` of the changes.
    """
    def place(name: str, first: int, last: int) -> Column:
        return F.when(F.col(name).between(first, last), F.col(name) - first + 1).otherwise(0)

    def span(filters: list[tuple[str, str]], last: int) -> list[Column]:
        """First and last place of the first filter that is given, or all places."""
        return [F.coalesce(*[F.col(pair[end]) + 1 for pair in filters], F.lit((0, last)[end])) for end in (0, 1)]

    day, hour = place("dayofweek", 1, 7), place("hour", 0, 23)
    none = F.lit(0).cast("long")
    rows = changes.select(
        _tile(F.col("longitude"), F.col("latitude")).alias("tile"), "moment", F.lit(False).alias("asks"), none.alias("request_id"),
        day.alias("day_from"), day.alias("day_to"), hour.alias("hour_from"), hour.alias("hour_to"),
        *[F.col(c).alias(side) for c, side in zip(["longitude"] * 2 + ["latitude"] * 2, ["west", "east", "south", "north"])],
        (F.col("speed_sum") * 1000).cast("long").alias("total"), F.col("speed_count").alias("n"), "x", "y")
    days, hours = span([("day", "day"), ("daymin", "daymax")], DAYS - 1), span([("hourmin", "hourmax")], HOURS - 1)
    sides = {"west": ("lonmin", "-inf"), "east": ("lonmax", "inf"), "south": ("latmin", "-inf"), "north": ("latmax", "inf")}
    asked = requests.select(
        "moment", F.lit(True).alias("asks"), "request_id", days[0].alias("day_from"), days[1].alias("day_to"),
        hours[0].alias("hour_from"), hours[1].alias("hour_to"),
        *[F.coalesce(F.col(c), F.lit(float(end))).alias(side) for side, (c, end) in sides.items()],
        none.alias("total"), none.alias("n"), *[F.lit(None).cast("double").alias(c) for c in ("x", "y")])
    meets = ((F.col("west") <= F.col("tile_east")) & (F.col("east") >= F.col("tile_west"))
             & (F.col("south") <= F.col("tile_north")) & (F.col("north") >= F.col("tile_south")))
    met = asked.join(tiles, meets).select(*rows.columns)
    # A few small tiles make very many answers, so they are dealt out by number and not by size.
    tasks = int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Slices alike lie side by side, so that a batch has few different ones.
    sums = (rows.unionByName(met).repartition(tasks, "tile").sortWithinPartitions("tile", "moment", "asks", *SPANS)
            .drop("moment").mapInArrow(_answers, SUMS))
    return sums if shared else sums_by_request(sums)
