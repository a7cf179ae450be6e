"""Map requests, cube slices and speed maps.

A map request names an optional day, day range, hour range and bounding box.
Its slice of the cube is rolled up to one report-weighted mean per cell, then
given a speed class and planar coordinates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcube.functions.geo import project_x, project_y
from fleetcube.functions.speed import contiguous_bucket, mean_speed, speed_bucket
from fleetcube.settings import DEFAULT, MAP_COLUMNS, CitySettings

# Error groups of invalid map requests, in the order they are checked.
ERROR_GROUPS = ["day", "daymin and daymax", "hourmin and hourmax", "lat and lon"]


@dataclass(frozen=True)
class MapRequest:
    """Arguments of one map; None means omitted."""
    day: int | None = None
    daymin: int | None = None
    daymax: int | None = None
    hourmin: int | None = None
    hourmax: int | None = None
    lonmin: float | None = None
    lonmax: float | None = None
    latmin: float | None = None
    latmax: float | None = None

    def error(self, s: CitySettings = DEFAULT) -> str | None:
        """The first argument group that breaks the rules, or None if valid."""
        def given(*vals):
            return [v is not None for v in vals]

        if self.day is not None and (self.daymin is not None or self.daymax is not None
                                     or not 0 <= self.day <= 6):
            return "day"
        if any(given(self.daymin, self.daymax)) and not (
                all(given(self.daymin, self.daymax)) and 0 <= self.daymin <= self.daymax <= 6):
            return "daymin and daymax"
        if any(given(self.hourmin, self.hourmax)) and not (
                all(given(self.hourmin, self.hourmax)) and 0 <= self.hourmin <= self.hourmax <= 23):
            return "hourmin and hourmax"
        box = (self.lonmin, self.lonmax, self.latmin, self.latmax)
        if any(given(*box)) and not (
                all(given(*box)) and self.lonmin <= self.lonmax and self.latmin <= self.latmax
                and self.lonmin >= s.lon_min and self.lonmax <= s.lon_max
                and self.latmin >= s.lat_min and self.latmax <= s.lat_max):
            return "lat and lon"
        return None

    def validate(self, s: CitySettings = DEFAULT) -> "MapRequest":
        err = self.error(s)
        if err:
            raise ValueError(f"invalid {err}")
        return self


def request_error(r: dict[str, Column] | None = None, s: CitySettings = DEFAULT) -> Column:
    """Column form of ``MapRequest.error`` over a requests DataFrame (null when valid)."""
    c = r or {k: F.col(k) for k in ["day", "daymin", "daymax", "hourmin", "hourmax",
                                     "lonmin", "lonmax", "latmin", "latmax"]}

    def given(k):
        return c[k].isNotNull()

    bad_day = given("day") & (given("daymin") | given("daymax") | ~c["day"].between(0, 6))
    day_range_ok = (given("daymin") & given("daymax") & (c["daymin"] >= 0)
                    & (c["daymin"] <= c["daymax"]) & (c["daymax"] <= 6))
    bad_days = (given("daymin") | given("daymax")) & ~F.coalesce(day_range_ok, F.lit(False))
    hour_ok = (given("hourmin") & given("hourmax") & (c["hourmin"] >= 0)
               & (c["hourmin"] <= c["hourmax"]) & (c["hourmax"] <= 23))
    bad_hours = (given("hourmin") | given("hourmax")) & ~F.coalesce(hour_ok, F.lit(False))
    box = ["lonmin", "lonmax", "latmin", "latmax"]
    box_ok = (given("lonmin") & given("lonmax") & given("latmin") & given("latmax")
              & (c["lonmin"] <= c["lonmax"]) & (c["latmin"] <= c["latmax"])
              & (c["lonmin"] >= s.lon_min) & (c["lonmax"] <= s.lon_max)
              & (c["latmin"] >= s.lat_min) & (c["latmax"] <= s.lat_max))
    any_box = given(box[0]) | given(box[1]) | given(box[2]) | given(box[3])
    bad_box = any_box & ~F.coalesce(box_ok, F.lit(False))
    return (F.when(bad_day, F.lit(ERROR_GROUPS[0]))
            .when(bad_days, F.lit(ERROR_GROUPS[1]))
            .when(bad_hours, F.lit(ERROR_GROUPS[2]))
            .when(bad_box, F.lit(ERROR_GROUPS[3])))


def select_cube(full: DataFrame, display_cube: DataFrame | None = None, display: bool = False) -> DataFrame:
    """The cube a request reads: the smaller display cube when ``display`` is set, else the full one.

    Without a separate display cube both are the same table.
    """
    return display_cube if (display and display_cube is not None) else full


def slice_cube(cube: DataFrame, request: MapRequest, direction: int | None = DEFAULT.direction) -> DataFrame:
    """Keep the cube rows a valid request selects; bounds inclusive, nulls fail a given test.

    ``direction=None`` keeps every direction. The predicates are plain column
    comparisons, so they reach the Parquet scan and prune partitions.
    """
    conds = []
    if direction is not None:
        conds.append(F.col("direction") == direction)
    if request.day is not None:
        conds.append(F.col("dayofweek") == request.day + 1)
    if request.daymin is not None:
        conds.append(F.col("dayofweek").between(request.daymin + 1, request.daymax + 1))
    if request.hourmin is not None:
        conds.append(F.col("hour").between(request.hourmin, request.hourmax))
    if request.lonmin is not None:
        conds.append(F.col("longitude").between(request.lonmin, request.lonmax))
        conds.append(F.col("latitude").between(request.latmin, request.latmax))
    for cond in conds:
        cube = cube.where(cond)
    return cube


def cell_totals(cube: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Merge stored partials into one total per cell (and the ``by`` columns).

    The mean is taken later from the totals, so it is report-weighted and not
    a mean of slot means.
    """
    return (cube.groupBy(*by, "longitude", "latitude")
            .agg(F.sum("speed_sum").alias("total"), F.sum("speed_count").alias("speed_count")))


def map_points(cells: DataFrame, by: tuple[str, ...] = (), contiguous: bool = False,
               s: CitySettings = DEFAULT, extra: tuple[str, ...] = ()) -> DataFrame:
    """Turn per-cell totals into map rows: x, y, bucket, longitude, latitude, speed."""
    total, count = F.col("total"), F.col("speed_count")
    bucket = contiguous_bucket(total, count) if contiguous else speed_bucket(total, count)
    return cells.select(
        *by,
        project_x(F.col("longitude"), s).cast("double").alias("x"),
        project_y(F.col("latitude"), s).cast("double").alias("y"),
        bucket.alias("bucket"),
        F.col("longitude"), F.col("latitude"),
        mean_speed(total, count).alias("speed"),
        *extra,
    )


def speed_map(cube: DataFrame, request: MapRequest = MapRequest(), direction: int | None = DEFAULT.direction,
              contiguous: bool = False, s: CitySettings = DEFAULT) -> DataFrame:
    """Answer one map request over a cube: slice, roll up per cell, classify and project."""
    request.validate(s)
    cells = cell_totals(slice_cube(cube, request, direction))
    return map_points(cells, contiguous=contiguous, s=s).select(*MAP_COLUMNS)
