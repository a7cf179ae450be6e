"""Column functions for time slots, headings, grid cells and map positions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetcube.settings import DEFAULT, CitySettings

EARTH_RADIUS_MILES = 3958.8


def day_of_week(ts: Column) -> Column:
    """1 = Sunday ... 7 = Saturday, in the session zone (UTC)."""
    return F.dayofweek(ts)


def hour_of_day(ts: Column) -> Column:
    """0-23, in the session zone (UTC)."""
    return F.hour(ts)


def heading_direction(heading: Column, sector: float = DEFAULT.heading_sector) -> Column:
    """floor(heading / sector): 0 for [0, 180), 1 for [180, 360).

    Headings are not normalised, so 360 gives 2 and -1 gives -1; NaN gives 0.
    """
    return F.when(F.isnan(heading), F.lit(0).cast("long")).otherwise(F.floor(heading / sector))


def snap_to_grid(coord: Column, decimals: int = DEFAULT.grid_decimals) -> Column:
    """Cell centre: the coordinate rounded half away from zero."""
    return F.round(coord, decimals)


def grid_decimals_for(metres: float) -> int:
    """Decimals of a grid whose cells are about ``metres`` wide (3 for 100 m)."""
    import math
    return int(round(5 - math.log10(metres)))


def inside_region(lon: Column, lat: Column, s: CitySettings = DEFAULT) -> Column:
    """Strictly inside the service region; null and NaN fail."""
    return ((lon > s.lon_min) & (lon < s.lon_max) & (lat > s.lat_min) & (lat < s.lat_max)
            & ~F.isnan(lon) & ~F.isnan(lat))


def cell_inside_region(lon: Column, lat: Column, s: CitySettings = DEFAULT) -> Column:
    """Cell centre inside the service region, edges included."""
    return lon.between(s.lon_min, s.lon_max) & lat.between(s.lat_min, s.lat_max)


def _exact(coord: Column) -> Column:
    return coord.cast("decimal(20,9)")


def project_x(lon: Column, s: CitySettings = DEFAULT) -> Column:
    """Planar x of a cell, computed exactly in decimals and rounded half up to 3 places."""
    return F.round(F.lit(s.x_scale) * _exact(lon) + F.lit(s.x_offset), 3)


def project_y(lat: Column, s: CitySettings = DEFAULT) -> Column:
    """Planar y of a cell, computed exactly in decimals and rounded half up to 3 places."""
    return F.round(F.lit(s.y_scale) * _exact(lat) + F.lit(s.y_offset), 3)


def thousandths(coord: Column) -> Column:
    """A three-decimal coordinate as a whole number of thousandths, for exact neighbour tests."""
    return F.round(coord * 1000).cast("long")


def from_thousandths(units: Column) -> Column:
    return (units.cast("decimal(20,0)") * F.lit(Decimal("0.001"))).cast("double")


def great_circle_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in miles on a sphere of radius 3958.8 miles."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
