"""Settings and schemas of the fleet speed-map engine.

Every rule that shapes a result (speed band, service region, grid precision,
heading sector, map projection, speed classes) lives in one immutable
``CitySettings`` object so that another city or fleet only needs new values.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import types as T


@dataclass(frozen=True)
class CitySettings:
    # Moving-speed band in mph, both ends exclusive. A floor of 6 to 12 is advised.
    min_speed: float = 9.0
    max_speed: float = 70.0
    # Service region in degrees. Pings must lie strictly inside; map boxes may touch the edges.
    lon_min: float = -122.513
    lon_max: float = -122.358
    lat_min: float = 37.709
    lat_max: float = 37.807
    # Grid cells are coordinates rounded to this many decimals (about 100 m at 3).
    grid_decimals: int = 3
    # Width of a heading sector in degrees: direction = floor(heading / sector).
    heading_sector: float = 180.0
    # Report time layout of the log files; day, month and hour may be unpadded.
    time_format: str = "M/d/yyyy H:mm:ss"
    # Type each moving speed is rounded to before summing.
    speed_type: str = "decimal(10,3)"
    # Direction the map service answers by default.
    direction: int = 0
    # Planar map projection: x = x_scale * lon + x_offset, y = y_scale * lat + y_offset.
    x_scale: Decimal = Decimal("6028")
    x_offset: Decimal = Decimal("738496.3")
    y_scale: Decimal = Decimal("6371")
    y_offset: Decimal = Decimal("-240244")
    # Plot domain of the home-page scatter plot, in projected units.
    plot_width: float = 925.0
    plot_height: float = 625.0


DEFAULT = CitySettings()

# Grouping key of the speed cube: weekly slot, direction and grid cell.
CUBE_KEY = ["dayofweek", "hour", "direction", "latitude", "longitude"]
CELL = ["longitude", "latitude"]

LOG_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("file_time", T.TimestampType()),
])

# The nine positional fields of a log line, in file order.
LOG_FIELDS = ["rev", "report_time", "vehicle_tag", "longitude", "latitude", "speed",
              "heading", "train_assignment", "predictable"]

PINGS_SCHEMA = T.StructType([
    T.StructField("ping_id", T.LongType()),
    T.StructField("rev", T.StringType()),
    T.StructField("report_time", T.TimestampType()),
    T.StructField("vehicle_tag", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("heading", T.DoubleType()),
    T.StructField("train_assignment", T.StringType()),
    T.StructField("predictable", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

CUBE_SCHEMA = T.StructType([
    T.StructField("dayofweek", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("direction", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("speed_sum", T.DecimalType(18, 3)),
    T.StructField("speed_count", T.LongType()),
])

CUBE_BATCHES_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("loaded_at", T.TimestampType()),
    *CUBE_SCHEMA.fields,
])

MAP_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("daymin", T.IntegerType()),
    T.StructField("daymax", T.IntegerType()),
    T.StructField("hourmin", T.IntegerType()),
    T.StructField("hourmax", T.IntegerType()),
    T.StructField("lonmin", T.DoubleType()),
    T.StructField("lonmax", T.DoubleType()),
    T.StructField("latmin", T.DoubleType()),
    T.StructField("latmax", T.DoubleType()),
    T.StructField("display", T.BooleanType()),
])

MAP_COLUMNS = ["x", "y", "bucket", "longitude", "latitude", "speed"]
