"""Map-service jobs over the stored monthly cubes: single maps, the home page,
whole tables of requests and JSON export.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcube.functions.display import bucket_color, point_label, viewport_x, viewport_y
from fleetcube.functions.geo import project_x, project_y
from fleetcube.functions.speed import floor_div, speed_bucket
from fleetcube.operators.cube import current_cube_rows
from fleetcube.operators.joins import broadcast_if_small
from fleetcube.operators.maps import (MapRequest, cell_totals, map_points, request_error,
                                      select_cube, speed_map)
from fleetcube.operators.slices import slice_sums, tile_extents
from fleetcube.plans.cube_reports import MERGED_SCHEMA, build_display_cube, merge_cube_batches
from fleetcube.plans.logs import build_cube
from fleetcube.session import job_folder, use_utc
from fleetcube.settings import CELL, CUBE_SCHEMA, DEFAULT, MAP_COLUMNS, CitySettings
from fleetcube.sources.sinks import map_json_lines
from fleetcube.sources.store import TableStore
from fleetcube.sources.tables import read_cube_batches, read_map_requests

# The most requested map of the service: Monday, 07:00 to 11:59.
MONDAY_MORNING = MapRequest(day=1, hourmin=7, hourmax=11)
# A Monday morning within the fleet's years, for the home-page map.
HOME_PAGE_MOMENT = datetime(2016, 3, 7, 7, 30, tzinfo=timezone.utc)

# Weekdays in the inner city, over all hours.
INNER_CITY_WEEKDAYS = MapRequest(daymin=1, daymax=5, lonmin=-122.46, lonmax=-122.39, latmin=37.74, latmax=37.8)

SLICE_COLUMNS = ["day", "daymin", "daymax", "hourmin", "hourmax", "lonmin", "lonmax", "latmin", "latmax"]


def current_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the stored monthly cubes that the service uses: each batch's latest load."""
    use_utc(spark)
    return current_cube_rows(read_cube_batches(spark, folder))


def speed_map_for(spark: SparkSession, folder: str, request: MapRequest = MONDAY_MORNING,
                  direction: int = DEFAULT.direction, s: CitySettings = DEFAULT) -> DataFrame:
    """Answer one map request over the current cube (by default Monday 07:00-11:59)."""
    return speed_map(current_cube(spark, folder), request, direction, s=s)


def all_day_map(spark: SparkSession, folder: str, contiguous: bool = False,
                s: CitySettings = DEFAULT) -> DataFrame:
    """The direction-0 map over all days and hours."""
    return speed_map(current_cube(spark, folder), MapRequest(), DEFAULT.direction, contiguous, s)


def speed_map_contiguous_buckets(spark: SparkSession, folder: str, s: CitySettings = DEFAULT) -> DataFrame:
    """The all-day direction-0 map with gap-free speed classes (cuts at 10, 15, 30, 45 mph)."""
    return all_day_map(spark, folder, contiguous=True, s=s)


def upcoming_hours(at: datetime) -> MapRequest:
    """The weekday of ``at`` and its hour through four hours later, capped at 23."""
    at_utc = at.astimezone(timezone.utc) if at.tzinfo else at
    day = (at_utc.isoweekday()) % 7
    return MapRequest(day=day, hourmin=at_utc.hour, hourmax=min(at_utc.hour + 4, 23))


def styled_map(points: DataFrame, width: int = 1090, s: CitySettings = DEFAULT) -> DataFrame:
    """Map rows with each point's colour, screen position on a plot ``width`` pixels wide, and label."""
    return points.select(*MAP_COLUMNS,
                         bucket_color(F.col("bucket")).alias("color"),
                         viewport_x(F.col("x"), width, s).alias("cx"),
                         viewport_y(F.col("y"), width, s).alias("cy"),
                         point_label(F.col("longitude"), F.col("latitude"), F.col("speed")).alias("label"))


def display_map(spark: SparkSession, folder: str, at: datetime = HOME_PAGE_MOMENT, width: int = 1090,
                display_cube: DataFrame | None = None, s: CitySettings = DEFAULT) -> DataFrame:
    """The home-page map for a moment: the coming five hours of that weekday, direction 0.

    The home page reads the display cube when one is given (see
    ``build_display_cube``); otherwise the current cube of the monthly loads.
    """
    cube = select_cube(current_cube(spark, folder), display_cube, display=True)
    points = speed_map(cube, upcoming_hours(at), DEFAULT.direction, s=s)
    return styled_map(points, width, s)


def map_from_stored_cube(spark: SparkSession, folder: str, request: MapRequest = INNER_CITY_WEEKDAYS,
                         direction: int = DEFAULT.direction, s: CitySettings = DEFAULT) -> DataFrame:
    """Answer one map request from the merged cube as stored, without merging the monthly loads again.

    The cube is merged only where none is stored yet; later loads show once
    ``merge_cube_batches`` has run again.
    """
    use_utc(spark)
    stored = TableStore(spark, job_folder(spark, "serving_cube", folder)).read("cube", MERGED_SCHEMA)
    return speed_map(merge_cube_batches(spark, folder) if stored is None else stored, request, direction, s=s)


def display_cube_map(spark: SparkSession, folder: str, at: datetime = HOME_PAGE_MOMENT, width: int = 1090,
                     s: CitySettings = DEFAULT) -> DataFrame:
    """The home-page map from the stored display cube, checked against the map over the current cube.

    Rows that only one of the two maps has go to a side table, see ``display_map_differences``.
    """
    use_utc(spark)
    stored = TableStore(spark, job_folder(spark, "display_cube", folder)).read("cube", CUBE_SCHEMA)
    shown = display_map(spark, folder, at, width, build_display_cube(spark, folder) if stored is None else stored, s)
    current = display_map(spark, folder, at, width, s=s)
    differing = (shown.exceptAll(current).withColumn("found_in", F.lit("display cube"))
                 .unionByName(current.exceptAll(shown).withColumn("found_in", F.lit("current cube"))))
    _difference_store(spark, folder).commit({"differences": (differing, [])})
    return shown


def _difference_store(spark: SparkSession, folder: str) -> TableStore:
    return TableStore(spark, job_folder(spark, "display_map_differences", folder))


def display_map_differences(spark: SparkSession, folder: str) -> DataFrame | None:
    """What the last ``display_cube_map`` found to differ; None before the first."""
    version = _difference_store(spark, folder).latest()
    return version and spark.read.parquet(f"{version.path}/differences")


def refresh_home_page_maps(spark: SparkSession, folder: str, s: CitySettings = DEFAULT) -> DataFrame:
    """From raw log lines to the home page: store the cube and the default map of every weekday and hour.

    The page shows an hour and the four after it on the same day, so each cube row
    counts in up to five maps. The maps are stored by dayofweek and hour for lookup.
    """
    shown = (build_cube(spark, folder, s)
             .where((F.col("direction") == DEFAULT.direction) & F.col("dayofweek").isNotNull())
             .withColumn("hour", F.explode(F.sequence(F.greatest(F.col("hour") - 4, F.lit(0)), F.col("hour")))))
    slot = ("dayofweek", "hour")
    maps = map_points(cell_totals(shown, by=slot), by=slot, s=s).repartition(*slot)
    version = TableStore(spark, job_folder(spark, "home_page_maps", folder)).commit({"maps": (maps, list(slot))})
    return spark.read.schema(maps.schema).parquet(f"{version.path}/maps").select(*maps.columns)


def validate_requests(requests: DataFrame, s: CitySettings = DEFAULT) -> DataFrame:
    """Each request with ``valid`` and the first ``error`` group it breaks (null when valid)."""
    err = request_error(s=s)
    return requests.select("request_id", err.isNull().alias("valid"), err.alias("error"))


def validate_map_requests(spark: SparkSession, folder: str, s: CitySettings = DEFAULT) -> DataFrame:
    """Check every logged map request against the service's argument rules."""
    return validate_requests(read_map_requests(spark, folder), s)


def slice_key():
    """A text key naming a request's slice exactly, nulls included."""
    return F.to_json(F.struct(*[F.col(c) for c in SLICE_COLUMNS]))


# Grain of a rolled-up cube row: the sum of the numbers of the dimensions that are summed away.
DAY_SUMMED, HOUR_SUMMED = 8, 4


# Width of a map tile in grid cells. A request with a box reads the tiles that the box touches.
TILE_CELLS = 10
WHOLE_MAP = -1


def map_tile(x: F.Column, y: F.Column) -> F.Column:
    """The number of the tile holding a position in thousandths of a degree, counted from the south-west of the world."""
    columns = 360_000 // TILE_CELLS
    return (F.floor((y + 90_000) / TILE_CELLS) * columns + F.floor((x + 180_000) / TILE_CELLS)).cast("long")


def _box_tiles() -> F.Column:
    """The tiles that a slice's box touches, or the whole map."""
    def steps(low: str, high: str) -> F.Column:
        # Less than a tile apart, so none is left out; tiles met twice are dropped.
        return F.concat(F.sequence(F.floor(F.col(low) * 1000), F.ceil(F.col(high) * 1000), F.lit(TILE_CELLS)),
                        F.array(F.ceil(F.col(high) * 1000)))

    inside = F.array_distinct(F.flatten(F.transform(steps("latmin", "latmax"), lambda y: F.transform(
        steps("lonmin", "lonmax"), lambda x: map_tile(x, y)))))
    return F.when(F.col("lonmin").isNull(), F.array(F.lit(WHOLE_MAP).cast("long"))).otherwise(inside)


def request_slots(slices: DataFrame) -> DataFrame:
    """Expand each slice into the rolled-up rows it reads: only filtered dimensions are
    expanded (at most 7 days x 24 hours); an unfiltered one reads the summed grain. A
    box is expanded into the tiles it touches."""
    day_filtered = F.col("day").isNotNull() | F.col("daymin").isNotNull()
    hour_filtered = F.col("hourmin").isNotNull()
    days = (F.when(F.col("day").isNotNull(), F.array(F.col("day") + 1))
             .when(F.col("daymin").isNotNull(), F.sequence(F.col("daymin") + 1, F.col("daymax") + 1))
             .otherwise(F.array(F.lit(None).cast("int"))))
    hours = (F.when(hour_filtered, F.sequence(F.col("hourmin"), F.col("hourmax")))
              .otherwise(F.array(F.lit(None).cast("int"))))
    grain = (F.when(day_filtered, 0).otherwise(DAY_SUMMED)
             + F.when(hour_filtered, 0).otherwise(HOUR_SUMMED)).cast("long")
    kept = ["slice", "lonmin", "lonmax", "latmin", "latmax"]
    return (slices.select(*kept, grain.alias("grain"), F.explode(days).alias("dayofweek"), hours.alias("hours"),
                          _box_tiles().alias("tiles"))
            .select(*kept, "grain", "dayofweek", "tiles", F.explode("hours").alias("hour"))
            .select(*kept, "grain", "dayofweek", "hour", F.explode("tiles").alias("tile")))


def maps_for_requests(cube: DataFrame, requests: DataFrame, direction: int = DEFAULT.direction,
                      s: CitySettings = DEFAULT, shared: bool = False) -> tuple[DataFrame, DataFrame]:
    """Answer a table of map requests in one job: (map rows by request_id, invalid requests).

    Where ``cube`` has a column ``moment``, a request sees the rows up to its own ``moment``.
    With ``shared``, the answers are sums that stand once for all requests that get them, see ``slice_sums``.
    """
    checked = requests.withColumn("error", request_error(s=s))
    invalid = checked.where(F.col("error").isNotNull()).select("request_id", "error")
    valid, rows = checked.where(F.col("error").isNull()), cube.where(F.col("direction") == direction)
    if "moment" not in cube.columns:
        valid, rows = (df.withColumn("moment", F.lit(0)) for df in (valid, rows))
    # Positions are worked out before answering, not for each answer.
    placed = rows.withColumns({"x": project_x(F.col("longitude"), s).cast("double"),
                               "y": project_y(F.col("latitude"), s).cast("double")})
    sums = slice_sums(placed, valid, broadcast_if_small(tile_extents(rows)), shared)
    return sums if shared else rows_of_maps(sums), invalid


def rows_of_maps(sums: DataFrame) -> DataFrame:
    """Map rows by request_id from the sums of each request's cells."""
    total, n = F.col("total"), F.col("n")
    return sums.select("request_id", "x", "y", speed_bucket(total, n * 1000).alias("bucket"), *CELL,
                       (floor_div(total * 2 + n, n * 2) / F.lit(1000.0)).alias("speed")).select("request_id", *MAP_COLUMNS)


def speed_maps_for_requests(spark: SparkSession, folder: str, s: CitySettings = DEFAULT) -> DataFrame:
    """One map per valid logged request; invalid requests go to a side table with their error group."""
    use_utc(spark)
    answers, invalid = maps_for_requests(current_cube(spark, folder), read_map_requests(spark, folder), s=s)
    TableStore(spark, job_folder(spark, "invalid_requests", folder)).commit({"invalid": (invalid, [])})
    return answers


def maps_as_requested(batches: DataFrame, requests: DataFrame, s: CitySettings = DEFAULT) -> DataFrame:
    """The map each valid request got at its time, from the monthly loads in ``batches`` that had arrived by then.

    ``requested_at`` meets ``loaded_at``: of each batch the latest load so far counts, even one
    that a later load replaced. A load's rows are therefore added when it arrives and taken back when the next
    load of its batch does, so each is read once however many loads there are.
    """
    loads = batches.select("batch_id", "loaded_at").distinct()
    spans = loads.withColumn("until", F.lead("loaded_at").over(Window.partitionBy("batch_id").orderBy("loaded_at")))
    events = F.array(F.struct(F.col("loaded_at").alias("moment"), F.lit(1).alias("sign")),
                     F.struct(F.col("until").alias("moment"), F.lit(-1).alias("sign")))
    changes = (batches.join(spans.select("batch_id", "loaded_at", F.inline(events)).where(F.col("moment").isNotNull()),
                            ["batch_id", "loaded_at"])
               .withColumns({c: F.col(c) * F.col("sign") for c in ("speed_sum", "speed_count")}))
    return maps_for_requests(changes, requests.withColumn("moment", F.col("requested_at")), s=s)[0]


def export_map_json(spark: SparkSession, folder: str, s: CitySettings = DEFAULT) -> DataFrame:
    """The all-day direction-0 map as JSON Lines, also written as text files to the job folder."""
    lines = map_json_lines(all_day_map(spark, folder, s=s))
    version = TableStore(spark, job_folder(spark, "map_json", folder)).commit({"json": (lines, [], "text")})
    return spark.read.text(f"{version.path}/json").select(F.col("value").alias("json"))
