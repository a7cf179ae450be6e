"""Jobs over the typed report feed (``pings``): observations, the cube, feed monitoring,
vehicle sequences, reports by cell, route and month, and sketches.

Every delivery counts where a job says so; jobs about reports first keep one
row per ping_id, its earliest delivery.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcube.functions.geo import (great_circle_miles, heading_direction, inside_region,
                                     snap_to_grid)
from fleetcube.functions.speed import mean_speed, moving, rounded_speed, seconds_between
from fleetcube.operators.cube import CUBE_PARTITIONS, aggregate_cube, cube_layout, merge_cubes
from fleetcube.operators.feed import delivery_delay_seconds, first_deliveries
from fleetcube.operators.maps import map_points
from fleetcube.operators.observations import observations_from_reports
from fleetcube.operators.sequences import joined_over_days, number_runs, with_neighbours
from fleetcube.plans.logs import publish_cube
from fleetcube.session import job_folder, use_utc
from fleetcube.settings import CELL, CUBE_SCHEMA, DEFAULT, MAP_COLUMNS, PINGS_SCHEMA, CitySettings
from fleetcube.sources.store import TableStore
from fleetcube.sources.tables import read_pings


def _pings(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_pings(spark, folder)


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def month_start(ts: F.Column) -> F.Column:
    return F.trunc(F.to_date(ts), "month")


# Observations and the cube ---------------------------------------------------

def project_observations(spark: SparkSession, folder: str, s: CitySettings = DEFAULT) -> DataFrame:
    """Moving in-region reports as observations: weekly slot, direction, cell and speed."""
    obs = observations_from_reports(_pings(spark, folder), s, keep=("ping_id",))
    return obs.select("ping_id", "dayofweek", "hour", "direction", "latitude", "longitude", "speed")


def cube_from_pings(spark: SparkSession, folder: str, s: CitySettings = DEFAULT) -> DataFrame:
    """The weekly speed cube of the typed feed, stored laid out by direction and dayofweek."""
    cube = aggregate_cube(observations_from_reports(_pings(spark, folder), s))
    return publish_cube(spark, cube, job_folder(spark, "cube_from_pings", folder))


def cube_from_pings_incremental(spark: SparkSession, folder: str, until: datetime | None = None,
                                s: CitySettings = DEFAULT) -> DataFrame:
    """Fold the reports received since the last run into the stored cube, and return that cube.

    A run takes what was received after the last run's cut-off and not after its own,
    ``until`` (UTC; by default the latest arrival). The cut-off is part of the marker that
    publishes the cube, so a stopped run changes neither and its successor takes the same reports.
    """
    pings = _pings(spark, folder)
    store = TableStore(spark, job_folder(spark, "cube_by_arrival", folder))
    last = store.latest()
    if last is not None:
        pings = pings.where(F.col("received_at") > F.timestamp_micros(F.lit(int(last.note))))
    if until is None:
        cut_off = pings.agg(F.max(F.unix_micros("received_at"))).first()[0]
    else:
        until = until if until.tzinfo else until.replace(tzinfo=timezone.utc)
        cut_off = (until - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
    if cut_off is None or (last is not None and cut_off <= int(last.note)):
        return store.read("cube", CUBE_SCHEMA) if last else spark.createDataFrame([], CUBE_SCHEMA)
    fresh = pings.where(F.col("received_at") <= F.timestamp_micros(F.lit(cut_off)))
    cube = aggregate_cube(observations_from_reports(fresh, s))
    if last is not None:
        cube = merge_cubes(store.read("cube", CUBE_SCHEMA, last), cube)
    version = store.commit({"cube": (cube_layout(cube), CUBE_PARTITIONS)}, note=str(cut_off))
    return store.read("cube", CUBE_SCHEMA, version)


def observation_map(obs: DataFrame, direction: int = DEFAULT.direction, s: CitySettings = DEFAULT,
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """Speed map straight from observations of one direction."""
    cells = (obs.where(F.col("direction") == direction)
             .groupBy(*CELL).agg(F.sum("speed_milli").alias("total"),
                                 F.count(F.lit(1)).alias("speed_count")))
    return map_points(cells, s=s, extra=extra)


def ping_speed_map(spark: SparkSession, folder: str, s: CitySettings = DEFAULT) -> DataFrame:
    """The all-day direction-0 map computed from the reports instead of a stored cube."""
    return observation_map(observations_from_reports(_pings(spark, folder), s), s=s).select(*MAP_COLUMNS)


def coarse_grid_map(spark: SparkSession, folder: str, decimals: int = 2, s: CitySettings = DEFAULT) -> DataFrame:
    """The direction-0 map on a coarser grid (two decimals, about 1 km) from the reports."""
    obs = observations_from_reports(_pings(spark, folder), s, decimals=decimals)
    return observation_map(obs, s=s).select(*MAP_COLUMNS)


def sample_pings(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of the feed: each delivery kept independently.

    The draw hashes a delivery's place in its file, so the same seed gives the same
    rows however the files are split over tasks.
    """
    pings = _pings(spark, folder)
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return pings.where(F.shiftrightunsigned(place, 11) < F.lit(int(fraction * (1 << 53)))).select(*pings.columns)


def approx_map_from_sample(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42,
                           s: CitySettings = DEFAULT) -> DataFrame:
    """A preview direction-0 map from a sample of the feed, with the sampled report count per cell."""
    sample = sample_pings(spark, folder, fraction, seed)
    return observation_map(observations_from_reports(sample, s), s=s,
                           extra=(F.col("speed_count").alias("n_sampled"),))


# Deduplication and feed monitoring ---------------------------------------------

def dedupe_pings(spark: SparkSession, folder: str) -> DataFrame:
    """The feed with repeated deliveries removed, keeping each report's first delivery; stored as a table."""
    firsts = first_deliveries(_pings(spark, folder)).select(*PINGS_SCHEMA.names)
    store = TableStore(spark, job_folder(spark, "deduped_pings", folder))
    version = store.commit({"pings": (firsts, [])})
    return store.read("pings", PINGS_SCHEMA, version)


def late_ping_report(spark: SparkSession, folder: str, late_seconds: int = 600) -> DataFrame:
    """Per report month: deliveries, distinct reports, repeats, late and early arrivals, worst delay.

    Counts are taken per (month, ping_id) first and then per month, so the
    distinct count needs no extra distinct aggregation.
    """
    p = _pings(spark, folder)
    gap_micros = F.unix_micros("received_at") - F.unix_micros("report_time")
    per_report = (p.groupBy(month_start(F.col("report_time")).alias("month_start"), "ping_id")
                  .agg(F.count(F.lit(1)).alias("n"),
                       _count_if(gap_micros > late_seconds * 1_000_000).alias("late"),
                       _count_if(F.col("received_at") < F.col("report_time")).alias("early"),
                       F.max(delivery_delay_seconds()).alias("max_delay")))
    return (per_report.groupBy("month_start")
            .agg(F.sum("n").alias("n_deliveries"), F.count(F.lit(1)).alias("n_pings"),
                 F.sum("late").alias("n_late"), F.sum("early").alias("n_early"),
                 F.max("max_delay").alias("max_delay_seconds"))
            .select("month_start", "n_deliveries", "n_pings",
                    (F.col("n_deliveries") - F.col("n_pings")).alias("n_repeats"),
                    "n_late", "n_early", "max_delay_seconds"))


def ping_delay_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 99th-percentile delivery delay per report month, within 1/accuracy rank error."""
    p = _pings(spark, folder).where(F.col("report_time").isNotNull())
    q = (p.groupBy(month_start(F.col("report_time")).alias("month_start"))
         .agg(F.count(F.lit(1)).alias("n_deliveries"),
              F.percentile_approx(delivery_delay_seconds(), [0.5, 0.99], accuracy).alias("q")))
    return q.select("month_start", "n_deliveries", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))


def vehicle_report_share_top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k vehicles sending the most deliveries, with distinct reports and share of the feed."""
    p = _pings(spark, folder)
    per_vehicle = (p.groupBy("vehicle_tag", "ping_id").agg(F.count(F.lit(1)).alias("n"))
                   .groupBy("vehicle_tag").agg(F.sum("n").alias("n_deliveries"),
                                               F.count(F.lit(1)).alias("n_pings")))
    # One row for each vehicle is left by now, so the total costs no second pass.
    top = per_vehicle.withColumn("total", F.sum("n_deliveries").over(Window.partitionBy())).orderBy(F.col("n_deliveries").desc(), F.col("vehicle_tag").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_deliveries").desc(), F.col("vehicle_tag").asc()))
    return top.select(rank.alias("rank"), "vehicle_tag", "n_deliveries", "n_pings",
                      (F.col("n_deliveries") / F.col("total")).alias("share"))


def speed_histogram(spark: SparkSession, folder: str, width: int = 5, s: CitySettings = DEFAULT) -> DataFrame:
    """Deliveries per hour of day and 5 mph speed bin, idle and glitch values included."""
    p = _pings(spark, folder).where(
        F.col("report_time").isNotNull() & F.col("speed").isNotNull() & ~F.isnan("speed")
        & inside_region(F.col("longitude"), F.col("latitude"), s))
    bin_ = F.try_multiply(F.floor(F.col("speed") / width).try_cast("int"), F.lit(width))
    return (p.groupBy(F.hour("report_time").alias("hour"), bin_.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n_reports")))


# Reports (first deliveries) ----------------------------------------------------

def _reports(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return first_deliveries(_pings(spark, folder), *columns)


def _moving_in_region(s: CitySettings = DEFAULT) -> F.Column:
    return F.coalesce(moving(F.col("speed"), s) & inside_region(F.col("longitude"), F.col("latitude"), s),
                      F.lit(False))


def vehicle_daily_summary(spark: SparkSession, folder: str, s: CitySettings = DEFAULT) -> DataFrame:
    """Per vehicle and UTC day: reports, moving in-region reports, first and last report, moving speed."""
    r = (_reports(spark, folder, "vehicle_tag", "report_time", "speed", "longitude", "latitude")
         .where(F.col("report_time").isNotNull()))
    mv = _moving_in_region(s)
    agg = (r.groupBy("vehicle_tag", F.to_date("report_time").alias("report_date"))
           .agg(F.count(F.lit(1)).alias("n_reports"), _count_if(mv).alias("n_moving"),
                F.min("report_time").alias("first_report"), F.max("report_time").alias("last_report"),
                F.sum(F.when(mv, rounded_speed(F.col("speed"), s))).alias("total")))
    return agg.select("vehicle_tag", "report_date", "n_reports", "n_moving", "first_report", "last_report",
                      F.when(F.col("n_moving") > 0, mean_speed(F.col("total"), F.col("n_moving")))
                      .alias("moving_speed"))


def monthly_city_speed(spark: SparkSession, folder: str, s: CitySettings = DEFAULT) -> DataFrame:
    """City-wide mean moving speed per report month, with report and distinct vehicle counts."""
    r = (_reports(spark, folder, "vehicle_tag", "report_time", "speed", "longitude", "latitude")
         .where(F.col("report_time").isNotNull() & _moving_in_region(s)))
    per_vehicle = (r.groupBy(month_start(F.col("report_time")).alias("month_start"), "vehicle_tag")
                   .agg(F.sum(rounded_speed(F.col("speed"), s)).alias("total"),
                        F.count(F.lit(1)).alias("n")))
    agg = per_vehicle.groupBy("month_start").agg(F.sum("total").alias("total"), F.sum("n").alias("n_reports"),
                                                 F.count(F.lit(1)).alias("n_vehicles"))
    return agg.select("month_start", mean_speed(F.col("total"), F.col("n_reports")).alias("speed"),
                      "n_reports", "n_vehicles")


def yearly_cell_trend(spark: SparkSession, folder: str, s: CitySettings = DEFAULT) -> DataFrame:
    """Each cell's mean direction-0 speed per year from the reports, and its change from the year before."""
    r = _reports(spark, folder, "report_time", "heading", "speed", "longitude", "latitude").where(
        F.col("report_time").isNotNull() & _moving_in_region(s)
        & (heading_direction(F.col("heading"), s.heading_sector) == 0))
    cells = (r.groupBy(F.year("report_time").alias("year"),
                       snap_to_grid(F.col("longitude"), s.grid_decimals).alias("longitude"),
                       snap_to_grid(F.col("latitude"), s.grid_decimals).alias("latitude"))
             .agg(F.sum(rounded_speed(F.col("speed"), s)).alias("total"), F.count(F.lit(1)).alias("n_reports"))
             .select("year", "longitude", "latitude",
                     mean_speed(F.col("total"), F.col("n_reports")).alias("speed"), "n_reports"))
    before = cells.select((F.col("year") + 1).alias("year"), "longitude", "latitude",
                          F.col("speed").alias("prev_speed"))
    return (cells.join(before, ["year", "longitude", "latitude"], "left")
            .select("year", "longitude", "latitude", "speed", "n_reports",
                    (F.col("speed").cast("decimal(20,3)") - F.col("prev_speed").cast("decimal(20,3)"))
                    .cast("double").alias("change")))


def idle_share_by_cell(spark: SparkSession, folder: str, idle_speed: float = 9.0,
                       s: CitySettings = DEFAULT) -> DataFrame:
    """Each cell's share of reports at idle_speed mph or less, among reports at 0 to below 70 mph."""
    r = _reports(spark, folder, "speed", "longitude", "latitude").where(
        F.coalesce((F.col("speed") >= 0) & (F.col("speed") < s.max_speed) & ~F.isnan("speed")
                   & inside_region(F.col("longitude"), F.col("latitude"), s), F.lit(False)))
    agg = (r.groupBy(snap_to_grid(F.col("longitude"), s.grid_decimals).alias("longitude"),
                     snap_to_grid(F.col("latitude"), s.grid_decimals).alias("latitude"))
           .agg(F.count(F.lit(1)).alias("n_reports"), _count_if(F.col("speed") <= idle_speed).alias("n_idle")))
    return agg.withColumn("idle_share", F.col("n_idle") / F.col("n_reports"))


def route_speed_by_hour(spark: SparkSession, folder: str, s: CitySettings = DEFAULT) -> DataFrame:
    """Each route's mean moving speed per hour of day; the route is the assignment before its first '-'."""
    route = F.trim(F.substring_index(F.col("train_assignment"), "-", 1))
    r = (_reports(spark, folder, "vehicle_tag", "report_time", "train_assignment", "speed", "longitude", "latitude")
         .where(F.col("report_time").isNotNull() & _moving_in_region(s))
         .withColumn("route", route)
         .where(F.col("route").isNotNull() & (F.col("route") != "")))
    per_vehicle = (r.groupBy("route", F.hour("report_time").alias("hour"), "vehicle_tag")
                   .agg(F.sum(rounded_speed(F.col("speed"), s)).alias("total"), F.count(F.lit(1)).alias("n")))
    agg = (per_vehicle.groupBy("route", "hour")
           .agg(F.sum("total").alias("total"), F.sum("n").alias("n_reports"),
                F.count(F.lit(1)).alias("n_vehicles")))
    return agg.select("route", "hour", mean_speed(F.col("total"), F.col("n_reports")).alias("speed"),
                      "n_reports", "n_vehicles")


# Vehicle sequences -----------------------------------------------------------

def daily_trips(reports: DataFrame, gap_seconds: int) -> DataFrame:
    """Reports with their ``day`` and the ``run`` of that day, the part of a trip that they belong to."""
    order = ["report_time"]
    silent = F.col("prev").isNull() | (
        seconds_between(F.col("report_time"), F.col("prev.report_time")) > gap_seconds)
    return number_runs(with_neighbours(reports, "vehicle_tag", order, []), "vehicle_tag", order, silent)


def trip_apart(gap_seconds: int) -> F.Column:
    """Whether a part of a trip, with trip_start and trip_end, belongs to another trip than the part before."""
    return F.col("before").isNull() | (
        seconds_between(F.col("trip_start"), F.col("before.trip_end")) > gap_seconds)


def vehicle_trips(spark: SparkSession, folder: str, gap_seconds: int = 600, s: CitySettings = DEFAULT) -> DataFrame:
    """Split each vehicle's reports into trips at every silence longer than gap_seconds.

    Trips are formed within each day; those that run past midnight are then joined.
    """
    r = _reports(spark, folder, "vehicle_tag", "report_time", "speed").where(F.col("report_time").isNotNull())
    pieces = (daily_trips(r, gap_seconds).groupBy("vehicle_tag", "day", "run")
              .agg(F.min("report_time").alias("trip_start"), F.max("report_time").alias("trip_end"),
                   F.count(F.lit(1)).alias("n_reports"),
                   _count_if(F.coalesce(moving(F.col("speed"), s), F.lit(False))).alias("n_moving")))
    return joined_over_days(pieces, "vehicle_tag", ["trip_start"], trip_apart(gap_seconds),
                            F.min("trip_start").alias("trip_start"), F.max("trip_end").alias("trip_end"),
                            F.sum("n_reports").alias("n_reports"), F.sum("n_moving").alias("n_moving"))


def _positioned_reports(spark: SparkSession, folder: str) -> DataFrame:
    return (_reports(spark, folder, "vehicle_tag", "report_time", "longitude", "latitude")
            .where(F.col("report_time").isNotNull() & F.col("longitude").isNotNull()
                   & F.col("latitude").isNotNull()))


def gps_jump_detection(spark: SparkSession, folder: str, max_mph: float = 100.0) -> DataFrame:
    """Consecutive reports of a vehicle whose distance and time imply more than max_mph.

    Pairs within a day are tested first. Only jumps and each day's first and last
    report go on, and a day's first report then meets the last one before it.
    """
    order = ["report_time", "ping_id"]
    gap = seconds_between(F.col("report_time"), F.col("prev.report_time"))
    dist = great_circle_miles(F.col("prev.latitude"), F.col("prev.longitude"),
                              F.col("latitude"), F.col("longitude"))
    mph = F.try_divide(dist, gap / F.lit(3600.0))
    jump = (gap > 0) & (mph > max_mph)
    few = (with_neighbours(_positioned_reports(spark, folder), "vehicle_tag", order, ["longitude", "latitude"])
           .where(F.col("prev").isNull() | F.col("last_of_day") | jump))
    before = F.lag("rec").over(Window.partitionBy("vehicle_tag").orderBy(*order))
    return (few.withColumn("prev", F.coalesce(F.col("prev"), before)).where(jump)
            .select("vehicle_tag", "ping_id", F.col("prev.ping_id").alias("prev_ping_id"),
                    gap.alias("gap_seconds"), dist.alias("distance_miles"), mph.alias("implied_mph")))


def stuck_vehicle_detection(spark: SparkSession, folder: str, min_seconds: int = 1800) -> DataFrame:
    """Runs of consecutive reports at exactly one position lasting at least min_seconds.

    Runs are formed within each day. Of these only long ones and each day's first and
    last go on, and a day's last run is joined to an equal one that opens the next day.
    """
    order = ["report_time", "ping_id"]
    r = with_neighbours(_positioned_reports(spark, folder), "vehicle_tag", order, ["longitude", "latitude"])
    moved = (F.col("prev").isNull() | (F.col("prev.longitude") != F.col("longitude"))
             | (F.col("prev.latitude") != F.col("latitude")))
    long_enough = seconds_between(F.col("run_end"), F.col("run_start")) >= min_seconds
    pieces = (number_runs(r, "vehicle_tag", order, moved)
              .groupBy("vehicle_tag", "day", "run")
              .agg(F.min("report_time").alias("run_start"), F.max("report_time").alias("run_end"),
                   F.first("longitude").alias("longitude"), F.first("latitude").alias("latitude"),
                   F.count(F.lit(1)).alias("n_reports"), F.max("last_of_day").alias("last_of_day"))
              .where((F.col("run") == 1) | F.col("last_of_day") | long_enough))
    apart = (F.col("before").isNull() | (F.col("before.day") == F.col("day"))
             | (F.col("before.longitude") != F.col("longitude"))
             | (F.col("before.latitude") != F.col("latitude")))
    runs = joined_over_days(pieces, "vehicle_tag", ["day", "run"], apart,
                            F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"),
                            F.first("longitude").alias("longitude"), F.first("latitude").alias("latitude"),
                            F.sum("n_reports").alias("n_reports"))
    return runs.where(long_enough)


# Cells from the observations ---------------------------------------------------

def _observations(spark: SparkSession, folder: str, s: CitySettings = DEFAULT,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    return observations_from_reports(_pings(spark, folder), s, keep=keep)


def median_speed_by_cell(spark: SparkSession, folder: str, s: CitySettings = DEFAULT) -> DataFrame:
    """Exact lower median and 90th percentile of each cell's moving speeds, with extremes.

    The discrete percentile keeps a count per distinct speed, so its state per
    cell is bounded by the number of distinct speeds, not by the reports.
    """
    obs = _observations(spark, folder, s)
    return (obs.groupBy(*CELL)
            .agg(F.count(F.lit(1)).alias("n_reports"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY speed)").alias("median"),
                 F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY speed)").alias("p90"),
                 F.min("speed").alias("min_speed"), F.max("speed").alias("max_speed")))


def approx_speed_quantiles_by_cell(spark: SparkSession, folder: str, accuracy: int = 10_000,
                                   s: CitySettings = DEFAULT) -> DataFrame:
    """Median and 90th-percentile moving speed per cell from mergeable quantile sketches."""
    obs = _observations(spark, folder, s)
    q = (obs.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n_reports"),
                                F.percentile_approx("speed", [0.5, 0.9], accuracy).alias("q")))
    return q.select(*CELL, "n_reports", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_distinct_vehicles_by_cell(spark: SparkSession, folder: str, s: CitySettings = DEFAULT) -> DataFrame:
    """Distinct vehicles and reports per cell.

    A fleet has few vehicles, so counting each (cell, vehicle) pair once is exact and
    takes less memory than a sketch for each cell.
    """
    obs = _observations(spark, folder, s, keep=("vehicle_tag",))
    return (obs.groupBy(*CELL, "vehicle_tag").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(*CELL).agg(F.sum("n").alias("n_reports"), F.count("vehicle_tag").alias("n_vehicles")))


def approx_frequent_cells(spark: SparkSession, folder: str, share: float = 0.01,
                          s: CitySettings = DEFAULT) -> DataFrame:
    """Cells holding at least ``share`` of all moving reports, in one pass.

    The grid bounds the number of cells, so the per-cell counts are exact and
    small; the error bound of the estimate is zero.
    """
    obs = _observations(spark, folder, s)
    counts = obs.groupBy(*CELL).agg(F.count(F.lit(1)).alias("est_count"))
    total = F.sum("est_count").over(Window.partitionBy())
    return (counts.withColumn("_n", total)
            .where(F.col("est_count") >= F.col("_n") * share).drop("_n"))


def min_speed_sensitivity(spark: SparkSession, folder: str, floors: tuple[int, ...] = (6, 7, 8, 9, 10, 11, 12),
                          s: CitySettings = DEFAULT) -> DataFrame:
    """Reports, direction-0 cells and mean speed under each moving-speed floor.

    Reports are aggregated once by the highest floor they pass and their cell;
    only that small table is expanded to every floor it counts under.
    """
    lo_min, lo_max = min(floors), max(floors)
    p = _pings(spark, folder).where(
        F.coalesce(moving(F.col("speed"), s, lo=lo_min)
                   & inside_region(F.col("longitude"), F.col("latitude"), s), F.lit(False)))
    top_floor = F.least(F.lit(lo_max), F.ceil(F.col("speed")).cast("int") - 1)
    grouped = (p.groupBy(top_floor.alias("top"),
                         (heading_direction(F.col("heading"), s.heading_sector) == 0).alias("dir0"),
                         snap_to_grid(F.col("longitude"), s.grid_decimals).alias("longitude"),
                         snap_to_grid(F.col("latitude"), s.grid_decimals).alias("latitude"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum(rounded_speed(F.col("speed"), s)).alias("total")))
    floor_list = F.array(*[F.lit(f) for f in sorted(floors)])
    expanded = grouped.withColumn("lo", F.explode(F.filter(floor_list, lambda f: f <= F.col("top"))))
    per_cell = (expanded.groupBy("lo", "longitude", "latitude")
                .agg(F.sum("n").alias("n"), F.sum("total").alias("total"),
                     F.max(F.coalesce(F.col("dir0"), F.lit(False))).alias("dir0")))
    agg = per_cell.groupBy("lo").agg(F.sum("n").alias("n_reports"), F.sum("total").alias("total"),
                                     _count_if(F.col("dir0")).alias("n_cells"))
    return agg.select("lo", "n_reports", "n_cells", mean_speed(F.col("total"), F.col("n_reports")).alias("speed"))
