"""Travel times: from one place to everywhere at the stored speeds, and between areas as buses took them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcube.functions.geo import from_thousandths, inside_region, snap_to_grid, thousandths
from fleetcube.functions.speed import exact_ratio, seconds_between
from fleetcube.operators.cube import current_loads
from fleetcube.operators.feed import first_deliveries
from fleetcube.operators.maps import MapRequest, cell_totals, slice_cube
from fleetcube.operators.paths import TILE, least_times
from fleetcube.operators.sequences import numbered_over_days
from fleetcube.plans.feed import daily_trips, trip_apart
from fleetcube.session import use_utc
from fleetcube.settings import CELL, DEFAULT, CitySettings
from fleetcube.sources.store import settled
from fleetcube.sources.tables import read_pings, read_table


def travel_time_map(spark: SparkSession, folder: str, start: tuple[float, float] | None = None,
                    tile: int = TILE) -> DataFrame:
    """Seconds a bus would take from ``start`` to every cell it can reach over touching cells of the map.

    ``start`` is a cell's longitude and latitude, by default the cell with most reports. Each
    half of a step between two cells goes at the mean direction-0 speed of its cell.
    """
    use_utc(spark)
    totals = cell_totals(slice_cube(current_loads(read_table(spark, folder, "fleet_cubes")), MapRequest()))
    cells = settled(totals.select(thousandths(F.col("longitude")).alias("gx"), thousandths(F.col("latitude")).alias("gy"),
                          exact_ratio(F.col("total"), F.col("speed_count")).alias("mph"),
                          "speed_count").where("mph > 0"))
    if start is None:
        busiest = cells.orderBy(F.desc("speed_count"), "gx", "gy").first()
        first = (busiest.gx, busiest.gy) if busiest else (0, 0)
    else:
        first = tuple(round(c * 1000) for c in start)
    return least_times(cells, first, tile=tile).select(
        from_thousandths(F.col("gx")).alias("longitude"), from_thousandths(F.col("gy")).alias("latitude"), "seconds")


def area_travel_times(spark: SparkSession, folder: str, gap_seconds: int = 600, decimals: int = 2,
                      s: CitySettings = DEFAULT) -> DataFrame:
    """How long buses took from one area of about 1 km to another, by the hour they were in the first.

    A trip counts once for each ordered pair of areas it came to, from its first report in one to its
    first report in the other. Times are whole seconds; the median is the lower one.
    """
    use_utc(spark)
    reports = (first_deliveries(read_pings(spark, folder), "vehicle_tag", "report_time", "longitude", "latitude")
               .where(F.col("report_time").isNotNull()))
    inside = F.coalesce(inside_region(F.col("longitude"), F.col("latitude"), s), F.lit(False))
    area = F.when(inside, F.struct(*[snap_to_grid(F.col(c), decimals).alias(c) for c in CELL]))
    # Per part of a trip within a day: its ends, and when it first came to each area.
    by_area = (daily_trips(reports, gap_seconds).groupBy("vehicle_tag", "day", "run", area.alias("area"))
               .agg(F.min("report_time").alias("arrival"), F.max("report_time").alias("last")))
    pieces = by_area.groupBy("vehicle_tag", "day", "run").agg(
        F.min("arrival").alias("trip_start"), F.max("last").alias("trip_end"),
        F.collect_list(F.when(F.col("area").isNotNull(), F.struct("arrival", "area"))).alias("arrivals"))
    trips = numbered_over_days(pieces, "vehicle_tag", ["trip_start"], trip_apart(gap_seconds))
    # The region bounds the areas of a trip, so a trip's arrivals fit one row however long it is.
    firsts = (trips.select("vehicle_tag", "whole", F.inline("arrivals"))
              .groupBy("vehicle_tag", "whole", "area").agg(F.min("arrival").alias("arrival"))
              .groupBy("vehicle_tag", "whole").agg(F.array_sort(F.collect_list(F.struct("arrival", "area"))).alias("a")))
    legs = (firsts.select("a", F.posexplode("a").alias("k", "origin"))
            .select("origin", F.explode(F.slice("a", F.col("k") + 2, F.size("a"))).alias("target"))
            .where(F.col("target.arrival") > F.col("origin.arrival")))
    seconds = seconds_between(F.col("target.arrival"), F.col("origin.arrival"))
    return (legs.select(F.hour("origin.arrival").alias("hour"), F.col("origin.area.longitude").alias("from_lon"),
                        F.col("origin.area.latitude").alias("from_lat"), F.col("target.area.longitude").alias("to_lon"),
                        F.col("target.area.latitude").alias("to_lat"), seconds.alias("seconds"))
            .groupBy("hour", "from_lon", "from_lat", "to_lon", "to_lat")
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").cast("long").alias("median_seconds")))
