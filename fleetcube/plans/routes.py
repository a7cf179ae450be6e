"""How regularly the buses of a route run: bunched pairs, and headways that passengers wait for."""

from __future__ import annotations

from math import cos, degrees, radians

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcube.functions.geo import EARTH_RADIUS_MILES, great_circle_miles, inside_region, snap_to_grid
from fleetcube.functions.speed import moving, seconds_between
from fleetcube.operators.feed import first_deliveries
from fleetcube.operators.sequences import with_previous
from fleetcube.session import use_utc
from fleetcube.settings import CELL, DEFAULT, CitySettings
from fleetcube.sources.tables import read_table


def _route_reports(spark: SparkSession, folder: str, *columns: str, s: CitySettings) -> DataFrame:
    """Timed reports inside the region with the ``route``, the assignment before its first '-'."""
    use_utc(spark)
    reports = first_deliveries(read_table(spark, folder, "fleet_days"), "vehicle_tag", "report_time", "train_assignment",
                               *CELL, *columns)
    return (reports.withColumn("route", F.trim(F.substring_index("train_assignment", "-", 1)))
            .where(F.col("report_time").isNotNull() & (F.col("route") != "")
                   & inside_region(F.col("longitude"), F.col("latitude"), s)))


def bus_bunching(spark: SparkSession, folder: str, miles: float = 0.125, seconds: int = 60, max_turn: float = 45.0,
                 s: CitySettings = DEFAULT) -> DataFrame:
    """Pairs of buses of one route that were close together, the same way, at the same time, by hour.

    Reports are put into boxes as long and wide as ``miles`` and ``seconds``, so two that meet lie in
    the same or in neighbouring boxes. Each report is sent to its own box and to half of
    those around it, which brings every pair together once.
    """
    reports = _route_reports(spark, folder, "speed", "heading", s=s).where(moving(F.col("speed"), s) & ~F.isnan("heading"))
    # A hundredth more than a distance spans in degrees, the most where the region lies farthest north.
    high = degrees(miles / EARTH_RADIUS_MILES) * 1.01
    wide = high / cos(radians(max(abs(s.lat_min), abs(s.lat_max))))
    box = {"bt": F.floor(F.unix_micros("report_time") / (seconds * 1_000_000)),
           "bx": F.floor(F.col("longitude") / wide), "by": F.floor(F.col("latitude") / high)}
    boxed = reports.select("route", "vehicle_tag", "report_time", *CELL, "heading", *[v.cast("long").alias(k) for k, v in box.items()])
    half = [(t, x, y) for t in (-1, 0, 1) for x in (-1, 0, 1) for y in (-1, 0, 1) if (t, x, y) >= (0, 0, 0)]
    key = ["route", *box]
    sent = boxed.select("*", F.explode(F.array(*[F.struct(*[F.lit(d).alias(n) for d, n in zip(m, "txy")]) for m in half])).alias("m"))
    one = sent.select("route", *[(F.col(b) + F.col(f"m.{d}")).alias(b) for b, d in zip(box, "txy")],
                      F.struct("vehicle_tag", "report_time", *CELL, "heading").alias("a"),
                      F.expr("m.t = 0 and m.x = 0 and m.y = 0").alias("same_box"))
    other = boxed.select(*key, F.struct("vehicle_tag", "report_time", *CELL, "heading").alias("b"))
    turn = F.pmod(F.col("a.heading") - F.col("b.heading"), F.lit(360.0))
    apart = F.abs(F.unix_micros("a.report_time") - F.unix_micros("b.report_time"))
    met = one.join(other, key).where(
        F.when(F.col("same_box"), F.col("a.vehicle_tag") < F.col("b.vehicle_tag"))
        .otherwise(F.col("a.vehicle_tag") != F.col("b.vehicle_tag"))
        & (apart <= seconds * 1_000_000) & (F.least(turn, 360 - turn) <= max_turn)
        & (great_circle_miles(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude")) <= miles))
    first = F.least("a.report_time", "b.report_time")
    return (met.groupBy("route", F.least("a.vehicle_tag", "b.vehicle_tag").alias("vehicle_a"),
                        F.greatest("a.vehicle_tag", "b.vehicle_tag").alias("vehicle_b"),
                        F.date_trunc("hour", first).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_meetings"), F.min(first).alias("first_meeting")))


def bus_headways(spark: SparkSession, folder: str, max_gap: int = 7200, max_silence: int = 600, decimals: int = 2,
                 s: CitySettings = DEFAULT) -> DataFrame:
    """Time between successive buses of a route that come from one area into the next, by hour, and the mean wait.

    Areas are about 1 km wide. A bus arrives with its first report in another area, unless it was
    silent for over ``max_silence`` seconds. Passengers who come at any time wait sum(h*h) / (2*sum(h)).
    """
    area = F.struct(*[snap_to_grid(F.col(c), decimals).alias(c) for c in CELL])
    reports = _route_reports(spark, folder, s=s).select(
        F.struct("vehicle_tag", "route").alias("run"), "ping_id", "report_time", area.alias("area"))
    came = with_previous(reports, "run", ["report_time", "ping_id"], ["area"]).where(
        (F.col("area") != F.col("prev.area"))
        & (seconds_between(F.col("report_time"), F.col("prev.report_time")) <= max_silence))
    arrivals = came.select(F.struct(F.col("run.route").alias("route"), F.col("prev.area").alias("origin"),
                                    F.col("area").alias("target")).alias("leg"),
                           "report_time", F.col("run.vehicle_tag").alias("vehicle_tag"), "ping_id")
    headway = seconds_between(F.col("report_time"), F.col("prev.report_time"))
    found = (with_previous(arrivals, "leg", ["report_time", "vehicle_tag", "ping_id"], [])
             .where((F.col("vehicle_tag") != F.col("prev.vehicle_tag")) & (headway <= max_gap)))
    ends = [F.col(f"leg.{end}.{c}").alias(f"{name}_{c[:3]}") for end, name in (("origin", "from"), ("target", "to"))
            for c in CELL]
    return (found.select(F.col("leg.route").alias("route"), F.hour("report_time").alias("hour"), *ends, headway.alias("h"))
            .groupBy("route", "hour", "from_lon", "from_lat", "to_lon", "to_lat")
            .agg(F.count(F.lit(1)).alias("n_headways"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY h)").cast("long").alias("median_seconds"),
                 F.try_divide(F.sum(F.col("h") * F.col("h")), 2 * F.sum("h")).cast("double").alias("wait_seconds")))
