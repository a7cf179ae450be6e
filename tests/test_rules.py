"""Argument rules of map requests and the scalar column functions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetcube.functions.display import viewport_x, viewport_y
from fleetcube.functions.geo import heading_direction
from fleetcube.functions.speed import rounded_mean, speed_bucket
from fleetcube.operators.maps import MapRequest, request_error
from fleetcube.plans.serving import upcoming_hours

INVALID = [
    (dict(day=7), "day"), (dict(day=-1), "day"), (dict(day=1, daymin=1, daymax=2), "day"),
    (dict(daymin=1), "daymin and daymax"), (dict(daymin=5, daymax=1), "daymin and daymax"),
    (dict(daymin=0, daymax=7), "daymin and daymax"),
    (dict(hourmin=7), "hourmin and hourmax"), (dict(hourmin=22, hourmax=2), "hourmin and hourmax"),
    (dict(hourmin=0, hourmax=24), "hourmin and hourmax"),
    (dict(lonmin=-122.45, lonmax=-122.40, latmin=37.75), "lat and lon"),
    (dict(lonmin=-122.40, lonmax=-122.45, latmin=37.75, latmax=37.76), "lat and lon"),
    (dict(lonmin=-122.45, lonmax=-122.40, latmin=37.75, latmax=37.808), "lat and lon"),
    (dict(day=9, hourmin=22, hourmax=2), "day"),
]
VALID = [dict(), dict(day=0), dict(daymin=0, daymax=6), dict(hourmin=0, hourmax=23),
         dict(lonmin=-122.513, lonmax=-122.358, latmin=37.709, latmax=37.807)]


@pytest.mark.parametrize("args, group", INVALID)
def test_invalid_requests_name_first_group(args, group):
    assert MapRequest(**args).error() == group
    with pytest.raises(ValueError):
        MapRequest(**args).validate()


def test_column_rules_match_scalar_rules(spark):
    cases = [a for a, _ in INVALID] + VALID
    keys = ["day", "daymin", "daymax", "hourmin", "hourmax", "lonmin", "lonmax", "latmin", "latmax"]
    rows = [tuple(c.get(k) for k in keys) for c in cases]
    schema = ("day int, daymin int, daymax int, hourmin int, hourmax int, "
              "lonmin double, lonmax double, latmin double, latmax double")
    got = [r.e for r in spark.createDataFrame(rows, schema).select(request_error().alias("e")).collect()]
    assert got == [MapRequest(**c).error() for c in cases]


def test_heading_direction(spark):
    df = spark.createDataFrame([(0.0,), (179.9,), (180.0,), (360.0,), (-1.0,), (None,), (float("nan"),)], "h double")
    got = [r.d for r in df.select(heading_direction(F.col("h")).alias("d")).collect()]
    assert got == [0, 0, 1, 2, -1, None, 0]


def test_speed_bucket_edges(spark):
    means = ["9.999", "10", "14", "14.0004", "15", "29", "29.5", "30", "44", "44.001"]
    df = spark.createDataFrame([(m,) for m in means], "m string").select(
        F.col("m").cast("decimal(18,4)").alias("t"), F.lit(1).cast("long").alias("c"))
    got = [r.b for r in df.select(speed_bucket(F.col("t"), F.col("c")).alias("b")).collect()]
    assert got == [1, 2, 2, 5, 3, 3, 5, 4, 4, 5]


def test_rounded_mean_ties_round_up(spark):
    # 0.0005 above a three-decimal value must round up; 0.00049.. must not.
    df = spark.createDataFrame([("16.001", 2), ("0.001", 2), ("46.378", 2)], "t string, c long")
    got = [float(r.m) for r in df.select(rounded_mean(F.col("t").cast("decimal(18,3)"), F.col("c")).alias("m"))
           .collect()]
    assert got == [8.001, 0.001, 23.189]


def test_viewport(spark):
    df = spark.createDataFrame([(0.0, 0.0), (925.0, 625.0), (462.5, 312.5)], "x double, y double")
    got = [(r.cx, r.cy) for r in df.select(viewport_x(F.col("x"), 1090).alias("cx"),
                                           viewport_y(F.col("y"), 1090).alias("cy")).collect()]
    assert got == [(0.0, 910.0), (1000.0, 0.0), (500.0, 455.0)]


def test_grid_decimals_from_cell_size():
    from fleetcube.functions.geo import grid_decimals_for

    assert [grid_decimals_for(m) for m in (1000, 100, 10)] == [2, 3, 4]


def test_upcoming_hours():
    assert upcoming_hours(datetime(2016, 3, 7, 7, 30)) == MapRequest(day=1, hourmin=7, hourmax=11)
    assert upcoming_hours(datetime(2016, 3, 12, 22, 0)) == MapRequest(day=6, hourmin=22, hourmax=23)


def test_command_line_map(spark, data_root, scratch):
    from fleetcube.cli import main

    out = f"{scratch}/monday"
    main(["speed-map", "--tables", f"{data_root}/sf0.001", "--day", "1", "--hourmin", "7", "--hourmax", "11",
          "--out", out])
    from fleetcube.plans.serving import speed_map_for

    lines = [r.value for r in spark.read.text(out).collect()]
    assert len(lines) == speed_map_for(spark, f"{data_root}/sf0.001").count() > 0
    assert all(line.startswith('{"x":"') for line in lines)


def test_command_line_rejects_bad_requests():
    from fleetcube.cli import main

    with pytest.raises(ValueError):
        main(["speed-map", "--tables", "/nonexistent", "--day", "9", "--out", "/nonexistent/out"])
