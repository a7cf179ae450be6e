"""A hand-made log file with one line per edge case gives the expected cube, map and slices."""

from decimal import Decimal

import pytest

from fleetcube.operators.maps import MapRequest, speed_map
from fleetcube.plans.logs import cube_from_lines

# Made up for the test: 20 log lines, each vehicle tag naming the case it covers.
# 6 January 2013 was a Sunday.
EDGE_LINES = [
    "REV,REPORT_TIME,VEHICLE_TAG,LONGITUDE,LATITUDE,SPEED,HEADING,TRAIN_ASSIGNMENT,PREDICTABLE",
    "1,01/06/2013 08:00:00,mean_a,-122.3921,37.7651,20.0,0,T1,1",
    "1,01/13/2013 08:59:59,mean_b,-122.3919,37.7649,22.0,179.9,,1",
    "1,01/06/2013 09:00:00,mean_c,-122.3920,37.7650,27.567,90,T1,",
    "1,01/06/2013 08:10:00,west,-122.3920,37.7650,60.0,180,T1,1",
    "1,01/06/2013 08:10:00,full_turn,-122.3920,37.7650,60.0,360,T1,1",
    "1,01/06/2013 08:10:00,no_heading,-122.3920,37.7650,60.0,,T1,1",
    "1,01/07/2013 00:00:00,slow,-122.4000,37.7500,9.5,10,T1,1",
    "1,01/07/2013 12:00:00,gap,-122.4100,37.7500,14.5,10,T1,1",
    "1,01/12/2013 23:59:59,tie,-122.4205,37.7505,30.0,10,T1,1",
    "1,not a time,bad_time,-122.4300,37.7500,12.0,10,T1,1",
    "1,01/07/2013 12:00:00,non_ascii,-122.4400,37.7500,5é0.0,10,T1,1",
    "1,01/07/2013 12:00:00,near_edge,-122.5129,37.7091,15.0,10,T1,1",
    "1,01/07/2013 12:00:00,min_speed,-122.4000,37.7500,9.0,10,T1,1",
    "1,01/07/2013 12:00:00,max_speed,-122.4000,37.7500,70.0,10,T1,1",
    "1,01/07/2013 12:00:00,bad_speed,-122.4000,37.7500,fast,10,T1,1",
    "1,01/07/2013 12:00:00,lon_edge,-122.513,37.7500,20.0,10,T1,1",
    "1,01/07/2013 12:00:00,lat_edge,-122.4000,37.807,20.0,10,T1,1",
    "1,01/07/2013 12:00:00,short,-122.4000,37.7500,20.0,10,T1",
    '1,01/07/2013 12:00:00,quoted,-122.4000,37.7500,20.0,10,"T1,T2",1',
]

EXPECTED_CUBE = {
    (1, 8, 0, 37.765, -122.392): (Decimal("42.000"), 2),
    (1, 9, 0, 37.765, -122.392): (Decimal("27.567"), 1),
    (1, 8, 1, 37.765, -122.392): (Decimal("60.000"), 1),
    (1, 8, 2, 37.765, -122.392): (Decimal("60.000"), 1),
    (1, 8, None, 37.765, -122.392): (Decimal("60.000"), 1),
    (2, 0, 0, 37.750, -122.400): (Decimal("9.500"), 1),
    (2, 12, 0, 37.750, -122.410): (Decimal("14.500"), 1),
    (7, 23, 0, 37.751, -122.421): (Decimal("30.000"), 1),
    (None, None, 0, 37.750, -122.430): (Decimal("12.000"), 1),
    (2, 12, 0, 37.750, -122.440): (Decimal("50.000"), 1),
    (2, 12, 0, 37.709, -122.513): (Decimal("15.000"), 1),
}

EXPECTED_MAP = {
    (-122.392, 37.765): (717.324, 356.815, 3, 23.189),
    (-122.400, 37.750): (669.100, 261.250, 1, 9.500),
    (-122.410, 37.750): (608.820, 261.250, 5, 14.500),
    (-122.421, 37.751): (542.512, 267.621, 4, 30.000),
    (-122.430, 37.750): (488.260, 261.250, 2, 12.000),
    (-122.440, 37.750): (427.980, 261.250, 5, 50.000),
    (-122.513, 37.709): (-12.064, 0.039, 3, 15.000),
}


@pytest.fixture(scope="module")
def edge_cube(spark):
    lines = spark.createDataFrame([(f"edge.csv", i + 1, v) for i, v in enumerate(EDGE_LINES)],
                                  "file_name string, line_no long, value string")
    return cube_from_lines(lines).cache()


def test_cube(edge_cube):
    got = {tuple(r[:5]): (r[5], r[6]) for r in edge_cube.collect()}
    assert got == EXPECTED_CUBE


def test_map_without_arguments(edge_cube):
    rows = speed_map(edge_cube, MapRequest()).collect()
    got = {(r.longitude, r.latitude): (r.x, r.y, r.bucket, r.speed) for r in rows}
    assert got == EXPECTED_MAP


@pytest.mark.parametrize("request_, speeds", [
    (MapRequest(day=0), [23.189]),
    (MapRequest(day=0, hourmin=8, hourmax=8), [21.0]),
    (MapRequest(day=6, hourmin=23, hourmax=23), [30.0]),
    (MapRequest(daymin=0, daymax=6), [9.5, 14.5, 15.0, 23.189, 30.0, 50.0]),
    (MapRequest(lonmin=-122.41, lonmax=-122.4, latmin=37.75, latmax=37.75), [9.5, 14.5]),
    (MapRequest(day=3), []),
])
def test_slices(edge_cube, request_, speeds):
    got = sorted(r.speed for r in speed_map(edge_cube, request_).collect())
    assert got == sorted(speeds)


def test_day_equals_single_day_range(edge_cube):
    a = sorted(speed_map(edge_cube, MapRequest(day=1)).collect())
    b = sorted(speed_map(edge_cube, MapRequest(daymin=1, daymax=1)).collect())
    assert a == b


def test_cube_from_raw_text_files(spark, scratch):
    import os

    from fleetcube.plans.logs import build_cube_from_files

    folder = os.path.join(scratch, "avl")
    os.makedirs(folder)
    with open(os.path.join(folder, "edge.csv"), "w", encoding="utf-8") as out:
        out.write("\n".join(EDGE_LINES) + "\n")
    cube = build_cube_from_files(spark, folder, os.path.join(scratch, "store"))
    got = {tuple(r[:5]): (r[5], r[6]) for r in cube.collect()}
    assert got == EXPECTED_CUBE


def test_display_map_reads_display_cube(spark, data_root):
    from fleetcube.plans.cube_reports import build_display_cube
    from fleetcube.plans.serving import display_map

    folder = f"{data_root}/sf0.01"
    plain = sorted(display_map(spark, folder).collect())
    via_display_cube = sorted(display_map(spark, folder, display_cube=build_display_cube(spark, folder)).collect())
    assert plain == via_display_cube and plain


def test_empty_cube_publishes_and_reads_back(spark, scratch):
    from fleetcube.plans.logs import publish_cube

    # Made up for the test: only a header and a line too slow to count.
    lines = spark.createDataFrame([("h.csv", 1, EDGE_LINES[0]), ("h.csv", 2, EDGE_LINES[13])],
                                  "file_name string, line_no long, value string")
    stored = publish_cube(spark, cube_from_lines(lines), f"{scratch}/empty")
    assert stored.count() == 0
    assert stored.columns == ["dayofweek", "hour", "direction", "latitude", "longitude", "speed_sum", "speed_count"]
