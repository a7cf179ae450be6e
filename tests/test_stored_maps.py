"""Maps read from stored cubes equal the maps computed live; the home page's maps equal single maps."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from fleetcube.operators.maps import MapRequest, speed_map
from fleetcube.plans import feed, logs, serving


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_map_from_stored_cube_equals_live_map(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for request in (serving.INNER_CITY_WEEKDAYS, MapRequest(day=1, hourmin=7, hourmax=11), MapRequest()):
        stored = serving.map_from_stored_cube(spark, folder, request)
        assert rows(stored) == rows(serving.speed_map_for(spark, folder, request)) != []


def test_display_cube_map_equals_live_map(spark, data_root):
    folder = f"{data_root}/sf0.001"
    shown = serving.display_cube_map(spark, folder)
    assert rows(shown) == rows(serving.display_map(spark, folder)) != []
    assert serving.display_map_differences(spark, folder).isEmpty()


def test_home_page_maps_equal_single_maps(spark, data_root):
    folder = f"{data_root}/sf0.001"
    maps = serving.refresh_home_page_maps(spark, folder)
    cube = logs.cube_from_lines(logs.read_log_lines(spark, folder))
    for day, hour in ((2, 7), (6, 21), (1, 0)):
        single = speed_map(cube, MapRequest(day=day - 1, hourmin=hour, hourmax=min(hour + 4, 23)))
        got = maps.where((F.col("dayofweek") == day) & (F.col("hour") == hour)).select(*single.columns)
        assert rows(got) == rows(single)


def test_cube_by_arrival_takes_each_delivery_once(spark, data_root):
    folder = f"{data_root}/odd"
    whole = rows(feed.cube_from_pings(spark, folder))
    first = feed.cube_from_pings_incremental(spark, folder, datetime(2015, 1, 1, tzinfo=timezone.utc))
    assert 0 < first.agg(F.sum("speed_count")).first()[0] < sum(r[-1] for r in whole)
    assert rows(feed.cube_from_pings_incremental(spark, folder)) == whole
    assert rows(feed.cube_from_pings_incremental(spark, folder)) == whole
