"""Trips, stuck runs and jumps that cross midnight."""

from datetime import datetime, timedelta

from fleetcube.plans import feed
from fleetcube.settings import PINGS_SCHEMA

START = datetime(2015, 3, 1, 23, 50)
MINUTE = timedelta(minutes=1)


def written(spark, folder, reports):
    """A made-up feed of (minute, longitude) reports of one vehicle."""
    rows = [(i, "1", START + m * MINUTE, "7312", lon, 37.75, 20.0, 10.0, "T1", "1", START + m * MINUTE)
            for i, (m, lon) in enumerate(reports)]
    spark.createDataFrame(rows, PINGS_SCHEMA).write.parquet(f"{folder}/pings.parquet")
    return folder


def test_trip_and_stuck_run_over_two_midnights(spark, scratch):
    last = 24 * 60 + 25
    folder = written(spark, scratch, [(m, -122.4) for m in range(0, last, 5)] + [(last + 60, -122.4), (last + 61, -122.41)])
    trips = sorted((r.trip_start, r.trip_end, r.n_reports) for r in feed.vehicle_trips(spark, folder).collect())
    assert trips == [(START, START + (last - 5) * MINUTE, last // 5),
                     (START + (last + 60) * MINUTE, START + (last + 61) * MINUTE, 2)]
    stuck = [(r.run_start, r.run_end, r.n_reports) for r in feed.stuck_vehicle_detection(spark, folder).collect()]
    assert stuck == [(START, START + (last + 60) * MINUTE, last // 5 + 1)]


def test_equal_first_and_last_runs_of_a_day_stay_apart(spark, scratch):
    folder = written(spark, scratch, [(20, -122.4), (51, -122.4), (52, -122.41), (53, -122.4), (90, -122.4)])
    stuck = sorted((r.run_start, r.n_reports) for r in feed.stuck_vehicle_detection(spark, folder).collect())
    assert stuck == [(START + 20 * MINUTE, 2), (START + 53 * MINUTE, 2)]


def test_jump_across_midnight(spark, scratch):
    folder = written(spark, scratch, [(8, -122.4), (9, -122.4), (11, -122.5), (12, -122.5), (13, -122.4)])
    jumps = sorted((r.prev_ping_id, r.ping_id) for r in feed.gps_jump_detection(spark, folder).collect())
    assert jumps == [(1, 2), (3, 4)]
