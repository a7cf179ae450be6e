"""The stream of trips against a plain loop, over several runs and files."""

import tracemalloc
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetcube.settings import PINGS_SCHEMA
from fleetcube.sources.tables import read_pings
from fleetcube.streaming import trips

SECOND = 1_000_000


def expected(pings):
    reports = {}
    rows = pings.where("report_time is not null").selectExpr(
        "vehicle_tag", "ping_id", "unix_micros(report_time)", "unix_micros(received_at)", "speed").collect()
    for tag, ping, t, arrival, speed in rows:
        if arrival <= t + 7200 * SECOND:
            moves = speed is not None and 9 < speed < 70
            reports[tag, t, ping] = reports.get((tag, t, ping), False) or moves
    found, last = [], {}
    for (tag, t, _), moves in sorted(reports.items()):
        if tag not in last or (t - last[tag][2]) // SECOND > 600:
            last[tag] = [tag, t, t, 0, 0]
            found.append(last[tag])
        last[tag][2:] = t, last[tag][3] + 1, last[tag][4] + moves
    return Counter(map(tuple, found)), sum(arrival > t + 7200 * SECOND for _, _, t, arrival, _ in rows)


def micros(df):
    return Counter(tuple(r) for r in df.selectExpr(
        "vehicle_tag", "unix_micros(trip_start)", "unix_micros(trip_end)", "n_reports", "n_moving").collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_trips_equal_a_plain_loop(spark, data_root, scratch, scale):
    pings = read_pings(spark, f"{data_root}/{scale}")
    parts = pings.withColumn("part", F.ntile(3).over(Window.orderBy("received_at", "ping_id"))).cache()
    for run in range(1, 4):
        parts.where(F.col("part") == run).drop("part").coalesce(1).write.parquet(f"{scratch}/feed/arrivals-{run}")
        if run != 2:  # the second run takes two files, one after the other
            got = trips.stream_vehicle_trips(spark, f"{scratch}/feed", max_files=1, pattern=None)
            want, late = expected(parts.where(F.col("part") <= run))
            assert micros(got) == want
    root = trips.job_folder(spark, "stream_trips", f"{scratch}/feed|600|2.0|{trips.DEFAULT}")
    assert spark.read.schema(trips.LATE).parquet(f"{root}/late").count() == late
    assert trips.finished_trips(spark, root).count() > 0


def test_a_trip_is_given_once_it_is_over(spark, scratch):
    start = datetime(2015, 3, 1, 12, tzinfo=timezone.utc)
    # Made up for the test: a bus reports for five minutes, and another one three hours later.
    for run, (tag, minutes) in enumerate([("7312", range(5)), ("8104", [180]), ("8104", [181])]):
        rows = [(run * 100 + m, "1", start + timedelta(minutes=m), tag, -122.4, 37.75, 20.0, 10.0, "T-1", "1",
                 start + timedelta(minutes=m, seconds=1)) for m in minutes]
        spark.createDataFrame(rows, PINGS_SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/{run}")
        for query in trips.start_trips(trips.ping_stream(spark, f"{scratch}/feed", 1, None), f"{scratch}/out"):
            query.awaitTermination()
        given = micros(trips.finished_trips(spark, f"{scratch}/out"))
        assert sum(given.values()) == (run > 0) and all(t[0] == "7312" and t[3:] == (5, 5) for t in given)
    assert [t[3] for t in micros(trips.open_trips(spark, f"{scratch}/out"))] == [2]


class Held:
    """Keeps one vehicle's state and timers as Spark would."""

    value = None

    def getValueState(self, name, schema):
        return self

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def listTimers(self):
        return []

    def registerTimer(self, at):
        pass

    def getCurrentWatermarkInMs(self):
        return 0


def test_reports_of_one_vehicle_take_little_memory():
    keeper, held, n = trips.TripKeeper(600, 7200), Held(), 200_000
    keeper.init(held)
    # Made up for the test: a vehicle that reports every ten seconds.
    times = (pd.DataFrame({"vehicle_tag": [f"V{k}" for k in range(start, start + 10_000)], "time": np.arange(start, start + 10_000) * 10 * SECOND,
                           "ping_id": 1, "moving": True}) for start in range(0, n, 10_000))
    tracemalloc.start()
    for _ in range(2):
        assert not list(keeper.handleInputRows(("7312",), times, held))
        times = iter([pd.DataFrame({"time": [0], "ping_id": [1], "moving": [False]})])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(held.value[0]) == n * trips.REPORT.itemsize and peak < 100 * n
