"""Streaming jobs fed one arrival-ordered file per micro-batch end where one pass over the table does."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetcube.plans.reference_sql import REFERENCE_SQL
from fleetcube.sources.tables import read_pings
from fleetcube.streaming import jobs
from oracle import compare, duck_rows

STREAMS = ["stream_cube_from_pings", "stream_hourly_cell_speed", "stream_late_pings",
           "stream_dedupe_pings", "stream_feed_health", "stream_vehicle_last_position"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, spark, data_root, tmp_path_factory):
    """A feed cut into four files by arrival order, written oldest first, with its scale."""
    folder = str(tmp_path_factory.mktemp("feed"))
    pings = read_pings(spark, f"{data_root}/{request.param}")
    quarter = F.ntile(4).over(Window.orderBy("received_at", "ping_id"))
    parts = pings.withColumn("part", quarter).cache()
    for part in range(1, 5):
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{folder}/arrivals-{part}")
    return folder, request.param


@pytest.mark.parametrize("name", STREAMS)
def test_stream_in_four_batches(spark, data_root, feed, name):
    folder, scale = feed
    df = getattr(jobs, name)(spark, folder, max_files=1, pattern=None)
    cols, expected = duck_rows(f"{data_root}/{scale}", REFERENCE_SQL[name])
    err = compare(df.collect(), df.columns, cols, expected)
    assert err is None, err


@pytest.mark.parametrize("name", ["stream_hourly_cell_speed", "stream_dedupe_pings", "stream_feed_health"])
def test_files_that_overlap_in_arrival_time(spark, data_root, scratch, name):
    pings = read_pings(spark, f"{data_root}/sf0.001")
    for part in range(3):
        mixed = pings.where(F.pmod(F.xxhash64("ping_id", "received_at"), F.lit(3)) == part)
        mixed.coalesce(1).write.parquet(f"{scratch}/arrivals-{part}")
    df = getattr(jobs, name)(spark, scratch, max_files=1, pattern=None)
    cols, expected = duck_rows(f"{data_root}/sf0.001", REFERENCE_SQL[name])
    err = compare(df.collect(), df.columns, cols, expected)
    assert err is None, err


def test_dedupe_stream_withdraws_a_repeat_read_first(spark, scratch):
    from datetime import datetime, timedelta

    from fleetcube.settings import PINGS_SCHEMA

    t0 = datetime(2015, 3, 1, 12, 0, 0)
    # Made up for the test: one report's arrivals, read latest first.
    for i, days in enumerate([8, 2, 0]):
        at = t0 + timedelta(days=days)
        row = [(1, "1", at, "7312", -122.4, 37.75, 20.0, 10.0, "T1", "1", at)]
        spark.createDataFrame(row, PINGS_SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/d{i}")
    kept = jobs.stream_dedupe_pings(spark, f"{scratch}/feed", max_files=1, pattern=None)
    assert sorted(r.received_at for r in kept.collect()) == [t0, t0 + timedelta(days=8)]


def test_dedupe_stream_forgets_after_three_days(spark, scratch):
    from datetime import datetime, timedelta

    from fleetcube.settings import PINGS_SCHEMA

    t0 = datetime(2015, 3, 1, 12, 0, 0)
    # Made up for the test: report 1 re-sent after 2 and 4 days (a chain), report 2 after 5 days,
    # report 3 twice at the same instant; one file per delivery, read one per batch.
    deliveries = [(1, t0), (2, t0), (3, t0 + timedelta(hours=1)), (3, t0 + timedelta(hours=1)),
                  (1, t0 + timedelta(days=2)), (1, t0 + timedelta(days=4)), (2, t0 + timedelta(days=5))]
    for i, (ping_id, at) in enumerate(deliveries):
        row = [(ping_id, "1", at, "7312", -122.4, 37.75, 20.0, 10.0, "T1", "1", at)]
        spark.createDataFrame(row, PINGS_SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/d{i:02d}")
    kept = jobs.stream_dedupe_pings(spark, f"{scratch}/feed", max_files=1, pattern=None)
    got = sorted((r.ping_id, r.received_at) for r in kept.collect())
    assert got == [(1, t0), (2, t0), (2, t0 + timedelta(days=5)), (3, t0 + timedelta(hours=1))]
