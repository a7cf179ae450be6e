"""Streams over a table stored as one file or as a folder of part files read all of it, and no sibling."""

import pytest
from pyspark.sql import functions as F

from fleetcube.plans import feed
from fleetcube.streaming import jobs


@pytest.fixture(params=["file", "folder"])
def tables(request, spark, data_root, scratch):
    pings = spark.read.parquet(f"{data_root}/sf0.001/pings.parquet")
    if request.param == "folder":
        pings.repartition(3).write.parquet(f"{scratch}/pings.parquet")
    else:
        pings.toPandas().to_parquet(f"{scratch}/pings.parquet", coerce_timestamps="us")
    pings.limit(50).withColumn("ping_id", F.col("ping_id") + 10**12).write.parquet(f"{scratch}/pings_old.parquet")
    return scratch


def test_stream_reads_the_whole_table(spark, tables):
    streamed, batch = jobs.stream_cube_from_pings(spark, tables), feed.cube_from_pings(spark, tables)
    assert batch.count() > 0
    assert streamed.select(*batch.columns).exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed.select(*batch.columns)).count() == 0


def test_other_lateness_does_not_resume_old_state(spark, data_root):
    folder = f"{data_root}/sf0.001"
    jobs.stream_hourly_cell_speed(spark, folder, lateness_hours=2)
    assert jobs._hourly_paths(spark, folder, 2)[1] != jobs._hourly_paths(spark, folder, 200)[1]


def test_sample_does_not_depend_on_splits(spark, data_root):
    folder = f"{data_root}/sf0.01"
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    drawn = []
    try:
        for size in ("128m", "64k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            drawn.append(sorted(r.ping_id for r in feed.sample_pings(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert drawn[0] == drawn[1] and drawn[0]
