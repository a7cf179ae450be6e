"""Stopped and restarted runs: the stored cube is always complete and ends equal to one clean run."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from fleetcube.operators.cube import aggregate_cube
from fleetcube.operators.observations import observations_from_reports
from fleetcube.plans.logs import TAKEN_FILES_SCHEMA, cube_from_lines, ingest_new_files, publish_cube
from fleetcube.settings import CUBE_SCHEMA
from fleetcube.sources.store import TableStore
from fleetcube.sources.tables import read_cube, read_log_lines, read_pings
from fleetcube.streaming.jobs import fold_pings_into_cube
from fleetcube.streaming.sources import ping_stream


def rows(df):
    return sorted(df.select(*CUBE_SCHEMA.names).collect(), key=lambda r: tuple(str(x) for x in r))


def test_stopped_rebuild_leaves_previous_cube(spark, data_root, scratch):
    lines = read_log_lines(spark, f"{data_root}/sf0.001")
    root = f"{scratch}/cube"
    first = rows(publish_cube(spark, cube_from_lines(lines), root))
    # A run that fails part-way: one task raises after others have written their part.
    failing = cube_from_lines(lines).withColumn(
        "speed_count", F.when(F.col("dayofweek") == 6, F.raise_error(F.lit("stopped")))
        .otherwise(F.col("speed_count")))
    with pytest.raises(Exception):
        publish_cube(spark, failing, root)
    store = TableStore(spark, root)
    assert len(store.versions()) == 1
    assert rows(store.read("cube", CUBE_SCHEMA)) == first
    again = rows(publish_cube(spark, cube_from_lines(lines), root))
    assert again == first
    assert len(store.versions()) == 2


def test_stored_cube_prunes_partitions(spark, data_root, scratch):
    lines = read_log_lines(spark, f"{data_root}/sf0.001")
    version = TableStore(spark, f"{scratch}/cube")
    publish_cube(spark, cube_from_lines(lines), version.root)
    path = version.latest().path + "/cube"
    assert glob.glob(f"{path.removeprefix('file:')}/direction=0/dayofweek=*")
    plan = read_cube(spark, path).where("direction = 0 AND dayofweek = 2")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters" in plan and "direction" in plan


def test_incremental_ingest_equals_full_build(spark, data_root, scratch):
    lines = read_log_lines(spark, f"{data_root}/sf0.01")
    times = sorted(r.file_time for r in lines.select("file_time").distinct().collect())
    root = f"{scratch}/incremental"
    ingest_new_files(spark, lines, root, arrived_by=times[0])
    ingest_new_files(spark, lines, root, arrived_by=times[len(times) // 2])
    # A run stopped before publishing: its partial version is never read.
    stopped = lines.withColumn("value", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception):
        ingest_new_files(spark, stopped, root)
    final = ingest_new_files(spark, lines, root)
    assert rows(final) == rows(cube_from_lines(lines))
    taken = TableStore(spark, root).read_all("files", TAKEN_FILES_SCHEMA)
    n_files = lines.select("file_name").distinct().count()
    assert taken.count() == taken.select("file_name").distinct().count() == n_files
    again = ingest_new_files(spark, lines, root)
    assert rows(again) == rows(final)


def test_stream_restart_counts_each_delivery_once(spark, data_root, scratch):
    pings = read_pings(spark, f"{data_root}/sf0.001")
    feed = f"{scratch}/feed"
    parts = pings.withColumn("part", F.pmod(F.col("ping_id"), F.lit(4)))
    for part in range(2):
        parts.where(F.col("part") == part).drop("part").write.parquet(f"{feed}/pings-{part}")
    store = TableStore(spark, f"{scratch}/store")
    checkpoint = f"{scratch}/checkpoint"
    fold_pings_into_cube(ping_stream(spark, feed, max_files=1, pattern=None), store, checkpoint)
    for part in range(2, 4):
        parts.where(F.col("part") == part).drop("part").write.parquet(f"{feed}/pings-{part}")
    result = fold_pings_into_cube(ping_stream(spark, feed, max_files=1, pattern=None), store, checkpoint)
    assert rows(result) == rows(aggregate_cube(observations_from_reports(pings)))
    # A rerun with nothing new changes nothing.
    assert rows(fold_pings_into_cube(ping_stream(spark, feed, pattern=None), store, checkpoint)) == rows(result)
    assert len(store.versions()) >= 2
    assert os.path.isdir(checkpoint)


def test_stream_cube_compaction_keeps_totals(spark, data_root, scratch):
    pings = read_pings(spark, f"{data_root}/sf0.001")
    feed = f"{scratch}/feed"
    parts = pings.withColumn("part", F.pmod(F.col("ping_id"), F.lit(5)))
    for part in range(5):
        parts.where(F.col("part") == part).drop("part").write.parquet(f"{feed}/pings-{part}")
    store = TableStore(spark, f"{scratch}/store")
    result = fold_pings_into_cube(ping_stream(spark, feed, max_files=1, pattern=None), store,
                                  f"{scratch}/checkpoint", compact_every=2)
    assert rows(result) == rows(aggregate_cube(observations_from_reports(pings)))
    snapshot, deltas = store.snapshot_and_deltas("cube", "delta")
    assert snapshot is not None and len(deltas) <= 1


def test_stream_batch_replayed_after_a_crash_counts_once(spark, data_root, scratch, monkeypatch):
    pings = read_pings(spark, f"{data_root}/sf0.001")
    feed = f"{scratch}/feed"
    parts = pings.withColumn("part", F.pmod(F.col("ping_id"), F.lit(3)))
    for part in range(3):
        parts.where(F.col("part") == part).drop("part").write.parquet(f"{feed}/pings-{part}")
    store = TableStore(spark, f"{scratch}/store")
    checkpoint = f"{scratch}/checkpoint"
    real_commit = TableStore.commit

    def commit_then_crash(self, datasets, tag="", note=""):
        version = real_commit(self, datasets, tag=tag, note=note)
        if tag == "batch=1":
            raise RuntimeError("stopped after publishing, before the batch was marked done")
        return version

    monkeypatch.setattr(TableStore, "commit", commit_then_crash)
    with pytest.raises(Exception):
        fold_pings_into_cube(ping_stream(spark, feed, max_files=1, pattern=None), store, checkpoint)
    monkeypatch.setattr(TableStore, "commit", real_commit)
    result = fold_pings_into_cube(ping_stream(spark, feed, max_files=1, pattern=None), store, checkpoint)
    assert rows(result) == rows(aggregate_cube(observations_from_reports(pings)))
    assert sorted(v.tag for v in store.versions()) == ["batch=0", "batch=1", "batch=2"]
