"""Laws between jobs: precomputed slot maps, maps from reports and maps from the cube agree."""

import pytest
from pyspark.sql import functions as F

from fleetcube.operators.maps import MapRequest, speed_map
from fleetcube.plans import cube_reports, feed, serving
from fleetcube.settings import MAP_COLUMNS


def test_slot_maps_equal_single_hour_maps(spark, data_root):
    folder = f"{data_root}/sf0.01"
    slots = cube_reports.precompute_slot_maps(spark, folder)
    busiest = slots.groupBy("dayofweek", "hour").count().orderBy(F.desc("count")).limit(3).collect()
    for r in busiest:
        stored = slots.where((F.col("dayofweek") == r.dayofweek) & (F.col("hour") == r.hour)).select(*MAP_COLUMNS)
        live = serving.speed_map_for(spark, folder, MapRequest(day=r.dayofweek - 1, hourmin=r.hour, hourmax=r.hour))
        assert sorted(stored.collect()) == sorted(live.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ping_map_equals_map_over_cube_from_pings(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    direct = feed.ping_speed_map(spark, folder)
    via_cube = speed_map(feed.cube_from_pings(spark, folder), MapRequest())
    assert sorted(direct.collect()) == sorted(via_cube.collect())


def test_batched_requests_equal_single_maps(spark, data_root):
    from fleetcube.sources.tables import read_map_requests

    folder = f"{data_root}/sf0.01"
    answers = serving.speed_maps_for_requests(spark, folder)
    keys = ["day", "daymin", "daymax", "hourmin", "hourmax", "lonmin", "lonmax", "latmin", "latmax"]
    valid = (serving.validate_map_requests(spark, folder).where("valid")
             .join(read_map_requests(spark, folder), "request_id").orderBy("request_id").limit(6).collect())
    for r in valid:
        request = MapRequest(**{k: r[k] for k in keys})
        single = serving.speed_map_for(spark, folder, request)
        mine = answers.where(F.col("request_id") == r.request_id).select(*MAP_COLUMNS)
        assert sorted(mine.collect()) == sorted(single.collect())


def test_cube_does_not_depend_on_partitioning(spark, data_root):
    from fleetcube.plans.logs import cube_from_lines
    from fleetcube.sources.tables import read_table

    lines = read_table(spark, f"{data_root}/sf0.01", "log_lines")
    def key(row):
        return tuple((x is None, str(x)) for x in row)

    one = sorted(cube_from_lines(lines.coalesce(1)).collect(), key=key)
    many = sorted(cube_from_lines(lines.repartition(13)).collect(), key=key)
    assert one == many


def test_cube_counts_add_up_to_counted_reports(spark, data_root):
    from fleetcube.operators.cube import aggregate_cube
    from fleetcube.operators.observations import observations_from_reports
    from fleetcube.sources.tables import read_pings

    obs = observations_from_reports(read_pings(spark, f"{data_root}/odd"))
    cube = aggregate_cube(obs).agg(F.sum("speed_count"), F.sum("speed_sum")).first()
    assert cube[0] == obs.count()
    assert cube[1] == obs.agg(F.sum("speed_milli")).first()[0]


def test_monthly_anomalies_by_loop(spark, data_root):
    import statistics
    from collections import defaultdict

    folder = f"{data_root}/sf0.1"
    series = defaultdict(list)
    for r in cube_reports.cell_monthly_speed(spark, folder).collect():
        series[(r.longitude, r.latitude)].append((r.period_start, r.speed))
    expected = {}
    for cell, points in series.items():
        points.sort()
        history = [v for _, v in points[:-1]]
        if len(history) >= 2 and statistics.stdev(history) > 0:
            expected[cell] = (points[-1][1] - statistics.mean(history)) / statistics.stdev(history)
    got = {(r.longitude, r.latitude): r.z
           for r in cube_reports.monthly_speed_anomalies(spark, folder, min_months=2, threshold=0.0, table="cube_batches").collect()}
    assert expected and got.keys() == expected.keys()
    assert all(abs(got[c] - expected[c]) < 1e-6 for c in got)


def test_monthly_anomaly_flags_a_sudden_slowdown(spark, scratch):
    import datetime as dt

    # Made up for the test: two cells over five months; the second slows sharply in the last one.
    rows = []
    for i, (speed_a, speed_b) in enumerate([(20, 25), (21, 24), (19, 26), (20, 25), (20, 12)]):
        period = dt.date(2015, 1 + i, 1)
        loaded = dt.datetime(2015, 2 + i, 5)
        for lon, speed in ((-122.41, speed_a), (-122.42, speed_b)):
            rows.append((i + 1, period, loaded, 2, 8, 0, 37.75, lon, float(speed * 10), 10))
    schema = ("batch_id long, period_start date, loaded_at timestamp, dayofweek int, hour int, direction long, "
              "latitude double, longitude double, speed_sum double, speed_count long")
    df = spark.createDataFrame(rows, schema).withColumn("speed_sum", F.col("speed_sum").cast("decimal(18,3)"))
    df.coalesce(1).write.parquet(f"{scratch}/cube_batches.parquet")
    got = [(r.longitude, r.speed, r.n_months) for r in cube_reports.monthly_speed_anomalies(spark, scratch, table="cube_batches").collect()]
    assert got == [(-122.42, 12.0, 4)]
