"""Slowdown alerts against hourly rows and usual speeds computed plainly, over several runs."""

from collections import Counter
from decimal import Decimal
from fractions import Fraction

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetcube.plans.reference_sql import REFERENCE_SQL
from fleetcube.sources.store import settled
from fleetcube.sources.tables import read_pings
from fleetcube.streaming import alerts
from oracle import duck_rows
from test_plans import plan_of


def rounded(x: Fraction) -> float:
    return float(Fraction((2000 * x + 1) // 2, 1000))


@pytest.mark.parametrize("scale, ratio", [("sf0.01", 0.5), ("odd", 0.9)])
def test_alerts_equal_a_plain_computation(spark, data_root, scratch, scale, ratio):
    folder = f"{data_root}/{scale}"
    usual = {r[:5]: Fraction(r[5]) / r[6] for r in duckdb.sql(f"""
        select dayofweek, hour, direction, longitude, latitude, sum(speed_sum), sum(speed_count)
        from (select *, max(loaded_at) over (partition by batch_id) as latest from '{folder}/fleet_cubes.parquet')
        where loaded_at = latest group by 1, 2, 3, 4, 5""").fetchall()}
    columns, hourly = duck_rows(folder, REFERENCE_SQL["stream_hourly_cell_speed"])
    assert columns == ["window_start", "direction", "longitude", "latitude", "speed_sum", "speed_count"]
    want = Counter()
    for start, direction, lon, lat, total, n in hourly:
        normal = usual.get((start.isoweekday() % 7 + 1, start.hour, direction, lon, lat))
        if normal and Fraction(total) / n <= Fraction(str(ratio)) * normal:
            want[start.replace(tzinfo=None), direction, lon, lat, rounded(Fraction(total) / n), rounded(normal), n] += 1
    pings = read_pings(spark, folder).withColumn("part", F.ntile(3).over(Window.orderBy("received_at", "ping_id"))).cache()
    for run in range(1, 4):
        pings.where(F.col("part") == run).drop("part").coalesce(1).write.parquet(f"{scratch}/arrivals-{run}")
        if run != 2:
            found = alerts.stream_slowdown_alerts(spark, scratch, ratio, max_files=1, pattern=None, cubes=folder)
            got = Counter((r.window_start, *tuple(r)[1:]) for r in found.collect())
    assert got == want and want


def test_usual_speeds_are_never_sent_whole(spark):
    # Made up for the test: one hour at half the usual speed, and few enough rows to tempt a broadcast.
    hourly = spark.createDataFrame([(alerts.HOUR * 24 * 7, 0, -122.4, 37.75, 20_000, 2)], alerts.HOURLY)
    usual = settled(spark.createDataFrame([(5, 0, 0, -122.4, 37.75, Decimal("60.000"), 3)],
                                          "dayofweek int, hour int, direction long, longitude double, latitude double, "
                                          "usual_sum decimal(28,3), usual_count long"))
    found = alerts.slowdowns(hourly, usual)
    assert "Broadcast" not in plan_of(found)
    assert [(r.speed, r.usual_speed) for r in found.collect()] == [(10.0, 20.0)]
