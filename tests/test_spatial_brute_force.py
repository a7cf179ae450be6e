"""Spatial and sketch jobs on the real tables equal plain-Python computations of their definitions."""

from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from fleetcube.operators.maps import MapRequest, cell_totals, slice_cube
from fleetcube.operators.cube import current_loads
from fleetcube.plans import feed
from fleetcube.plans.serving import speed_map_for
from fleetcube.sources.tables import read_cube_batches, read_pings


def _key(lon, lat):
    return round(lon * 1000), round(lat * 1000)


def _map_means(spark, folder):
    cube = current_loads(read_cube_batches(spark, folder))
    cells = cell_totals(slice_cube(cube, MapRequest(), 0)).collect()
    return {_key(r.longitude, r.latitude): Decimal(r.total) / Decimal(r.speed_count) for r in cells}


def test_delay_quantiles_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    delays = defaultdict(list)
    for r in (read_pings(spark, folder).where(F.col("report_time").isNotNull())
              .select(F.trunc(F.to_date("report_time"), "month").alias("m"),
                      F.floor((F.unix_micros("received_at") - F.unix_micros("report_time")) / 1e6).alias("d"))
              .collect()):
        delays[r.m].append(r.d)
    for r in feed.ping_delay_quantiles(spark, folder).collect():
        values = delays[r.month_start]
        assert r.n_deliveries == len(values)
        for q, v in ((0.5, r.p50), (0.99, r.p99)):
            assert v in values
            assert sum(d <= v for d in values) / len(values) >= q - 0.01
            assert sum(d < v for d in values) / len(values) <= q + 0.01


def test_sampled_map_is_the_map_of_the_sample(spark, data_root):
    from fleetcube.operators.observations import observations_from_reports
    from fleetcube.plans.feed import observation_map

    folder = f"{data_root}/sf0.01"
    preview = feed.approx_map_from_sample(spark, folder, fraction=0.2, seed=3)
    direct = observation_map(observations_from_reports(feed.sample_pings(spark, folder, 0.2, seed=3)),
                             extra=("speed_count",))
    assert sorted(preview.collect()) == sorted(direct.collect())
