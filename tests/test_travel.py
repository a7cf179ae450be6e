"""Travel times against Dijkstra's algorithm and a plain loop over trips."""

import heapq
from collections import defaultdict
from math import asin, cos, radians, sin, sqrt

import duckdb
import pytest

from fleetcube.plans import travel


def miles(a, b):
    p, q = radians(a[1]), radians(b[1])
    h = sin((q - p) / 2) ** 2 + cos(p) * cos(q) * sin(radians(b[0] - a[0]) / 2) ** 2
    return 2 * 3958.8 * asin(min(1, sqrt(h)))


def dijkstra(speeds, start):
    done, queue = {}, [(0.0, start)]
    while queue:
        seconds, cell = heapq.heappop(queue)
        if cell in done:
            continue
        done[cell] = seconds
        for dx in (-1, 0, 1):
            for dy in (-1, 0, 1):
                near = cell[0] + dx, cell[1] + dy
                if near in speeds and near not in done:
                    half = miles([c / 1000 for c in cell], [c / 1000 for c in near]) / 2
                    heapq.heappush(queue, (seconds + 3600 * (half / speeds[cell] + half / speeds[near]), near))
    return done


@pytest.mark.parametrize("scale, tile", [("sf0.001", 30), ("odd", 50)])
def test_travel_time_map_equals_dijkstra(spark, data_root, scale, tile):
    folder = f"{data_root}/{scale}"
    rows = duckdb.sql(f"""
        select round(longitude * 1000)::int, round(latitude * 1000)::int, sum(speed_sum)::double / sum(speed_count), sum(speed_count)
        from '{folder}/fleet_cubes.parquet' c semi join
             (select batch_id, max(loaded_at) as loaded_at from '{folder}/fleet_cubes.parquet' group by 1) m
             on c.batch_id = m.batch_id and c.loaded_at = m.loaded_at
        where direction = 0 group by 1, 2""").fetchall()
    speeds = {(x, y): v for x, y, v, _ in rows}
    start = min(rows, key=lambda r: (-r[3], r[0], r[1]))[:2]
    for given in (None, min(speeds)):
        want = dijkstra(speeds, given or start)
        found = travel.travel_time_map(spark, folder, given and tuple(c / 1000 for c in given), tile).collect()
        assert {(round(r.longitude * 1000), round(r.latitude * 1000)) for r in found} == set(want)
        assert len(found) == len(want) and all(
            abs(r.seconds - want[round(r.longitude * 1000), round(r.latitude * 1000)]) < 1e-6 * (1 + r.seconds) for r in found)
    assert travel.travel_time_map(spark, folder, (0.0, 0.0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_area_travel_times_equal_a_loop_over_trips(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    reports = duckdb.sql(f"""
        select vehicle_tag, epoch_us(report_time), round(longitude::decimal(12, 6), 2)::double, round(latitude::decimal(12, 6), 2)::double,
               coalesce(longitude > -122.513 and longitude < -122.358 and latitude > 37.709 and latitude < 37.807, false)
        from (select *, row_number() over (partition by ping_id order by received_at, report_time, longitude, latitude, vehicle_tag) k
              from '{folder}/pings.parquet') where k = 1 and report_time is not null""").fetchall()
    by_vehicle = defaultdict(list)
    for tag, at, *rest in reports:
        by_vehicle[tag].append((at, rest))
    want = defaultdict(list)
    for own in by_vehicle.values():
        last, trips = None, []
        for at, (lon, lat, inside) in sorted(own, key=lambda r: r[0]):
            if last is None or (at - last) // 10**6 > 600:
                trips.append({})
            last = at
            if inside:
                trips[-1].setdefault((lon, lat), at)
        for arrivals in trips:
            for a, i in arrivals.items():
                for b, j in arrivals.items():
                    if i < j:
                        want[(i // 3_600_000_000 % 24, *a, *b)].append((j - i) // 10**6)
    found = {tuple(r)[:5]: (r.n_trips, r.median_seconds) for r in travel.area_travel_times(spark, folder).collect()}
    assert found == {k: (len(v), sorted(v)[(len(v) - 1) // 2]) for k, v in want.items()} and want
