"""Bunching and headways against plain loops over the reports."""

from collections import defaultdict
from math import asin, cos, floor, isnan, radians, sin, sqrt

import duckdb
import pytest

from fleetcube.plans import routes

HOUR, SECOND = 3_600_000_000, 1_000_000


def reports(folder, columns, order):
    return duckdb.sql(f"""
        select trim(split_part(train_assignment, '-', 1)) as route, vehicle_tag, epoch_us(report_time) as t, {columns}
        from (select *, row_number() over (partition by ping_id order by received_at, {order}) k from '{folder}/fleet_days.parquet')
        where k = 1 and report_time is not null and route != '' and longitude > -122.513 and longitude < -122.358
              and latitude > 37.709 and latitude < 37.807 and not isnan(latitude)""").fetchall()


def micros(t):
    return round(t.timestamp() * SECOND)


def miles(lon1, lat1, lon2, lat2):
    p, q = radians(lat1), radians(lat2)
    h = sin((q - p) / 2) ** 2 + cos(p) * cos(q) * sin(radians(lon2 - lon1) / 2) ** 2
    return 2 * 3958.8 * asin(min(1, sqrt(h)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_bunching_finds_every_meeting(spark, data_root, scale):
    rows = reports(f"{data_root}/{scale}", "longitude, latitude, heading, speed",
                   "report_time, speed, longitude, latitude, heading, vehicle_tag, train_assignment")
    rows = sorted((r for r in rows if r[6] and 9 < r[6] < 70 and r[5] is not None and not isnan(r[5])), key=lambda r: (r[0], r[2]))
    want = defaultdict(list)
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if b[0] != a[0] or b[2] - a[2] > 60 * SECOND:
                break
            turn = (a[5] - b[5]) % 360
            if a[1] != b[1] and min(turn, 360 - turn) <= 45 and miles(*a[3:5], *b[3:5]) <= 0.125:
                want[(a[0], *sorted([a[1], b[1]]), a[2] // HOUR * HOUR)].append(a[2])
    found = routes.bus_bunching(spark, f"{data_root}/{scale}").selectExpr(
        "route", "vehicle_a", "vehicle_b", "unix_micros(hour_start) h", "n_meetings", "unix_micros(first_meeting) f").collect()
    assert {tuple(r)[:4]: (r.n_meetings, r.f) for r in found} == {k: (len(v), min(v)) for k, v in want.items()}
    assert len(found) == len(want) > 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_headways_equal_a_loop_over_arrivals(spark, data_root, scale):
    rows = reports(f"{data_root}/{scale}",
                   "round(longitude::decimal(12, 6), 2)::double, round(latitude::decimal(12, 6), 2)::double, ping_id",
                   "report_time, longitude, latitude, vehicle_tag, train_assignment")
    last, arrivals = {}, defaultdict(list)
    for route, tag, t, lon, lat, ping in sorted(rows, key=lambda r: (r[2], r[5])):
        before = last.get((route, tag))
        if before and before[1] != (lon, lat) and t - before[0] <= 600 * SECOND:
            arrivals[route, *before[1], lon, lat].append((t, tag, ping))
        last[route, tag] = t, (lon, lat)
    want = defaultdict(list)
    for leg, own in arrivals.items():
        own.sort()
        for (s, a, _), (t, b, _) in zip(own, own[1:]):
            if a != b and t - s <= 7200 * SECOND:
                want[leg[0], t // HOUR % 24, *leg[1:]].append((t - s) // SECOND)
    found = routes.bus_headways(spark, f"{data_root}/{scale}").collect()
    assert len(found) == len(want) > 0
    for r in found:
        own = sorted(want[tuple(r)[:6]])
        assert (r.n_headways, r.median_seconds) == (len(own), own[floor((len(own) - 1) / 2)])
        assert r.wait_seconds == (pytest.approx(sum(h * h for h in own) / 2 / sum(own)) if sum(own) else None)
