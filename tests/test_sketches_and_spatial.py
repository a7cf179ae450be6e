"""Approximate jobs stay within their stated error; spatial jobs equal brute-force versions."""

import math
from collections import defaultdict

from fleetcube.operators.grid import connected_regions, neighbour_average
from fleetcube.operators.observations import observations_from_reports
from fleetcube.plans import feed
from fleetcube.sources.tables import read_pings


def _cell_speeds(spark, folder):
    obs = observations_from_reports(read_pings(spark, folder), keep=("vehicle_tag",))
    cells = defaultdict(list)
    for r in obs.select("longitude", "latitude", "speed", "vehicle_tag").collect():
        cells[(r.longitude, r.latitude)].append((r.speed, r.vehicle_tag))
    return cells


def test_quantile_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    cells = _cell_speeds(spark, folder)
    for r in feed.approx_speed_quantiles_by_cell(spark, folder).collect():
        speeds = [s for s, _ in cells[(r.longitude, r.latitude)]]
        assert r.n_reports == len(speeds)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in speeds
            assert sum(s <= v for s in speeds) / len(speeds) >= q - 0.01
            assert sum(s < v for s in speeds) / len(speeds) <= q + 0.01


def test_distinct_vehicles_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    cells = _cell_speeds(spark, folder)
    rows = feed.approx_distinct_vehicles_by_cell(spark, folder).collect()
    close = 0
    for r in rows:
        exact = len({t for _, t in cells[(r.longitude, r.latitude)]})
        assert abs(r.n_vehicles - exact) <= max(0.15 * exact, 0.5)
        close += abs(r.n_vehicles - exact) <= max(0.05 * exact, 0.5)
    assert close >= 0.95 * len(rows)


def test_frequent_cells_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    cells = _cell_speeds(spark, folder)
    n = sum(len(v) for v in cells.values())
    got = {(r.longitude, r.latitude): r.est_count for r in feed.approx_frequent_cells(spark, folder).collect()}
    for cell, speeds in cells.items():
        c = len(speeds)
        if c >= 0.01 * n:
            assert cell in got
        if cell in got:
            assert c >= 0.009 * n and c <= got[cell] <= c + 0.001 * n


def test_sample_size_and_repeatability(spark, data_root):
    folder = f"{data_root}/sf0.1"
    n = read_pings(spark, folder).count()
    a = feed.sample_pings(spark, folder, 0.01, seed=5)
    size = a.count()
    assert abs(size - 0.01 * n) <= 5 * math.sqrt(n * 0.01 * 0.99)
    assert sorted(a.collect()) == sorted(feed.sample_pings(spark, folder, 0.01, seed=5).collect())


def _bfs_regions(cells):
    cells = set(cells)
    label = {}
    for c in sorted(cells):
        if c in label:
            continue
        stack, comp = [c], []
        label[c] = None
        while stack:
            x, y = stack.pop()
            comp.append((x, y))
            for dx in (-1, 0, 1):
                for dy in (-1, 0, 1):
                    nb = (x + dx, y + dy)
                    if nb in cells and nb not in label:
                        label[nb] = None
                        stack.append(nb)
        root = min(comp)
        for m in comp:
            label[m] = root
    return label


def test_connected_regions_match_search(spark):
    # Made up for the test: a snake, a diagonal chain, an isolated cell and a block.
    cells = [(i, 0) for i in range(12)] + [(11, j) for j in range(1, 6)] + [(20 + k, 20 + k) for k in range(5)] \
        + [(40, 40)] + [(x, y) for x in range(50, 53) for y in range(60, 63)]
    df = spark.createDataFrame(cells, "gx long, gy long")
    got = {(r.gx, r.gy): (r.region_gx, r.region_gy) for r in connected_regions(df).collect()}
    assert got == _bfs_regions(cells)


def test_long_regions_take_no_more_jobs(spark):
    def jobs(cells, group):
        spark.sparkContext.setJobGroup(group, group)
        df = spark.createDataFrame(cells, "gx long, gy long")
        assert {(r.gx, r.gy): (r.region_gx, r.region_gy) for r in connected_regions(df).collect()} == _bfs_regions(cells)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    # Made up for the test: a road that winds to and fro, across a block's edge and within one.
    road = [(x, y) for x in range(60) for y in range(40) if x % 2 == 0 or y == (0 if x % 4 == 1 else 39)]
    assert jobs(road, "long") <= jobs(road[:41], "short")
    assert jobs([(x - 30, y - 20) for x, y in road], "across") > 0
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_neighbour_average_matches_loop(spark):
    # Made up for the test: a small irregular patch of cells with values.
    cells = {(0, 0): 10.0, (1, 0): 20.0, (2, 0): 30.0, (1, 1): 40.0, (5, 5): 7.0}
    df = spark.createDataFrame([(x, y, v) for (x, y), v in cells.items()], "gx long, gy long, v double")
    current = dict(cells)
    for _ in range(3):
        current = {c: sum([current[c]] + [current[n] for n in ((c[0] + 1, c[1]), (c[0] - 1, c[1]),
                                                               (c[0], c[1] + 1), (c[0], c[1] - 1)) if n in current])
                   / (1 + sum(n in current for n in ((c[0] + 1, c[1]), (c[0] - 1, c[1]),
                                                      (c[0], c[1] + 1), (c[0], c[1] - 1))))
                   for c in current}
    got = {(r.gx, r.gy): r.v for r in neighbour_average(df, "v", 3).collect()}
    assert got.keys() == current.keys()
    assert all(abs(got[c] - current[c]) < 1e-9 for c in got)
