"""Changes of a cell's speed level: planted ones are found, and chance makes few."""

import datetime as dt
import random
from itertools import combinations

import numpy as np

from fleetcube.plans.levels import level_changes, segment_starts, speed_level_changes

SCHEMA = ("period_start date, dayofweek int, hour int, direction long, latitude double, longitude double, "
          "speed_sum decimal(18,3), speed_count long")
MONTHS = [dt.date(2016, m, 1) for m in range(1, 13)]


def test_cuts_equal_the_best_of_all():
    draw = np.random.default_rng(1)
    for _ in range(60):
        values, weights = draw.normal(size=7).round(2) + 3 * (np.arange(7) > draw.integers(7)), draw.integers(1, 5, 7)

        def cost(cuts):
            edges = [0, *cuts, 7]
            parts = [(values[a:b], weights[a:b]) for a, b in zip(edges, edges[1:])]
            return 2 * len(cuts) + sum((w * (v - np.average(v, weights=w)) ** 2).sum() for v, w in parts)

        best = min((list(c) for k in range(7) for c in combinations(range(1, 7), k)), key=cost)
        assert abs(cost(segment_starts(values, weights.astype(float), 2.0)) - cost(best)) < 1e-9


def test_planted_changes_are_found(spark):
    # Made-up cube: every tenth cell is 8 mph slower from April to June, and nights are faster everywhere.
    draw = random.Random(2)
    rows = []
    for cell in range(200):
        for month in MONTHS:
            for hour in draw.sample(range(24), 12):
                n = draw.randint(1, 6)
                mean = 25 + cell % 7 + 10 * (hour < 6) - 8 * (cell % 10 == 0 and 4 <= month.month <= 6)
                total = sum(draw.gauss(mean, 4) for _ in range(n))
                rows.append((month, 2, hour, 0, 37.7 + cell / 1000, -122.4, round(total, 3), n))
    rows += [(MONTHS[0], None, None, 0, 37.7, -122.4, 20.0, 1), (MONTHS[0], 1, 1, 0, 38.0, -122.4, 20.0, 1)]
    cube = spark.createDataFrame(rows, "period_start date, dayofweek int, hour int, direction long, latitude double, "
                                       "longitude double, speed_sum double, speed_count long")
    found = level_changes(cube.withColumn("speed_sum", cube.speed_sum.cast("decimal(18,3)"))).collect()
    planted = {(round((r.latitude - 37.7) * 1000), r.period_start.month): r.change for r in found}
    for cell in range(0, 200, 10):
        assert -11 < planted.pop((cell, 4)) < -5 and 5 < planted.pop((cell, 7)) < 11
    assert len(planted) <= 3
    assert level_changes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_stored_cubes_have_changes(spark, data_root):
    found = speed_level_changes(spark, f"{data_root}/sf0.1").collect()
    assert found and all(r.deviations >= 3.9 for r in found)
    assert len({(r.longitude, r.latitude, r.period_start) for r in found}) == len(found)
