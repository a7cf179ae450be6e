"""Tables of map requests against one map at a time, over cube rows and requests made up for the test."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from fleetcube.operators.maps import MapRequest, speed_map
from fleetcube.operators.slices import SUMS, TOGETHER, sums_by_request
from fleetcube.plans import serving
from fleetcube.settings import CUBE_BATCHES_SCHEMA, MAP_REQUESTS_SCHEMA
from fleetcube.streaming import jobs
from test_plans import plan_of

START = datetime(2016, 1, 1)


@pytest.fixture(scope="module")
def tables(spark):
    draw = random.Random(5)
    loads = [(b, START + timedelta(days=10 * b + again)) for b in range(3) for again in ((0, 15) if b == 1 else (0,))]
    rows = {}
    for batch, loaded in loads:
        for _ in range(300):
            slot = (None, None) if draw.random() < 0.1 else (draw.randint(1, 7), draw.randint(0, 23))
            cell = draw.randint(37710, 37806) // 8 * 8 / 1000, -draw.randint(122360, 122512) // 8 * 8 / 1000
            n = draw.randint(1, 3)
            rows[batch, loaded, slot, cell] = (batch, loaded.date(), loaded, *slot, draw.choice([0, 0, 1, None]), *cell,
                                               Decimal(draw.randint(9001 * n, 69999 * n)) / 1000, n)
    asked = [MapRequest(), MapRequest(day=2), MapRequest(daymin=0, daymax=6), MapRequest(hourmin=0, hourmax=23),
             MapRequest(daymin=1, daymax=5, hourmin=7, hourmax=18, lonmin=-122.45, lonmax=-122.4, latmin=37.72, latmax=37.78),
             MapRequest(lonmin=-122.44, lonmax=-122.44, latmin=37.709, latmax=37.807), MapRequest(day=9)]
    names = [f.name for f in MAP_REQUESTS_SCHEMA.fields]
    times = [START + timedelta(days=d) for d in (-1, 5, 10, 22, 25, 400)]
    requests = [{"request_id": i, "requested_at": t} | vars(r)
                for i, (t, r) in enumerate((t, r) for t in times for r in asked)]
    return (spark.createDataFrame([*rows.values()], CUBE_BATCHES_SCHEMA).cache(), requests, asked,
            spark.createDataFrame([tuple(r.get(n) for n in names) for r in requests], MAP_REQUESTS_SCHEMA).cache())


def maps(answers) -> dict:
    found = {}
    for r in answers.collect():
        found.setdefault(r.request_id, []).append(tuple(r)[1:])
    return {k: sorted(v) for k, v in found.items()}


def one_by_one(batches, requests) -> dict:
    """A map for each request from the loads of its time, latest first."""
    every = batches.select("batch_id", "loaded_at").distinct().collect()
    found, known = {}, {}
    for r in requests:
        request = MapRequest(**{k: r[k] for k in vars(MapRequest())})
        latest = {}
        for load in sorted(every, key=lambda x: x.loaded_at):
            if load.loaded_at <= r["requested_at"]:
                latest[load.batch_id] = load.loaded_at
        if request.error() is None and latest:
            key = request, tuple(sorted(latest.items()))
            if key not in known:
                known[key] = sorted(map(tuple, speed_map(batches.where(" or ".join(
                    f"(batch_id = {b} and loaded_at = timestamp'{t}')" for b, t in latest.items())), request).collect()))
            if known[key]:
                found[r["request_id"]] = known[key]
    return found


def test_requests_see_the_loads_of_their_time(tables):
    batches, requests, _, table = tables
    answers = serving.maps_as_requested(batches, table)
    assert maps(answers) == one_by_one(batches, requests)
    # Every load is read once, not once for each later load, and no answer is shuffled.
    plan = plan_of(answers).partition("MapInArrow")
    assert plan[1] and "Exchange" not in plan[0]


def test_answers_are_final_where_they_are_made(tables):
    batches, requests, asked, table = tables
    latest = batches.where("batch_id <> 1 or loaded_at > timestamp'2016-01-20'")
    answers, invalid = serving.maps_for_requests(latest, table)
    alone = [sorted(map(tuple, speed_map(latest, r).collect())) if r.error() is None else [] for r in asked]
    assert maps(answers) == {r["request_id"]: m for i, r in enumerate(requests) if (m := alone[i % len(asked)])}
    assert {r.error for r in invalid.collect()} == {"day"}
    # Nothing is shuffled or summed up for each answer.
    plan = plan_of(answers).partition("MapInArrow")
    assert plan[1] and "Exchange" not in plan[0] and "Aggregate" not in plan[0]
    # Requests with the same cells leave Python together.
    assert "Generate explode(requests" in plan[0]


def test_streamed_requests_are_answered_the_same_way(spark, tables, scratch, monkeypatch):
    batches, _, _, table = tables
    batches.write.parquet(f"{scratch}/cube_batches.parquet")
    table.repartition(3).write.parquet(f"{scratch}/map_requests.parquet")
    plans = []

    def watched(*args):
        answers, invalid = serving.maps_for_requests(*args)
        plans.append(plan_of(answers).partition("MapInArrow"))
        return answers, invalid

    monkeypatch.setattr(jobs, "maps_for_requests", watched)
    answers = jobs.stream_requests_answered(spark, scratch, max_files=1)
    assert maps(answers) == maps(serving.speed_maps_for_requests(spark, scratch))
    assert len(plans) == 3 and all(plan[1] and "Exchange" not in plan[0] for plan in plans)


def test_requests_alike_are_answered_together(spark, tables, scratch):
    batches = tables[0]
    # Made up for the test: a hundred requests for the maps of two days, each asked for as a day and as a span of days.
    names = [f.name for f in MAP_REQUESTS_SCHEMA.fields]
    spellings = [{"day": 2}, {"daymin": 2, "daymax": 2}, {"day": 1}, {"daymin": 1, "daymax": 1}]
    rows = [{"request_id": i, "requested_at": START} | spellings[i % 4] for i in range(100)]
    many = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], MAP_REQUESTS_SCHEMA)
    answers, _ = serving.maps_for_requests(batches, many, shared=True)
    few, _ = serving.maps_for_requests(batches, many.where("request_id in (0, 2)"), shared=True)
    assert answers.count() == few.count() > 0
    # However many ask the same, a row of answers has a bounded number of them.
    crowd = many.where("request_id = 0").drop("request_id").crossJoin(spark.range(350).withColumnRenamed("id", "request_id"))
    together = [len(r.requests) for r in serving.maps_for_requests(batches, crowd, shared=True)[0].collect()]
    assert max(together) == TOGETHER and sum(together) == 350 * few.where("array_contains(requests, 0)").count()

    batches.write.parquet(f"{scratch}/cube_batches.parquet")
    many.coalesce(1).write.parquet(f"{scratch}/map_requests.parquet")
    latest = serving.current_cube(spark, scratch)
    alone = [sorted(map(tuple, speed_map(latest, MapRequest(day=day)).collect())) for day in (2, 1)]
    want = {i: alone[i % 4 // 2] for i in range(100)}
    assert maps(serving.speed_maps_for_requests(spark, scratch)) == want
    assert maps(jobs.stream_requests_answered(spark, scratch)) == want
    # The stream stores what requests share once.
    stored = jobs._paths(spark, "stream_requests", scratch)[0].read_all("answers", jobs.ANSWER_SCHEMA)
    assert 0 < 10 * stored.count() < sum(map(len, want.values()))


def test_requests_that_share_cells_are_told_apart_without_python(spark):
    # Made up for the test: a request that stands twice, requests without cells and cells without requests.
    cells = [(1.0, 2.0, -122.4, 37.7, 30000, 2), (3.0, 4.0, -122.5, 37.8, 15000, 1)]
    sums = spark.createDataFrame([([7, 8, 8], cells), ([9], []), ([], cells), ([7], cells[:1])], SUMS)
    found = sums_by_request(sums)
    assert sorted(map(tuple, found.collect())) == sorted(
        (request, *cell) for request, own in [(7, cells), (8, cells), (8, cells), (7, cells[:1])] for cell in own)
    assert "MapInArrow" not in plan_of(found)
