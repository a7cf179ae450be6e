"""Physical plans stay in the JVM, shuffle once where one shuffle is enough, and push filters to the scan."""

from fleetcube.operators.maps import MapRequest, speed_map
from fleetcube.operators.cube import current_cube_rows
from fleetcube.plans.logs import cube_from_lines
from fleetcube.sources.tables import read_cube_batches, read_log_lines


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cube_build_is_one_shuffle_without_python(spark, data_root):
    plan = plan_of(cube_from_lines(read_log_lines(spark, f"{data_root}/sf0.001")))
    assert "Python" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("RLIKE") <= 4


def test_map_filters_reach_the_scan(spark, data_root):
    cube = current_cube_rows(read_cube_batches(spark, f"{data_root}/sf0.001"))
    plan = plan_of(speed_map(cube, MapRequest(day=1, hourmin=7, hourmax=11)))
    assert "EqualTo(direction,0)" in plan and "IsNotNull(dayofweek)" in plan
    assert "Python" not in plan


def test_request_answers_same_without_broadcast(spark, data_root, monkeypatch):
    from fleetcube.operators import joins
    from fleetcube.plans import serving
    from fleetcube.sources.tables import read_map_requests

    folder = f"{data_root}/sf0.001"
    cube = serving.current_cube(spark, folder)
    requests = read_map_requests(spark, folder)
    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    broadcast = serving.maps_for_requests(cube, requests)[0]
    assert hinted(broadcast)
    monkeypatch.setattr(serving, "broadcast_if_small", lambda df: joins.broadcast_if_small(df, 0))
    shuffled = serving.maps_for_requests(cube, requests)[0]
    assert not hinted(shuffled)
    assert sorted(shuffled.collect()) == sorted(broadcast.collect())
