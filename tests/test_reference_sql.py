"""Every job with reference SQL returns the same rows as DuckDB on the small and the odd tables."""

import pytest

from fleetcube.plans.reference_sql import REFERENCE_SQL
from oracle import compare, duck_rows
from registry import JOBS

CASES = sorted(name for name in REFERENCE_SQL if name in JOBS)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    df = JOBS[name](spark, folder)
    cols, expected = duck_rows(folder, REFERENCE_SQL[name])
    err = compare(df.collect(), df.columns, cols, expected)
    assert err is None, err


def test_flagship_map_counts(spark, data_root):
    """The Monday-morning map of the current cube at each scale."""
    from fleetcube.plans.serving import speed_map_for

    cols, expected = duck_rows(f"{data_root}/sf0.01", REFERENCE_SQL["speed_map"])
    got = speed_map_for(spark, f"{data_root}/sf0.01")
    assert compare(got.collect(), got.columns, cols, expected) is None
