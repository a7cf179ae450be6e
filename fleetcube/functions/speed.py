"""Exact speed arithmetic: rounded speeds, report-weighted means and speed classes.

Speeds are summed as three-decimal decimals, so sums do not depend on row order,
and means are divided with integer arithmetic, so a rounding tie is never
flipped by a binary fraction.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetcube.settings import DEFAULT, CitySettings

# Speed classes of the map: [low, high] per class 1-4 on the unrounded mean; anything else is 5.
BUCKET_LIMITS = [(None, 10), (10, 14), (15, 29), (30, 44)]
# Gap-free speed classes: lower edges of classes 2-5.
CONTIGUOUS_EDGES = [10, 15, 30, 45]


def rounded_speed(speed: Column, s: CitySettings = DEFAULT) -> Column:
    """A speed rounded half up to three decimals, as an exact decimal."""
    return speed.cast(s.speed_type)


def moving(speed: Column, s: CitySettings = DEFAULT, lo: float | None = None) -> Column:
    """Strictly inside the moving-speed band; null and NaN fail."""
    floor = s.min_speed if lo is None else lo
    return (speed > floor) & (speed < s.max_speed) & ~F.isnan(speed)


def floor_div(a: Column, b: Column) -> Column:
    """Integer division rounding toward minus infinity, exact on longs."""
    return F.call_function("div", a - F.pmod(a, b), b)


def rounded_mean(total: Column, count: Column, places: int = 3) -> Column:
    """total / count rounded half up to ``places`` decimals, exactly.

    ``total`` is a decimal with at most ``places`` decimals. The quotient is
    floor((2 * total * 10^p + count) / (2 * count)) in whole numbers, so no
    intermediate rounding can move a tie.
    """
    scale = 10 ** places
    scaled = (total * scale).cast("long")
    n = count.cast("long")
    q = floor_div(scaled * 2 + n, n * 2)
    unit = Decimal(1).scaleb(-places)
    return (q.cast("decimal(20,0)") * F.lit(unit)).cast(f"decimal({20 + places},{places})")


def mean_speed(total: Column, count: Column) -> Column:
    """Report-weighted mean rounded half up to three decimals, as a double."""
    return rounded_mean(total, count).cast("double")


def exact_ratio(total: Column, count: Column) -> Column:
    """total / count to 18 decimals, as a double (no rounding to the output precision)."""
    return (total.cast("decimal(38,18)") / count.cast("decimal(20,0)")).cast("double")


def speed_bucket(total: Column, count: Column) -> Column:
    """Speed class of the unrounded mean total / count, compared exactly.

    Below 10 gives 1, 10-14 gives 2, 15-29 gives 3, 30-44 gives 4 and anything
    else, including means inside the gaps (14, 15) and (29, 30), gives 5.
    """
    c = count.cast("long")
    out = F.when(total < c * 10, F.lit(1))
    for cls, (lo, hi) in enumerate(BUCKET_LIMITS[1:], start=2):
        out = out.when((total >= c * lo) & (total <= c * hi), F.lit(cls))
    return out.otherwise(F.lit(5))


def contiguous_bucket(total: Column, count: Column) -> Column:
    """Gap-free speed class: cuts at 10, 15, 30 and 45 mph on the unrounded mean."""
    c = count.cast("long")
    out = F.when(total < c * CONTIGUOUS_EDGES[0], F.lit(1))
    for cls, edge in enumerate(CONTIGUOUS_EDGES[1:], start=2):
        out = out.when(total < c * edge, F.lit(cls))
    return out.otherwise(F.lit(5))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down (may be negative)."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return floor_div(micros, F.lit(1_000_000))
