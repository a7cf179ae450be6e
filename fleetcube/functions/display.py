"""Plot-ready columns of the home-page map: colour, screen position and label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetcube.settings import DEFAULT, CitySettings

# Colour of each speed class 1-5 on the home page (classes 4 and 5 share one).
BUCKET_COLORS = ["#F8766D", "#F9DC5C", "#00BA38", "#619CFF", "#619CFF"]


def bucket_color(bucket: Column) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in BUCKET_COLORS]), bucket)


def viewport_x(x: Column, width: int, s: CitySettings = DEFAULT) -> Column:
    """Screen x of a point: w * x / plot width with w = width - 90; not clamped."""
    w = width - 90
    return F.lit(float(w)) * x / F.lit(s.plot_width)


def viewport_y(y: Column, width: int, s: CitySettings = DEFAULT) -> Column:
    """Screen y of a point: h * (1 - y / plot height) with h = 0.95 w - 40; not clamped."""
    h = 0.95 * (width - 90) - 40
    return F.lit(h) * (F.lit(1.0) - y / F.lit(s.plot_height))


def point_label(lon: Column, lat: Column, speed: Column) -> Column:
    """Tooltip text such as '(-122.392, 37.765): 23.189 mph'."""
    return F.format_string("(%.3f, %.3f): %.3f mph", lon, lat, speed)
