"""From raw log lines and typed reports to observations of the weekly speed cube."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcube.functions.geo import (day_of_week, heading_direction, hour_of_day,
                                     inside_region, snap_to_grid)
from fleetcube.functions.parsing import (field, parse_number, parse_report_time,
                                         split_fields, strip_non_ascii)
from fleetcube.functions.speed import moving, rounded_speed
from fleetcube.settings import DEFAULT, LOG_FIELDS, CitySettings

NUMERIC_FIELDS = {"longitude", "latitude", "speed", "heading"}


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields``: the cleaned line split on every comma.

    The split array is made once per line; later steps index it.
    """
    return lines.withColumn("fields", split_fields(strip_non_ascii(F.col("value"))))


def well_formed(fields: Column, n: int = len(LOG_FIELDS)) -> Column:
    """A line with exactly the nine fields of the schema."""
    return F.size(fields) == n


def typed_fields(fields: Column, s: CitySettings = DEFAULT) -> list[Column]:
    """The nine positional fields as typed columns, by the declared schema."""
    cols = []
    for i, name in enumerate(LOG_FIELDS):
        text = field(fields, i)
        if name == "report_time":
            cols.append(parse_report_time(text, s.time_format).alias(name))
        elif name in NUMERIC_FIELDS:
            cols.append(parse_number(text).alias(name))
        else:
            cols.append(text.alias(name))
    return cols


def parsed_records(lines: DataFrame, s: CitySettings = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line as one typed record: the ``keep`` columns, ``n_fields`` and the nine fields.

    The record is built once per line inside a generator (``inline`` of a
    one-element array). Filters on its fields cannot be pushed below a
    generator, so Catalyst does not copy the cleaning, splitting and number
    parsing into each predicate; every line is parsed exactly once.
    """
    split = split_lines(lines)
    record = F.struct(*[F.col(c) for c in keep], F.size("fields").alias("n_fields"),
                      *typed_fields(F.col("fields"), s))
    return split.select(F.inline(F.array(record)))


def parse_lines(lines: DataFrame, s: CitySettings = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed reports of the well-formed lines, with the columns in ``keep`` carried along."""
    records = parsed_records(lines, s, keep)
    return records.where(F.col("n_fields") == len(LOG_FIELDS)).drop("n_fields")


def counted_by_cube(speed: Column, lon: Column, lat: Column, s: CitySettings = DEFAULT) -> Column:
    """A report the cube counts: moving and strictly inside the region."""
    return moving(speed, s) & inside_region(lon, lat, s)


def observation_columns(s: CitySettings = DEFAULT, decimals: int | None = None) -> list[Column]:
    """Weekly slot, direction, grid cell and rounded speed of a typed report."""
    d = s.grid_decimals if decimals is None else decimals
    return [
        day_of_week(F.col("report_time")).alias("dayofweek"),
        hour_of_day(F.col("report_time")).alias("hour"),
        heading_direction(F.col("heading"), s.heading_sector).alias("direction"),
        snap_to_grid(F.col("latitude"), d).alias("latitude"),
        snap_to_grid(F.col("longitude"), d).alias("longitude"),
    ]


def observations_from_reports(reports: DataFrame, s: CitySettings = DEFAULT,
                              keep: tuple[str, ...] = (), decimals: int | None = None) -> DataFrame:
    """Moving in-region reports as observations: slot, direction, cell and speed.

    ``speed`` is the report's speed; ``speed_milli`` is it rounded half up to
    three decimals, the exact value the cube sums.
    """
    kept = reports.where(counted_by_cube(F.col("speed"), F.col("longitude"), F.col("latitude"), s))
    return kept.select(*keep, *observation_columns(s, decimals), F.col("speed"),
                       rounded_speed(F.col("speed"), s).alias("speed_milli"))


def observations_from_lines(lines: DataFrame, s: CitySettings = DEFAULT) -> DataFrame:
    """Observations of raw log lines: clean, split, type, filter and project in one pass."""
    return observations_from_reports(parse_lines(lines, s), s)
