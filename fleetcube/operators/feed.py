"""Operators over the typed report feed: first deliveries and delivery delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcube.functions.speed import seconds_between


# Order of a report's deliveries: earliest arrival first, then the other columns so ties are repeatable.
DELIVERY_ORDER = ["received_at", "report_time", "speed", "longitude", "latitude", "heading",
                  "vehicle_tag", "rev", "train_assignment", "predictable"]


def first_rows(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order`` (nulls last), then by
    the remaining columns.

    The first row is the minimum of an ordering struct, an aggregate whose
    partial step runs before the shuffle: however many copies share a key,
    each task sends at most one of them on.
    """
    sort_key = []
    for c in order:
        sort_key += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]
    rest = [c for c in df.columns if c not in order and c not in keys]
    best = F.min(F.struct(*sort_key, *[F.col(c) for c in rest])).alias("_first")
    return (df.groupBy(*keys).agg(best)
              .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in df.columns if c not in keys])
              .select(*df.columns))


def first_deliveries(pings: DataFrame, *columns: str) -> DataFrame:
    """One row per ping_id: its delivery with the earliest received_at.

    ``columns`` names what is needed besides ping_id and received_at (all when left
    out); nothing else is read or shuffled.

    Re-delivered reports keep their id. Ties on received_at keep one row,
    chosen by the other columns (nulls last) so the choice is repeatable.
    """
    if columns:
        pings = pings.select("ping_id", "received_at", *columns)
    return first_rows(pings, ["ping_id"], [c for c in DELIVERY_ORDER if c in pings.columns])


def delivery_delay_seconds() -> F.Column:
    """received_at - report_time in whole seconds, rounded down; null without a report time."""
    return seconds_between(F.col("received_at"), F.col("report_time"))
