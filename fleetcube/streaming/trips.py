"""Trips of vehicles from the streamed feed, each given once it is over.

Spark keeps each vehicle's open reports in its own streaming state, and a timer on the
arrival clock gives a trip when no delivery can change it any more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from fleetcube.functions.speed import moving, seconds_between
from fleetcube.session import job_folder, use_utc
from fleetcube.settings import DEFAULT, CitySettings
from fleetcube.streaming.sources import PINGS_TABLE, ping_stream

SECOND = 1_000_000
# Times are microseconds since 1970.
TRIPS = "vehicle_tag string, trip_start long, trip_end long, n_reports long, n_moving long"
LATE = "vehicle_tag string, ping_id long, report_time timestamp, received_at timestamp, delay_seconds long"
# Reports that may still be delivered again, and trip parts made of older ones, each as the bytes of an array:
# a vehicle can have a large part of the feed, and as Python values its reports would take several times the room.
STATE = "reports binary, parts binary"
REPORT = np.dtype([("time", "<i8"), ("ping_id", "<i8"), ("moving", "?")])
PART = np.dtype([(c, "<i8") for c in ("start", "end", "n", "n_moving")])


def _different(reports: np.ndarray) -> np.ndarray:
    """Reports in order of time, each delivered once; one moves if any of its deliveries does."""
    reports = reports[np.lexsort((reports["ping_id"], reports["time"]))]
    new = np.ones(len(reports), bool)
    new[1:] = (np.diff(reports["time"]) != 0) | (np.diff(reports["ping_id"]) != 0)
    first = np.flatnonzero(new)
    once = reports[first]
    if len(once) < len(reports):
        once["moving"] = np.logical_or.reduceat(reports["moving"], first)
    return once


def _joined(parts: np.ndarray, gap: int) -> np.ndarray:
    """Parts that lie at most ``gap`` microseconds apart, joined; whole seconds count, rounded down."""
    if not len(parts):
        return parts
    parts = parts[np.lexsort((parts["end"], parts["start"]))]
    silence = (parts["start"][1:] - np.maximum.accumulate(parts["end"])[:-1]) // SECOND * SECOND
    first = np.flatnonzero(np.concatenate([[True], silence > gap]))
    trips = np.empty(len(first), PART)
    for name, how in (("start", np.minimum), ("end", np.maximum), ("n", np.add), ("n_moving", np.add)):
        trips[name] = how.reduceat(parts[name], first)
    return trips


def _with_reports(parts: np.ndarray, reports: np.ndarray, gap: int) -> np.ndarray:
    """``parts`` joined with ``reports``, which are in order of time."""
    if not len(reports):
        return _joined(parts, gap)
    time = reports["time"]
    first = np.flatnonzero(np.concatenate([[True], np.diff(time) // SECOND * SECOND > gap]))
    ends = np.append(first[1:], len(time))
    own = np.empty(len(first), PART)
    own["start"], own["end"], own["n"] = time[first], time[ends - 1], ends - first
    own["n_moving"] = np.add.reduceat(reports["moving"], first, dtype=np.int64)
    return _joined(np.concatenate([parts, own]), gap)


def _compact(rows: pd.DataFrame) -> np.ndarray:
    reports = np.empty(len(rows), REPORT)
    for name in REPORT.names:
        reports[name] = rows[name]
    return reports


class TripKeeper(StatefulProcessor):
    """State of one vehicle: its trips that deliveries may still change."""

    def __init__(self, gap_seconds: int, lateness_seconds: int):
        self.gap, self.lateness = gap_seconds * SECOND, lateness_seconds * SECOND

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open", STATE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        yield from self._settle(key, [_compact(part) for part in rows], timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._settle(key, [], timerValues)

    def _settle(self, key, arrived: list[np.ndarray], timers) -> Iterator[pd.DataFrame]:
        held = self.open.get() if self.open.exists() else (b"", b"")
        reports, older = (np.frombuffer(column, kind) for column, kind in zip(held, (REPORT, PART)))
        if arrived:
            reports = np.concatenate([reports, *arrived])
            arrived.clear()
            reports = _different(reports)
        # No delivery that still counts carries a report before this time.
        final = timers.getCurrentWatermarkInMs() * 1000 - self.lateness
        trips = _with_reports(older, reports, self.gap)
        is_over = (final - trips["end"]) // SECOND * SECOND > self.gap
        over, still_open = trips[is_over], trips[~is_over]
        left = max(over["end"], default=-(1 << 62))
        # A report that cannot be delivered again needs no id any more.
        kept, settled = (np.searchsorted(reports["time"], t, side) for t, side in ((left, "right"), (final, "left")))
        older = _with_reports(older[older["end"] > left], reports[kept:settled], self.gap)
        reports = reports[max(kept, settled):]
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if len(still_open):
            self.open.update((reports.tobytes(), older.tobytes()))
            self.handle.registerTimer(int(min(still_open["end"]) + self.gap + self.lateness) // 1000 + 1001)
        else:
            self.open.clear()
        if len(over):
            yield pd.DataFrame({"vehicle_tag": key[0], "trip_start": over["start"], "trip_end": over["end"],
                                "n_reports": over["n"], "n_moving": over["n_moving"]})


def _with_times(trips: DataFrame) -> DataFrame:
    return trips.select("vehicle_tag", *[F.timestamp_micros(c).alias(c) for c in ("trip_start", "trip_end")],
                        "n_reports", "n_moving")


def start_trips(stream: DataFrame, root: str, gap_seconds: int = 600, lateness_hours: float = 2.0,
                disorder: str = "10 minutes", s: CitySettings = DEFAULT, **trigger):
    """Start the two queries that write finished trips and late deliveries to tables under ``root``.

    Deliveries count up to ``lateness_hours`` after their report's time. The arrival clock runs
    ``disorder`` behind the latest arrival, so files may overlap by that much. Queries started again with the
    same ``root`` go on where they stopped, and Spark's file tables hold each row once.
    """
    spark = stream.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    lateness = round(lateness_hours * 3600)
    on_time = F.unix_micros("received_at") <= F.unix_micros("report_time") + lateness * SECOND
    timed = stream.where(F.col("report_time").isNotNull())
    reports = (timed.where(on_time).withWatermark("received_at", disorder)
               .select("vehicle_tag", "received_at", F.unix_micros("report_time").alias("time"), "ping_id",
                       F.coalesce(moving(F.col("speed"), s), F.lit(False)).alias("moving")))
    trips = reports.groupBy("vehicle_tag").transformWithStateInPandas(
        TripKeeper(gap_seconds, lateness), TRIPS, "append", "eventTime")
    late = timed.where(~on_time).select(
        "vehicle_tag", "ping_id", "report_time", "received_at",
        seconds_between(F.col("received_at"), F.col("report_time")).alias("delay_seconds"))
    return [(rows.writeStream.outputMode("append").format("parquet").option("path", f"{root}/{name}")
             .option("checkpointLocation", f"{root}/{name}-checkpoint").trigger(**(trigger or {"availableNow": True})).start())
            for name, rows in (("trips", trips), ("late", late))]


def finished_trips(spark: SparkSession, root: str) -> DataFrame:
    """The trips given so far."""
    return _with_times(spark.read.schema(TRIPS).parquet(f"{root}/trips"))


def open_trips(spark: SparkSession, root: str, gap_seconds: int = 600) -> DataFrame:
    """The trips that deliveries may still change, as Spark's streaming state holds them now."""
    state = (spark.read.format("statestore").option("stateVarName", "open").load(f"{root}/trips-checkpoint")
             .select(F.col("key.vehicle_tag").alias("vehicle_tag"), "value.*"))

    def parts(batches):
        for batch in batches:
            for tag, *held in zip(*(column.to_pylist() for column in batch.columns)):
                reports, older = (np.frombuffer(column, kind) for column, kind in zip(held, (REPORT, PART)))
                found = _with_reports(older, reports, gap_seconds * SECOND)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tag] * len(found), pa.string()), *(pa.array(found[c]) for c in PART.names)],
                    ["vehicle_tag", "trip_start", "trip_end", "n_reports", "n_moving"])

    return _with_times(state.mapInArrow(parts, TRIPS))


def stream_vehicle_trips(spark: SparkSession, folder: str, gap_seconds: int = 600, lateness_hours: float = 2.0,
                         max_files: int | None = None, pattern: str | None = PINGS_TABLE,
                         s: CitySettings = DEFAULT) -> DataFrame:
    """Each vehicle's trips from the streamed feed: those that are over, and those still open where the feed ends.

    Deliveries that come too late to count are in the table ``late`` beside the trips.
    """
    use_utc(spark)
    root = job_folder(spark, "stream_trips", f"{folder}|{gap_seconds}|{lateness_hours}|{s}")
    for query in start_trips(ping_stream(spark, folder, max_files, pattern), root, gap_seconds, lateness_hours, s=s):
        query.awaitTermination()
    return finished_trips(spark, root).unionByName(open_trips(spark, root, gap_seconds))
