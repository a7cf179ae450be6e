"""Alerts from the streamed feed where buses run far slower than usual for that weekday and hour.

Spark keeps the sums of open hours in its own streaming state, one entry for each map tile. Once
deliveries can no longer change an hour, a timer hands its cells on to be compared with
the stored cube.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from fleetcube.functions.speed import mean_speed
from fleetcube.operators.cube import current_loads
from fleetcube.operators.observations import observations_from_reports
from fleetcube.session import job_folder, use_utc
from fleetcube.settings import CELL, DEFAULT, CitySettings
from fleetcube.sources.store import settled
from fleetcube.sources.tables import read_table
from fleetcube.streaming.sources import PINGS_TABLE, ping_stream

HOUR = 3_600_000_000
HOUR_KEY = ["hour", "direction", "longitude", "latitude"]
# Hours are microseconds since 1970, speeds are summed in thousandths of a mph.
HOURLY = "hour long, direction long, longitude double, latitude double, total long, n long"
STATE = ", ".join("{} array<{}>".format(*column.split()) for column in HOURLY.split(", "))
ALERTS = ("window_start timestamp, direction long, longitude double, latitude double, speed double, "
          "usual_speed double, speed_count long")


class HourKeeper(StatefulProcessor):
    """State of one map tile: the sums of its cells in hours that deliveries may still change."""

    def __init__(self, lateness_seconds: int):
        self.wait = HOUR + lateness_seconds * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open", STATE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        sums = self._held()
        for part in rows:  # added up one by one, so a busy tile's backlog is never held whole
            part = part.assign(n=1)[[*HOUR_KEY, "total", "n"]]
            sums = pd.concat([sums, part]).groupby(HOUR_KEY, as_index=False)[["total", "n"]].sum()
        yield from self._close(sums, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._close(self._held(), timerValues)

    def _held(self) -> pd.DataFrame:
        columns = self.open.get() if self.open.exists() else [[]] * 6
        return pd.DataFrame(dict(zip([*HOUR_KEY, "total", "n"], columns))).astype(
            {"hour": "int64", "direction": "int64", "longitude": float, "latitude": float, "total": "int64", "n": "int64"})

    def _close(self, sums: pd.DataFrame, timers) -> Iterator[pd.DataFrame]:
        final = sums["hour"] + self.wait < timers.getCurrentWatermarkInMs() * 1000
        left = sums[~final]
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if len(left):
            self.open.update(tuple(left[c].tolist() for c in left))
            self.handle.registerTimer(int(left["hour"].min() + self.wait) // 1000 + 1)
        else:
            self.open.clear()
        if final.any():
            yield sums[final]


def usual_speeds(batches: DataFrame) -> DataFrame:
    """Sums over all current loads by weekly slot, direction and cell."""
    key = ["dayofweek", "hour", "direction", *CELL]
    return (current_loads(batches).dropna(subset=key).groupBy(*key)
            .agg(F.sum("speed_sum").alias("usual_sum"), F.sum("speed_count").alias("usual_count")))


def slowdowns(hourly: DataFrame, usual: DataFrame, ratio: float = 0.5) -> DataFrame:
    """The ``HOURLY`` rows whose mean speed is at most ``ratio`` times the usual one, compared without rounding."""
    start = F.timestamp_micros("hour")
    total = (F.col("total").cast("decimal(18,0)") * F.lit(Decimal("0.001"))).cast("decimal(18,3)")
    met = (hourly.select(start.alias("window_start"), F.dayofweek(start).alias("dayofweek"), F.hour(start).alias("hour"),
                         "direction", *CELL, total.alias("total"), F.col("n").alias("speed_count"))
           # Usual speeds take little room on disk and much in memory, so they are never sent whole to every task.
           .join(usual.hint("merge"), ["dayofweek", "hour", "direction", *CELL]))
    slow = (F.col("total") * F.col("usual_count").cast("decimal(12,0)")
            <= F.col("usual_sum") * F.col("speed_count").cast("decimal(12,0)") * F.lit(Decimal(str(ratio))))
    return met.where(slow).select("window_start", "direction", *CELL, mean_speed(F.col("total"), F.col("speed_count")).alias("speed"),
                                  mean_speed(F.col("usual_sum"), F.col("usual_count")).alias("usual_speed"), "speed_count")


def start_alerts(stream: DataFrame, usual: DataFrame, root: str, ratio: float = 0.5, lateness_hours: float = 2.0,
                 disorder: str = "10 minutes", s: CitySettings = DEFAULT, **trigger):
    """Start the query that writes each alert once to the table ``alerts`` under ``root``.

    Deliveries count up to ``lateness_hours`` after the end of their report's hour. The arrival clock runs
    ``disorder`` behind the latest arrival, so files may overlap by that much. A query started again with
    the same ``root`` goes on where it stopped.
    """
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass",
                                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    lateness = round(lateness_hours * 3600)
    hour = F.unix_micros(F.date_trunc("hour", "report_time"))
    observed = observations_from_reports(stream.withWatermark("received_at", disorder), s, keep=("report_time", "received_at"))
    counted = (observed.drop("hour").where(F.col("report_time").isNotNull() & F.col("direction").isNotNull())
               .select(F.concat_ws(" ", *[F.floor(F.col(c) * 100) for c in CELL]).alias("tile"), "received_at",
                       hour.alias("hour"), "direction", *CELL, (F.col("speed_milli") * 1000).cast("long").alias("total"))
               .where(F.unix_micros("received_at") <= F.col("hour") + HOUR + lateness * 1_000_000))
    hourly = counted.groupBy("tile").transformWithStateInPandas(HourKeeper(lateness), HOURLY, "append", "eventTime")
    return (slowdowns(hourly, usual, ratio).writeStream.outputMode("append").format("parquet")
            .option("path", f"{root}/alerts").option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())


def given_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts given so far."""
    return spark.read.schema(ALERTS).parquet(f"{root}/alerts")


def stream_slowdown_alerts(spark: SparkSession, folder: str, ratio: float = 0.5, lateness_hours: float = 2.0,
                           max_files: int | None = None, pattern: str | None = PINGS_TABLE, cubes: str | None = None,
                           s: CitySettings = DEFAULT) -> DataFrame:
    """Cells that ran at ``ratio`` times their usual speed or slower in an hour of the streamed feed.

    Usual speeds are those of the stored monthly cubes in ``cubes``, by default the feed's own folder. To the alerts
    given, this adds those of the hours still open where the feed ends.
    """
    use_utc(spark)
    root = job_folder(spark, "stream_alerts", f"{folder}|{cubes}|{ratio}|{lateness_hours}|{s}")
    usual = settled(usual_speeds(read_table(spark, cubes or folder, "fleet_cubes")))
    start_alerts(ping_stream(spark, folder, max_files, pattern), usual, root, ratio, lateness_hours, s=s).awaitTermination()
    state = spark.read.format("statestore").option("stateVarName", "open").load(f"{root}/checkpoint").select("value.*")
    still_open = state.select(F.inline(F.arrays_zip(*[F.col(c) for c in state.columns])))
    return given_alerts(spark, root).unionByName(slowdowns(still_open, usual, ratio))
