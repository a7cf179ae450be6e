"""Streaming jobs over the report feed and the request log.

Each job reads its table as a file stream with the declared schema, folds
every micro-batch into its store exactly once (see ``state``), and, when run
to the end of the available input, returns the final result read back from
the store. Checkpoints and stores live in the session's shared checkpoint
folder, so a restarted job resumes where the last one stopped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcube.functions.speed import seconds_between
from fleetcube.operators.cube import CUBE_PARTITIONS, aggregate_cube, cube_layout, merge_cubes
from fleetcube.operators.cube import current_cube_rows
from fleetcube.operators.feed import DELIVERY_ORDER, first_rows
from fleetcube.operators.observations import observations_from_lines, observations_from_reports
from fleetcube.operators.slices import CELLS, sums_by_request
from fleetcube.plans.serving import maps_for_requests, rows_of_maps
from fleetcube.session import job_folder, use_utc
from fleetcube.settings import CUBE_SCHEMA, DEFAULT, PINGS_SCHEMA, CitySettings
from fleetcube.sources.store import TableStore, settled
from fleetcube.sources.tables import read_cube_batches
from fleetcube.streaming.sources import PINGS_TABLE, log_file_stream, ping_stream, request_stream
from fleetcube.streaming.state import latest_or_empty, run_folding_stream


# The report feed in a folder of tables; None takes every Parquet file under the folder.
FEED_FILES = PINGS_TABLE


def _paths(spark: SparkSession, job: str, source: str, *rules) -> tuple[TableStore, str]:
    """Where a job keeps its state for one input; other ``rules`` never resume from the same state."""
    use_utc(spark)
    root = job_folder(spark, job, "|".join([source, *map(str, rules)]))
    return TableStore(spark, f"{root}/store"), f"{root}/checkpoint"


# The stored cube ---------------------------------------------------------------

# Micro-batches between full rewrites of a streamed cube; in between, each batch
# writes only its own partial cube.
CUBE_COMPACT_EVERY = 16


def _cube_parts(store: TableStore) -> list[DataFrame]:
    snapshot, deltas = store.snapshot_and_deltas("cube", "delta")
    parts = [store.read("cube", CUBE_SCHEMA, snapshot)] if snapshot else []
    return parts + [store.read("delta", CUBE_SCHEMA, d) for d in deltas]


def stored_stream_cube(spark: SparkSession, store: TableStore) -> DataFrame:
    """The cube a stream keeps: its last full snapshot plus the batch deltas after it."""
    parts = _cube_parts(store)
    if not parts:
        return spark.createDataFrame([], CUBE_SCHEMA)
    return parts[0] if len(parts) == 1 else merge_cubes(*parts)


def cube_folder(batch_cube: DataFrame, store: TableStore,
                compact_every: int = CUBE_COMPACT_EVERY) -> dict[str, tuple]:
    """A batch's partial cube as a delta; every ``compact_every`` batches, a new full
    snapshot that adds the deltas since the last one, so each batch writes in
    proportion to its own size and readers merge a bounded number of deltas."""
    parts = _cube_parts(store)
    if len(parts) + 1 >= compact_every:
        return {"cube": (cube_layout(merge_cubes(*parts, batch_cube)), CUBE_PARTITIONS)}
    return {"delta": (batch_cube, [])}


def fold_pings_into_cube(stream: DataFrame, store: TableStore, checkpoint: str,
                         s: CitySettings = DEFAULT, compact_every: int = CUBE_COMPACT_EVERY) -> DataFrame:
    """Keep a stored cube current from a stream of reports; every delivery counts once."""
    def fold(batch, batch_id, st):
        return cube_folder(aggregate_cube(observations_from_reports(batch, s)), st, compact_every)

    run_folding_stream(stream, store, checkpoint, fold)
    return stored_stream_cube(stream.sparkSession, store)


def stream_cube_from_pings(spark: SparkSession, folder: str, max_files: int | None = None,
                           s: CitySettings = DEFAULT, pattern: str | None = FEED_FILES) -> DataFrame:
    """The stored weekly speed cube kept current from the report feed read as a stream."""
    store, checkpoint = _paths(spark, "stream_cube", folder, s)
    return fold_pings_into_cube(ping_stream(spark, folder, max_files, pattern), store, checkpoint, s)


def fold_log_files_into_cube(stream: DataFrame, store: TableStore, checkpoint: str,
                             s: CitySettings = DEFAULT) -> DataFrame:
    """Fold each new log file's lines into the stored cube; each file is read once."""
    def fold(batch, batch_id, st):
        return cube_folder(aggregate_cube(observations_from_lines(batch, s)), st)

    run_folding_stream(stream, store, checkpoint, fold)
    return stored_stream_cube(stream.sparkSession, store)


def stream_log_folder_to_cube(spark: SparkSession, log_folder: str, max_files: int | None = None,
                              s: CitySettings = DEFAULT) -> DataFrame:
    """Watch a folder of raw log files and fold each new file into the stored cube."""
    store, checkpoint = _paths(spark, "stream_log_cube", log_folder)
    return fold_log_files_into_cube(log_file_stream(spark, log_folder, max_files), store, checkpoint, s)


# Hourly cell speed with late deliveries ----------------------------------------

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("direction", T.LongType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("speed_sum", T.DecimalType(18, 3)), T.StructField("speed_count", T.LongType()),
])
LATE_SCHEMA = T.StructType([
    T.StructField("ping_id", T.LongType()), T.StructField("vehicle_tag", T.StringType()),
    T.StructField("report_time", T.TimestampType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("delay_seconds", T.LongType()),
])
CLOCK_SCHEMA = T.StructType([T.StructField("clock", T.TimestampType())])
HOURLY_KEY = ["window_start", "direction", "longitude", "latitude"]


def _advance_clock(spark: SparkSession, store: TableStore, batch: DataFrame, column: str) -> DataFrame:
    """The arrival clock after a batch: the greatest arrival time seen so far (one row)."""
    old = latest_or_empty(spark, store, "clock", CLOCK_SCHEMA)
    new = batch.select(F.col(column).alias("clock"))
    return old.unionByName(new).agg(F.max("clock").alias("clock"))


def _hourly_sums(parts: DataFrame) -> DataFrame:
    return (parts.groupBy(*HOURLY_KEY)
            .agg(F.sum("speed_sum").cast("decimal(18,3)").alias("speed_sum"),
                 F.sum("speed_count").alias("speed_count")))


def fold_hourly_cell_speed(stream: DataFrame, store: TableStore, checkpoint: str, lateness_hours: float = 2.0,
                           s: CitySettings = DEFAULT) -> None:
    """Hourly sums per cell and direction by report time, accepting deliveries until
    ``lateness_hours`` after the hour ends.

    The arrival clock is the latest received_at seen; a window is emitted to the
    ``closed`` output once the clock is past its end plus the lateness, when no
    later delivery can count in it any more. Where files overlap in arrival time, a
    delivery that is on time may still follow; it makes a further part of its window,
    and readers add the parts. Deliveries past the lateness go to the ``late`` output.
    """
    spark = stream.sparkSession
    allowed = F.expr(f"INTERVAL {int(lateness_hours * 3600)} SECONDS") + F.expr("INTERVAL 1 HOUR")

    def fold(batch, batch_id, st):
        obs = (observations_from_reports(batch, s, keep=("ping_id", "vehicle_tag", "report_time", "received_at"))
               .where(F.col("report_time").isNotNull())
               .withColumn("window_start", F.date_trunc("hour", "report_time")))
        on_time = F.col("received_at") <= F.col("window_start") + allowed
        late = obs.where(~on_time).select(
            "ping_id", "vehicle_tag", "report_time", "received_at", "window_start",
            seconds_between(F.col("received_at"), F.col("report_time")).alias("delay_seconds"))
        partial = (obs.where(on_time).groupBy(*HOURLY_KEY)
                   .agg(F.sum("speed_milli").cast("decimal(18,3)").alias("speed_sum"),
                        F.count(F.lit(1)).alias("speed_count")))
        open_before = latest_or_empty(spark, st, "open", HOURLY_SCHEMA)
        merged = _hourly_sums(open_before.unionByName(partial))
        clock = _advance_clock(spark, st, batch, "received_at").first()["clock"]
        closed_cond = (F.col("window_start") + allowed < F.lit(clock)) if clock is not None else F.lit(False)
        return {"open": (merged.where(~closed_cond), []),
                "closed": (merged.where(closed_cond), []),
                "late": (late, []),
                "clock": (spark.createDataFrame([(clock,)], CLOCK_SCHEMA), [])}

    run_folding_stream(stream, store, checkpoint, fold)


def _hourly_paths(spark: SparkSession, folder: str, lateness_hours: float) -> tuple[TableStore, str]:
    return _paths(spark, "stream_hourly", folder, float(lateness_hours))


def run_hourly(spark: SparkSession, folder: str, max_files: int | None = None,
               lateness_hours: float = 2.0, pattern: str | None = FEED_FILES) -> TableStore:
    store, checkpoint = _hourly_paths(spark, folder, lateness_hours)
    fold_hourly_cell_speed(ping_stream(spark, folder, max_files, pattern), store, checkpoint, lateness_hours)
    return store


def stream_hourly_cell_speed(spark: SparkSession, folder: str, max_files: int | None = None,
                             lateness_hours: float = 2.0, pattern: str | None = FEED_FILES) -> DataFrame:
    """Hourly speed sums per cell and direction from the streamed feed: the emitted windows
    plus the windows still open when the input ends."""
    store = run_hourly(spark, folder, max_files, lateness_hours, pattern)
    closed = store.read_all("closed", HOURLY_SCHEMA)
    return _hourly_sums(closed.unionByName(latest_or_empty(spark, store, "open", HOURLY_SCHEMA)))


def stream_late_pings(spark: SparkSession, folder: str, max_files: int | None = None,
                      lateness_hours: float = 2.0, pattern: str | None = FEED_FILES) -> DataFrame:
    """Side output of the hourly stream: moving in-region deliveries too late for their hour."""
    store = run_hourly(spark, folder, max_files, lateness_hours, pattern)
    return store.read_all("late", LATE_SCHEMA)


# Vehicle positions, deduplication and feed health ------------------------------------

POSITION_COLUMNS = ["vehicle_tag", "ping_id", "report_time", "longitude", "latitude", "speed", "heading",
                    "received_at"]
POSITION_SCHEMA = T.StructType([f for name in POSITION_COLUMNS for f in PINGS_SCHEMA.fields if f.name == name])


def latest_per_vehicle(rows: DataFrame) -> DataFrame:
    """Each vehicle's delivery with the greatest report_time, then received_at, then ping_id."""
    best = F.max(F.struct("report_time", "received_at", "ping_id", "longitude", "latitude", "speed", "heading"))
    return (rows.groupBy("vehicle_tag").agg(best.alias("b"))
            .select("vehicle_tag", "b.ping_id", "b.report_time", "b.longitude", "b.latitude", "b.speed",
                    "b.heading", "b.received_at"))


def stream_vehicle_last_position(spark: SparkSession, folder: str, max_files: int | None = None,
                                 pattern: str | None = FEED_FILES) -> DataFrame:
    """A table of each vehicle's latest reported position, upserted from the streamed feed.

    A late delivery with an older report time never replaces a newer one.
    """
    store, checkpoint = _paths(spark, "stream_positions", folder)

    def fold(batch, batch_id, st):
        fresh = batch.where(F.col("report_time").isNotNull()).select(*POSITION_COLUMNS)
        state = latest_or_empty(spark, st, "positions", POSITION_SCHEMA)
        return {"positions": (latest_per_vehicle(state.unionByName(fresh)), [])}

    run_folding_stream(ping_stream(spark, folder, max_files, pattern), store, checkpoint, fold)
    return latest_or_empty(spark, store, "positions", POSITION_SCHEMA)


# An arrival of a report; also an arrival once kept that an earlier one, read later, makes a repeat.
SEEN_SCHEMA = T.StructType([T.StructField("ping_id", T.LongType()), T.StructField("received_at", T.TimestampType())])


def stream_dedupe_pings(spark: SparkSession, folder: str, max_files: int | None = None,
                        memory_days: int = 3, pattern: str | None = FEED_FILES) -> DataFrame:
    """The streamed feed without repeated deliveries, remembering each id for ``memory_days``.

    A delivery is dropped when the previous delivery of its ping_id arrived at
    most ``memory_days`` before it (equal arrival times count as one). Each
    micro-batch writes only the arrivals it saw, and keeps the latest arrival so far
    in its marker; a batch reads back only the batches that ended within
    ``memory_days`` of its own earliest arrival, so older ids are forgotten without
    ever being rewritten. Where files overlap in arrival time, a delivery may turn
    one kept before into a repeat; that one is withdrawn.
    """
    store, checkpoint = _paths(spark, "stream_dedupe", folder, memory_days)
    memory = F.expr(f"INTERVAL {memory_days} DAYS")

    def remembered(st: TableStore, earliest_micros: int) -> DataFrame:
        horizon = earliest_micros - memory_days * 86_400_000_000
        recent = []
        for version in st.committed_newest_first():
            if version.note and int(version.note) < horizon:
                break
            recent.append(st.read("seen", SEEN_SCHEMA, version))
        if not recent:
            return spark.createDataFrame([], SEEN_SCHEMA)
        return reduce(DataFrame.unionByName, recent).where(
            F.col("received_at") >= F.timestamp_micros(F.lit(horizon)))

    def fold(batch, batch_id, st):
        span = batch.agg(F.min(F.unix_micros("received_at")).alias("lo"),
                         F.max(F.unix_micros("received_at")).alias("hi")).first()
        last = st.latest()
        clock = int(last.note) if last and last.note else None
        if span.lo is None:
            none = spark.createDataFrame([], SEEN_SCHEMA)
            return {"kept": (batch.select(*PINGS_SCHEMA.names).limit(0), []), "seen": (none, []),
                    "withdrawn": (none, [])}, "" if clock is None else str(clock)
        fresh = (first_rows(batch, ["ping_id", "received_at"], DELIVERY_ORDER[1:])
                 .withColumn("_new", F.lit(True)))
        old = (remembered(st, span.lo).join(fresh.select("ping_id").distinct(), "ping_id", "left_semi")
               .select("ping_id", "received_at", F.lit(False).alias("_new")))
        both = fresh.unionByName(old, allowMissingColumns=True)
        w = Window.partitionBy("ping_id").orderBy(F.col("received_at"), F.col("_new"))
        prev = F.lag("received_at").over(w)
        marked = (both.withColumn("_after_new", F.lag("_new").over(w))
                  .withColumn("_drop", prev.isNotNull() & (F.col("received_at") <= prev + memory)))
        kept = marked.where(F.col("_new") & ~F.col("_drop")).select(*PINGS_SCHEMA.names)
        withdrawn = marked.where(~F.col("_new") & F.col("_after_new") & F.col("_drop"))
        return {"kept": (kept, []), "seen": (fresh.select(*SEEN_SCHEMA.names), []),
                "withdrawn": (withdrawn.select(*SEEN_SCHEMA.names), [])}, str(max(span.hi, clock or span.hi))

    run_folding_stream(ping_stream(spark, folder, max_files, pattern), store, checkpoint, fold)
    return store.read_all("kept", PINGS_SCHEMA).join(
        store.read_all("withdrawn", SEEN_SCHEMA), SEEN_SCHEMA.names, "left_anti").select(*PINGS_SCHEMA.names)


HEALTH_PART_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("vehicle_tag", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("late", T.LongType()),
    T.StructField("early", T.LongType()), T.StructField("no_time", T.LongType()),
])


def _vehicle_hours(parts: DataFrame) -> DataFrame:
    return (parts.groupBy("window_start", "vehicle_tag")
            .agg(*[F.sum(c).alias(c) for c in ["n", "late", "early", "no_time"]]))


def _health_rows(parts: DataFrame) -> DataFrame:
    return (_vehicle_hours(parts).groupBy("window_start")
            .agg(F.sum("n").alias("n_deliveries"), F.count(F.lit(1)).alias("n_vehicles"),
                 F.sum("late").alias("n_late"), F.sum("early").alias("n_early"),
                 F.sum("no_time").alias("n_no_time")))


def stream_feed_health(spark: SparkSession, folder: str, max_files: int | None = None,
                       late_seconds: int = 600, pattern: str | None = FEED_FILES) -> DataFrame:
    """Feed health per arrival hour from the streamed feed: deliveries, distinct vehicles,
    late, early and timeless reports.

    Per (hour, vehicle) partial counts are kept for open hours; an hour is
    emitted once the arrival clock passes its end. Emitted hours stay counts per
    vehicle, so that parts of an hour from files that overlap in arrival time add up
    and vehicles are counted exactly.
    """
    store, checkpoint = _paths(spark, "stream_health", folder, late_seconds)

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    def fold(batch, batch_id, st):
        gap = F.unix_micros("received_at") - F.unix_micros("report_time")
        parts = (batch.groupBy(F.date_trunc("hour", "received_at").alias("window_start"), "vehicle_tag")
                 .agg(F.count(F.lit(1)).alias("n"), n(gap > late_seconds * 1_000_000).alias("late"),
                      n(F.col("received_at") < F.col("report_time")).alias("early"),
                      n(F.col("report_time").isNull()).alias("no_time")))
        before = latest_or_empty(spark, st, "open", HEALTH_PART_SCHEMA)
        merged = _vehicle_hours(before.unionByName(parts))
        clock = _advance_clock(spark, st, batch, "received_at").first()["clock"]
        closed = (F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= F.lit(clock)) if clock else F.lit(False)
        return {"open": (merged.where(~closed), []),
                "closed": (merged.where(closed), []),
                "clock": (spark.createDataFrame([(clock,)], CLOCK_SCHEMA), [])}

    run_folding_stream(ping_stream(spark, folder, max_files, pattern), store, checkpoint, fold)
    emitted = store.read_all("closed", HEALTH_PART_SCHEMA)
    return _health_rows(emitted.unionByName(latest_or_empty(spark, store, "open", HEALTH_PART_SCHEMA)))


# Requests answered as they arrive ----------------------------------------------

# As ``slices.SUMS``.
ANSWER_SCHEMA = T.StructType([
    T.StructField("requests", T.ArrayType(T.LongType())),
    T.StructField("cells", T.ArrayType(T.StructType([
        T.StructField(name, T.LongType() if kind == "long" else T.DoubleType()) for name, kind in CELLS.items()]))),
])
INVALID_SCHEMA = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("error", T.StringType())])


def stream_requests_answered(spark: SparkSession, folder: str, max_files: int | None = None,
                             s: CitySettings = DEFAULT) -> DataFrame:
    """Answer map requests as they arrive, each once, against the static current cube;
    invalid requests go to a side output with their error group.

    Requests of a micro-batch with the same answer share its stored rows, and are told apart on reading.
    """
    store, checkpoint = _paths(spark, "stream_requests", folder)
    # The cube is static while the stream runs, so its current rows are picked once.
    cube = settled(current_cube_rows(read_cube_batches(spark, folder)).where(F.col("direction") == s.direction))

    def fold(batch, batch_id, st):
        answers, invalid = maps_for_requests(cube, batch, s.direction, s, True)
        return {"answers": (answers, []), "invalid": (invalid, [])}

    run_folding_stream(request_stream(spark, folder, max_files), store, checkpoint, fold)
    return rows_of_maps(sums_by_request(store.read_all("answers", ANSWER_SCHEMA)))
