"""Jobs over raw log lines: parsing, rejects, file quality, copies and the cube build.

Each job takes the Spark session and the folder holding the ``log_lines``
table; tables a job keeps go to the session's shared checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcube.functions.geo import inside_region
from fleetcube.functions.parsing import is_blank
from fleetcube.functions.speed import moving
from fleetcube.operators.cube import CUBE_PARTITIONS, aggregate_cube, cube_layout, merge_cubes
from fleetcube.operators.observations import (counted_by_cube, observations_from_lines,
                                              parsed_records)
from fleetcube.session import checkpoint_folder, job_folder, use_utc
from fleetcube.settings import CUBE_SCHEMA, DEFAULT, LOG_FIELDS, CitySettings
from fleetcube.sources.store import TableStore
from fleetcube.sources.tables import read_log_lines, scan_log_files

PARSED_COLUMNS = ["file_name", "line_no", "rev", "report_time", "vehicle_tag", "longitude", "latitude",
                  "speed", "heading", "train_assignment", "predictable"]

MALFORMED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()), T.StructField("n_fields", T.IntegerType()),
])
REJECT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("reason", T.StringType()), T.StructField("value", T.StringType()),
])
TAKEN_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("file_time", T.TimestampType()),
])


def classify_lines(lines: DataFrame, s: CitySettings = DEFAULT) -> DataFrame:
    """Every line with its typed fields and whether it has the nine fields."""
    records = parsed_records(lines, s, keep=("file_name", "line_no", "value", "file_time"))
    return records.withColumn("well_formed", F.col("n_fields") == len(LOG_FIELDS))


LINE_RECORD_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("rev", T.StringType()), T.StructField("report_time", T.TimestampType()),
    T.StructField("vehicle_tag", T.StringType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("speed", T.DoubleType()),
    T.StructField("heading", T.DoubleType()), T.StructField("train_assignment", T.StringType()),
    T.StructField("predictable", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("n_fields", T.IntegerType()), T.StructField("well_formed", T.BooleanType()),
])


def parse_log_lines(spark: SparkSession, folder: str, s: CitySettings = DEFAULT) -> DataFrame:
    """Typed reports of every well-formed log line, keyed by file and line number.

    Every line is parsed once and stored in one table partitioned by
    ``well_formed``: well-formed lines as typed reports, lines without nine
    fields with their text and field count (the quarantine, see
    ``quarantined_lines``). The returned rows are the well-formed partition,
    headers and repeated lines included, unparseable values as nulls.
    """
    use_utc(spark)
    lines = classify_lines(read_log_lines(spark, folder), s)
    record = lines.select(*PARSED_COLUMNS, F.when(~F.col("well_formed"), F.col("value")).alias("value"),
                          "n_fields", "well_formed")
    store = TableStore(spark, job_folder(spark, "parse_log_lines", folder))
    version = store.commit({"lines": (record, ["well_formed"])})
    return store.read("lines", LINE_RECORD_SCHEMA, version).where(F.col("well_formed")).select(*PARSED_COLUMNS)


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines the last parse of ``folder`` set aside: file, line number, text and field count."""
    stored = TableStore(spark, job_folder(spark, "parse_log_lines", folder)).read("lines", LINE_RECORD_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], MALFORMED_SCHEMA)
    return stored.where(~F.col("well_formed")).select(*MALFORMED_SCHEMA.names)


def reject_reason(s: CitySettings = DEFAULT):
    """The first test a classified line fails on its way into the cube, or null."""
    return (F.when(~F.col("well_formed"), F.lit("fields"))
             .when(~F.coalesce(moving(F.col("speed"), s), F.lit(False)), F.lit("speed"))
             .when(~F.coalesce(inside_region(F.col("longitude"), F.col("latitude"), s), F.lit(False)),
                   F.lit("region")))


def reject_log_lines(spark: SparkSession, folder: str, s: CitySettings = DEFAULT) -> DataFrame:
    """Every line the cube build drops, with the first reason: fields, speed or region.

    The rejected lines are written once, with their text, to a quarantine
    table for follow-up; the returned rows are read back from it, so the text
    is parsed only once.
    """
    use_utc(spark)
    rejects = (classify_lines(read_log_lines(spark, folder), s)
               .select("file_name", "line_no", "value", reject_reason(s).alias("reason"))
               .where(F.col("reason").isNotNull()))
    store = TableStore(spark, job_folder(spark, "reject_log_lines", folder))
    version = store.commit({"rejects": (rejects.select(*REJECT_SCHEMA.names), [])})
    return store.read("rejects", REJECT_SCHEMA, version).select("file_name", "line_no", "reason")


def log_quality_report(spark: SparkSession, folder: str, s: CitySettings = DEFAULT) -> DataFrame:
    """Per log file: lines, well-formed lines, lines the cube counts, bad times and blank lines."""
    use_utc(spark)
    lines = classify_lines(read_log_lines(spark, folder), s)
    wf = F.col("well_formed")
    counted = wf & F.coalesce(counted_by_cube(F.col("speed"), F.col("longitude"), F.col("latitude"), s),
                              F.lit(False))

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return (lines.groupBy("file_name")
            .agg(F.max("file_time").alias("file_time"),
                 F.count(F.lit(1)).alias("n_lines"),
                 n(wf).alias("n_parsed"),
                 n(counted).alias("n_counted"),
                 n(wf & F.col("report_time").isNull()).alias("n_bad_time"),
                 n(is_blank(F.col("value"))).alias("n_blank")))


def cube_from_lines(lines: DataFrame, s: CitySettings = DEFAULT) -> DataFrame:
    """The weekly speed cube of raw log lines (no storage)."""
    return aggregate_cube(observations_from_lines(lines, s))


def publish_cube(spark: SparkSession, cube: DataFrame, store_root: str) -> DataFrame:
    """Store a cube as a new version laid out by direction and dayofweek, and read it back."""
    store = TableStore(spark, store_root)
    version = store.commit({"cube": (cube_layout(cube), CUBE_PARTITIONS)})
    return store.read("cube", CUBE_SCHEMA, version)


def build_cube(spark: SparkSession, folder: str, s: CitySettings = DEFAULT) -> DataFrame:
    """Raw log lines to the stored weekly speed cube, replacing the stored table in full.

    One pass cleans, splits, types, filters and projects each line, and one
    shuffle aggregates the cube. The stored table is partitioned by direction
    and dayofweek; the returned rows are the stored table.
    """
    use_utc(spark)
    cube = cube_from_lines(read_log_lines(spark, folder), s)
    return publish_cube(spark, cube, job_folder(spark, "cube", folder))


def build_cube_from_files(spark: SparkSession, paths: str | list[str], store_root: str,
                          s: CitySettings = DEFAULT) -> DataFrame:
    """Raw text log files (any Hadoop file system path or glob) to the stored cube.

    The production form of the cube build: files are read as text lines, one
    split per file block, so the scan parallelises across files and blocks.
    """
    use_utc(spark)
    return publish_cube(spark, cube_from_lines(scan_log_files(spark, paths), s), store_root)


def rebuild_cube(spark: SparkSession, folder: str, s: CitySettings = DEFAULT) -> DataFrame:
    """Rebuild the stored cube so that readers only ever see a complete cube.

    The new cube is written next to the previous one and published with one
    marker file once complete. A run that stops leaves an unpublished folder
    that readers ignore, and the next run publishes a fresh complete cube, the
    same as one clean run would.
    """
    use_utc(spark)
    cube = cube_from_lines(read_log_lines(spark, folder), s)
    return publish_cube(spark, cube, job_folder(spark, "rebuilt_cube", folder))


def ingest_new_files(spark: SparkSession, lines: DataFrame, store_root: str,
                     arrived_by: datetime | None = None, s: CitySettings = DEFAULT) -> DataFrame:
    """Fold the log files not yet taken into the stored cube, and return the stored cube.

    A file is identified by its name; a resent copy under another name is a
    new file. The run's partial cube is added to the stored rows by key
    (nulls matching nulls) and the names of the files it took are written in
    the same committed version, so a restarted run neither skips nor repeats
    a file. ``arrived_by`` limits the run to files whose time is not later.

    Untaken files are found from names and times alone; text is read only from
    the earliest of their times on.
    """
    store = TableStore(spark, store_root)
    taken = store.read_all("files", TAKEN_FILES_SCHEMA).select("file_name")
    if arrived_by is not None:
        lines = lines.where(F.col("file_time") <= F.lit(arrived_by))
    checkpoint_folder(spark)
    new_files = (lines.groupBy("file_name")
                 .agg(F.max("file_time").alias("file_time"), F.min("file_time").alias("first_time"))
                 .join(taken, "file_name", "left_anti").checkpoint())
    previous = store.read("cube", CUBE_SCHEMA)
    found = new_files.agg(F.count(F.lit(1)).alias("n"), F.min(F.unix_micros("first_time")).alias("earliest")).first()
    if found.n == 0:
        if previous is not None:
            return previous
        return spark.createDataFrame([], CUBE_SCHEMA)
    recent = lines
    if found.earliest is not None:
        recent = lines.where(F.col("file_time").isNull()
                             | (F.col("file_time") >= F.timestamp_micros(F.lit(found.earliest))))
    partial = cube_from_lines(recent.join(new_files.select("file_name"), "file_name", "left_semi"), s)
    merged = partial if previous is None else merge_cubes(previous, partial)
    version = store.commit({"cube": (cube_layout(merged), CUBE_PARTITIONS),
                            "files": (new_files.select(*TAKEN_FILES_SCHEMA.names), [])})
    return store.read("cube", CUBE_SCHEMA, version)


def ingest_new_log_files(spark: SparkSession, folder: str, s: CitySettings = DEFAULT) -> DataFrame:
    """Add the newly arrived log files of ``folder`` to its stored cube and return the cube."""
    use_utc(spark)
    return ingest_new_files(spark, read_log_lines(spark, folder),
                            job_folder(spark, "incremental_cube", folder), s=s)


def duplicate_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files delivered more than once under different names, with their original.

    Each file gets an order-sensitive fingerprint: two sums of 64-bit hashes of
    (line number, text) plus its line count. Sums merge map-side, so no file
    is ever gathered in one place. Files with equal fingerprints are then
    compared line by line with the group's first name, which makes the answer
    exact without comparing all pairs.
    """
    lines = read_log_lines(spark, folder).select("file_name", "line_no", "value")
    h1 = F.xxhash64(F.col("line_no"), F.col("value")).cast("decimal(20,0)")
    h2 = F.xxhash64(F.col("value"), F.lit("#"), F.col("line_no")).cast("decimal(20,0)")
    prints = (lines.groupBy("file_name")
              .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2")))
    groups = (prints.groupBy("n_lines", "h1", "h2")
              .agg(F.min("file_name").alias("original"), F.count(F.lit(1)).alias("n_group"))
              .where(F.col("n_group") > 1))
    candidates = prints.join(groups, ["n_lines", "h1", "h2"])
    mine = lines.join(candidates.select("file_name", "original"), "file_name")
    # Joined, not windowed: the same line of very many copies is then no group of its own.
    originals = (mine.where(F.col("file_name") == F.col("original"))
                 .select("original", "line_no", F.struct("value").alias("first")))
    mismatched = (mine.join(originals, ["original", "line_no"], "left")
                  .where(F.col("first").isNull() | ~F.col("value").eqNullSafe(F.col("first.value")))
                  .select("file_name").distinct())
    confirmed = candidates.join(mismatched, "file_name", "left_anti")
    return (confirmed.groupBy("original").agg(F.count(F.lit(1)).alias("n_copies"))
            .join(confirmed.select("file_name", "original", "n_lines"), "original")
            .where(F.col("n_copies") > 1)
            .select("file_name", "original", F.col("n_copies").cast("long"), F.col("n_lines").cast("long")))
