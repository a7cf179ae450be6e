"""Log files that arrive more than once: corrected files in the stored cube, and an archive with each report once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcube.operators.cube import CUBE_PARTITIONS, cube_layout
from fleetcube.operators.observations import observations_from_reports, parse_lines
from fleetcube.plans.logs import classify_lines
from fleetcube.session import job_folder, use_utc
from fleetcube.settings import CUBE_KEY, CUBE_SCHEMA, DEFAULT, LOG_FIELDS, CitySettings
from fleetcube.sources.store import TableStore, settled
from fleetcube.sources.tables import read_log_lines, read_table

# A delivery of a file; of two with equal times the one with the greater rank counts.
DELIVERY_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("file_time", T.TimestampType()),
    T.StructField("rank", T.IntegerType()),
])
DELIVERY = DELIVERY_SCHEMA.names
# What one delivery adds to the cube, kept so that it can be taken out again.
SHARE_SCHEMA = T.StructType([*DELIVERY_SCHEMA.fields, *CUBE_SCHEMA.fields])


def take_deliveries(spark: SparkSession, lines: DataFrame, store_root: str, rank: int = 0,
                    s: CitySettings = DEFAULT) -> DataFrame:
    """Bring the stored cube up to date with the file deliveries in ``lines`` that no run took before.

    Of a file's deliveries only the latest counts. Where a new one is later than the one that
    counted, the sums of the old one leave the cube and the new one's enter; a key
    without reports vanishes. An older delivery is only noted. Runs may come in any
    order. The cube, each delivery's share of it and the list of deliveries taken are one
    committed version, so a stopped run changes nothing and a restarted one repeats nothing.

    Deliveries are found by name and time; text is read of those only that enter the cube.
    """
    store = TableStore(spark, store_root)
    taken = store.read_all("deliveries", DELIVERY_SCHEMA)
    new = settled(lines.select("file_name", "file_time").distinct().withColumn("rank", F.lit(rank))
                  .join(taken, DELIVERY, "left_anti"))
    cube = store.read("cube", CUBE_SCHEMA)
    cube = spark.createDataFrame([], CUBE_SCHEMA) if cube is None else cube
    if new.isEmpty():
        return cube
    latest = F.max(F.struct("file_time", "rank"))
    entering = settled(new.groupBy("file_name").agg(latest.alias("now"))
                       .join(taken.groupBy("file_name").agg(latest.alias("before")), "file_name", "left")
                       .where(F.col("before").isNull() | (F.col("now") > F.col("before"))))
    first = entering.agg(F.min(F.unix_micros("now.file_time"))).first()[0]
    fresh = (lines.where(F.col("file_time") >= F.timestamp_micros(F.lit(first or 0)))
             .join(entering.select("file_name", "now.file_time"), ["file_name", "file_time"], "left_semi"))
    source = ("file_name", "file_time")
    observed = observations_from_reports(parse_lines(fresh, s, keep=source), s, keep=source)
    shares = settled(observed.withColumn("rank", F.lit(rank)).groupBy(*DELIVERY, *CUBE_KEY)
                     .agg(F.sum("speed_milli").cast("decimal(18,3)").alias("speed_sum"),
                          F.count(F.lit(1)).alias("speed_count")).select(*SHARE_SCHEMA.names)
                     .repartitionByRange("file_name").sortWithinPartitions("file_name"))
    leaving = (store.read_all("shares", SHARE_SCHEMA)
               .join(entering.select("file_name", "before.*"), DELIVERY, "left_semi")
               .withColumns({"speed_sum": -F.col("speed_sum"), "speed_count": -F.col("speed_count")}))
    merged = (cube.unionByName(shares.select(*CUBE_SCHEMA.names)).unionByName(leaving.select(*CUBE_SCHEMA.names))
              .groupBy(*CUBE_KEY).agg(F.sum("speed_sum").cast("decimal(18,3)").alias("speed_sum"),
                                      F.sum("speed_count").alias("speed_count"))
              .where("speed_count > 0").select(*CUBE_SCHEMA.names))
    version = store.commit({"cube": (cube_layout(merged), CUBE_PARTITIONS), "shares": (shares, []),
                            "deliveries": (new, [])})
    return store.read("cube", CUBE_SCHEMA, version)


def replace_log_files(spark: SparkSession, folder: str, s: CitySettings = DEFAULT) -> DataFrame:
    """The stored cube after the log files of ``folder``, then those that were delivered again, corrected."""
    use_utc(spark)
    root = job_folder(spark, "corrected_cube", folder)
    take_deliveries(spark, read_log_lines(spark, folder), root, s=s)
    return take_deliveries(spark, read_table(spark, folder, "log_corrections"), root, rank=1, s=s)


_FIELD_TYPES = {"report_time": T.TimestampType(), **dict.fromkeys(["longitude", "latitude", "speed", "heading"], T.DoubleType())}
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("report_date", T.DateType()),
    *[T.StructField(name, _FIELD_TYPES.get(name, T.StringType())) for name in LOG_FIELDS],
    T.StructField("n_lines", T.LongType()), T.StructField("set_aside", T.BooleanType()),
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])


def _archive(spark: SparkSession, folder: str) -> TableStore:
    return TableStore(spark, job_folder(spark, "report_archive", folder))


def archive_log_reports(spark: SparkSession, folder: str, s: CitySettings = DEFAULT) -> DataFrame:
    """All log files as typed reports by day, each report once with the number of lines that carried it.

    Lines with equal fields are one report, in whatever file they stand. Lines without nine
    fields, or without any readable time, position, speed or heading, are set aside, see
    ``archived_aside``. One pass over the text writes both, as parts of one table laid out by day.
    """
    use_utc(spark)
    lines = classify_lines(read_log_lines(spark, folder), s)
    unreadable = F.coalesce(*[F.col(c).cast("string") for c in _FIELD_TYPES]).isNull()
    marked = lines.withColumn("set_aside", ~F.col("well_formed") | unreadable)
    own = [F.when(F.col("set_aside"), F.col(c)).alias(c) for c in ("file_name", "line_no", "value")]
    fields = [F.when(~F.col("set_aside"), F.col(c)).alias(c) for c in LOG_FIELDS]
    reports = (marked.groupBy("set_aside", *own, *fields).agg(F.count(F.lit(1)).alias("n_lines"))
               .withColumn("report_date", F.to_date("report_time")).select(*ARCHIVE_SCHEMA.names))
    store = _archive(spark, folder)
    version = store.commit({"reports": (reports.repartition("set_aside", "report_date"), ["set_aside", "report_date"])})
    return store.read("reports", ARCHIVE_SCHEMA, version).where(~F.col("set_aside")).select(
        "report_date", *LOG_FIELDS, "n_lines")


def archived_aside(spark: SparkSession, folder: str) -> DataFrame | None:
    """The lines that the last archive of ``folder`` set aside, with file and line number; None before the first."""
    stored = _archive(spark, folder).read("reports", ARCHIVE_SCHEMA)
    return stored and stored.where("set_aside").select("file_name", "line_no", "value")
