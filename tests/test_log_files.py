"""Copies of log files and the quarantine outputs of the parsing jobs."""

import os

from pyspark.sql import functions as F

from fleetcube.plans import logs
from fleetcube.plans.logs import REJECT_SCHEMA
from fleetcube.session import job_folder
from fleetcube.sources.store import TableStore

# Made up for the test: one file's lines and variants of it.
BASE = ["REV,REPORT_TIME,VEHICLE_TAG,LONGITUDE,LATITUDE,SPEED,HEADING,TRAIN_ASSIGNMENT,PREDICTABLE",
        "1,01/07/2013 12:00:00,7312,-122.4000,37.7500,20.0,10,T1,1",
        "1,01/07/2013 12:01:00,7312,-122.4010,37.7510,21.0,10,T1,1",
        "1,01/07/2013 12:02:00,7312,-122.4020,37.7520,22.0,10,T1,1"]
FILES = {
    "avl/a.csv": BASE,
    "avl/b-resend.csv": BASE,
    "avl/e-resend.csv": BASE,
    "avl/c.csv": [BASE[0], BASE[2], BASE[1], BASE[3]],
    "avl/d.csv": BASE[:3] + [BASE[3].replace("22.0", "22.1")],
    "avl/f.csv": BASE[:2],
}


def write_lines_table(spark, folder):
    rows = [(name, i + 1, v) for name, lines in FILES.items() for i, v in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    df = df.withColumn("file_time", F.lit("2013-01-08 00:00:00").cast("timestamp"))
    df.coalesce(1).write.parquet(os.path.join(folder, "log_lines.parquet"))


def test_duplicate_files_are_exact_copies(spark, scratch):
    write_lines_table(spark, scratch)
    got = {(r.file_name, r.original, r.n_copies, r.n_lines)
           for r in logs.duplicate_log_files(spark, scratch).collect()}
    assert got == {("avl/a.csv", "avl/a.csv", 3, 4), ("avl/b-resend.csv", "avl/a.csv", 3, 4),
                   ("avl/e-resend.csv", "avl/a.csv", 3, 4)}


def test_quarantines_hold_the_set_aside_lines(spark, data_root):
    folder = f"{data_root}/sf0.001"
    parsed = logs.parse_log_lines(spark, folder)
    rejects = logs.reject_log_lines(spark, folder)
    total = spark.read.parquet(f"{folder}/log_lines.parquet").count()
    quarantine = logs.quarantined_lines(spark, folder)
    assert parsed.count() + quarantine.count() == total
    assert quarantine.where(F.col("n_fields") == 9).count() == 0
    assert quarantine.where(F.col("value").isNull()).count() == 0
    stored = TableStore(spark, job_folder(spark, "reject_log_lines", folder)).read("rejects", REJECT_SCHEMA)
    assert sorted(stored.select("file_name", "line_no", "reason").collect()) == sorted(rejects.collect())
    assert stored.where(F.col("reason") == "fields").count() == quarantine.count()
