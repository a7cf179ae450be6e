"""Corrected log files and the report archive."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetcube.plans import deliveries, logs
from fleetcube.sources.tables import read_log_lines, read_table


def rows(df):
    return sorted(map(str, df.collect()))


def counting_lines(*sources):
    """Lines of each file's latest delivery; of equal times that of the later source."""
    every = None
    for rank, lines in enumerate(sources):
        own = lines.withColumn("rank", F.lit(rank))
        every = own if every is None else every.unionByName(own)
    best = every.groupBy("file_name").agg(F.max(F.struct("file_time", "rank")).alias("b")).select("file_name", "b.*")
    return every.join(best, ["file_name", "file_time", "rank"], "left_semi")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_corrected_files_replace_earlier_ones(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    want = counting_lines(read_log_lines(spark, folder), read_table(spark, folder, "log_corrections"))
    for _ in range(2):  # the second run finds nothing new
        assert rows(deliveries.replace_log_files(spark, folder)) == rows(logs.cube_from_lines(want))


def test_deliveries_in_any_order_and_after_a_stop(spark, data_root, scratch, monkeypatch):
    folder = f"{data_root}/sf0.01"
    first, later = read_log_lines(spark, folder), read_table(spark, folder, "log_corrections")
    half = F.col("file_name") == later.agg(F.min("file_name")).first()[0]
    runs = [(later.where(half), 1), (first.where(half), 0), (first, 0), (later, 1)]
    taken = [later.where(half), first.where(half)], [later.where(half), first], [later, first]
    deliveries.take_deliveries(spark, runs[0][0], scratch, runs[0][1])
    for (lines, rank), known in zip(runs[1:], taken):
        with monkeypatch.context() as broken:
            # The run stops after its tables are written, before they are published.
            broken.setattr(deliveries.TableStore, "commit", lambda *a, **k: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                deliveries.take_deliveries(spark, lines, scratch, rank)
        got = deliveries.take_deliveries(spark, lines, scratch, rank)
        assert rows(got) == rows(logs.cube_from_lines(counting_lines(*reversed(known))))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archive_holds_each_report_once(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    parsed = logs.parse_log_lines(spark, folder).drop("file_name", "line_no")
    seen = Counter(str(tuple(r)).replace("-0.0,", "0.0,") for r in parsed.collect()
                   if any(r[c] is not None for c in ("report_time", "longitude", "latitude", "speed", "heading")))
    for _ in range(2):
        found = deliveries.archive_log_reports(spark, folder)
        got = found.collect()
        assert {str(tuple(r)[1:-1]): r.n_lines for r in got} == seen and len(got) == len(seen)
        assert all(r.report_date == (r.report_time and r.report_time.date()) for r in got)
        aside = deliveries.archived_aside(spark, folder).select("file_name", "line_no")
        assert aside.count() + sum(seen.values()) == read_log_lines(spark, folder).count()
