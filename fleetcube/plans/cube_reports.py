"""Jobs over the stored monthly cubes (``cube_batches``): merging loads, load quality,
slot maps and cell reports.

The current cube is each batch's latest load; batches covering the same
cells add up. All reports here work on cube rows, which are bounded by
cells x weekly slots x directions per batch, whatever the size of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcube.functions.geo import cell_inside_region
from fleetcube.functions.speed import exact_ratio, mean_speed
from fleetcube.operators.cube import CUBE_PARTITIONS, cube_layout, current_loads
from fleetcube.operators.maps import cell_totals, map_points
from fleetcube.session import job_folder, use_utc
from fleetcube.settings import CELL, CUBE_KEY, CUBE_SCHEMA, DEFAULT, CitySettings
from fleetcube.sources.store import TableStore
from fleetcube.sources.tables import read_cube_batches, read_table

from pyspark.sql import types as T

MERGED_SCHEMA = T.StructType([*CUBE_SCHEMA.fields, T.StructField("n_batches", T.LongType())])
SLOT_MAP_SCHEMA = T.StructType([
    T.StructField("dayofweek", T.IntegerType()), T.StructField("hour", T.IntegerType()),
    T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()),
    T.StructField("bucket", T.IntegerType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("speed", T.DoubleType()),
    T.StructField("speed_count", T.LongType()),
])


def _current(spark: SparkSession, folder: str, table: str = "cube_batches") -> DataFrame:
    use_utc(spark)
    return current_loads(read_table(spark, folder, table))


def _dir0(spark: SparkSession, folder: str, direction: int = DEFAULT.direction, table: str = "cube_batches") -> DataFrame:
    return _current(spark, folder, table).where(F.col("direction") == direction)


def _sum_if(col: str, cond) -> F.Column:
    return F.sum(F.when(cond, F.col(col)))


def merge_cube_batches(spark: SparkSession, folder: str) -> DataFrame:
    """One serving cube from the monthly loads: a reloaded batch replaces its earlier load and
    batches add up by key (nulls matching nulls); stored over the serving table.

    Within one load each key occurs once, so the number of contributing
    batches of a key is its number of current rows.
    """
    merged = (_current(spark, folder).groupBy(*CUBE_KEY)
              .agg(F.sum("speed_sum").cast("decimal(18,3)").alias("speed_sum"),
                   F.sum("speed_count").alias("speed_count"),
                   F.count(F.lit(1)).alias("n_batches"))
              .select(*MERGED_SCHEMA.names))
    store = TableStore(spark, job_folder(spark, "serving_cube", folder))
    version = store.commit({"cube": (cube_layout(merged), CUBE_PARTITIONS)})
    return store.read("cube", MERGED_SCHEMA, version)


def build_display_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The smaller cube the home page reads: direction 0, batches merged, slots known.

    The home page only asks for direction 0 by weekday and hours, so other
    directions and rows without a readable time never reach it. The table is
    stored partitioned by dayofweek for pruning.
    """
    display = (_dir0(spark, folder)
               .where(F.col("dayofweek").isNotNull() & F.col("hour").isNotNull())
               .groupBy(*CUBE_KEY)
               .agg(F.sum("speed_sum").cast("decimal(18,3)").alias("speed_sum"),
                    F.sum("speed_count").alias("speed_count"))
               .select(*CUBE_SCHEMA.names))
    store = TableStore(spark, job_folder(spark, "display_cube", folder))
    version = store.commit({"cube": (cube_layout(display), CUBE_PARTITIONS)})
    return store.read("cube", CUBE_SCHEMA, version)


def cube_quality_report(spark: SparkSession, folder: str, s: CitySettings = DEFAULT) -> DataFrame:
    """Per load of each batch: size, reports, null slots, odd directions, cells outside, and
    whether it is the load the serving cube uses."""
    use_utc(spark)
    b = read_cube_batches(spark, folder)

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    loads = (b.groupBy("batch_id", "loaded_at")
             .agg(F.max("period_start").alias("period_start"), F.count(F.lit(1)).alias("n_rows"),
                  F.sum("speed_count").alias("n_pings"),
                  n(F.col("dayofweek").isNull() | F.col("hour").isNull()).alias("n_null_slot"),
                  n(~F.coalesce(F.col("direction").isin(0, 1), F.lit(False))).alias("n_odd_direction"),
                  n(~cell_inside_region(F.col("longitude"), F.col("latitude"), s)).alias("n_outside")))
    latest = F.max("loaded_at").over(Window.partitionBy("batch_id"))
    return loads.select("batch_id", "loaded_at", "period_start", "n_rows", "n_pings", "n_null_slot",
                        "n_odd_direction", "n_outside", (F.col("loaded_at") == latest).alias("is_current"))


def precompute_slot_maps(spark: SparkSession, folder: str, s: CitySettings = DEFAULT) -> DataFrame:
    """The direction-0 map of every weekly slot, stored laid out by dayofweek and hour."""
    rows = _dir0(spark, folder).where(F.col("dayofweek").isNotNull() & F.col("hour").isNotNull())
    maps = map_points(cell_totals(rows, by=("dayofweek", "hour")), by=("dayofweek", "hour"), s=s,
                      extra=("speed_count",))
    laid_out = maps.repartition("dayofweek", "hour").sortWithinPartitions("latitude", "longitude")
    store = TableStore(spark, job_folder(spark, "slot_maps", folder))
    version = store.commit({"maps": (laid_out, ["dayofweek", "hour"])})
    return store.read("maps", SLOT_MAP_SCHEMA, version)


def _rounded(total: str, count: str) -> F.Column:
    return mean_speed(F.col(total), F.col(count))


def weekday_weekend_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Each cell's mean direction-0 speed on weekdays (Mon-Fri) and weekends, and the difference."""
    wk = F.col("dayofweek").between(2, 6)
    we = F.col("dayofweek").isin(1, 7)
    agg = (_dir0(spark, folder).groupBy(*CELL)
           .agg(_sum_if("speed_sum", wk).alias("wd_total"), _sum_if("speed_count", wk).alias("weekday_count"),
                _sum_if("speed_sum", we).alias("we_total"), _sum_if("speed_count", we).alias("weekend_count"))
           .where(F.col("weekday_count").isNotNull() & F.col("weekend_count").isNotNull()))
    wd = _rounded("wd_total", "weekday_count")
    we_ = _rounded("we_total", "weekend_count")
    return agg.select(*CELL, wd.alias("weekday_speed"), we_.alias("weekend_speed"),
                      (we_.cast("decimal(20,3)") - wd.cast("decimal(20,3)")).cast("double").alias("diff"),
                      "weekday_count", "weekend_count")


def hourly_profile_by_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Each cell's direction-0 speed per hour of day over all days."""
    agg = (_dir0(spark, folder).where(F.col("hour").isNotNull())
           .groupBy(*CELL, "hour")
           .agg(F.sum("speed_sum").alias("total"), F.sum("speed_count").alias("speed_count")))
    return agg.select(*CELL, "hour", _rounded("total", "speed_count").alias("speed"), "speed_count")


def citywide_slot_profile(spark: SparkSession, folder: str) -> DataFrame:
    """City-wide report-weighted mean speed per direction (0, 1) and weekly slot, with cells covered."""
    rows = (_current(spark, folder)
            .where(F.col("direction").isin(0, 1) & F.col("dayofweek").isNotNull() & F.col("hour").isNotNull()))
    per_cell = (rows.groupBy("direction", "dayofweek", "hour", *CELL)
                .agg(F.sum("speed_sum").alias("total"), F.sum("speed_count").alias("speed_count")))
    agg = (per_cell.groupBy("direction", "dayofweek", "hour")
           .agg(F.sum("total").alias("total"), F.sum("speed_count").alias("speed_count"),
                F.count(F.lit(1)).alias("n_cells")))
    return agg.select("direction", "dayofweek", "hour", _rounded("total", "speed_count").alias("speed"),
                      "speed_count", "n_cells")


def rush_hour_slowdown(spark: SparkSession, folder: str) -> DataFrame:
    """Cells ranked by weekday rush-hour speed (7-9, 16-18) over weekday midday speed (10-15).

    The ranking window covers one row per grid cell, a number the grid bounds.
    """
    rows = _dir0(spark, folder).where(F.col("dayofweek").between(2, 6))
    rush = F.col("hour").between(7, 9) | F.col("hour").between(16, 18)
    mid = F.col("hour").between(10, 15)
    agg = (rows.groupBy(*CELL)
           .agg(_sum_if("speed_sum", rush).alias("r_total"), _sum_if("speed_count", rush).alias("rush_count"),
                _sum_if("speed_sum", mid).alias("m_total"), _sum_if("speed_count", mid).alias("midday_count"))
           .where(F.col("rush_count").isNotNull() & F.col("midday_count").isNotNull()))
    scored = agg.select(*CELL, exact_ratio(F.col("r_total"), F.col("rush_count")).alias("rush_speed"),
                        exact_ratio(F.col("m_total"), F.col("midday_count")).alias("midday_speed"),
                        "rush_count", "midday_count")
    scored = scored.withColumn("ratio", F.col("rush_speed") / F.col("midday_speed"))
    return scored.select(*CELL, "rush_speed", "midday_speed", "ratio", "rush_count", "midday_count",
                         F.rank().over(Window.orderBy("ratio")).alias("rank"))


def slowest_cells_top_k(spark: SparkSession, folder: str, k: int = 20, min_reports: int = 5) -> DataFrame:
    """Per day of week, the k slowest direction-0 cells with at least min_reports reports."""
    agg = (_dir0(spark, folder).where(F.col("dayofweek").isNotNull())
           .groupBy("dayofweek", *CELL)
           .agg(F.sum("speed_sum").alias("total"), F.sum("speed_count").alias("speed_count"))
           .where(F.col("speed_count") >= min_reports)
           .select("dayofweek", *CELL, _rounded("total", "speed_count").alias("speed"), "speed_count"))
    w = Window.partitionBy("dayofweek").orderBy("speed", "longitude", "latitude")
    return (agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("dayofweek", "rank", *CELL, "speed", "speed_count"))


def bucket_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per speed class and day of week (0 = Sunday) of the direction-0 day maps."""
    rows = _dir0(spark, folder).where(F.col("dayofweek").isNotNull())
    maps = map_points(cell_totals(rows, by=("dayofweek",)), by=("dayofweek",))
    return (maps.groupBy((F.col("dayofweek") - 1).alias("day"), "bucket")
            .agg(F.count(F.lit(1)).alias("n_cells")))


def cell_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per direction-0 cell: weekly slots with data, reports, batches and months covered."""
    rows = _dir0(spark, folder)
    slot = F.when(F.col("dayofweek").isNotNull() & F.col("hour").isNotNull(),
                  F.struct("dayofweek", "hour"))
    return (rows.groupBy(*CELL)
            .agg(F.count_distinct(slot).alias("n_slots"), F.sum("speed_count").alias("speed_count"),
                 F.count_distinct("batch_id").alias("n_batches"),
                 F.min("period_start").alias("first_period"), F.max("period_start").alias("last_period")))


def direction_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each cell's mean speed per travel direction 0 and 1, side by side."""
    rows = _current(spark, folder).where(F.col("direction").isin(0, 1))
    d0, d1 = F.col("direction") == 0, F.col("direction") == 1
    agg = (rows.groupBy(*CELL)
           .agg(_sum_if("speed_sum", d0).alias("t0"), _sum_if("speed_count", d0).alias("c0"),
                _sum_if("speed_sum", d1).alias("t1"), _sum_if("speed_count", d1).alias("c1")))
    return agg.select(*CELL,
                      F.when(F.col("c0").isNotNull(), _rounded("t0", "c0")).alias("speed_0"),
                      F.when(F.col("c1").isNotNull(), _rounded("t1", "c1")).alias("speed_1"),
                      F.coalesce(F.col("c0"), F.lit(0)).cast("long").alias("count_0"),
                      F.coalesce(F.col("c1"), F.lit(0)).cast("long").alias("count_1"))


def cell_monthly_speed(spark: SparkSession, folder: str, table: str = "cube_batches") -> DataFrame:
    """Each direction-0 cell's speed per month, with its speed in the previous month that has data."""
    agg = (_dir0(spark, folder, table=table).groupBy("period_start", *CELL)
           .agg(F.sum("speed_sum").alias("total"), F.sum("speed_count").alias("speed_count"))
           .select("period_start", *CELL, _rounded("total", "speed_count").alias("speed"), "speed_count"))
    w = Window.partitionBy(*CELL).orderBy("period_start")
    return agg.withColumn("prev_speed", F.lag("speed").over(w))


def monthly_speed_anomalies(spark: SparkSession, folder: str, min_months: int = 3,
                            threshold: float = 2.0, table: str = "fleet_cubes") -> DataFrame:
    """Direction-0 cells whose speed in their latest month departs from their own history.

    For each cell, the baseline is the mean and sample standard deviation of its
    monthly speeds before its latest month (at least ``min_months`` of them);
    ``z`` is (latest - baseline) / deviation. Cells with |z| >= ``threshold`` are
    returned, in no set order. Windows run per cell over its months only. ``table`` names
    the monthly cubes, by default those of one part of the fleet over a year.
    """
    monthly = cell_monthly_speed(spark, folder, table).select("period_start", *CELL, "speed")
    w = Window.partitionBy(*CELL).orderBy("period_start")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    scored = (monthly
              .withColumn("n_months", F.count(F.lit(1)).over(before))
              .withColumn("baseline_speed", F.avg("speed").over(before))
              .withColumn("baseline_sd", F.stddev_samp("speed").over(before))
              .withColumn("_last", F.max("period_start").over(Window.partitionBy(*CELL))))
    latest = scored.where((F.col("period_start") == F.col("_last")) & (F.col("n_months") >= min_months)
                          & (F.col("baseline_sd") > 0))
    z = (F.col("speed") - F.col("baseline_speed")) / F.col("baseline_sd")
    return (latest.withColumn("z", z).where(F.abs(F.col("z")) >= threshold)
            .select(*CELL, "period_start", "speed", "baseline_speed", "baseline_sd",
                    F.col("n_months").cast("long"), "z"))
