"""Jobs over the map-request log: load per hour and the most requested slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcube.operators.maps import request_error
from fleetcube.plans.serving import SLICE_COLUMNS
from fleetcube.session import use_utc
from fleetcube.settings import DEFAULT, CitySettings
from fleetcube.sources.tables import read_map_requests


def request_load_by_hour(spark: SparkSession, folder: str, s: CitySettings = DEFAULT) -> DataFrame:
    """Requests per hour of day split by outcome ('valid' or the error group), with display requests."""
    use_utc(spark)
    r = read_map_requests(spark, folder)
    outcome = F.coalesce(request_error(s=s), F.lit("valid"))
    return (r.groupBy(F.hour("requested_at").alias("hour"), outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.sum(F.when(F.col("display") == F.lit(True), 1).otherwise(0)).cast("long").alias("n_display")))


def top_k_with_ties(counts: DataFrame, value: str, k: int) -> DataFrame:
    """Rows whose ``value`` ranks within the top k (rank = 1 + rows with a larger value).

    The k-th largest value comes from an ordered limit, which keeps only k rows
    per task; ranks are then computed on the few distinct values above it.
    """
    kth = counts.orderBy(F.col(value).desc()).limit(k).agg(F.min(value)).first()[0]
    if kth is None:
        return counts.withColumn("rank", F.lit(None).cast("int")).limit(0)
    top = counts.where(F.col(value) >= kth)
    levels = top.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    above = F.sum("_n").over(Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1))
    ranks = levels.select(value, (F.coalesce(above, F.lit(0)) + 1).cast("int").alias("rank"))
    return top.join(F.broadcast(ranks), value)


def popular_requests_top_k(spark: SparkSession, folder: str, k: int = 10, s: CitySettings = DEFAULT) -> DataFrame:
    """The most requested valid map slices (nulls equal to nulls), ties kept, to choose maps to precompute."""
    r = read_map_requests(spark, folder).where(request_error(s=s).isNull())
    counts = r.groupBy(*SLICE_COLUMNS).agg(F.count(F.lit(1)).alias("n_requests"))
    return top_k_with_ties(counts, "n_requests", k).select(*SLICE_COLUMNS, "n_requests", "rank")
