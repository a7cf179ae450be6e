"""Intermediate tables that operators store once and read several times."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcube.session import checkpoint_folder


def new_folder(spark, name: str) -> str:
    """A path not used before in the shared folder that the cluster names for checkpoints."""
    return f"{checkpoint_folder(spark)}/fleetcube/llm/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """Write ``frame`` to the shared folder and return the written table.

    What is read back does not change when an executor is lost, unlike rows
    that are computed again, and no lineage leads beyond it.
    """
    spark = frame.sparkSession
    free_shuffles(spark)
    path = new_folder(spark, name)
    frame.write.option("compression", compression).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def free_shuffles(spark) -> None:
    """Have Spark delete shuffle files that no table in use needs.

    It does so once the driver has collected the frames that made them, which a
    driver with memory to spare puts off for long, while the executors' disks fill.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def keep_rows(docs: DataFrame, judge: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The rows of ``docs``, a written table, whose number ``row`` has a true ``kept`` in what ``judge`` returns.

    ``judge`` takes ``docs`` with a column of row numbers, and that column's name.
    A number stands for a file and a place in it, so it names the same row in
    every reading, however the files are split over tasks.
    """
    number, path = unused_name(docs, "row"), unused_name(docs, "path")
    place = docs.metadataColumn("_metadata")
    paths = sorted(r[0] for r in docs.select(place["file_path"]).distinct().collect())
    files = docs.sparkSession.createDataFrame([(p, k << 33) for k, p in enumerate(paths)],
                                              f"{path} string, {number} long")
    # A row for each file, as in Spark's own list of them.
    numbered = docs.join(F.broadcast(files), place["file_path"] == F.col(path)).select(
        *(docs[f"`{c}`"] for c in docs.columns), (F.col(number) + place["row_index"]).alias(number))
    kept = judge(numbered, number).where("kept").select(F.col("row").alias(number))
    return numbered.join(kept, number, "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, with as many underscores as make it differ from every column."""
    taken = {c.lower() for c in frame.columns}
    while name in taken:
        name += "_"
    return name
