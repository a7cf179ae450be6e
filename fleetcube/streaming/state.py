"""Exactly-once micro-batch folding into a versioned table store.

Every micro-batch is handed to ``foreachBatch``; the fold function reads the
state it needs from the latest committed version and commits the new state
and the batch's outputs as one version tagged with the batch id. When Spark
replays a batch after a stop, the tag is already there and the batch is
skipped, so nothing is counted twice and nothing is skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetcube.sources.store import TableStore

# A fold returns the datasets to commit, or (datasets, note) to keep a note in the marker.
Fold = Callable[[DataFrame, int, TableStore], dict[str, tuple] | tuple[dict[str, tuple], str]]


def batch_tag(batch_id: int) -> str:
    return f"batch={batch_id}"


def run_folding_stream(stream: DataFrame, store: TableStore, checkpoint: str, fold: Fold,
                       available_now: bool = True):
    """Run ``stream`` through ``fold`` and commit each batch's datasets once.

    With ``available_now`` the query processes everything available and stops;
    otherwise it keeps running and the caller manages it.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(batch_id)
        if store.has_tag(tag):
            return
        result = fold(batch, batch_id, store)
        datasets, note = result if isinstance(result, tuple) else (result, "")
        store.commit(datasets, tag=tag, note=note)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def latest_or_empty(spark: SparkSession, store: TableStore, name: str, schema: T.StructType) -> DataFrame:
    """Dataset ``name`` of the latest committed version, or an empty one."""
    found = store.read(name, schema)
    return found if found is not None else spark.createDataFrame([], schema)
