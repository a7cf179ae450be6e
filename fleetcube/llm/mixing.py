"""Mixing of sources to target weights by repeating documents a Poisson number of times.

Each source has a mean repetition rate: its target share of the mixture over
its share now. A document's count is the inverse of the Poisson distribution
with that mean at a number between 0 and 1 that is hashed from its id and a
seed. So counts need no coordination and come out alike wherever and however
often a document is read. Copies are then shuffled globally by another hash.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import unused_name

EXPONENT = 0.7


def inverse_poisson(numbers: np.ndarray, means: np.ndarray) -> np.ndarray:
    """The smallest count whose cumulative Poisson probability exceeds each number in [0, 1)."""
    counts = np.zeros(len(numbers), np.int64)
    for mean in np.unique(means[means > 0]):
        own = means == mean
        reach = 12 * math.sqrt(mean) + 40
        low = max(0, int(mean - reach))
        points = np.arange(low, int(mean + reach) + 1)
        logs = points * math.log(mean) - mean - np.array([math.lgamma(k + 1) for k in points.tolist()])
        counts[own] = low + np.minimum(np.searchsorted(np.cumsum(np.exp(logs)), numbers[own], "right"), len(points) - 1)
    return counts


def repetition_rates(docs: DataFrame, weights: dict | None = None, total: float = 1.0) -> DataFrame:
    """``(source, rate)``: the mean number of copies that brings each source to its weight.

    ``weights`` gives shares of the mixture's characters by source; sources left
    out get none. Without it a source's weight is its size to the power 0.7, which
    raises small sources. ``total`` is the size of the mixture over that of ``docs``.
    """
    sizes = docs.groupBy(F.col("source").cast("string").alias("source")).agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0)) + F.lit(1)).alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(EXPONENT)))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()), "name string, weight double")
        weighted = sizes.join(given, sizes["source"].eqNullSafe(given["name"]), "left").na.fill(0.0, ["weight"])
    sums = weighted.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.col("weight") / F.col("all_weight") * F.col("all_size") * F.lit(float(total)) / F.col("size")
    return weighted.join(F.broadcast(sums)).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict | None = None, total: float = 1.0, seed: int = 0,
                copy_column: str | None = None) -> DataFrame:
    """Repeat each row of ``docs`` so that sources reach their weights, in globally shuffled order.

    All columns stay as they are; ``copy_column`` names one to add that numbers a
    document's copies from 1. Null is a source like any other. Rows with the same
    doc_id and text get the same count. A null text counts as one character.
    """
    source, rate, copy, key = (unused_name(docs, n) for n in ("mixed_source", "rate", "copy", "shuffle_key"))
    rates = repetition_rates(docs, weights, total).toDF(source, rate)

    @F.pandas_udf("long")
    def count(numbers: pd.Series, means: pd.Series) -> pd.Series:
        return pd.Series(inverse_poisson(numbers.to_numpy(), means.to_numpy()))

    identity = F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")))
    number = F.shiftrightunsigned(identity, 11) / F.lit(float(1 << 53))
    copies = docs.join(F.broadcast(rates), docs["source"].cast("string").eqNullSafe(F.col(source))).withColumn(
        copy, count(number, F.col(rate))).where(F.col(copy) > 0).withColumn(
        copy, F.explode(F.sequence(F.lit(1).cast("long"), F.col(copy)))).withColumn(
        key, F.xxhash64(F.lit(seed + 1), identity, copy))
    kept = [F.col(f"`{c}`") for c in docs.columns]
    return copies.repartition(F.col(key)).sortWithinPartitions(key).select(
        *kept, *([F.col(copy).alias(copy_column)] if copy_column else []))


def mixed_documents(spark, folder: str) -> DataFrame:
    """The training mixture of all documents, small sources raised."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"), copy_column="copy")
