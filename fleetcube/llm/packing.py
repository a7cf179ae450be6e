"""Packing of documents into training sequences of fixed length, as a cutting-stock problem.

Token counts form a histogram of bounded size. Column generation solves the
linear program of how often to use which pattern of lengths: its prices go to a
knapsack dynamic program, which finds the pattern that would save most, until
none saves any. Whole uses of each pattern are then handed to the documents by
their rank within their length class; what rounding leaves is packed first fit.
Spark counts, ranks and places the documents; only the histogram and the
patterns pass through the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .tokens import text_encoder, tokenizer_file

UNIT = 16  # tokens a length class spans
GAP = 1e-3  # the linear program ends within this share of its lower bound


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of ``sizes`` that fits ``capacity``, by dynamic programming."""
    order = np.argsort(sizes)
    small, worth = sizes[order], prices[order]
    fits = np.searchsorted(small, np.arange(capacity + 1), "right")
    value, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if fits[room]:
            gains = value[room - small[:fits[room]]] + worth[:fits[room]]
            k = gains.argmax()
            if gains[k] > value[room]:
                value[room], taken[room] = gains[k], k
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[order[taken[room]]] += 1
            room -= small[taken[room]]
    return float(value[capacity]), pattern


def cutting_stock(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often each is used, so that every size is cut exactly ``demand`` times."""
    sizes, demand = np.asarray(sizes, np.int64), np.asarray(demand, np.int64)
    n = len(sizes)
    patterns = np.diag(capacity // sizes)
    inverse = np.diag(1.0 / np.diag(patterns)) if n else np.zeros((0, 0))
    uses = inverse @ demand if n else np.zeros(0)
    bound = 0.0
    while n:
        prices = np.maximum(inverse.sum(0), 0)
        value, pattern = best_pattern(sizes, prices, capacity)
        bound = max(bound, uses.sum() / max(value, 1.0))
        if value <= 1 + 1e-9 or uses.sum() <= bound * (1 + GAP):
            break
        direction = inverse @ pattern
        rising = direction > 1e-9
        ratio = np.where(rising, uses / np.where(rising, direction, 1), np.inf)
        out = int(ratio.argmin())
        uses = np.maximum(uses - ratio[out] * direction, 0)
        uses[out] = ratio[out]
        inverse[out] /= direction[out]
        direction[out] = 0
        inverse -= np.outer(direction, inverse[out])
        patterns[out] = pattern
    whole = np.floor(uses + 1e-6).astype(np.int64)
    rest = demand - whole @ patterns
    for k in np.flatnonzero(whole):  # rounding up by mistake would cut too many
        while (rest < 0).any() and whole[k] and (patterns[k][rest < 0] > 0).any():
            whole[k] -= 1
            rest += patterns[k]
    extra = _first_fit(sizes, rest, capacity)
    patterns, whole = np.vstack([patterns, extra]), np.concatenate([whole, np.ones(len(extra), np.int64)])
    return patterns[whole > 0], whole[whole > 0]


def _first_fit(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> np.ndarray:
    """Patterns for a few left-over pieces: the largest that still fits comes next."""
    demand, found = demand.copy(), []
    order = np.argsort(-sizes)
    while demand.any():
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for k in order:
            take = min(demand[k], room // sizes[k])
            pattern[k], room = take, room - take * sizes[k]
        demand -= pattern
        found.append(pattern)
    return np.array(found, np.int64).reshape(len(found), len(sizes))


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int) -> DataFrame:
    """Encode each document, close it with ``end_id`` and cut off pieces of ``length`` while more is left.

    Returns ``(row, doc_id, start, length, ids, doc_tokens)``; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                rows = []
                part = batch.slice(k, 500).to_pydict()
                for row, doc_id, text in zip(part["row"], part["doc_id"], part["text"]):
                    ids = encoder.encode(text) + end
                    rows.extend((row, doc_id, at // 4, min(4 * length, len(ids) - at) // 4, ids[at:at + 4 * length],
                                 len(ids) // 4) for at in range(0, len(ids), 4 * length))
                columns = list(zip(*rows)) or [[]] * 6
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if j == 4 else pa.int64()) for j, c in enumerate(columns)],
                    ["row", "doc_id", "start", "length", "ids", "doc_tokens"])

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).mapInArrow(
        cut, "row long, doc_id long, start long, length long, ids binary, doc_tokens long")


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """Place every token of ``docs`` in sequences of at most ``length`` tokens.

    Returns a row for each piece: ``(row, doc_id, start, length, ids, ids_crc32,
    doc_tokens, sequence_id, offset)``. Pieces of one sequence follow each other without gaps.
    Only documents longer than a sequence are cut. A null text is empty and still
    has its end id; repeated rows and null ids are packed like others. Other
    columns are not read.
    """
    pieces = stored(token_pieces(docs, tokenizer, end_id, length), "pieces")
    kind = F.ceil(F.col("length") / UNIT).cast("int")
    histogram = {r["kind"]: r["count"] for r in pieces.groupBy(kind.alias("kind")).count().collect()}
    capacity = length // UNIT
    alone = histogram.pop(capacity, 0)
    kinds = np.array(sorted(histogram), np.int64)
    patterns, uses = cutting_stock(kinds, np.array([histogram[k] for k in kinds.tolist()]), capacity)
    first_sequence = alone + np.concatenate([[0], np.cumsum(uses)])[:-1]
    # For each length class, which ranks go to which pattern: last rank, sequence of the first, pieces a sequence.
    places = {}
    for j, k in enumerate(kinds.tolist()):
        own = np.flatnonzero(patterns[:, j])
        places[k] = (np.cumsum(patterns[own, j] * uses[own]), first_sequence[own], patterns[own, j])
    places[capacity] = (np.array([alone]), np.array([0]), np.array([1]))

    # Ranks within a class, counted by shares of bounded size.
    shares = 1 + sum(histogram.values(), alone) // 200_000
    share = F.pmod(F.xxhash64("row", "start"), F.lit(shares)).cast("int")
    classed = pieces.withColumn("kind", kind).withColumn("share", share)
    earlier = Window.partitionBy("kind").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    bases = classed.groupBy("kind", "share").count().select(
        "kind", "share", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    inside = F.row_number().over(Window.partitionBy("kind", "share").orderBy("row", "start")) - 1
    ranked = (classed.select("row", "start", "length", "kind", "share").withColumn("inside", inside)
              .join(bases, ["kind", "share"]).select("row", "start", "length", "kind",
                                                     (F.col("inside") + F.col("base")).alias("rank")))
    plan = docs.sparkSession.sparkContext.broadcast(places)

    def placed(batches):
        for batch in batches:
            kinds, ranks = batch.column(3).to_numpy(), batch.column(4).to_numpy()
            sequence = np.empty(len(kinds), np.int64)
            for k in np.unique(kinds):
                last, first, each = plan.value[int(k)]
                own = np.flatnonzero(kinds == k)
                at = np.searchsorted(last, ranks[own], "right")
                sequence[own] = first[at] + (ranks[own] - np.concatenate([[0], last])[at]) // each[at]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sequence)],
                                             ["row", "start", "length", "sequence_id"])

    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "row", "start").rowsBetween(
        Window.unboundedPreceding, -1)
    where = (ranked.mapInArrow(placed, "row long, start long, length long, sequence_id long")
             .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("length"))
    # The checksum is taken before the join, so callers that need no ids do not shuffle them.
    return pieces.withColumn("ids_crc32", F.crc32("ids")).join(where, ["row", "start"]).select(
        "row", "doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    return pack(docs, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packed(spark.read.parquet(f"{folder}/documents.parquet"))
