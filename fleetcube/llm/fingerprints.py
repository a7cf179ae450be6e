"""Short fingerprints of texts whose agreement tells how many word sequences two texts share.

One-permutation MinHash: each distinct run of five words is hashed once. The top of
the hash names one of 512 bins, and a bin keeps the smallest hash that falls in it.
An empty bin takes over the value of the first filled bin in a random order of its own (optimal
densification), so short texts have all bins too. Of each bin only the lowest bits are
stored. Some of them agree by chance, which the comparison corrects for.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .words import mix, shingle_sets

WORDS = 5
BIN_BITS = 9
BINS = 1 << BIN_BITS
BITS = 4  # stored for each bin; two bins go into a byte
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
BLOCK_CHARS = 4_000_000


@cache
def _donors() -> np.ndarray:
    """A column for each bin: all bins in the order in which it asks them for a value."""
    draw = np.random.default_rng(20_240_229)
    return draw.permuted(np.tile(np.arange(BINS)[:, None], (1, BINS)), axis=0)


def bins_of(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest hash of each bin, a row for each set of hashes; rows of empty sets stay ``EMPTY``."""
    sizes = [len(s) for s in sets]
    hashes = mix(np.concatenate([np.empty(0, np.uint64), *sets]))
    place = np.repeat(np.arange(len(sets)) * BINS, sizes) + (hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    smallest = np.full(len(sets) * BINS, EMPTY)
    np.minimum.at(smallest, place, hashes)
    filled = smallest != EMPTY
    hollow = np.flatnonzero(~filled & np.repeat(np.array(sizes, bool), BINS))
    for order in _donors():
        if not len(hollow):
            break
        donor = hollow - hollow % BINS + order[hollow % BINS]
        given = filled[donor]
        smallest[hollow[given]] = smallest[donor[given]]
        hollow = hollow[~given]
    return smallest.reshape(-1, BINS)


def fingerprints(texts: list[str | None]) -> np.ndarray:
    """A row of bytes for each text. Texts without any word have zeros throughout."""
    found = [np.empty((0, BINS // 2), np.uint8)]
    column, sets = pa.array(texts, pa.large_string()), []
    for own in shingle_sets(column, WORDS):
        sets.append(own)
        if len(sets) == 256:
            found.append(_packed(bins_of(sets)))
            sets = []
    return np.concatenate([*found, _packed(bins_of(sets))])


def _packed(bins: np.ndarray) -> np.ndarray:
    # A value that fills several bins gives each of them other bits, so short texts do not agree by one chance.
    own = mix(bins + np.arange(BINS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    low = np.where(bins == EMPTY, 0, own & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    return low[:, ::2] << 4 | low[:, 1::2]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common word runs of each pair of rows, 0 to 1.

    Bins that differ still agree in their stored bits once in 2**BITS, which is
    taken off. Two texts without words are alike, and unlike every other.
    """
    differ = a ^ b
    agree = ((differ >> 4 == 0).sum(1) + (differ & 15 == 0).sum(1)) / BINS
    by_chance = 1 / (1 << BITS)
    found = np.clip((agree - by_chance) / (1 - by_chance), 0, 1)
    return np.where(a.any(1) == b.any(1), found, 0.0)


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``following``."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
            "near_edited double, near_next double")


def _compared(ids: list, texts: list[str], following: list[str]) -> list[pa.Array]:
    """The columns of ``COMPARED`` for texts and those that follow them."""
    changed = [edited(*pair) for pair in zip(texts, following)]
    # What follows a text is mostly the next one of the list.
    own = fingerprints([*texts, following[-1]])
    other, after = fingerprints(changed), own[1:]
    own = own[:-1]
    return [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed]),
            pa.array([p.tobytes() for p in own], pa.binary()), pa.array([p.tobytes() for p in other], pa.binary()),
            pa.array(likeness(own, other)), pa.array(likeness(own, after))]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited one, and how alike they and the next text's are.

    The next text is that of the row that follows by falling doc_id, then by text; nulls come
    last, and after the last row comes the first. The edited text ends with the start of the next one,
    see ``edited``. Returns the columns of ``COMPARED`` with fingerprints as
    hexadecimal text, empty for texts without words. Null counts as empty text, and a row that stands alone
    follows itself. Repeated rows are all returned. Other columns are not read.

    Texts are shuffled once, by ranges of ids. Only the last text of each range waits for the
    first one of the next.
    """
    names = [c.split()[0] for c in COMPARED.split(", ")]

    def ranges(batches):
        first, ids, texts, size = None, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                first = text if first is None else first
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
                if size > BLOCK_CHARS and len(ids) > 1:
                    yield _batch(_compared(ids[:-1], texts[:-1], texts[1:]))
                    ids, texts, size = ids[-1:], texts[-1:], len(text)
        if len(ids) > 1:
            yield _batch(_compared(ids[:-1], texts[:-1], texts[1:]))
        if ids:
            none = [pa.nulls(1, pa.int64()), pa.nulls(1, pa.string()), *[pa.nulls(1, pa.binary())] * 2,
                    *[pa.nulls(1, pa.float64())] * 2]
            yield _batch([pa.array(ids[-1:], pa.int64()), *none], first, texts[-1])

    def _batch(columns, first=None, last=None):
        edges = [pa.array([text] * len(columns[0]), pa.string()) for text in (first, last)]
        return pa.RecordBatch.from_arrays([*columns, *edges], [*names, "first_text", "last_text"])

    def joined(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays(_compared([row["doc_id"]], [row["last_text"]], [row["next"]]), names)

    order = [F.desc_nulls_last("doc_id"), F.asc("text")]
    found = stored(docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
                   .repartitionByRange(order[0]).sortWithinPartitions(*order)
                   .mapInArrow(ranges, f"{COMPARED}, first_text string, last_text string"), "fingerprints")
    # One row for each range: its first text, and its last one, which is still to be compared.
    edges = found.where("last_text is not null").select("doc_id", "first_text", "last_text")
    place = F.row_number().over(Window.orderBy(F.desc_nulls_last("doc_id")))
    places = edges.select(F.col("doc_id").alias("id"), place.alias("k"), F.count("*").over(Window.partitionBy()).alias("n"))
    numbered = edges.join(places, F.col("doc_id").eqNullSafe(F.col("id")))
    following = numbered.select("k", F.col("first_text").alias("next"))
    last = (numbered.select("doc_id", "last_text", (F.col("k") % F.col("n") + 1).alias("k")).join(following, "k")
            .select("doc_id", "last_text", "next").mapInArrow(joined, COMPARED))
    whole = found.where("last_text is null").select(*names).union(last)
    text = {c: F.when(F.col(c) == F.lit(bytes(BINS // 2)), "").otherwise(F.lower(F.hex(c))).alias(c)
            for c in ("fingerprint", "edited_fingerprint")}
    return whole.select(*(text.get(c, c) for c in names))


def document_fingerprints(spark, folder: str) -> DataFrame:
    """Fingerprints of all documents, each compared with an edited text and with the next document."""
    return compare_with_next(spark.read.parquet(f"{folder}/documents.parquet"))
