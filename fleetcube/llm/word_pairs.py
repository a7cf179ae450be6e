"""A modified Kneser-Ney model of word pairs, counted over a whole corpus, and texts scored by it.

Each pair is a 32-bit hash of two word numbers. The model is a table of parts,
each a range of hashes as one sorted array with its counts. It grows with the
corpus and never lies in one place: texts send the pairs they hold to the
parts, are scored there by search in the sorted arrays, and get back a sum for each
part. A fixed number of the most common pairs, kept as one more such array, is known to all
tasks and need not be sent. Words outside the vocabulary are told apart by their length.

A text's own pairs do not speak for it: they are taken off the counts before it
is scored, so words in an order that no other text has score badly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from .batches import runs
from .storage import stored
from .words import TextBlock, hash_spans, text_blocks, word_spans

VOCABULARY = 65_000
WORDS = 1 << 16  # numbers of words: the vocabulary, then unknown words by length
PART_WORDS = 4_000_000  # words of the corpus for each part of the model
COMMON = 250_000  # pairs that all tasks know
HELD = 4_000_000  # distinct hashes that a task holds before it sends their counts on
# Multiplying by an odd number scrambles 32-bit values one to one.
SCRAMBLE, RESTORE = np.uint32(0x9E3779B1), np.uint32(pow(0x9E3779B1, -1, 1 << 32))
STATS = ["total", "one", "two", "three", "four", "more", "before"]


@dataclass(frozen=True)
class PairModel:
    words: np.ndarray  # sorted hashes of the vocabulary
    parts: int
    table: DataFrame  # part, keys, counts, total
    stats: np.ndarray  # STATS, word number
    common: tuple[np.ndarray, np.ndarray]  # keys and counts of the most common pairs
    copies: dict[int, int]  # parts asked for so often that several tasks answer


def packed(values: np.ndarray) -> bytes:
    """Rising 32-bit values as their steps, byte by byte: the high bytes are nearly all zero and compress to nothing."""
    return np.diff(values.astype(np.uint32), prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(raw: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, -1).T).view(np.uint32).reshape(-1)
    return np.cumsum(steps, dtype=np.uint32)


def _added(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    if not keys:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def _sums(found):
    """Join the (keys, counts) of blocks until ``HELD`` keys are held, so that a task sends most keys once."""
    keys, counts, held = [], [], 0
    for k, n in found:
        keys.append(k)
        counts.append(n)
        held += len(k)
        if held > 2 * HELD:
            k, n = _added(keys, counts)
            keys, counts, held = [k], [n], len(k)
            if held > HELD:
                yield k, n
                keys, counts, held = [], [], 0
    if held:
        yield _added(keys, counts)


def _texts(batches):
    for batch in batches:
        yield from text_blocks(batch.column(0), lower=True)


def _hashes(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, owner = word_spans(block)
    return hash_spans(block.data, starts, ends).view(np.int64), ends - starts, owner


def _pairs(block: TextBlock, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word pairs of each document, and the documents' places in the block."""
    hashes, lengths, owner = _hashes(block)
    number = len(words) + np.minimum(lengths, 255)
    if len(words):
        at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        number = np.where(words[at] == hashes, at, number)
    number = number.astype(np.uint32)
    inside = owner[1:] == owner[:-1]
    return ((number[:-1] << np.uint32(16) | number[1:]) * SCRAMBLE)[inside], owner[1:][inside]


def _cuts(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each part begins in sorted keys, and the end."""
    return np.searchsorted(keys, [(k << 32) // parts for k in range(parts)] + [1 << 32])


def learn(texts: DataFrame) -> PairModel:
    """Count the word pairs of the only column of ``texts`` over all its rows."""
    def words_counted(batches):
        for keys, counts in _sums(np.unique(_hashes(block)[0], return_counts=True) for block in _texts(batches)):
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["word", "n"])

    counted = texts.mapInArrow(words_counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # One total for all words, and the most common ones: a fixed number, however large the corpus is.
    seen = Observation()
    common = counted.observe(seen, F.sum("n").alias("n_words")).orderBy(F.desc("n"), "word").limit(VOCABULARY)
    words = np.sort(common.toArrow()["word"].to_numpy())
    parts = max(1, -(-(seen.get["n_words"] or 0) // PART_WORDS))

    def rows(keys, counts):
        cuts = _cuts(keys, parts)
        for part in np.flatnonzero(np.diff(cuts)).tolist():
            own = slice(cuts[part], cuts[part + 1])
            yield pa.RecordBatch.from_pylist([{
                "part": part, "keys": packed(keys[own]), "counts": packed(np.cumsum(counts[own])),
                "total": int(counts[own].sum())}], schema)

    schema = pa.schema({"part": pa.int32(), "keys": pa.binary(), "counts": pa.binary(), "total": pa.int64()})
    fields = "part int, keys binary, counts binary, total long"

    def pairs_counted(batches):
        for keys, counts in _sums(np.unique(_pairs(block, words)[0], return_counts=True) for block in _texts(batches)):
            yield from rows(keys, counts)

    def joined(batches):
        for table in runs(batches, ["part"]):
            yield from rows(*_added([unpacked(k) for k in table["keys"].to_pylist()],
                                    [_counts(c) for c in table["counts"].to_pylist()]))

    table = stored(texts.mapInArrow(pairs_counted, fields).repartition("part").sortWithinPartitions("part")
                   .mapInArrow(joined, fields), "word-pairs")
    large = table.where(F.col("total") > 2 * PART_WORDS).select("part", "total").collect()
    return PairModel(words, parts, table, _statistics(table), _most_common(table), {r.part: -(-r.total // PART_WORDS) for r in large})


def _counts(raw: bytes) -> np.ndarray:
    return np.diff(unpacked(raw), prepend=np.uint32(0)).astype(np.int64)


def _most_common(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    def largest(batches):
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for own, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                keys, counts = np.concatenate([keys, unpacked(own)]), np.concatenate([counts, _counts(n)])
                top = np.argsort(-counts, kind="stable")[:COMMON]
                keys, counts = keys[top], counts[top]
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])

    found = (table.select("keys", "counts").mapInArrow(largest, "key long, n long")
             .orderBy(F.desc("n"), "key").limit(COMMON).toArrow().sort_by("key"))
    return found["key"].to_numpy().astype(np.uint32), found["n"].to_numpy()


def _statistics(table: DataFrame) -> np.ndarray:
    """For each word: how often and in how many pairs it comes first, by their counts, and in how many it comes second."""
    def summed(batches):
        sums = np.zeros((len(STATS), WORDS), np.int64)
        for batch in batches:
            for keys, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                codes, n = unpacked(keys) * RESTORE, _counts(counts)
                first = codes >> np.uint32(16)
                sums[0] += np.bincount(first, n, WORDS).astype(np.int64)
                for k, own in enumerate([n == 1, n == 2, n == 3, n == 4, n >= 3], 1):
                    sums[k] += np.bincount(first[own], minlength=WORDS)
                sums[6] += np.bincount(codes & np.uint32(0xFFFF), minlength=WORDS)
        seen = np.flatnonzero(sums.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(s[seen]) for s in sums)], ["word", *STATS])

    found = (table.select("keys", "counts").mapInArrow(summed, ", ".join(f"{c} long" for c in ["word", *STATS]))
             .groupBy("word").agg(*(F.sum(c).alias(c) for c in STATS)).toArrow())
    stats = np.zeros((len(STATS), WORDS))
    stats[:, found["word"].to_numpy()] = [found[c].to_numpy() for c in STATS]
    return stats


def discounts(n: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes off counts of 0, 1, 2 and more, from how many pairs occur 1 to 4 times."""
    n = np.maximum(n, 1)
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3))])


def log_probabilities(keys: np.ndarray, counts: np.ndarray, own: np.ndarray, stats: np.ndarray) -> np.ndarray:
    """Log probability of each pair's second word after the first, without the ``own`` occurrences among ``counts``."""
    total, one, two, three, four, more, before = stats
    codes = keys * RESTORE
    first, second = codes >> np.uint32(16), codes & np.uint32(0xFFFF)
    off = discounts(np.array([one.sum(), two.sum(), three.sum(), four.sum()]))
    left = counts - own
    # In how many other pairs the word comes second, so that a new pair is likelier to end in a word that many precede.
    follows = (before[second] - (left == 0) + 0.5) / (before.sum() + 0.5 * WORDS)
    spared = off[1] * one[first] + off[2] * two[first] + off[3] * more[first]
    others = total[first] - own
    backed = (left - off[np.minimum(left, 3)] + spared * follows) / np.maximum(others + off[1] * (left == 0), 1)
    return np.log(np.where(others > 0, np.minimum(backed, 1), follows))


def score(docs: DataFrame, model: PairModel, describe, fields: str) -> DataFrame:
    """What ``describe`` tells of every row of ``docs``, with ``n_pairs`` and the sum of their ``logs``.

    ``docs`` has the texts first. ``describe`` takes its Arrow batch and returns one with a row for each of its
    rows and the columns ``fields``. ``docs`` must give the same rows in the same order when a task runs again.
    """
    known = docs.sparkSession.sparkContext.broadcast((model.words, model.stats, model.copies, model.common))
    parts = model.parts
    names = ["part", "copy", "kind", "block", "keys", "owners", "counts"]
    row = "part int, copy int, kind int, block long, keys binary, owners binary, counts binary"
    kinds = [pa.int32()] * 3 + [pa.int64()] + [pa.binary()] * 3

    def table(rows, names, kinds):
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def asked(batches):
        words, stats, copies, (common, common_counts) = known.value
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            told = describe(batch)
            for block in text_blocks(batch.column(0), lower=True):
                keys, owner = _pairs(block, words)
                n_pairs = np.bincount(owner, minlength=len(block))
                both, counts = np.unique(keys.astype(np.uint64) << np.uint64(32) | owner.astype(np.uint64),
                                         return_counts=True)
                keys, owner = (both >> np.uint64(32)).astype(np.uint32), both.astype(np.uint32)
                logs = np.zeros(len(block))
                if len(common):
                    at = np.minimum(np.searchsorted(common, keys), len(common) - 1)
                    told_here = common[at] == keys
                    # Added, as sums of no pairs would be whole numbers.
                    logs += np.bincount(owner[told_here], counts[told_here] * log_probabilities(
                        keys[told_here], common_counts[at[told_here]], counts[told_here], stats), len(block))
                    keys, owner, counts = keys[~told_here], owner[~told_here], counts[~told_here]
                sink = pa.BufferOutputStream()
                own = told.slice(block.first, len(block)).append_column("n_pairs", pa.array(n_pairs))
                own = own.append_column("logs", pa.array(logs))
                with pa.ipc.new_stream(sink, own.schema) as out:
                    out.write_batch(own)
                yield table([(number % parts, 0, 1, number, sink.getvalue().to_pybytes(), None, None)], names, kinds)
                cuts = _cuts(keys, parts)
                rows = []
                for part in np.flatnonzero(np.diff(cuts)).tolist():
                    own = slice(cuts[part], cuts[part + 1])
                    rows.append((part, number % copies.get(part, 1), 2, number, packed(keys[own]),
                                 owner[own].astype(np.uint16 if len(block) <= 1 << 16 else np.uint32).tobytes(),
                                 counts[own].astype(np.uint16 if counts.max() < 1 << 16 else np.uint32).tobytes()))
                if rows:
                    yield table(rows, names, kinds)
                number += 1

    def answered(batches):
        stats = known.value[1]
        keys = counts = None
        for batch in batches:
            for _, _, kind, block, sent, owners, own in zip(*(c.to_pylist() for c in batch.columns)):
                if kind == 0:
                    keys, counts = unpacked(sent), _counts(own)
                elif kind == 1:
                    yield table([(block, 0, None, sent)], ["block", "kind", "owners", "sent"],
                                [pa.int64(), pa.int32(), pa.binary(), pa.binary()])
                else:
                    asked = unpacked(sent)
                    owners, own = (np.frombuffer(x, f"<u{len(x) // len(asked)}").astype(np.int64) for x in (owners, own))
                    logs = np.bincount(owners, own * log_probabilities(
                        asked, counts[np.searchsorted(keys, asked)], own, stats))
                    seen = np.flatnonzero(logs)
                    yield table([(block, 1, packed(seen), logs[seen].astype(np.float32).tobytes())],
                                ["block", "kind", "owners", "sent"], [pa.int64(), pa.int32(), pa.binary(), pa.binary()])

    def gathered(batches):
        for answers in runs(batches, ["block"]):
            head, *sums = zip(answers["owners"].to_pylist(), answers["sent"].to_pylist())
            told = pa.ipc.open_stream(head[1]).read_next_batch()
            logs = told["logs"].to_numpy().copy()
            for owners, sent in sums:
                logs[unpacked(owners)] += np.frombuffer(sent, np.float32)
            yield told.set_column(told.num_columns - 1, "logs", pa.array(logs))

    copies = F.lit(1)
    for part, n in model.copies.items():
        copies = F.when(F.col("part") == part, n).otherwise(copies)
    arrays = model.table.select("part", F.explode(F.sequence(F.lit(0), copies - 1)).alias("copy"), F.lit(0).alias("kind"),
                                F.lit(0).cast("long").alias("block"), "keys", F.lit(None).cast("binary").alias("owners"),
                                "counts")
    return (docs.mapInArrow(asked, row).unionByName(arrays)
            .repartition("part", "copy").sortWithinPartitions("part", "copy", "kind")
            .mapInArrow(answered, "block long, kind int, owners binary, sent binary")
            .repartition("block").sortWithinPartitions("block", "kind")
            .mapInArrow(gathered, f"{fields}, n_pairs long, logs double"))
