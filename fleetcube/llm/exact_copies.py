"""Exact deduplication by comparing complete texts, with Grace hashing.

Texts are equal when they are identical without ASCII white space. Each input
task first folds its own copies, so that a text copied millions of times leaves
a task once. The distinct texts then meet by hash. A task that gets more texts
than fit its memory splits them into spill files by further bits of their
digest, again and again, until each file's distinct texts fit one hash table.
The tables are Python dictionaries: open addressing, with the complete text as
key, so no digest is ever taken for the text itself.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import keep_rows, stored

WHITE_SPACE = b" \t\n\v\f\r"
TABLE_BYTES = 64_000_000
FANOUT = 16


def _better(a: tuple, b: tuple) -> bool:
    """Whether row ``a`` stays rather than ``b``: (code points, doc_id, row number)."""
    return (-a[0], a[1] is None, a[1] or 0, a[2]) < (-b[0], b[1] is None, b[1] or 0, b[2])


class _Texts:
    """A hash table of distinct texts with, for each, its rows' count, best row and attached keys."""

    def __init__(self):
        self.held: dict[bytes, list] = {}
        self.bytes = 0

    def add(self, text: bytes, n: int, best: tuple) -> list:
        entry = self.held.get(text)
        if entry is None:
            entry = self.held[text] = [0, best, []]
            self.bytes += len(text) + 200
        entry[0] += n
        if _better(best, entry[1]):
            entry[1] = best
        return entry


def _fold(batches, table_bytes: int) -> Iterator[pa.RecordBatch]:
    """Each row with the key of its text within this task, and each such text once.

    Before the table outgrows its memory it is emptied; a text may then get a second key.
    """
    table = _Texts()
    for batch in batches:
        rows, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        points = pc.fill_null(pc.utf8_length(batch.column(2)), 0).to_pylist()
        texts = batch.column(2).fill_null("").cast(pa.binary())
        keys = []
        for row, doc_id, n, text in zip(rows, ids, points, texts):
            entry = table.add(text.as_py().translate(None, WHITE_SPACE), 1, (n, doc_id, row))
            if not entry[2]:
                entry[2].append(row)
            keys.append(entry[2][0])
        yield _folded(keys, [1] * len(rows), points, ids, rows, [None] * len(rows))
        if table.bytes > table_bytes:
            yield from _texts_of(table)
            table = _Texts()
    yield from _texts_of(table)


def _texts_of(table: _Texts, step: int = 2000) -> Iterator[pa.RecordBatch]:
    entries = list(table.held.items())
    for k in range(0, len(entries), step):
        part = entries[k:k + step]
        yield _folded([e[2][0] for _, e in part], [e[0] for _, e in part],
                      *([e[1][j] for _, e in part] for j in range(3)), [t for t, _ in part])


def _folded(keys, counts, points, ids, rows, texts) -> pa.RecordBatch:
    columns = [*(pa.array(c, pa.int64()) for c in (keys, counts, points, ids, rows)), pa.array(texts, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["key", "n", "points", "doc_id", "row", "content"])


def distinct_texts(records: Iterator[tuple], table_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[tuple]:
    """Group ``(content, keys, n, best row)`` by content, with all keys, the sum of n and the best row of each.

    When the distinct contents exceed ``table_bytes``, they and all later
    records go to ``FANOUT`` spill files by a digit of their digest, and each
    file is grouped by itself. Copies never make a table larger.
    """
    table, files = _Texts(), None
    with tempfile.TemporaryDirectory() as folder:
        for content, keys, n, best in records:
            if files is None:
                table.add(content, n, best)[2].extend(keys)
                if table.bytes > table_bytes and len(table.held) > 1:
                    files = [open(f"{folder}/{k}", "wb") for k in range(FANOUT)]
                    for text, (rows, first, held) in table.held.items():
                        pickle.dump((text, held, rows, first), files[_digit(text, level)])
                    table = _Texts()
            else:
                pickle.dump((content, keys, n, best), files[_digit(content, level)])
        if files is None:
            for content, (n, best, keys) in table.held.items():
                yield content, keys, n, best
            return
        for file in files:
            file.close()
        for k in range(FANOUT):
            yield from distinct_texts(_spilled(f"{folder}/{k}"), table_bytes, level + 1)


def _digit(content: bytes, level: int) -> int:
    return hashlib.blake2b(content, salt=level.to_bytes(8, "little"), digest_size=1).digest()[0] % FANOUT


def _spilled(path: str) -> Iterator[tuple]:
    with open(path, "rb") as file:
        while True:
            try:
                yield pickle.load(file)
            except EOFError:
                return


def copy_groups(docs: DataFrame, table_bytes: int = TABLE_BYTES, row: str | None = None) -> DataFrame:
    """Which rows have equal texts, and which row of each group stays.

    Returns ``(row, doc_id, keep_id, group_size, kept, text_sha256)`` for every
    row of ``docs``. The text with the most code points stays, then the smallest
    doc_id, then the first of repeated rows. Null counts as empty text and a null
    doc_id as the largest. Rows are numbered by the column that ``row`` names, or
    anew without one. Other columns are not read.
    """
    rows = docs.select(F.col(row) if row else F.monotonically_increasing_id(), F.col("doc_id").cast("long"),
                       F.col("text").cast("string"))
    folded = stored(rows.mapInArrow(lambda b: _fold(b, table_bytes),
                                    "key long, n long, points long, doc_id long, row long, content binary"), "folded")

    def grouped(batches):
        records = ((content, [key], n, (points, doc_id, row)) for batch in batches
                   for key, n, points, doc_id, row, content in zip(*(c.to_pylist() for c in batch.columns)))
        out = []
        for content, keys, n, best in distinct_texts(records, table_bytes):
            digest = hashlib.sha256(content).hexdigest()
            out.extend((key, best[1], best[2], n, digest) for key in keys)
            if len(out) > 10_000:
                yield _groups(out)
                out = []
        if out:
            yield _groups(out)

    groups = (folded.where("content is not null").repartition(F.xxhash64("content"))
              .select("key", "n", "points", "doc_id", "row", "content")
              .mapInArrow(grouped, "key long, keep_id long, keep_row long, group_size long, text_sha256 string"))
    return (folded.where("content is null").select("key", "row", "doc_id").join(groups, "key")
            .select("row", "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
                    "text_sha256"))


def _groups(out: list[tuple]) -> pa.RecordBatch:
    *numbers, digests = zip(*out)
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in numbers), pa.array(digests, pa.string())],
                                      ["key", "keep_id", "keep_row", "group_size", "text_sha256"])


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, and every column as it was.

    ``docs`` must be a written table.
    """
    return keep_rows(docs, lambda numbered, row: copy_groups(numbered, row=row))


def exact_copies(spark, folder: str) -> DataFrame:
    """For every document, the one that stays of all with an equal text."""
    return copy_groups(spark.read.parquet(f"{folder}/documents.parquet")).drop("row")
