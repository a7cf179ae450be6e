"""Token ids of a corpus as ORC files that are read by stripe and skipped by metadata.

Documents are range-partitioned and sorted by id before they are written, so
each file, stripe and row group covers a narrow range of ids. ORC stores the
integers run-length encoded and keeps, for document ids, row indexes with
smallest and largest values, and Bloom filters: a lookup by id reads only the
row groups that can hold it, and large files are read by several tasks, one
stripe each.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import new_folder, stored
from .tokens import text_encoder, tokenizer_file

ORC_OPTIONS = {
    "orc.create.index": "true", "orc.row.index.stride": "10000", "orc.stripe.size": str(64 << 20),
    "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write ``(doc_id, ids)`` in ascending doc_id order; ``end_id`` closes each document.

    Null text is empty; a null doc_id comes first; repeated rows are all written.
    Columns besides doc_id and text are not read.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encoded(batches):
        encoder = text_encoder(tokenizer)
        for batch in batches:
            # Some hundred documents at a time, as ids take more room than text.
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                ids = [encoder.encode(text) + end for text in part.column(1).to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(offsets), values)], ["doc_id", "ids"])

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encoded, "doc_id long, ids array<int>").write.options(**ORC_OPTIONS).orc(path))


def token_index(spark, path: str) -> DataFrame:
    """Where each document's ids lie in the corpus, read from the files.

    Returns ``(doc_id, start, n_tokens, ids_crc32)``: ``start`` counts the ids of
    all documents before it.
    """
    def summed(batches):
        for batch in batches:
            ids = batch.column(2)
            offsets = ids.offsets.to_numpy()
            values = memoryview(np.ascontiguousarray(ids.values.to_numpy())).cast("B")
            sums = [zlib.crc32(values[4 * i:4 * j]) for i, j in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(offsets).astype(np.int64)),
                 pa.array(sums, pa.int64())], ["file", "doc_id", "n_tokens", "ids_crc32"])

    found = (spark.read.schema("doc_id long, ids array<int>").orc(path)
             .select(F.col("_metadata.file_name").alias("file"), "doc_id", "ids")
             .mapInArrow(summed, "file string, doc_id long, n_tokens long, ids_crc32 long"))
    found = stored(found, "token-index")  # used twice below, while the token files are read once
    files = found.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("size"))
    # One row for each file, and files hold whole ranges of ids.
    earlier = Window.orderBy(F.asc_nulls_first("first")).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    before = Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return found.withColumn("inside", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).join(files, "file").select(
        "doc_id", (F.col("base") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark, folder: str) -> DataFrame:
    """Write the token files of all documents and return their index, read back from the files."""
    path = new_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_file("byte_bpe_50k.json"), 2)
    return token_index(spark, path)
