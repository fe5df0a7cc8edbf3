"""Token ids of a corpus as ORC files that readers can split and prune.

Documents lie in ascending id order over the files. ORC stores the ids with its
integer run-length encoding, splits each file into stripes that separate tasks
read, and keeps row indexes and a Bloom filter on the document id, so that a
lookup of some documents skips the stripes without them.

Each row also has its place within its file; the number of ids in earlier files
comes from one total per file, so no task needs more than its own rows.

Defined cases: a null or empty text has the end id alone. A null document id
sorts first. Repeated rows are separate documents, in no particular order among
themselves. An empty table gives a folder that reads back empty. Other columns
are not stored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenure.llm.shingles import blocks
from tenure.llm.tables import new_path, read
from tenure.llm.tokens import Encoder, tokenizer_file
from tenure.session import ship_package

SCHEMA = "doc_id long, file int, file_start long, n_tokens long, ids array<int>"
END_ID = 0


def _encode(path: str, end_id: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, total = Encoder.of(path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in blocks(batch, "text"):
                ids, starts = encoder.encode(part.column("text"), end_id)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(np.full(part.num_rows, file, np.int32)),
                        pa.array(starts[:-1] + total),
                        pa.array(np.diff(starts)),
                        pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids)),
                    ],
                    ["doc_id", "file", "file_start", "n_tokens", "ids"],
                )
                total += int(starts[-1])

    return rows


def write_token_file(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode ``docs`` into the new folder ``path``."""
    ship_package(docs.sparkSession)
    (
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(_encode(tokenizer, end_id), SCHEMA)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    rows = spark.read.schema(SCHEMA).orc(path)
    # one row per file
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(offsets), "file").select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "ids"
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        ids = np.asarray(lists.flatten()).astype("<u4")
        ends = np.asarray(lists.offsets) - lists.offsets[0].as_py()
        sums = [zlib.crc32(ids[i:j]) for i, j in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"],
        )


def token_file_digest(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token file of all documents, read it back and sum up each document's ids."""
    path = new_path(spark, "tokens")
    write_token_file(read(spark, folder, "documents"), path, tokenizer_file(tokenizer))
    return read_token_file(spark, path).mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
