"""A token-id corpus as Parquet: one row per document, in id order, with global token positions.

Ids are a list column in version-2 pages: dictionary-encoded while a column chunk has few different
ids, delta-encoded otherwise.  Row groups and pages are kept small and carry min-max indexes, and
rows are sorted by id, so a reader fetches a range of documents, or only their lengths and
positions, without touching the other ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exchflow.llm.tokens import tokenizer, vocabulary_path
from exchflow.session import read_table, work_folder

END_ID = 2
SHARD_BYTES = 64 << 20  # text that one file holds, about
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "compression": "zstd",
}
STORE_SCHEMA = "doc_id long, ids array<int>, n_tokens long, shard int, shard_start long"


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """Little-endian 32-bit ids of several texts as one Arrow list column."""
    ends = np.cumsum([0, *(len(x) // 4 for x in encoded)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), dtype="<i4")))


def write_tokens(docs: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = END_ID) -> None:
    """Encode every whole text of ``docs`` (doc_id, text), append ``end_id`` and store the ids in ``folder``.

    Files follow each other in ascending doc_id; null ids come first and a null text has only the
    end id.  ``shard_start`` counts the ids before a document in its own file, so global positions
    need only the files' totals.  Other columns are ignored.
    """
    path = vocabulary or vocabulary_path()
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            encoded = [ids + end for ids in tokenizer(path).encode(batch.column(1))]
            counts = np.array([len(ids) // 4 for ids in encoded], dtype=np.int64)
            starts = start + np.cumsum(counts) - counts
            start += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), id_lists(encoded), pa.array(counts), pa.array(np.full(len(counts), shard, np.int32)), pa.array(starts)],
                ["doc_id", "ids", "n_tokens", "shard", "shard_start"],
            )

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // SHARD_BYTES)
    ordered = source.repartitionByRange(tasks, F.col("doc_id").asc_nulls_first()).sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, STORE_SCHEMA).write.options(**LAYOUT).parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents with ``start``, the number of ids before each in the whole corpus."""
    stored = spark.read.schema(STORE_SCHEMA).parquet(folder)
    totals = stored.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    # One row per file: the running total over them is small however many documents there are.
    before = totals.select("shard", F.expr(
        "coalesce(sum(shard_tokens) over (order by shard rows between unbounded preceding and 1 preceding), 0)"
    ).alias("before"))
    return stored.join(F.broadcast(before), "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids"
    )


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            values = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), dtype="<i4")).cast("B")
            ends = lists.offsets.to_numpy().astype(np.int64) * 4
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the ``documents`` table as token ids, read it back and return each document's place and checksum."""
    folder = work_folder(spark, "tokens")
    write_tokens(read_table(spark, root, "documents"), folder)
    return with_checksum(read_tokens(spark, folder))
