"""Merge the many small files that streams leave behind.

A stream adds at least one file per micro-batch and partition, and every later
batch lists them all.  ``merge_stream_tables`` writes the tables anew with few,
sorted files, and the stream goes on from there with the same checkpoint.
"""

from __future__ import annotations

import dataclasses
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from exchflow.sinks import partitioned_writer
from exchflow.streaming.ingest import BATCH_COLUMN, MONTH_COLUMN, IngestRun

# Stands for all merged batches; below every id that a stream gives.
MERGED_BATCH = -1
# Columns that name a row's source file and its place there, as far as a table has them.
ROW_ORDER = (MONTH_COLUMN, "path", "archive", "doc_id", "line_no", "row_no")


def merge_stream_tables(spark: SparkSession, run: IngestRun, target_dir: str) -> IngestRun:
    """Write every table below ``run.sink_dir`` to ``target_dir`` with few files; returns the run to go on with.

    Call it while the stream is stopped.  The newest batch of each table stays
    apart: if it was written but not yet committed, the stream repeats it and
    replaces it as usual.  All older batches become one.  The old tables are only
    read, so after a failure the merge can be repeated into another folder, and
    whoever owns the old folder may delete it once the stream runs on the new one.
    ``target_dir`` must not hold these tables yet.  Tables without rows are left out.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(run.sink_dir)
    for status in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            _merge_table(spark, f"{run.sink_dir}/{name}", f"{target_dir}/{name}")
    return dataclasses.replace(run, sink_dir=target_dir)


def _merge_table(spark: SparkSession, table: str, target: str) -> None:
    try:
        found = spark.read.parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # no batch has brought a row yet
            raise
        return
    partitions = _partition_columns(found, table)
    # Partition values are copied as text, so a code such as 001 keeps its zeros.
    schema = StructType([
        StructField(f.name, StringType()) if f.name in partitions and f.name != BATCH_COLUMN else f for f in found.schema
    ])
    rows = spark.read.schema(schema).parquet(table)
    if BATCH_COLUMN in partitions:
        newest = rows.agg(F.max(BATCH_COLUMN)).first()[0]
        rows = rows.withColumn(BATCH_COLUMN, F.when(F.col(BATCH_COLUMN) == newest, newest).otherwise(MERGED_BATCH))
    order = [*partitions, *(c for c in ROW_ORDER if c in rows.columns and c not in partitions)]
    if order:
        rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned_writer(rows, partitions, "error").parquet(target)


def _partition_columns(df: DataFrame, table: str) -> list[str]:
    """The columns that ``table`` is partitioned by, read off the path of one of its files."""
    first = df.select("_metadata.file_path").first()
    below = first[0].rsplit(f"/{table.rstrip('/').rsplit('/', 1)[-1]}/", 1)[-1] if first else ""
    return re.findall(r"([^/=]+)=[^/]*/", below)
