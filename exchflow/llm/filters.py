"""Keep or drop whole rows by their text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


SLICE_ROWS = 500


def send_few_rows(spark: SparkSession) -> None:
    """Let this session hand rows to Python workers in small batches from now on.

    A batch is held by the JVM and by the worker, for every task at once.  With whole texts, Spark's
    default of 10,000 rows takes a good part of an executor's memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", SLICE_ROWS)


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is made of them takes little memory at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def keep_texts(docs: DataFrame, accept: Callable[[str | None], bool], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose whole text ``accept`` takes, with all their columns."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array([accept(text.as_py()) for text in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
