"""Positions of rows within their group, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 5_000


def rank_within(
    df: DataFrame, key: str, order: Sequence[str], name: str = "rank", block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add ``name``, the 0-based position of each row among the rows with its ``key``.

    ``key`` holds no nulls and few distinct values (sources, lengths).  A group is dealt by hash
    of ``order`` into blocks of about ``block_rows`` rows; the positions run block by block and by
    ``order`` inside a block.  ``df`` is read three times, so pass a stored or cheap one.
    """
    blocks = df.groupBy(key).agg(F.ceil(F.count("*") / block_rows).alias("_blocks"))
    # A row per key fits every executor, and keeps the rows of a large group from being dealt by key.
    dealt = df.join(F.broadcast(blocks), key).withColumn("_block", F.pmod(F.xxhash64(*order), "_blocks")).drop("_blocks")
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(key, "_block").agg(F.count("*").alias("_rows"))
        .select(key, "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy(key, "_block").orderBy(*order)) - 1
    return (
        dealt.withColumn("_inside", inside).join(starts, [key, "_block"])
        .withColumn(name, F.col("_start") + F.col("_inside")).drop("_block", "_start", "_inside")
    )
