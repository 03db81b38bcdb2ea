"""Ordered-series operators over per-entity windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_series(
    df: DataFrame, partition: Sequence[str], order: str, columns: dict[str, str]
) -> DataFrame:
    """Add the previous row's values (``{new_name: source_col}``) per partition by ``order``."""
    w = Window.partitionBy(*partition).orderBy(order)
    return df.withColumns({new: F.lag(src).over(w) for new, src in columns.items()})


def islands(
    df: DataFrame, partition: Sequence[str], order: str, flag: Column
) -> DataFrame:
    """Label maximal runs of consecutive rows (by ``order``) where ``flag`` is true.

    Adds ``__island``: rows of one run share a value; rows outside runs get
    null.  The run id is the row's position minus its position among flagged
    rows (gaps and islands), computed with two running counts.
    """
    w = Window.partitionBy(*partition).orderBy(order)
    flagged = F.coalesce(flag, F.lit(False))
    pos = F.row_number().over(w)
    run_pos = F.sum(F.when(flagged, 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn("__flag", flagged).withColumn(
        "__island", F.when(F.col("__flag"), pos - run_pos)
    ).drop("__flag")
