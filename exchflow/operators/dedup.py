"""De-duplication of stored copies and latest-row selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key when rows with equal keys are stored copies.

    Runs as an aggregate with map-side combine, so a key stored many
    times collapses before the shuffle instead of landing in one task.
    """
    return df.dropDuplicates(list(keys))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Uses ``max_by`` over a struct, a partial aggregate, rather than a
    ``row_number`` window, so a hot key is reduced map-side.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct(*order)).alias("__row")
    )
    return picked.select(*keys, *[F.col("__row")[c].alias(c) for c in others])
