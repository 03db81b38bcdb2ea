"""Surrogate keys: keep stored ids, number new natural keys deterministically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_new_keys(
    candidates: DataFrame,
    stored: DataFrame,
    key_cols: Sequence[str],
    id_col: str,
) -> DataFrame:
    """Ids for the distinct ``key_cols`` tuples of ``candidates`` missing from ``stored``.

    New tuples get ``max(stored id) + rank`` in ascending key order.  Only the
    new tuples meet in the numbering window, which is bounded by the
    dimension's domain (client types x market types x sectors), not by the
    number of fact rows.
    """
    keys = list(key_cols)
    new = candidates.select(*keys).dropna().distinct().join(
        stored.select(*keys), on=keys, how="left_anti"
    )
    top = stored.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("__top"))
    ranked = new.withColumn("__rank", F.row_number().over(Window.orderBy(*keys)))
    return ranked.crossJoin(top).select(
        *keys, (F.col("__top") + F.col("__rank")).cast("bigint").alias(id_col)
    )
