"""Reading existing warehouse dimensions over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_dimension(
    spark: SparkSession,
    url: str,
    table: str,
    key_col: str,
    id_col: str = "id",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A dimension table as ``(natural_key, id)``, one id per key (the greatest).

    Only the two columns are fetched (the projection reaches the database);
    keeping one id per key means a join on the natural key can never fan out.
    """
    rows = spark.read.jdbc(url, table, properties=properties or {}).select(
        F.col(key_col).alias("natural_key"), F.col(id_col).alias("id")
    )
    return rows.groupBy("natural_key").agg(F.max("id").alias("id"))
