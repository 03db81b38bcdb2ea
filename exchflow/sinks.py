"""Writers for the warehouse tables: Parquet by default, JDBC on request."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows per written file, so a large partition becomes several evenly sized files.
MAX_RECORDS_PER_FILE = 5_000_000
AUDIT_USER = 1000


def with_audit(df: DataFrame, as_of: dt.date | None = None, user_id: int = AUDIT_USER) -> DataFrame:
    """Add added/modified date (today unless given) and user columns."""
    date = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return df.withColumns(
        {"added_date": date, "added_by": F.lit(user_id), "modified_date": date, "modified_by": F.lit(user_id)}
    )


def partitioned_writer(df: DataFrame, partition_by: Sequence[str] = (), mode: str = "append"):
    """A Parquet writer for ``df`` partitioned by ``partition_by``.

    Rows are sorted by the partition columns inside each task, so a task
    writes one partition's file at a time instead of keeping a writer open
    for every partition value; files are capped at ``MAX_RECORDS_PER_FILE``.
    """
    ordered = df.sortWithinPartitions(*partition_by) if partition_by else df
    return (
        ordered.write.mode(mode)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*partition_by)
    )


def append_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` to a Parquet table, partitioned as given."""
    partitioned_writer(df, partition_by).parquet(path)


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    columns: Sequence[str],
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    max_connections: int = 8,
) -> None:
    """Append ``df`` to a JDBC table by column name.

    Columns are selected by name, so their order in ``df`` does not matter;
    writes run in at most ``max_connections`` parallel connections, each
    committing per partition.
    """
    (
        df.select(*columns)
        .coalesce(max_connections)
        .write.mode("append")
        .option("batchsize", batch_size)
        .option("numPartitions", max_connections)
        .jdbc(url, table, properties=properties or {})
    )
