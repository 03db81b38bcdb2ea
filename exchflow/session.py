"""Session-level helpers: table access and the shared work folder."""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Settings for large clusters: runtime re-planning, skew splitting and input/shuffle sizing.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int) -> SparkSession.Builder:
    """Apply ``CLUSTER_SETTINGS`` and a shuffle partition count to a session builder.

    Size ``shuffle_partitions`` so one partition of the largest shuffle holds
    128-256 MB; AQE coalesces smaller ones at runtime.
    """
    for key, value in CLUSTER_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landing table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path`` with ``schema``; empty while nothing has been stored there.

    The given types also hold for partition columns, so a code such as ``001`` stays text.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is stored at ``path``."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables, lineage cuts and streaming checkpoints.

    ``spark.checkpoint.dir`` if the session sets it, else the context's
    checkpoint folder, else ``checkpoints`` below the session's warehouse,
    which executors and the driver share as well.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    return re.sub(r"^file:/(?!/)", "file:///", folder.rstrip("/"))


def work_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint root for one run of ``label``."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the checkpoint root and read it back.

    Cuts the lineage at a table that every executor can reach, so work behind
    it is neither planned nor computed again when executors are lost.
    """
    path = work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
