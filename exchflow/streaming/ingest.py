"""Streaming ingestion of landing tables into the cleaned tables.

Each stream reads Parquet files of a landing table as they arrive (a file is
atomic, so rows delivered together stay in one micro-batch) and writes with
``foreachBatch``.  Exactly-once comes from two rules:

* every micro-batch writes only its own ``ingest_batch=<id>`` partitions with
  dynamic partition overwrite, so a batch replayed after a failure replaces
  what its first attempt wrote instead of adding to it;
* rows whose key was stored by an earlier batch are dropped with an
  anti-join against the sink, restricted to the partitions the batch touches.

Stopping and restarting from the checkpoint therefore neither loses nor
duplicates rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from exchflow.functions import path_part
from exchflow.functions.dates import parse_iso_date
from exchflow.plans.daily import DAILY_TABLES, content_tables, daily_tables, landed_content, rows_per_file
from exchflow.plans.flows import CLEAN_COLUMNS, clean_flows
from exchflow.plans.landing import ROUTED_CTE, route
from exchflow.plans.quotation import BOARD_MEETINGS_SQL, MACRO_VIEW_SQL, SECTOR_REPORT_SQL, SIX_MONTH_SUMMARY_SQL
from exchflow.plans.sql_fragments import iso_sql
from exchflow.plans.workbooks import INDEX_COMPOSITION_CTE, OPEN_INTEREST_SQL
from exchflow.plans.off_market import DEAL_COLUMNS, OFF_MARKET_CTE, all_trades
from exchflow.plans.summary import SUMMARY_COLUMNS, SUMMARY_CTE, SUMMARY_MEMBER, parse_summary_lines
from exchflow.session import read_stored, read_table, work_folder
from exchflow.sinks import MAX_RECORDS_PER_FILE, partitioned_writer

BATCH_COLUMN = "ingest_batch"
MONTH_COLUMN = "landing_month"


def landing_month(path: F.Column) -> F.Column:
    """``yyyy-MM`` of the landing folder date in a daily path (``XAA/daily/2021-03-05/...``).

    Copies of a line always come from the same file, so clustering a sink by
    this month lets each batch's anti-join read only the months it touches.
    """
    month = F.regexp_extract(path, r"/([0-9]{4}-[0-9]{2})-[0-9]{2}/", 1)
    return F.when(month != "", month).otherwise(F.lit("unknown"))


@dataclass(frozen=True)
class IngestRun:
    """Where a stream reads from and writes to.

    ``source_dir`` holds the landing table's Parquet files; ``file_glob``
    selects them (new files matching it are picked up on the next trigger).
    ``sink_dir`` receives the output tables and ``checkpoint_dir`` the
    stream's offsets and state.
    """

    source_dir: str
    file_glob: str
    sink_dir: str
    checkpoint_dir: str
    max_files_per_trigger: int | None = None


def _source(spark: SparkSession, run: IngestRun, schema: StructType) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", run.file_glob)
    if run.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", run.max_files_per_trigger)
    return reader.parquet(run.source_dir)


def write_batch(
    out: DataFrame,
    table: str,
    batch_id: int,
    keys: Sequence[str],
    partitions: Sequence[str] = (),
    cluster: str | None = None,
) -> None:
    """Write a micro-batch's rows that no earlier batch stored, idempotently.

    ``partitions`` restrict the anti-join to the partitions the batch touches.
    ``cluster`` names a column that copies of a row always share (the landing
    month): files are sorted by it, and stored keys are filtered to the batch's
    few values with a pushed-down ``IN`` list, so Parquet skips the row groups
    of every other value without one directory per value.
    """
    spark = out.sparkSession
    out = out.dropDuplicates(list(keys))
    stored = read_stored(spark, table, StructType(out.schema.fields).add(BATCH_COLUMN, LongType()))
    stored = stored.where(F.col(BATCH_COLUMN) < batch_id)
    if cluster:
        values = [r[0] for r in out.select(cluster).distinct().collect()]
        stored = stored.where(F.col(cluster).isin(values))
    if partitions:
        touched = out.select(*partitions).distinct()
        stored = stored.join(touched, list(partitions), "left_semi")
    out = out.join(stored.select(*keys), list(keys), "left_anti")
    tagged = out.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
    ordered = tagged.sortWithinPartitions(*partitions, *([cluster] if cluster else []))
    (
        ordered.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*partitions, BATCH_COLUMN)
        .parquet(table)
    )


def _run(
    spark: SparkSession,
    run: IngestRun,
    schema: StructType,
    handle: Callable[[DataFrame, int], None],
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    query = (
        prepare(_source(spark, run, schema))
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", run.checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_investor_flows(spark: SparkSession, run: IngestRun, schema: StructType) -> None:
    """Append cleaned flows of newly landed report rows to ``investor_flows`` (by year)."""
    table = f"{run.sink_dir}/investor_flows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(clean_flows(batch), table, batch_id, ["path", "line_no"], ["year"])

    _run(spark, run, schema, handle)


def ingest_market_summary(spark: SparkSession, run: IngestRun, schema: StructType) -> None:
    """Append parsed bars of newly landed archives to ``ready_market`` and ``future_market``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        bars = parse_summary_lines(batch).withColumn(MONTH_COLUMN, landing_month(F.col("archive"))).persist()
        for board, name in (("ready", "ready_market"), ("future", "future_market")):
            write_batch(
                bars.where(F.col("board") == board), f"{run.sink_dir}/{name}", batch_id,
                ["archive", "line_no"], ["exchange_code"], MONTH_COLUMN,
            )
        bars.unpersist()

    _run(spark, run, schema, handle)


def ingest_off_market(spark: SparkSession, run: IngestRun, schema: StructType) -> None:
    """Append both sections of newly landed off-market reports to ``off_market_trades``."""
    table = f"{run.sink_dir}/off_market_trades"

    def handle(batch: DataFrame, batch_id: int) -> None:
        deals = all_trades(batch).withColumn(MONTH_COLUMN, landing_month(F.col("path")))
        write_batch(deals, table, batch_id, ["path", "line_no"], ["exchange_code"], MONTH_COLUMN)

    _run(spark, run, schema, handle)


def ingest_line_counts(spark: SparkSession, run: IngestRun, schema: StructType) -> None:
    """Keep line counts and first arrival per exchange and trade date as archives land.

    ``line_keys`` stores every counted line once and ``line_arrivals`` the first
    arrival of each batch, so an archive counts however late it lands and a
    repeated one changes nothing.  ``line_counts`` is partitioned by the month of
    the trade date; each batch rewrites the months it touches from the two tables.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            path_part(F.col("archive"), 1).alias("exchange_code"),
            parse_iso_date(F.regexp_extract("archive", r"mkt_summary(.*?)\.Z", 1)).alias("trade_date"),
            "archive", "member", "line_no", "line", "landed_at",
        ).withColumn(MONTH_COLUMN, F.coalesce(F.date_format("trade_date", "yyyy-MM"), F.lit("unknown"))).persist()
        counted = rows.where((F.col("member") == SUMMARY_MEMBER) & (F.col("line") != "")).drop("line", "landed_at")
        write_batch(
            counted, f"{run.sink_dir}/line_keys", batch_id, ["archive", "member", "line_no"], ["exchange_code"], MONTH_COLUMN
        )
        arrivals = rows.groupBy("exchange_code", "trade_date", MONTH_COLUMN).agg(F.min("landed_at").alias("first_landed"))
        overwrite_partitions(
            arrivals.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")), f"{run.sink_dir}/line_arrivals", [BATCH_COLUMN]
        )
        months = [r[0] for r in rows.select(MONTH_COLUMN).distinct().collect()]
        arrived = schema["landed_at"].dataType.simpleString()
        overwrite_partitions(line_counts_table(spark, run.sink_dir, months, arrived), f"{run.sink_dir}/line_counts", [MONTH_COLUMN])
        rows.unpersist()

    _run(spark, run, schema, handle)


def overwrite_partitions(df: DataFrame, table: str, partitions: Sequence[str]) -> None:
    """Write ``df``, replacing only the partitions it holds."""
    partitioned_writer(df, partitions, "overwrite").option("partitionOverwriteMode", "dynamic").parquet(table)


def line_counts_table(spark: SparkSession, sink_dir: str, months: Sequence[str], arrived: str) -> DataFrame:
    """Lines, first arrival and delay per exchange and trade date of the given months.

    ``first_landed`` has the type of ``arrived``.
    """
    keys, key_types = ["exchange_code", "trade_date", MONTH_COLUMN], f"exchange_code string, trade_date date, {MONTH_COLUMN} string"
    arrivals = read_stored(spark, f"{sink_dir}/line_arrivals", f"{key_types}, first_landed {arrived}")
    lines = read_stored(spark, f"{sink_dir}/line_keys", key_types)
    out = arrivals.select(*keys, F.lit(0).alias("lines"), "first_landed").unionByName(
        lines.select(*keys, F.lit(1).alias("lines"), F.lit(None).cast(arrived).alias("first_landed"))
    )
    out = out.where(F.col(MONTH_COLUMN).isin(list(months))).groupBy(*keys).agg(
        F.sum("lines").alias("lines"), F.min("first_landed").alias("first_landed")
    )
    return out.withColumn("late_days", F.datediff(F.to_date("first_landed"), F.col("trade_date")))


def _table_run(spark: SparkSession, root: str, name: str, label: str) -> IngestRun:
    """A run over ``<root>/<name>.parquet``, which is one file or a folder of part files."""
    folder = work_folder(spark, label)
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    source, files = (path.toString(), "*.parquet") if status.isDirectory() else (root, path.getName())
    return IngestRun(source, files, f"{folder}/tables", f"{folder}/checkpoint")


def stream_investor_flows(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``flow_report_rows`` into ``investor_flows`` and read the table back."""
    run = _table_run(spark, root, "flow_report_rows", "stream-flows")
    ingest_investor_flows(spark, run, read_table(spark, root, "flow_report_rows").schema)
    return read_stored(spark, f"{run.sink_dir}/investor_flows", clean_flows(read_table(spark, root, "flow_report_rows")).schema).select(*CLEAN_COLUMNS)


def stream_market_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``summary_lines`` into the ready and futures tables and read both back."""
    run = _table_run(spark, root, "summary_lines", "stream-summary")
    ingest_market_summary(spark, run, read_table(spark, root, "summary_lines").schema)
    schema = parse_summary_lines(read_table(spark, root, "summary_lines")).schema
    ready, future = (read_stored(spark, f"{run.sink_dir}/{name}", schema).select(*SUMMARY_COLUMNS) for name in ("ready_market", "future_market"))
    return ready.unionByName(future)


OFF_MARKET_COLUMNS = DEAL_COLUMNS


def stream_off_market_trades(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``off_market_lines`` into one deals table with both sections."""
    run = _table_run(spark, root, "off_market_lines", "stream-off-market")
    ingest_off_market(spark, run, read_table(spark, root, "off_market_lines").schema)
    return read_stored(spark, f"{run.sink_dir}/off_market_trades", all_trades(read_table(spark, root, "off_market_lines")).schema).select(*OFF_MARKET_COLUMNS)


def stream_daily_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``summary_lines`` into per-exchange, per-day line counts with arrival delay."""
    run, schema = _table_run(spark, root, "summary_lines", "stream-line-counts"), read_table(spark, root, "summary_lines").schema
    ingest_line_counts(spark, run, schema)
    arrived = schema["landed_at"].dataType.simpleString()
    return read_stored(
        spark, f"{run.sink_dir}/line_counts", f"exchange_code string, trade_date date, lines long, first_landed {arrived}, late_days int"
    )


def ingest_landed_files(
    spark: SparkSession,
    run: IngestRun,
    schema: StructType,
    content: dict[str, DataFrame],
) -> None:
    """Process each newly landed daily file once: append its feed's rows and record it.

    ``content`` holds the decoded content tables (summary lines, off-market
    lines, grid rows, PDF pages).  Each micro-batch of landed files is routed,
    files recorded by an earlier batch are skipped, every feed table gets the
    batch's rows, and ``processed_files`` records each file with the rows it
    contributed.
    """
    processed = f"{run.sink_dir}/processed_files"

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = route(batch).where(F.col("feed").isNotNull())
        done = read_stored(spark, processed, f"path string, {BATCH_COLUMN} long")
        files = files.join(done.where(F.col(BATCH_COLUMN) < batch_id).select("path"), "path", "left_anti")
        files = files.persist()
        # Each feed table is computed once per batch: kept for the write and the per-file counts.
        landed = landed_content(files.select("path"), **content)
        tables = {name: df.persist() for name, df in daily_tables(**landed).items()}
        for name, df in tables.items():
            source, keys = DAILY_TABLES[name]
            write_batch(
                df.withColumn(MONTH_COLUMN, landing_month(F.col(source))), f"{run.sink_dir}/{name}", batch_id,
                keys, cluster=MONTH_COLUMN,
            )
        counts = rows_per_file(tables)
        record = files.join(counts, "path", "left").select(
            "path", "feed", "landed_at", F.coalesce(F.col("rows_out"), F.lit(0)).cast("bigint").alias("rows_out")
        )
        write_batch(record.withColumn(MONTH_COLUMN, landing_month(F.col("path"))), processed, batch_id, ["path"],
                    cluster=MONTH_COLUMN)
        for df in (*tables.values(), *landed.values()):
            df.unpersist()
        files.unpersist()

    _run(spark, run, schema, handle)


def incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landing catalog and report the rows each processed file contributed."""
    run, schema = _table_run(spark, root, "landed_files", "stream-landing"), read_table(spark, root, "landed_files").schema
    ingest_landed_files(spark, run, schema, content_tables(spark, root))
    landed_at = schema["landed_at"].dataType.simpleString()
    return read_stored(spark, f"{run.sink_dir}/processed_files", f"path string, feed string, landed_at {landed_at}, rows_out long")


STREAM_OFF_MARKET_TRADES_SQL = f"""WITH {OFF_MARKET_CTE}
SELECT path, line_no, 'broker' AS section, exchange_code, trade_date, settlement_date, buyer, seller,
       CAST(NULL AS VARCHAR) AS member_code, symbol_code, company, turnover, rate, trade_value
FROM broker
UNION ALL
SELECT path, line_no, 'client', exchange_code, trade_date, settlement_date, NULL, NULL, member_code,
       symbol_code, company, turnover, rate, trade_value
FROM client
"""

STREAM_DAILY_LINE_COUNTS_SQL = f"""
WITH keyed AS (
  SELECT string_split(archive, '/')[1] AS exchange_code,
         {iso_sql("regexp_extract(archive, 'mkt_summary(.*?)[.]Z', 1)")} AS trade_date,
         archive, member, line_no, line, landed_at
  FROM summary_lines
)
SELECT exchange_code, trade_date,
       count(DISTINCT (archive, member, line_no)) FILTER (WHERE member = 'closing11.lis' AND line <> '') AS lines,
       min(landed_at) AS first_landed,
       CAST(CAST(min(landed_at) AS DATE) - trade_date AS INTEGER) AS late_days
FROM keyed GROUP BY exchange_code, trade_date
"""

INCREMENTAL_INGEST_SQL = f"""WITH {ROUTED_CTE}, {SUMMARY_CTE}, {OFF_MARKET_CTE}, {INDEX_COMPOSITION_CTE},
counts AS (
  SELECT archive AS path, count(*) AS n FROM summary GROUP BY 1
  UNION ALL SELECT path, count(*) FROM broker GROUP BY 1
  UNION ALL SELECT path, count(*) FROM client GROUP BY 1
  UNION ALL SELECT doc_id, count(*) FROM composition GROUP BY 1
  UNION ALL SELECT doc_id, count(*) FROM ({OPEN_INTEREST_SQL}) GROUP BY 1
  UNION ALL SELECT doc_id, count(*) FROM ({MACRO_VIEW_SQL}) GROUP BY 1
  UNION ALL SELECT doc_id, count(*) FROM ({BOARD_MEETINGS_SQL}) GROUP BY 1
  UNION ALL SELECT doc_id, count(*) FROM ({SECTOR_REPORT_SQL}) GROUP BY 1
  UNION ALL SELECT doc_id, count(*) FROM ({SIX_MONTH_SUMMARY_SQL}) GROUP BY 1
)
SELECT r.path, r.feed, r.landed_at, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS rows_out
FROM routed r LEFT JOIN counts c USING (path)
WHERE r.feed IS NOT NULL
GROUP BY r.path, r.feed, r.landed_at
"""
