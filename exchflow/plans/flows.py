"""Investor-flow reports (foreign ``fipi`` and local ``lipi`` investors).

A report is one CSV per exchange, kind and day, landed as rows of
``flow_report_rows``.  Cleaning keeps the detail rows (subtotal ``TOTAL``
rows, the ``GRAND-TOTAL`` row and no-data placeholders go), parses the
accounting-style measures, normalises the market type and derives the date
from the file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exchflow.functions import (
    accounting_number,
    contract_month,
    file_name,
    flow_date_from_name,
    market_type_name,
    path_part,
    path_parts_count,
)
from exchflow.operators import distinct_copies, islands
from exchflow.plans.sql_fragments import CLEAN_FLOWS_CTE, FLOW_FILES_CTE, accounting_number_sql
from exchflow.session import read_table
from exchflow.sinks import partitioned_writer

MEASURES = [
    "buy_volume",
    "buy_value",
    "sell_volume",
    "sell_value",
    "net_volume",
    "net_value",
    "usd",
]

FLOW_KINDS = ("fipi", "lipi")

CLEAN_COLUMNS = [
    "path", "line_no", "exchange_code", "kind", "date", "client_type", "sec_code",
    "sector_name", "market_type", *MEASURES, "market_type_name",
    "future_contract_month", "year", "month",
]


def with_file_attributes(rows: DataFrame) -> DataFrame:
    """Add exchange_code, kind, in_layout and report_date derived from ``path``."""
    name = file_name(F.col("path"))
    kind = path_part(F.col("path"), 2)
    return rows.withColumns(
        {
            "exchange_code": path_part(F.col("path"), 1),
            "kind": kind,
            "in_layout": (path_parts_count(F.col("path")) == 4)
            & kind.isin(*FLOW_KINDS)
            & name.endswith(".csv"),
            "report_date": flow_date_from_name(name, kind),
        }
    )


def is_detail_row() -> Column:
    """A detail row names its sector and is not the one-space grand total."""
    return (
        F.col("sec_code").isNotNull()
        & F.col("sector_name").isNotNull()
        & ~F.col("client_type").eqNullSafe(" ")
    )


def clean_flows(rows: DataFrame) -> DataFrame:
    """Typed detail rows of dated, well-placed report files (``investor_flows``).

    Row-level predicates run before the copy de-duplication so only kept
    rows reach the shuffle; copies are identical, so the order is safe.
    """
    dated = with_file_attributes(rows).where(
        F.col("in_layout") & F.col("report_date").isNotNull() & is_detail_row()
    )
    unique = distinct_copies(dated, ["path", "line_no"])
    return unique.select(
        "path",
        "line_no",
        "exchange_code",
        "kind",
        F.col("report_date").alias("date"),
        "client_type",
        "sec_code",
        "sector_name",
        "market_type",
        *[accounting_number(F.col(m)).alias(m) for m in MEASURES],
        market_type_name(F.col("market_type")).alias("market_type_name"),
        contract_month(F.col("market_type")).alias("future_contract_month"),
        F.year("report_date").alias("year"),
        F.month("report_date").alias("month"),
    )


def clean_investor_flows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned investor-flow detail rows of every dated report file."""
    return clean_flows(read_table(spark, root, "flow_report_rows"))


def write_investor_flows(flows: DataFrame, path: str, mode: str = "append") -> None:
    """Write cleaned flows as Parquet partitioned by year."""
    partitioned_writer(flows, ["year"], mode).parquet(path)


def flow_file_dates(spark: SparkSession, root: str) -> DataFrame:
    """One row per report file: exchange, kind, layout check, report date, stored rows."""
    per_file = read_table(spark, root, "flow_report_rows").groupBy("path").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return with_file_attributes(per_file).select(
        "path",
        "exchange_code",
        "kind",
        "in_layout",
        "report_date",
        (F.col("in_layout") & F.col("report_date").isNotNull()).alias("used"),
        "rows",
    )


def count_rows(flows: DataFrame) -> DataFrame:
    """Cleaned rows per exchange, kind and report date."""
    return flows.groupBy("exchange_code", "kind", "date").agg(F.count(F.lit(1)).alias("rows"))


def flow_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return count_rows(clean_investor_flows(spark, root))


def first_rows(flows: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by (date, path, line_no): a top-k, not a full sort."""
    return flows.orderBy("date", "path", "line_no").limit(n).select(
        "path", "line_no", "date", "client_type", "sec_code", "market_type", "net_volume", "net_value"
    )


def preview_flows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return first_rows(clean_investor_flows(spark, root), n)


def accounting_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct measure text of the reports with its count and parsed value."""
    rows = read_table(spark, root, "flow_report_rows").select(*MEASURES)
    cells = rows.select(F.explode(F.array(*[F.col(m) for m in MEASURES])).alias("raw"))
    counted = cells.where(F.col("raw").isNotNull()).groupBy("raw").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return counted.select("raw", "occurrences", accounting_number(F.col("raw")).alias("value"))


def reconcile_flow_totals(spark: SparkSession, root: str) -> DataFrame:
    """Detail sums minus the printed subtotal (block n) and grand total (block 0)."""
    return reconcile_totals(read_table(spark, root, "flow_report_rows"))


def reconcile_totals(report_rows: DataFrame) -> DataFrame:
    """Detail sums minus the printed subtotal (block n) and grand total (block 0), per file.

    One aggregate per file gathers its ``TOTAL`` rows (one per client-type
    block, so the list is short) and its grand total; detail rows join that
    small per-file row, find their block from the ``TOTAL`` line numbers, and
    are summed once for their block and once for block 0.  The flow rows are
    read and de-duplicated once, and no window has to hold a whole file.
    """
    rows = with_file_attributes(report_rows).where(F.col("in_layout") & F.col("report_date").isNotNull())
    rows = distinct_copies(rows, ["path", "line_no"]).select(
        "path", "line_no", "client_type", "sec_code", "sector_name", "market_type",
        *[accounting_number(F.col(m)).alias(m) for m in MEASURES],
    )
    printed = F.struct("line_no", *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in MEASURES])
    per_file = rows.groupBy("path").agg(
        F.sort_array(F.collect_list(F.when(F.col("market_type") == "TOTAL", printed))).alias("totals"),
        # A file is expected to print one grand total; if it repeats, the last one counts.
        F.max(F.when(F.col("market_type") == "GRAND-TOTAL", printed)).alias("grand"),
    ).withColumn("total_lines", F.transform("totals", lambda t: t["line_no"]))

    detail = rows.where(is_detail_row()).join(per_file.select("path", "total_lines"), "path")
    before = F.size(F.filter("total_lines", lambda t: t < F.col("line_no")))
    block = F.when(F.exists("total_lines", lambda t: t > F.col("line_no")), (before + 1).cast("int"))
    credited = detail.select(
        "path", "client_type", *MEASURES,
        F.explode(F.array_compact(F.array(block, F.lit(0)))).alias("block_no"),
    )
    sums = credited.groupBy("path", "block_no").agg(
        F.min("client_type").alias("client_type"),
        F.count(F.lit(1)).alias("detail_rows"),
        *[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in MEASURES],
    )

    blocks = per_file.select("path", F.posexplode("totals").alias("pos", "t")).select(
        "path", (F.col("pos") + 1).cast("int").alias("block_no"), "t"
    )
    grand = per_file.where(F.col("grand").isNotNull()).select(
        "path", F.lit(0).alias("block_no"), F.col("grand").alias("t")
    )
    closing = blocks.unionByName(grand)
    joined = closing.join(sums, ["path", "block_no"], "left")
    return joined.select(
        "path",
        "block_no",
        F.when(F.col("block_no") > 0, F.col("client_type")).alias("client_type"),
        F.coalesce(F.col("detail_rows"), F.lit(0)).cast("bigint").alias("detail_rows"),
        *[(F.coalesce(F.col(m), F.lit(0.0)) - F.col(f"t.{m}")).alias(f"{m}_diff") for m in MEASURES],
    )


def monthly_net(flows: DataFrame) -> DataFrame:
    """Monthly flow sums by exchange, kind, client type and sector."""
    keys = ["exchange_code", "kind", "year", "month", "client_type", "sec_code"]
    return flows.groupBy(*keys).agg(
        F.sum("buy_value").alias("buy_value"),
        F.sum("sell_value").alias("sell_value"),
        F.sum("net_value").alias("net_value"),
        F.sum("net_volume").alias("net_volume"),
        F.sum("usd").alias("usd"),
        F.countDistinct("date").alias("report_days"),
    )


def net_flows_monthly(spark: SparkSession, root: str) -> DataFrame:
    return monthly_net(clean_investor_flows(spark, root))


def daily_net_by_kind(flows: DataFrame) -> DataFrame:
    """Per exchange and date: foreign (fipi) and local (lipi) net value."""
    return flows.groupBy("exchange_code", "date").agg(
        F.sum(F.when(F.col("kind") == "fipi", F.col("net_value"))).alias("foreign_net"),
        F.sum(F.when(F.col("kind") == "lipi", F.col("net_value"))).alias("local_net"),
    )


def buying_streaks(flows: DataFrame, kind: str = "fipi", min_days: int = 2) -> DataFrame:
    """Runs of at least ``min_days`` consecutive report days with positive net buying by ``kind``.

    The window runs over one row per exchange and report day, so its
    partitions are bounded by the calendar, not by report volume.
    """
    days = (
        flows.where(F.col("kind") == kind)
        .groupBy("exchange_code", "date")
        .agg(F.sum("net_value").alias("day_net"))
    )
    runs = islands(days, ["exchange_code"], "date", F.col("day_net") > 0)
    return (
        runs.where(F.col("__island").isNotNull())
        .groupBy("exchange_code", "__island")
        .agg(
            F.min("date").alias("streak_start"),
            F.max("date").alias("streak_end"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.sum("day_net").alias("total_net"),
        )
        .where(F.col("days") >= min_days)
        .drop("__island")
    )


def foreign_flow_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive report days on which foreign investors were net buyers."""
    return buying_streaks(clean_investor_flows(spark, root))


# Reference SQL (DuckDB) for the jobs above, over the landing tables as views.

CLEAN_INVESTOR_FLOWS_SQL = f"WITH {CLEAN_FLOWS_CTE} SELECT * FROM clean"

FLOW_FILE_DATES_SQL = f"""
WITH {FLOW_FILES_CTE.replace("FROM (SELECT DISTINCT ON (path, line_no) * FROM flow_report_rows)", "FROM flow_report_rows")}
SELECT path, any_value(exchange_code) AS exchange_code, any_value(kind) AS kind,
       coalesce(any_value(in_layout), false) AS in_layout, any_value(report_date) AS report_date,
       coalesce(any_value(in_layout), false) AND any_value(report_date) IS NOT NULL AS used,
       count(*) AS rows
FROM flow_files GROUP BY path
"""

FLOW_ROW_COUNTS_SQL = f"""
WITH {CLEAN_FLOWS_CTE}
SELECT exchange_code, kind, date, count(*) AS rows FROM clean GROUP BY ALL
"""

PREVIEW_FLOWS_SQL = f"""
WITH {CLEAN_FLOWS_CTE}
SELECT path, line_no, date, client_type, sec_code, market_type, net_volume, net_value
FROM clean ORDER BY date, path, line_no LIMIT 5
"""

NET_FLOWS_MONTHLY_SQL = f"""
WITH {CLEAN_FLOWS_CTE}
SELECT exchange_code, kind, year, month, client_type, sec_code,
       sum(buy_value) AS buy_value, sum(sell_value) AS sell_value, sum(net_value) AS net_value,
       sum(net_volume) AS net_volume, sum(usd) AS usd, count(DISTINCT date) AS report_days
FROM clean GROUP BY ALL
"""

FOREIGN_FLOW_STREAKS_SQL = f"""
WITH {CLEAN_FLOWS_CTE},
days AS (
  SELECT exchange_code, date, sum(net_value) AS day_net FROM clean WHERE kind = 'fipi' GROUP BY ALL
),
marked AS (
  SELECT *, row_number() OVER (PARTITION BY exchange_code ORDER BY date)
          - sum(CASE WHEN coalesce(day_net > 0, false) THEN 1 ELSE 0 END)
              OVER (PARTITION BY exchange_code ORDER BY date ROWS UNBOUNDED PRECEDING) AS grp
  FROM days
)
SELECT exchange_code, min(date) AS streak_start, max(date) AS streak_end,
       CAST(count(*) AS INTEGER) AS days, sum(day_net) AS total_net
FROM marked WHERE coalesce(day_net > 0, false)
GROUP BY exchange_code, grp HAVING count(*) >= 2
"""

ACCOUNTING_NUMBERS_SQL = f"""
SELECT raw, count(*) AS occurrences, {accounting_number_sql("raw")} AS value
FROM (SELECT unnest([{", ".join(MEASURES)}]) AS raw FROM flow_report_rows)
WHERE raw IS NOT NULL GROUP BY raw
"""

RECONCILE_FLOW_TOTALS_SQL = f"""
WITH {FLOW_FILES_CTE},
parsed AS (
  SELECT path, line_no, client_type, sec_code, sector_name, market_type,
         {", ".join(f"{accounting_number_sql(m)} AS {m}" for m in MEASURES)},
         sec_code IS NOT NULL AND sector_name IS NOT NULL AND (client_type IS NULL OR client_type <> ' ') AS detail
  FROM flow_files WHERE in_layout AND report_date IS NOT NULL
),
totals AS (
  SELECT path, line_no, row_number() OVER (PARTITION BY path ORDER BY line_no) AS block_no,
         lag(line_no, 1, -2147483648) OVER (PARTITION BY path ORDER BY line_no) AS prev_line,
         {", ".join(f"coalesce({m}, 0) AS {m}" for m in MEASURES)}
  FROM parsed WHERE market_type = 'TOTAL'
),
blocks AS (
  SELECT t.path, CAST(t.block_no AS INTEGER) AS block_no, min(d.client_type) AS client_type,
         count(d.line_no) AS detail_rows,
         {", ".join(f"coalesce(sum(d.{m}), 0) - any_value(t.{m}) AS {m}_diff" for m in MEASURES)}
  FROM totals t LEFT JOIN parsed d
    ON d.path = t.path AND d.detail AND d.line_no > t.prev_line AND d.line_no < t.line_no
  GROUP BY t.path, t.block_no
),
grand AS (
  SELECT path, {", ".join(f"arg_max(coalesce({m}, 0), line_no) AS {m}" for m in MEASURES)}
  FROM parsed WHERE market_type = 'GRAND-TOTAL' GROUP BY path
),
grand_blocks AS (
  SELECT g.path, 0 AS block_no, CAST(NULL AS VARCHAR) AS client_type, count(d.line_no) AS detail_rows,
         {", ".join(f"coalesce(sum(d.{m}), 0) - any_value(g.{m}) AS {m}_diff" for m in MEASURES)}
  FROM grand g LEFT JOIN parsed d ON d.path = g.path AND d.detail
  GROUP BY g.path
)
SELECT * FROM blocks UNION ALL SELECT * FROM grand_blocks
"""
