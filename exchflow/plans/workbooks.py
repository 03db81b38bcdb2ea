"""Daily workbooks decoded to grids: index composition and futures open interest.

Workbooks arrive as ``grid_rows`` (one row per decoded table row, cells as
printed text).  Headers are matched by name, not position, because column
order varies between files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exchflow.functions import decimal_text, file_name, integer_text, path_part
from exchflow.functions.dates import parse_iso_date, parse_long_month_date
from exchflow.operators import latest_per_key
from exchflow.plans.sql_fragments import decimal_sql, integer_sql, iso_sql, long_month_sql, part_sql
from exchflow.session import read_table

INDEX_PREFIX = "indhist"
OPEN_INTEREST_PREFIX = "fut_opn_int"
OPEN_INTEREST_FIRST_ROW = 6


def name_date(doc_id: Column, prefix: str) -> Column:
    """Text between ``prefix`` and the next ``.`` of the document name."""
    after = F.substring_index(F.substring_index(file_name(doc_id), prefix, -1), ".", 1)
    return F.when(file_name(doc_id).startswith(prefix), after)


def cell_under(header: Column, cells: Column, name: str) -> Column:
    """The cell of ``cells`` under the header cell exactly ``name``; null if absent."""
    pos = F.array_position(header, name)
    return F.when(pos > 0, F.get(cells, (pos - 1).cast("int")))


def index_composition_rows(grid: DataFrame) -> DataFrame:
    """Constituents of index-composition workbooks (sheet 1, header row 0)."""
    sheet = grid.where(
        file_name(F.col("doc_id")).startswith(INDEX_PREFIX)
        & (F.col("sheet_or_page") == 1)
        & F.col("is_main")
    )
    header = sheet.where(F.col("row_no") == 0).groupBy("doc_id").agg(
        F.max_by("cells", "table_no").alias("header")
    )
    rows = sheet.where(F.col("row_no") > 0).join(header, "doc_id", "left")
    text = name_date(F.col("doc_id"), INDEX_PREFIX)
    return rows.select(
        "doc_id",
        "row_no",
        path_part(F.col("doc_id"), 1).alias("exchange_code"),
        F.coalesce(parse_iso_date(text), parse_long_month_date(text)).alias("date"),
        cell_under(F.col("header"), F.col("cells"), "SYMBOL").alias("symbol"),
        decimal_text(cell_under(F.col("header"), F.col("cells"), "IDX WT %"), strip_commas=True).alias("idx_wt_pct"),
        integer_text(cell_under(F.col("header"), F.col("cells"), "ORD SHARES"), strip_commas=True).alias("ord_shares"),
    )


def index_composition(spark: SparkSession, root: str) -> DataFrame:
    return index_composition_rows(read_table(spark, root, "grid_rows"))


def open_interest_rows(grid: DataFrame) -> DataFrame:
    """Open interest per contract from the second sheet, data from row 6."""
    sheet = grid.where(
        file_name(F.col("doc_id")).startswith(OPEN_INTEREST_PREFIX)
        & (F.col("sheet_or_page") == 2)
        & F.col("is_main")
        & (F.col("row_no") >= OPEN_INTEREST_FIRST_ROW)
    )
    cells = [F.get(F.col("cells"), i) for i in range(1, 8)]
    complete = sheet.where(~F.greatest(*[c.isNull() for c in cells]))
    return complete.select(
        "doc_id",
        "row_no",
        path_part(F.col("doc_id"), 1).alias("exchange_code"),
        parse_iso_date(name_date(F.col("doc_id"), OPEN_INTEREST_PREFIX)).alias("date"),
        cells[0].alias("symbol"),
        cells[1].alias("category"),
        integer_text(cells[2], strip_commas=True).alias("oi_contracts"),
        integer_text(cells[3], strip_commas=True).alias("oi_volume"),
        decimal_text(cells[4], strip_commas=True).alias("oi_value"),
        integer_text(cells[5], strip_commas=True).alias("free_float"),
        decimal_text(cells[6], strip_commas=True).alias("pct_free_float"),
    )


def open_interest(spark: SparkSession, root: str) -> DataFrame:
    return open_interest_rows(read_table(spark, root, "grid_rows"))


def index_weight_changes(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of each constituent's weight per exchange."""
    rows = index_composition(spark, root).where(
        F.col("date").isNotNull() & F.col("symbol").isNotNull() & F.col("idx_wt_pct").isNotNull()
        & (F.col("symbol") != "Total")
    )
    daily = latest_per_key(
        rows.select("exchange_code", "symbol", "date", "doc_id", "row_no", "idx_wt_pct"),
        ["exchange_code", "symbol", "date"],
        ["doc_id", "row_no"],
    )
    w = Window.partitionBy("exchange_code", "symbol").orderBy("date")
    return daily.select(
        "exchange_code", "symbol", "date", "idx_wt_pct",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("idx_wt_pct").over(w).alias("prev_weight"),
    ).withColumn("change", F.col("idx_wt_pct") - F.col("prev_weight"))


def open_interest_changes(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of open interest per contract and exchange."""
    rows = open_interest(spark, root).where(F.col("date").isNotNull())
    daily = latest_per_key(
        rows.select("exchange_code", "symbol", "date", "doc_id", "row_no", "oi_contracts"),
        ["exchange_code", "symbol", "date"],
        ["doc_id", "row_no"],
    )
    w = Window.partitionBy("exchange_code", "symbol").orderBy("date")
    out = daily.select(
        "exchange_code", "symbol", "date", "oi_contracts",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("oi_contracts").over(w).alias("prev_contracts"),
    ).withColumn("change", F.col("oi_contracts") - F.col("prev_contracts"))
    return out.withColumn(
        "pct_change",
        F.when(F.col("prev_contracts") != 0, F.col("change") / F.col("prev_contracts")),
    )


def index_weight_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each composition file's constituent weights add up to 100%."""
    rows = index_composition(spark, root)
    member = F.col("symbol").isNotNull() & (F.col("symbol") != "Total")
    # Weights are summed in decimal so the 0.01 tolerance is decided exactly, whatever the order.
    exact = F.when(member, F.col("idx_wt_pct").try_cast("decimal(28,12)"))
    out = rows.groupBy("doc_id").agg(
        F.first("exchange_code").alias("exchange_code"),
        F.first("date").alias("date"),
        F.count(F.when(member, 1)).alias("constituents"),
        F.coalesce(F.sum(exact), F.lit(0).cast("decimal(38,12)")).alias("__sum"),
        F.sum(F.when(member, F.col("idx_wt_pct"))).alias("__float_sum"),
        (F.count(exact) == F.count(F.when(member, F.col("idx_wt_pct")))).alias("__exact"),
        F.count(F.when(member & F.col("idx_wt_pct").isNull(), 1)).alias("missing_weights"),
    )
    return out.select(
        "doc_id", "exchange_code", "date", "constituents",
        # A weight too large for the decimal type leaves the sum to floats, which is then far from 100.
        F.when(F.col("__exact"), F.col("__sum").cast("double")).otherwise(F.col("__float_sum")).alias("weight_sum"),
        "missing_weights",
        (F.col("__exact") & (F.col("missing_weights") == 0) & (F.abs(F.col("__sum") - 100) <= F.lit(0.01).cast("decimal(4,2)"))).alias("ok"),
    )


def _under_sql(name: str) -> str:
    return (
        f"CASE WHEN list_position(h.header, '{name}') > 0 "
        f"THEN g.cells[list_position(h.header, '{name}')] END"
    )


_INDEX_DATE = "string_split(string_split(string_split(g.doc_id, '/')[-1], 'indhist')[-1], '.')[1]"

INDEX_COMPOSITION_CTE = f"""
idx_sheet AS (
  SELECT * FROM grid_rows
  WHERE starts_with(string_split(doc_id, '/')[-1], 'indhist') AND sheet_or_page = 1 AND is_main
),
idx_header AS (
  SELECT doc_id, arg_max(cells, table_no) AS header FROM idx_sheet WHERE row_no = 0 GROUP BY doc_id
),
composition AS (
  SELECT g.doc_id, g.row_no, {part_sql("g.doc_id", 1)} AS exchange_code,
         coalesce({iso_sql(_INDEX_DATE)}, {long_month_sql(_INDEX_DATE)}) AS date,
         {_under_sql("SYMBOL")} AS symbol,
         {decimal_sql(_under_sql("IDX WT %"), strip_commas=True)} AS idx_wt_pct,
         {integer_sql(_under_sql("ORD SHARES"), strip_commas=True)} AS ord_shares
  FROM idx_sheet g LEFT JOIN idx_header h USING (doc_id)
  WHERE g.row_no > 0
)"""

INDEX_COMPOSITION_SQL = f"WITH {INDEX_COMPOSITION_CTE} SELECT * FROM composition"

_OI_DATE = "string_split(string_split(string_split(doc_id, '/')[-1], 'fut_opn_int')[-1], '.')[1]"

OPEN_INTEREST_SQL = f"""
SELECT doc_id, row_no, {part_sql("doc_id", 1)} AS exchange_code, {iso_sql(_OI_DATE)} AS date,
       cells[2] AS symbol, cells[3] AS category,
       {integer_sql("cells[4]", True)} AS oi_contracts, {integer_sql("cells[5]", True)} AS oi_volume,
       {decimal_sql("cells[6]", True)} AS oi_value, {integer_sql("cells[7]", True)} AS free_float,
       {decimal_sql("cells[8]", True)} AS pct_free_float
FROM grid_rows
WHERE starts_with(string_split(doc_id, '/')[-1], 'fut_opn_int') AND sheet_or_page = 2 AND is_main
  AND row_no >= 6 AND len(cells) >= 8
  AND cells[2] IS NOT NULL AND cells[3] IS NOT NULL AND cells[4] IS NOT NULL AND cells[5] IS NOT NULL
  AND cells[6] IS NOT NULL AND cells[7] IS NOT NULL AND cells[8] IS NOT NULL
"""

INDEX_WEIGHT_CHECK_SQL = f"""WITH {INDEX_COMPOSITION_CTE},
sums AS (
  SELECT doc_id, any_value(exchange_code) AS exchange_code, any_value(date) AS date,
         count(*) FILTER (WHERE symbol IS NOT NULL AND symbol <> 'Total') AS constituents,
         coalesce(sum(TRY_CAST(idx_wt_pct AS DECIMAL(28, 12))) FILTER (WHERE symbol IS NOT NULL AND symbol <> 'Total'), 0) AS s,
         count(*) FILTER (WHERE symbol IS NOT NULL AND symbol <> 'Total' AND idx_wt_pct IS NULL) AS missing_weights
  FROM composition GROUP BY doc_id
)
SELECT doc_id, exchange_code, date, constituents, CAST(s AS DOUBLE) AS weight_sum, missing_weights,
       missing_weights = 0 AND abs(s - 100) <= 0.01 AS ok
FROM sums
"""

INDEX_WEIGHT_CHANGES_SQL = f"""WITH {INDEX_COMPOSITION_CTE},
daily AS (
  SELECT exchange_code, symbol, date, arg_max(idx_wt_pct, (doc_id, row_no)) AS idx_wt_pct
  FROM composition
  WHERE date IS NOT NULL AND symbol IS NOT NULL AND idx_wt_pct IS NOT NULL AND symbol <> 'Total'
  GROUP BY ALL
)
SELECT exchange_code, symbol, date, idx_wt_pct,
       lag(date) OVER w AS prev_date, lag(idx_wt_pct) OVER w AS prev_weight,
       idx_wt_pct - lag(idx_wt_pct) OVER w AS change
FROM daily WINDOW w AS (PARTITION BY exchange_code, symbol ORDER BY date)
"""

OPEN_INTEREST_CHANGES_SQL = f"""
WITH oi AS ({OPEN_INTEREST_SQL}),
daily AS (
  SELECT exchange_code, symbol, date, arg_max(oi_contracts, (doc_id, row_no)) AS oi_contracts
  FROM oi WHERE date IS NOT NULL GROUP BY ALL
),
lagged AS (
  SELECT exchange_code, symbol, date, oi_contracts,
         lag(date) OVER w AS prev_date, lag(oi_contracts) OVER w AS prev_contracts
  FROM daily WINDOW w AS (PARTITION BY exchange_code, symbol ORDER BY date)
)
SELECT *, oi_contracts - prev_contracts AS change,
       CASE WHEN prev_contracts <> 0 THEN (oi_contracts - prev_contracts) / prev_contracts END AS pct_change
FROM lagged
"""
