"""The daily landing folder turned into the ten daily tables in one run.

Landed files are routed by name to their feed.  The content rows of the files
are read once, by a path range that the scan can use and a join on the path,
and kept for the tables built from them, so any number of days runs as one
plan per table.  An archive or document that could not be
decoded is a single error row in the content tables; parsers skip it, so a
failing file costs only its own rows, and ``undecodable_files`` lists it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exchflow.functions import path_part
from exchflow.plans.landing import route
from exchflow.plans.off_market import all_trades, split_sections
from exchflow.plans.quotation import (
    board_meetings_rows,
    macro_view_rows,
    quotation_ranges,
    sector_report_rows,
    six_month_rows,
    titled_pages,
)
from exchflow.plans.summary import parse_summary_lines, split_boards
from exchflow.plans.workbooks import index_composition_rows, open_interest_rows
from exchflow.session import ensure_checkpoint_dir, read_table, work_folder

# Output table, the column naming its source file, and its row key.
DAILY_TABLES = {
    "ready_market": ("archive", ["archive", "line_no"]),
    "future_market": ("archive", ["archive", "line_no"]),
    "off_market_broker": ("path", ["path", "line_no"]),
    "off_market_client": ("path", ["path", "line_no"]),
    "index_composition": ("doc_id", ["doc_id", "row_no"]),
    "open_interest": ("doc_id", ["doc_id", "row_no"]),
    "macro_view": ("doc_id", ["doc_id", "market", "metric"]),
    "board_meetings": ("doc_id", ["doc_id", "page_no", "row_no"]),
    "sector_report": ("doc_id", ["doc_id", "page_no", "table_no", "row_no", "metric"]),
    "six_month_summary": ("doc_id", ["doc_id", "row_no"]),
}

# The column of the listed stocks, and the text of a row, that tie a daily table to its stock.
PARENT_TEXT = {
    "ready_market": ("symbol", "symbol"),
    "future_market": ("symbol", "regexp_replace(symbol, '-[^-]*\\\\z', '')"),
    "off_market_broker": ("symbol", "symbol_code"),
    "off_market_client": ("symbol", "symbol_code"),
    "index_composition": ("symbol", "symbol"),
    "open_interest": ("symbol", "regexp_replace(symbol, '-[^-]*\\\\z', '')"),
    "board_meetings": ("company_name", "company"),
}


def near_files(files: DataFrame) -> Callable[[str], Column]:
    """A condition on a path column: between the first and the last of ``files`` of one exchange.

    Parquet can push it down, so a scan skips the days before and after the files.
    """
    spans = (
        files.where(F.col("path").isNotNull()).groupBy(path_part(F.col("path"), 1))
        .agg(F.min("path").alias("first"), F.max("path").alias("last")).collect()  # a row per exchange
    )
    return lambda column: reduce(or_, (F.col(column).between(s["first"], s["last"]) for s in spans), F.lit(False))


def landed_content(
    files: DataFrame,
    summary_lines: DataFrame,
    off_market_lines: DataFrame,
    grid_rows: DataFrame,
    pdf_pages: DataFrame,
) -> dict[str, DataFrame]:
    """The parsed content of the landed ``files``: ``bars``, ``deals``, ``grid`` and ``pages``.

    Each is kept once computed, as several daily tables come from it; unpersist them after use.
    """
    routed = route(files).where(F.col("feed").isNotNull()).select("path", "feed").distinct()
    near = near_files(routed)

    def landed(rows: DataFrame, column: str, *feeds: str) -> DataFrame:
        wanted = routed.where(F.col("feed").isin(*feeds)).withColumnRenamed("path", column)
        return rows.where(near(column)).join(wanted, column)

    return {
        "bars": parse_summary_lines(landed(summary_lines, "archive", "market_summary")).persist(),
        "deals": all_trades(landed(off_market_lines, "path", "off_market")).persist(),
        "grid": landed(grid_rows, "doc_id", "index_composition", "open_interest", "quotation").persist(),
        "pages": titled_pages(landed(pdf_pages, "doc_id", "quotation")).persist(),
    }


def daily_tables(bars: DataFrame, deals: DataFrame, grid: DataFrame, pages: DataFrame) -> dict[str, DataFrame]:
    """All ten daily tables from parsed content.

    If ``grid`` has a column ``feed``, each table takes the rows of its own feed only.
    """

    def of_feed(feed: str) -> DataFrame:
        return grid.where(F.col("feed") == feed).drop("feed") if "feed" in grid.columns else grid

    ready, future = split_boards(bars)
    broker, client = split_sections(deals)
    quotes = of_feed("quotation")
    # Page text is searched for section titles once; the four extractors share the small result.
    ensure_checkpoint_dir(pages.sparkSession)
    ranges = quotation_ranges(pages).checkpoint()
    return {
        "ready_market": ready,
        "future_market": future,
        "off_market_broker": broker,
        "off_market_client": client,
        "index_composition": index_composition_rows(of_feed("index_composition")),
        "open_interest": open_interest_rows(of_feed("open_interest")),
        "macro_view": macro_view_rows(pages, quotes, ranges),
        "board_meetings": board_meetings_rows(pages, quotes, ranges),
        "sector_report": sector_report_rows(pages, quotes, ranges),
        "six_month_summary": six_month_rows(pages, quotes, ranges),
    }


def rows_per_file(tables: dict[str, DataFrame]) -> DataFrame:
    """How many rows each source file contributed across the daily tables."""
    counts = [
        df.groupBy(F.col(DAILY_TABLES[name][0]).alias("path")).agg(F.count(F.lit(1)).alias("rows"))
        for name, df in tables.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.groupBy("path").agg(F.sum("rows").alias("rows_out"))


def content_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, root, name)
        for name in ("summary_lines", "off_market_lines", "grid_rows", "pdf_pages")
    }


def with_parent(rows: DataFrame, table: str, stocks: DataFrame) -> DataFrame:
    """Add ``parent_id``, the greatest id of the listed stocks that a row of ``table`` belongs to, or null.

    Contracts belong to the stock before their last dash, meetings to the company of that name, and
    exchange-wide tables to any stock of the exchange.
    """
    column, text = PARENT_TEXT.get(table, (None, None))
    keys = ["exchange_code"] if column is None else ["exchange_code", "_parent"]
    listed = stocks if column is None else stocks.withColumn("_parent", F.col(column))
    parents = listed.groupBy(*keys).agg(F.max("stock_id").alias("parent_id"))
    named = rows if column is None else rows.withColumn("_parent", F.expr(text))
    return named.join(parents, keys, "left").select(*rows.columns, "parent_id")


def load_daily_warehouse_into(content: dict[str, DataFrame], stocks: DataFrame, warehouse: str) -> DataFrame:
    """Write the ten daily tables with each row's parent; return what was loaded and rejected per exchange.

    A table's rows lie in ``loaded=true``, those without a parent in ``loaded=false``.  Cities that only
    meetings name go to ``new_cities`` before the meetings are written.  Tables are replaced as a whole,
    so a rerun stores no row twice.
    """
    spark, tally = stocks.sparkSession, []
    # Lines and deals fill two tables each, and the meetings also name cities.
    bars, deals = parse_summary_lines(content["summary_lines"]).persist(), all_trades(content["off_market_lines"]).persist()
    tables = daily_tables(bars, deals, content["grid_rows"], content["pdf_pages"])
    tables["board_meetings"] = tables["board_meetings"].persist()
    cities = tables["board_meetings"].select(F.col("city").alias("city_name")).where("city_name is not null").distinct()
    cities.join(stocks.select("city_name"), "city_name", "left_anti").write.mode("overwrite").parquet(f"{warehouse}/new_cities")
    for name, rows in tables.items():
        placed = with_parent(rows, name, stocks).withColumn("loaded", F.col("parent_id").isNotNull())
        placed.write.mode("overwrite").partitionBy("loaded").parquet(f"{warehouse}/{name}")
        stored = spark.read.schema("exchange_code string, loaded boolean").parquet(f"{warehouse}/{name}")
        tally.append(stored.groupBy("exchange_code").agg(
            F.count("*").alias("rows_in"), F.count_if("loaded").alias("loaded"), F.count_if(~F.col("loaded")).alias("rejected")
        ).select("exchange_code", F.lit(name).alias("table_name"), "rows_in", "loaded", "rejected"))
    for held in (bars, deals, tables["board_meetings"]):
        held.unpersist()
    return reduce(DataFrame.unionByName, tally)


def load_daily_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load the daily feeds with their parent stocks; rows in, loaded and rejected per exchange and table."""
    return load_daily_warehouse_into(
        content_tables(spark, root), read_table(spark, root, "listed_stocks"), work_folder(spark, "daily-warehouse")
    )


def run_daily_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Build and write all ten daily tables for every landed file; return what each table got.

    One row per table: rows written and the number of source files that
    contributed, plus one row for files that could not be decoded.
    """
    folder = f"{work_folder(spark, 'daily-feeds')}/tables"
    content = content_tables(spark, root)
    landed = landed_content(read_table(spark, root, "landed_files"), **content)
    written = None
    for name, df in daily_tables(**landed).items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        source = DAILY_TABLES[name][0]
        # Counted from the written files: a scan of one column, no recomputation of the plan.
        counts = spark.read.parquet(f"{folder}/{name}").agg(
            F.count(F.lit(1)).alias("rows"), F.countDistinct(source).alias("files")
        ).select(F.lit(name).alias("table_name"), "rows", "files")
        written = counts if written is None else written.unionByName(counts)
    for df in landed.values():
        df.unpersist()
    failed = (
        content["summary_lines"].where(F.col("member").isNull()).select(F.col("archive").alias("path"))
        .unionByName(content["grid_rows"].where(F.col("sheet_or_page") == 0).select(F.col("doc_id").alias("path")))
        .distinct()
        .agg(F.lit(0).cast("bigint").alias("rows"), F.count(F.lit(1)).alias("files"))
        .select(F.lit("undecodable_files").alias("table_name"), "rows", "files")
    )
    return written.unionByName(failed)
