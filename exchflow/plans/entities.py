"""Reference entities of the warehouse, loaded parents first with foreign-key checks.

Entity chain: country -> city, country -> exchange -> sector -> stock ->
stock info; exchange -> macro view; stock and city -> event.  Each child is
split into rows whose parent exists (``left_semi``) and orphans
(``left_anti``); parents are written before children.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exchflow.plans.quotation import board_meetings, macro_view, macro_view_wide
from exchflow.session import read_table, work_folder

STOCK_COLUMNS = [
    "stock_id", "symbol", "company_name", "status", "exchange_code", "country_name", "city_name",
    "sector_code", "sector_name", "face_value", "lot_size", "shares_outstanding", "free_float_shares",
    "pct_free_float", "shareholders",
]
INFO_COLUMNS = [
    "stock_id", "listed_on", "face_value", "lot_size", "shares_outstanding", "free_float_shares", "pct_free_float",
    "shareholders",
]


def industry_sectors(dimensions: DataFrame) -> DataFrame:
    """Industry sectors by code with their name (the greatest id's description)."""
    return (
        dimensions.where(F.col("dim") == "industry")
        .groupBy(F.col("natural_key").alias("sector_code"))
        .agg(F.max_by("description", "id").alias("sector_name"))
    )


def check_foreign_key(children: DataFrame, parents: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """(valid, orphans): children whose parent key exists, and those whose parent is missing."""
    parent_keys = parents.select(*keys).distinct()
    return children.join(parent_keys, keys, "left_semi"), children.join(parent_keys, keys, "left_anti")


def pct_free_float() -> Column:
    return F.when(
        F.col("shares_outstanding") != 0, F.col("free_float_shares") / F.col("shares_outstanding") * 100
    )


def stock_entities(stocks: DataFrame, dimensions: DataFrame, columns: list[str] = STOCK_COLUMNS) -> DataFrame:
    sectors = industry_sectors(dimensions)
    return stocks.join(sectors, "sector_code", "inner").select(
        *[pct_free_float().alias(c) if c == "pct_free_float" else F.col(c) for c in columns]
    )


def load_stock_entities(spark: SparkSession, root: str) -> DataFrame:
    """Stocks whose industry sector exists, with their parents and free-float share."""
    return stock_entities(read_table(spark, root, "listed_stocks"), read_table(spark, root, "flow_dimensions"))


def orphan_rows(stocks: DataFrame, dimensions: DataFrame) -> DataFrame:
    codes = industry_sectors(dimensions).select("sector_code", F.lit(True).alias("__known"))
    joined = stocks.join(codes, "sector_code", "left")
    reason = F.when(F.col("sector_code").isNull(), "missing_sector").when(
        F.col("__known").isNull(), "unknown_sector"
    )
    return joined.select("stock_id", "symbol", "exchange_code", "sector_code", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def orphan_stocks(spark: SparkSession, root: str) -> DataFrame:
    """Listed stocks whose sector parent is missing or unknown."""
    return orphan_rows(read_table(spark, root, "listed_stocks"), read_table(spark, root, "flow_dimensions"))


def entity_tables(spark: SparkSession, root: str) -> dict[str, tuple[DataFrame, DataFrame | None]]:
    """Every entity table as (valid rows, orphans), in load order: parents first."""
    stocks = read_table(spark, root, "listed_stocks")
    dims = read_table(spark, root, "flow_dimensions")
    country = stocks.select("country_name").distinct().withColumn("country_status", F.lit(1))
    city = stocks.select("city_name", "country_name").distinct()
    exchange = stocks.select("exchange_code", "exchange_name", "country_name").distinct()
    exchange_sector = stocks.select("exchange_code", "sector_code").where(F.col("sector_code").isNotNull()).distinct()
    exchange_sector = exchange_sector.join(industry_sectors(dims), "sector_code", "left")
    sector_ok, sector_orphans = check_foreign_key(
        exchange_sector, industry_sectors(dims).select("sector_code"), ["sector_code"]
    )
    stock = stock_entities(stocks, dims)
    stock_orphans = orphan_rows(stocks, dims)
    info = stock_entities(stocks, dims, INFO_COLUMNS)
    macro = macro_view_wide(macro_view(spark, root)).drop("doc_id", "c_ex_id")
    macro_ok, macro_orphans = check_foreign_key(macro, exchange, ["exchange_code"])
    names = stocks.select(F.col("company_name").alias("company"), "stock_id", "exchange_code")
    names = names.groupBy("company", "exchange_code").agg(F.max("stock_id").alias("stock_id"))
    events = board_meetings(spark, root).select("exchange_code", "company", "city", "meeting_at", "subject")
    events = events.join(names, ["company", "exchange_code"], "left")
    with_stock, no_stock = check_foreign_key(events, stock.select("stock_id"), ["stock_id"])
    event_ok, no_city = check_foreign_key(
        with_stock.withColumnRenamed("city", "city_name"), city.select("city_name"), ["city_name"]
    )
    return {
        "country": (country, None),
        "city": (city, None),
        "exchange": (exchange, None),
        "exchange_sector": (sector_ok, sector_orphans),
        "stock": (stock, stock_orphans),
        "stock_info": (info, None),
        "macro_view": (macro_ok, macro_orphans),
        "event": (event_ok, no_stock.unionByName(no_city.withColumnRenamed("city_name", "city"))),
    }


def write_entities(spark: SparkSession, root: str, warehouse: str, as_of: dt.date) -> DataFrame:
    """Write every entity table, parents first, with its orphans beside it; return the tally.

    Tables are replaced as a whole, so a repeated load stores no entity twice.
    """
    counts = []
    for name, (valid, orphans) in entity_tables(spark, root).items():
        valid.withColumn("added_datetime", F.lit(as_of).cast("timestamp")).write.mode("overwrite").parquet(
            f"{warehouse}/{name}"
        )
        loaded = spark.read.parquet(f"{warehouse}/{name}").count()
        rejected = 0
        if orphans is not None:
            orphans.write.mode("overwrite").parquet(f"{warehouse}/{name}_orphans")
            rejected = spark.read.parquet(f"{warehouse}/{name}_orphans").count()
        counts.append((len(counts) + 1, name, loaded, rejected))
    return spark.createDataFrame(counts, "load_order int, entity string, loaded_rows bigint, orphan_rows bigint")


def load_reference_entities(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Load all entity tables into a new warehouse folder; one row per table with its counts."""
    return write_entities(spark, root, work_folder(spark, "entities"), as_of)


LOAD_STOCK_ENTITIES_SQL = """
WITH sectors AS (
  SELECT natural_key AS sector_code, arg_max(description, id) AS sector_name
  FROM flow_dimensions WHERE dim = 'industry' GROUP BY natural_key
)
SELECT s.stock_id, s.symbol, s.company_name, s.status, s.exchange_code, s.country_name, s.city_name,
       s.sector_code, k.sector_name, s.face_value, s.lot_size, s.shares_outstanding, s.free_float_shares,
       CASE WHEN s.shares_outstanding <> 0 THEN s.free_float_shares / s.shares_outstanding * 100 END AS pct_free_float,
       s.shareholders
FROM listed_stocks s JOIN sectors k USING (sector_code)
"""

ORPHAN_STOCKS_SQL = """
SELECT stock_id, symbol, exchange_code, sector_code,
       CASE WHEN sector_code IS NULL THEN 'missing_sector' ELSE 'unknown_sector' END AS reason
FROM listed_stocks
WHERE sector_code IS NULL
   OR sector_code NOT IN (SELECT natural_key FROM flow_dimensions WHERE dim = 'industry')
"""
