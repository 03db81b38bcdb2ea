"""The daily landing folder: routing, manifests, completeness and failures.

Per exchange and day up to five feeds land: the market-summary archive
(``.Z``), the off-market report (``.csv``), the index-composition and
open-interest workbooks (``.xls``) and the quotation (``.pdf``).  Each feed
and date is judged on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exchflow.functions import feed_stem, file_extension, file_name, path_part
from exchflow.functions.dates import parse_iso_date
from exchflow.plans.sql_fragments import iso_sql, part_sql
from exchflow.session import read_table

# Feed name, file extension and routing name of the five daily downloads.
DAILY_FEEDS = [
    ("mkt_summary", ".Z", "market_summary"),
    ("omts", ".csv", "off_market"),
    ("indhist", ".xls", "index_composition"),
    ("fut_opn_int", ".xls", "open_interest"),
    ("quote", ".pdf", "quotation"),
]
DEFAULT_BASE = "https://feeds.example.invalid"


def route(files: DataFrame) -> DataFrame:
    """Feed of each landed file from its extension and name; unknown kinds get null."""
    name = file_name(F.col("path"))
    ext = file_extension(name)
    stem = feed_stem(name)
    feed = (
        F.when(ext == "z", "market_summary")
        .when(ext == "csv", "off_market")
        .when((ext == "xls") & stem.startswith("fut_opn_int"), "open_interest")
        .when(ext == "xls", "index_composition")
        .when(ext == "pdf", "quotation")
    )
    return files.select(
        "path",
        path_part(F.col("path"), 1).alias("exchange_code"),
        parse_iso_date(path_part(F.col("path"), 3)).alias("file_date"),
        name.alias("name"),
        ext.alias("ext"),
        stem.alias("stem"),
        feed.alias("feed"),
        *[c for c in files.columns if c in ("landed_at", "size_bytes")],
    )


def route_landed_files(spark: SparkSession, root: str) -> DataFrame:
    return route(read_table(spark, root, "landed_files")).select(
        "path", "exchange_code", "file_date", "name", "ext", "stem", "feed"
    )


def files_by_extension(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes and sorted paths per exchange and lower-cased extension."""
    files = read_table(spark, root, "landed_files")
    return files.groupBy(
        path_part(F.col("path"), 1).alias("exchange_code"),
        file_extension(file_name(F.col("path"))).alias("ext"),
    ).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.sort_array(F.collect_list("path")).alias("paths"),
    )


def manifest(exchanges: DataFrame, start: dt.date, end: dt.date, base: str = DEFAULT_BASE) -> DataFrame:
    """Every file each exchange should publish on each weekday from ``start`` to ``end``."""
    spark = exchanges.sparkSession
    feeds = spark.createDataFrame([(f, e) for f, e, _ in DAILY_FEEDS], "feed string, ext string")
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date")
    ).where(F.weekday("date") < 5)
    d = F.date_format("date", "yyyy-MM-dd")
    file = F.concat(F.col("feed"), d, F.col("ext"))
    grid = exchanges.select("exchange_code").distinct().crossJoin(days).crossJoin(F.broadcast(feeds))
    return grid.select(
        "exchange_code",
        "date",
        "feed",
        file.alias("file_name"),
        F.concat_ws("/", F.col("exchange_code"), F.lit("daily"), d, file).alias("path"),
        F.concat(F.lit(base), F.lit("/"), F.col("feed"), F.lit("/"), d, F.col("ext")).alias("url"),
    )


def feed_manifest(
    spark: SparkSession,
    root: str,
    start: dt.date = dt.date(2024, 12, 2),
    end: dt.date = dt.date(2024, 12, 31),
    base: str = DEFAULT_BASE,
) -> DataFrame:
    """Expected daily files per exchange of ``listed_stocks`` for a date range."""
    return manifest(read_table(spark, root, "listed_stocks"), start, end, base)


def pending_feeds(
    spark: SparkSession,
    root: str,
    start: dt.date = dt.date(2019, 1, 1),
    end: dt.date = dt.date(2024, 12, 31),
    base: str = DEFAULT_BASE,
) -> DataFrame:
    """Expected files whose exact path has not landed."""
    expected = feed_manifest(spark, root, start, end, base)
    landed = read_table(spark, root, "landed_files").select("path")
    return expected.join(landed, "path", "left_anti").select("exchange_code", "date", "feed", "path")


def feed_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Which of the five feeds landed per exchange and day, and when."""
    routed = route(read_table(spark, root, "landed_files")).where(
        F.col("feed").isNotNull() & F.col("file_date").isNotNull()
    )
    flags = {
        "has_summary": "market_summary",
        "has_off_market": "off_market",
        "has_index": "index_composition",
        "has_open_interest": "open_interest",
        "has_quotation": "quotation",
    }
    out = routed.groupBy("exchange_code", "file_date").agg(
        *[F.max(F.col("feed") == v).alias(k) for k, v in flags.items()],
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    feeds = sum(F.col(k).cast("int") for k in flags)
    return out.select(
        "exchange_code", "file_date", *flags.keys(), feeds.cast("int").alias("feeds"),
        "first_landed", "last_landed",
    )


def late_arrivals(spark: SparkSession, root: str, min_days: int = 2) -> DataFrame:
    """Daily files that landed ``min_days`` or more calendar days after their file date."""
    routed = route(read_table(spark, root, "landed_files")).where(
        F.col("feed").isNotNull() & F.col("file_date").isNotNull()
    )
    late = F.datediff(F.to_date("landed_at"), F.col("file_date"))
    return routed.select(
        "path", "exchange_code", "feed", "file_date", "landed_at", late.alias("days_late")
    ).where(F.col("days_late") >= min_days)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table and file: keys stored more than once and the surplus rows."""

    def repeated(df: DataFrame, file_col: str, keys: list[str], source: str) -> DataFrame:
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        return per_key.groupBy(F.col(file_col).alias("file")).agg(
            F.count(F.lit(1)).alias("repeated_keys"),
            (F.sum("n") - F.count(F.lit(1))).alias("surplus_rows"),
        ).select(F.lit(source).alias("source"), "file", "repeated_keys", "surplus_rows")

    summary = repeated(
        read_table(spark, root, "summary_lines"), "archive", ["archive", "member", "line_no"], "summary_lines"
    )
    flows = repeated(read_table(spark, root, "flow_report_rows"), "path", ["path", "line_no"], "flow_report_rows")
    return summary.unionByName(flows)


def undecodable_files(spark: SparkSession, root: str) -> DataFrame:
    """Archives and documents that could not be decoded, one row per failed file."""
    archives = read_table(spark, root, "summary_lines").where(F.col("member").isNull()).select(
        F.col("archive").alias("path"), F.lit("summary").alias("feed")
    )
    docs = read_table(spark, root, "grid_rows").where(F.col("sheet_or_page") == 0).select(
        F.col("doc_id").alias("path"),
        F.when(F.col("doc_id").endswith(".xls"), "workbook")
        .when(F.col("doc_id").endswith(".pdf"), "pdf")
        .alias("feed"),
    )
    failed = archives.unionByName(docs).distinct()
    return failed.select(
        "path", "feed",
        path_part(F.col("path"), 1).alias("exchange_code"),
        parse_iso_date(path_part(F.col("path"), 3)).alias("file_date"),
    )


_NAME = "string_split(path, '/')[-1]"
_EXT = f"CASE WHEN contains({_NAME}, '.') THEN lower(string_split({_NAME}, '.')[-1]) ELSE '' END"
_STEM = (
    f"regexp_replace(regexp_replace({_NAME}, '[.][^.]*$', ''), '[^A-Za-z_]', '', 'g')"
)

ROUTED_CTE = f"""
routed AS (
  SELECT path, landed_at, {part_sql("path", 1)} AS exchange_code,
         {iso_sql(part_sql("path", 3))} AS file_date, {_NAME} AS name, {_EXT} AS ext, {_STEM} AS stem,
         CASE WHEN {_EXT} = 'z' THEN 'market_summary' WHEN {_EXT} = 'csv' THEN 'off_market'
              WHEN {_EXT} = 'xls' AND starts_with({_STEM}, 'fut_opn_int') THEN 'open_interest'
              WHEN {_EXT} = 'xls' THEN 'index_composition' WHEN {_EXT} = 'pdf' THEN 'quotation' END AS feed
  FROM landed_files
)"""

ROUTE_LANDED_FILES_SQL = f"WITH {ROUTED_CTE} SELECT path, exchange_code, file_date, name, ext, stem, feed FROM routed"

FILES_BY_EXTENSION_SQL = f"""WITH {ROUTED_CTE}
SELECT r.exchange_code, r.ext, count(*) AS files, sum(f.size_bytes) AS bytes, list(r.path ORDER BY r.path) AS paths
FROM routed r JOIN landed_files f USING (path) GROUP BY ALL
"""

FEED_COMPLETENESS_SQL = f"""WITH {ROUTED_CTE}
SELECT exchange_code, file_date,
       bool_or(feed = 'market_summary') AS has_summary, bool_or(feed = 'off_market') AS has_off_market,
       bool_or(feed = 'index_composition') AS has_index, bool_or(feed = 'open_interest') AS has_open_interest,
       bool_or(feed = 'quotation') AS has_quotation,
       CAST(bool_or(feed = 'market_summary')::INT + bool_or(feed = 'off_market')::INT
            + bool_or(feed = 'index_composition')::INT + bool_or(feed = 'open_interest')::INT
            + bool_or(feed = 'quotation')::INT AS INTEGER) AS feeds,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM routed WHERE feed IS NOT NULL AND file_date IS NOT NULL GROUP BY ALL
"""

LATE_ARRIVALS_SQL = f"""WITH {ROUTED_CTE}
SELECT path, exchange_code, feed, file_date, landed_at,
       CAST(CAST(landed_at AS DATE) - file_date AS INTEGER) AS days_late
FROM routed WHERE feed IS NOT NULL AND file_date IS NOT NULL AND CAST(landed_at AS DATE) - file_date >= 2
"""

_MANIFEST_SQL = """
WITH feeds(feed, ext) AS (VALUES ('mkt_summary', '.Z'), ('omts', '.csv'), ('indhist', '.xls'),
                                 ('fut_opn_int', '.xls'), ('quote', '.pdf')),
days AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) t(d)
  WHERE isodow(d) <= 5
),
manifest AS (
  SELECT e.exchange_code, days.date, feeds.feed,
         feeds.feed || strftime(days.date, '%Y-%m-%d') || feeds.ext AS file_name,
         e.exchange_code || '/daily/' || strftime(days.date, '%Y-%m-%d') || '/' || feeds.feed
           || strftime(days.date, '%Y-%m-%d') || feeds.ext AS path,
         'https://feeds.example.invalid/' || feeds.feed || '/' || strftime(days.date, '%Y-%m-%d') || feeds.ext AS url
  FROM (SELECT DISTINCT exchange_code FROM listed_stocks) e CROSS JOIN days CROSS JOIN feeds
)"""

FEED_MANIFEST_SQL = _MANIFEST_SQL.format(start="2024-12-02", end="2024-12-31") + " SELECT * FROM manifest"

PENDING_FEEDS_SQL = (
    _MANIFEST_SQL.format(start="2019-01-01", end="2024-12-31")
    + " SELECT exchange_code, date, feed, path FROM manifest WHERE path NOT IN (SELECT path FROM landed_files)"
)

DUPLICATE_DELIVERIES_SQL = """
SELECT 'summary_lines' AS source, archive AS file, count(*) AS repeated_keys, sum(n) - count(*) AS surplus_rows
FROM (SELECT archive, member, line_no, count(*) AS n FROM summary_lines GROUP BY ALL HAVING count(*) > 1)
GROUP BY archive
UNION ALL
SELECT 'flow_report_rows', path, count(*), sum(n) - count(*)
FROM (SELECT path, line_no, count(*) AS n FROM flow_report_rows GROUP BY ALL HAVING count(*) > 1)
GROUP BY path
"""

UNDECODABLE_FILES_SQL = f"""
SELECT path, feed, {part_sql("path", 1)} AS exchange_code, {iso_sql(part_sql("path", 3))} AS file_date
FROM (
  SELECT DISTINCT archive AS path, 'summary' AS feed FROM summary_lines WHERE member IS NULL
  UNION
  SELECT DISTINCT doc_id, CASE WHEN ends_with(doc_id, '.xls') THEN 'workbook'
                               WHEN ends_with(doc_id, '.pdf') THEN 'pdf' END
  FROM grid_rows WHERE sheet_or_page = 0
)
"""
