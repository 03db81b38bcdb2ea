"""Daily quotation PDFs: section location and the four section extractors.

A quotation arrives as page text (``pdf_pages``) and decoded tables
(``grid_rows``).  Page 1 is a contents page naming every section title, so
sections are searched from page 2.  The page range is found from the text
first, and only grid rows inside it are read.  Row-order logic (stop markers,
header rows) runs in windows partitioned by document page, which a page's
physical size bounds.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exchflow.functions import decimal_text, document_date, file_name, path_part
from exchflow.operators import latest_per_key
from exchflow.plans.sql_fragments import decimal_sql
from exchflow.session import read_table

# Section numbers and the exact titles printed in the quotation.
SECTION_TITLES = {
    1: "SECTION 1: MACRO VIEW OF THE MARKET",
    5: "SECTION 5: BOARD MEETINGS",
    12: "SECTION 12: ALL SHARES INDEX REPORT (SECTOR WISE)",
    13: "SECTION 13: MAIN BOARD DATA FOR THE LAST 6 MONTHS",
}
MACRO_STOP = "PUBLICLY ISSUED DEBT SECURITIES"
SIX_MONTH_STOP = "SECTION 14: DEFAULTER SEGMENT"
SINGLE_PAGE_SECTIONS = (1, 13)
SIX_MONTH_COLUMNS = [
    "listed_capital_m", "market_cap_m", "ready_turnover", "future_turnover", "main_index", "all_share_index",
]


def is_quotation(doc_id: Column) -> Column:
    name = file_name(doc_id)
    return name.startswith("quote") & name.endswith(".pdf")


def section_hits(pages: DataFrame) -> DataFrame:
    """(doc_id, section, page_no) for every page from 2 on whose text holds a section title."""
    spark = pages.sparkSession
    titles = spark.createDataFrame(list(SECTION_TITLES.items()), "section int, title string")
    return (
        pages.where((F.col("page_no") >= 2) & F.col("text").isNotNull())
        .select("doc_id", "page_no", "text")
        .join(F.broadcast(titles), F.col("text").contains(F.col("title")))
        .select("doc_id", "section", "page_no")
    )


def locate(pages: DataFrame) -> DataFrame:
    """Four rows per document: the ascending pages on which each section title appears."""
    spark = pages.sparkSession
    sections = spark.createDataFrame([(s,) for s in SECTION_TITLES], "section int")
    docs = pages.select("doc_id").distinct().crossJoin(F.broadcast(sections))
    found = section_hits(pages).groupBy("doc_id", "section").agg(
        F.sort_array(F.collect_list("page_no")).alias("pages")
    )
    return docs.join(found, ["doc_id", "section"], "left").select(
        "doc_id", "section", F.coalesce(F.col("pages"), F.array().cast("array<int>")).alias("pages")
    )


def locate_sections(spark: SparkSession, root: str) -> DataFrame:
    return locate(read_table(spark, root, "pdf_pages"))


def page_ranges(pages: DataFrame) -> DataFrame:
    """First and last page each section is read from (one page for sections 1 and 13)."""
    hits = section_hits(pages).groupBy("doc_id", "section").agg(
        F.min("page_no").alias("first_page"), F.max("page_no").alias("max_page")
    )
    return hits.select(
        "doc_id", "section", "first_page",
        F.when(F.col("section").isin(*SINGLE_PAGE_SECTIONS), F.col("first_page"))
        .otherwise(F.col("max_page")).alias("last_page"),
    )


def section_page_range(spark: SparkSession, root: str) -> DataFrame:
    """Page range per document and section with the decoded table rows inside it."""
    ranges = page_ranges(read_table(spark, root, "pdf_pages"))
    grid = read_table(spark, root, "grid_rows").select("doc_id", "sheet_or_page")
    inside = grid.join(ranges, "doc_id").where(
        F.col("sheet_or_page").between(F.col("first_page"), F.col("last_page"))
    ).groupBy("doc_id", "section").agg(F.count(F.lit(1)).alias("rows"))
    return ranges.join(inside, ["doc_id", "section"], "left").select(
        "doc_id", "section", "first_page", "last_page",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def titled_pages(pages: DataFrame) -> DataFrame:
    """Pages with their text only where it names a section, so that few texts are kept."""
    named = reduce(or_, (F.col("text").contains(title) for title in SECTION_TITLES.values()))
    return pages.select("doc_id", "page_no", "created", F.when(named, F.col("text")).alias("text"))


def quotation_ranges(pages: DataFrame) -> DataFrame:
    """Page ranges of every section of every quotation document (a small table)."""
    return page_ranges(pages.where(is_quotation(F.col("doc_id"))))


def section_rows(
    pages: DataFrame, grid: DataFrame, section: int, main_only: bool = True, ranges: DataFrame | None = None
) -> DataFrame:
    """Grid rows of quotation documents on the pages a section is read from.

    ``ranges`` (from ``quotation_ranges``) can be passed in when several
    extractors run together, so the page text is searched once.
    """
    ranges = (quotation_ranges(pages) if ranges is None else ranges).where(F.col("section") == section)
    rows = grid.where(is_quotation(F.col("doc_id")) & (F.col("sheet_or_page") > 0))
    if main_only:
        rows = rows.where(F.col("is_main"))
    return rows.join(ranges, "doc_id").where(
        F.col("sheet_or_page").between(F.col("first_page"), F.col("last_page"))
    ).select("doc_id", F.col("sheet_or_page").alias("page_no"), "table_no", "row_no", "cells")


def _before_first(rows: DataFrame, marker: Column, order: list[str]) -> DataFrame:
    """Rows of each page before the first row where ``marker`` holds."""
    w = Window.partitionBy("doc_id", "page_no").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    seen = F.max(F.coalesce(marker, F.lit(False)).cast("int")).over(w)
    return rows.withColumn("__seen", seen).where(F.col("__seen") == 0).drop("__seen")


def _contains_any(cells: Column, text: str) -> Column:
    return F.exists(cells, lambda c: c.contains(text))


def _strip_commas(cells: Column) -> Column:
    return F.transform(cells, lambda c: F.regexp_replace(c, ",", ""))


def macro_view_rows(pages: DataFrame, grid: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    rows = section_rows(pages, grid, 1, ranges=ranges)
    rows = _before_first(rows, _contains_any(F.col("cells"), MACRO_STOP), ["row_no"])
    rows = rows.withColumn("cells", _strip_commas(F.array_compact("cells")))
    per_page = Window.partitionBy("doc_id", "page_no")
    rows = rows.withColumn("__width", F.size("cells")).withColumn("__max", F.max("__width").over(per_page))
    kept = rows.where((F.col("__width") == F.col("__max")) & (F.col("__max") == 4))
    first = Window.partitionBy("doc_id", "page_no").orderBy("row_no")
    kept = kept.withColumn("__rank", F.row_number().over(first)).withColumn(
        "__boards", F.first("cells").over(first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    )
    data = kept.where(F.col("__rank") > 1).select(
        "doc_id", "page_no", "row_no",
        F.get("cells", 0).alias("metric"),
        F.get("__boards", 1).alias("board_1"), F.get("cells", 1).alias("value_1"),
        F.get("__boards", 3).alias("board_2"), F.get("cells", 3).alias("value_2"),
    )
    firsts = latest_per_key(
        data.withColumn("__order", -F.col("row_no")), ["doc_id", "metric"], ["__order"]
    )
    long = firsts.select(
        "doc_id", "page_no", "metric",
        F.explode(F.array(
            F.struct(F.col("board_1").alias("market"), F.col("value_1").alias("value")),
            F.struct(F.col("board_2").alias("market"), F.col("value_2").alias("value")),
        )).alias("b"),
    )
    created = pages.select("doc_id", "page_no", "created")
    return long.join(created, ["doc_id", "page_no"], "left").select(
        "doc_id",
        path_part(F.col("doc_id"), 1).alias("exchange_code"),
        document_date(F.col("created")).alias("date"),
        F.lit("1").alias("c_ex_id"),
        F.col("b.market").alias("market"),
        "metric",
        decimal_text(F.col("b.value")).alias("value"),
    )


# Printed macro-view labels and the warehouse column each one fills.
MACRO_VIEW_COLUMNS = {
    "No. of Listed Companies": "num_listed_companies",
    "Listed Capital (m)": "listed_paid_up_capital",
    "Market Capitalization (m)": "market_capitalization",
    "Traded Volume": "traded_volume",
    "Advancers": "advancers",
    "Decliners": "decliners",
    "Neutral": "neutral",
    "Total Traded Companies": "total",
}


def macro_view_wide(macro: DataFrame) -> DataFrame:
    """One row per document and board with one column per known metric (a pivot on fixed labels)."""
    labels = list(MACRO_VIEW_COLUMNS)
    wide = macro.groupBy("doc_id", "exchange_code", "date", "c_ex_id", "market").pivot("metric", labels).agg(
        F.first("value")
    )
    return wide.select(
        "doc_id", "exchange_code", "date", "c_ex_id", "market",
        *[F.col(f"`{label}`").alias(name) for label, name in MACRO_VIEW_COLUMNS.items()],
    )


def macro_view(spark: SparkSession, root: str) -> DataFrame:
    """Macro-view metrics per board from section 1 of each quotation."""
    return macro_view_rows(read_table(spark, root, "pdf_pages"), read_table(spark, root, "grid_rows"))


def _drop_first(cells: Column) -> Column:
    return F.slice(cells, 2, F.greatest(F.size(cells) - 1, F.lit(0)))


def _header_rows(rows: DataFrame) -> DataFrame:
    """Split each page's rows into its first row (header, first column dropped) and the rest."""
    first = Window.partitionBy("doc_id", "page_no").orderBy("table_no", "row_no")
    whole = first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tagged = rows.withColumn("__rank", F.row_number().over(first)).withColumn(
        "__header", F.first("cells").over(whole)
    )
    return tagged.where(F.col("__rank") > 1).withColumns(
        {"header": _drop_first(F.col("__header")), "values": _drop_first(F.col("cells"))}
    ).drop("__rank", "__header")


def board_meetings_rows(pages: DataFrame, grid: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    rows = section_rows(pages, grid, 5, ranges=ranges)
    rows = rows.where(F.forall("cells", lambda c: c.isNotNull()))
    data = _header_rows(rows)

    def under(name: str) -> Column:
        pos = F.array_position("header", name)
        return F.when(pos > 0, F.get("values", (pos - 1).cast("int")))

    # The printed clock time, whatever the session's time zone.
    clock = F.regexp_extract(under("Time"), r"^([01]\d|2[0-3]):[0-5]\d$", 0)
    minutes = F.make_dt_interval(F.lit(0), F.substring(clock, 1, 2).cast("int"), F.substring(clock, 4, 2).cast("int"))
    stamp = F.when(clock != "", F.try_to_date(under("Date"), "dd-MMM-yyyy").cast("timestamp_ntz") + minutes)
    return data.select(
        "doc_id", "page_no", "row_no",
        path_part(F.col("doc_id"), 1).alias("exchange_code"),
        under("Company").alias("company"),
        under("City").alias("city"),
        under("Subject").alias("subject"),
        stamp.alias("meeting_at"),
    )


def board_meetings(spark: SparkSession, root: str) -> DataFrame:
    """Announced board meetings from section 5, over every page of the section."""
    return board_meetings_rows(read_table(spark, root, "pdf_pages"), read_table(spark, root, "grid_rows"))


def _clean(c: Column, newlines: bool) -> Column:
    text = F.regexp_replace(c, ",", "")
    if newlines:
        text = F.regexp_replace(text, r"[\r\n]", " ")
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def sector_report_rows(pages: DataFrame, grid: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    rows = section_rows(pages, grid, 12, main_only=False, ranges=ranges)
    rows = _before_first(rows, _contains_any(F.col("cells"), SECTION_TITLES[13]), ["table_no", "row_no"])
    rows = rows.withColumn("cells", F.array_compact("cells"))
    per_page = Window.partitionBy("doc_id", "page_no")
    rows = rows.withColumn("__width", F.size("cells")).withColumn("__max", F.max("__width").over(per_page))
    rows = rows.where(F.col("__width") == F.col("__max")).drop("__width", "__max")
    data = _header_rows(rows).withColumn("header", F.transform("header", lambda c: _clean(c, True)))
    sector_pos = F.array_position("header", "Sector Name")
    data = data.withColumn(
        "sector_name",
        F.when(sector_pos > 0, _clean(F.get("values", (sector_pos - 1).cast("int")), True)),
    )
    cells = data.select(
        "doc_id", "page_no", "table_no", "row_no", "sector_name",
        F.posexplode(F.arrays_zip(F.col("header").alias("metric"), F.col("values").alias("raw"))).alias("pos", "mv"),
    )
    return cells.where(F.col("mv.metric").isNull() | (F.col("mv.metric") != "Sector Name")).select(
        "doc_id", "page_no", "table_no", "row_no",
        path_part(F.col("doc_id"), 1).alias("exchange_code"),
        "sector_name",
        F.col("mv.metric").alias("metric"),
        decimal_text(_clean(F.col("mv.raw"), False)).alias("value"),
    ).where(F.col("metric").isNotNull())


def sector_report(spark: SparkSession, root: str) -> DataFrame:
    """Sector-wise all-shares index report from section 12, every table of its pages."""
    return sector_report_rows(read_table(spark, root, "pdf_pages"), read_table(spark, root, "grid_rows"))


def six_month_rows(pages: DataFrame, grid: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    rows = section_rows(pages, grid, 13, ranges=ranges)
    order = Window.partitionBy("doc_id", "page_no").orderBy("row_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    started = F.max(F.coalesce(F.get("cells", 0).contains(SECTION_TITLES[13]), F.lit(False)).cast("int")).over(order)
    rows = rows.withColumn("__started", started).where(F.col("__started") == 1)
    cleaned = F.transform(
        F.array_compact("cells"), lambda c: F.regexp_replace(F.regexp_replace(c, r"\s+", " "), ",", "")
    )
    rows = rows.withColumn("cells", cleaned)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    stopped = F.max(F.exists("cells", lambda c: c == SIX_MONTH_STOP)).over(before)
    rows = rows.withColumn("__stopped", stopped).where(~F.coalesce("__stopped", F.lit(False)))
    measures = [decimal_text(F.get("cells", i)) for i in range(1, 7)]
    kept = rows.where((F.size("cells") == 7) & F.greatest(*[m.isNotNull() for m in measures]))
    return kept.select(
        "doc_id", "row_no",
        path_part(F.col("doc_id"), 1).alias("exchange_code"),
        F.get("cells", 0).alias("month"),
        *[m.alias(n) for m, n in zip(measures, SIX_MONTH_COLUMNS)],
    )


def six_month_summary(spark: SparkSession, root: str) -> DataFrame:
    """Main-board data of the last six months from section 13."""
    return six_month_rows(read_table(spark, root, "pdf_pages"), read_table(spark, root, "grid_rows"))


def meetings_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Announced meetings per exchange, month and subject."""
    m = board_meetings(spark, root).where(F.col("meeting_at").isNotNull())
    return m.groupBy(
        "exchange_code", F.year("meeting_at").alias("year"), F.month("meeting_at").alias("month"), "subject"
    ).agg(F.count(F.lit(1)).alias("meetings"), F.countDistinct("company").alias("companies"))


def sector_index_history(spark: SparkSession, root: str) -> DataFrame:
    """Each sector's index value by report date, with change against the previous report."""
    pages = read_table(spark, root, "pdf_pages")
    report = sector_report_rows(pages, read_table(spark, root, "grid_rows")).where(
        (F.col("metric") == "Index") & F.col("value").isNotNull() & F.col("sector_name").isNotNull()
    )
    dates = pages.where(F.col("page_no") == 1).select("doc_id", document_date(F.col("created")).alias("date"))
    dated = report.join(dates, "doc_id").where(F.col("date").isNotNull())
    daily = latest_per_key(
        dated.select("exchange_code", "sector_name", "date", "doc_id", "page_no", "table_no", "row_no", "value"),
        ["exchange_code", "sector_name", "date"],
        ["doc_id", "page_no", "table_no", "row_no"],
    )
    w = Window.partitionBy("exchange_code", "sector_name").orderBy("date")
    out = daily.select("exchange_code", "sector_name", "date", "value", F.lag("value").over(w).alias("prev_value"))
    return out.withColumn(
        "pct_change", F.when(F.col("prev_value") != 0, F.col("value") / F.col("prev_value") - 1)
    )


LOCATE_SECTIONS_SQL = """
WITH titles(section, title) AS (VALUES
  (1, 'SECTION 1: MACRO VIEW OF THE MARKET'), (5, 'SECTION 5: BOARD MEETINGS'),
  (12, 'SECTION 12: ALL SHARES INDEX REPORT (SECTOR WISE)'),
  (13, 'SECTION 13: MAIN BOARD DATA FOR THE LAST 6 MONTHS')),
docs AS (SELECT DISTINCT doc_id FROM pdf_pages)
SELECT d.doc_id, t.section,
       coalesce((SELECT list(p.page_no ORDER BY p.page_no) FROM pdf_pages p
                 WHERE p.doc_id = d.doc_id AND p.page_no >= 2 AND contains(p.text, t.title)), []) AS pages
FROM docs d CROSS JOIN titles t
"""

SECTION_PAGE_RANGE_SQL = """
WITH titles(section, title) AS (VALUES
  (1, 'SECTION 1: MACRO VIEW OF THE MARKET'), (5, 'SECTION 5: BOARD MEETINGS'),
  (12, 'SECTION 12: ALL SHARES INDEX REPORT (SECTOR WISE)'),
  (13, 'SECTION 13: MAIN BOARD DATA FOR THE LAST 6 MONTHS')),
hits AS (
  SELECT p.doc_id, t.section, min(p.page_no) AS first_page, max(p.page_no) AS max_page
  FROM pdf_pages p JOIN titles t ON p.page_no >= 2 AND contains(p.text, t.title) GROUP BY ALL
),
ranges AS (
  SELECT doc_id, section, first_page,
         CASE WHEN section IN (1, 13) THEN first_page ELSE max_page END AS last_page FROM hits
)
SELECT r.doc_id, r.section, r.first_page, r.last_page,
       (SELECT count(*) FROM grid_rows g WHERE g.doc_id = r.doc_id
          AND g.sheet_or_page BETWEEN r.first_page AND r.last_page) AS rows
FROM ranges r
"""

_QUOTE_DOC = "starts_with(string_split(doc_id, '/')[-1], 'quote') AND ends_with(string_split(doc_id, '/')[-1], '.pdf')"


def _pages_sql(title: str, single: bool) -> str:
    last = "min(page_no)" if single else "max(page_no)"
    return (
        f"SELECT doc_id, min(page_no) AS first_page, {last} AS last_page FROM pdf_pages "
        f"WHERE page_no >= 2 AND contains(text, '{title}') AND {_QUOTE_DOC} GROUP BY doc_id"
    )


MACRO_VIEW_SQL = f"""
WITH pages AS ({_pages_sql(SECTION_TITLES[1], True)}),
page_rows AS (
  SELECT g.doc_id, g.sheet_or_page AS page_no, g.row_no, g.cells
  FROM grid_rows g JOIN pages p ON g.doc_id = p.doc_id AND g.sheet_or_page = p.first_page
  WHERE g.is_main
),
stops AS (
  SELECT doc_id, min(row_no) AS stop_row FROM page_rows
  WHERE len(list_filter(cells, lambda c: contains(c, '{MACRO_STOP}'))) > 0 GROUP BY doc_id
),
cleaned AS (
  SELECT r.doc_id, r.page_no, r.row_no,
         list_transform(list_filter(r.cells, lambda c: c IS NOT NULL), lambda c: replace(c, ',', '')) AS cells
  FROM page_rows r LEFT JOIN stops s USING (doc_id)
  WHERE s.stop_row IS NULL OR r.row_no < s.stop_row
),
widths AS (SELECT doc_id, max(len(cells)) AS width FROM cleaned GROUP BY doc_id),
kept AS (
  SELECT c.* FROM cleaned c JOIN widths w USING (doc_id) WHERE len(c.cells) = w.width AND w.width = 4
),
boards AS (SELECT doc_id, arg_min(cells, row_no) AS b, min(row_no) AS header_row FROM kept GROUP BY doc_id),
metrics AS (
  SELECT k.doc_id, any_value(k.page_no) AS page_no, k.cells[1] AS metric,
         arg_min(k.cells, k.row_no) AS cells, any_value(b.b) AS b
  FROM kept k JOIN boards b USING (doc_id) WHERE k.row_no > b.header_row GROUP BY k.doc_id, k.cells[1]
),
created AS (SELECT doc_id, page_no, created FROM pdf_pages)
SELECT m.doc_id, string_split(m.doc_id, '/')[1] AS exchange_code,
       CASE WHEN regexp_full_match(substr(c.created, 3, 8), '[0-9]{{8}}')
            THEN CAST(try_strptime(substr(c.created, 3, 8), '%Y%m%d') AS DATE) END AS date,
       '1' AS c_ex_id, x.market, m.metric, {decimal_sql("x.value")} AS value
FROM metrics m
CROSS JOIN LATERAL (VALUES (m.b[2], m.cells[2]), (m.b[4], m.cells[4])) AS x(market, value)
LEFT JOIN created c ON c.doc_id = m.doc_id AND c.page_no = m.page_no
"""

BOARD_MEETINGS_SQL = f"""
WITH pages AS ({_pages_sql(SECTION_TITLES[5], False)}),
page_rows AS (
  SELECT g.doc_id, g.sheet_or_page AS page_no, g.table_no, g.row_no, g.cells
  FROM grid_rows g JOIN pages p ON g.doc_id = p.doc_id AND g.sheet_or_page BETWEEN p.first_page AND p.last_page
  WHERE g.is_main AND g.sheet_or_page > 0 AND len(list_filter(g.cells, lambda c: c IS NULL)) = 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id, page_no ORDER BY table_no, row_no) AS rn FROM page_rows
),
headers AS (SELECT doc_id, page_no, cells[2:] AS header FROM ranked WHERE rn = 1),
data AS (
  SELECT r.doc_id, r.page_no, r.row_no, r.cells[2:] AS v, h.header FROM ranked r JOIN headers h USING (doc_id, page_no)
  WHERE r.rn > 1
),
named AS (
  SELECT doc_id, page_no, row_no,
         CASE WHEN list_position(header, 'Company') > 0 THEN v[list_position(header, 'Company')] END AS company,
         CASE WHEN list_position(header, 'City') > 0 THEN v[list_position(header, 'City')] END AS city,
         CASE WHEN list_position(header, 'Subject') > 0 THEN v[list_position(header, 'Subject')] END AS subject,
         CASE WHEN list_position(header, 'Date') > 0 THEN v[list_position(header, 'Date')] END AS d,
         CASE WHEN list_position(header, 'Time') > 0 THEN v[list_position(header, 'Time')] END AS t
  FROM data
)
SELECT doc_id, page_no, row_no, string_split(doc_id, '/')[1] AS exchange_code, company, city, subject,
       try_strptime(d || ' ' || t, '%d-%b-%Y %H:%M') AS meeting_at
FROM named
"""

SECTOR_REPORT_SQL = f"""
WITH pages AS ({_pages_sql(SECTION_TITLES[12], False)}),
page_rows AS (
  SELECT g.doc_id, g.sheet_or_page AS page_no, g.table_no, g.row_no, g.cells
  FROM grid_rows g JOIN pages p ON g.doc_id = p.doc_id AND g.sheet_or_page BETWEEN p.first_page AND p.last_page
  WHERE g.sheet_or_page > 0
),
stops AS (
  SELECT doc_id, page_no, min((table_no, row_no)) AS stop_at FROM page_rows
  WHERE len(list_filter(cells, lambda c: contains(c, '{SECTION_TITLES[13]}'))) > 0 GROUP BY doc_id, page_no
),
before AS (
  SELECT r.doc_id, r.page_no, r.table_no, r.row_no, list_filter(r.cells, lambda c: c IS NOT NULL) AS cells
  FROM page_rows r LEFT JOIN stops s USING (doc_id, page_no)
  WHERE s.stop_at IS NULL OR (r.table_no, r.row_no) < s.stop_at
),
widest AS (
  SELECT b.* FROM before b
  JOIN (SELECT doc_id, page_no, max(len(cells)) AS w FROM before GROUP BY doc_id, page_no) m USING (doc_id, page_no)
  WHERE len(b.cells) = m.w
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY doc_id, page_no ORDER BY table_no, row_no) AS rn FROM widest),
headers AS (
  SELECT doc_id, page_no,
         list_transform(cells[2:], lambda c: regexp_replace(regexp_replace(replace(c, ',', ''), '[\\r\\n]', ' ', 'g'), '^\\s+|\\s+$', '', 'g')) AS header
  FROM ranked WHERE rn = 1
),
data AS (
  SELECT r.doc_id, r.page_no, r.table_no, r.row_no, r.cells[2:] AS v, h.header
  FROM ranked r JOIN headers h USING (doc_id, page_no) WHERE r.rn > 1
),
cells AS (
  SELECT d.*, i, d.header[i] AS metric, d.v[i] AS raw,
         CASE WHEN list_position(d.header, 'Sector Name') > 0
              THEN regexp_replace(regexp_replace(replace(d.v[list_position(d.header, 'Sector Name')], ',', ''),
                                                 '[\\r\\n]', ' ', 'g'), '^\\s+|\\s+$', '', 'g') END AS sector_name
  FROM data d, LATERAL (SELECT unnest(generate_series(1, greatest(len(d.header), len(d.v)))) AS i)
)
SELECT doc_id, page_no, table_no, row_no, string_split(doc_id, '/')[1] AS exchange_code, sector_name, metric,
       {decimal_sql("regexp_replace(replace(raw, ',', ''), '^\\s+|\\s+$', '', 'g')")} AS value
FROM cells WHERE metric IS NOT NULL AND metric <> 'Sector Name'
"""

SIX_MONTH_SUMMARY_SQL = f"""
WITH pages AS ({_pages_sql(SECTION_TITLES[13], True)}),
page_rows AS (
  SELECT g.doc_id, g.row_no, g.cells
  FROM grid_rows g JOIN pages p ON g.doc_id = p.doc_id AND g.sheet_or_page = p.first_page
  WHERE g.is_main
),
starts AS (
  SELECT doc_id, min(row_no) AS start_row FROM page_rows WHERE contains(cells[1], '{SECTION_TITLES[13]}') GROUP BY doc_id
),
cleaned AS (
  SELECT r.doc_id, r.row_no,
         list_transform(list_filter(r.cells, lambda c: c IS NOT NULL),
                        lambda c: replace(regexp_replace(c, '\\s+', ' ', 'g'), ',', '')) AS cells
  FROM page_rows r JOIN starts s ON r.doc_id = s.doc_id AND r.row_no >= s.start_row
),
stops AS (
  SELECT doc_id, min(row_no) AS stop_row FROM cleaned WHERE list_contains(cells, '{SIX_MONTH_STOP}') GROUP BY doc_id
),
kept AS (
  SELECT c.* FROM cleaned c LEFT JOIN stops s USING (doc_id) WHERE s.stop_row IS NULL OR c.row_no <= s.stop_row
),
typed AS (
  SELECT doc_id, row_no, cells[1] AS month,
         {decimal_sql("cells[2]")} AS listed_capital_m, {decimal_sql("cells[3]")} AS market_cap_m,
         {decimal_sql("cells[4]")} AS ready_turnover, {decimal_sql("cells[5]")} AS future_turnover,
         {decimal_sql("cells[6]")} AS main_index, {decimal_sql("cells[7]")} AS all_share_index
  FROM kept WHERE len(cells) = 7
)
SELECT doc_id, row_no, string_split(doc_id, '/')[1] AS exchange_code, month, listed_capital_m, market_cap_m,
       ready_turnover, future_turnover, main_index, all_share_index
FROM typed
WHERE coalesce(listed_capital_m, market_cap_m, ready_turnover, future_turnover, main_index, all_share_index) IS NOT NULL
"""

MEETINGS_BY_MONTH_SQL = f"""
SELECT exchange_code, CAST(year(meeting_at) AS INTEGER) AS year, CAST(month(meeting_at) AS INTEGER) AS month,
       subject, count(*) AS meetings, count(DISTINCT company) AS companies
FROM ({BOARD_MEETINGS_SQL}) WHERE meeting_at IS NOT NULL GROUP BY ALL
"""

SECTOR_INDEX_HISTORY_SQL = f"""
WITH report AS ({SECTOR_REPORT_SQL}),
dates AS (
  SELECT doc_id, CASE WHEN regexp_full_match(substr(created, 3, 8), '[0-9]{{8}}')
                      THEN CAST(try_strptime(substr(created, 3, 8), '%Y%m%d') AS DATE) END AS date
  FROM pdf_pages WHERE page_no = 1
),
daily AS (
  SELECT r.exchange_code, r.sector_name, d.date, arg_max(r.value, (r.doc_id, r.page_no, r.table_no, r.row_no)) AS value
  FROM report r JOIN dates d USING (doc_id)
  WHERE r.metric = 'Index' AND r.value IS NOT NULL AND r.sector_name IS NOT NULL AND d.date IS NOT NULL
  GROUP BY ALL
)
SELECT exchange_code, sector_name, date, value, lag(value) OVER w AS prev_value,
       CASE WHEN lag(value) OVER w <> 0 THEN value / lag(value) OVER w - 1 END AS pct_change
FROM daily WINDOW w AS (PARTITION BY exchange_code, sector_name ORDER BY date)
"""
