"""Daily price bars from downloaded price histories, and bar analytics.

A symbol's history may arrive in several overlapping downloads; a stock and
date keeps the row of the greatest file path (then line).  The previous close
(``ldcp``) is a lag per stock by date.  After de-duplication a stock carries
at most one row per trading day, so every per-stock window is bounded by the
calendar (about 260 rows a year), however large the feed grows.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exchflow.functions import calendar_parts, parse_trade_date
from exchflow.operators import latest_per_key
from exchflow.plans.sql_fragments import trade_date_sql
from exchflow.session import read_stored, read_table, stage, work_folder
from exchflow.sinks import partitioned_writer, with_audit

BAR_COLUMNS = [
    "stock_id", "date", "open", "high", "low", "close", "volume", "ldcp",
    "year", "month", "day", "quarter",
]

TREND_ORIGIN = dt.date(2019, 1, 1)
# Exact type for sums of printed numbers, with room for sixteen digits before the point and twelve after it.
PRICE_DECIMAL = "decimal(28,12)"


def symbol_lookup(stocks: DataFrame) -> DataFrame:
    """One stock per exact symbol: the greatest stock_id and its exchange and name."""
    return latest_per_key(
        stocks.select("symbol", "stock_id", "exchange_code", "company_name"), ["symbol"], ["stock_id"]
    ).select("symbol", "stock_id", "exchange_code", "company_name")


def stock_symbol_lookup(spark: SparkSession, root: str) -> DataFrame:
    return symbol_lookup(read_table(spark, root, "listed_stocks"))


def dated_rows(rows: DataFrame) -> DataFrame:
    """History rows with ``date`` parsed from ``trade_date``; unparseable dates are dropped."""
    return rows.withColumn("date", parse_trade_date(F.col("trade_date"))).where(F.col("date").isNotNull())


def symbol_ids(stocks: DataFrame) -> DataFrame:
    """(symbol, stock_id) with the greatest id per symbol: the join-side lookup, two columns wide."""
    return stocks.groupBy("symbol").agg(F.max("stock_id").alias("stock_id"))


def resolve_symbols(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Attach stock_id by exact symbol; unknown symbols are dropped."""
    return rows.join(ids.select("symbol", "stock_id"), "symbol", "inner")


def unknown_symbol_rows(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """History rows whose symbol matches no listed stock (the bar load's rejects)."""
    return rows.join(lookup.select("symbol"), "symbol", "left_anti")


def one_bar_per_day(rows: DataFrame) -> DataFrame:
    """Per stock and date, the row of the greatest path, then line."""
    picked = latest_per_key(
        rows.select("stock_id", "date", "path", "line_no", "open", "high", "low", "close", "volume"),
        ["stock_id", "date"],
        ["path", "line_no"],
    )
    return picked.drop("path", "line_no")


def finish_bars(bars: DataFrame) -> DataFrame:
    """Previous close per stock and the calendar parts of the date."""
    w = Window.partitionBy("stock_id").orderBy("date")
    return bars.withColumn("ldcp", F.lag("close").over(w)).withColumns(
        calendar_parts(F.col("date"))
    ).select(*BAR_COLUMNS)


def daily_bars(rows: DataFrame, stocks: DataFrame) -> DataFrame:
    return finish_bars(one_bar_per_day(resolve_symbols(dated_rows(rows), symbol_ids(stocks))))


def load_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """One bar per listed stock and trading day with previous close and calendar parts."""
    return daily_bars(read_table(spark, root, "price_history_rows"), read_table(spark, root, "listed_stocks"))


def write_daily_bars(bars: DataFrame, path: str, as_of: dt.date | None = None) -> None:
    """Append bars with audit columns to ``stock_daily_data`` by column name, partitioned by year."""
    partitioned_writer(with_audit(bars.select(*BAR_COLUMNS), as_of), ["year"]).parquet(path)


def load_bars_into(rows: DataFrame, stocks: DataFrame, warehouse: str) -> None:
    """Append the daily bars of ``rows`` to ``stock_daily_data`` and their rejects beside it.

    Rows whose symbol matches no listed stock go to ``stock_daily_rejects``
    with the reason; rows without a readable date are left to ``bar_quality_flags``.
    Bars of stock days and reject rows that are stored already are left as they
    are, so a repeated load adds nothing.
    """
    spark = rows.sparkSession
    table, rejects_table = f"{warehouse}/stock_daily_data", f"{warehouse}/stock_daily_rejects"
    bars = daily_bars(rows, stocks)
    stored = read_stored(spark, table, "stock_id long, date date")
    # Written first, because the anti-join reads the table that the rows go to.
    write_daily_bars(stage(bars.join(stored, ["stock_id", "date"], "left_anti"), "new-bars"), table)
    rejects = unknown_symbol_rows(rows, symbol_ids(stocks)).withColumn("reason", F.lit("unknown_symbol"))
    known = read_stored(spark, rejects_table, "path string, line_no int")
    stage(rejects.join(known, ["path", "line_no"], "left_anti"), "new-rejects").write.mode("append").parquet(rejects_table)


def unresolved_symbols(spark: SparkSession, root: str) -> DataFrame:
    """History symbols with no listed stock, with rows, files and date span."""
    rows = read_table(spark, root, "price_history_rows")
    unknown = unknown_symbol_rows(rows, symbol_ids(read_table(spark, root, "listed_stocks")))
    parsed = parse_trade_date(F.col("trade_date"))
    return unknown.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("path").alias("files"),
        F.min(parsed).alias("first_date"),
        F.max(parsed).alias("last_date"),
    )


def bar_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Symbol days delivered with at least two different value tuples."""
    rows = dated_rows(read_table(spark, root, "price_history_rows"))
    return (
        rows.groupBy("symbol", "date")
        .agg(
            F.size(F.collect_set(F.struct("open", "high", "low", "close", "volume"))).cast("bigint").alias("versions"),
            F.countDistinct("path").alias("files"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
            F.max("path").alias("kept_path"),
        )
        .where(F.col("versions") >= 2)
    )


def bar_quality_flags(spark: SparkSession, root: str) -> DataFrame:
    """One row per history row and issue; clean rows do not appear."""
    rows = read_table(spark, root, "price_history_rows")
    prices = ["open", "high", "low", "close"]
    issues = [
        ("bad_date", parse_trade_date(F.col("trade_date")).isNull()),
        ("close_outside_range", (F.col("close") < F.col("low")) | (F.col("close") > F.col("high"))),
        ("open_outside_range", (F.col("open") < F.col("low")) | (F.col("open") > F.col("high"))),
        ("high_below_low", F.col("high") < F.col("low")),
        ("missing_value", F.greatest(*[F.col(c).isNull() for c in [*prices, "volume"]])),
        ("non_positive_price", F.greatest(*[F.coalesce(F.col(c) <= 0, F.lit(False)) for c in prices])),
    ]
    flagged = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in issues]),
        lambda x: x.isNotNull(),
    )
    return rows.select("path", "line_no", "symbol", F.explode(flagged).alias("issue"))


def append_bars_with_carryover(
    spark: SparkSession, root: str, cutoff: dt.date = dt.date(2024, 1, 1)
) -> DataFrame:
    """Store the bars before ``cutoff``, then load the later period on top of them.

    The new load reads only each stock's last stored bar from the table,
    unions it in front of the new rows, lags, and drops it again, so the
    first new bar's ``ldcp`` continues the stored series.  Stored bars are
    never rewritten.
    """
    rows = read_table(spark, root, "price_history_rows")
    stocks = read_table(spark, root, "listed_stocks")
    table = f"{work_folder(spark, 'stock_daily_data')}/stock_daily_data"
    stored = daily_bars(rows, stocks).where(F.col("date") < F.lit(cutoff))
    write_daily_bars(stored, table)

    new_rows = dated_rows(rows).where(F.col("date") >= F.lit(cutoff))
    new_bars = one_bar_per_day(resolve_symbols(new_rows, symbol_ids(stocks)))
    new_bars = carry_over(spark.read.schema(stored.schema).parquet(table), new_bars)
    write_daily_bars(new_bars, table)
    return spark.read.schema(stored.schema).parquet(table).where(F.col("date") >= F.lit(cutoff)).select(*BAR_COLUMNS)


def carry_over(stored: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Finish new bars with each stock's last stored close as the first ``ldcp``."""
    last = stored.groupBy("stock_id").agg(F.max_by(F.struct("date", "close"), "date").alias("b")).select(
        "stock_id", F.col("b.date").alias("date"), F.col("b.close").alias("close")
    )
    cols = ["stock_id", "date", "open", "high", "low", "close", "volume"]
    carried = last.select(
        "stock_id", "date", F.lit(None).cast("double").alias("open"), F.lit(None).cast("double").alias("high"),
        F.lit(None).cast("double").alias("low"), "close", F.lit(None).cast("bigint").alias("volume"),
        F.lit(True).alias("__carried"),
    )
    both = new_bars.select(*cols, F.lit(False).alias("__carried")).unionByName(carried)
    w = Window.partitionBy("stock_id").orderBy("date")
    return (
        both.withColumn("ldcp", F.lag("close").over(w))
        .where(~F.col("__carried"))
        .withColumns(calendar_parts(F.col("date")))
        .select(*BAR_COLUMNS)
    )


def returns(bars: DataFrame) -> DataFrame:
    ratio = F.col("close") / F.col("ldcp")
    return bars.select(
        "stock_id",
        "date",
        "close",
        "ldcp",
        F.when(F.col("ldcp") != 0, ratio - 1).alias("ret"),
        F.when((F.col("close") > 0) & (F.col("ldcp") > 0), F.ln(ratio)).alias("log_ret"),
    )


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Simple and log return of every bar from close and previous close."""
    return returns(load_daily_bars(spark, root))


def rolling_volatility(rets: DataFrame, bars: int = 20) -> DataFrame:
    """Sample standard deviation of the last ``bars`` returns (bars, not days), and annualised."""
    w = Window.partitionBy("stock_id").orderBy("date").rowsBetween(-(bars - 1), 0)
    vol = F.when(F.count("ret").over(w) == bars, F.stddev_samp("ret").over(w))
    return rets.select("stock_id", "date", vol.alias(f"vol_{bars}")).withColumn(
        f"ann_vol_{bars}", F.col(f"vol_{bars}") * F.lit(math.sqrt(252))
    )


def rolling_volatility_20d(spark: SparkSession, root: str) -> DataFrame:
    return rolling_volatility(daily_returns(spark, root), 20)


def with_moving_averages(bars: DataFrame) -> DataFrame:
    """20- and 50-bar moving averages of close and whether close is above the 50-bar one.

    Window sums run in decimal, so "close above its average" is decided
    exactly (``close * 50 > sum``) instead of on a rounded float mean.  Where a
    close doesn't fit the decimal type, the window is summed as floats.
    """
    base = Window.partitionBy("stock_id").orderBy("date")
    w20, w50 = base.rowsBetween(-19, 0), base.rowsBetween(-49, 0)
    exact = F.col("close").try_cast(PRICE_DECIMAL)
    out = bars.select("stock_id", "date", "close", exact.alias("__close"), *(
        F.when(F.count("close").over(w) == n, value).alias(name)
        for n, w in ((20, w20), (50, w50))
        for name, value in (
            (f"__exact{n}", F.when(F.count(exact).over(w) == n, F.sum(exact).over(w))), (f"__sum{n}", F.sum("close").over(w))
        )
    ))
    return out.select(
        "stock_id",
        "date",
        "close",
        *((F.coalesce(F.col(f"__exact{n}").cast("double"), f"__sum{n}") / n).alias(f"ma_{n}") for n in (20, 50)),
        F.coalesce(F.col("__close") * 50 > F.col("__exact50"), F.col("close") * 50 > F.col("__sum50")).alias("above_ma_50"),
    )


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    return with_moving_averages(load_daily_bars(spark, root))


def weekdays_between(first: F.Column, last: F.Column) -> F.Column:
    """Number of Monday-to-Friday dates from ``first`` to ``last`` inclusive (closed form)."""
    n = F.datediff(last, first) + 1
    rem = n % 7
    w = F.weekday(first)
    extra = F.greatest(F.lit(0), F.least(rem, 5 - w)) + F.greatest(F.lit(0), w + rem - 7)
    return (F.floor(n / 7) * 5 + extra).cast("bigint")


def coverage(bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Bars per listed stock and the weekdays inside its span that lack a bar."""
    per_stock = bars.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.when(F.col("day") < 5, 1)).alias("weekday_bars"),
    )
    joined = stocks.select("stock_id", "symbol").join(per_stock, "stock_id", "left")
    return joined.select(
        "stock_id",
        "symbol",
        F.coalesce(F.col("bars"), F.lit(0)).cast("bigint").alias("bars"),
        "first_date",
        "last_date",
        (weekdays_between(F.col("first_date"), F.col("last_date")) - F.col("weekday_bars")).alias(
            "missing_weekdays"
        ),
    )


def stock_coverage(spark: SparkSession, root: str) -> DataFrame:
    return coverage(load_daily_bars(spark, root), read_table(spark, root, "listed_stocks"))


def trend_fit(bars: DataFrame, origin: dt.date = TREND_ORIGIN) -> DataFrame:
    """Least-squares fit of log close on days since ``origin``, per stock (bars with close > 0)."""
    xy = bars.where(F.col("close") > 0).select(
        "stock_id",
        F.datediff(F.col("date"), F.lit(origin)).cast("double").alias("x"),
        F.ln("close").alias("y"),
    )
    fit = xy.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("x").alias("dates"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2_raw"),
        F.var_pop("y").alias("var_y"),
    )
    return fit.where(F.col("dates") >= 2).select(
        "stock_id", "n", "slope", "intercept",
        F.when(F.col("var_y") > 0, F.col("r2_raw")).alias("r2"),
    )


def close_trend_fit(spark: SparkSession, root: str) -> DataFrame:
    return trend_fit(load_daily_bars(spark, root))


_LOOKUP_CTE = """lookup AS (
  SELECT symbol, max(stock_id) AS stock_id FROM listed_stocks GROUP BY symbol
)"""

BARS_CTE = f"""{_LOOKUP_CTE},
parsed AS (
  SELECT r.*, {trade_date_sql("r.trade_date")} AS date FROM price_history_rows r
),
picked AS (
  SELECT l.stock_id, p.date, p.open, p.high, p.low, p.close, p.volume,
         row_number() OVER (PARTITION BY l.stock_id, p.date ORDER BY p.path DESC, p.line_no DESC) AS rn
  FROM parsed p JOIN lookup l USING (symbol) WHERE p.date IS NOT NULL
),
bars AS (
  SELECT stock_id, date, open, high, low, close, volume,
         lag(close) OVER (PARTITION BY stock_id ORDER BY date) AS ldcp,
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(isodow(date) - 1 AS INTEGER) AS day, CAST(quarter(date) AS INTEGER) AS quarter
  FROM picked WHERE rn = 1
)"""

LOAD_DAILY_BARS_SQL = f"WITH {BARS_CTE} SELECT * FROM bars"

APPEND_BARS_WITH_CARRYOVER_SQL = f"WITH {BARS_CTE} SELECT * FROM bars WHERE date >= DATE '2024-01-01'"

STOCK_SYMBOL_LOOKUP_SQL = """
SELECT symbol, arg_max(stock_id, stock_id) AS stock_id, arg_max(exchange_code, stock_id) AS exchange_code,
       arg_max(company_name, stock_id) AS company_name
FROM listed_stocks GROUP BY symbol
"""

UNRESOLVED_SYMBOLS_SQL = f"""
SELECT symbol, count(*) AS rows, count(DISTINCT path) AS files,
       min({trade_date_sql("trade_date")}) AS first_date, max({trade_date_sql("trade_date")}) AS last_date
FROM price_history_rows WHERE symbol NOT IN (SELECT symbol FROM listed_stocks WHERE symbol IS NOT NULL)
GROUP BY symbol
"""

BAR_CONFLICTS_SQL = f"""
WITH parsed AS (
  SELECT *, {trade_date_sql("trade_date")} AS date FROM price_history_rows
)
SELECT symbol, date, count(DISTINCT (open, high, low, close, volume)) AS versions,
       count(DISTINCT path) AS files, min(close) AS min_close, max(close) AS max_close,
       max(path) AS kept_path
FROM parsed WHERE date IS NOT NULL GROUP BY symbol, date
HAVING count(DISTINCT (open, high, low, close, volume)) >= 2
"""

BAR_QUALITY_FLAGS_SQL = f"""
SELECT path, line_no, symbol, issue FROM (
  SELECT path, line_no, symbol, 'bad_date' AS issue FROM price_history_rows
    WHERE {trade_date_sql("trade_date")} IS NULL
  UNION ALL SELECT path, line_no, symbol, 'close_outside_range' FROM price_history_rows
    WHERE close < low OR close > high
  UNION ALL SELECT path, line_no, symbol, 'open_outside_range' FROM price_history_rows
    WHERE open < low OR open > high
  UNION ALL SELECT path, line_no, symbol, 'high_below_low' FROM price_history_rows WHERE high < low
  UNION ALL SELECT path, line_no, symbol, 'missing_value' FROM price_history_rows
    WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
  UNION ALL SELECT path, line_no, symbol, 'non_positive_price' FROM price_history_rows
    WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
)
"""

DAILY_RETURNS_SQL = f"""
WITH {BARS_CTE}
SELECT stock_id, date, close, ldcp,
       CASE WHEN ldcp <> 0 THEN close / ldcp - 1 END AS ret,
       CASE WHEN close > 0 AND ldcp > 0 THEN ln(close / ldcp) END AS log_ret
FROM bars
"""

ROLLING_VOLATILITY_20D_SQL = f"""
WITH {BARS_CTE},
r AS (SELECT stock_id, date, CASE WHEN ldcp <> 0 THEN close / ldcp - 1 END AS ret FROM bars),
w AS (
  SELECT stock_id, date,
         count(ret) OVER win AS n, stddev_samp(ret) OVER win AS sd
  FROM r WINDOW win AS (PARTITION BY stock_id ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT stock_id, date, CASE WHEN n = 20 THEN sd END AS vol_20,
       CASE WHEN n = 20 THEN sd * sqrt(252) END AS ann_vol_20
FROM w
"""

MOVING_AVERAGES_SQL = f"""
WITH {BARS_CTE},
w AS (
  SELECT stock_id, date, close, TRY_CAST(close AS DECIMAL(28, 12)) AS exact,
         count(close) OVER (PARTITION BY stock_id ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n20,
         sum(TRY_CAST(close AS DECIMAL(28, 12))) OVER (PARTITION BY stock_id ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20,
         count(close) OVER (PARTITION BY stock_id ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS n50,
         sum(TRY_CAST(close AS DECIMAL(28, 12))) OVER (PARTITION BY stock_id ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS s50
  FROM bars
)
SELECT stock_id, date, close, CASE WHEN n20 = 20 THEN CAST(s20 AS DOUBLE) / 20 END AS ma_20,
       CASE WHEN n50 = 50 THEN CAST(s50 AS DOUBLE) / 50 END AS ma_50,
       CASE WHEN n50 = 50 THEN exact * 50 > s50 END AS above_ma_50
FROM w
"""

STOCK_COVERAGE_SQL = f"""
WITH {BARS_CTE},
per AS (SELECT stock_id, count(*) AS bars, min(date) AS first_date, max(date) AS last_date
        FROM bars GROUP BY stock_id),
missing AS (
  SELECT p.stock_id, count(*) FILTER (WHERE isodow(d.day) <= 5 AND b.stock_id IS NULL) AS missing_weekdays
  FROM per p
  CROSS JOIN LATERAL (SELECT unnest(generate_series(p.first_date, p.last_date, INTERVAL 1 DAY)) AS day) d
  LEFT JOIN bars b ON b.stock_id = p.stock_id AND b.date = CAST(d.day AS DATE)
  GROUP BY p.stock_id
)
SELECT s.stock_id, s.symbol, coalesce(p.bars, 0) AS bars, p.first_date, p.last_date, m.missing_weekdays
FROM listed_stocks s LEFT JOIN per p USING (stock_id) LEFT JOIN missing m USING (stock_id)
"""

CLOSE_TREND_FIT_SQL = f"""
WITH {BARS_CTE},
xy AS (SELECT stock_id, CAST(date - DATE '2019-01-01' AS DOUBLE) AS x, ln(close) AS y FROM bars WHERE close > 0)
SELECT stock_id, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN var_pop(y) > 0 THEN regr_sxy(y, x) * regr_sxy(y, x) / (regr_sxx(y, x) * regr_syy(y, x)) END AS r2
FROM xy GROUP BY stock_id HAVING count(DISTINCT x) >= 2
"""
