"""Further market analytics built on the cleaned feeds.

* ``sector_flow_rotation``: month-over-month change of foreign net buying per
  sector, to see where foreign money rotates.
* ``off_market_share``: how much of each symbol's traded value on a day was
  done off-market rather than on the ready market.
* ``stale_quotes``: runs of consecutive summary days (two or more by default)
  on which a ready-market symbol closed exactly at its previous close.
* ``turnover_concentration``: share of an exchange's daily ready-market
  traded value done in its five most traded symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exchflow.operators import latest_per_key
from exchflow.plans.flows import clean_investor_flows
from exchflow.plans.off_market import OFF_MARKET_CTE, all_trades
from exchflow.plans.sql_fragments import CLEAN_FLOWS_CTE
from exchflow.plans.summary import SUMMARY_CTE, ready_rows
from exchflow.session import read_table

STALE_MIN_DAYS = 2


def sector_flow_rotation(spark: SparkSession, root: str) -> DataFrame:
    """Foreign net value per exchange, sector and month, with the change against the month before.

    The previous value is null where the sector has no flows in that month.
    """
    monthly = (
        clean_investor_flows(spark, root)
        .where(F.col("kind") == "fipi")
        .groupBy("exchange_code", "sec_code", "year", "month")
        .agg(F.sum("net_value").alias("foreign_net"))
    )
    w = Window.partitionBy("exchange_code", "sec_code").orderBy("year", "month")
    number = F.col("year") * 12 + F.col("month")
    return monthly.withColumn("prev_foreign_net", F.when(number - F.lag(number).over(w) == 1, F.lag("foreign_net").over(w))).withColumn(
        "change", F.col("foreign_net") - F.col("prev_foreign_net")
    )


def off_market_share(spark: SparkSession, root: str) -> DataFrame:
    """Off-market and ready-market traded value per exchange, day and symbol, and the off-market share."""
    deals = all_trades(read_table(spark, root, "off_market_lines")).where(
        F.col("trade_date").isNotNull() & F.col("symbol_code").isNotNull()
    )
    off = deals.groupBy("exchange_code", F.col("trade_date").alias("date"), F.col("symbol_code").alias("symbol")).agg(
        F.coalesce(F.sum("trade_value"), F.lit(0)).cast("double").alias("off_market_value"),
        F.count(F.lit(1)).alias("deals"),
    )
    ready = ready_rows(spark, root).where(F.col("symbol").isNotNull())
    ready = latest_per_key(
        ready.select("exchange_code", "date", "symbol", "archive", "line_no",
                     (F.col("close") * F.col("volume")).alias("ready_value")),
        ["exchange_code", "date", "symbol"],
        ["archive", "line_no"],
    ).select("exchange_code", "date", "symbol", "ready_value")
    # A symbol without ready-market trades that day was traded off market only.
    joined = off.join(ready, ["exchange_code", "date", "symbol"], "left").withColumn(
        "ready_value", F.coalesce("ready_value", F.lit(0.0))
    )
    total = F.col("off_market_value") + F.col("ready_value")
    return joined.select(
        "exchange_code", "date", "symbol", "deals", "off_market_value", "ready_value",
        F.when(total > 0, F.col("off_market_value") / total).alias("off_market_share"),
    )


def stale_quotes(spark: SparkSession, root: str, min_days: int = STALE_MIN_DAYS) -> DataFrame:
    """Runs of at least ``min_days`` consecutive summary days with close equal to previous close.

    A day on which the exchange has a summary but the symbol is not in it ends
    a run.  One row per symbol and summary day first (greatest archive, then
    line), so the window per exchange and symbol is bounded by the calendar.
    """
    days = latest_per_key(
        ready_rows(spark, root).where(F.col("symbol").isNotNull()).select(
            "exchange_code", "symbol", "date", "archive", "line_no", "close", "ldcp"
        ),
        ["exchange_code", "symbol", "date"],
        ["archive", "line_no"],
    )
    calendar = days.select("exchange_code", "date").distinct().withColumn(
        "day_no", F.row_number().over(Window.partitionBy("exchange_code").orderBy("date"))
    )
    # Within a run, the number of the day and the position among the symbol's flat days grow alike.
    position = F.row_number().over(Window.partitionBy("exchange_code", "symbol").orderBy("date"))
    return (
        days.where(F.col("close") == F.col("ldcp"))
        .join(calendar, ["exchange_code", "date"])
        .withColumn("run", F.col("day_no") - position)
        .groupBy("exchange_code", "symbol", "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("days"),
            F.max_by("close", "date").alias("last_close"),
        )
        .where(F.col("days") >= min_days)
        .drop("run")
    )


SECTOR_FLOW_ROTATION_SQL = f"""WITH {CLEAN_FLOWS_CTE},
monthly AS (
  SELECT exchange_code, sec_code, year, month, sum(net_value) AS foreign_net
  FROM clean WHERE kind = 'fipi' GROUP BY ALL
)
SELECT m.*, p.foreign_net AS prev_foreign_net, m.foreign_net - p.foreign_net AS change
FROM monthly m LEFT JOIN monthly p
  ON p.exchange_code = m.exchange_code AND p.sec_code = m.sec_code AND p.year * 12 + p.month = m.year * 12 + m.month - 1
"""

OFF_MARKET_SHARE_SQL = f"""WITH {OFF_MARKET_CTE}, {SUMMARY_CTE},
deals AS (
  SELECT exchange_code, trade_date, symbol_code, trade_value FROM broker
  UNION ALL SELECT exchange_code, trade_date, symbol_code, trade_value FROM client
),
off AS (
  SELECT exchange_code, trade_date AS date, symbol_code AS symbol,
         CAST(coalesce(sum(trade_value), 0) AS DOUBLE) AS off_market_value, count(*) AS deals
  FROM deals WHERE trade_date IS NOT NULL AND symbol_code IS NOT NULL GROUP BY ALL
),
rdy AS (
  SELECT exchange_code, date, symbol, arg_max(close * volume, (archive, line_no)) AS ready_value
  FROM summary WHERE board = 'ready' AND date IS NOT NULL AND symbol IS NOT NULL GROUP BY ALL
)
SELECT o.exchange_code, o.date, o.symbol, o.deals, o.off_market_value, coalesce(r.ready_value, 0) AS ready_value,
       CASE WHEN o.off_market_value + coalesce(r.ready_value, 0) > 0
            THEN o.off_market_value / (o.off_market_value + coalesce(r.ready_value, 0)) END AS off_market_share
FROM off o LEFT JOIN rdy r USING (exchange_code, date, symbol)
"""

STALE_QUOTES_SQL = f"""WITH {SUMMARY_CTE},
days AS (
  SELECT exchange_code, symbol, date, arg_max(close, (archive, line_no)) AS close,
         arg_max(ldcp, (archive, line_no)) AS ldcp
  FROM summary WHERE board = 'ready' AND date IS NOT NULL AND symbol IS NOT NULL GROUP BY ALL
),
numbered AS (
  SELECT *, dense_rank() OVER (PARTITION BY exchange_code ORDER BY date) AS day_no FROM days
),
marked AS (
  SELECT *, day_no - row_number() OVER (PARTITION BY exchange_code, symbol ORDER BY date) AS grp
  FROM numbered WHERE close = ldcp
)
SELECT exchange_code, symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
       arg_max(close, date) AS last_close
FROM marked GROUP BY exchange_code, symbol, grp HAVING count(*) >= 2
"""


def turnover_concentration(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """Share of each exchange's daily ready-market traded value done in its ``top`` symbols.

    One value per symbol and day first (greatest archive, then line); the
    ranking window then runs over one exchange-day's symbols.
    """
    ready = ready_rows(spark, root).where(F.col("symbol").isNotNull())
    per_symbol = latest_per_key(
        ready.select("exchange_code", "date", "symbol", "archive", "line_no",
                     (F.col("close") * F.col("volume")).alias("value")),
        ["exchange_code", "date", "symbol"],
        ["archive", "line_no"],
    ).where(F.col("value").isNotNull())
    w = Window.partitionBy("exchange_code", "date").orderBy(F.desc("value"), "symbol")
    ranked = per_symbol.withColumn("rank", F.row_number().over(w))
    out = ranked.groupBy("exchange_code", "date").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.sum("value").alias("total_value"),
        F.sum(F.when(F.col("rank") <= top, F.col("value"))).alias("top_value"),
    )
    return out.withColumn(
        "top_share", F.when(F.col("total_value") > 0, F.col("top_value") / F.col("total_value"))
    )


TURNOVER_CONCENTRATION_SQL = f"""WITH {SUMMARY_CTE},
per_symbol AS (
  SELECT exchange_code, date, symbol, arg_max(close * volume, (archive, line_no)) AS value
  FROM summary WHERE board = 'ready' AND date IS NOT NULL AND symbol IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY exchange_code, date ORDER BY value DESC, symbol) AS rank
  FROM per_symbol WHERE value IS NOT NULL
)
SELECT exchange_code, date, count(*) AS symbols, sum(value) AS total_value,
       sum(value) FILTER (WHERE rank <= 5) AS top_value,
       CASE WHEN sum(value) > 0 THEN sum(value) FILTER (WHERE rank <= 5) / sum(value) END AS top_share
FROM ranked GROUP BY ALL
"""
