"""One line per exchange and day over all daily feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exchflow.plans.flows import clean_investor_flows, daily_net_by_kind
from exchflow.plans.off_market import OFF_MARKET_CTE, all_trades
from exchflow.plans.sql_fragments import CLEAN_FLOWS_CTE
from exchflow.plans.summary import SUMMARY_CTE, market_summary
from exchflow.plans.workbooks import OPEN_INTEREST_SQL, open_interest
from exchflow.session import read_table

DAY = ["exchange_code", "date"]
REPORT_COLUMNS = [
    "ready_value", "future_value", "top_symbol", "advancers", "decliners", "foreign_net", "local_net",
    "off_market_value", "open_contracts",
]


def daily_trading(bars: DataFrame) -> DataFrame:
    """Traded value of both boards, breadth and the most traded ready symbol of each exchange and day.

    Lines are summed per symbol first, so a day's totals and its top symbol come from one pass.
    Equal values go to the smallest symbol.
    """
    per_symbol = bars.groupBy(*DAY, "board", "symbol").agg(
        F.sum(F.col("close") * F.col("volume")).alias("value"),
        F.count(F.when(F.col("close") > F.col("ldcp"), 1)).alias("advancers"),
        F.count(F.when(F.col("close") < F.col("ldcp"), 1)).alias("decliners"),
    )
    ready = F.col("board") == "ready"
    ranked = F.when(ready & F.col("symbol").isNotNull() & F.col("value").isNotNull(), F.struct(-F.col("value"), "symbol"))
    return per_symbol.groupBy(*DAY).agg(
        F.sum(F.when(ready, F.col("value"))).alias("ready_value"),
        F.sum(F.when(~ready, F.col("value"))).alias("future_value"),
        F.min(ranked)["symbol"].alias("top_symbol"),
        F.sum(F.when(ready, F.col("advancers"))).alias("advancers"),
        F.sum(F.when(ready, F.col("decliners"))).alias("decliners"),
    )


def side_by_side(feeds: list[DataFrame]) -> DataFrame:
    """One row per exchange and day found in any of ``feeds``, which hold at most one such row each.

    The small daily results are stacked and grouped once, so a missing feed leaves nulls and removes no day.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)
    return stacked.where(F.col("date").isNotNull()).groupBy(*DAY).agg(*(F.max(c).alias(c) for c in REPORT_COLUMNS))


def daily_market_report(spark: SparkSession, root: str) -> DataFrame:
    """Turnover, breadth, investor flows, off-market deals and open interest of each exchange and day."""
    deals = all_trades(read_table(spark, root, "off_market_lines")).withColumnRenamed("trade_date", "date")
    return side_by_side([
        daily_trading(market_summary(spark, root)),
        daily_net_by_kind(clean_investor_flows(spark, root)),
        deals.groupBy(*DAY).agg(F.sum("trade_value").alias("off_market_value")),
        open_interest(spark, root).groupBy(*DAY).agg(F.sum("oi_contracts").alias("open_contracts")),
    ])


DAILY_MARKET_REPORT_SQL = f"""WITH {SUMMARY_CTE}, {CLEAN_FLOWS_CTE}, {OFF_MARKET_CTE},
contracts AS (SELECT exchange_code, date, oi_contracts FROM ({OPEN_INTEREST_SQL})),
deals AS (
  SELECT exchange_code, trade_date AS date, trade_value FROM broker
  UNION ALL SELECT exchange_code, trade_date, trade_value FROM client
),
days AS (
  SELECT exchange_code, date FROM summary UNION SELECT exchange_code, date FROM clean
  UNION SELECT exchange_code, date FROM deals UNION SELECT exchange_code, date FROM contracts
),
boards AS (
  SELECT exchange_code, date, sum(close * volume) FILTER (WHERE board = 'ready') AS ready_value,
         sum(close * volume) FILTER (WHERE board = 'future') AS future_value,
         CASE WHEN count(*) FILTER (WHERE board = 'ready') > 0
              THEN count(*) FILTER (WHERE board = 'ready' AND close > ldcp) END AS advancers,
         CASE WHEN count(*) FILTER (WHERE board = 'ready') > 0
              THEN count(*) FILTER (WHERE board = 'ready' AND close < ldcp) END AS decliners
  FROM summary GROUP BY ALL
),
tops AS (
  SELECT exchange_code, date, symbol AS top_symbol,
         row_number() OVER (PARTITION BY exchange_code, date ORDER BY sum(close * volume) DESC, symbol) AS place
  FROM summary WHERE board = 'ready' AND symbol IS NOT NULL
  GROUP BY exchange_code, date, symbol HAVING sum(close * volume) IS NOT NULL
),
nets AS (
  SELECT exchange_code, date, sum(net_value) FILTER (WHERE kind = 'fipi') AS foreign_net,
         sum(net_value) FILTER (WHERE kind = 'lipi') AS local_net
  FROM clean GROUP BY ALL
)
SELECT d.exchange_code, d.date, b.ready_value, b.future_value, t.top_symbol, b.advancers, b.decliners,
       n.foreign_net, n.local_net, o.off_market_value, c.open_contracts
FROM days d
LEFT JOIN boards b USING (exchange_code, date)
LEFT JOIN (SELECT * FROM tops WHERE place = 1) t USING (exchange_code, date)
LEFT JOIN nets n USING (exchange_code, date)
LEFT JOIN (SELECT exchange_code, date, sum(trade_value) AS off_market_value FROM deals GROUP BY ALL) o USING (exchange_code, date)
LEFT JOIN (SELECT exchange_code, date, sum(oi_contracts) AS open_contracts FROM contracts GROUP BY ALL) c USING (exchange_code, date)
WHERE d.date IS NOT NULL
"""
