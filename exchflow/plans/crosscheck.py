"""Checks that join two feeds: printed breadth against computed breadth, flows beside breadth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exchflow.plans.flows import clean_investor_flows, daily_net_by_kind
from exchflow.plans.quotation import MACRO_VIEW_SQL, macro_view
from exchflow.plans.sql_fragments import CLEAN_FLOWS_CTE
from exchflow.plans.summary import SUMMARY_CTE, market_breadth


def macro_breadth_check(spark: SparkSession, root: str) -> DataFrame:
    """Main-board advancers and decliners printed in the quotation against the market summary."""
    printed = (
        macro_view(spark, root)
        .where((F.col("market") == "Main Board") & F.col("metric").isin("Advancers", "Decliners"))
        .groupBy("doc_id")
        .agg(
            F.first("exchange_code").alias("exchange_code"),
            F.first("date").alias("date"),
            F.max(F.when(F.col("metric") == "Advancers", F.col("value"))).alias("printed_advancers"),
            F.max(F.when(F.col("metric") == "Decliners", F.col("value"))).alias("printed_decliners"),
            F.countDistinct("metric").alias("__metrics"),
        )
        .where(F.col("__metrics") == 2)
    )
    computed = market_breadth(spark, root).select(
        "exchange_code", "date",
        F.col("advancers").alias("computed_advancers"), F.col("decliners").alias("computed_decliners"),
    )
    joined = printed.join(computed, ["exchange_code", "date"], "left")
    same = (F.col("printed_advancers") == F.col("computed_advancers")) & (
        F.col("printed_decliners") == F.col("computed_decliners")
    )
    return joined.select(
        "doc_id", "exchange_code", "date", "printed_advancers", "printed_decliners",
        "computed_advancers", "computed_decliners", F.coalesce(same, F.lit(False)).alias("matches"),
    )


def flows_vs_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Foreign and local net flow of each day beside that day's breadth, per exchange."""
    flows = daily_net_by_kind(clean_investor_flows(spark, root))
    breadth = market_breadth(spark, root).select("exchange_code", "date", "advancers", "decliners")
    return flows.join(breadth, ["exchange_code", "date"]).select(
        "exchange_code", "date", "foreign_net", "local_net", "advancers", "decliners"
    )


FLOWS_VS_BREADTH_SQL = f"""WITH {CLEAN_FLOWS_CTE}, {SUMMARY_CTE},
nets AS (
  SELECT exchange_code, date, sum(net_value) FILTER (WHERE kind = 'fipi') AS foreign_net,
         sum(net_value) FILTER (WHERE kind = 'lipi') AS local_net
  FROM clean GROUP BY ALL
),
breadth AS (
  SELECT exchange_code, date, count(*) FILTER (WHERE close > ldcp) AS advancers,
         count(*) FILTER (WHERE close < ldcp) AS decliners
  FROM summary WHERE board = 'ready' AND date IS NOT NULL GROUP BY ALL
)
SELECT n.exchange_code, n.date, n.foreign_net, n.local_net, b.advancers, b.decliners
FROM nets n JOIN breadth b USING (exchange_code, date)
"""

MACRO_BREADTH_CHECK_SQL = f"""WITH {SUMMARY_CTE},
printed AS (
  SELECT doc_id, any_value(exchange_code) AS exchange_code, any_value(date) AS date,
         max(value) FILTER (WHERE metric = 'Advancers') AS printed_advancers,
         max(value) FILTER (WHERE metric = 'Decliners') AS printed_decliners
  FROM ({MACRO_VIEW_SQL}) WHERE market = 'Main Board' AND metric IN ('Advancers', 'Decliners')
  GROUP BY doc_id HAVING count(DISTINCT metric) = 2
),
breadth AS (
  SELECT exchange_code, date, count(*) FILTER (WHERE close > ldcp) AS computed_advancers,
         count(*) FILTER (WHERE close < ldcp) AS computed_decliners
  FROM summary WHERE board = 'ready' AND date IS NOT NULL GROUP BY ALL
)
SELECT p.doc_id, p.exchange_code, p.date, p.printed_advancers, p.printed_decliners, b.computed_advancers,
       b.computed_decliners,
       coalesce(p.printed_advancers = b.computed_advancers AND p.printed_decliners = b.computed_decliners, false)
         AS matches
FROM printed p LEFT JOIN breadth b USING (exchange_code, date)
"""
