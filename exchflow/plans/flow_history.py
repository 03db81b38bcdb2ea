"""Investor flows over time: what was known when, and yearly totals for drill-down reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exchflow.plans.flows import clean_flows, clean_investor_flows
from exchflow.plans.sql_fragments import CLEAN_FLOWS_CTE
from exchflow.session import read_table

LEVELS = ["exchange_code", "client_type", "sec_code"]


def with_known_times(flows: DataFrame, landed: DataFrame, known_at: dt.datetime | None = None) -> DataFrame:
    """Add ``known_from`` and ``known_to`` to cleaned ``flows``, whose files ``landed`` (path, landed_at).

    A report file is one version of its exchange, kind and date.  It is known from its last landing until
    the next version lands; versions that land together follow each other by path.  With ``known_at``, only
    the rows known at that moment are returned.
    """
    files = flows.groupBy("path").agg(*(F.min(c).alias(c) for c in ("exchange_code", "kind", "date")))
    times = landed.groupBy("path").agg(F.max("landed_at").alias("known_from"))
    order = Window.partitionBy("exchange_code", "kind", "date").orderBy("known_from", "path")
    versions = files.join(times, "path").withColumn("known_to", F.lead("known_from").over(order)).select("path", "known_from", "known_to")
    if known_at is not None:
        versions = versions.where((F.col("known_from") <= F.lit(known_at)) & (F.col("known_to").isNull() | (F.col("known_to") > F.lit(known_at))))
    return flows.join(versions, "path")


def flow_revision_history(spark: SparkSession, root: str, known_at: dt.datetime | None = None) -> DataFrame:
    """Every version of every day's investor flows, with the time from and until which it was known."""
    rows = read_table(spark, root, "flow_report_rows")
    return with_known_times(clean_flows(rows), rows.select("path", "landed_at"), known_at)


def totals_all_levels(flows: DataFrame) -> DataFrame:
    """Yearly totals per kind at every combination of exchange, client type and sector.

    ``level`` names the columns a row is split by; the others are null.  Rows are summed per file first,
    so the eight levels work on one row per file, client type and sector.
    """
    values = ["buy_value", "sell_value", "net_value"]
    per_file = flows.groupBy("year", "kind", *LEVELS, "path").agg(*(F.sum(v).alias(v) for v in values))
    sets = [["year", "kind", *(c for k, c in enumerate(LEVELS) if chosen >> k & 1)] for chosen in range(2 ** len(LEVELS))]
    level = F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in LEVELS))
    totals = per_file.groupingSets([[F.col(c) for c in s] for s in sets], "year", "kind", *LEVELS).agg(
        level.alias("level"), *(F.sum(v).alias(v) for v in values), F.count_distinct("path").alias("reports")
    )
    return totals.withColumn("level", F.when(F.col("level") == "", "total").otherwise(F.col("level"))).select(
        "year", "kind", "level", *LEVELS, *values, "reports"
    )


def flow_totals_all_levels(spark: SparkSession, root: str) -> DataFrame:
    return totals_all_levels(clean_investor_flows(spark, root))


FLOW_REVISION_HISTORY_SQL = f"""WITH {CLEAN_FLOWS_CTE},
landed AS (SELECT path, max(landed_at) AS known_from FROM flow_report_rows GROUP BY path),
files AS (SELECT DISTINCT path, exchange_code, kind, date FROM clean),
versions AS (
  SELECT path, known_from, lead(known_from) OVER (PARTITION BY exchange_code, kind, date ORDER BY known_from, path) AS known_to
  FROM files JOIN landed USING (path)
)
SELECT clean.*, known_from, known_to FROM clean JOIN versions USING (path)
"""

FLOW_TOTALS_ALL_LEVELS_SQL = f"""WITH {CLEAN_FLOWS_CTE}
SELECT year, kind,
       coalesce(nullif(concat_ws(',', CASE WHEN grouping(exchange_code) = 0 THEN 'exchange_code' END,
                                      CASE WHEN grouping(client_type) = 0 THEN 'client_type' END,
                                      CASE WHEN grouping(sec_code) = 0 THEN 'sec_code' END), ''), 'total') AS level,
       exchange_code, client_type, sec_code, sum(buy_value) AS buy_value, sum(sell_value) AS sell_value,
       sum(net_value) AS net_value, count(DISTINCT path) AS reports
FROM clean GROUP BY year, kind, CUBE (exchange_code, client_type, sec_code)
"""
