"""A price index for every exchange, and how investor flows precede or follow its returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exchflow.plans.bars import BARS_CTE, daily_returns, load_daily_bars
from exchflow.plans.flows import clean_investor_flows
from exchflow.plans.sql_fragments import CLEAN_FLOWS_CTE
from exchflow.session import read_table, stage

BASE_VALUE = 1000.0
MAX_LAG = 5
FLOW_GROUP = ["exchange_code", "kind", "client_type"]


def numbered_days(days: DataFrame) -> DataFrame:
    """Add ``day_no``, the place of each row among its exchange's dates (``days`` holds each date once)."""
    return days.withColumn("day_no", F.row_number().over(Window.partitionBy("exchange_code").orderBy("date")))


def price_index(bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Free-float-weighted index of each exchange, 1000 on its first date.

    A stock counts from its first to its last bar with a positive close; on exchange days in between
    without one it keeps its last price.  The index moves by the change in value of the stocks that were
    there on the day before as well, so a stock that joins or leaves doesn't move it.  Stocks without a
    positive number of free-float shares and bars without a positive close are left out.
    """
    shares = stocks.where("free_float_shares > 0").select("stock_id", "exchange_code", "free_float_shares")
    valued = stage(
        bars.where("close > 0").join(shares, "stock_id")
        .select("exchange_code", "stock_id", "date", (F.col("close") * F.col("free_float_shares")).alias("value")), "index-values",
    )
    days = numbered_days(valued.select("exchange_code", "date").distinct())
    series = Window.partitionBy("stock_id").orderBy("day_no")
    spans = valued.join(days, ["exchange_code", "date"]).select(
        "exchange_code", "day_no", "value",
        F.lag("value").over(series).alias("before"),
        F.coalesce(F.lead("day_no").over(series) - 1, "day_no").alias("last_day"),
    )
    # A bar stands for every exchange day until the stock's next bar.
    held = spans.select("exchange_code", "value", "before", F.posexplode(F.sequence("day_no", "last_day")).alias("waited", "day_no"))
    before = F.when(F.col("waited") > 0, F.col("value")).otherwise(F.col("before"))
    totals = held.groupBy("exchange_code", "day_no").agg(
        F.count("*").alias("members"), F.sum("value").alias("market_value"),
        F.sum(F.when(before.isNotNull(), F.col("value"))).alias("now"), F.sum(before).alias("then"),
    )
    growth = F.sum(F.coalesce(F.log(F.col("now") / F.col("then")), F.lit(0.0))).over(Window.partitionBy("exchange_code").orderBy("date"))
    return totals.join(days, ["exchange_code", "day_no"]).select(
        "exchange_code", "date", "members", "market_value", (BASE_VALUE * F.exp(growth)).alias("index_value")
    )


def free_float_index(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark index of every exchange over its loaded history."""
    return price_index(load_daily_bars(spark, root), read_table(spark, root, "listed_stocks"))


def lead_lag(flows: DataFrame, returns: DataFrame, stocks: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Correlation of each investor group's daily net flow with the market return ``lag`` market days later.

    The market return is the mean return of an exchange's stocks.  A positive lag tells whether the group
    buys before the market rises, a negative one whether it follows.  Flows are summed per day before they
    are paired with days, so the pairs grow with the calendar and not with the reports.
    """
    market = returns.where("ret IS NOT NULL").join(stocks.select("stock_id", "exchange_code"), "stock_id")
    market = stage(numbered_days(market.groupBy("exchange_code", "date").agg(F.avg("ret").alias("market_ret"))), "market-returns")
    daily = flows.groupBy(*FLOW_GROUP, "date").agg(F.sum("net_value").alias("flow")).where("flow IS NOT NULL")
    lags = F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag")
    placed = daily.join(market.drop("market_ret"), ["exchange_code", "date"]).select(*FLOW_GROUP, "flow", "day_no", lags)
    pairs = placed.withColumn("day_no", F.col("day_no") + F.col("lag")).join(market.drop("date"), ["exchange_code", "day_no"])
    varies = (F.min("flow") < F.max("flow")) & (F.min("market_ret") < F.max("market_ret"))
    spread = F.stddev_pop("flow") * F.stddev_pop("market_ret")
    correlation = F.when(varies, F.try_divide(F.covar_pop("flow", "market_ret"), spread))
    return pairs.groupBy(*FLOW_GROUP, "lag").agg(F.count("*").alias("days"), correlation.alias("correlation"))


def flow_return_lead_lag(spark: SparkSession, root: str, max_lag: int = MAX_LAG) -> DataFrame:
    """Whether each investor group buys before or after its market moves."""
    return lead_lag(clean_investor_flows(spark, root), daily_returns(spark, root), read_table(spark, root, "listed_stocks"), max_lag)


FREE_FLOAT_INDEX_SQL = f"""WITH {BARS_CTE},
valued AS (
  SELECT s.exchange_code, b.stock_id, b.date, b.close * s.free_float_shares AS value
  FROM bars b JOIN listed_stocks s USING (stock_id) WHERE b.close > 0 AND s.free_float_shares > 0
),
days AS (
  SELECT exchange_code, date, lag(date) OVER (PARTITION BY exchange_code ORDER BY date) AS day_before
  FROM (SELECT DISTINCT exchange_code, date FROM valued)
),
spans AS (SELECT exchange_code, stock_id, min(date) AS first_date, max(date) AS last_date FROM valued GROUP BY ALL),
grid AS (
  SELECT d.exchange_code, d.date, d.day_before, s.stock_id
  FROM days d JOIN spans s ON s.exchange_code = d.exchange_code AND d.date BETWEEN s.first_date AND s.last_date
),
held AS (
  SELECT g.*, v.value FROM grid g ASOF JOIN valued v ON g.stock_id = v.stock_id AND g.date >= v.date
),
totals AS (
  SELECT h.exchange_code, h.date, count(*) AS members, sum(h.value) AS market_value,
         sum(h.value) FILTER (WHERE p.value IS NOT NULL) / sum(p.value) AS growth
  FROM held h LEFT JOIN held p ON p.stock_id = h.stock_id AND p.date = h.day_before GROUP BY ALL
)
SELECT exchange_code, date, members, market_value,
       1000 * product(coalesce(growth, 1)) OVER (PARTITION BY exchange_code ORDER BY date) AS index_value
FROM totals
"""

FLOW_RETURN_LEAD_LAG_SQL = f"""WITH {BARS_CTE}, {CLEAN_FLOWS_CTE},
market AS (
  SELECT s.exchange_code, b.date, avg(b.close / b.ldcp - 1) AS market_ret,
         row_number() OVER (PARTITION BY s.exchange_code ORDER BY b.date) AS day_no
  FROM bars b JOIN listed_stocks s USING (stock_id)
  WHERE b.close IS NOT NULL AND b.ldcp <> 0 GROUP BY s.exchange_code, b.date
),
flows AS (
  SELECT exchange_code, kind, client_type, date, sum(net_value) AS flow
  FROM clean GROUP BY ALL HAVING sum(net_value) IS NOT NULL
)
SELECT f.exchange_code, f.kind, f.client_type, CAST(l.lag AS INTEGER) AS lag, count(*) AS days,
       CASE WHEN min(f.flow) < max(f.flow) AND min(m.market_ret) < max(m.market_ret) THEN corr(f.flow, m.market_ret) END AS correlation
FROM flows f JOIN market d USING (exchange_code, date) CROSS JOIN range(-5, 6) l(lag)
JOIN market m ON m.exchange_code = f.exchange_code AND m.day_no = d.day_no + l.lag
GROUP BY ALL
"""
