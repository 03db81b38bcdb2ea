"""Market surveillance on off-market deals: stock passed around in a circle, and members it ends up with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exchflow.operators.graph import strong_components
from exchflow.plans.off_market import OFF_MARKET_CTE, off_market_broker_trades
from exchflow.session import stage

# Steps of the influence computation between two tests whether it has settled.
STEPS_PER_PLAN = 6


def trading_circles(broker: DataFrame) -> DataFrame:
    """Members that sell a symbol to each other in circles within a year, with what they dealt inside their circle.

    A deal leads from its seller to its buyer.  Members belong together when deals lead from each to the
    other, directly or through others.  Deals are summed per pair of members first, so the search for
    circles and both totals work on one row per pair, symbol and year.
    """
    scope = ["exchange_code", "year", "symbol_code"]
    pairs = stage(
        broker.where("trade_date IS NOT NULL AND symbol_code IS NOT NULL AND buyer != seller")
        .groupBy("exchange_code", F.year("trade_date").alias("year"), "symbol_code", F.col("seller").alias("src"), F.col("buyer").alias("dst"))
        .agg(F.coalesce(F.sum("trade_value"), F.lit(0)).cast("bigint").alias("value")), "member-pairs",
    )
    groups = stage(strong_components(pairs, scope), "trading-circles")
    seller, buyer = (groups.select(*scope, F.col("node").alias(end), F.col("label").alias(f"{end}_group")) for end in ("src", "dst"))
    inside = pairs.join(seller, [*scope, "src"]).join(buyer, [*scope, "dst"]).where("src_group = dst_group")
    members = inside.select(*scope, F.col("src_group").alias("group_id"), F.explode(F.array(
        F.struct(F.col("src").alias("member_code"), F.col("value").alias("sold"), F.lit(0).cast("bigint").alias("bought")),
        F.struct(F.col("dst").alias("member_code"), F.lit(0).cast("bigint").alias("sold"), F.col("value").alias("bought")),
    )).alias("side"))
    totals = members.select(*scope, "group_id", "side.*").groupBy(*scope, "group_id", "member_code").agg(
        F.sum("sold").alias("sold_in_group"), F.sum("bought").alias("bought_in_group")
    )
    sizes = groups.groupBy(*scope, F.col("label").alias("group_id")).agg(F.count("*").alias("group_size"))
    return totals.join(sizes, [*scope, "group_id"]).select(
        *scope, "member_code", "group_id", "group_size", "sold_in_group", "bought_in_group"
    )


def circular_trading_groups(spark: SparkSession, root: str) -> DataFrame:
    """Member firms that pass the same symbol around in a circle within a year."""
    return trading_circles(off_market_broker_trades(spark, root))


def influence(broker: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """How much of an exchange's off-market stock ends up with each member, directly or through others.

    Weighted PageRank: every member passes ``damping`` of its weight on to its buyers, in proportion to
    the value it sold them, and starts with the same weight as all others.  ``influence`` adds up to one per
    exchange.  Deals of a member with itself and deals without a positive value pass nothing on; a member
    without other deals keeps its starting weight.

    Weights only grow from step to step, and each step adds at most ``damping`` times what the step before
    added.  That bounds what is still missing; the steps end when it is below ``tolerance`` of every
    exchange's total.  Deals are summed per pair of members first, and a few steps run in one plan.
    """
    pairs = stage(
        broker.where("buyer IS NOT NULL AND seller IS NOT NULL").groupBy("exchange_code", "seller", "buyer")
        .agg(F.coalesce(F.sum(F.col("trade_value").cast("decimal(38,0)")), F.lit(0)).alias("value")), "member-values",
    )
    members = pairs.select("exchange_code", F.explode(F.array(
        F.struct(F.col("seller").alias("member_code"), F.col("value").alias("sold"), F.lit(0).cast("decimal(38,0)").alias("bought")),
        F.struct(F.col("buyer").alias("member_code"), F.lit(0).cast("decimal(38,0)").alias("sold"), F.col("value").alias("bought")),
    )).alias("side")).groupBy("exchange_code", "side.member_code").agg(
        F.sum("side.sold").cast("double").alias("sold_value"), F.sum("side.bought").cast("double").alias("bought_value")
    )
    members = stage(members, "members")
    passed = pairs.where("seller != buyer AND value > 0")
    totals = passed.groupBy("exchange_code", "seller").agg(F.sum("value").alias("total"))
    shares = stage(
        passed.join(totals, ["exchange_code", "seller"]).select(
            "exchange_code", F.col("seller").alias("member_code"), "buyer",
            (F.lit(damping) * F.col("value").cast("double") / F.col("total").cast("double")).alias("share"),
        ), "member-shares",
    )
    start = members.select("exchange_code", "member_code", F.lit(1.0).alias("weight"))
    weights = start
    while True:
        grown = weights
        for _ in range(STEPS_PER_PLAN):
            received = grown.join(shares, ["exchange_code", "member_code"]).select(
                "exchange_code", F.col("buyer").alias("member_code"), (F.col("weight") * F.col("share")).alias("weight")
            )
            grown = start.unionByName(received).groupBy("exchange_code", "member_code").agg(F.sum("weight").alias("weight"))
        grown = stage(grown, "member-weights")
        added = grown.join(weights.withColumnRenamed("weight", "before"), ["exchange_code", "member_code"]).groupBy("exchange_code").agg(
            F.sum(F.col("weight") - F.col("before")).alias("added"), F.sum("weight").alias("total")
        )
        weights, kept = grown, damping**STEPS_PER_PLAN
        if added.where(F.col("added") * kept / (1 - kept) > tolerance * F.col("total")).isEmpty():
            break
    sums = weights.groupBy("exchange_code").agg(F.sum("weight").alias("total"))
    return weights.join(sums, "exchange_code").join(members, ["exchange_code", "member_code"]).select(
        "exchange_code", "member_code", (F.col("weight") / F.col("total")).alias("influence"), "sold_value", "bought_value"
    )


def member_influence(spark: SparkSession, root: str) -> DataFrame:
    """Member firms by how much of their exchange's off-market stock ends up with them."""
    return influence(off_market_broker_trades(spark, root))


# Each start weight is followed along the deals; what arrives at a member over all steps is its weight.
MEMBER_INFLUENCE_SQL = f"""WITH RECURSIVE {OFF_MARKET_CTE},
pairs AS (
  SELECT exchange_code, seller, buyer, coalesce(sum(trade_value), 0)::DOUBLE AS value
  FROM broker WHERE buyer IS NOT NULL AND seller IS NOT NULL GROUP BY ALL
),
members AS (
  SELECT exchange_code, member_code, sum(sold) AS sold_value, sum(bought) AS bought_value
  FROM (SELECT exchange_code, seller AS member_code, value AS sold, 0 AS bought FROM pairs
        UNION ALL SELECT exchange_code, buyer, 0, value FROM pairs) GROUP BY ALL
),
shares AS (
  SELECT exchange_code, seller, buyer, value / sum(value) OVER (PARTITION BY exchange_code, seller) AS share
  FROM pairs WHERE seller <> buyer AND value > 0
),
flow(step, exchange_code, member_code, weight) AS (
  SELECT 0, exchange_code, member_code, 1::DOUBLE FROM members
  UNION ALL
  SELECT any_value(f.step) + 1, s.exchange_code, s.buyer, sum(0.85 * s.share * f.weight)
  FROM flow f JOIN shares s ON (s.exchange_code, s.seller) = (f.exchange_code, f.member_code)
  WHERE f.step < 200 GROUP BY s.exchange_code, s.buyer
),
weights AS (SELECT exchange_code, member_code, sum(weight) AS weight FROM flow GROUP BY ALL)
SELECT exchange_code, member_code, weight / sum(weight) OVER (PARTITION BY exchange_code) AS influence, sold_value, bought_value
FROM weights JOIN members USING (exchange_code, member_code)
"""


CIRCULAR_TRADING_GROUPS_SQL = f"""WITH RECURSIVE {OFF_MARKET_CTE},
deals AS (
  SELECT exchange_code, year(trade_date) AS year, symbol_code, seller, buyer, coalesce(trade_value, 0) AS value
  FROM broker WHERE trade_date IS NOT NULL AND symbol_code IS NOT NULL AND buyer <> seller
),
links AS (SELECT DISTINCT exchange_code, year, symbol_code, seller, buyer FROM deals),
reach(exchange_code, year, symbol_code, a, b) AS (
  SELECT * FROM links
  UNION
  SELECT r.exchange_code, r.year, r.symbol_code, r.a, l.buyer
  FROM reach r JOIN links l ON (l.exchange_code, l.year, l.symbol_code, l.seller) = (r.exchange_code, r.year, r.symbol_code, r.b)
),
mutual AS (
  SELECT r.* FROM reach r
  JOIN reach q ON (q.exchange_code, q.year, q.symbol_code, q.a, q.b) = (r.exchange_code, r.year, r.symbol_code, r.b, r.a)
),
members AS (
  SELECT exchange_code, year, symbol_code, a AS member_code, min(b) AS group_id, count(*) AS group_size
  FROM mutual GROUP BY ALL
),
inside AS (
  SELECT d.*, s.group_id FROM deals d
  JOIN members s ON (s.exchange_code, s.year, s.symbol_code, s.member_code) = (d.exchange_code, d.year, d.symbol_code, d.seller)
  JOIN members t ON (t.exchange_code, t.year, t.symbol_code, t.member_code) = (d.exchange_code, d.year, d.symbol_code, d.buyer)
  WHERE s.group_id = t.group_id
)
SELECT m.exchange_code, m.year, m.symbol_code, m.member_code, m.group_id, m.group_size,
       CAST(sum(i.value) FILTER (WHERE i.seller = m.member_code) AS BIGINT) AS sold_in_group,
       CAST(sum(i.value) FILTER (WHERE i.buyer = m.member_code) AS BIGINT) AS bought_in_group
FROM members m
JOIN inside i ON (i.exchange_code, i.year, i.symbol_code, i.group_id) = (m.exchange_code, m.year, m.symbol_code, m.group_id)
GROUP BY ALL
"""
