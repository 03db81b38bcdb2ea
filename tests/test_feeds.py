"""Market summary and off-market deal parsing against their reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from exchflow.plans import off_market, summary
from tests.conftest import assert_same_rows, sf_dir

ROOT = sf_dir("0.01")
ODD = ROOT.replace("sf0.01", "odd")

CASES = [
    (summary.market_summary, summary.MARKET_SUMMARY_SQL),
    (summary.market_breadth, summary.MARKET_BREADTH_SQL),
    (summary.sector_daily_turnover, summary.SECTOR_DAILY_TURNOVER_SQL),
    (summary.futures_basis, summary.FUTURES_BASIS_SQL),
    (summary.summary_history_mismatch, summary.SUMMARY_HISTORY_MISMATCH_SQL),
    (off_market.off_market_broker_trades, off_market.OFF_MARKET_BROKER_TRADES_SQL),
    (off_market.off_market_client_trades, off_market.OFF_MARKET_CLIENT_TRADES_SQL),
    (off_market.top_off_market_symbols, off_market.TOP_OFF_MARKET_SYMBOLS_SQL),
    (off_market.member_off_market_activity, off_market.MEMBER_OFF_MARKET_ACTIVITY_SQL),
    (off_market.off_market_price_deviation, off_market.OFF_MARKET_PRICE_DEVIATION_SQL),
    (off_market.counterparty_groups, off_market.COUNTERPARTY_GROUPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql):
    assert_same_rows(job(spark, ROOT), sql, ROOT)


@pytest.mark.parametrize(
    "job,sql",
    [
        (summary.market_summary, summary.MARKET_SUMMARY_SQL),
        (off_market.off_market_broker_trades, off_market.OFF_MARKET_BROKER_TRADES_SQL),
        (off_market.off_market_client_trades, off_market.OFF_MARKET_CLIENT_TRADES_SQL),
    ],
)
def test_odd_rows(spark, job, sql):
    assert_same_rows(job(spark, ODD), sql, ODD)


def test_approx_distinct_within_five_percent(spark):
    est = summary.approx_distinct_symbols(spark, ROOT)
    bars = summary.market_summary(spark, ROOT).where(F.col("date").isNotNull() & F.col("symbol").isNotNull())
    exact = bars.groupBy(
        "exchange_code", "board", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(F.countDistinct("symbol").alias("exact"))
    joined = exact.join(est, ["exchange_code", "board", "year", "month"], "full").collect()
    assert joined
    for r in joined:
        assert r["symbols"] is not None and r["exact"] is not None
        assert abs(r["symbols"] - r["exact"]) <= 0.05 * r["exact"]


def test_symbol_sketches_answer_any_range(spark):
    rows = [  # made-up bars: board, day, symbol
        ("ready", "2021-01-05", "A"), ("ready", "2021-01-29", "B"), ("ready", "2021-01-29", "B"), ("ready", "2021-03-01", "A"),
        ("ready", "2021-03-02", "C"), ("future", "2020-12-31", "F"), ("ready", None, "D"), ("ready", "2021-03-02", None),
    ]
    bars = spark.createDataFrame([("X", *row) for row in rows], "exchange_code string, board string, date string, symbol string")
    sketches = summary.daily_symbol_sketches(bars.withColumn("date", F.to_date("date")))
    between = summary.symbols_between(sketches, dt.date(2021, 1, 29), dt.date(2021, 3, 1)).collect()
    assert [tuple(r) for r in between] == [("X", "ready", 2)]
    found = {(r["board"], str(r["month"])[:7], r["months"]): r["symbols"] for r in summary.trailing_symbols(sketches).collect()}
    assert found == {
        ("future", "2020-12", 1): 1, ("future", "2020-12", 3): 1, ("future", "2020-12", 12): 1,
        ("ready", "2021-01", 1): 2, ("ready", "2021-01", 3): 2, ("ready", "2021-01", 12): 2,
        ("ready", "2021-02", 3): 2, ("ready", "2021-02", 12): 2,
        ("ready", "2021-03", 1): 2, ("ready", "2021-03", 3): 3, ("ready", "2021-03", 12): 3,
    }


@pytest.mark.parametrize("root", [ROOT, ODD], ids=["sf0.01", "odd"])
def test_trailing_symbols_within_five_percent(spark, root):
    days = summary.market_summary(spark, root).where("date IS NOT NULL AND symbol IS NOT NULL").select("exchange_code", "board", "date", "symbol")
    traded = {}
    for exchange, board, day, symbol in days.distinct().collect():
        traded.setdefault((exchange, board), set()).add((day.year * 12 + day.month - 1, symbol))
    rows = summary.distinct_symbols_any_range(spark, root).collect()
    assert {(r["exchange_code"], r["board"]) for r in rows} == set(traded)
    for r in rows:
        month = r["month"].year * 12 + r["month"].month - 1
        exact = {s for m, s in traded[r["exchange_code"], r["board"]] if month - r["months"] < m <= month}
        assert abs(r["symbols"] - len(exact)) <= 0.05 * len(exact)


def test_turnover_quantiles_rank_error(spark):
    got = {(r["exchange_code"], r["sector_code"]): r for r in summary.turnover_quantiles(spark, ROOT).collect()}
    bars = summary.market_summary(spark, ROOT).where(
        (F.col("board") == "ready") & F.col("close").isNotNull() & F.col("volume").isNotNull()
    )
    values = {}
    for r in bars.select("exchange_code", "sector_code", (F.col("close") * F.col("volume")).alias("tv")).collect():
        values.setdefault((r["exchange_code"], r["sector_code"]), []).append(r["tv"])
    assert set(got) == set(values)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[key]
        assert row["n"] == n and row["max_value"] == vs[-1]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
