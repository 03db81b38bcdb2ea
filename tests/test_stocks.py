"""Products that join several feeds, against their reference SQL and hand-made cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from exchflow.plans import off_market, stocks
from tests.conftest import assert_same_rows, sf_dir

ROOT = sf_dir("0.01")

CASES = [
    (stocks.complete_daily_bars, stocks.COMPLETE_DAILY_BARS_SQL),
    (stocks.stock_factsheet, stocks.STOCK_FACTSHEET_SQL),
    (stocks.index_move_contributions, stocks.INDEX_MOVE_CONTRIBUTIONS_SQL),
    (stocks.meeting_price_reaction, stocks.MEETING_PRICE_REACTION_SQL),
    (stocks.return_correlations, stocks.RETURN_CORRELATIONS_SQL),
    (off_market.member_counterparty_concentration, off_market.MEMBER_COUNTERPARTY_CONCENTRATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("root", [ROOT, ROOT.replace("sf0.01", "odd")], ids=["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, root):
    assert_same_rows(job(spark, root), sql, root)


def test_meeting_takes_the_next_bar(spark):
    """A meeting on a day without trading is measured on the next bar; one after the last bar has no values."""
    listed = spark.createDataFrame([(1, "X", "One"), (2, "X", "Two")], "stock_id long, exchange_code string, company_name string")
    rows = [(1, dt.date(2024, 1, d), float(100 + d), 0.5) for d in range(1, 9)] + [(2, dt.date(2024, 1, 8), 50.0, 0.1)]
    returns = spark.createDataFrame(rows, "stock_id long, date date, close double, ret double").where("day(date) != 7")
    meetings = spark.createDataFrame(
        [("X", "One", "results", dt.datetime(2024, 1, 7, 10)), ("X", "One", "results", dt.datetime(2024, 1, 7, 12)),
         ("X", "One", "other", dt.datetime(2024, 2, 1, 9)), ("X", "Three", "other", dt.datetime(2024, 1, 1, 9))],
        "exchange_code string, company string, subject string, meeting_at timestamp",
    )
    got = {(r.meeting_date.month, r.subject): r for r in stocks.reaction(meetings, listed, returns).collect()}
    assert set(got) == {(1, "results"), (2, "other")}
    first = got[(1, "results")]
    assert first.event_date == dt.date(2024, 1, 8)
    assert first.abnormal_ret == pytest.approx(0.2)
    assert first.run_up == pytest.approx(106 / 101 - 1)
    assert first.drift is None and got[(2, "other")].event_date is None


def test_equal_counterparties_go_to_the_smallest_code(spark):
    deals = spark.createDataFrame(
        [("X", dt.date(2024, 1, 2), "010", "020", 5), ("X", dt.date(2024, 1, 3), "030", "010", 5),
         ("X", dt.date(2024, 2, 3), "010", "010", None)],
        "exchange_code string, trade_date date, buyer string, seller string, trade_value long",
    )
    got = {(r.member_code, r.month): r for r in off_market.counterparty_concentration(deals).collect()}
    assert (got["010", 1].total_value, got["010", 1].counterparties, got["010", 1].top_counterparty) == (10, 2, "020")
    assert got["010", 1].top_share == 0.5
    assert got["010", 2].top_share is None and got["010", 2].counterparties == 1


@pytest.mark.parametrize("block_stocks", [2, 3, 100])
def test_correlations_across_blocks_of_stocks(spark, block_stocks):
    """Every pair is compared once, however the stocks are cut into blocks, and no row per pair and day is made."""
    rng = np.random.default_rng(5)
    series = {k: {d: float(r) for d, r in enumerate(rng.normal(0, 0.01, 60)) if rng.random() < 0.8} for k in range(1, 8)}
    series[2] = {d: 0.0 for d in range(60)}  # never moves
    series[3] = {d: 0.25 if d < 40 else 0.01 * d for d in range(60)} | {50: 1e7}
    series[4] = {d: 0.001 * (d % 7) for d in range(40)}  # common with stock 3 only while that one doesn't vary
    rows = [(k, dt.date(2024, 1, 1) + dt.timedelta(40 * d), r) for k, days in series.items() for d, r in days.items()] + [(1, dt.date(2023, 1, 1), None)]
    returns = spark.createDataFrame(rows, "stock_id long, date date, ret double")
    listed = spark.createDataFrame([(k, "Y" if k == 7 else "X") for k in range(1, 10)], "stock_id long, exchange_code string")
    result = stocks.correlations(returns, listed, 20, block_stocks)
    found = {(r["stock_a"], r["stock_b"]): (r["exchange_code"], r["days"], r["correlation"]) for r in result.collect()}
    wanted = {}
    for a in range(1, 7):
        for b in range(a + 1, 7):
            x, y = np.array([(series[a][d], series[b][d]) for d in series[a].keys() & series[b].keys()]).T
            wanted[a, b] = ("X", len(x), float(np.corrcoef(x, y)[0, 1]) if np.ptp(x) and np.ptp(y) else None)
    assert found.keys() == wanted.keys() and result.count() == len(wanted)
    assert wanted[3, 4][2] is None
    for pair, (exchange, days, correlation) in wanted.items():
        assert found[pair] == (exchange, days, correlation if correlation is None else pytest.approx(correlation, abs=1e-12))
