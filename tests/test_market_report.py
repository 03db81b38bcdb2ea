"""Daily report, index, flow timing, settlement exposure and key repair: reference SQL and hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from exchflow.plans import market_index, market_report, off_market, warehouse
from exchflow.plans.flows import clean_investor_flows
from tests.conftest import assert_same_rows, sf_dir

ROOT = sf_dir("0.01")
JOBS = [
    (market_report.daily_market_report, market_report.DAILY_MARKET_REPORT_SQL),
    (market_index.free_float_index, market_index.FREE_FLOAT_INDEX_SQL),
    (market_index.flow_return_lead_lag, market_index.FLOW_RETURN_LEAD_LAG_SQL),
    (off_market.settlement_exposure, off_market.SETTLEMENT_EXPOSURE_SQL),
    (warehouse.repair_flow_keys, warehouse.REPAIR_FLOW_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
@pytest.mark.parametrize("root", [ROOT, ROOT.replace("sf0.01", "odd")], ids=["sf0.01", "odd"])
def test_jobs_match_reference_sql(spark, job, sql, root):
    assert_same_rows(job(spark, root), sql, root)


def day(number: int) -> dt.date:
    return dt.date(2024, 1, number)


def test_index_ignores_stocks_that_join_or_leave(spark):
    """Stock 1 has no bar on day 2, stock 2 leaves after day 2, stock 3 joins on day 3, stock 4 has no shares."""
    closes = {1: {1: 10.0, 3: 20.0, 4: 20.0}, 2: {1: 5.0, 2: 10.0}, 3: {3: 100.0, 4: 50.0}, 4: {1: 1.0, 5: 1.0}}
    bars = spark.createDataFrame([(s, day(d), c) for s, at in closes.items() for d, c in at.items()], "stock_id long, date date, close double")
    stocks = spark.createDataFrame([(1, "X", 1), (2, "X", 2), (3, "X", 1), (4, "X", None)], "stock_id long, exchange_code string, free_float_shares long")
    rows = market_index.price_index(bars, stocks).orderBy("date").collect()
    assert [(r["date"].day, r["members"], r["market_value"]) for r in rows] == [(1, 2, 20.0), (2, 2, 30.0), (3, 2, 120.0), (4, 2, 70.0)]
    assert [r["index_value"] for r in rows] == pytest.approx([1000, 1500, 3000, 3000 * 70 / 120])


def test_buying_one_day_ahead_of_the_market(spark):
    moves = [0.01, -0.02, 0.03, 0.0, 0.02, -0.01]
    returns = spark.createDataFrame([(1, day(d), r) for d, r in enumerate(moves, 1)], "stock_id long, date date, ret double")
    stocks = spark.createDataFrame([(1, "X")], "stock_id long, exchange_code string")
    flows = [("X", "fipi", None, day(d), 100 * r) for d, r in enumerate(moves[1:], 1)] + [("X", "lipi", "BANKS", day(d), 7.0) for d in (1, 2)]
    flows = spark.createDataFrame(flows, "exchange_code string, kind string, client_type string, date date, net_value double")
    found = {(r["kind"], r["lag"]): (r["days"], r["correlation"]) for r in market_index.lead_lag(flows, returns, stocks, 2).collect()}
    assert found["fipi", 1] == (5, pytest.approx(1))
    assert found["fipi", -2][0] == 3 and found["fipi", 2][0] == 4
    assert found["lipi", 0] == (2, None) and found["lipi", -1] == (1, None) and ("lipi", -2) not in found


def test_open_deals_cover_weekends_and_balance(spark):
    deals = [
        ("X", day(5), day(9), "001", "002", 10),
        ("X", day(8), day(9), "003", "001", 4),
        ("X", day(8), day(9), "001", "001", 5),
        ("X", day(8), day(8), "001", "002", 99),
        ("X", day(8), day(9), None, "002", 99),
    ]
    broker = spark.createDataFrame(deals, "exchange_code string, trade_date date, settlement_date date, buyer string, seller string, trade_value long")
    rows = {(r["member_code"], r["date"].day): tuple(r)[3:] for r in off_market.open_deals(broker).collect()}
    assert sorted(d for m, d in rows if m == "002") == [5, 6, 7, 8]
    assert rows["001", 8] == (15, 9, -6, 2) and rows["001", 7] == (10, 0, -10, 1)
    assert all(sum(v[2] for (_, d), v in rows.items() if d == at) == 0 for at in range(5, 9))


def test_repaired_warehouse_has_one_key_per_client(spark, scratch_dir):
    """Facts loaded before the repair keep their sums, and a second repair changes nothing."""
    old, new, again = (f"{scratch_dir}/{name}" for name in ("old", "new", "again"))
    warehouse.start_warehouse(spark, ROOT, old)
    warehouse.load_flow_facts_into(spark, clean_investor_flows(spark, ROOT), old, "lipi", dt.date(2025, 1, 2))
    clients = spark.read.parquet(f"{old}/flow_clients")
    copies = clients.limit(3).selectExpr("client_id + 1000000 AS client_id", *[c for c in clients.columns if c != "client_id"])
    copies.select(*clients.columns).checkpoint().write.mode("append").parquet(f"{old}/flow_clients")
    found = warehouse.repair_keys_into(spark, old, new)
    assert found.where("kept_client_id >= 1000000 AND client_id <> kept_client_id").count() >= 3
    kept = spark.read.parquet(f"{new}/flow_clients")
    ids = ["client_type_id", "market_type_id", "sector_id"]
    assert kept.count() == kept.select(*ids).distinct().count() == found.select("kept_client_id").distinct().count()
    before, after = (spark.read.parquet(f"{folder}/flow_facts") for folder in (old, new))
    assert before.count() == after.count() > 0
    assert after.join(kept, "client_id", "left_anti").count() == 0
    assert warehouse.repair_keys_into(spark, new, again).where("client_id <> kept_client_id").count() == 0
    for name in ("flow_dimensions", "flow_clients"):
        first, second = (spark.read.parquet(f"{folder}/{name}") for folder in (new, again))
        assert first.exceptAll(second).count() == second.exceptAll(first).count() == 0
