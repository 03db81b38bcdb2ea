"""Daily bars and bar analytics against their reference SQL."""

from __future__ import annotations

import pytest

from exchflow.plans import bars, summary
from exchflow.session import read_table
from tests.conftest import assert_same_rows, sf_dir

ROOT = sf_dir("0.01")

CASES = [
    (bars.load_daily_bars, bars.LOAD_DAILY_BARS_SQL),
    (bars.stock_symbol_lookup, bars.STOCK_SYMBOL_LOOKUP_SQL),
    (bars.unresolved_symbols, bars.UNRESOLVED_SYMBOLS_SQL),
    (bars.bar_conflicts, bars.BAR_CONFLICTS_SQL),
    (bars.bar_quality_flags, bars.BAR_QUALITY_FLAGS_SQL),
    (bars.append_bars_with_carryover, bars.APPEND_BARS_WITH_CARRYOVER_SQL),
    (bars.daily_returns, bars.DAILY_RETURNS_SQL),
    (bars.rolling_volatility_20d, bars.ROLLING_VOLATILITY_20D_SQL),
    (bars.moving_averages, bars.MOVING_AVERAGES_SQL),
    (bars.stock_coverage, bars.STOCK_COVERAGE_SQL),
    (bars.close_trend_fit, bars.CLOSE_TREND_FIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql):
    assert_same_rows(job(spark, ROOT), sql, ROOT)


def test_bars_on_odd_rows(spark):
    root = sf_dir("0.01").replace("sf0.01", "odd")
    assert_same_rows(bars.load_daily_bars(spark, root), bars.LOAD_DAILY_BARS_SQL, root)


def test_bar_load_writes_bars_and_rejects(spark, scratch_dir):
    rows = read_table(spark, ROOT, "price_history_rows")
    stocks = read_table(spark, ROOT, "listed_stocks")
    bars.load_bars_into(rows, stocks, scratch_dir)
    stored = spark.read.parquet(f"{scratch_dir}/stock_daily_data")
    assert stored.count() == bars.load_daily_bars(spark, ROOT).count()
    assert {f.name for f in stored.schema.fields} == {
        *bars.BAR_COLUMNS, "added_date", "added_by", "modified_date", "modified_by"
    }
    rejects = spark.read.parquet(f"{scratch_dir}/stock_daily_rejects")
    known = {r["symbol"] for r in stocks.select("symbol").collect()}
    assert rejects.count() == rows.where(~rows.symbol.isin(*known)).count()
    counts = stored.count(), rejects.count()
    bars.load_bars_into(rows, stocks, scratch_dir)
    assert counts == tuple(spark.read.parquet(f"{scratch_dir}/{t}").count() for t in ("stock_daily_data", "stock_daily_rejects"))


def test_averages_keep_closes_of_any_size(spark):
    closes = spark.range(20).selectExpr("id AS stock_id", "id").selectExpr(
        "1L AS stock_id", "date_add(DATE'2024-01-01', CAST(id AS INT)) AS date", "if(id = 3, 1e17D, 1D) AS close"
    )
    last = bars.with_moving_averages(closes).orderBy("date").collect()[-1]
    assert abs(last["ma_20"] - 5e15) < 10


def test_market_tables_split_by_board(spark, scratch_dir):
    parsed = summary.market_summary(spark, ROOT)
    summary.write_market_tables(parsed, scratch_dir)
    ready = spark.read.parquet(f"{scratch_dir}/ready_market")
    future = spark.read.parquet(f"{scratch_dir}/future_market")
    assert ready.count() + future.count() == parsed.count()
    assert {r["board"] for r in future.select("board").distinct().collect()} == {"future"}
