"""The daily-feeds run and the landed-file stream."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from exchflow.plans import daily, off_market, quotation, summary, workbooks
from exchflow.plans.landing import route_landed_files
from exchflow.session import read_table
from exchflow.streaming import ingest
from tests.conftest import sf_dir

ROOT = sf_dir("0.01")


def _expected_rows_out(spark):
    tables = daily.daily_tables(
        **daily.landed_content(read_table(spark, ROOT, "landed_files"), **daily.content_tables(spark, ROOT))
    )
    return {r["path"]: r["rows_out"] for r in daily.rows_per_file(tables).collect()}


def test_content_scans_skip_other_days(spark, capsys):
    first_files = read_table(spark, ROOT, "landed_files").orderBy("path").limit(3)
    near = daily.near_files(first_files)
    read_table(spark, ROOT, "summary_lines").where(near("archive")).explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(archive" in pushed and "LessThanOrEqual(archive" in pushed


def test_run_daily_feeds_matches_each_feed_job(spark):
    tally = {r["table_name"]: r["rows"] for r in daily.run_daily_feeds(spark, ROOT).collect()}
    bars = summary.market_summary(spark, ROOT)
    # Every landed archive is in the catalog, so the run sees the same rows as the feed jobs.
    assert tally["ready_market"] + tally["future_market"] == bars.count()
    assert tally["off_market_broker"] == off_market.off_market_broker_trades(spark, ROOT).count()
    assert tally["off_market_client"] == off_market.off_market_client_trades(spark, ROOT).count()
    assert tally["index_composition"] == workbooks.index_composition(spark, ROOT).count()
    assert tally["open_interest"] == workbooks.open_interest(spark, ROOT).count()
    assert tally["macro_view"] == quotation.macro_view(spark, ROOT).count()
    assert tally["six_month_summary"] == quotation.six_month_summary(spark, ROOT).count()


def test_incremental_ingest_counts_each_file_once_across_restarts(spark, scratch_dir):
    files = read_table(spark, ROOT, "landed_files")
    times = files.select("landed_at").distinct().withColumn("bucket", F.ntile(3).over(Window.orderBy("landed_at")))
    parts = f"{scratch_dir}/parts"
    files.join(times, "landed_at").write.partitionBy("bucket").parquet(parts)
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    run = ingest.IngestRun(landing, "*.parquet", f"{scratch_dir}/tables", f"{scratch_dir}/ck", 1)
    content = daily.content_tables(spark, ROOT)
    for b in (1, 2, 3):
        for i, f in enumerate(sorted(Path(parts, f"bucket={b}").glob("*.parquet"))):
            os.link(f, Path(landing, f"{b}-{i}-{f.name}"))
        ingest.ingest_landed_files(spark, run, files.schema, content)
    got = spark.read.parquet(f"{scratch_dir}/tables/processed_files")
    assert got.count() == got.select("path").distinct().count()
    routed = route_landed_files(spark, ROOT).where(F.col("feed").isNotNull())
    assert {r["path"] for r in got.collect()} == {r["path"] for r in routed.collect()}
    want = _expected_rows_out(spark)
    assert {r["path"]: r["rows_out"] for r in got.collect() if r["rows_out"]} == want
    ready = spark.read.parquet(f"{scratch_dir}/tables/ready_market")
    assert ready.count() == summary.market_summary(spark, ROOT).where("board = 'ready'").count()


def test_rows_find_their_parent(spark):
    """Contracts match the stock before the last dash; of several parents the greatest id counts."""
    listed = spark.createDataFrame(
        [(1, "X", "A-B", "One"), (2, "X", "A-B", "One"), (3, "Y", "C", "Two")],
        "stock_id long, exchange_code string, symbol string, company_name string",
    )
    contracts = spark.createDataFrame(
        [("X", "A-B-JAN"), ("X", "A-B"), ("Y", "C"), ("X", "C-JAN"), ("X", None)], "exchange_code string, symbol string"
    )
    got = {(r.exchange_code, r.symbol): r.parent_id for r in daily.with_parent(contracts, "future_market", listed).collect()}
    assert got == {("X", "A-B-JAN"): 2, ("X", "A-B"): None, ("Y", "C"): 3, ("X", "C-JAN"): None, ("X", None): None}
    meetings = spark.createDataFrame([("X", "One"), ("Y", "One")], "exchange_code string, company string")
    assert {r.exchange_code: r.parent_id for r in daily.with_parent(meetings, "board_meetings", listed).collect()} == {"X": 2, "Y": None}
    report = spark.createDataFrame([("X",), ("Z",)], "exchange_code string")
    assert {r.exchange_code: r.parent_id for r in daily.with_parent(report, "macro_view", listed).collect()} == {"X": 2, "Z": None}


def test_warehouse_load_counts_every_row(spark):
    got = {(r.exchange_code, r.table_name): r for r in daily.load_daily_warehouse(spark, ROOT).collect()}
    assert all(r.rows_in == r.loaded + r.rejected for r in got.values())
    content = daily.content_tables(spark, ROOT)
    bars, deals = summary.parse_summary_lines(content["summary_lines"]), off_market.all_trades(content["off_market_lines"])
    tables = daily.daily_tables(bars, deals, content["grid_rows"], content["pdf_pages"])
    for name in ("ready_market", "board_meetings", "macro_view"):
        assert sum(r.rows_in for key, r in got.items() if key[1] == name) == tables[name].count()
