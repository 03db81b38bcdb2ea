"""Properties of the parsers: independent of partitioning, boards partition their input, section edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from exchflow.operators import islands
from exchflow.plans.bars import weekdays_between

from exchflow.plans.flows import clean_flows
from exchflow.plans.off_market import all_trades, broker_trades, client_trades
from exchflow.plans.summary import parse_summary_lines
from exchflow.session import read_table
from tests.conftest import sf_dir

ROOT = sf_dir("0.01")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize(
    "table,job",
    [("flow_report_rows", clean_flows), ("summary_lines", parse_summary_lines), ("off_market_lines", all_trades)],
)
def test_results_do_not_depend_on_partitioning(spark, table, job):
    rows = read_table(spark, ROOT, table)
    assert _rows(job(rows)) == _rows(job(rows.repartition(13, F.rand(3)))) == _rows(job(rows.coalesce(1)))


def test_ready_and_futures_partition_the_summary(spark):
    bars = parse_summary_lines(read_table(spark, ROOT, "summary_lines"))
    boards = {r["board"]: r["n"] for r in bars.groupBy("board").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(boards) == {"ready", "future"} and sum(boards.values()) == bars.count()
    null_sector = bars.where(F.col("sector_code").isNull()).select("board").distinct().collect()
    assert all(r["board"] == "ready" for r in null_sector)


HEADER = "Date ,SETTLEMENT DATE ,MEMBER CODE,SYMBOL CODE,COMPANY ,TURNOVER ,RATE ,VALUES "


def _report(spark, lines):
    # Made-up report lines in the deal-report layout.
    return spark.createDataFrame(
        [("XAA/daily/2020-01-06/omts2020-01-06.csv", i + 1, line) for i, line in enumerate(lines)],
        "path string, line_no int, line string",
    )


def test_report_without_separator_is_all_broker_deals(spark):
    lines = [" Deals ", "", " BROKER ", "", HEADER, "",
             "06-Jan-20,08-Jan-20,(+) 007 (-) 120,ABC,,1000,12.50,12500",
             "06-Jan-20,08-Jan-20,(+) 009 (-) 121,XYZ,Xyz,10,1.00,10"]
    report = _report(spark, lines)
    assert broker_trades(report).count() == 2
    assert client_trades(report).count() == 0


def test_separator_and_repeated_header_are_dropped(spark):
    lines = [" Deals ", "", " BROKER ", "", HEADER, "",
             "06-Jan-20,08-Jan-20,(+) 007 (-) 120,ABC,Abc,1000,12.50,12500",
             "", "CLIENT , TO , CLIENT ,,,", "", HEADER, "",
             "06-Jan-20,06-Jan-20,042,XYZ,Xyz,200,40.00,8000",
             "junk"]
    report = _report(spark, lines)
    assert [r["line_no"] for r in broker_trades(report).collect()] == [7]
    client = sorted((r["line_no"], r["member_code"], r["trade_value"]) for r in client_trades(report).collect())
    assert client == [(13, "042", 8000), (14, None, None)]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.dates(dt.date(2000, 1, 1), dt.date(2030, 12, 31)), st.integers(0, 400)), min_size=1, max_size=40))
def test_weekday_count_matches_brute_force(spark, spans):
    rows = [(a, a + dt.timedelta(days=n)) for a, n in spans]
    df = spark.createDataFrame(rows, "first date, last date")
    got = [r[0] for r in df.select(weekdays_between(F.col("first"), F.col("last"))).collect()]
    want = [sum(1 for i in range((b - a).days + 1) if (a + dt.timedelta(days=i)).weekday() < 5) for a, b in rows]
    assert got == want


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.booleans()), min_size=1, max_size=60))
def test_islands_match_brute_force_runs(spark, flags):
    df = spark.createDataFrame([("k", i, f) for i, f in enumerate(flags)], "key string, pos int, flag boolean")
    labelled = islands(df, ["key"], "pos", F.col("flag")).orderBy("pos").collect()
    got = {}
    for r in labelled:
        if r["__island"] is not None:
            got.setdefault(r["__island"], []).append(r["pos"])
    runs, current = [], []
    for i, f in enumerate(flags):
        if f:
            current.append(i)
        elif current:
            runs.append(current)
            current = []
    if current:
        runs.append(current)
    assert sorted(got.values()) == runs
