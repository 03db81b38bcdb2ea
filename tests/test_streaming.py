"""Streaming ingestion: same result as the batch jobs, across restarts and replays."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from exchflow.plans import flows, off_market, summary
from exchflow.session import read_stored, read_table
from exchflow.streaming import ingest, merge
from tests.conftest import assert_same_rows, sf_dir

ROOT = sf_dir("0.01")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _land_in_parts(spark, table, landing, parts, root=ROOT):
    """Split a landing table by arrival time into ``parts`` files, oldest first."""
    rows = read_table(spark, root, table)
    # Rows with equal landed_at land together: bucket the distinct arrival times, oldest first.
    times = rows.select("landed_at").distinct().withColumn(
        "bucket", F.ntile(parts).over(Window.orderBy("landed_at"))
    )
    ordered = rows.join(times, "landed_at")
    files = []
    for b in range(1, parts + 1):
        out = f"{landing}/part{b:03d}"
        ordered.where(F.col("bucket") == b).drop("bucket").coalesce(1).write.parquet(out)
        files.append(out)
    return files


def _stage(files, landing_dir, upto):
    """Make the first ``upto`` parts visible in the landing folder (as the feed would deliver them)."""
    os.makedirs(landing_dir, exist_ok=True)
    for i, part in enumerate(files[:upto]):
        for f in Path(part).glob("*.parquet"):
            target = Path(landing_dir) / f"{i:03d}-{f.name}"
            if not target.exists():
                os.link(f, target)


def test_flows_stream_restarts_without_loss_or_duplicates(spark, scratch_dir):
    files = _land_in_parts(spark, "flow_report_rows", f"{scratch_dir}/parts", 4)
    landing = f"{scratch_dir}/landing"
    schema = read_table(spark, ROOT, "flow_report_rows").schema
    run = ingest.IngestRun(landing, "*.parquet", f"{scratch_dir}/tables", f"{scratch_dir}/ck", 1)
    _stage(files, landing, 2)
    ingest.ingest_investor_flows(spark, run, schema)
    # Force the last committed batch to run again, as after a crash before its commit.
    commits = sorted(Path(f"{scratch_dir}/ck/commits").glob("[0-9]*"), key=lambda p: int(p.name))
    commits[-1].unlink()
    Path(commits[-1].parent, f".{commits[-1].name}.crc").unlink(missing_ok=True)
    _stage(files, landing, 4)
    ingest.ingest_investor_flows(spark, run, schema)
    got = spark.read.parquet(f"{scratch_dir}/tables/investor_flows")
    want = flows.clean_investor_flows(spark, ROOT)
    assert _rows(got, flows.CLEAN_COLUMNS) == _rows(want, flows.CLEAN_COLUMNS)


def test_merged_tables_carry_on_the_stream(spark, scratch_dir):
    """Merging keeps all rows, leaves fewer files, and neither a repeated batch nor new files add copies."""
    rows = read_table(spark, ROOT, "summary_lines").withColumn("archive", F.regexp_replace("archive", "^[A-Z]+", "001"))
    rows.write.parquet(f"{scratch_dir}/source/summary_lines.parquet")
    files = _land_in_parts(spark, "summary_lines", f"{scratch_dir}/parts", 5, f"{scratch_dir}/source")
    landing, schema = f"{scratch_dir}/landing", rows.schema
    run = ingest.IngestRun(landing, "*.parquet", f"{scratch_dir}/tables", f"{scratch_dir}/ck", 1)
    _stage(files, landing, 4)
    ingest.ingest_market_summary(spark, run, schema)
    old = list(Path(run.sink_dir).rglob("*.parquet"))
    merged = merge.merge_stream_tables(spark, run, f"{scratch_dir}/merged")
    assert len(list(Path(merged.sink_dir).rglob("*.parquet"))) < len(old) and all(f.exists() for f in old)
    commits = sorted(Path(f"{scratch_dir}/ck/commits").glob("[0-9]*"), key=lambda p: int(p.name))
    commits[-1].unlink()  # as after a crash before the last commit
    Path(commits[-1].parent, f".{commits[-1].name}.crc").unlink(missing_ok=True)
    _stage(files, landing, 5)
    ingest.ingest_market_summary(spark, merged, schema)
    again = merge.merge_stream_tables(spark, merged, f"{scratch_dir}/again")
    want = summary.market_summary(spark, f"{scratch_dir}/source")
    for run in (merged, again):
        got = [read_stored(spark, f"{run.sink_dir}/{name}", want.schema) for name in ("ready_market", "future_market")]
        assert _rows(got[0].unionByName(got[1]), summary.SUMMARY_COLUMNS) == _rows(want, summary.SUMMARY_COLUMNS)


def test_every_table_of_a_stream_can_be_merged(spark, scratch_dir):
    schema = read_table(spark, ROOT, "summary_lines").schema
    run = ingest.IngestRun(ROOT, "summary_lines.parquet", f"{scratch_dir}/tables", f"{scratch_dir}/ck")
    ingest.ingest_line_counts(spark, run, schema)
    merged = merge.merge_stream_tables(spark, run, f"{scratch_dir}/merged")
    for name in ("line_keys", "line_arrivals", "line_counts"):
        before, after = (spark.read.parquet(f"{r.sink_dir}/{name}") for r in (run, merged))
        columns = [c for c in before.columns if c != ingest.BATCH_COLUMN]
        assert sorted(map(str, after.select(columns).collect())) == sorted(map(str, before.select(columns).collect()))


def test_stream_queries_equal_batch_jobs(spark):
    got = ingest.stream_investor_flows(spark, ROOT)
    assert _rows(got, flows.CLEAN_COLUMNS) == _rows(flows.clean_investor_flows(spark, ROOT), flows.CLEAN_COLUMNS)
    got = ingest.stream_market_summary(spark, ROOT)
    want = summary.market_summary(spark, ROOT)
    assert _rows(got, summary.SUMMARY_COLUMNS) == _rows(want, summary.SUMMARY_COLUMNS)
    got = ingest.stream_off_market_trades(spark, ROOT)
    want = off_market.all_trades(read_table(spark, ROOT, "off_market_lines"))
    assert _rows(got, ingest.OFF_MARKET_COLUMNS) == _rows(want, ingest.OFF_MARKET_COLUMNS)


def test_line_counts_match_a_batch_count(spark, scratch_dir):
    files = _land_in_parts(spark, "summary_lines", f"{scratch_dir}/parts", 3)
    landing = f"{scratch_dir}/landing"
    schema = read_table(spark, ROOT, "summary_lines").schema
    run = ingest.IngestRun(landing, "*.parquet", f"{scratch_dir}/tables", f"{scratch_dir}/ck", 1)
    _stage(files, landing, 1)
    ingest.ingest_line_counts(spark, run, schema)
    _stage(files, landing, 3)
    ingest.ingest_line_counts(spark, run, schema)
    got = {(r["exchange_code"], r["trade_date"]): (r["lines"], r["first_landed"], r["late_days"])
           for r in spark.read.parquet(f"{scratch_dir}/tables/line_counts").collect()}
    lines = read_table(spark, ROOT, "summary_lines").withColumns({
        "exchange_code": F.split("archive", "/")[0],
        "trade_date": F.to_date(F.regexp_extract("archive", r"mkt_summary(.*?)\.Z", 1)),
    })
    ok = (F.col("member") == "closing11.lis") & (F.col("line") != "")
    want_df = lines.groupBy("exchange_code", "trade_date").agg(
        F.count_distinct(F.when(ok, F.struct("member", "line_no"))).alias("lines"),
        F.min("landed_at").alias("first_landed"),
    )
    want = {(r["exchange_code"], r["trade_date"]): (r["lines"], r["first_landed"],
            (r["first_landed"].date() - r["trade_date"]).days) for r in want_df.collect()}
    assert got == want


@pytest.mark.parametrize(
    "job,sql",
    [
        (ingest.stream_off_market_trades, ingest.STREAM_OFF_MARKET_TRADES_SQL),
        (ingest.stream_daily_line_counts, ingest.STREAM_DAILY_LINE_COUNTS_SQL),
        (ingest.incremental_ingest, ingest.INCREMENTAL_INGEST_SQL),
    ],
    ids=["stream_off_market_trades", "stream_daily_line_counts", "incremental_ingest"],
)
@pytest.mark.parametrize("root", [ROOT, ROOT.replace("sf0.01", "odd")], ids=["sf0.01", "odd"])
def test_stream_jobs_match_reference_sql(spark, job, sql, root):
    assert_same_rows(job(spark, root), sql, root)


STREAMS = [
    (ingest.stream_investor_flows, flows.clean_investor_flows, "flow_report_rows", "path"),
    (ingest.stream_market_summary, summary.market_summary, "summary_lines", "archive"),
    (ingest.stream_off_market_trades, lambda s, root: off_market.all_trades(read_table(s, root, "off_market_lines")), "off_market_lines", "path"),
]


@pytest.mark.parametrize("stream,batch,table,path", STREAMS, ids=[x[2] for x in STREAMS])
def test_streams_keep_numeric_exchange_codes(spark, scratch_dir, stream, batch, table, path):
    rows = read_table(spark, ROOT, table).withColumn(path, F.regexp_replace(path, "^[A-Z]+", "001"))
    rows.write.parquet(f"{scratch_dir}/{table}.parquet")
    got, want = stream(spark, scratch_dir), batch(spark, scratch_dir)
    assert {r[0] for r in got.select("exchange_code").distinct().collect()} == {"001"}
    assert sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))


def test_streams_of_empty_tables_are_empty(spark, scratch_dir):
    for table in ("flow_report_rows", "summary_lines", "off_market_lines", "landed_files", "grid_rows", "pdf_pages"):
        read_table(spark, ROOT, table).limit(0).write.parquet(f"{scratch_dir}/{table}.parquet")
    jobs = (*(x[0] for x in STREAMS), ingest.stream_daily_line_counts, ingest.incremental_ingest)
    for job in jobs:
        empty, full = job(spark, scratch_dir), job(spark, ROOT)
        assert empty.count() == 0 and empty.schema.simpleString() == full.schema.simpleString()


def test_archives_of_one_day_count_together(spark, scratch_dir):
    line, row = "x|y", "XAA/daily/{}/mkt_summary2021-03-31.Z"
    rows = [(row.format(day), "closing11.lis", n, line, f"{day} 10:00:00") for day in ("2021-03-31", "2021-04-01") for n in (1, 2)]
    frame = spark.createDataFrame(rows, "archive string, member string, line_no int, line string, landed_at string")
    frame.withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz")).write.parquet(f"{scratch_dir}/summary_lines.parquet")
    found = ingest.stream_daily_line_counts(spark, scratch_dir).collect()
    assert [(r["exchange_code"], str(r["trade_date"]), r["lines"], r["late_days"]) for r in found] == [("XAA", "2021-03-31", 4, 0)]
