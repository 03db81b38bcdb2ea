"""Inputs that the shared tables do not hold: made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from exchflow.functions.text import contract_month
from exchflow.operators.graph import connected_components
from exchflow.plans import analytics, bars, flows, quotation, summary, warehouse
from exchflow.session import read_table
from exchflow.sources import files
from exchflow.streaming import ingest
from tests.conftest import sf_dir

ROOT = sf_dir("0.001")


def test_a_long_chain_is_one_group(spark):
    edges = spark.range(150).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    nodes = spark.range(152).select(F.col("id").alias("node"))
    labels = {r["node"]: r["label"] for r in connected_components(edges, nodes).collect()}
    assert labels == {**dict.fromkeys(range(151), 0), 151: 151}


def test_contract_month_reads_the_whole_word(spark):
    rows = spark.createDataFrame([("FUTURE CONTRACT-MAR",), ("FUTURE CONTRACT-MAR24",), ("FUTURE CONTRACT-mar",)], "t string")
    assert [r[0] for r in rows.select(contract_month(F.col("t"))).collect()] == [3, 0, 3]


@pytest.fixture
def folder_root(spark, scratch_dir):
    """Landing tables stored as folders of several part files."""
    for name in ("flow_report_rows", "summary_lines"):
        read_table(spark, ROOT, name).repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def test_streams_read_tables_stored_as_folders(spark, folder_root):
    for stream, batch in (
        (ingest.stream_investor_flows, flows.clean_investor_flows), (ingest.stream_market_summary, summary.market_summary)
    ):
        assert stream(spark, folder_root).count() == batch(spark, ROOT).count() > 0


def test_an_archive_read_long_after_newer_ones_is_counted(spark, scratch_dir):
    schema = "archive string, member string, line_no int, line string, landed_at timestamp_ntz"
    name = "XAA/daily/{0}/mkt_summary{0}.Z"
    source = f"{scratch_dir}/in"
    run = ingest.IngestRun(source, "*.parquet", f"{scratch_dir}/out", f"{scratch_dir}/ck")
    late = [(name.format("2024-01-02"), "closing11.lis", k, "x|y", dt.datetime(2024, 1, 2)) for k in (1, 2)]
    new = [(name.format("2024-05-02"), "closing11.lis", 1, "x|y", dt.datetime(2024, 5, 2))]
    for rows in (new, late, late):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        ingest.ingest_line_counts(spark, run, spark.createDataFrame([], schema).schema)
    got = {str(r["trade_date"]): r["lines"] for r in spark.read.parquet(f"{run.sink_dir}/line_counts").collect()}
    assert got == {"2024-05-02": 1, "2024-01-02": 2}


def test_a_damaged_archive_costs_only_its_own_rows():
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("closing11.lis", ("a\x85b\r\n" + "c" * 500).encode("latin-1"))
    good = packed.getvalue()
    broken = good[:50] + b"\xff" * 6 + good[56:]  # made-up damage inside the compressed data
    batch = pd.DataFrame({"path": ["bad", "good"], "content": [broken, good], "landed_at": [None, None]})
    rows = pd.concat(files.unzip_members([batch]))
    assert rows["line"].isna().tolist() == [True, False, False]
    assert rows["line"].tolist()[1] == "a\x85b"


def test_a_decoder_that_fails_halfway_leaves_one_error_row(spark, scratch_dir):
    with open(f"{scratch_dir}/a.xls", "w") as f:
        f.write("x")

    def decoder(path, content):
        yield (1, 0, True, 0, ["first"])
        raise ValueError("made-up failure")

    rows = files.decode_documents(spark, scratch_dir, "*.xls", decoder).collect()
    assert [(r["sheet_or_page"], r["cells"]) for r in rows] == [(0, None)]


def test_cutoffs_before_all_data_load_everything(spark):
    assert warehouse.replace_flow_dates(spark, ROOT, dt.datetime(2000, 1, 1)).count() == flows.clean_investor_flows(spark, ROOT).count()
    assert bars.append_bars_with_carryover(spark, ROOT, dt.date(2000, 1, 1)).count() == bars.load_daily_bars(spark, ROOT).count()


def test_symbols_traded_off_market_only_have_a_share_of_one(spark):
    rows = analytics.off_market_share(spark, sf_dir("0.01"))
    alone = rows.where("ready_value = 0 and off_market_value > 0")
    assert alone.count() > 0
    assert alone.where("off_market_share != 1").count() == 0


def test_meeting_time_does_not_follow_the_session_zone(spark):
    plain = [r["meeting_at"] for r in quotation.board_meetings(spark, ROOT).orderBy("doc_id", "page_no", "row_no").collect()]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r["meeting_at"] for r in quotation.board_meetings(spark, ROOT).orderBy("doc_id", "page_no", "row_no").collect()] == plain
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
