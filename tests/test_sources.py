"""Raw-file readers on small files written by the tests (all content made up for the tests)."""

from __future__ import annotations

import datetime as dt
import zipfile
from pathlib import Path

from pyspark.sql import functions as F

from exchflow.plans.flows import clean_flows
from exchflow.plans.off_market import broker_trades, client_trades
from exchflow.plans.summary import parse_summary_lines
from exchflow.sources import (
    catalog_landing,
    decode_documents,
    read_flow_reports,
    read_off_market_reports,
    read_price_histories,
    read_summary_archives,
)

FLOW_HEADER = '"CLIENT TYPE","SEC CODE","SECTOR NAME","MARKET TYPE","BUY VOLUME","BUY VALUE","SELL VOLUME","SELL VALUE","NET VOLUME","NET VALUE","USD"'
FLOW_ROWS = [
    '"FOREIGN CORPORATES ","S0005","Cement","REGULAR","1,000","50,000","(3,000)","(150,000)","(2,000)","(100,000)","(400)"',
    '"FOREIGN CORPORATES ","S0007","Fertilizer","FUTURE CONTRACT-MAR","500","25,000","0","0","500","25,000","100"',
    '"","","","TOTAL","1,500","75,000","(3,000)","(150,000)","(1,500)","(75,000)","(300)"',
    '" ","---","---","GRAND-TOTAL","1,500","75,000","(3,000)","(150,000)","(1,500)","(75,000)","(300)"',
]


def _write(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_flow_reports_from_csv_folders(spark, scratch_dir):
    root = Path(scratch_dir, "landing")
    body = "\n".join([FLOW_HEADER, *FLOW_ROWS]) + "\n"
    _write(root / "XAA/fipi/2024/1-3-2024Fipi.csv", body)
    _write(root / "XAA/fipi/01-03-2024fipi.csv", body)
    _write(root / "XAA/fipi/2024/old/01-03-2024fipi.csv", body)
    rows = read_flow_reports(spark, str(root))
    assert rows.count() == 12
    clean = clean_flows(rows).collect()
    assert len(clean) == 2
    first = min(clean, key=lambda r: r["line_no"])
    assert first["path"] == "XAA/fipi/2024/1-3-2024Fipi.csv" and first["line_no"] == 1
    assert first["client_type"] == "FOREIGN CORPORATES " and first["sell_value"] == -150000.0
    assert first["date"] == dt.date(2024, 3, 1)
    fut = max(clean, key=lambda r: r["line_no"])
    assert (fut["market_type_name"], fut["future_contract_month"]) == ("FUTURE CONTRACT", 3)


def test_summary_archives_unzip_in_memory_and_isolate_bad_files(spark, scratch_dir):
    root = Path(scratch_dir, "landing")
    good = root / "XAA/daily/2024-03-05/mkt_summary2024-03-05.Z"
    good.parent.mkdir(parents=True)
    with zipfile.ZipFile(good, "w") as z:
        z.writestr("closing11.lis", "05-Mar-2024|ABC|101|Abc Ltd|1|2|0.5|1.5|100|1.2|x|\n05-Mar-2024|ABC-MAR|40|Abc Fut|1|2|1|1.6|10|1.5|\n")
        z.writestr("notice.txt", "hello\n")
    _write(root / "XAA/daily/2024-03-06/mkt_summary2024-03-06.Z", "not a zip archive")
    lines = read_summary_archives(spark, str(root))
    assert lines.count() == 4
    assert lines.where(F.col("member").isNull()).select("archive").first()[0].endswith("2024-03-06.Z")
    bars = {r["symbol"]: r for r in parse_summary_lines(lines).collect()}
    assert bars["ABC"]["board"] == "ready" and bars["ABC"]["ldcp"] == 1.2
    assert bars["ABC-MAR"]["board"] == "future"


def test_price_histories_and_off_market_reports(spark, scratch_dir):
    root = Path(scratch_dir, "hist")
    _write(root / "ABC_01012020_31012020.csv", "Symbol,Date,Open,High,Low,Close,Volume\nABC,06-Jan-2020,10.00,10.50,9.90,10.25,1500\n")
    hist = read_price_histories(spark, str(root)).collect()
    assert [(r["symbol"], r["trade_date"], r["close"], r["volume"], r["line_no"]) for r in hist] == [
        ("ABC", "06-Jan-2020", 10.25, 1500, 1)
    ]
    reports = Path(scratch_dir, "daily")
    header = "Date ,SETTLEMENT DATE ,MEMBER CODE,SYMBOL CODE,COMPANY ,TURNOVER ,RATE ,VALUES "
    text = "\n".join([
        " Deals ", "", " BROKER , TO , BROKER ", "", header, "",
        "06-Jan-20,08-Jan-20,(+) 007 (-) 120,ABC,Abc Mills,1000,12.50,12500",
        "06-Jan-20,08-Jan-20,(+) 008 (-) 121,XYZ,,10,1.00,10",
        "", "CLIENT , TO , CLIENT ,,,", "", header, "",
        "06-Jan-20,06-Jan-20,007,XYZ,Xyz Bank,200,40.00,8000",
    ]) + "\n"
    _write(reports / "XAA/daily/2020-01-06/omts2020-01-06.csv", text)
    lines = read_off_market_reports(spark, str(reports))
    broker = broker_trades(lines).collect()
    assert sorted((r["buyer"], r["seller"], r["company"]) for r in broker) == [
        ("007", "120", "Abc Mills"), ("008", "121", None)
    ]
    client = client_trades(lines).collect()
    assert [(r["member_code"], r["trade_value"]) for r in client] == [("007", 8000)]


def test_decoder_failures_cost_one_row_and_catalog_lists_files(spark, scratch_dir):
    root = Path(scratch_dir, "landing")
    good, bad = "SYMBOL;IDX WT %\nABC;100", "broken"
    _write(root / "XAA/daily/2024-03-05/indhist2024-03-05.xls", good)
    _write(root / "XAA/daily/2024-03-06/indhist2024-03-06.xls", bad)

    def decoder(path, content):
        text = content.decode()
        if ";" not in text:
            raise ValueError("cannot decode")
        for i, line in enumerate(text.splitlines()):
            yield (1, 0, True, i, line.split(";"))

    grid = decode_documents(spark, str(root), "*.xls", decoder).collect()
    assert sorted((r["doc_id"][-14:], r["sheet_or_page"], r["row_no"]) for r in grid) == [
        ("2024-03-05.xls", 1, 0), ("2024-03-05.xls", 1, 1), ("2024-03-06.xls", 0, 0)
    ]
    failed = [r for r in grid if r["sheet_or_page"] == 0]
    assert len(failed) == 1 and failed[0]["cells"] is None
    catalog = {r["path"]: r["size_bytes"] for r in catalog_landing(spark, str(root)).collect()}
    assert catalog == {
        "XAA/daily/2024-03-05/indhist2024-03-05.xls": len(good),
        "XAA/daily/2024-03-06/indhist2024-03-06.xls": len(bad),
    }
