"""Column functions: documented edge cases and a format-then-parse property."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from exchflow.functions import (
    accounting_number,
    buyer_seller,
    calendar_parts,
    contract_month,
    document_date,
    feed_stem,
    file_extension,
    flow_date_from_name,
    market_type_name,
    parse_trade_date,
)


def _one(spark, values, fn, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col(df.columns[0]))).collect()]


def test_accounting_numbers(spark):
    got = _one(spark, ["(1,250)", "1,250.5", " (7) ", "12%", "5.", ".5", None, "", "---", "(-5)", "1.2.3",
                       "5-", "(1)(2)", "1e-05", "12,000", "0"], accounting_number)
    assert got == [-1250.0, 1250.5, -7.0, 12.0, 5.0, 0.5, None, None, None, None, None,
                   None, None, None, 12000.0, 0.0]


def test_flow_dates_from_names(spark):
    df = spark.createDataFrame(
        [("01-03-2024Fipi.csv", "fipi"), ("1-3-2024fipi.csv", "fipi"), ("31-02-2024fipi.csv", "fipi"),
         ("01-03-2024lipi.csv", "fipi"), ("latest-20210305fipi.csv", "fipi"), ("35-03-2021FIPI.csv", "fipi")],
        "name string, kind string",
    )
    got = [r[0] for r in df.select(flow_date_from_name(F.col("name"), F.col("kind"))).collect()]
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 1), None, None, None, None]


def test_market_type_and_contract_month(spark):
    values = ["FUTURE CONTRACT-mar", "FUTURE CONTRACT-JUNE", "FUTURE CONTRACT", "X FUTURE CONTRACT-JAN",
              "REGULAR", None, "FUTURE CONTRACT-DEC"]
    assert _one(spark, values, market_type_name) == [
        "FUTURE CONTRACT", "FUTURE CONTRACT", "FUTURE CONTRACT", "X FUTURE CONTRACT-JAN", "REGULAR", None,
        "FUTURE CONTRACT",
    ]
    assert _one(spark, values, contract_month) == [3, 0, 0, 1, 0, 0, 12]


def test_trade_dates_and_calendar(spark):
    assert _one(spark, ["06-Jan-2020", "06-Jan-20", "2020-01-06", "6-Jan-2020", "2020-13-01", None],
                parse_trade_date) == [dt.date(2020, 1, 6)] * 3 + [None, None, None]
    df = spark.createDataFrame([(dt.date(2024, 12, 9),)], "d date")
    parts = df.select(*[c.alias(k) for k, c in calendar_parts(F.col("d")).items()]).first()
    assert (parts["day"], parts["quarter"], parts["year"], parts["month"]) == (0, 4, 2024, 12)
    assert _one(spark, ["D:20240305181500+05'00'", "D:2024", None], document_date) == [dt.date(2024, 3, 5), None, None]


def test_member_codes_and_file_names(spark):
    df = spark.createDataFrame([("(+) 006 (-) 084",), ("042",), (None,)], "m string")
    buyer, seller = buyer_seller(F.col("m"))
    assert [(r[0], r[1]) for r in df.select(buyer, seller).collect()] == [("006", "084"), (None, None), (None, None)]
    assert _one(spark, ["a.PDF", "Thumbs.db", "README", "x.pdf.tmp"], file_extension) == ["pdf", "db", "", "tmp"]
    assert _one(spark, ["fut_opn_int2024-03-05.xls", "mkt_summary2024.Z"], feed_stem) == ["fut_opn_int", "mkt_summary"]


def _format(n: int) -> str:
    text = f"{abs(n):,}"
    return f"({text})" if n < 0 else text


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=30))
def test_format_then_parse_returns_the_number(spark, numbers):
    got = _one(spark, [_format(n) for n in numbers], accounting_number)
    assert got == [float(n) for n in numbers]
