"""Added market analytics against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from exchflow.plans import analytics
from tests.conftest import assert_same_rows, sf_dir

ROOT = sf_dir("0.01")

CASES = [
    (analytics.sector_flow_rotation, analytics.SECTOR_FLOW_ROTATION_SQL),
    (analytics.off_market_share, analytics.OFF_MARKET_SHARE_SQL),
    (analytics.stale_quotes, analytics.STALE_QUOTES_SQL),
    (analytics.turnover_concentration, analytics.TURNOVER_CONCENTRATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("root", [ROOT, ROOT.replace("sf0.01", "odd")], ids=["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, root):
    assert_same_rows(job(spark, root), sql, root)


def test_stale_run_ends_where_the_symbol_is_missing(spark, scratch_dir):
    """AAA closes unchanged on days 1, 2, 4 and 5 and has no line on day 3; BBB trades on every day."""
    lines = []
    for day in range(1, 6):
        archive = f"XAA/daily/2024-01-0{day}/mkt_summary2024-01-0{day}.Z"
        for number, (symbol, close) in enumerate([("BBB", 10 + day), *([("AAA", 5)] if day != 3 else [])]):
            line = f"0{day}-Jan-2024|{symbol}|0801|{symbol} Ltd|5|5|5|{close}|100|5|"
            lines.append((archive, "closing11.lis", number, line, dt.datetime(2024, 1, day)))
    spark.createDataFrame(lines, "archive string, member string, line_no int, line string, landed_at timestamp").write.parquet(
        f"{scratch_dir}/summary_lines.parquet"
    )
    runs = analytics.stale_quotes(spark, scratch_dir).orderBy("first_date").collect()
    assert [(r["symbol"], r["first_date"].day, r["last_date"].day, r["days"]) for r in runs] == [("AAA", 1, 2, 2), ("AAA", 4, 5, 2)]
