"""Investor-flow cleaning and reports against their reference SQL."""

from __future__ import annotations

import pytest

from exchflow.plans import flows
from tests.conftest import assert_same_rows, sf_dir

ROOT = sf_dir("0.01")

CASES = [
    (flows.clean_investor_flows, flows.CLEAN_INVESTOR_FLOWS_SQL),
    (flows.flow_file_dates, flows.FLOW_FILE_DATES_SQL),
    (flows.flow_row_counts, flows.FLOW_ROW_COUNTS_SQL),
    (flows.preview_flows, flows.PREVIEW_FLOWS_SQL),
    (flows.net_flows_monthly, flows.NET_FLOWS_MONTHLY_SQL),
    (flows.foreign_flow_streaks, flows.FOREIGN_FLOW_STREAKS_SQL),
    (flows.accounting_numbers, flows.ACCOUNTING_NUMBERS_SQL),
    (flows.reconcile_flow_totals, flows.RECONCILE_FLOW_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("root", [ROOT, ROOT.replace("sf0.01", "odd")], ids=["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, root):
    assert_same_rows(job(spark, root), sql, root)


@pytest.mark.parametrize("root", [sf_dir("0.01"), str(sf_dir("0.01")).replace("sf0.01", "odd")])
def test_clean_flows_on_odd_rows(spark, root):
    assert_same_rows(flows.clean_investor_flows(spark, root), flows.CLEAN_INVESTOR_FLOWS_SQL, root)
